"""Text templates for common licences, labelled with SPDX identifiers where available."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Licence names as they appear after the word "under" in one-line notices.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ],
    "BSD": ["the BSD License", "a BSD-style license"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ],
    "CC0-1.0": ["CC0 1.0"],
}
# GNU licence titles and versions, and the standard source file header.
_GNU = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
# Creative Commons licence titles and versions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ["2.0", "3.0", "4.0"]


class Template(NamedTuple):
    """A licence identifier and one variant of its text."""

    license: str
    text: str


def read_templates(folder: str | Path) -> list[Template]:
    """Load a template from each `<license>.txt` in a local folder, such as the SPDX text list."""
    paths = sorted(Path(folder).glob("*.txt"))
    return [Template(path.stem, path.read_text(encoding="utf-8")) for path in paths]


def common_templates() -> list[Template]:
    """Return built-in templates: full short licences, headers of long ones and one-line notices."""
    return [
        *read_templates(Path(__file__).with_name("license_texts")),
        *_notice_templates(),
    ]


def _notice_templates() -> Iterator[Template]:
    yield Template("All-Rights-Reserved", "All rights reserved")
    for license_id, names in _NAMES.items():
        for name in names:
            yield from _licensed_under_templates(license_id, name)
    for family, (title, versions) in _GNU.items():
        yield from _licensed_under_templates(family, f"the {title}")
        for version in versions:
            short_version = version.removesuffix(".0")
            header = _GNU_HEADER.format(title=title, version=short_version)
            yield Template(f"{family}-{version}-or-later", header)
            yield from _licensed_under_templates(
                f"{family}-{version}", f"the {title}, version {short_version}"
            )
    for terms, title in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield Template(f"CC-{terms}-{version}", f"CC {terms} {version}")
            yield Template(
                f"CC-{terms}-{version}", f"Creative Commons {title} {version}"
            )


def _licensed_under_templates(license_id: str, name: str) -> list[Template]:
    return [
        Template(license_id, f"{prefix} {name}")
        for prefix in ("under", "under the terms of")
    ]
