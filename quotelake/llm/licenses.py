"""Detect licences in documents using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so templates are compared with passages:

    dice = 2 * shared bigrams / (passage bigrams + template bigrams)

To reach a threshold `d`, each side must be at least `d / (2 - d)` times the size of the other. This
bound selects the few candidate regions with a high enough density of template bigrams, and prunes
templates that are too large for each region. The scan is exact and requires no shuffle.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.documents import WorkerCache, doc_id, per_text
from quotelake.llm.license_templates import Template, common_templates
from quotelake.llm.terms import Terms, in_dense_span, split_words

MAX_TEMPLATE_BYTES = 16 << 20

_FINDINGS_SCHEMA = "array<struct<license: string, dice: double, start: int, end: int>>"
# British spellings are normalised to their American equivalents before matching.
_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "authorised": "authorized",
}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = 0.85,
) -> DataFrame:
    """Return `doc_id`, the top-ranked `license`, its `dice` score and all `findings` for each row.

    Each finding has a `license`, a `dice` score, and `start` and `end` offsets in code points.
    Matching ignores case, punctuation, comment markers, line breaks and British spelling; every
    occurrence of a repeated bigram counts. Among overlapping passages, the one with the highest
    support (shared bigrams minus unshared bigrams) is reported. Ties are broken by `dice`, position
    and name. `templates` defaults to `common_templates()` and is limited to 16 MB in total;
    single-word templates never match.

    Texts with no match, including null and empty texts, get a null `license` and no findings. Long
    texts are scanned in full, and null or duplicate IDs get no special handling. Extra columns are
    ignored, and empty input produces empty output.
    """
    templates = common_templates() if templates is None else templates
    names = [name for name, _ in templates]
    texts = [text.encode() for _, text in templates]
    if sum(map(len, texts)) > MAX_TEMPLATE_BYTES or not 0 < min_dice <= 1:
        raise ValueError("needs at most 16 MB of templates, and 0 < min_dice <= 1")
    scanner = WorkerCache(documents.sparkSession, _Scanner, names, texts, min_dice)
    findings = per_text(lambda batch: scanner.get().scan(batch), _FINDINGS_SCHEMA)
    best = F.get("findings", 0)
    return documents.select(doc_id(), findings.alias("findings")).select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "findings",
    )


class _CompiledTemplate(NamedTuple):
    size: int
    license: str
    bigrams: Counter


class _Passage(NamedTuple):
    support: int
    dice: float
    first: int
    last: int
    license: str


class _Scanner:
    def __init__(self, names: list[str], texts: list[bytes], min_dice: float):
        bigrams = _bigrams(texts)
        templates = [
            _CompiledTemplate(len(hashes), name, Counter(hashes.tolist()))
            for name, hashes in zip(names, bigrams.split(bigrams.hashes))
            if len(hashes)
        ]
        self._wordings = sorted(templates, key=lambda template: template.size)
        self._known = pd.Index(np.unique(bigrams.hashes))
        self._min_dice = min_dice
        self._min_share = min_dice / (2 - min_dice) * (1 - 1e-9)
        self._min_shared = [
            template.size * self._min_share for template in self._wordings
        ]

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        bigrams = _bigrams(texts)
        passages = []
        for positions in self._stretches(bigrams):
            hashes = bigrams.hashes[positions].tolist()
            n_candidates = bisect_right(self._min_shared, len(positions))
            for template in self._wordings[:n_candidates]:
                passages += self._passages(template, positions, hashes)

        findings = [[] for _ in texts]
        is_covered = np.zeros(len(bigrams), bool)
        for match in sorted(
            passages, key=lambda match: (-match.support, -match.dice, *match[2:])
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                span = bigrams.starts[match.first], bigrams.ends[match.last]
                findings[bigrams.text_no[match.first]].append(
                    (match.license, match.dice, *span)
                )
        return findings

    def _stretches(self, bigrams: Terms) -> Iterator[np.ndarray]:
        """Yield the positions of template bigrams in each candidate region."""
        is_known = self._known.get_indexer(bigrams.hashes) >= 0
        positions = np.flatnonzero(is_known)
        gaps_before = np.cumsum(~in_dense_span(is_known, self._min_share))[positions]
        region_ids = gaps_before + bigrams.text_no[positions]
        _, starts, counts = np.unique(region_ids, return_index=True, return_counts=True)
        is_candidate = counts >= min(self._min_shared, default=0)
        return (
            positions[i : i + n]
            for i, n in zip(starts[is_candidate], counts[is_candidate])
        )

    def _passages(
        self, template: _CompiledTemplate, positions: np.ndarray, hashes: list[int]
    ) -> list[_Passage]:
        """Return the best passage starting at each matching bigram, if it reaches `min_dice`."""
        in_template = list(map(template.bigrams.__contains__, hashes))
        min_shared = template.size * self._min_share
        if sum(in_template) < min_shared:
            return []
        positions = positions[in_template]
        exhausted_starts = _last_exhausted_starts(
            compress(hashes, in_template), template.bigrams
        )
        ends = np.searchsorted(positions, positions + template.size / self._min_share)

        passages = []
        for start in np.flatnonzero(ends - np.arange(len(positions)) >= min_shared):
            shared = np.cumsum(exhausted_starts[start : ends[start]] < start)
            total = (
                positions[start : ends[start]] - positions[start] + 1 + template.size
            )
            best = np.argmax(shared / total)
            if (dice := 2 * shared[best] / total[best]) >= self._min_dice:
                support = 3 * shared[best] - total[best]
                last = positions[start + best]
                passages.append(
                    _Passage(support, dice, positions[start], last, template.license)
                )
        return passages


def _last_exhausted_starts(hashes: Iterable[int], limits: Counter) -> np.ndarray:
    """For each bigram, return the last start from which earlier repeats reach its limit, or -1."""
    positions_by_bigram = defaultdict(list)
    starts = []
    for position, bigram in enumerate(hashes):
        previous = positions_by_bigram[bigram]
        starts.append(
            previous[-limits[bigram]] if len(previous) >= limits[bigram] else -1
        )
        previous.append(position)
    return np.array(starts)


def _bigrams(texts: list[bytes]) -> Terms:
    words = split_words(texts)
    spellings = split_words([" ".join(pair).encode() for pair in _SPELLINGS.items()])
    for british, american in spellings.hashes.reshape(-1, 2):
        words.hashes[words.hashes == british] = american
    return words.ngrams(2)
