"""WARC 1.1 (ISO 28500) record parsing and serialization, and file system access for tasks."""

import re
from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

SIGNATURE = b"WARC/1."
# Terminates WARC headers, HTTP headers and the record itself.
BLANK_LINE = b"\r\n\r\n"

_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}


class Header(NamedTuple):
    """Header `fields` keyed by lowercase name, and the content block's offsets in the record."""

    fields: dict[str, str]
    block_start: int
    block_end: int


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is `None`."""
    field_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_header(content: bytes) -> Header | None:
    """Parse the header at the start of `content`, or return `None` if more bytes are needed.

    Raises `ValueError` if `content` isn't the start of a record.
    """
    if not SIGNATURE.startswith(content[: len(SIGNATURE)]):
        raise ValueError("no WARC signature")
    end = content.find(BLANK_LINE)
    if end < 0:
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", content[:end].decode(errors="replace"))
    pairs = (line.split(":", 1) for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, value in pairs}
    if (
        not _REQUIRED_FIELDS <= fields.keys()
        or not fields["content-length"].isdecimal()
    ):
        raise ValueError("a required field is missing or malformed")
    block_start = end + len(BLANK_LINE)
    return Header(fields, block_start, block_start + int(fields["content-length"]))


def extract_payload(header: Header, record: bytes) -> bytes:
    """Return the raw body if the content block is an HTTP message, otherwise the whole block."""
    block = record[header.block_start : header.block_end]
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(BLANK_LINE)[2] if is_http else block


def base32_sha1(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest that identifies a payload in WARC archives."""
    return b32encode(sha1(payload).digest()).decode()


def resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (local, HDFS, S3 or GCS) to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )
