"""Training sequence packing using bounded-space best fit (Csirik and Johnson, 2001).

Each partition tokenizes its documents as a stream and keeps a fixed number of windows (bins) open.
A document is assigned to the best-fitting window; if none fits, the fullest window is emitted.
Only windows that remain underfilled at the end are shuffled, so that they can be merged.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count, groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.documents import (
    WorkerCache,
    doc_id,
    iter_batch_slices,
    to_utf8_bytes,
)
from quotelake.llm.tokenizing import ID_BYTES, Encoder, pack_ids
from quotelake.sources.scratch import create_scratch_folder

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
# A sequence id is the partition id followed by a per-partition counter of this many bits. Merged
# sequences use the merge group id instead, with counters in the upper half of the range.
_NUMBER_BITS = 32
_FIRST_MERGED_NUMBER = 2**31
_PARTITIONS_PER_MERGE = 8
_SEQUENCES_PER_BATCH = 256
_TEXT_BYTES_PER_BATCH = 8 << 20
# These rows are large, and Spark reads thousands per batch, so cap batches with small row groups.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and bin-packing limits.

    A window that would be emitted with more than `max_padding` free slots is first filled with the
    start of the current document. This bounds padding regardless of document lengths.
    """

    max_tokens: int = 4096
    open_windows: int = 128
    max_padding: int = 32
    end_id: int = 2
    pad_id: int = 0

    def __post_init__(self):
        if self.open_windows < 1 or not 0 <= self.max_padding < self.max_tokens:
            raise ValueError("needs an open window, and 0 <= max_padding < max_tokens")

    @property
    def min_tokens(self) -> int:
        """The minimum token count for a window to be considered filled."""
        return self.max_tokens - self.max_padding


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes | memoryview

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        head = self._replace(length=length, ids=self.ids[: length * ID_BYTES])
        rest = self.ids[length * ID_BYTES :]
        return head, self._replace(
            start=self.start + length, length=self.length - length, ids=rest
        )


_Window = list[_Piece]


def pack_documents(
    documents: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `token_ids` and ordered `pieces`.

    Each document is encoded as its token ids followed by `end_id`, and every token belongs to
    exactly one piece. A piece covers `length` of the `doc_tokens` tokens of `doc_id`, beginning at
    `start` in the document and at `offset` in the sequence. `token_ids` are little-endian 32-bit
    integers, padded to `max_tokens` unless `n_tokens` is a power of two. At most one sequence per 8
    input partitions has fewer than `min_tokens` tokens. Sequence ids are unique but not
    consecutive, and which documents share a sequence depends on the partitioning.

    Null and empty texts are encoded as just `end_id`. Texts longer than a sequence are split. All
    rows are packed, including those with null or duplicate ids. Other columns are ignored, and
    empty input returns no rows. `tokenizer_file` is read on the driver.
    """
    spark = documents.sparkSession
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    encoder = WorkerCache(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def to_batches(
        windows: Iterator[_Window], first_id: int
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _as_row(*id_and_window, config)
            for id_and_window in zip(count(first_id), windows)
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_batches(batches, encoder.get(), config.end_id)
        windows = _pack_best_fit(pieces, config, config.open_windows)
        return to_batches(windows, TaskContext.get().partitionId() << _NUMBER_BITS)

    def merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for group_id, group_rows in groupby(rows, lambda row: row.pop("merge_no")):
            windows = _merged((_Piece(**row) for row in group_rows), config)
            yield from to_batches(
                windows, (group_id << _NUMBER_BITS) + _FIRST_MERGED_NUMBER
            )

    packed = (
        documents.select(doc_id(), to_utf8_bytes().alias("text"))
        .mapInArrow(pack_partition, schema)
        .withColumn("is_filled", F.col("n_tokens") >= config.min_tokens)
    )
    folder = create_scratch_folder(spark, "sequences")
    writer = packed.write.partitionBy("is_filled").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(folder, mode="append", compression="zstd")
    staged = spark.read.schema(packed.schema).parquet(folder)
    filled = staged.where("is_filled").drop("is_filled")
    leftovers = staged.where("NOT is_filled")
    return filled.unionByName(
        _repartition_leftovers(leftovers).mapInArrow(merge_leftovers, schema)
    )


def piece_ids(piece: Column) -> Column:
    """Return the slice of a sequence's `token_ids` that belongs to `piece`."""
    start, length = (
        ID_BYTES * piece[field].cast("int") for field in ("offset", "length")
    )
    return F.col("token_ids").substr(start + 1, length)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Piece]:
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            for document_id, encoded in zip(
                batch["doc_id"][chunk], encoder.encode(batch["text"][chunk])
            ):
                ids = memoryview(encoded.as_py() + pack_ids([end_id]))
                yield _Piece(
                    document_id.as_py(),
                    0,
                    len(ids) // ID_BYTES,
                    len(ids) // ID_BYTES,
                    ids,
                )
            pa.default_memory_pool().release_unused()


def _repartition_leftovers(leftovers: DataFrame) -> DataFrame:
    """Repartition pieces into merge groups, each covering a bounded number of input partitions."""
    group_id = F.floor(
        F.shiftright("sequence_id", _NUMBER_BITS) / _PARTITIONS_PER_MERGE
    )
    pieces = F.transform(
        "pieces", lambda piece: piece.withField("ids", piece_ids(piece))
    )
    return (
        leftovers.select(group_id.alias("merge_no"), "sequence_id", F.inline(pieces))
        .repartition("merge_no")
        .sortWithinPartitions("merge_no", F.desc("length"), "sequence_id", "offset")
        .select("merge_no", *_Piece._fields)
    )


def _pack_best_fit(
    pieces: Iterable[_Piece], config: PackingConfig, max_open: int
) -> Iterator[_Window]:
    """Pack pieces by best fit, yielding windows as they fill up and then any that remain open."""
    open_windows: list[tuple[int, _Window]] = []
    by_free_slots = itemgetter(0)
    for piece in pieces:
        while piece.length:
            best_index = bisect_left(open_windows, piece.length, key=by_free_slots)
            if best_index < len(open_windows):
                free_slots, window = open_windows.pop(best_index)
            elif len(open_windows) < max_open or piece.length >= config.max_tokens:
                free_slots, window = config.max_tokens, []
            else:
                free_slots, window = open_windows.pop(0)
                if free_slots <= config.max_padding:
                    yield window
                    continue
            head, piece = piece.cut(min(free_slots, piece.length))
            window.append(head)
            if head.length == free_slots:
                yield window
            else:
                insort(
                    open_windows, (free_slots - head.length, window), key=by_free_slots
                )
    yield from (window for _, window in open_windows)


def _merged(pieces: Iterable[_Piece], config: PackingConfig) -> Iterator[_Window]:
    """Repack by best fit, then combine the remaining underfilled windows sequentially."""
    remaining_pieces = []
    for window in _pack_best_fit(
        pieces, config, _PARTITIONS_PER_MERGE * config.open_windows
    ):
        if sum(piece.length for piece in window) >= config.min_tokens:
            yield window
        else:
            remaining_pieces += window
    yield from _pack_best_fit(remaining_pieces, config, 1)


def _as_row(sequence_id: int, window: _Window, config: PackingConfig) -> dict:
    *offsets, n_tokens = accumulate((piece.length for piece in window), initial=0)
    n_pads = 0 if n_tokens.bit_count() == 1 else config.max_tokens - n_tokens
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": b"".join(piece.ids for piece in window)
        + pack_ids([config.pad_id]) * n_pads,
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ],
    }
