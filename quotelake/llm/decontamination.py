"""Detect benchmark items in documents to keep test data out of the training set.

An item-length window slides over each document one word at a time, and each window gets a weighted
SimHash fingerprint. An index of the items' rarest shingles retrieves every candidate item; if the
rule sets a radius, multi-index Hamming search is used instead. Candidates are verified by exact
weighted shingle similarity. Windows with too few benchmark shingles to pass verification are
pruned, with no loss of recall.

Documents are never shuffled. The benchmark is broadcast in size-bounded blocks, each requiring one
pass over the documents; a block holds two million words of items and their parts. The weights of
all shared shingles are broadcast with every block, since a window may contain any of them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.benchmark_index import FULL_WEIGHT, BenchmarkIndex, LeakRule
from quotelake.llm.documents import WorkerCache, doc_id, per_text
from quotelake.llm.terms import split_words
from quotelake.operators.joins import lookup_join
from quotelake.sources.scratch import materialize

BLOCK_SHINGLES = 2_000_000

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, is_whole: boolean, "
    "start: int, end: int, distance: int, similarity: double>>"
)
# Items are hashed into this many buckets, which are then packed into blocks by size.
_N_BUCKETS = 2**16
_SENTENCE_BREAK = r"\n|(?<=[.!?]) "


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document and matching `benchmark` item (`item_id`, `text`).

    Each row has `doc_id`, `item_id`, `is_whole` (false for a line or sentence match), and the
    `start`, `end`, Hamming `distance` and `similarity` of the best window. Whole-item matches rank
    first, then higher similarity, then earlier position. Matching ignores a document's case,
    punctuation and line breaks. A document shorter than an item is treated as a single window; long
    documents are searched in full.

    On either side, null texts and texts shorter than one shingle never match. Duplicate documents
    are reported separately, duplicate items are reported once, and null or reused IDs get no
    special handling. Extra columns are ignored. The result is empty if either input is empty.
    """
    leak_cols = list(_iter_leak_columns(benchmark, rule, block_shingles)) or [
        F.lit(None).cast(_LEAKS_SCHEMA)
    ]
    leak_dfs = (documents.select(doc_id(), F.inline(leaks)) for leaks in leak_cols)
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Drop the rows of `documents` that `find_leaks` would flag, preserving all columns."""
    for block_idx, leaks in enumerate(
        _iter_leak_columns(benchmark, rule, block_shingles)
    ):
        # Materialize between blocks so a task never holds two indexes in memory.
        documents = (materialize(documents) if block_idx else documents).filter(
            F.size(leaks) == 0
        )
    return documents


def _iter_leak_columns(
    benchmark: DataFrame, rule: LeakRule, block_shingles: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, containing that block's leaks found in `text`."""

    def hash_shingles(texts: list[bytes]) -> list[np.ndarray]:
        shingles = split_words(texts).ngrams(rule.shingle_words)
        return shingles.split(shingles.hashes.view(np.int64))

    item_id = F.col("item_id").cast("bigint").alias("item_id")
    item_key = F.xxhash64(item_id, "text")
    text_hash = F.xxhash64("text")
    parts = benchmark.select(
        item_id,
        item_key.alias("item_key"),
        text_hash.alias("text_hash"),
        F.inline(_split_item_parts(rule)),
    )
    shingled = parts.withColumn("shingles", per_text(hash_shingles, "array<bigint>"))
    items = materialize(
        _filter_searchable_parts(materialize(shingled.drop("text")), rule)
    )

    bucket = F.pmod("item_key", _N_BUCKETS)
    bucket_sizes = dict(items.groupBy(bucket).agg(F.sum(F.size("shingles"))).collect())
    weights = _common_shingles(items.filter("is_whole")).toArrow()
    for first_bucket, last_bucket in _group_buckets_into_blocks(
        bucket_sizes, block_shingles
    ):
        block = items.filter(bucket.between(first_bucket, last_bucket)).toArrow()
        yield _build_leak_column(benchmark.sparkSession, block, weights, rule)


def _group_buckets_into_blocks(
    sizes: dict[int, int], max_size: int
) -> list[tuple[int, int]]:
    """Pack buckets into ranges totalling at most `max_size`. An oversized bucket gets its own."""
    blocks, remaining = [], 0
    for bucket, size in sorted(sizes.items()):
        if size > remaining:
            blocks.append((bucket, bucket))
            remaining = max_size
        blocks[-1], remaining = (blocks[-1][0], bucket), remaining - size
    return blocks


def _split_item_parts(rule: LeakRule) -> Column:
    """Split an item into its full `text`, lines and sentences, each with a `min_words` cutoff."""

    def to_parts(texts: Column, min_words: int, is_whole: bool = False) -> Column:
        fields = F.lit(min_words).alias("min_words"), F.lit(is_whole).alias("is_whole")
        return F.transform(texts, lambda text: F.struct(text.alias("text"), *fields))

    whole = F.array("text")
    return F.concat(
        to_parts(whole, 0, is_whole=True),
        to_parts(F.array_except(F.split("text", "\n"), whole), rule.min_line_words),
        to_parts(
            F.array_except(F.split("text", _SENTENCE_BREAK), whole),
            rule.min_sentence_words,
        ),
    )


def _filter_searchable_parts(parts: DataFrame, rule: LeakRule) -> DataFrame:
    """Return distinct whole items, plus excerpts that are long enough and unique to one item."""
    n_words = F.size("shingles") + rule.shingle_words - 1
    is_long_enough = (F.size("shingles") > 0) & (n_words >= F.col("min_words"))
    parts = parts.filter(is_long_enough).drop("min_words")
    excerpts = parts.filter("NOT is_whole")
    counts = excerpts.groupBy("shingles").agg(
        F.count_distinct("text_hash").alias("n_items")
    )
    unique_excerpts = lookup_join(
        excerpts, counts.filter("n_items > 1"), ["shingles"], "left_anti"
    )
    return (
        parts.filter("is_whole")
        .unionByName(unique_excerpts)
        .drop("text_hash")
        .distinct()
    )


def _common_shingles(items: DataFrame) -> DataFrame:
    """Down-weight shingles shared by multiple items, so boilerplate is not flagged as a leak."""
    n_items = F.col("count")
    weight = F.greatest(F.lit(1), FULL_WEIGHT - 2 * (F.length(F.bin(n_items)) - 1))
    return (
        items.select(F.explode(F.array_distinct("shingles")).alias("hash"))
        .groupBy("hash")
        .count()
        .filter(n_items > 1)
        .select("hash", weight.alias("weight"))
    )


def _build_leak_column(
    spark: SparkSession, items: pa.Table, weights: pa.Table, rule: LeakRule
) -> Column:
    index = WorkerCache(spark, partial(BenchmarkIndex, rule=rule), items, weights)
    return per_text(lambda texts: index.get().leaks(texts), _LEAKS_SCHEMA)
