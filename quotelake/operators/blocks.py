"""Ordered series whose skewed keys are range-partitioned into blocks of similar size.

A window partitioned by key sends all of a key's rows to one task, as does a window partitioned by
key and hour when the data is bursty. Blocks adapt to the data instead: a sample identifies the
skewed keys and their block boundaries. Other keys are not split. Boundaries affect only load
balancing, never results.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotelake.functions.columns import prevent_inlining, quote_name
from quotelake.session import MIN_BLOCK_ROWS, SHUFFLE_PARTITIONS

BLOCK_COL = "_block"
MAX_BOUNDARIES = 100_000

_BOUNDARIES_PER_PARTITION = 4
_BLOCK_BYTES = 32 * 1024 * 1024
_SAMPLES_PER_BOUNDARY = 16
_SALT_COL = "_salt"
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A sort key consists of the key hash, the order column values and a side marker. Rows sort at
# their values, while a boundary sorts immediately before or after them.
_SortKey = dict[str, Any]
_KEY_HASH, _SIDE = "_key_hash", "_side"
_BEFORE, _AT, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class BlockedSeries:
    """Rows tagged with `BLOCK_COL`, a block id that is non-decreasing along `order` within a key.

    A tied block consists of many rows with identical `order` values, which no boundary can split.
    `copies_by` is the id column by which the rows still need to be deduplicated, if any.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    crowded_hashes: frozenset[int]
    tied_blocks: frozenset[int]
    copies_by: str | None

    def crowded(self) -> Self:
        """Filter to skewed keys, which span multiple blocks."""
        return replace(self, rows=self.rows.filter(self._is_crowded()))

    def uncrowded(self) -> Self:
        """Filter to non-skewed keys, which fit in a single block."""
        return replace(
            self, rows=self.rows.filter(~self._is_crowded()), crowded_hashes=frozenset()
        )

    def is_tied(self) -> Column:
        """Return whether each row is in a tied block."""
        return _isin_expr(BLOCK_COL, self.tied_blocks)

    def within_block(self, *extra_keys: str) -> WindowSpec:
        """Return a window partitioned by key and block, with tied blocks salted across tasks."""
        salt_cols = [_SALT_COL] if self.tied_blocks else []
        return Window.partitionBy(*self.keys, BLOCK_COL, *salt_cols, *extra_keys)

    def rows_for_windows(self) -> DataFrame:
        """Return deduplicated rows, reusing the shuffle that `within_block` already requires."""
        if self.copies_by is None:
            return self.rows
        window = self.within_block().orderBy(
            *dict.fromkeys([*self.order, self.copies_by])
        )
        has_previous = F.lag(F.lit(True), default=False).over(window)
        matches_previous_id = (
            F.lag(self.copies_by).over(window).eqNullSafe(F.col(self.copies_by))
        )
        flagged_df = self.rows.withColumn(
            "_is_copy", has_previous & matches_previous_id
        )
        return flagged_df.filter(~F.col("_is_copy")).drop("_is_copy")

    def rows_for_counting(self) -> DataFrame:
        """Return deduplicated rows for use in an aggregation."""
        return self.rows if self.copies_by is None else self.rows.distinct()

    def with_block_facts(self, df: DataFrame, block_stats_df: DataFrame) -> DataFrame:
        """Left join `block_stats_df` (one row per skewed key and block); other keys get nulls.

        Each boundary splits one key, so at most 2 * `MAX_BOUNDARIES` rows are broadcast regardless
        of data size.
        """
        join_key = F.struct(*self.keys, BLOCK_COL)
        block_stats_df = F.broadcast(
            block_stats_df.withColumn("_of", join_key).drop(*self.keys, BLOCK_COL)
        )
        df = df.withColumn("_of", F.when(self._is_crowded(), join_key))
        return df.join(block_stats_df, "_of", "left").drop("_of")

    def _is_crowded(self) -> Column:
        return _isin_expr(_key_hash_sql(self.keys), self.crowded_hashes)


def build_blocked_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    once_per: str | None = None,
) -> BlockedSeries:
    """Build a series per key, ascending by `order_by` (nulls first), splitting up skewed keys.

    If `once_per` is set, rows of a key that share this id are duplicates and count once. `df` is
    read for sampling and again on each use, so it should be a scan rather than a shuffle result.
    """
    key_hash = _key_hash_sql(keys)
    sort_key = F.struct(
        F.expr(key_hash).alias(_KEY_HASH), *order_by, F.lit(_AT).alias(_SIDE)
    )
    boundaries = _sample_boundaries(df, sort_key)
    skewed_hashes = frozenset(boundary[_KEY_HASH] for boundary in boundaries)
    tied_blocks = frozenset(
        block_id
        for block_id, boundary in enumerate(boundaries)
        if boundary[_SIDE] == _AFTER
    )
    if tied_blocks and once_per:
        # Tied rows may be duplicates of a single row, so deduplicate them before they are shuffled.
        df, once_per = df.distinct(), None
    df = _with_block_id(
        df, F.when(_isin_expr(key_hash, skewed_hashes), sort_key), boundaries
    )
    if tied_blocks:
        df = df.withColumn(
            _SALT_COL,
            F.when(_isin_expr(BLOCK_COL, tied_blocks), F.spark_partition_id()),
        )
    return BlockedSeries(df, keys, order_by, skewed_hashes, tied_blocks, once_per)


def drop_block_columns(df: DataFrame) -> DataFrame:
    """Drop the helper columns added by `build_blocked_series`."""
    return df.drop(BLOCK_COL, _SALT_COL)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote_name, keys))})" if keys else "0"


def _isin_expr(sql: str, values: Collection[int]) -> Column:
    """Build a SQL IN predicate; `isin` would pass thousands of values to the JVM one by one."""
    return F.expr(f"{sql} IN ({', '.join(map(str, values))})" if values else "false")


def _sample_boundaries(df: DataFrame, sort_key: Column) -> list[_SortKey]:
    """Return sorted block boundaries, one per `_SAMPLES_PER_BOUNDARY` samples of a key.

    The result is capped at `MAX_BOUNDARIES`.
    """
    spark = df.sparkSession
    # Allow enough blocks for all shuffle partitions, or more if needed to bound the block size.
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    parallelism_target = _BOUNDARIES_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
    max_boundaries = min(
        max(parallelism_target, int(estimated_bytes) // _BLOCK_BYTES), MAX_BOUNDARIES
    )
    fraction = min(_SAMPLES_PER_BOUNDARY / MIN_BLOCK_ROWS.get(spark), 1.0)
    # Keep one row per random bucket to cap the sample size without counting the table first.
    random_key = F.rand(seed=1) * (max_boundaries * _SAMPLES_PER_BOUNDARY)
    sample_df = (
        df.sample(fraction, seed=0)
        .select(sort_key.alias("position"), random_key.alias("lot"))
        .groupBy(F.floor("lot"))
        .agg(F.min_by("position", "lot").alias("position"))
    )
    key_window = Window.partitionBy(f"position.{_KEY_HASH}").orderBy("position")
    boundaries_df = (
        sample_df.withColumn("draw_no", F.row_number().over(key_window))
        .filter(F.col("draw_no") % _SAMPLES_PER_BOUNDARY == 0)
        .orderBy("position")
        .limit(max_boundaries)
        .select(F.to_json("position", _JSON_TIMESTAMP_OPTIONS))
    )
    # A sort key selected more than once has many tied rows, so it gets a boundary on each side.
    return [
        json.loads(sort_key_json) | {_SIDE: side}
        for (sort_key_json,), occurrences in groupby(boundaries_df.collect())
        for side, _ in zip((_BEFORE, _AFTER), occurrences)
    ]


def _with_block_id(
    df: DataFrame, sort_key: Column, boundaries: list[_SortKey]
) -> DataFrame:
    """Add a block id: the number of boundaries below each row's `sort_key`.

    A binary search resolves one bit of the id per step. The boundaries are literals in the query
    plan, so block ids are deterministic across query branches and retries, unlike the partition
    ids from `repartitionByRange`.
    """
    # Cast the sort key to the boundaries' exact type once, to avoid an implicit cast at every step.
    sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
    df = df.withColumns(
        {"_position": sort_key.cast(sort_key_type), BLOCK_COL: F.lit(0)}
    )
    block_id = F.col(BLOCK_COL)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints_json = F.lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)]))
        midpoint = F.get(
            F.from_json(
                midpoints_json, ArrayType(sort_key_type), _JSON_TIMESTAMP_OPTIONS
            ),
            block_id,
        )
        updated_id = 2 * block_id + F.when(midpoint < F.col("_position"), 1).otherwise(
            0
        )
        df = df.withColumn(
            BLOCK_COL, updated_id if bit else prevent_inlining(updated_id)
        )
    return df.drop("_position")
