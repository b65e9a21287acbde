"""Exact quantiles for groups of any size.

Spark's exact `percentile` holds all of a group's values in one task's memory. This module sorts
groups instead, which can spill to disk. For a skewed group, per-block counts identify the block
containing a target rank, and only that block is shuffled and sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.operators.blocks import (
    BLOCK_COL,
    BlockedSeries,
    build_blocked_series,
    drop_block_columns,
)
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.joins import lookup_join
from quotelake.sources.scratch import materialize

# Maps a group's size to a 1-based target rank in ascending order.
RankFunction = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return the nearest-rank function for a percentile: ceil(percent * size / 100)."""
    return lambda size: F.ceil(size * percent / 100)


_MIDDLE_RANKS = {
    "lower": percentile_rank(50),
    "upper": lambda size: F.floor(size / 2) + 1,
}


def get_values_at_ranks(
    series: BlockedSeries, ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return the value at each of `ranks` for every key.

    `series` must be ordered by a non-null value column and then by an id that is unique per key,
    so that even long runs of equal values can be split into blocks.
    """
    value_col = series.order[0]
    size, offset = F.col("_size"), F.col("_before")
    contains_rank = [
        (rank_fn(size) - offset).between(1, F.col("_in_block"))
        for rank_fn in ranks.values()
    ]
    with_offsets_df = series.with_block_facts(
        series.rows, _compute_block_offsets(series)
    )
    pruned_series = replace(
        series, rows=with_offsets_df.filter(reduce(or_, contains_rank, size.isNull()))
    )

    ordered_window = series.within_block().orderBy(value_col)
    ranked_df = pruned_series.rows_for_windows().withColumns(
        {
            "_rank": F.zeroifnull(offset) + F.row_number().over(ordered_window),
            "_size": F.coalesce(
                size, F.count("*").over(_unbounded_window(ordered_window))
            ),
        }
    )
    agg_exprs = [
        F.max(_value_at_rank(rank_fn, value_col)).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return ranked_df.groupBy(*series.keys).agg(*agg_exprs)


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median as `output_col`, averaging the middle one or two non-null values.

    `id_col` must be unique within each group.
    """
    values_df = df.select(*keys, value_col, id_col).dropna(subset=[value_col])
    middle_df = get_values_at_ranks(
        build_blocked_series(values_df, keys, [value_col, id_col]), _MIDDLE_RANKS
    )
    return middle_df.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias(output_col)
    )


def with_median_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add the group's `n_values`, `median` and `mad`, and each row's `deviation` from the median.

    `mad` is the median absolute deviation. For groups that fit in one block, all four columns are
    computed in a single shuffle. Rows are deduplicated, and `value_col` must not be null.
    """
    series = build_blocked_series(df, keys, [value_col, id_col], once_per=id_col)
    deviation = F.abs(F.col(value_col) - F.col("median"))

    window = series.within_block()
    unskewed_df = _with_median(
        series.uncrowded().rows_for_windows(), window, value_col, "median"
    )
    unskewed_df = _with_median(
        unskewed_df.withColumn("deviation", deviation), window, "deviation", "mad"
    )
    unskewed_df = drop_block_columns(
        unskewed_df.withColumnRenamed("_size", "n_values").drop("_rank")
    )
    if not series.crowded_hashes:
        return unskewed_df

    skewed_df = materialize(drop_block_columns(series.crowded().rows_for_counting()))
    counts_df = skewed_df.groupBy(*keys).agg(F.count("*").alias("n_values"))
    medians_df = compute_exact_median(
        skewed_df, keys, value_col, id_col, "median"
    ).join(counts_df, list(keys))
    skewed_df = lookup_join(skewed_df, medians_df, keys).withColumn(
        "deviation", deviation
    )
    skewed_df = lookup_join(
        skewed_df,
        compute_exact_median(skewed_df, keys, "deviation", id_col, "mad"),
        keys,
    )
    return unskewed_df.unionByName(skewed_df)


def _compute_block_offsets(series: BlockedSeries) -> DataFrame:
    """Return the row count, starting offset and key total for each block of a skewed key."""
    block_keys = [*series.keys, BLOCK_COL]
    df = series.crowded().rows
    n_rows = F.count("*")
    if series.copies_by:
        df = count_distinct_by_id_range(df, block_keys, series.copies_by)
        n_rows = F.sum("count")
    key_window = Window.partitionBy(*series.keys)
    return df.groupBy(*block_keys).agg(
        n_rows.alias("_in_block"),
        (F.sum(n_rows).over(key_window.orderBy(BLOCK_COL)) - n_rows).alias("_before"),
        F.sum(n_rows).over(key_window).alias("_size"),
    )


def _with_median(
    df: DataFrame, window: WindowSpec, value_col: str, output_col: str
) -> DataFrame:
    ordered_window = window.orderBy(value_col)
    ranked_df = df.withColumns(
        {
            "_rank": F.row_number().over(ordered_window),
            "_size": F.count("*").over(_unbounded_window(ordered_window)),
        }
    )
    lower, upper = (
        F.max(_value_at_rank(rank_fn, value_col)).over(window)
        for rank_fn in _MIDDLE_RANKS.values()
    )
    return ranked_df.withColumn(output_col, (lower + upper) / 2)


def _value_at_rank(rank_fn: RankFunction, value_col: str) -> Column:
    return F.when(F.col("_rank") == rank_fn(F.col("_size")), F.col(value_col))


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    """Frame the whole partition, keeping the order so Spark can share one pass with a ranking."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
