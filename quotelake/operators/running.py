"""Skew-resistant window functions over series of any length.

Results match a window partitioned by key. Each row combines a window over its own block with
aggregates of the key's other blocks, so no window partition holds more than one block of rows.
"""

from collections.abc import Callable, Mapping, Sequence
from enum import Flag, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName
from quotelake.operators.blocks import BLOCK_COL, BlockedSeries, drop_block_columns


class WindowFrame(Flag):
    """The rows of a key that an aggregate covers. Always includes ties with the current row."""

    SO_FAR = auto()
    FROM_HERE = auto()
    OVERALL = SO_FAR | FROM_HERE


class RunningAggregate(NamedTuple):
    """An aggregate of `value` that skips nulls and whose partial results can be combined."""

    value: ColumnOrName
    reach: WindowFrame
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]
    ignores_copies: bool


def running_max(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Build a running maximum. A struct starting with the order columns yields the latest row."""
    return RunningAggregate(value, frame, F.max, F.greatest, ignores_copies=True)


def running_min(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(value, frame, F.min, F.least, ignores_copies=True)


def total(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Build a running sum, which is 0 if the frame has no non-null values."""
    return RunningAggregate(value, frame, F.sum, _null_safe_add, ignores_copies=False)


def running_count(frame: WindowFrame = WindowFrame.SO_FAR) -> RunningAggregate:
    """Build a running row count."""
    return total(F.lit(1), frame)


def with_running_aggregates(
    series: BlockedSeries, **aggregates: RunningAggregate
) -> DataFrame:
    """Return the rows of `series` with a column added for each aggregate."""
    return drop_block_columns(with_running_aggregates_in_blocks(series, aggregates))


def with_running_aggregates_in_blocks(
    series: BlockedSeries, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Like `with_running_aggregates`, but keep block columns for further `within_block` windows."""
    in_block_cols = {
        f"_own_{name}": agg.aggregate(agg.value).over(
            _ordered_window(series.within_block(), series.order, agg.reach)
        )
        for name, agg in aggregates.items()
    }
    combined_cols = {
        name: agg.combine(name, F.when(~series.is_tied(), F.col(f"_own_{name}")))
        for name, agg in aggregates.items()
    }
    windowed_df = series.rows_for_windows().withColumns(in_block_cols)
    joined_df = series.with_block_facts(
        windowed_df, _compute_block_carryover(series, aggregates)
    )
    return joined_df.withColumns(combined_cols).drop(*in_block_cols)


def with_lag_lead(series: BlockedSeries, **values: ColumnOrName) -> DataFrame:
    """Add `previous_<name>` and `next_<name>`, null on a key's first and last row respectively.

    The ordering must have no ties, and each value must increase monotonically with it, as a struct
    starting with the order columns does.
    """
    return drop_block_columns(
        with_lag_lead_in_blocks(series, series.rows_for_windows(), values)
    )


def with_lag_lead_in_blocks(
    series: BlockedSeries, df: DataFrame, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Like `with_lag_lead`, for a `df` of series rows that already has other window columns."""
    row_window = series.within_block().orderBy(*series.order)
    block_window = Window.partitionBy(*series.keys).orderBy(BLOCK_COL)
    in_block_cols, cross_block_cols = {}, []
    for name, value in values.items():
        for direction, offset_func, boundary_agg in (
            ("previous", F.lag, F.max),
            ("next", F.lead, F.min),
        ):
            in_block_cols[f"{direction}_{name}"] = offset_func(value).over(row_window)
            cross_block_cols.append(
                offset_func(boundary_agg(value))
                .over(block_window)
                .alias(f"_{direction}_{name}")
            )
    boundaries_df = (
        series.crowded().rows.groupBy(*series.keys, BLOCK_COL).agg(*cross_block_cols)
    )
    return (
        series.with_block_facts(df.withColumns(in_block_cols), boundaries_df)
        .withColumns({name: F.coalesce(name, f"_{name}") for name in in_block_cols})
        .drop(*[f"_{name}" for name in in_block_cols])
    )


def _compute_block_carryover(
    series: BlockedSeries, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the partial aggregates shared by all rows in each block of a hot key."""
    hot_series = series.crowded()
    key_window = Window.partitionBy(*series.keys)
    carryover_cols = []
    for name, agg in aggregates.items():
        block_agg = agg.aggregate(agg.value)
        carryover = F.when(series.is_tied(), block_agg)
        for direction in agg.reach:
            other_blocks = _ordered_window(
                key_window, [BLOCK_COL], direction
            ).rowsBetween(Window.unboundedPreceding, -1)
            carryover = agg.combine(
                carryover, agg.aggregate(block_agg).over(other_blocks)
            )
        carryover_cols.append(carryover.alias(name))
    ignores_duplicates = all(agg.ignores_copies for agg in aggregates.values())
    hot_df = hot_series.rows if ignores_duplicates else hot_series.rows_for_counting()
    return hot_df.groupBy(*series.keys, BLOCK_COL).agg(*carryover_cols)


def _ordered_window(
    window: WindowSpec, order_cols: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    if frame is WindowFrame.OVERALL:
        return window
    # Sort descending to cover following rows: Spark updates a growing frame incrementally, but
    # recomputes a shrinking frame for every row.
    return window.orderBy(
        *(order_cols if frame is WindowFrame.SO_FAR else map(F.desc, order_cols))
    )


def _null_safe_add(one: ColumnOrName, other: ColumnOrName) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)
