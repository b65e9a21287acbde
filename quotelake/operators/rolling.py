"""Linear-time rolling aggregates over a trailing time window.

Spark recomputes a sliding frame for every row, which is quadratic on a dense feed. This module
buckets time into periods of the window's length. Each window is then a suffix of one period plus a
prefix of the next, and both are running aggregates (the van Herk/Gil-Werman algorithm). No
subtraction is needed, so min and max work too, and outliers leave no residual rounding error.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import floor_time, period_number, shift
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.running import (
    RunningAggregate,
    WindowFrame,
    running_max,
    running_min,
    total,
    with_running_aggregates,
)


def compute_rolling_summary(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration: timedelta,
) -> DataFrame:
    """Compute each row's rolling `count`, `min`, `max` and `sum` by key over the last `duration`.

    The window start is exclusive and the end inclusive, so rows with equal timestamps share a
    window. The result also includes `id_col`, `keys` and `time_col`. Duplicate rows count once.
    `value_col` must not contain nulls.
    """
    events_df = _build_window_events(df, keys, time_col, id_col, value_col, duration)
    series = build_blocked_series(
        events_df, [*keys, "_period"], [time_col], once_per=id_col
    )
    prefix_aggs = _build_summary_aggregates("_entering", WindowFrame.SO_FAR)
    suffix_aggs = _build_summary_aggregates("_leaving", WindowFrame.FROM_HERE)
    partials_df = with_running_aggregates(
        series, **prefix_aggs, **{f"_{name}": suffix_aggs[name] for name in suffix_aggs}
    )
    combined_cols = [
        agg.combine(name, f"_{name}").alias(name) for name, agg in prefix_aggs.items()
    ]
    return partials_df.filter(F.col("_entering").isNotNull()).select(
        id_col, *keys, time_col, *combined_cols
    )


def _build_window_events(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration: timedelta,
) -> DataFrame:
    """Emit two events per row: `_entering` at its timestamp and `_leaving` just before it expires.

    A value at the exact start of a period expires with that period, so its `_leaving` is null.
    """
    null_value = F.lit(None)
    exit_time = shift(time_col, duration - timedelta.resolution)
    spans_next_period = F.col(time_col) > floor_time(time_col, duration)
    entry_event = F.struct(
        F.col(time_col),
        F.col(value_col).alias("_entering"),
        null_value.alias("_leaving"),
    )
    exit_event = F.struct(
        exit_time.alias(time_col),
        null_value.alias("_entering"),
        F.when(spans_next_period, F.col(value_col)).alias("_leaving"),
    )
    events_df = df.select(*keys, id_col, F.inline(F.array(entry_event, exit_event)))
    return events_df.withColumn("_period", period_number(time_col, duration))


def _build_summary_aggregates(
    value_col: str, frame: WindowFrame
) -> dict[str, RunningAggregate]:
    return {
        "count": total(F.col(value_col).isNotNull().cast("int"), frame),
        "min": running_min(value_col, frame),
        "max": running_max(value_col, frame),
        "sum": total(value_col, frame),
    }
