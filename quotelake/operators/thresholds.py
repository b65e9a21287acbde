"""Find the first event that reaches each threshold, without joining events to thresholds.

Each key's thresholds are indexed by activation time. An event then applies to a prefix of those
indices, which decomposes into a few dyadic ranges, as in a Fenwick tree. Time can be ignored within
a range, so one pass in descending value order resolves all of its thresholds. The complexity is
O((events + thresholds) * log(thresholds)).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    with_running_aggregates_in_blocks,
    total,
    with_running_aggregates,
)
from quotelake.sources.scratch import materialize


def find_first_crossings(
    events_df: DataFrame, thresholds_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each threshold, find the lowest `event` at or after its `time` with at least its `value`.

    Both inputs need `keys`, `time` and `value`, plus an `event` or `threshold` column that is unique
    within a key. Returns `keys`, `threshold` and `event` for the thresholds that were reached.
    """
    combined_df = thresholds_df.unionByName(events_df, allowMissingColumns=True)
    ranges_df = materialize(_index_candidates(combined_df, keys)).select(
        *keys,
        (-F.col("value")).alias("depth"),
        "threshold",
        "event",
        F.inline(_dyadic_ranges())
    )
    descending_series = build_blocked_series(
        ranges_df, [*keys, "bit", "prefix"], ["depth"]
    )
    running_df = with_running_aggregates(descending_series, first=running_min("event"))
    crossed_df = running_df.filter(_is_threshold() & F.col("first").isNotNull())
    return crossed_df.groupBy(*keys, "threshold").agg(F.min("first").alias("event"))


def _is_threshold() -> Column:
    return F.col("threshold").isNotNull()


def _index_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to candidate rows and add each key's running and total threshold counts.

    A threshold is a candidate if any event reaches its value. An event is a candidate if it reaches
    an active threshold and is not dominated, that is, no lower `event` in its block with the same
    active thresholds has an equal or higher value.
    """
    value = F.col("value")
    is_threshold = _is_threshold()
    event_value = F.when(~is_threshold, value)
    series = build_blocked_series(df, keys, ["time"])
    aggregates = {
        "n_open": total(is_threshold.cast("int")),
        "easiest": running_min(F.when(is_threshold, value)),
        "n_thresholds": total(is_threshold.cast("int"), WindowFrame.OVERALL),
        "best": running_max(event_value, WindowFrame.OVERALL),
    }
    is_candidate = F.when(is_threshold, value <= F.col("best")).otherwise(
        value >= F.col("easiest")
    )
    event_window = series.within_block("n_open").orderBy("event")
    preceding_max = F.max(event_value).over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_running_aggregates_in_blocks(series, aggregates)
        .filter(is_candidate)
        .withColumn("is_outdone", preceding_max >= event_value)
        .filter(~F.col("is_outdone").eqNullSafe(True))
        .select(*keys, "value", "threshold", "event", "n_open", "n_thresholds")
    )


def _dyadic_ranges() -> Column:
    """Return a row's dyadic ranges of threshold indices as an array of (`bit`, `prefix`) structs.

    A threshold's zero-based index is less than an event's active threshold count if and only if, at
    the most significant bit where they differ, the threshold has a 0 and the event has a 1.
    """
    index = F.col("n_open") - _is_threshold().cast("int")
    required_bit_value = (~_is_threshold()).cast("int")
    bit_positions = F.sequence(F.lit(0), F.length(F.bin("n_thresholds")) - 1)
    return F.transform(
        F.filter(
            bit_positions, lambda bit: F.bit_get(index, bit) == required_bit_value
        ),
        lambda bit: F.struct(
            bit.alias("bit"),
            F.call_function("shiftright", index, bit + 1).alias("prefix"),
        ),
    )
