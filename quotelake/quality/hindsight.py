"""Retrospective checks of dashboard data: staleness, restated closes and settling times."""

from collections.abc import Mapping
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import pct_change
from quotelake.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    WEEK,
    floor_time,
    seconds_between,
    shift,
    snapshot_date,
)
from quotelake.layers.revisions import REVISION_ORDER, get_latest_revisions
from quotelake.layers.ticks import TICK_ORDER, is_valid_tick
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.intervals import split_at_midnight
from quotelake.operators.joins import split_by_bloom_filter
from quotelake.operators.running import (
    with_lag_lead_in_blocks,
    running_max,
    with_running_aggregates_in_blocks,
)
from quotelake.sources.scratch import materialize

SETTLING_PERIODS = MappingProxyType({"1h": HOUR, "24h": DAY, "7d": WEEK})


def compute_staleness(
    snapshots: DataFrame, max_age: timedelta = 2 * QUARTER_HOUR
) -> DataFrame:
    """Compute, per day, how long the latest stored snapshot exceeded `max_age` and its peak age.

    `snapshots` must have `exact_time` and `stored_at` columns. An out-of-order snapshot does not
    improve freshness, and event time is capped at `stored_at` to handle clock skew. The report
    covers the period between the first and last arrival.
    """
    event_time = F.max(F.least("exact_time", "stored_at")).alias("taken")
    arrivals = materialize(snapshots.groupBy("stored_at").agg(event_time))
    series = build_blocked_series(arrivals, [], ["stored_at"])
    latest_event_times = with_running_aggregates_in_blocks(
        series, {"newest": running_max("taken")}
    )
    arrival_intervals = with_lag_lead_in_blocks(
        series, latest_event_times, {"landing": "stored_at"}
    )
    stale_seconds = seconds_between(
        F.greatest("stored_at", shift("newest", max_age)), "next_landing"
    )
    return (
        split_at_midnight(arrival_intervals, "stored_at", "next_landing")
        .groupBy(snapshot_date("stored_at").alias("date_jour"))
        .agg(
            F.sum(F.greatest(stale_seconds, F.lit(0.0))).alias("stale_seconds"),
            F.max(seconds_between("newest", "next_landing")).alias("max_age_seconds"),
        )
    )


def find_restated_closes(versions: DataFrame) -> DataFrame:
    """Find the asset-days whose close as of the end of the day differs from the current value.

    `versions` is the output of `build_version_history`. Either close is null if there was no
    usable quote at that point in time.
    """
    midnight = shift(floor_time("exact_time", DAY), DAY)
    valid_to = F.col("valid_to")
    valid_at_midnight = (F.col("valid_from") <= midnight) & (
        valid_to.isNull() | (valid_to > midnight)
    )

    def get_close_price(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct(*TICK_ORDER, "price")))["price"]

    return (
        versions.filter(is_valid_tick())
        .groupBy("asset", snapshot_date("exact_time").alias("date_jour"))
        .agg(
            get_close_price(valid_at_midnight).alias("midnight_close"),
            get_close_price(valid_to.isNull()).alias("final_close"),
        )
        .filter(~F.col("midnight_close").eqNullSafe(F.col("final_close")))
        .withColumn("error_pct", pct_change("final_close", "midnight_close"))
    )


def compute_settling_times(
    ticks: DataFrame,
    revisions: DataFrame,
    periods: Mapping[str, timedelta] = SETTLING_PERIODS,
) -> DataFrame:
    """Count each provider's revised ticks, and those last revised after each of `periods`.

    Periods are measured from the tick's arrival. The result indicates how long to delay publishing
    a figure to avoid restating it. Revisions of unknown ticks are excluded.
    """
    _, candidate_ticks = split_by_bloom_filter(ticks, revisions, ["tick_id"])
    arrivals = candidate_ticks.select("tick_id", "source", "received_at").distinct()
    latest_revisions = get_latest_revisions(
        revisions.select("tick_id", *REVISION_ORDER, "is_delete")
    )
    delay = seconds_between("received_at", "revised_at")
    unsettled_counts = [
        F.count_if(delay > period.total_seconds()).alias(f"n_unsettled_{name}")
        for name, period in periods.items()
    ]
    return (
        arrivals.join(latest_revisions, "tick_id")
        .unionByName(
            count_distinct_by_id_range(ticks, ["source"], "tick_id"),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("count").alias("n_ticks"),
            F.count("revision_id").alias("n_revised"),
            F.count_if("is_delete").alias("n_withdrawn"),
            *unsettled_counts,
            F.max(delay).alias("max_delay_seconds"),
        )
    )
