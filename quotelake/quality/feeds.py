"""Tick feed health per provider: frozen prices, late arrivals and tick counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import QUARTER_HOUR, seconds_between, snapshot_date
from quotelake.layers.ticks import TICK_ORDER, has_event_time, usable_ticks
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.quantiles import percentile_rank, get_values_at_ranks
from quotelake.operators.running import running_max, with_running_aggregates
from quotelake.operators.runs import find_equal_value_runs

_FEED_KEYS = ["asset", "source"]


def find_frozen_runs(ticks: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Find runs of at least `min_ticks` consecutive identical prices per asset and provider."""
    feed_series = build_blocked_series(
        usable_ticks(ticks, "source"), _FEED_KEYS, TICK_ORDER, once_per="tick_id"
    )
    return find_equal_value_runs(feed_series, "price", min_ticks).select(
        F.col("first.tick_id").alias("first_tick_id"),
        *_FEED_KEYS,
        F.col("first.exact_time").alias("run_start"),
        F.col("last.exact_time").alias("run_end"),
        "price",
        F.col("length").alias("n_ticks"),
    )


def profile_arrival_lag(
    ticks: DataFrame, late_after: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute arrival lag statistics and out-of-order counts per provider and arrival date.

    The percentiles are exact. They indicate the watermark delay a stream needs for each provider.
    """
    timestamped_ticks = ticks.filter(has_event_time()).select(
        *_FEED_KEYS, "received_at", *TICK_ORDER
    )
    ticks_with_lag = timestamped_ticks.withColumns(
        {
            "received_date": snapshot_date("received_at"),
            "lag": seconds_between("exact_time", "received_at"),
        }
    )
    group_keys = ["source", "received_date"]
    ranks = {"p50_lag": percentile_rank(50), "p99_lag": percentile_rank(99)}
    by_lag = build_blocked_series(
        ticks_with_lag, group_keys, ["lag", "tick_id"], once_per="tick_id"
    )
    percentiles = get_values_at_ranks(by_lag, ranks)

    # Break ties by event time so that ticks arriving together do not count as out of order.
    by_arrival = build_blocked_series(
        ticks_with_lag, _FEED_KEYS, ["received_at", *TICK_ORDER], once_per="tick_id"
    )
    arrivals = with_running_aggregates(
        by_arrival, newest_seen=running_max("exact_time")
    )
    lag = F.col("lag")
    counts = arrivals.groupBy(*group_keys).agg(
        F.count("*").alias("n_ticks"),
        F.count_if(lag < 0).alias("n_early"),
        F.count_if(lag > late_after.total_seconds()).alias("n_late"),
        F.max(lag).alias("max_lag"),
        F.count_if(F.col("newest_seen") > F.col("exact_time")).alias("n_out_of_order"),
    )
    return counts.join(percentiles, group_keys).select(
        *group_keys, "n_ticks", "n_early", "n_late", *ranks, "max_lag", "n_out_of_order"
    )
