"""Aggregated and resampled price series for charting and valuation."""

from collections.abc import Mapping
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.measures import pct_change
from quotelake.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    SECOND,
    WEEK,
    floor_time,
    floor_week,
    micros,
    micros_between,
    period_number,
    period_start,
    shift,
    snapshot_date,
)
from quotelake.layers.ticks import TICK_ORDER, last_per_day, snapshots, usable_ticks
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.intervals import split_at_midnight
from quotelake.operators.joins import lookup_join, with_latest_quote
from quotelake.operators.ranking import last_per_key
from quotelake.operators.rolling import compute_rolling_summary
from quotelake.operators.running import with_lag_lead
from quotelake.sources.scratch import materialize

LOOKBACK_PERIODS = MappingProxyType({"1h": HOUR, "24h": DAY, "7d": WEEK})


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build OHLC candles for each asset at `hour`, `day` and `week` grain.

    Ticks are scanned once and aggregated by hour. All three grains are rolled up from those
    aggregates, so they are consistent by construction.
    """
    tick = F.struct(*TICK_ORDER, "price", "vol")
    hourly_candles = count_distinct_by_id_range(
        usable_ticks(ticks, "vol"),
        [floor_time("exact_time", HOUR).alias("hour"), "asset"],
        "tick_id",
        first=F.min(tick),
        last=F.max(tick),
        high=F.max("price"),
        low=F.min("price"),
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_time("hour", DAY),
        "week": floor_week("hour"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_candles.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "asset", "period_start")
        .agg(
            F.min("first")["price"].alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max("last")["price"].alias("close_price"),
            F.max("last")["vol"].alias("close_vol"),
            F.sum("count").alias("n_ticks"),
        )
    )


def compute_lookback_changes(
    ticks: DataFrame, lookbacks: Mapping[str, timedelta] = LOOKBACK_PERIODS
) -> DataFrame:
    """Return each asset's latest price and its percentage change over each lookback period.

    The price as of a lookback cutoff is either a tick from the cutoff date or an earlier day's
    close, so only those rows are considered.
    """
    dated_ticks = usable_ticks(ticks).withColumn(
        "date_jour", snapshot_date("exact_time")
    )
    closes = materialize(last_per_day(dated_ticks, "price"))
    latest = last_per_key(closes, ["asset"], TICK_ORDER).select(
        "asset",
        F.col("exact_time").alias("latest_time"),
        F.col("price").alias("latest_price"),
    )
    cutoffs = {
        name: shift("latest_time", -period) for name, period in lookbacks.items()
    }
    changes = []
    for name, cutoff in cutoffs.items():
        as_of_price = F.max(
            F.when(F.col("exact_time") <= cutoff, F.struct(*TICK_ORDER, "price"))
        )["price"]
        changes.append(
            pct_change(as_of_price, "latest_price").alias(f"pct_change_{name}")
        )

    flagged_closes = closes.withColumn("is_close", F.lit(True))
    quotes = dated_ticks.unionByName(flagged_closes, allowMissingColumns=True)
    is_candidate = F.col("is_close") | F.col("date_jour").isin(
        *map(snapshot_date, cutoffs.values())
    )
    return (
        lookup_join(quotes, latest, ["asset"])
        .filter(is_candidate)
        .groupBy(*latest.columns)
        .agg(*changes)
    )


def forward_fill_snapshots(
    ticks: DataFrame, max_stale: int = 4, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Resample each asset to a fixed `interval`, forward-filling up to `max_stale` slots per gap."""
    slot = F.col("slot")
    slots_stale = F.col("slots_stale")
    n_missing = F.lead(slot).over(Window.partitionBy("asset").orderBy(slot)) - slot - 1
    return (
        snapshots(ticks, interval)
        .withColumn("slot", period_number("slot_start", interval))
        .withColumn(
            "reach", F.least(F.zeroifnull(n_missing), F.lit(max_stale)).cast("int")
        )
        .withColumn("slots_stale", F.explode(F.sequence(F.lit(0), "reach")))
        .withColumn("slot_start", period_start(slot + slots_stale, interval))
        .select("asset", "slot_start", "price", "vol", slots_stale)
    )


def compute_trailing_day_stats(ticks: DataFrame) -> DataFrame:
    """Compute each asset's trailing 24-hour low, high and mean price at every usable tick."""
    rolling_stats = compute_rolling_summary(
        usable_ticks(ticks), ["asset"], "exact_time", "tick_id", "price", DAY
    )
    return rolling_stats.select(
        "tick_id",
        "asset",
        "exact_time",
        F.col("count").alias("n_ticks"),
        F.col("min").alias("low_24h"),
        F.col("max").alias("high_24h"),
        (F.col("sum") / F.col("count")).alias("mean_24h"),
    )


def compute_daily_twap(ticks: DataFrame, max_age: timedelta = HOUR) -> DataFrame:
    """Compute each asset's daily time-weighted average price (TWAP).

    A price is valid until the next tick, for at most `max_age`. Intervals that cross midnight are
    split between the days they cover.
    """
    series = build_blocked_series(
        usable_ticks(ticks), ["asset"], TICK_ORDER, once_per="tick_id"
    )
    end = F.least("next_time", shift("exact_time", max_age))
    intervals = with_lag_lead(series, time="exact_time").withColumn("end", end)
    duration_micros = micros_between("exact_time", "end")
    return (
        split_at_midnight(intervals, "exact_time", "end")
        .groupBy("asset", snapshot_date("exact_time").alias("date_jour"))
        .agg(
            (F.sum(duration_micros) / micros(SECOND)).alias("covered_seconds"),
            (F.sum(F.col("price") * duration_micros) / F.sum(duration_micros)).alias(
                "twap"
            ),
        )
    )


def convert_to_base_asset(
    ticks: DataFrame, base: str, max_age: timedelta = HOUR
) -> DataFrame:
    """Convert other assets' prices to units of `base`, using the `base_price` as of each tick.

    Ticks with no base price within `max_age` are kept, with null base and relative prices.
    """
    is_base = F.col("asset") == base
    series = build_blocked_series(
        usable_ticks(ticks), [], ["exact_time"], once_per="tick_id"
    )
    ticks_with_quote = with_latest_quote(
        series, F.when(is_base, F.struct(*TICK_ORDER, "price")), max_age
    )
    base_price = F.col("quote.price")
    return ticks_with_quote.filter(~is_base).select(
        "tick_id",
        "asset",
        "exact_time",
        base_price.alias("base_price"),
        (F.col("price") / base_price).alias("relative_price"),
    )
