"""Filtering and resampling of the tick feed into regular time series for analytics.

Ticks are ordered by `exact_time`, then `tick_id`. Snapshots and daily series have at most one row
per asset and period, so their size per asset is bounded by the time range, regardless of tick rate.
A window partitioned only by asset is therefore safe on these series, but never on raw ticks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import (
    DAY,
    QUARTER_HOUR,
    floor_time,
    micros,
    snapshot_date,
)
from quotelake.operators.ranking import last_per_key

TICK_ORDER = ("exact_time", "tick_id")


def has_event_time() -> Column:
    """Check whether a tick has a non-null event time."""
    return F.col("exact_time").isNotNull()


def is_valid_tick() -> Column:
    """Check whether a tick has the event time and positive price required for a price series."""
    return has_event_time() & (F.col("price") > 0)


def usable_ticks(ticks: DataFrame, *extra: str) -> DataFrame:
    """Select `asset`, `exact_time`, `tick_id`, `price` and the `extra` columns from valid ticks.

    Duplicates are kept. They don't affect first, last, min or max values, so only callers that
    count rows need to pay for the `distinct` shuffle.
    """
    return ticks.filter(is_valid_tick()).select("asset", *TICK_ORDER, "price", *extra)


def latest_arrival_time(ticks: DataFrame) -> Column:
    """Return the latest `received_at` as a scalar subquery, used as the feed's current time."""
    return ticks.agg(F.max("received_at")).scalar()


def latest_arrival_date(ticks: DataFrame) -> date | None:
    """Return the UTC date of the latest `received_at`, or None if there are no ticks."""
    return ticks.agg(snapshot_date(F.max("received_at"))).first()[0]


def last_per_interval(
    ticks: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return the last tick per asset and interval (`slot_start`), without validating its values."""
    return _last_per_period(ticks, interval, "price", "vol").drop("tick_id")


def snapshots(ticks: DataFrame, interval: timedelta = QUARTER_HOUR) -> DataFrame:
    """Return the last valid tick per asset and interval (`slot_start`)."""
    return last_per_interval(ticks.filter(is_valid_tick()), interval)


def last_per_day(ticks: DataFrame, *value_cols: str) -> DataFrame:
    """Return the last tick's time, ID and numeric `value_cols` per `asset` and UTC `date_jour`."""
    day = snapshot_date("slot_start").alias("date_jour")
    return _last_per_period(ticks, DAY, *value_cols).select(
        "asset", day, *TICK_ORDER, *value_cols
    )


def daily_closes(ticks: DataFrame, *extra: str) -> DataFrame:
    """Return the last valid tick's price (`close`) and `extra` columns per asset and day."""
    closing_ticks = last_per_day(ticks.filter(is_valid_tick()), "price", *extra)
    return closing_ticks.select(
        "asset", "date_jour", F.col("price").alias("close"), *extra
    )


def daily_volumes(ticks: DataFrame) -> DataFrame:
    """Return the last non-negative `vol` per `asset` and `date_jour`, regardless of price.

    Each volume already covers 24 hours, so the daily value is the last one reported, not a sum.
    """
    return last_per_day(ticks.filter(F.col("vol") >= 0), "vol").drop(*TICK_ORDER)


def with_previous_day(daily_series: DataFrame, *value_cols: str) -> DataFrame:
    """Add `previous_<name>` with the asset's value on the prior calendar day, or null if missing."""
    window = Window.partitionBy("asset").orderBy("date_jour")
    is_consecutive = F.datediff("date_jour", F.lag("date_jour").over(window)) == 1
    lag_cols = {
        f"previous_{name}": F.when(is_consecutive, F.lag(name).over(window))
        for name in value_cols
    }
    return daily_series.withColumns(lag_cols)


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute `log_return` from the previous day's close per `asset` and `date_jour`."""
    with_previous = with_previous_day(closes, "close").filter(
        F.col("previous_close").isNotNull()
    )
    log_return = F.log(F.col("close") / F.col("previous_close"))
    return with_previous.select("asset", "date_jour", log_return.alias("log_return"))


def filter_tracked_assets(df: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Keep only rows for tracked assets.

    Apply this after aggregating. Spark pushes the join below the aggregation when the asset list
    is small enough to broadcast. Otherwise, joining first would shuffle raw ticks by asset.
    """
    return df.join(tracked_assets.select("asset"), "asset", "left_semi")


def _last_per_period(
    ticks: DataFrame, interval: timedelta, *value_cols: str
) -> DataFrame:
    """Return the last tick's time, ID and numeric `value_cols` per `asset` and `slot_start`.

    Spark uses a sort aggregate for the max of a struct, but a hash aggregate for a numeric max.
    Ticks are therefore pre-aggregated using an integer that packs their time within the period and
    as many low ID bits as fit. Only the candidates, one per value of the high ID bits, are sorted.
    """
    id_bits = 63 - micros(interval).bit_length()
    time_in_period = F.pmod(F.unix_micros("exact_time"), micros(interval))
    order_key = F.shiftleft(time_in_period, id_bits) + F.pmod("tick_id", 2**id_bits)
    slot_start = floor_time("exact_time", interval).alias("slot_start")
    id_range = F.shiftright(F.col("tick_id").cast("bigint"), id_bits).alias("id_range")
    candidates = (
        ticks.filter(has_event_time())
        .groupBy("asset", slot_start, id_range)
        .agg(
            *[
                F.max_by(name, order_key).alias(name)
                for name in (*TICK_ORDER, *value_cols)
            ]
        )
    )
    return last_per_key(
        candidates.drop("id_range"), ["slot_start", "asset"], TICK_ORDER
    )
