"""All-time highs and maximum drawdowns.

A single aggregation of daily lows and highs prunes most days. Only ticks from the remaining days
are shuffled and sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import snapshot_date
from quotelake.layers.ticks import TICK_ORDER, usable_ticks
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.joins import lookup_join
from quotelake.operators.ranking import first_per_key
from quotelake.operators.running import (
    running_max,
    running_min,
    with_lag_lead,
    with_running_aggregates,
)
from quotelake.sources.scratch import materialize

_ASSET_KEYS = ["asset"]
_ASSET_DAY_KEYS = ["asset", "date_jour"]
# In percentage points. Prevents rounding error from pruning a day that ties the maximum drawdown.
_DRAWDOWN_TOLERANCE = 1e-9


def find_new_highs(ticks: DataFrame) -> DataFrame:
    """Return every tick that sets a new all-time high for its asset, with the previous high."""
    dated_ticks = _get_dated_ticks(ticks)
    prior_high = F.zeroifnull("earlier_high")
    new_high_days = _compute_daily_extremes(dated_ticks).filter(
        F.col("high") > prior_high
    )
    candidates = materialize(
        lookup_join(dated_ticks, new_high_days, _ASSET_DAY_KEYS)
        .filter(F.col("price") > prior_high)
        .select("tick_id", "asset", "exact_time", "price")
    )
    rank_key = F.struct((-F.col("price")).alias("depth"), *TICK_ORDER)
    series = build_blocked_series(
        candidates, _ASSET_KEYS, TICK_ORDER, once_per="tick_id"
    )
    new_highs = with_running_aggregates(series, best=running_min(rank_key)).filter(
        F.col("best") == rank_key
    )
    highs_with_previous = with_lag_lead(
        build_blocked_series(
            materialize(new_highs.drop("best")), _ASSET_KEYS, ["price"]
        ),
        record=F.struct("price", "exact_time"),
    )
    return highs_with_previous.select(
        *candidates.columns,
        F.col("previous_record.price").alias("previous_high"),
        F.col("previous_record.exact_time").alias("previous_high_time"),
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown and the time its price recovered to the peak.

    An asset that never declined has a drawdown of 0 and null peak, trough and recovery columns.
    """
    dated_ticks = _get_dated_ticks(ticks)
    troughs = _find_drawdown_troughs(dated_ticks)
    time_at_peak = F.when(F.col("price") >= F.col("peak_price"), F.col("exact_time"))
    is_after_trough = F.struct(*TICK_ORDER) > F.struct("trough_time", "trough_id")
    return (
        lookup_join(dated_ticks, troughs, _ASSET_KEYS)
        .groupBy("asset")
        .agg(
            F.max("drawdown_pct").alias("drawdown_pct"),
            F.min(time_at_peak).alias("peak_time"),
            *[
                F.max(name).alias(name)
                for name in ("peak_price", "trough_time", "trough_price")
            ],
            F.min(F.when(is_after_trough, time_at_peak)).alias("recovered_time"),
        )
    )


def _get_dated_ticks(ticks: DataFrame) -> DataFrame:
    return usable_ticks(ticks).withColumn("date_jour", snapshot_date("exact_time"))


def _compute_daily_extremes(dated_ticks: DataFrame) -> DataFrame:
    """Return each asset's daily `low` and `high`, and its `earlier_high` over all prior days."""
    prior_days_window = Window.partitionBy("asset").orderBy("date_jour")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_extremes = dated_ticks.groupBy(*_ASSET_DAY_KEYS).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    return daily_extremes.withColumn(
        "earlier_high", F.max("high").over(prior_days_window)
    )


def _drawdown_pct(peak: Column, price: Column) -> Column:
    return (peak - price) / peak * 100


def _find_drawdown_troughs(dated_ticks: DataFrame) -> DataFrame:
    """Return each asset's maximum `drawdown_pct` and, if positive, the first tick to reach it."""
    # A day's low always follows the prior days' high, but may precede or follow its own high.
    lower_bound = _drawdown_pct(F.col("earlier_high"), F.col("low"))
    upper_bound = _drawdown_pct(F.greatest("earlier_high", "high"), F.col("low"))
    candidate_days = (
        _compute_daily_extremes(dated_ticks)
        .withColumn(
            "deepest_sure",
            F.zeroifnull(F.max(lower_bound).over(Window.partitionBy("asset"))),
        )
        .filter(upper_bound >= F.col("deepest_sure") - _DRAWDOWN_TOLERANCE)
        .select(*_ASSET_DAY_KEYS, "earlier_high")
    )
    candidates = materialize(lookup_join(dated_ticks, candidate_days, _ASSET_DAY_KEYS))
    peak = F.greatest("earlier_high", "high")
    price = F.col("price")
    running_highs = with_running_aggregates(
        build_blocked_series(candidates, _ASSET_KEYS, TICK_ORDER),
        high=running_max(price),
    )
    troughs = first_per_key(
        running_highs.withColumn("change", -_drawdown_pct(peak, price)),
        _ASSET_KEYS,
        ["change", *TICK_ORDER],
    )
    trough_cols = {
        "peak_price": peak,
        "trough_time": F.col("exact_time"),
        "trough_id": F.col("tick_id"),
        "trough_price": price,
    }
    return troughs.select(
        "asset",
        F.abs("change").alias("drawdown_pct"),
        *[
            F.when(price < peak, value).alias(name)
            for name, value in trough_cols.items()
        ],
    )
