"""Price consistency checks: daily outliers, provider agreement and poll-to-tick reconciliation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.measures import pct_change
from quotelake.functions.times import HOUR, QUARTER_HOUR, floor_time, snapshot_date
from quotelake.layers.gold import to_quotes
from quotelake.layers.ticks import TICK_ORDER, usable_ticks
from quotelake.operators.joins import asof_join
from quotelake.operators.quantiles import with_median_deviation
from quotelake.operators.ranking import last_per_key
from quotelake.schemas import STORED_ASSETS
from quotelake.sources.scratch import materialize


def detect_outliers(
    ticks: DataFrame,
    max_mads: float = 6,
    rel_tolerance: float = 0.05,
    min_ticks: int = 5,
) -> DataFrame:
    """Return the ticks whose price is an outlier relative to the asset's daily median.

    An outlier deviates by more than both `max_mads` median absolute deviations and `rel_tolerance`
    times the median. The second threshold avoids flagging small moves in a nearly constant price.
    Asset-days with fewer than `min_ticks` ticks are skipped because the sample is too small.
    """
    dated_ticks = usable_ticks(ticks).withColumn(
        "date_jour", snapshot_date("exact_time")
    )
    deviation = F.col("deviation")
    median = F.col("median")
    return (
        with_median_deviation(dated_ticks, ["date_jour", "asset"], "price", "tick_id")
        .filter(F.col("n_values") >= min_ticks)
        .filter(
            (deviation > max_mads * F.col("mad")) & (deviation > rel_tolerance * median)
        )
        .select(
            "tick_id",
            "asset",
            "exact_time",
            "price",
            median.alias("median_price"),
            "mad",
        )
    )


def get_latest_provider_prices(
    ticks: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return the latest usable price per provider, asset and interval."""
    slot_start = floor_time("exact_time", interval)
    bucketed_ticks = usable_ticks(ticks, "source").withColumn("slot_start", slot_start)
    return last_per_key(
        bucketed_ticks, ["slot_start", "asset", "source"], TICK_ORDER
    ).drop(*TICK_ORDER)


def compute_consensus(provider_prices: DataFrame) -> DataFrame:
    """Compute the median and spread of `get_latest_provider_prices` per asset and interval.

    Each group has one row per provider, so Spark's in-memory median is safe here.
    """
    median = F.median("price")
    return provider_prices.groupBy("asset", "slot_start").agg(
        F.count("*").cast("int").alias("n_sources"),
        median.alias("median_price"),
        ((F.max("price") - F.min("price")) / median * 100).alias("spread_pct"),
    )


def compute_provider_agreement(
    provider_prices: DataFrame, min_providers: int = 3, tolerance_pct: float = 1
) -> DataFrame:
    """Compare `get_latest_provider_prices` with the cross-provider median, per provider and day.

    Intervals with fewer than `min_providers` providers are skipped, since two conflicting prices
    do not show which is the outlier. `bias_pct` is the mean deviation of the prices within
    `tolerance_pct`, so it reflects a systematic offset rather than occasional spikes.
    """
    slot_window = Window.partitionBy("asset", "slot_start")
    price_deviations = provider_prices.withColumns(
        {
            "n_votes": F.count("*").over(slot_window),
            "deviation": pct_change(F.median("price").over(slot_window), "price"),
        }
    )
    deviation = F.col("deviation")
    within_tolerance = F.abs(deviation) <= tolerance_pct
    return (
        price_deviations.filter(F.col("n_votes") >= min_providers)
        .groupBy("source", snapshot_date("slot_start").alias("date_jour"))
        .agg(
            F.count("*").alias("n_votes"),
            F.count_if(~within_tolerance).alias("n_outvoted"),
            F.mean(F.when(within_tolerance, deviation)).alias("bias_pct"),
            F.max(F.abs(deviation)).alias("max_deviation_pct"),
        )
    )


def reconcile_prices(
    gold: DataFrame,
    ticks: DataFrame,
    assets: Sequence[str] = STORED_ASSETS,
    max_age: timedelta = HOUR,
    tolerance_pct: float = 1,
) -> DataFrame:
    """Reconcile polled prices against the latest tick as of the poll time, per asset and day."""
    polled_prices = materialize(to_quotes(gold, assets).drop("vol")).dropna()
    asset_ticks = usable_ticks(ticks.filter(F.col("asset").isin(*assets)))
    deviation = (
        F.abs(F.col("price") - F.col("quote.price")) / F.col("quote.price") * 100
    )
    return (
        asof_join(polled_prices, asset_ticks, ["asset"], "exact_time", max_age)
        .groupBy("asset", snapshot_date("exact_time").alias("date_jour"))
        .agg(
            F.count("*").alias("n_checks"),
            F.count_if(deviation.isNull()).alias("n_no_tick"),
            F.count_if(deviation > tolerance_pct).alias("n_mismatch"),
            F.max(deviation).alias("max_deviation_pct"),
        )
    )
