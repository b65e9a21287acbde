"""Reports of proposed repairs for missing and incorrect prices. Stored data is not modified."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import pct_change
from quotelake.functions.times import HOUR, seconds_between
from quotelake.layers.gold import to_quotes
from quotelake.layers.ticks import has_event_time, usable_ticks
from quotelake.operators.joins import asof_join
from quotelake.schemas import STORED_ASSETS
from quotelake.sources.scratch import materialize


def find_price_patches(
    gold: DataFrame,
    ticks: DataFrame,
    assets: Sequence[str] = STORED_ASSETS,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Find the as-of tick for each asset and timestamp with a null or non-positive snapshot price.

    Such snapshots leave a gap in the chart or extend its axis to 0. Those with no tick within
    `max_age` are still returned, with null patch columns.
    """
    invalid_quotes = to_quotes(gold, assets).filter(F.zeroifnull("price") <= 0)
    price_gaps = materialize(
        invalid_quotes.groupBy("asset", "exact_time").count()
    ).filter(has_event_time())
    asset_ticks = usable_ticks(ticks.filter(F.col("asset").isin(*assets)))
    return asof_join(price_gaps, asset_ticks, ["asset"], "exact_time", max_age).select(
        "asset",
        "exact_time",
        F.col("count").alias("n_snapshots"),
        "quote.tick_id",
        F.col("quote.price").alias("patched_price"),
        seconds_between("quote.exact_time", "exact_time").alias("age_seconds"),
    )


def find_decimal_shift_errors(
    outliers: DataFrame, tolerance_pct: float = 10
) -> DataFrame:
    """Find the `outliers` that fall within `tolerance_pct` of their median after a decimal shift.

    `places` is positive if the price was too high. The remaining outliers are spikes, whose true
    price cannot be recovered from the reported one.
    """
    places = F.round(F.log10(F.col("price") / F.col("median_price"))).cast("int")
    repaired = outliers.drop("mad").withColumns(
        {"places": places, "repaired_price": F.col("price") / F.pow(10.0, places)}
    )
    within_tolerance = (
        F.abs(pct_change("median_price", "repaired_price")) <= tolerance_pct
    )
    return repaired.filter((F.col("places") != 0) & within_tolerance)
