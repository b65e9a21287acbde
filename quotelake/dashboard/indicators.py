"""Metrics for the dashboard's indicator cards.

Each indicator is an aggregate expression, so any combination can be computed in a single pass and
the same expressions can be reused in streaming aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import labels
from quotelake.functions.measures import pct_change
from quotelake.layers.gold import measure_column, with_all_columns
from quotelake.schemas import STORED_ASSETS

# A chart's axis runs from 0.2% below the lowest price to 0.2% above the highest.
BAND_LOW = 0.998
BAND_HIGH = 1.002


def timed_quote(price: Column, vol: Column, tiebreak: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by time, `tiebreak`, price and volume; null if the time is null."""
    quote = F.struct("exact_time", *tiebreak, price.alias("price"), vol.alias("vol"))
    return F.when(F.col("exact_time").isNotNull(), quote)


def first_price(quote: Column) -> Column:
    """Return an aggregate for the earliest `timed_quote`'s price, even if that price is null."""
    return F.min(quote)["price"].alias("first_price")


def latest_quote(quote: Column) -> list[Column]:
    """Return aggregates for the latest `timed_quote`'s timestamp, price and volume, even if null."""
    latest = F.max(quote)
    return [
        latest["exact_time"].alias("latest_time"),
        latest["price"].alias("latest_price"),
        latest["vol"].alias("latest_vol"),
    ]


def point_count() -> Column:
    """Count all quotes in a group, including duplicates and those with null timestamps or values."""
    return F.count("*").alias("n_points")


def max_price() -> Column:
    """Return an aggregate for the all-time high, including rows with a null timestamp."""
    return F.max("price").alias("max_price")


def price_band(low: Column, high: Column) -> list[Column]:
    """Return axis bounds that cover prices from `low` to `high` with a small margin."""
    return [(low * BAND_LOW).alias("band_lo"), (high * BAND_HIGH).alias("band_hi")]


def asset_indicators(quotes: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Compute the first price, latest quote, percentage change and point count per asset."""
    quote = timed_quote(F.col("price"), F.col("vol"), tiebreak)
    return _with_price_change(
        quotes.groupBy("asset").agg(*_indicator_aggregates(quote))
    )


def indicator_cards(
    gold: DataFrame, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Compute the `asset_indicators` metrics for `assets` from gold and add display labels.

    The wide rows are aggregated without unpivoting, so each task reduces its files to a single row
    without a sort.
    """
    cards = []
    for asset in assets:
        quote = timed_quote(
            measure_column(asset, "price"), measure_column(asset, "vol")
        )
        cards.append(
            F.struct(F.lit(asset).alias("asset"), *_indicator_aggregates(quote))
        )
    aggregated = with_all_columns(gold, assets).agg(F.array(*cards).alias("cards"))
    metrics = aggregated.select(F.inline("cards")).filter(F.col("n_points") > 0)
    label_cols = {
        "price_label": labels.price_label("latest_price"),
        "vol_label": labels.volume_label("latest_vol"),
        "change_label": labels.change_label("pct_change"),
        "direction": labels.change_direction("pct_change"),
    }
    return _with_price_change(metrics).drop("latest_time").withColumns(label_cols)


def _indicator_aggregates(quote: Column) -> list[Column]:
    return [first_price(quote), *latest_quote(quote), point_count()]


def _with_price_change(metrics: DataFrame) -> DataFrame:
    change = pct_change("first_price", "latest_price").alias("pct_change")
    return metrics.select(
        "asset",
        "first_price",
        "latest_time",
        "latest_price",
        "latest_vol",
        change,
        "n_points",
    )
