"""Datasets for the price and volume charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.dashboard.indicators import point_count, price_band
from quotelake.functions.labels import price_label
from quotelake.functions.times import micros_between
from quotelake.layers.gold import measure_column, to_quotes, with_all_columns
from quotelake.layers.ticks import TICK_ORDER, usable_ticks
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.joins import lookup_join
from quotelake.schemas import CHARTED_ASSETS, measure_column_name

# A chart requires at least two snapshots and a schema with a timestamp column.
MIN_POINTS = 2


def price_series(gold: DataFrame, assets: Sequence[str] = CHARTED_ASSETS) -> DataFrame:
    """Return the price series for `assets`, with tooltips and per-asset axis ranges."""
    quotes = to_quotes(_prepare_chart_data(gold, assets), assets)
    axis_bounds = price_band(F.min("price"), F.max("price"))
    # Safe to broadcast: one row per asset, regardless of the size of the gold table.
    axis_ranges = F.broadcast(quotes.groupBy("asset").agg(*axis_bounds, point_count()))
    points = quotes.join(axis_ranges, "asset").filter(F.col("n_points") >= MIN_POINTS)
    tooltip = price_label("price").alias("price_label")
    return points.select("asset", "exact_time", "price", tooltip, "band_lo", "band_hi")


def volume_series(gold: DataFrame, assets: Sequence[str] = CHARTED_ASSETS) -> DataFrame:
    """Return volume and tooltip columns per asset, or no rows if any volume column is missing."""
    has_enough_points = gold.agg(point_count()).scalar() >= MIN_POINTS
    volumes = {asset: measure_column(asset, "vol") for asset in assets}
    tooltips = {
        f"{asset}_label": price_label(vol, decimals=0) for asset, vol in volumes.items()
    }
    chart_data = _prepare_chart_data(
        gold, assets, *[measure_column_name(asset, "vol") for asset in assets]
    )
    return (
        chart_data.filter(has_enough_points)
        .select("exact_time", *volumes.values())
        .withColumns(tooltips)
    )


def price_ranges(ticks: DataFrame) -> DataFrame:
    """Return each asset's all-time low and high, their earliest timestamps, and its axis range."""
    price = F.col("price")
    partial_aggregates = count_distinct_by_id_range(
        usable_ticks(ticks),
        ["asset"],
        "tick_id",
        low=F.min(F.struct(price, "exact_time")),
        high=F.min(F.struct((-price).alias("negated"), "exact_time")),
    )
    low, high = F.min("low"), F.min("high")
    return partial_aggregates.groupBy("asset").agg(
        F.sum("count").alias("n_ticks"),
        low["price"].alias("min_price"),
        low["exact_time"].alias("min_time"),
        (-high["negated"]).alias("max_price"),
        high["exact_time"].alias("max_time"),
        *price_band(low["price"], -high["negated"]),
    )


def downsample(ticks: DataFrame, n_buckets: int = 100) -> DataFrame:
    """Downsample each asset's full history into `n_buckets` time buckets, one per pixel column.

    Uses M4 aggregation (Jugel et al., 2014): each bucket keeps its first, last, lowest and highest
    tick, which is all that a line chart of that width can show.
    """
    valid_ticks = usable_ticks(ticks)
    time_ranges = valid_ticks.groupBy("asset").agg(
        F.min("exact_time").alias("start"), F.max("exact_time").alias("end")
    )
    elapsed = micros_between("start", "exact_time").cast("decimal(19, 0)")
    bucket = F.call_function(
        "div", elapsed * n_buckets, micros_between("start", "end") + 1
    )

    tick = F.struct(*TICK_ORDER, "price")
    price = F.col("price")
    m4_ticks = F.array(
        F.min(tick),
        F.max(tick),
        F.min_by(tick, F.struct(price, *TICK_ORDER)),
        F.min_by(tick, F.struct(-price, *TICK_ORDER)),
    )
    return (
        lookup_join(valid_ticks, time_ranges, ["asset"])
        .groupBy("asset", bucket.cast("int").alias("bucket"))
        .agg(F.array_distinct(m4_ticks).alias("kept"))
        .select("asset", "bucket", F.inline("kept"))
        .select("tick_id", "asset", "bucket", "exact_time", "price")
    )


def _prepare_chart_data(
    gold: DataFrame, assets: Sequence[str], *required_cols: str
) -> DataFrame:
    """Add missing gold columns; return no rows if `exact_time` or a required column was missing."""
    has_required_cols = {"exact_time", *required_cols} <= set(gold.columns)
    return with_all_columns(gold, assets).filter(F.lit(has_required_cols))
