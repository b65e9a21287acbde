"""Market-wide metrics: daily top movers, category breadth, an index and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.measures import pct_change
from quotelake.functions.times import DAY, HOUR, period_number, snapshot_date
from quotelake.layers.ticks import filter_tracked_assets, snapshots, with_previous_day
from quotelake.operators.quantiles import compute_exact_median
from quotelake.operators.ranking import top_n
from quotelake.sources.scratch import materialize

ALL_CATEGORIES = "(all)"
INDEX_BASE = 100


def get_top_movers(closes: DataFrame, n: int = 5) -> DataFrame:
    """Return each day's top `n` gainers and top `n` losers relative to the previous day's close."""
    change = F.col("pct_change")
    movers = _with_pct_change(closes).filter(change != 0)
    movers_with_side = movers.withColumn(
        "side", F.when(change > 0, "gainer").otherwise("loser")
    )
    top_movers = top_n(
        movers_with_side,
        ["date_jour", "side"],
        [F.abs(change).desc(), "asset"],
        n,
        "place",
    )
    return top_movers.select(
        "date_jour",
        "side",
        "place",
        "asset",
        F.col("close").alias("close_price"),
        change,
    )


def compute_category_breadth(closes: DataFrame, tracked: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, median change and volume, per category and overall."""
    category = F.coalesce("category", F.lit("untracked"))
    members = materialize(
        _with_pct_change(closes)
        .join(_get_asset_categories(tracked), "asset", "left")
        .select("date_jour", "asset", "vol", "pct_change", category.alias("category"))
    ).withColumn("category", F.explode(F.array("category", F.lit(ALL_CATEGORIES))))

    group_keys = ["date_jour", "category"]
    change, vol = F.col("pct_change"), F.col("vol")
    totals = members.groupBy(*group_keys).agg(
        F.count("*").alias("n_assets"),
        F.count_if(change > 0).alias("n_up"),
        F.count_if(change < 0).alias("n_down"),
        F.sum(F.when(vol >= 0, vol)).alias("total_vol"),
    )
    medians = compute_exact_median(
        members, group_keys, "pct_change", "asset", "median_change_pct"
    )
    return totals.join(medians, group_keys, "left").select(
        *group_keys, "n_assets", "n_up", "n_down", "median_change_pct", "total_vol"
    )


def compute_volume_weighted_index(
    closes: DataFrame, tracked: DataFrame, size: int = 10
) -> DataFrame:
    """Compute a daily index of the top `size` tracked assets by previous-day volume.

    Constituents and weights come from the previous close to avoid look-ahead bias.
    """
    weight = F.col("previous_vol")
    candidates = with_previous_day(
        filter_tracked_assets(closes, tracked), "close", "vol"
    ).filter(weight > 0)
    constituents = top_n(
        candidates, ["date_jour"], [weight.desc(), "asset"], size, "place"
    )
    asset_return = F.col("close") / F.col("previous_close") - 1
    index_returns = constituents.groupBy("date_jour").agg(
        F.count("*").cast("int").alias("n_members"),
        (F.sum(asset_return * weight) / F.sum(weight)).alias("day_return"),
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    growth = F.product(1 + F.col("day_return")).over(Window.orderBy("date_jour"))
    return index_returns.withColumn("index_level", INDEX_BASE * growth)


def compute_weekly_seasonality(ticks: DataFrame, tracked: DataFrame) -> DataFrame:
    """Summarize tracked assets' hourly return size and sign by category, weekday and UTC hour."""
    hour, hourly_change = F.col("hour"), F.col("move")
    asset_window = Window.partitionBy("asset").orderBy(hour)
    previous_price = F.when(
        F.lag(hour).over(asset_window) == hour - 1, F.lag("price").over(asset_window)
    )
    hourly_changes = (
        filter_tracked_assets(snapshots(ticks, HOUR), tracked)
        .withColumn("hour", period_number("slot_start", HOUR))
        .withColumn("move", pct_change(previous_price, "price"))
        .filter(hourly_change.isNotNull())
    )
    return (
        hourly_changes.join(_get_asset_categories(tracked), "asset")
        .groupBy(
            "category",
            (F.weekday(snapshot_date("slot_start")) + 1).alias("iso_weekday"),
            F.pmod(hour, DAY // HOUR).cast("int").alias("utc_hour"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.mean(F.abs(hourly_change)).alias("mean_abs_move_pct"),
            (F.count_if(hourly_change > 0) / F.count("*")).alias("up_share"),
        )
    )


def _with_pct_change(closes: DataFrame) -> DataFrame:
    change = pct_change("previous_close", "close")
    return with_previous_day(closes, "close").withColumn("pct_change", change)


def _get_asset_categories(tracked: DataFrame) -> DataFrame:
    return tracked.select(
        "asset", F.coalesce("category", F.lit("unknown")).alias("category")
    )
