"""Aggregate dashboard metrics for any number of watchlists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.dashboard.indicators import asset_indicators
from quotelake.functions.measures import pct_change
from quotelake.layers.ticks import usable_ticks
from quotelake.operators.joins import lookup_join
from quotelake.operators.quantiles import percentile_rank


def compute_watchlist_totals(entries: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each watchlist's total latest volume and its best performer since the first record.

    As in the gold layer, the total volume is null if any member asset's volume is unknown.
    """
    indicators = asset_indicators(usable_ticks(ticks, "vol"), tiebreak=["tick_id"])
    members = entries.select("watchlist_id", "asset").distinct()
    change = F.col("pct_change")
    vol = F.col("latest_vol")
    sort_key = F.when(change.isNotNull(), F.struct(-change, "asset"))
    return (
        lookup_join(members, indicators.select("asset", change, vol), ["asset"], "left")
        .groupBy("watchlist_id")
        .agg(
            F.count("*").cast("int").alias("n_assets"),
            F.count(change).cast("int").alias("n_quoted"),
            F.when(F.count(vol) == F.count("*"), F.sum(vol)).alias("total_vol"),
            F.min(sort_key)["asset"].alias("best_asset"),
            F.max(change).alias("best_pct_change"),
        )
    )


def compute_watchlist_risk(
    entries: DataFrame, closes: DataFrame, tail_percent: int = 5
) -> DataFrame:
    """Compute each equal-weighted watchlist's tail risk over its worst `tail_percent` of days.

    An asset is priced from the day after its first row in `daily_closes` through its last, with
    closes forward-filled over gaps. A day is included if any asset in the watchlist is priced.
    Unpriced assets contribute zero loss, and `priced_share` is the average priced fraction of the
    portfolio. Within the tail, `value_at_risk_pct` is the minimum loss, `shortfall_pct` the mean
    and `worst_loss_pct` the maximum. A watchlist with no priced days gets a row with null metrics.
    """
    members = entries.select("watchlist_id", "asset").distinct()
    daily_losses = (
        lookup_join(members, _collect_loss_histories(closes), ["asset"])
        .select("watchlist_id", F.inline("history"))
        .groupBy("watchlist_id", "date_jour")
        .agg(F.sum("loss").alias("loss"), F.count("*").alias("n_priced"))
    )
    n_days = F.count("*").cast("int")
    n_assets = F.col("n_assets")
    losses_desc = F.sort_array(F.collect_list("loss"), asc=False)
    tail_losses = F.slice(
        losses_desc, 1, percentile_rank(tail_percent)(n_days).cast("int")
    )
    tail_stats = daily_losses.groupBy("watchlist_id").agg(
        n_days.alias("n_days"),
        F.mean("n_priced").alias("n_priced"),
        tail_losses.alias("tail"),
    )
    asset_counts = members.groupBy("watchlist_id").agg(
        F.count("*").cast("int").alias("n_assets")
    )
    tail_sum = F.aggregate("tail", F.lit(0.0), lambda acc, loss: acc + loss)
    return asset_counts.join(tail_stats, "watchlist_id", "left").select(
        "watchlist_id",
        n_assets,
        F.zeroifnull("n_days").alias("n_days"),
        (F.col("n_priced") / n_assets).alias("priced_share"),
        (F.array_min("tail") / n_assets).alias("value_at_risk_pct"),
        (tail_sum / F.size("tail") / n_assets).alias("shortfall_pct"),
        (F.array_max("tail") / n_assets).alias("worst_loss_pct"),
    )


def _collect_loss_histories(closes: DataFrame) -> DataFrame:
    """Collect each asset's daily losses into an array, so one row joins to all its watchlists.

    The array size is bounded by the number of calendar days.
    """
    window = Window.partitionBy("asset").orderBy("date_jour")
    intervals = closes.select(
        "asset",
        (F.lag("date_jour").over(window) + 1).alias("since"),
        F.col("date_jour").alias("until"),
        (-pct_change(F.lag("close").over(window), "close")).alias("loss"),
    )
    asset_days = intervals.withColumn(
        "date_jour", F.explode(F.sequence("since", "until"))
    )
    loss = F.when(F.col("date_jour") == F.col("until"), F.col("loss")).otherwise(0.0)
    history = F.collect_list(F.struct("date_jour", loss.alias("loss")))
    return asset_days.groupBy("asset").agg(history.alias("history"))
