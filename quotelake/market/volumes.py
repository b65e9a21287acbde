"""Market share and surge detection based on each asset's daily 24-hour volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.running import (
    WindowFrame,
    running_count,
    total,
    with_running_aggregates,
)
from quotelake.sources.scratch import materialize


def compute_market_shares(volumes: DataFrame) -> DataFrame:
    """Compute daily total volume, with each asset's share and rank; ties share a rank.

    The number of assets grows with the feed, so each day is ranked in blocks rather than in a
    single window partition.
    """
    with_totals = with_running_aggregates(
        build_blocked_series(materialize(volumes), ["date_jour"], ["vol"]),
        n_not_greater=running_count(),
        n_assets=running_count(WindowFrame.OVERALL),
        total_vol=total("vol", WindowFrame.OVERALL),
    )
    return with_totals.select(
        "date_jour",
        "asset",
        "vol",
        "total_vol",
        (F.try_divide("vol", "total_vol") * 100).alias("share_pct"),
        (F.col("n_assets") - F.col("n_not_greater") + 1).cast("int").alias("vol_rank"),
    )


def detect_surges(
    volumes: DataFrame, min_ratio: float = 3, days: int = 7, min_days: int = 4
) -> DataFrame:
    """Find volumes of at least `min_ratio` times the asset's median over the preceding `days`."""
    window = (
        Window.partitionBy("asset")
        .orderBy(F.unix_date("date_jour"))
        .rangeBetween(-days, -1)
    )
    with_history = volumes.withColumn(
        "recent", F.sort_array(F.collect_list("vol").over(window))
    )
    n_recent = F.size("recent")
    median_low, median_high = (
        F.get("recent", (n / 2).cast("int")) for n in (n_recent - 1, n_recent)
    )
    vol, median_vol = F.col("vol"), F.col("usual_vol")
    return (
        with_history.filter(n_recent >= min_days)
        .withColumn("usual_vol", (median_low + median_high) / 2)
        .filter((median_vol > 0) & (vol >= min_ratio * median_vol))
        .select(
            "asset", "date_jour", vol, median_vol, (vol / median_vol).alias("ratio")
        )
    )
