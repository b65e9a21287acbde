"""Asset coverage and completeness metrics for the tick feed."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import (
    QUARTER_HOUR,
    WEEK,
    floor_time,
    period_number,
    period_start,
    shift,
    snapshot_date,
)
from quotelake.layers.ticks import latest_arrival_time, usable_ticks
from quotelake.operators.counting import count_distinct_by_id_range

# Accidental padding to trim from asset ids: spaces and non-breaking spaces.
_TRIM_CHARS = " \u00a0"


def compute_completeness(
    ticks: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count the intervals with a usable tick over each asset's lifetime and find the longest gap."""
    slot, gap = F.col("slot"), F.col("gap")
    filled_slots = usable_ticks(ticks).select(
        "asset", period_number("exact_time", interval).alias("slot")
    )
    previous_slot = F.lag(slot).over(Window.partitionBy("asset").orderBy(slot))
    longest_gap_start = F.max_by(F.when(gap > 0, slot - gap), F.struct(gap, -slot))
    return (
        filled_slots.distinct()
        .withColumn("gap", F.zeroifnull(slot - previous_slot - 1))
        .groupBy("asset")
        .agg(
            (F.max(slot) - F.min(slot) + 1).alias("n_expected"),
            F.count("*").alias("n_filled"),
            F.count_if(gap > 0).alias("n_gaps"),
            F.max(gap).alias("longest_gap_slots"),
            period_start(longest_gap_start, interval).alias("longest_gap_start"),
        )
    )


def classify_asset_coverage(
    ticks: DataFrame, tracked: DataFrame, quiet_after: timedelta = WEEK
) -> DataFrame:
    """Classify every tracked or quoted asset id against the curated asset list.

    A tracked asset is `active`, `quiet` or `never_quoted`. Any other id is `misspelt` if it differs
    from a tracked id (reported in `likely_asset`) only by case or padding, and otherwise `untracked`.
    """
    tick_stats = (
        count_distinct_by_id_range(
            ticks, ["asset"], "tick_id", last=F.max("received_at")
        )
        .groupBy("asset")
        .agg(F.sum("count").alias("n_ticks"), F.max("last").alias("last_received_at"))
    )
    tracked_ids = tracked.select("asset", F.lit(True).alias("is_tracked"))
    canonical_id = F.min("asset").alias("lookalike")
    canonical_id_lookup = tracked.groupBy(_normalised_asset_id().alias("plain_id")).agg(
        canonical_id
    )
    assets = (
        tick_stats.join(tracked_ids, "asset", "full")
        .withColumn("plain_id", _normalised_asset_id())
        .join(canonical_id_lookup, "plain_id", "left")
    )

    is_untracked = F.col("is_tracked").isNull()
    status = (
        F.when(is_untracked & F.col("lookalike").isNotNull(), "misspelt")
        .when(is_untracked, "untracked")
        .when(F.col("n_ticks").isNull(), "never_quoted")
        .when(
            F.col("last_received_at") < shift(latest_arrival_time(ticks), -quiet_after),
            "quiet",
        )
        .otherwise("active")
    )
    return assets.select(
        "asset",
        status.alias("status"),
        F.when(is_untracked, F.col("lookalike")).alias("likely_asset"),
        F.zeroifnull("n_ticks").alias("n_ticks"),
        "last_received_at",
    )


def compute_single_source_coverage(
    ticks: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count, per provider and day, the snapshots and assets that no other provider covers.

    A snapshot is an interval in which an asset has a usable tick. An asset is single-sourced if no
    other provider quoted it that day.
    """
    slot_start = floor_time("exact_time", interval).alias("slot_start")
    covered_slots = (
        usable_ticks(ticks, "source").select("asset", slot_start, "source").distinct()
    )
    # Window partitions are bounded at one row per provider and interval of a day, at any tick volume.
    asset_day_window = Window.partitionBy("asset", "date_jour")
    snapshot_window = Window.partitionBy("asset", "date_jour", "slot_start")
    flagged_slots = (
        covered_slots.withColumn("date_jour", snapshot_date("slot_start"))
        .withColumn(
            "owns_day",
            F.min("source").over(asset_day_window)
            == F.max("source").over(asset_day_window),
        )
        .withColumn("owns_snapshot", F.count("*").over(snapshot_window) == 1)
    )
    return flagged_slots.groupBy("source", "date_jour").agg(
        F.count("*").alias("n_snapshots"),
        F.count_if("owns_snapshot").alias("n_sole_snapshots"),
        F.count_distinct(F.when(F.col("owns_day"), F.col("asset"))).alias(
            "n_sole_assets"
        ),
    )


def _normalised_asset_id() -> Column:
    return F.translate(
        F.btrim("asset", F.lit(_TRIM_CHARS)), ascii_uppercase, ascii_lowercase
    )
