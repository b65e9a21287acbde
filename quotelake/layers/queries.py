"""Queries that reshape the archive tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.layers.bronze import filter_envelope_objects, unwrap_envelopes
from quotelake.layers.gold import build_gold, from_quotes, to_quotes, with_all_measures
from quotelake.layers.silver import explode_payloads, union_by_name
from quotelake.layers.ticks import last_per_interval, snapshots
from quotelake.schemas import STORED_ASSETS, measure_column_names
from quotelake.sources.archive import read_table, read_ticks


def gold_to_quotes(spark: SparkSession, archive: str) -> DataFrame:
    """Unpivot wide snapshots to one row per snapshot and asset."""
    return to_quotes(build_gold(read_table(spark, archive, "silver_snapshots")))


def explode_assets(spark: SparkSession, archive: str) -> DataFrame:
    """Explode each bronze payload to one quote per asset, including assets not stored in silver."""
    envelopes = unwrap_envelopes(
        filter_envelope_objects(read_table(spark, archive, "bronze_objects"))
    )
    return explode_payloads(envelopes, keep=["object_key"])


def union_snapshot_layouts(spark: SparkSession, archive: str) -> DataFrame:
    """Union the legacy two-coin snapshots with the current three-coin snapshots."""
    table_names = ("silver_snapshots", "legacy_snapshots")
    return union_by_name(read_table(spark, archive, name) for name in table_names)


def default_absent_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Read legacy two-coin snapshots as the dashboard does, defaulting missing columns to 0."""
    gold = build_gold(with_all_measures(read_table(spark, archive, "legacy_snapshots")))
    return gold.select("exact_time", *measure_column_names(STORED_ASSETS))


def sample_snapshots(spark: SparkSession, archive: str) -> DataFrame:
    """Downsample the tick feed to each asset's last tick per 15-minute polling interval."""
    return last_per_interval(read_ticks(spark, archive))


def wide_snapshots_from_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Build wide gold snapshots from the tick feed for use by the dashboard."""
    return from_quotes(snapshots(read_ticks(spark, archive)), time="slot_start")
