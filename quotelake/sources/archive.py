"""Readers for the archive, a directory with one `<name>.parquet` table per input dataset."""

from pyspark.sql import DataFrame, SparkSession

# Snapshot tables are omitted because their columns depend on the assets polled at the time.
TABLE_SCHEMAS = {
    "poll_responses": (
        "poll_id bigint, collector_id bigint, source string, scheduled_at timestamp, attempt int, "
        "fetched_at timestamp, status_code int, body string"
    ),
    "bronze_objects": "object_key string, stored_at timestamp, raw_text string",
    "quote_ticks": (
        "tick_id bigint, asset string, source string, exact_time timestamp, "
        "received_at timestamp, price double, vol double"
    ),
    "quote_revisions": (
        "revision_id bigint, tick_id bigint, revised_at timestamp, is_delete boolean, "
        "asset string, source string, exact_time timestamp, price double, vol double"
    ),
    "tick_reviews": "tick_id bigint, reviewed_at timestamp, is_bad boolean",
    "watchlist_entries": (
        "entry_id bigint, watchlist_id bigint, asset string, added_at timestamp, "
        "alert_above double, alert_below double"
    ),
    "tracked_assets": "asset string, symbol string, display_name string, category string",
}
TABLE_NAMES = (*TABLE_SCHEMAS, "silver_snapshots", "legacy_snapshots")


def table_path(archive: str, name: str) -> str:
    """Return the path of an archive table."""
    return f"{archive}/{name}.parquet"


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(archive, name))


def read_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive's tick feed, the input to most analytics."""
    return read_table(spark, archive, "quote_ticks")
