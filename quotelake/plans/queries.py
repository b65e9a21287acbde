"""Entry points that run each batch job on the archive's tables in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.layers.bronze import filter_envelope_objects, parse_ingested_envelopes
from quotelake.layers.gold import build_gold, build_dated_gold
from quotelake.layers.revisions import QUOTE_VALUES, build_version_history
from quotelake.layers.ticks import latest_arrival_date
from quotelake.plans import backfill, restatement, retention
from quotelake.plans.audit import audit_layers
from quotelake.plans.compaction import compact_objects
from quotelake.plans.export import export_history
from quotelake.plans.refresh import Lake, ingest, refresh, write_gold, write_silver
from quotelake.plans.validation import quarantine_objects, write_clean_silver
from quotelake.sources.archive import read_table, read_ticks, table_path
from quotelake.sources.bronze import read_lines, write_bronze
from quotelake.sources.by_day import write_day_partitions
from quotelake.sources.parquet import replace_table
from quotelake.sources.scratch import materialize, create_scratch_folder


def ingest_bronze(spark: SparkSession, archive_path: str) -> DataFrame:
    """Wrap captured responses in timestamped envelopes and append them to a bronze directory."""
    bronze_path = create_scratch_folder(spark, "bronze")
    ingest(read_table(spark, archive_path, "poll_responses"), bronze_path)
    return parse_ingested_envelopes(read_lines(spark, bronze_path))


def rebuild_silver(spark: SparkSession, archive_path: str) -> DataFrame:
    """Flatten all bronze files into the silver table."""
    lake = _restore_bronze(spark, archive_path)
    return write_silver(spark, lake.bronze, lake.silver)


def rebuild_gold(spark: SparkSession, archive_path: str) -> DataFrame:
    """Build the gold table from silver, with a parsed timestamp, date and total volume."""
    return write_gold(
        spark,
        table_path(archive_path, "silver_snapshots"),
        create_scratch_folder(spark, "gold"),
    )


def refresh_full(spark: SparkSession, archive_path: str) -> DataFrame:
    """Ingest new responses into existing bronze, then fully rebuild silver and gold."""
    return refresh(
        read_table(spark, archive_path, "poll_responses"),
        _restore_bronze(spark, archive_path),
    )


def layer_audit(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rebuild silver and gold, then reconcile all three layers by day."""
    lake = _restore_bronze(spark, archive_path)
    write_silver(spark, lake.bronze, lake.silver)
    write_gold(spark, lake.silver, lake.gold)
    return audit_layers(spark, lake)


def bronze_quarantine(spark: SparkSession, archive_path: str) -> DataFrame:
    """Validate every bronze object and quarantine invalid ones with a rejection reason."""
    output_dir = create_scratch_folder(spark, "validated")
    objects_df = read_table(spark, archive_path, "bronze_objects")
    return quarantine_objects(
        objects_df, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


def clean_silver(spark: SparkSession, archive_path: str) -> DataFrame:
    """Validate silver timestamps and values, and deduplicate by source and timestamp."""
    output_dir = create_scratch_folder(spark, "cleaned")
    silver_df = read_table(spark, archive_path, "silver_snapshots")
    return write_clean_silver(
        silver_df, f"{output_dir}/clean", f"{output_dir}/rejected"
    )


def compact_bronze(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compact bronze objects into a few files per day, and verify them by count and checksum."""
    objects_df = read_table(spark, archive_path, "bronze_objects")
    return compact_objects(objects_df, create_scratch_folder(spark, "packed"))


def backfill_late_days(spark: SparkSession, archive_path: str) -> DataFrame:
    """Build partitioned gold from on-time objects, backfill late arrivals, and report by day."""
    path = create_scratch_folder(spark, "gold_by_day")
    gold_df = materialize(
        build_dated_gold(read_table(spark, archive_path, "bronze_objects"))
    )
    write_day_partitions(gold_df.filter(~backfill.is_late()), path, "date_jour")
    rewritten_days = backfill.backfill(gold_df.filter(backfill.is_late()), path)
    return (
        backfill.read_dated_gold(spark, path)
        .groupBy("date_jour")
        .agg(
            F.count_if(~backfill.is_late()).alias("n_before"),
            F.count("*").alias("n_after"),
            F.col("date_jour").isin(rewritten_days).alias("rewritten"),
            F.max("bitcoin_price").alias("max_bitcoin_price"),
        )
    )


def merge_quote_revisions(spark: SparkSession, archive_path: str) -> DataFrame:
    """Load ticks into the quote table, then merge provider updates, inserts and deletes."""
    table = restatement.get_quote_table(spark, create_scratch_folder(spark, "quotes"))
    restatement.insert_new_quotes(read_ticks(spark, archive_path), table)
    restatement.merge_revisions(
        read_table(spark, archive_path, "quote_revisions"), table
    )
    return table.read().drop("revised_at")


def quote_version_history(spark: SparkSession, archive_path: str) -> DataFrame:
    """Write every quote version with its validity interval, to reproduce past dashboards."""
    revisions_df = read_table(spark, archive_path, "quote_revisions")
    history_df = build_version_history(read_ticks(spark, archive_path), revisions_df)
    return replace_table(history_df, create_scratch_folder(spark, "quote_versions"))


def restate_daily_prices(spark: SparkSession, archive_path: str) -> DataFrame:
    """Write daily prices, restate them after revisions, and report which metrics changed."""
    ticks_df = read_ticks(spark, archive_path)
    table = restatement.get_daily_price_table(
        spark, create_scratch_folder(spark, "daily_prices")
    )
    table.replace(restatement.daily_prices(ticks_df))
    return restatement.restate(
        ticks_df, read_table(spark, archive_path, "quote_revisions"), table
    )


def thin_old_ticks(spark: SparkSession, archive_path: str) -> DataFrame:
    """Downsample ticks older than the feed's last 30 days to one quote per asset and hour."""
    ticks_df = read_ticks(spark, archive_path)
    path = create_scratch_folder(spark, "ticks_by_day")
    retention.append_ticks_by_day(ticks_df, path)
    today = latest_arrival_date(ticks_df)
    if today is not None:
        retention.downsample_ticks(spark, path, today)
    return retention.read_ticks_by_day(spark, path).select("tick_id", *QUOTE_VALUES)


def sorted_history_export(spark: SparkSession, archive_path: str) -> DataFrame:
    """Export all snapshots in timestamp order with row numbers."""
    gold_df = build_gold(read_table(spark, archive_path, "silver_snapshots"))
    return export_history(gold_df, create_scratch_folder(spark, "export"))


def _restore_bronze(spark: SparkSession, archive_path: str) -> Lake:
    """Create a scratch lake and load the archived envelopes into its bronze layer."""
    lake = Lake.under(create_scratch_folder(spark, "lake"))
    write_bronze(
        filter_envelope_objects(read_table(spark, archive_path, "bronze_objects")),
        lake.bronze,
    )
    return lake
