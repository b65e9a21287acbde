"""Queries that replay the archive through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.layers.bronze import filter_envelope_objects
from quotelake.sources.archive import read_table, read_ticks, table_path
from quotelake.sources.scratch import create_scratch_folder
from quotelake.streaming.alerts import PriceAlerts
from quotelake.streaming.indicators import LiveIndicators, SharpMoves
from quotelake.streaming.landing import QuoteIngestion, SnapshotSampling
from quotelake.streaming.refresh import IncrementalRefresh
from quotelake.streaming.replay import (
    ReplayFeed,
    create_bronze_feed,
    create_parquet_feed,
    replay,
)
from quotelake.streaming.revisions import CurrentQuotes, RevisionImpact
from quotelake.streaming.sessions import FeedSessions


def refresh_incremental(spark: SparkSession, archive: str) -> DataFrame:
    """Build the gold table by streaming only each delivery's new bronze files through silver."""
    job = IncrementalRefresh(spark, create_scratch_folder(spark, "lake"))
    objects = filter_envelope_objects(read_table(spark, archive, "bronze_objects"))
    return replay(job, create_bronze_feed(objects, job.lake.bronze))


def live_kpis(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain each asset's KPIs as quotes stream in."""
    return replay(
        LiveIndicators(spark, create_scratch_folder(spark, "cards")),
        _build_tick_feed(spark, archive),
    )


def stream_sample_snapshots(spark: SparkSession, archive: str) -> DataFrame:
    """Build 15-minute snapshots continuously, separating out quotes that arrive too late."""
    job = SnapshotSampling(spark, create_scratch_folder(spark, "snapshots"))
    return replay(job, _build_tick_feed(spark, archive))


def stream_dedup_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the tick stream, deduplicating redelivered quotes so each is stored exactly once."""
    return replay(
        QuoteIngestion(spark, create_scratch_folder(spark, "quotes")),
        _build_tick_feed(spark, archive),
    )


def stream_sliding_range(spark: SparkSession, archive: str) -> DataFrame:
    """Detect sharp moves: sliding one-hour windows in which the price range exceeds 5%."""
    return replay(
        SharpMoves(spark, create_scratch_folder(spark, "moves")),
        _build_tick_feed(spark, archive),
    )


def stream_feed_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize ticks into periods of continuous quoting per provider and asset."""
    return replay(
        FeedSessions(spark, create_scratch_folder(spark, "sessions")),
        _build_tick_feed(spark, archive),
    )


def stream_price_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Fire each watchlist alert once, on the first arriving quote that reaches its threshold."""
    entries_path = table_path(archive, "watchlist_entries")
    job = PriceAlerts(spark, create_scratch_folder(spark, "alerts"), entries_path)
    return replay(job, _build_tick_feed(spark, archive))


def stream_current_quotes(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain each asset's current quote from the tick and revision streams."""
    job = CurrentQuotes(spark, create_scratch_folder(spark, "current"))
    return replay(
        job, _build_tick_feed(spark, archive), _build_revision_feed(spark, archive)
    )


def stream_revision_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Join the revision and tick streams to measure corrections to recently published prices."""
    job = RevisionImpact(spark, create_scratch_folder(spark, "impact"))
    return replay(
        job, _build_tick_feed(spark, archive), _build_revision_feed(spark, archive)
    )


def _build_tick_feed(spark: SparkSession, archive: str) -> ReplayFeed:
    return create_parquet_feed(
        read_ticks(spark, archive), "received_at", create_scratch_folder(spark, "inbox")
    )


def _build_revision_feed(spark: SparkSession, archive: str) -> ReplayFeed:
    revisions = read_table(spark, archive, "quote_revisions")
    return create_parquet_feed(
        revisions, "revised_at", create_scratch_folder(spark, "inbox")
    )
