"""Data quality reports over the archive tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.layers.gold import build_gold, build_dated_gold
from quotelake.layers.revisions import build_versions_with_duplicates
from quotelake.quality import (
    coverage,
    feeds,
    hindsight,
    polling,
    prices,
    profiles,
    repairs,
)
from quotelake.quality.schema_drift import infer_observed_schema
from quotelake.sources.archive import read_table, read_ticks
from quotelake.sources.parquet import replace_table
from quotelake.sources.scratch import create_scratch_folder


def infer_bronze_schema(spark: SparkSession, archive: str) -> DataFrame:
    """List the observed bronze fields with their types and first-seen times to detect schema drift."""
    return infer_observed_schema(read_table(spark, archive, "bronze_objects"))


def poll_success_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Report daily ingestion health per provider: throttling, timeouts and runs recovered by retry."""
    return polling.compute_daily_poll_stats(
        read_table(spark, archive, "poll_responses")
    )


def hollow_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Count HTTP 200 responses that left a gap in gold, by provider, day and reason."""
    return polling.count_incomplete_responses(
        read_table(spark, archive, "poll_responses")
    )


def collector_outages(spark: SparkSession, archive: str) -> DataFrame:
    """Find periods in which a collector fetched no snapshot. These are never backfilled."""
    return polling.find_outages(read_table(spark, archive, "poll_responses"))


def snapshot_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Report the completeness and longest gap of each asset's 15-minute history."""
    return coverage.compute_completeness(read_ticks(spark, archive))


def asset_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Classify tracked and quoted assets as active, quiet, never quoted, misspelt or untracked."""
    tracked = read_table(spark, archive, "tracked_assets")
    return coverage.classify_asset_coverage(read_ticks(spark, archive), tracked)


def provider_dependence(spark: SparkSession, archive: str) -> DataFrame:
    """Count the single-sourced snapshots and assets that would be lost in a provider outage."""
    return coverage.compute_single_source_coverage(read_ticks(spark, archive))


def frozen_price_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find frozen feeds, where a provider repeats exactly the same price for an asset."""
    return feeds.find_frozen_runs(read_ticks(spark, archive))


def arrival_lag_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Report arrival lag and out-of-order tick counts per provider and day."""
    return feeds.profile_arrival_lag(read_ticks(spark, archive))


def price_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Detect spikes and decimal shift errors relative to the daily median price."""
    return prices.detect_outliers(read_ticks(spark, archive))


def decimal_slip_repairs(spark: SparkSession, archive: str) -> DataFrame:
    """List the outliers caused by decimal shift errors, with their corrected prices."""
    return repairs.find_decimal_shift_errors(
        prices.detect_outliers(read_ticks(spark, archive))
    )


def consensus_price(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the consensus price and cross-provider spread per asset and 15-minute interval."""
    return prices.compute_consensus(
        prices.get_latest_provider_prices(read_ticks(spark, archive))
    )


def provider_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Report how often each provider deviates from the consensus price, and its price bias."""
    return prices.compute_provider_agreement(
        prices.get_latest_provider_prices(read_ticks(spark, archive))
    )


def snapshot_tick_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile polled snapshot prices against the tick feed as of the poll time."""
    gold = build_gold(read_table(spark, archive, "silver_snapshots"))
    return prices.reconcile_prices(gold, read_ticks(spark, archive))


def gold_price_patches(spark: SparkSession, archive: str) -> DataFrame:
    """List missing and non-positive gold prices, with the ticks that can replace them."""
    gold = build_gold(read_table(spark, archive, "silver_snapshots"))
    return repairs.find_price_patches(gold, read_ticks(spark, archive))


def dashboard_freshness(spark: SparkSession, archive: str) -> DataFrame:
    """Report, per day, how long the latest stored snapshot was stale and its maximum age."""
    return hindsight.compute_staleness(
        build_dated_gold(read_table(spark, archive, "bronze_objects"))
    )


def midnight_close_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Find daily closes that were restated after midnight by late or revised ticks."""
    revisions = read_table(spark, archive, "quote_revisions")
    return hindsight.find_restated_closes(
        build_versions_with_duplicates(read_ticks(spark, archive), revisions)
    )


def revision_settling(spark: SparkSession, archive: str) -> DataFrame:
    """Report revision delays per provider to show when figures can be treated as final."""
    revisions = read_table(spark, archive, "quote_revisions")
    return hindsight.compute_settling_times(read_ticks(spark, archive), revisions)


def silver_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the silver measures per provider: nulls, invalid values, range and spread."""
    return profiles.profile_measures(read_table(spark, archive, "silver_snapshots"))


def approx_price_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate price percentiles per asset, giving a chart range that is robust to outliers."""
    return profiles.estimate_price_quantiles(read_ticks(spark, archive))


def approx_active_assets(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each provider's daily and weekly distinct asset counts from stored daily sketches."""
    sketches = profiles.asset_sketches(read_ticks(spark, archive))
    return profiles.estimate_active_assets(
        replace_table(sketches, create_scratch_folder(spark, "asset_sketches"))
    )


def approx_busiest_assets(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each provider's most frequently quoted assets."""
    return profiles.find_frequent_assets(read_ticks(spark, archive))
