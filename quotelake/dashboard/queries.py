"""Queries that build dashboard panels from the archive's tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.dashboard import charts, tables
from quotelake.dashboard.indicators import indicator_cards
from quotelake.dashboard.storage import compute_storage_stats
from quotelake.layers.bronze import filter_envelope_objects
from quotelake.layers.gold import build_gold
from quotelake.plans.refresh import Lake, write_gold
from quotelake.sources.archive import read_table, read_ticks, table_path
from quotelake.sources.bronze import read_lines, write_bronze
from quotelake.sources.folders import Folder
from quotelake.sources.parquet import read_gold, replace_table
from quotelake.sources.scratch import create_scratch_folder


def kpi_summary(spark: SparkSession, archive: str) -> DataFrame:
    """The indicator cards: each coin's latest price and volume and its change since the start."""
    gold_path = create_scratch_folder(spark, "gold")
    write_gold(spark, table_path(archive, "silver_snapshots"), gold_path)
    return indicator_cards(read_gold(spark, gold_path))


def price_history_chart(spark: SparkSession, archive: str) -> DataFrame:
    """Bitcoin and ethereum price series, with tooltips and axis ranges."""
    return charts.price_series(_load_gold(spark, archive))


def volume_comparison_chart(spark: SparkSession, archive: str) -> DataFrame:
    """Bitcoin and ethereum 24-hour volume series in wide format, with tooltips."""
    return charts.volume_series(_load_gold(spark, archive))


def snapshot_report(spark: SparkSession, archive: str) -> DataFrame:
    """The ten latest snapshots, formatted, with each price's percentage of its all-time high."""
    return tables.latest_snapshots(_load_gold(spark, archive))


def gold_daily_view(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize each coin's daily price range, closing volume and change using SQL over gold."""
    view = tables.daily_view(_load_gold(spark, archive))
    return replace_table(view, create_scratch_folder(spark, "gold_daily"))


def layer_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Row count, file count and time range of each stored layer, before the first gold build."""
    root = create_scratch_folder(spark, "lake")
    lake = Lake.under(root)
    write_bronze(
        filter_envelope_objects(read_table(spark, archive, "bronze_objects")),
        lake.bronze,
    )
    Folder(spark, lake.gold).create()
    layers = {
        "bronze": read_lines(spark, lake.bronze),
        "silver": replace_table(
            read_table(spark, archive, "silver_snapshots"), lake.silver
        ),
        "legacy": replace_table(
            read_table(spark, archive, "legacy_snapshots"), f"{root}/legacy"
        ),
        "gold": read_gold(spark, lake.gold),
    }
    return compute_storage_stats(layers)


def recent_quotes_per_asset(spark: SparkSession, archive: str) -> DataFrame:
    """The ten latest quotes per asset, with each price's percentage of its all-time high."""
    return tables.recent_quotes(read_ticks(spark, archive))


def asset_price_range(spark: SparkSession, archive: str) -> DataFrame:
    """All-time low and high per asset, with their earliest timestamps and the axis range."""
    return charts.price_ranges(read_ticks(spark, archive))


def chart_downsample(spark: SparkSession, archive: str) -> DataFrame:
    """Each asset's full history downsampled to at most 400 points, preserving highs and lows."""
    return charts.downsample(read_ticks(spark, archive))


def _load_gold(spark: SparkSession, archive: str) -> DataFrame:
    return build_gold(read_table(spark, archive, "silver_snapshots"))
