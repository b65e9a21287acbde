"""Apply provider revisions to the quote table and restate the daily metrics derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import snapshot_date
from quotelake.layers.revisions import (
    QUOTE_VALUES,
    REVISION_ORDER,
    apply_revisions,
    get_latest_revisions,
)
from quotelake.layers.ticks import TICK_ORDER, usable_ticks
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.sources.keyed_table import IS_DELETED, KeyedTable
from quotelake.sources.scratch import materialize

_ASSET_DAY_KEYS = ["asset", "date_jour"]
_METRIC_COLS = ("count", "high", "close")


def get_quote_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current quotes, each with its last applied revision, if any."""
    schema = (
        "tick_id bigint, asset string, source string, exact_time timestamp, price double, "
        "vol double, revision_id bigint, revised_at timestamp"
    )
    return KeyedTable(spark, path, schema, key=["tick_id"])


def insert_new_quotes(ticks_df: DataFrame, table: KeyedTable) -> None:
    """Insert ticks into the quote table as unrevised quotes, skipping existing or deleted ids."""
    null_revision_cols = dict.fromkeys(REVISION_ORDER, F.lit(None))
    quotes_df = (
        ticks_df.select("tick_id", *QUOTE_VALUES)
        .distinct()
        .withColumns(null_revision_cols)
    )
    if table.has_version(0):
        existing_df = table.read_with_deleted(where=_in_id_range(ticks_df))
        table.upsert(quotes_df.join(existing_df, "tick_id", "left_anti"))
    else:
        table.replace(quotes_df)


def merge_revisions(revisions_df: DataFrame, table: KeyedTable) -> None:
    """Atomically merge updates, inserts and deletes into the quote table.

    A revision is applied only if it is newer than the stored revision for its tick, including
    deleted ticks. Revisions can therefore arrive out of order, across any number of runs.
    """
    table.upsert(compute_revision_changes(revisions_df, table))


def compute_revision_changes(
    revisions_df: DataFrame, table: KeyedTable, before: int | None = None
) -> DataFrame:
    """Compute the changes that `revisions_df` makes to the quote table.

    If `before` is given, compare against the table's state before that version. A tick can be passed
    as a revision with a null revision timestamp and id, which any real revision supersedes.
    """
    is_revised = F.col("revision_id").isNotNull()
    applied_df = table.read_with_deleted(
        before, where=_in_id_range(revisions_df) & is_revised
    )
    sort_key = F.struct(*REVISION_ORDER)
    return (
        get_latest_revisions(revisions_df)
        .join(
            applied_df.select("tick_id", sort_key.alias("applied")), "tick_id", "left"
        )
        .filter(F.col("applied").isNull() | (sort_key > F.col("applied")))
        .select(
            "tick_id",
            *QUOTE_VALUES,
            *REVISION_ORDER,
            F.col("is_delete").alias(IS_DELETED),
        )
    )


def get_daily_price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of published `daily_prices`."""
    schema = "asset string, date_jour date, count bigint, high double, close double"
    return KeyedTable(spark, path, schema, key=_ASSET_DAY_KEYS)


def daily_prices(quotes_df: DataFrame) -> DataFrame:
    """Compute the `count`, `high` and `close` of valid quotes per asset and UTC day."""
    partials_df = count_distinct_by_id_range(
        usable_ticks(quotes_df).withColumn("date_jour", snapshot_date("exact_time")),
        _ASSET_DAY_KEYS,
        "tick_id",
        high=F.max("price"),
        last=F.max(F.struct(*TICK_ORDER, "price")),
    )
    return partials_df.groupBy(*_ASSET_DAY_KEYS).agg(
        F.sum("count").alias("count"),
        F.max("high").alias("high"),
        F.max("last")["price"].alias("close"),
    )


def restate(
    ticks_df: DataFrame, revisions_df: DataFrame, table: KeyedTable
) -> DataFrame:
    """Recompute daily prices from the revised quotes and upsert only the changed rows into `table`.

    `ticks_df` and `revisions_df` must contain the full history. Returns the changed asset-days with
    their old and new metrics, for downstream consumers of the old values.
    """
    revised_df = daily_prices(apply_revisions(ticks_df, revisions_df))
    old_df = table.read().withColumnsRenamed(
        {name: f"old_{name}" for name in _METRIC_COLS}
    )
    new_df = revised_df.withColumnsRenamed(
        {name: f"new_{name}" for name in _METRIC_COLS}
    )
    old_cols, new_cols = (
        [f"{prefix}_{name}" for name in _METRIC_COLS] for prefix in ("old", "new")
    )
    changed_df = materialize(
        old_df.join(new_df, _ASSET_DAY_KEYS, "full")
        .fillna(0, subset=["old_count", "new_count"])
        .filter(F.struct(*old_cols) != F.struct(*new_cols))
        .select(
            *_ASSET_DAY_KEYS,
            *[name for pair in zip(old_cols, new_cols) for name in pair],
        )
    )
    updates_df = changed_df.withColumnsRenamed(dict(zip(new_cols, _METRIC_COLS)))
    table.upsert(updates_df.withColumn(IS_DELETED, F.col("count") == 0))
    return changed_df


def _in_id_range(df: DataFrame) -> Column:
    """Build a predicate for the `tick_id` range of `df`.

    Ids increase roughly with time, so the predicate lets a scan skip most of a long history.
    """
    return F.col("tick_id").between(*df.agg(F.min("tick_id"), F.max("tick_id")).first())
