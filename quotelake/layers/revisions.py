"""Apply provider revisions (updates, inserts and deletes) to ticks and build version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.joins import split_by_bloom_filter, bloom_anti_join
from quotelake.operators.ranking import last_per_key
from quotelake.operators.running import (
    with_lag_lead_in_blocks,
    running_max,
    running_count,
    with_running_aggregates_in_blocks,
)

REVISION_ORDER = ("revised_at", "revision_id")
QUOTE_VALUES = ("asset", "source", "exact_time", "price", "vol")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each tick by `revised_at`, breaking ties by `revision_id`."""
    return last_per_key(revisions, ["tick_id"], REVISION_ORDER)


def apply_revisions(ticks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the current quotes after applying `revisions`. Unrevised ticks are not shuffled."""
    unrevised = bloom_anti_join(ticks, revisions, ["tick_id"])
    upserts = get_latest_revisions(revisions).filter(~F.col("is_delete"))
    columns = ["tick_id", *QUOTE_VALUES]
    return unrevised.select(*columns).unionByName(upserts.select(*columns))


def build_version_history(ticks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per quote version and its validity interval.

    The original tick is version 1. A revision that precedes the tick's arrival takes effect when
    the tick arrives. A delete uses a version number and closes the prior version, but emits no row.
    """
    value_cols = ["asset", "exact_time", "price", "vol"]
    originals = ticks.select(
        "tick_id", *value_cols, "received_at", F.lit(False).alias("is_delete")
    )
    changes = revisions.select("tick_id", *value_cols, *REVISION_ORDER, "is_delete")
    change_log = originals.unionByName(changes, allowMissingColumns=True)
    # Original ticks have a null revision time and ID, so they sort first.
    series = build_blocked_series(
        change_log, ["tick_id"], REVISION_ORDER, once_per="revision_id"
    )
    aggregates = {
        "version_no": running_count(),
        "arrived_at": running_max("received_at"),
    }
    versions = with_lag_lead_in_blocks(
        series,
        with_running_aggregates_in_blocks(series, aggregates),
        {"change": "revised_at"},
    )

    valid_from = F.greatest("revised_at", "arrived_at")
    next_change = F.col("next_change")
    return versions.filter(~F.col("is_delete")).select(
        "tick_id",
        F.col("version_no").cast("int"),
        *value_cols,
        valid_from.alias("valid_from"),
        F.when(next_change.isNotNull(), F.greatest(next_change, valid_from)).alias(
            "valid_to"
        ),
    )


def build_versions_with_duplicates(ticks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Like `build_version_history`, but unrevised ticks skip the shuffle and may keep duplicates."""
    unrevised, possibly_revised = split_by_bloom_filter(ticks, revisions, ["tick_id"])
    history = build_version_history(possibly_revised, revisions)
    version_cols = {
        "version_no": F.lit(1),
        "valid_from": F.col("received_at"),
        "valid_to": F.lit(None),
    }
    return history.unionByName(
        unrevised.withColumns(version_cols).select(*history.columns)
    )
