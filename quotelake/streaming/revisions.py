"""Streaming jobs that combine the tick stream with the providers' revision stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions.measures import pct_change
from quotelake.functions.times import DAY, seconds_between
from quotelake.layers.ticks import TICK_ORDER, is_valid_tick
from quotelake.operators.intervals import Span
from quotelake.operators.joins import lookup_join
from quotelake.operators.ranking import first_per_key, top_n
from quotelake.plans.restatement import compute_revision_changes, get_quote_table
from quotelake.sources.keyed_table import IS_DELETED
from quotelake.sources.scratch import materialize
from quotelake.streaming.arrivals import BATCH_NO, ArrivalLog
from quotelake.streaming.job import UpsertJob

# A revision counts as recent if it is made within this interval before or after its tick arrives.
MAX_REVISION_DELAY = DAY
MAX_CANDIDATES = 8

_QUOTE_COLUMNS = (*TICK_ORDER, "price", "vol", "is_revised")


class CurrentQuotes(UpsertJob):
    """Maintains a serving table of each asset's latest valid, non-deleted quote.

    If that quote is deleted, the previous one becomes current. To avoid scanning the history, each
    asset stores a shortlist of its latest quotes, ending in a truncation marker if there are more.
    The list is rebuilt from the full quote table only when no quotes remain ahead of the marker.
    """

    columns = (
        "asset string, shortlist array<struct<exact_time: timestamp, tick_id: bigint, "
        "price: double, vol: double, is_revised: boolean, is_marker: boolean>>"
    )
    key = ("asset",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quotes = get_quote_table(spark, f"{folder}/quotes")

    def writers(
        self, ticks: DataFrame, revisions: DataFrame
    ) -> dict[str, DataStreamWriter]:
        original_ticks = ticks.drop("received_at").withColumn("is_delete", F.lit(False))
        change_events = original_ticks.unionByName(revisions, allowMissingColumns=True)
        return {"current": self.upserting(change_events)}

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        self.quotes.upsert(
            compute_revision_changes(batch, self.quotes, before=version), version
        )
        changed_quotes = self.quotes.read_change(version)

        stored = self.table.read(before=version)
        entries = stored.select("asset", F.inline("shortlist"))
        is_replaced = (entries["tick_id"] == changed_quotes["tick_id"]) & ~entries[
            "is_marker"
        ]
        retained = entries.join(changed_quotes, is_replaced, "left_anti")
        incoming = _select_candidates(changed_quotes.filter(~F.col(IS_DELETED)))
        shortlists = self._refilled(
            materialize(_get_latest_candidates(retained.unionByName(incoming)))
        )
        return (
            shortlists.join(
                stored.withColumnRenamed("shortlist", "stored"), "asset", "full"
            )
            .filter(~F.col("shortlist").eqNullSafe(F.col("stored")))
            .withColumn(IS_DELETED, F.col("shortlist").isNull())
        )

    def result(self) -> DataFrame:
        latest = F.col("shortlist")[0]
        fields = ("tick_id", "exact_time", "price", "vol", "is_revised")
        return self.table.read().select(
            "asset", *[latest[name].alias(name) for name in fields]
        )

    def _refilled(self, shortlists: DataFrame) -> DataFrame:
        is_exhausted = F.col("shortlist")[0]["is_marker"]
        assets_to_refill = shortlists.filter(is_exhausted).select("asset")
        if assets_to_refill.isEmpty():
            return shortlists
        # A revision can move a tick to another asset, so look up the ticks by ID.
        tick_ids = lookup_join(
            self.quotes.read_versions(), assets_to_refill, ["asset"], "left_semi"
        ).select("tick_id")
        quotes = self.quotes.read_at_least(materialize(tick_ids))
        history = lookup_join(_select_candidates(quotes), assets_to_refill, ["asset"])
        return shortlists.filter(~is_exhausted).unionByName(
            _get_latest_candidates(history)
        )


class RevisionImpact(UpsertJob):
    """Joins each recent revision to its tick to measure the correction to the published price.

    Either side may arrive first. Both are logged, and each batch is joined only with rows that
    arrived within `MAX_REVISION_DELAY` of it, so the cost per batch doesn't grow with the history.
    """

    columns = (
        "revision_id bigint, tick_id bigint, asset string, is_delete boolean, old_price double, "
        "new_price double, delay_seconds double, change_pct double"
    )
    key = ("revision_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        tick_schema = "tick_id bigint, asset string, old_price double"
        revision_schema = (
            "revision_id bigint, tick_id bigint, is_delete boolean, new_price double"
        )
        self.ticks = ArrivalLog(
            spark, f"{folder}/arrivals/ticks", tick_schema, "arrival"
        )
        self.revisions = ArrivalLog(
            spark, f"{folder}/arrivals/revisions", revision_schema, "arrival"
        )

    def writers(
        self, ticks: DataFrame, revisions: DataFrame
    ) -> dict[str, DataStreamWriter]:
        tick_events = ticks.withColumnsRenamed(
            {"received_at": "arrival", "price": "old_price"}
        )
        new_price = F.when(~F.col("is_delete"), F.col("price"))
        revision_events = revisions.withColumns(
            {"arrival": F.col("revised_at"), "new_price": new_price}
        )
        events = tick_events.unionByName(
            revision_events, allowMissingColumns=True
        ).select(
            "arrival",
            "tick_id",
            "asset",
            "old_price",
            "revision_id",
            "is_delete",
            "new_price",
        )
        return {"matches": self.upserting(events)}

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        is_revision = F.col("revision_id").isNotNull()
        self.ticks.append(batch.filter(~is_revision), version)
        self.revisions.append(batch.filter(is_revision), version)

        arrival_range = Span.of(batch, "arrival").widened(MAX_REVISION_DELAY)
        revisions = self.revisions.read(arrival_range)
        revised_ids = revisions.select("tick_id").distinct()
        ticks = lookup_join(
            self.ticks.read(arrival_range), revised_ids, ["tick_id"], "left_semi"
        )
        original_ticks = first_per_key(
            ticks, ["tick_id"], [BATCH_NO]
        ).withColumnsRenamed({"arrival": "received_at", BATCH_NO: "tick_batch_no"})

        delay = seconds_between("received_at", "arrival")
        change_pct = F.when(
            F.col("old_price") > 0, pct_change("old_price", "new_price")
        )
        return (
            lookup_join(
                first_per_key(revisions, ["revision_id"], [BATCH_NO]),
                original_ticks,
                ["tick_id"],
            )
            .filter(F.greatest(BATCH_NO, "tick_batch_no") == version)
            .filter(F.abs(delay) <= MAX_REVISION_DELAY.total_seconds())
            .withColumns({"delay_seconds": delay, "change_pct": change_pct})
        )


def _select_candidates(quotes: DataFrame) -> DataFrame:
    """Return the quotes eligible to be an asset's current quote, as shortlist entries."""
    valid_quotes = quotes.filter(is_valid_tick()).withColumn(
        "is_revised", F.col("revision_id").isNotNull()
    )
    return valid_quotes.select(
        "asset", *_QUOTE_COLUMNS, F.lit(False).alias("is_marker")
    )


def _get_latest_candidates(entries: DataFrame) -> DataFrame:
    """Collect each asset's latest entries, newest first. A full list's last entry is its marker."""
    newest_first = [F.desc(name) for name in TICK_ORDER]
    is_marker = F.col("is_marker") | (F.col("place") == MAX_CANDIDATES)
    entry = F.struct(*_QUOTE_COLUMNS, is_marker.alias("is_marker"))
    return (
        top_n(entries, ["asset"], newest_first, MAX_CANDIDATES, "place")
        .groupBy("asset")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("shortlist"))
    )
