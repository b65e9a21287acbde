"""Ingest the tick stream into tables of deduplicated quotes or per-interval snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    micros,
    micros_between,
)
from quotelake.layers.ticks import TICK_ORDER, has_event_time
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.ranking import first_per_key
from quotelake.streaming.arrivals import ArrivalLog
from quotelake.streaming.job import UpsertJob, create_append_writer
from quotelake.streaming.lookups import BatchTimeStats, read_matching_versions

# Maximum absolute difference between arrival and event time for a tick to count in a snapshot.
MAX_LAG = HOUR

_ARRIVAL_ORDER = ("received_at", "tick_id")
_QUOTE_COLUMNS = (*TICK_ORDER, "price", "vol")


class QuoteIngestion(UpsertJob):
    """Deduplicates quotes, keeping the first received no matter how late a provider resends it.

    The table itself is the deduplication state, and each batch reads only the day partitions of
    its quotes. Ticks without an event time have no valid key and are quarantined in `set_aside`.
    """

    columns = (
        "asset string, source string, exact_time timestamp, tick_id bigint, received_at timestamp, "
        "price double, vol double"
    )
    key = ("exact_time", "asset", "source")
    day_of = "exact_time"

    def writers(self, ticks: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "quotes": self.upserting(ticks.filter(has_event_time())),
            "set_aside": create_append_writer(
                ticks.filter(~has_event_time()), f"{self.folder}/set_aside"
            ),
        }

    def changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        existing_df = read_matching_versions(self.table, batch_df, version).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            batch_df.withColumn("is_new", F.lit(True))
        )
        return first_per_key(combined_df, self.key, [*_ARRIVAL_ORDER, "is_new"]).filter(
            "is_new"
        )


class SnapshotSampling(UpsertJob):
    """Keeps each asset's latest on-time tick per 15-minute interval, including the current one.

    Whether a tick is on time depends only on its own timestamps, not on batch boundaries; other
    ticks are quarantined in `set_aside`. There is no watermark, so files may arrive in any order.
    Each batch is merged with the existing snapshots it affects, and an arrival log prevents ticks
    from being counted twice.
    """

    columns = (
        "asset string, slot_start timestamp, exact_time timestamp, tick_id bigint, price double, "
        "vol double, n_ticks bigint"
    )
    key = ("slot_start", "asset")
    day_of = "slot_start"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = ArrivalLog(
            spark, f"{folder}/arrivals", "tick_id bigint", "received_at"
        )

    def writers(self, ticks: DataFrame) -> dict[str, DataStreamWriter]:
        lag = F.abs(micros_between("exact_time", "received_at"))
        is_on_time = has_event_time() & (lag <= micros(MAX_LAG))
        bucketed_ticks = ticks.withColumn(
            "slot_start", floor_time("exact_time", QUARTER_HOUR)
        )
        return {
            "snapshots": self.upserting(bucketed_ticks.filter(is_on_time)),
            "set_aside": create_append_writer(
                ticks.filter(~is_on_time), f"{self.folder}/set_aside"
            ),
        }

    def changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        quote = F.struct(*_QUOTE_COLUMNS)
        new_ticks = self.log.undelivered(batch_df, "tick_id", version)
        time_stats = BatchTimeStats(batch_df, self.day_of)
        self.log.append(time_stats.rows, version)
        existing_df = read_matching_versions(
            self.table, batch_df, version, time_stats
        ).withColumn("last", quote)
        # A snapshot's tick count never decreases, so the max is the count of its latest version.
        n_ticks = F.sum("count") + F.zeroifnull(F.max("n_ticks"))
        return (
            count_distinct_by_id_range(
                new_ticks, self.key, "tick_id", last=F.max(quote)
            )
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(F.max("last").alias("last"), n_ticks.alias("n_ticks"))
            .filter(F.col("n_ticks").isNotNull())
            .select(*self.key, "last.*", "n_ticks")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("tick_id")
