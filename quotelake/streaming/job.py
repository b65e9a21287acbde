"""Base classes and helpers for streaming jobs: checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelake.functions.times import SECOND
from quotelake.session import default_settings
from quotelake.sources.keyed_table import KeyedTable
from quotelake.sources.scratch import scratch_scope

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows and triggers."""
    return f"{duration // SECOND} seconds"


def create_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends each row of `stream` to a Parquet table exactly once."""
    return stream.writeStream.format("parquet").option("path", path)


def force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch without rewriting it; otherwise Spark won't commit its state."""
    batch_df.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """A set of streaming queries whose checkpoints and tables are stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(self, *streams: DataFrame, every: timedelta) -> list[StreamingQuery]:
        """Start the queries in the background, using `every` as the trigger interval."""
        return [
            self._start(name, writer.trigger(processingTime=format_duration(every)))
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        for name, writer in self.writers(*streams).items():
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. Its state permanently keeps the first run's shuffle partition count."""
        with default_settings(self.spark, _STREAM_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress/{name}"
            ).start()


class UpsertJob(StreamJob):
    """A job that applies each micro-batch as one upsert to a keyed table.

    Each batch is computed from the table's prior state and committed with its batch ID as the
    version. Retries are idempotent: a batch is either already committed or recomputed identically.
    """

    columns: str
    key: tuple[str, ...]
    day_of: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.columns, self.key, self.day_of
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return the rows to upsert for a batch. Defaults to the batch itself."""
        return batch_df

    def upserting(self, stream: DataFrame) -> DataStreamWriter:
        """Create a writer that upserts the `changes` for each batch of `stream` into the table."""
        return stream.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        if self.table.has_version(version):
            force_evaluation(batch_df)
            return
        with scratch_scope():
            self.table.upsert(self.changes(batch_df, version), version)
