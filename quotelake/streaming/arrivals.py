"""A log of rows from previous micro-batches, looked up by arrival time.

A state store would need a lookup, a write and an eviction for every tick, although few ticks are
ever needed again. Appending to Parquet is much cheaper. It also needs no watermark, so no data is
dropped when a feed arrives out of order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.times import WEEK, micros, period_number
from quotelake.operators.intervals import Span
from quotelake.operators.joins import lookup_join
from quotelake.sources.folders import Folder
from quotelake.sources.parquet import read_folders

BATCH_NO = "batch_no"
_MICROS = "arrival_micros"
_WEEK = "week"


@dataclass(frozen=True)
class ArrivalLog:
    """An append-only log of a stream's `columns` and `arrival` times, partitioned by week.

    Retried batches are logged again, so readers must tolerate duplicates. A partition can be
    expired once no more rows can be delivered for its week.
    """

    spark: SparkSession
    path: str
    columns: str
    arrival: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch to the log."""
        metadata_columns = {
            BATCH_NO: F.lit(batch_id).cast("bigint"),
            # Integers have statistics in any Parquet file, enabling data skipping by arrival time.
            _MICROS: F.unix_micros(self.arrival),
            _WEEK: period_number(self.arrival, WEEK),
        }
        log_df = df.withColumns(metadata_columns).select(*self._schema().names, _WEEK)
        log_df.write.mode("append").partitionBy(_WEEK).parquet(self.path)

    def read(self, span: Span) -> DataFrame:
        """Read the rows that arrived within `span`, including their `batch_no`."""
        weeks = range(span.first // micros(WEEK), span.last // micros(WEEK) + 1)
        paths = Folder(self.spark, self.path).partitions(_WEEK, weeks)
        df = read_folders(self.spark, paths, self._schema()).filter(
            F.col(_MICROS).between(*span)
        )
        return df.withColumn(self.arrival, F.timestamp_micros(_MICROS)).drop(_MICROS)

    def undelivered(self, df: DataFrame, id_column: str, batch_id: int) -> DataFrame:
        """Deduplicate a batch against earlier batches by `id_column`.

        Duplicates share an arrival time, so only the overlapping time range needs to be compared.
        """
        if batch_id == 0:
            return df
        seen_df = self.read(Span.of(df, self.arrival)).filter(
            F.col(BATCH_NO) < batch_id
        )
        return lookup_join(
            df, seen_df.select(id_column).distinct(), [id_column], "left_anti"
        )

    def _schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, {BATCH_NO} bigint, {_MICROS} bigint"
        )
