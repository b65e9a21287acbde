"""Incremental version of the periodic refresh that avoids reprocessing history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotelake.layers.gold import build_gold
from quotelake.layers.silver import flatten_wide
from quotelake.plans.refresh import Lake
from quotelake.schemas import STORED_ASSETS
from quotelake.sources.folders import Folder
from quotelake.sources.parquet import REFRESH_NO, read_gold, replace_table
from quotelake.streaming.job import StreamJob


class IncrementalRefresh(StreamJob):
    """Appends envelopes from new bronze files to silver and gold in the same micro-batch.

    The job is stateless and has no watermark, so late files are never dropped and the output
    matches a full rebuild. Writes are idempotent: each batch has its own partition in each table,
    which a retry overwrites. This job must be the only writer to both tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, assets: Sequence[str] = STORED_ASSETS
    ):
        super().__init__(spark, folder)
        self.lake = Lake.under(folder, assets)

    def writers(self, envelopes: DataFrame) -> dict[str, DataStreamWriter]:
        for path in (self.lake.silver, self.lake.gold):
            if Folder(self.spark, path).glob("{_SUCCESS,_spark_metadata}"):
                raise ValueError(
                    f"{path} is a full rebuild's or a file sink's; use another folder"
                )
        return {"layers": envelopes.writeStream.foreachBatch(self._append)}

    def result(self) -> DataFrame:
        return read_gold(self.spark, self.lake.gold, self.lake.assets)

    def _append(self, envelopes: DataFrame, batch_id: int) -> None:
        lake = self.lake
        partition_dir = f"{REFRESH_NO}={batch_id}"
        silver = replace_table(
            flatten_wide(envelopes, lake.assets), f"{lake.silver}/{partition_dir}"
        )
        replace_table(build_gold(silver, lake.assets), f"{lake.gold}/{partition_dir}")
