"""Compaction of small bronze files, one per poll, into a few files per day."""

from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.times import snapshot_date
from quotelake.layers.bronze import filter_envelope_objects
from quotelake.session import SHUFFLE_PARTITIONS
from quotelake.sources.bronze import write_bronze
from quotelake.sources.folders import Folder
from quotelake.sources.parquet import create_empty_df
from quotelake.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

_PARTITION_COL = "stored_date"


class CompactionMismatchError(RuntimeError):
    """Raised when a day's compacted files don't exactly match its input envelopes."""


def compact_objects(
    objects_df: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write each envelope verbatim as one line, partitioned by arrival date.

    `objects_df` must be complete for the days it covers. Envelopes that are already compacted are
    skipped, so a rerun adds nothing and an interrupted run can be resumed. Returns a manifest of
    those days, computed from the output files and verified against the input.

    Line breaks in a malformed payload become vertical tabs, so it fits one line and stays malformed.
    """
    spark = objects_df.sparkSession
    Folder(spark, path).create()
    single_line_text = F.translate("raw_text", "\r\n", "\v\v").alias("raw_text")
    lines_df = filter_envelope_objects(objects_df).select(
        snapshot_date("stored_at").alias(_PARTITION_COL), single_line_text
    )
    expected = lines_df.groupBy(_PARTITION_COL).agg(*_manifest_aggregates()).collect()

    def read_output() -> DataFrame:
        return read_compacted(spark, path).filter(
            F.col(_PARTITION_COL).isin([row[_PARTITION_COL] for row in expected])
        )

    missing_df = (
        lines_df
        if read_output().isEmpty()
        else lines_df.exceptAll(read_output().select(*lines_df.columns))
    )
    write_bronze(
        _repartition_by_size(missing_df, expected, file_bytes), path, [_PARTITION_COL]
    )

    n_files = F.count_distinct("file").alias("n_files")
    manifest_df = materialize(
        read_output().groupBy(_PARTITION_COL).agg(*_manifest_aggregates(), n_files)
    )
    _verify_manifest(expected, manifest_df.drop("n_files").collect())
    return manifest_df


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the `raw_text`, `stored_date` and source `file` of each compacted line."""
    lines_df = spark.read.schema(f"raw_text string, {_PARTITION_COL} string").text(
        path, pathGlobFilter="*.json"
    )
    if not lines_df.inputFiles():
        return create_empty_df(
            spark,
            StructType.fromDDL(f"raw_text string, {_PARTITION_COL} date, file string"),
        )
    file_path = F.col("_metadata.file_path").alias("file")
    return lines_df.filter("raw_text != ''").select(
        "raw_text", F.col(_PARTITION_COL).cast("date"), file_path
    )


def _manifest_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_envelopes"),
        F.sum(F.octet_length("raw_text")).alias("n_bytes"),
        F.sum(F.crc32(F.col("raw_text").cast("binary"))).alias("checksum"),
    ]


def _repartition_by_size(
    lines_df: DataFrame, manifest: list[Row], file_bytes: int
) -> DataFrame:
    """Repartition each day's lines to target an output file size of `file_bytes`."""
    files_per_day = {
        row[_PARTITION_COL]: ceil(row.n_bytes / file_bytes) for row in manifest
    }
    file_count_cases = [
        F.when(F.col(_PARTITION_COL) == day, n)
        for day, n in files_per_day.items()
        if n > 1
    ]
    # Include the partition id in the hash so that duplicate lines can also spread across files.
    salt = F.xxhash64(F.spark_partition_id(), "raw_text")
    salted_df = lines_df.withColumn(
        "file_number", F.pmod(salt, F.coalesce(*file_count_cases, F.lit(1)))
    )
    n_partitions = max(
        sum(files_per_day.values()) - len(files_per_day),
        SHUFFLE_PARTITIONS.get(lines_df.sparkSession),
    )
    return salted_df.repartition(n_partitions, _PARTITION_COL, "file_number")


def _verify_manifest(expected: list[Row], actual: list[Row]) -> None:
    """Raise `CompactionMismatchError` if the manifests, each with one row per day, differ."""
    mismatched_days = sorted(
        {str(row[_PARTITION_COL]) for row in set(expected) ^ set(actual)}
    )
    if mismatched_days:
        raise CompactionMismatchError(
            f"packed files differ from the input on {', '.join(mismatched_days)}"
        )
