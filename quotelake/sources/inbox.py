"""Streaming file sources for feed landing directories."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.archive import TABLE_SCHEMAS


def stream_inbox(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in `path` with the schema of `table`, oldest file first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(**rate_limit_options(max_files)).parquet(path)


def rate_limit_options(max_files: int | None) -> dict[str, int]:
    """Return reader options that split a backlog into separately committed micro-batches."""
    return {"maxFilesPerTrigger": max_files} if max_files else {}
