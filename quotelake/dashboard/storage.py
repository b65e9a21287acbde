"""Per-layer storage statistics for the dashboard footer."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.envelopes import parse_json_strict
from quotelake.functions.times import parse_time
from quotelake.schemas import ENVELOPE_HEADER


def compute_storage_stats(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, non-empty file count and time range of each layer.

    Each DataFrame is a file scan of bronze lines, silver or gold. Empty layers still produce a row.
    """
    layer_stats = [_compute_layer_stats(name, df) for name, df in layers.items()]
    return reduce(DataFrame.unionByName, layer_stats)


def _compute_layer_stats(name: str, df: DataFrame) -> DataFrame:
    if "raw_text" in df.columns:
        header = parse_json_strict("raw_text", ENVELOPE_HEADER)
        df = df.withColumn("ingestion_timestamp", header["ingestion_timestamp"])
    file_timestamps = df.select(
        F.input_file_name().alias("file"), _get_time_column(df).alias("time")
    )
    return file_timestamps.agg(
        F.lit(name).alias("layer"),
        F.count("*").alias("n_rows"),
        F.count_distinct("file").alias("n_files"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _get_time_column(df: DataFrame) -> Column:
    if "ingestion_timestamp" in df.columns:
        return parse_time("ingestion_timestamp")
    return (
        F.col("exact_time")
        if "exact_time" in df.columns
        else F.lit(None).cast("timestamp")
    )
