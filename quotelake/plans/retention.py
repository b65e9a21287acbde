"""Tick retention: keep recent days in full, downsample older ones to one quote per asset and hour."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import HOUR, period_number, snapshot_date
from quotelake.layers.ticks import TICK_ORDER, is_valid_tick
from quotelake.operators.ranking import last_per_key
from quotelake.sources.archive import TABLE_SCHEMAS
from quotelake.sources.by_day import (
    collect_distinct_days,
    rebalance_by_day,
    replace_day_partitions,
)
from quotelake.sources.folders import Folder
from quotelake.sources.scratch import materialize

FULL_RESOLUTION_DAYS = 30

_PARTITION_COL = "date_jour"


def append_ticks_by_day(ticks_df: DataFrame, path: str) -> None:
    """Append ticks that are not already in the table, partitioned by UTC date.

    Ticks without a timestamp go to the null partition.
    """
    spark = ticks_df.sparkSession
    day = F.col(_PARTITION_COL)
    dated_df = ticks_df.withColumn(_PARTITION_COL, snapshot_date("exact_time"))
    new_df = dated_df.distinct()
    if Folder(spark, path).glob(f"{_PARTITION_COL}=*"):
        existing_df = read_ticks_by_day(spark, path).filter(
            day.isin(collect_distinct_days(dated_df, day)) | day.isNull()
        )
        new_df = new_df.join(existing_df, "tick_id", "left_anti")
    rebalance_by_day(new_df, _PARTITION_COL).write.parquet(
        path, mode="append", partitionBy=_PARTITION_COL
    )


def read_ticks_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `append_ticks_by_day`."""
    return spark.read.schema(
        f"{TABLE_SCHEMAS['quote_ticks']}, {_PARTITION_COL} date"
    ).parquet(path)


def downsample_ticks(
    spark: SparkSession, path: str, today: date, full_days: int = FULL_RESOLUTION_DAYS
) -> None:
    """Downsample only the partitions older than the `full_days`-day window ending on `today`.

    The last valid tick per asset and hour is retained, so hourly and daily closes don't change.
    Partitions with no rows to remove, such as those already downsampled, are not rewritten.
    """
    day = F.col(_PARTITION_COL)
    cutoff = today - timedelta(days=full_days - 1)
    old_df = read_ticks_by_day(spark, path).filter(day < cutoff)
    valid_df = old_df.filter(is_valid_tick()).withColumn(
        "hour", period_number("exact_time", HOUR)
    )
    downsampled_df = materialize(
        last_per_key(valid_df, ["hour", "asset"], TICK_ORDER).drop("hour")
    )
    affected_days = collect_distinct_days(
        old_df.groupBy(day).count().subtract(downsampled_df.groupBy(day).count()), day
    )
    replace_day_partitions(
        downsampled_df.filter(day.isin(affected_days)),
        path,
        _PARTITION_COL,
        affected_days,
    )
