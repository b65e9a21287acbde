"""Backfill of late-arriving bronze objects into a gold table partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from quotelake.functions.times import snapshot_date
from quotelake.schemas import STORED_ASSETS, gold_schema
from quotelake.sources.by_day import collect_distinct_days, write_day_partitions
from quotelake.sources.folders import Folder
from quotelake.sources.scratch import materialize


def is_late() -> Column:
    """Check whether a `build_dated_gold` row's source object arrived after its snapshot date."""
    return snapshot_date("stored_at") > F.col("date_jour")


def read_dated_gold(
    spark: SparkSession, path: str, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Read a table of `build_dated_gold` rows partitioned by `date_jour`."""
    schema = (
        gold_schema(assets)
        .add("object_key", StringType())
        .add("stored_at", TimestampType())
    )
    return spark.read.schema(schema).parquet(path)


def backfill(
    df: DataFrame, path: str, assets: Sequence[str] = STORED_ASSETS
) -> set[date]:
    """Insert the `build_dated_gold` rows missing from the table and return the rewritten dates.

    Rows are matched on `object_key`, so a rerun rewrites nothing, while identical payloads with
    different keys are all kept. Partitions for other dates are neither read nor modified.
    """
    day = F.col("date_jour")
    Folder(df.sparkSession, path).create()
    target_df = read_dated_gold(df.sparkSession, path, assets)
    existing_df = target_df.filter(day.isin(collect_distinct_days(df, day)))
    new_df = materialize(df.join(existing_df, "object_key", "left_anti"))
    affected_days = collect_distinct_days(new_df, day)
    if affected_days:
        write_day_partitions(
            target_df.filter(day.isin(affected_days)).unionByName(new_df),
            path,
            "date_jour",
        )
    return affected_days
