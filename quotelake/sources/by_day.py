"""Tables partitioned by day, so jobs read and overwrite only the partitions they need."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.sources.parquet import create_empty_df


def collect_distinct_days(df: DataFrame, day: Column) -> set[date]:
    """Collect distinct non-null days. The result is bounded by the date range, not the row count."""
    return {
        row.day for row in df.select(day.alias("day")).dropna().distinct().collect()
    }


def rebalance_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Rebalance by day to write fewer files; Spark splits oversized partitions."""
    return df.hint("rebalance", day_column)


def write_day_partitions(df: DataFrame, path: str, day_column: str) -> None:
    """Overwrite only the day partitions present in `df`."""
    writer = rebalance_by_day(df, day_column).write.partitionBy(day_column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_day_partitions(
    df: DataFrame, path: str, day_column: str, days: Collection[date]
) -> None:
    """Overwrite the partitions for `days` with `df`, clearing those with no rows in `df`."""
    empty_days = set(days) - collect_distinct_days(df, F.col(day_column))
    write_day_partitions(df, path, day_column)
    empty_df = create_empty_df(df.sparkSession, df.drop(day_column).schema)
    for day in empty_days:
        empty_df.write.mode("overwrite").parquet(f"{path}/{day_column}={day}")
