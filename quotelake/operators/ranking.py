"""Select the first, last or top N rows per key, with map-side reduction before the shuffle.

Spark sorts by the keys to do this, which is fastest when the highest-cardinality key comes first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`. Nulls sort first; duplicates have no effect."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by`. Nulls sort first; duplicates have no effect."""
    return _extreme_per_key(df, keys, order_by, F.max)


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows by `order_by`, per key or overall, ranked from 1 in `rank_col`."""
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_distinct(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the `top_n` distinct rows.

    Each input partition selects its local top rows first, so only those candidates are shuffled
    for deduplication rather than the whole table.
    """
    partition_window = Window.partitionBy(*keys, "_partition").orderBy(*order_by)
    candidates_df = (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn(rank_col, F.dense_rank().over(partition_window))
        .filter(F.col(rank_col) <= n)
        .drop("_partition", rank_col)
    )
    return top_n(candidates_df.distinct(), keys, order_by, n, rank_col)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
