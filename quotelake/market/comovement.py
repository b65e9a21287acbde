"""Asset correlation and similarity based on daily log returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.layers.ticks import daily_returns, filter_tracked_assets
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import compute_correlation_matrix
from quotelake.operators.neighbours import find_nearest_neighbours
from quotelake.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def compute_correlations(
    closes: DataFrame, tracked: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute pairwise return correlations of tracked assets over days when both have a return."""
    returns = daily_returns(filter_tracked_assets(closes, tracked))
    matrix = compute_correlation_matrix(
        returns,
        "asset",
        "date_jour",
        "log_return",
        n_series=tracked.count(),
        min_steps=min_days,
    )
    return matrix.toDF("asset_a", "asset_b", "n_days", "correlation")


def find_correlated_groups(
    closes: DataFrame, tracked: DataFrame, min_correlation: float = 0.75
) -> DataFrame:
    """Group tracked assets into connected components of strongly correlated pairs.

    Each group is identified by its minimum `asset` value. An asset with no edges is its own group.
    """
    edges = compute_correlations(closes, tracked).filter(
        F.col("correlation") >= min_correlation
    )
    components = connected_components(edges, "asset_a", "asset_b").withColumnRenamed(
        "node", "asset"
    )
    members = tracked.join(components, "asset", "left").select(
        "asset", F.coalesce("root", "asset").alias("group_asset")
    )
    group_sizes = members.groupBy("group_asset").agg(
        F.count("*").cast("int").alias("group_size")
    )
    return members.join(group_sizes, "group_asset").select(
        "asset", "group_asset", "group_size"
    )


def find_similar_weeks(returns: DataFrame, n: int = 3) -> DataFrame:
    """Find each asset's `n` nearest neighbours per complete week, by its seven daily returns."""
    weekday = F.weekday("date_jour")
    weekday_returns = [
        F.max(F.when(weekday == day, F.col("log_return")))
        for day in range(_DAYS_PER_WEEK)
    ]
    weekly_vectors = (
        returns.groupBy(
            F.date_sub("date_jour", weekday).alias("group"), F.col("asset").alias("id")
        )
        .agg(F.array_compact(F.array(*weekday_returns)).alias("vector"))
        .filter(F.size("vector") == _DAYS_PER_WEEK)
    )
    return find_nearest_neighbours(
        materialize(weekly_vectors), _DAYS_PER_WEEK, n
    ).select(
        F.col("id").alias("asset"),
        F.col("group").alias("week_start"),
        "place",
        "neighbour",
        "distance",
    )
