"""K-means clustering of assets by price behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import varies
from quotelake.sources.scratch import materialize

_MAX_ITERATIONS = 100


def cluster_assets(
    returns: DataFrame, k: int = 5, min_returns: int = 10, seed: int = 0
) -> DataFrame:
    """Return each asset's drift, volatility, share of up days and k-means `cluster_id`.

    The three features are standardised across assets so that they carry equal weight.
    """
    log_return = F.col("log_return")
    features = {
        "mean_return": F.mean(log_return),
        "sd_return": F.stddev_samp(log_return),
        "up_share": F.count_if(log_return > 0) / F.count("*"),
    }
    asset_stats = returns.groupBy("asset").agg(
        F.count("*").alias("n_returns"),
        *[expr.alias(name) for name, expr in features.items()]
    )
    assets = materialize(
        asset_stats.filter(F.col("n_returns") >= min_returns).drop("n_returns")
    )
    if assets.isEmpty():
        return assets.withColumn("cluster_id", F.lit(0))

    feature_stats = assets.agg(
        *[
            F.struct(F.mean(name), F.when(varies(name), F.stddev_pop(name)))
            for name in features
        ]
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = assets.withColumn("features", array_to_vector(F.array(*standardised)))
    k_means = KMeans(
        k=k, predictionCol="cluster_id", maxIter=_MAX_ITERATIONS, tol=1e-3, seed=seed
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
