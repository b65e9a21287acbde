"""The common market factor: the first principal component of all assets' daily returns."""

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.sources.scratch import materialize


def compute_factor_loadings(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each asset's market factor loading and the factor's explained variance ratio.

    Assets far outnumber days, so the SVD uses days as columns and yields one factor value per
    day. An asset's `loading` is its projection onto that series.
    """
    z_scores = materialize(_standardise_returns(returns, min_returns))
    first_day, last_day, sum_of_squares = z_scores.agg(
        F.min("day"), F.max("day"), F.sum(F.col("score") ** 2)
    ).first()
    if sum_of_squares is None:
        placeholder_cols = dict.fromkeys(["loading", "explained_share"], F.lit(0.0))
        return z_scores.select("asset").withColumns(placeholder_cols)

    z_scores = z_scores.withColumn("day", F.col("day") - first_day)
    series = z_scores.groupBy("asset").agg(
        array_to_vector(_dense_series(last_day - first_day + 1)).alias("series")
    )
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(materialize(series.select("series")))
    )
    svd = matrix.computeSVD(1)
    singular_value = float(svd.s[0])
    factor = F.lit(svd.V.toArray()[:, 0].tolist())

    projection = F.sum(F.col("score") * factor[F.col("day")]) / singular_value
    sign = 1 if z_scores.agg(projection).first()[0] >= 0 else -1
    return z_scores.groupBy("asset").agg(
        (sign * projection).alias("loading"),
        F.lit(singular_value**2 / sum_of_squares).alias("explained_share"),
    )


def _standardise_returns(returns: DataFrame, min_returns: int) -> DataFrame:
    """Convert returns to per-asset z-scores, dropping assets with too few or constant returns."""
    value = F.col("log_return")
    window = Window.partitionBy("asset")
    z_score = F.try_divide(
        value - F.mean(value).over(window), F.stddev_pop(value).over(window)
    )
    has_variance = F.min(value).over(window) < F.max(value).over(window)
    standardised = returns.select(
        "asset",
        F.unix_date("date_jour").alias("day"),
        z_score.alias("score"),
        (has_variance & (F.count("*").over(window) >= min_returns)).alias("qualifies"),
    )
    return standardised.filter("qualifies").drop("qualifies")


def _dense_series(n_days: int) -> Column:
    """Aggregate an asset's z-scores into an array indexed by day, zero-filling missing days."""
    entries = F.sort_array(F.collect_list(F.struct("day", "score")))

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        gap = entry["day"] - F.coalesce(F.get(entries, index - 1)["day"], F.lit(-1)) - 1
        return F.array_append(F.array_repeat(F.lit(0.0), gap), entry["score"])

    trailing_zeros = F.array_repeat(F.lit(0.0), n_days - 1 - F.max("day"))
    return F.concat(F.flatten(F.transform(entries, pad_preceding_gap)), trailing_zeros)
