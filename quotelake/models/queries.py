"""Queries that train and apply the models on the archive's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.layers.ticks import daily_closes, daily_returns, snapshots
from quotelake.models import forecasts, regimes
from quotelake.models.bad_ticks import score_ticks, evaluate_thresholds
from quotelake.models.clusters import cluster_assets
from quotelake.models.factor import compute_factor_loadings
from quotelake.models.holdout import get_holdout_period
from quotelake.sources.archive import read_table, read_ticks
from quotelake.sources.scratch import materialize


def bad_tick_classifier(spark: SparkSession, archive: str) -> DataFrame:
    """Predict bad-tick probabilities for the last three weeks, training on earlier reviews."""
    ticks = read_ticks(spark, archive)
    since, _ = get_holdout_period(ticks)
    return score_ticks(ticks, read_table(spark, archive, "tick_reviews"), since).scores


def bad_tick_thresholds(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate bad-tick scores against held-out labels to help choose a decision threshold."""
    ticks = read_ticks(spark, archive)
    reviews = read_table(spark, archive, "tick_reviews")
    since, _ = get_holdout_period(ticks)
    scores, auc = score_ticks(ticks, reviews, since)
    return evaluate_thresholds(scores, reviews).withColumn(
        "held_out_auc", F.lit(auc).cast("double")
    )


def daily_range_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Return next-day forecasts of each asset's price range over the last three weeks."""
    ticks = read_ticks(spark, archive)
    return forecasts.forecast_ranges(
        forecasts.daily_ranges(ticks), *get_holdout_period(ticks)
    )


def close_forecast_interval(spark: SparkSession, archive: str) -> DataFrame:
    """Return 80% prediction intervals for the last three weeks' closes, to flag anomalies."""
    ticks = read_ticks(spark, archive)
    return forecasts.forecast_close_bands(
        daily_closes(ticks), *get_holdout_period(ticks)
    )


def asset_behaviour_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Group assets into five clusters by drift, volatility and share of up days."""
    return cluster_assets(daily_returns(daily_closes(read_ticks(spark, archive))))


def market_factor_loadings(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each asset's loading on the common market factor."""
    return compute_factor_loadings(
        daily_returns(daily_closes(read_ticks(spark, archive)))
    )


def market_regimes(spark: SparkSession, archive: str) -> DataFrame:
    """Segment each asset's history into calm, trending and turbulent regimes."""
    moves = materialize(
        regimes.compute_scaled_moves(snapshots(read_ticks(spark, archive)))
    )
    model, log_likelihood = regimes.fit_and_validate(moves)
    log_likelihood_col = (
        F.lit(log_likelihood).cast("double").alias("held_out_log_likelihood")
    )
    return regimes.decode_phases(moves, model).select("*", log_likelihood_col)
