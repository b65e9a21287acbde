"""Next-day forecasts of the price range and closing price.

Both models train on the days before `since` and forecast the days from `since` to `until`. The
features for each forecast come from windows that end on the previous day.
"""

from datetime import date
from math import pi, sqrt
from statistics import NormalDist

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.times import snapshot_date
from quotelake.layers.ticks import usable_ticks, with_previous_day
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.sources.scratch import materialize

# Added to ranges before the log transform, since a pegged price has a range of 0.
_RANGE_OFFSET = 0.005
# Weight, in training days, of the prior that an asset's recent level is its best forecast.
_PRIOR_DAYS = 20
# Weight, in pseudo-observations, of the market-wide mean absolute return in an asset's estimate.
_MARKET_WEIGHT = 2
# With no history, daily returns are assumed normal with this mean absolute value.
_DEFAULT_MOVE = 0.03
_UNIT_NORMAL = NormalDist(sigma=sqrt(pi / 2))


def daily_ranges(ticks: DataFrame) -> DataFrame:
    """Compute `range` = ln(high / low) and `n_ticks` per asset and day with 2+ usable ticks."""
    group_keys = ["asset", "date_jour"]
    dated = usable_ticks(ticks).withColumn("date_jour", snapshot_date("exact_time"))
    return (
        count_distinct_by_id_range(
            dated, group_keys, "tick_id", low=F.min("price"), high=F.max("price")
        )
        .groupBy(*group_keys)
        .agg(
            F.log(F.max("high") / F.min("low")).alias("range"),
            F.sum("count").alias("n_ticks"),
        )
        .filter(F.col("n_ticks") >= 2)
    )


def forecast_ranges(ranges: DataFrame, since: date, until: date) -> DataFrame:
    """Forecast the range for each `daily_ranges` row whose previous day also has a range.

    A pooled linear model combines daily, weekly and monthly lags, as in Corsi's HAR model (2009),
    with the asset's tick density. It uses log ranges and weekly and monthly medians, so outliers
    caused by bad quotes need no clipping. The target is the residual from the monthly median,
    and a ridge penalty keeps the fitted correction small when training data is scarce.
    """
    log_range = F.log(F.col("range") + _RANGE_OFFSET)
    log_tick_count = F.log("n_ticks")
    features = {
        "day_swing": F.mean(log_range).over(_trailing_window(1)),
        "week_swing": F.percentile(log_range, 0.5).over(_trailing_window(7)),
        "month_swing": F.percentile(log_range, 0.5).over(_trailing_window(30)),
        "week_density": F.mean(log_tick_count).over(_trailing_window(7)),
        "novelty": F.try_divide(F.lit(1), F.count("*").over(_trailing_window(30))),
    }
    # Interaction term: the monthly level is less reliable for assets with a short history.
    features["novel_swing"] = features["novelty"] * features["month_swing"]
    features_df = materialize(
        with_previous_day(ranges, "range")
        .withColumns({"excess": log_range - features["month_swing"], **features})
        .filter(F.col("previous_range").isNotNull())
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)

    train_df = features_df.filter(F.col("date_jour") < since)
    forecast_df = features_df.filter(_in_date_range(since, until))
    if n_examples := train_df.count():
        ridge = GeneralizedLinearRegression(
            labelCol="excess", regParam=_PRIOR_DAYS / n_examples
        )
        forecast_df = ridge.fit(train_df).transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    predicted = F.exp(F.col("month_swing") + F.col("prediction")) - _RANGE_OFFSET
    return forecast_df.select(
        "asset",
        "date_jour",
        F.col("range").alias("actual_range"),
        "previous_range",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_range"),
    )


def forecast_close_bands(
    closes: DataFrame,
    since: date,
    until: date,
    coverage: float = 0.8,
    wild_move: float = 0.3,
) -> DataFrame:
    """Compute a prediction interval for each next-day close with the given `coverage`.

    Returns are scaled by the asset's recent mean absolute return. The bounds are empirical
    quantiles of all past scaled returns, so no distribution is assumed. An absolute return above
    `wild_move` is usually a bad quote, so it is clipped to that value when estimating the scale,
    but left unclipped for the quantiles.
    """
    log_return = F.log(F.col("close") / F.col("previous_close"))
    clipped_abs_return = F.least(F.abs(log_return), F.lit(wild_move))
    features_df = materialize(
        with_previous_day(closes, "close")
        .filter(F.col("previous_close").isNotNull())
        .withColumn(
            "recent_sum",
            F.zeroifnull(F.sum(clipped_abs_return).over(_trailing_window(20))),
        )
        .withColumn("recent_count", F.count("*").over(_trailing_window(20)))
    )
    train_df = features_df.filter(F.col("date_jour") < since)

    market_scale = train_df.agg(F.mean(clipped_abs_return)).first()[0] or _DEFAULT_MOVE
    scale = (F.col("recent_sum") + _MARKET_WEIGHT * market_scale) / (
        F.col("recent_count") + _MARKET_WEIGHT
    )
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    quantiles = train_df.agg(
        F.percentile_approx(log_return / scale, quantile_levels)
    ).first()[0]
    low, high = quantiles or map(_UNIT_NORMAL.inv_cdf, quantile_levels)
    return features_df.filter(_in_date_range(since, until)).select(
        "asset",
        "date_jour",
        "previous_close",
        F.col("close").alias("actual_close"),
        (F.col("previous_close") * F.exp(low * scale)).alias("low_close"),
        (F.col("previous_close") * F.exp(high * scale)).alias("high_close"),
    )


def _trailing_window(n_rows: int) -> WindowSpec:
    return Window.partitionBy("asset").orderBy("date_jour").rowsBetween(-n_rows, -1)


def _in_date_range(since: date, until: date) -> Column:
    return F.col("date_jour").between(since, until)
