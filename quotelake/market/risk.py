"""Asset volatility and market beta, computed from daily log returns."""

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.measures import varies
from quotelake.operators.joins import lookup_join

# Crypto assets trade every day of the year.
TRADING_DAYS = 365


def compute_volatility(
    returns: DataFrame, days: int = 30, min_returns: int = 10
) -> DataFrame:
    """Compute each asset's annualised standard deviation of returns over the trailing `days`."""
    window = (
        Window.partitionBy("asset")
        .orderBy(F.unix_date("date_jour"))
        .rangeBetween(1 - days, 0)
    )
    annualised = F.stddev_samp("log_return").over(window) * sqrt(TRADING_DAYS) * 100
    return returns.select(
        "asset",
        "date_jour",
        F.count("*").over(window).cast("int").alias("n_returns"),
        annualised.alias("volatility_pct"),
    ).filter(F.col("n_returns") >= min_returns)


def compute_betas(returns: DataFrame, base_asset: str, min_days: int = 10) -> DataFrame:
    """Regress every other asset's returns on those of `base_asset` by least squares.

    Beta, alpha and R-squared are null if the base returns are constant on the overlapping days.
    R-squared is also null if the asset's own returns are constant.
    """
    asset_return = F.col("log_return")
    base_return = F.col("base_return")
    is_base = F.col("asset") == base_asset
    base_returns = returns.filter(is_base).select(
        "date_jour", asset_return.alias("base_return")
    )
    slope = F.when(
        varies(asset_return), F.regr_slope(asset_return, base_return)
    ).otherwise(0.0)
    intercept = F.when(
        varies(asset_return), F.regr_intercept(asset_return, base_return)
    ).otherwise(F.min(asset_return))
    return (
        lookup_join(returns.filter(~is_base), base_returns, ["date_jour"])
        .groupBy("asset")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.when(varies(base_return), slope).alias("beta"),
            F.when(varies(base_return), intercept).alias("alpha"),
            F.when(
                varies(base_return) & varies(asset_return),
                F.regr_r2(asset_return, base_return),
            ).alias("r_squared"),
        )
        .filter(F.col("n_days") >= min_days)
    )
