"""Walk-forward backtest: select a trend-following strategy on past data, test it out of sample."""

from collections.abc import Sequence
from math import log1p

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative tolerance for rounding error when comparing moving averages or growth factors.
_TOLERANCE = 1e-9
_STRATEGY_KEYS = ["short_n", "long_n"]


def run_walk_forward(
    closes: DataFrame,
    short_periods: Sequence[int] = (2, 3, 5),
    long_periods: Sequence[int] = (10, 15, 20),
    fold_size: int = 10,
    min_training_folds: int = 2,
    fee: float = 0.001,
) -> DataFrame:
    """Select and evaluate the best strategy to date for each asset and fold of `daily_closes`.

    A strategy holds the asset until the next close while the `short_n` moving average is above the
    `long_n` one. Trading starts once all strategies have enough history. The training period and
    each test fold start in cash, and every trade incurs `fee`. `train_growth` is the selected
    strategy's growth before the fold, `test_growth` its growth within the fold, and `hold_growth`
    the buy-and-hold benchmark. Ties go to the strategy with the shortest moving averages.
    """
    signals = _generate_signals(closes, short_periods, long_periods)
    in_position, log_fee = F.col("holds"), log1p(-fee)
    is_trade = in_position != F.lag(in_position, default=False).over(
        Window.partitionBy("asset", *_STRATEGY_KEYS).orderBy("step")
    )
    is_test_trade = F.when(F.col("step") % fold_size == 0, in_position).otherwise(
        F.col("trades")
    )
    log_return = F.sum(
        F.when(in_position, F.log(F.col("next_close") / F.col("close"))).otherwise(0.0)
    )
    folds = (
        signals.withColumn("trades", is_trade)
        .groupBy(
            "asset", *_STRATEGY_KEYS, F.floor(F.col("step") / fold_size).alias("fold")
        )
        .agg(
            F.min("date_jour").alias("fold_start"),
            F.max("next_day").alias("fold_end"),
            (log_return + log_fee * F.count_if("trades")).alias("continued"),
            F.exp(log_return + log_fee * F.count_if(is_test_trade)).alias(
                "test_growth"
            ),
            (F.max_by("next_close", "step") / F.min_by("close", "step")).alias(
                "hold_growth"
            ),
        )
    )
    strategy_window = Window.partitionBy("asset", *_STRATEGY_KEYS).orderBy("fold")
    train_log_return = F.sum("continued").over(
        strategy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fold_window = Window.partitionBy("asset", "fold")
    is_suboptimal = F.col("train_growth") < F.max("train_growth").over(fold_window) * (
        1 - _TOLERANCE
    )
    growth_cols = "train_growth", "test_growth", "hold_growth"
    return (
        folds.withColumn("train_growth", F.exp(train_log_return))
        .filter(F.col("fold") >= min_training_folds)
        .withColumn("is_beaten", is_suboptimal)
        .withColumn(
            "place",
            F.row_number().over(fold_window.orderBy("is_beaten", "long_n", "short_n")),
        )
        .filter("place = 1")
        .select("asset", "fold_start", "fold_end", *_STRATEGY_KEYS, *growth_cols)
    )


def _generate_signals(
    closes: DataFrame, short_periods: Sequence[int], long_periods: Sequence[int]
) -> DataFrame:
    """Return the position signal, `holds`, for each strategy and close-to-close `step`."""
    asset_window = Window.partitionBy("asset").orderBy("date_jour")
    periods = {*short_periods, *long_periods}
    moving_averages = {
        f"mean_{n}": F.mean("close").over(asset_window.rowsBetween(1 - n, 0))
        for n in periods
    }
    signals = [
        F.struct(
            F.lit(short).alias("short_n"),
            F.lit(long).alias("long_n"),
            (F.col(f"mean_{short}") > (1 + _TOLERANCE) * F.col(f"mean_{long}")).alias(
                "holds"
            ),
        )
        for short in short_periods
        for long in long_periods
    ]
    step_cols = {
        "step": F.row_number().over(asset_window) - max(periods),
        "next_day": F.lead("date_jour").over(asset_window),
        "next_close": F.lead("close").over(asset_window),
    }
    tradable = closes.withColumns(moving_averages | step_cols).filter(
        "step >= 0 AND next_close IS NOT NULL"
    )
    return tradable.select(
        "asset", "date_jour", "close", *step_cols, F.inline(F.array(*signals))
    )
