"""Bad-tick classification, trained on review labels for past ticks.

A bad price deviates from both the previous and the next tick, whereas a real move persists. A
logistic regression learns the decision boundary. It is fitted from sums over all labelled ticks,
so the scores don't depend on row order or partitioning.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import varies
from quotelake.functions.times import HOUR, micros, micros_between, snapshot_date
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.running import with_lag_lead
from quotelake.sources.scratch import materialize

# Noise floor: even simultaneous quotes differ by about as much as a price moves in this time.
_NOISE_HOURS = 0.25
# Log ratios at which the raw and hourly-scaled spike features reach 0.5.
_SPIKE_THRESHOLD = 0.1
_HOURLY_SPIKE_THRESHOLD = 0.05
# Previous and next prices within this log ratio are considered to agree.
_AGREEMENT_TOLERANCE = 0.02
# Regularisation keeps the weights finite when the classes are perfectly separable.
_REG_PARAM = 1e-4

_log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Each held-out tick's `bad_score`, and the held-out ROC AUC (None if undefined)."""

    scores: DataFrame
    held_out_auc: float | None


def score_ticks(ticks: DataFrame, reviews: DataFrame, since: date) -> ScoringResult:
    """Train on labelled ticks received before `since`, and score all ticks from that date on.

    Labels on the held-out ticks are used only for evaluation.
    """
    labels = reviews.select("tick_id", F.col("is_bad").cast("double").alias("label"))
    is_labelled = F.col("label").isNotNull()
    is_held_out = F.col("received_date") >= since
    with_labels = _compute_price_jumps(ticks).join(labels, "tick_id", "left")
    features_df = materialize(
        with_labels.filter(is_held_out | is_labelled)
    ).withColumns(_build_features())

    score = _fit_score_expression(features_df.filter(~is_held_out))
    scored = features_df.filter(is_held_out).withColumn("bad_score", score)
    auc = _compute_roc_auc(scored.filter(is_labelled))
    _log.info("area under the ROC curve on verdicts since %s: %s", since, auc)
    return ScoringResult(scored.select("tick_id", "bad_score"), auc)


def evaluate_thresholds(
    scores: DataFrame, reviews: DataFrame, n_thresholds: int = 10
) -> DataFrame:
    """Compute flagged tick counts, precision and recall at evenly spaced score thresholds.

    Precision and recall cover reviewed ticks only. Reviews are biased towards suspicious ticks,
    so precision on all ticks will be lower.
    """
    score_bin = F.least(
        F.floor(F.col("bad_score") * n_thresholds), F.lit(n_thresholds - 1)
    ).alias("band")
    bin_counts = (
        scores.join(reviews, "tick_id", "left")
        .groupBy(score_bin)
        .agg(
            F.count("*").alias("n_ticks"),
            F.count("is_bad").alias("n_judged"),
            F.count_if("is_bad").alias("n_bad"),
        )
    )

    def sum_flagged(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("band") >= F.col("step"), F.col(count_col)).otherwise(0)
        )

    return (
        bin_counts.withColumn("step", F.explode(F.lit(list(range(n_thresholds)))))
        .groupBy((F.col("step") / n_thresholds).alias("threshold"))
        .agg(
            sum_flagged("n_ticks").alias("n_flagged"),
            sum_flagged("n_judged").alias("n_judged"),
            F.try_divide(sum_flagged("n_bad"), sum_flagged("n_judged")).alias(
                "precision"
            ),
            F.try_divide(sum_flagged("n_bad"), F.sum("n_bad")).alias("recall"),
        )
    )


def _compute_price_jumps(ticks: DataFrame) -> DataFrame:
    """Compute each positive price's log ratio and gap in hours to the adjacent positive prices."""
    price = F.col("price")
    keyed_ticks = ticks.select(
        "asset",
        (price > 0).alias("is_positive"),
        F.coalesce("exact_time", "received_at").alias("time"),
        "tick_id",
        price,
        snapshot_date("received_at").alias("received_date"),
    )
    order_cols = ["time", "tick_id"]
    series = build_blocked_series(
        keyed_ticks, ["asset", "is_positive"], order_cols, once_per="tick_id"
    )
    jump_cols = []
    for side, neighbour in (
        ("before", F.col("previous_tick")),
        ("after", F.col("next_tick")),
    ):
        jump = F.when(price > 0, F.log(price / neighbour["price"]))
        hours = F.abs(micros_between("time", neighbour["time"])) / micros(HOUR)
        jump_cols += [jump.alias(f"jump_{side}"), hours.alias(f"hours_{side}")]
    with_neighbours = with_lag_lead(series, tick=F.struct(*order_cols, price))
    return with_neighbours.select(
        "asset", "tick_id", price, "received_date", *jump_cols
    )


def _build_features() -> dict[str, Column]:
    """Build features from `_compute_price_jumps` columns, each from 0 to 1 (most suspicious)."""
    before = F.col("jump_before")
    after = F.col("jump_after")
    spike = _spike_magnitude(before, after)
    hourly_spike = _spike_magnitude(
        _hourly_scaled_jump("before"), _hourly_scaled_jump("after")
    )
    features = {
        "is_impossible": (F.col("price") <= 0).cast("double"),
        "spike": spike / (spike + _SPIKE_THRESHOLD),
        "hourly_spike": hourly_spike / (hourly_spike + _HOURLY_SPIKE_THRESHOLD),
        "spike_between_equals": spike
        / (spike + F.abs(before - after) + _AGREEMENT_TOLERANCE),
    }
    features["one_sided_spike"] = F.when(
        before.isNull() | after.isNull(), features["spike"]
    )
    return {name: F.zeroifnull(expr) for name, expr in features.items()}


def _spike_magnitude(before: Column, after: Column) -> Column:
    """Return the smaller absolute jump, or 0 if the price lies between its two neighbours."""
    return F.when(before * after < 0, 0.0).otherwise(
        F.least(F.abs(before), F.abs(after))
    )


def _hourly_scaled_jump(side: str) -> Column:
    """Scale a jump to one hour using the square-root-of-time rule for a random walk."""
    return F.col(f"jump_{side}") / F.sqrt(F.col(f"hours_{side}") + _NOISE_HOURS)


def _fit_score_expression(train_df: DataFrame) -> Column:
    """Fit the model and return its score as a column expression.

    Falls back to a heuristic if the label or all of the features are constant.
    """
    feature_cols = list(_build_features())
    label_varies, *features_vary = train_df.agg(
        *map(varies, ["label", *feature_cols])
    ).first()
    input_cols = [
        name for name, has_variance in zip(feature_cols, features_vary) if has_variance
    ]
    if not (label_varies and input_cols):
        _log.warning(
            "the verdicts teach nothing, so ticks are scored by a rule of thumb"
        )
        return F.greatest("is_impossible", "spike")

    features_df = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        train_df
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=_REG_PARAM).fit(
        features_df
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(input_cols, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _compute_roc_auc(labelled: DataFrame) -> float | None:
    if not labelled.agg(varies("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="bad_score", numBins=0
    ).evaluate(labelled)
