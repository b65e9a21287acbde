"""Long-only minimum-variance portfolio allocation for each watchlist.

Each asset is a vector of scaled, mean-centred returns, with one coordinate per day. Portfolio risk
is the norm of the weighted sum of these vectors, so the optimal portfolio is the minimum-norm point
of their convex hull (Wolfe, 1976).

Each task solves this for a bounded subset of a watchlist's assets. For larger watchlists, Spark then
finds the assets that could still reduce risk and solves again with those and the current holdings.
"""

from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quotelake.layers.ticks import with_previous_day
from quotelake.operators.joins import lookup_join
from quotelake.operators.ranking import first_per_key, top_n
from quotelake.sources.scratch import materialize

ASSETS_PER_ITERATION = 512

_WATCHLIST_KEYS = ["watchlist_id"]
_WATCHLIST_BATCH_SIZE = 256
_PORTFOLIO_SCHEMA = "risk double, assets array<string>, weights array<double>, days array<int>, path array<double>"
# Converged when no asset can reduce risk by more than the relative plus the absolute tolerance.
_RELATIVE_TOLERANCE = 1e-4
_ABSOLUTE_TOLERANCE = 1e-7


def compute_min_variance_weights(
    entries: DataFrame,
    closes: DataFrame,
    min_returns: int = 10,
    assets_at_once: int = ASSETS_PER_ITERATION,
) -> DataFrame:
    """Return each asset's `weight`, with its watchlist's `least_risk` and `equal_risk`.

    `equal_risk` is the risk of the equal-weight portfolio. Returns are computed from `daily_closes`
    on consecutive days. Assets with fewer than `min_returns` returns get a null weight, and
    watchlists with only such assets get null risks. A missing return counts as zero deviation.
    """
    watchlist_assets = entries.select("watchlist_id", "asset").distinct()
    members = materialize(
        lookup_join(
            watchlist_assets, _compute_return_deviations(closes), ["asset"], "left"
        )
    )
    is_eligible = F.col("n_returns") >= max(min_returns, 2)
    eligible = members.where(is_eligible).select(
        *_WATCHLIST_KEYS, "asset", "deviations"
    )
    portfolios = _optimize_portfolios(eligible, assets_at_once).join(
        _compute_equal_weight_risk(eligible), _WATCHLIST_KEYS
    )
    weight = F.zeroifnull(F.map_from_arrays("assets", "weights")[F.col("asset")])
    return lookup_join(
        members.drop("deviations"), portfolios, _WATCHLIST_KEYS, "left"
    ).select(
        "watchlist_id",
        "asset",
        F.zeroifnull("n_returns").alias("n_returns"),
        F.when(is_eligible, weight).alias("weight"),
        F.col("risk").alias("least_risk"),
        "equal_risk",
    )


def nearest_mix(points: np.ndarray) -> np.ndarray:
    """Return non-negative weights summing to 1 that minimize the norm of `weights @ points`."""
    active = np.linalg.norm(points, axis=1).argmin(keepdims=True)
    weights = np.ones(1)
    while True:
        portfolio_vector = weights @ points[active]
        risk = np.linalg.norm(portfolio_vector)
        covariances = points @ portfolio_vector
        if not _can_reduce_risk(risk, covariances.min()):
            break
        candidate = _solve_active_set(
            points, np.append(active, covariances.argmin()), np.append(weights, 0)
        )
        if np.linalg.norm(candidate[1] @ points[candidate[0]]) >= risk:
            break
        active, weights = candidate
    return np.bincount(active, weights, len(points))


def _solve_active_set(
    points: np.ndarray, active: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the affine minimizer, dropping each point whose weight reaches zero."""
    while True:
        anchor = weights.argmax()
        directions = points[active] - points[active[anchor]]
        norms = np.linalg.norm(directions, axis=1) + _ABSOLUTE_TOLERANCE
        affine_weights = (
            np.linalg.lstsq(directions.T / norms, -points[active[anchor]])[0] / norms
        )
        affine_weights[anchor] += 1 - affine_weights.sum()
        if (affine_weights >= 0).all():
            return active, affine_weights
        negative = np.flatnonzero(affine_weights < 0)
        step_sizes = weights[negative] / (weights - affine_weights)[negative]
        new_weights = weights + step_sizes.min() * (affine_weights - weights)
        drop_index = negative[step_sizes.argmin()]
        active = np.delete(active, drop_index)
        weights = np.delete(new_weights, drop_index).clip(0)


def _can_reduce_risk(risk: float | Column, covariance: float | Column) -> bool | Column:
    """Check whether adding an asset could reduce risk, given its covariance with the portfolio."""
    return (risk > _ABSOLUTE_TOLERANCE) & (
        covariance < risk * (risk * (1 - _RELATIVE_TOLERANCE) - _ABSOLUTE_TOLERANCE)
    )


def _compute_return_deviations(closes: DataFrame) -> DataFrame:
    """Return each asset's `n_returns` and `deviations` array, bounded at one element per day."""
    returns = (
        with_previous_day(closes, "close")
        .selectExpr(
            "asset",
            "unix_date(date_jour) AS day",
            "close / previous_close - 1 AS value",
        )
        .dropna()
        .groupBy("asset")
        .agg(
            F.collect_list(F.struct("day", "value")).alias("days"),
            F.mean("value").alias("mean"),
        )
    )

    def to_deviation(day: Column) -> Column:
        scaled = F.try_divide(day["value"] - F.col("mean"), F.sqrt(F.size("days") - 1))
        return day.withField("value", scaled)

    deviations = F.transform("days", to_deviation).alias("deviations")
    return returns.select("asset", F.size("days").alias("n_returns"), deviations)


def _compute_equal_weight_risk(eligible: DataFrame) -> DataFrame:
    daily_totals = (
        eligible.select(
            *_WATCHLIST_KEYS, F.posexplode("deviations").alias("place", "deviation")
        )
        .groupBy(*_WATCHLIST_KEYS, "deviation.day")
        .agg(
            F.sum("deviation.value").alias("total"),
            F.count_if(F.expr("place = 0")).alias("n"),
        )
    )
    risk = F.sqrt(F.sum(F.col("total") ** 2)) / F.sum("n")
    return daily_totals.groupBy(*_WATCHLIST_KEYS).agg(risk.alias("equal_risk"))


def _optimize_portfolios(eligible: DataFrame, assets_at_once: int) -> DataFrame:
    """Return each watchlist's minimum `risk`, with the selected `assets` and their `weights`."""

    def add_product(acc: Column, deviation: Column) -> Column:
        portfolio_deviation = F.get(
            "path", F.array_position("days", deviation["day"]).cast("int") - 1
        )
        return acc + deviation["value"] * F.zeroifnull(portfolio_deviation)

    is_held = F.array_contains("assets", F.col("asset"))
    candidates = top_n(eligible, _WATCHLIST_KEYS, ["asset"], assets_at_once, "place")
    iterations = []
    while True:
        portfolios = _solve_per_watchlist(candidates)
        if iterations:
            previous_risk = iterations[-1].select(
                *_WATCHLIST_KEYS, F.col("risk").alias("before")
            )
            portfolios = (
                portfolios.join(previous_risk, _WATCHLIST_KEYS)
                .where("risk < before")
                .drop("before")
            )
        iterations.append(materialize(portfolios))
        scored = lookup_join(eligible, iterations[-1], _WATCHLIST_KEYS).withColumn(
            "overlap", F.aggregate("deviations", F.lit(0.0), add_product)
        )
        risk_reducing = scored.where(
            ~is_held & _can_reduce_risk(F.col("risk"), F.col("overlap"))
        )
        new_candidates = materialize(
            top_n(risk_reducing, _WATCHLIST_KEYS, ["overlap"], assets_at_once, "place")
        )
        if new_candidates.isEmpty():
            all_portfolios = reduce(DataFrame.unionByName, iterations).drop(
                "days", "path"
            )
            return first_per_key(all_portfolios, _WATCHLIST_KEYS, ["risk"])
        candidates = new_candidates.drop("place").unionByName(scored.where(is_held))


def _solve_per_watchlist(candidates: DataFrame) -> DataFrame:
    portfolio_type = DataType.fromDDL(_PORTFOLIO_SCHEMA)

    def solve(watchlists: pa.Array) -> pa.Array:
        # A batch's deviations would use about 20x as much memory as Python objects as in Arrow.
        chunks = (
            watchlists.slice(offset, _WATCHLIST_BATCH_SIZE)
            for offset in range(0, len(watchlists), _WATCHLIST_BATCH_SIZE)
        )
        arrow_type = to_arrow_type(portfolio_type)
        portfolios = [
            pa.array(
                [_solve_portfolio(watchlist.values) for watchlist in chunk], arrow_type
            )
            for chunk in chunks
        ]
        return pa.chunked_array(portfolios, arrow_type).combine_chunks()

    candidate_array = F.sort_array(
        F.collect_list(F.struct("asset", "deviations"))
    ).alias("contenders")
    portfolio = F.arrow_udf(solve, portfolio_type)("contenders").alias("mix")
    return (
        candidates.groupBy(*_WATCHLIST_KEYS)
        .agg(candidate_array)
        .select(*_WATCHLIST_KEYS, portfolio)
        .select(*_WATCHLIST_KEYS, "mix.*")
    )


def _solve_portfolio(candidates: pa.StructArray) -> dict:
    assets, deviations = candidates.flatten()
    days, values = deviations.flatten().flatten()
    days = days.dictionary_encode()
    asset_indices = np.repeat(
        np.arange(len(assets)), deviations.value_lengths().to_numpy()
    )
    points = np.zeros((len(assets), len(days.dictionary)))
    points[asset_indices, days.indices.to_numpy()] = values.to_numpy(
        zero_copy_only=False
    )
    points[np.isnan(points)] = 0
    weights = nearest_mix(points)
    portfolio_vector = weights @ points
    return {
        "risk": np.linalg.norm(portfolio_vector),
        "assets": list(compress(assets.to_pylist(), weights > 0)),
        "weights": weights[weights > 0],
        "days": days.dictionary.to_numpy(),
        "path": portfolio_vector,
    }
