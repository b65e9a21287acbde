"""Detect calm, trending and turbulent regimes with one hidden Markov model shared by all assets.

Observations are snapshot returns scaled by the asset's typical return, so regimes are relative to
each asset's own volatility and short histories benefit from pooling with long ones. The model is
fitted by expectation-maximisation: in each iteration, tasks reduce whole series to sufficient
statistics, Spark sums them, and the totals are used to update the parameters.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import QUARTER_HOUR, period_number, period_start
from quotelake.models.markov import viterbi_decode, compute_posteriors
from quotelake.operators.recurrences import map_series
from quotelake.sources.scratch import materialize

# Regime label and drift direction of each hidden state. The two trending states are symmetric.
STATES = (("calm", 0), ("trending", 1), ("trending", -1), ("turbulent", 0))

_DIRECTIONS = np.array([direction for _, direction in STATES])
# The median absolute value of a standard normal variable.
_NORMAL_MEDIAN = 0.6745
# Some moves are bad quotes. These are equally likely in every state, so they cause no transitions.
_MAX_MOVE = 10
_BAD_QUOTE_DENSITY = 0.02 / (2 * _MAX_MOVE)
# Priors, expressed as pseudo-counts per series and state. They encode a phase duration of about
# one day and each state's distribution of moves. The data dominates them in long series.
_PRIOR_STAYS, _PRIOR_SWITCHES = 96, 1
_PRIOR_MOVES = 16
_PRIOR_DRIFT = 0.7
_PRIOR_VARIANCES = np.array([0.5, 1.0, 1.0, 6.0])
_MOVES_PER_BATCH = 500_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: trend drift, per-state variances and the transition matrix."""

    drift: float
    variances: np.ndarray
    transitions: np.ndarray

    @classmethod
    def prior(cls) -> "RegimeModel":
        """Return a model initialised from the priors."""
        counts = _prior_transition_counts()
        return cls(
            _PRIOR_DRIFT, _PRIOR_VARIANCES, counts / counts.sum(axis=1, keepdims=True)
        )

    def likelihoods(self, moves: np.ndarray) -> np.ndarray:
        """Return emission likelihoods per move and state, equal across states for NaN moves."""
        density = moves[:, None] - self.drift * _DIRECTIONS
        density **= 2
        density /= -2 * self.variances
        np.exp(density, out=density)
        density /= np.sqrt(2 * np.pi * self.variances)
        density[np.isnan(density)] = 0
        density += _BAD_QUOTE_DENSITY
        return density


def compute_scaled_moves(snapshots: DataFrame) -> DataFrame:
    """Compute each `asset` and `slot`'s `log_return` and its volatility-scaled value, `move`.

    Returns are measured from the previous snapshot. An unchanged price indicates a peg or a stale
    feed and carries no market signal. Its move is null, like the first move of a series, and is
    treated as missing in both fitting and decoding.
    """
    asset_window = Window.partitionBy("asset").orderBy("slot")
    log_return = F.log(F.col("price") / F.lag("price").over(asset_window))
    returns_df = snapshots.withColumn(
        "slot", period_number("slot_start", QUARTER_HOUR)
    ).select(
        "asset",
        "slot",
        log_return.alias("log_return"),
        (log_return / F.sqrt(F.col("slot") - F.lag("slot").over(asset_window))).alias(
            "move"
        ),
    )
    abs_move = F.nullifzero(F.abs("move"))
    scale = (
        F.percentile_approx(abs_move, 0.5, 1000).over(Window.partitionBy("asset"))
        / _NORMAL_MEDIAN
    )
    return returns_df.withColumn("move", F.nullifzero("move") / scale)


def fit_regimes(
    moves: DataFrame,
    start: RegimeModel | None = None,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> RegimeModel:
    """Fit the model to scaled moves until the mean log-likelihood converges within `tolerance`."""
    series_df = materialize(_collect_asset_series(moves))
    model = start or RegimeModel.prior()
    previous_log_likelihood = -np.inf
    for _ in range(max_iterations):
        stats = _compute_sufficient_stats(series_df, model)
        if (
            stats.empty
            or abs(_mean_log_likelihood(stats) - previous_log_likelihood) < tolerance
        ):
            return model
        model = _estimate_map_parameters(stats)
        previous_log_likelihood = _mean_log_likelihood(stats)
    _log.warning("the regime model has not converged in %d passes", max_iterations)
    return model


def fit_and_validate(moves: DataFrame) -> tuple[RegimeModel, float | None]:
    """Return the model fitted on all assets and a holdout log-likelihood.

    About 20% of the assets are held out and scored with a model trained on the rest.
    """
    is_held_out = F.pmod(F.xxhash64("asset"), 5) == 0
    train_model = fit_regimes(moves.where(~is_held_out))
    return fit_regimes(moves, train_model), compute_log_likelihood(
        moves.where(is_held_out), train_model
    )


def compute_log_likelihood(moves: DataFrame, model: RegimeModel) -> float | None:
    """Return the mean log-likelihood per scaled move, or None if there are no moves."""
    stats = _compute_sufficient_stats(_collect_asset_series(moves), model)
    return None if stats.empty else _mean_log_likelihood(stats)


def decode_phases(moves: DataFrame, model: RegimeModel) -> DataFrame:
    """Segment each asset's full history into numbered phases, split at regime changes.

    `pct_change` is the price change over the phase, and its sign gives a trend's direction.
    """
    schema = (
        "asset string, phase_no int, regime string, previous_regime string, first_slot bigint, "
        "last_slot bigint, n_snapshots bigint, log_return double"
    )
    decoded_df = map_series(
        moves, "asset", "slot", lambda pdf: _decode_phases_batch(pdf, model), schema
    )
    return decoded_df.select(
        "asset",
        "phase_no",
        "regime",
        "previous_regime",
        period_start("first_slot", QUARTER_HOUR).alias("phase_start"),
        period_start(F.col("last_slot") + 1, QUARTER_HOUR).alias("phase_end"),
        "n_snapshots",
        (F.expm1("log_return") * 100).alias("pct_change"),
    )


def _collect_asset_series(moves: DataFrame) -> DataFrame:
    """Collect an ordered array of moves for each asset with at least one non-null move.

    The array length is bounded by the number of time slots in the history.
    """
    ordered_moves = F.sort_array(F.collect_list(F.struct("slot", "move")))["move"]
    series_df = moves.groupBy("asset").agg(
        ordered_moves.alias("moves"), F.count("move").alias("n_known")
    )
    return series_df.where("n_known > 0").select("moves")


def _compute_sufficient_stats(series_df: DataFrame, model: RegimeModel) -> pd.DataFrame:
    """Return sufficient statistics summed over all series, one row per state (E-step)."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_batch in _iter_series_batches(batch["moves"]):
                yield pa.RecordBatch.from_pandas(
                    _compute_sufficient_stats_batch(series_batch, model)
                )

    stat_cols = [
        "n_series",
        "n_moves",
        "fit",
        "weight",
        "total",
        "squares",
        *_transition_column_names(),
    ]
    schema = ", ".join(["state int", *(f"{name} double" for name in stat_cols)])
    rows = (
        series_df.mapInArrow(compute_partition_stats, schema)
        .groupBy("state")
        .sum(*stat_cols)
        .collect()
    )
    return pd.DataFrame(sorted(rows), columns=["state", *stat_cols])


def _iter_series_batches(series: pa.ListArray) -> Iterator[pa.ListArray]:
    """Iterate over zero-copy slices of whole series, each with about `_MOVES_PER_BATCH` moves.

    This lets the caller unpack only one batch at a time.
    """
    batch_ids = np.cumsum(series.value_lengths().to_numpy()) // _MOVES_PER_BATCH
    _, offsets, counts = np.unique(batch_ids, return_index=True, return_counts=True)
    return map(series.slice, offsets, counts)


def _compute_sufficient_stats_batch(
    series: pa.ListArray, model: RegimeModel
) -> pd.DataFrame:
    moves = series.flatten().to_numpy(zero_copy_only=False)
    lengths = series.value_lengths().to_pylist()
    positions = np.concatenate([np.arange(length, dtype="int32") for length in lengths])
    likelihoods = model.likelihoods(moves)
    n_missing = np.isnan(moves).sum()
    weights, transition_counts, log_likelihood = compute_posteriors(
        likelihoods, positions, model.transitions
    )
    for state_weights, likelihood in zip(weights.T, likelihoods.T):
        state_weights *= 1 - _BAD_QUOTE_DENSITY / likelihood
    moves = np.nan_to_num(moves)
    return pd.DataFrame(
        {
            "state": np.arange(len(STATES), dtype="int32"),
            "n_series": float(len(series)),
            "n_moves": float(len(moves) - n_missing),
            "fit": log_likelihood - n_missing * np.log(_BAD_QUOTE_DENSITY),
            "weight": weights.sum(axis=0),
            "total": moves @ weights,
            "squares": moves**2 @ weights,
            **dict(zip(_transition_column_names(), transition_counts.T)),
        }
    )


def _mean_log_likelihood(stats: pd.DataFrame) -> float:
    return stats["fit"].sum() / stats["n_moves"].sum()


def _estimate_map_parameters(stats: pd.DataFrame) -> RegimeModel:
    """Return the maximum a posteriori (MAP) parameter estimates (M-step)."""
    n_series = stats["n_series"].iloc[0]
    is_trend = _DIRECTIONS != 0
    pseudo_count = n_series * _PRIOR_MOVES
    prior_means = _PRIOR_DRIFT * _DIRECTIONS
    weight = stats["weight"].to_numpy() + pseudo_count
    total = stats["total"].to_numpy() + pseudo_count * prior_means
    sum_squares = stats["squares"].to_numpy() + pseudo_count * (
        _PRIOR_VARIANCES + prior_means**2
    )

    drift = total @ _DIRECTIONS / weight[is_trend].sum()
    variances = sum_squares / weight
    variances[is_trend] = (
        sum_squares[is_trend].sum() / weight[is_trend].sum() - drift**2
    )
    transition_counts = (
        stats[_transition_column_names()].to_numpy()
        + n_series * _prior_transition_counts()
    )
    return RegimeModel(
        drift,
        variances,
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
    )


def _prior_transition_counts() -> np.ndarray:
    return np.where(
        np.eye(len(STATES)), _PRIOR_STAYS, _PRIOR_SWITCHES / (len(STATES) - 1)
    )


def _transition_column_names() -> list[str]:
    return [f"to_{state}" for state in range(len(STATES))]


def _decode_phases_batch(moves: pd.DataFrame, model: RegimeModel) -> pd.DataFrame:
    """Decode and label phases. Labels are per phase, as per-row strings would dominate memory."""
    positions = moves.groupby("asset", sort=False).cumcount().to_numpy()
    states = viterbi_decode(
        model.likelihoods(moves["move"].to_numpy()), positions, model.transitions
    )
    is_phase_start = (positions == 0) | (states != np.roll(states, 1))
    bounds = np.flatnonzero(np.append(is_phase_start, True))
    slots = moves["slot"].to_numpy()
    phases = pd.DataFrame(
        {
            "asset": moves["asset"][is_phase_start].to_numpy(),
            "regime": np.array([regime for regime, _ in STATES])[
                states[is_phase_start]
            ],
            "first_slot": slots[is_phase_start],
            "last_slot": slots[bounds[1:] - 1],
            "n_snapshots": np.diff(bounds),
            "log_return": moves["log_return"]
            .groupby(is_phase_start.cumsum())
            .sum()
            .to_numpy(),
        }
    )
    regimes = phases.groupby("asset", sort=False)["regime"]
    return phases.assign(
        phase_no=regimes.cumcount() + 1, previous_regime=regimes.shift()
    )
