"""Tests for model quality on holdout data and the absence of look-ahead bias."""

import tracemalloc
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.functions.times import QUARTER_HOUR, snapshot_date
from quotelake.layers.ticks import daily_closes
from quotelake.models import forecasts, markov, queries, regimes
from quotelake.models.bad_ticks import score_ticks, evaluate_thresholds
from quotelake.models.clusters import cluster_assets
from quotelake.models.holdout import get_holdout_period
from quotelake.sources.archive import TABLE_SCHEMAS, read_table, read_ticks
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    run_sql_definition,
    to_pandas_df,
    collect_rows,
    run_sql,
    table,
    tick,
    ticks_table,
)

RETURNS_SCHEMA = "asset string, date_jour date, log_return double"


def held_out_days(archive):
    last_day = run_sql_definition(archive, "utc_ticks")["received_at"].max().date()
    return [last_day - timedelta(days=offset) for offset in range(21)]


def area_under_roc(labelled):
    bad, good = (
        labelled.loc[labelled["is_bad"] == label, "bad_score"]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(bad.to_numpy(), good.to_numpy())).mean() + 1) / 2


def test_bad_tick_classifier_meets_minimum_holdout_auc(spark, archive):
    ticks = run_sql_definition(archive, "utc_ticks").drop_duplicates()
    holdout_ticks = ticks[ticks["received_at"].dt.date.isin(held_out_days(archive))]
    scores = to_pandas_df(queries.bad_tick_classifier(spark, archive))
    assert sorted(scores["tick_id"]) == sorted(holdout_ticks["tick_id"])
    assert scores["bad_score"].between(0, 1).all()
    assert (
        area_under_roc(
            scores.merge(to_pandas_df(run_sql(archive, "FROM tick_reviews")))
        )
        >= 0.85
    )


def test_holdout_labels_affect_auc_but_do_not_leak_into_scores(spark, sample_archive):
    ticks = read_ticks(spark, sample_archive)
    reviews = read_table(spark, sample_archive, "tick_reviews")
    cutoff, _ = get_holdout_period(ticks)
    splits = ticks.select(
        "tick_id", (snapshot_date("received_at") >= cutoff).alias("is_held_out")
    )
    flipped_reviews = reviews.join(splits.distinct(), "tick_id").withColumn(
        "is_bad", F.col("is_bad") != F.col("is_held_out")
    )
    baseline = score_ticks(ticks, reviews, cutoff)
    flipped = score_ticks(ticks, flipped_reviews, cutoff)
    assert_same_table(flipped.scores, baseline.scores)
    expected_auc = area_under_roc(
        to_pandas_df(baseline.scores.join(reviews, "tick_id"))
    )
    assert baseline.held_out_auc == pytest.approx(expected_auc)
    assert flipped.held_out_auc == pytest.approx(1 - expected_auc)


def test_spikes_score_high_without_labels(spark):
    prices = [10.0, 10.1, 100.0, 10.0, -1.0, None, 10.2]
    rows = [
        tick(hour, f"2024-01-01 0{hour}:00", price) for hour, price in enumerate(prices)
    ]
    empty_reviews = table(spark, TABLE_SCHEMAS["tick_reviews"], [])
    scores, auc = score_ticks(ticks_table(spark, rows), empty_reviews, date(2024, 1, 1))
    assert {tick_id for tick_id, score in collect_rows(scores) if score > 0.5} == {2, 4}
    assert auc is None


def test_evaluate_thresholds_reports_counts_precision_and_recall(spark):
    scores = table(
        spark, "tick_id bigint, bad_score double", enumerate([0.0, 0.4, 0.5, 0.9, 1.0])
    )
    labels = [(0, False), (1, True), (2, False), (3, None), (4, True), (99, True)]
    actual = evaluate_thresholds(
        scores, table(spark, "tick_id bigint, is_bad boolean", labels), 2
    )
    assert_rows(actual, [(0.0, 5, 4, 0.5, 1.0), (0.5, 3, 2, 0.5, 0.5)])


def test_thresholds_query_matches_reference_metrics(spark, sample_archive):
    scores = to_pandas_df(queries.bad_tick_classifier(spark, sample_archive))
    labelled = scores.merge(
        to_pandas_df(run_sql(sample_archive, "FROM tick_reviews"))
    ).dropna()
    expected = []
    for threshold in (step / 10 for step in range(10)):
        labels = labelled.loc[labelled["bad_score"] >= threshold, "is_bad"].tolist()
        precision = sum(labels) / len(labels) if labels else None
        recall = sum(labels) / sum(labelled["is_bad"])
        metrics = sum(scores["bad_score"] >= threshold), len(labels), precision, recall
        expected.append((threshold, *metrics, area_under_roc(labelled)))
    assert_rows(queries.bad_tick_thresholds(spark, sample_archive), expected)


def test_range_forecast_predicts_wide_ranges_for_high_frequency_feed_with_spikes(spark):
    rng = np.random.default_rng(3)
    start = date(2024, 1, 1)
    rows = []
    for asset, day in product(range(30), range(80)):
        n_ticks = 10 * 2 ** (asset % 10)
        spikes = rng.exponential(0.5, rng.binomial(n_ticks, 0.004))
        daily_range = rng.lognormal(-3, 0.3) + spikes.max(initial=0)
        rows.append((str(asset), start + timedelta(day), daily_range, n_ticks))
    ranges = table(
        spark, "asset string, date_jour date, range double, n_ticks bigint", rows
    )
    preds = to_pandas_df(
        forecasts.forecast_ranges(ranges, start + timedelta(59), date.max)
    )
    errors = (
        preds[["predicted_range", "previous_range"]]
        .sub(preds["actual_range"], axis=0)
        .abs()
    )
    assert preds["predicted_range"].max() > 1
    assert errors["predicted_range"].mean() <= 0.95 * errors["previous_range"].mean()


def test_range_forecast_beats_previous_day_baseline(spark, sample_archive):
    prices = run_sql_definition(sample_archive, "usable_ticks").groupby(
        ["asset", "date_jour"]
    )["price"]
    ranges = np.log(prices.max() / prices.min())[prices.size() >= 2].to_dict()
    days = held_out_days(sample_archive)
    expected = [
        (asset, day, actual, ranges[asset, day - timedelta(days=1)])
        for (asset, day), actual in ranges.items()
        if day in days and (asset, day - timedelta(days=1)) in ranges
    ]
    result = queries.daily_range_forecast(spark, sample_archive)
    assert_rows(result.drop("predicted_range"), expected)

    preds = to_pandas_df(result)
    errors = (
        preds[["predicted_range", "previous_range"]]
        .sub(preds["actual_range"], axis=0)
        .abs()
    )
    assert preds["predicted_range"].between(0, 1).all()
    assert errors["predicted_range"].mean() <= 0.95 * errors["previous_range"].mean()


def test_close_prediction_intervals_are_calibrated_and_narrow(spark, sample_archive):
    closes = run_sql_definition(sample_archive, "daily_closes").dropna(
        subset="previous_close"
    )
    closes = closes[closes["date_jour"].isin(held_out_days(sample_archive))]
    expected = closes[["asset", "date_jour", "previous_close", "close_price"]]
    result = queries.close_forecast_interval(spark, sample_archive)
    assert_rows(
        result.drop("low_close", "high_close"), expected.itertuples(index=False)
    )

    preds = to_pandas_df(result)
    low = preds["low_close"]
    high = preds["high_close"]
    actual = preds["actual_close"]
    assert ((low > 0) & (low <= high)).all()
    assert 0.7 <= actual.between(low, high).mean() <= 0.9
    assert (
        np.log(high / low).mean()
        <= 4.5 * np.log(actual / preds["previous_close"]).abs().mean()
    )


@pytest.mark.parametrize(
    ("prepare", "forecast", "outcome"),
    [
        (forecasts.daily_ranges, forecasts.forecast_ranges, "actual_range"),
        (daily_closes, forecasts.forecast_close_bands, "actual_close"),
    ],
)
def test_forecast_has_no_lookahead_bias(
    spark, awkward_archive, prepare, forecast, outcome
):
    ticks = read_ticks(spark, awkward_archive)
    day, _ = get_holdout_period(ticks)
    factor = F.when(snapshot_date("exact_time") >= day, F.col("tick_id")).otherwise(1)
    perturbed_ticks = ticks.withColumn("price", F.col("price") * factor)
    baseline = forecast(prepare(ticks), day, day).drop(outcome)
    assert not baseline.isEmpty()
    assert_same_table(
        forecast(prepare(perturbed_ticks), day, day).drop(outcome), baseline
    )


def test_forecasts_handle_cold_start(spark):
    quotes = product(("01", "02"), (10.0, 11.0))
    rows = [
        tick(tick_id, f"2024-01-{day}", price)
        for tick_id, (day, price) in enumerate(quotes)
    ]
    ticks = ticks_table(spark, rows)
    period = get_holdout_period(ticks)
    [range_row] = forecasts.forecast_ranges(
        forecasts.daily_ranges(ticks), *period
    ).collect()
    assert range_row.predicted_range == pytest.approx(range_row.previous_range)
    [band_row] = forecasts.forecast_close_bands(daily_closes(ticks), *period).collect()
    assert 10 < band_row.low_close < 11 < band_row.high_close < 12


def test_clusters_are_a_converged_kmeans_solution(spark, archive):
    returns = run_sql_definition(archive, "daily_returns").groupby("asset")[
        "log_return"
    ]
    features = returns.agg(["mean", "std", lambda group: (group > 0).mean()])[
        returns.size() >= 10
    ]
    result = queries.asset_behaviour_clusters(spark, archive)
    assert_rows(result.drop("cluster_id"), features.itertuples())

    clusters = to_pandas_df(result).set_index("asset")["cluster_id"][features.index]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(clusters).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert set(clusters) == set(range(5))
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.55 * (points.to_numpy() ** 2).sum()


def test_identical_assets_share_one_cluster(spark):
    rows = [(asset, date(2024, 1, day), 0.1) for asset in "abc" for day in range(1, 11)]
    clustered = cluster_assets(table(spark, RETURNS_SCHEMA, rows))
    assert {row.cluster_id for row in clustered.collect()} == {0}


def test_factor_loadings_match_first_singular_vector(spark, archive):
    matrix = run_sql_definition(archive, "daily_returns").pivot(
        index="date_jour", columns="asset", values="log_return"
    )
    matrix = matrix.loc[:, (matrix.count() >= 20) & (matrix.nunique() > 1)]
    z_scores = ((matrix - matrix.mean()) / matrix.std(ddof=0)).fillna(0)
    _, singular_values, components = np.linalg.svd(z_scores)
    expected = pd.Series(components[0] * np.sign(components[0].sum()), matrix.columns)

    actual = to_pandas_df(queries.market_factor_loadings(spark, archive)).set_index(
        "asset"
    )
    assert actual["loading"].to_dict() == pytest.approx(expected.to_dict(), abs=1e-7)
    explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    assert actual["explained_share"].to_numpy() == pytest.approx(
        explained_variance_ratio
    )


def test_hmm_inference_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(1)
    transitions = rng.dirichlet(np.ones(3), size=3)
    sequences = [rng.random((length, 3)) for length in (4, 1, 6)]
    marginals = []
    best_paths = []
    transition_counts = np.zeros((3, 3))
    log_likelihood = 0.0
    for likelihoods in sequences:
        paths = np.array(list(product(range(3), repeat=len(likelihoods))))
        emission_probs = likelihoods[np.arange(len(likelihoods)), paths].prod(axis=1)
        path_probs = (
            emission_probs * transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1) / 3
        )
        weights = path_probs / path_probs.sum()
        marginals.append(np.tensordot(weights, np.eye(3)[paths], axes=1))
        best_paths.append(paths[path_probs.argmax()])
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None])
        log_likelihood += np.log(path_probs.sum())

    positions = np.concatenate([np.arange(len(sequence)) for sequence in sequences])
    model = np.vstack(sequences), positions, transitions
    for actual, expected in zip(
        markov.compute_posteriors(*model),
        (np.vstack(marginals), transition_counts, log_likelihood),
    ):
        np.testing.assert_allclose(actual, expected)
    np.testing.assert_array_equal(
        markov.viterbi_decode(*model), np.concatenate(best_paths)
    )


def test_regime_model_generalizes_to_holdout_assets(spark):
    rng = np.random.default_rng(2)
    # The name, drift and volatility of each synthetic regime.
    regime_params = [
        ("calm", 0, 0.6),
        ("trending", 1, 1),
        ("trending", -1, 1),
        ("turbulent", 0, 3),
    ]
    rows = []
    for asset, scale in zip("abcdef", (0.001, 0.01) * 3):
        states = rng.permutation(4).repeat(150)
        names, drifts, volatilities = zip(*(regime_params[state] for state in states))
        prices = np.exp(np.cumsum(rng.normal(drifts, volatilities)) * scale)
        prices[rng.choice(len(prices), 3)] *= 10
        slots = [at("2024-01-01") + i * QUARTER_HOUR for i in range(len(prices))]
        rows += [(asset, *row) for row in zip(slots, prices, names)]
    snapshots = table(
        spark, "asset string, slot_start timestamp, price double, truth string", rows
    )

    moves = regimes.compute_scaled_moves(snapshots)
    is_held_out = F.col("asset") > "d"
    model = regimes.fit_regimes(moves.where(~is_held_out))
    labelled = pd.merge_asof(
        to_pandas_df(snapshots.where(is_held_out)).sort_values("slot_start"),
        to_pandas_df(
            regimes.decode_phases(moves.where(is_held_out), model)
        ).sort_values("phase_start"),
        left_on="slot_start",
        right_on="phase_start",
        by="asset",
    )
    assert (labelled["regime"] == labelled["truth"]).mean() >= 0.9

    warm_started_model = regimes.fit_regimes(moves.where(~is_held_out), start=model)
    models = regimes.RegimeModel.prior(), model, warm_started_model
    prior, fitted, refitted = (
        regimes.compute_log_likelihood(moves.where(is_held_out), m) for m in models
    )
    assert prior < fitted == pytest.approx(refitted, abs=1e-3)


def test_decoding_peak_memory_per_snapshot_is_bounded():
    steps = np.random.default_rng(3).normal(size=100_000)
    assets, slots = np.divmod(np.arange(len(steps)), 200)
    moves = pd.DataFrame(
        {
            "asset": assets.astype(str),
            "slot": slots,
            "log_return": steps / 100,
            "move": steps,
        }
    )
    tracemalloc.start()
    try:
        phases = regimes._decode_phases_batch(moves, regimes.RegimeModel.prior())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert phases["n_snapshots"].sum() == len(moves)
    assert peak_bytes / len(moves) < 120


def test_phases_cover_every_snapshot_once_and_in_order(spark, archive):
    snapshots = run_sql_definition(archive, "quarter_hour_snapshots").sort_values(
        "slot_start"
    )
    prices = snapshots.groupby("asset")["price"]
    phases = to_pandas_df(queries.market_regimes(spark, archive)).sort_values(
        ["asset", "phase_no"]
    )
    by_asset = phases.assign(growth=1 + phases["pct_change"] / 100).groupby("asset")
    assert by_asset["n_snapshots"].sum().to_dict() == prices.size().to_dict()
    growth = (prices.last() / prices.first()).to_dict()
    assert by_asset["growth"].prod().to_dict() == pytest.approx(growth)
    assert not (by_asset["phase_end"].shift() > phases["phase_start"]).any()
    assert (
        by_asset["regime"]
        .shift()
        .fillna("")
        .equals(phases["previous_regime"].fillna(""))
    )
    assert set(phases["regime"]) <= {"calm", "trending", "turbulent"}
