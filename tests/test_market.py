"""Test market analytics that SQL cannot express against simple reference implementations."""

import sys
from itertools import product

import numpy as np
import pandas as pd
import pytest

from quotelake.layers.ticks import daily_closes
from quotelake.market import allocation, queries
from quotelake.market.allocation import compute_min_variance_weights, nearest_mix
from quotelake.session import default_settings
from quotelake.sources.archive import read_table, read_ticks
from tests.support import (
    assert_rows,
    run_sql_definition,
    to_pandas_df,
    collect_rows,
    run_sql,
)


def series_by_asset(archive):
    snapshots = run_sql_definition(archive, "quarter_hour_snapshots").sort_values(
        "slot_start"
    )
    for asset, group in snapshots.groupby("asset"):
        yield asset, [slot.to_pydatetime() for slot in group["slot_start"]], group[
            "price"
        ].tolist()


def test_relative_strength_matches_wilder_smoothing(spark, archive):
    expected = []
    for asset, slots, prices in series_by_asset(archive):
        gain = loss = 0.0
        for step, delta in enumerate(np.diff(prices).tolist(), start=1):
            weight = 14 if step <= 14 else 13
            gain = (weight * gain + max(delta, 0)) / 14
            loss = (weight * loss + max(-delta, 0)) / 14
            if step >= 14:
                rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
                expected.append((asset, slots[step], rsi))
    assert_rows(queries.relative_strength(spark, archive), expected)


def test_price_swings_are_extrema_confirmed_by_reversal(spark, archive):
    expected = []
    for asset, slots, prices in series_by_asset(archive):
        start, next_kinds = 0, {"peak", "trough"}
        for i, price in enumerate(prices):
            window = prices[start : i + 1]
            if "peak" in next_kinds and price <= 0.95 * max(window):
                kind = "peak"
                extreme = max(window)
                next_kinds = {"trough"}
            elif "trough" in next_kinds and price >= 1.05 * min(window):
                kind = "trough"
                extreme = min(window)
                next_kinds = {"peak"}
            else:
                continue
            expected.append(
                (asset, slots[start + window.index(extreme)], kind, extreme, slots[i])
            )
            start = i
    assert_rows(queries.price_swings(spark, archive), expected)


def test_similar_weeks_match_brute_force_nearest_neighbours(spark, archive):
    returns = run_sql_definition(archive, "daily_returns")
    days = pd.to_datetime(returns["date_jour"])
    week_starts = days.dt.to_period("W").dt.start_time.dt.date
    weeks = returns.assign(week=week_starts, weekday=days.dt.weekday)
    vectors = weeks.pivot(
        index=["week", "asset"], columns="weekday", values="log_return"
    ).dropna()
    expected = []
    for (week, asset), vector in vectors.iterrows():
        others = vectors.loc[week].drop(asset)
        nearest = sorted(
            zip(np.linalg.norm(others - vector, axis=1).tolist(), others.index)
        )[:3]
        for rank, (distance, neighbour) in enumerate(nearest, start=1):
            expected.append((asset, week, rank, neighbour, distance))
    assert expected
    assert_rows(queries.similar_price_weeks(spark, archive), expected)


def compute_strategy_growth(closes, short, long, start, end):
    """Return a moving-average crossover's growth factor between two closes (1-based indices)."""
    growth, was_long = 1.0, False
    for i in range(start, end):
        is_long = np.mean(closes[i - short : i]) > 1.000000001 * np.mean(
            closes[i - long : i]
        )
        growth *= (0.999 if is_long != was_long else 1) * (
            closes[i] / closes[i - 1] if is_long else 1
        )
        was_long = is_long
    return growth


def test_backtest_selects_best_in_sample_rule_for_each_fold(spark, archive):
    rules = [(short, long) for long, short in product((10, 15, 20), (2, 3, 5))]
    expected = []
    for asset, group in (
        run_sql_definition(archive, "daily_closes")
        .sort_values("date_jour")
        .groupby("asset")
    ):
        days, closes = group["date_jour"].tolist(), group["close_price"].tolist()
        for start in range(40, len(closes), 10):
            end = min(start + 10, len(closes))
            in_sample = {
                rule: compute_strategy_growth(closes, *rule, 20, start)
                for rule in rules
            }
            best = next(
                rule
                for rule in rules
                if in_sample[rule] >= max(in_sample.values()) * (1 - 1e-9)
            )
            outcome = (
                compute_strategy_growth(closes, *best, start, end),
                closes[end - 1] / closes[start - 1],
            )
            expected.append(
                (
                    asset,
                    days[start - 1],
                    days[end - 1],
                    *best,
                    in_sample[best],
                    *outcome,
                )
            )
    assert expected
    assert_rows(queries.walk_forward_backtest(spark, archive), expected)


def assert_minimum_variance(result, archive):
    """Assert that each portfolio's risk is within tolerance of its lower bound.

    No portfolio can have less risk than the smallest projection of an asset's
    deviation vector onto that of the returned portfolio.
    """
    closes = run_sql_definition(archive, "daily_closes").set_index(
        ["date_jour", "asset"]
    )
    returns = (closes["close_price"] / closes["previous_close"] - 1).unstack()
    counts = returns.count()
    deviations = (
        (returns - returns.mean()) / np.sqrt(counts[counts >= 10] - 1)
    ).fillna(0)
    entries = run_sql(
        archive, "SELECT DISTINCT watchlist_id, asset FROM watchlist_entries"
    )
    actual = to_pandas_df(result)
    expected = sorted(
        (*entry, counts.get(entry[1], 0)) for entry in collect_rows(entries)
    )
    assert sorted(actual.iloc[:, :3].itertuples(index=False)) == expected
    assert actual["weight"].isna().equals(actual["n_returns"] < 10)

    for _, group in actual.groupby("watchlist_id"):
        weights = group.set_index("asset")["weight"].dropna()
        risks = [np.nan, np.nan]
        if len(weights):
            points = deviations[weights.index]
            risks = np.linalg.norm([points @ weights, points.mean(axis=1)], axis=1)
            lower_bound = max((points @ weights @ points).min(), 0) / (risks[0] or 1)
            assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
            assert risks[0] <= 1.001 * lower_bound + 1e-6
        np.testing.assert_allclose(
            group[["least_risk", "equal_risk"]], [risks] * len(group), atol=1e-9
        )


def test_allocation_has_minimum_variance(spark, archive):
    assert_minimum_variance(queries.least_risk_allocation(spark, archive), archive)


def test_batched_allocation_of_large_watchlists_has_minimum_variance(
    spark, awkward_folder
):
    entries = read_table(spark, awkward_folder, "watchlist_entries")
    closes = daily_closes(read_ticks(spark, awkward_folder))
    assert_minimum_variance(
        compute_min_variance_weights(entries, closes, assets_at_once=2), awkward_folder
    )


def test_worker_does_not_allocate_python_object_per_deviation(spark, monkeypatch):
    n_lists, n_assets, n_days = 1000, 4, 300

    def solve_with_memory_check(points):
        assert sys.getallocatedblocks() < 2 * n_lists * n_assets * n_days
        return nearest_mix(points)

    monkeypatch.setattr(allocation, "nearest_mix", solve_with_memory_check)
    asset_expr = f"string(id % {n_assets}) AS asset"
    index_expr = f"int(id div {n_assets})"
    entries = spark.range(n_lists * n_assets).selectExpr(
        asset_expr, f"{index_expr} AS watchlist_id"
    )
    closes = spark.range(n_days * n_assets).selectExpr(
        asset_expr,
        f"date_add(DATE '2024-01-01', {index_expr}) AS date_jour",
        "9 + sin(id * id) AS close",
    )
    single_task_conf = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
    }
    with default_settings(spark, single_task_conf):
        actual = to_pandas_df(compute_min_variance_weights(entries, closes))
    assert actual.groupby("watchlist_id")["weight"].sum().tolist() == pytest.approx(
        [1] * n_lists
    )
