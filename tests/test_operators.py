"""Check the generic operators against brute-force results on skewed data with ties and duplicates."""

from datetime import timedelta
from itertools import combinations, groupby
from math import ceil, dist
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import correlation
from quotelake.operators.blocks import build_blocked_series
from quotelake.operators.components import connected_components
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.joins import asof_join, lookup_join, split_by_bloom_filter
from quotelake.operators.neighbours import find_nearest_neighbours
from quotelake.operators.quantiles import percentile_rank, get_values_at_ranks
from quotelake.operators.ranking import top_n_distinct
from quotelake.operators.recurrences import rebatch_by_key
from quotelake.operators.rolling import compute_rolling_summary
from quotelake.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    running_count,
    total,
    with_lag_lead,
    with_running_aggregates,
)
from quotelake.operators.runs import find_equal_value_runs
from quotelake.operators.thresholds import find_first_crossings
from quotelake.sources.scratch import materialize
from tests.support import assert_rows, assert_same_table, at, get_physical_plan, table

pytestmark = pytest.mark.usefixtures("as_if_large")

MINUTE = timedelta(minutes=1)


def make_events():
    """Return sorted (key, time, id, value) rows. A third of the hot key's rows share a timestamp."""
    rng, values = Random(3), [1.0] * 4 + [2.0, 9.0]
    key_minutes = [
        ("crowded", rng.choice([50, *rng.sample(range(200), 2)])) for _ in range(700)
    ]
    key_minutes += [(key, rng.randrange(200)) for key in "abc" for _ in range(10)]
    return sorted(
        (key, at("2024-01-01") + minute * MINUTE, row_id * 1000, rng.choice(values))
        for row_id, (key, minute) in enumerate(key_minutes, start=-100)
    )


EVENTS = make_events()
EVENTS_BY_KEY = {
    key: list(group) for key, group in groupby(EVENTS, lambda event: event[0])
}


@pytest.fixture(scope="module")
def events(spark):
    """Materialize `EVENTS` across several files, with every fifth row duplicated."""
    df = table(
        spark,
        "key string, time timestamp, id bigint, value double",
        EVENTS + EVENTS[::5],
    )
    return materialize(df.repartition(8))


@pytest.mark.parametrize(
    ("time", "row_id"),
    [("id", "id"), ("0", "id"), ("0", "0")],
    ids=["one key", "one instant", "one row's copies"],
)
def test_window_partitions_stay_small_under_skew(spark, time, row_id):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {time}, id) AS time",
        f"if(id % 3 = 0, {row_id}, id) AS row_id",
    )
    series = build_blocked_series(df, ["key"], ["time"], once_per="row_id")
    sizes = series.rows.select(F.count("*").over(series.within_block()).alias("size"))
    assert sizes.agg(F.max("size")).first()[0] < 90_000 / 10


def test_running_aggregates_match_window_functions_partitioned_by_key(events):
    df = events.withColumn("key", F.nullif("key", F.lit("crowded")))
    series = build_blocked_series(df, ["key"], ["time"], once_per="id")
    assert series.tied_blocks
    actual = with_running_aggregates(
        series,
        n=running_count(),
        high=running_max("id"),
        low=running_min("id", WindowFrame.FROM_HERE),
        all=total("value", WindowFrame.OVERALL),
    )
    key_window = Window.partitionBy("key")
    expected = {
        "n": F.count("*").over(key_window.orderBy("time")),
        "high": F.max("id").over(key_window.orderBy("time")),
        "low": F.min("id").over(key_window.orderBy(F.desc("time"))),
        "all": F.sum("value").over(key_window),
    }
    assert_same_table(actual, df.distinct().withColumns(expected))


def test_lag_and_lead_cross_block_boundaries(events):
    series = build_blocked_series(events, ["key"], ["time", "id"], once_per="id")
    lag_lead_df = with_lag_lead(series, row=F.struct("time", "id"))
    expected = []
    for group in EVENTS_BY_KEY.values():
        ids = [row_id for _, _, row_id, _ in group]
        expected += zip([None, *ids], ids, [*ids[1:], None])
    actual = lag_lead_df.select("previous_row.id", "id", "next_row.id").toDF(
        "previous", "id", "next"
    )
    assert_rows(actual, expected)


def test_rolling_summaries_cover_exactly_the_trailing_window(events):
    duration, expected = 25 * MINUTE, []
    for key, time, row_id, _ in EVENTS:
        values = [
            value
            for _, other, _, value in EVENTS_BY_KEY[key]
            if time - duration < other <= time
        ]
        expected.append(
            (row_id, key, time, len(values), min(values), max(values), sum(values))
        )
    assert_rows(
        compute_rolling_summary(events, ["key"], "time", "id", "value", duration),
        expected,
    )


@pytest.mark.parametrize("min_length", [1, 4])
def test_equal_value_runs_are_merged_across_blocks(events, min_length):
    runs = [list(run) for _, run in groupby(EVENTS, lambda event: (event[0], event[3]))]
    expected = [
        (run[0][2], run[-1][2], len(run)) for run in runs if len(run) >= min_length
    ]
    series = build_blocked_series(events, ["key"], ["time", "id"], once_per="id")
    actual = find_equal_value_runs(series, "value", min_length).select(
        "first.id", "last.id", "length"
    )
    assert_rows(actual.toDF("first", "last", "length"), expected)


def test_quantiles_are_exact(events):
    percentiles, expected = (1, 50, 70, 100), []
    for key, group in EVENTS_BY_KEY.items():
        values = sorted(value for *_, value in group)
        expected.append(
            (key, *[values[ceil(len(values) * p / 100) - 1] for p in percentiles])
        )
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    by_value = build_blocked_series(events, ["key"], ["value", "id"], once_per="id")
    assert_rows(get_values_at_ranks(by_value, ranks), expected)


def test_id_range_counts_sum_to_distinct_count(events):
    partial_counts = count_distinct_by_id_range(events, ["key"], "id", top=F.max("id"))
    expected = [
        (key, len(group), max(event[2] for event in group))
        for key, group in EVENTS_BY_KEY.items()
    ]
    assert partial_counts.where("key = 'crowded'").count() > 1
    assert_rows(
        partial_counts.groupBy("key").agg(F.sum("count"), F.max("top")), expected
    )


def test_top_n_distinct_ranks_duplicates_once(events):
    expected = [
        (*row, rank)
        for group in EVENTS_BY_KEY.values()
        for rank, row in enumerate(group[:7], 1)
    ]
    assert_rows(top_n_distinct(events, ["key"], ["time", "id"], 7, "place"), expected)


def test_asof_join_matches_latest_quote_within_tolerance(spark, events):
    tolerance, start = 5 * MINUTE, at("2024-01-01")
    lookups = [
        (key, start + n * MINUTE)
        for key in ("crowded", "a", "z")
        for n in range(-2, 210)
    ]
    expected = []
    for key, time in lookups:
        matches = [
            event
            for event in EVENTS_BY_KEY.get(key, [])
            if time - tolerance <= event[1] <= time
        ]
        expected.append((key, time, max(matches)[2] if matches else None))
    lookups_df = table(spark, "key string, time timestamp", lookups)
    actual = asof_join(lookups_df, events, ["key"], "time", tolerance)
    assert_rows(actual.select("key", "time", "quote.id"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, how):
    lookup_df = table(
        spark, "key string, fact int", [("crowded", 1), ("a", 2), ("z", 3)]
    )
    actual = lookup_join(events, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(actual)
    assert_same_table(actual, events.join(lookup_df, "key", how))


def test_first_crossing_is_lowest_event_id_reaching_each_threshold(spark, events):
    rng = Random(4)
    levels = [
        (key, time, rng.choice([0.0, 2.0, 9.0, 10.0])) for key, time, *_ in EVENTS[::3]
    ]
    expected = []
    for index, (key, since, level) in enumerate(levels):
        ids = [
            row_id
            for _, time, row_id, value in EVENTS_BY_KEY[key]
            if time >= since and value >= level
        ]
        expected += [(key, index, min(ids))] if ids else []
    schema = "key string, time timestamp, value double, threshold int"
    thresholds = table(
        spark, schema, [(*level, index) for index, level in enumerate(levels)]
    )
    actual = find_first_crossings(
        events.withColumnRenamed("id", "event"), thresholds, ["key"]
    )
    assert_rows(actual, expected)


def test_nearest_neighbours_are_found_across_cells(spark):
    rng = Random(5)
    vectors = [[rng.gauss(0, 1), float(rng.randrange(3))] for _ in range(100)]
    points = [
        (0, f"{n:03}", vector) for n, vector in enumerate(vectors + [[0.0, 0.0]] * 50)
    ]
    points += [
        (1, "pair", [0.0, 0.0]),
        (1, "twin", [3.0, 4.0]),
        (2, "alone", [0.0, 0.0]),
    ]
    expected = []
    for group, point_id, vector in points:
        candidates = [
            (dist(vector, p[2]), p[1])
            for p in points
            if p[0] == group and p[1] != point_id
        ]
        for rank, (distance, neighbour) in enumerate(sorted(candidates)[:3], start=1):
            expected.append((group, point_id, rank, neighbour, distance))
    df = table(spark, "`group` int, id string, vector array<double>", points)
    assert_rows(
        find_nearest_neighbours(df, dimensions=2, k=3, points_per_cell=20), expected
    )


def test_connected_components_handles_long_chains(spark):
    chain = Random(6).sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), (101, 100), (100, 101), (102, 101), (200, 200)]
    actual = connected_components(table(spark, "a int, b int", edges), "a", "b")
    assert_rows(actual, [(node, 0) for node in range(1, 30)] + [(101, 100), (102, 100)])


def test_correlation_matrix_computes_each_pair_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(correlation, "SERIES_PER_TILE", 2)
    rng = np.random.default_rng(7)
    series = pd.DataFrame(rng.normal(size=(12, 7)), columns=list("abcdefg")).assign(
        g=0.1
    )
    series = series.mask(rng.random(series.shape) < 0.2)
    expected = []
    for first, second in combinations(series, 2):
        overlap = series[[first, second]].dropna()
        pearson = None if second == "g" else overlap[first].corr(overlap[second])
        expected += (
            [(first, second, len(overlap), pearson)] if len(overlap) >= 7 else []
        )
    rows = [(step, key, value) for (step, key), value in series.stack().items()]
    df = table(spark, "step int, key string, value double", rows)
    assert_rows(
        correlation.compute_correlation_matrix(df, "key", "step", "value", 7, 7),
        expected,
    )


def test_rebatching_never_splits_a_key_across_batches():
    batches = [
        pd.DataFrame({"key": list(keys)}) for keys in ("aab", "bbb", "bbc", "cd")
    ]
    actual = [
        "".join(batch["key"]) for batch in rebatch_by_key(batches, "key", min_rows=3)
    ]
    assert actual == ["aa", "bbbbbb", "ccd"]


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    lookup_df = spark.range(0, 100_000, 50).selectExpr("int(id) AS id")
    unmatched_df, candidates_df = split_by_bloom_filter(
        spark.range(100_000), lookup_df, ["id"]
    )
    assert unmatched_df.where("id % 50 = 0").isEmpty()
    assert 2000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 3500
    assert "Exchange hashpartitioning" not in get_physical_plan(unmatched_df)
