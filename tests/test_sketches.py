"""Check that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quotelake.quality import profiles, queries
from tests.support import run_sql_definition, to_pandas_df, collect_rows


def test_approx_price_quantiles_are_within_rank_error(spark, archive):
    prices = (
        run_sql_definition(archive, "utc_ticks")
        .query("price > 0")
        .groupby("asset")["price"]
    )
    actual = to_pandas_df(queries.approx_price_quantiles(spark, archive))
    assert sorted(actual["asset"]) == sorted(prices.groups)
    for row in actual.itertuples():
        asset_prices = np.sort(prices.get_group(row.asset))
        assert row.n_rows == len(asset_prices)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(asset_prices == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(asset_prices)).min()
                <= 0.002 * len(asset_prices) + 1
            )


def test_approx_active_assets_are_close_to_exact_distinct_counts(spark, archive):
    ticks = run_sql_definition(archive, "utc_ticks")
    daily_assets = (
        ticks.groupby(["source", ticks["received_at"].dt.date])["asset"]
        .agg(set)
        .to_dict()
    )
    actual = collect_rows(queries.approx_active_assets(spark, archive))
    assert sorted(row[:2] for row in actual) == sorted(daily_assets)
    for source, day, assets_day, assets_7d in actual:
        week = [
            daily_assets.get((source, date), set())
            for date in pd.date_range(end=day, periods=7).date
        ]
        for estimate, assets in (
            (assets_day, week[-1]),
            (assets_7d, set().union(*week)),
        ):
            assert abs(estimate - len(assets)) <= max(2, 0.05 * len(assets))


def test_busiest_assets_are_those_above_one_percent(spark, archive):
    ticks = run_sql_definition(archive, "utc_ticks")
    totals = ticks.value_counts("source")
    counts = ticks.value_counts(["source", "asset"])
    shares = counts.div(totals, level="source")
    actual = collect_rows(queries.approx_busiest_assets(spark, archive))
    reported = {row[:2] for row in actual}
    assert (
        set(shares[shares >= 0.01].index)
        <= reported
        <= set(shares[shares >= 0.008].index)
    )
    for source, asset, est_rows, source_rows in actual:
        assert source_rows == totals[source]
        assert abs(est_rows - counts[source, asset]) <= 0.002 * source_rows


def test_sketches_stay_accurate_at_high_cardinality(spark):
    bucket = F.col("id") % 1000
    asset = (
        F.when(bucket < 10, "busy").when(bucket < 17, "almost").otherwise(F.hex("id"))
    )
    ticks = spark.range(200_000, numPartitions=5).select(
        F.lit("feed").alias("source"),
        asset.alias("asset"),
        F.timestamp_seconds(F.lit(0)).alias("received_at"),
    )
    [(_, reported, est_rows, _)] = collect_rows(profiles.find_frequent_assets(ticks))
    assert reported == "busy" and abs(est_rows - 2000) <= 400

    sketches = profiles.asset_sketches(ticks)
    assert len(sketches.first().sketch) < 20_000
    assert (
        abs(profiles.estimate_active_assets(sketches).first().assets_7d / 196_602 - 1)
        < 0.05
    )
