"""Tests for the transformations from bronze lines to silver, gold and quotes."""

from datetime import date

from quotelake.layers import ticks
from quotelake.layers.bronze import unwrap_envelopes
from quotelake.layers.gold import build_gold, from_quotes, to_quotes, with_all_measures
from quotelake.layers.silver import explode_payloads, flatten_wide, union_by_name
from quotelake.sources.archive import read_ticks
from tests.snapshots import envelope, gold_table, lines_table
from tests.support import (
    assert_rows,
    assert_same_table,
    get_physical_plan,
    table,
    tick,
    ticks_table,
)


def test_gold_keeps_rows_for_malformed_lines(spark):
    lines = lines_table(
        spark,
        envelope("2024-01-01T23:30:00-02:00", 100),
        envelope("2024-01-03", solana=None, other=7.0),
        envelope("2024-01-04", other="text"),
        envelope("n/a"),
        envelope("2024-01-05")[:-1],
        " ",
    )
    gold = build_gold(flatten_wide(unwrap_envelopes(lines)))
    assert_rows(
        gold.select(
            "date_jour", "bitcoin_price", "solana_vol", "total_market_volume_top3"
        ),
        [
            (date(2024, 1, 2), 100.0, 10.0, 1110.0),
            (date(2024, 1, 3), 100.0, None, None),
            (date(2024, 1, 4), None, None, None),
            (None, 100.0, 10.0, 1110.0),
            (None, None, None, None),
        ],
    )


def test_asset_columns_support_special_characters_and_missing_assets(spark):
    assets = ["usd-coin", "a.b`c", "absent"]
    line = envelope("2024-01-01", **{"a.b`c": 2, "usd-coin": 1})
    bronze = unwrap_envelopes(lines_table(spark, line))
    gold = build_gold(flatten_wide(bronze, assets), assets)
    quotes = to_quotes(gold, assets).drop("exact_time")
    assert_rows(
        quotes, [("usd-coin", 1.0, 10.0), ("a.b`c", 2.0, 20.0), ("absent", None, None)]
    )


def test_explode_payloads_derives_assets_from_payload_keys(spark):
    line = envelope("2024-01-01", ethereum=None, solana=None, other=7.0)
    quotes = explode_payloads(
        unwrap_envelopes(lines_table(spark, line, "{}", "not json"))
    )
    assert_rows(quotes.select("asset", "price"), [("bitcoin", 100.0), ("other", 7.0)])


def test_wide_and_long_formats_round_trip(spark):
    gold = gold_table(spark, ("2024-01-01", 5.0), ("2024-01-02", None), (None, 0.0))
    assert_same_table(from_quotes(to_quotes(gold), "exact_time"), gold)


def test_missing_columns_default_to_null_in_union_and_zero_in_dashboard(spark):
    old = table(spark, "coin_price bigint", [(41,), (None,)])
    new = table(spark, "coin_vol double, coin_price double", [(2.0, 1.5)])
    assert_rows(union_by_name([old, new]), [(None, 41.0), (None, None), (2.0, 1.5)])
    assert_same_table(union_by_name([old, new]), union_by_name([new, old]))
    assert_rows(with_all_measures(old, ["coin"]), [(41.0, 0.0), (None, 0.0)])


def test_daily_closes_breaks_ties_by_highest_tick_id_across_bigint_range(spark):
    ids = [-(2**63), -1, 2**26 - 1, 2**26, 2**63 - 1]
    rows = [
        tick(tick_id, "1969-12-31 23:59:59.999999", price, asset=str(i))
        for i in range(len(ids) - 1)
        for tick_id, price in zip(ids[i : i + 2], (9.0, 1.0))
    ]
    closes = ticks.daily_closes(ticks_table(spark, rows))
    assert_rows(closes, [(str(i), date(1969, 12, 31), 1.0) for i in range(4)])


def test_daily_closes_uses_column_pruning_and_predicate_pushdown(spark, sample_archive):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(ticks.daily_closes(read_ticks(session, sample_archive)))
    assert (
        "struct<tick_id:bigint,asset:string,exact_time:timestamp,price:double>" in plan
    )
    assert "GreaterThan(price,0.0)" in plan
