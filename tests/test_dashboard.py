"""Tests for the dashboard panels, using price histories small enough to verify by hand."""

from quotelake.dashboard import charts, tables
from quotelake.dashboard.indicators import indicator_cards
from quotelake.dashboard.page import build_panels
from quotelake.dashboard.queries import layer_stats
from quotelake.definitions import load_sql_definition
from quotelake.sources.parquet import read_gold
from tests.snapshots import gold_table
from tests.support import assert_rows, at, get_physical_plan, collect_rows, run_sql


def bitcoin_card(gold_df):
    return indicator_cards(gold_df, ["bitcoin"]).first()


def test_card_compares_latest_snapshot_with_first(spark):
    gold_df = gold_table(
        spark, ("2024-01-02", 5e4), ("2024-01-01", 4e4), ("2024-01-03", 4.5e4)
    )
    expected_values = ("bitcoin", 4e4, 4.5e4, 2e9, 12.5, 3)
    assert tuple(bitcoin_card(gold_df)) == (
        *expected_values,
        "$45,000.00",
        "$2.00B",
        "▲ 12.50%",
        "up",
    )


def test_snapshot_with_null_timestamp_is_counted_but_not_first_or_latest(spark):
    card = bitcoin_card(
        gold_table(spark, ("n/a", 9.0), ("2024-01-01", 1.0), ("2024-01-02", None))
    )
    assert (card.first_price, card.latest_price, card.n_points) == (1.0, None, 3)
    assert card.change_label is None


def test_pct_change_is_zero_when_first_price_is_zero(spark):
    assert (
        bitcoin_card(
            gold_table(spark, ("2024-01-01", 0.0), ("2024-01-02", 5.0))
        ).pct_change
        == 0
    )


def test_charts_are_empty_for_single_snapshot(spark):
    gold_df = gold_table(spark, ("2024-01-01", 1.0))
    assert charts.price_series(gold_df).isEmpty()
    assert charts.volume_series(gold_df).isEmpty()


def test_bars_are_scaled_to_all_time_high(spark):
    snapshots = [
        (f"2024-01-{day:02}", 200.0 if day == 1 else float(day)) for day in range(1, 13)
    ]
    latest_df = tables.latest_snapshots(gold_table(spark, *snapshots).repartition(3))
    expected = [(row_no, f"{(13 - row_no) / 2}%") for row_no in range(1, 11)]
    assert collect_rows(latest_df.select("row_no", "bitcoin_bar")) == expected
    assert "TakeOrderedAndProject" in get_physical_plan(latest_df)


def test_panels_handle_missing_gold_columns(spark):
    gold_df = gold_table(spark, ("2024-01-01", 1.0), ("2024-01-02", 2.0))
    old_schema_df = gold_df.drop("ethereum_price", "ethereum_vol")
    assert charts.volume_series(old_schema_df).isEmpty()
    assert indicator_cards(old_schema_df, ["ethereum"]).first().price_label == "$0.00"
    latest_df = tables.latest_snapshots(old_schema_df.drop("exact_time"), n=1)
    assert collect_rows(latest_df) == [
        (1, "—", "$2.00", "$0.00", "$2.00B", "$0.00", "100.0%", "0.0%")
    ]


def test_missing_timestamp_column_yields_cards_and_table_but_no_charts(spark):
    gold_df = gold_table(spark, ("2024-01-01", 1.0), ("2024-01-02", 2.0)).drop(
        "exact_time"
    )
    row_counts = {name: panel.count() for name, panel in build_panels(gold_df).items()}
    assert row_counts == dict(
        cards=2, price_chart=0, volume_chart=0, latest_snapshots=2, footer=1
    )


def test_sort_by_time_is_ascending_with_nulls_last(spark):
    gold_df = gold_table(spark, (None, 3.0), ("2024-01-02", 2.0), ("2024-01-01", 1.0))
    assert [row.bitcoin_price for row in tables.sort_by_time(gold_df).collect()] == [
        1,
        2,
        3,
    ]


def test_read_gold_merges_file_schemas(spark, tmp_path):
    old_schema_df = gold_table(spark, ("2024-01-01", 1.0)).drop("solana_price")
    for batch_df in (old_schema_df, gold_table(spark, ("2024-01-02", 2.0))):
        batch_df.write.mode("append").parquet(str(tmp_path))
    (tmp_path / "notes.txt").write_text("not a table")
    gold_df = read_gold(spark, str(tmp_path))
    assert_rows(
        gold_df.select("bitcoin_price", "solana_price"), [(1.0, None), (2.0, 1.0)]
    )
    assert_rows(
        build_panels(gold_df)["footer"],
        [("gold", 2, 2, at("2024-01-01"), at("2024-01-02"))],
    )


def test_panels_are_empty_before_first_refresh(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        panels = build_panels(read_gold(spark, str(folder)))
        assert_rows(panels.pop("footer"), [("gold", 0, 0, None, None)])
        assert all(panel.isEmpty() for panel in panels.values())


def test_query_gold_exposes_wide_and_long_views(spark):
    sql = (
        "SELECT (SELECT count(*) FROM gold) AS n, max_by(asset, price) FROM gold_quotes"
    )
    assert_rows(
        tables.query_gold(gold_table(spark, ("2024-01-01", 5.0)), sql),
        [(1, "ethereum")],
    )


def test_layer_stats_match_stored_files(spark, archive):
    sources = {
        "bronze": f"({load_sql_definition('parsed_objects')}) WHERE is_envelope",
        "silver": f"({load_sql_definition('timed_silver')})",
        "legacy": f"({load_sql_definition('default_absent_columns')})",
        "gold": f"({load_sql_definition('timed_silver')}) WHERE false",
    }
    sql = " UNION ALL ".join(
        f"SELECT '{layer}', count(*), min(exact_time), max(exact_time) FROM {source}"
        for layer, source in sources.items()
    )
    stats_df = layer_stats(spark, archive)
    assert_rows(stats_df.drop("n_files"), collect_rows(run_sql(archive, sql)))
    assert all(
        min(1, row.n_rows) <= row.n_files <= row.n_rows for row in stats_df.collect()
    )
