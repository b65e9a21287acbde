"""Check reports against hand-calculated results on small synthetic datasets."""

import json
from datetime import date

from quotelake.layers.revisions import build_versions_with_duplicates
from quotelake.market.watchlists import compute_watchlist_risk
from quotelake.quality import coverage, hindsight, polling, prices, repairs
from tests.snapshots import gold_table, payload, responses_table
from tests.support import (
    assert_rows,
    at,
    revision,
    revisions_table,
    table,
    tick,
    ticks_table,
)

DAY = date(2024, 1, 1)


def test_watchlist_loss_is_proportional_to_asset_weight(spark):
    watchlists = {
        1: ["fell", "x", "y", "z"],
        2: ["fell", "gappy", "fell"],
        3: ["never quoted"],
    }
    entry_rows = [
        (list_id, asset) for list_id, assets in watchlists.items() for asset in assets
    ]
    quotes = [
        ("fell", 1, 100.0),
        ("fell", 2, 60.0),
        ("gappy", 1, 10.0),
        ("gappy", 4, 9.0),
    ]
    close_rows = [(asset, DAY.replace(day=day), close) for asset, day, close in quotes]
    entries = table(spark, "watchlist_id bigint, asset string", entry_rows)
    closes = table(spark, "asset string, date_jour date, close double", close_rows)
    # Watchlist 2 has daily losses of 20%, 0% and 5%, with 2, 1 and 1 of its two assets priced.
    assert_rows(
        compute_watchlist_risk(entries, closes, tail_percent=50),
        [
            (1, 4, 1, 0.25, 10.0, 10.0, 10.0),
            (2, 2, 3, 4 / 6, 5.0, 12.5, 20.0),
            (3, 1, 0, None, None, None, None),
        ],
    )


def test_incomplete_responses_count_each_successful_poll_once_by_most_severe_fault(
    spark,
):
    valid = json.dumps(payload())
    incomplete = json.dumps(payload(0, solana=None))
    polls = [
        (1, 200, valid),
        (2, 500, ""),
        (3, 200, None),
        (4, 200, " "),
        (4, 200, " "),
    ]
    polls += [(5, 200, valid[:-1]), (6, 200, '{"error": "busy"}'), (7, 200, incomplete)]
    responses = responses_table(
        spark, *[(poll_id, "2024-01-01", *rest) for poll_id, *rest in polls]
    )
    faults = [
        ("blank", 2, 3),
        ("malformed", 1, 5),
        ("bad_payload", 1, 6),
        ("missing_price", 1, 7),
    ]
    assert_rows(
        polling.count_incomplete_responses(responses),
        [("feed", DAY, *fault) for fault in faults],
    )


def test_staleness_is_split_at_midnight_and_not_reset_by_late_snapshot(spark):
    snapshots = [
        ("2024-01-01 23:00", "2024-01-01 23:01"),
        ("2024-01-01 09:00", "2024-01-01 23:45"),
        ("2024-01-02 00:10", "2024-01-02 00:10"),
    ]
    times = [tuple(map(at, snapshot)) for snapshot in snapshots]
    actual = hindsight.compute_staleness(
        table(spark, "exact_time timestamp, stored_at timestamp", times)
    )
    assert_rows(
        actual, [(DAY, 30 * 60.0, 60 * 60.0), (date(2024, 1, 2), 10 * 60.0, 70 * 60.0)]
    )


def test_invalid_price_is_patched_with_latest_valid_tick_in_preceding_hour(spark):
    noon = "2024-01-01 12:00:00"
    evening = "2024-01-01 18:00:00"
    gold = gold_table(
        spark, (noon, None), (noon, 0.0), (noon, 5.0), (evening, -1.0), ("", None)
    )
    quotes = enumerate([("11:00", 1.0), ("11:50", 2.0), ("11:55", 0.0), ("12:01", 4.0)])
    rows = [
        tick(tick_id, f"2024-01-01 {time}", price, "bitcoin")
        for tick_id, (time, price) in quotes
    ]
    assert_rows(
        repairs.find_price_patches(gold, ticks_table(spark, rows)),
        [
            ("bitcoin", at(noon), 2, 1, 2.0, 600.0),
            ("bitcoin", at(evening), 1, None, None, None),
        ],
    )


def test_decimal_shifts_are_repaired_but_spikes_are_not(spark):
    quotes = enumerate([50.0, 51.0, 49.0, 50.0, 50.0, 5200.0, 4.8, 150.0])
    ticks = ticks_table(
        spark, [tick(tick_id, "2024-01-01", price) for tick_id, price in quotes]
    )
    actual = repairs.find_decimal_shift_errors(prices.detect_outliers(ticks))
    assert_rows(
        actual.select("tick_id", "places", "repaired_price"),
        [(5, 2, 52.0), (6, -1, 48.0)],
    )


def test_provider_agreement_uses_latest_price_and_requires_three_providers(spark):
    quotes = [("a", "10:00", 7.0), ("a", "10:01", 99.5), ("b", "10:02", 100.0)]
    quotes += [("c", "10:14", 110.0), ("a", "10:15", 1.0), ("b", "10:16", 900.0)]
    rows = [
        tick(tick_id, f"2024-01-01 {time}", price, source=source)
        for tick_id, (source, time, price) in enumerate(quotes)
    ]
    assert_rows(
        prices.compute_provider_agreement(
            prices.get_latest_provider_prices(ticks_table(spark, rows))
        ),
        [
            ("a", DAY, 1, 0, -0.5, 0.5),
            ("b", DAY, 1, 0, 0.0, 0.0),
            ("c", DAY, 1, 1, None, 10.0),
        ],
    )


def test_snapshot_is_single_source_unless_another_provider_has_a_valid_tick(spark):
    rows = [
        tick(1, "2024-01-01 10:00", 1.0, "shared", "a"),
        tick(2, "2024-01-01 10:14", 1.0, "shared", "b"),
        tick(3, "2024-01-01 10:15", 1.0, "shared", "a"),
        tick(4, "2024-01-01 10:00", 1.0, "sole", "a"),
        tick(5, "2024-01-01 10:01", 1.0, "sole", "a"),
        tick(6, "2024-01-01 10:00", 0.0, "sole", "b"),
    ]
    actual = coverage.compute_single_source_coverage(ticks_table(spark, rows))
    assert_rows(actual, [("a", DAY, 3, 2, 1), ("b", DAY, 1, 0, 0)])


def test_close_is_restated_only_by_data_received_after_midnight(spark):
    assets = ["late", "revised", "withdrawn", "revised in time"]
    evening = "2024-01-01 22:00"
    ticks = [
        tick(tick_id, evening, 10.0, asset) for tick_id, asset in enumerate(assets)
    ] * 2
    ticks.append(tick(9, "2024-01-01 23:00", 8.0, "late", received="2024-01-02 00:01"))
    revisions = [
        revision(1, 1, "2024-01-02 09:00", evening, 20.0, "revised"),
        revision(2, 2, "2024-01-02 09:00"),
        revision(3, 3, "2024-01-01 23:00", evening, 20.0, "revised in time"),
    ]
    versions = build_versions_with_duplicates(
        ticks_table(spark, ticks), revisions_table(spark, revisions)
    )
    errors = [("late", 8.0, 25.0), ("revised", 20.0, -50.0), ("withdrawn", None, None)]
    expected = [(asset, DAY, 10.0, *error) for asset, *error in errors]
    assert_rows(hindsight.find_restated_closes(versions), expected)


def test_settling_time_is_measured_to_last_revision(spark):
    ticks = [tick(tick_id, "2024-01-01", 1.0) for tick_id in (1, 1, 2, 3)]
    ticks.append(tick(4, "2024-01-01", 1.0, source="steady"))
    revisions = [
        revision(1, 1, "2024-01-01 00:10", "2024-01-01", 2.0),
        revision(2, 1, "2024-01-03"),
        revision(3, 2, "2024-01-01 01:00", "2024-01-01", 2.0),
        revision(4, 99, "2024-02-01"),
    ]
    actual = hindsight.compute_settling_times(
        ticks_table(spark, ticks), revisions_table(spark, revisions)
    )
    assert_rows(
        actual,
        [("feed", 3, 2, 1, 1, 1, 0, 172_800.0), ("steady", 1, 0, 0, 0, 0, 0, None)],
    )
