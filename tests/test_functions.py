"""Unit tests for column expressions."""

import re
from datetime import UTC, date
from random import Random

from pyspark.sql import functions as F

from quotelake.functions import envelopes, labels, measures, times
from tests.awkward_archive import MALFORMED_RECORDS
from tests.support import at, collect_rows, table


def applied(spark, column_fn, value_type, values):
    """Apply `column_fn` to a column of `values` and return a dict of input to result."""
    df = table(spark, f"value {value_type}", [(value,) for value in values])
    return dict(collect_rows(df.select("value", column_fn("value").alias("result"))))


def assert_maps(spark, column_fn, value_type, expected):
    assert applied(spark, column_fn, value_type, expected) == expected


def test_price_label_rounds_stored_value_half_even(spark):
    expected = {
        1234.565: "$1,234.57",
        2.675: "$2.67",
        0.125: "$0.12",
        -5.0: "$-5.00",
        None: None,
    }
    rng = Random(0)
    half_cent_multiples = [
        rng.randrange(-(10**9), 10**9, 5) / 1000 for _ in range(2000)
    ]
    assert_maps(
        spark,
        labels.price_label,
        "double",
        expected | {v: f"${v:,.2f}" for v in half_cent_multiples},
    )


def test_volume_label_selects_unit_before_rounding(spark):
    expected = {
        0.0: "$0.00",
        999.999: "$1000.00",
        1000.0: "$1.00K",
        999999.999: "$1000.00K",
        1e6: "$1.00M",
        1e9: "$1.00B",
        1.5e12: "$1500.00B",
        -5000.0: "$-5000.00",
        None: None,
    }
    assert_maps(spark, labels.volume_label, "double", expected)


def test_change_labels_preserve_sign_when_rounded_to_zero(spark):
    expected = {1250.0: "▲ 1250.00%", 0.0: "▲ 0.00%", -0.001: "▼ 0.00%", None: None}
    assert_maps(spark, labels.change_label, "double", expected)
    assert_maps(
        spark,
        labels.change_direction,
        "double",
        {0.0: "up", -0.001: "down", None: None},
    )
    assert_maps(
        spark, labels.percent_label, "double", {-0.001: "-0.0%", 87.25: "87.2%"}
    )


def test_time_label_uses_utc_and_truncates_fractional_seconds(spark):
    expected = {
        at("2024-01-02 00:15:00.999999"): "2024-01-02 00:15:00",
        at("2024-03-10 02:30:00"): "2024-03-10 02:30:00",
        at("1969-12-31 23:59:59.5"): "1969-12-31 23:59:59",
        None: None,
    }
    assert_maps(spark, labels.time_label, "timestamp", expected)


def test_parse_time_applies_offset_and_defaults_to_utc(spark):
    expected = {
        "2024-01-01T23:30:00-02:00": at("2024-01-02 01:30"),
        "2024-01-01T23:30:00.123456Z": at("2024-01-01 23:30:00.123456"),
        "2024-01-01T23:30+0530": at("2024-01-01 18:00"),
        "  2024-03-10 02:30:00 ": at("2024-03-10 02:30"),
        "2024-02-29": at("2024-02-29 00:00"),
    }
    assert_maps(spark, times.parse_time, "string", expected)


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "2024-02-30",
        "2024-01-01T25:00:00Z",
        "2024",
        "12:30",
        "today",
        "n/a",
        "",
        None,
    ]
    assert_maps(spark, times.parse_time, "string", dict.fromkeys(invalid_inputs))


def test_iso_timestamp_matches_python_isoformat(spark):
    timestamps = map(
        at, ["2024-03-10 02:30", "2024-01-02 03:04:05.000120", "1969-12-31 23:59:59.5"]
    )
    expected = {
        timestamp: timestamp.replace(tzinfo=UTC).isoformat() for timestamp in timestamps
    }
    assert_maps(spark, times.iso_timestamp, "timestamp", expected)


def test_days_and_weeks_start_at_utc_midnight(spark):
    sunday_night = at("2024-03-10 23:59:59.999999")
    monday = at("2024-03-11")
    expected_dates = {sunday_night: date(2024, 3, 10), monday: date(2024, 3, 11)}
    expected_week_starts = {sunday_night: at("2024-03-04"), monday: monday}
    assert_maps(spark, times.snapshot_date, "timestamp", expected_dates)
    assert_maps(spark, times.floor_week, "timestamp", expected_week_starts)


def test_snapshot_key_includes_timestamp_and_differs_per_poll(spark):
    timestamp = times.parse_time(F.lit("2024-01-02T03:04:05.9Z"))
    keys = applied(
        spark,
        lambda poll_id: envelopes.snapshot_key(timestamp, poll_id),
        "bigint",
        [1, 2],
    )
    assert keys[1] != keys[2]
    assert re.fullmatch(
        r"market_data/spot/prices_20240102_030405_[0-9a-f]{6}\.json", keys[1]
    )


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    valid_objects = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"fault": "text", "closed": false}',
    ]
    expected = dict.fromkeys(valid_objects, True) | dict.fromkeys(
        [*MALFORMED_RECORDS, None], False
    )
    assert_maps(spark, envelopes.is_json_object, "string", expected)


def test_envelope_line_round_trips(spark):
    # These values are crafted to mimic the delimiter between header and payload.
    source = ',"raw_payload":}'
    payload = '{"a":1,"raw_payload":{"b":"\u2028"}}'
    line = envelopes.build_envelope_line(
        F.struct(F.lit(source).alias("source")), F.lit(payload)
    )
    header, extracted_payload = envelopes.split_envelope_line(line)
    parts_df = spark.range(1).select(
        F.get_json_object(header, "$.source"), extracted_payload
    )
    assert collect_rows(parts_df) == [(source, payload)]


def test_percentage_measures_handle_zero_and_null(spark):
    pairs = [
        (50.0, 75.0),
        (50.0, 25.0),
        (0.0, 5.0),
        (0.0, None),
        (None, 5.0),
        (5.0, None),
    ]
    result_df = table(spark, "base double, value double", pairs).select(
        measures.pct_change("base", "value"), measures.pct_of_max("value", "base")
    )
    null_row = (None, None)
    assert collect_rows(result_df) == [
        (50, 100),
        (-50, 50),
        (0, None),
        (0, None),
        null_row,
        null_row,
    ]
