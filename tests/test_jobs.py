"""Tests for batch job outputs, preservation of existing data, and idempotency."""

import json
import re
import zlib
from collections import defaultdict
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from quotelake.layers.gold import build_dated_gold
from quotelake.plans import queries, refresh, restatement, retention, validation
from quotelake.plans.audit import audit_layers
from quotelake.plans.backfill import backfill, read_dated_gold
from quotelake.plans.compaction import CompactionMismatchError, compact_objects
from quotelake.plans.export import export_history
from quotelake.sources.bronze import read_lines, write_bronze
from quotelake.sources.parquet import IncompleteTableError
from quotelake.sources.scratch import materialize
from tests.snapshots import (
    envelope,
    gold_table,
    lines_table,
    objects_table,
    payload,
    responses_table,
    silver_table,
)
from tests.support import (
    assert_rows,
    at,
    read_data_files,
    revision,
    revisions_table,
    collect_rows,
    run_sql,
    tick,
    ticks_table,
)

BODY = json.dumps(payload(), indent=2)
NO_DELAY = timedelta(0)


def read_stored_lines(folder):
    return sorted(b"".join(read_data_files(folder).values()).decode().splitlines())


def test_ingest_deduplicates_valid_polls_and_preserves_existing_files(spark, tmp_path):
    first_poll = (1, "2024-01-01 23:59:59.12", 200, BODY)
    invalid_polls = [(2, "2024-01-01", 429, BODY), (3, "2024-01-01", 200, BODY[:-1])]
    refresh.ingest(
        responses_table(spark, first_poll, first_poll, *invalid_polls), str(tmp_path)
    )
    [record] = map(json.loads, read_stored_lines(tmp_path))
    assert record["source"] == "feed"
    assert record["ingestion_timestamp"] == "2024-01-01T23:59:59.120000+00:00"
    assert record["raw_payload"] == payload()

    files_before = read_data_files(tmp_path)
    new_polls = [
        (4, "2024-01-01", 200, '{"error": "busy"}'),
        (5, "2024-01-02", 200, BODY),
    ]
    refresh.ingest(responses_table(spark, first_poll, *new_polls), str(tmp_path))
    assert [json.loads(line)["poll_id"] for line in read_stored_lines(tmp_path)] == [
        1,
        4,
        5,
    ]
    assert files_before.items() <= read_data_files(tmp_path).items()


def test_ingest_keeps_bodies_that_python_parses_as_json_objects(spark, archive):
    query = "SELECT poll_id, source, fetched_at, body FROM poll_responses WHERE status_code = 200"
    expected = {}
    for poll_id, source, fetched_at, body in collect_rows(run_sql(archive, query)):
        with suppress(ValueError):
            if isinstance(parsed := json.loads(body or ""), dict):
                expected[poll_id] = source, fetched_at, parsed

    actual = queries.ingest_bronze(spark, archive).collect()
    assert sorted(row.poll_id for row in actual) == sorted(expected)
    for row in actual:
        source, time, parsed = expected[row.poll_id]
        assert (row.source, row.ingestion_timestamp) == (
            source,
            f"{time.isoformat()}+00:00",
        )
        assert (json.loads(row.raw_payload), row.n_keys) == (parsed, len(parsed))
        key_pattern = (
            rf"market_data/spot/prices_{time:%Y%m%d_%H%M%S}_[0-9a-f]{{6}}\.json"
        )
        assert re.fullmatch(key_pattern, row.object_key)


def test_refresh_is_idempotent(spark, tmp_path):
    lake = refresh.Lake.under(str(tmp_path))
    write_bronze(
        lines_table(spark, envelope("2024-01-01", 5.0), "damaged"), lake.bronze
    )
    responses = responses_table(spark, (1, "2024-01-02", 200, BODY))
    for _ in range(2):
        gold = refresh.refresh(responses, lake).select("exact_time", "bitcoin_price")
        assert_rows(
            gold, [(at("2024-01-01"), 5.0), (at("2024-01-02"), 100.0), (None, None)]
        )
        assert (
            spark.sql("SELECT * FROM silver").count()
            == len(read_stored_lines(lake.bronze))
            == 3
        )


@pytest.fixture
def stages(monkeypatch):
    """Replace the refresh stages with mocks that record their call order."""
    recorder = Mock()
    for name in ("ingest", "write_silver", "write_gold"):
        getattr(recorder, name).__name__ = name
        monkeypatch.setattr(refresh, name, getattr(recorder, name))
    return recorder


def test_refresh_retries_failed_stage_once(stages):
    stages.write_silver.side_effect = [OSError, None]
    refresh.refresh(Mock(), refresh.Lake.under("lake"), NO_DELAY)
    call_order = [name for name, *_ in stages.mock_calls]
    assert call_order == ["ingest", "write_silver", "write_silver", "write_gold"]


def test_refresh_aborts_when_stage_fails_twice(stages):
    stages.write_silver.side_effect = OSError
    with pytest.raises(OSError):
        refresh.refresh(Mock(), refresh.Lake.under("lake"), NO_DELAY)
    assert stages.write_silver.call_count == 2
    stages.write_gold.assert_not_called()


def test_missing_input_path_leaves_target_unchanged(spark, tmp_path):
    target_path = str(tmp_path / "table")
    gold_table(spark, ("2024-01-01", 1.0)).write.parquet(target_path)
    files_before = read_data_files(target_path)
    for job in (refresh.write_silver, refresh.write_gold):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            job(spark, str(tmp_path / "mistyped"), target_path)
    assert read_data_files(target_path) == files_before


def test_failed_silver_job_preserves_silver_and_gold(spark, tmp_path, monkeypatch):
    lake = refresh.Lake.under(str(tmp_path))
    incomplete_path = str(tmp_path / "unfinished")
    refresh.refresh(responses_table(spark, (1, "2024-01-02", 200, BODY)), lake)
    before = read_data_files(tmp_path)

    def failing_flatten(envelopes, assets):
        return envelopes.select(F.raise_error("source").cast("string").alias("source"))

    monkeypatch.setattr(refresh, "flatten_wide", failing_flatten)
    for silver_path in (lake.silver, incomplete_path):
        with pytest.raises(SparkRuntimeException):
            refresh.write_silver(spark, lake.bronze, silver_path)
    with pytest.raises(IncompleteTableError):
        refresh.write_gold(spark, incomplete_path, lake.gold)
    after = {
        name: data
        for name, data in read_data_files(tmp_path).items()
        if "unfinished" not in name
    }
    assert after == before


def test_audit_detects_stale_and_modified_days(spark, tmp_path):
    lake = refresh.Lake.under(str(tmp_path))
    envelopes = [envelope(f"2024-01-0{day}") for day in (1, 2, 3)]
    write_bronze(lines_table(spark, *envelopes, "damaged"), lake.bronze)
    refresh.write_silver(spark, lake.bronze, lake.silver)
    gold = materialize(refresh.write_gold(spark, lake.silver, lake.gold))

    write_bronze(lines_table(spark, envelopes[1]), lake.bronze)
    price = F.when(F.day("date_jour") != 3, F.col("solana_price"))
    gold.withColumn("solana_price", price).write.mode("overwrite").parquet(lake.gold)
    assert_rows(
        audit_layers(spark, lake),
        [
            (date(2024, 1, 1), 1, 1, 1, True, True),
            (date(2024, 1, 2), 2, 1, 1, False, True),
            (date(2024, 1, 3), 1, 1, 1, True, False),
            (None, 1, 1, 1, True, True),
        ],
    )


def test_every_object_is_either_accepted_or_quarantined(spark, tmp_path):
    valid_line = envelope("2024-01-01")
    invalid_lines = {
        "blank": " ",
        "malformed": valid_line[:-1],
        "bad_time": envelope("2024-02-30"),
        "bad_payload": envelope("2024-01-01", other="text"),
        "missing_price": envelope("2024-01-01", solana=None),
        "bad_value": envelope("2024-01-01", 0),
        "duplicate": valid_line,
    }
    objects = objects_table(
        spark,
        ("wrong_suffix.json.tmp", "2024-01-01", valid_line),
        ("sound.json", "2024-01-02", valid_line),
        *[
            (f"{reason}.json", "2024-01-03", text)
            for reason, text in invalid_lines.items()
        ],
    )
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        actual = collect_rows(
            validation.quarantine_objects(objects, clean_path, quarantine_path)
        )
        assert sorted(reason for _, reason, _ in actual) == sorted(
            ["wrong_suffix", *invalid_lines]
        )
        assert all(key.startswith(reason) for key, reason, _ in actual)
        assert collect_rows(read_lines(spark, clean_path)) == [(valid_line,)]


def test_cleaning_accounts_for_every_silver_row(spark, tmp_path):
    silver = silver_table(
        spark, ("2024-01-01", -1.0), ("2024-01-01T02:00:00+02:00", 5.0), ("n/a", 7.0)
    )
    rejected_path = str(tmp_path / "rejected")
    clean = validation.write_clean_silver(
        silver, str(tmp_path / "clean"), rejected_path
    )
    assert_rows(clean.select("bitcoin_price", "n_merged"), [(5.0, 2)])
    assert_rows(
        spark.read.parquet(rejected_path).select("ingestion_timestamp"), [("n/a",)]
    )


def test_compaction_is_lossless_and_splits_only_large_partitions(spark, tmp_path):
    malformed = [' "é" \t', "damaged", "damaged"]
    envelopes = [envelope("2024-01-02", i) for i in range(60)]
    objects = objects_table(
        spark,
        *[(f"a{i}.json", "2024-01-01 23:59", text) for i, text in enumerate(malformed)],
        *[(f"b{i}.json", "2024-01-02", text) for i, text in enumerate(envelopes)],
    )
    manifest = compact_objects(objects, str(tmp_path), file_bytes=4000)
    small_day, large_day = sorted(manifest.collect())
    assert small_day.n_files == 1 and 1 < large_day.n_files <= 4
    assert read_stored_lines(tmp_path) == sorted(malformed + envelopes)

    compact_objects(objects, str(tmp_path))
    assert read_stored_lines(tmp_path) == sorted(malformed + envelopes)
    with pytest.raises(CompactionMismatchError, match="on 2024-01-01$"):
        compact_objects(objects.filter("object_key != 'a0.json'"), str(tmp_path))


def test_manifest_reports_daily_byte_counts_and_checksums(spark, archive):
    lines_by_day = defaultdict(list)
    for key, stored_at, text in collect_rows(run_sql(archive, "FROM bronze_objects")):
        if key.endswith(".json") and text.strip():
            lines_by_day[stored_at.date()].append(text.encode())
    expected = [
        (day, len(lines), sum(map(len, lines)), sum(map(zlib.crc32, lines)), 1)
        for day, lines in lines_by_day.items()
    ]
    assert_rows(queries.compact_bronze(spark, archive), expected)


def test_backfill_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def build_batch(*objects):
        rows = [(key, "2024-01-09", envelope(time)) for key, time in objects]
        return build_dated_gold(objects_table(spark, *rows))

    path = str(tmp_path)
    unaffected_partition = tmp_path / "date_jour=2024-01-01"
    backfill(build_batch(("a.json", "2024-01-01"), ("b.json", "2024-01-02")), path)
    files_before = read_data_files(unaffected_partition)
    late_batch = build_batch(("a.json", "2024-01-01"), ("c.json", "2024-01-02"))
    assert backfill(late_batch, path) == {date(2024, 1, 2)}
    assert backfill(late_batch, path) == set()
    assert files_before and read_data_files(unaffected_partition) == files_before
    keys = read_dated_gold(spark, path).select("object_key")
    assert_rows(keys, [("a.json",), ("b.json",), ("c.json",)])


def test_merge_revisions_is_order_independent_and_idempotent(spark, tmp_path):
    quotes = restatement.get_quote_table(spark, str(tmp_path))
    ticks = [tick(tick_id, "2024-01-01", 1.0) for tick_id in (1, 2, 3, 3)]
    restatement.insert_new_quotes(ticks_table(spark, ticks), quotes)
    older = [
        revision(tick_id, tick_id, "2024-01-02", "2024-01-01", 5.0)
        for tick_id in (1, 2, 4)
    ]
    newer = [
        revision(8, 1, "2024-01-03"),
        revision(9, 2, "2024-01-03", "2024-01-01", None),
    ]
    for revisions in (newer, older, older + newer):
        restatement.merge_revisions(revisions_table(spark, revisions), quotes)
    actual = quotes.read().select("tick_id", "price", "revision_id")
    assert_rows(actual, [(2, None, 9), (3, 1.0, None), (4, 5.0, 4)])


def test_late_ticks_do_not_overwrite_revisions(spark, tmp_path):
    quotes = restatement.get_quote_table(spark, str(tmp_path))
    revisions = [
        revision(1, 1, "2024-01-02"),
        revision(2, 2, "2024-01-02", "2024-01-01", 5.0),
    ]
    restatement.merge_revisions(revisions_table(spark, revisions), quotes)
    ticks = [tick(tick_id, "2024-01-01", 1.0) for tick_id in (1, 2, 3)]
    restatement.insert_new_quotes(ticks_table(spark, ticks), quotes)
    assert_rows(quotes.read().select("tick_id", "price"), [(2, 5.0), (3, 1.0)])


def test_restate_updates_both_days_when_tick_date_changes(spark, tmp_path):
    ticks = ticks_table(spark, [tick(1, "2024-01-01", 1.0), tick(2, "2024-01-03", 3.0)])
    revisions = revisions_table(
        spark, [revision(1, 1, "2024-01-05", "2024-01-02", 2.0)]
    )
    prices = restatement.get_daily_price_table(spark, str(tmp_path))
    prices.replace(restatement.daily_prices(ticks))
    report = restatement.restate(ticks, revisions, prices)
    counts = report.select(F.day("date_jour"), "old_count", "new_count")
    assert_rows(counts, [(1, 1, 0), (2, 0, 1)])
    assert_rows(prices.read().select(F.day("date_jour"), "close"), [(2, 2.0), (3, 3.0)])
    assert restatement.restate(ticks, revisions, prices).isEmpty()


def test_late_tick_is_appended_to_existing_partition(spark, tmp_path):
    first, second, late = (tick(tick_id, "2024-01-01", 1.0) for tick_id in (1, 2, 3))
    null_time_tick = tick(4, None, 1.0, received="2024-01-01")
    for batch in (
        [first, second, null_time_tick],
        [second, late, late, null_time_tick],
    ):
        retention.append_ticks_by_day(ticks_table(spark, batch), str(tmp_path))
    stored = retention.read_ticks_by_day(spark, str(tmp_path))
    assert_rows(stored.select("tick_id"), [(1,), (2,), (3,), (4,)])


def test_downsampling_skips_recent_and_already_downsampled_partitions(spark, tmp_path):
    path = str(tmp_path)
    recent_partition = tmp_path / "date_jour=2024-01-03"
    rows = [
        tick(1, "2024-01-01 10:00", None),
        tick(2, "2024-01-02 23:00", 1.0),
        tick(3, "2024-01-02 23:30", 2.0),
        tick(4, "2024-01-02 23:59", 0.0),
        tick(5, "2024-01-03 00:00", 0.0),
        tick(6, None, 1.0, received="2024-01-01"),
    ]
    retention.append_ticks_by_day(ticks_table(spark, rows), path)
    files_before = read_data_files(recent_partition)
    retention.downsample_ticks(spark, path, today=date(2024, 1, 4), full_days=2)
    assert_rows(
        retention.read_ticks_by_day(spark, path).select("tick_id"), [(3,), (5,), (6,)]
    )
    assert files_before and read_data_files(recent_partition) == files_before

    downsampled_files = read_data_files(path)
    retention.downsample_ticks(spark, path, today=date(2024, 1, 4), full_days=2)
    assert read_data_files(path) == downsampled_files


def test_exported_rows_are_ordered_across_files_sorted_by_name(
    spark, as_if_large, tmp_path
):
    snapshots = [(f"2024-01-{i % 35:02}", float(i % 3)) for i in range(400)]
    for _ in range(2):
        export_history(gold_table(spark, *snapshots), str(tmp_path))
        files = sorted(Path(tmp_path).glob("*.parquet"))
        row_numbers = [
            n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
        ]
        assert len(files) > 1
        assert row_numbers == list(range(1, 401))
