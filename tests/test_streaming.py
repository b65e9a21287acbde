"""Check that streaming jobs produce the same table regardless of batch boundaries and failures."""

from dataclasses import dataclass, field
from datetime import timedelta
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake.definitions import load_sql_definition
from quotelake.session import default_settings
from quotelake.sources.archive import TABLE_SCHEMAS, table_path
from quotelake.sources.bronze import stream_bronze
from quotelake.sources.inbox import stream_inbox
from quotelake.sources.keyed_table import KeyedTable
from quotelake.streaming import refresh
from quotelake.streaming.alerts import PriceAlerts
from quotelake.streaming.indicators import LiveIndicators, SharpMoves
from quotelake.streaming.landing import QuoteIngestion, SnapshotSampling
from quotelake.streaming.refresh import IncrementalRefresh
from quotelake.streaming.revisions import MAX_CANDIDATES, CurrentQuotes, RevisionImpact
from quotelake.streaming.sessions import FeedSessions
from tests.snapshots import envelope
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    assert_same_table,
    at,
    computed_ahead,
    revision,
    revisions_table,
    run_sql,
    table,
    tick,
    ticks_table,
)

JOBS = {
    "stream_price_alerts": PriceAlerts,
    "stream_current_quotes": CurrentQuotes,
    "stream_revision_impact": RevisionImpact,
    "stream_feed_sessions": FeedSessions,
    "stream_dedup_ticks": QuoteIngestion,
    "stream_sample_snapshots": SnapshotSampling,
    "stream_sliding_range": SharpMoves,
    "live_kpis": LiveIndicators,
}


class Inbox:
    """A landing directory for one archive table, and the file stream that reads it."""

    def __init__(self, spark, parent_dir, name):
        self.folder = parent_dir / name
        self.folder.mkdir()
        self.stream = stream_inbox(spark, str(self.folder), name)

    def deliver(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@dataclass(frozen=True)
class FaultInjectingTable(KeyedTable):
    """A keyed table that fails the second batch twice: once before the write and once after."""

    faults: list = field(default_factory=lambda: ["after", "before"])

    def upsert(self, df, version=None):
        fault = self.faults.pop() if version == 1 else None
        if fault != "before":
            super().upsert(df, version)
        if fault:
            raise OSError(f"outage {fault} the write")


def split_into_thirds(archive, name, arrival_col):
    """Sort a table by arrival time and split it into three batches, with ties spanning batches."""
    arrow_table = pq.read_table(table_path(archive, name)).sort_by(arrival_col)
    batch_size = len(arrow_table) // 3 + 1
    return [arrow_table.slice(index * batch_size, batch_size) for index in range(3)]


def narrow_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def troubled_runs(request, spark, awkward_folder, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def run_with_faults(name):
        session = narrow_session(spark)
        folder = folders[name]
        job_class = JOBS[name]
        alert_args = [table_path(awkward_folder, "watchlist_entries")]
        job = job_class(
            session, str(folder), *alert_args if job_class is PriceAlerts else []
        )
        job.table = FaultInjectingTable(
            session, job.table.path, job.columns, job.key, job.day_of
        )

        batches = {
            "quote_ticks": split_into_thirds(
                awkward_folder, "quote_ticks", "received_at"
            )
        }
        if job_class in (CurrentQuotes, RevisionImpact):
            batches["quote_revisions"] = split_into_thirds(
                awkward_folder, "quote_revisions", "revised_at"
            )[::-1]
        inboxes = [Inbox(session, folder, table_name) for table_name in batches]
        streams = [inbox.stream for inbox in inboxes]
        for batch_id, batch_tables in enumerate(zip(*batches.values())):
            for inbox, arrow_table in zip(inboxes, batch_tables):
                inbox.deliver(arrow_table)
            while batch_id == 1 and job.table.faults:
                with pytest.raises(StreamingQueryException, match="outage"):
                    job.catch_up(*streams)
            job.catch_up(*streams)
        return job.result().toArrow()

    with computed_ahead(request, run_with_faults) as runs:
        yield runs


@pytest.mark.parametrize("case", JOBS)
def test_results_are_unaffected_by_batch_boundaries_and_failures(
    troubled_runs, awkward_folder, case
):
    assert_same_table(
        troubled_runs[case].result(), run_sql(awkward_folder, load_sql_definition(case))
    )


@pytest.fixture
def session(spark):
    return narrow_session(spark)


@pytest.fixture
def feed(session, tmp_path):
    """Provide a function that runs a job on a new batch of ticks and returns its result table."""
    inbox = Inbox(session, tmp_path, "quote_ticks")

    def process_batch(job, ticks, *other_streams):
        inbox.deliver(ticks_table(session, ticks).toArrow())
        job.catch_up(inbox.stream, *other_streams)
        return job.result()

    return process_batch


@pytest.fixture
def times_read(session, tmp_path):
    """Provide a function that runs a job on a batch of ticks and counts scans across its queries."""
    inbox = Inbox(session, tmp_path, "quote_ticks")

    def count_scans(job, ticks):
        inbox.deliver(ticks_table(session, ticks).toArrow())
        n_input_rows = 0
        for query in job.start(inbox.stream, every=timedelta(0)):
            query.processAllAvailable()
            query.stop()
            n_input_rows += sum(
                progress.numInputRows for progress in query.recentProgress
            )
        return n_input_rows / len(ticks)

    return count_scans


def price_alerts(session, folder, entries):
    """Build a `PriceAlerts` job from (id, asset, time added, upper threshold, lower threshold) rows."""
    path = str(folder / "entries")
    rows = [
        (id_, 1, asset, added and at(added), *thresholds)
        for id_, asset, added, *thresholds in entries
    ]
    table(session, TABLE_SCHEMAS["watchlist_entries"], rows).write.parquet(path)
    return PriceAlerts(session, str(folder), path)


def test_incremental_refresh_reads_each_file_once(session, tmp_path):
    bronze = tmp_path / "bronze"
    bronze.mkdir()

    def restart_and_get_prices():
        job = IncrementalRefresh(session, str(tmp_path))
        job.catch_up(stream_bronze(session, str(bronze)))
        return job.result().select("bitcoin_price")

    (bronze / "a.json").write_text(envelope("2024-01-05", 1.0))
    assert_rows(restart_and_get_prices(), [(1.0,)])
    (bronze / "a.json").write_text(envelope("2024-01-05", 99.0))
    (bronze / "late.json").write_text(envelope("2020-01-01", 2.0))
    (bronze / "unfinished.json.tmp").write_text(envelope("2024-01-06", 3.0))
    for _ in range(2):
        assert_rows(restart_and_get_prices(), [(1.0,), (2.0,)])
    assert session.read.parquet(str(tmp_path / "silver")).count() == 2


def test_job_can_keep_running_in_background(session, tmp_path):
    job = IncrementalRefresh(session, str(tmp_path))
    bronze = Path(job.lake.bronze)
    bronze.mkdir()
    (bronze / "a.json.tmp").write_text(envelope("2024-01-05", 1.0))
    [query] = job.start(stream_bronze(session, str(bronze)), every=timedelta(seconds=1))
    (bronze / "a.json.tmp").rename(bronze / "a.json")
    while not any(progress.numInputRows for progress in query.recentProgress):
        assert not query.awaitTermination(1)
    query.stop()
    assert_rows(job.result().select("bitcoin_price"), [(1.0,)])


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_refresh_crash_after_either_write_creates_no_duplicates(
    session, tmp_path, monkeypatch, layer
):
    def write_and_fail(df, path, write=refresh.replace_table):
        written = write(df, path)
        if Path(path).parent.name == layer:
            raise OSError("outage")
        return written

    job = IncrementalRefresh(session, str(tmp_path))
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "a.json").write_text(envelope("2024-01-05", 1.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(refresh, "replace_table", write_and_fail)
        job.catch_up(stream_bronze(session, job.lake.bronze))
    job.catch_up(stream_bronze(session, job.lake.bronze))
    assert session.read.parquet(job.lake.silver).count() == job.result().count() == 1


def test_ingestion_keeps_first_received_quote_and_quarantines_null_event_times(
    session, feed, tmp_path
):
    job = QuoteIngestion(session, str(tmp_path))
    feed(job, [tick(2, "2024-01-01", 2.0), tick(9, None, 9.0, received="2024-01-01")])
    redelivered = tick(3, "2024-01-01", 3.0, received="2025-01-01")
    ingested_df = feed(job, [tick(1, "2024-01-01", 1.0), redelivered])
    assert_rows(ingested_df.select("tick_id"), [(1,)])
    assert_rows(
        session.read.parquet(str(tmp_path / "set_aside")).select("tick_id"), [(9,)]
    )


def test_sampling_quarantines_late_ticks_but_accepts_out_of_order_batches(
    session, feed, tmp_path
):
    job = SnapshotSampling(session, str(tmp_path))
    at_cutoff = tick(1, "2024-01-02 10:00", 1.0, received="2024-01-02 11:00")
    past_cutoff = tick(
        2, "2024-01-02 10:00", 2.0, received="2024-01-02 11:00:00.000001"
    )
    feed(job, [at_cutoff])
    assert_rows(
        feed(job, [at_cutoff, past_cutoff]).select("price", "n_ticks"), [(1.0, 1)]
    )
    assert_rows(
        session.read.parquet(str(tmp_path / "set_aside")).select("tick_id"), [(2,)]
    )
    assert_rows(
        feed(job, [tick(3, "2023-01-01", 3.0)]).select("price"), [(1.0,), (3.0,)]
    )


def test_sampling_result_is_unchanged_by_reversed_batch_order(
    session, awkward_folder, tmp_path
):
    job = SnapshotSampling(session, str(tmp_path))
    inbox = Inbox(session, tmp_path, "quote_ticks")
    for batch in reversed(
        split_into_thirds(awkward_folder, "quote_ticks", "received_at")
    ):
        inbox.deliver(batch)
        job.catch_up(inbox.stream)
    expected = run_sql(awkward_folder, load_sql_definition("stream_sample_snapshots"))
    assert_same_table(job.result(), expected)


def test_late_tick_merges_sessions_and_duplicates_count_once(session, feed, tmp_path):
    job = FeedSessions(session, str(tmp_path))
    first = tick(1, "2024-01-01 10:00", 1.0)
    last = tick(2, "2024-01-01 11:00", 1.0)
    assert feed(job, [first, last]).count() == 2
    merged_df = feed(
        job, [first, last, tick(3, "2024-01-01 10:30", None, received="2024-03-01")]
    )
    assert_rows(
        merged_df, [("coin", "feed", at("2024-01-01 10:00"), at("2024-01-01 11:00"), 3)]
    )


def test_withdrawals_restore_quote_beyond_max_candidates(session, feed, tmp_path):
    job = CurrentQuotes(session, str(tmp_path))
    revisions = Inbox(session, tmp_path, "quote_revisions")
    days = range(1, MAX_CANDIDATES + 4)
    ticks = [tick(day, f"2024-01-{day:02}", 1.0) for day in days]
    ticks.append(tick(99, "2024-01-01", 1.0, asset="delisted"))
    assert_rows(
        feed(job, ticks, revisions.stream).select("tick_id"), [(days[-1],), (99,)]
    )

    withdrawals = [
        revision(tick_id, tick_id, "2024-02-01") for tick_id in (*days[2:], 99)
    ]
    revisions.deliver(revisions_table(session, withdrawals).toArrow())
    assert_rows(
        feed(job, ticks[-2:], revisions.stream).select("asset", "tick_id"),
        [("coin", 2)],
    )


def test_alerts_scan_a_batch_only_twice(session, times_read, tmp_path):
    job = price_alerts(session, tmp_path, [(1, "coin", "2024-01-01", 2.0, None)])
    assert (
        times_read(job, [tick(day, f"2024-01-0{day}", float(day)) for day in (1, 2, 3)])
        == 2
    )
    assert_rows(job.result().select("tick_id"), [(2,)])


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["whole", "in blocks"])
def test_tick_within_earlier_price_range_triggers_newer_alert(
    session, feed, tmp_path, settings
):
    entries = [
        (day, "coin", f"2024-01-{day:02}", 140.0 - day, 60.0 + day)
        for day in range(1, 31)
    ]
    ticks = [
        tick(10 * day + offset, f"2024-01-{day:02}", price)
        for day in range(1, 31)
        for offset, price in enumerate([100.0, 140.0 - day, 60.0 + day, 140.0 - day])
    ]
    with default_settings(session, settings):
        alerts_df = feed(price_alerts(session, tmp_path, entries), ticks)
    sides = [("above", 1), ("below", 2)]
    expected = [
        (day, side, 10 * day + offset) for day in range(1, 31) for side, offset in sides
    ]
    assert_rows(alerts_df.select("entry_id", "side", "tick_id"), expected)


def test_alerts_handle_nulls_duplicates_and_empty_batches(session, feed, tmp_path):
    entries = [
        (1, "coin", None, 5.0, None),
        (2, None, "2024-01-01", None, 5.0),
        (3, "broken", "2024-01-01", 9.0, 1.0),
        (4, "coin", "2024-01-01", None, None),
    ]
    job = price_alerts(session, tmp_path, entries * 2)

    def run_alerts(ticks):
        return feed(job, ticks).select("entry_id", "side", "tick_id")

    # These invalid ticks are synthetic test data.
    invalid_ticks = [
        tick(1, "2024-01-02", None),
        tick(2, None, 9.0, received="2024-01-02"),
        tick(3, "2024-01-03", 4.0, asset=None),
        tick(4, "2024-01-03", 5.0, asset="broken"),
        tick(5, "2024-01-04", nan, asset="broken"),
    ]
    null_received_at = (7, "coin", "feed", at("2024-01-04"), None, 6.0, 1.0)
    null_asset_alert = (2, "below", 3)
    assert_rows(run_alerts([]), [])
    assert_rows(
        run_alerts([*invalid_ticks, tick(6, "2024-01-05", 5.0)] * 2),
        [(1, "above", 6), null_asset_alert],
    )
    assert_rows(
        run_alerts([null_received_at, tick(8, "2024-01-04", 6.0)]),
        [(1, "above", 7), null_asset_alert],
    )


def test_ingestion_duplicate_lookup_takes_one_scan_and_is_skipped_for_first_batch(
    session, times_read, tmp_path
):
    job = QuoteIngestion(session, str(tmp_path))
    null_event_time = tick(9, None, 9.0, received="2024-01-01")
    assert times_read(job, [tick(1, "2024-01-01", 1.0), null_event_time]) == 2
    assert (
        times_read(
            job, [tick(2, "2024-01-01", 2.0, received="2024-02-01"), null_event_time]
        )
        == 3
    )
    assert_rows(job.result().select("tick_id"), [(1,)])


@pytest.mark.parametrize("year", [1969, 2024])
def test_redelivered_quotes_are_deduplicated_regardless_of_age(
    session, feed, tmp_path, year
):
    job = QuoteIngestion(session, str(tmp_path))
    now = f"{year}-01-09 01:00"
    day_times = ["01 12:00", "08 22:59:59.999999", "08 23:00", "09 00:00", "20 12:00"]
    times = list(enumerate(f"{year}-01-{day_time}" for day_time in day_times))
    feed(
        job,
        [tick(tick_id, time, 1.0, received=f"{year}-01-09") for tick_id, time in times],
    )
    ingested_df = feed(
        job, [tick(10 + tick_id, time, 2.0, received=now) for tick_id, time in times]
    )
    assert_rows(ingested_df.select("tick_id"), [(tick_id,) for tick_id, _ in times])


def test_ingestion_handles_nulls_duplicates_and_empty_batches(session, feed, tmp_path):
    job = QuoteIngestion(session, str(tmp_path))
    # These invalid ticks are synthetic test data.
    null_keys = tick(1, "2024-03-01", None, asset=None, source=None)
    null_received_at = (3, "coin", "feed", at("2024-01-01"), None, 3.0, None)
    feed(job, [null_keys, tick(2, "2024-01-01", 2.0)] * 2)
    assert_rows(feed(job, []).select("tick_id"), [(1,), (2,)])
    assert_rows(feed(job, [null_received_at]).select("tick_id"), [(1,), (3,)])
    assert_rows(
        feed(job, [null_keys, (4, *null_received_at[1:])]).select("tick_id"),
        [(1,), (3,)],
    )


def test_sampling_finds_stored_snapshots_without_scanning_the_batch(
    session, times_read, tmp_path
):
    job = SnapshotSampling(session, str(tmp_path))
    first_batch = [
        tick(1, "2024-01-01 10:00", 1.0),
        tick(9, None, 9.0, received="2024-01-01"),
    ]
    assert times_read(job, first_batch) == 3
    assert times_read(job, [*first_batch, tick(2, "2024-01-01 10:05", 2.0)]) == 4
    assert_rows(job.result().select("price", "n_ticks"), [(2.0, 2)])


def test_sampling_handles_nulls_duplicates_and_empty_batches(session, feed, tmp_path):
    job = SnapshotSampling(session, str(tmp_path))

    def run_sampling(ticks):
        return feed(job, ticks).select("asset", "price", "n_ticks")

    # These invalid ticks are synthetic test data.
    null_asset = tick(1, "2024-01-01 23:50", 1.0, asset=None)
    null_price = tick(
        2, "2024-01-01 23:59", None, asset=None, received="2024-01-02 00:59"
    )
    null_event_time = tick(3, None, 3.0, received="2024-01-02")
    for ticks in ([null_asset, null_asset], [], [null_event_time]):
        assert_rows(run_sampling(ticks), [(None, 1.0, 1)])
    for ticks in ([null_price], [null_asset, null_price]):
        assert_rows(run_sampling(ticks), [(None, None, 2)])
