"""End-to-end tests for the CLI commands, from option parsing to output tables."""

import json
import shlex

import pytest

from quotelake.catalog import all_queries
from quotelake.cli import main
from quotelake.plans.restatement import get_quote_table
from tests.snapshots import envelope, payload, responses_table
from tests.support import assert_rows, revision, revisions_table, tick, ticks_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `~` to the test's temp directory."""
    return lambda line: main(
        shlex.split(line.replace("~", shlex.quote(str(tmp_path)))), spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: spark.read.parquet(str(tmp_path / name)).select(
        *columns
    )


@pytest.fixture
def tick_files(spark, tmp_path):
    ticks = [tick(1, "2024-01-01 10:00", 1.0), tick(2, "2024-01-01 10:30", 2.0)]
    ticks_table(spark, ticks).write.parquet(str(tmp_path / "ticks"))
    revisions_df = revisions_table(spark, [revision(1, 2, "2024-01-01 11:00")])
    revisions_df.write.parquet(str(tmp_path / "revisions"))


def test_stages_run_individually_or_together_with_custom_assets(
    spark, tmp_path, run, stored
):
    def append_poll_response(poll_id, price):
        poll = (poll_id, f"2024-01-0{poll_id}", 200, json.dumps(payload(other=price)))
        responses_table(spark, poll).write.mode("append").parquet(
            str(tmp_path / "polls")
        )

    append_poll_response(1, 4.0)
    run("refresh --responses ~/polls --lake ~ --assets other")
    with pytest.raises(ValueError, match="full rebuild"):
        run("follow --bronze ~/bronze --lake ~ --assets other")
    append_poll_response(2, 3.0)
    run("ingest --responses ~/polls --bronze ~/bronze")
    with pytest.raises(SystemExit, match="differ"):
        run("audit --lake ~ --assets other")

    run("silver --bronze ~/bronze --silver ~/silver --assets other")
    run("gold --silver ~/silver --gold ~/gold --assets other --by-day")
    assert len(list(tmp_path.glob("gold/date_jour=*"))) == 2
    run("audit --lake ~ --assets other")
    run("stats --lake ~ --output ~/stats")
    assert_rows(
        stored("stats", "layer", "n_rows"), [("bronze", 2), ("silver", 2), ("gold", 2)]
    )
    run("dashboard --gold ~/gold --assets other --output ~/page")
    assert_rows(stored("page/cards", "asset", "change_label"), [("other", "▼ 25.00%")])
    run(
        "sql 'SELECT * FROM gold_quotes' --gold ~/gold --assets other --output ~/answer"
    )
    assert_rows(stored("answer", "price"), [(4.0,), (3.0,)])
    run("export --gold ~/gold --history ~/history --assets other")
    assert_rows(stored("history", "row_no", "other_price"), [(1, 4.0), (2, 3.0)])
    run("clean --silver ~/silver --clean ~/clean --rejected ~/rejected --assets other")
    assert_rows(stored("clean", "other_price"), [(4.0,), (3.0,)])


def test_migrates_folder_with_one_file_per_poll(tmp_path, run, stored):
    (tmp_path / "objects").mkdir()
    for filename, price in (("a.json", 1.0), ("b.json", -1.0), ("c.json.tmp", 3.0)):
        (tmp_path / "objects" / filename).write_text(envelope("2024-01-01", price))
    (tmp_path / "objects" / "no bytes.json").touch()

    run("quarantine --objects ~/objects --clean ~/clean --quarantine ~/faulty")
    assert_rows(
        stored("faulty", "reason"), [("bad_value",), ("blank",), ("wrong_suffix",)]
    )
    run("backfill --objects ~/objects --gold ~/by_day")
    run("pack --objects ~/objects --packed ~/packed")
    run("follow --bronze ~/packed --lake ~/lake")
    for gold_path in ("by_day", "lake/gold"):
        run(f"sql 'SELECT * FROM gold' --gold ~/{gold_path} --output ~/answer")
        assert_rows(stored("answer", "bitcoin_price"), [(1.0,), (-1.0,)])


def test_maintenance_commands_update_tick_tables(
    spark, tmp_path, tick_files, run, stored
):
    run("store --ticks ~/ticks --table ~/by_day")
    run("thin --table ~/by_day --today 2024-06-01")
    assert_rows(stored("by_day", "tick_id"), [(2,)])
    run("merge --ticks ~/ticks --revisions ~/revisions --table ~/quotes")
    assert_rows(
        get_quote_table(spark, str(tmp_path / "quotes")).read().select("tick_id"),
        [(1,)],
    )
    run(
        "restate --ticks ~/ticks --revisions ~/revisions --table ~/daily --output ~/changed"
    )
    assert_rows(stored("changed", "old_close", "new_close"), [(2.0, 1.0)])


def test_stream_commands_process_backlog_and_copy_output_table(
    tmp_path, tick_files, run, stored
):
    run("stream moves --ticks ~/ticks --folder ~/a --batch-files 1 --copy ~/moves")
    n_commits = len(list(tmp_path.glob("a/table/**/_SUCCESS")))
    assert n_commits == len(list(tmp_path.glob("ticks/*.parquet")))
    assert_rows(stored("moves", "range_pct"), [(100.0,)] * 2)
    run(
        "stream-revised impact --ticks ~/ticks --revisions ~/revisions --folder ~/b --copy ~/late"
    )
    assert_rows(stored("late", "tick_id", "delay_seconds"), [(2, 1800.0)])


@pytest.mark.parametrize(
    "line",
    [
        "silver --bronze ~/lake/bronze --silver ~/lake",
        "quarantine --objects ~/objects --clean ~/objects/ --quarantine ~/faulty",
        "stats --lake ~/lake --output ~/lake",
    ],
)
def test_rejects_output_path_containing_an_input_path(run, line):
    with pytest.raises(SystemExit, match="must not lie within"):
        run(line)


def test_lists_all_queries_and_runs_query_by_name(spark, awkward_folder, capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in listing for name, query in all_queries().items()
    )
    main(["query", "kpi_summary", "--archive", awkward_folder], spark)
    assert "solana" in capsys.readouterr().out


def test_rows_option_limits_printed_rows(spark, awkward_folder, capsys):
    main(
        ["query", "gold_to_quotes", "--archive", awkward_folder, "--rows", "33"], spark
    )
    assert "only showing top 33 rows" in capsys.readouterr().out
