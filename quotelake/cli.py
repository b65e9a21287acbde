"""Command-line interface with one subcommand per job, taking paths and assets as options."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from quotelake.catalog import AREAS, all_queries, queries_of
from quotelake.dashboard.page import build_panels
from quotelake.dashboard.storage import compute_storage_stats
from quotelake.dashboard.tables import query_gold
from quotelake.layers.gold import build_dated_gold
from quotelake.plans import refresh, restatement, retention, validation
from quotelake.plans.audit import audit_layers
from quotelake.plans.backfill import backfill
from quotelake.plans.compaction import compact_objects
from quotelake.plans.export import export_history
from quotelake.schemas import STORED_ASSETS
from quotelake.session import build_session
from quotelake.sources.bronze import read_lines, read_objects, stream_bronze
from quotelake.sources.inbox import stream_inbox
from quotelake.sources.parquet import read_gold, read_silver, replace_table
from quotelake.sources.scratch import materialize
from quotelake.streaming.alerts import PriceAlerts
from quotelake.streaming.indicators import LiveIndicators, SharpMoves
from quotelake.streaming.job import StreamJob
from quotelake.streaming.landing import QuoteIngestion, SnapshotSampling
from quotelake.streaming.refresh import IncrementalRefresh
from quotelake.streaming.revisions import CurrentQuotes, RevisionImpact
from quotelake.streaming.sessions import FeedSessions

Command = Callable[[SparkSession, Namespace], None]

_TICK_JOBS = {
    "indicators": LiveIndicators,
    "snapshots": SnapshotSampling,
    "quotes": QuoteIngestion,
    "moves": SharpMoves,
    "sessions": FeedSessions,
}
_REVISION_JOBS = {"current": CurrentQuotes, "impact": RevisionImpact}

_PATH_HELP = {
    "responses": "Parquet table of captured responses",
    "objects": "folder with one file per poll",
    "bronze": "folder of *.json files with one envelope per line",
    "silver": "silver table",
    "gold": "gold table",
    "lake": "folder that holds bronze, silver and gold",
    "clean": "where the sound rows go",
    "quarantine": "where the faulty objects go",
    "rejected": "where the rows without a valid time go",
    "packed": "bronze folder with one folder per day",
    "history": "where the numbered rows go",
    "ticks": "Parquet files of ticks",
    "revisions": "Parquet files of revisions",
    "watchlists": "Parquet table of watchlist entries",
    "table": "table that the job maintains",
    "folder": "where the job keeps its progress and its tables",
    "archive": "folder with one table <name>.parquet for each kind of input",
}
# These directories contain tables and are never overwritten as a whole.
_PARENT_FOLDERS = ("lake", "folder", "archive")
_OPTIONS = {
    **{
        name: {"required": True, "metavar": "PATH", "help": text}
        for name, text in _PATH_HELP.items()
    },
    "assets": {
        "nargs": "+",
        "default": STORED_ASSETS,
        "help": "the assets that have columns",
    },
    "by-day": {"action": "store_true", "help": "store one folder per day"},
    "output": {
        "metavar": "PATH",
        "help": "replace this Parquet table instead of printing rows",
    },
    "rows": {
        "type": int,
        "default": 20,
        "metavar": "N",
        "help": "print up to N rows (default 20)",
    },
    "every": {
        "type": int,
        "metavar": "MINUTES",
        "help": "keep running instead of catching up",
    },
    "batch-files": {
        "type": int,
        "metavar": "N",
        "help": "take at most N new files per batch",
    },
    "copy": {
        "metavar": "PATH",
        "help": "after catching up, copy the table here as plain Parquet",
    },
    "today": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last day kept in full",
    },
    "conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if `spark` is not provided."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return
    _validate_no_path_overlap(options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.run(
        spark or build_session(f"quotelake {options.command}", spark_conf), options
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *option_names: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        display_options = ["rows"] if "output" in option_names else []
        for option in (*option_names, *display_options, "conf"):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    stream_options = ("every", "batch-files", "copy")
    add_command("ingest", _ingest, "responses", "bronze")
    add_command("silver", _silver, "bronze", "silver", "assets")
    add_command("gold", _gold, "silver", "gold", "assets", "by-day")
    add_command("refresh", _refresh, "responses", "lake", "assets")
    add_command("follow", _follow, "bronze", "lake", "assets", *stream_options)
    add_command("dashboard", _dashboard, "gold", "assets", "output")
    add_command("sql", _sql, "gold", "assets", "output").add_argument("statement")

    add_command("stats", _stats, "lake", "assets", "output")
    add_command("audit", _audit, "lake", "assets", "output")
    add_command("quarantine", _quarantine, "objects", "clean", "quarantine", "assets")
    add_command("clean", _clean, "silver", "clean", "rejected", "assets")
    add_command("pack", _pack, "objects", "packed", "output")
    add_command("backfill", _backfill, "objects", "gold", "assets")
    add_command("export", _export, "gold", "history", "assets")
    add_command("store", _store, "ticks", "table")
    add_command("thin", _thin, "table", "today")
    add_command("merge", _merge, "ticks", "revisions", "table")
    add_command("restate", _restate, "ticks", "revisions", "table", "output")

    add_command("stream", _stream, "ticks", "folder", *stream_options).add_argument(
        "job", choices=_TICK_JOBS
    )
    revised_parser = add_command(
        "stream-revised",
        _stream_revised,
        "ticks",
        "revisions",
        "folder",
        *stream_options,
    )
    revised_parser.add_argument("job", choices=_REVISION_JOBS)
    add_command("alerts", _alerts, "ticks", "watchlists", "folder", *stream_options)

    query_parser = add_command("query", _query, "archive", "output")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _validate_no_path_overlap(options: Namespace) -> None:
    """Reject overlapping paths, since overwriting a table would delete any input nested under it."""
    paths = {
        name: path.rstrip("/") + "/"
        for name, path in vars(options).items()
        if path and _OPTIONS.get(name, {}).get("metavar") == "PATH"
    }
    for outer, inner in permutations(paths, 2):
        if outer not in _PARENT_FOLDERS and paths[inner].startswith(paths[outer]):
            raise SystemExit(f"--{inner} must not lie within --{outer}")


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Wrap captured responses in envelopes and append them to bronze."""
    refresh.ingest(spark.read.parquet(options.responses), options.bronze)


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the silver table from all bronze files."""
    refresh.write_silver(spark, options.bronze, options.silver, options.assets)


def _gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the gold table from silver."""
    refresh.write_gold(
        spark, options.silver, options.gold, options.assets, options.by_day
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Ingest, then rebuild silver and gold, retrying a failed stage once."""
    lake = refresh.Lake.under(options.lake, options.assets)
    refresh.refresh(spark.read.parquet(options.responses), lake)


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new bronze files into silver and gold."""
    job = IncrementalRefresh(spark, options.lake, options.assets)
    _run_stream(job, options, stream_bronze(spark, options.bronze, options.batch_files))


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute all dashboard panels from the gold table."""
    gold = read_gold(spark, options.gold, options.assets)
    for name, panel in build_panels(gold, options.assets).items():
        _write_or_show(panel, options, f"/{name}")


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the gold and gold_quotes views."""
    gold = read_gold(spark, options.gold, options.assets)
    _write_or_show(query_gold(gold, options.statement, options.assets), options)


def _stats(spark: SparkSession, options: Namespace) -> None:
    """Report the row count, file count and time range of each layer."""
    lake = refresh.Lake.under(options.lake, options.assets)
    layers = {
        "bronze": read_lines(spark, lake.bronze),
        "silver": read_silver(spark, lake.silver, lake.assets),
        "gold": read_gold(spark, lake.gold, lake.assets),
    }
    _write_or_show(compute_storage_stats(layers), options)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the three layers, report mismatched days, and fail if there are any."""
    daily_audit = audit_layers(spark, refresh.Lake.under(options.lake, options.assets))
    mismatches = materialize(daily_audit.filter("NOT (silver_agrees AND gold_agrees)"))
    _write_or_show(mismatches, options)
    if not mismatches.isEmpty():
        raise SystemExit("the layers differ")


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split one-file-per-poll objects into valid and quarantined outputs."""
    objects = read_objects(spark, options.objects)
    validation.quarantine_objects(
        objects, options.clean, options.quarantine, options.assets
    )


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Write a typed, validated copy of silver, deduplicated by source and timestamp."""
    silver = read_silver(spark, options.silver, options.assets)
    validation.write_clean_silver(
        silver, options.clean, options.rejected, options.assets
    )


def _pack(spark: SparkSession, options: Namespace) -> None:
    """Compact one-file-per-poll objects into a few files per day and report the result."""
    _write_or_show(
        compact_objects(read_objects(spark, options.objects), options.packed), options
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a date-partitioned gold table from one-file-per-poll objects."""
    dated_gold = build_dated_gold(read_objects(spark, options.objects), options.assets)
    print(*sorted(backfill(dated_gold, options.gold, options.assets)), sep="\n")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the gold table sorted by timestamp, with row numbers."""
    export_history(
        read_gold(spark, options.gold, options.assets), options.history, options.assets
    )


def _store(spark: SparkSession, options: Namespace) -> None:
    """Append ticks to a date-partitioned table, skipping duplicates."""
    retention.append_ticks_by_day(spark.read.parquet(options.ticks), options.table)


def _thin(spark: SparkSession, options: Namespace) -> None:
    """Downsample stored ticks older than 30 days to one per asset and hour."""
    retention.downsample_ticks(spark, options.table, options.today)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Insert new ticks into the quote table, then merge revisions."""
    table = restatement.get_quote_table(spark, options.table)
    restatement.insert_new_quotes(spark.read.parquet(options.ticks), table)
    restatement.merge_revisions(spark.read.parquet(options.revisions), table)


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Update the daily price table from all ticks and revisions, and report what changed."""
    ticks = spark.read.parquet(options.ticks)
    revisions = spark.read.parquet(options.revisions)
    table = restatement.get_daily_price_table(spark, options.table)
    if not table.has_version(0):
        table.replace(restatement.daily_prices(ticks))
    _write_or_show(restatement.restate(ticks, revisions, table), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from incoming tick files."""
    job = _TICK_JOBS[options.job](spark, options.folder)
    _run_stream(job, options, _read_tick_stream(spark, options))


def _stream_revised(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from incoming ticks and revisions."""
    job = _REVISION_JOBS[options.job](spark, options.folder)
    revisions = stream_inbox(
        spark, options.revisions, "quote_revisions", options.batch_files
    )
    _run_stream(job, options, _read_tick_stream(spark, options), revisions)


def _alerts(spark: SparkSession, options: Namespace) -> None:
    """Trigger watchlist price alerts from incoming ticks."""
    job = PriceAlerts(spark, options.folder, options.watchlists)
    _run_stream(job, options, _read_tick_stream(spark, options))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on an archive."""
    _write_or_show(all_queries()[options.name](spark, options.archive), options)


def _list_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in queries_of(area).items():
            print(f"  {name}: {query.__doc__}")


def _read_tick_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_inbox(spark, options.ticks, "quote_ticks", options.batch_files)


def _run_stream(job: StreamJob, options: Namespace, *streams: DataFrame) -> None:
    if options.every is None:
        job.catch_up(*streams)
        if options.copy:
            replace_table(job.result(), options.copy)
    else:
        job.start(*streams, every=timedelta(minutes=options.every))
        job.spark.streams.awaitAnyTermination()


def _write_or_show(df: DataFrame, options: Namespace, subfolder: str = "") -> None:
    if options.output:
        replace_table(df, options.output + subfolder)
    else:
        df.show(options.rows, truncate=False)
