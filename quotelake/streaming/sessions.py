"""Sessionize ticks into periods of continuous quoting per provider and asset."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions.times import period_number, shift
from quotelake.layers.ticks import has_event_time
from quotelake.operators.counting import count_distinct_by_id_range
from quotelake.operators.intervals import Span
from quotelake.operators.runs import assign_run_ids
from quotelake.sources.keyed_table import IS_DELETED
from quotelake.sources.scratch import materialize
from quotelake.streaming.arrivals import ArrivalLog
from quotelake.streaming.job import UpsertJob

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEY = ["asset", "source"]


class FeedSessions(UpsertJob):
    """Maintains a table of sessions, split on inactivity gaps longer than `SESSION_GAP`.

    Spark's session windows are emitted only after the watermark finalizes them. This job also
    exposes open sessions, and an arbitrarily late tick can still extend a session or merge two.
    """

    columns = (
        "asset string, source string, session_start timestamp, session_end timestamp, "
        "n_ticks bigint"
    )
    key = ("session_start", *_SESSION_KEY)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = ArrivalLog(
            spark, f"{folder}/arrivals", "tick_id bigint", "received_at"
        )

    def writers(self, ticks: DataFrame) -> dict[str, DataStreamWriter]:
        timestamped_ticks = ticks.filter(has_event_time()).select(
            *_SESSION_KEY, "exact_time", "tick_id", "received_at"
        )
        return {"sessions": self.upserting(timestamped_ticks)}

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        partial_sessions = materialize(
            _build_partial_sessions(self.log.undelivered(batch, "tick_id", version))
        )
        self.log.append(batch, version)
        cutoff = Span.of(partial_sessions, "session_start").widened(SESSION_GAP).start()
        stored_sessions = self.table.read(
            before=version, where=F.col("session_end") >= cutoff
        )
        return _merge_sessions(
            partial_sessions.withColumn("is_new", F.lit(True)).unionByName(
                stored_sessions.withColumn("is_new", F.lit(False))
            )
        )


def _build_partial_sessions(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one partial session per session key and `SESSION_GAP` time bucket."""
    bucketed_ticks = ticks.withColumn(
        "period", period_number("exact_time", SESSION_GAP)
    )
    bounds = {"first": F.min("exact_time"), "last": F.max("exact_time")}
    return (
        count_distinct_by_id_range(
            bucketed_ticks, ["period", *_SESSION_KEY], "tick_id", **bounds
        )
        .groupBy("period", *_SESSION_KEY)
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("count").alias("n_ticks"),
        )
        .drop("period")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus a tombstone for each stored session merged into them.

    A feed has at most one new partial session and one stored session per `SESSION_GAP`, so window
    partition sizes are bounded by the time range regardless of tick volume.
    """
    order_cols = ["session_start", "is_new"]
    feed_window = Window.partitionBy(*_SESSION_KEY).orderBy(*order_cols)
    prev_max_end = F.max("session_end").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("session_start") <= shift(prev_max_end, SESSION_GAP)

    session_window = Window.partitionBy(*_SESSION_KEY, "session")
    merged = assign_run_ids(
        sessions, feed_window, continues_session, "session"
    ).withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "n_ticks": F.sum("n_ticks").over(session_window),
            "has_changed": F.bool_or("is_new").over(session_window),
            IS_DELETED: F.row_number().over(session_window.orderBy(*order_cols)) > 1,
        }
    )
    return merged.filter(F.col("has_changed") & ~(F.col(IS_DELETED) & F.col("is_new")))
