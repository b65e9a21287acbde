"""Replay archived data through a streaming job, for example to backfill its tables.

The data is split into several deliveries in arrival order. The job starts and stops once per
delivery, as it would on a periodic schedule.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.intervals import Span
from quotelake.sources.bronze import stream_bronze, write_bronze
from quotelake.sources.folders import Folder
from quotelake.streaming.job import StreamJob

N_DELIVERIES = 3


class ReplayFeed(NamedTuple):
    """Archived `rows`, their `arrival` column, and the `stream` that reads what `deliver` writes."""

    rows: DataFrame
    arrival: str
    deliver: Callable[[DataFrame], None]
    stream: DataFrame


def create_parquet_feed(
    df: DataFrame, arrival_col: str, landing_dir: str
) -> ReplayFeed:
    """Create a feed that delivers rows as Parquet files in `landing_dir`."""
    spark = df.sparkSession
    Folder(spark, landing_dir).create()
    stream = spark.readStream.schema(df.schema).parquet(landing_dir)
    return ReplayFeed(
        df,
        arrival_col,
        lambda batch: batch.write.mode("append").parquet(landing_dir),
        stream,
    )


def create_bronze_feed(objects: DataFrame, bronze_path: str) -> ReplayFeed:
    """Create a feed that delivers stored objects to a bronze directory."""
    spark = objects.sparkSession
    Folder(spark, bronze_path).create()
    stream = stream_bronze(spark, bronze_path)
    return ReplayFeed(
        objects, "stored_at", lambda batch: write_bronze(batch, bronze_path), stream
    )


def replay(
    job: StreamJob, *feeds: ReplayFeed, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Replay all rows of `feeds` through `job` in equal time intervals and return its result."""
    for start, end in pairwise(_compute_delivery_boundaries(feeds, n_deliveries)):
        for feed in feeds:
            arrival_time = F.col(feed.arrival)
            feed.deliver(
                feed.rows.filter((arrival_time >= start) & (arrival_time < end))
            )
        job.catch_up(*[feed.stream for feed in feeds])
    return job.result()


def _compute_delivery_boundaries(
    feeds: Sequence[ReplayFeed], n_deliveries: int
) -> list[Column]:
    arrival_dfs = [feed.rows.select(feed.arrival) for feed in feeds]
    first, last = Span.of(reduce(DataFrame.union, arrival_dfs), feeds[0].arrival)
    boundaries = [
        first + (last + 1 - first) * i // n_deliveries for i in range(n_deliveries + 1)
    ]
    return [F.timestamp_micros(F.lit(boundary)) for boundary in boundaries]
