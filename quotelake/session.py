"""Spark session setup for the CLI, and the session settings that the library reads."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer session setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# Skewed keys are split into blocks that average at least this many rows.
MIN_BLOCK_ROWS = Setting("spark.quotelake.minBlockRows", 16_384)
# A computed lookup table is broadcast only if its Parquet size exceeds neither this limit nor
# Spark's `autoBroadcastJoinThreshold`.
MAX_BROADCAST_BYTES = Setting("spark.quotelake.maxBroadcastBytes", 10 * 1024 * 1024)

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_DEFAULTS`, extended and overridden by `settings`.

    The master, resource sizing and storage credentials are configured at submit time.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum Parquet size, in bytes, of a table that the library will broadcast."""
    spark_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return min(MAX_BROADCAST_BYTES.get(spark), spark_threshold)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for the config keys that the caller has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
