"""Look up the stored rows affected by a batch of ticks, including late-arriving ticks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.functions.times import DAY, HOUR, period_number, shift
from quotelake.operators.joins import lookup_join
from quotelake.sources.keyed_table import KeyedTable
from quotelake.sources.scratch import materialize

# Nearly all rows affected by a tick fall within this lag. It only affects performance, not results.
_TYPICAL_MAX_LAG = 2 * HOUR

_EPOCH = date(1970, 1, 1)


class BatchTimeStats:
    """Statistics on a batch's `time` column, observed while writing `rows` to avoid an extra scan.

    The methods block until that write completes. The write must not shuffle, because Spark prunes
    an empty shuffle from the plan along with any metrics observed below it.
    """

    def __init__(self, batch: DataFrame, time: str):
        recent_cutoff = F.unix_micros(shift(F.min("received_at"), -_TYPICAL_MAX_LAG))
        self._time, self._noted = time, Observation()
        self.rows = batch.observe(
            self._noted,
            F.collect_set(period_number(time, DAY)).alias("days"),
            F.zeroifnull(recent_cutoff).alias("recent_since"),
            (F.unix_micros(F.min(time)) < F.zeroifnull(recent_cutoff)).alias(
                "has_late_rows"
            ),
        )

    def has_late_rows(self) -> bool:
        """Return whether any row in the batch is older than the recency cutoff."""
        return bool(self._noted.get["has_late_rows"])

    def is_recent(self) -> Column:
        """Return a predicate for rows no older than the typical lag at the batch's first arrival."""
        return F.col(self._time) >= F.timestamp_micros(
            F.lit(self._noted.get["recent_since"])
        )

    def days(self) -> tuple[list[date], list[date]]:
        """Return the dates that may contain the batch's recent rows and late rows, respectively."""
        metrics = self._noted.get
        days = [_EPOCH + epoch_day * DAY for epoch_day in metrics["days"]]
        cutoff_date = _EPOCH + timedelta(microseconds=metrics["recent_since"])
        return [day for day in days if day >= cutoff_date], [
            day for day in days if day <= cutoff_date
        ]


def read_matching_versions(
    table: KeyedTable,
    batch: DataFrame,
    before: int,
    time_stats: BatchTimeStats | None = None,
) -> DataFrame:
    """Return a superset of the `read_versions` rows for the keys in `batch`.

    `batch` must also have a `received_at` column. A few late ticks can touch many day partitions,
    so they are looked up by key: those partitions are scanned but need not be shuffled. Recent rows
    are filtered by time only. If `time_stats` from an earlier write of `batch` is provided, `batch`
    is read again only if it contains late rows.
    """
    if before == 0:
        return table.read_versions(before=before)
    if time_stats is None:
        time_stats = BatchTimeStats(batch, table.day_of)
        # Only the few rows that were late relative to their own arrival can be late for the batch.
        is_on_time = F.col(table.day_of) >= shift("received_at", -_TYPICAL_MAX_LAG)
        batch = materialize(
            time_stats.rows.filter(~is_on_time.eqNullSafe(True)).select(*table.key)
        )

    recent_days, late_days = time_stats.days()
    recent_df = table.read_versions(recent_days, before).filter(time_stats.is_recent())
    if not time_stats.has_late_rows():
        return recent_df
    late_keys = batch.filter(~time_stats.is_recent()).select(*table.key).distinct()
    late_df = lookup_join(
        table.read_versions(late_days, before), late_keys, table.key, "left_semi"
    )
    return recent_df.unionByName(late_df)
