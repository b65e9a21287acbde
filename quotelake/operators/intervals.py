"""Time interval utilities."""

from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import DAY, micros, period_number, period_start


class Span(NamedTuple):
    """An inclusive time range from `first` to `last`, in microseconds since the epoch."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> Self:
        """Return the range of `time_col`, or a zero-length span at the epoch if `df` is empty."""
        first, last = df.agg(
            F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
        ).first()
        return cls(first or 0, last or 0)

    def start(self) -> Column:
        """Return the start of the span as a timestamp column."""
        return F.timestamp_micros(F.lit(self.first))

    def widened(self, margin: timedelta) -> Self:
        """Return the span extended by `margin` at both ends."""
        return self._replace(
            first=self.first - micros(margin), last=self.last + micros(margin)
        )


def split_at_midnight(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each interval into one row per UTC day it overlaps, clipping its bounds to that day.

    Open-ended and zero-length intervals are dropped.
    """
    days = F.sequence(period_number(start_col, DAY), period_number(end_col, DAY))
    bounds = {
        start_col: F.greatest(start_col, period_start("_day", DAY)),
        end_col: F.least(end_col, period_start(F.col("_day") + 1, DAY)),
    }
    daily_df = df.withColumn("_day", F.explode(days)).withColumns(bounds).drop("_day")
    return daily_df.filter(F.col(start_col) < F.col(end_col))
