"""Time-based split between the training and holdout periods."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from quotelake.layers.ticks import latest_arrival_date

HOLDOUT_DAYS = 21


def get_holdout_period(ticks: DataFrame, days: int = HOLDOUT_DAYS) -> tuple[date, date]:
    """Return the inclusive bounds of the `days` UTC days ending on the latest arrival date."""
    until = latest_arrival_date(ticks) or date.today()
    return until - timedelta(days=days - 1), until
