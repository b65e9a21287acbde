"""Display formatting for the dashboard. A null input always produces a null label.

All numbers go through `format_number`, which rounds the exact binary value half-even: 2.675 is
stored slightly below 2.675 and formats as 2.67, whereas `round` and `format_string` would give 2.68.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName, as_column
from quotelake.functions.times import format_utc

# Volume suffixes and their thresholds, largest first.
VOLUME_UNITS = (("B", 1e9), ("M", 1e6), ("K", 1e3))


def price_label(value: ColumnOrName, decimals: int = 2) -> Column:
    """Format a dollar amount with thousands separators, e.g. `$1,234.57` or `$-5.00`."""
    return F.concat(F.lit("$"), F.format_number(value, decimals))


def volume_label(value: ColumnOrName) -> Column:
    """Format an abbreviated dollar amount, e.g. `$1.50B`. The unit is chosen before rounding."""
    value = as_column(value)
    scaled_labels = [
        F.when(
            value >= threshold,
            F.concat(_format_without_commas(value / threshold, 2), F.lit(suffix)),
        )
        for suffix, threshold in VOLUME_UNITS
    ]
    return F.concat(
        F.lit("$"), F.coalesce(*scaled_labels, _format_without_commas(value, 2))
    )


def change_direction(pct: ColumnOrName) -> Column:
    """Return `down` for a negative change, otherwise `up`."""
    return _choose_by_sign(pct, negative="down", other="up")


def change_label(pct: ColumnOrName) -> Column:
    """Format a percentage change as an arrow and its absolute value, e.g. `▼ 12.50%`."""
    arrow = _choose_by_sign(pct, negative="▼ ", other="▲ ")
    return F.concat(arrow, percent_label(F.abs(pct), decimals=2))


def percent_label(pct: ColumnOrName, decimals: int = 1) -> Column:
    """Format a percentage, e.g. `87.3%`."""
    return F.concat(_format_without_commas(pct, decimals), F.lit("%"))


def time_label(instant: ColumnOrName) -> Column:
    """Format a snapshot timestamp in UTC with second precision."""
    return format_utc(instant)


def _choose_by_sign(value: ColumnOrName, negative: str, other: str) -> Column:
    value = as_column(value)
    return F.when(value < 0, negative).when(value >= 0, other)


def _format_without_commas(value: ColumnOrName, decimals: int) -> Column:
    return F.replace(F.format_number(value, decimals), F.lit(","))
