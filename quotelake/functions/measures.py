"""Arithmetic on prices and volumes."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName, as_column


def pct_change(base: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the percentage change from `base` to `value`, or 0 if `base` is 0."""
    base, value = as_column(base), as_column(value)
    return F.when(base == 0, 0.0).otherwise(F.try_divide(value - base, base) * 100)


def pct_of_max(value: ColumnOrName, maximum: ColumnOrName) -> Column:
    """Return `value` as a percentage of `maximum`, capped at 100, or null if `maximum` is 0."""
    pct = F.try_divide(value, maximum) * 100
    return F.when(pct > 100, 100.0).otherwise(pct)


def total_volume(*volumes: Column) -> Column:
    """Sum volumes across assets. Return null if any is null, since the total is then unknown."""
    return reduce(add, volumes)


def varies(value: ColumnOrName) -> Column:
    """Check whether a group's values differ, using min and max to avoid variance rounding errors."""
    return F.min(value) < F.max(value)
