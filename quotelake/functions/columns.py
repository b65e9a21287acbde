"""Helpers for referencing columns and reusing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_name(name: str) -> str:
    """Quote `name` as a SQL identifier; asset ids in wide columns may contain dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_name(name))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that Spark does not inline its expression into downstream filters."""
    return F.explode(F.array(value))
