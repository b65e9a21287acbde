"""Registry of built-in queries. Each query takes a SparkSession and an archive path."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "layers", "dashboard", "quality", "market", "models", "streaming")


def queries_of(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = import_module(f"quotelake.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {name: query for area in AREAS for name, query in queries_of(area).items()}
