"""Reference implementations of the queries in DuckDB SQL.

Each query with an exact result has a `sql/<query>.sql` file next to its code. The SQL favours
clarity over scalability, and the tests compare the Spark implementation against it. A `{{name}}`
placeholder expands to the statement in `<name>.sql`. The statements expect the archive's tables to
be registered as views, and return timezone-naive UTC timestamps.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def list_sql_definitions() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return set(_files())


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_sql_definition(match[1])})", sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
