"""Helpers for building test DataFrames and comparing results. All timestamps are naive UTC."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from math import isclose
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.definitions import load_sql_definition
from quotelake.session import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS
from quotelake.sources.archive import TABLE_NAMES, TABLE_SCHEMAS, table_path

# Force small tables through the large-data code paths: many blocks and salted joins.
LARGE_DATA_CONF = {MIN_BLOCK_ROWS.name: "3", MAX_BROADCAST_BYTES.name: "0"}

at = datetime.fromisoformat


@contextmanager
def computed_ahead(request, compute):
    """Yield `compute(case)` futures, keyed by `case`, for the selected tests that use the fixture.

    Tiny Spark jobs leave most cores idle, so several cases run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(item.callspec.params["case"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(compute, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def table(spark, schema_or_ddl, rows):
    """Create a DataFrame from tuples, given a StructType or DDL string."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def tick(tick_id, time, price, asset="coin", source="feed", received=None, volume=1.0):
    """Build a tick feed row. `received` defaults to the event time."""
    return (
        tick_id,
        asset,
        source,
        time and at(time),
        at(received or time),
        price,
        volume,
    )


def revision(revision_id, tick_id, revised_at, time=None, price=None, asset="coin"):
    """Build a revision feed row. Omitting `time` marks the tick as withdrawn."""
    new_values = asset, "feed", time and at(time), price, 1.0
    return revision_id, tick_id, at(revised_at), time is None, *new_values


def ticks_table(spark, rows):
    return table(spark, TABLE_SCHEMAS["quote_ticks"], rows)


def revisions_table(spark, rows):
    return table(spark, TABLE_SCHEMAS["quote_revisions"], rows)


def run_sql(archive, sql):
    """Run `sql` against an archive in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(archive, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(archive, name) -> pd.DataFrame:
    """Run the named SQL definition against an archive and return a pandas DataFrame."""
    return to_pandas_df(run_sql(archive, load_sql_definition(name)))


def to_pandas_df(result) -> pd.DataFrame:
    return _to_normalized_arrow(result).to_pandas()


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    return list(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(result).columns))
    )


def assert_rows(result, expected):
    """Assert that the rows match in any order, comparing doubles with a tolerance."""
    found = sorted(collect_rows(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert rows_match, f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_same_table(result, expected):
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    result, expected = _to_normalized_arrow(result), _to_normalized_arrow(expected)
    assert (
        result.schema == expected.schema
    ), f"found {result.schema}, expected {expected.schema}"
    sort_keys = [(name, "ascending") for name in result.schema.names]
    if not result.sort_by(sort_keys).equals(expected.sort_by(sort_keys)):
        assert_rows(result, collect_rows(expected))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_data_files(folder):
    """Return the bytes of each JSON or Parquet file under `folder`, keyed by relative path."""
    paths = (
        path for path in Path(folder).rglob("*") if path.suffix in (".json", ".parquet")
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def _to_normalized_arrow(result) -> pa.Table:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(fields))


def _row_sort_key(row):
    """Return a sort key with numbers last and doubles rounded, so float error can't reorder rows."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    numeric = [value for value in row if isinstance(value, (int, float))]
    return non_numeric, [
        float(f"{n:.7e}") if isinstance(n, float) else n for n in numeric
    ]


def _values_match(found, expected):
    if isinstance(found, float) and expected is not None:
        return isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected
