import duckdb
import pytest

from quotelake.sources.archive import table_path


@pytest.fixture
def ask(sample_archive):
    """Yield a function that runs a DuckDB query against the sample archive's text tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_archive, name)}'"
            )
        yield lambda query: connection.sql(query).to_arrow_table()
