"""Helpers for comparing job output with reference SQL results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_to_archive(archive_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the archive."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def fetch_rows(archive_dir: str | Path, query: str) -> list[tuple]:
    """Run a query against an archive and return all rows."""
    return connect_to_archive(archive_dir).sql(query).fetchall()


def assert_matches_sql(
    actual: DataFrame | pa.Table, query: str, archive_dir: str | Path
) -> None:
    """Assert that the schema and rows match the query's, ignoring row order. Doubles are compared to ten digits."""
    connection = connect_to_archive(archive_dir)
    connection.register(
        "actual", actual if isinstance(actual, pa.Table) else actual.toArrow()
    )
    connection.sql(f"CREATE TABLE expected AS {query}")
    schema = [column[:2] for column in connection.sql("DESCRIBE actual").fetchall()]
    assert schema == [
        column[:2] for column in connection.sql("DESCRIBE expected").fetchall()
    ]

    columns = ", ".join(
        f"printf('%.9e', {name} + 0)" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in schema
    )
    diff_query = f"SELECT {columns} FROM {{}} EXCEPT ALL SELECT {columns} FROM {{}} ORDER BY ALL LIMIT 3"
    extra_rows = connection.sql(diff_query.format("actual", "expected")).fetchall()
    missing_rows = connection.sql(diff_query.format("expected", "actual")).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows {extra_rows}, missing rows {missing_rows}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the selected columns, as sorted tuples with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
