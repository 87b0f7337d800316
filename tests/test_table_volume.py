"""Tests for the on-disk size of stored tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq


def test_ascending_keys_are_encoded_compactly_and_readable_by_pyarrow(spark, warehouse):
    table, row_count = warehouse.mart("keys"), 100_000
    table.replace(spark.range(0, row_count, 1, 1))
    (parquet_file,) = Path(table.folders()[0]).glob("*.parquet")
    assert pq.read_table(parquet_file)["id"].to_pylist() == list(range(row_count))
    assert parquet_file.stat().st_size < row_count // 10
