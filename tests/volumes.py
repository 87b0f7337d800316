"""Helpers for generating large synthetic loads and measuring shuffle volume."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tests.building import MODEL

Result = TypeVar("Result")

ROW_COUNT = 20_000

# A 128-character string that resists shuffle compression, so shuffled rows are visible in the byte count.
LONG_TEXT_EXPR = "sha2(string(id), 512)"


def generate_landed_rows(
    spark: SparkSession,
    entity: str,
    load_id: str,
    count: int = ROW_COUNT,
    **column_exprs: str,
) -> DataFrame:
    """Generate one load of landed rows for an entity.

    ``column_exprs`` are SQL expressions over the row's ``id``. Unspecified columns are null,
    except for the load metadata defaults.
    """
    column_exprs = {
        "load_id": repr(load_id),
        "load_dts": f"to_timestamp_ntz('{load_id}28', 'yyyyMMdd')",
        "source_row": "id + 1",
        "load_row": "id + 1",
        **column_exprs,
    }
    columns = MODEL[entity].landing_columns.items()
    cast_exprs = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in columns
    )
    return spark.range(0, count, 1, 2).selectExpr(*cast_exprs)


def lines(
    spark: SparkSession, load_id: str, count: int = ROW_COUNT, **column_exprs: str
) -> DataFrame:
    """Generate one load of line items, ten per order by default."""
    key_exprs = {
        "l_orderkey": "id div 10",
        "l_partkey": "1",
        "l_suppkey": "1",
        "l_linenumber": "id % 10",
    }
    return generate_landed_rows(
        spark, "lineitem", load_id, count, **key_exprs | column_exprs
    )


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job`` and return its result and the shuffle bytes the local session wrote while it ran."""
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_counter = metrics.metricRegistry().counter("shuffleBytesWritten")
    initial_bytes = bytes_counter.getCount()
    return job(), bytes_counter.getCount() - initial_bytes
