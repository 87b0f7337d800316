"""Builders for small synthetic archives and CSV drops used in tests."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dropvault.model import Entity, sales_model
from dropvault.operators import history
from dropvault.session import to_ddl
from dropvault.sources.archive import CSV_LINE_COLUMNS
from dropvault.sources.warehouse import AUDIT_COLUMNS

MODEL = sales_model()

Row = Mapping[str, object]


def lower_skew_threshold(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the threshold so that a key with a few dozen rows is treated as skewed."""
    monkeypatch.setattr(history, "STRETCH_ROWS", 20)


def build_arrow_table(rows: Sequence[Row], columns: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table with the given columns and types. Columns missing from a row are set to null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: to_arrow_type(dtype) for name, dtype in columns.items()}),
    )


def to_arrow_type(dtype: str) -> pa.DataType:
    type_map = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    return type_map.get(dtype) or pa.decimal128(*map(int, re.findall(r"\d+", dtype)))


def add_landing_metadata(loads: Mapping[str, Iterable[Row]]) -> list[Row]:
    """Return the rows of every load with the landing metadata columns added."""
    return [
        {
            "load_id": load_id,
            "load_dts": datetime.strptime(load_id + "28", "%Y%m%d"),
            "record_source": f"CSV:{load_id}",
            "source_file": f"{load_id}/rows.csv",
            "source_row": row_number,
            "load_row": row_number,
            **row,
        }
        for load_id, rows in loads.items()
        for row_number, row in enumerate(rows, start=1)
    ]


def landed(
    spark: SparkSession, entity: Entity, loads: Mapping[str, Iterable[Row]]
) -> DataFrame:
    """Create a landing DataFrame from the given rows of each load."""
    return spark.createDataFrame(
        build_arrow_table(add_landing_metadata(loads), entity.landing_columns),
        to_ddl(entity.landing_columns),
    )


def write_archive(archive_dir: Path, tables: Mapping[str, Sequence[Row]]) -> Path:
    """Write an archive from rows keyed by table name. All other tables are written empty."""
    schemas = {
        f"{entity.name}_drop": entity.landing_columns for entity in MODEL.entities()
    }
    for name, columns in (
        schemas | {"csv_lines": CSV_LINE_COLUMNS, "load_audit": AUDIT_COLUMNS}
    ).items():
        archive_columns = {
            column: dtype for column, dtype in columns.items() if column != "load_row"
        }
        pq.write_table(
            build_arrow_table(tables.get(name, []), archive_columns),
            archive_dir / f"{name}.parquet",
        )
    return archive_dir


def build_csv_text(entity: Entity, rows: Iterable[Row | str]) -> str:
    """Return CSV text with a header and one line per row. String rows are written verbatim."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(entity.columns), lineterminator="\n")
    writer.writeheader()
    for row in rows:
        if isinstance(row, str):
            buffer.write(row + "\n")
        else:
            writer.writerow(row)
    return buffer.getvalue()


def write_drop(
    load_dir: Path, rows_by_entity: Mapping[str, Iterable[Row | str]]
) -> None:
    """Write one CSV file per entity to the load directory."""
    load_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_entity.items():
        (load_dir / f"{name}.csv").write_text(
            build_csv_text(MODEL[name], rows), encoding="utf-8"
        )
