"""Generate a synthetic archive dominated by edge cases.

Values have low cardinality, so duplicate keys, conflicting rows, reverted changes and deletions are frequent. Any
column may be null, foreign keys are often orphaned, and a third of each table's rows share one skewed key.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from dropvault.model import Entity
from tests.building import (
    MODEL,
    Row,
    build_csv_text,
    add_landing_metadata,
    write_archive,
)

LOAD_IDS = ("202508", "202510", "202511", "202512", "202601")

# Synthetic CSV lines that are deliberately malformed for testing.
MALFORMED_LINES = ('1,"never closed', "", "1,2", 'a"b,c')

_ROWS_PER_LOAD = {"region": 4, "nation": 8, "orders": 50, "lineitem": 150}
_KEY_CARDINALITIES = {
    "regionkey": 4,
    "nationkey": 7,
    "linenumber": 2,
    "orderkey": 90,
    "partkey": 14,
    "suppkey": 12,
    "custkey": 60,
}
_EDGE_CASE_STRINGS = (
    "F",
    " f ",
    "R",
    "r",
    "",
    "  ",
    "a\t",
    "Ñandú",
    "ñANDÚ",
    'a, "b"',
    "箱 📦",
)


def write_edge_case_archive(folder: Path, seed: int = 7) -> Path:
    rng = Random(seed)
    tables = {
        f"{entity.name}_drop": add_landing_metadata(
            {load_id: _generate_rows(entity, rng) for load_id in LOAD_IDS}
        )
        for entity in MODEL.entities()
    }
    tables |= {
        "csv_lines": _generate_csv_lines(rng),
        "load_audit": _generate_audit_rows(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_archive(folder, tables)


def _generate_rows(entity: Entity, rng: Random) -> list[Row]:
    rows = []
    for _ in range(_ROWS_PER_LOAD.get(entity.name, 30)):
        row = {
            name: _generate_value(name, data_type, rng)
            for name, data_type in entity.columns.items()
        }
        if rng.random() < 1 / 3:
            row |= {
                name: "heavy" if entity.columns[name] == "string" else 1
                for name in entity.key
            }
        # Half of the rows use one of two fixed attribute sets, so keys often recur unchanged or revert.
        if rng.random() < 0.5:
            preset_rng = Random(rng.randrange(2))
            row |= {
                name: _generate_value(name, entity.columns[name], preset_rng)
                for name in entity.attributes
            }
        rows.append(row)
    return rows


def _generate_value(name: str, data_type: str, rng: Random) -> object:
    if rng.random() < 0.08:
        return None
    if data_type == "bigint":
        return rng.randrange(_KEY_CARDINALITIES.get(name.partition("_")[2], 4))
    if data_type == "date":
        return date(2025, 7, 20) + timedelta(days=6 * rng.randrange(36))
    if data_type == "string":
        return rng.choice(_EDGE_CASE_STRINGS)
    return (
        Decimal(
            rng.randrange(12)
            if data_type == "decimal(5,2)"
            else rng.randrange(-500, 9_000)
        )
        / 100
    )


def _generate_csv_lines(rng: Random) -> list[Row]:
    """Generate CSV lines. The first load has malformed lines and a header-only file; the last is missing a delivery."""
    lines = []
    for load_id in LOAD_IDS:
        for entity in MODEL.declared:
            if (load_id, entity.name) == (LOAD_IDS[-1], "part"):
                continue
            for file_name in (
                f"{load_id}/{entity.name} b+%20.csv",
                f"{load_id}/{entity.name}=[a].csv",
            ):
                rows = _generate_rows(entity, rng)
                if load_id == LOAD_IDS[0] and "+" in file_name:
                    rows = (
                        []
                        if entity.name == "region"
                        else [
                            *rows[:2],
                            *MALFORMED_LINES,
                            ",".join(entity.columns),
                            *rows,
                        ]
                    )
                header, *data = build_csv_text(entity, rows).splitlines()
                header = rng.choice(
                    [
                        header,
                        header.upper(),
                        header + ",extra",
                        ' "' + header.replace(",", "", 1),
                    ]
                )
                file_metadata = {
                    "file_name": file_name,
                    "load_id": load_id,
                    "entity": entity.name,
                }
                lines += [
                    {**file_metadata, "line_no": line_no, "line": line}
                    for line_no, line in enumerate([header, *data], 1)
                ]
    return lines


def _generate_audit_rows(rng: Random) -> list[Row]:
    return [
        {
            "audit_id": audit_id,
            "load_id": rng.choice(LOAD_IDS[:2]),
            "run_id": rng.choices(["manual", "night", "rare"], [30, 10, 1])[0],
            "entity": rng.choice(MODEL.declared).name,
            "layer": rng.choices(["INGEST", "ingest", "GOLD"], [8, 1, 1])[0],
            "status": rng.choices(["SUCCESS", "FAILED", "RUNNING"], [30, 1, 1])[0],
            "rows_loaded": rng.choice([None, 0, 5]),
            "start_ts": datetime(2026, 1, 1, rng.randrange(3)),
        }
        for audit_id in range(150)
    ]
