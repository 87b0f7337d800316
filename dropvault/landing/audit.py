"""The load audit log, with one row per ingest attempt, and the audit gate that a run must pass."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_sort,
    col,
    collect_set,
    count,
    lit,
    max_by,
    size,
    struct,
    when,
)

from dropvault.sources.warehouse import AUDIT_COLUMNS, Warehouse

INGEST = "INGEST"
SUCCESS, FAILED = "SUCCESS", "FAILED"
MANUAL_RUN = "manual"

ATTEMPT_COLUMNS = {
    name: data_type for name, data_type in AUDIT_COLUMNS.items() if name != "audit_id"
}


class AuditGateFailed(RuntimeError):
    """Raised when a run has missing or failed entities."""

    def __init__(
        self, load_id: str, run_id: str, missing: list[str], failed: list[str]
    ):
        super().__init__(
            f"run '{run_id}' of load {load_id} has not passed: missing {missing}, failed {failed}"
        )
        self.missing = missing
        self.failed = failed


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def record(
    warehouse: Warehouse, attempts_df: DataFrame, part: str | None = None
) -> None:
    """Append an ingest's attempts, one row per delivery or file. Ids are timestamp-based, so they always increase."""
    audit_id_expr = f"{time.time_ns()} + monotonically_increasing_id() AS audit_id"
    warehouse.audit.append(
        attempts_df.coalesce(1).selectExpr(audit_id_expr, *ATTEMPT_COLUMNS), part
    )


def landed_loads(audit_df: DataFrame) -> dict[str, list[str]]:
    """Return the successfully ingested load ids for each entity, across all runs."""
    successful_df = audit_df.where(f"layer = '{INGEST}' AND status = '{SUCCESS}'")
    return dict(successful_df.groupBy("entity").agg(collect_set("load_id")).collect())


def summarize(audit_df: DataFrame) -> DataFrame:
    """Count attempts and loaded rows by load, layer and status."""
    return audit_df.groupBy("load_id", "layer", "status").agg(
        count("*").alias("attempts"), F.sum("rows_loaded").alias("total_rows_loaded")
    )


def evaluate_runs(audit_df: DataFrame, expected_entities: Sequence[str]) -> DataFrame:
    """Return each run's ``missing`` and ``failed`` entities as sorted arrays, with a ``passed`` flag.

    Only an entity's latest ingest attempt in the run counts, so a successful retry supersedes a failure.
    """
    ingest_entity = when(col("layer") == INGEST, col("entity")).alias("entity")
    latest_status_df = audit_df.groupBy("load_id", "run_id", ingest_entity).agg(
        max_by("status", struct("start_ts", "audit_id")).alias("outcome")
    )
    missing = array_except(
        lit(sorted(expected_entities)).cast("array<string>"), collect_set("entity")
    )
    failed = array_sort(collect_set(when(col("outcome") != SUCCESS, col("entity"))))
    return (
        latest_status_df.groupBy("load_id", "run_id")
        .agg(missing.alias("missing"), failed.alias("failed"))
        .withColumn("passed", size("missing") + size("failed") == 0)
    )


def require_passed(
    audit_df: DataFrame, expected_entities: Sequence[str], load_id: str, run_id: str
) -> None:
    """Raise ``AuditGateFailed`` unless the run ingested every expected entity and has no failed entities."""
    run_df = audit_df.where((col("load_id") == load_id) & (col("run_id") == run_id))
    result = evaluate_runs(run_df, expected_entities).first()
    if result is None:
        raise AuditGateFailed(load_id, run_id, sorted(expected_entities), [])
    if not result.passed:
        raise AuditGateFailed(load_id, run_id, result.missing, result.failed)
