"""Landing jobs for an archive. Ingestion jobs restore the archived files and load them into a scratch warehouse."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from dropvault.landing import audit, diagnostics
from dropvault.landing.ingest import IngestFailed, catch_up, ingest, ingest_loads
from dropvault.sources.archive import DEFAULT_LOAD, Archive
from dropvault.sources.csv_drops import DropFolder, RestoredDrops
from dropvault.sources.warehouse import Warehouse


def ingest_drop(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Ingest one drop for all enabled entities and return the audit records, including failed attempts."""
    lines = Archive(spark, folder).csv_lines().where(col("load_id") == load_id)
    warehouse = Warehouse.scratch(spark)
    with suppress(IngestFailed):
        ingest(warehouse, RestoredDrops.scratch(spark).restore(lines), load_id)
    return warehouse.audit.read().select(
        "entity", "load_id", "layer", "status", "rows_loaded", "rows_rejected"
    )


def land_customer_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer landing table. Each delivery is a full refresh, so only the latest valid one remains."""
    warehouse, _ = _land_deliveries(Archive(spark, folder), "customer")
    return warehouse.landing(warehouse.model["customer"]).read().drop("load_row")


def land_orders_append(
    spark: SparkSession, folder: str, repeated: str = "202512"
) -> DataFrame:
    """Return the orders landing table after all deliveries and one rerun, which overwrites only its own load."""
    warehouse, drops = _land_deliveries(Archive(spark, folder), "orders")
    with suppress(IngestFailed):
        ingest(warehouse, drops, repeated, ["orders"])
    return warehouse.landing(warehouse.model["orders"]).read().drop("load_row")


def land_lineitem_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineitem landing table after all deliveries, quarantining invalid rows instead of failing the load."""
    warehouse, _ = _land_deliveries(Archive(spark, folder), "lineitem", quarantine=True)
    return (
        warehouse.landing(warehouse.model["lineitem"])
        .read()
        .drop("load_dts", "load_row")
    )


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return every CSV line that would fail its delivery, with the rejection reason."""
    archive = Archive(spark, folder)
    return diagnostics.find_rejected_lines(archive.csv_lines(), archive.model)


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between the delivered CSV headers and the declared schema."""
    archive = Archive(spark, folder)
    return diagnostics.detect_header_drift(archive.csv_lines(), archive.model)


def csv_change_or_noise(
    spark: SparkSession, folder: str, old: str = "202511", new: str = "202512"
) -> DataFrame:
    """Classify each customer line that differs between two drops as a data change or a formatting difference."""
    archive = Archive(spark, folder)
    return diagnostics.classify_changes(
        archive.csv_lines(["customer"]), archive.model["customer"], old, new
    )


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count attempts and loaded rows by load, layer and status."""
    return audit.summarize(Archive(spark, folder).load_audit())


def audit_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run ingested every enabled entity. ``audit.require_passed`` enforces this for one run."""
    archive = Archive(spark, folder)
    run_results = audit.evaluate_runs(
        archive.load_audit(), [entity.name for entity in archive.model.entities()]
    )
    return run_results.withColumns(
        {name: array_join(name, ",") for name in ("missing", "failed")}
    )


def _land_deliveries(
    archive: Archive, entity: str, quarantine: bool = False
) -> tuple[Warehouse, DropFolder]:
    """Ingest all of an entity's deliveries, oldest first. Failed deliveries are audited and change no data."""
    warehouse = Warehouse.scratch(archive.spark)
    drops = archive.restored_drops([entity])
    with suppress(IngestFailed):
        catch_up(warehouse, drops, [entity], quarantine=quarantine)
    return warehouse, drops
