"""Data quality and verification jobs that run against an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from dropvault.operators.joins import union_all, union_with_label
from dropvault.quality import drops, verification
from dropvault.quality.reconciliation import reconcile
from dropvault.session import run_concurrently
from dropvault.sources.archive import DEFAULT_LOAD, Archive, load_ids
from dropvault.sources.warehouse import Warehouse
from dropvault.star.fact import FACT
from dropvault.star.publish import STAR
from dropvault.star.queries import (
    get_published_tables,
    build_warehouse_with_appended_fact,
)
from dropvault.vault.load import load_vault, build_vault_views


def vault_reconciliation(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Reconcile each landed load against the stored vault, before and after ingesting ``load_id`` and later loads."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    reports = {}
    for phase, load_filter in (
        ("BEFORE", col("load_id") < load_id),
        ("AFTER", col("load_id") >= load_id),
    ):
        load_vault(warehouse, archive.landing(where=load_filter))
        reports[phase] = reconcile(warehouse, archive.landing())
    return union_with_label("phase", reports)


def dq_drop_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each landed drop."""
    archive = Archive(spark, folder)
    return drops.compute_key_statistics(archive.landing(), archive.model)


def dq_satellite_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers, supplier offers, orders and line items with multiple versions in a single load."""
    archive = Archive(spark, folder)
    satellites = ["sat_customer", "sat_part_supplier", "sat_order", "sat_lineitem"]

    def find_conflicts(satellite: str) -> DataFrame:
        entity = archive.model.vault_table(satellite).entity
        return drops.find_version_conflicts(archive.landed(entity.name), entity)

    return union_with_label(
        "sat_name",
        dict(zip(satellites, run_concurrently(spark, find_conflicts, satellites))),
    )


def dq_late_and_missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced parent keys that arrived late or are still missing."""
    archive = Archive(spark, folder)
    return drops.find_late_and_missing_parents(archive.landing(), archive.model)


def dq_order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose header total does not match their line items, or that have no header or no line items."""
    archive = Archive(spark, folder)
    return drops.find_order_total_mismatches(
        archive.current("orders"), archive.current("lineitem")
    )


def landing_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each business column of the order and line item drops by load, to help detect broken exports."""
    archive = Archive(spark, folder)
    return union_all(
        drops.profile_columns(archive.landed(name), archive.model[name])
        for name in ("orders", "lineitem")
    )


def verify_load_report(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Return the sign-off metrics for a load as a single row."""
    archive = Archive(spark, folder)
    orders = archive.landed("orders").where(col("load_id") == load_id)
    return verification.build_load_report(
        build_vault_views(archive, verification.REPORT_INPUTS), orders, load_id
    )


def verify_multi_version_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose attributes changed, with their version counts."""
    vault = build_vault_views(Archive(spark, folder), ["sat_customer"])
    return verification.find_multi_version_keys(vault["sat_customer"], ["c_custkey"])


def verify_changed_customers(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Return the version history, up to ``load_id``, of existing customers changed by that load."""
    archive = Archive(spark, folder)
    hub, satellite = build_vault_views(
        archive, ["hub_customer", "sat_customer"]
    ).values()
    return verification.get_changed_key_history(
        hub, satellite, archive.model["customer"], load_id
    )


def verify_scd2_flags(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer with multiple dimension rows, count current rows and check that periods are contiguous."""
    return verification.audit_scd2_validity(
        get_published_tables(Archive(spark, folder), "dim_customer")["dim_customer"],
        "co_customer",
    )


def verify_order_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order keys shared by each pair of loads. An append-only entity should have no overlap."""
    orders = Archive(spark, folder).landed("orders")
    return verification.compute_key_overlap(orders, ["o_orderkey"], load_ids(orders))


def verify_fact_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the revenue of duplicated lines in the append-only fact table with their current revenue, by supplier."""
    archive = Archive(spark, folder)
    return verification.compute_fact_drift(
        archive.landed("orders"), archive.landed("lineitem"), archive.model["lineitem"]
    )


def verify_stale_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count appended fact rows with missing or stale order data by load, to show when a rebuild is needed."""
    warehouse = build_warehouse_with_appended_fact(
        Archive(spark, folder), DEFAULT_LOAD, STAR[FACT].inputs
    )
    return verification.count_stale_fact_rows(
        warehouse.mart(FACT).read(), warehouse.read_vault(STAR[FACT].inputs)
    )


def _loaded(archive: Archive) -> Warehouse:
    warehouse = Warehouse.scratch(archive.spark)
    load_vault(warehouse, archive.landing())
    return warehouse
