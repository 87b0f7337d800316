"""Load sign-off reports, built only from the stored warehouse without modifying its tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from dropvault.landing import audit
from dropvault.operators.checks import violating_values
from dropvault.operators.joins import lookup
from dropvault.quality import verification
from dropvault.quality.suites import vault_checks
from dropvault.session import run_concurrently
from dropvault.sources.warehouse import Warehouse
from dropvault.star.publish import STAR


def summary(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return a single-row summary of the vault as of ``load_id``."""
    orders = warehouse.read_landing(load_id, ["orders"])["orders"]
    return verification.build_load_report(
        warehouse.read_vault(verification.REPORT_INPUTS), orders, load_id
    )


def changed_customers(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the history, up to ``load_id``, of customers that received a non-initial version in that load."""
    customer = warehouse.model["customer"]
    versions = _until(warehouse.vault("sat_customer").read(), load_id)
    history = lookup(
        versions, _get_changed_customer_keys(warehouse, load_id), "c_custkey", "semi"
    )
    return history.select(
        *customer.key, "load_id", "source_row", "load_dts", *customer.attributes
    )


def validity(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the stored dimension rows of changed customers, with an audit of their SCD2 flags and validity periods.

    The dimension is stale or empty while failed checks block publishing of the star schema.
    """
    stored_table = warehouse.mart("dim_customer")
    table_spec = STAR["dim_customer"]
    dimension = (
        stored_table.read()
        if stored_table.exists()
        else table_spec.build(warehouse.read_vault(table_spec.inputs)).limit(0)
    )
    periods = dimension.select(
        "co_customer", "qt_version", "dt_valid_from", "dt_valid_to", "fl_is_current"
    )
    periods = lookup(
        periods,
        _get_changed_customer_keys(warehouse, load_id),
        {"co_customer": "c_custkey"},
        "semi",
    )
    return lookup(
        periods, verification.audit_scd2_validity(periods, "co_customer"), "co_customer"
    )


def order_overlap(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Count the order keys shared by each pair of landed loads up to ``load_id``."""
    orders = warehouse.model["orders"]
    loads = [load for load in warehouse.landed_loads(orders) if load <= load_id]
    return verification.compute_key_overlap(
        _until(warehouse.landing(orders).read(), load_id), orders.key, loads
    )


def audit_summary(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Summarize attempts and row counts by layer and status for loads up to ``load_id``."""
    return audit.summarize(_until(warehouse.audit.read(), load_id))


def offenders(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the keys that violate each vault check as of ``load_id``."""
    vault = {name: _until(df, load_id) for name, df in warehouse.read_vault().items()}
    return violating_values(vault, vault_checks(warehouse.model.vault_tables()))


def load_figures(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return metrics for each load up to ``load_id``: attempts, redelivered orders, and new keys and versions."""
    succeeded = col("status") == audit.SUCCESS
    metrics = (
        _until(warehouse.audit.read(), load_id)
        .groupBy("load_id")
        .agg(
            count_if(succeeded).alias("successes"),
            count_if(~succeeded).alias("failures"),
            F.sum(when(succeeded, col("rows_loaded"))).alias("rows_loaded"),
        )
    )
    order_counts = _count_versions_by_key_and_load(
        warehouse.landing(warehouse.model["orders"]).read(), "o_orderkey"
    )
    version_counts = _count_versions_by_key_and_load(
        warehouse.vault("sat_customer").read(), "c_custkey"
    )
    for df, *aggregations in (
        (order_counts, count_if("was_known").alias("overlapping_orders")),
        *(
            (warehouse.vault(f"hub_{hub}").read(), count("*").alias(f"new_{hub}s"))
            for hub in ("customer", "order", "nation")
        ),
        (
            version_counts,
            F.sum("count").alias("customer_versions"),
            count_if("is_changed").alias("changed_customers"),
        ),
    ):
        metrics = metrics.join(
            df.groupBy("load_id").agg(*aggregations), "load_id", "left"
        )
    return metrics.fillna(0)


REPORTS: dict[str, Callable[[Warehouse, str], DataFrame]] = {
    report.__name__: report
    for report in (
        summary,
        load_figures,
        changed_customers,
        validity,
        order_overlap,
        audit_summary,
        offenders,
    )
}


def write_reports(
    warehouse: Warehouse, load_id: str, path: str, names: Iterable[str] = REPORTS
) -> None:
    """Write each named report (all by default) for a load as Parquet to a new subfolder of ``path``."""
    run_concurrently(
        warehouse.spark,
        lambda name: REPORTS[name](warehouse, load_id).write.parquet(f"{path}/{name}"),
        names,
    )


def _until(df: DataFrame, load_id: str) -> DataFrame:
    return df.where(col("load_id") <= load_id)


def _count_versions_by_key_and_load(df: DataFrame, key: str) -> DataFrame:
    counts = df.where(isnotnull(key)).groupBy(key, "load_id").count()
    is_existing_key = col("load_id") > F.min("load_id").over(Window.partitionBy(key))
    return counts.withColumn("was_known", is_existing_key).withColumn(
        "is_changed", expr("was_known OR count > 1")
    )


def _get_changed_customer_keys(warehouse: Warehouse, load_id: str) -> DataFrame:
    version_counts = _count_versions_by_key_and_load(
        _until(warehouse.vault("sat_customer").read(), load_id), "c_custkey"
    )
    return version_counts.where((col("load_id") == load_id) & col("is_changed")).select(
        "c_custkey"
    )
