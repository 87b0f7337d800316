"""End-to-end jobs that each read an archive and write to a scratch warehouse."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dropvault.functions.measures import total
from dropvault.landing.ingest import IngestFailed, ingest
from dropvault.operators.joins import union_with_label
from dropvault.quality import sign_off
from dropvault.session import (
    Columns,
    create_empty_df,
    create_scratch_folder,
    create_small_df,
)
from dropvault.sources.archive import DEFAULT_LOAD, Archive
from dropvault.sources.warehouse import Warehouse
from dropvault.star.fact import FACT, compute_revenue_by_nation_and_month
from dropvault.star.publish import STAR, publish_star
from dropvault.vault.load import load_vault

_METRICS = ("customers", "customer_versions", "orders", "order_lines")


def warehouse_restart(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Simulate failure recovery: rerun a partially written load, then count satellite and fact rows per load."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    entities = ["orders", "lineitem"]
    load_vault(warehouse, archive.landing(entities, where=col("load_id") < load_id))
    publish_star(warehouse, [FACT])
    pending = archive.landing(entities, where=col("load_id") >= load_id)
    load_vault(warehouse, pending, tables=["hub_order", "sat_lineitem"])

    restarted = Warehouse(spark, warehouse.root)
    load_vault(restarted, pending)
    publish_star(restarted, [FACT])

    sat_counts = (
        restarted.vault("sat_lineitem")
        .read()
        .groupBy("load_id", "load_dts")
        .agg(count("*").alias("sat_rows"))
    )
    fact_totals = restarted.mart(FACT).read().groupBy("load_dts")
    fact_totals = fact_totals.agg(
        count("*").alias("fact_rows"), total("vl_net_revenue").alias("net_revenue")
    )
    return (
        sat_counts.join(fact_totals, "load_dts", "left")
        .drop("load_dts")
        .fillna({"fact_rows": 0})
    )


def _build_step_metrics(
    warehouse: Warehouse, columns: Columns, steps: list[tuple[tuple, DataFrame]]
) -> DataFrame:
    """Return one row per step with its ``columns`` values and ``_METRICS`` counts from the snapshot taken after it."""
    rows = union_with_label(
        "step",
        dict(
            enumerate(
                [snapshot for _, snapshot in steps]
                or [_snapshot_metric_rows(warehouse)]
            )
        ),
    )
    counts = rows.groupBy("step").agg(
        *(count_if(col("figure") == name).alias(name) for name in _METRICS)
    )
    step_rows = [(index, *values) for index, (values, _) in enumerate(steps)]
    step_results = create_small_df(
        warehouse.spark, step_rows, {"step": "int", **columns}
    )
    return step_results.join(counts, "step", "left").fillna(0).drop("step")


def _snapshot_metric_rows(warehouse: Warehouse) -> DataFrame:
    """Return one row per record to count, with its metric name in ``figure``. Later writes don't affect the result."""
    fact = warehouse.mart(FACT)
    order_lines = (
        fact.read()
        if fact.exists()
        else create_empty_df(warehouse.spark, {"id_order_line": "string"})
    )
    vault = warehouse.read_vault(["hub_customer", "sat_customer", "hub_order"])
    tables = [*vault.values(), order_lines.select("id_order_line").distinct()]
    return union_with_label(
        "figure", {name: rows.select() for name, rows in zip(_METRICS, tables)}
    )
