"""Star schema jobs that each read an archive and write to a scratch warehouse.

Jobs that build a table once read the vault as views so Spark can prune unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropvault.session import run_concurrently
from dropvault.sources.archive import DEFAULT_LOAD, Archive
from dropvault.sources.upserts import get_live_rows
from dropvault.sources.warehouse import Warehouse
from dropvault.star.current_fact import CURRENT_FACT, merge_load
from dropvault.star.fact import (
    FACT,
    FACT_INPUTS,
    LINE_AND_ORDER_COLUMNS,
    REVENUE_INPUTS,
    fact_of_satellites,
    compute_full_history_revenue,
)
from dropvault.star.publish import (
    append_to_fact,
    get_input_tables,
    rebuild,
    rebuild_fact,
)
from dropvault.vault.load import load_vault, build_vault_views


def dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension with validity timestamps, a current flag, nation and region."""
    vault = build_vault_views(
        Archive(spark, folder), get_input_tables(["dim_customer"]), by_hashdiff=True
    )
    return rebuild(Warehouse.scratch(spark), "dim_customer", vault)


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the supplier dimension from each supplier's latest version, with nation and region."""
    return get_published_tables(Archive(spark, folder), "dim_supplier")["dim_supplier"]


def dim_part(spark: SparkSession, folder: str) -> DataFrame:
    """Build the part dimension from each part's latest version."""
    return get_published_tables(Archive(spark, folder), "dim_part")["dim_part"]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the dates in orders and order lines."""
    return get_published_tables(Archive(spark, folder), "dim_date")["dim_date"]


def fct_order_line_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full order-line fact table from a vault containing all loads."""
    fact_table = Warehouse.scratch(spark).mart(FACT)
    fact_table.replace(
        fact_of_satellites(build_vault_views(Archive(spark, folder), FACT_INPUTS))
    )
    return fact_table.read()


def fct_order_line_incremental(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Build the fact table incrementally: backfill the months before ``load_id``, then append the rest."""
    return (
        build_warehouse_with_appended_fact(Archive(spark, folder), load_id, FACT_INPUTS)
        .mart(FACT)
        .read()
        .select(*LINE_AND_ORDER_COLUMNS)
    )


def fct_order_line_rebuild(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Rebuild only the incrementally loaded fact table from the stored vault and return removed and added rows."""
    return rebuild_fact(
        build_warehouse_with_appended_fact(
            Archive(spark, folder), load_id, get_input_tables([FACT])
        )
    )


def fct_order_line_upsert(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Build the fact table with one row per line: load the months before ``load_id``, then upsert the rest."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for load_filter in (col("load_id") < load_id, col("load_id") >= load_id):
        merge_load(
            warehouse,
            archive.landed("orders").where(load_filter),
            archive.landed("lineitem").where(load_filter),
        )
    columns = [
        "o_custkey",
        "o_orderstatus",
        "o_orderdate",
        "l_quantity",
        "vl_net_revenue",
        "vl_charge",
    ]
    fact_df = get_live_rows(warehouse.mart(CURRENT_FACT).read())
    return fact_df.select(
        *archive.model["lineitem"].key, *columns, "line_load_id", "order_load_id"
    )


def revenue_by_nation_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order line counts and net revenue by customer nation and order month across all loads."""
    return compute_full_history_revenue(
        build_vault_views(Archive(spark, folder), REVENUE_INPUTS)
    )


def get_published_tables(archive: Archive, *tables: str) -> dict[str, DataFrame]:
    """Build the named star tables once from a vault of all archived loads and return the stored results."""
    warehouse = Warehouse.scratch(archive.spark)
    vault = build_vault_views(archive, get_input_tables(tables))
    return dict(
        zip(
            tables,
            run_concurrently(
                archive.spark, lambda name: rebuild(warehouse, name, vault), tables
            ),
        )
    )


def build_warehouse_with_appended_fact(
    archive: Archive, load_id: str, tables: Sequence[str]
) -> Warehouse:
    """Return a warehouse with the named vault tables and the fact table, loaded in two batches split at ``load_id``."""
    warehouse = Warehouse.scratch(archive.spark)
    for load_filter in (col("load_id") < load_id, col("load_id") >= load_id):
        load_vault(
            warehouse,
            archive.landing(["orders", "lineitem"], where=load_filter),
            tables=tables,
        )
        append_to_fact(warehouse)
    return warehouse
