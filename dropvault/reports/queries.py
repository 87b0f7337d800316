"""Report queries that run against an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropvault.reports import catalogue, estimates, orders, revenue, supply
from dropvault.reports.restatements import (
    RESTATEMENT_INPUTS,
    RESTATEMENTS,
    restatements,
)
from dropvault.sources.archive import DEFAULT_LOAD, Archive, load_ids
from dropvault.sources.warehouse import Warehouse
from dropvault.vault.business import append_new_loads
from dropvault.vault.load import build_vault_views


def revenue_rollup_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return current revenue by month, region and nation, with subtotals."""
    current_dfs = map(
        Archive(spark, folder).current, ["lineitem", "orders", "customer", "nation"]
    )
    table = Warehouse.scratch(spark).mart("sum_revenue_geography")
    table.replace(revenue.rollup_by_geography(*current_dfs))
    return table.read()


def revenue_by_segment_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by the customer's market segment as of the order date and their current segment."""
    archive = Archive(spark, folder)
    return revenue.compute_segment_shift(
        archive.current("lineitem"),
        archive.current("orders"),
        archive.snapshots("customer"),
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return restatements by load and order month, split into new lines, corrections and redated orders."""
    archive = Archive(spark, folder)
    table = Warehouse.scratch(spark).mart(RESTATEMENTS)
    loads = load_ids(
        archive.landed("orders")
        .select("load_id")
        .union(archive.landed("lineitem").select("load_id"))
    )
    append_new_loads(
        table, restatements(build_vault_views(archive, RESTATEMENT_INPUTS), loads)
    )
    return table.read().drop("closing_lines")


def top_customers_per_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers in each nation by current net revenue."""
    return revenue.get_top_customers(
        *map(Archive(spark, folder).current, ["lineitem", "orders", "customer"])
    )


def trade_flows_between_nations(spark: SparkSession, folder: str) -> DataFrame:
    """Return current revenue by supplier nation, customer nation and ship month."""
    return revenue.compute_trade_flows(
        *map(
            Archive(spark, folder).current,
            ["lineitem", "orders", "customer", "supplier"],
        )
    )


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its milestones, from first load to last receipt."""
    archive = Archive(spark, folder)
    return orders.compute_order_lifecycle(
        archive.keyed("orders"), archive.current("lineitem")
    )


def unshipped_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count and value of line items ordered but not yet shipped."""
    archive = Archive(spark, folder)
    return orders.compute_daily_backlog(
        archive.current("lineitem"), archive.current("orders")
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention for each monthly cohort of first-time buyers in every month it has orders."""
    return orders.compute_cohort_retention(Archive(spark, folder).current("orders"))


def supplier_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery delay and return metrics by supplier and order month."""
    archive = Archive(spark, folder)
    return supply.compute_delivery_performance(
        archive.current("lineitem"), archive.current("orders")
    )


def stock_value_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each supplier's stock value per monthly snapshot and the change from the previous snapshot."""
    return supply.compute_stock_values(Archive(spark, folder).snapshots("partsupp"))


def supply_network_components(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Return the connected components of the supplier-part graph for one load."""
    return supply.find_sourcing_networks(
        Archive(spark, folder).keyed("partsupp").where(col("load_id") == load_id)
    )


def margin_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross margin by brand, using the supply cost as of each line item's load."""
    archive = Archive(spark, folder)
    return catalogue.compute_brand_margins(
        archive.current("lineitem"),
        archive.snapshots("partsupp"),
        archive.current("part"),
    )


def catalogue_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify parts as A, B or C by cumulative share of current net revenue."""
    return catalogue.compute_abc_classes(Archive(spark, folder).current("lineitem"))


def articles_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of parts that co-occur in at least three orders, with support and lift."""
    return catalogue.find_articles_bought_together(
        Archive(spark, folder).keyed("lineitem")
    )


def approx_distinct_keys_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write line item key sketches for each load and estimate distinct counts from the sketches alone."""
    table = Warehouse.scratch(spark).mart("sum_line_key_sketches")
    lines = Archive(spark, folder).landed("lineitem")
    append_new_loads(
        table,
        estimates.build_key_sketches(lines, ["l_orderkey", "l_partkey", "l_suppkey"]),
    )
    return estimates.estimate_distinct_keys_by_load(table.read())


def approx_customers_per_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers per supplier."""
    archive = Archive(spark, folder)
    return estimates.estimate_customers_per_supplier(
        archive.current("lineitem"), archive.current("orders")
    )


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of line item revenue by ship month and mode."""
    return estimates.estimate_revenue_quantiles(
        Archive(spark, folder).current("lineitem")
    )


def approx_dominant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the supplier, part and customer keys that account for roughly 1% or more of landed rows."""
    archive = Archive(spark, folder)
    line_heavy_hitters = estimates.find_heavy_hitters(
        archive.landed("lineitem"), ["l_suppkey", "l_partkey"]
    )
    return line_heavy_hitters.union(
        estimates.find_heavy_hitters(archive.landed("orders"), ["o_custkey"])
    )
