"""Revenue reports. Line items are pre-aggregated where possible so joins shuffle order- or customer-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    try_divide,
    when,
)

from dropvault.functions.calendar import load_month, month_start
from dropvault.functions.measures import net_revenue, total, sum_or_zero
from dropvault.functions.text import normalized
from dropvault.operators.history import get_last_rows, get_top_n_rows
from dropvault.operators.joins import lookup, lookup_as_of


def rollup_by_geography(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Roll up revenue and line, order and customer counts by order month, region and nation.

    The ``level`` column identifies each row's subtotal level.
    """
    customer_nations = customers.select(
        "c_custkey", col("c_nationkey").alias("nation_key")
    )
    regions = nations.select("n_nationkey", col("n_regionkey").alias("region_key"))
    customer_sales = lookup(
        _aggregate_by_customer_month(lines, orders),
        customer_nations,
        {"o_custkey": "c_custkey"},
    )
    level = (
        when(grouping("order_month") == 1, "total")
        .when(grouping("region_key") == 1, "month")
        .when(grouping("nation_key") == 1, "region")
        .otherwise("nation")
    )
    measures = {
        "line_count": F.sum("line_count"),
        "order_count": F.sum("order_count"),
        "customer_count": count_distinct("o_custkey"),
        "net_revenue": total("net_revenue"),
    }
    return (
        lookup(customer_sales, regions, {"nation_key": "n_nationkey"})
        .rollup("order_month", "region_key", "nation_key")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", "order_month", "region_key", "nation_key", *measures)
    )


def compute_segment_shift(
    lines: DataFrame, orders: DataFrame, customer_snapshots: DataFrame
) -> DataFrame:
    """Aggregate line count and revenue by the customer's segment as of the order date and their current segment.

    ``customer_snapshots`` has one row per customer and load, effective from the start of the load month.
    """
    segments = customer_snapshots.select(
        "c_custkey", load_month().alias("since"), normalized("c_mktsegment")
    )
    segment_history = segments.toDF("o_custkey", "since", "segment_then")
    current_segments = get_last_rows(
        segments.toDF("o_custkey", "since", "segment_now"), ["o_custkey"], ["since"]
    ).drop("since")
    sales = lookup_as_of(
        _aggregate_by_customer_month(lines, orders),
        segment_history,
        "o_custkey",
        "order_month",
        "since",
    )
    return (
        lookup(sales, current_segments, "o_custkey")
        .groupBy("segment_then", "segment_now")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def get_top_customers(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by revenue in each nation, with their share of that nation's revenue."""
    customer_totals = (
        _with_line_totals(orders, lines)
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(sum_or_zero("net_revenue").alias("net_revenue"))
        .join(customers.select("c_custkey", "c_nationkey"), "c_custkey")
    )
    nation_totals = customer_totals.groupBy(col("c_nationkey").alias("nation")).agg(
        F.sum("net_revenue").alias("nation_revenue")
    )
    share = try_divide(
        col("net_revenue").cast("double"), col("nation_revenue").cast("double")
    )
    return (
        get_top_n_rows(
            customer_totals, ["c_nationkey"], ["net_revenue DESC", "c_custkey"], top_n
        )
        .join(nation_totals, col("c_nationkey").eqNullSafe(col("nation")))
        .select(
            "c_nationkey",
            "position",
            "c_custkey",
            "net_revenue",
            share.alias("revenue_share"),
        )
    )


def compute_trade_flows(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate line count, quantity and revenue by supplier nation, customer nation and ship month."""
    customer_nations = customers.select("c_custkey", "c_nationkey")
    supplier_nations = suppliers.select("s_suppkey", "s_nationkey")
    order_nations = lookup(orders, customer_nations, {"o_custkey": "c_custkey"}).select(
        "o_orderkey", "c_nationkey"
    )
    enriched_lines = lookup(
        lookup(lines, order_nations, {"l_orderkey": "o_orderkey"}),
        supplier_nations,
        {"l_suppkey": "s_suppkey"},
    )
    return enriched_lines.groupBy(
        col("s_nationkey").alias("supplier_nation"),
        col("c_nationkey").alias("customer_nation"),
        month_start("l_shipdate").alias("ship_month"),
    ).agg(
        count("*").alias("line_count"),
        total("l_quantity", scale=2).alias("quantity"),
        total(net_revenue()).alias("net_revenue"),
    )


def _with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``net_revenue`` to each order, dropping orders without line items."""
    totals = lines.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        count("*").alias("line_count"), F.sum(net_revenue()).alias("net_revenue")
    )
    return orders.join(totals, "o_orderkey")


def _aggregate_by_customer_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate dated orders by customer and ``order_month``, keeping null customer keys as their own group."""
    return (
        _with_line_totals(orders.where(isnotnull("o_orderdate")), lines)
        .groupBy("o_custkey", month_start("o_orderdate").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
