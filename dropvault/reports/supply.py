"""Supplier delivery performance, stock value and sourcing network reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    try_divide,
    when,
)

from dropvault.functions.calendar import month_start
from dropvault.functions.measures import sum_or_zero
from dropvault.functions.text import normalized
from dropvault.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from dropvault.operators.joins import lookup
from dropvault.reports.orders import join_lines_to_dated_orders

RETURNED_FLAG = "R"


def compute_delivery_performance(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute delay and return metrics by supplier and order month. Delay is days from commit date to receipt date.

    The exact 90th percentile comes from a histogram of whole-day delays, which stays small even for large suppliers.
    """
    group_cols = ["l_suppkey", "order_month"]
    histogram = (
        join_lines_to_dated_orders(lines, orders)
        .withColumns(
            {
                "order_month": month_start("o_orderdate"),
                "delay": datediff("l_receiptdate", "l_commitdate"),
            }
        )
        .groupBy(*group_cols, "delay")
        .agg(
            count("*").alias("lines"),
            count("delay").alias("timed"),
            count_if(normalized("l_returnflag") == RETURNED_FLAG).alias("returned"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    reaches_p90 = (
        F.sum("timed").over(group_window.orderBy("delay")) * 10
        >= F.sum("timed").over(group_window) * 9
    )
    return (
        histogram.withColumn("covers_90", reaches_p90)
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("timed").alias("timed_lines"),
            F.sum(when(col("delay") > 0, col("lines")).otherwise(0)).alias(
                "late_lines"
            ),
            try_divide(F.sum(col("delay") * col("timed")), F.sum("timed")).alias(
                "mean_delay"
            ),
            F.min(when(col("covers_90"), col("delay"))).alias("p90_delay"),
            F.sum("returned").alias("returned_lines"),
        )
    )


def compute_stock_values(offer_snapshots: DataFrame) -> DataFrame:
    """Compute offer counts, stock value and change in value by supplier and load.

    ``offer_snapshots`` must have one row per offer and load.
    """
    previous_value = lag("stock_value").over(
        Window.partitionBy("ps_suppkey").orderBy("load_id")
    )
    return (
        offer_snapshots.groupBy("ps_suppkey", "load_id")
        .agg(
            count("*").alias("offers"),
            count_if(col("ps_availqty") == 0).alias("sold_out"),
            sum_or_zero(col("ps_availqty") * col("ps_supplycost"), scale=2).alias(
                "stock_value"
            ),
        )
        .withColumn("value_change", col("stock_value") - previous_value)
    )


def find_sourcing_networks(offers: DataFrame) -> DataFrame:
    """Group suppliers linked by shared parts into connected components, identified by their minimum supplier key.

    ``offers`` must have non-null ``ps_partkey`` and ``ps_suppkey`` and may contain duplicates.
    """

    def build_count_columns(supplier_key: Column, part_count: int) -> list[Column]:
        return [supplier_key.alias("ps_suppkey"), lit(part_count).alias("articles")]

    # Each part belongs to exactly one network, so count it once, under its minimum supplier key.
    part_counts = (
        offers.groupBy("ps_partkey")
        .agg(*build_count_columns(F.min("ps_suppkey"), 1))
        .drop("ps_partkey")
    )
    suppliers = (
        part_counts.union(offers.select(build_count_columns(col("ps_suppkey"), 0)))
        .groupBy("ps_suppkey")
        .sum("articles")
    )
    components = connected_components(
        build_edges_by_shared_value(offers, "ps_suppkey", ["ps_partkey"])
    )
    members = lookup(
        suppliers.toDF("ps_suppkey", "articles"), components, {"ps_suppkey": "node"}
    )
    members = members.withColumn("component", coalesce("component", "ps_suppkey"))
    networks = members.groupBy("component").agg(
        F.min("ps_suppkey").alias("network_id"),
        count("*").alias("supplier_count"),
        F.sum("articles").alias("article_count"),
    )
    return lookup(members, networks, "component").drop("articles", "component")
