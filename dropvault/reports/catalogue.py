"""Product profitability and market basket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, when

from dropvault.functions.measures import net_revenue, sum_or_zero
from dropvault.functions.text import all_not_null, normalized
from dropvault.operators.joins import lookup, lookup_as_of
from dropvault.operators.pairs import find_frequent_pairs
from dropvault.operators.running import with_running_total
from dropvault.session import checkpoint_to_storage

# Cumulative revenue thresholds, in percent, for ABC classes A and B.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def compute_brand_margins(
    lines: DataFrame, offer_snapshots: DataFrame, parts: DataFrame
) -> DataFrame:
    """Compute revenue, cost and margin by brand, costing each line at its supplier's offer as of the line's load.

    ``offer_snapshots`` has one row per offer and load. Only lines with a cost, quantity, price and discount are
    costed. Lines are pre-aggregated by offer and load because they share the same unit cost.
    """
    is_complete = all_not_null(["l_quantity", "l_extendedprice", "l_discount"])
    sales = lines.groupBy("l_partkey", "l_suppkey", "load_id").agg(
        count("*").alias("lines"),
        count_if(is_complete).alias("complete_lines"),
        F.sum(when(is_complete, col("l_quantity"))).alias("quantity"),
        F.sum(when(is_complete, net_revenue())).alias("revenue"),
    )
    costs = offer_snapshots.select(
        "ps_partkey", "ps_suppkey", "ps_supplycost", col("load_id").alias("offered_in")
    )
    sales_with_costs = lookup_as_of(
        sales,
        costs,
        {"l_partkey": "ps_partkey", "l_suppkey": "ps_suppkey"},
        "load_id",
        "offered_in",
    )
    brands = parts.select("p_partkey", normalized("p_brand").alias("brand"))
    has_cost = isnotnull("ps_supplycost")
    return (
        lookup(sales_with_costs, brands, {"l_partkey": "p_partkey"})
        .groupBy("brand")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(has_cost, col("complete_lines")).otherwise(0)).alias(
                "costed_lines"
            ),
            sum_or_zero(when(has_cost, col("revenue"))).alias("net_revenue"),
            sum_or_zero(col("quantity") * col("ps_supplycost")).alias("cost"),
        )
        .withColumn("margin", col("net_revenue") - col("cost"))
    )


def compute_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank parts with positive revenue, highest first, and classify each by the revenue share of higher-ranked parts."""
    revenue_by_part = (
        lines.groupBy("l_partkey")
        .agg(F.sum(net_revenue()).alias("net_revenue"))
        .where(col("net_revenue") > 0)
    )
    ranked = with_running_total(
        revenue_by_part, [desc("net_revenue"), "l_partkey"], "net_revenue"
    )
    scaled_preceding_revenue = (col("running_total") - col("net_revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < col("grand_total") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < col("grand_total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "l_partkey",
        col("net_revenue").cast("decimal(38,4)"),
        "position",
        col("running_total").alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def find_articles_bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find pairs of parts that co-occur in at least ``min_orders`` orders of any size. Duplicate lines are allowed.

    ``lift`` is the ratio of observed co-occurrences to those expected if parts were ordered independently.
    """
    baskets = checkpoint_to_storage(
        lines.select("l_orderkey", "l_partkey").toDF("group", "item").distinct()
    )
    order_count = baskets.select("group").distinct().count()
    pairs = find_frequent_pairs(baskets, min_orders).select(
        "a", "b", "shared", "groups_a", "groups_b"
    )
    pairs = pairs.toDF("partkey_a", "partkey_b", "together", "orders_a", "orders_b")
    support_product = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("together") * float(order_count) / support_product
    )
