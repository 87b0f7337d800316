"""Order lifecycle, backlog and customer retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from dropvault.functions.calendar import month_start, calendar_months_between
from dropvault.functions.measures import net_revenue
from dropvault.functions.text import normalized
from dropvault.operators.history import LOAD_ORDER
from dropvault.operators.joins import lookup

FINISHED_STATUS = "F"


def join_lines_to_dated_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join line items to orders with a non-null date, adding the order date, customer and priority."""
    dated = orders.where(isnotnull("o_orderdate")).select(
        "o_orderkey", "o_orderdate", "o_custkey", "o_orderpriority"
    )
    return lookup(lines, dated, {"l_orderkey": "o_orderkey"}, "inner")


def compute_order_lifecycle(order_history: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each order's milestones from its history across all loads and its current line items."""
    status = normalized("o_orderstatus")
    headers = order_history.groupBy("o_orderkey").agg(
        F.min("load_id").alias("first_load_id"),
        max_by("o_orderdate", struct(*LOAD_ORDER)).alias("o_orderdate"),
        max_by(status, struct(*LOAD_ORDER)).alias("current_status"),
        F.min(when(status == FINISHED_STATUS, col("load_id"))).alias(
            "finished_load_id"
        ),
    )
    deliveries = lines.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        count("*").alias("line_count"),
        count_if(isnull("l_receiptdate")).alias("unreceived_lines"),
        F.min("l_shipdate").alias("first_shipdate"),
        F.max("l_receiptdate").alias("last_receiptdate"),
    )
    return (
        headers.join(deliveries, "o_orderkey", "left")
        .fillna({"line_count": 0, "unreceived_lines": 0})
        .withColumn("days_to_last_receipt", datediff("last_receiptdate", "o_orderdate"))
    )


def compute_daily_backlog(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the end-of-day count and value of unshipped line items for each day with an order or shipment."""
    events = "stack(2, o_orderdate, 1, 0, revenue, l_shipdate, 0, 1, -revenue) AS (calendar_day, opened, closed, value)"
    daily_totals = (
        join_lines_to_dated_orders(lines, orders)
        .where(isnull("l_shipdate") | (col("l_shipdate") >= col("o_orderdate")))
        .withColumn("revenue", zeroifnull(net_revenue()))
        .selectExpr(events)
        .where(isnotnull("calendar_day"))
        .groupBy("calendar_day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "value")))
    )
    # An unpartitioned window is safe here: the input has one row per day, regardless of line item volume.
    running_window = Window.orderBy("calendar_day")
    return daily_totals.select(
        "calendar_day",
        "opened",
        "closed",
        F.sum(col("opened") - col("closed")).over(running_window).alias("open_lines"),
        F.sum("value").over(running_window).cast("decimal(38,4)").alias("open_value"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    activity = (
        orders.where(isnotnull("o_custkey") & isnotnull("o_orderdate"))
        .groupBy("o_custkey", month_start("o_orderdate").alias("order_month"))
        .count()
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("o_custkey"))
        )
    )
    cohort_size = min_by("active_customers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return (
        activity.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
