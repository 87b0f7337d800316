"""The order-line fact table and the revenue report built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    last,
    lead,
    max_by,
    struct,
)

from dropvault.functions.calendar import date_key
from dropvault.functions.hashing import hash_key
from dropvault.functions.measures import charge, net_revenue, total
from dropvault.functions.text import all_not_null
from dropvault.operators.history import ARRIVAL_ORDER
from dropvault.operators.joins import broadcast_if_small, in_period, lookup
from dropvault.star.dimensions import (
    Tables,
    build_calendar,
    latest,
    get_nation_names,
    with_nation,
)

FACT = "fct_order_line"

# Vault tables read by every variant of the fact table.
FACT_INPUTS = ("lnk_order_customer", "sat_order", "sat_lineitem")
REVENUE_INPUTS = (*FACT_INPUTS, "hub_customer", "lnk_customer_nation", "sat_nation")

# Columns that identify a line version and carry its order attributes.
LINE_AND_ORDER_COLUMNS = (
    "id_order_line",
    "fk_customer",
    "co_order",
    "co_order_status",
    "co_order_priority",
    "fk_order_date",
    "vl_net_revenue",
    "load_dts",
)

_LINE_KEY = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
_ORDER_HEADER_COLUMNS = ("o_orderstatus", "o_orderpriority", "o_orderdate")


def fct_order_line(vault: Tables) -> DataFrame:
    """Build one fact row per linked line version and customer ever linked to its order, using the latest header."""
    # Force a sort-merge join: the link is as long as the fact, but its keys compress so well Spark might broadcast it.
    link_keys = vault["lnk_lineitem"].select(*_LINE_KEY).hint("merge")
    # Join only the keys to the link. Few if any are unmatched, so they can be removed without shuffling the versions.
    versions = vault["sat_lineitem"].where(all_not_null(_LINE_KEY))
    unmatched_keys = broadcast_if_small(
        lookup(versions.select(*_LINE_KEY), link_keys, _LINE_KEY, "anti").distinct()
    )
    return fact_of_satellites(
        {**vault, "sat_lineitem": lookup(versions, unmatched_keys, _LINE_KEY, "anti")}
    )


def fact_of_satellites(vault: Tables) -> DataFrame:
    """Build ``fct_order_line`` without reading the line link, which has every complete key in a fully loaded vault."""
    headers = latest(vault["sat_order"], "o_orderkey").select(
        "o_orderkey", *_ORDER_HEADER_COLUMNS
    )
    customers = (
        vault["lnk_order_customer"]
        .groupBy("o_orderkey")
        .agg(F.min("o_custkey").alias("o_custkey"))
    )
    return _build_fact_rows(vault, headers.join(customers, "o_orderkey", "left"))


def fact_as_loaded(vault: Tables) -> DataFrame:
    """Build a point-in-time ``fact_of_satellites``, joining each line version to its order as of the line's load.

    The result matches appending one month at a time, regardless of how many months are processed together.
    """
    as_of_condition = in_period("load_id", "known_from", "known_until")
    return _build_fact_rows(
        vault,
        _build_order_periods(vault),
        as_of_condition,
        is_linked="linked_from <= known_from",
    )


def compute_revenue_by_nation_and_month(star: Tables) -> DataFrame:
    """Return order line counts and net revenue, grouped and sorted by customer nation and order month."""
    customers = (
        star["dim_customer"].where("fl_is_current").select("id_customer", "ds_nation")
    )
    # Safe to broadcast: the date dimension has at most one row per day, regardless of fact table size.
    dates = broadcast(star["dim_date"].select("id_date", "qt_year", "qt_month"))
    facts = lookup(star[FACT], customers, {"fk_customer": "id_customer"}, "inner")
    return (
        lookup(facts, dates, {"fk_order_date": "id_date"}, "inner")
        .groupBy("ds_nation", "qt_year", "qt_month")
        .agg(
            count_distinct("id_order_line").alias("qt_order_lines"),
            total("vl_net_revenue").alias("vl_total_net_revenue"),
        )
        .orderBy("ds_nation", "qt_year", "qt_month")
    )


def compute_full_history_revenue(vault: Tables) -> DataFrame:
    """Return the ``compute_revenue_by_nation_and_month`` result for a full rebuild, avoiding the fact's join fan-out.

    The full fact table is the cross product of each order's line versions and customers. Instead, this pre-aggregates
    lines by order and joins the customers' current nations and the calendar at that grain, without hashing any keys.
    """
    line_totals = (
        vault["sat_lineitem"].where(all_not_null(_LINE_KEY)).groupBy(*_LINE_KEY)
    )
    line_totals = line_totals.agg(F.sum(net_revenue()).alias("revenue"))
    order_totals = line_totals.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        count("*").alias("lines"),
        F.sum("revenue").cast("decimal(27,4)").alias("revenue"),
    )
    customers = with_nation(
        vault, "customer", "c_custkey", "c_nationkey", get_nation_names(vault)
    )
    order_customers = lookup(
        vault["lnk_order_customer"].select("o_orderkey", "o_custkey"),
        customers,
        {"o_custkey": "c_custkey"},
        "inner",
    )
    customer_counts = order_customers.groupBy("o_orderkey", "ds_nation").agg(
        count("*").alias("customers")
    )
    headers = latest(vault["sat_order"], "o_orderkey").select(
        "o_orderkey", "o_orderdate"
    )
    # Safe to broadcast: the calendar has at most one row per day, regardless of the number of orders.
    dates = broadcast(build_calendar(headers.select("o_orderdate")))
    return (
        order_totals.join(headers, "o_orderkey")
        .join(customer_counts, "o_orderkey")
        .join(dates, col("o_orderdate") == col("dt_full_date"))
        .groupBy("ds_nation", "qt_year", "qt_month")
        .agg(
            F.sum("lines").alias("qt_order_lines"),
            total(col("revenue") * col("customers")).alias("vl_total_net_revenue"),
        )
        .orderBy("ds_nation", "qt_year", "qt_month")
    )


def _build_order_periods(vault: Tables) -> DataFrame:
    """Return each order's header and minimum customer key per validity period, bounded by the loads that changed it."""
    header = struct(*_ORDER_HEADER_COLUMNS).alias("header")
    arrival = struct(*ARRIVAL_ORDER).alias("arrival")
    headers = vault["sat_order"].select("o_orderkey", "load_id", header, arrival)
    links = vault["lnk_order_customer"].select("o_orderkey", "load_id", "o_custkey")
    events = headers.unionByName(links, allowMissingColumns=True).groupBy(
        "o_orderkey", "load_id"
    )
    # Aggregating to one event per order and load bounds each window partition by the number of loads.
    order_window = Window.partitionBy("o_orderkey").orderBy("load_id")
    periods = events.agg(
        max_by("header", "arrival").alias("header"), F.min("o_custkey").alias("least")
    ).select(
        "o_orderkey",
        col("load_id").alias("known_from"),
        lead("load_id").over(order_window).alias("known_until"),
        F.min("least").over(order_window).alias("o_custkey"),
        last("header", ignorenulls=True).over(order_window).alias("header"),
    )
    return periods.select("*", "header.*").drop("header")


def _build_fact_rows(
    vault: Tables,
    orders: DataFrame,
    as_of_condition: str = "true",
    is_linked: str = "true",
) -> DataFrame:
    """Join line versions with complete keys to ``orders``. Dimension keys are hashed after the last shuffle.

    ``orders`` has one customer per row because Spark can only split skewed partitions on the left side of a left join.
    Additional customers are added by inner joins, which can be split on both sides and reuse the shuffle of the lines.
    """
    versions = vault["sat_lineitem"].where(all_not_null([*_LINE_KEY, "load_id"]))
    join_keys = {"l_orderkey": "o_orderkey"}
    orders = orders.selectExpr("*", "o_orderkey AS co_order")
    links = vault["lnk_order_customer"].selectExpr(
        "o_orderkey", "o_custkey AS further", "load_id AS linked_from"
    )
    extra_customers = lookup(
        links,
        orders,
        "o_orderkey",
        "inner",
        f"further IS DISTINCT FROM o_custkey AND {is_linked}",
    )
    extra_customers = extra_customers.withColumn("o_custkey", col("further")).select(
        orders.columns
    )
    lines = lookup(versions, orders, join_keys, "left", as_of_condition)
    lines = lines.union(
        lookup(versions, extra_customers, join_keys, "inner", as_of_condition)
    )
    derived_columns = {
        "id_order_line": hash_key(dict.fromkeys(_LINE_KEY, "bigint")),
        "fk_customer": hash_key({"o_custkey": "bigint"}),
        "fk_supplier": hash_key({"l_suppkey": "bigint"}),
        "fk_part": hash_key({"l_partkey": "bigint"}),
        "fk_order_date": date_key("o_orderdate"),
        "fk_ship_date": date_key("l_shipdate"),
        "vl_net_revenue": net_revenue(),
        "vl_charge": charge(),
    }
    return lines.withColumns(derived_columns).selectExpr(
        "id_order_line",
        "fk_customer",
        "fk_supplier",
        "fk_part",
        "fk_order_date",
        "fk_ship_date",
        "co_order",
        "l_linenumber AS qt_line_number",
        "o_orderstatus AS co_order_status",
        "o_orderpriority AS co_order_priority",
        "l_quantity AS qt_quantity",
        "l_extendedprice AS vl_extended_price",
        "l_discount AS vl_discount",
        "l_tax AS vl_tax",
        "vl_net_revenue",
        "vl_charge",
        "l_returnflag AS co_return_flag",
        "l_linestatus AS co_line_status",
        "load_dts",
    )
