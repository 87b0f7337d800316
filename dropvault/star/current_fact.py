"""Current-state fact table with exactly one row per order line, maintained by upserting each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from dropvault.functions.measures import charge, net_revenue
from dropvault.functions.text import all_not_null
from dropvault.operators.history import get_last_rows
from dropvault.operators.joins import lookup, prefilter_by_keys
from dropvault.sources.upserts import compact_parts, cluster_by_key, upsert
from dropvault.sources.warehouse import Warehouse

CURRENT_FACT = "fct_order_line_current"


def merge_load(warehouse: Warehouse, orders: DataFrame, lines: DataFrame) -> None:
    """Upsert landed orders and lines into the current fact table. Later loads take precedence; nothing is deleted.

    Late-arriving or corrected orders update existing lines, and order headers are stored in a separate table so
    that late-arriving lines can be joined to them. Only lines of orders affected by the load are shuffled and
    written. Read the fact table through ``get_live_rows``. The merge is idempotent, so an interrupted merge can be
    completed by rerunning it.
    """
    line_key = warehouse.model["lineitem"].key
    new_orders = orders.where(isnotnull("o_orderkey")).selectExpr(
        "o_orderkey",
        "o_custkey",
        "o_orderstatus",
        "o_orderdate",
        "load_id AS order_load_id",
        "load_row AS order_row",
    )
    new_lines = lines.where(all_not_null(line_key)).select(
        *line_key,
        "l_quantity",
        net_revenue().alias("vl_net_revenue"),
        charge().alias("vl_charge"),
        col("load_id").alias("line_load_id"),
        col("load_row").alias("line_row"),
    )
    affected_keys = new_lines.select("l_orderkey").union(
        new_orders.select("o_orderkey")
    )
    header_log = warehouse.business_vault("order_headers")
    existing = (
        prefilter_by_keys(header_log.read(), "o_orderkey", affected_keys)
        if header_log.exists()
        else new_orders.limit(0)
    )
    new_headers = _get_latest_headers(new_orders).join(
        existing, ["o_orderkey", "order_load_id", "order_row"], "anti"
    )
    header_log.append(
        cluster_by_key(new_headers.select(new_orders.columns), "o_orderkey")
    )
    compact_parts(header_log, "o_orderkey", lambda rows, _: _get_latest_headers(rows))
    latest_headers = _get_latest_headers(existing.union(new_orders)).drop("order_row")

    def build_current_rows(candidates: DataFrame) -> DataFrame:
        latest_lines = get_last_rows(candidates, line_key, ["line_load_id", "line_row"])
        return lookup(latest_lines, latest_headers, {"l_orderkey": "o_orderkey"})

    upsert(warehouse.mart(CURRENT_FACT), new_lines, affected_keys, build_current_rows)


def _get_latest_headers(headers: DataFrame) -> DataFrame:
    return get_last_rows(headers, ["o_orderkey"], ["order_load_id", "order_row"])
