"""Dimension tables of the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    day,
    dayname,
    explode,
    isnotnull,
    month,
    monthname,
    quarter,
    weekday,
    year,
)

from dropvault.functions.calendar import date_key
from dropvault.operators.history import ARRIVAL_ORDER, Timeline, get_last_rows
from dropvault.operators.joins import lookup

Tables = Mapping[str, DataFrame]

_SATURDAY = 5


def dim_customer(vault: Tables) -> DataFrame:
    """Build the SCD Type 2 customer dimension. All versions use the customer's current nation."""
    customers = _with_geography(vault, "customer", "c_custkey", "c_nationkey")
    versions = Timeline.of(
        vault["sat_customer"].drop("hk_customer"), ["c_custkey"], ARRIVAL_ORDER
    )
    # Without skewed keys, the versions are already partitioned by customer, so a plain join avoids reshuffling them.
    join_fn = DataFrame.join if versions.stretch is None else lookup
    return join_fn(versions.numbered(), customers, "c_custkey", "inner").selectExpr(
        "hk_customer AS id_customer",
        "int(sequence_no) AS qt_version",
        "c_custkey AS co_customer",
        "c_name AS ds_customer_name",
        "c_address AS ds_customer_address",
        "c_phone AS co_customer_phone",
        "c_acctbal AS vl_account_balance",
        "c_mktsegment AS co_market_segment",
        "ds_nation",
        "ds_region",
        "load_dts AS dt_valid_from",
        "next_load AS dt_valid_to",
        "next_load IS NULL AS fl_is_current",
    )


def dim_supplier(vault: Tables) -> DataFrame:
    """Build the supplier dimension from the latest version of every supplier ever loaded, with nation and region."""
    suppliers = _with_geography(vault, "supplier", "s_suppkey", "s_nationkey")
    return suppliers.join(
        latest(vault["sat_supplier"], "s_suppkey").drop("hk_supplier"), "s_suppkey"
    ).selectExpr(
        "hk_supplier AS id_supplier",
        "s_suppkey AS co_supplier",
        "s_name AS ds_supplier_name",
        "s_address AS ds_supplier_address",
        "s_phone AS co_supplier_phone",
        "s_acctbal AS vl_account_balance",
        "ds_nation",
        "ds_region",
    )


def dim_part(vault: Tables) -> DataFrame:
    """Build the part dimension from the latest version of every part ever loaded."""
    parts = vault["hub_part"].select("hk_part", "p_partkey")
    return parts.join(
        latest(vault["sat_part"], "p_partkey").drop("hk_part"), "p_partkey"
    ).selectExpr(
        "hk_part AS id_part",
        "p_partkey AS co_part",
        "p_name AS ds_part_name",
        "p_mfgr AS ds_manufacturer",
        "p_brand AS ds_brand",
        "p_type AS ds_part_type",
        "p_size AS qt_part_size",
        "p_container AS co_container",
        "p_retailprice AS vl_retail_price",
    )


def dim_date(vault: Tables) -> DataFrame:
    """Build the date dimension, with one row per distinct order, ship, commit or receipt date across all versions."""
    return build_calendar(extract_dates(vault))


def extract_dates(vault: Tables) -> DataFrame:
    """Return all dates from the order and line satellites as a single column."""
    line_dates = vault["sat_lineitem"].select(
        explode(array("l_shipdate", "l_commitdate", "l_receiptdate"))
    )
    return vault["sat_order"].select("o_orderdate").union(line_dates)


def build_calendar(dates: DataFrame) -> DataFrame:
    """Derive calendar attributes for each distinct non-null date in a single-column DataFrame."""
    distinct_dates = dates.toDF("day").where(isnotnull("day")).distinct()
    return distinct_dates.select(
        date_key("day").alias("id_date"),
        col("day").alias("dt_full_date"),
        year("day").alias("qt_year"),
        quarter("day").alias("qt_quarter"),
        month("day").alias("qt_month"),
        day("day").alias("qt_day"),
        monthname("day").alias("ds_month_name"),
        dayname("day").alias("ds_day_name"),
        (weekday("day") >= _SATURDAY).alias("fl_is_weekend"),
    )


def latest(rows: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded row for each key of a satellite or link."""
    return get_last_rows(rows, [key], ARRIVAL_ORDER)


def with_nation(
    vault: Tables, entity: str, key: str, nation_key: str, nations: DataFrame
) -> DataFrame:
    """Join a hub's keys to their current row in ``nations``.

    Links are insert-only, so the most recently inserted link is assumed to be the current relationship.
    """
    nation_links = latest(vault[f"lnk_{entity}_nation"], key).selectExpr(
        key, f"{nation_key} AS n_nationkey"
    )
    hub_with_nation_key = (
        vault[f"hub_{entity}"]
        .select(f"hk_{entity}", key)
        .join(nation_links, key, "left")
    )
    return lookup(hub_with_nation_key, nations, "n_nationkey")


def get_nation_names(vault: Tables) -> DataFrame:
    """Return each ``n_nationkey`` with its current name as ``ds_nation``."""
    return latest(vault["sat_nation"], "n_nationkey").selectExpr(
        "n_nationkey", "n_name AS ds_nation"
    )


def _with_geography(vault: Tables, entity: str, key: str, nation_key: str) -> DataFrame:
    """Enrich a hub's keys with nation and region names, joining nations to regions first."""
    regions = latest(vault["sat_region"], "r_regionkey").selectExpr(
        "r_regionkey", "r_name AS ds_region"
    )
    region_links = latest(vault["lnk_nation_region"], "n_nationkey").select(
        "n_nationkey", "n_regionkey"
    )
    nations = lookup(
        get_nation_names(vault).join(region_links, "n_nationkey", "left"),
        regions,
        {"n_regionkey": "r_regionkey"},
    )
    return with_nation(vault, entity, key, nation_key, nations)
