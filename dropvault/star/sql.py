"""Reference SQL defining the expected results of the star schema jobs in tests."""

from dropvault.sources.sql import (
    LINE_KEY,
    MODEL,
    REVENUE,
    current,
    hash_key,
    last_rows_sql,
    latest_versions_sql,
    all_not_null,
    vault_rows,
    versions,
)

LINE_VERSIONS = (
    f"(FROM {versions('lineitem')} WHERE {all_not_null(MODEL['lineitem'].key)})"
)


def _geography_sql(entity: str, key: str, nation_key: str) -> str:
    return f"""(
        SELECT {key}, n.n_name AS ds_nation, r_name AS ds_region
            FROM {last_rows_sql(vault_rows(f"lnk_{entity}_nation"), [key])}
        LEFT JOIN {latest_versions_sql("nation")} n ON n.n_nationkey = {nation_key}
        LEFT JOIN {last_rows_sql(vault_rows("lnk_nation_region"), ["n_nationkey"])} link ON link.n_nationkey = {nation_key}
        LEFT JOIN {latest_versions_sql("region")} ON r_regionkey = link.n_regionkey)"""


DIM_CUSTOMER_SCD2 = f"""
SELECT {hash_key("c_custkey")} AS id_customer, (row_number() OVER history)::INT AS qt_version, c_custkey AS co_customer,
    c_name AS ds_customer_name, c_address AS ds_customer_address, c_phone AS co_customer_phone,
    c_acctbal AS vl_account_balance, c_mktsegment AS co_market_segment, ds_nation, ds_region,
    load_dts AS dt_valid_from, lead(load_dts) OVER history AS dt_valid_to, dt_valid_to IS NULL AS fl_is_current
FROM {versions("customer", by_hashdiff=True)}
LEFT JOIN {_geography_sql("customer", "c_custkey", "c_nationkey")} USING (c_custkey)
WINDOW history AS (PARTITION BY c_custkey ORDER BY load_id, source_row)
"""

DIM_SUPPLIER = f"""
SELECT {hash_key("s_suppkey")} AS id_supplier, s_suppkey AS co_supplier, s_name AS ds_supplier_name,
    s_address AS ds_supplier_address, s_phone AS co_supplier_phone, s_acctbal AS vl_account_balance, ds_nation,
    ds_region
FROM {latest_versions_sql("supplier")} LEFT JOIN {_geography_sql("supplier", "s_suppkey", "s_nationkey")} USING (s_suppkey)
"""

DIM_PART = f"""
SELECT {hash_key("p_partkey")} AS id_part, p_partkey AS co_part, p_name AS ds_part_name, p_mfgr AS ds_manufacturer,
    p_brand AS ds_brand, p_type AS ds_part_type, p_size AS qt_part_size, p_container AS co_container,
    p_retailprice AS vl_retail_price
FROM {latest_versions_sql("part")}
"""

DIM_DATE = f"""
SELECT strftime(d, '%Y%m%d')::INT AS id_date, d AS dt_full_date, year(d)::INT AS qt_year, quarter(d)::INT AS qt_quarter,
    month(d)::INT AS qt_month, day(d)::INT AS qt_day, strftime(d, '%b') AS ds_month_name,
    strftime(d, '%a') AS ds_day_name,
    ds_day_name IN ('Sat', 'Sun') AS fl_is_weekend
FROM (SELECT o_orderdate AS d FROM orders_drop WHERE o_orderkey IS NOT NULL
      UNION SELECT unnest([l_shipdate, l_commitdate, l_receiptdate]) FROM lineitem_drop
          WHERE coalesce({LINE_KEY}) IS NOT NULL)
WHERE d IS NOT NULL
"""

FCT_ORDER_LINE_BUILD = f"""
SELECT {hash_key(*MODEL["lineitem"].key)} AS id_order_line, {hash_key("link.o_custkey")} AS fk_customer,
    {hash_key("l_suppkey")} AS fk_supplier, {hash_key("l_partkey")} AS fk_part,
    strftime(o.o_orderdate, '%Y%m%d')::INT AS fk_order_date, strftime(l_shipdate, '%Y%m%d')::INT AS fk_ship_date,
    o.o_orderkey AS co_order, l_linenumber AS qt_line_number, o.o_orderstatus AS co_order_status,
    o.o_orderpriority AS co_order_priority, l_quantity AS qt_quantity, l_extendedprice AS vl_extended_price,
    l_discount AS vl_discount, l_tax AS vl_tax, {REVENUE}::DECIMAL(19,4) AS vl_net_revenue,
    ({REVENUE} * (1 + l_tax))::DECIMAL(26,6) AS vl_charge, l_returnflag AS co_return_flag,
    l_linestatus AS co_line_status, l.load_dts
FROM {LINE_VERSIONS} l
LEFT JOIN {vault_rows("lnk_order_customer")} link ON link.o_orderkey = l_orderkey
LEFT JOIN {latest_versions_sql("orders")} o ON o.o_orderkey = l_orderkey
"""

FCT_ORDER_LINE_INCREMENTAL = f"""
WITH seen AS (
    SELECT l.*, o_orderkey, o_orderstatus, o_orderpriority, o_orderdate
    FROM {LINE_VERSIONS} l LEFT JOIN {versions("orders")} o ON o_orderkey = l_orderkey AND o.load_id <= l.load_id
    QUALIFY row_number() OVER (PARTITION BY l.load_id, l.source_row ORDER BY o.load_id DESC, o.source_row DESC) = 1)
SELECT {hash_key(*MODEL["lineitem"].key)} AS id_order_line, {hash_key("o_custkey")} AS fk_customer,
    seen.o_orderkey AS co_order, seen.o_orderstatus AS co_order_status, seen.o_orderpriority AS co_order_priority,
    strftime(seen.o_orderdate, '%Y%m%d')::INT AS fk_order_date, {REVENUE}::DECIMAL(19,4) AS vl_net_revenue,
    seen.load_dts
FROM seen LEFT
    JOIN {vault_rows("lnk_order_customer")} link ON link.o_orderkey = l_orderkey AND link.load_id <= seen.load_id
"""

FCT_ORDER_LINE_UPSERT = f"""
SELECT {LINE_KEY}, o_custkey, o_orderstatus, o_orderdate, l_quantity, {REVENUE}::DECIMAL(19,4) AS vl_net_revenue,
    ({REVENUE} * (1 + l_tax))::DECIMAL(26,6) AS vl_charge, l.load_id AS line_load_id, o.load_id AS order_load_id
FROM {current("lineitem")} l LEFT JOIN {current("orders")} o ON o_orderkey = l_orderkey
"""

REVENUE_BY_NATION_MONTH = f"""
SELECT ds_nation, fk_order_date // 10000 AS qt_year, fk_order_date // 100 % 100 AS qt_month,
    count(DISTINCT id_order_line) AS qt_order_lines, sum(vl_net_revenue) AS vl_total_net_revenue
FROM ({FCT_ORDER_LINE_BUILD}) JOIN ({DIM_CUSTOMER_SCD2}) ON id_customer = fk_customer AND fl_is_current
WHERE fk_order_date IS NOT NULL GROUP BY ALL
"""

_LINE_AND_ORDER_COLUMNS = """id_order_line, fk_customer, co_order, co_order_status, co_order_priority, fk_order_date,
    vl_net_revenue, load_dts"""

FCT_ORDER_LINE_REBUILD = f"""
SELECT {_LINE_AND_ORDER_COLUMNS}, count(*) FILTER (NOT rebuilt) AS rows_before, count(*) FILTER (rebuilt) AS rows_after
FROM (SELECT {_LINE_AND_ORDER_COLUMNS}, false AS rebuilt FROM ({FCT_ORDER_LINE_INCREMENTAL})
    UNION ALL SELECT {_LINE_AND_ORDER_COLUMNS}, true FROM ({FCT_ORDER_LINE_BUILD}))
GROUP BY ALL HAVING rows_before <> rows_after
"""
