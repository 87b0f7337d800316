"""Reference SQL for tests, defining the expected streaming results once all input is processed."""

from dropvault.sources.sql import (
    LOAD_MONTH,
    REVENUE,
    current,
    hash_key,
    parsed_lines,
    vault_rows,
)
from dropvault.vault.sql import satellite

STREAM_LAND_ORDERS = f"""
SELECT file_name, load_id, if(count(reason) = 0, 'SUCCESS', 'FAILED') AS status,
    if(count(reason) = 0, count(line), 0) AS rows_loaded, count(reason) AS bad_lines,
    if(count(reason) = 0, sum(o_totalprice), NULL) AS total_price
FROM (SELECT DISTINCT file_name, load_id FROM csv_lines WHERE entity = 'orders')
LEFT JOIN {parsed_lines("orders")} USING (file_name, load_id) GROUP BY ALL
"""

STREAM_ORDER_HUB_AND_LINK = f"""
SELECT {hash_key("o_orderkey")} AS hk_order, {hash_key("link.o_custkey")} AS hk_customer,
    md5(o_orderkey || '||' || link.o_custkey) AS hk_order_customer, hub.load_dts AS hub_load_dts,
    link.load_dts AS link_load_dts
FROM {vault_rows("hub_order")} hub LEFT JOIN {vault_rows("lnk_order_customer")} link USING (o_orderkey)
"""

STREAM_SAT_SUPPLIER = satellite("supplier")

STREAM_CURRENT_OFFERS_UPSERT = f"""
SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, ps_comment, load_id, source_row, first_load_id
FROM {current("partsupp")}
NATURAL JOIN (SELECT ps_partkey, ps_suppkey, min(load_id) AS first_load_id FROM partsupp_drop GROUP BY ALL)
"""

STREAM_DAILY_REVENUE = f"""
SELECT o_orderdate, count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count, sum({REVENUE}) AS net_revenue
FROM {current("lineitem")} LEFT JOIN {current("orders")} ON o_orderkey = l_orderkey GROUP BY ALL
"""

STREAM_ORDER_LATENESS_MONITOR = f"""
SELECT load_id, date_diff('month', o_orderdate, {LOAD_MONTH})::INT AS months_late, count(*) AS row_count,
    count(*) - count(o_orderkey) AS null_key_rows, sum(o_totalprice) AS total_price
FROM orders_drop GROUP BY ALL
"""
