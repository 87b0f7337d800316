"""Reference SQL used by the tests to verify the exact (non-approximate) reports."""

from dropvault.sources.sql import (
    LINE_KEY,
    LOAD_MONTH,
    MODEL,
    REVENUE,
    current,
    last_rows_sql,
    all_not_null,
    normalized,
    snapshots,
)

DATED_LINES = f"""(
    SELECT l.*, o_custkey, o_orderdate, date_trunc('month', o_orderdate)::DATE AS order_month, {REVENUE} AS revenue
    FROM {current("lineitem")} l JOIN {current("orders")} ON o_orderkey = l_orderkey WHERE o_orderdate IS NOT NULL)"""

REVENUE_ROLLUP_GEOGRAPHY = f"""
SELECT CASE grouping(order_month, n_regionkey, c_nationkey)
        WHEN 0 THEN 'nation' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total' END AS level,
    order_month, n_regionkey AS region_key, c_nationkey AS nation_key, count(*) AS line_count,
    count(DISTINCT l_orderkey) AS order_count, count(DISTINCT o_custkey) AS customer_count, sum(revenue) AS net_revenue
FROM {DATED_LINES}
LEFT JOIN {current("customer")} ON c_custkey = o_custkey
LEFT JOIN {current("nation")} ON n_nationkey = c_nationkey
GROUP BY ROLLUP (order_month, n_regionkey, c_nationkey) HAVING count(*) > 0
"""

REVENUE_BY_SEGMENT_THEN_AND_NOW = f"""
SELECT {normalized("past.c_mktsegment")} AS segment_then, {normalized("today.c_mktsegment")} AS segment_now,
    count(*) AS line_count, sum(revenue) AS net_revenue
FROM {DATED_LINES}
ASOF LEFT JOIN (SELECT *, {LOAD_MONTH} AS since FROM {snapshots("customer")}) past
    ON past.c_custkey = o_custkey AND o_orderdate >= since
LEFT JOIN {current("customer")} today ON today.c_custkey = o_custkey GROUP BY ALL
"""

TOP_CUSTOMERS_PER_NATION = f"""
SELECT c_nationkey,
    (row_number() OVER (PARTITION BY c_nationkey ORDER BY net_revenue DESC, c_custkey))::INT AS position,
    c_custkey, net_revenue, net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY c_nationkey), 0) AS revenue_share
FROM (SELECT c_nationkey, c_custkey, sum(coalesce({REVENUE}, 0)) AS net_revenue FROM {current("lineitem")}
      JOIN {current("orders")} ON o_orderkey = l_orderkey JOIN {current("customer")} ON c_custkey = o_custkey
          GROUP BY ALL)
QUALIFY position <= 10
"""

TRADE_FLOWS_BETWEEN_NATIONS = f"""
SELECT s_nationkey AS supplier_nation, c_nationkey AS customer_nation,
    date_trunc('month', l_shipdate)::DATE AS ship_month,
    count(*) AS line_count, sum(l_quantity) AS quantity, sum({REVENUE}) AS net_revenue
FROM {current("lineitem")}
LEFT JOIN {current("supplier")} ON s_suppkey = l_suppkey
LEFT JOIN {current("orders")} ON o_orderkey = l_orderkey
LEFT JOIN {current("customer")} ON c_custkey = o_custkey GROUP BY ALL
"""

ORDER_LIFECYCLE = f"""
SELECT o_orderkey, first_load_id, o_orderdate, {normalized("o_orderstatus")} AS current_status, finished_load_id,
    count(l_orderkey) AS line_count, count(l_orderkey) - count(l_receiptdate) AS unreceived_lines,
    min(l_shipdate) AS first_shipdate, max(l_receiptdate) AS last_receiptdate,
    max(l_receiptdate - o_orderdate)::INT AS days_to_last_receipt
FROM {current("orders")}
JOIN (SELECT o_orderkey, min(load_id) AS first_load_id,
          min(load_id) FILTER ({normalized("o_orderstatus")} = 'F') AS finished_load_id
      FROM orders_drop GROUP BY ALL) USING (o_orderkey)
LEFT JOIN {current("lineitem")} ON l_orderkey = o_orderkey GROUP BY ALL
"""

UNSHIPPED_BACKLOG_BY_DAY = f"""
WITH lines AS MATERIALIZED (FROM {DATED_LINES} WHERE coalesce(l_shipdate >= o_orderdate, true))
SELECT calendar_day, count(*) FILTER (o_orderdate = calendar_day) AS opened,
    count(*) FILTER (l_shipdate = calendar_day) AS closed,
    count(*) FILTER (coalesce(l_shipdate > calendar_day, true)) AS open_lines,
    coalesce(sum(revenue) FILTER (coalesce(l_shipdate > calendar_day, true)), 0) AS open_value
FROM (SELECT DISTINCT unnest([o_orderdate, l_shipdate]) AS calendar_day FROM lines)
JOIN lines ON o_orderdate <= calendar_day GROUP BY calendar_day
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey))::DATE AS cohort_month
    FROM {current("orders")} WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT o_custkey) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, o_orderdate)::INT AS months_since,
    count(DISTINCT o_custkey) AS active_customers, count(*) AS order_count, cohort_size,
    active_customers / cohort_size AS retention
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

SUPPLIER_DELIVERY_PERFORMANCE = f"""
SELECT l_suppkey, order_month, count(*) AS line_count, count(delay) AS timed_lines,
    count(*) FILTER (delay > 0) AS late_lines, avg(delay) AS mean_delay,
    list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10]::INT AS p90_delay,
    count(*) FILTER ({normalized("l_returnflag")} = 'R') AS returned_lines
FROM (SELECT *, l_receiptdate - l_commitdate AS delay FROM {DATED_LINES}) GROUP BY ALL
"""

STOCK_VALUE_BY_LOAD = f"""
SELECT *, stock_value - lag(stock_value) OVER (PARTITION BY ps_suppkey ORDER BY load_id) AS value_change
FROM (SELECT ps_suppkey, load_id, count(*) AS offers, count(*) FILTER (ps_availqty = 0) AS sold_out,
          sum(coalesce(ps_availqty * ps_supplycost, 0)) AS stock_value
      FROM {snapshots("partsupp")} GROUP BY ALL)
"""

MARGIN_BY_BRAND = f"""
WITH costed AS (
    SELECT {normalized("p_brand")} AS brand, {REVENUE} AS earned, l_quantity::DECIMAL(20,2) * ps_supplycost AS paid
    FROM {current("lineitem")} l
    LEFT JOIN {current("part")} ON p_partkey = l_partkey
    LEFT JOIN partsupp_drop ps ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey AND ps.load_id <= l.load_id
    QUALIFY row_number() OVER (PARTITION BY {LINE_KEY} ORDER BY ps.load_id DESC, ps.source_row DESC) = 1)
SELECT brand, count(*) AS line_count, count(earned - paid) AS costed_lines,
    coalesce(sum(earned) FILTER (paid IS NOT NULL), 0) AS net_revenue,
    coalesce(sum(paid) FILTER (earned IS NOT NULL), 0) AS cost, coalesce(sum(earned - paid), 0) AS margin
FROM costed GROUP BY ALL
"""

CATALOGUE_ABC_CLASSES = f"""
SELECT l_partkey, net_revenue, row_number() OVER best_first AS position, sum(net_revenue)
    OVER best_first AS cumulative_revenue,
    CASE WHEN (cumulative_revenue - net_revenue) * 5 < sum(net_revenue) OVER () * 4 THEN 'A'
         WHEN (cumulative_revenue - net_revenue) * 20 < sum(net_revenue) OVER () * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT l_partkey, sum({REVENUE}) AS net_revenue FROM {current("lineitem")} GROUP BY ALL) WHERE net_revenue > 0
WINDOW best_first AS (ORDER BY net_revenue DESC, l_partkey)
"""

ARTICLES_BOUGHT_TOGETHER = f"""
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY l_partkey) AS orders
    FROM (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem_drop WHERE {all_not_null(MODEL["lineitem"].key)}))
SELECT a.l_partkey AS partkey_a, b.l_partkey AS partkey_b, count(*) AS together, a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT l_orderkey) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY partkey_a, partkey_b, orders_a, orders_b HAVING count(*) >= 3
"""

REVENUE_RESTATEMENTS = f"""
WITH loads AS (
    SELECT load_id AS run, lead(load_id) OVER (ORDER BY load_id) AS next_run
    FROM (SELECT load_id FROM orders_drop UNION SELECT load_id FROM lineitem_drop)),
orders AS {last_rows_sql("orders_drop JOIN loads ON load_id <= run", ["run", "o_orderkey"])},
lines AS {last_rows_sql("lineitem_drop JOIN loads ON load_id <= run", ["run", *MODEL["lineitem"].key])},
states AS (
    SELECT l.run, l.next_run, [{LINE_KEY}] AS line, date_trunc('month', o_orderdate)::DATE AS order_month,
        coalesce({REVENUE}, 0) AS revenue
    FROM lines l LEFT JOIN orders o ON o.run = l.run AND o_orderkey = l_orderkey),
steps AS (
    SELECT b.run, a.order_month AS old_month, b.order_month AS new_month, a.revenue AS was, b.revenue AS became,
        old_month IS NOT DISTINCT FROM new_month AS stays
    FROM states b LEFT JOIN states a ON a.next_run = b.run AND a.line = b.line),
sides AS (
    SELECT *, true AS is_new, new_month AS order_month FROM steps
    UNION ALL SELECT *, false, old_month FROM steps WHERE was IS NOT NULL)
SELECT run AS load_id, order_month, sum(if(is_new, 0, was)) AS opening_revenue,
    sum(if(was IS NULL, became, 0)) AS added,
    sum(if(is_new AND stays AND was IS NOT NULL, became - was, 0)) AS corrected,
    sum(if(is_new AND NOT stays AND was IS NOT NULL, became, 0)) AS moved_in,
    sum(if(is_new OR stays, 0, was)) AS moved_out, sum(if(is_new, became, 0)) AS closing_revenue
FROM sides GROUP BY ALL
"""
