"""Reference SQL for the expected results of the end-to-end jobs, used by the tests."""

from dropvault.quality.sql import VAULT_VIOLATIONS
from dropvault.sources.sql import (
    ENTITIES,
    LINE_KEY,
    LOAD_MONTH,
    MODEL,
    drops_from_csv,
    valid_deliveries,
    hash_key,
    hashdiff,
    parsed_lines,
    union,
    vault_rows,
    versions,
)
from dropvault.star import sql as star

MONTHLY_RUN = f"""
{drops_from_csv()},
faults AS MATERIALIZED (SELECT DISTINCT load_id, mended_in FROM ({VAULT_VIOLATIONS})),
runs AS MATERIALIZED (
    SELECT load_id AS run, CASE
        WHEN load_id NOT IN (FROM complete_loads) THEN 'INGEST_FAILED'
        WHEN EXISTS (FROM faults f WHERE f.load_id <= l.load_id AND coalesce(mended_in > l.load_id, true))
            THEN 'CHECK_FAILED'
        ELSE 'PUBLISHED' END AS status
    FROM (SELECT DISTINCT load_id FROM csv_lines) l)
SELECT run AS load_id, status,
    (SELECT count(DISTINCT c_custkey) FROM customer_drop c WHERE c.load_id <= run) AS customers,
    (SELECT count(*) FROM {versions("customer")} c WHERE c.load_id <= run) AS customer_versions,
    (SELECT count(DISTINCT o_orderkey) FROM orders_drop o WHERE o.load_id <= run) AS orders,
    (SELECT count(DISTINCT ({LINE_KEY})) FROM {star.LINE_VERSIONS} l WHERE l.load_id <= published) AS order_lines
FROM (SELECT *, max(run) FILTER (status = 'PUBLISHED') OVER (ORDER BY run) AS published FROM runs)
"""

CSV_TO_REVENUE_REPORT = f"{drops_from_csv()} {star.REVENUE_BY_NATION_MONTH}"

ONBOARD_DECLARED_ENTITY = f"""
{drops_from_csv(["depot"])}
SELECT {hash_key("d_site", "d_bin")} AS hk_depot, {hashdiff("depot")} AS hd_depot, d_capacity, d_rent, d_counted,
    {LOAD_MONTH} AS effective_from, file_name AS source_file, line_no - 1 AS source_row
FROM {versions("depot")}
"""

QUALITY_GATED_BUILD = f"""
WITH inputs(star_table, names) AS (VALUES
    ('dim_customer', ['sat_customer', 'lnk_customer_nation', 'sat_nation', 'lnk_nation_region', 'sat_region']),
    ('dim_supplier', ['sat_supplier', 'lnk_supplier_nation', 'sat_nation', 'lnk_nation_region', 'sat_region']),
    ('dim_part', ['sat_part']),
    ('dim_date', ['sat_order', 'sat_lineitem']),
    ('fct_order_line', ['sat_order', 'sat_lineitem', 'lnk_lineitem', 'lnk_order_customer'])),
failed AS (SELECT DISTINCT table_name AS name FROM ({VAULT_VIOLATIONS}) WHERE mended_in IS NULL)
SELECT star_table AS table_name, if(count(name) > 0, 'SKIPPED', 'BUILT') AS status,
    coalesce(string_agg(name, ',' ORDER BY name), '') AS failed_inputs
FROM inputs LEFT JOIN failed ON list_contains(names, name) GROUP BY ALL
"""

_TABLES = {table.name: vault_rows(table.name) for table in MODEL.vault_tables()} | {
    "dim_customer": star.DIM_CUSTOMER_SCD2,
    "dim_supplier": star.DIM_SUPPLIER,
    "dim_part": star.DIM_PART,
    "dim_date": star.DIM_DATE,
    "fct_order_line": star.FCT_ORDER_LINE_BUILD,
}

WAREHOUSE_FULL_REFRESH = f"""
WITH {", ".join(f"{name}_drop AS (FROM main.{name}_drop WHERE load_id = '202512')" for name in ENTITIES)}
{union(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})" for name, query in _TABLES.items())}
"""

WAREHOUSE_RESTART = f"""
SELECT load_id, sat_rows, count(id_order_line) AS fact_rows, sum(vl_net_revenue) AS net_revenue
FROM (SELECT load_id, load_dts, count(*) AS sat_rows FROM {versions("lineitem")} GROUP BY ALL)
LEFT JOIN ({star.FCT_ORDER_LINE_INCREMENTAL}) USING (load_dts) GROUP BY ALL
"""

INGEST_GATED_BUILD = f"""
{drops_from_csv()},
good AS MATERIALIZED (FROM {valid_deliveries()}),
entities(entity, load_type) AS (VALUES {", ".join(str((name, MODEL[name].load_type)) for name in ENTITIES)}),
requests AS (SELECT DISTINCT unnest([1, 2]) AS round_no, load_id FROM csv_lines UNION SELECT 3, '202512'),
steps AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY round_no, load_id) AS step FROM requests),
ingests AS (
    SELECT step AS ingested, entity, load_id AS landed FROM steps JOIN good USING (load_id) WHERE round_no <> 2),
holdings AS (
    SELECT step, round_no, load_id, e.entity,
        if(load_type = 'full', arg_max(landed, ingested) = load_id, bool_or(landed = load_id)) AS is_held
    FROM steps CROSS JOIN entities e LEFT JOIN ingests i ON i.entity = e.entity AND ingested <= step
    GROUP BY step, round_no, load_id, e.entity, load_type),
verdicts AS MATERIALIZED (
    SELECT step, round_no, load_id, string_agg(entity, ',' ORDER BY entity) FILTER (is_held IS NOT TRUE) AS lacking
    FROM holdings GROUP BY ALL),
stored AS (
    SELECT v.step AS held_at, a.load_id FROM verdicts v JOIN verdicts a ON a.lacking IS NULL AND a.step <= v.step
    QUALIFY a.step >= max(if(a.round_no > 1, a.step, 0)) OVER (PARTITION BY v.step))
SELECT round_no, load_id, if(lacking IS NULL, 'ACCEPTED', 'REFUSED') AS status, coalesce(lacking, '') AS missing,
    (SELECT count(DISTINCT c_custkey) FROM customer_drop JOIN stored USING (load_id) WHERE held_at = step) AS customers,
    (SELECT count(DISTINCT o_orderkey) FROM orders_drop JOIN stored USING (load_id) WHERE held_at = step) AS orders
FROM verdicts
"""

WAREHOUSE_SIGN_OFF = f"""
{drops_from_csv()},
good AS MATERIALIZED (FROM {valid_deliveries()}),
sent AS MATERIALIZED (
    SELECT DISTINCT o_orderkey, load_id, load_id > min(load_id) OVER (PARTITION BY o_orderkey) AS again
    FROM {parsed_lines("orders")} SEMI JOIN good USING (entity, load_id) WHERE o_orderkey IS NOT NULL),
history AS MATERIALIZED (
    SELECT c_custkey, load_id, row_number() OVER (PARTITION BY c_custkey ORDER BY load_id, source_row) AS number
    FROM {vault_rows("sat_customer")}),
runs AS (
    SELECT load_id AS run, if(load_id = '202512', 2, 1) AS times, count(entity) AS landed, sum(data_lines) AS lines
    FROM (SELECT DISTINCT load_id FROM csv_lines) LEFT JOIN good USING (load_id) GROUP BY ALL)
SELECT run AS load_id, times * landed AS successes, times * ({len(ENTITIES)} - landed) AS failures,
    times * coalesce(lines, 0)::BIGINT AS rows_loaded,
    (SELECT count(*) FROM sent s WHERE s.load_id = run AND again) AS overlapping_orders,
    (SELECT count(*) FROM {vault_rows("hub_customer")} h WHERE h.load_id = run) AS new_customers,
    (SELECT count(*) FROM {vault_rows("hub_order")} h WHERE h.load_id = run) AS new_orders,
    (SELECT count(*) FROM {vault_rows("hub_nation")} h WHERE h.load_id = run) AS new_nations,
    (SELECT count(*) FROM history h WHERE h.load_id = run) AS customer_versions,
    (SELECT count(DISTINCT c_custkey) FROM history h WHERE h.load_id = run AND number > 1) AS changed_customers
FROM runs
"""
