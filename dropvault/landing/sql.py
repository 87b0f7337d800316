"""Reference SQL that defines the expected results of the landing jobs in tests."""

from dropvault.sources.sql import (
    ENTITIES,
    MODEL,
    comparison_list,
    valid_deliveries,
    parsed_lines,
    union,
)

_LINEAGE_COLUMNS = "load_id, 'CSV:' || load_id AS record_source, file_name AS source_file, line_no - 1 AS source_row"

INGEST_DROP = f"""
SELECT entity, '202601' AS load_id, 'INGEST' AS layer, if(data_lines IS NULL, 'FAILED', 'SUCCESS') AS status,
    coalesce(data_lines, 0) AS rows_loaded, 0::BIGINT AS rows_rejected
FROM (SELECT unnest({ENTITIES}) AS entity)
LEFT JOIN (FROM {valid_deliveries()} WHERE load_id = '202601') USING (entity)
"""

INGEST_RESUME = f"""
SELECT entity, load_id, data_lines AS landed_rows FROM {valid_deliveries()}
QUALIFY data_lines > 0 AND (entity IN ('orders', 'lineitem') OR load_id = max(load_id) OVER (PARTITION BY entity))
"""

# The load timestamp depends on when the job runs, so these two queries omit it.
LANDED_CUSTOMERS = f"""
SELECT {", ".join(MODEL["customer"].columns)}, {_LINEAGE_COLUMNS} FROM {parsed_lines("customer")}
WHERE load_id = (SELECT max(load_id) FROM {valid_deliveries(["customer"])})
"""

LANDED_ORDERS = f"""
SELECT {", ".join(MODEL["orders"].columns)}, {_LINEAGE_COLUMNS} FROM {parsed_lines("orders")}
WHERE load_id IN (SELECT load_id FROM {valid_deliveries(["orders"])})
"""

LAND_LINEITEM_QUARANTINE = f"""
SELECT {", ".join(MODEL["lineitem"].columns)}, {_LINEAGE_COLUMNS} FROM {parsed_lines("lineitem")} WHERE reason IS NULL
"""

CSV_REJECT_REPORT = union(
    f"""SELECT file_name, line_no, entity, line, reason, column_name
    FROM {parsed_lines(entity.name)} WHERE reason IS NOT NULL"""
    for entity in MODEL.declared
)

CSV_HEADER_DRIFT = f"""
WITH declared(entity, names) AS (VALUES {", ".join(f"('{e.name}', {list(e.columns)})" for e in MODEL.declared)}),
headers AS (SELECT file_name, names, split(line, ',') AS found FROM csv_lines JOIN declared USING (entity)
    WHERE line_no = 1)
SELECT file_name, i::INT AS position, names[i] AS expected_name, found[i] AS found_name,
    (SELECT count(*) FROM csv_lines c WHERE c.file_name = h.file_name AND line_no > 1) AS data_lines
FROM (SELECT *, unnest(generate_series(1, greatest(len(names), len(found)))) AS i FROM headers) h
WHERE upper(expected_name) IS DISTINCT FROM upper(trim(found_name, ' "'))
"""

CSV_CHANGE_OR_NOISE = f"""
WITH last_lines AS (
    SELECT c_custkey, c_nationkey, load_id, line, {comparison_list(MODEL["customer"].attributes)} AS attributes
    FROM {parsed_lines("customer")} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey, load_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT c_custkey,
    CASE WHEN a.attributes IS DISTINCT FROM b.attributes THEN 'attributes'
         WHEN a.c_nationkey IS DISTINCT FROM b.c_nationkey THEN 'nation' ELSE 'noise' END AS change_kind,
    a.line AS old_line, b.line AS new_line
FROM last_lines a JOIN last_lines b USING (c_custkey)
WHERE a.load_id = '202511' AND b.load_id = '202512' AND a.line <> b.line
"""

AUDIT_SUMMARY = """
SELECT load_id, layer, status, count(*) AS attempts, sum(rows_loaded)::BIGINT AS total_rows_loaded
FROM load_audit GROUP BY ALL
"""

AUDIT_GATE = f"""
WITH outcomes AS (
    FROM load_audit WHERE layer = 'INGEST'
    QUALIFY row_number() OVER (PARTITION BY load_id, run_id, entity ORDER BY start_ts DESC, audit_id DESC) = 1),
lists AS (
    SELECT load_id, run_id, list(entity) AS tried,
        coalesce(string_agg(entity, ',' ORDER BY entity) FILTER (status <> 'SUCCESS'), '') AS failed
    FROM (SELECT DISTINCT load_id, run_id FROM load_audit) LEFT JOIN outcomes USING (load_id, run_id) GROUP BY ALL)
SELECT load_id, run_id,
    coalesce(array_to_string([e FOR e IN {sorted(ENTITIES)} IF NOT list_contains(tried, e)], ','), '') AS missing,
    failed, missing = '' AND failed = '' AS passed
FROM lists
"""
