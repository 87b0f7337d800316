"""Reference SQL that defines the expected results of the quality and verification jobs in tests."""

from dropvault.model import VaultTable
from dropvault.sources.sql import (
    ENTITIES,
    LINE_KEY,
    MODEL,
    REVENUE,
    comparison_list,
    current,
    hash_key,
    hashdiff,
    key_text,
    all_not_null,
    union,
    vault_rows,
    versions,
)
from dropvault.star.sql import (
    FCT_ORDER_LINE_BUILD,
    FCT_ORDER_LINE_INCREMENTAL,
    LINE_VERSIONS,
)

# Maps each foreign key column to its (child entity, parent entity).
REFERENCES = {
    "n_regionkey": ("nation", "region"),
    "c_nationkey": ("customer", "nation"),
    "s_nationkey": ("supplier", "nation"),
    "o_custkey": ("orders", "customer"),
    "ps_partkey": ("partsupp", "part"),
    "ps_suppkey": ("partsupp", "supplier"),
    "l_orderkey": ("lineitem", "orders"),
    "l_partkey": ("lineitem", "part"),
    "l_suppkey": ("lineitem", "supplier"),
}


def _check_labels_sql(table: str, check: str, column: str) -> str:
    return (
        f"'{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name"
    )


def _orphans_sql(column: str, entity: str, parent: str) -> str:
    link, (key,) = MODEL.vault_tables([entity], "link")[0].name, MODEL[parent].key
    return f"""
        SELECT {_check_labels_sql(link, "relationships", MODEL[parent].hash_key)}, {hash_key(column)} AS value, NULL AS load_dts,
            load_id, (SELECT min(p.load_id) FROM {parent}_drop p WHERE p.{key} = link.{column}) AS mended_in
        FROM {vault_rows(link)} link"""


def _satellite_violations_sql(name: str) -> str:
    entity = MODEL[name]
    satellite = f"sat_{entity.subject}"
    value = hash_key(*entity.key)
    return f"""
        SELECT {_check_labels_sql(satellite, "relationships", entity.hash_key)}, {value} AS value, NULL, load_id, NULL
        FROM {versions(name)} WHERE NOT ({all_not_null(entity.key)})
        UNION ALL
        SELECT {_check_labels_sql(satellite, "unique_per_load", entity.hash_key)}, {value} AS value, load_dts, load_id, NULL
        FROM {versions(name)} QUALIFY count(*) OVER (PARTITION BY value, load_id) > 1"""


def _get_table_checks(table: VaultTable) -> list[tuple[str, str, str]]:
    if table.kind == "satellite":
        return [
            (table.name, check, table.hash_key)
            for check in ("relationships", "unique_per_load")
        ]
    parent_checks = [
        (table.name, check, column)
        for check in ("not_null", "relationships")
        for column in table.parents
    ]
    return [
        (table.name, "unique", table.hash_key),
        (table.name, "not_null", table.hash_key),
        *parent_checks,
    ]


# Vault rows that violate a check, starting at their own load and resolved in load ``mended_in``, if any.
VAULT_VIOLATIONS = union(
    [
        *(
            _orphans_sql(column, *entity_pair)
            for column, entity_pair in REFERENCES.items()
        ),
        *map(_satellite_violations_sql, ENTITIES),
    ]
)

_VAULT_CHECKS = [
    check for table in MODEL.vault_tables() for check in _get_table_checks(table)
]

DQ_VAULT_CHECKS = f"""
SELECT table_name, check_name, column_name,
    if(check_name = 'unique_per_load', count(DISTINCT value || load_id), count(value)) AS violations
FROM (VALUES {", ".join(map(str, _VAULT_CHECKS))}) checks(table_name, check_name, column_name)
NATURAL LEFT JOIN (FROM ({VAULT_VIOLATIONS}) WHERE mended_in IS NULL) GROUP BY table_name, check_name, column_name
"""

DQ_VAULT_OFFENDERS = f"""
SELECT table_name, check_name, column_name, value, load_dts, count(*) AS row_count
FROM ({VAULT_VIOLATIONS}) WHERE mended_in IS NULL GROUP BY ALL
"""

DQ_STAR_CHECKS = f"""
WITH fact AS MATERIALIZED ({FCT_ORDER_LINE_BUILD})
SELECT 'not_null' AS check_name,
    unnest(['id_customer', 'id_supplier', 'id_part', 'id_date', 'id_order_line']) AS column_name,
    0::BIGINT AS violations
UNION ALL SELECT 'unique', unnest(['id_supplier', 'id_part', 'id_date']), 0
UNION ALL SELECT 'unique', 'id_order_line', count(*)
    FROM (SELECT 1 FROM fact GROUP BY id_order_line HAVING count(*) > 1)
UNION ALL SELECT 'relationships', unnest(['fk_order_date', 'fk_ship_date']), 0
UNION ALL """ + union(
    f"""SELECT 'relationships', 'fk_{name}', count(fk_{name})
    FROM fact ANTI JOIN {name}_drop ON fk_{name} = {hash_key(*MODEL[name].key)}"""
    for name in ("customer", "supplier", "part")
)

DQ_DROP_KEYS = union(
    f"""SELECT '{entity.name}' AS entity, load_id, sum(n)::BIGINT AS total_rows,
        sum(if(whole, 0, n))::BIGINT AS null_key_rows,
        count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND n > 1) AS repeated_keys,
        count(*) FILTER (whole AND contents > 1) AS contradicting_keys
    FROM (SELECT load_id, {", ".join(entity.key)}, {all_not_null(entity.key)} AS whole, count(*) AS n,
              count(DISTINCT {comparison_list(entity.columns)}) AS contents FROM {entity.name}_drop GROUP BY ALL)
    GROUP BY ALL""" for entity in MODEL.entities()
)

DQ_SATELLITE_CLASHES = union(
    f"""SELECT 'sat_{MODEL[name].subject}' AS sat_name, {key_text(MODEL[name].key)} AS business_key, load_id,
        count(*) AS versions, min(source_row) AS first_row, max(source_row) AS last_row
    FROM {versions(name)} GROUP BY ALL HAVING count(*) > 1"""
    for name in ("customer", "partsupp", "orders", "lineitem")
)

DQ_LATE_AND_MISSING_PARENTS = union(
    f"""SELECT '{column}' AS column_name, {column} AS parent_key, count(*) AS early_rows, min(load_id) AS first_load_id,
        arrived_load_id
    FROM {entity}_drop LEFT JOIN (
        SELECT {MODEL[parent].key[0]} AS known_key, min(load_id) AS arrived_load_id FROM {parent}_drop GROUP BY ALL
    ) ON known_key = {column}
    WHERE {column} IS NOT NULL AND (arrived_load_id IS NULL OR arrived_load_id > load_id) GROUP BY ALL"""
    for column, (entity, parent) in REFERENCES.items()
)

DQ_ORDER_TOTAL_RECONCILIATION = f"""
SELECT order_key,
    CASE WHEN o_orderkey IS NULL THEN 'NO_HEADER' WHEN line_count = 0 THEN 'NO_LINES'
         WHEN o_totalprice IS NULL OR priced < line_count THEN 'INCOMPLETE'
         WHEN abs(o_totalprice - line_total) > 0.01 THEN 'MISMATCH' END AS finding,
    o_totalprice, line_count, line_total
FROM (SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_orderkey, o_totalprice, count(l_orderkey) AS line_count,
          count({REVENUE} * l_tax) AS priced, sum({REVENUE} * (1 + l_tax)) AS line_total
      FROM {current("orders")} FULL JOIN {current("lineitem")} ON o_orderkey = l_orderkey GROUP BY ALL)
WHERE finding IS NOT NULL
"""

LANDING_COLUMN_PROFILE = union(
    f"""SELECT '{column}' AS column_name, load_id, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
        count(DISTINCT {column}) AS distinct_values,
        {f"max(length({column}))" if data_type == "string" else "NULL"}::INT AS max_length
    FROM {name}_drop GROUP BY load_id"""
    for name in ("orders", "lineitem")
    for column, data_type in MODEL[name].columns.items()
)

VERIFY_LOAD_REPORT = f"""
WITH c AS (SELECT c_custkey, count(*) AS n, count(*) FILTER (load_id = '202601') AS new
           FROM {versions("customer")} WHERE load_id <= '202601' GROUP BY ALL),
o AS (SELECT o_orderkey, min(load_id) AS first, max(load_id) AS last
      FROM orders_drop WHERE o_orderkey IS NOT NULL AND load_id <= '202601' GROUP BY ALL),
n AS (FROM {versions("nation")} WHERE load_id <= '202601')
SELECT count(*) AS customers, count(*) FILTER (new = n) AS new_customers,
    coalesce(sum(new), 0)::BIGINT AS new_customer_versions, count(*) FILTER (n > 1) AS multi_version_customers,
    (SELECT count(*) FROM o) AS orders,
    (SELECT count(*) FROM o WHERE first < '202601' AND last = '202601') AS overlapping_orders,
    (SELECT count(DISTINCT n_nationkey) FROM n) AS nations,
    (SELECT n_nationkey FROM n ORDER BY load_id DESC, source_row DESC LIMIT 1) AS newest_nation_key,
    (SELECT n_name FROM n ORDER BY load_id DESC, source_row DESC LIMIT 1) AS newest_nation_name
FROM c
"""

VERIFY_MULTI_VERSION_CUSTOMERS = f"""
SELECT c_custkey, count(*) AS versions, min(load_dts) AS first_load_dts, max(load_dts) AS last_load_dts
FROM {versions("customer")} GROUP BY ALL HAVING count(*) > 1
"""

VERIFY_CHANGED_CUSTOMERS = f"""
SELECT c_custkey, load_id, source_row, load_dts, {", ".join(MODEL["customer"].attributes)}
FROM {versions("customer")} WHERE load_id <= '202601' WINDOW customer AS (PARTITION BY c_custkey)
QUALIFY min(load_id) OVER customer < '202601' AND max(load_id) OVER customer = '202601'
"""

VERIFY_SCD2_FLAGS = f"""
SELECT c_custkey AS co_customer, versions, 1::BIGINT AS current_versions, last_load_dts AS current_since,
    true AS is_unbroken
FROM ({VERIFY_MULTI_VERSION_CUSTOMERS})
"""

VERIFY_ORDER_OVERLAP = """
WITH loads AS (SELECT DISTINCT load_id FROM orders_drop),
pairs AS (SELECT a.load_id AS earlier_load_id, b.load_id AS later_load_id, o_orderkey
          FROM orders_drop a JOIN orders_drop b USING (o_orderkey))
SELECT earlier_load_id, later_load_id, count(DISTINCT o_orderkey) AS shared_keys, count(o_orderkey) AS row_pairs
FROM (SELECT a.load_id AS earlier_load_id, b.load_id AS later_load_id FROM loads a
    JOIN loads b ON a.load_id < b.load_id)
NATURAL LEFT JOIN pairs GROUP BY ALL
"""

VERIFY_FACT_DRIFT = f"""
SELECT l_suppkey, count(*) AS repeated_lines, sum(fact_rows - 1)::BIGINT AS extra_rows,
    sum(in_fact) AS fact_revenue, sum(in_last_version) AS current_revenue
FROM (SELECT {LINE_KEY}, count(*) AS fact_rows, sum(coalesce({REVENUE}, 0)) AS in_fact,
          last(coalesce({REVENUE}, 0) ORDER BY l.load_id, l.source_row) AS in_last_version
      FROM {LINE_VERSIONS} l LEFT JOIN {vault_rows("lnk_order_customer")} ON o_orderkey = l_orderkey GROUP BY ALL)
WHERE fact_rows > 1 GROUP BY ALL
"""

VERIFY_STALE_FACT_ROWS = f"""
WITH rebuilt AS (
    SELECT id_order_line, co_order, co_order_status, co_order_priority, fk_order_date,
        count(DISTINCT fk_customer) AS customers
    FROM ({FCT_ORDER_LINE_BUILD}) GROUP BY ALL),
appended AS (
    SELECT *, count(DISTINCT fk_customer) OVER (PARTITION BY id_order_line, load_dts) AS customers
    FROM ({FCT_ORDER_LINE_INCREMENTAL}))
SELECT load_dts, count(*) AS fact_rows,
    count(*) FILTER (a.co_order IS NULL AND b.co_order IS NOT NULL) AS rows_before_their_order,
    count(a.co_order) FILTER (a.co_order_status IS DISTINCT FROM b.co_order_status) AS rows_with_old_status,
    count(a.co_order) FILTER (a.co_order_priority IS DISTINCT FROM b.co_order_priority) AS rows_with_old_priority,
    count(a.co_order) FILTER (a.fk_order_date IS DISTINCT FROM b.fk_order_date) AS rows_with_old_date,
    count(a.co_order) FILTER (a.customers <> b.customers) AS rows_with_old_customers,
    coalesce(sum(vl_net_revenue) FILTER (a.fk_order_date IS DISTINCT FROM b.fk_order_date), 0) AS misdated_revenue
FROM appended a JOIN rebuilt b USING (id_order_line) GROUP BY ALL
"""


def _reconciliation_sql(name: str, phase: str, loaded_predicate: str) -> str:
    entity = MODEL[name]
    link_columns = list(dict.fromkeys([*entity.key, *entity.reference_columns]))

    def is_missing(*columns: str) -> str:
        return (
            f"NOT bool_or({loaded_predicate}) OVER (PARTITION BY {', '.join(columns)})"
        )

    return f"""SELECT '{phase}' AS phase, '{name}' AS entity, load_id, count(*) AS landed_rows,
        count(*) FILTER (NOT keyed) AS keyless_rows, count(*) FILTER (keyed AND NOT linkable) AS unlinkable_rows,
        count(*) FILTER (keyed AND no_key AND {bool(entity.hub)}) AS missing_keys,
        count(*) FILTER (linkable AND no_link AND {bool(entity.references)}) AS missing_links,
        count(*) FILTER (keyed AND no_version) AS missing_attributes,
        missing_keys + missing_links + missing_attributes = 0 AS reconciled
    FROM (SELECT load_id, {hash_key(*entity.key)} IS NOT NULL AS keyed, {all_not_null(link_columns)} AS linkable,
            {is_missing(*entity.key)} AS no_key, {is_missing(*link_columns)} AS no_link,
            {is_missing(*entity.key, hashdiff(name))} AS no_version
        FROM {name}_drop)
    GROUP BY load_id"""


VAULT_RECONCILIATION = union(
    _reconciliation_sql(name, *phase)
    for name in ENTITIES
    for phase in (("BEFORE", "load_id < '202601'"), ("AFTER", "true"))
)
