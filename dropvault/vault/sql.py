"""Reference SQL that gives the tests the expected results of the staging and vault jobs."""

from dropvault.sources.sql import (
    ENTITIES,
    LOAD_MONTH,
    MODEL,
    comparison_list,
    current,
    first_rows_sql,
    hash_key,
    hashdiff,
    normalized,
    snapshots,
    union,
    vault_rows,
    versions,
)

_LOAD_METADATA_COLUMNS = (
    f"{LOAD_MONTH} AS effective_from, load_dts, record_source, source_row"
)
_VAULT_TABLE_NAMES = [table.name for table in MODEL.vault_tables()]
_LINE_HASHES = f"""{hash_key(*MODEL["lineitem"].key)} AS hk_lineitem, {hash_key("l_orderkey")} AS hk_order,
    {hash_key("l_partkey")} AS hk_part, {hash_key("l_suppkey")} AS hk_supplier"""
_BINARY_LINKS = {
    "nation": ("lnk_nation_region", "n_nationkey", "n_regionkey"),
    "customer": ("lnk_customer_nation", "c_custkey", "c_nationkey"),
    "supplier": ("lnk_supplier_nation", "s_suppkey", "s_nationkey"),
    "orders": ("lnk_order_customer", "o_orderkey", "o_custkey"),
    "partsupp": ("lnk_part_supplier", "ps_partkey", "ps_suppkey"),
}


def satellite(name: str) -> str:
    """Return the SQL for an entity's satellite after all loads."""
    entity = MODEL[name]
    return f"""SELECT {hash_key(*entity.key)} AS {entity.hash_key}, {hashdiff(name)} AS {entity.hashdiff},
        {", ".join(entity.attributes)}, {_LOAD_METADATA_COLUMNS} FROM {versions(name)}"""


STAGE_CUSTOMER = f"""
SELECT *, {LOAD_MONTH} AS effective_from, {hash_key("c_custkey")} AS hk_customer,
    {hash_key("c_custkey", "c_nationkey")} AS hk_customer_nation, {hash_key("c_nationkey")} AS hk_nation,
    {hashdiff("customer")} AS hd_customer
FROM customer_drop WHERE load_id = '202601'
"""

STAGE_LINEITEM = f"""
SELECT source_row, l_linenumber, {LOAD_MONTH} AS effective_from, {_LINE_HASHES}, {hashdiff("lineitem")} AS hd_lineitem
FROM lineitem_drop WHERE load_id = '202601'
"""

STAGE_ALL_ENTITIES = union(
    f"""SELECT '{name}' AS entity, source_row, {hash_key(*MODEL[name].key)} AS hash_key,
        {hash_key(*_BINARY_LINKS[name][1:]) if name in _BINARY_LINKS and MODEL[name].hub else "NULL::VARCHAR"} AS link_key,
        {hashdiff(name)} AS hashdiff
    FROM {name}_drop WHERE load_id = '202601'""" for name in ENTITIES
)

HUBS_LOAD = union(
    f"""SELECT '{hub.name}' AS hub_name, {hash_key(*hub.entity.key)} AS hash_key, {hub.entity.key[0]} AS business_key,
        load_dts, record_source FROM {vault_rows(hub.name)}"""
    for hub in MODEL.vault_tables(kind="hub")
)

LINKS_LOAD = union(
    f"""SELECT '{link}' AS link_name, {hash_key(first, second)} AS hash_key, {hash_key(first)} AS first_key,
        {hash_key(second)} AS second_key, load_dts, record_source FROM {first_rows_sql(f"{name}_drop", [first, second])}"""
    for name, (link, first, second) in _BINARY_LINKS.items()
)

LINK_LINEITEM_INCREMENT = f"""
SELECT {_LINE_HASHES}, l_linenumber, load_dts, record_source FROM {vault_rows("lnk_lineitem")} WHERE load_id = '202601'
"""

SAT_CUSTOMER_HISTORY = satellite("customer")
SAT_ORDER_HISTORY = satellite("orders")
SAT_LINEITEM_HISTORY = satellite("lineitem")
SAT_PART_SUPPLIER_INCREMENT = satellite("partsupp") + " WHERE load_id = '202601'"

SAT_MASTER_DATA_HISTORY = union(
    f"""SELECT 'sat_{name}' AS sat_name, {hash_key(*MODEL[name].key)} AS hash_key, {hashdiff(name)} AS hashdiff,
        {_LOAD_METADATA_COLUMNS}
    FROM {versions(name)}"""
    for name in ("region", "nation", "supplier", "part")
)

VAULT_BACKFILL = union(
    f"""SELECT '{name}' AS table_name, load_id, count(*) AS rows_added,
        (sum(count(*)) OVER (ORDER BY load_id))::BIGINT AS rows_total
    FROM {vault_rows(name)} GROUP BY load_id""" for name in _VAULT_TABLE_NAMES
)

VAULT_LOAD_INCREMENTAL = union(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (load_id < '202601') AS rows_before,
        count(*) FILTER (load_id = '202601') AS rows_added, rows_before + rows_added AS rows_after
    FROM {vault_rows(name)}"""
    for name in _VAULT_TABLE_NAMES
)

VAULT_RERUN = union(
    f"""SELECT '{name}' AS table_name, 0::BIGINT AS rows_added, count(*) AS rows_after, max(load_dts) AS newest_load_dts
    FROM {vault_rows(name)}"""
    for name in _VAULT_TABLE_NAMES
)

SAT_LATE_DROP_REPAIR = f"""
WITH wanted AS (SELECT c_custkey, load_id, source_row FROM {versions("customer")}),
held AS (SELECT c_custkey, load_id, source_row
    FROM {versions("customer", "(FROM customer_drop WHERE load_id <> '202510')")})
SELECT *, 'INSERT' AS action FROM (FROM wanted EXCEPT FROM held)
UNION ALL SELECT *, 'RETIRE' FROM (FROM held EXCEPT FROM wanted)
"""

CUSTOMER_ATTRIBUTE_CHANGES = union(
    f"""SELECT c_custkey, load_id, source_row, '{name}' AS column_name,
        (lag({name}) OVER history)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
    FROM {versions("customer")} WINDOW history AS (PARTITION BY c_custkey ORDER BY load_id, source_row)
    QUALIFY row_number() OVER history > 1 AND {normalized("old_value")} IS DISTINCT FROM {normalized("new_value")}"""
    for name in MODEL["customer"].attributes
)

OFFER_SNAPSHOT_DIFF = f"""
WITH offers AS (SELECT *, {comparison_list(MODEL["partsupp"].attributes)} AS terms FROM {snapshots("partsupp")})
SELECT ps_partkey, ps_suppkey,
    CASE WHEN a.load_id IS NULL THEN 'ADDED' WHEN b.load_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind,
    a.ps_availqty AS old_availqty, b.ps_availqty AS new_availqty,
    a.ps_supplycost AS old_supplycost, b.ps_supplycost AS new_supplycost
FROM (FROM offers WHERE load_id = '202512') a
FULL JOIN (FROM offers WHERE load_id = '202601') b USING (ps_partkey, ps_suppkey)
WHERE a.terms IS DISTINCT FROM b.terms
"""

CUSTOMER_NATION_EFFECTIVITY = f"""
WITH seen AS {snapshots("customer")},
ended AS (
    SELECT *, (SELECT min(load_id) FROM seen b WHERE b.c_custkey = a.c_custkey AND b.load_id > a.load_id
               AND b.c_nationkey IS DISTINCT FROM a.c_nationkey) AS end_load_id
    FROM seen a WHERE c_nationkey IS NOT NULL)
SELECT c_custkey, min(load_id) AS start_load_id, c_nationkey, end_load_id, end_load_id IS NULL AS is_current
FROM ended GROUP BY ALL
"""

KEY_PRESENCE_TRACKING = union(
    f"""WITH present AS (SELECT DISTINCT {key} AS business_key, load_id FROM {name}_drop WHERE {key} IS NOT NULL),
    steps AS (SELECT load_id, lead(load_id) OVER (ORDER BY load_id) AS next_load FROM {name}_drop GROUP BY load_id),
    carried AS (SELECT business_key, next_load AS load_id FROM present JOIN steps USING (load_id)
        WHERE next_load IS NOT NULL)
    SELECT '{name}' AS entity, *,
        if(load_id = min(load_id) OVER (PARTITION BY business_key), 'NEW', 'RESTORED') AS status
    FROM (FROM present EXCEPT FROM carried)
    UNION ALL SELECT '{name}', *, 'DELETED' FROM (FROM carried EXCEPT FROM present)"""
    for name, key in {
        "customer": "c_custkey",
        "supplier": "s_suppkey",
        "part": "p_partkey",
    }.items()
)

OFFER_POINT_IN_TIME = f"""
WITH offers AS {versions("partsupp")}, parts AS {versions("part")}, suppliers AS {versions("supplier")},
known AS (
    SELECT loads.load_id, ps_partkey, ps_suppkey, max(offers.load_id) AS offer_load_id
    FROM (SELECT DISTINCT load_id FROM partsupp_drop) loads JOIN offers ON offers.load_id <= loads.load_id
    WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT max(load_id) FROM parts WHERE p_partkey = ps_partkey AND load_id <= known.load_id) AS part_load_id,
    (SELECT max(load_id) FROM suppliers WHERE s_suppkey = ps_suppkey AND load_id <= known.load_id) AS supplier_load_id
FROM known
"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
SELECT o_orderkey, o_custkey, o_orderdate, effective_from, c_mktsegment, c_acctbal
FROM {current("orders")} LEFT JOIN (SELECT *, {LOAD_MONTH} AS effective_from FROM {versions("customer")}) c
    ON c_custkey = o_custkey AND effective_from <= o_orderdate
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY c.load_id DESC, c.source_row DESC) = 1
"""


def _judged(name: str) -> str:
    """Return a CTE adding each row's first null key column, first unresolved foreign key and release load ID."""
    entity = MODEL[name]
    parents = {
        column: MODEL.hub_owner(hub) for hub, (column,) in entity.references.items()
    }
    joins = (
        f"""LEFT JOIN (SELECT {parent.key[0]} AS {column}, min(admitted) AS {column}_since
            FROM {parent.name}_judged GROUP BY ALL) USING ({column})"""
        for column, parent in parents.items()
    )
    parent_load_ids = {
        column: f"if({column} IS NULL, load_id, coalesce({column}_since, 'never'))"
        for column in parents
    }
    null_keys = (f"if({column} IS NULL, '{column}', NULL)" for column in entity.key)
    unresolved = (
        f"if({load} > load_id, '{column}', NULL)"
        for column, load in parent_load_ids.items()
    )
    return f"""{name}_judged AS (
        SELECT *, coalesce({", ".join(null_keys)}) AS null_key, coalesce({", ".join([*unresolved, "NULL"])}) AS late,
            if(null_key IS NULL, nullif(greatest({", ".join(["load_id", *parent_load_ids.values()])}), 'never'), NULL) AS admitted
        FROM {name}_drop {" ".join(joins)})"""


_PARKED_ROWS_SQL = """SELECT '{0}' AS entity, load_id, source_row, if(null_key IS NULL, 'MISSING_PARENT', 'NULL_KEY') AS reason,
    coalesce(null_key, late::VARCHAR) AS column_name, admitted AS released_load_id
    FROM {0}_judged WHERE admitted IS DISTINCT FROM load_id"""

VAULT_PARK_AND_RELEASE = f"WITH {', '.join(map(_judged, ENTITIES))} {union(map(_PARKED_ROWS_SQL.format, ENTITIES))}"
