"""Shared archive subqueries used to build the reference queries in each package's ``sql`` module.

The reference queries use the DuckDB dialect and are never run by jobs. They define each job's expected output as
simply as possible, using business keys and ignoring performance. Tests compare every job with its reference query.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from dropvault.model import sales_model

MODEL = sales_model()
ENTITIES = [entity.name for entity in MODEL.entities()]

LINE_KEY = "l_orderkey, l_partkey, l_suppkey, l_linenumber"
REVENUE = "(l_extendedprice::DECIMAL(20,2) * (1 - l_discount))"
LOAD_MONTH = "strptime(load_id, '%Y%m')::DATE"


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def normalized(text: str) -> str:
    return f"nullif(upper(trim({text}::VARCHAR, ' ')), '')"


def key_text(columns: Iterable[str]) -> str:
    return " || '||' || ".join(
        f"coalesce({normalized(column)}, '^^')" for column in columns
    )


def hash_key(*columns: str) -> str:
    return f"md5(nullif({key_text(columns)}, '{'||'.join(['^^'] * len(columns))}'))"


def hashdiff(entity: str) -> str:
    return f"md5({key_text(sorted(MODEL[entity].compared_attributes))})"


def comparison_list(columns: Iterable[str]) -> str:
    """Build a SQL list of normalized column values for comparing rows."""
    return f"[{', '.join(map(normalized, columns))}]"


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def first_rows_sql(table: str, key: Sequence[str]) -> str:
    return f"""(FROM {table} WHERE {all_not_null(key)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY load_id, source_row) = 1)"""


def last_rows_sql(table: str, key: Sequence[str]) -> str:
    return f"""(FROM {table} WHERE {all_not_null(key)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY load_id DESC, source_row DESC) = 1)"""


def current(entity: str) -> str:
    return last_rows_sql(f"{entity}_drop", MODEL[entity].key)


def snapshots(entity: str) -> str:
    return last_rows_sql(f"{entity}_drop", [*MODEL[entity].key, "load_id"])


def versions(entity: str, table: str | None = None, by_hashdiff: bool = False) -> str:
    """Build a subquery for each key's first row and every row whose attributes differ from the previous row."""
    key = MODEL[entity].key
    values = (
        hashdiff(entity)
        if by_hashdiff
        else comparison_list(MODEL[entity].compared_attributes)
    )
    return f"""(FROM {table or f"{entity}_drop"} WHERE {hash_key(*key)} IS NOT NULL
        QUALIFY {values} IS DISTINCT
            FROM lag({values}) OVER (PARTITION BY {comparison_list(key)} ORDER BY load_id, source_row))"""


def latest_versions_sql(entity: str) -> str:
    return last_rows_sql(versions(entity), MODEL[entity].key)


def vault_rows(table_name: str) -> str:
    """Build a subquery for the landing rows that produce a row in the given vault table."""
    table = MODEL.vault_table(table_name)
    if table_name.startswith("sat_"):
        return versions(table.entity.name, by_hashdiff=True)
    return first_rows_sql(
        f"{table.entity.name}_drop", table.entity.hash_keys[table.hash_key]
    )


def parsed_lines(entity: str) -> str:
    """Build a subquery parsing data lines into typed columns, with ``reason`` and ``column_name`` for invalid lines."""
    columns = MODEL[entity].columns
    field_pattern = '("([^"]|"")*"|[^",]*)'
    type_patterns = {
        "bigint": "-?[0-9]+",
        "decimal": "-?[0-9]+([.][0-9]+)?",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    cast_exprs, type_error_cases = [], []
    for position, (name, data_type) in enumerate(columns.items(), start=1):
        type_pattern = type_patterns.get(data_type.partition("(")[0], ".*")
        has_valid_format = f"regexp_full_match(t[{position}], '{type_pattern}')"
        cast_exprs.append(
            f"if({has_valid_format}, try_cast(t[{position}] AS {data_type}), NULL) AS {name}"
        )
        type_error_cases.append(
            f"WHEN t[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
        )
    return f"""(
        SELECT *, {", ".join(cast_exprs)}, CASE {" ".join(type_error_cases)} END AS mistyped,
            CASE WHEN NOT regexp_full_match(line, '{field_pattern}(,{field_pattern})*') THEN 'quoting'
                 WHEN len(t) <> {len(columns)} THEN 'field_count'
                 WHEN mistyped IS NOT NULL THEN 'type' END AS reason,
            if(reason = 'type', mistyped, NULL) AS column_name
        FROM (SELECT *, [nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'NULL')
                         FOR f IN regexp_extract_all(',' || line, ',{field_pattern}', 1)] AS t
              FROM csv_lines WHERE entity = '{entity}' AND line_no > 1))"""


def valid_deliveries(entities: Iterable[str] = ENTITIES) -> str:
    """Build a subquery for the ``entity``, ``load_id`` and ``data_lines`` of deliveries with no invalid lines."""
    delivery_queries = (
        f"""SELECT entity, load_id, count(*) FILTER (line_no > 1) AS data_lines FROM csv_lines
        WHERE entity = '{name}' AND load_id NOT IN (SELECT load_id FROM {parsed_lines(name)} WHERE reason IS NOT NULL)
        GROUP BY ALL"""
        for name in entities
    )
    return f"({union(delivery_queries)})"


def drops_from_csv(entities: Sequence[str] = ENTITIES) -> str:
    """Build a WITH clause that shadows the archived drop tables with the complete loads parsed from CSV."""
    drop_ctes = (
        f"""{name}_drop AS MATERIALIZED (
            SELECT *, {LOAD_MONTH} AS load_dts,
                row_number() OVER (PARTITION BY load_id ORDER BY file_name, line_no) AS source_row
            FROM {parsed_lines(name)} SEMI JOIN complete_loads USING (load_id))"""
        for name in entities
    )
    return f"""WITH complete_loads AS MATERIALIZED (
        SELECT load_id FROM {valid_deliveries(entities)} GROUP BY ALL HAVING count(*) = {len(entities)}),
        {", ".join(drop_ctes)}"""
