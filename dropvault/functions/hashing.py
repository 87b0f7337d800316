"""Hash keys and hashdiffs. Each function takes a mapping of column names to declared types.

Values are typed before hashing, so 7.5 and 7.50 have the same hash. Strings are normalized, so case and surrounding
spaces are ignored. A key has the same hash in every entity, so links can be loaded without hub lookups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash input format: the delimiter between values, and the placeholder for a null or blank value.
SEPARATOR = "||"
NULL_TOKEN = "^^"


def concat_key_columns(columns: Mapping[str, str]) -> Column:
    """Concatenate the normalized column values in the given order."""
    return F.expr(_concat_sql(columns))


def hash_key(columns: Mapping[str, str]) -> Column:
    """Return the hex MD5 of a key, or null if every key column is null or blank. Column order matters."""
    return F.expr(
        f"CASE WHEN {_any_not_null_sql(columns)} THEN md5({_concat_sql(columns)}) END"
    )


def has_keys(*keys: Mapping[str, str]) -> Column:
    """Check that every key has a non-null ``hash_key``, without hashing, to allow predicate pushdown."""
    return F.expr(" AND ".join(map(_any_not_null_sql, keys)))


def hashdiff(columns: Mapping[str, str]) -> Column:
    """Return the hex MD5 of a row's attributes, never null. Columns are sorted by name, so their order is ignored."""
    return F.expr(f"md5({_concat_sql(dict(sorted(columns.items())))})")


def fingerprint(columns: Mapping[str, str]) -> Column:
    """Return a 64-bit hash for comparing rows with the same key. Much cheaper than a hashdiff, and never stored."""
    value_exprs = [
        _normalize_sql(name, data_type) for name, data_type in columns.items()
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    nullable_exprs = [
        f"nullif(trim(`{name}`), '')" if data_type == "string" else f"`{name}`"
        for name, data_type in columns.items()
    ]
    return F.expr(
        f"xxhash64({', '.join(['0', *value_exprs, *(f'isnull({expr})' for expr in nullable_exprs)])})"
    )


def _normalize_sql(name: str, data_type: str) -> str:
    return (
        f"upper(nullif(trim(`{name}`), ''))" if data_type == "string" else f"`{name}`"
    )


def _null_safe_string_sql(name: str, data_type: str) -> str:
    return f"coalesce(string({_normalize_sql(name, data_type)}), '{NULL_TOKEN}')"


def _concat_sql(columns: Mapping[str, str]) -> str:
    return f"concat_ws({', '.join([repr(SEPARATOR), *map(_null_safe_string_sql, columns, columns.values())])})"


def _any_not_null_sql(columns: Mapping[str, str]) -> str:
    not_null_conditions = (
        (
            f"{_null_safe_string_sql(name, data_type)} != '{NULL_TOKEN}'"
            if data_type == "string"
            else f"`{name}` IS NOT NULL"
        )
        for name, data_type in columns.items()
    )
    return f"({' OR '.join(not_null_conditions)})"
