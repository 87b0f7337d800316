"""Strict CSV parsing and validation expressions over a ``line`` column.

Spark's CSV reader repairs malformed quotes, skips blank lines, accepts numbers such as ``+5`` or ``1e3`` and doesn't
expose line numbers. A delivery must fail on such input and report the line, so it is read as text and parsed here.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# The quantifiers are possessive, so a line of any length is matched without backtracking.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required text format for each data type.
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]++",
    "decimal": "-?[0-9]++(?:[.][0-9]++)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Every valid MM-DD except February 29.
_NON_LEAP_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"

_FIELD_VALUES_SQL = f"""transform(
    if(contains(line, '"'), regexp_extract_all(',' || line, r',({_FIELD_PATTERN})'), split(line, ',')),
    field -> CASE
        WHEN field IN ('', 'NULL', '""', '"NULL"') THEN NULL
        WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
        ELSE field
    END
)"""


def split_fields() -> Column:
    """Split a line into unquoted field values. Empty fields and the literal NULL become null."""
    return expr(_FIELD_VALUES_SQL)


def line_parse_error(columns: Mapping[str, str]) -> Column:
    """Return the error from parsing a line as ``columns`` (name to type), or null if the line is valid.

    Errors in order of precedence: 'quoting', 'field_count', then 'type:' followed by the leftmost column whose value
    is malformed or out of range. A fast-path regex accepts nearly all valid lines, so only the rest are split.
    """
    type_error_clauses = " ".join(
        f"WHEN place = {index} AND NOT ({_type_check_sql('text', data_type)}) THEN 'type:{name}'"
        for index, (name, data_type) in enumerate(columns.items())
        if data_type != "string"
    )
    type_errors_sql = f"transform({_FIELD_VALUES_SQL}, (text, place) -> CASE WHEN text IS NULL THEN string(NULL) {type_error_clauses} END)"
    return expr(f"""CASE
            WHEN {_full_match_sql("line", ",".join(map(_fast_path_pattern, columns.values())))} THEN NULL
            WHEN NOT {_full_match_sql("line", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")} THEN 'quoting'
            WHEN size({_FIELD_VALUES_SQL}) != {len(columns)} THEN 'field_count'
            ELSE get(array_compact({type_errors_sql}), 0)
        END""")


def _type_check_sql(value_sql: str, data_type: str) -> str:
    """Build a format and cast check. Decimal casts round half away from zero, then return null on overflow."""
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return f"{_full_match_sql(value_sql, pattern)} AND try_cast({value_sql} AS {data_type}) IS NOT NULL"


def _fast_path_pattern(data_type: str) -> str:
    """Build a regex for fields that are null or valid without a cast. Excludes leap days and numbers near overflow."""
    if data_type == "string":
        return _FIELD_PATTERN
    if data_type == "bigint":
        value_pattern = "-?[0-9]{1,18}+"
    elif data_type == "date":
        value_pattern = f"[1-9][0-9]{{3}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN})"
    else:
        precision, scale = map(int, re.findall("[0-9]+", data_type))
        max_integer_digits = precision - scale - 1
        value_pattern = (
            f"-?[0-9]{{1,{max_integer_digits}}}+(?:[.][0-9]++)?+"
            if max_integer_digits > 0
            else "0"
        )
    return f'(?:{value_pattern}|NULL|"(?:{value_pattern}|NULL|)"|)'


def _full_match_sql(value_sql: str, pattern: str) -> str:
    return rf"{value_sql} RLIKE r'\A{pattern}\z'"
