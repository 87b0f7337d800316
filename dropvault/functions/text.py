"""Value normalization for comparisons, and null checks for keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif, struct, trim, upper


def normalized(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase, returning null if the result is empty. Tabs and accents are preserved."""
    return upper(nullif(trim(text), lit("")))


def normalize_for_comparison(value: Column, data_type: str) -> Column:
    """Normalize strings for comparison, leaving other types unchanged."""
    return normalized(value) if data_type == "string" else value


def comparison_struct(columns: Mapping[str, str]) -> Column:
    """Build a struct of the normalized ``columns`` (name to type) for null-safe row comparison."""
    return struct(
        *(
            normalize_for_comparison(col(name), data_type).alias(name)
            for name, data_type in columns.items()
        )
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null, with a predicate that can be pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
