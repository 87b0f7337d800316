"""Data quality diagnostics for landed drops, used to explain failed checks or flag issues before the vault load."""

from __future__ import annotations

import re
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from dropvault.functions.hashing import fingerprint, concat_key_columns
from dropvault.functions.measures import charge, total
from dropvault.functions.text import all_not_null
from dropvault.model import Entity, Model
from dropvault.operators.joins import union_all, union_with_label
from dropvault.vault.staging import versions

TOTAL_TOLERANCE = Decimal("0.01")


def compute_key_statistics(landing: Mapping[str, DataFrame], model: Model) -> DataFrame:
    """Count rows, rows with a null key column, and distinct, duplicate and conflicting keys per entity and load."""

    def select_key_and_fingerprint(entity: Entity) -> DataFrame:
        key = when(
            all_not_null(entity.key), concat_key_columns(entity.typed(entity.key))
        )
        return landing[entity.name].select(
            "load_id", key.alias("key"), fingerprint(entity.columns).alias("content")
        )

    has_key = isnotnull("key")
    return (
        union_with_label(
            "entity",
            {name: select_key_and_fingerprint(model[name]) for name in landing},
        )
        .groupBy("entity", "load_id", "key")
        .agg(
            count("*").alias("rows"),
            (F.min("content") != F.max("content")).alias("contradicts"),
        )
        .groupBy("entity", "load_id")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("null_key_rows"),
            count("key").alias("distinct_keys"),
            count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
            count_if(has_key & col("contradicts")).alias("contradicting_keys"),
        )
    )


def find_version_conflicts(landing_rows: DataFrame, entity: Entity) -> DataFrame:
    """Return keys with multiple versions in one load, with the row numbers of the first and last version."""
    return (
        versions(landing_rows, entity)
        .rows.groupBy(*entity.key, "load_id")
        .agg(
            count("*").alias("versions"),
            F.min("load_row").alias("first_row"),
            F.max("load_row").alias("last_row"),
        )
        .where(col("versions") > 1)
        .withColumn("business_key", concat_key_columns(entity.typed(entity.key)))
        .select("business_key", "load_id", "versions", "first_row", "last_row")
    )


def find_late_and_missing_parents(
    landing: Mapping[str, DataFrame], model: Model
) -> DataFrame:
    """Return single-column foreign key values whose parent record arrived in a later load or never arrived.

    References are aggregated by value and load before the join to their parents, reducing a skewed key to a few rows.
    """

    def unpivot_foreign_keys(entity: Entity) -> DataFrame:
        reference_exprs = [
            f"struct('{hub}' AS hub, '{columns[0]}' AS column_name, `{columns[0]}` AS parent_key)"
            for hub, columns in entity.references.items()
            if hub in parents
        ]
        return landing[entity.name].selectExpr(
            "load_id", f"inline(array({', '.join(reference_exprs)}))"
        )

    entities = model.entities(landing)
    parents = {
        entity.hub: landing[entity.name].select(
            col(entity.key[0]).alias("parent_key"), "load_id"
        )
        for entity in entities
        if len(entity.key) == 1
    }
    parent_first_loads = union_with_label("hub", parents).groupBy("hub", "parent_key")
    parent_first_loads = parent_first_loads.agg(
        F.min("load_id").alias("arrived_load_id")
    )
    return (
        union_all(
            unpivot_foreign_keys(entity)
            for entity in entities
            if parents.keys() & entity.references
        )
        .where(isnotnull("parent_key"))
        .groupBy("hub", "parent_key", "column_name", "load_id")
        .count()
        .join(parent_first_loads, ["hub", "parent_key"], "left")
        .where(isnull("arrived_load_id") | (col("load_id") < col("arrived_load_id")))
        .groupBy("hub", "parent_key", "column_name", "arrived_load_id")
        .agg(
            F.sum("count").alias("early_rows"), F.min("load_id").alias("first_load_id")
        )
        .select(
            "column_name",
            "parent_key",
            "early_rows",
            "first_load_id",
            "arrived_load_id",
        )
    )


def find_order_total_mismatches(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return current orders whose header and lines do not reconcile, each with the first applicable ``finding``."""
    headers = orders.select(
        col("o_orderkey").alias("order_key"),
        "o_totalprice",
        lit(True).alias("has_header"),
    )
    line_totals = order_lines.groupBy(col("l_orderkey").alias("order_key")).agg(
        count("*").alias("line_count"),
        bool_and(all_not_null(["l_extendedprice", "l_discount", "l_tax"])).alias(
            "is_priced"
        ),
        total(charge(), scale=6).alias("line_total"),
    )
    finding = (
        when(isnull("has_header"), "NO_HEADER")
        .when(isnull("line_count"), "NO_LINES")
        .when(isnull("o_totalprice") | ~col("is_priced"), "INCOMPLETE")
        .when(
            F.abs(col("o_totalprice") - col("line_total")) > TOTAL_TOLERANCE, "MISMATCH"
        )
    )
    return (
        headers.join(line_totals, "order_key", "full")
        .select(
            "order_key",
            finding.alias("finding"),
            "o_totalprice",
            "line_count",
            "line_total",
        )
        .where(isnotnull("finding"))
        .fillna({"line_count": 0})
    )


def profile_columns(landing_rows: DataFrame, entity: Entity) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum string length per business column and load."""
    stack_args = ", ".join(
        f"{index}, {_numeric_and_text_exprs(*column)}"
        for index, column in enumerate(entity.columns.items())
    )
    is_null = isnull("number") & isnull("text")
    return (
        landing_rows.selectExpr(
            "load_id",
            f"stack({len(entity.columns)}, {stack_args}) AS (place, number, text)",
        )
        .groupBy("place", "load_id", "number", "text")
        .count()
        .groupBy(
            get(lit(list(entity.columns)), "place").alias("column_name"), "load_id"
        )
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
            F.max(length("text")).alias("max_length"),
        )
    )


def _numeric_and_text_exprs(name: str, data_type: str) -> str:
    """Encode a column as bigint and string expressions, one of them null, to avoid formatting dates and numbers."""
    if data_type == "string":
        return f"bigint(NULL), `{name}`"
    scale = re.search(r",(\d+)", data_type)
    numeric_expr = (
        f"unix_date(`{name}`)"
        if data_type == "date"
        else f"`{name}` * {10 ** int(scale[1]) if scale else 1}"
    )
    return f"bigint({numeric_expr}), string(NULL)"
