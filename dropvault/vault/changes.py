"""Change detection between record versions and between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dropvault.functions.text import (
    normalize_for_comparison,
    comparison_struct,
    all_not_null,
)
from dropvault.model import Entity
from dropvault.operators.history import get_last_rows
from dropvault.vault.staging import build_timeline, versions


def detect_attribute_changes(landed: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with the old and new values as strings."""
    attributes = entity.typed(entity.compared_attributes)

    def build_change_struct(name: str, data_type: str) -> Column:
        old, new = col("previous")[name], col(name)
        return struct(
            lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
            equal_null(
                normalize_for_comparison(old, data_type),
                normalize_for_comparison(new, data_type),
            ).alias("is_same"),
        )

    return (
        versions(landed, entity)
        .with_previous(f"struct({', '.join(attributes)})")
        .where(isnotnull("previous"))
        .select(
            *entity.key,
            "load_id",
            "source_row",
            inline(array(*map(build_change_struct, attributes, attributes.values()))),
        )
        .where(~col("is_same"))
        .drop("is_same")
    )


def compute_late_load_corrections(
    landed: DataFrame, entity: Entity, late_load_id: str
) -> DataFrame:
    """Return the corrections that make a satellite built without a late-arriving load match the in-order history.

    ``action`` is 'INSERT' for versions that exist only with the late load, and 'RETIRE' for those only without it.
    """
    timeline = build_timeline(landed, entity)
    id_columns = [*entity.key, "load_id", "source_row"]
    expected = timeline.changes("fingerprint").rows.select(
        *id_columns, lit(1).alias("sign")
    )
    stored = (
        timeline.where(col("load_id") != late_load_id)
        .changes("fingerprint")
        .rows.select(*id_columns, lit(-1))
    )
    return (
        expected.union(stored)
        .groupBy(*id_columns)
        .agg(F.sum("sign").alias("balance"))
        .where(col("balance") != 0)
        .select(
            *id_columns,
            when(col("balance") > 0, "INSERT").otherwise("RETIRE").alias("action"),
        )
    )


def diff_snapshots(
    landed: DataFrame, entity: Entity, old_load_id: str, new_load_id: str
) -> DataFrame:
    """Return the keys 'ADDED', 'REMOVED' or 'CHANGED' between two full snapshots, using the last row per key in each.

    ``old`` and ``new`` are structs of the attributes, null on the side where the key is missing.
    """

    def get_snapshot(load_id: str, side: str) -> DataFrame:
        rows = get_last_rows(
            landed.where((col("load_id") == load_id) & all_not_null(entity.key)),
            entity.key,
            ["load_row"],
        )
        normalized_attributes = comparison_struct(
            entity.typed(entity.compared_attributes)
        )
        return rows.select(
            *entity.key,
            struct(*entity.attributes).alias(side),
            normalized_attributes.alias(f"{side}_compared"),
        )

    change_kind = (
        when(isnull("old"), "ADDED").when(isnull("new"), "REMOVED").otherwise("CHANGED")
    )
    return (
        get_snapshot(old_load_id, "old")
        .join(get_snapshot(new_load_id, "new"), list(entity.key), "full")
        .where(~equal_null("old_compared", "new_compared"))
        .select(*entity.key, change_kind.alias("change_kind"), "old", "new")
    )
