"""Check that every landed key, reference and attribute set exists in the stored vault."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, greatest, lit, md5, unhex, when

from dropvault.functions.hashing import has_keys, concat_key_columns
from dropvault.model import Entity, VaultTable
from dropvault.model.vault_tables import HUB, LINK, SATELLITE, vault_tables
from dropvault.operators.history import detect_skewed_keys
from dropvault.operators.joins import union_all, union_with_label
from dropvault.session import run_concurrently
from dropvault.sources.warehouse import Warehouse
from dropvault.vault.staging import build_join_key, stage, build_staging_column

_MISSING_METRIC_BY_KIND = {
    HUB: "missing_keys",
    LINK: "missing_links",
    SATELLITE: "missing_attributes",
}
_METRICS = (
    "landed_rows",
    "keyless_rows",
    "unlinkable_rows",
    *_MISSING_METRIC_BY_KIND.values(),
)


class ReconciliationError(RuntimeError):
    """Raised when landed data is missing from the vault."""


def reconcile(warehouse: Warehouse, landing: Mapping[str, DataFrame]) -> DataFrame:
    """Count landed rows, unloadable rows and rows missing from each kind of vault table, per ``entity`` and
    ``load_id``, and flag whether the load is ``reconciled``. This function is read-only.

    Attributes may match a version from any load, since an unchanged row does not create a new version.
    """

    def compute_entity_counts(entity: Entity) -> DataFrame:
        staged_df = stage(
            landing[entity.name], entity, set(entity.identity()) - set(entity.columns)
        )
        is_skewed = detect_skewed_keys(staged_df, entity.identity())
        missing_counts = [
            _count_missing_rows(
                table, staged_df, warehouse.vault(table.name).read(), is_skewed
            )
            for table in vault_tables(entity)
        ]
        return union_all([_count_unloadable_rows(entity, staged_df), *missing_counts])

    entities = {entity.name: entity for entity in warehouse.model.entities(landing)}
    counts = union_with_label(
        "entity",
        dict(
            zip(
                entities,
                run_concurrently(
                    warehouse.spark, compute_entity_counts, entities.values()
                ),
            )
        ),
    )
    metrics = [
        F.sum(when(col("figure") == name, col("count")).otherwise(0)).alias(name)
        for name in _METRICS
    ]
    return (
        counts.groupBy("entity", "load_id")
        .agg(*metrics)
        .withColumn("reconciled", greatest(*_MISSING_METRIC_BY_KIND.values()) == 0)
    )


def require_reconciled(report: DataFrame) -> None:
    """Raise ``ReconciliationError`` listing the affected entities and loads if a ``reconcile`` report has missing rows."""
    if unreconciled := sorted(
        report.where(~col("reconciled")).select("entity", "load_id").collect()
    ):
        raise ReconciliationError(
            "the vault lacks rows of " + ", ".join(map(" ".join, unreconciled))
        )


def _count_unloadable_rows(entity: Entity, staged_df: DataFrame) -> DataFrame:
    key = entity.typed(entity.key)
    is_linkable = has_keys(
        key,
        *(
            required_key
            for table in vault_tables(entity)
            for required_key in table.required_keys
        ),
    )
    counts = [
        F.count("*"),
        count_if(~has_keys(key)),
        count_if(has_keys(key) & ~is_linkable),
    ]
    counts_by_load = staged_df.groupBy("load_id").agg(
        *(count.alias(name) for count, name in zip(counts, _METRICS))
    )
    return counts_by_load.unpivot("load_id", None, "figure", "count")


def _count_missing_rows(
    table: VaultTable,
    staged_df: DataFrame,
    vault_df: DataFrame,
    is_skewed: Column | None,
) -> DataFrame:
    """Count missing rows, shuffling each side once. Only skewed keys are pre-aggregated, by load and join key."""
    entity = table.entity
    staged_df = staged_df.where(has_keys(*table.required_keys))
    staged_key = vault_key = build_join_key(entity, table.hash_key)
    if table.kind == SATELLITE:
        staged_key = _version_hash(table, build_staging_column(entity, entity.hashdiff))
        vault_key = _version_hash(table, col(entity.hashdiff))
    probe_columns = [staged_key.alias("sought"), "load_id"]
    if is_skewed is None:
        probe_df = staged_df.select(probe_columns)
    else:
        skewed_counts = staged_df.where(is_skewed).groupBy(probe_columns).count()
        probe_df = (
            staged_df.where(~is_skewed)
            .select(*probe_columns, lit(1).alias("count"))
            .union(skewed_counts)
        )
    count = lit(1) if is_skewed is None else col("count")
    return probe_df.join(
        vault_df.select(vault_key.alias("sought")).distinct(), "sought", "anti"
    ).select(
        "load_id",
        lit(_MISSING_METRIC_BY_KIND[table.kind]).alias("figure"),
        count.alias("count"),
    )


def _version_hash(satellite: VaultTable, hashdiff: Column) -> Column:
    """Identify a version by a 16-byte MD5 of its key and hashdiff, with the same collision risk as a hashdiff."""
    return unhex(md5(concat(hashdiff, concat_key_columns(satellite.business_key))))
