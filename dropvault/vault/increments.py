"""Compute the incremental rows to insert into a hub, link or satellite.

The input may be a partial load, one load or a whole archive, and the target table may be missing or already contain
those rows: the final table is the same. Only keys, hashdiffs and arrival-order columns are read from the target.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from dropvault.functions.hashing import has_keys
from dropvault.model import Entity, VaultTable
from dropvault.model.vault_tables import SATELLITE
from dropvault.operators.history import ARRIVAL_ORDER, Timeline, get_first_rows
from dropvault.operators.joins import prefilter_by_keys
from dropvault.operators.sieves import KeyFilter, split_by_key_filters
from dropvault.session import checkpoint_to_storage
from dropvault.vault.staging import (
    build_join_key,
    stage,
    build_staging_column,
    versions,
)

# Above this share of duplicate rows, key filtering saves little and concentrates a skewed key in a few table splits.
MAX_DUPLICATE_RATIO = 0.25


def repeated_keys(
    entities: Iterable[Entity], landing: Mapping[str, DataFrame]
) -> dict[str, KeyFilter]:
    """Build a filter of duplicate keys for each append entity whose duplicate ratio is below the threshold."""
    key_filters = {}
    for entity in dict.fromkeys(entities):
        if entity.load_type == "append":
            landed = landing[entity.name]
            key, bitmap = KeyFilter.of_repeats(
                landed, build_join_key(entity, entity.hash_key)
            )
            key_filter = KeyFilter(key, checkpoint_to_storage(bitmap))
            if (
                split_by_key_filters(landed, key_filter).caught.count()
                < MAX_DUPLICATE_RATIO * landed.count()
            ):
                key_filters[entity.name] = key_filter
    return key_filters


def new_rows(
    table: VaultTable,
    landed: DataFrame,
    stored: DataFrame | None = None,
    partial: bool = False,
    repeated: KeyFilter | None = None,
) -> DataFrame:
    """Return the rows to append to ``stored`` from ``landed``, or the full table if ``stored`` is None.

    ``partial`` and ``repeated`` affect only performance. ``partial`` means ``landed`` may be an incomplete delivery,
    such as a streaming micro-batch. ``repeated`` is the ``repeated_keys`` filter for ``landed``: rows whose key is
    neither duplicated nor already stored need no comparison and skip the shuffle.
    """
    entity = table.entity
    arriving = stage(
        landed.where(has_keys(*table.required_keys)),
        entity,
        set(table.identity) - set(entity.columns),
    )
    # A complete delivery of a full-load entity contains nearly every stored key, so prefiltering would not help.
    if stored is not None and (entity.load_type == "append" or partial):
        stored = prefilter_by_keys(
            stored, table.identity[0], arriving.select(table.identity[0])
        )
    find_new = _get_new_versions if table.kind == SATELLITE else _get_new_keys
    if repeated is None:
        return _select_table_columns(table, find_new(table, arriving, stored))
    stored_key_filters = [] if stored is None else [KeyFilter.of(stored, repeated.key)]
    possible_duplicates, unique_rows = split_by_key_filters(
        arriving, repeated, *stored_key_filters
    )
    return _select_table_columns(table, unique_rows).union(
        _select_table_columns(table, find_new(table, possible_duplicates, stored))
    )


def view(table: VaultTable, landed: DataFrame) -> DataFrame:
    """Return the full table as a view that supports column pruning, so only selected columns are computed."""
    return (
        _select_table_columns(table, versions(landed, table.entity).rows)
        if table.kind == SATELLITE
        else new_rows(table, landed)
    )


def _select_table_columns(table: VaultTable, df: DataFrame) -> DataFrame:
    """Select the table's columns, adding any missing staging columns first."""
    staged = stage(
        df, table.entity, [name for name in table.columns if name not in df.columns]
    )
    return staged.selectExpr(*(f"`{name}`" for name in table.columns))


def _get_new_keys(
    table: VaultTable, arriving: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the earliest incoming row for each key that is not yet in the hub or link."""
    first_rows = get_first_rows(arriving, table.identity, ARRIVAL_ORDER)
    return (
        first_rows
        if stored is None
        else first_rows.join(stored, list(table.identity), "anti")
    )


def _get_new_versions(
    table: VaultTable, arriving: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the incoming satellite rows whose hashdiff differs from the previous row for the same key.

    Stored versions are merged into the same timeline without their attributes. An already stored row sorts directly
    after its stored copy and counts as unchanged, so reloading is idempotent even if the load contains conflicting
    rows for a key.
    """
    hashdiff_name = table.entity.hashdiff
    hashdiff = build_staging_column(table.entity, hashdiff_name)
    if stored is None:
        return (
            Timeline.of(arriving, table.identity, ARRIVAL_ORDER)
            .with_column(hashdiff_name, hashdiff)
            .changes(hashdiff_name)
            .rows
        )
    stored_versions = stored.select(
        *table.identity, *ARRIVAL_ORDER, col(hashdiff_name).alias("_stored")
    )
    merged = arriving.unionByName(stored_versions, allowMissingColumns=True)
    timeline = Timeline.of(merged, table.identity, [*ARRIVAL_ORDER, "isnull(_stored)"])
    return (
        timeline.with_column(hashdiff_name, coalesce("_stored", hashdiff))
        .changes(hashdiff_name)
        .rows.where("_stored IS NULL")
    )
