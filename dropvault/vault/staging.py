"""Stage landed rows by adding their business date, hash keys and hashdiff."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from dropvault.functions.calendar import load_month
from dropvault.functions.hashing import fingerprint, has_keys, hash_key, hashdiff
from dropvault.model import Entity
from dropvault.operators.history import Timeline


def stage(
    landed: DataFrame, entity: Entity, columns: Iterable[str] | None = None
) -> DataFrame:
    """Add ``effective_from``, the entity's hash keys and its hashdiff, or only those listed in ``columns``.

    Nothing is persisted or shuffled, and only the hashes selected downstream are computed.
    """
    names = (
        ["effective_from", *entity.hash_keys, entity.hashdiff]
        if columns is None
        else list(columns)
    )
    return (
        landed.withColumns({name: build_staging_column(entity, name) for name in names})
        if names
        else landed
    )


def build_staging_column(entity: Entity, name: str) -> Column:
    """Return the expression for the named staging column."""
    if name == "effective_from":
        return load_month()
    if name == entity.hashdiff:
        return hashdiff(entity.typed(entity.compared_attributes))
    return hash_key(entity.typed(entity.hash_keys[name]))


def build_join_key(entity: Entity, name: str) -> Column:
    """Return a join key equivalent to hash key ``name`` across entities and vault tables, but cheaper to shuffle."""
    if entity.identity(name) != entity.hash_keys[name]:
        return build_staging_column(entity, name)
    values = (
        col(column).cast(entity.columns[column]) for column in entity.hash_keys[name]
    )
    return struct(*(value.alias(f"_{index}") for index, value in enumerate(values)))


def build_timeline(landed: DataFrame, entity: Entity) -> Timeline:
    """Build a load-ordered timeline of the rows that have a key, with a ``fingerprint`` of their compared attributes.

    Unlike the hashdiff, the fingerprint is small and cheap enough to compute during the scan, so only the attributes
    selected downstream are shuffled.
    """
    key_types = entity.typed(entity.key)
    keyed = stage(
        landed.where(has_keys(key_types)),
        entity,
        set(entity.identity()) - set(key_types),
    )
    fingerprinted = keyed.withColumn(
        "fingerprint", fingerprint(entity.typed(entity.compared_attributes))
    )
    return Timeline.of(fingerprinted, entity.identity())


def versions(landed: DataFrame, entity: Entity) -> Timeline:
    """Return each key's first landed row and every later row whose attributes differ from the previous row."""
    return build_timeline(landed, entity).changes("fingerprint")
