"""Business vault tables: status tracking, effectivity, point-in-time (PIT) and same-as links."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from dropvault.functions.calendar import load_month
from dropvault.functions.text import all_not_null, normalized
from dropvault.model import Entity, Model
from dropvault.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from dropvault.operators.history import get_last_rows
from dropvault.operators.joins import lookup, lookup_as_of
from dropvault.sources.tables import Table
from dropvault.vault.staging import versions


def append_new_loads(table: Table, df: DataFrame) -> None:
    """Append the loads that are not yet in the table, one part per load. Existing rows are never updated."""
    table.replace_parts(df.where(~col("load_id").isin(table.parts())), col("load_id"))


def build_effectivity(
    snapshots: DataFrame, driving_key: Sequence[str], related_key: str
) -> DataFrame:
    """Return one row per interval of consecutive loads in which a driving key had the same non-null ``related_key``.

    ``snapshots`` has one row per key and load, so window size is bounded by the number of loads. A load that omits
    the key leaves the interval open; one with a different or null related key becomes its ``end_load_id``.
    """
    load_window = Window.partitionBy(*driving_key).orderBy("load_id")
    return (
        snapshots.withColumn("previous", lag(related_key).over(load_window))
        .where(~equal_null(related_key, "previous"))
        .withColumn("end_load_id", lead("load_id").over(load_window))
        .where(isnotnull(related_key))
        .select(
            *driving_key,
            col("load_id").alias("start_load_id"),
            related_key,
            "end_load_id",
        )
        .withColumn("is_current", isnull("end_load_id"))
    )


def detect_presence_changes(
    landed_df: DataFrame, key: Sequence[str], load_ids: Sequence[str]
) -> DataFrame:
    """Detect when each key of a full-load entity was 'NEW', 'DELETED' or 'RESTORED', given all ``load_ids`` in order."""
    load_pairs = arrays_zip(
        _load_ids_array(load_ids).alias("load_id"),
        _load_ids_array([None, *load_ids][:-1]).alias("load_before"),
    )
    is_present = array_contains("seen_in", col("load_id"))
    was_present = array_contains("seen_in", col("load_before"))
    status = (
        when(col("load_id") == array_min("seen_in"), "NEW")
        .when(is_present & ~was_present, "RESTORED")
        .when(was_present & ~is_present, "DELETED")
    )
    return (
        _collect_loads_by_key(landed_df, key, "seen_in")
        .select("*", inline(load_pairs))
        .select(*key, "load_id", status.alias("status"))
        .where(isnotnull("status"))
    )


def build_point_in_time(
    landing: Mapping[str, DataFrame],
    model: Model,
    entity: Entity,
    load_ids: Sequence[str],
) -> DataFrame:
    """Build a link entity's PIT table, with one row for each of ``load_ids`` and each key loaded by then.

    ``<name>_load_id`` identifies the effective version of the entity and of each parent; it is null for a parent not
    yet loaded. Parents are joined before keys are exploded by load, so join size does not grow with the load count.
    """

    def collect_version_loads(source_entity: Entity) -> DataFrame:
        return _collect_loads_by_key(
            versions(landing[source_entity.name], source_entity).rows,
            source_entity.key,
            f"{source_entity.name}_loads",
        )

    def get_effective_load_id(source_entity: Entity) -> Column:
        eligible_loads = F.filter(
            f"{source_entity.name}_loads", lambda load_id: load_id <= col("load_id")
        )
        return array_max(eligible_loads).alias(f"{source_entity.name}_load_id")

    parents = {
        model.hub_owner(hub): columns for hub, columns in entity.references.items()
    }
    loads_by_key = collect_version_loads(entity)
    for parent, columns in parents.items():
        loads_by_key = lookup(
            loads_by_key, collect_version_loads(parent), dict(zip(columns, parent.key))
        )
    return (
        loads_by_key.withColumn("load_id", explode(_load_ids_array(load_ids)))
        .where(col("load_id") >= array_min(f"{entity.name}_loads"))
        .select("load_id", *entity.key, *map(get_effective_load_id, [entity, *parents]))
    )


def with_version_as_of(
    df: DataFrame,
    join_keys: Sequence[str],
    date_column: str,
    landed_df: DataFrame,
    entity: Entity,
) -> DataFrame:
    """As-of join on ``join_keys`` to add ``effective_from`` and the entity attributes in effect at ``date_column``.

    A version takes effect on the first day of its load month. Rows with no matching version get nulls.
    """
    monthly_versions = get_last_rows(
        versions(landed_df, entity).rows, [*entity.key, "load_id"], ["load_row"]
    )
    dated_versions = monthly_versions.select(
        *entity.key, load_month().alias("effective_from"), *entity.attributes
    )
    return lookup_as_of(
        df,
        dated_versions,
        dict(zip(join_keys, entity.key)),
        at=date_column,
        since="effective_from",
    )


def build_same_as_clusters(
    landed_df: DataFrame, key: str, identifiers: Sequence[str]
) -> DataFrame:
    """Resolve duplicate entities by clustering keys linked transitively by shared ``identifiers``, such as phones.

    Each key is returned with its cluster's minimum key as ``master``, and the ``cluster_size``.
    """
    valid_df = landed_df.where(isnotnull(key))
    identifiers_df = valid_df.select(
        key, posexplode(array(*map(normalized, identifiers))).alias("kind", "value")
    )
    edges = build_edges_by_shared_value(
        identifiers_df.where(isnotnull("value")).distinct(), key, ["kind", "value"]
    )
    members = connected_components(edges)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("master"), count("*").alias("cluster_size")
    )
    return lookup(
        valid_df.select(key).distinct(),
        lookup(members, clusters, "component"),
        {key: "node"},
    ).select(
        key,
        coalesce("master", key).alias("master"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _collect_loads_by_key(
    df: DataFrame, key: Sequence[str], output_column: str
) -> DataFrame:
    """Collect the set of load IDs for each fully non-null key. A set holds at most one short string per month."""
    return (
        df.where(all_not_null(key))
        .groupBy(*key)
        .agg(collect_set("load_id").alias(output_column))
    )


def _load_ids_array(load_ids: Sequence[str | None]) -> Column:
    return lit(list(load_ids)).cast("array<string>")
