"""Load the vault with referential integrity, parking orphan rows until all their parents have been loaded."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dropvault.functions.hashing import has_keys
from dropvault.model import Entity
from dropvault.operators.history import ARRIVAL_ORDER, LOAD_ORDER
from dropvault.operators.joins import (
    broadcast_if_small,
    lookup,
    prefilter_by_keys,
    union_all,
)
from dropvault.operators.sieves import KeyFilter, split_by_key_filters
from dropvault.session import checkpoint_to_storage, run_concurrently
from dropvault.sources.archive import load_ids
from dropvault.sources.warehouse import Warehouse
from dropvault.vault.load import load_vault
from dropvault.vault.staging import build_join_key

NULL_KEY = "NULL_KEY"
MISSING_PARENT = "MISSING_PARENT"

# The only partition of a parked-rows table that is overwritten. Released and null-key rows are append-only.
_WAITING = "waiting"


def load_without_orphans(
    warehouse: Warehouse, landing: Mapping[str, DataFrame]
) -> None:
    """Process new loads for all enabled entities, loading rows whose parents exist and parking the rest.

    A parked row keeps its columns and gains a ``reason``, the failing ``column_name`` and, once a load supplies its
    last missing parent, that ``released_load_id``. Rows with an incomplete key are never released. A released row
    keeps its original landing time and creates no satellite version if a newer row for its key was loaded first.
    The fact table appends by landing time, so rebuild it after a release. Rerunning the latest load or an
    interrupted run creates no duplicates.
    """
    loads = load_ids(union_all(df.select("load_id") for df in landing.values()))
    if not loads:
        return
    classified: dict[str, DataFrame] = {}
    for entity in warehouse.model.entities():
        classified[entity.name] = checkpoint_to_storage(
            _assign_release_loads(
                warehouse, entity, landing[entity.name], classified, loads
            )
        )

    def load_and_park(entity: Entity) -> None:
        parked = checkpoint_to_storage(
            _with_superseded(classified[entity.name], entity)
        )
        on_time = classified[entity.name].where(isnull("reason"))
        released = parked.where(isnotnull("released_load_id"))
        *hubs_and_links, satellite = (
            table.name for table in warehouse.model.vault_tables([entity.name])
        )
        load_vault(
            warehouse,
            {entity.name: on_time.unionByName(released)},
            tables=hubs_and_links,
        )
        load_vault(
            warehouse,
            {entity.name: on_time.unionByName(released.where("NOT superseded"))},
            tables=[satellite],
        )
        is_waiting = (col("reason") == MISSING_PARENT) & isnull("released_load_id")
        warehouse.parked(entity).replace_parts(
            parked, when(is_waiting, _WAITING).otherwise(uuid.uuid4().hex), [_WAITING]
        )

    run_concurrently(warehouse.spark, load_and_park, warehouse.model.entities())


def _assign_release_loads(
    warehouse: Warehouse,
    entity: Entity,
    landed: DataFrame,
    classified: Mapping[str, DataFrame],
    loads: Sequence[str],
) -> DataFrame:
    """Return the new and waiting rows with ``released_load_id`` set to the load in which each becomes valid, if any."""
    parked_table = warehouse.parked(entity)
    if parked_table.parts():
        already_parked = (
            parked_table.read().where(col("load_id").isin(loads)).select(*LOAD_ORDER)
        )
        landed = landed.join(
            broadcast_if_small(already_parked), list(LOAD_ORDER), "anti"
        )
    df = parked_table.read([_WAITING]).unionByName(landed, allowMissingColumns=True)

    row_load_id = col("load_id")
    parents = {}
    parent_load_ids = {}
    for hub, columns in entity.references.items():
        parent_keys = _get_available_parent_keys(
            warehouse,
            warehouse.model.hub_owner(hub),
            classified,
            loads[0],
            df.select(columns[0]),
        )
        parents[hub] = parent_keys.toDF("_key", f"_{hub}")
        parent_load_ids[columns[0]] = when(
            has_keys(entity.typed(columns)), col(f"_{hub}")
        ).otherwise(row_load_id)
    df = _with_parent_load_ids(df, entity, parents)

    null_key_column = unresolved_column = lit(None)
    for name in reversed(list(entity.columns)):
        if name in entity.key:
            null_key_column = when(
                has_keys(entity.typed([name])), null_key_column
            ).otherwise(name)
        if name in parent_load_ids:
            unresolved_column = when(
                parent_load_ids[name] <= row_load_id, unresolved_column
            ).otherwise(name)
    is_loadable = isnull(null_key_column) & isnotnull(
        concat(row_load_id, *parent_load_ids.values())
    )
    reason = when(isnotnull(null_key_column), NULL_KEY).when(
        isnotnull(unresolved_column), MISSING_PARENT
    )
    status_columns = {
        "reason": coalesce("reason", reason),
        "column_name": coalesce("column_name", null_key_column, unresolved_column),
        "released_load_id": when(
            is_loadable, greatest(lit(loads[0]), row_load_id, *parent_load_ids.values())
        ),
    }
    return df.withColumns(status_columns).select(*parked_table.columns)


def _with_parent_load_ids(
    df: DataFrame, entity: Entity, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``_<hub>`` per reference: the load in which the parent became available, or the row's own if on time.

    Late or missing parents are identified from the foreign keys alone. Only new rows that reference them are
    shuffled, along with the rows that were already waiting.
    """
    if not parents:
        return df
    incoming = df.where(isnull("reason"))
    key_filters = {}
    for hub, parent_keys in parents.items():
        key = build_join_key(entity, f"hk_{hub}")
        referenced_keys = incoming.groupBy(key.alias("_key")).agg(
            F.min("load_id").alias("load_id")
        )
        late_keys = referenced_keys.join(parent_keys, "_key", "left").where(
            f"(`_{hub}` <= load_id) IS NOT TRUE"
        )
        key_filters[hub] = KeyFilter(
            key, checkpoint_to_storage(KeyFilter.of(late_keys, col("_key")).bitmap)
        )
    possible_orphans, on_time = split_by_key_filters(incoming, *key_filters.values())
    possible_orphans = possible_orphans.union(df.where(isnotnull("reason")))
    for hub, parent_keys in parents.items():
        possible_orphans = lookup(
            possible_orphans.withColumn("_key", key_filters[hub].key),
            parent_keys,
            "_key",
        ).drop("_key")
    return on_time.withColumns(
        {f"_{hub}": col("load_id") for hub in parents}
    ).unionByName(possible_orphans)


def _get_available_parent_keys(
    warehouse: Warehouse,
    parent: Entity,
    classified: Mapping[str, DataFrame],
    first_load_id: str,
    referenced_keys: DataFrame,
) -> DataFrame:
    """Return a hub's keys with the first load in which each is available. Stored keys use this run's first load."""
    key = build_join_key(parent, parent.hash_key).alias("key")
    hub = warehouse.vault(f"hub_{parent.hub}").read()
    if parent.load_type == "append" and parent.identity() == parent.key:
        hub = prefilter_by_keys(hub, parent.key[0], referenced_keys)
    accepted_keys = (
        classified[parent.name]
        .where(isnotnull("released_load_id"))
        .select(key, "released_load_id")
    )
    return (
        accepted_keys.union(hub.select(key, lit(first_load_id)))
        .groupBy("key")
        .agg(F.min("released_load_id"))
    )


def _with_superseded(classified: DataFrame, entity: Entity) -> DataFrame:
    """Return parked rows, permanently flagged ``superseded`` if a newer row for the key loaded while they waited."""
    keyed = classified.withColumns(
        {
            "_key": build_join_key(entity, entity.hash_key),
            "_arrival": struct(*ARRIVAL_ORDER),
        }
    )
    parked = keyed.where(isnotnull("reason"))
    accepted_matches = split_by_key_filters(
        keyed.where(isnotnull("released_load_id")), KeyFilter.of(parked, col("_key"))
    ).caught
    # Aggregate to one entry per load so the collected list stays small however many rows a key has.
    latest_per_load = accepted_matches.groupBy("_key", "released_load_id").agg(
        F.max("_arrival").alias("arrival")
    )
    accepted_by_key = latest_per_load.groupBy("_key").agg(
        collect_list(struct("released_load_id", "arrival")).alias("_admitted")
    )
    is_superseded = expr(
        "exists(_admitted, a -> a.arrival > _arrival AND (a.released_load_id < released_load_id) IS NOT FALSE)"
    )
    parked = lookup(parked, accepted_by_key, "_key")
    return parked.withColumn(
        "superseded", (col("superseded") | is_superseded).eqNullSafe(True)
    ).select(classified.columns)
