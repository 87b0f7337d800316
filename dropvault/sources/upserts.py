"""Merge-on-read upserts whose cost scales with the batch size rather than the table size.

Corrections are spread across the full history, so with any partitioning scheme, rewriting the affected partitions
would rewrite most of the table. Instead, an upsert appends one part containing the new rows for the affected keys
and a tombstone for each of those keys that already had rows. ``get_live_rows`` filters out tombstoned rows at read
time. Parts are compacted as they accumulate, which permanently removes those rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from dropvault.operators.joins import broadcast_if_small, lookup, prefilter_by_keys
from dropvault.session import checkpoint_to_storage
from dropvault.sources.tables import Table

PARTS_PER_FOLD = 8


def upsert(
    table: Table,
    updates: DataFrame,
    keys: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the live rows for ``keys`` with the result of applying ``merge_fn`` to their union with ``updates``.

    ``merge_fn`` receives rows with the schema of ``updates``. Rows for other keys are neither shuffled nor rewritten.
    """
    key_columns = keys.columns
    merge_id = 1 + max((int(part.rstrip("+")) for part in table.parts()), default=0)
    existing = updates.limit(0)
    if table.exists():
        candidates = get_live_rows(
            prefilter_by_keys(table.read(), key_columns[0], keys.select(key_columns[0]))
        )
        existing = checkpoint_to_storage(
            lookup(candidates, keys.distinct(), key_columns, "semi").select(
                updates.columns
            )
        )
    tombstones = (
        existing.select(key_columns)
        .distinct()
        .withColumn("_retired", struct(*key_columns))
    )
    rows = merge_fn(existing.union(updates)).unionByName(
        tombstones, allowMissingColumns=True
    )
    table.append(
        cluster_by_key(rows.withColumn("_merge", lit(merge_id)), key_columns[0]),
        f"{merge_id:012d}",
    )
    compact_parts(table, key_columns[0], without_retired_rows)


def get_live_rows(stored: DataFrame) -> DataFrame:
    """Return the rows not superseded by a tombstone, or all rows if the table is not maintained by ``upsert``."""
    return without_retired_rows(stored, whole=True).drop("_retired", "_merge")


def without_retired_rows(stored: DataFrame, whole: bool) -> DataFrame:
    """Drop rows superseded by a tombstone in ``stored``. Keep the tombstones unless it is the ``whole`` table."""
    if "_retired" not in stored.columns:
        return stored
    key_columns = stored.schema["_retired"].dataType.names
    is_tombstone = isnotnull("_retired")
    tombstones = broadcast_if_small(
        stored.where(is_tombstone)
        .groupBy(key_columns)
        .agg(F.max("_merge").alias("_since"))
    )
    live_rows = lookup(
        stored.where(~is_tombstone),
        tombstones,
        key_columns,
        "anti",
        where="_merge < _since",
    )
    if whole:
        return live_rows
    tombstone_rows = tombstones.select(
        *key_columns,
        struct(*key_columns).alias("_retired"),
        col("_since").alias("_merge"),
    )
    return live_rows.unionByName(tombstone_rows, allowMissingColumns=True)


def compact_parts(
    table: Table, sort_column: str, compact_fn: Callable[[DataFrame, bool], DataFrame]
) -> None:
    """Compact each level that reaches ``PARTS_PER_FOLD`` parts into one part, named after the last with a "+" suffix.

    Tiered compaction keeps both the part count and write amplification logarithmic in the number of batches.
    ``compact_fn`` receives the parts' rows and a flag indicating whether they make up the whole table.
    """
    for level in count():
        parts = [part for part in table.parts() if part.count("+") == level]
        if len(parts) < PARTS_PER_FOLD:
            return
        is_whole_table = parts == table.parts()
        table.rewrite(
            parts,
            lambda rows: cluster_by_key(compact_fn(rows, is_whole_table), sort_column),
            parts[-1] + "+",
        )


def cluster_by_key(rows: DataFrame, sort_column: str) -> DataFrame:
    """Rebalance rows to right-size output files, and sort within partitions so scans can skip Parquet pages."""
    return rows.hint("rebalance").sortWithinPartitions(sort_column)
