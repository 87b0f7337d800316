"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    isnull,
    lead,
    lit,
    pmod,
    xxhash64,
)

from dropvault.session import checkpoint_to_storage

BROADCAST_ROW_LIMIT = 500_000

# Maximum number of ranges, and of 64-bit bitmap words, used to summarize a key set of any size.
KEY_RANGES = 32
BITMAP_WORDS = 2**21

JoinKey = str | Sequence[str] | Mapping[str, str]


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKey,
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Equi-join ``other`` to ``rows`` so that adaptive query execution (AQE) can split skewed keys across tasks.

    ``on`` names the shared join keys, or maps the key columns of ``rows`` to those of ``other``. The key columns of
    ``other`` are dropped from the result. ``where`` is an additional join condition.

    AQE broadcasts ``other`` if it is small at runtime. Otherwise it splits a skewed join only if both sides were
    shuffled for that join and no downstream operator relies on its partitioning. Deduplicating by the same key just
    before the join, or grouping by it afterwards, would silently leave a skewed key in one task. To prevent this, the
    keys are wrapped in an identity function before and after the join, hiding the partitioning from the optimizer.
    """
    key_map = _normalize_join_keys(on)
    aliases = {right: f"_lookup_{right}" for right in key_map.values()}
    condition = " AND ".join(
        [
            *(f"`{left}` = `{aliases[right]}`" for left, right in key_map.items()),
            f"({where})",
        ]
    )
    joined = rows.join(
        _with_opaque_keys(other, other.columns, aliases), expr(condition), how
    )
    output_cols = [name for name in joined.columns if name not in aliases.values()]
    return _with_opaque_keys(joined, output_cols, dict(zip(key_map, key_map)))


def lookup_as_of(
    rows: DataFrame, versions: DataFrame, on: JoinKey, at: str, since: str
) -> DataFrame:
    """Left as-of join each row to its key's latest version with ``since`` <= ``at``.

    ``versions`` must have at most one row per key and load, which bounds the number of join candidates per row.
    """
    key_window = Window.partitionBy(*_normalize_join_keys(on).values()).orderBy(since)
    periods = versions.withColumn("_until", lead(since).over(key_window))
    return lookup(rows, periods, on, where=in_period(at, since, "_until")).drop(
        "_until"
    )


def in_period(at: str, since: str, until: str) -> str:
    """Build the SQL predicate ``since <= at < until``, where a null ``until`` means the period is open-ended."""
    return f"{since} <= {at} AND ({until} IS NULL OR {at} < {until})"


def prefilter_by_keys(target: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Filter ``target``, without shuffling it, to rows whose ``column`` is null or in ``keys``, plus false positives.

    Keys outside the target's min/max cannot match and are discarded, which in a new month is nearly all of them. The
    rest build two filters of bounded size. Min/max ranges per block of the key space are pushed down to the Parquet
    scan for data skipping. A bitmap of key hashes then filters the scanned rows, even if keys are widely scattered.
    """
    min_key, max_key = target.agg(F.min(column), F.max(column)).first()
    key = col("_key")
    candidates = (
        keys.toDF("_key")
        .select(key.cast(target.schema[column].dataType))
        .where(key.between(min_key, max_key))
    )
    fraction = (
        (key.cast("double") - min_key) / float(max_key - min_key + 1)
        if isinstance(min_key, int)
        else lit(0)
    )
    ranges = (
        candidates.groupBy(floor(fraction * KEY_RANGES).alias("block"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    target = target.where(
        reduce(
            or_,
            (col(column).between(*bounds) for _, *bounds in sorted(ranges)),
            isnull(column),
        )
    )
    if all(lower == upper for _, lower, upper in ranges):
        return target

    word_index, bit_mask = _bitmap_position(key)
    bitmap = candidates.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = _bitmap_position(col(column))
    joined = target.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.where(isnull(column) | (col("_bits").bitwiseAND(bit_mask) != 0)).drop(
        "_word", "_bits"
    )


def broadcast_if_small(
    rows: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``row_limit`` rows.

    Intended for small aggregates of large inputs, whose size Spark would otherwise learn only after shuffling
    the other side of the join. Larger results fall back to a regular shuffle join.
    """
    rows = checkpoint_to_storage(rows)
    return broadcast(rows) if rows.count() <= row_limit else rows


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name as a balanced tree, which Spark analyzes much faster than a long chain."""
    tables = list(tables)
    if len(tables) < 2:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(union_all(tables[middle:]))


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending a ``label_col`` column that holds each table's name."""
    return union_all(
        rows.select(lit(name).alias(label_col), "*") for name, rows in tables.items()
    )


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and single-bit mask for a key."""
    return pmod(xxhash64(key), BITMAP_WORDS), call_function(
        "shiftleft", lit(1).cast("long"), F.hash(key)
    )


def _normalize_join_keys(on: JoinKey) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _with_opaque_keys(
    rows: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Select ``columns``, wrapping those in ``aliases`` in an identity function and renaming them."""
    quoted = {name: "`" + name.replace("`", "``") + "`" for name in columns}
    return rows.selectExpr(
        *(
            f"greatest({q}, {q}) AS `{aliases[c]}`" if c in aliases else q
            for c, q in quoted.items()
        )
    )
