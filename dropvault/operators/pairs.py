"""Find item pairs that share several groups, using an exact overlap join with prefix filtering.

Prefix filtering is from Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning" (ICDE 2006). Two items that share n groups must share one outside the n - 1 largest groups of either item.
Those largest groups (the item's suffix) can be excluded from candidate generation and checked only during verification.
A group that contains a large fraction of all items is in every member's suffix, so it is never expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from dropvault.operators.history import get_top_n_rows
from dropvault.operators.joins import broadcast_if_small, lookup
from dropvault.session import checkpoint_to_storage

TILE_ITEMS = 128


def find_frequent_pairs(
    memberships: DataFrame, min_shared: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` sharing at least ``min_shared`` groups, given distinct ``group``/``item`` rows.

    ``shared`` is the number of common groups; ``groups_a`` and ``groups_b`` are each item's total group count.
    ``memberships`` is read several times, so it should be materialized.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    large_groups = broadcast_if_small(group_sizes.where(col("size") > tile_items))
    large_group_members = lookup(memberships, large_groups, "group", "inner")
    suffixes = (
        get_top_n_rows(
            large_group_members, ["item"], ["size DESC", "group"], min_shared - 1
        )
        .groupBy("item")
        .agg(collect_list("group").alias("held_back"))
    )
    frequent_items = broadcast_if_small(
        memberships.groupBy("item")
        .agg(count("*").alias("groups"))
        .where(col("groups") >= min_shared)
        .join(suffixes, "item", "left")
        .withColumn("held_back", coalesce("held_back", array()))
    )

    prefixes = lookup(memberships, frequent_items, "item", "inner").where(
        ~array_contains("held_back", col("group"))
    )
    candidates = (
        _generate_candidate_pairs(lookup(prefixes, large_groups, "group"), tile_items)
        .groupBy("a", "b", "unseen")
        .agg(count("*").alias("shared"))
        .where(col("shared") + col("unseen") >= min_shared)
    )
    for side in ("a", "b"):
        candidates = lookup(
            candidates,
            frequent_items.toDF(side, f"groups_{side}", f"held_back_{side}"),
            side,
            "inner",
        )
    candidates = checkpoint_to_storage(candidates)

    pair_cols = ["a", "b", "groups_a", "groups_b"]
    suffix_matches = candidates.select(
        *pair_cols, explode(array_union("held_back_a", "held_back_b")).alias("group")
    )
    for side in ("a", "b"):
        suffix_matches = lookup(
            suffix_matches,
            large_group_members,
            {"group": "group", side: "item"},
            "semi",
        )
    return (
        candidates.select(*pair_cols, "shared")
        .union(suffix_matches.select(*pair_cols, lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
        .where(col("shared") >= min_shared)
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_items: int) -> DataFrame:
    """Generate one row per item pair ``a`` < ``b`` for each group in both items' prefixes.

    Suffixes hold each item's largest groups, so the longer suffix length, ``unseen``, is an upper bound on additional
    shared groups. Large groups are split into tiles paired in separate tasks, so no row or task holds a whole one.
    """
    tile_count = coalesce(ceil(col("size") / tile_items), lit(1))
    tiles = prefixes.groupBy(
        "group", "size", pmod(xxhash64("item"), tile_count).alias("tile")
    ).agg(
        collect_list(struct("item", size("held_back").alias("unseen"))).alias("items")
    )
    same_tile_pairs = tiles.selectExpr(
        "items", "items AS others", "true AS is_one_tile"
    )
    large_group_tiles = tiles.where(isnotnull("size"))
    earlier_tiles_expr = "explode(sequence(0, tile - 1)) AS tile"
    replicated_tiles = large_group_tiles.where("tile > 0").selectExpr(
        "group", earlier_tiles_expr, "items AS others"
    )
    cross_tile_pairs = large_group_tiles.join(
        replicated_tiles, ["group", "tile"]
    ).selectExpr("items", "others", "false")
    return (
        same_tile_pairs.union(cross_tile_pairs)
        .select(explode("items").alias("one"), "others", "is_one_tile")
        .select("one", explode("others").alias("other"), "is_one_tile")
        .where(~col("is_one_tile") | (col("one.item") < col("other.item")))
        .select(
            least("one.item", "other.item").alias("a"),
            greatest("one.item", "other.item").alias("b"),
            greatest("one.unseen", "other.unseen").alias("unseen"),
        )
    )
