"""Group near-duplicate documents using an exact Jaccard self-join with prefix filtering under multiple global orderings.

1. Prefilter in shingle hash order: a document whose extended prefix overlaps too little with the union of all other
   prefixes cannot match. This prunes most of a corpus. The remaining shingle sets are deduplicated.
2. Sort each set by ascending shingle frequency, which keeps boilerplate out of its prefix.
3. Compare each set with one *leader*, the most representative set that shares a prefix shingle with it. Sets that
   match the same leader form one *cell*, and those that fail to match it form another. The former are already
   connected and need no pairwise comparison, so a large near-duplicate cluster costs one comparison per member.
4. Compare cells that share a prefix shingle, split into tiles of bounded size. A candidate pair is verified only if
   its prefixes also overlap under every additional ordering.
5. Compute connected components over the matching pairs.

No filter produces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from dropvault.llm.batches import sizes_to_offsets, positions_in_list, parent_indices
from dropvault.llm.frames import (
    materialize_and_clean_up,
    select_hashed_texts,
    select_doc_keys,
    shuffle_partitions,
    materialize,
    with_arrow_columns,
    drop_by_doc_keys,
)
from dropvault.llm.recurrence import find_shared_hashes
from dropvault.llm.shingle_sets import (
    ShingleSet,
    min_overlap,
    links,
    is_matching_pair,
    compute_shingle_sets,
)
from dropvault.llm.words import splitmix64
from dropvault.operators.components import connected_components
from dropvault.operators.joins import lookup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_ORDERINGS = 3

# Target number of sets per tile. A tile holds fewer if their combined size reaches roughly TILE_SHINGLES.
SETS_PER_TILE = 512
TILE_SHINGLES = 2**18


def similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    orders: int = NUM_ORDERINGS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for each row of ``docs``.

    Two rows match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.
    ``component_id`` is the minimum id in the row's connected component. ``count_links`` adds ``n_links``, the number
    of other rows that a row matches. This requires comparing all near-duplicates of a text, at quadratic cost.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id form a single node
    with the edges of all their texts. A row with a null id has no matches and no component. Other columns are ignored.
    """
    threshold = Fraction(similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1 or width < 1 or orders < 1:
        raise ValueError(
            "similarity must be in (0, 1], and width and orders at least 1"
        )

    prefiltered = _prefilter_texts(
        select_hashed_texts(docs), width, threshold, count_links
    )
    candidates = prefiltered.where(col("digest").isNotNull())
    deduplicated = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    sets = materialize(
        deduplicated.withColumns(
            {"set_no": monotonically_increasing_id(), "size": F.size("shingles")}
        ),
        "sets",
    )
    members = _assign_cells(
        _sort_shingles_by_frequency(sets, threshold), threshold, orders
    )
    matches = _compare_cells(members, threshold, orders, count_links)

    duplicate_edges = lookup(
        candidates.select("doc_id", "digest"),
        sets.select("digest", "first_id"),
        ["digest"],
        "inner",
    )
    leader_edges = members.where("linked").select("first_id", "leader_id")
    edges = (
        duplicate_edges.select("doc_id", "first_id")
        .union(leader_edges)
        .union(matches.select("first_id", "reached"))
    )
    components = connected_components(edges.toDF("a", "b"))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    doc_components = lookup(components, component_ids, ["component"], "inner").select(
        col("node").alias("doc_id"), "component_id"
    )

    result = lookup(prefiltered.drop("shingles"), doc_components, ["doc_id"])
    columns = [
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        "text_hash",
    ]
    if count_links:
        match_counts = matches.groupBy("set_no").agg(
            F.sum("partners").alias("partners")
        )
        counts = sets.join(match_counts, "set_no", "left").select(
            "digest", "copies", "partners"
        )
        result = lookup(result, counts, ["digest"])
        columns.append(
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links")
        )
    return result.select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows whose id is null or the minimum of their near-duplicate group. All columns are preserved."""

    def find_duplicate_keys() -> DataFrame:
        return select_doc_keys(
            similarity_groups(docs, width, similarity), "doc_id != component_id"
        )

    return drop_by_doc_keys(
        docs, materialize_and_clean_up(find_duplicate_keys, "near-duplicates")
    )


def _prefilter_texts(
    texts: DataFrame, width: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Compute ``n_shingles`` for every row, plus ``shingles`` and their ``digest`` for rows that may have a match.

    If the prefixes of a similar pair are extended to cover its first k common shingles, they overlap by at least k.
    """

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-min_overlap(sizes, threshold) // 3)

    def extract_prefixes(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, offsets = compute_shingle_sets(values, width)
        sizes = np.diff(offsets)
        row_indices = parent_indices(offsets)
        in_prefix = (
            positions_in_list(offsets)
            < (sizes - min_overlap(sizes, threshold) + min_prefix_overlap(sizes))[
                row_indices
            ]
        )
        return (
            row_indices[in_prefix],
            shingles[in_prefix],
            splitmix64(shingles[in_prefix]),
        )

    def prefilter_batch(values: pa.Array, n_shared: pa.Array) -> tuple:
        shingles, offsets = compute_shingle_sets(values, width)
        sizes = np.diff(offsets)
        # The matching set may be as small as the minimum overlap, in which case its lower prefix overlap bound applies.
        is_candidate = (sizes > 0) & (
            n_shared.fill_null(0).to_numpy()
            >= min_prefix_overlap(min_overlap(sizes, threshold))
        )
        shingles, offsets = shingles[np.repeat(is_candidate, sizes)].view(
            np.int64
        ), sizes_to_offsets(sizes * is_candidate)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
            for a, b in pairwise(offsets.tolist())
        ]
        return (
            sizes,
            digests,
            pa.ListArray.from_arrays(offsets.astype(np.int32), shingles),
        )

    shared = find_shared_hashes(texts, extract_prefixes, spare_first=False)
    shared = shared.selectExpr("doc_id", "length(hashes) div 8 AS n_shared")
    if count_links:
        # Matches between rows with the same id don't affect grouping but must be counted, so keep all such rows.
        duplicate_ids = (
            texts.groupBy("doc_id")
            .count()
            .where("count > 1")
            .select("doc_id", lit(2**62))
        )
        shared = (
            shared.union(duplicate_ids)
            .groupBy("doc_id")
            .agg(F.max("n_shared").alias("n_shared"))
        )
    with_counts = lookup(texts, shared, ["doc_id"])
    schema = "n_shingles long, digest binary, shingles array<long>"
    prefiltered = with_arrow_columns(
        with_counts, [col("text"), col("n_shared")], schema, prefilter_batch
    )
    return materialize(prefiltered.drop("text", "n_shared"), "screened")


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort ``shared`` shingles by frequency and drop sets with too few. A lower ``rank`` is more representative."""
    postings = sets.select("set_no", explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    sorted_sets = (
        lookup(postings, frequencies, ["shingle"], "inner")
        .repartition("set_no")
        .groupBy("set_no")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.sum("holders").alias("holders"),
        )
    )
    with_metadata = sorted_sets.join(
        sets.select("set_no", "first_id", "copies", "size"), "set_no"
    )
    rank = struct((-col("holders") / col("size")).alias("rarity"), "set_no")
    return materialize(
        with_metadata.where(_prefix_length(threshold) > 0)
        .withColumn("rank", rank)
        .drop("holders"),
        "ordered",
    )


def _prefix_length(threshold: Fraction) -> Column:
    required_overlap = expr(
        f"(size * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    return (F.size("shared") - required_overlap + 1).cast("int")


def _prefix_postings(
    sets: DataFrame, threshold: Fraction, *passthrough_cols: str
) -> DataFrame:
    """Return one row per prefix ``shingle``. ``reach`` is the max size of a match whose first common shingle it is."""
    prefix = posexplode(F.slice("shared", 1, _prefix_length(threshold))).alias(
        "place", "shingle"
    )
    postings = sets.withColumn("n_shared", F.size("shared")).select(
        *passthrough_cols, "size", "n_shared", prefix
    )
    num_plus_denom = threshold.numerator + threshold.denominator
    return postings.withColumn(
        "reach",
        expr(
            f"(n_shared - place) * {num_plus_denom}L div {threshold.numerator} - size"
        ),
    )


def _assign_cells(sets: DataFrame, threshold: Fraction, orders: int) -> DataFrame:
    """Assign each set a ``cell``, a ``leader_id`` and a ``linked`` flag for whether it matches that leader."""
    postings = _prefix_postings(sets, threshold, "set_no", "rank")
    best_ranks = postings.groupBy("shingle").agg(F.min("rank").alias("best"))
    leader_candidates = lookup(
        postings.select("shingle", "set_no"), best_ranks, ["shingle"], "inner"
    )
    assignments = leader_candidates.groupBy("set_no").agg(
        F.min("best")["set_no"].alias("leader")
    )
    leaders = sets.selectExpr(
        "set_no AS leader",
        "first_id AS leader_id",
        "size AS leader_size",
        "shared AS leader_shared",
    )
    with_leaders = lookup(
        sets.drop("rank").join(assignments, "set_no"), leaders, ["leader"], "inner"
    )

    def compare_to_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _to_shingle_sets(batch["size"], batch["shared"]),
                _to_shingle_sets(batch["leader_size"], batch["leader_shared"]),
            )
            is_match = pa.array(
                [
                    is_matching_pair(member, leader, threshold, orders)
                    for member, leader in pairs
                ],
                pa.bool_(),
            )
            yield batch.drop_columns(["leader_size", "leader_shared"]).append_column(
                "linked", is_match
            )

    schema = (
        with_leaders.drop("leader_size", "leader_shared")
        .withColumn("linked", lit(None).cast("boolean"))
        .schema
    )
    cell = col("leader") * 2 + col("linked").cast("long")
    return materialize(
        with_leaders.mapInArrow(compare_to_leaders, schema).withColumn("cell", cell),
        "cells",
    )


def _candidate_cell_pairs(
    members: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return the cell pairs (``cell_a`` <= ``cell_b``) that pass the prefix filter under the frequency ordering."""
    postings = (
        _prefix_postings(members, threshold, "cell", "linked")
        .groupBy("shingle", "cell", "linked")
        .agg(F.max("reach").alias("reach"), F.min("size").alias("size"))
    )
    # The smaller set of a pair needs reach >= size, which only holds for roughly the first half of its prefix.
    short_prefixes = postings.where(col("reach") >= col("size")).select(
        "shingle", "cell", "reach", "size"
    )
    pairs = lookup(
        postings,
        short_prefixes.toDF("shingle", "other", "other_reach", "other_size"),
        ["shingle"],
        "inner",
    )
    pairs = pairs.where(
        (col("reach") >= col("other_size")) & (col("other_reach") >= col("size"))
    )
    if not count_links:
        pairs = pairs.where((col("cell") != col("other")) | ~col("linked"))
    return pairs.select(
        least("cell", "other").alias("cell_a"),
        greatest("cell", "other").alias("cell_b"),
    ).distinct()


def _compare_cells(
    members: DataFrame, threshold: Fraction, orders: int, count_links: bool
) -> DataFrame:
    """Compare candidate cells tile by tile, returning one row per matched set and tile pair.

    ``reached`` is the minimum id reachable within the tile pair, and ``partners`` is the number of matching rows.
    """
    weight = greatest(F.size("shared"), lit(TILE_SHINGLES // SETS_PER_TILE))
    tile_counts = materialize(
        members.groupBy("cell").agg(
            ceil(F.sum(weight) / TILE_SHINGLES).alias("n_tiles")
        ),
        "cuts",
    )
    tiles = materialize(
        lookup(members, tile_counts, ["cell"], "inner")
        .groupBy("cell", pmod(xxhash64("set_no"), col("n_tiles")).alias("tile"))
        .agg(
            collect_list(
                struct("set_no", "first_id", "copies", "size", "shared")
            ).alias("sets")
        ),
        "tiles",
    )
    pairs = _candidate_cell_pairs(members, threshold, count_links)
    for side in "ab":
        pairs = lookup(
            pairs,
            tile_counts.toDF(f"cell_{side}", "n_tiles"),
            [f"cell_{side}"],
            "inner",
        )
        pairs = pairs.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col("n_tiles") - 1))
        ).drop("n_tiles")
    pairs = pairs.where(
        (col("cell_a") < col("cell_b")) | (col("tile_a") <= col("tile_b"))
    )
    for side in "ab":
        join_keys = [f"cell_{side}", f"tile_{side}"]
        pairs = lookup(
            pairs, tiles.toDF(*join_keys, f"sets_{side}"), join_keys, "inner"
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                _tile_links(a.values, b.values, threshold, orders)
                for a, b in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.hstack(matches)),
                names=["set_no", "first_id", "reached", "partners"],
            )

    repartitioned = pairs.repartition(
        shuffle_partitions(pairs.sparkSession), "cell_a", "tile_a", "cell_b", "tile_b"
    )
    schema = "set_no long, first_id long, reached long, partners long"
    return materialize(
        repartitioned.select("sets_a", "sets_b").mapInArrow(compare_tiles, schema),
        "links",
    )


def _tile_links(
    a: pa.StructArray, b: pa.StructArray, threshold: Fraction, orders: int
) -> np.ndarray:
    """Compute the ``_compare_cells`` columns for one tile pair: at most one row per set, however many pairs match."""
    adjacency = links(
        *(
            _to_shingle_sets(tile.field("size"), tile.field("shared"))
            for tile in (a, b)
        ),
        threshold,
        orders,
    )
    (set_nos_a, ids_a, copies_a), (set_nos_b, ids_b, copies_b) = (
        [tile.field(name).to_numpy() for name in ("set_no", "first_id", "copies")]
        for tile in (a, b)
    )
    if set_nos_a[0] == set_nos_b[0]:
        adjacency = np.triu(adjacency, 1)
    min_ids_a, min_ids_b = _min_reachable_ids(adjacency, ids_a, ids_b)
    result = np.hstack(
        (
            [set_nos_a, ids_a, min_ids_a, adjacency @ copies_b],
            [set_nos_b, ids_b, min_ids_b, copies_a @ adjacency],
        )
    )
    return np.ascontiguousarray(result[:, result[3] > 0])


def _min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum id reachable from each row and column of a bipartite adjacency matrix by label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, col_ids
        row_ids = new_row_ids


def _to_shingle_sets(sizes: pa.Array, shared: pa.ListArray) -> list[ShingleSet]:
    shingles = shared.flatten().to_numpy().view(np.uint64)
    bounds = pairwise(sizes_to_offsets(shared.value_lengths().to_numpy()).tolist())
    return [
        ShingleSet(size, shingles[start:end])
        for size, (start, end) in zip(sizes.to_pylist(), bounds)
    ]
