"""Task-local operations on word shingle sets: construction, prefix filtering and comparison of two small groups.

Sort all sets by one global order. If two sets have at least ``o`` shingles in common, the first common shingle is in
the prefix of each: its first ``size - o + 1`` shingles. This holds for every order, so a pair can be pruned as soon as
its prefixes are disjoint under any one of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dropvault.llm.batches import (
    sizes_to_offsets,
    positions_in_list,
    parent_indices,
    run_start_mask,
)
from dropvault.llm.words import hash_words, splitmix64, rabin_karp

COLUMN_BATCH_SIZE = 4096


class ShingleSet(NamedTuple):
    """A set's total ``size`` and the shingles it shares with other sets, rarest first.

    The omitted shingles cannot match and are treated as sorting first under every order.
    """

    size: int
    shared: np.ndarray

    def prefix(self, order: int, threshold: Fraction) -> np.ndarray:
        """Return the shared shingles in the prefix. Order 0 sorts by frequency; all others are pseudo-random."""
        length = max(len(self.shared) - min_overlap(self.size, threshold) + 1, 0)
        return (np.sort(splitmix64(self.shared, order)) if order else self.shared)[
            :length
        ]


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles in ascending order, and their offsets.

    ASCII case is ignored. A text with fewer than ``width`` words is a single shingle, and one without words has none.
    """
    words, word_offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    offsets = sizes_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    rows = parent_indices(offsets)
    starts = word_offsets[rows] + positions_in_list(offsets)
    shingles = splitmix64(
        rabin_karp(words, starts, np.minimum(starts + width, word_offsets[rows + 1]))
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(rows, shingles)
    return shingles[is_distinct], sizes_to_offsets(is_distinct)[offsets]


def min_overlap(size, threshold: Fraction):
    """Return the minimum number of shingles that a set of this size must share with any similar set."""
    return -(-size * threshold.numerator // threshold.denominator)


def is_similar(overlap, size_a, size_b, threshold: Fraction):
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= threshold.numerator * (
        size_a + size_b - overlap
    )


def is_matching_pair(
    a: ShingleSet, b: ShingleSet, threshold: Fraction, n_orders: int
) -> bool:
    """Return whether two sets pass the prefix filter under every order and meet the similarity threshold."""

    def count_overlap(x: np.ndarray, y: np.ndarray) -> int:
        return len(np.intersect1d(x, y, assume_unique=True))

    is_candidate = all(
        count_overlap(a.prefix(order, threshold), b.prefix(order, threshold))
        for order in range(n_orders)
    )
    return is_candidate and is_similar(
        count_overlap(a.shared, b.shared), a.size, b.size, threshold
    )


def candidate_pair_mask(
    left: Sequence[ShingleSet],
    right: Sequence[ShingleSet],
    threshold: Fraction,
    n_orders: int,
) -> np.ndarray:
    """Return a boolean matrix of the pairs that pass the size filter and all ``n_orders`` prefix filters."""
    sizes_a = _set_sizes(left)[:, None]
    sizes_b = _set_sizes(right)
    mask = is_similar(np.minimum(sizes_a, sizes_b), sizes_a, sizes_b, threshold)
    for order in range(n_orders):
        if mask.any():
            mask &= (
                _intersection_sizes(
                    *(
                        [shingle_set.prefix(order, threshold) for shingle_set in side]
                        for side in (left, right)
                    )
                )
                > 0
            )
    return mask


def links(
    left: Sequence[ShingleSet],
    right: Sequence[ShingleSet],
    threshold: Fraction,
    n_orders: int,
) -> np.ndarray:
    """Return a boolean matrix of similar pairs. Full intersections are computed only for sets in a candidate pair."""
    mask = candidate_pair_mask(left, right, threshold, n_orders)
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    if len(rows):
        overlaps = _intersection_sizes(
            [left[row].shared for row in rows],
            [right[column].shared for column in columns],
        )
        mask[np.ix_(rows, columns)] &= is_similar(
            overlaps,
            _set_sizes(left)[rows, None],
            _set_sizes(right)[columns],
            threshold,
        )
    return mask


def _set_sizes(sets: Sequence[ShingleSet]) -> np.ndarray:
    return np.array([shingle_set.size for shingle_set in sets], np.int64)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of indicator matrices over the shingles common to both sides."""
    values = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(
        *(ordered[run_start_mask(ordered)] for ordered in map(np.sort, values)),
        assume_unique=True,
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return overlaps
    sparse_indices = []
    for side, shingles in zip((left, right), values):
        columns = np.searchsorted(common, shingles) % len(common)
        is_common = common[columns] == shingles
        sparse_indices.append(
            (
                len(side),
                parent_indices(
                    sizes_to_offsets([len(shingle_set) for shingle_set in side])
                )[is_common],
                columns[is_common],
            )
        )
    for start in range(0, len(common), COLUMN_BATCH_SIZE):
        matrices = []
        for n_rows, rows, columns in sparse_indices:
            in_batch = (columns >= start) & (columns < start + COLUMN_BATCH_SIZE)
            matrices.append(
                np.zeros(
                    (n_rows, min(COLUMN_BATCH_SIZE, len(common) - start)), np.float32
                )
            )
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
