"""Align two pages using simple tree matching.

Based on Yang, "Identifying syntactic differences between two programs" (1991): nodes match if their labels and
parents match, and children are aligned in order by dynamic programming. This version gives equal text extra weight.

Two subtrees have the same *kind* if they differ only in text absent from the other page. Neither has a better match,
so the common prefix and suffix of two child lists are matched directly, and only the rest needs the quadratic search.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

EQUAL_TEXT_WEIGHT = 3


@dataclass(slots=True)
class TreeSkeleton:
    """A tree's structure without its text, in document order. ``digests`` has a hash per text node, 0 per element."""

    parents: Sequence[int]
    labels: Sequence[int]
    digests: Sequence[int]
    children: list[list[int]] = field(init=False)

    def __post_init__(self) -> None:
        self.children = [[] for _ in self.parents]
        for node, parent in enumerate(self.parents[1:], 1):
            self.children[parent].append(node)

    def subtree(self, node: int) -> range:
        """Return the index range of a node and its descendants."""
        last = node
        while self.children[last]:
            last = self.children[last][-1]
        return range(node, last + 1)


class Matching(NamedTuple):
    """Matched node pairs and their total weight: 1 per pair, or ``EQUAL_TEXT_WEIGHT`` for equal text nodes."""

    weight: int
    pairs: list[tuple[int, int]]


def align(a: TreeSkeleton, b: TreeSkeleton) -> Matching:
    """Return the maximum-weight top-down, order-preserving matching of two trees, with no limit on fan-out."""
    return _Matcher(a, b).match(0, 0)


class _Matcher:
    def __init__(self, a: TreeSkeleton, b: TreeSkeleton):
        self.a, self.b = a, b
        shared_digests = set(a.digests).intersection(b.digests) - {0}
        kind_ids = {}
        self.kinds_a, self.limits_a = _subtree_types_and_bounds(
            a, shared_digests, kind_ids
        )
        self.kinds_b, self.limits_b = _subtree_types_and_bounds(
            b, shared_digests, kind_ids
        )

    def match(self, x: int, y: int) -> Matching:
        if self.kinds_a[x] == self.kinds_b[y]:
            return Matching(
                self.limits_a[x], list(zip(self.a.subtree(x), self.b.subtree(y)))
            )
        xs, ys = self.a.children[x], self.b.children[y]
        prefix = self._while_alike(zip(xs, ys))
        xs, ys = xs[len(prefix) :], ys[len(prefix) :]
        suffix = self._while_alike(zip(reversed(xs), reversed(ys)))
        matches = [
            *prefix,
            *self._in_order(xs[: len(xs) - len(suffix)], ys[: len(ys) - len(suffix)]),
            *suffix,
        ]
        pairs = [
            (x, y),
            *(pair for child_match in matches for pair in child_match.pairs),
        ]
        return Matching(1 + sum(child_match.weight for child_match in matches), pairs)

    def _while_alike(self, pairs: Iterable[tuple[int, int]]) -> list[Matching]:
        same_kind_pairs = takewhile(
            lambda pair: self.kinds_a[pair[0]] == self.kinds_b[pair[1]], pairs
        )
        return [self.match(x, y) for x, y in same_kind_pairs]

    def _in_order(self, xs: list[int], ys: list[int]) -> list[Matching]:
        """Find the optimal alignment of two sibling lists. Each DP cell is (weight, last match, backpointer)."""
        prev_row = [(0, None, None)] * (len(ys) + 1)
        for x in xs:
            row = [prev_row[0]]
            label = self.a.labels[x]
            upper_bound = self.limits_a[x]
            for y, diagonal, best in zip(ys, prev_row, prev_row[1:]):
                if row[-1][0] > best[0]:
                    best = row[-1]
                threshold = best[0] - diagonal[0]
                if (
                    upper_bound > threshold
                    and self.limits_b[y] > threshold
                    and label == self.b.labels[y]
                ):
                    child_match = self.match(x, y)
                    if child_match.weight > threshold:
                        best = (diagonal[0] + child_match.weight, child_match, diagonal)
                row.append(best)
            prev_row = row
        matches, (_, child_match, backpointer) = [], prev_row[-1]
        while child_match:
            matches.append(child_match)
            _, child_match, backpointer = backpointer
        return matches


def _subtree_types_and_bounds(
    tree: TreeSkeleton, shared_digests: set[int], kind_ids: dict[tuple, int]
) -> tuple[list[int], list[int]]:
    """Return each subtree's kind ID and an upper bound on its matching weight."""
    kinds = [0] * len(tree.parents)
    upper_bounds = [0] * len(tree.parents)
    for node in reversed(range(len(tree.parents))):
        digest = tree.digests[node] if tree.digests[node] in shared_digests else 0
        signature = (
            tree.labels[node],
            digest,
            *map(kinds.__getitem__, tree.children[node]),
        )
        kinds[node] = kind_ids.setdefault(signature, len(kind_ids))
        upper_bounds[node] += EQUAL_TEXT_WEIGHT if digest else 1
        if node:
            upper_bounds[tree.parents[node]] += upper_bounds[node]
    return kinds, upper_bounds
