"""Tests for optimized tree alignment against a naive dynamic programming reference."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from dropvault.llm.alignment import EQUAL_TEXT_WEIGHT, TreeSkeleton, align

# A text node is represented by its digest, and an element node by a (label, children) tuple.
NODE_STRATEGY = st.recursive(
    st.integers(1, 6),
    lambda nodes: st.tuples(st.integers(1, 2), st.lists(nodes, max_size=5)),
)


def skeleton(children: list) -> TreeSkeleton:
    rows = []

    def visit(node, parent: int) -> None:
        node_index = len(rows)
        is_text = isinstance(node, int)
        rows.append((parent, 0, node) if is_text else (parent, node[0], 0))
        for child in () if is_text else node[1]:
            visit(child, node_index)

    visit((1, children), -1)
    return TreeSkeleton(*zip(*rows))


def weight(a: TreeSkeleton, x: int, b: TreeSkeleton, y: int) -> int:
    return EQUAL_TEXT_WEIGHT if a.digests[x] == b.digests[y] != 0 else 1


def compute_reference_match_score(
    a: TreeSkeleton, x: int, b: TreeSkeleton, y: int
) -> int:
    if a.labels[x] != b.labels[y]:
        return 0
    scores = [[0] * (len(b.children[y]) + 1) for _ in range(len(a.children[x]) + 1)]
    for i, child_a in enumerate(a.children[x]):
        for j, child_b in enumerate(b.children[y]):
            match_score = scores[i][j] + compute_reference_match_score(
                a, child_a, b, child_b
            )
            scores[i + 1][j + 1] = max(scores[i][j + 1], scores[i + 1][j], match_score)
    return weight(a, x, b, y) + scores[-1][-1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(NODE_STRATEGY, max_size=6), st.lists(NODE_STRATEGY, max_size=6))
def test_alignment_is_valid_and_matches_reference_score(left, right):
    a, b = skeleton(left), skeleton(right)
    alignment = align(a, b)
    assert (
        alignment.weight
        == sum(weight(a, x, b, y) for x, y in alignment.pairs)
        == compute_reference_match_score(a, 0, b, 0)
    )
    assert all(a.labels[x] == b.labels[y] for x, y in alignment.pairs)
    assert all(
        (a.parents[x], b.parents[y]) in alignment.pairs for x, y in alignment.pairs if x
    )
    for node_indices in zip(*sorted(alignment.pairs)):
        assert list(node_indices) == sorted(set(node_indices))


def test_fully_aligns_long_shifted_lists():
    a, b = (
        skeleton([(2, [n]) for n in range(start, start + 2000)]) for start in (1, 4)
    )
    assert sum(a.digests[x] == b.digests[y] != 0 for x, y in align(a, b).pairs) == 1997
