"""Tests that the Jaccard similarity join finds exactly the same pairs as an all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dropvault.llm import jaccard_join, queries
from dropvault.llm.jaccard_join import similarity_groups
from dropvault.llm.shingle_sets import (
    ShingleSet,
    candidate_pair_mask,
    links,
    is_matching_pair,
)
from tests.llm import brute_force
from tests.llm.samples import (
    build_edge_case_texts,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)


def build_edge_case_rows() -> list:
    """Build near-duplicates around the threshold, a transitive chain, boilerplate-heavy texts and random overlaps."""
    base_text = generate_text(10, 150)
    chain_words = generate_text(11, 400).split()
    shared_passage = generate_text(12, 60)
    texts = [
        *(apply_random_edits(base_text, n, n % 7) for n in range(150)),
        *(" ".join(chain_words[n : n + 100]) for n in range(0, 300, 7)),
        *(f"{shared_passage} {generate_text(100 + n, n % 25)}" for n in range(75)),
        *(generate_text(200 + n, 3 + n % 60, vocabulary=2) for n in range(150)),
    ]
    return [
        *build_edge_case_texts(),
        *((1000 + n * 7919 % 997, text) for n, text in enumerate(texts)),
    ]


def drop_link_counts(expected: Counter) -> Counter:
    return Counter(row[:3] for row in expected.elements())


def test_near_duplicate_groups_match_brute_force(spark, corpus, corpus_texts):
    assert to_multiset(
        queries.near_duplicate_groups(spark, corpus)
    ) == drop_link_counts(brute_force.compute_similarity_groups(corpus_texts, 4, 85))


def test_tiling_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 1024)
    result_df = similarity_groups(
        documents(spark, build_edge_case_rows()), 4, 0.85, count_links=True
    )
    assert to_multiset(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force.compute_similarity_groups(build_edge_case_rows(), 4, 85)


def test_skipping_connected_pairs_preserves_groups(spark):
    result_df = similarity_groups(documents(spark, build_edge_case_rows()))
    assert to_multiset(result_df.drop("text_hash")) == drop_link_counts(
        brute_force.compute_similarity_groups(build_edge_case_rows(), 5, 80)
    )


def to_shingle_sets(hash_sets) -> list[ShingleSet]:
    return [
        ShingleSet(len(hashes), np.array(sorted(hashes), np.uint64))
        for hashes in hash_sets
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=8),
    st.integers(1, 10),
)
def test_candidate_filters_have_no_false_negatives(hash_sets, threshold_tenths):
    sets = to_shingle_sets(hash_sets)
    threshold = Fraction(threshold_tenths, 10)
    expected = [
        [Fraction(len(a & b), len(a | b)) >= threshold for b in hash_sets]
        for a in hash_sets
    ]
    assert links(sets, sets, threshold, 4).tolist() == expected
    assert [
        [is_matching_pair(a, b, threshold, 4) for b in sets] for a in sets
    ] == expected


def test_each_additional_ordering_prunes_candidates():
    rng = np.random.default_rng(0)
    sets = to_shingle_sets(rng.choice(400, 20, replace=False) for _ in range(100))
    n_pairs_1, n_pairs_2, n_pairs_3 = (
        candidate_pair_mask(sets, sets, Fraction(4, 5), n_orderings).sum()
        for n_orderings in (1, 2, 3)
    )
    assert n_pairs_1 > 2 * n_pairs_2 > 3 * n_pairs_3
