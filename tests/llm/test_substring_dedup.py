"""Tests for substring deduplication against a brute-force comparison of all windows."""

from __future__ import annotations

from collections import Counter

import pytest

from dropvault.llm import queries
from dropvault.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import (
    build_edge_case_texts,
    to_multiset,
    documents,
    generate_text,
)


def test_repeated_passage_removal_matches_brute_force(spark, corpus, corpus_texts):
    assert to_multiset(
        queries.repeated_passages(spark, corpus)
    ) == brute_force.repeated_passages(corpus_texts, 50)


@pytest.mark.parametrize("window", [6, 50])
def test_edge_cases_and_widely_shared_passage_match_brute_force(spark, window):
    rows = [
        *build_edge_case_texts(),
        *(
            (
                500 - n,
                f"{generate_text(n, 30, vocabulary=3)} {generate_text(7, 49 + n % 3)} end{n}",
            )
            for n in range(200)
        ),
    ]
    result_rows = remove_repeated_passages(documents(spark, rows), window).collect()
    digests = [
        brute_force.sha256(" ".join(brute_force.words(row.kept_text)))
        for row in result_rows
    ]
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, digest)
        for row, digest in zip(result_rows, digests)
    ) == brute_force.repeated_passages(rows, window)
    assert {row.hashes for row in result_rows} == {"mine"}


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "d e f"),
        (3, "x\n\na b c d e f y\tz  a b c"),
        (4, "p q r p q r"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert (
        [tuple(interval) for interval in rows_by_id[3].removed],
        rows_by_id[3].kept_text,
    ) == ([(1, 7), (9, 12)], "x\n\ny\tz  ")
    assert rows_by_id[4].kept_text == "p q r p q r"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
