"""Tests for the positional index, and for benchmark overlap against a brute-force n-gram scan."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from dropvault.llm import queries
from dropvault.llm.decontamination import measure_contamination, build_temp_index
from dropvault.llm.phrase_index import PhraseIndex
from dropvault.session import create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    build_edge_case_texts,
    to_multiset,
    documents,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def test_benchmark_overlap_matches_brute_force(spark, corpus, corpus_texts):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    expected = Counter(
        (
            *id_and_counts,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in brute_force.compute_contamination(
            corpus_texts, items
        )
    )
    assert to_multiset(queries.benchmark_overlap(spark, corpus)) == expected
    assert any(row[-1] for row in expected)


def test_edge_case_documents_and_items_match_brute_force(spark):
    question = generate_text(20, 15)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (9, "ONE"),
        (3, None),
        (4, "?!"),
        (None, generate_text(3, 20)),
        (5, "ha " * 13),
        (6, "äö İ K"),
    ]
    rows = [
        *build_edge_case_texts(),
        (20, question.upper().replace(" ", "_,")),
        (21, " ".join(question.split()[:12])),
        (22, "ha " * 30),
        (23, f"{question} {generate_text(21, 285)}"),
        (24, f"{question} {generate_text(21, 286)}"),
        (25, " ".join(reversed(question.split()))),
    ]
    index = build_temp_index(documents(spark, rows))
    for benchmark in (items, []):
        result_df = measure_contamination(
            index,
            add_conflicting_columns(create_small_df(spark, benchmark, ITEM_SCHEMA)),
        )
        assert to_multiset(
            result_df.drop("text_hash")
        ) == brute_force.compute_contamination(rows, benchmark)


def test_proximity_search_matches_within_slack(spark, tmp_path):
    texts = [
        "the quick zebra runs",
        "the very quick zebra never runs",
        "the quick zebra sits and waits and runs",
        "the quick runs",
    ]
    PhraseIndex.build(documents(spark, list(enumerate(texts))), str(tmp_path / "index"))
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases_df = create_small_df(
        spark, [(0, texts[0].split())], {"phrase": "bigint", "words": "array<string>"}
    )
    for slack, expected in ((0, [(0, 0)]), (1, [(0, 0), (1, 1)])):
        assert to_multiset(
            index.search(phrases_df, slack).join(index.documents(), "doc"),
            "doc_id",
            "start",
        ) == Counter(expected)
