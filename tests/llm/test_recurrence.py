"""Tests that shared hash detection is exact for any shuffle count and that blocks stay large and evenly distributed."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dropvault.llm import recurrence
from dropvault.llm.batches import parent_indices
from dropvault.llm.recurrence import BucketRouting, find_shared_hashes
from dropvault.llm.words import hash_words, splitmix64
from tests.llm.samples import build_edge_case_texts, documents, generate_text

BUCKETS_FOR_100_TB = 100 * 2**40 // recurrence.TEXT_BYTES_PER_BUCKET


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts)
    return parent_indices(offsets), hashes, splitmix64(hashes)


def find_shared_words(rows, skip_first: bool) -> dict[int, list[int]]:
    doc_ids_by_hash = defaultdict(set)
    shared_hashes = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            for word_hash in hash_words(pa.array([text], pa.string()))[0].tolist():
                doc_ids_by_hash[word_hash].add(doc_id)
    for word_hash, ids in sorted(doc_ids_by_hash.items()):
        if len(ids) > 1:
            for doc_id in sorted(ids)[skip_first:]:
                shared_hashes[doc_id].append(word_hash)
    return shared_hashes


@pytest.fixture
def pairs() -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(np.arange(recurrence.MAX_PAIRS_IN_MEMORY, dtype=np.uint64))
    return hashes, np.arange(len(hashes)) // 500


@pytest.mark.parametrize("spare_first", [False, True])
@pytest.mark.parametrize("fan_out, shuffles", [(16, 1), (4, 2), (3, 3)])
def test_shared_hashes_are_independent_of_shuffle_count(
    spark, monkeypatch, fan_out, shuffles, spare_first
):
    monkeypatch.setattr(recurrence, "FAN_OUT", fan_out)
    assert len(BucketRouting.to_at_least(16).spans) == shuffles
    rows = [
        *build_edge_case_texts(),
        *(
            (100 + n, f"everywhere {generate_text(n, 40, vocabulary=20_000)}")
            for n in range(300)
        ),
        *[(77, generate_text(5, 40, vocabulary=20_000))] * 150,
    ]
    result_rows = find_shared_hashes(
        documents(spark, rows).repartition(5), word_hashes, spare_first
    ).collect()
    expected = find_shared_words(rows, spare_first)
    assert sorted(
        (row.doc_id, np.frombuffer(row.hashes, np.uint64).tolist())
        for row in result_rows
    ) == sorted(expected.items())


def test_blocks_stay_large_with_millions_of_buckets(pairs):
    hashes, ids = pairs
    routing = BucketRouting.to_at_least(BUCKETS_FOR_100_TB)
    assert routing.buckets >= BUCKETS_FOR_100_TB and len(routing.spans) == 2
    assert (
        len(hashes) / routing.by_hash(0, hashes, ids, splitmix64(hashes)).num_rows > 200
    )


def test_bucket_assignment_is_independent_of_pair_order(pairs):
    hashes, ids = pairs
    routing = BucketRouting.to_at_least(BUCKETS_FOR_100_TB)
    order = np.random.default_rng(0).permutation(len(hashes))
    assert (
        routing.by_document(0, hashes, ids)["bucket"]
        == routing.by_document(0, hashes[order], ids[order])["bucket"]
    )


def test_hot_hash_is_spread_across_buckets_in_first_shuffle():
    routing = BucketRouting.to_at_least(BUCKETS_FOR_100_TB)
    hot_hash = np.array([12345], np.uint64)
    buckets = {
        routing.by_hash(0, hot_hash, np.array([doc_id]), hot_hash)["bucket"][0].as_py()
        for doc_id in range(500)
    }
    assert (
        len(buckets) > 400
        and len({bucket // routing.spans[0] for bucket in buckets}) == 1
    )


def test_duplicate_rows_are_hashed_once_per_task(spark):
    hashed_count = spark.sparkContext.accumulator(0)

    def count_and_hash(texts: pa.Array) -> tuple:
        hashed_count.add(len(texts))
        return word_hashes(texts)

    rows = [(1, "a b"), *[(2, "b c"), (2, "a d")] * 500]
    [result_row] = find_shared_hashes(
        documents(spark, rows).coalesce(1), count_and_hash, spare_first=True
    ).collect()
    assert (result_row.doc_id, len(result_row.hashes) // 8, hashed_count.value) == (
        2,
        2,
        3,
    )
