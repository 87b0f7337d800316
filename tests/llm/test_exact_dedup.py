"""Tests for exact deduplication using snapshots and their fuse filters."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length

from dropvault.llm import exact_dedup, queries
from dropvault.llm.exact_dedup import (
    Snapshot,
    exact_duplicates,
    write_snapshot,
    resolve_duplicates,
)
from dropvault.llm.fuse_filter import FuseFilter
from dropvault.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.llm import brute_force
from tests.llm.samples import build_edge_case_texts, to_multiset, documents


def test_duplicate_groups_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    assert to_multiset(queries.exact_duplicate_groups(spark, corpus)) == Counter(
        connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    )


def test_keeps_exactly_one_row_per_edge_case_text(spark):
    rows = [
        *build_edge_case_texts(),
        (50, "Tie"),
        (50, "tie"),
        (50, "tie"),
        *((100 + n, "Hot") for n in range(500)),
    ]
    assert to_multiset(
        exact_duplicates(documents(spark, rows)).drop("text_hash")
    ) == brute_force.exact_duplicates(rows)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_resolves_digest_collisions_by_content_across_reopened_snapshots(
    spark, tmp_path, monkeypatch, configure, capsys
):
    monkeypatch.setattr(exact_dedup, "_digest", lambda body: length(body).cast("long"))
    batches = [
        [(9, "aa"), (2, "bb")],
        [(3, "cc"), (4, "AA"), (5, "cc")],
        [(6, "cc"), (7, "dd"), (1, "aa")],
    ]
    paths = [str(tmp_path / f"it's batch {n}") for n in range(3)]
    for i, rows in enumerate(batches):
        write_snapshot(
            documents(spark, rows),
            paths[i],
            [Snapshot.open(spark, path) for path in paths[:i]],
        )
    snapshots = [Snapshot.open(spark, path) for path in paths]
    assert to_multiset(
        resolve_duplicates(snapshots).drop("text_hash")
    ) == brute_force.exact_duplicates(sum(batches, []))

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    exact_dedup._find_exact_matches(
        snapshots[1], spark.range(3).toDF("digest"), snapshots[0]
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 300_000), [size]
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).sum() < 20
    assert size < 100_000 or fuse_filter.fingerprints.nbytes * 8 < 19 * size
