"""Tests for key filters and for vault loads that shuffle only the rows matching them."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from dropvault.operators import sieves
from dropvault.operators.sieves import KeyFilter, split_by_key_filters
from dropvault.vault.load import load_vault
from tests.comparing import rows
from tests.volumes import LONG_TEXT_EXPR, ROW_COUNT, lines, measure_shuffle_bytes


@pytest.mark.parametrize("blocks", [1, sieves.BLOCKS], ids=["overfull", "roomy"])
def test_key_filter_matches_all_duplicates_without_losing_rows(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(sieves, "BLOCKS", blocks)
    df = spark.range(5_500).selectExpr("id", "nullif(id % 5000, 0) AS key")
    matched, unmatched = (
        rows(split_df, "id")
        for split_df in split_by_key_filters(df, KeyFilter.of_repeats(df, col("key")))
    )
    assert sorted(matched + unmatched) == [(n,) for n in range(5_500)]
    assert unmatched and all(n % 5_000 >= 500 for (n,) in unmatched)


def test_new_unique_line_items_are_not_shuffled(spark, warehouse):
    history_df = lines(spark, "202511", 20, l_comment="'old'").union(
        lines(spark, "202512", 10, l_comment=LONG_TEXT_EXPR)
    )
    load_vault(warehouse, {"lineitem": history_df})
    january_df = lines(spark, "202601", l_comment=LONG_TEXT_EXPR)
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_vault(warehouse, {"lineitem": january_df})
    )
    insert_counts = {
        t.name: rows(t.read().groupBy("load_id").count())
        for t in warehouse.vault_tables(["lineitem"])
    }
    assert insert_counts == {
        "lnk_lineitem": [("202511", 20), ("202601", ROW_COUNT - 20)],
        "sat_lineitem": [("202511", 20), ("202512", 10), ("202601", ROW_COUNT - 10)],
    }
    assert shuffle_bytes < 30 * ROW_COUNT
