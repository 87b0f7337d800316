"""Shuffle volume tests for reconciliation."""

from __future__ import annotations

from dropvault.quality.reconciliation import reconcile
from dropvault.vault.load import load_vault
from tests.comparing import rows
from tests.volumes import ROW_COUNT, lines, measure_shuffle_bytes

METRIC_COLUMNS = ("landed_rows", "missing_links", "missing_attributes")


def test_landed_and_stored_rows_are_shuffled_once_with_pruned_columns(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    landed_df = lines(spark, "202601", l_comment="id")
    load_vault(warehouse, {"lineitem": landed_df.where("l_orderkey > 0")})
    report, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(reconcile(warehouse, {"lineitem": landed_df}), *METRIC_COLUMNS),
    )
    assert report == [(ROW_COUNT, 10, 10)]
    assert shuffle_bytes < 80 * ROW_COUNT


def test_skewed_key_is_aggregated_before_the_shuffle(
    spark, warehouse, configure, short_stretches
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    landed_df = lines(
        spark, "202601", l_orderkey="least(id, 1)", l_linenumber="1", l_comment="id % 2"
    )
    load_vault(warehouse, {"lineitem": landed_df.where("load_row <= 2")})
    report, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(reconcile(warehouse, {"lineitem": landed_df}), *METRIC_COLUMNS),
    )
    assert report == [(ROW_COUNT, 0, ROW_COUNT // 2 - 1)]
    assert shuffle_bytes < ROW_COUNT // 2
