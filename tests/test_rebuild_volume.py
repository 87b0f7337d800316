"""Shuffle volume tests for comparing a fact table before and after a rebuild."""

from __future__ import annotations

from dropvault.star.publish import append_to_fact, rebuild_fact
from dropvault.vault.load import load_vault
from tests.comparing import rows
from tests.volumes import ROW_COUNT, generate_landed_rows, lines, measure_shuffle_bytes


def test_rebuild_diff_shuffles_only_changed_orders(spark, warehouse):
    orders_df = generate_landed_rows(
        spark,
        "orders",
        "202512",
        ROW_COUNT // 10,
        o_orderkey="id + 1",
        o_custkey="id",
        o_orderstatus="'O'",
    )
    load_vault(warehouse, {"orders": orders_df, "lineitem": lines(spark, "202512")})
    append_to_fact(warehouse)
    # Order 0 arrives late, and in order 1 the same value moves from the status to the priority column.
    late_df = generate_landed_rows(
        spark,
        "orders",
        "202601",
        2,
        o_orderkey="id",
        o_custkey="0",
        o_orderpriority="'O'",
    )
    load_vault(warehouse, {"orders": late_df})
    diff_df = rebuild_fact(warehouse)
    counts, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(diff_df.groupBy("co_order").sum("rows_before", "rows_after")),
    )
    assert counts == [(None, 10, 0), (0, 0, 10), (1, 10, 10)]
    assert shuffle_bytes < 20 * ROW_COUNT
