"""Shuffle volume tests for counting stale fact rows."""

from __future__ import annotations

from dropvault.quality.verification import count_stale_fact_rows
from dropvault.star.fact import FACT
from dropvault.star.publish import STAR, append_to_fact
from dropvault.vault.load import load_vault
from tests.comparing import rows
from tests.volumes import ROW_COUNT, generate_landed_rows, lines, measure_shuffle_bytes


def test_stale_rows_are_counted_without_shuffling_every_line_id(spark, warehouse):
    orders_df = generate_landed_rows(
        spark,
        "orders",
        "202512",
        ROW_COUNT // 10,
        o_orderkey="greatest(id, 1)",
        o_custkey="id",
    )
    load_vault(warehouse, {"orders": orders_df, "lineitem": lines(spark, "202512")})
    append_to_fact(warehouse)
    # Order 0 arrives late, order 1 gets a third customer and order 2 gets a second.
    load_vault(
        warehouse,
        {
            "orders": generate_landed_rows(
                spark, "orders", "202601", 3, o_orderkey="id", o_custkey="-1"
            )
        },
    )
    fact_df = warehouse.mart(FACT).read()
    vault = warehouse.read_vault(STAR[FACT].inputs)
    metric_columns = ("fact_rows", "rows_before_their_order", "rows_with_old_customers")
    counts, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(count_stale_fact_rows(fact_df, vault), *metric_columns)
    )
    assert counts == [(ROW_COUNT + 10, 10, 30)]
    assert shuffle_bytes < 32 * ROW_COUNT
