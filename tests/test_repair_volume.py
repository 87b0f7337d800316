"""Tests for the volume of data copied and shuffled during a repair."""

from __future__ import annotations
from dropvault.star.fact import FACT, fct_order_line
from dropvault.star.publish import STAR
from dropvault.vault.load import load_vault
from tests.comparing import rows
from tests.volumes import ROW_COUNT, generate_landed_rows, lines, measure_shuffle_bytes


def test_fact_rebuild_shuffles_measures_once_and_excludes_unlinked_lines(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # A synthetic 128-character flag makes each shuffle of a satellite row visible in the byte count.
    landed_df = lines(spark, "202601", l_returnflag="sha2(string(id), 512)")
    load_vault(
        warehouse,
        {
            "orders": generate_landed_rows(
                spark, "orders", "202601", 10, o_orderkey="id", o_custkey="1"
            )
        },
    )
    load_vault(warehouse, {"lineitem": landed_df}, tables=["sat_lineitem"])
    load_vault(
        warehouse,
        {"lineitem": landed_df.where("l_orderkey != 3")},
        tables=["lnk_lineitem"],
    )
    fact, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fct_order_line(warehouse.read_vault(STAR[FACT].inputs)).toArrow()
    )
    assert len(fact) == ROW_COUNT - 10 and 3 not in fact["co_order"].to_pylist()
    assert shuffle_bytes < 230 * ROW_COUNT
