"""Shuffle volume tests for vault loads that quarantine orphan rows."""

from __future__ import annotations

from dropvault.vault.parking import load_without_orphans
from tests.building import MODEL
from tests.comparing import rows
from tests.volumes import (
    LONG_TEXT_EXPR,
    ROW_COUNT,
    generate_landed_rows,
    measure_shuffle_bytes,
)


def test_rows_with_on_time_parents_are_not_shuffled(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    landing = {
        entity.name: warehouse.landing(entity).read() for entity in MODEL.entities()
    }
    on_time_df = generate_landed_rows(spark, "customer", "202512", 1, c_custkey="2")
    landing["customer"] = on_time_df.union(
        generate_landed_rows(spark, "customer", "202601", 1, c_custkey="1")
    )
    landing["orders"] = generate_landed_rows(
        spark,
        "orders",
        "202512",
        o_orderkey="id",
        o_custkey="least(id, 2)",
        o_comment=LONG_TEXT_EXPR,
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_without_orphans(warehouse, landing)
    )
    quarantined_df = warehouse.parked(MODEL["orders"]).read()
    assert rows(quarantined_df, "o_orderkey", "released_load_id") == [
        (0, None),
        (1, "202601"),
    ]
    assert warehouse.vault("sat_order").read().count() == ROW_COUNT - 1
    assert shuffle_bytes < 100 * ROW_COUNT
