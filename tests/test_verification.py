"""Tests for SCD2 validity and stale fact row checks, using hand-written expected results."""

from __future__ import annotations

from datetime import date, datetime
from dropvault.quality.verification import count_stale_fact_rows, audit_scd2_validity
from dropvault.session import create_small_df
from dropvault.star.dimensions import latest
from dropvault.star.fact import FACT
from dropvault.star.publish import STAR, append_to_fact, rebuild_fact
from dropvault.vault.load import load_vault
from tests.building import MODEL, landed
from tests.comparing import rows


def test_scd2_audit_detects_gaps_overlaps_and_invalid_current_flags(spark):
    histories = {
        "sound": [(1, 2, False), (2, 2, False), (2, None, True)],
        "gap": [(1, 2, False), (3, None, True)],
        "overlap": [(1, 3, False), (2, None, True)],
        "two current": [(1, None, True), (2, None, True)],
        "none current": [(1, 2, False), (2, None, False)],
    }
    periods = [
        (key, datetime(2025, start, 1), end and datetime(2025, end, 1), is_current)
        for key, history in histories.items()
        for start, end, is_current in history
    ]
    validity_columns = dict.fromkeys(["dt_valid_from", "dt_valid_to"], "timestamp_ntz")
    audit_df = audit_scd2_validity(
        create_small_df(
            spark,
            periods,
            {"key": "string", **validity_columns, "fl_is_current": "boolean"},
        ),
        "key",
    )
    assert rows(audit_df, "key", "current_versions", "is_unbroken") == [
        ("gap", 1, False),
        ("none current", 0, True),
        ("overlap", 1, False),
        ("sound", 1, True),
        ("two current", 2, False),
    ]


def test_fact_rebuild_clears_stale_rows_without_rewriting_the_vault(spark, warehouse):
    def make_order(key: int, **overrides: object) -> dict:
        return {
            "o_orderkey": key,
            "o_custkey": 1,
            "o_orderdate": date(2025, 11, 3),
        } | overrides

    def load_batch(load_id: str, orders: list[dict], line_order_keys: range) -> None:
        amounts = {"l_extendedprice": 10, "l_discount": 0}
        lines = [
            dict(zip(MODEL["lineitem"].key, (key, 1, 1, 1))) | amounts
            for key in line_order_keys
        ]
        sources = {"orders": orders, "lineitem": lines}
        load_vault(
            warehouse,
            {
                name: landed(spark, MODEL[name], {load_id: data})
                for name, data in sources.items()
            },
        )
        append_to_fact(warehouse)

    def get_stale_counts() -> list[tuple]:
        counts_df = count_stale_fact_rows(
            warehouse.mart(FACT).read(), warehouse.read_vault(STAR[FACT].inputs)
        )
        return rows(counts_df.drop("load_dts"))

    load_batch("202511", [make_order(key) for key in range(4)], range(5))
    reassigned = make_order(1, o_custkey=2, o_orderpriority="HIGH")
    redated = make_order(2, o_orderdate=date(2025, 11, 4))
    load_batch(
        "202512",
        [reassigned, redated, make_order(3, o_orderstatus="F"), make_order(4)],
        range(0),
    )
    assert get_stale_counts() == [(5, 1, 1, 1, 1, 1, 20)]

    vault_folders = [table.folders() for table in warehouse.vault_tables()]
    changes = rows(
        rebuild_fact(warehouse).groupBy("co_order").sum("rows_before", "rows_after")
    )
    assert changes == [(None, 1, 0), (1, 1, 2), (2, 1, 1), (3, 1, 1), (4, 0, 1)]
    assert get_stale_counts() == [(6, 0, 0, 0, 0, 0, 0)]
    assert [table.folders() for table in warehouse.vault_tables()] == vault_folders
    load_batch("202601", [make_order(5)], range(5, 6))
    assert warehouse.mart(FACT).read().count() == 7
