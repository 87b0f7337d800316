"""Tests that incrementally maintained revenue bridges match a full recomputation."""

from __future__ import annotations

from datetime import date

import pytest

from dropvault.cli import main
from dropvault.reports import restatements as bridging
from dropvault.reports.restatements import (
    RESTATEMENT_INPUTS,
    RESTATEMENTS,
    publish_restatements,
)
from dropvault.reports.sql import REVENUE_RESTATEMENTS
from dropvault.sources.archive import Archive
from dropvault.vault.load import load_vault
from tests.awkward import LOAD_IDS
from tests.building import MODEL, landed
from tests.comparing import assert_matches_sql, rows

OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)


@pytest.fixture
def load(spark, warehouse):
    """Return a function that loads the vault from dates and prices by order key, with one line item per price."""

    def load_batch(
        load_id: str, order_dates: dict[int, date], prices: dict[int, int], **options
    ) -> None:
        orders = [
            {"o_orderkey": key, "o_orderdate": order_date}
            for key, order_date in order_dates.items()
        ]
        lines = [
            dict(
                zip(MODEL["lineitem"].key, (key, 1, 1, 1)),
                l_extendedprice=price,
                l_discount=0,
            )
            for key, price in prices.items()
        ]
        sources = {"orders": orders, "lineitem": lines}
        landing = {
            name: landed(spark, MODEL[name], {load_id: data})
            for name, data in sources.items()
        }
        load_vault(warehouse, landing, tables=RESTATEMENT_INPUTS, **options)

    return load_batch


def test_incremental_publish_matches_full_history_without_rewrites(
    spark, warehouse, awkward_archive
):
    landing = Archive(spark, awkward_archive).landing(["orders", "lineitem"])
    written_folders = set()
    for load_id in LOAD_IDS:
        load_vault(warehouse, landing, load_id, RESTATEMENT_INPUTS)
        if load_id in LOAD_IDS[::2]:
            restatements_df = publish_restatements(warehouse)
            assert written_folders < (
                written_folders := set(warehouse.mart(RESTATEMENTS).folders())
            )
    assert_matches_sql(
        restatements_df.drop("closing_lines"), REVENUE_RESTATEMENTS, awkward_archive
    )
    assert main(["restatements", "--warehouse", str(warehouse.root)]) == 0
    assert set(warehouse.mart(RESTATEMENTS).folders()) == written_folders


def test_new_load_processes_only_affected_orders(warehouse, load, monkeypatch):
    load("202510", dict.fromkeys(range(100), OCTOBER), dict.fromkeys(range(100), 10))
    publish_restatements(warehouse)
    load("202511", {7: NOVEMBER, 100: NOVEMBER}, {50: 13, 100: 1})
    captured_vaults = []
    original_fn = bridging.restatements
    monkeypatch.setattr(
        bridging,
        "restatements",
        lambda *args: captured_vaults.append(args[0]) or original_fn(*args),
    )
    assert rows(publish_restatements(warehouse)) == [
        ("202510", OCTOBER, 0, 1000, 0, 0, 0, 1000, 100),
        ("202511", OCTOBER, 1000, 0, 3, 0, 10, 993, 99),
        ("202511", NOVEMBER, 0, 1, 0, 10, 0, 11, 2),
    ]
    assert rows(captured_vaults[0]["sat_lineitem"], "l_orderkey") == [
        (7,),
        (50,),
        (50,),
        (100,),
    ]


def test_late_load_restates_later_loads_and_full_refresh_resets_history(
    warehouse, load
):
    def publish_totals() -> list[tuple]:
        return rows(
            publish_restatements(warehouse),
            "load_id",
            "opening_revenue",
            "closing_revenue",
        )

    assert publish_totals() == []
    load("202512", {1: OCTOBER}, {1: 10})
    assert publish_totals() == [("202512", 0, 10)]
    load("202511", {2: OCTOBER}, {2: 5})
    assert publish_totals() == [("202511", 0, 5), ("202512", 5, 15)]
    load("202601", {3: OCTOBER}, {3: 7}, full_refresh=True)
    assert publish_totals() == [("202601", 0, 7)]
