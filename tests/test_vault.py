"""Tests for loading hubs, links and satellites, and for appending to fact tables."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dropvault.functions.calendar import timestamp_ntz_literal
from dropvault.sources import upserts
from dropvault.sources.archive import Archive
from dropvault.sources.upserts import get_live_rows
from dropvault.star import sql
from dropvault.star.current_fact import CURRENT_FACT, merge_load
from dropvault.star.fact import FACT
from dropvault.star.publish import append_to_fact
from dropvault.star.queries import dim_customer_scd2
from dropvault.vault.business import append_new_loads
from dropvault.vault.load import load_vault, build_vault_views
from tests.awkward import LOAD_IDS
from tests.building import MODEL, landed, add_landing_metadata, write_archive
from tests.comparing import assert_matches_sql, connect_to_archive, rows


def customer(name: str | None, nation: int | None = 1, key: int | None = 1) -> dict:
    return {"c_custkey": key, "c_name": name, "c_nationkey": nation}


def test_only_changed_attributes_add_versions_and_only_new_relationships_add_links(
    spark, warehouse
):
    loads = {
        "202510": [customer("Ann"), customer("Nobody", key=None)],
        "202511": [
            customer(" ANN ", nation=2),
            customer("Bea", nation=None),
            customer("Ann"),
        ],
        "202512": [],
        "202601": [customer("ann")],
    }
    for load_id in [*loads, "000000"]:
        load_vault(
            warehouse, {"customer": landed(spark, MODEL["customer"], loads)}, load_id
        )

    vault = warehouse.read_vault()
    assert rows(vault["hub_customer"], "c_custkey", "load_id") == [(1, "202510")]
    assert rows(vault["lnk_customer_nation"], "c_nationkey", "load_id") == [
        (1, "202510"),
        (2, "202511"),
    ]
    versions = rows(vault["sat_customer"], "load_id", "source_row", "c_name")
    assert versions == [
        ("202510", 1, "Ann"),
        ("202511", 2, "Bea"),
        ("202511", 3, "Ann"),
    ]


def test_reingesting_an_older_month_restores_its_values_as_new_versions(
    spark, warehouse
):
    customers_df = landed(
        spark,
        MODEL["customer"],
        {"202510": [customer("Ann")], "202511": [customer("Bea")]},
    )
    load_vault(warehouse, {"customer": customers_df})
    load_vault(
        warehouse,
        {
            "customer": customers_df.withColumn(
                "load_dts", timestamp_ntz_literal(datetime(2026, 3, 1))
            )
        },
        "202510",
    )
    new_versions = rows(
        warehouse.vault("sat_customer").read(), "load_dts", "effective_from", "c_name"
    )[2:]
    assert new_versions == [(datetime(2026, 3, 1), date(2025, 10, 1), "Ann")]


@pytest.mark.usefixtures("short_stretches")
def test_incremental_vault_and_fact_loads_with_replays_match_full_load(
    spark, warehouse, awkward_archive
):
    archive = Archive(spark, awkward_archive)
    for load_id in [*LOAD_IDS, LOAD_IDS[-1], LOAD_IDS[1]]:
        load_vault(warehouse, archive.landing(["orders", "lineitem"]), load_id)
        append_to_fact(warehouse)

    table_names = [table.name for table in MODEL.vault_tables(["orders", "lineitem"])]
    for name, expected_df in build_vault_views(archive, table_names).items():
        assert rows(warehouse.vault(name).read()) == rows(expected_df), name
    columns = (
        connect_to_archive(awkward_archive).sql(sql.FCT_ORDER_LINE_INCREMENTAL).columns
    )
    assert_matches_sql(
        warehouse.mart(FACT).read().select(columns),
        sql.FCT_ORDER_LINE_INCREMENTAL,
        awkward_archive,
    )


def test_current_fact_merges_are_idempotent_and_order_independent(
    spark, warehouse, awkward_archive, monkeypatch
):
    monkeypatch.setattr(upserts, "PARTS_PER_FOLD", 2)
    archive = Archive(spark, awkward_archive)
    for load_id in [*LOAD_IDS[2:], *LOAD_IDS[:3]]:
        merge_load(
            warehouse,
            *archive.landing(
                ["orders", "lineitem"], where=col("load_id") == load_id
            ).values(),
        )
    columns = connect_to_archive(awkward_archive).sql(sql.FCT_ORDER_LINE_UPSERT).columns
    fact = warehouse.mart(CURRENT_FACT)
    assert_matches_sql(
        get_live_rows(fact.read()).select(columns),
        sql.FCT_ORDER_LINE_UPSERT,
        awkward_archive,
    )
    assert len(fact.parts()) == 2


def test_merge_writes_only_new_and_updated_orders(spark, warehouse):
    def merge_orders(load_id: str, order_keys: list[int]) -> None:
        lines = [dict(zip(MODEL["lineitem"].key, (key, 1, 1, 1))) for key in order_keys]
        orders = [{"o_orderkey": key} for key in order_keys]
        merge_load(
            warehouse,
            landed(spark, MODEL["orders"], {load_id: orders}),
            landed(spark, MODEL["lineitem"], {load_id: lines}),
        )

    fact = warehouse.mart(CURRENT_FACT)
    merge_orders("202512", range(1000))
    (initial_folder,) = fact.folders()
    merge_orders("202601", [3, 1000, 1001])
    assert (
        fact.folders()[0] == initial_folder
        and len(list(Path(fact.folders()[1]).glob("*.parquet"))) == 1
    )
    assert rows(get_live_rows(fact.read(fact.parts()[1:])), "l_orderkey") == [
        (3,),
        (1000,),
        (1001,),
    ]
    merge_orders("202601", [3, 1000, 1001])
    assert (
        get_live_rows(fact.read()).count(),
        warehouse.business_vault("order_headers").read().count(),
    ) == (1002, 1003)


def test_stored_satellites_detect_changes_by_hashdiff_and_views_by_attribute(
    spark, warehouse, tmp_path
):
    colliding_values = [("^^", "x"), (None, "x"), ("a||b", "c"), ("a", "b||c")]
    records = [
        {"c_custkey": 1, "c_name": name, "c_phone": phone}
        for name, phone in colliding_values
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, {"customer_drop": add_landing_metadata({"202512": records})}
        ),
    )
    load_vault(warehouse, archive.landing(["customer"]), tables=["sat_customer"])
    assert (
        warehouse.vault("sat_customer").read().count()
        == dim_customer_scd2(spark, archive.folder).count()
        == 2
    )
    assert build_vault_views(archive, ["sat_customer"])["sat_customer"].count() == 4


def test_insert_only_table_appends_only_new_loads(spark, warehouse):
    table = warehouse.business_vault("statuses")
    append_new_loads(table, spark.sql("SELECT '202512' AS load_id, 'first' AS status"))
    append_new_loads(
        table,
        spark.sql(
            "SELECT explode(array('202512', '202601')) AS load_id, 'second' AS status"
        ),
    )
    assert rows(table.read()) == [("202512", "first"), ("202601", "second")]
