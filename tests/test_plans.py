"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from dropvault.operators import joins
from dropvault.operators.history import get_last_rows
from dropvault.operators.joins import broadcast_if_small, lookup
from dropvault.reports.restatements import RESTATEMENT_INPUTS, restatements
from dropvault.sources.archive import Archive
from dropvault.star.fact import FACT_INPUTS, fact_as_loaded, fact_of_satellites
from dropvault.star.queries import revenue_by_nation_month
from dropvault.vault.increments import new_rows
from dropvault.vault.load import load_vault, build_vault_views
from dropvault.vault.queries import stage_lineitem
from tests.building import MODEL, landed
from tests.comparing import rows


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 100,
        }
    )

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_uses_skew_join_between_aggregations_on_the_join_key(
    spark, plan_of, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    lines_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS amount"
    )
    orders_df = get_last_rows(
        spark.range(90_000).selectExpr("id % 50000 AS key", "id"), ["key"], ["id"]
    )
    assert "skew=true" in plan_of(
        lookup(lines_df, orders_df, "key", how).groupBy("key").max()
    )


def test_latest_rows_are_partially_selected_before_the_shuffle(
    spark, awkward_archive, plan_of
):
    plan = plan_of(Archive(spark, awkward_archive).current("lineitem"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_restatements_scan_line_items_once(spark, test_data, plan_of):
    vault = build_vault_views(
        Archive(spark, str(test_data / "sf0.001")), RESTATEMENT_INPUTS
    )
    assert (
        len(
            re.findall(
                r"FileScan.*lineitem_drop",
                plan_of(restatements(vault, ["202512", "202601"])),
            )
        )
        == 1
    )


def test_staging_pushes_down_filters_and_does_not_shuffle(
    spark, awkward_archive, plan_of
):
    plan = plan_of(stage_lineitem(spark, awkward_archive).select("hk_order"))
    assert (
        "EqualTo(load_id,202601)" in plan
        and "struct<l_orderkey:bigint,load_id:string>" in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["lnk_lineitem", "sat_lineitem"])
def test_vault_table_is_hashed_after_a_single_shuffle(
    spark, awkward_archive, plan_of, name
):
    plan = plan_of(
        new_rows(
            MODEL.vault_table(name), Archive(spark, awkward_archive).landed("lineitem")
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "md5" in after_shuffle and "md5" not in before_shuffle


def test_incremental_load_prunes_attributes_and_pushes_down_key_range(
    spark, warehouse, plan_of
):
    loads = {
        "202512": [{"o_orderkey": 1}, {"o_orderkey": 50}],
        "202601": [{"o_orderkey": 50}, {"o_orderkey": 60}],
    }
    orders_df = landed(spark, MODEL["orders"], loads)
    load_vault(warehouse, {"orders": orders_df}, "202512", ["sat_order"])
    january_df = orders_df.where("load_id = '202601'")
    plan = plan_of(
        new_rows(
            MODEL.vault_table("sat_order"),
            january_df,
            warehouse.vault("sat_order").read(),
        )
    )
    (scan,) = re.findall("FileScan.*", plan)
    assert "GreaterThanOrEqual(o_orderkey,50)" in scan and "o_comment" not in scan


@pytest.mark.parametrize("step", [3, 700], ids=["many", "few"])
def test_history_is_prefiltered_by_key_without_a_shuffle(spark, plan_of, step):
    stored_df = spark.range(0, 2000, 1, 5).selectExpr("nullif(id, 0) AS key")
    matching_keys = range(2, 2000, step)
    filtered_df = joins.prefilter_by_keys(stored_df, "key", spark.range(2, 5000, step))
    assert not re.search(r"hashpartitioning\(key", plan_of(filtered_df))
    assert rows(filtered_df.select("key", spark_partition_id())) == [
        (None, 0),
        *((key, key // 400) for key in matching_keys),
    ]


def get_line_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each line item shuffle in the plan."""
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(
            r"- Exchange hashpartitioning\((l_orderkey.*?), \d+\)", plan
        )
    ]


def test_revenue_report_scans_line_items_once_without_hashing(
    spark, awkward_archive, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(revenue_by_nation_month(spark, awkward_archive))
    assert plan.count("lineitem_drop") == 1 and "md5" not in plan
    assert get_line_shuffle_keys(plan) == [
        "l_orderkey",
        "l_orderkey, l_partkey, l_suppkey, l_linenumber",
    ]


def test_fact_shuffles_once_by_line_key_and_once_by_order_key(
    spark, awkward_archive, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(
        fact_of_satellites(
            build_vault_views(Archive(spark, awkward_archive), FACT_INPUTS)
        )
    )
    assert plan.count("lineitem_drop") == 1
    assert get_line_shuffle_keys(plan) == [
        "l_orderkey",
        "l_orderkey, l_partkey, l_suppkey, l_linenumber",
    ]


@pytest.mark.parametrize("fact", [fact_of_satellites, fact_as_loaded])
def test_order_with_many_customers_is_split_across_partitions(
    spark, warehouse, configure, fact
):
    orders = [
        {"o_orderkey": n if n % 3 else 0, "o_custkey": n * 2_654_435_761}
        for n in range(18_000)
    ]
    lines = [dict(zip(MODEL["lineitem"].key, (n, 1, 1, 1))) for n in range(50)]
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    landing = {
        name: landed(spark, MODEL[name], {"202601": data})
        for name, data in (("orders", orders), ("lineitem", lines))
    }
    load_vault(warehouse, landing, tables=FACT_INPUTS)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    by_partition = fact(warehouse.read_vault(FACT_INPUTS)).groupBy(spark_partition_id())
    partition_sizes = [
        size for _, size, _ in rows(by_partition.agg(count("*"), F.max("fk_customer")))
    ]
    assert sum(partition_sizes) == 6_049 and max(partition_sizes) < 2_000


def test_broadcast_hint_is_applied_only_within_the_row_limit(spark, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    keys_df = spark.range(99)
    small_df, large_df = (
        keys_df.join(broadcast_if_small(spark.range(size), row_limit=10), "id")
        for size in (10, 11)
    )
    assert "Broadcast" in plan_of(small_df) and "Broadcast" not in plan_of(large_df)
    assert (small_df.count(), large_df.count()) == (10, 11)
