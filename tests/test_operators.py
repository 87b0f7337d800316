"""Tests that compare the generic operators with brute-force results on skewed inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from dropvault.operators import history
from dropvault.operators.components import connected_components
from dropvault.operators.history import Timeline
from dropvault.operators.joins import lookup_as_of
from dropvault.operators.pairs import find_frequent_pairs
from dropvault.operators.running import with_running_total
from dropvault.reports.queries import supply_network_components
from dropvault.session import create_small_df
from dropvault.vault.queries import customer_same_as_clusters
from tests.comparing import fetch_rows, rows


def numbers(spark, values, *column_names):
    return create_small_df(spark, list(values), dict.fromkeys(column_names, "bigint"))


def find_connected_components(groups: dict[object, set]) -> dict[int, set]:
    """Map each member to its connected component by merging overlapping groups."""
    components = {}
    for members in groups.values():
        merged = set().union(*(components.get(member, {member}) for member in members))
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(params=["sf0.01", "awkward"])
def archive(request, test_data, awkward_archive) -> str:
    return (
        awkward_archive
        if request.param == "awkward"
        else str(test_data / request.param)
    )


@pytest.mark.usefixtures("short_stretches")
def test_splitting_a_skewed_key_preserves_its_history(spark):
    rng = Random(1)
    events = [
        (rng.choice([None, 1, 1, n]), n // 150, n % 150, rng.randrange(2))
        for n in range(450)
    ]
    timeline = Timeline.of(
        numbers(spark, events, "key", "load", "row", "value"), ["key"], ["load", "row"]
    )
    assert timeline.stretch is not None

    expected = set()
    for key in {event[0] for event in events}:
        key_events = [None, *(event for event in events if event[0] == key)]
        versions = [
            event
            for previous, event in pairwise(key_events)
            if not previous or previous[3] != event[3]
        ]
        for version_number, (version, next_version) in enumerate(
            pairwise([*versions, None]), start=1
        ):
            expected.add((*version, version_number, next_version and next_version[1]))
    actual = rows(timeline.changes("value").numbered())
    assert (set(actual), len(actual)) == (expected, len(expected))


@pytest.mark.usefixtures("short_stretches")
def test_partitions_stay_balanced_with_a_skewed_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    events_df = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS load", "id AS row"
    )
    versions_df = Timeline.of(events_df, ["key"], ["load", "row"]).changes("row").rows
    partition_sizes = [
        size for _, size in rows(versions_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 1.25 * 12_000 / 8


@pytest.mark.usefixtures("short_stretches")
def test_skewed_key_is_detected_when_all_buckets_are_large(spark, monkeypatch):
    monkeypatch.setattr(history, "_SLOTS", 16)
    events_df = spark.range(16_000).selectExpr(
        "if(id < 300, 0, id) AS key", "1 AS load", "id AS row"
    )
    chunk_col = Timeline.of(events_df, ["key"], ["load", "row"]).stretch
    assert events_df.where("key = 0").select(chunk_col).distinct().count() == 15


def test_as_of_lookup_returns_each_input_row_once(spark):
    events_df = numbers(
        spark,
        [(1, 9), (1, 10), (1, 19), (1, 20), (1, None), (2, 30), (None, 30)],
        "key",
        "day",
    )
    versions_df = numbers(spark, [(1, 10), (1, 20), (None, 10)], "key", "since")
    expected = [
        (None, 30, None),
        (1, None, None),
        (1, 9, None),
        (1, 10, 10),
        (1, 19, 10),
        (1, 20, 20),
        (2, 30, None),
    ]
    assert rows(lookup_as_of(events_df, versions_df, "key", "day", "since")) == expected


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    values = sorted(
        ((key * 37 % 11, key) for key in range(300)), key=lambda row: (-row[0], row[1])
    )
    ranked_df = with_running_total(
        numbers(spark, values, "amount", "key"), [desc("amount"), "key"], "amount"
    )
    totals = list(accumulate(amount for amount, _ in values))
    assert rows(ranked_df, "position", "key", "running_total", "grand_total") == [
        (index + 1, key, totals[index], totals[-1])
        for index, (_, key) in enumerate(values)
    ]


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_are_exact_with_groups_of_any_size(spark, min_shared):
    rng = Random(2)
    group_sizes = [60, 45, 30, 20, 9, *rng.choices(range(1, 6), k=80)]
    groups = [sorted(rng.sample(range(60), size)) for size in group_sizes]
    items_df = numbers(
        spark,
        [(group, item) for group, items in enumerate(groups) for item in items],
        "group",
        "item",
    )
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert (
        rows(
            find_frequent_pairs(items_df, min_shared, tile_items=8), "a", "b", "shared"
        )
        == expected
    )


def test_components_of_a_long_chain_and_a_star_are_found_with_few_edges_in_memory(
    spark,
):
    chain = Random(3).sample(range(-300, 300), 600)
    edges = [
        *pairwise(chain),
        *((1_000, leaf) for leaf in range(1_001, 1_300)),
        (5_000, 5_001),
        (5_001, 5_000),
    ]
    components = defaultdict(set)
    for node, component_id in rows(
        connected_components(numbers(spark, edges, "a", "b"), edges_in_memory=100)
    ):
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(range(1_000, 1_300)),
        {5_000, 5_001},
    ]


def test_customers_are_clustered_transitively_by_phone_and_address(spark, archive):
    groups = defaultdict(set)
    customers_sql = "SELECT c_custkey, c_phone, c_address FROM customer_drop WHERE c_custkey IS NOT NULL"
    for key, *contact_fields in fetch_rows(archive, customers_sql):
        for field_index, value in enumerate(contact_fields):
            groups[field_index, (value or "").strip(" ").upper() or key].add(key)
    expected = sorted(
        (key, min(cluster), len(cluster))
        for key, cluster in find_connected_components(groups).items()
    )
    assert (
        rows(
            customer_same_as_clusters(spark, archive),
            "c_custkey",
            "master_custkey",
            "cluster_size",
        )
        == expected
    )


def test_suppliers_are_grouped_into_networks_by_shared_parts(spark, archive):
    suppliers_by_part = defaultdict(set)
    offers_sql = """SELECT ps_partkey, ps_suppkey FROM partsupp_drop
        WHERE load_id = '202601' AND ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL"""
    for part, supplier in fetch_rows(archive, offers_sql):
        suppliers_by_part[part].add(supplier)
    assert rows(supply_network_components(spark, archive)) == sorted(
        (
            supplier,
            min(network),
            len(network),
            sum(suppliers <= network for suppliers in suppliers_by_part.values()),
        )
        for supplier, network in find_connected_components(suppliers_by_part).items()
    )
