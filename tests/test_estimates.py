"""Check that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from dropvault.reports import estimates, queries
from dropvault.sources.sql import REVENUE, current, normalized
from tests.comparing import connect_to_archive, fetch_rows


@pytest.fixture(params=["sf0.1", "awkward"])
def archive(request, test_data, awkward_archive) -> str:
    return (
        awkward_archive
        if request.param == "awkward"
        else str(test_data / request.param)
    )


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_per_load_and_cumulative_distinct_keys(spark, archive):
    estimated = queries.approx_distinct_keys_by_load(spark, archive).collect()
    connection = connect_to_archive(archive)
    assert len(estimated) == 3 * len(
        connection.sql("SELECT DISTINCT load_id FROM lineitem_drop").fetchall()
    )
    for load_id, column, *metrics in estimated:
        ((count, load_distinct, cumulative_distinct),) = connection.sql(
            f"""SELECT count(value) FILTER (is_new), count(DISTINCT value) FILTER (is_new), count(DISTINCT value)
            FROM (SELECT {column} AS value, load_id = '{load_id}' AS is_new
                  FROM lineitem_drop WHERE load_id <= '{load_id}')"""
        ).fetchall()
        assert metrics == [
            count,
            approx_estimate(load_distinct),
            approx_estimate(cumulative_distinct),
        ]


def test_sketches_estimate_distinct_keys_across_selected_loads(spark):
    overlapping_df = spark.range(300_000).selectExpr(
        "string(id DIV 100000) AS load_id", "id % 150000 AS key"
    )
    sketches = estimates.build_key_sketches(overlapping_df, ["key"])
    assert estimates.estimate_distinct_keys_across_loads(
        sketches, ["0", "2"]
    ).first().distinct_values == approx_estimate(150_000)


def test_customers_per_supplier(spark, archive):
    exact = connect_to_archive(archive).sql(
        f"""SELECT l_suppkey, count(*), count(DISTINCT o_custkey) FROM {current("lineitem")}
        JOIN {current("orders")} ON o_orderkey = l_orderkey WHERE o_custkey IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    estimated = sorted(
        map(tuple, queries.approx_customers_per_supplier(spark, archive).collect())
    )
    assert estimated == [
        (supplier, line_count, approx_estimate(customer_count))
        for supplier, line_count, customer_count in exact.fetchall()
    ]


def test_revenue_quantiles(spark, archive):
    exact = connect_to_archive(archive).sql(
        f"""SELECT (date_trunc('month', l_shipdate)::DATE, {normalized("l_shipmode")}), list({REVENUE})
        FROM {current("lineitem")} WHERE {REVENUE} IS NOT NULL GROUP BY ALL"""
    )
    revenues_by_group = dict(exact.fetchall())
    for month, ship_mode, count, *quantiles in queries.approx_line_revenue_quantiles(
        spark, archive
    ).collect():
        revenues = revenues_by_group.pop((month, ship_mode))
        assert (
            count == len(revenues)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(revenues)
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(revenue < value for revenue in revenues)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(revenue <= value for revenue in revenues)
                >= (probability - 0.005) * count - 1
            )
    assert not revenues_by_group


def test_heavy_hitters(spark, archive):
    estimated = queries.approx_dominant_keys(spark, archive).collect()
    for column, entity in {
        "l_suppkey": "lineitem",
        "l_partkey": "lineitem",
        "o_custkey": "orders",
    }.items():
        exact = dict(
            fetch_rows(
                archive,
                f"SELECT {column}, count({column}) FROM {entity}_drop GROUP BY ALL",
            )
        )
        total, heavy_hitters = sum(exact.values()), {
            row.key_value: row for row in estimated if row.column_name == column
        }
        assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(
            heavy_hitters
        )
        for key, row in heavy_hitters.items():
            assert (
                exact[key] >= 0.005 * total >= abs(row.estimated_rows - exact[key])
                and row.non_null_rows == total
            )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(500_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 201 = 1, -2, id)) AS key"
    )
    ((_, key, estimate, _),) = estimates.find_heavy_hitters(keys_df, ["key"]).collect()
    assert (key, estimate) == (-1, pytest.approx(5_000, abs=2_500))
