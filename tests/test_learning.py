"""Check that the models outperform simple baselines on a holdout month without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pyarrow.parquet as pq
import pytest

from dropvault.learning import queries
from dropvault.learning.late_delivery import fit_lateness_model
from dropvault.learning.recommendations import recommend
from dropvault.reports.sql import DATED_LINES
from dropvault.session import create_small_df
from dropvault.sources.sql import LINE_KEY, current, normalized
from tests.building import MODEL, add_landing_metadata, write_archive
from tests.comparing import assert_matches_sql, connect_to_archive, fetch_rows, rows

TRAINING_PERIOD_FILTER = "o_orderdate < DATE '2026-01-01'"


@pytest.fixture
def archive(test_data) -> str:
    return str(test_data / "sf0.01")


def fetch_purchases(archive: str, predicate: str) -> dict[int, set[int]]:
    purchases_sql = f"""SELECT o_custkey, list(l_partkey) FROM {DATED_LINES}
        WHERE o_custkey IS NOT NULL AND {predicate} GROUP BY ALL"""
    return defaultdict(
        set,
        {
            customer: set(articles)
            for customer, articles in fetch_rows(archive, purchases_sql)
        },
    )


def get_validated_recommendations(spark, archive: str) -> dict[int, set[int]]:
    """Return recommendations by customer, asserting each list is complete and has only known, unpurchased articles."""
    train_purchases = fetch_purchases(archive, TRAINING_PERIOD_FILTER)
    recommendations = defaultdict(list)
    for customer, rank, article in rows(
        queries.article_recommendations(spark, archive)
    ):
        recommendations[customer].append(article)
        assert rank == len(set(recommendations[customer]))
    candidates = set().union(*train_purchases.values())
    assert recommendations.keys() <= train_purchases.keys()
    for customer, purchased in train_purchases.items():
        assert set(recommendations[customer]) <= candidates - purchased and len(
            recommendations[customer]
        ) == min(10, len(candidates - purchased))
    return {customer: set(articles) for customer, articles in recommendations.items()}


def test_lateness_model_beats_ship_mode_baseline(spark, archive):
    holdout_lines = connect_to_archive(archive).sql(
        f"""SELECT {LINE_KEY}, (l_receiptdate > l_commitdate)::DOUBLE AS late,
            avg(late) FILTER ({TRAINING_PERIOD_FILTER}) OVER (PARTITION BY {normalized("l_shipmode")}) AS usual
        FROM {DATED_LINES} WHERE l_commitdate IS NOT NULL QUALIFY NOT {TRAINING_PERIOD_FILTER}"""
    )
    scored_pdf = holdout_lines.df().merge(
        queries.late_delivery_model(spark, archive).toPandas(), "outer", validate="1:1"
    )
    assert (
        len(scored_pdf) == len(holdout_lines.df())
        and scored_pdf.late_probability.between(0, 1).all()
    )
    assert ((scored_pdf.late - scored_pdf.late_probability) ** 2).mean() <= 0.9 * (
        (scored_pdf.late - scored_pdf.usual) ** 2
    ).mean()


def test_demand_forecast_beats_previous_month_baseline(spark, archive):
    demand_sql = f"""SELECT l_partkey,
        coalesce(sum(l_quantity) FILTER (order_month = '2025-12-01'), 0) AS last_month_quantity,
        coalesce(sum(l_quantity) FILTER (order_month = '2026-01-01'), 0) AS actual
        FROM {DATED_LINES} GROUP BY ALL HAVING bool_or({TRAINING_PERIOD_FILTER})"""
    forecast_df = queries.article_demand_forecast(spark, archive)
    assert_matches_sql(
        forecast_df.drop("forecast_quantity"),
        f"SELECT * EXCLUDE actual FROM ({demand_sql})",
        archive,
    )
    joined_pdf = (
        connect_to_archive(archive)
        .sql(demand_sql)
        .df()
        .merge(forecast_df.drop("last_month_quantity").toPandas())
    )
    assert joined_pdf.forecast_quantity.between(0, 1e12).all()
    total_abs_error = (joined_pdf.actual - joined_pdf.forecast_quantity).abs().sum()
    assert (
        total_abs_error
        <= 0.92 * (joined_pdf.actual - joined_pdf.last_month_quantity).abs().sum()
    )


def test_recommendations_beat_bestseller_baseline(spark, archive):
    train_purchases = fetch_purchases(archive, TRAINING_PERIOD_FILTER)
    holdout_purchases = fetch_purchases(archive, f"NOT {TRAINING_PERIOD_FILTER}")
    buyer_counts = Counter(
        article for articles in train_purchases.values() for article in articles
    )
    ranking = sorted(
        buyer_counts, key=lambda article: (-buyer_counts[article], article)
    )
    bestsellers = {
        customer: set(
            islice((article for article in ranking if article not in purchased), 10)
        )
        for customer, purchased in train_purchases.items()
    }

    def count_hits(recommendations: dict[int, set[int]]) -> int:
        return sum(
            len(articles & holdout_purchases[customer])
            for customer, articles in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, archive)
    ) >= 1.5 * count_hits(bestsellers)


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, awkward_archive
):
    assert (
        min(map(len, get_validated_recommendations(spark, awkward_archive).values()))
        < 10
    )


def test_five_segments_explain_most_customer_variance(spark, archive):
    segments_df = queries.customer_value_segments(spark, archive)
    profiles_sql = f"""SELECT o_custkey, (DATE '2026-02-01' - max(o_orderdate))::INT AS recency_days,
        count(*) AS order_count, sum(coalesce(o_totalprice, 0)) AS spend
        FROM {current("orders")} WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment"), profiles_sql, archive)

    _, recency, order_counts, spend, labels = np.array(rows(segments_df), dtype=float).T
    features = np.c_[recency, np.log1p(order_counts), np.log1p(spend.clip(0))]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_archive, tmp_path
):
    table_names = ("orders_drop", "lineitem_drop")
    tables = {
        name: pq.read_table(f"{awkward_archive}/{name}.parquet").to_pylist()
        for name in table_names
    }
    is_holdout_by_order = dict(
        fetch_rows(
            awkward_archive,
            f"SELECT o_orderkey, NOT {TRAINING_PERIOD_FILTER} FROM {current('orders')}",
        )
    )
    for line in tables["lineitem_drop"]:
        if is_holdout_by_order.get(line["l_orderkey"]):
            line |= {
                "l_receiptdate": date(2030, 1, 1),
                "l_shipdate": None,
                "l_returnflag": "R",
                "l_quantity": 999,
            }
    modified_archive = str(write_archive(tmp_path, tables))
    for job in (queries.late_delivery_model, queries.article_demand_forecast):
        before, after = (
            np.array(rows(job(spark, folder)), dtype=float)
            for folder in (awkward_archive, modified_archive)
        )
        assert before.size and np.allclose(before, after)


@pytest.mark.parametrize("past", [99, 400])
def test_flags_only_injected_anomalies_with_reasons(spark, tmp_path, past):
    def build_line(order_key: int, **overrides: object) -> dict:
        amounts = {
            "l_quantity": 1 + order_key % 9,
            "l_extendedprice": (1 + order_key % 9) * (19 + order_key % 3),
            "l_discount": 0,
        }
        return (
            dict(zip(MODEL["lineitem"].key, (order_key, 1, 1, 1)))
            | amounts
            | {"l_tax": Decimal(order_key % 2) / 10}
            | overrides
        )

    anomalies = [
        build_line(901, l_extendedprice=4_000),
        build_line(902, l_suppkey=2),
        build_line(903, l_tax=None),
        build_line(904, l_tax=19),
    ]
    tables = {
        "part_drop": add_landing_metadata(
            {"202512": [{"p_partkey": 1, "p_retailprice": 20}]}
        ),
        "partsupp_drop": add_landing_metadata(
            {"202512": [{"ps_partkey": 1, "ps_suppkey": 1, "ps_supplycost": 12}]}
        ),
        "lineitem_drop": add_landing_metadata(
            {
                "202512": map(build_line, range(past)),
                "202601": [*map(build_line, range(400, 450)), *anomalies],
            }
        ),
    }
    flagged = rows(
        queries.unusual_line_alerts(spark, str(write_archive(tmp_path, tables))),
        "l_orderkey",
        "reasons",
    )
    expected_reasons = {
        901: "price_to_cost,price_to_list",
        902: "not_offered",
        903: "missing_amount",
        904: "tax",
    }
    assert flagged == list(expected_reasons.items())


def test_unseen_ship_mode_falls_back_to_range_across_all_modes(spark, tmp_path):
    def build_line(order_key: int, ship_mode: str, transit_days: int) -> dict:
        ship_date = date(2025, 12, 1)
        return {
            "l_orderkey": order_key,
            "l_shipmode": ship_mode,
            "l_shipdate": ship_date,
            "l_receiptdate": ship_date + timedelta(transit_days),
        }

    historical_lines = [
        build_line(n, *(("AIR", 1 + n % 3) if n % 2 else ("SHIP", 20 + n % 9)))
        for n in range(300)
    ]
    new_lines = [
        build_line(901, "DRONE", 1095),
        build_line(902, "DRONE", 25),
        build_line(903, "AIR", 25),
    ]
    archive = str(
        write_archive(
            tmp_path,
            {
                "lineitem_drop": add_landing_metadata(
                    {"202512": historical_lines, "202601": new_lines}
                )
            },
        )
    )
    flagged = rows(queries.unusual_line_alerts(spark, archive), "l_orderkey", "reasons")
    assert flagged == [(901, "transit_days"), (903, "transit_days")]


def test_longer_committed_lead_time_lowers_late_probability(spark):
    def build_lines(count: int, lead_days_expr: str):
        return spark.range(count).selectExpr(
            "1L AS l_suppkey",
            "'SHIP' AS l_shipmode",
            "'LOW' AS o_orderpriority",
            "DATE '2024-01-01' AS o_orderdate",
            f"date_add(o_orderdate, int({lead_days_expr})) AS l_commitdate",
            "date_add(o_orderdate, int(250 + id * 37 % 100)) AS l_receiptdate",
        )

    scored_df = fit_lateness_model(build_lines(400, "100 + id")).predict(
        build_lines(2, "180 + 220 * id")
    )
    (_, short_lead_probability), (_, long_lead_probability) = rows(
        scored_df, "l_commitdate", "late_probability"
    )
    assert short_lead_probability > 0.9 and long_lead_probability < 0.1


def test_recommendations_use_purchases_beyond_customers_top_eight_articles(spark):
    tools, toys = range(100, 112), range(200, 230)
    purchases = [
        (customer, article)
        for customer in range(20)
        for article in (tools if customer % 2 else toys)
    ]
    purchases += [
        (customer, (tools if customer % 2 else toys)[0]) for customer in range(20)
    ]
    purchases += [
        (customer, article) for customer in (98, 99) for article in tools[:8]
    ] * 2
    purchases += [(99, article) for article in toys[:-1]] + [
        (1, article) for article in tools
    ] * 20
    lines_df = create_small_df(
        spark, purchases, {"o_custkey": "bigint", "l_partkey": "bigint"}
    )
    top_article_by_customer = dict(
        rows(recommend(lines_df, count=1), "o_custkey", "l_partkey")
    )
    assert (
        top_article_by_customer[98] in tools and top_article_by_customer[99] == toys[-1]
    )
