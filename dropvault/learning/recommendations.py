"""Recommend articles bought by customers with similar purchase histories.

Clusters (the ``taste`` column) are communities in the purchase graph, found by label propagation that optimizes
bipartite modularity (Barber and Clark, 2009). The number of clusters is inferred from the data. Each step is linear in
the number of purchases: no article pairs are generated, and no customer is scored against the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from dropvault.operators.history import get_top_n_rows
from dropvault.operators.joins import lookup
from dropvault.operators.running import with_running_total
from dropvault.session import checkpoint_to_storage

PROPAGATION_ITERATIONS = 3


def recommend(lines: DataFrame, count: int = 10) -> DataFrame:
    """Recommend ``count`` unpurchased articles for each ``o_custkey`` in ``lines``, ranked by ``position``.

    Bestsellers in the customer's cluster come first, with global bestsellers as a fallback. A customer therefore
    gets fewer than ``count`` only if they have bought nearly every article.
    """
    purchases = checkpoint_to_storage(
        lines.where(isnotnull("o_custkey"))
        .groupBy("o_custkey", "l_partkey")
        .agg(F.count("*").alias("lines"))
    )
    clusters = cluster_customers(purchases)
    customers = (
        purchases.groupBy("o_custkey")
        .agg(F.count("*").alias("articles"))
        .join(clusters, "o_custkey")
    )
    cluster_candidates = _get_bestseller_candidates(
        lookup(purchases, clusters, "o_custkey", "inner"), customers, count
    )
    recommendations = checkpoint_to_storage(
        _top_unpurchased(cluster_candidates, purchases, count)
    )

    fallback_customers = checkpoint_to_storage(
        customers.join(
            recommendations.where(col("position") == count), "o_custkey", "anti"
        )
    )
    if not fallback_customers.isEmpty():
        global_candidates = _get_bestseller_candidates(
            *(df.withColumn("taste", lit(0)) for df in (purchases, fallback_customers)),
            count,
        )
        fallback_df = _top_unpurchased(global_candidates, purchases, count).withColumn(
            "position", col("position") + count
        )
        recommendations = _top_candidates(
            recommendations.union(fallback_df)
            .groupBy("o_custkey", "l_partkey")
            .agg(F.min("position").alias("rank")),
            count,
        )
    return recommendations


def cluster_customers(purchases: DataFrame) -> DataFrame:
    """Assign each ``o_custkey`` a cluster label (``taste``), initialized to the customer's most ordered article."""
    total_lines = purchases.agg(F.sum("lines")).first()[0] or 1
    labels = _select_top_label(
        purchases.selectExpr("o_custkey", "l_partkey AS taste", "lines AS pull"),
        "o_custkey",
    )
    for _ in range(PROPAGATION_ITERATIONS):
        for source_key, target_key in (
            ("o_custkey", "l_partkey"),
            ("l_partkey", "o_custkey"),
        ):
            labels = _propagate_labels(
                lookup(purchases, labels, source_key, "inner"), target_key, total_lines
            )
    return labels


def _propagate_labels(
    purchases: DataFrame, node_key: str, total_lines: int
) -> DataFrame:
    """Assign each customer or article the label with the highest modularity gain (observed minus expected lines)."""
    label_counts = purchases.groupBy(node_key, "taste").agg(
        F.sum("lines").alias("lines")
    )
    with_totals = lookup(
        label_counts,
        label_counts.groupBy("taste").agg(F.sum("lines").alias("of_taste")),
        "taste",
        "inner",
    )
    with_totals = lookup(
        with_totals,
        label_counts.groupBy(node_key).agg(F.sum("lines").alias("of_node")),
        node_key,
        "inner",
    )
    return _select_top_label(
        with_totals.withColumn(
            "pull", expr(f"lines - of_taste / {total_lines} * of_node")
        ),
        node_key,
    )


def _select_top_label(label_scores: DataFrame, node_key: str) -> DataFrame:
    sort_key = struct("pull", xxhash64("taste"))
    return checkpoint_to_storage(
        label_scores.groupBy(node_key).agg(max_by("taste", sort_key).alias("taste"))
    )


def _get_bestseller_candidates(
    purchases: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return enough pages of each customer's cluster ranking to cover ``count`` unpurchased articles, if available."""
    sales = purchases.groupBy("taste", "l_partkey").agg(F.sum("lines").alias("lines"))
    ranked = with_running_total(sales, ["taste", desc("lines"), "l_partkey"], "lines")
    pages = ranked.selectExpr(
        "taste", "l_partkey", "position AS rank", f"position DIV {count} AS page"
    )
    page_bounds = pages.groupBy("taste").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    required_pages = lookup(customers, page_bounds, "taste", "inner").selectExpr(
        "o_custkey",
        "taste",
        f"explode(sequence(first, least(last, first + ceil(articles / {count}) + 1))) AS page",
    )
    return lookup(required_pages, pages, ["taste", "page"], "inner")


def _top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    return _top_candidates(
        candidates.join(purchases, ["o_custkey", "l_partkey"], "anti"), count
    )


def _top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    return get_top_n_rows(candidates, ["o_custkey"], ["rank"], count).select(
        "o_custkey", "position", "l_partkey"
    )
