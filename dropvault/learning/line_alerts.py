"""Detect anomalous order lines by comparing them with earlier loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    format_string,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nullifzero,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from dropvault.functions.text import all_not_null, normalized
from dropvault.operators.joins import broadcast_if_small, lookup, lookup_as_of

LINE_ID_COLUMNS = (
    "load_id",
    "source_row",
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
)

# A measure's expected range excludes this fraction of historical lines in each tail. A line is flagged if it falls
# outside the range by more than the tolerance, expressed as a fraction of the range's width.
TAIL_QUANTILE = 0.01
TOLERANCE = 0.25

# Peer groups that are unseen or have fewer historical lines than this fall back to the measure's overall range.
MIN_PEER_GROUP_SIZE = 100

# Binary measures: 1 for an error, otherwise 0. Their expected value defaults to 0 when there is no history.
ERROR_FLAGS = ("not_a_sale", "missing_amount", "unlisted_article", "not_offered")


def compute_line_measures(
    lines: DataFrame, article_snapshots: DataFrame, offer_snapshots: DataFrame
) -> DataFrame:
    """Return one row per landed line and ``measure``, with its ``value`` and peer group (``peers``).

    Prices are compared with the list price and supplier cost as of the line's load. The snapshots must
    have one row per key and load.
    """
    prices = article_snapshots.select(
        "p_partkey", "p_retailprice", col("load_id").alias("listed_in")
    )
    costs = offer_snapshots.select(
        "ps_partkey", "ps_suppkey", "ps_supplycost", col("load_id").alias("offered_in")
    )
    lines = lookup_as_of(
        lines, prices, {"l_partkey": "p_partkey"}, "load_id", "listed_in"
    )
    lines = lookup_as_of(
        lines,
        costs,
        {"l_partkey": "ps_partkey", "l_suppkey": "ps_suppkey"},
        "load_id",
        "offered_in",
    )

    def build_measure(name: str, value: Column, peers: Column | None = None) -> Column:
        peers = lit("") if peers is None else coalesce(peers, lit(""))
        return struct(
            lit(name).alias("measure"),
            value.cast("double").alias("value"),
            peers.alias("peers"),
        )

    unit_price = try_divide(col("l_extendedprice").cast("double"), "l_quantity")
    measures = [
        build_measure("price_to_list", try_divide(unit_price, "p_retailprice")),
        build_measure("price_to_cost", try_divide(unit_price, "ps_supplycost")),
        build_measure("quantity", col("l_quantity")),
        build_measure("discount", col("l_discount")),
        build_measure("tax", col("l_tax")),
        build_measure(
            "transit_days",
            datediff("l_receiptdate", "l_shipdate"),
            peers=normalized("l_shipmode"),
        ),
        build_measure("not_a_sale", least("l_quantity", "l_extendedprice") <= 0),
        build_measure(
            "missing_amount",
            ~all_not_null(["l_quantity", "l_extendedprice", "l_discount", "l_tax"]),
        ),
        build_measure("unlisted_article", isnull("listed_in")),
        build_measure("not_offered", isnull("offered_in")),
    ]
    return lines.select(*LINE_ID_COLUMNS, inline(array(*measures))).where(
        isnotnull("value")
    )


def compute_expected_ranges(measures_df: DataFrame) -> DataFrame:
    """Compute each measure's ``low`` and ``high`` bounds from quantiles, which are robust to historical outliers.

    A binary measure that was rarely true has the range 0 to 0, so the same rule flags rare conditions.
    The row with null ``peers`` holds the range across all peer groups.
    """
    bounds = percentile_approx("value", [TAIL_QUANTILE, 1 - TAIL_QUANTILE], 1_000)
    return (
        measures_df.groupingSets(
            [["measure", "peers"], ["measure"]], "measure", "peers"
        )
        .agg(bounds[0].alias("low"), bounds[1].alias("high"), count("*").alias("lines"))
        .where(isnull("peers") | (col("lines") >= MIN_PEER_GROUP_SIZE))
        .drop("lines")
    )


def detect_outliers(measures_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return lines with outlier measures, listed in ``reasons``. ``score`` is the largest excess, in range widths."""
    width = coalesce(nullifzero(col("high") - col("low")), lit(1.0))
    excess = greatest(col("low") - col("value"), col("value") - col("high")) / width
    detail = format_string(
        "%s is %.2f, usually %.2f to %.2f", "measure", "value", "low", "high"
    )
    ranges = broadcast_if_small(ranges)
    overall_ranges = ranges.where(isnull("peers")).selectExpr(
        "measure", "low AS overall_low", "high AS overall_high"
    )
    default_bound = when(col("measure").isin(*ERROR_FLAGS), 0.0)
    return (
        lookup(
            lookup(measures_df, ranges, ["measure", "peers"]), overall_ranges, "measure"
        )
        .withColumns(
            {
                bound: coalesce(bound, f"overall_{bound}", default_bound)
                for bound in ("low", "high")
            }
        )
        .where(excess > TOLERANCE)
        .groupBy(*LINE_ID_COLUMNS)
        .agg(
            F.max(excess).alias("score"),
            array_join(array_sort(collect_list("measure")), ",").alias("reasons"),
            array_join(array_sort(collect_list(detail)), "; ").alias("details"),
        )
    )
