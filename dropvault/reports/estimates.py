"""Approximate metrics from fixed-size, mergeable sketches, which avoid holding an entire group in memory."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
)

from dropvault.functions.calendar import month_start
from dropvault.functions.measures import net_revenue
from dropvault.functions.text import normalized
from dropvault.operators.joins import lookup

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%, and is nearly exact for small sets.
_REGISTER_BITS = 14

# The quantile rank error is at most 1 / _QUANTILE_ACCURACY of the row count.
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000

# Tracking this many values keeps the error of each estimated count within 0.1% of the total row count.
_TRACKED_VALUES = 4_096


def build_key_sketches(landed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``non_null_rows`` count and a HyperLogLog ``sketch`` for each load and ``column_name``."""
    summaries = {
        name: struct(
            count(name).alias("non_null_rows"),
            hll_sketch_agg(name, _REGISTER_BITS).alias("sketch"),
        )
        for name in columns
    }
    return (
        landed_df.groupBy("load_id")
        .agg(*(summary.alias(name) for name, summary in summaries.items()))
        .unpivot("load_id", list(columns), "column_name", "summary")
        .select("load_id", "column_name", "summary.*")
    )


def estimate_distinct_keys_by_load(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct counts using only the output of ``build_key_sketches``."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy("load_id")
    )
    estimates = {
        "distinct_in_load": hll_sketch_estimate("sketch"),
        "distinct_so_far": hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_distinct_keys_across_loads(
    sketches: DataFrame, load_ids: Collection[str]
) -> DataFrame:
    """Estimate ``distinct_values`` across the given loads using only the output of ``build_key_sketches``."""
    selected_sketches = sketches.where(col("load_id").isin(list(load_ids)))
    return selected_sketches.groupBy("column_name").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values")
    )


def estimate_customers_per_supplier(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return, per supplier, the exact count of lines with a customer and the approximate distinct customer count."""
    order_customers = orders.where(isnotnull("o_custkey")).select(
        "o_orderkey", "o_custkey"
    )
    approx_customer_count = hll_sketch_estimate(
        hll_sketch_agg("o_custkey", _REGISTER_BITS)
    )
    return (
        lookup(lines, order_customers, {"l_orderkey": "o_orderkey"}, "inner")
        .groupBy("l_suppkey")
        .agg(count("*").alias("line_count"), approx_customer_count.alias("customers"))
    )


def estimate_revenue_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of line revenue by ship month and mode, without interpolation."""
    quantiles = percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.withColumn("revenue", net_revenue())
        .where(isnotnull("revenue"))
        .groupBy(
            month_start("l_shipdate").alias("ship_month"),
            normalized("l_shipmode").alias("ship_mode"),
        )
        .agg(
            count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, with their ``estimated_rows``.

    The threshold is 25% below ``min_share`` so estimation error causes no false negatives. False positives may occur.
    """
    threshold = min_share * 0.75
    most_frequent = call_function(
        "approx_top_k", col("value"), lit(int(1 / threshold) + 1), lit(_TRACKED_VALUES)
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .where(isnotnull("value"))
        .groupBy("column_name")
        .agg(count("*").alias("non_null_rows"), most_frequent.alias("most_frequent"))
        .select(
            "column_name",
            inline("most_frequent").alias("key_value", "estimated_rows"),
            "non_null_rows",
        )
        .where(col("estimated_rows") >= threshold * col("non_null_rows"))
    )
