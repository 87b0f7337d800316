"""Maintain revenue by order date as orders, lines and their corrections arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from dropvault.functions.measures import net_revenue, total
from dropvault.functions.text import all_not_null
from dropvault.operators.history import LOAD_ORDER, get_last_rows
from dropvault.operators.joins import lookup, prefilter_by_keys, union_all
from dropvault.session import checkpoint_to_storage
from dropvault.sources.upserts import compact_parts, cluster_by_key
from dropvault.sources.warehouse import Warehouse
from dropvault.streaming.runner import start

DAILY_REVENUE = "sum_daily_revenue"

# Order header events populate only the first of these key columns.
_EVENT_KEY = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
_COUNT_COLUMNS = ("line_count", "order_count", "priced_lines")

# Required columns for the two input streams.
ORDER_COLUMNS = ("o_orderkey", "o_orderdate", *LOAD_ORDER)
LINE_COLUMNS = (*_EVENT_KEY, "l_extendedprice", "l_discount", *LOAD_ORDER)


def keep_daily_revenue(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain line counts, order counts and net revenue by ``o_orderdate`` from two streams of landed rows.

    Corrections require retractions, which stream-stream joins do not support. Instead, events are logged, and each
    batch retracts the affected orders' previous contributions from the daily table and adds their updated ones.
    Events for other orders are not shuffled. As batches accumulate, the log is compacted to the latest event
    per key.
    """
    event_log = warehouse.business_vault("revenue_events")
    daily_table = warehouse.mart(DAILY_REVENUE)

    def apply_batch(events: DataFrame, batch_name: str) -> None:
        # The daily table is committed last, under the batch name, so that name marks the batch as fully applied.
        if batch_name in daily_table.parts():
            return
        event_log.append(cluster_by_key(events, "l_orderkey"), batch_name)
        events = event_log.read([batch_name])
        prior_parts = [part for part in event_log.parts() if part < batch_name]
        if not prior_parts:
            daily_table.replace(
                _aggregate_by_day(_compute_order_contributions(events)), batch_name
            )
            return
        affected_keys = events.select("l_orderkey")
        candidate_events = prefilter_by_keys(
            event_log.read(prior_parts), "l_orderkey", affected_keys
        )
        prior_events = checkpoint_to_storage(
            lookup(candidate_events, affected_keys.distinct(), "l_orderkey", "semi")
        )
        retractions = _compute_order_contributions(prior_events).withColumns(
            {name: -col(name) for name in (*_COUNT_COLUMNS, "net_revenue")}
        )
        daily_table.replace(
            _aggregate_by_day(
                union_all(
                    [
                        daily_table.read(),
                        retractions,
                        _compute_order_contributions(prior_events.union(events)),
                    ]
                )
            ),
            batch_name,
        )
        compact_parts(
            event_log, "l_orderkey", lambda df, _: get_last_rows(df, _EVENT_KEY)
        )

    header_events = orders.where(isnotnull("o_orderkey")).selectExpr(
        "o_orderkey AS l_orderkey", "o_orderdate", *LOAD_ORDER
    )
    line_events = lines.where(all_not_null(_EVENT_KEY)).select(
        *_EVENT_KEY, net_revenue().alias("revenue"), *LOAD_ORDER
    )
    return start(
        line_events.unionByName(header_events, allowMissingColumns=True),
        warehouse,
        "daily_revenue",
        apply_batch,
        every,
    )


def _compute_order_contributions(events: DataFrame) -> DataFrame:
    """Compute counts and revenue for each order with lines, using the latest event for its header and each line."""
    return (
        get_last_rows(events, _EVENT_KEY)
        .groupBy("l_orderkey")
        .agg(
            F.max("o_orderdate").alias("o_orderdate"),
            count("l_linenumber").alias("line_count"),
            lit(1).alias("order_count"),
            count("revenue").alias("priced_lines"),
            total("revenue").alias("net_revenue"),
        )
        .where(col("line_count") > 0)
        .drop("l_orderkey")
    )


def _aggregate_by_day(contributions: DataFrame) -> DataFrame:
    """Sum contributions by date, dropping dates with no lines. ``priced_lines`` distinguishes zero revenue from null."""
    revenue = when(F.sum("priced_lines") > 0, total("net_revenue"))
    return (
        contributions.groupBy("o_orderdate")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            revenue.alias("net_revenue"),
        )
        .where(col("line_count") > 0)
    )
