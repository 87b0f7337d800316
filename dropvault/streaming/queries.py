"""Streaming jobs that replay an archive.

Each job replays the archive in two batches, split at a load ID. The stream stops after the first batch and restarts
from its checkpoint for the second. Streams that support out-of-order input receive the newer loads first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dropvault.functions.measures import total
from dropvault.operators.joins import lookup
from dropvault.session import run_concurrently, create_scratch_folder
from dropvault.sources.archive import DEFAULT_LOAD, Archive
from dropvault.sources.csv_drops import RestoredDrops
from dropvault.sources.upserts import get_live_rows
from dropvault.sources.warehouse import Warehouse
from dropvault.streaming.current_rows import get_current_table, keep_current
from dropvault.streaming.daily_revenue import (
    DAILY_REVENUE,
    LINE_COLUMNS,
    ORDER_COLUMNS,
    keep_daily_revenue,
)
from dropvault.streaming.landing import land_files
from dropvault.streaming.lateness import ORDER_LATENESS, monitor_lateness
from dropvault.streaming.runner import Inbox
from dropvault.streaming.vault import feed_vault


def stream_land_orders(
    spark: SparkSession, folder: str, split_at: str = DEFAULT_LOAD
) -> DataFrame:
    """Ingest order files as they arrive and return each file's audit result with the total price of its loaded rows."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    drop_folder = RestoredDrops.scratch(spark)
    orders = archive.model["orders"]
    for batch_filter in _batch_filters_newest_first(split_at):
        drop_folder.restore(archive.csv_lines(["orders"]).where(batch_filter))
        land_files(warehouse, drop_folder, orders).awaitTermination()

    orders_by_file = (
        warehouse.landing(orders).read().groupBy(col("source_file").alias("file_name"))
    )
    return (
        warehouse.audit.read()
        .select(
            "file_name",
            "load_id",
            "status",
            "rows_loaded",
            col("rows_rejected").alias("bad_lines"),
        )
        .join(
            orders_by_file.agg(total("o_totalprice", scale=2).alias("total_price")),
            "file_name",
            "left",
        )
    )


def stream_order_hub_and_link(
    spark: SparkSession, folder: str, split_at: str = DEFAULT_LOAD
) -> DataFrame:
    """Stream orders into the order hub and order-customer link, and return each order with its customers."""
    warehouse = Warehouse.scratch(spark)
    tables = ["hub_order", "lnk_order_customer"]
    orders = (
        Archive(spark, folder)
        .landed("orders")
        .drop(*warehouse.model["orders"].attributes)
    )
    _replay(
        [orders],
        _batch_filters_oldest_first(split_at),
        partial(feed_vault, warehouse, "orders", tables=tables),
    )
    hub, link = warehouse.read_vault(tables).values()
    customers = link.selectExpr(
        "o_orderkey", "hk_customer", "hk_order_customer", "load_dts AS link_load_dts"
    )
    return lookup(hub, customers, "o_orderkey").selectExpr(
        "hk_order",
        "hk_customer",
        "hk_order_customer",
        "load_dts AS hub_load_dts",
        "link_load_dts",
    )


def stream_sat_supplier(
    spark: SparkSession, folder: str, split_at: str = DEFAULT_LOAD
) -> DataFrame:
    """Stream supplier changes into the supplier satellite and return it."""
    warehouse = Warehouse.scratch(spark)
    suppliers = Archive(spark, folder).landed("supplier")
    _replay(
        [suppliers],
        _batch_filters_oldest_first(split_at),
        partial(feed_vault, warehouse, "supplier", tables=["sat_supplier"]),
    )
    return (
        warehouse.vault("sat_supplier")
        .read()
        .select(warehouse.model.vault_table("sat_supplier").shown_columns)
    )


def stream_current_offers_upsert(
    spark: SparkSession, folder: str, split_at: str = DEFAULT_LOAD
) -> DataFrame:
    """Upsert and return the current stock and cost of every offer."""
    warehouse = Warehouse.scratch(spark)
    offers = Archive(spark, folder).landed("partsupp")
    _replay(
        [offers],
        _batch_filters_newest_first(split_at),
        partial(keep_current, warehouse, warehouse.model["partsupp"]),
    )
    return get_live_rows(
        get_current_table(warehouse, warehouse.model["partsupp"]).read()
    ).drop("load_row")


def stream_daily_revenue(
    spark: SparkSession, folder: str, split_at: str = DEFAULT_LOAD
) -> DataFrame:
    """Maintain and return line counts, order counts and net revenue by order date."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    tables = [
        archive.landed("orders").select(*ORDER_COLUMNS),
        archive.landed("lineitem").select(*LINE_COLUMNS),
    ]
    _replay(
        tables,
        _batch_filters_newest_first(split_at),
        partial(keep_daily_revenue, warehouse),
    )
    return warehouse.mart(DAILY_REVENUE).read().drop("priced_lines")


def stream_order_lateness_monitor(
    spark: SparkSession, folder: str, split_at: str = DEFAULT_LOAD
) -> DataFrame:
    """Maintain and return order row counts by load and number of months late."""
    warehouse = Warehouse.scratch(spark)
    orders = (
        Archive(spark, folder)
        .landed("orders")
        .select("load_id", "o_orderkey", "o_orderdate", "o_totalprice")
    )
    _replay(
        [orders],
        _batch_filters_newest_first(split_at),
        partial(monitor_lateness, warehouse),
    )
    return warehouse.mart(ORDER_LATENESS).read()


def _replay(
    tables: Sequence[DataFrame],
    batch_filters: Sequence[Column],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Write each batch of archived rows to one inbox per table, then run the query over all available input."""
    spark = tables[0].sparkSession
    inboxes = [
        Inbox(create_scratch_folder(spark, "inbox"), dict(df.dtypes)) for df in tables
    ]
    for batch_filter in batch_filters:
        inbox_batches = [
            (inbox, df.where(batch_filter)) for inbox, df in zip(inboxes, tables)
        ]
        run_concurrently(
            spark, lambda inbox_batch: Inbox.send(*inbox_batch), inbox_batches
        )
        start_query(*(inbox.stream() for inbox in inboxes)).awaitTermination()


def _batch_filters_oldest_first(split_at: str) -> list[Column]:
    return [col("load_id") < split_at, col("load_id") >= split_at]


def _batch_filters_newest_first(split_at: str) -> list[Column]:
    return _batch_filters_oldest_first(split_at)[::-1]
