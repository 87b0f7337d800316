"""Monitor late-arriving order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from dropvault.functions.calendar import load_month, calendar_months_between
from dropvault.functions.measures import total
from dropvault.session import session_setting
from dropvault.sources.warehouse import Warehouse
from dropvault.streaming.runner import start

ORDER_LATENESS = "sum_order_lateness"
STATE_PARTITIONS = 4


def monitor_lateness(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain order row counts and totals by load and ``months_late``, the months between order date and load.

    State is only one row per load and lateness value, so it can be retained indefinitely and no late data is dropped.
    """
    counts = orders.groupBy(
        "load_id",
        calendar_months_between("o_orderdate", load_month()).alias("months_late"),
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("o_orderkey")).alias("null_key_rows"),
        total("o_totalprice", scale=2).alias("total_price"),
    )
    # Spark keeps one state store per shuffle partition, and the count is fixed when the query first starts.
    with session_setting(
        warehouse.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        return start(
            counts,
            warehouse,
            "order_lateness",
            warehouse.mart(ORDER_LATENESS).replace,
            every,
            "complete",
        )
