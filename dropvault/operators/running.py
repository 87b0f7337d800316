"""Global row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id, zeroifnull

from dropvault.session import checkpoint_to_storage


def with_running_total(
    rows: DataFrame, order: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based ``position``, ``running_total`` and ``grand_total`` over ``order``, which must have no ties.

    The rows are range-partitioned by ``order`` and each partition is summed independently. Only the row count and
    sum of each partition are moved to a single task to compute the partition offsets.
    """
    # Range bounds are randomly sampled. Checkpoint so they stay the same for both consumers and after executor loss.
    partitioned = checkpoint_to_storage(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("size"), F.sum(amount_col).alias("sum"))
        .select(
            "_range",
            zeroifnull(F.sum("size").over(preceding_window)).alias("_rows_before"),
            zeroifnull(F.sum("sum").over(preceding_window)).alias("_total_before"),
            F.sum("sum").over(full_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, "_range").select(
        *rows.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("position"),
        (
            col("_total_before") + zeroifnull(F.sum(amount_col).over(running_window))
        ).alias("running_total"),
        "grand_total",
    )
