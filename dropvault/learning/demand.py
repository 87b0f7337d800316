"""Forecast next month's demand for each article using exponential smoothing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when, zeroifnull

from dropvault.functions.calendar import calendar_months_between
from dropvault.functions.measures import sum_or_zero
from dropvault.session import checkpoint_to_storage

# Candidate monthly decay factors. 1.0 gives an unweighted mean; lower values favor recent months.
DECAY_FACTORS = (1.0, 0.9, 0.75, 0.5, 0.25)


def forecast_demand(lines: DataFrame, month: date) -> DataFrame:
    """Return each article's ``last_month_quantity`` and ``forecast_quantity`` for ``month`` from earlier order lines.

    The forecast is a weighted mean of monthly demand since the article was first ordered, including months with no
    demand. It uses the value in ``DECAY_FACTORS`` with the lowest absolute error in a backtest on the previous month.
    """
    monthly_demand = checkpoint_to_storage(
        lines.withColumn("age", calendar_months_between("o_orderdate", lit(month)))
        .where(col("age") > 0)
        .groupBy("l_partkey", "age")
        .agg(zeroifnull(F.sum("l_quantity")).alias("quantity"))
    )
    last_month_quantity = sum_or_zero(when(col("age") == 1, col("quantity")), scale=2)
    error_columns = [
        F.abs(_smoothed_demand(decay, newest_age=2) - last_month_quantity).alias(
            f"error_{i}"
        )
        for i, decay in enumerate(DECAY_FACTORS)
    ]
    errors = (
        monthly_demand.groupBy("l_partkey")
        .agg(*error_columns)
        .drop("l_partkey")
        .groupBy()
        .sum()
        .first()
    )
    best_decay = min(
        DECAY_FACTORS, key=lambda decay: errors[DECAY_FACTORS.index(decay)] or 0.0
    )
    return monthly_demand.groupBy("l_partkey").agg(
        last_month_quantity.alias("last_month_quantity"),
        _smoothed_demand(best_decay, newest_age=1).alias("forecast_quantity"),
    )


def _smoothed_demand(decay: float, newest_age: int) -> Column:
    """Return the weighted mean demand over months with ``age >= newest_age``, or 0 if it is negative or undefined."""
    lag = col("age") - newest_age
    weighted_sum = F.sum(when(lag >= 0, col("quantity") * F.pow(decay, lag)))
    num_months = F.max(lag) + 1
    total_weight = (
        num_months if decay == 1 else (1 - F.pow(decay, num_months)) / (1 - decay)
    )
    return greatest(try_divide(weighted_sum, total_weight), lit(0.0))
