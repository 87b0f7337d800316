"""Machine learning jobs for an archive. Each trains on data before a given month or load, then scores that period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from dropvault.learning.demand import forecast_demand
from dropvault.learning.late_delivery import fit_lateness_model
from dropvault.learning.line_alerts import (
    detect_outliers,
    compute_line_measures,
    compute_expected_ranges,
)
from dropvault.learning.recommendations import recommend
from dropvault.learning.segments import build_rfm_profiles, with_segments
from dropvault.reports.orders import join_lines_to_dated_orders
from dropvault.sources.archive import DEFAULT_LOAD, Archive

DEFAULT_MONTH = date(2026, 1, 1)


def late_delivery_model(
    spark: SparkSession, folder: str, since: date = DEFAULT_MONTH
) -> DataFrame:
    """Predict late delivery for lines with a commit date ordered on or after ``since``, training on earlier lines."""
    archive = Archive(spark, folder)
    committed_lines = _load_dated_lines(archive).where(isnotnull("l_commitdate"))
    model = fit_lateness_model(committed_lines.where(col("o_orderdate") < since))
    predictions = model.predict(committed_lines.where(col("o_orderdate") >= since))
    return predictions.select(*archive.model["lineitem"].key, "late_probability")


def customer_value_segments(
    spark: SparkSession, folder: str, today: date = date(2026, 2, 1)
) -> DataFrame:
    """Cluster customers with orders into five segments by recency, frequency and monetary value (RFM)."""
    return with_segments(
        build_rfm_profiles(Archive(spark, folder).current("orders"), today)
    )


def article_demand_forecast(
    spark: SparkSession, folder: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Forecast the order quantity of each article for ``month``."""
    return forecast_demand(_load_dated_lines(Archive(spark, folder)), month)


def article_recommendations(
    spark: SparkSession, folder: str, today: date = DEFAULT_MONTH
) -> DataFrame:
    """Recommend ten unpurchased articles to each customer, based on all purchases before ``today``."""
    return recommend(
        _load_dated_lines(Archive(spark, folder)).where(col("o_orderdate") < today)
    )


def unusual_line_alerts(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Return a load's anomalous lines, with reasons, for review before they reach the fact table."""
    archive = Archive(spark, folder)
    measures_df = compute_line_measures(
        archive.landed("lineitem"),
        archive.snapshots("part"),
        archive.snapshots("partsupp"),
    )
    return detect_outliers(
        measures_df.where(col("load_id") == load_id),
        compute_expected_ranges(measures_df.where(col("load_id") < load_id)),
    )


def _load_dated_lines(archive: Archive) -> DataFrame:
    return join_lines_to_dated_orders(
        archive.current("lineitem"), archive.current("orders")
    )
