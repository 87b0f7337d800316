"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, get, greatest, lit, log1p

from dropvault.functions.measures import sum_or_zero
from dropvault.functions.text import all_not_null
from dropvault.session import checkpoint_to_storage


def build_rfm_profiles(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spend`` per customer from current orders with an order date."""
    return (
        orders.where(all_not_null(["o_custkey", "o_orderdate"]))
        .groupBy("o_custkey")
        .agg(
            datediff(lit(as_of_date), F.max("o_orderdate")).alias("recency_days"),
            count("*").alias("order_count"),
            sum_or_zero("o_totalprice", scale=2).alias("spend"),
        )
    )


def with_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to RFM profiles, numbered from 0 in ascending order of spend.

    Order count and spend are log-transformed so that one very large customer doesn't form its own segment. All
    three features are then standardized.
    """
    features = {
        "recency": col("recency_days"),
        "frequency": log1p("order_count"),
        "value": log1p(greatest("spend", lit(0))),
    }
    features_df = checkpoint_to_storage(profiles).withColumns(features)
    if features_df.isEmpty():
        return profiles.withColumn("segment", lit(0))

    stages = [
        VectorAssembler(inputCols=list(features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=60, tol=5e-3),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    cluster_spends = [
        (center[-1], cluster)
        for cluster, center in enumerate(model.stages[-1].clusterCenters())
    ]
    segment_by_cluster = lit(
        [sorted(cluster_spends).index(spend) for spend in cluster_spends]
    )
    return model.transform(features_df).select(
        *profiles.columns, get(segment_by_cluster, "prediction").alias("segment")
    )
