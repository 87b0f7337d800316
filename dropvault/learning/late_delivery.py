"""Predict the probability that a new order line arrives after its commit date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, exp, lit, rint, zeroifnull

from dropvault.functions.text import all_not_null, normalized
from dropvault.operators.joins import broadcast_if_small, lookup
from dropvault.session import checkpoint_to_storage, run_concurrently

# Categorical features that are known at order time and affect lead time.
FACTORS = ("supplier", "ship_mode", "priority")

# Smooth each category with this many rows at the global mean, so a few slow deliveries don't skew a small supplier.
PRIOR_LINES = 10

_FEATURES = ("promised_days", "extra_days")


@dataclass(frozen=True)
class LatenessModel:
    """Logistic regression on the promised lead time and the extra days expected from target-encoded factors.

    The factor effects are kept as DataFrames because there may be millions of suppliers.
    """

    effects: dict[str, DataFrame]
    intercept: float
    weights: dict[str, float]

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``late_probability`` to lines with order and commit dates, using only features known at order time."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        features_df = _with_extra_days(_with_factors(lines), self.effects)
        return features_df.select(
            *lines.columns, (1 / (1 + exp(-log_odds))).alias("late_probability")
        )


def fit_lateness_model(lines: DataFrame) -> LatenessModel:
    """Fit the model on dated order lines with commit and receipt dates. If there are none, it predicts 0.5."""
    received_lines = _with_factors(
        lines.where(all_not_null(["l_commitdate", "l_receiptdate"]))
    )
    is_late = (col("l_receiptdate") > col("l_commitdate")).cast("double")
    training_df = checkpoint_to_storage(
        received_lines.select(
            *FACTORS,
            "promised_days",
            _days_since_order("l_receiptdate").alias("days"),
            is_late.alias("label"),
        )
    )
    mean_lead_days = training_df.agg(avg("days")).first()[0]
    if mean_lead_days is None:
        return LatenessModel({}, 0.0, {})

    def estimate_effect(factor: str) -> DataFrame:
        extra_days = F.sum(col("days") - mean_lead_days) / (count("*") + PRIOR_LINES)
        return broadcast_if_small(
            training_df.groupBy(factor).agg(extra_days.alias(f"{factor}_days"))
        )

    effects = dict(
        zip(FACTORS, run_concurrently(lines.sparkSession, estimate_effect, FACTORS))
    )
    # The features are discrete (days and tenths of a day), so train on distinct rows weighted by their counts.
    weighted_df = checkpoint_to_storage(
        _with_extra_days(training_df, effects).groupBy(*_FEATURES, "label").count()
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            weighted_df
        )
    )
    return LatenessModel(
        effects, model.intercept, dict(zip(_FEATURES, map(float, model.coefficients)))
    )


def _with_factors(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "supplier": col("l_suppkey"),
            "ship_mode": normalized("l_shipmode"),
            "priority": normalized("o_orderpriority"),
            "promised_days": _days_since_order("l_commitdate"),
        }
    )


def _with_extra_days(lines: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add the sum of the factor effects, rounded to a tenth of a day. Null and unseen categories contribute 0."""
    for factor, effect_df in effects.items():
        lines = lookup(lines, effect_df, factor)
    extra_days = sum((zeroifnull(f"{factor}_days") for factor in effects), lit(0.0))
    return lines.withColumn("extra_days", rint(extra_days * 10) / 10)


def _days_since_order(date_column: str) -> Column:
    return datediff(date_column, "o_orderdate")
