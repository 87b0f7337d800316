"""A quality classifier trained by positive-unlabelled (PU) learning on trusted texts and unlabelled web text.

Web text is a mixture of positives (good texts), whose unknown fraction is the class prior, and negatives. The risk on
negatives is therefore the risk on web text minus the prior times the risk on positives. That estimate is unbiased, but
an overfitting model can drive it below zero, so it is kept non-negative: Kiryo et al., "Positive-unlabeled learning
with non-negative risk estimator" (2017). The prior comes from the best-bin estimator of Garg et al., "Mixture
proportion estimation and PU learning: a modern approach" (2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, floor, lit, pmod, when, xxhash64

from dropvault.llm.frames import (
    select_hashed_texts,
    temp_column_name,
    materialize,
    with_arrow_columns,
)
from dropvault.llm.text_signals import NUM_FEATURES, extract_text_features
from dropvault.operators.joins import lookup

SAMPLE_ROWS = 20_000
TRAINING_STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
SCORE_BINS = 1000

# Most features are fractions of a text's words. This stops standardisation from amplifying noise in low-variance ones.
MIN_FEATURE_SCALE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``extract_text_features``, with the estimated class prior of its unlabelled data."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1. Texts without words score 0."""
        margin = sum(
            (features[i] * float(weight) for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )
        return when(features[0] > 0, 1 / (1 + exp(-margin))).otherwise(0.0)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model using all ``docs`` as unlabelled data and those whose ``doc_id`` is in ``trusted`` as positives.

    Weights are fitted on a hash-based sample of at most ``sample_rows`` rows from each set; the prior uses all rows.
    Duplicate and unknown ids in ``trusted`` are ignored, and texts without words are excluded. If no trusted text
    remains there is no evidence against any text, so the model accepts every text that has words.
    """
    trusted_ids = (
        trusted.select(col("doc_id").cast("long"))
        .distinct()
        .withColumn("trusted", lit(True))
    )
    features_df = (
        _with_features(select_hashed_texts(docs), "signals")
        .where(col("signals")[0] > 0)
        .drop("text")
    )
    sample_key = pmod(xxhash64("doc_id", "text_hash"), lit(2**52)) / 2**52
    train_df = materialize(
        lookup(features_df, trusted_ids, ["doc_id"]).select(
            "signals", "trusted", sample_key.alias("draw")
        ),
        "signals",
    )
    n_trusted, n_rows = train_df.agg(count("trusted"), count("*")).first()
    if not n_trusted:
        return QualityModel(np.zeros(NUM_FEATURES), 0.0, 1.0)

    good = _sample_features(train_df.where("trusted"), n_trusted, sample_rows)
    web = _sample_features(train_df, n_rows, sample_rows)
    ranking_model = _fit_with_adam(good, web, _logistic_gradient)
    bins = floor(ranking_model.score(col("signals")) * SCORE_BINS).alias("bin")
    histogram = sorted(
        train_df.groupBy(bins).agg(count("trusted"), count("*")).collect(), reverse=True
    )
    prior = estimate_prior(*np.array(histogram).T[1:])
    return replace(
        _fit_with_adam(
            good, web, lambda *margins: non_negative_gradient(*margins, prior)
        ),
        prior=prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least 0.5), based only on the full ``text``.

    Returns one row per input row. Null, empty and blank texts score 0.
    """
    features_col = temp_column_name()
    scored = (
        _with_features(docs, features_col)
        .withColumn("score", model.score(col(features_col)))
        .drop(features_col)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that score at least 0.5, preserving the input schema."""
    features_col = temp_column_name()
    return (
        _with_features(docs, features_col)
        .where(model.score(col(features_col)) >= 0.5)
        .drop(features_col)
    )


def estimate_prior(good: np.ndarray, web: np.ndarray) -> float:
    """Estimate the fraction of positives in web text from both score histograms, ordered by descending score.

    Above a high enough threshold all web text is positive, so its tail fraction is the prior times that of the
    positives. The chosen threshold minimises the upper confidence bound on that ratio.
    """
    good_tail = good.cumsum() / good.sum()
    web_tail = web.cumsum() / web.sum()
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (good, web)
    )
    best_bin = np.argmin((web_tail + uncertainty) / np.maximum(good_tail, 1e-12))
    return float(min(web_tail[best_bin] / good_tail[best_bin], 1))


def non_negative_gradient(
    good: np.ndarray, web: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-margin gradients for ``prior * positive-class risk + max(0, negative-class risk)``.

    If the estimated negative-class risk is below zero, the step increases it instead, as the paper prescribes.
    """
    good_grad = -prior * _sigmoid(good) / len(good)
    web_grad = _sigmoid(web) / len(web)
    if np.logaddexp(0, web).mean() < prior * np.logaddexp(0, good).mean():
        return -good_grad, -web_grad
    return good_grad - prior * _sigmoid(-good) / len(good), web_grad


def _logistic_gradient(
    good: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients for plain good-versus-web logistic regression, which ranks texts but has a biased threshold."""
    return -_sigmoid(-good) / len(good), _sigmoid(web) / len(web)


def _fit_with_adam(
    good: np.ndarray, web: np.ndarray, gradient_fn: Callable
) -> QualityModel:
    """Fit a model on standardised features using full-batch Adam with linear learning rate decay."""
    mean = web.mean(axis=0)
    scale = web.std(axis=0) + MIN_FEATURE_SCALE
    good, web = (
        np.column_stack([(features - mean) / scale, np.ones(len(features))])
        for features in (good, web)
    )
    weights, first_moment, second_moment = np.zeros((3, NUM_FEATURES + 1))
    for step in range(1, TRAINING_STEPS + 1):
        good_grad, web_grad = gradient_fn(good @ weights, web @ weights)
        grad = (
            good_grad @ good
            + web_grad @ web
            + WEIGHT_DECAY * np.append(weights[:-1], 0)
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return QualityModel(
        weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale)), 1.0
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _with_features(docs: DataFrame, output_col: str) -> DataFrame:
    def compute_features(texts: pa.Array) -> list:
        return [
            pa.FixedSizeListArray.from_arrays(
                extract_text_features(texts).ravel(), NUM_FEATURES
            ).cast(pa.list_(pa.float32()))
        ]

    return with_arrow_columns(
        docs,
        [col("text").cast("string")],
        f"{output_col} array<float>",
        compute_features,
    )


def _sample_features(df: DataFrame, n_rows: int, limit: int) -> np.ndarray:
    # Filter first so that each task does not contribute its own top ``limit`` rows.
    sample_df = (
        df.where(col("draw") * n_rows < 1.2 * limit + 100)
        .orderBy("draw")
        .limit(limit)
        .select("signals")
    )
    return (
        sample_df.toArrow()["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )
