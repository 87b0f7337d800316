"""Tests for the positive-unlabelled (PU) quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from dropvault.llm import queries
from dropvault.llm.quality import (
    estimate_prior,
    fit_quality_model,
    non_negative_gradient,
    score_quality,
)
from dropvault.llm.queries import read_table
from tests.llm.samples import build_edge_case_texts, documents, generate_text


def test_per_class_recall_on_held_out_documents(spark, test_data):
    corpus_dir = test_data / "sf0.1"
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(corpus_dir / "labels.parquet").to_pylist()
    }
    scored_rows = queries.quality_scores(spark, str(corpus_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_training_ignores_held_out_and_negative_labels(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    labels_df = read_table(spark, corpus, "labels")
    altered_labels_df = labels_df.withColumn(
        "quality",
        when(queries.is_held_out(), 1 - col("quality")).when(col("quality") == 1, 1),
    )
    assert np.array_equal(
        queries.train_quality_classifier(docs_df, labels_df).weights,
        queries.train_quality_classifier(
            docs_df.repartition(3), altered_labels_df
        ).weights,
    )


def test_recovers_known_mixture_and_scores_edge_case_rows(spark):
    positive_rows = [(n, generate_text(n, 40) + ".") for n in range(1400)]
    negative_rows = [
        (
            n,
            (
                generate_text(n, 40).replace(" ", "$$ ")
                if n % 2
                else f"{generate_text(n, 1)} " * 40
            ),
        )
        for n in range(1400, 2000)
    ]
    trusted_df = documents(
        spark, [*positive_rows[::2], *positive_rows[:10], (None, None), (10**9, None)]
    )
    model = fit_quality_model(
        documents(spark, positive_rows + negative_rows), trusted_df, sample_rows=1500
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert {
        row.doc_id
        for row in score_quality(
            documents(spark, positive_rows + negative_rows), model
        ).collect()
        if row.predicted
    } == set(range(1400))

    scored_rows = score_quality(
        documents(spark, build_edge_case_texts()), model
    ).collect()
    assert len(scored_rows) == len(build_edge_case_texts()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}


def test_accepts_all_non_blank_texts_without_trusted_examples(spark):
    docs_df = documents(spark, build_edge_case_texts())
    scored_rows = score_quality(
        docs_df, fit_quality_model(docs_df, documents(spark, []))
    ).collect()
    assert all(row.predicted == bool((row.text or "").strip()) for row in scored_rows)


def test_estimates_prior_from_positive_only_bins():
    assert estimate_prior(
        np.array([500, 400, 100, 0]), np.array([3000, 2400, 2600, 2000])
    ) == pytest.approx(0.6)


def test_gradient_is_reversed_when_risk_is_negative():
    positive_logits = np.full(4, 5.0)
    unlabelled_logits = np.full(4, -5.0)
    assert (non_negative_gradient(positive_logits, unlabelled_logits, 0.5)[1] < 0).all()
    assert (non_negative_gradient(positive_logits, positive_logits, 0.5)[1] > 0).all()
