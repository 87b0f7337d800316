"""Tests for PII detection with patterns and the semi-Markov CRF. All names, numbers and keys are fictitious."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dropvault.llm import queries
from dropvault.llm.pii import detect_pii, fit_span_model, redact
from dropvault.llm.pii_examples import generate_synthetic_examples
from dropvault.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from dropvault.llm.pii_spans import (
    TRIGGER_PATTERN,
    generate_candidate_spans,
    token_offsets,
)
from dropvault.llm.semi_crf import NUM_FEATURE_BUCKETS, CandidateSpans, SemiCrf
from tests.llm import brute_force
from tests.llm.samples import build_edge_case_texts, to_multiset, documents


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_span_model(queries.read_table(spark, corpus, "documents"))


def test_detects_all_pattern_spans_and_none_in_clean_texts(spark, corpus, corpus_texts):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus).collect()
    }
    for doc_id, text in corpus_texts:
        row, expected_spans = rows_by_id[doc_id], [
            "{}:{}:{}".format(*span) for span in brute_force.pattern_spans(text)
        ]
        assert row.base_sha256 == brute_force.sha256(",".join(expected_spans))
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERN_KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert bool(row.spans) == bool(
            re.search(r"@|\d{4}|\d\.\d+\.\d|[0-9a-fA-F]{32}", text)
        ), text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (_0é", "1", "25", "256", "4111", "1111", "b.c", "1.2", "٣"]
        ),
        max_size=30,
    )
)
def test_linear_time_search_matches_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == brute_force.pattern_spans(
        "".join(parts)
    )


def test_long_repetitive_input_is_scanned_in_linear_time():
    assert (
        find_pattern_spans(
            " x ".join(["a" * 10**6, "1" * 10**5, "9" * 5000 + ".1.1.1", "@a" * 10**5])
        )
        == []
    )


def test_exact_match_accuracy_on_unseen_examples(model, corpus_texts):
    snippets = [
        text[-200:] for _, text in corpus_texts if not re.search(TRIGGER_PATTERN, text)
    ]
    assert (
        np.mean(
            [
                model.spans(text) == spans
                for text, spans in generate_synthetic_examples(snippets, 500, seed=1)
            ]
        )
        >= 0.93
    )


def test_model_detects_pii_missed_by_patterns(spark, model):
    text = (
        "\U0001f600 Please write to jo.sample@mail.example or to jo [at] sample [dot] org, ask for Dr. Jo Sample, who "
        "lives at 12 Sample Street, or call (202) 555-0143 today. "
        'Set token = "0123456789abcdef0123456789abcdef" first. '
        "Version 2.0.1 was released on 2021-03-14 and has 350 pages."
    )
    rows = [
        (0, text),
        *build_edge_case_texts(),
        (99, "7, " * 6000 + "and then call (202) 555-0143"),
    ]
    spans_by_id = {
        row.doc_id: row.spans
        for row in detect_pii(documents(spark, rows), model).collect()
    }
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern)
        for span in spans_by_id.pop(0)
    ] == [
        ("email", "jo.sample@mail.example", True),
        ("email", "jo [at] sample [dot] org", False),
        ("phone", "(202) 555-0143", False),
        ("address", "12 Sample Street", False),
        ("name", "Jo Sample", False),
        ("secret", "0123456789abcdef0123456789abcdef", False),
    ]
    assert [span.kind for span in spans_by_id.pop(99)] == ["phone"]
    assert not any(spans_by_id.values())


def test_redaction_masks_all_spans_and_preserves_clean_texts(spark, model):
    redactions = {
        "\U0001f600 Mail jo@mail.example or call (202) 555-0143.": "\U0001f600 Mail [EMAIL] or call [PHONE].",
        "jo@192.0.2.1 has an address within an address": "[EMAIL] has an address within an address",
    }
    rows = [*build_edge_case_texts(), *enumerate(redactions)]
    redacted_df = redact(detect_pii(documents(spark, rows), model))
    assert to_multiset(redacted_df, "doc_id", "text") == Counter(
        (doc_id, redactions.get(text, text)) for doc_id, text in rows
    )


def test_empty_input_fits_model_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert detect_pii(empty_df, fit_span_model(empty_df, examples=20)).collect() == []


def test_chunked_decoding_matches_unchunked(model):
    text = (
        "mail jo [at] sample [dot] org or call 202-555-0143 and ask for Mrs Jo Sample. "
        * 3
    )
    tokens = token_offsets(text, 0, len(text))
    expected = model.field.best_segments(generate_candidate_spans(text, tokens))
    assert (
        expected
        and model.field.best_segments(generate_candidate_spans(text, tokens, at_once=5))
        == expected
    )


def test_dynamic_programming_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    spans = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 3, 5) + 1)
    ]
    starts, ends = np.array(spans).T
    candidates = CandidateSpans(
        5, ends - 1, ends - starts, np.arange(len(spans))[:, None]
    )
    crf = SemiCrf(rng.normal(size=(NUM_FEATURE_BUCKETS, 2)), rng.normal(size=(3, 3)))

    def enumerate_labellings(start=0, prev_label=0):
        if start == 5:
            yield 0.0, []
        for (span_start, end), label in product(spans, range(3)):
            if span_start == start and (label or end == start + 1):
                segment_score = crf.transitions[prev_label, label] + (
                    label and crf.weights[spans.index((start, end)), label - 1]
                )
                for score, remaining_segments in enumerate_labellings(end, label):
                    yield segment_score + score, [(start, end, label)] * bool(
                        label
                    ) + remaining_segments

    best_score, best_segments = max(enumerate_labellings())
    assert crf.best_segments([candidates]) == best_segments
    loss, weight_grads, transition_grads = crf.loss_and_gradients(
        [(candidates, best_segments)]
    )
    assert loss == pytest.approx(
        np.log(sum(np.exp(score) for score, _ in enumerate_labellings())) - best_score
    )
    for params, grads, index in (
        (crf.weights, weight_grads, (4, 1)),
        (crf.transitions, transition_grads, (0, 2)),
    ):
        params[index] += 1e-6
        assert (
            crf.loss_and_gradients([(candidates, best_segments)])[0] - loss
        ) / 1e-6 == pytest.approx(grads[index], abs=1e-4)
        params[index] -= 1e-6
