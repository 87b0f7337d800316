"""Detect PII using regex patterns supplemented by a semi-Markov conditional random field (semi-CRF).

The patterns match email addresses, IP addresses, card numbers and phone numbers in standard formats. The model covers
PII with no fixed format: obfuscated emails, local phone numbers, mistyped card numbers, secrets, names and addresses.
It scores whole candidate spans and jointly predicts their boundaries and kinds. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    size,
    substring,
    when,
    xxhash64,
)

from dropvault.llm.frames import temp_column_name, with_arrow_columns
from dropvault.llm.pii_examples import generate_synthetic_examples
from dropvault.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from dropvault.llm.pii_spans import (
    TRIGGER_PATTERN,
    generate_candidate_spans,
    find_trigger_regions,
    token_offsets,
)
from dropvault.llm.semi_crf import SemiCrf

TRAINING_EXAMPLES = 2500
SNIPPET_CHARS = 160

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class SpanModel:
    """A trained semi-CRF in which label n corresponds to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    field: SemiCrf

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> SpanModel:
        """Train on short annotated texts, skipping regions with a gold span that is not among the candidates."""
        kinds = (
            *PATTERN_KINDS,
            *sorted(
                {span.kind for _, spans in examples for span in spans}
                - set(PATTERN_KINDS)
            ),
        )
        sequences = []
        for text, spans in examples:
            for start, end in find_trigger_regions(text):
                tokens = token_offsets(text, start, end)
                [candidates] = generate_candidate_spans(text, tokens, len(tokens))
                start_tokens = candidates.lasts - candidates.lengths + 1
                end_tokens = candidates.lasts + 1
                char_bounds = zip(
                    tokens[start_tokens, 0].tolist(),
                    tokens[candidates.lasts, 1].tolist(),
                )
                char_to_token_span = dict(
                    zip(char_bounds, zip(start_tokens.tolist(), end_tokens.tolist()))
                )
                gold_spans = [
                    span for span in spans if span.start < end and span.end > start
                ]
                if all(span[1:] in char_to_token_span for span in gold_spans):
                    sequences.append(
                        (
                            candidates,
                            [
                                (
                                    *char_to_token_span[span[1:]],
                                    kinds.index(span.kind) + 1,
                                )
                                for span in gold_spans
                            ],
                        )
                    )
        return cls(kinds, SemiCrf.fit(sequences, len(kinds) + 1))

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the highest-scoring labelling of ``text``, ordered by position."""
        predictions = []
        for region in find_trigger_regions(text):
            tokens = token_offsets(text, *region)
            for start_token, end_token, label in self.field.best_segments(
                generate_candidate_spans(text, tokens)
            ):
                predictions.append(
                    Span(
                        self.kinds[label - 1],
                        int(tokens[start_token, 0]),
                        int(tokens[end_token - 1, 1]),
                    )
                )
        return predictions


def fit_span_model(docs: DataFrame, examples: int = TRAINING_EXAMPLES) -> SpanModel:
    """Train on ``examples`` synthetic sentences, built from snippets of at most that many hash-sampled texts."""
    texts = docs.select(col("text").cast("string")).withColumn(
        "draw", pmod(xxhash64("text"), lit(2**52))
    )
    # Filter first so that each task doesn't contribute its own ``examples`` rows to the top-k.
    sampled = texts.where(col("draw") / 2**52 * docs.count() < 1.2 * examples + 100)
    snippet_start = 1 + col("draw") % greatest(length("text") - SNIPPET_CHARS, lit(1))
    snippets = sampled.select(
        "draw",
        substring("text", snippet_start.cast("int"), SNIPPET_CHARS).alias("snippet"),
    )
    clean_snippets = (
        snippets.orderBy("draw")
        .limit(examples)
        .where(~col("snippet").rlike(TRIGGER_PATTERN))
    )
    return SpanModel.fit(
        generate_synthetic_examples(
            [row.snippet for row in sorted(clean_snippets.collect())], examples
        )
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start``, ``end`` and ``by_pattern`` of each PII span in ``text``.

    Spans are sorted by kind, in ``model.kinds`` order, and then by start. All pattern matches are kept, and model
    predictions are added unless they overlap one. The row count is unchanged, and null or empty text has no spans.
    """

    def detect_spans(text: str) -> list[tuple]:
        pattern_spans = find_pattern_spans(text)
        pattern_mask = np.zeros(len(text), bool)
        for span in pattern_spans:
            pattern_mask[span.start : span.end] = True
        model_spans = [
            (*span, False)
            for span in model.spans(text)
            if not pattern_mask[span.start : span.end].any()
        ]
        return sorted(
            [*((*span, True) for span in pattern_spans), *model_spans],
            key=lambda span: (model.kinds.index(span[0]), span[1]),
        )

    def detect_batch(texts: pa.Array) -> list:
        trigger_mask = pc.match_substring_regex(texts, TRIGGER_PATTERN).to_pylist()
        return [
            [
                detect_spans(text.as_py()) if has_trigger else []
                for text, has_trigger in zip(texts, trigger_mask)
            ]
        ]

    return with_arrow_columns(
        docs, [col("text").cast("string")], f"spans {_SPANS_SCHEMA}", detect_batch
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder such as ``[EMAIL]``, then drop ``spans``.

    Overlapping spans are merged and use the placeholder of the first. Null text and text without spans are unchanged.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in sorted(spans, key=itemgetter("start")):
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    def redact_batch(texts: pa.Array, spans: pa.Array) -> list:
        return [
            [
                text and redact_text(text, row_spans)
                for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
            ]
        ]

    # Only texts that have spans are sent from the JVM to Python.
    temp_col = temp_column_name()
    text = col("text").cast("string")
    redacted = with_arrow_columns(
        docs,
        [when(size("spans") > 0, text), col("spans")],
        f"{temp_col} string",
        redact_batch,
    )
    return redacted.withColumn("text", coalesce(temp_col, text)).drop(temp_col, "spans")
