"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. A segment is either one token with label 0 (no entity) or a candidate
span with an entity label. Its score is the sum of its span-level feature weights and the transition weight from the
previous label. Span length is bounded, so dynamic programming over all segmentations and labels takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_SPAN_TOKENS = 12
NUM_FEATURE_BUCKETS = 2**16

EPOCHS = 4
BATCH_SIZE = 50
LEARNING_RATE = 0.3

_LOG_ZERO = -1e30

# Start token index, end token index (exclusive) and label.
Segment = tuple[int, int, int]


class CandidateSpans(NamedTuple):
    """Candidate spans ending in a chunk of ``n_tokens`` tokens, each with a last token, length and feature row."""

    n_tokens: int
    lasts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@dataclass
class SemiCrf:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[CandidateSpans, Sequence[Segment]]], n_labels: int
    ) -> SemiCrf:
        """Fit by maximum likelihood using AdaGrad. Each example's entities must be among its candidate spans."""
        model = cls(
            np.zeros((NUM_FEATURE_BUCKETS, n_labels - 1)),
            np.zeros((n_labels, n_labels)),
        )
        accumulators = [
            np.full_like(model.weights, 0.1),
            np.full_like(model.transitions, 0.1),
        ]
        rng = np.random.default_rng(0)
        for _ in range(EPOCHS):
            order = rng.permutation(len(examples))
            for start in range(0, len(order), BATCH_SIZE):
                _, *grads = model.loss_and_gradients(
                    [examples[i] for i in order[start : start + BATCH_SIZE]]
                )
                for params, accumulator, grad in zip(
                    (model.weights, model.transitions), accumulators, grads
                ):
                    accumulator += grad**2
                    params -= LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def best_segments(self, chunks: Iterable[CandidateSpans]) -> list[Segment]:
        """Return the Viterbi-decoded entities of one sequence, given as any number of consecutive chunks."""
        labels = np.arange(len(self.transitions))
        # Row n holds the best score of all but the last n tokens, including the transition into each label.
        start_scores = np.full((MAX_SPAN_TOKENS, len(labels)), _LOG_ZERO)
        start_scores[0], best_scores = self.transitions[0], np.zeros(len(labels))
        lengths = bytearray()
        backpointers = bytearray(len(labels))
        for chunk in chunks:
            for scores in self._scores(chunk):
                candidate_scores = start_scores + scores
                best_scores = candidate_scores[
                    length_indices := candidate_scores.argmax(axis=0), labels
                ]
                next_scores = best_scores[:, None] + self.transitions
                start_scores[1:] = start_scores[:-1]
                start_scores[0] = next_scores[
                    prev_labels := next_scores.argmax(axis=0), labels
                ]
                lengths.extend(length_indices.tolist())
                backpointers.extend(prev_labels.tolist())
        segments = []
        end = len(lengths) // len(labels)
        label = int(best_scores.argmax())
        while end:
            start = end - 1 - lengths[(end - 1) * len(labels) + label]
            if label:
                segments.append((start, end, label))
            end = start
            label = backpointers[start * len(labels) + label]
        return segments[::-1]

    def loss_and_gradients(
        self, examples: Sequence[tuple[CandidateSpans, Sequence[Segment]]]
    ) -> tuple:
        """Return the negative log-likelihood and its gradients with respect to ``weights`` and ``transitions``."""
        seq_lengths = np.array([spans.n_tokens for spans, _ in examples])
        scores = np.full(
            (seq_lengths.max(), MAX_SPAN_TOKENS, len(examples), len(self.transitions)),
            _LOG_ZERO,
        )
        for i, (spans, _) in enumerate(examples):
            scores[: spans.n_tokens, :, i] = self._scores(spans)
        loss, score_grads, transition_grads = self._expectations(scores, seq_lengths)

        for i, (spans, entities) in enumerate(examples):
            prev_label = 0
            for start, end, label in _add_outside_segments(entities, spans.n_tokens):
                loss -= (
                    scores[end - 1, end - start - 1, i, label]
                    + self.transitions[prev_label, label]
                )
                score_grads[end - 1, end - start - 1, i, label] -= 1
                transition_grads[prev_label, label] -= 1
                prev_label = label
        features = np.concatenate([spans.features for spans, _ in examples])
        span_grads = np.concatenate(
            [
                score_grads[spans.lasts, spans.lengths - 1, i, 1:]
                for i, (spans, _) in enumerate(examples)
            ]
        )
        weight_grads = [
            np.bincount(
                features.ravel(),
                np.repeat(column, features.shape[1]),
                NUM_FEATURE_BUCKETS,
            )
            for column in span_grads.T
        ]
        return loss, np.column_stack(weight_grads), transition_grads

    def _scores(self, spans: CandidateSpans) -> np.ndarray:
        """Return segment scores indexed by last token, length minus one and label."""
        scores = np.full(
            (spans.n_tokens, MAX_SPAN_TOKENS, len(self.transitions)), _LOG_ZERO
        )
        scores[:, 0, 0] = 0
        scores[spans.lasts, spans.lengths - 1, 1:] = self.weights.take(
            spans.features.T, axis=0
        ).sum(axis=0)
        return scores

    def _expectations(
        self, scores: np.ndarray, seq_lengths: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward on a padded batch, returning the summed log partition function and expected segment and
        transition counts. The backward pass distributes each boundary's probability over the segments ending there.
        """
        n_tokens, _, n_examples, n_labels = scores.shape
        alpha_end, alpha_start = np.full(
            (2, n_tokens + 1, n_examples, n_labels), _LOG_ZERO
        )
        alpha_end[0, :, 0] = 0
        for last in range(n_tokens):
            alpha_start[last] = _logsumexp(
                alpha_end[last].T[:, :, None] + self.transitions[:, None]
            )
            starts = last - np.arange(min(MAX_SPAN_TOKENS, last + 1))
            alpha_end[last + 1] = _logsumexp(
                alpha_start[starts] + scores[last, : len(starts)]
            )

        alpha_final = alpha_end[seq_lengths, np.arange(n_examples)]
        log_partition = _logsumexp(alpha_final.T)
        end_marginals, start_marginals = np.zeros((2, *alpha_end.shape))
        end_marginals[seq_lengths, np.arange(n_examples)] = np.exp(
            alpha_final - log_partition[:, None]
        )
        segment_counts = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        for last in reversed(range(n_tokens)):
            starts = last - np.arange(min(MAX_SPAN_TOKENS, last + 1))
            probs = np.exp(
                np.minimum(
                    alpha_start[starts]
                    + scores[last, : len(starts)]
                    - alpha_end[last + 1],
                    0,
                )
            )
            segment_counts[last, : len(starts)] = probs * end_marginals[last + 1]
            start_marginals[starts] += segment_counts[last, : len(starts)]
            probs = np.exp(
                np.minimum(
                    alpha_end[last][:, :, None]
                    + self.transitions
                    - alpha_start[last][:, None],
                    0,
                )
            )
            transition_marginals = probs * start_marginals[last][:, None]
            end_marginals[last] += transition_marginals.sum(axis=2)
            transition_counts += transition_marginals.sum(axis=0)
        return log_partition.sum(), segment_counts, transition_counts


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=0)
    return max_values + np.log(np.exp(values - max_values).sum(axis=0))


def _add_outside_segments(entities: Sequence[Segment], n_tokens: int) -> list[Segment]:
    covered = {token for start, end, _ in entities for token in range(start, end)}
    return sorted(
        [
            *entities,
            *(
                (token, token + 1, 0)
                for token in range(n_tokens)
                if token not in covered
            ),
        ]
    )
