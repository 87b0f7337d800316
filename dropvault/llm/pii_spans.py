"""Generate candidate PII spans and their span-level features.

A PII span contains or closely follows a *trigger*: a digit, a literal or obfuscated at sign, or a name cue such as a
title. Only the context around triggers is tokenized. All other text is implicitly labelled "no entity".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

from dropvault.llm.batches import sizes_to_offsets
from dropvault.llm.semi_crf import NUM_FEATURE_BUCKETS, MAX_SPAN_TOKENS, CandidateSpans
from dropvault.llm.words import splitmix64, rabin_karp

# Words that precede a person's name in English, German, French and Spanish.
NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Dear",
    "name",
    "Name",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)

TRIGGER_PATTERN = rf"[0-9@]+|[\[(](?:at|AT)[\])]|\b(?:dot|DOT|{'|'.join(NAME_CUES)})\b"

CONTEXT_WORDS = 6
TOKEN_BATCH_SIZE = 2048

_TRIGGER = re.compile(
    rf"(?=[0-9@\[(dD{''.join(cue[0] for cue in NAME_CUES)}])(?:{TRIGGER_PATTERN})"
)
_TOKEN = re.compile(r"\w+|[\[(](?:at|dot|\.)[\])]|\S", re.IGNORECASE)
_CONTEXT = re.compile(rf"\S*+(?:\s++\S++){{0,{CONTEXT_WORDS}}}")


def find_trigger_regions(text: str) -> list[tuple[int, int]]:
    """Return disjoint, word-aligned regions covering every trigger plus ``CONTEXT_WORDS`` words on either side."""
    regions: list[tuple[int, int]] = []
    position = 0
    while trigger := _TRIGGER.search(text, position):
        prev_end = regions[-1][1] if regions else 0
        start = (
            trigger.start()
            - _CONTEXT.match(text[prev_end : trigger.start()][::-1]).end()
        )
        end = _CONTEXT.match(text, trigger.end()).end()
        regions.append(
            (regions.pop()[0] if regions and start <= prev_end else start, end)
        )
        position = trigger.start() + len(text[trigger.start() : end].split(None, 1)[0])
    return regions


def token_offsets(text: str, start: int, end: int) -> np.ndarray:
    """Return a (start, end) row for each token in a region. Tokens are words or other non-whitespace characters."""
    return np.fromiter(
        (match.span() for match in _TOKEN.finditer(text, start, end)),
        np.dtype((np.int64, 2)),
    )


def generate_candidate_spans(
    text: str, tokens: np.ndarray, at_once: int = TOKEN_BATCH_SIZE
) -> Iterator[CandidateSpans]:
    """Yield spans that contain or closely follow a trigger, with their features, in batches of ``at_once`` tokens."""
    for batch_start in range(0, len(tokens), at_once):
        # Each batch includes the neighbouring tokens needed by its spans and their context, zero-padded at the edges.
        n_tokens = min(at_once, len(tokens) - batch_start)
        lookback = MAX_SPAN_TOKENS + 2
        features = np.zeros((lookback + n_tokens + 2, 7), np.uint64)
        for i in range(
            max(batch_start - lookback, 0), min(batch_start + n_tokens + 2, len(tokens))
        ):
            features[lookback + i - batch_start] = _token_features(
                text, *tokens[i].tolist()
            )
        last_indices, lengths = np.divmod(
            np.arange(n_tokens * MAX_SPAN_TOKENS), MAX_SPAN_TOKENS
        )
        starts = lookback + last_indices - lengths
        ends = lookback + last_indices + 1
        trigger_cumsum = sizes_to_offsets(features[:, -1])
        is_candidate = (batch_start + last_indices >= lengths) & (
            trigger_cumsum[ends] > trigger_cumsum[starts - 2]
        )
        yield CandidateSpans(
            n_tokens,
            last_indices[is_candidate],
            lengths[is_candidate] + 1,
            _span_features(features, starts[is_candidate], ends[is_candidate]),
        )


def _token_features(text: str, start: int, end: int) -> tuple[int, ...]:
    """Return token, coarse shape and fine shape hashes, digit count, and leading space, email and trigger flags."""
    token = text[start:end]
    n_digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    is_email_marker = token.lower().strip("[]()") in ("@", "at", "dot")
    if is_email_marker or token == "[.]":
        coarse_shape = fine_shape = token.lower().replace("(", "[").replace(")", "]")
    elif n_digits == len(token):
        coarse_shape, fine_shape = "9", f"9x{min(n_digits, 20)}"
    elif n_digits:
        coarse_shape = fine_shape = f"a9x{min(len(token) // 10, 2)}"
    elif len(token) > 1 or token.isalpha():
        coarse_shape = fine_shape = "A" if token[0].isupper() else "a"
    else:
        coarse_shape = fine_shape = token
    hashes = (
        xxhash.xxh3_64_intdigest(value.encode())
        for value in (token.lower(), coarse_shape, fine_shape)
    )
    follows_space = start == 0 or text[start - 1].isspace()
    return (
        *hashes,
        n_digits,
        follows_space,
        is_email_marker,
        bool(n_digits) or is_email_marker or token in NAME_CUES,
    )


def _span_features(
    token_features: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    word, coarse_shape, fine_shape, digit_counts, follows_space, is_email_marker, _ = (
        token_features.T
    )
    last_indices = ends - 1
    length = (ends - starts).astype(np.uint64)

    def sum_over_spans(
        values: np.ndarray, range_starts: np.ndarray = starts
    ) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return np.minimum(prefix_sums[ends] - prefix_sums[range_starts], 24).astype(
            np.uint64
        )

    span_shape = rabin_karp(coarse_shape, starts, ends)
    n_digits = sum_over_spans(digit_counts)
    n_spaces = sum_over_spans(follows_space, starts + 1)
    n_email_markers = sum_over_spans(is_email_marker)
    left_context = coarse_shape[starts - 1] + follows_space[starts]
    right_context = (
        coarse_shape[ends] + follows_space[ends] + 2 * follows_space[ends + 1]
    )
    conjunctions = [
        (length * 0,),
        (length,),
        (span_shape,),
        (rabin_karp(fine_shape, starts, ends),),
        (n_digits,),
        (n_email_markers, n_spaces),
        (n_email_markers, np.minimum(n_digits, 1)),
        (fine_shape[starts], left_context),
        (fine_shape[last_indices], right_context),
        (word[starts],),
        (word[last_indices],),
        (word[last_indices], coarse_shape[starts]),
        (word[starts], coarse_shape[last_indices]),
        (word[last_indices - 1], np.minimum(length, 2)),
        (word[starts + 1], np.minimum(length, 2)),
        (left_context,),
        (right_context,),
        (word[starts - 1],),
        (word[starts - 2], word[starts - 1]),
        (word[starts - 3], word[starts - 2]),
        (word[ends],),
        (span_shape, right_context),
    ]
    keys = np.column_stack(
        [
            parts[0] * np.uint64(2 * i + 3)
            + parts[-1] * np.uint64(2**20)
            + np.uint64(i << 40)
            for i, parts in enumerate(conjunctions)
        ]
    )
    return (splitmix64(keys) % np.uint64(NUM_FEATURE_BUCKETS)).astype(np.uint16)
