"""Byte-level BPE tokenizer that loads a token rank file and produces the same ids as tiktoken.

Each task pre-tokenizes a chunk of texts into pieces and encodes each distinct piece once. Pieces of similar length
are batched as the rows of a padded matrix. Each iteration merges the leftmost lowest-ranked pair in every row, shifts
the remaining tokens left, and removes rows with no mergeable pair from the batch. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dropvault.llm.batches import sizes_to_offsets, pack_lists, unpack_lists
from dropvault.llm.frames import with_arrow_columns
from dropvault.llm.words import GOLDEN_GAMMA

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its width, so the rare longer pieces fall back to an equivalent heap-based merge.
MATRIX_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256, 512, 1024)

TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_RANK = np.iinfo(np.int32).max
_PLACEHOLDER_CHAR = "\ue000"


class PreTokenizer:
    """Splits texts into the pieces matched by a regex pattern.

    ``regex`` may support a newer Unicode version than tiktoken. Letters and digits unknown to tiktoken are treated as
    symbols here too, so token ids don't depend on which library was updated last.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        alnum_pattern = r"[\p{L}\p{N}]"
        chars = "".join(
            regex.findall(alnum_pattern + "+", "".join(map(chr, range(0x40000))))
        )
        encoding = tiktoken.Encoding(
            "",
            pat_str=alnum_pattern,
            mergeable_ranks={bytes([n]): n for n in range(256)},
            special_tokens={},
        )
        unknown = (
            "".join(
                sorted(
                    set(chars) - set(encoding.decode(encoding.encode_ordinary(chars)))
                )
            )
            + _PLACEHOLDER_CHAR
        )
        self._newer = f"[{unknown}]"
        self._as_signs = dict.fromkeys(map(ord, unknown), _PLACEHOLDER_CHAR)

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pieces for each text."""
        for text, has_unknown in zip(
            texts.to_pylist(), pc.match_substring_regex(texts, self._newer).to_pylist()
        ):
            if has_unknown:
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(text.translate(self._as_signs))
                ]
            else:
                yield self._pattern.findall(text or "", concurrent=False)


class PairRanks:
    """An open-addressing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = len(pairs).bit_length() + 2
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._ranks = np.full(2**self._bits, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, returning ``_NO_RANK`` if it is not mergeable or either token is padding."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * np.uint64(GOLDEN_GAMMA) >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. Each token is a byte string whose rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer(pattern)
        self._pairs = PairRanks(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        splits = list(self._splitter.split(texts))
        pieces = pa.array(
            list(chain.from_iterable(splits)), pa.large_string()
        ).dictionary_encode()
        encoded = pack_lists(
            *self._encode_pieces(pieces.dictionary.cast(pa.large_binary()))
        )
        ids, offsets = unpack_lists(encoded.take(pieces.indices), TOKEN_ID_DTYPE)
        return ids, offsets[sizes_to_offsets([len(split) for split in splits])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each sequence of token ids into bytes."""
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        flat_bytes, byte_offsets = unpack_lists(tokens, np.uint8)
        return pack_lists(flat_bytes, byte_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets. Byte tokens are merged in place, then the padding is removed."""
        flat_bytes, offsets = unpack_lists(pieces, np.uint8)
        tokens = self._byte_ids[flat_bytes]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        piece_bytes = pieces.to_numpy(zero_copy_only=False)

        # A piece already in the vocabulary maps directly to its id, even if no merge sequence produces it.
        piece_ids = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in piece_bytes], np.int32
        )
        in_vocab = piece_ids != _NO_RANK
        tokens[np.repeat(in_vocab, lengths)] = _NO_RANK
        tokens[starts[in_vocab]] = piece_ids[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(MATRIX_WIDTHS, lengths))
        for bucket, width in enumerate(MATRIX_WIDTHS):
            if len(rows := np.flatnonzero(buckets == bucket)):
                token_mask = np.arange(width) < lengths[rows, None]
                positions = (starts[rows, None] + np.arange(width))[token_mask]
                matrix = np.full(token_mask.shape, _NO_RANK, np.int32)
                matrix[token_mask] = tokens[positions]
                tokens[positions] = self._merge_rows(matrix)[token_mask]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            tokens[offsets[row] : offsets[row + 1]] = self._merge_long(piece_bytes[row])
        is_token = tokens != _NO_RANK
        return (
            tokens[is_token].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(is_token)[offsets],
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        result, pending = np.full_like(matrix, _NO_RANK), np.arange(len(matrix))
        # Pad both sides so that every token has two neighbours.
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._pairs.of(tokens[:, :-1], tokens[:, 1:])
        while len(pending):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            active = merged != _NO_RANK
            if not active.all():
                result[pending[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
                pending, tokens, ranks, pos, merged = (
                    arr[active] for arr in (pending, tokens, ranks, pos, merged)
                )
            rows = np.arange(len(pos))
            prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.of(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.of(merged, tokens[rows, pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> Sequence[int]:
        """Merge a long piece using a heap. Return the id of the token starting at each byte offset, or padding."""
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] if end else _NO_RANK
            for start, end in enumerate(ends)
        ]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers packed as binary).

    Null text is treated as empty and produces no ids. There are no special tokens. Each input row produces one output
    row, regardless of its text length or other columns. Existing columns with the output names are replaced.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids, offsets = vocabulary.encode(texts)
        return np.diff(offsets), pack_lists(ids, offsets)

    return with_arrow_columns(
        docs,
        [col("text").cast("string")],
        "n_tokens long, token_ids binary",
        encode_batch,
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes for ``token_ids``. Null is treated as empty; unknown ids raise an error."""
    return with_arrow_columns(
        docs,
        [col("token_ids")],
        "decoded binary",
        lambda ids: [vocabulary.decode(*unpack_lists(ids, TOKEN_ID_DTYPE))],
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids, offsets = vocabulary.encode(texts)
        return (
            np.diff(offsets),
            pack_lists(ids, offsets),
            vocabulary.decode(ids, offsets),
        )

    schema = "n_tokens long, token_ids binary, decoded binary"
    return with_arrow_columns(
        docs, [col("text").cast("string")], schema, round_trip_batch
    )
