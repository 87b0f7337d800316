"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def get_shingles(tokens: list[str], width: int) -> set[tuple[str, ...]]:
    return set(get_ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def compute_similarity_groups(rows, width: int, threshold_pct: int) -> Counter:
    """Group documents by Jaccard similarity into a multiset of (doc_id, n_shingles, component_id, n_links)."""
    shingles = [
        set(map(hash, get_shingles(words(lowercase_ascii(text)), width)))
        for _, text in rows
    ]
    parent = {doc_id: doc_id for doc_id, _ in rows}
    n_links = Counter()

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for a, b in combinations(
        [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]],
        2,
    ):
        if 100 * min(len(shingles[a]), len(shingles[b])) < threshold_pct * max(
            len(shingles[a]), len(shingles[b])
        ):
            continue
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            min_root, max_root = sorted((find_root(rows[a][0]), find_root(rows[b][0])))
            parent[max_root] = min_root
    return Counter(
        (doc_id, len(shingles[i]), find_root(doc_id), n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def exact_duplicates(rows) -> Counter:
    """Group exact duplicates into a multiset of (doc_id, keep_id, group_size, kept, text_sha256)."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[lowercase_ascii(text)].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), i == 0, sha256(text))
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )


def repeated_passages(rows, window: int) -> Counter:
    """Remove repeated passages and return a multiset of (doc_id, n_words, n_removed, SHA-256 of remaining words)."""
    min_doc_ids, result = {}, Counter()
    for doc_id, text in rows:
        for ngram in get_ngrams(words(text), window) if doc_id is not None else ():
            min_doc_ids[hash(ngram)] = min(doc_id, min_doc_ids.get(hash(ngram), doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(tokens, window))
            if doc_id is not None and min_doc_ids[hash(ngram)] < doc_id
        ]
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        result[
            doc_id,
            len(tokens),
            len(removed),
            sha256(" ".join(w for i, w in enumerate(tokens) if i not in removed)),
        ] += 1
    return result


def compute_contamination(rows, benchmark_items, window: int = 13) -> Counter:
    """Measure benchmark overlap and return a multiset of (doc_id, n_words, n_hit, items, contaminated)."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    items_by_ngram = defaultdict(set)
    result = Counter()
    for item_id, text in benchmark_items:
        for ngram in get_shingles(tokenize(text), window):
            items_by_ngram[ngram].add(item_id)
    widths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize(text)
        matches = [
            (start, ngram)
            for width in widths
            for start, ngram in enumerate(get_ngrams(tokens, width))
            if ngram in items_by_ngram
        ]
        n_hit = len(
            {start + offset for start, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = sorted(
            {
                str(item_id)
                for _, ngram in matches
                for item_id in items_by_ngram[ngram]
                if item_id is not None
            }
        )
        result[
            doc_id,
            len(tokens),
            n_hit,
            tuple(item_ids),
            n_hit > 0 and 20 * n_hit >= len(tokens),
        ] += 1
    return result


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                digit if i % 2 == 0 else sum(map(int, str(2 * digit)))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
