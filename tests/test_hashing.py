"""Tests for hash keys and hashdiffs against digests of hand-written strings."""

from __future__ import annotations

from hashlib import md5

import pytest

from dropvault.functions.hashing import fingerprint, has_keys, hash_key, hashdiff


def digest(text: str | None) -> str | None:
    return text and md5(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("text", "number", "hashed"),
    [
        ("  dock a ", 7, "DOCK A||7"),
        ("straße", -3_000_000_000, "STRASSE||-3000000000"),
        ("\té  b", None, "\tÉ  B||^^"),
        ("", 0, "^^||0"),
        ("   ", None, None),
        (None, None, None),
    ],
)
def test_hash_key_uses_declared_order_and_is_null_only_if_all_parts_are_missing(
    spark, text, number, hashed
):
    key_schema = {"z": "string", "a": "bigint"}
    df = spark.sql("SELECT string(?) AS z, bigint(?) AS a", [text, number])
    row = df.select(hash_key(key_schema), has_keys(key_schema)).first()
    assert tuple(row) == (digest(hashed), hashed is not None)


def test_hashdiff_orders_typed_values_by_column_name(spark):
    df = spark.sql(
        "SELECT CAST('.5' AS decimal(12,2)) AS c, DATE '2025-12-31' AS a, string(NULL) AS b"
    )
    hashes = df.select(hashdiff(dict(df.dtypes)), hashdiff({"b": "string"})).first()
    assert tuple(hashes) == (digest("2025-12-31||^^||0.50"), digest("^^"))


def test_fingerprint_normalizes_values_but_depends_on_null_position(spark):
    df = spark.sql(
        "FROM VALUES (' x', NULL), ('X', ''), (NULL, 'X') AS t(a, b) SELECT *"
    )
    original, equivalent, swapped = df.select(fingerprint(dict(df.dtypes))).collect()
    assert original == equivalent != swapped
