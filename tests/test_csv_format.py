"""Tests for strict CSV parsing against a character-by-character reference parser."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from pyspark.sql.functions import concat, isnull, lit, repeat, struct, when

from dropvault.landing.parsing import parse_lines
from dropvault.model import parse_entity
from dropvault.session import create_small_df

COLUMNS = {"n": "bigint", "t": "string", "m": "decimal(5,2)", "d": "date"}
ENTITY = parse_entity(
    {"name": "e", "load_type": "full", "hub": "e", "key": ["n"], "columns": COLUMNS}
)

# Synthetic field values, both valid and deliberately malformed.
NULL_TOKENS = ["", "NULL", '""', '"NULL"']
MALFORMED_QUOTED_FIELDS = ['"open', 'a"b', '"a"b']
FIELD_SAMPLES = {
    "n": [
        "7",
        "-0",
        '"12"',
        "0" * 30 + "1",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "+5",
        " 5",
        "1.0",
        "1e3",
        "٣",
    ],
    "t": [
        " b ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "null",
        "#",
        "\\",
        "\0",
        "\uffff",
        "\u2028",
        *MALFORMED_QUOTED_FIELDS,
    ],
    "m": [
        "7.495",
        "-7.495",
        "999.994",
        "999.995",
        "0007",
        '"1.50"',
        "0." + "4" * 50,
        ".5",
        "5.",
        "1e1",
        "NaN",
        "-",
    ],
    "d": [
        "2025-12-31",
        "2024-02-29",
        "2025-02-29",
        "1900-02-29",
        "2025-04-31",
        "0999-01-01",
        "0000-01-01",
        "2025-1-1",
    ],
}


def split(line: str) -> list[str] | None:
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    for field in fields:
        is_quoted = (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        )
        if '"' in field and not is_quoted:
            return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]


def typed(text: str, data_type: str) -> object:
    if text in ("", "NULL"):
        return None
    if data_type == "string":
        return text
    if data_type == "date":
        return date.fromisoformat(text)
    parts = text.removeprefix("-").split(".", 0 if data_type == "bigint" else 1)
    if not all(part.isascii() and part.isdigit() for part in parts):
        raise ValueError(text)
    number = (
        int(text)
        if data_type == "bigint"
        else Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
    )
    if not (
        -(2**63) <= number < 2**63 if data_type == "bigint" else abs(number) < 1000
    ):
        raise ValueError(text)
    return number


def read(line: str) -> str | tuple:
    """Parse a line and return its typed values, or its fault code if it is malformed."""
    fields, values = split(line), []
    if fields is None or len(fields) != len(COLUMNS):
        return "quoting" if fields is None else "field_count"
    for text, (name, data_type) in zip(fields, COLUMNS.items()):
        try:
            values.append(typed(text, data_type))
        except ValueError:
            return f"type:{name}"
    return tuple(values)


def assert_matches_reference_parser(spark, lines: list[str]) -> None:
    parsed_df = parse_lines(
        create_small_df(
            spark, [[line] for line in lines], {"line": "string"}
        ).repartition(2),
        ENTITY,
    )
    parsed_rows = parsed_df.select(
        "line", "fault", when(isnull("fault"), struct(*COLUMNS))
    ).collect()
    actual = {line: fault or tuple(values) for line, fault, values in parsed_rows}
    assert actual == {line: read(line) for line in lines}


def test_random_lines_match_reference_parser(spark):
    rng = Random(1)
    lines = [
        ",".join(
            rng.choice(NULL_TOKENS + choices) for choices in FIELD_SAMPLES.values()
        )
        for _ in range(5_000)
    ]
    lines += ["".join(rng.choices('",1 ', k=rng.randrange(9))) for _ in range(3_000)]
    assert_matches_reference_parser(spark, lines)


def test_accepts_only_valid_calendar_dates(spark):
    assert_matches_reference_parser(
        spark,
        [
            f",,,{y}-{m:02}-{d:02}"
            for y in (2024, 2025)
            for m in range(14)
            for d in range(33)
        ],
    )


def test_parses_million_character_line_without_truncation(spark):
    line = concat(lit('1,"'), repeat(lit('a,""'), 250_000), lit('",,'))
    row = parse_lines(spark.range(1).select(line.alias("line")), ENTITY).first()
    assert (row.fault, row.t) == (None, 'a,"' * 250_000)
