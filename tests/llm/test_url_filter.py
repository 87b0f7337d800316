"""Tests for URL rules and block propagation through redirects and canonical links. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter

import duckdb

from dropvault.llm import queries
from dropvault.llm.sql import RULE_VERDICTS
from dropvault.llm.url_filter import (
    apply_url_rules,
    extract_page_links,
    create_rule_table,
)
from dropvault.session import create_small_df
from tests.llm.samples import to_multiset, pages

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?x=/y",
    "http://a.net:8080/",
    "http://planet/x",
    "HTTP://Www.Example.NET/en/a#b",
    "http://notexample.net/en/",
    "http://example.net/EN/",
    "x://example.com/de/?u=http://a.org/fr/",
    "http://İ.ORG/fr/\n",
    "http://" + "a." * 20_000 + "net/",
]


def test_url_verdicts_match_reference_sql(spark, corpus, tmp_path):
    rows = [(n % 3 or None, url, None) for n, url in enumerate(EDGE_CASE_URLS * 2)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    for folder, file_pattern in (
        (corpus, "pages.parquet"),
        (str(tmp_path), "pages.parquet/*.parquet"),
    ):
        connection = duckdb.connect()
        connection.read_parquet(f"{folder}/{file_pattern}").create_view("pages")
        assert to_multiset(
            queries.url_verdicts(spark, folder).drop("blocked_alias")
        ) == Counter(connection.sql(RULE_VERDICTS).fetchall())


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages_df = pages(
        spark,
        [
            (
                1,
                "http://a.test/x",
                '<link href="//spam.net/p?a=1&amp;copy=2" rel="Canonical">',
            ),
            (
                2,
                "https://a.test/dir/y",
                "<meta http-equiv=refresh content=\"0; URL='../x#top'\">",
            ),
            (
                3,
                "http://example.net/en/z",
                '<link rel=canonical href="http://a.test/x">',
            ),
            (4, "http://hop0.test", None),
            (
                5,
                "http://b.test/",
                '<link rel=canonical href="http://b.org/fr/"><link rel=canonical href="http://[">',
            ),
            (
                6,
                "http://c.test/",
                '<!-- <link rel=canonical href="http://spam.net/"> --><a href="http://spam.net/">x</a>',
            ),
            (7, "http://d.net/", '<link rel=canonical href="http://d.org/fr/">'),
            (
                8,
                "http://e.test/",
                '<base href="http://spam.net/"><link rel=canonical href="q">',
            ),
        ],
    )
    redirect_cycle = [
        (f"http://hop{n}.test/", f"https://HOP{(n + 1) % 40}.test:443/")
        for n in range(40)
    ]
    redirects_df = create_small_df(
        spark,
        [*redirect_cycle, ("http://hop30.test/", "http://a.test/x"), (None, "x")],
        {"source": "string", "target": "string"},
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_rule_table(spark, queries.URL_RULES),
        extract_page_links(pages_df).union(redirects_df),
    )
    blocked_url = "http://spam.net/p?a=1&copy=2"
    assert {
        row.page_id: (row.verdict, row.rule or row.blocked_alias)
        for row in verdicts_df.collect()
    } == {
        1: ("block", blocked_url),
        2: ("block", blocked_url),
        3: ("allow", "example.net/en/"),
        4: ("block", blocked_url),
        5: ("allow", None),
        6: ("allow", None),
        7: ("block", "net/"),
        8: ("block", "http://spam.net/q"),
    }


def test_allow_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules_df = create_rule_table(
        spark,
        [("block", "a.test", "/"), ("allow", "A.test", "/"), ("block", None, None)],
    )
    pages_df = pages(spark, [(1, "http://a.test/", "")])
    empty_df = pages(spark, [])
    assert (
        apply_url_rules(pages_df, rules_df, extract_page_links(pages_df))
        .first()
        .verdict
        == "allow"
    )
    assert (
        apply_url_rules(
            empty_df, create_rule_table(spark, []), extract_page_links(empty_df)
        ).collect()
        == []
    )
