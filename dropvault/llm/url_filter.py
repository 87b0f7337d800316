"""URL allowlist and blocklist filtering that also blocks the aliases of a blocked page.

Alias groups are the connected components formed by redirects and canonical links. A URL that matches a rule takes
that rule's verdict, so an explicit allow always holds. Any other URL is blocked if a rule blocks one of its aliases,
even an alias that was never crawled, and is allowed otherwise. Allow verdicts do not propagate to aliases; if they
did, a page could bypass the blocklist just by pointing to an allowed page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from dropvault.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    temp_column_name,
    materialize,
    with_arrow_columns,
)
from dropvault.llm.markup import attributes, iter_start_tags
from dropvault.operators.components import connected_components
from dropvault.operators.joins import lookup
from dropvault.session import create_small_df

_LINK_HINT = re.compile("canonical|http-equiv")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", re.IGNORECASE
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table of ``verdict``, ``host`` and ``path``. A large blocklist can be any such DataFrame."""
    return create_small_df(
        spark, rules, {"verdict": "string", "host": "string", "path": "string"}
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row's ``url``.

    ``links`` has a ``source`` and a ``target`` URL for each redirect or canonical link, e.g. from
    ``extract_page_links`` or a crawler log. A rule matches URLs on its host and all subdomains by path prefix. The
    longest rule wins, with ties going to an allow rule; any verdict other than "allow" blocks.
    If no rule matches the URL itself, ``blocked_alias`` holds an alias that caused it to be blocked.

    Each input row produces exactly one output row. A URL that is null or lacks "://" has an empty host and path, has
    no aliases and is allowed. Links with such a URL are ignored, as are rules without a host. Links may contain
    duplicates and cycles.
    """
    edges = links.select(col("source").cast("string"), col("target").cast("string"))
    edges = materialize(
        edges.where(
            (extract_host(col("source")) != "") & (extract_host(col("target")) != "")
        ),
        "links",
    )
    url = coalesce(col("url").cast("string"), lit(""))
    urls = (
        pages.select(url.alias("url"))
        .union(edges.select(explode(array("source", "target"))))
        .distinct()
    )
    rule_results = materialize(
        _match_rules(urls, rules).withColumn("resource", normalize_url(col("url"))),
        "ruled",
    )

    grouped = lookup(rule_results, _find_alias_groups(edges), ["resource"]).withColumn(
        "class", coalesce("class", "resource")
    )
    blocked = (
        grouped.where(col("verdict") == "block")
        .groupBy("class")
        .agg(F.min("url").alias("blocked_alias"))
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "verdict", when(blocked_alias.isNull(), "allow").otherwise("block")
    )

    key_col = temp_column_name()
    result_col = temp_column_name()
    fields = struct(
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )
    verdicts = lookup(grouped, blocked, ["class"]).select(
        col("url").alias(key_col), fields.alias(result_col)
    )
    new_columns = {
        name: col(result_col)[name]
        for name in verdicts.schema[result_col].dataType.names
    }
    return (
        lookup(pages.withColumn(key_col, url), verdicts, [key_col])
        .withColumns(new_columns)
        .drop(key_col, result_col)
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` of each canonical link and meta refresh redirect in the ``html`` column."""

    def extract_batch(markup: pa.Array, urls: pa.Array) -> list:
        return [
            [
                _extract_link_targets(page or "", url or "")
                for page, url in zip(markup.to_pylist(), urls.to_pylist())
            ]
        ]

    sources = pages.select(
        col("html").cast("string"), col("url").cast("string").alias("source")
    )
    links = with_arrow_columns(
        sources, [col("html"), col("source")], "targets array<string>", extract_batch
    )
    return links.select("source", explode("targets").alias("target"))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first "://" up to "/", "?" or "#", or an empty string if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def normalize_url(url: Column) -> Column:
    """Lowercase the host and strip the scheme, default port and fragment, none of which identify the page."""
    path = _extract_url_part(url, 2)
    host = regexp_replace(extract_host(url), r":(80|443)\z", "")
    return concat(
        host, when(path == "", "/").otherwise(path), _extract_url_part(url, 3)
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group_index
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the best ``rule`` and its ``verdict`` (null if unmatched) to each distinct ``url``."""
    rules = rules.where(col("host") != "").select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        col("verdict").eqNullSafe("allow").alias("allows"),
    )
    rules = materialize(rules, "rules")
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    parsed = urls.withColumns(
        {"host": extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = parsed.withColumn("domain", explode(domains)).join(
        broadcast_if_small(rules), "domain"
    )
    rule_name = concat("domain", "prefix")
    priority = struct(
        length(rule_name).alias("length"), "allows", rule_name.alias("rule")
    )
    best_matches = (
        candidates.where(startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    verdict = when(col("best.allows"), "allow").otherwise("block")
    return parsed.join(
        best_matches.select("url", "best.rule", verdict.alias("verdict")), "url", "left"
    )


def _find_alias_groups(links: DataFrame) -> DataFrame:
    """Map each aliased ``resource`` to its ``class``, a numeric string ID that cannot collide with any resource."""
    edges = (
        links.select(normalize_url(col("source")), normalize_url(col("target")))
        .toDF("a", "b")
        .where("a <> b")
    )
    resources = edges.select(explode(array("a", "b")).alias("resource")).distinct()
    nodes = materialize(
        resources.withColumn("node", monotonically_increasing_id()), "resources"
    )
    for endpoint in "ab":
        edges = (
            lookup(edges, nodes, {endpoint: "resource"}, "inner")
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return nodes.join(connected_components(edges), "node").selectExpr(
        "resource", "string(component) AS class"
    )


def _extract_link_targets(page: str, base_url: str) -> list[str]:
    if not _LINK_HINT.search(page.lower()):
        return []
    hrefs = []
    for tag, text in iter_start_tags(page, {"base", "link", "meta"}):
        attrs = attributes(text)
        if tag == "base":
            base_url = _resolve_url(base_url, attrs.get("href", "")) or base_url
        elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            hrefs.append(attrs.get("href", ""))
        elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            hrefs += _REFRESH_TARGET.findall(attrs.get("content", ""))[:1]
    return [
        target
        for href in hrefs
        if href.strip() and (target := _resolve_url(base_url, href))
    ]


def _resolve_url(base_url: str, href: str) -> str | None:
    try:
        return urljoin(
            base_url,
            re.sub(
                r"&#?\w{1,32};", lambda match: html.unescape(match[0]), href.strip()
            ),
        )
    except ValueError:
        return None
