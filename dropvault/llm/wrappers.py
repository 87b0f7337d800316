"""Main text extraction from web pages using per-host wrapper induction.

Pages with the same host and layout are aligned with the simplest of them, the *exemplar*. Exemplar text nodes that
nearly all pages repeat in the same position are template nodes; the rest are variable slots. The innermost element
containing the bulk of the variable text on most pages is the *content slot*. The exemplar and these annotations form
the *wrapper*. Extraction aligns a page with its wrapper and keeps the non-template text inside the content slot.
Boilerplate that is identifiable from its markup (menus, adverts, comments) is removed regardless of position.

Alignments are pairwise and their votes are summed, so even a very large host is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    greatest,
    inline,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from dropvault.llm.alignment import align
from dropvault.llm.batches import unpack_lists
from dropvault.llm.content_slot import (
    CONTAINER,
    ROLES,
    PageOutline,
    find_article_containers,
    get_slot_nodes,
)
from dropvault.llm.frames import temp_column_name, materialize, with_arrow_columns
from dropvault.llm.page_tree import PROSE_TAGS, Node, parse, text_digest
from dropvault.llm.url_filter import extract_host
from dropvault.operators.joins import lookup

MIN_CONSTANT_RATIO = 0.9
LAYOUT_DEPTH = 2

_PARSED_SCHEMA = (
    "struct<skeleton: binary, texts: array<string>, layout: long, content: long>"
)
_WRAPPER_COLUMNS = ("exemplar", "template", "slot")
_VOTES_SCHEMA = "votes array<struct<node: int, constant: boolean>>"
_CONTAINER_TAGS = ("article", "div", "form", "main", "section")
_PROSE_TAG_DIGESTS = frozenset(map(text_digest, PROSE_TAGS))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` (the article blocks in ``html``, joined by blank lines) and ``n_template_blocks``.

    ``wrappers`` may come from an earlier crawl; by default they are induced from ``pages``. Each input row produces
    exactly one output row. Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis.
    A page with no host in its ``url``, or the only page with its host and layout, has no wrapper and is extracted
    using markup heuristics alone.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    page_col, host_col, layout_col, wrapper_col = (temp_column_name() for _ in range(4))
    keyed = _parse_pages(pages, page_col).withColumns(
        {
            host_col: extract_host(col("url").cast("string")),
            layout_col: col(page_col)["layout"],
        }
    )
    lookup_df = wrappers.select("host", "layout", struct(*_WRAPPER_COLUMNS)).toDF(
        host_col, layout_col, wrapper_col
    )
    inputs = [
        array_join(col(page_col)["texts"], "\n"),
        col(page_col)["skeleton"],
        *(col(wrapper_col)[name] for name in _WRAPPER_COLUMNS),
    ]
    extracted = with_arrow_columns(
        lookup(keyed, lookup_df, [host_col, layout_col]),
        inputs,
        "text string, n_template_blocks long",
        _extract_articles,
    )
    return extracted.drop(page_col, host_col, layout_col, wrapper_col)


def induce_wrappers(
    pages: DataFrame, min_constant_ratio: float = MIN_CONSTANT_RATIO
) -> DataFrame:
    """Return ``n_pages``, the ``exemplar``, its ``template`` nodes and content ``slot`` per ``host`` and ``layout``.

    A node is constant if its text appears on at least two pages and at least ``min_constant_ratio`` of all pages. The
    slot is null unless a majority of the non-exemplar pages vote for it. Duplicate pages are counted once. Layouts
    with neither a template nor a slot are omitted.
    """
    with_host = pages.select(
        extract_host(col("url").cast("string")).alias("host"), "html"
    ).where(col("host") != "")
    by_content = _parse_pages(with_host, "page").groupBy(
        "host", "page.layout", "page.content"
    )
    skeletons = materialize(
        by_content.agg(F.min("page.skeleton").alias("skeleton")), "skeletons"
    )
    simplest = min_by("skeleton", struct(length("skeleton"), "content"))
    exemplars = materialize(
        skeletons.groupBy("host", "layout").agg(
            simplest.alias("exemplar"), count("*").alias("n_pages")
        ),
        "exemplars",
    )

    paired = lookup(
        skeletons, exemplars.where(col("n_pages") > 1), ["host", "layout"], "inner"
    )
    votes = with_arrow_columns(
        paired,
        [col("skeleton"), col("exemplar")],
        _VOTES_SCHEMA,
        _compute_template_votes,
    )
    node_votes = votes.select("host", "layout", "n_pages", inline("votes"))
    n_pages = col("n_pages")
    is_constant = col("constant")
    min_votes = when(
        is_constant, greatest(n_pages * min_constant_ratio, lit(2))
    ).otherwise(n_pages / 2)
    selected_nodes = (
        node_votes.groupBy(*node_votes.columns).count().where(col("count") >= min_votes)
    )
    node_roles = selected_nodes.groupBy("host", "layout").agg(
        sort_array(collect_list(when(is_constant, col("node")))).alias("template"),
        F.max(when(~is_constant, col("node"))).alias("slot"),
    )
    return materialize(exemplars.join(node_roles, ["host", "layout"]), "wrappers")


def _parse_pages(pages: DataFrame, output_col: str) -> DataFrame:
    def parse_batch(markup: pa.Array) -> list:
        return [[_flatten_dom(parse(page or "")) for page in markup.to_pylist()]]

    return with_arrow_columns(
        pages,
        [col("html").cast("string")],
        f"{output_col} {_PARSED_SCHEMA}",
        parse_batch,
    )


def _flatten_dom(root: Node) -> tuple:
    """Return the ``_PARSED_SCHEMA`` fields. ``texts`` has one entry per node, empty unless it may be article text."""
    subtree_stats: dict[Node, tuple[int, bool]] = {}

    def compute_stats(node: Node) -> tuple[int, bool]:
        """Record and return a subtree's character count and whether it contains a ``main`` or ``h1`` element."""
        child_stats = [compute_stats(child) for child in node.children]
        has_main_or_h1 = node.tag in ("main", "h1") or any(
            in_child for _, in_child in child_stats
        )
        subtree_stats[node] = (
            len(node.text) + sum(n_chars for n_chars, _ in child_stats),
            has_main_or_h1,
        )
        return subtree_stats[node]

    rows, texts, priorities, layout_paths = [], [], [], set()

    def visit(
        node: Node,
        parent_index: int,
        path: tuple[str, ...],
        is_boilerplate: bool,
        priority: int,
    ) -> None:
        n_chars, has_main_or_h1 = subtree_stats[node]
        # A container around the whole article is not boilerplate, even if it is a form or is named "has-sidebar".
        wraps_article = (
            node.tag in _CONTAINER_TAGS
            and has_main_or_h1
            and 2 * n_chars > subtree_stats[root][0]
        )
        is_boilerplate |= node.furniture and not wraps_article
        priority = max(priority, {"main": 1, "article": 2}.get(node.tag, 0))
        is_boilerplate |= priority < 2 and 2 * node.linked_chars > n_chars
        if node.tag and node.label not in PROSE_TAGS and len(path) <= LAYOUT_DEPTH:
            layout_paths.add(path := (*path, node.label))
        digest = text_digest(node.text) if node.text else 0
        rows.append(
            (
                parent_index,
                text_digest(node.label),
                digest,
                ROLES.get(node.tag, CONTAINER),
            )
        )
        texts.append("" if is_boilerplate else node.text)
        priorities.append(priority)
        node_index = len(rows) - 1
        for child in node.children:
            if subtree_stats[child][0]:
                visit(child, node_index, path, is_boilerplate, priority)

    compute_stats(root)
    visit(root, -1, (), False, 0)
    # If the page has text in <article>, or failing that in <main>, treat everything outside it as boilerplate.
    max_priority = max(compress(priorities, texts), default=0)
    texts = [
        text if priority == max_priority else ""
        for text, priority in zip(texts, priorities)
    ]
    content_hash = text_digest(
        repr([digest for _, _, digest, _ in compress(rows, texts)])
    )
    skeleton = np.array([(*row, len(text)) for row, text in zip(rows, texts)], np.int64)
    return (
        skeleton.tobytes(),
        texts,
        text_digest(repr(sorted(layout_paths))),
        content_hash,
    )


def _iter_outlines(skeletons: pa.Array) -> Iterator[PageOutline]:
    values, offsets = unpack_lists(skeletons, np.int64)
    return (
        PageOutline(*values[start:end].reshape(-1, 5).T.tolist())
        for start, end in pairwise(offsets.tolist())
    )


def _align_nodes(
    page: PageOutline, exemplar: PageOutline
) -> tuple[dict[int, int], set[int]]:
    """Return the page-to-exemplar mapping of aligned nodes, and the page nodes whose text matches the exemplar's."""
    node_map = dict(align(page, exemplar).pairs)
    return node_map, {
        node
        for node, other in node_map.items()
        if page.digests[node] == exemplar.digests[other] != 0
    }


def _compute_template_votes(skeletons: pa.Array, exemplars: pa.Array) -> list:
    """Return each page's votes: the exemplar text nodes it repeats and the exemplar elements that hold its article."""
    votes = []
    for page, exemplar in zip(_iter_outlines(skeletons), _iter_outlines(exemplars)):
        node_map, constant_nodes = _align_nodes(page, exemplar)
        candidates = [*constant_nodes, *find_article_containers(page, constant_nodes)]
        votes.append(
            [
                (node_map[node], node in constant_nodes)
                for node in candidates
                if node in node_map
            ]
        )
    return [votes]


def _extract_articles(
    texts: pa.Array,
    skeletons: pa.Array,
    exemplars: pa.Array,
    templates: pa.Array,
    slots: pa.Array,
) -> tuple:
    articles, template_counts = [], []
    wrappers = zip(_iter_outlines(exemplars), templates.to_pylist(), slots.to_pylist())
    for page_text, page, wrapper in zip(
        texts.to_pylist(), _iter_outlines(skeletons), wrappers
    ):
        blocks, (nodes, n_template_blocks) = page_text.split(
            "\n"
        ), _select_article_nodes(page, *wrapper)
        articles.append("\n\n".join(blocks[node] for node in nodes))
        template_counts.append(n_template_blocks)
    return articles, template_counts


def _select_article_nodes(
    page: PageOutline,
    exemplar: PageOutline,
    template: list[int] | None,
    slot: int | None,
) -> tuple[list, int]:
    """Apply a wrapper to a page and return its article text nodes and the number of template nodes matched."""
    text_nodes = [node for node, n_chars in enumerate(page.chars) if n_chars]
    if template is None:
        return text_nodes, 0
    node_map, constant_nodes = _align_nodes(page, exemplar)
    exemplar_to_page = {exemplar_node: node for node, exemplar_node in node_map.items()}
    template_nodes = constant_nodes.intersection(map(exemplar_to_page.get, template))
    template_nodes -= _find_constant_article_nodes(page, text_nodes, template_nodes)
    slot_nodes = get_slot_nodes(page, template_nodes, exemplar_to_page.get(slot, 0))
    return [
        node for node in text_nodes if node in slot_nodes and node not in template_nodes
    ], len(template_nodes)


def _find_constant_article_nodes(
    page: PageOutline, text_nodes: list[int], template_nodes: set[int]
) -> set[int]:
    """Return the text nodes that belong to the article even if constant, as when a host has only near-duplicates.

    These are plain paragraphs and headings that share a container with a variable one, or all plain ones if the page
    has no variable text.
    """
    containers = {
        node: page.parents[page.parents[node]]
        for node in text_nodes
        if page.labels[page.parents[node]] in _PROSE_TAG_DIGESTS
    }
    variable_containers = {
        container
        for node, container in containers.items()
        if node not in template_nodes
    }
    all_constant = template_nodes.issuperset(text_nodes)
    return {
        node
        for node, container in containers.items()
        if container in variable_containers or all_constant
    }
