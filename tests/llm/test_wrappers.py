"""Tests for main text extraction using wrapper induction. All pages built here are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq

from dropvault.llm import queries
from dropvault.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.samples import to_multiset, pages, generate_text


def collect_texts_by_page(extracted_df) -> dict:
    return {row.page_id: row.text for row in extracted_df.collect()}


def article(page_id: int) -> list[str]:
    return [
        f"Title {page_id}",
        *(generate_text(100 * page_id + n, 12) for n in range(1 + page_id % 4)),
    ]


def build_unmarked_page(page_id: int) -> str:
    """Build a page with no semantic markup to distinguish the site template from the article."""
    title, *paragraphs = article(page_id)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a"><div>Welcome to our site</div><div>Open daily</div></div><div class="b" id="post-{page_id}">'
        f'<h2>{title}</h2>{body}<div class="c">Thanks for reading</div></div>'
        '<div class="d"><p>All rights reserved</div>'
    )


def extract_marked_article(page_html: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_articles_from_corpus_pages(spark, corpus):
    expected = Counter()
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        text = extract_marked_article(page["html"])
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(queries.main_texts(spark, corpus)) == expected


def test_wrappers_extract_corpus_articles_without_semantic_markup(spark, test_data):
    def strip_semantic_markup(page_html: str) -> str:
        for tag, css_class in (("nav", "x"), ("article", "y"), ("footer", "z")):
            page_html = page_html.replace(
                f"<{tag}>", f'<div class="{css_class}">'
            ).replace(f"</{tag}>", "</div>")
        return page_html.replace('class="ad"', 'class="w"')

    crawl = pq.read_table(test_data / "sf0.1" / "pages.parquet").to_pylist()
    actual = collect_texts_by_page(
        extract_main_text(
            pages(
                spark,
                [
                    (p["page_id"], p["url"], strip_semantic_markup(p["html"]))
                    for p in crawl
                ],
            )
        )
    )
    assert all(
        extract_marked_article(page["html"]) in actual[page["page_id"]]
        for page in crawl
    )
    assert sum(
        extract_marked_article(page["html"]) == actual[page["page_id"]]
        for page in crawl
    ) >= 0.98 * len(crawl)


def test_content_slot_excludes_other_slots_without_truncating_article(spark):
    layouts = [
        "<h1>{title}</h1><p>{lead}<p>{body}",
        '<div class="h"><h1>{title}</h1></div><div class="i"><p>{lead}<p>{body}</div>',
        "<section><h1>{title}</h1><p>{body}</section><section><p>{lead}</section>",
        '<div class="i"><h1>{title}</h1><p>{body}</div><p>{lead}',
    ]
    rows, expected = [], {}
    for (host, layout), n in product(enumerate(layouts), range(5)):
        # The last article of each host is shorter than the adjacent teaser.
        parts = {
            "title": f"Title {n}",
            "lead": generate_text(n, 3),
            "body": generate_text(10 + n, 200 if n < 4 else 2),
        }
        page_html = f'<div class="t">{generate_text(20 + n, 15)}</div><div class="u">{layout.format(**parts)}</div>'
        expected[len(rows)] = "\n\n".join(
            parts[name] for name in re.findall(r"{(\w+)}", layout)
        )
        rows.append((len(rows), f"http://h{host}.test/", page_html))
    assert collect_texts_by_page(extract_main_text(pages(spark, rows))) == expected


def test_template_is_induced_by_alignment_and_scoped_to_host(spark):
    wrappers = induce_wrappers(
        pages(
            spark,
            [(n, f"http://site.test/{n}", build_unmarked_page(n)) for n in range(12)],
        )
    )
    holdout_rows = [
        (n, f"https://SITE.test/{n}", build_unmarked_page(n)) for n in range(20, 25)
    ]
    actual = collect_texts_by_page(
        extract_main_text(
            pages(
                spark,
                [*holdout_rows, (99, "http://other.test/", build_unmarked_page(99))],
            ),
            wrappers,
        )
    )
    assert "Welcome to our site" in actual.pop(99)
    assert actual == {n: "\n\n".join(article(n)) for n in range(20, 25)}


def test_detects_template_in_middle_of_long_page(spark):
    def build_sections(page_id: int) -> list[list[str]]:
        return [
            [
                generate_text(1000 * page_id + n, 6)
                for n in range(start, start + 150 + page_id)
            ]
            for start in (0, 500)
        ]

    def build_page(page_id: int) -> str:
        return '<div class="c">Join our club</div>'.join(
            "<p>" + "<p>".join(section) for section in build_sections(page_id)
        )

    actual = collect_texts_by_page(
        extract_main_text(
            pages(spark, [(n, "http://site.test/", build_page(n)) for n in range(4)])
        )
    )
    assert actual == {n: "\n\n".join(sum(build_sections(n), [])) for n in range(4)}


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_templates(spark):
    blocks_by_page = {
        1: ["a", "b", "c"],
        2: ["a", "b", "c"],
        3: ["a", "b", "c"],
        4: ["a", "x", "c"],
        5: ["a", "b"],
        6: ["a", "b", "c"],
    }
    rows = [
        (
            n,
            f"http://h{(n + 1) // 2}.test/",
            "<div><h1>{}</h1><p>{}".format(blocks[0], "<p>".join(blocks[1:])),
        )
        for n, blocks in blocks_by_page.items()
    ]
    assert collect_texts_by_page(extract_main_text(pages(spark, rows))) == {
        n: "\n\n".join(blocks) for n, blocks in blocks_by_page.items()
    }


def test_extract_main_text_handles_edge_cases(spark):
    paragraphs = [generate_text(n, 5) for n in range(5000)]
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        "<p>a &lt;b&gt; &amp;amp; &#x41;&eacute; 1 < 2\n\t<b>x</b>y<br>z": "a <b> &amp; Aé 1 < 2 xy z",
        "&#" + "9" * 5000: "\ufffd",
        '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept<script>lost': "kept",
        "<header>Site</header><nav>Menu</nav><article><header><h1>Head</h1></header><p>Body <button>Like</button>"
        '<span class="ad">Buy</span>on<div class="ad-slot">Buy</div><form>Mail</form>'
        "<p hidden>x</article><aside>More</aside>"
        '<section id="comments"><article>First!</article></section><div>Loose</div><footer>Legal': "Head\n\nBody on",
        '<form><div class="has-sidebar"><h1>Head</h1><p>Long enough</p>'
        '<div class="sidebar">x</div></div></form>': "Head\n\nLong enough",
        '<ul><li><a href="/">Home</a></ul><ul><li>one<li>two</ul>'
        "<table><tr><td>3<td>4<tr><td>5</table></div>": "one\n\ntwo\n\n3\n\n4\n\n5",
        "<div>" * 5000 + "deep": "deep",
        "<a " * 50_000: "",
        "<p>".join(paragraphs): "\n\n".join(paragraphs),
        "<p>".join(paragraphs[1:]): "\n\n".join(paragraphs[1:]),
    }
    rows = [
        (n or None, url, page_html)
        for n, page_html in enumerate(cases)
        for url in (None, "http://a.test/", "http://a.test/")
    ]
    extracted_df = extract_main_text(
        pages(spark, rows).withColumnRenamed("size", "text")
    )
    assert to_multiset(extracted_df, "page_id", "text", "digest") == Counter(
        (page_id, cases[page_html], "mine") for page_id, _, page_html in rows
    )
    assert extract_main_text(pages(spark, [])).collect() == []
