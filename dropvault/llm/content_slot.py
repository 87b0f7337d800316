"""Locate the template slot that contains a page's article, when adverts, teasers and comments also vary across pages.

The search descends from the root into the child that contains the article. It stops wherever descending could truncate
the article: at an article element, or if it would exclude the title, unwrapped prose or a sibling with the same label.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from itertools import accumulate

from dropvault.llm.alignment import TreeSkeleton
from dropvault.llm.page_tree import HEADING_TAGS, PROSE_TAGS

MIN_ARTICLE_TEXT_RATIO = 2 / 3

# Node roles used by the search. A heading's role is its level, and text nodes have an empty tag.
BARE_PROSE, ARTICLE, CONTAINER = 7, 8, 9
ROLES = (
    dict.fromkeys(["", *PROSE_TAGS], BARE_PROSE)
    | {tag: int(tag[1]) for tag in HEADING_TAGS}
    | {"article": ARTICLE}
)


@dataclass(slots=True)
class PageOutline(TreeSkeleton):
    """A tree skeleton with each node's role and the character count of each candidate article text node."""

    roles: Sequence[int]
    chars: Sequence[int]


def find_article_containers(
    page: PageOutline, static_nodes: Container[int]
) -> list[int]:
    """Return the nested elements with at least ``MIN_ARTICLE_TEXT_RATIO`` of the variable text, outermost first."""
    return _descend(
        page, static_nodes, lambda _, text_ratio: text_ratio >= MIN_ARTICLE_TEXT_RATIO
    )


def get_slot_nodes(page: PageOutline, static_nodes: Container[int], slot: int) -> range:
    """Return the nodes in the subtree of ``slot``, or of the ancestor at which the search stops."""
    path = _descend(page, static_nodes, lambda child, _: slot in page.subtree(child))
    return page.subtree(path[-1] if path else 0)


def _descend(
    page: PageOutline,
    static_nodes: Container[int],
    predicate: Callable[[int, float], bool],
) -> list[int]:
    prefix_sums = [
        0,
        *accumulate(
            0 if node in static_nodes else chars
            for node, chars in enumerate(page.chars)
        ),
    ]

    def variable_chars(node: int) -> int:
        return prefix_sums[page.subtree(node).stop] - prefix_sums[node]

    headings = [
        node
        for node, role in enumerate(page.roles)
        if role < BARE_PROSE and variable_chars(node)
    ]
    title = min(headings, key=page.roles.__getitem__, default=None)
    path, node = [], 0
    while page.roles[node] == CONTAINER:
        children = [child for child in page.children[node] if variable_chars(child)]
        node = next(
            (
                child
                for child in children
                if predicate(child, variable_chars(child) / prefix_sums[-1])
            ),
            None,
        )
        if node is None or (title is not None and title not in page.subtree(node)):
            break
        has_same_label_sibling = (
            sum(page.labels[child] == page.labels[node] for child in children) > 1
        )
        if has_same_label_sibling or any(
            page.roles[child] <= BARE_PROSE for child in children
        ):
            break
        path.append(node)
    return path
