"""Parse an HTML page into a tree of block elements with text nodes as leaves.

Inline markup such as ``b`` or ``span`` is merged into the surrounding text, and elements without text are omitted.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import xxhash

from dropvault.llm.markup import attributes, tokenize_html

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre", "li", "ul", "ol"}
BLOCKS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend main menu nav section summary table tbody td tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Optional end tags: maps a start tag to (open elements it implicitly closes, elements that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is identified by tag, by ARIA role, or by a keyword in the class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar".split()
)

# Elements nested deeper than this become siblings, as in browsers. Their text is kept.
MAX_DEPTH = 200

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{1000,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node if ``tag`` is empty. Two nodes can be aligned only if their ``label`` matches."""

    tag: str
    label: str
    furniture: bool = False
    text: str = ""
    linked_chars: int = 0
    children: list[Node] = field(default_factory=list)


def parse(page: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace in text nodes."""
    root = Node("body", "body")
    stack, text_parts, linked_chars, in_link = [root], [], 0, False

    def flush_text() -> None:
        nonlocal linked_chars
        if text_parts and (text := " ".join("".join(text_parts).split())):
            stack[-1].children.append(
                Node("", "", text=text, linked_chars=linked_chars)
            )
        text_parts.clear()
        linked_chars = 0

    def close_element(tags, stop_tags=()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
            if depth == len(stack) or stack[depth].tag in stop_tags:
                return

    skip_tag, skip_depth = "", 0
    for text, is_end_tag, tag, attribute_text in tokenize_html(page):
        if skip_tag:
            # Skip inline boilerplate, such as a button or a hidden span, without splitting the surrounding text.
            skip_depth += (tag == skip_tag) * (-1 if is_end_tag else 1)
            if skip_depth and (tag not in BLOCKS or skip_tag in BOILERPLATE_TAGS):
                continue
            skip_tag = ""
        elif text:
            text_parts.append(
                html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
                if "&" in text
                else text
            )
            linked_chars += in_link * len(text_parts[-1].strip())
        if tag in BLOCKS:
            flush_text()
            if is_end_tag:
                close_element(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
                in_link = False
                continue
            if (
                stack[-1].tag == "p"
                or (tag in HEADING_TAGS and stack[-1].tag in HEADING_TAGS)
                or len(stack) >= MAX_DEPTH
            ):
                stack.pop()
            if tag in IMPLIED_END_TAGS:
                close_element(*IMPLIED_END_TAGS[tag])
            if tag not in VOID_TAGS:
                stack[-1].children.append(_build_element(tag, attribute_text, stack))
                stack.append(stack[-1].children[-1])
        elif tag == "br":
            text_parts.append(" ")
        elif is_end_tag or tag in VOID_TAGS or attribute_text.endswith("/"):
            in_link &= tag != "a"
        elif (attribute_text or tag in BOILERPLATE_TAGS) and _build_element(
            tag, attribute_text, stack
        ).furniture:
            skip_tag, skip_depth = tag, 1
        else:
            in_link |= tag == "a" and "href" in attribute_text.lower()
    flush_text()
    return root


def text_digest(text: str) -> int:
    """Return a positive 63-bit hash of ``text``."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1 | 1


def _build_element(tag: str, attribute_text: str, ancestors: list[Node]) -> Node:
    attrs = attributes(attribute_text) if attribute_text else {}
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}".strip()
    words = (
        {word.lower() for word in _WORD.findall(class_and_id)}
        if class_and_id
        else set()
    )
    is_header = tag == "header" or ("header" in words and tag not in HEADING_TAGS)
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        or (
            is_header
            and not any(ancestor.tag in ("article", "main") for ancestor in ancestors)
        )
        or attrs.get("role", "").lower() in BOILERPLATE_ROLES
        or "hidden" in attrs
        or ("style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"])))
    )
    # Exclude digits from the label, since they are usually page or post numbers.
    return Node(tag, " ".join([tag, *sorted(words)]), is_boilerplate)
