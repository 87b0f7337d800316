"""Linear-time HTML tokenizer that tolerates malformed markup."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator

# Elements whose content is neither parsed as markup nor rendered as page text.
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

_TOKEN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attribute text) per tag. The name is empty for comments and EOF."""
    position = 0
    while match := _TOKEN.search(page, position):
        end_slash, tag, attribute_text = match.groups("")
        tag = tag.lower()
        yield page[position : match.start()], bool(end_slash), tag, attribute_text
        position = match.end()
        if tag in _RAW_END and not end_slash and not attribute_text.endswith("/"):
            position = _RAW_END[tag].search(page, position).start()
    yield page[position:], False, "", ""


def iter_start_tags(page: str, tag_names: Container[str]) -> Iterator[tuple[str, str]]:
    """Yield the name and attribute text of each start tag whose name is in ``tag_names``."""
    return (
        (tag, text)
        for _, is_end_tag, tag, text in tokenize_html(page)
        if tag in tag_names and not is_end_tag
    )


def attributes(text: str) -> dict[str, str]:
    """Map lowercase attribute names to values, keeping the first of any duplicates. Entities are not decoded."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }
