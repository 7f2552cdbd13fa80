"""Main text of web pages by the distribution of text over lines.

Markup is stripped into one line for each block element. The text lengths of each
``WINDOW`` successive lines are summed: the sums surge where the article begins
and dive where it ends. All dense stretches belong to the article, with the short
lines at their edges. Where the heaviest stretch lies in an ``article`` or ``main``
element, only the lines of such elements are searched.

Lines in parts that aren't the article, such as navigation, adverts and comments,
weigh nothing. Parts are told by their element and by the names in its class, id and
role: ``site-footer`` names a footer, ``has-sidebar`` and ``search-result`` name
nothing. An article inside a sidebar or banner is an article all the same. Elements
end where HTML ends them, with or without an end tag.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_PLAIN_TAG = re.compile(r"<[^<>]*+>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NO_TEXT = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "script style noscript template textarea iframe svg title".split()
}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
# Names of parts other than the article: those that can hold it in some layouts, and those
# that never do.
_LAYOUT_NAMES = frozenset(
    "banner complementary footer header masthead menu modal nav navbar navigation navi popup search sidebar toolbar".split()
)
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus gdpr newsletter notice promo promoted promotion recommended related replies reply respond share sharing "
    "signup social sponsor sponsored subscribe".split()
)
# Words that say no more than where such a part is or how it is built.
_FILLERS = frozenset(
    "area bar block body bottom box button buttons container form global icons inner item left links list main mobile outer "
    "page post posts primary right secondary section site slot sticky top unit widget wrap wrapper".split()
)
# Elements whose end tag may be left out: what ends them, and where the search for them stops.
_ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset("ul ol dl table".split())


class Line(NamedTuple):
    text: str
    weight: int  # characters outside links; none in parts that aren't the article
    article: bool  # whether it lies in an article element


class _Part(NamedTuple):
    """An open block element."""

    tag: str
    aside: int  # 0: may be the article, 1: a part that can hold it, 2: one that can't
    article: bool


def _named_aside(attributes: str) -> int:
    """What the names in class, id and role make of an element (see ``_Part.aside``)."""
    found = 0
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w} - _FILLERS
            if words and words <= _LAYOUT_NAMES | _OTHER_NAMES:
                found = max(found, 1 if words <= _LAYOUT_NAMES else 2)
    return found


def _tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Text before each tag, and the tag: ``/`` or nothing, its name and attributes. Every
    character is read once; a tag that never ends is text, as are signs behind it."""
    at = start = 0
    while (opened := page.find("<", start)) >= 0:
        if page.startswith("<!--", opened):
            end = page.find("-->", opened + 4)
            tag, end = ("", "", ""), len(page) if end < 0 else end + 3
        elif page[opened + 1 : opened + 2] in ("!", "?"):
            end = page.find(">", opened)
            tag, end = ("", "", ""), len(page) if end < 0 else end + 1
        elif found := _TAG.match(page, opened):
            tag, end = (found[1], found[2].lower(), found[3]), found.end()
            if not found[1] and tag[1] in _NO_TEXT:
                close = _NO_TEXT[tag[1]].search(page, end)
                tag, end = ("", "", ""), close.end() if close else len(page)
        elif re.match("</?[a-zA-Z]", page[opened : opened + 3]):
            yield _PLAIN_TAG.sub(" ", page[at:]), "", "", ""
            return
        else:
            start = opened + 1
            continue
        yield page[at:opened], *tag
        at = start = end
    yield page[at:], "", "", ""


def page_lines(page: str) -> list[Line]:
    """The lines of a page outside parts that aren't the article, one for each block
    element that holds text, and an empty one where such a part lies between them."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    hidden = ["", 0]  # an inline element that isn't part of the article, and how often it is open
    stack = [_Part("", 0, False)]
    is_open: Counter[str] = Counter()

    def end_line() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            now = stack[-1]
            weight = len(text) if now.article else max(0, len(text) - linked)
            lines.append(Line("", 0, False) if now.aside else Line(text, weight, now.article))
        parts.clear()
        linked = 0

    def close(tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these, and all within it."""
        if not any(is_open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                is_open.subtract(part.tag for part in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in scopes:
                return

    for text, closing, tag, attributes in _tokens(page):
        if text and not hidden[1]:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not closing
            if tag == hidden[0] and hidden[1]:
                hidden[1] += -1 if closing else 1
            elif not closing and not hidden[1] and tag not in _VOID and attributes and _named_aside(attributes):
                hidden = [tag, 1]
            continue
        end_line()
        hidden[1] = 0
        if closing:
            close((tag,))
        elif tag not in _VOID:
            if stack[-1].tag in ("p", "head"):
                close((stack[-1].tag,))
            if tag in _ENDED_BY:
                close(_ENDED_BY[tag], _SCOPES)
            around = stack[-1]
            named = _named_aside(attributes) if attributes and tag not in ("html", "body") else 0
            own = 2 if tag in _ASIDE or tag == "header" and not around.article else named
            held = around.aside
            if tag in _ARTICLE:
                own, held = (2 if named == 2 else 0), (0 if held == 1 else held)
            aside = max(own, held)
            stack.append(_Part(tag, aside, not aside and (around.article or tag in _ARTICLE)))
            is_open[tag] += 1
    end_line()
    return lines


def _stretches(lines: list[Line]) -> list[tuple[int, int]]:
    """First line of each dense stretch, and the line behind its last."""
    sums = [sum(line.weight for line in lines[i : i + WINDOW]) for i in range(len(lines))]
    surge = min(80, max(sums, default=0) / 4)
    found, start = [], None
    for i, total in enumerate([*sums, 0]):
        if start is None and total > surge:
            start = i
        elif start is not None and total <= surge / 4:  # the dive: no text to speak of in the lines from here on
            found.append((start, i))
            start = None
    return found


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; empty if there is none."""
    lines = page_lines(page or "")
    stretches = _stretches(lines)
    if not stretches:
        return ""
    first, last = max(stretches, key=lambda s: sum(line.weight for line in lines[s[0] : s[1]]))
    if any(line.article for line in lines[first:last]):
        lines = [line for line in lines if line.article]
        stretches = _stretches(lines)
    found, end = [], 0
    for first, last in stretches:
        while first > end and lines[first - 1].weight:
            first -= 1
        while found and not lines[first].weight:  # links between two stretches
            first += 1
        found += lines[max(first, end) : last]
        end = max(end, last)
        while end < len(lines) and lines[end].weight:
            found.append(lines[end])
            end += 1
    return "\n".join(line.text for line in found if line.text)


def extracted_text(page: Column) -> Column:
    """The main text of each page of HTML; a null or empty page, and one without an
    article, gives an empty text."""

    @F.arrow_udf("string")
    def main_texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return main_texts(page)
