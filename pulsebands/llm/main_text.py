"""Main text of web pages by scoring the tree of elements.

Every paragraph has points for its length and its commas. They go to the
element that holds it, and by halves to the elements around that one. Each
element's sum is reduced by the share of its text that is in links; the best
one holds the article. An ``article`` or ``main`` element around it is taken
whole; otherwise its siblings stay too where they score well or are plain
paragraphs and headings. Menus, page headers, footers, sidebars, notices,
adverts, forms and reader comments are left out before, by element, role and name.
A name counts if all its words are known, as in "site-footer" but not in "has-sidebar".
A form or an element with such a name stays if it holds most of the text of the ``article`` or
``main`` around it, or of a page without these, as it is then a wrapper around the article.

Defined cases: a null or empty page and a page without text give an empty text;
markup that is left open or cut off ends with the page; repeated rows get a
result each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

from pyspark.sql import DataFrame

from pulsebands.llm.row_batches import map_rows

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?:/?[a-zA-Z]|[!?])[^>]*+(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; it ends at the next end tag of the same name.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# A start tag of the key ends an open element of these, unless one of the scope lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table html body article section div".split())

LEFT_OUT = frozenset(
    "head nav footer aside script style noscript template iframe button select textarea title svg canvas object "
    "video audio menu dialog fieldset".split()
)
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
# What may be in a head; anything else ends it, with or without an end tag.
IN_HEAD = frozenset("title meta link script style base noscript template object bgsound".split())
COMMENT_NAMES = frozenset("comment comments commentlist respond disqus replies".split())
# Words in class and id of other page parts that are not the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay sidebar widget widgets nav navbar navigation menu "
    "breadcrumb breadcrumbs footer masthead related recommended recommendations share sharing social newsletter subscribe "
    "subscription signup login search pagination pager toolbar skip".split()
)
# Words that say where or what kind of box such a part is.
PLACE_NAMES = frozenset(
    "site page main top bottom left right header head area box container wrapper wrap block bar list item items links link text title "
    "section inner outer primary secondary global slot unit content post posts entry user reader form body thread id js "
    "fixed sticky mobile desktop".split()
)
KNOWN_NAMES = COMMENT_NAMES | LEFT_OUT_NAMES | PLACE_NAMES
WORDS = re.compile(r"[a-z]+")
WHOLE = ("article", "main")
BY_NAME, ALWAYS = 1, 2
PARAGRAPHS = frozenset("p pre blockquote li td th dd dt figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Page:
    """Elements in page order, and texts with their element and block."""

    def __init__(self, html: str):
        self.tags, self.parents, self.left_out = ["html"], [0], [0]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self.open = [0]
        at = 0
        while match := MARKUP.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag:
                self._start(tag, match[3])
                if tag in RAW:
                    end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                    self._end(tag)
        self._text(html[at:])
        self.ends = list(range(1, len(self.tags) + 1))
        for k in range(len(self.tags) - 1, 0, -1):
            self.ends[self.parents[k]] = max(self.ends[self.parents[k]], self.ends[k])
        self._settle()

    def _text(self, text: str) -> None:
        if text:
            if self.tags[self.open[-1]] == "head" and not text.isspace():
                self.open.pop()
            self.texts.append((self.open[-1], self.block, unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD and self.tags[self.open[-1]] == "head":
            self.open.pop()
        closed = ENDS.get(tag) or (() if tag in INLINE or tag in VOID else ("p",))
        for k in range(len(self.open) - 1, 0, -1):
            if (name := self.tags[self.open[k]]) in closed:
                del self.open[k:]
                break
            if name in SCOPE:
                break
        self.block += tag not in INLINE
        if tag not in VOID:
            self.open.append(len(self.tags))
            self.parents.append(self.open[-2])
            self.tags.append(tag)
            self.left_out.append(ALWAYS if tag in LEFT_OUT else max(BY_NAME * (tag == "form"), apart(tag, attributes)))

    def _end(self, tag: str) -> None:
        self.block += tag not in INLINE
        for k in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[k]]
            if name == tag:
                del self.open[k:]
                return
            if tag in INLINE and name not in INLINE:
                return

    def _settle(self) -> None:
        """Drop the texts of parts that are left out; a form or a part left out for its name stays if the article is in it."""
        gone, whole, out = ([False] * len(self.tags) for _ in range(3))
        for k in range(1, len(self.tags)):
            up = self.parents[k]
            whole[k] = self.tags[k] in WHOLE
            page_header = self.tags[k] == "header" and not any(self.tags[a] in WHOLE for a in self._around(k))
            gone[k] = gone[up] or self.left_out[k] == ALWAYS or page_header
        for k in range(len(self.tags) - 1, 0, -1):
            whole[k] &= not gone[k]
            whole[self.parents[k]] |= whole[k]
        self.texts = [t for t in self.texts if not gone[t[0]]]
        if BY_NAME in self.left_out:
            held, scope = self._held(), [0] * len(self.tags)
            for k in range(1, len(self.tags)):
                up = self.parents[k]
                scope[k] = up if self.tags[up] in WHOLE else scope[up]
                # Beside an article, nothing else can hold the text of the page.
                if scope[k] or not whole[0]:
                    whole[k] |= 2 * held[k] > held[scope[k]]
        for k in range(1, len(self.tags)):
            out[k] = out[self.parents[k]] or gone[k] or self.left_out[k] == BY_NAME and not whole[k]
        self.texts = [t for t in self.texts if not out[t[0]]]

    def _held(self) -> list[float]:
        """Points of the paragraphs in each element, without the text of links."""
        in_link = [tag == "a" for tag in self.tags]
        for k in range(1, len(self.tags)):
            in_link[k] |= in_link[self.parents[k]]
        held = [0.0] * len(self.tags)
        for element, text in joined_blocks([t for t in self.texts if not in_link[t[0]]]):
            held[element] += paragraph_points(text)
        for k in range(len(self.tags) - 1, 0, -1):
            held[self.parents[k]] += held[k]
        return held

    def _around(self, element: int) -> Iterator[int]:
        while element := self.parents[element]:
            yield element

    def blocks(self, start: int = 0, end: int | None = None) -> list[tuple[int, str]]:
        """The element and text of each block that has text, white space turned into single spaces."""
        return joined_blocks([t for t in self.texts if start <= t[0] < (end or len(self.tags))])


def joined_blocks(texts: list[tuple[int, int, str]]) -> list[tuple[int, str]]:
    joined = ((rows[0][0], " ".join("".join(r[2] for r in rows).split())) for _, g in groupby(texts, lambda t: t[1]) if (rows := list(g)))
    return [(element, text) for element, text in joined if text]


def paragraph_points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def apart(tag: str, attributes: str) -> int:
    """Whether role, class, id or a hidden state mark an element that is not part of the article."""
    found = 0
    if tag in ("html", "body"):
        return found
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id"):
            for words in map(WORDS.findall, value.split()):
                if COMMENT_NAMES.isdisjoint(words) and LEFT_OUT_NAMES.isdisjoint(words):
                    continue
                if not KNOWN_NAMES.issuperset(words):
                    continue
                if not COMMENT_NAMES.isdisjoint(words):
                    return ALWAYS
                if tag not in WHOLE:
                    found = BY_NAME
        elif name == "role" and value == "form":
            found = BY_NAME
        elif (
            name == "role" and value in LEFT_OUT_ROLES
            or name == "hidden"
            or name == "aria-hidden" and value == "true"
            or name == "style" and re.search(r"display\s*:\s*none", value)
        ):
            return ALWAYS
    return found


def scores(page: Page) -> list[float]:
    """Points of each element, reduced by its link density."""
    points, length, linked = ([0.0] * len(page.tags) for _ in range(3))
    for element, text in page.blocks():
        while page.tags[element] in INLINE:
            element = page.parents[element]
        share = paragraph_points(text)
        holder = page.parents[element] if page.tags[element] in PARAGRAPHS | HEADINGS else element
        while share >= 0.05:
            points[holder] += share
            if not holder:
                break
            holder, share = page.parents[holder], share / 2
    in_link = [tag == "a" for tag in page.tags]
    for k in range(1, len(page.tags)):
        in_link[k] |= in_link[page.parents[k]]
    for element, _, text in page.texts:
        length[element] += len(text)
        linked[element] += len(text) * in_link[element]
    for k in range(len(page.tags) - 1, 0, -1):
        length[page.parents[k]] += length[k]
        linked[page.parents[k]] += linked[k]
    return [p * (1 - a / b) if b else 0.0 for p, a, b in zip(points, linked, length)]


def main_text(html: str | None) -> tuple[str]:
    page = Page(html or "")
    if not page.texts:
        return ("",)
    found = scores(page)
    best = max(range(len(found)), key=found.__getitem__)
    around = best
    while around and page.tags[around] not in WHOLE:
        around = page.parents[around]
    if around or not best:
        chosen = [around]
    else:
        chosen = [
            k
            for k in range(1, len(page.tags))
            if k == best
            or page.parents[k] == page.parents[best]
            and (found[k] >= 0.2 * found[best] or page.tags[k] == "p" or page.tags[k] in HEADINGS)
        ]
    return (" ".join(text for k in chosen for _, text in page.blocks(k, page.ends[k])),)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``."""
    return map_rows(pages, ["html"], main_text, "text string")
