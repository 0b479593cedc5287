"""Main text of web pages, found by composite text density.

The density of an element is its characters per tag, lowered where much of them is link text. The
sum of its children's densities is highest for the element that holds the article's paragraphs.
From there the choice widens to the outermost element that is at least as dense as the page's body,
so that an article in several sections stays whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
NOISE = frozenset(
    "head title script style noscript template iframe object svg canvas audio video nav footer aside form menu dialog button select textarea".split()
)
#: An element that opens while one of these is open closes it, unless one of the second set lies between.
CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "body": (frozenset(["head"]), frozenset()),
}
OPEN_PARAGRAPH = (frozenset(["p"]), frozenset(["td", "th", "table", "button", "object"]))
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notices notification pager pagination popup promo promotion recommended related replies search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that mark what readers wrote, which is never the article.
COMMENTS = frozenset(["comment", "comments", "disqus", "replies"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"])
#: Words that say what a layout has, not what an element is, as in "has-sidebar".
LAYOUT = frozenset(["has", "with", "no", "without"])
MARK = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The elements of a page in the order in which they open, and its text in reading order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["html"], [-1], [frozenset()]
        self.flow: list[tuple[int, str | None]] = []  # text of an element, or None where a block begins or ends
        self.open = [0]
        self.named: Counter[str] = Counter()  # how many open elements have each tag
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in CLOSES:
            self._close_open(*CLOSES[tag])
        if tag in BLOCK:
            self._close_open(*OPEN_PARAGRAPH)
            self.flow.append((self.open[-1], None))
        elif tag == "br":
            self.flow.append((self.open[-1], " "))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        own = dict(attrs)
        marks = set(MARK.findall(" ".join(own.get(k) or "" for k in ("class", "id", "role")).lower()))
        if "hidden" in own or re.search(r"display\s*:\s*none", own.get("style") or ""):
            marks.add("hidden")
        self.marks.append(frozenset(marks))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.named[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of SVG, browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.flow.append((self.open[-1], None))
        self._close_open(frozenset([tag]), frozenset(["td", "th"]) if tag not in ("tr", "table", "tbody", "thead", "tfoot", "body") else frozenset())

    def handle_data(self, data: str) -> None:
        self.flow.append((self.open[-1], data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # as browsers do, whatever the section is called

    def _close_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        if not any(self.named[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.named.subtract(self.tags[i] for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in within:
                return


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, without what surrounds it. Null and empty pages have none."""
    if not html:
        return ""
    page = Page(html)
    tags, parents, size = page.tags, page.parents, len(page.tags)
    in_article, in_link = [False] * size, [False] * size
    for i in range(1, size):
        in_article[i] = in_article[parents[i]] or tags[i] in ("article", "main")
        in_link[i] = in_link[parents[i]] or tags[i] == "a"
    own = [0] * size
    for i, text in page.flow:
        own[i] += len("".join(text.split())) if text else 0

    def totals(values: list[int]) -> list[int]:
        out = values[:]
        for i in range(size - 1, 0, -1):
            out[parents[i]] += out[i]
        return out

    # What surrounds the article goes first. Where no article text is left outside, a marked block stays
    # if it holds an article or nearly all of the page's text, unless it is comments.
    marked = [bool(marks & SURROUNDINGS) and not marks & LAYOUT for marks in page.marks]
    for i, tag in enumerate(tags):  # a paragraph "search-result" may be about anything, one that is an "advert" is not
        marked[i] &= tag != "p" or page.marks[i] <= SURROUNDINGS
    articles = totals([int(tag in ("article", "main") and not mark) for tag, mark in zip(tags, marked)])
    dropped = [tag in NOISE for tag in tags]
    for i in range(1, size):
        dropped[i] |= dropped[parents[i]]
    beside = [gone or tag in HEADINGS or mark and tag != "body" for gone, tag, mark in zip(dropped, tags, marked)]
    for i in range(1, size):
        beside[i] |= beside[parents[i]]
    left = any(n and inside and not out for n, inside, out in zip(own, in_article, beside))
    text_size = totals([0 if gone else n for n, gone in zip(own, dropped)])
    for i in range(1, size):
        marked[i] |= (tags[i] == "header" or "header" in page.marks[i]) and not in_article[i]
        kept = not left and not page.marks[i] & COMMENTS and (articles[i] or text_size[i] >= 0.9 * text_size[0])
        around = marked[i] and tags[i] != "body" and not kept
        dropped[i] |= dropped[parents[i]] or around or "hidden" in page.marks[i]

    chars = totals([0 if gone else n for n, gone in zip(own, dropped)])
    link_chars = totals([n if link and not gone else 0 for n, link, gone in zip(own, in_link, dropped)])
    elements = totals([int(not gone) for gone in dropped])
    links = totals([int(tag == "a" and not gone) for tag, gone in zip(tags, dropped)])
    for i in range(1, size):  # a list of links is a menu, but in an article it may be its sources
        menu = tags[i] in ("ul", "ol", "dl", "table") and not in_article[i] and links[i] > 1 and link_chars[i] >= 0.8 * chars[i]
        dropped[i] |= dropped[parents[i]] or menu
    body = tags.index("body") if "body" in tags else 0
    share = link_chars[body] / max(1, chars[body])

    def density(i: int) -> float:
        if dropped[i] or not chars[i]:
            return 0.0
        c, linked, n = chars[i], max(1, link_chars[i]), max(1, elements[i])
        base = log(c / max(1, c - link_chars[i]) * linked + share * c + e)
        return c / n * max(0.0, log(c / linked * n / max(1, links[i]))) / log(max(base, 1.1))

    dense = [density(i) for i in range(size)]
    sums = [0.0] * size
    for i in range(1, size):
        sums[parents[i]] += dense[i]
    best = max(range(size), key=lambda i: (sums[i], dense[i], -i))
    chosen, above = best, best
    while above > body:
        if dense[above] >= dense[body]:
            chosen = above
        above = parents[above]

    # Elements beside the chosen one, of the same kind, are parts of the same article.
    kind = (parents[chosen], tags[chosen], page.marks[chosen])
    inside = [i == chosen or (parents[i], tags[i], page.marks[i]) == kind for i in range(size)]
    for i in range(1, size):
        inside[i] |= inside[parents[i]]
    lines, block = [], []
    for i, text in [*page.flow, (0, None)]:
        if text is None:
            if line := " ".join("".join(block).split()):
                lines.append(line)
            block = []
        elif inside[i] and not dropped[i]:
            block.append(text)
    return "\n".join(lines)


def extract_main_text(html: str | Column) -> Column:
    """`main_text` of each page of a column."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return texts(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page, its main text and the number of characters in it."""
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
