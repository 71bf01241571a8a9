"""Main text of web pages by the distribution of text over their lines.

The markup is stripped block by block, which gives the page as lines.  Menus,
forms, notices, adverts and other elements that say what they are give none,
unless they hold the article or most of the page's text.  The lengths of the
lines are then summed over a sliding window, with lines that are mostly links
counting as empty: the main text reaches from the point where the sum surges to
the point where it dives, and keeps every line between the two.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.tasks import map_batches, read

# Lines in a window; as many lines without text end the main text.
WINDOW = 3
PAGES = 200

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(?=([^>]*+))(?:(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|itemprop|style|aria-hidden|hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)

# Elements whose content is no markup, up to their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "meter", "nobr", "output", "progress", "q", "rp", "rt", "ruby", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are no main text, and those that frame a page: text on their far side is not the same text.
_FRAMES = {"nav", "footer", "header", "menu", "head"}
_ASIDE = _FRAMES | {"aside", "form", "button", "select", "dialog", "svg", "math", "canvas", "object", "video", "audio", "map",
                    "datalist", "fieldset"}
# Of these, the ones that may be wrapped around a whole page.
_WRAPPERS = {"form", "fieldset", "object", "header"}

# Words in an element's class, id or role that say what it is.
_COMMENT_NAMES = {"comment", "comments", "commentlist", "disqus", "replies", "respond"}
_FRAME_NAMES = {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "contentinfo", "copyright",
                "pagination", "pager", "toolbar", "header", "masthead", "topbar"}
_OTHER_NAMES = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
                "promotion", "newsletter", "subscribe", "subscription", "share", "sharing", "social", "banner", "cookie",
                "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "paywall", "disclaimer", "sidebar",
                "aside", "complementary", "login", "signup", "dialog"}
# Within an article, elements of these names go only if they are mostly links.
_LIST_NAMES = {"related", "recommended", "search", "widget", "widgets"}
_NAMES = _COMMENT_NAMES | _FRAME_NAMES | _OTHER_NAMES | _LIST_NAMES
# Words that say where something stands or how it is built, not what it is about.
_NEUTRAL = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container",
            "content", "form", "global", "group", "inner", "item", "items", "js", "left", "link", "links", "list", "main", "message",
            "mobile", "outer", "page", "panel", "post", "posts", "primary", "region", "right", "row", "secondary", "section", "site",
            "slot", "sticky", "stories", "text", "top", "unit", "wp", "wrap", "wrapper"}


@dataclass(slots=True)
class _Element:
    """An element with the characters of text in it, how many of them are links, and what becomes of it."""

    tag: str
    attributes: str
    parent: int
    chars: int = 0
    linked: int = 0
    is_article: bool = False
    holds_article: bool = False
    names: set[str] = field(default_factory=set)
    hidden: bool = False
    link: bool = False
    left_out: int = 0  # 1: leaves no trace, 2: parts the text around it
    main: int = 0

    def read_attributes(self) -> None:
        """Take the names from tokens such as ``comment-list`` or ``site-footer``, but not ``related-work``."""
        for name, value in _ATTRIBUTE.findall(self.attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                self.hidden = True
            elif name == "style":
                self.hidden |= bool(re.search(r"display\s*:\s*none", value))
            elif name in ("class", "id", "role"):
                for token in value.split():
                    words = {w for w in re.split(r"[^a-z]+", token) if w}
                    if words <= _NAMES | _NEUTRAL:
                        self.names |= words & _NAMES


def _parsed(html: str) -> tuple[list[_Element], list[tuple[int, str | None]]]:
    """Elements in page order, and texts with the number of the element they stand in; None ends a line."""
    elements = [_Element("html", "", 0)]
    texts: list[tuple[int, str | None]] = []
    open_ = [0]
    at = 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            texts.append((open_[-1], unescape(html[at:found.start()])))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in _INLINE:
            texts.append((open_[-1], None))
        elif tag in ("br", "td", "th"):
            texts.append((open_[-1], " "))
        if found[1]:
            if any(elements[i].tag == tag for i in open_[1:]):
                while elements[open_.pop()].tag != tag:
                    pass
        elif tag in _RAW:
            closing = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = closing.end() if closing else len(html)
        elif tag not in _VOID and not found[3].endswith("/"):
            if tag in ("p", "li") and elements[open_[-1]].tag == tag:  # these end where the next begins
                open_.pop()
            elements.append(_Element(tag, found[3], open_[-1]))
            open_.append(len(elements) - 1)
    texts += [(open_[-1], unescape(html[at:])), (0, None)]
    return elements, texts


def _judge(elements: list[_Element], texts: list[tuple[int, str | None]]) -> None:
    """Decide for every element whether it is left out, and which article it belongs to."""
    for e in elements[1:]:
        if e.attributes:
            e.read_attributes()
        e.link = e.tag == "a" or elements[e.parent].link
    for i, text in texts:
        if text:
            length = len("".join(text.split()))
            elements[i].chars += length
            elements[i].linked += length * elements[i].link
    for e in reversed(elements[1:]):
        up = elements[e.parent]
        up.chars += e.chars
        up.linked += e.linked
        e.is_article = e.chars > 0 and not e.names & _COMMENT_NAMES and (
            e.tag == "article" or "articlebody" in e.attributes.lower())
        up.holds_article |= e.holds_article or e.is_article
    # Of a main element only the articles count, if they hold most of it.
    articles = sum(e.chars for e in elements if e.is_article)
    only_articles = articles and 2 * articles >= max((e.chars for e in elements if e.tag == "main"), default=0)
    number = 0
    for e in elements[1:]:
        up = elements[e.parent]
        e.main = up.main
        e.left_out = up.left_out or _left_out(e, 2 * e.chars > elements[0].chars)
        if not e.main and not e.left_out and (e.is_article or e.tag == "main" and not only_articles):
            number += 1
            e.main = number


def _left_out(e: _Element, most: bool) -> int:
    """What becomes of an element outside those left out; ``most``: it holds most of the page's text."""
    if e.holds_article or e.tag in ("html", "body", "main"):
        return 0
    if e.hidden:
        return 1
    if e.tag in _ASIDE and not (e.tag == "header" and e.main) and not (most and e.tag in _WRAPPERS):
        return 2 if e.tag in _FRAMES else 1
    if not e.names or e.tag in _INLINE or e.tag in _HEADINGS:
        return 0
    if e.names & _COMMENT_NAMES:
        return 2
    if most or e.tag == "article":
        return 0
    if e.main and not e.names & _OTHER_NAMES and 2 * e.linked < e.chars:
        return 0
    return 2 if e.names & _FRAME_NAMES else 1


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """Lines of a page as (text, characters outside links, main element).

    The main element is the number of the article that holds the line, or 0.
    Menus, page headers and footers, and comments give ``WINDOW`` empty lines.
    """
    elements, texts = _parsed(html)
    _judge(elements, texts)
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked, main, gap = 0, 0, False
    for i, text in texts:
        e = elements[i]
        if text is None:
            line = " ".join("".join(parts).split())
            if line:
                lines += [("", 0, 0)] * (WINDOW * gap)
                lines.append((line, max(0, len(line) - linked), main))
                gap = False
            parts.clear()
            linked = 0
        elif e.left_out:
            gap |= e.left_out == 2 and not e.main
        elif text:
            parts.append(text)
            main = e.main
            if e.link:
                linked += len(" ".join(text.split()))
    return lines


def main_text(html: str | None) -> str:
    """Blocks of the main text in page order, parted by an empty line."""
    lines = page_lines(html or "")
    marked = any(main for _, _, main in lines)
    if marked:
        # An article that is marked as such is whole; the space between two is a gap.
        parted: list[tuple[str, int, int]] = []
        for text, _, main in lines:
            if main:
                if parted and parted[-1][2] != main:
                    parted += [("", 0, 0)] * WINDOW
                parted.append((text, len(text), main))
        lines = parted
    weights = [length if 2 * length >= len(text) else 0 for text, length, _ in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    runs = [[i for i, _ in run] for full, run in groupby(enumerate(sums), key=lambda x: x[1] > 0) if full]
    if not runs:
        return ""
    # Each run goes from where the sum surges to where it dives.  Outside articles, runs at least half as
    # heavy as the heaviest belong to the same text, and so does what lies between them.
    heights = [sum(weights[i] for i in run) for run in runs]
    least = max(heights) / (1 if marked else 2)
    heavy = [i for run, height in zip(runs, heights) if height >= least for i in run if weights[i]]
    if marked:
        heavy = [i for i in heavy if lines[i][2] == lines[heavy[0]][2]]
    return "\n\n".join(text for text, _, _ in lines[heavy[0]:heavy[-1] + 1] if text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html and any other columns) with ``text``, the main text, in place of the html.

    - A null, empty or text-free page gives an empty text.
    - Broken markup is read as far as it goes: unclosed elements end with the page.
    - Repeated rows pass unchanged; an earlier ``text`` column is replaced.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES):
                part = batch.slice(at, PAGES)
                texts = [main_text(h.as_py()) for h in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])

    kinds = "".join(f"c{i} {pages.schema[c].dataType.simpleString()}, " for i, c in enumerate(others))
    found = map_batches(pages.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], "html"), run,
                        f"{kinds}text string")
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], "text")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, base, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
