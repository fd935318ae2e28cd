"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters outside links for each tag inside it.  The sum of its children's
densities is largest for the element that directly holds the article's paragraphs.  The lowest density on the path from
there up to ``<body>`` is the threshold: elements beside the path stay when they reach a share of it.  Menus, headers,
footers, sidebars, notices, adverts, forms and reader comments go first, by element, role and class name, so that a long
comment thread cannot win.  A class name alone never takes most of a page's text away, unless it names comments or consent.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|template|textarea|title|noscript|iframe|svg|math|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"(?:^|[\s'\"])(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
#: Elements that end an open paragraph, and those inside which an unclosed one of the same kind ends.
CLOSED_BY_SAME = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
DROPPED_TAGS = frozenset("nav footer aside head dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu".split())
#: Words of class names and ids that mark what surrounds an article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie "
    "cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager "
    "pagination popup promo recommended related replies respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Words that may stand beside those in a name; any other, as in ``has-sidebar``, makes the name say something else.
NEUTRAL_NAMES = frozenset(
    "area article bar block body bottom box container content entry inner item items left links list main outer page post "
    "primary right secondary section site text top wrap wrapper".split())
#: Names of what can be longer than the article.
LONG_NAMES = frozenset("comment commentlist comments consent cookie cookies disqus gdpr replies respond".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
SIBLING_SHARE = 0.25


KEPT, NAMED, DROPPED = range(3)


def _surrounds(tag: str, attrs: str, in_article: bool) -> int:
    """Whether an element is outside the article: DROPPED for certain, or only NAMED like such elements.

    Forms are only NAMED, since many servers wrap whole pages in one.
    """
    if tag in DROPPED_TAGS or (tag == "header" and not in_article):
        return DROPPED
    found = NAMED if tag == "form" else KEPT
    if not attrs or tag in ("html", "body", "main"):
        return found
    for name, value in ATTRIBUTE.findall(attrs):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return DROPPED
        if name == "role" and value.lower() in DROPPED_ROLES:
            return DROPPED
        if name == "role" and value.lower() == "form" and tag != "article":
            found = NAMED
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return DROPPED
        if name in ("class", "id"):
            for whole in value.split():
                parts = {part.lower() for part in NAME_PART.findall(whole)}
                marks = parts & DROPPED_NAMES or (parts & {"header"} if not in_article else set())
                if marks and parts - marks <= NEUTRAL_NAMES:
                    if marks & LONG_NAMES:
                        return DROPPED
                    if tag != "article":
                        found = NAMED
    return found


class Page:
    """Elements of a page in document order, each with its parent's number, and its text pieces with theirs."""

    def __init__(self, source: str):
        self.tags, self.parents, self.surrounds, self.article = [""], [0], [KEPT], [False]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        at = 0
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self._text(source[at : token.start()])
            at = token.end()
            if token["cdata"]:
                self._text(token["cdata"])
            elif token["tag"]:
                tag = token["tag"].lower()
                self._end(tag) if token["end"] else self._start(tag, token["attrs"])
            elif token["raw"]:
                self.pieces.append((-1, " "))
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[k]]
            if name == tag:
                del self.open[k:]
                return
            if name in within:
                return

    def _start(self, tag: str, attrs: str) -> None:
        if tag not in INLINE:
            self.pieces.append((-1, " "))
            if tag != "br":
                self._close("p", ("article", "aside", "body", "button", "div", "main", "section", "td", "th", "table"))
        if tag in CLOSED_BY_SAME:
            self._close(tag, CLOSED_BY_SAME[tag])
        parent = self.open[-1]
        in_article = self.article[parent]
        self.tags.append(tag)
        self.parents.append(parent)
        self.surrounds.append(DROPPED if self.surrounds[parent] == DROPPED else _surrounds(tag, attrs, in_article))
        self.article.append(in_article or tag in ("article", "main"))
        if tag not in VOID and not attrs.endswith("/"):
            self.open.append(len(self.tags) - 1)

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((-1, " "))
        self._close(tag, () if tag not in INLINE else ("article", "body", "div", "main", "section", "td", "th"))

    def _dropped(self, own: list[int]) -> list[bool]:
        """Which elements go, given each one's own characters.

        Those that are only named like what surrounds an article stay if they hold most of the text, and no article or
        main element lies beside them.
        """
        held = [0 if s == DROPPED else c for s, c in zip(self.surrounds, own)]
        articles = [c if inside else 0 for c, inside in zip(held, self.article)]
        for k in range(len(held) - 1, 0, -1):
            held[self.parents[k]] += held[k]
            articles[self.parents[k]] += articles[k]
        dropped = [False] * len(held)
        for k in range(1, len(held)):
            most = 2 * held[k] > held[0] and (self.article[k] or articles[k] == articles[0])
            dropped[k] = dropped[self.parents[k]] or self.surrounds[k] == DROPPED or (self.surrounds[k] == NAMED and not most)
        return dropped

    def main_elements(self) -> list[bool]:
        """Which elements belong to the article."""
        n = len(self.tags)
        chars, inside, sums = [0] * n, [0] * n, [0.0] * n
        in_link = [False] * n
        for k in range(1, n):
            in_link[k] = in_link[self.parents[k]] or self.tags[k] == "a"
        for k, text in self.pieces:
            if k >= 0 and not in_link[k]:
                chars[k] += len(text.strip())
        dropped = self._dropped(chars)
        chars = [0 if gone else c for gone, c in zip(dropped, chars)]
        density = [0.0] * n
        for k in range(n - 1, -1, -1):
            density[k] = chars[k] / max(1, inside[k])
            if k and not dropped[k]:
                parent = self.parents[k]
                chars[parent] += chars[k]
                inside[parent] += inside[k] + 1
                sums[parent] += density[k]
        best = max(range(n), key=lambda k: (not dropped[k], sums[k] or density[k]))
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        threshold = SIBLING_SHARE * min((density[k] for k in path if self.tags[k] not in ("", "html")), default=0.0)
        best = next((k for k in reversed(path) if self.tags[k] in ("article", "main")), best)
        on_path = set(path[path.index(best) + 1 :])
        kept = [False] * n
        for k in range(n):
            if not dropped[k]:
                parent = self.parents[k]
                beside = parent in on_path and k not in on_path and chars[k] > 0 and (
                    density[k] >= threshold or self.tags[k] in HEADINGS)
                kept[k] = k == best or (k > 0 and kept[parent] and parent not in on_path) or beside or k in on_path
        return kept


def main_text(source: str | None) -> str:
    """The article of one page: references decoded, white space turned to single spaces, blocks in page order."""
    if not source:
        return ""
    page = Page(source)
    kept = page.main_elements()
    return " ".join("".join(text for k, text in page.pieces if k < 0 or kept[k]).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and add ``n_chars``, its number of code points.

    Other columns stay; existing ones named ``text`` or ``n_chars`` are replaced.  A NULL or empty page, and one without
    any text outside menus and the like, gives an empty text.  Unclosed elements end with their parents, and a page that
    breaks off inside a tag loses that tag only.  Equal pages give equal texts, and an empty table an empty one.
    """
    rest = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*(f"`{c}`" for c in rest)).schema)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(lambda page: main_text(page) if isinstance(page, str) else "").astype(object)
            yield batch.drop(columns="html").assign(text=text, n_chars=text.map(len).astype("int64"))

    return pages.select(*(f"`{c}`" for c in rest), "html").mapInPandas(
        extract, ", ".join(filter(None, [schema, "text string", "n_chars long"])))
