"""Main text of web pages by tree scoring.

Paragraphs pass points for their length and their commas to their ancestors,
less the further up; a container loses the share of its text that is links.
The container with most points is the article.  It is kept with those siblings
that have many points themselves, without parts that are known not to belong
to an article (menus, forms, adverts, reader comments and the like).  Parts made
mostly of links are left out too, unless they lie in an element that the page itself
marks as its article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "li", "td", "dd", "dt", "th", "figcaption", "summary"}
BLOCKS = HEADINGS | PARAGRAPHS | {
    "address", "article", "aside", "blockquote", "body", "center", "details", "dialog", "div", "dl", "fieldset", "figure",
    "footer", "form", "header", "hgroup", "hr", "html", "main", "menu", "nav", "ol", "section", "table", "tbody", "tfoot",
    "thead", "tr", "ul", "caption",
}
#: Elements that never hold article text.
OUTSIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "button", "select", "svg", "canvas", "audio", "video", "object", "map"}
#: An opening tag closes open elements of these kinds first.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Words in a class, id or role that mark parts outside the article.
CERTAIN = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "gdpr", "sponsor", "sponsored",
}
LIKELY = {
    "alert", "banner", "breadcrumb", "breadcrumbs", "complementary", "contentinfo", "dialog", "footer", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "subscribe", "toolbar", "widget",
}
#: Words that name a group of things, so that "related-posts" is still about what is related.
GROUPS = {
    "area", "articles", "bar", "block", "box", "buttons", "container", "content", "form", "icons", "inner", "items", "links", "list",
    "panel", "posts", "section", "stories", "wrap", "wrapper",
}


class Tree:
    """Elements of a page with their parents, and its blocks of text in page order."""

    def __init__(self, page: str):
        self.tags, self.parents, self.outside, self.likely, self.named = ["html"], [0], [False], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._stack = [0]
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._links = 0
        self._read(page)

    def _text(self, raw: str) -> None:
        if raw:
            self._parts.append(raw)
            if self._links:
                self._linked.append(raw)

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            owner = next((e for e in reversed(self._stack) if self.tags[e] in BLOCKS), 0)
            linked = " ".join(html.unescape("".join(self._linked)).split())
            self.blocks.append((owner, text, len(linked)))
        self._parts, self._linked = [], []

    def _open(self, tag: str, attributes: str) -> None:
        words: set[str] = set()
        named = hidden = False
        for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            value, name = "".join(values), name.lower()
            if name in ("class", "id", "role"):
                for parts in ([x.lower() for x in NAME_PART.findall(one)] for one in value.split()):
                    words.update(parts)
                    # A "notice-period" is a period, but a "site-notice" is a notice.
                    named |= bool(parts) and (parts[-1] in LIKELY or parts[-1] in GROUPS and not LIKELY.isdisjoint(parts))
            elif name == "style":
                hidden |= "display:none" in value.replace(" ", "").lower()
            else:
                hidden |= value.lower() != "false"
        whole = tag in ("html", "body", "article", "main")
        self.tags.append(tag)
        self.parents.append(self._stack[-1])
        self.outside.append(tag in OUTSIDE or hidden or bool(not whole and words & CERTAIN))
        page_header = tag == "header" and not any(self.tags[e] in ("article", "main") for e in self._stack)
        self.likely.append(page_header or bool(not whole and words & LIKELY))
        self.named.append(named and not whole)
        self._stack.append(len(self.tags) - 1)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies closer."""
        for place in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[place]]
            if tag in tags:
                self._links = max(0, self._links - sum(self.tags[e] == "a" for e in self._stack[place:]))
                del self._stack[place:]
                return
            if tag in within:
                return

    def _read(self, page: str) -> None:
        at = 0
        while match := TOKEN.search(page, at):
            self._text(page[at : match.start()])
            at = match.end()
            closing, tag, attributes = match[1], match[2], match[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in RAW:
                if not closing:
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                    at = end.end() if end else len(page)
                continue
            if tag == "br":
                self._text(" ")
                continue
            block = tag in BLOCKS
            if block or tag in OUTSIDE:
                self._end_block()
            if closing:
                self._close({tag}, set() if block else BLOCKS)
            elif tag not in VOID:
                if block:
                    self._close({"p"}, BLOCKS - {"p"})
                if tag in CLOSES:
                    self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"} - {tag})
                self._open(tag, attributes)
                self._links += tag == "a"
        self._text(page[at:])
        self._end_block()


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by blank lines; empty if there is none."""
    tree = Tree(page or "")
    n = len(tree.tags)
    chars, links = [0] * n, [0] * n
    holds_article = [tag in ("article", "main") for tag in tree.tags]
    for owner, text, linked in tree.blocks:
        chars[owner] += len(text)
        links[owner] += linked
    for e in range(n - 1, 0, -1):
        up = tree.parents[e]
        chars[up] += chars[e]
        links[up] += links[e]
        holds_article[up] |= holds_article[e]
    out = list(tree.outside)
    for e in range(1, n):
        # A page's wrapper may be called "with-sidebar"; it still holds the article.
        out[e] |= tree.likely[e] and not holds_article[e] and chars[e] <= chars[0] / 2
        out[e] |= tree.tags[e] in ("ul", "ol", "dl", "table", "div", "section") and links[e] > chars[e] / 2
        out[e] |= out[tree.parents[e]]

    points = [0.0] * n
    for owner, text, _ in tree.blocks:
        if out[owner] or tree.tags[owner] in HEADINGS:
            continue
        given = 1 + text.count(",") + min(len(text) / 100, 3)
        container = tree.parents[owner] if tree.tags[owner] in PARAGRAPHS else owner
        share = 1
        while given / share > 0.01:
            points[container] += given / share
            if not container:
                break
            container, share = tree.parents[container], share * 2
    for e in range(n):
        points[e] *= 1 - links[e] / max(chars[e], 1)
    best = max(range(n), key=points.__getitem__)
    if not points[best]:
        # Headings earn no points, but an article can consist of them alone.
        best = max((e for e in range(n) if tree.tags[e] in ("article", "main") and not out[e]), key=chars.__getitem__, default=0)
        if not best:
            return ""
    inside = [False] * n
    above = best
    while above and tree.tags[above] not in ("article", "main"):
        above = tree.parents[above]
    best = above or best

    if tree.tags[best] in ("article", "main"):
        # The page marks its article, so only parts with a telling name leave it, and links are part of the text.
        for e in range(best + 1, n):
            if tree.parents[e] == best or inside[tree.parents[e]]:
                inside[e] = True
                named = tree.named[e] and not holds_article[e]
                out[e] = tree.outside[e] or named or (tree.parents[e] != best and out[tree.parents[e]])

    kept = [False] * n
    kept[best] = True
    for e in range(1, n):
        if tree.parents[e] == tree.parents[best] and best and not out[e]:
            text_like = tree.tags[e] == "p" and chars[e] > 80 and links[e] < chars[e] / 4
            titled = tree.tags[e] in HEADINGS and tree.tags[best] not in ("article", "main")
            kept[e] |= text_like or titled or points[e] >= max(10, points[best] / 5)
        kept[e] |= kept[tree.parents[e]]
    return "\n\n".join(text for owner, text, _ in tree.blocks if kept[owner] and not out[owner])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages``; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield found.map(main_text)

    return pages.withColumn("text", extract(F.coalesce(F.col("html").cast("string"), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
