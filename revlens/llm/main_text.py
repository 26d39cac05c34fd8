"""Main text of web pages by composite text density.

Every element of the page gets a density: its characters per tag, lowered where the
characters or tags belong to links. The element whose children have the largest sum of
densities anchors the article. The smallest density on its path up to the body is the
threshold: every element at least that dense marks the densest part below it as content.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset("""aside audio button canvas datalist dialog embed fieldset footer form head iframe
    input label menu nav noscript object optgroup option script select style svg template textarea title video""".split())
# Of these, some pages put one around everything.
WRAPPERS = frozenset(("form", "fieldset"))
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the key ends an open element of these names, up to the nearest list, table or section.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tbody": {"thead", "tbody"}, "tfoot": {"tbody"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table article section main body html div blockquote td th".split())
# Words of class, id and role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|adverts|advertising|banner|breadcrumb|breadcrumbs|comment|comments"
    r"|complementary|contentinfo|cookie|cookies|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|notices|popup|promo|promoted|promotion|related|search|share|sharing|sidebar|signup|social"
    r"|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-]|\d)", re.I)
# Readers' comments may be longer than the article, so their length doesn't tell that they hold it.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-]|\d)", re.I)
SPACES = re.compile(r"\s+")


class _Tree(HTMLParser):
    """Elements in page order, each with its parent, and the text pieces each holds.

    Missing end tags are tolerated: an end tag closes every element opened since its
    start tag, and a new paragraph or list item ends the one before it. Once closed,
    `skipped` says which elements are page furniture or lie within some.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.skipped = ["#page"], [-1], [False]
        self.doubtful: dict[int, bool] = {}  # furniture unless it wraps the article; False for readers' comments
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]

    def _close(self, names, scope) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[depth]]
            if name in names:
                del self.open[depth:]
                return
            if name in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag not in VOID:
            self._close({"p"}, SCOPE | {"button"})
        if tag in ENDS:
            self._close(ENDS[tag], SCOPE - ENDS[tag])
        parent = self.open[-1]
        said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        furniture = hidden or tag in SKIPPED and tag not in WRAPPERS
        if tag == "header":  # of the page, unless it heads the article itself
            furniture = furniture or not any(self.names[i] in ("article", "main") for i in self.open)
        if tag in WRAPPERS or tag not in ("html", "body", "main") and FURNITURE.search(said):
            self.doubtful[len(self.names)] = not COMMENTS.search(said)
        self.names.append(tag)
        self.parents.append(parent)
        self.skipped.append(self.skipped[parent] or furniture)
        if tag not in VOID:
            self.open.append(len(self.names) - 1)
        elif tag in ("br", "hr"):
            self.pieces.append((parent, " "))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.names[self.open[-1]] == tag:
            self.open.pop()

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close({tag}, () if tag not in INLINE else SCOPE)

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))

    def close(self):
        super().close()
        if self.doubtful:
            self._skip_doubtful()

    def _skip_doubtful(self) -> None:
        """Skip doubtful elements, but none that holds the page's article or most of its unlinked text."""
        n = len(self.names)
        linked, own = [False] * n, [0] * n
        for i in range(1, n):
            linked[i] = linked[self.parents[i]] or self.names[i] == "a"
        for i, text in self.pieces:
            if not self.skipped[i] and not linked[i]:
                own[i] += len(text) - text.count(" ") - text.count("\n")
        plain = own.copy()
        for i in range(n - 1, 0, -1):
            plain[self.parents[i]] += plain[i]
        wraps = {i for i, may in self.doubtful.items() if may and 2 * plain[i] > plain[0]}
        inside = [False] * n
        for i in range(1, n):
            inside[i] = inside[self.parents[i]] or i in self.doubtful and i not in wraps
        outside = sum(size for size, within in zip(own, inside) if not within)
        articles = [i for i in range(n) if self.names[i] in ("article", "main") and i not in self.doubtful]
        at = max(articles, key=plain.__getitem__, default=0)
        if inside[at] and plain[at] > outside:  # else the article lies outside, and this is a teaser
            while at > 0:
                wraps.add(at)
                at = self.parents[at]
        for i in range(1, n):
            self.skipped[i] = self.skipped[i] or self.skipped[self.parents[i]] or i in self.doubtful and i not in wraps


def _densities(tree: _Tree) -> tuple[list[float], list[float]]:
    """Each element's composite density, and the sum of its children's densities."""
    n = len(tree.names)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = tree.names[i] == "a" or in_link[tree.parents[i]]
    for i, text in tree.pieces:
        if not tree.skipped[i]:
            size = len(text) - text.count(" ") - text.count("\n")
            chars[i] += size
            link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):  # children come after their parents
        if not tree.skipped[i]:
            up = tree.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + (tree.names[i] == "a")
    body_ratio = link_chars[0] / max(chars[0], 1)
    density, child_sum = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if chars[i] and not tree.skipped[i]:
            linked, plain = link_chars[i], chars[i] - link_chars[i]
            base = log(chars[i] / max(plain, 1) * linked + body_ratio * chars[i] + e)
            boost = chars[i] / max(linked, 1) * max(tags[i], 1) / max(link_tags[i], 1)
            density[i] = chars[i] / max(tags[i], 1) * max(log(max(boost, 1.0)), 0.0) / max(log(base), 1.0)
        if i:
            child_sum[tree.parents[i]] += density[i]
    return density, [s or d for s, d in zip(child_sum, density)]


def _content(tree: _Tree) -> list[bool]:
    """Which elements belong to the article."""
    n = len(tree.names)
    density, sums = _densities(tree)
    best = list(range(n))  # the element with the largest sum at or below each
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        if not tree.skipped[i] and sums[best[i]] >= sums[best[up]]:
            best[up] = best[i]
    at = best[0]
    threshold = density[at]
    while at > 0:
        threshold = min(threshold, density[at])
        at = tree.parents[at]
    marked = {best[0]}
    marked.update(best[i] for i in range(n) if not tree.skipped[i] and density[i] > 0 and density[i] >= threshold
                  and tree.names[i] not in ("#page", "html"))
    chosen = [False] * n
    first_last: dict[int, list[int]] = {}
    for i in marked:
        home, at = i, i
        while at > 0:  # an article is taken whole, with its short paragraphs
            if tree.names[at] in ("article", "main"):
                home = at
            at = tree.parents[at]
        chosen[home] = True
        if home == i:
            span = first_last.setdefault(tree.parents[i], [i, i])
            span[0], span[1] = min(span[0], i), max(span[1], i)
    for i in range(n - 1, 0, -1):  # headings straight above the first marked element
        span = first_last.get(tree.parents[i])
        if span and i < span[0] and tree.names[i] in HEADINGS:
            span[0] = i
    for i in range(1, n):  # short elements between marked ones belong to the same text
        span = first_last.get(tree.parents[i])
        chosen[i] = chosen[i] or chosen[tree.parents[i]] or bool(span and span[0] <= i <= span[1])
    return chosen


def page_text(html: str | None) -> str:
    """The article of one page: blocks in page order, joined by one space."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    chosen = _content(tree)
    out, block = [], None
    for i, text in tree.pieces:
        if chosen[i] and not tree.skipped[i]:
            home = i
            while tree.names[home] in INLINE:
                home = tree.parents[home]
            if home != block:
                out.append(" ")
                block = home
            out.append(text)
    return SPACES.sub(" ", "".join(out)).strip()


def main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add column `text` with the article of each page; every input row and column stays.

    Null or empty html, and pages without any text outside menus and the like, give an
    empty string. A column already named `text` is replaced. No shuffle: each page is
    read on its own, whatever its length.
    """
    @F.pandas_udf("string")
    def extract(bodies: pd.Series) -> pd.Series:
        return bodies.map(page_text)

    return pages.withColumn(text, extract(F.col(html)))
