"""The article of a web page by composite text density.

Every element of the page gets a density: characters for each tag, lowered by the share of them
that is link text. An element's density sum adds up its children's densities, which is highest for
the element that holds the running text. The lowest density between it and the body is the
threshold for further parts of the article beside it. The measure follows F. Sun, D. Song and
L. Liao, "DOM based content extraction via text density" (2011).

Defined results for odd input: a null or empty page has an empty text; unclosed, crossed and
unknown tags are read as a browser roughly would; nothing is cut from very long pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import extended, read_table

# A comment, an element whose content is no markup, or one tag with quoted attribute values.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+(?:[\"'][^<>]*+)?)>"
    r"|<[!?][^>]*+>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
ASIDE_TAGS = set("nav header footer aside form button head menu dialog object".split())
# Words in class, id or role names of parts that are not the article.
ASIDE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo comment "
    "comments reply replies respond disqus notice notices cookie cookies consent gdpr alert popup "
    "modal overlay sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer header "
    "masthead share sharing social related recommended subscribe newsletter signup login search "
    "form toolbar widget pagination pager contentinfo complementary".split())
# Names of headings and tables come from their own words; they tell nothing about their place.
HEADINGS = {f"h{level}" for level in range(1, 7)}
NEVER_NAMED = HEADINGS | set("table thead tbody tfoot tr td th caption".split())
# A paragraph this long is text, whatever it is called.
TEXT_CHARS = 80
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"},
                  "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


class Page:
    """Elements of one page, parents before children, with the text directly inside each."""

    def __init__(self, source: str):
        self.tags, self.parents, self.aside = ["body"], [-1], [False]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self.open = [0]
        # Per tag, the places in ``open`` that hold it.
        self.depths: dict[str, list[int]] = defaultdict(list)
        at = 0
        for found in MARKUP.finditer(source):
            self._text(source[at:found.start()])
            at = found.end()
            tag = found["tag"]
            if tag:
                self._tag(tag.lower(), bool(found["end"]), found["attributes"])
        self._text(source[at:])
        self._settle()

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self.open[-1], self.block, text))

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag == "br":
            self._text(" ")
        if tag in ("html", "body"):
            return
        if end:
            self._close(tag, set())
            return
        if tag not in INLINE:
            self._close("p", {"article", "section", "div", "td", "li", "blockquote"})
        if tag in CLOSED_BY_SAME:
            self._close(tag, CLOSED_BY_SAME[tag])
        node, parent = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.aside.append(self._beside(tag, attributes))
        if tag not in VOID and not attributes.endswith("/"):
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def _beside(self, tag: str, attributes: str) -> bool:
        """Whether a new element is no part of the article. An article's own header holds its headline."""
        if tag in ("article", "main"):
            return False
        if tag in NEVER_NAMED:
            return False
        names = " ".join(x or y or z for x, y, z in NAMES.findall(attributes)).lower()
        beside = ASIDE_NAMES.intersection(re.split(r"[^a-z]+", names))
        if tag in ASIDE_TAGS:
            beside.add(tag)
        if beside == {"header"}:
            return not self.depths["article"]
        return bool(beside)

    def _settle(self) -> None:
        """Leave out the parts beside the article, but none that holds it.

        Names alone do not tell a sidebar from a wrapper named after it. A part stays if it holds an
        article or most of the text, unless an article stands outside all such parts.
        """
        size = len(self.tags)
        own = [0] * size
        for node, _, text in self.texts:
            own[node] += len(text.strip())
        self.aside = [aside and (self.tags[node] != "p" or own[node] < TEXT_CHARS) for node, aside in enumerate(self.aside)]
        while any(self.aside):
            top, link, owner = [0] * size, [False] * size, [0] * size
            for node in range(1, size):
                parent = self.parents[node]
                top[node] = top[parent] or (node if self.aside[node] else 0)
                link[node] = link[parent] or self.tags[node] == "a"
                owner[node] = node if self.tags[node] in ("article", "main") else owner[parent]
            held, inside, free = [0] * size, [0] * size, [0] * size
            for node, _, text in self.texts:
                if not link[node] and (chars := len(text.strip())):
                    held[node] += chars
                    if owner[node]:
                        inside[self.parents[owner[node]]] += chars
                        free[owner[node]] += 0 if top[node] else chars
            for node in range(size - 1, 0, -1):
                held[self.parents[node]] += held[node]
                inside[self.parents[node]] += inside[node]
            rivals = {node for node in range(size) if free[node]}
            # An article that holds the part itself is no rival of it, unless most of its text is elsewhere.
            kept = [node for node in range(1, size) if top[node] == node
                    and (inside[node] or 2 * held[node] > held[0]) and len(rivals) == (owner[node] in rivals)
                    and 2 * held[node] > free[owner[node]]]
            for node in kept:
                self.aside[node] = False
            # Wrappers nested in a kept one that hold the same article stay with it.
            stay = set(kept)
            for node in range(1, size):
                if top[node] in stay and (inside[node] == inside[top[node]] if inside[top[node]]
                                          else 2 * held[node] > held[0]):
                    self.aside[node] = False
            if not kept:
                self.aside = [bool(node) for node in top]
                break
        self.texts = [text for text in self.texts if not self.aside[text[0]]]

    def _close(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag`` and all inside it, looking no further than ``within``."""
        depth = self.depths[tag][-1] if self.depths[tag] else 0
        if depth and all(not self.depths[other] or self.depths[other][-1] <= depth for other in within):
            for node in self.open[depth:]:
                self.depths[self.tags[node]].pop()
            del self.open[depth:]


def densities(page: Page) -> tuple[list[float], list[float], list[int], list[int]]:
    """Each element's link-adjusted characters per tag, the sum of its children's, its characters and those in links."""
    size = len(page.tags)
    chars, links, tags, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    for node, _, text in page.texts:
        chars[node] += len(text.strip())
    for node in range(size - 1, 0, -1):
        parent = page.parents[node]
        if page.tags[node] == "a":
            links[node], link_tags[node] = chars[node], tags[node] + 1
        if not page.aside[node]:
            chars[parent] += chars[node]
            links[parent] += links[node]
            tags[parent] += tags[node] + 1
            link_tags[parent] += link_tags[node]
    body = links[0] / max(chars[0], 1)
    density, sums = [0.0] * size, [0.0] * size
    for node in range(size - 1, -1, -1):
        c, lc, t, lt = chars[node], links[node], max(tags[node], 1), max(link_tags[node], 1)
        if c and not page.aside[node]:
            base = math.log(c / max(c - lc, 1) * lc + body * c + math.e)
            density[node] = c / t * math.log(c / max(lc, 1) * t / lt + 1) / math.log(base + 1)
        if node:
            sums[page.parents[node]] += density[node]
    return density, sums, chars, links


def main_text(source: str | None) -> str:
    """The article's blocks in page order, parted by an empty line."""
    page = Page(source or "")
    density, sums, chars, links = densities(page)
    best = max(range(len(sums)), key=sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    # The article element around the densest part holds its headings and short parts too.
    articles = [n for n in path if page.tags[n] in ("article", "main")]
    best = articles[-1] if articles else best
    threshold = min(density[n] for n in path)
    chosen = [False] * len(page.tags)
    on_path = set(path)
    for node in range(len(page.tags)):
        parent = page.parents[node]
        # Headlines and closing paragraphs often stand beside the densest part. They are short, not links.
        plain = not articles and (page.tags[node] in HEADINGS or page.tags[node] == "p")
        dense = density[node] >= threshold > 0 or (plain and 2 * links[node] < chars[node])
        beside = parent in on_path and node not in on_path and dense
        chosen[node] = node == best or beside or (parent >= 0 and chosen[parent])
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if chosen[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Replace the page source by its article; the other columns stay."""
    kept = [f for f in pages.schema if f.name not in (source, text)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(x.as_py()) for x in batch.column(source)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], found],
                                             names=[*[f.name for f in kept], text])

    return pages.mapInArrow(extract, extended(kept, f"`{text}` string"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every row of ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
