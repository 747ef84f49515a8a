"""Main text of web pages, without what a site repeats on its pages.

A page's elements are hashed with all they contain. Spark counts on how
many different articles of a host each element stands; those on many are
the site's template and are deleted, wherever the markup puts them.
Elements that say what they are (menus, footers, forms, adverts, comments
and so on, by tag, role or class) go too, on sites with few pages as well;
a name alone never removes what is or holds the page's article.
The text is that of the page's articles, or of the whole body if it has
none. Paragraphs inside an article are never taken for a template: the
same passage may well stand in many articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.scratch import saved

ship_by_value(__name__)

# An element is part of a site's template from this many different articles on.
TEMPLATE_ARTICLES = 10

# Comments and elements whose content is no markup; an unclosed one runs to the end.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title|math|object)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)/?>|<[!?/][^>]*>""")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr img".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMED_BOILERPLATE = frozenset("nav footer aside form button menu dialog head".split())
# Words of class names, ids and roles that name what is not the article.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion navigation nav navbar menu"
    " breadcrumb breadcrumbs sidebar aside footer cookie cookies consent gdpr notice notices alert popup modal overlay"
    " newsletter subscribe subscription signup login comment comments disqus reply replies respond share sharing social"
    " related recommended recommendations widget pagination pager search complementary contentinfo toolbar skip".split()
)
HEADER = frozenset("header masthead topbar banner".split())
HAS_WORD, CALLED_SO = 1, 2
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre figure figcaption table tr td th dl dt dd".split())
# A start tag that ends an open element of its own kind (or, for blocks, an open paragraph).
ENDS_ITSELF = frozenset("p li tr td th dt dd option".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")


def main_text(pages: DataFrame, template_articles: int = TEMPLATE_ARTICLES) -> DataFrame:
    """(page_id, url, text, n_chars) of every row; null and empty pages have an empty text."""
    key = F.xxhash64("page_id", "url", "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    source = pages.select(key.alias("key"), host.alias("host"), "html").where("html <> ''")
    elements = saved(source.mapInArrow(_element_hashes, "key long, host string, article long, element long"))
    # Copies of an article count once, so an article that many pages hold is no template.
    templates = elements.select("host", "element", "article").distinct().groupBy("host", "element").count()
    templates = templates.where(F.col("count") >= template_articles).select("host", "element")
    deleted = elements.join(templates, ["host", "element"]).groupBy("key").agg(F.collect_set("element").alias("deleted"))
    rows = pages.select(key.alias("key"), "page_id", "url", "html").join(deleted.hint("merge"), "key", "left")
    return rows.select("page_id", "url", "html", "deleted").mapInArrow(
        _texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def _element_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct elements of each page that a template may hold, with a hash of the page's article."""
    for batch in batches:
        keys, hosts, articles, elements = [], [], [], []
        for key, host, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
            page = Page(html)
            found = {page.hash(e) for e in page.elements if page.may_repeat(e)}
            keys += [key] * len(found)
            hosts += [host] * len(found)
            articles += [_signed(page.text())] * len(found)
            elements += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(hosts, pa.string()), pa.array(articles, pa.int64()), pa.array(elements, pa.int64())],
            ["key", "host", "article", "element"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            Page(html).text(frozenset(deleted or ())) if html else ""
            for html, deleted in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        ]
        sizes = np.array([len(t) for t in texts], np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(sizes)], ["page_id", "url", "text", "n_chars"]
        )


def _signed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


class Element:
    __slots__ = ("tag", "start", "inner", "end", "parent", "by_tag", "by_name", "unwanted", "in_article", "size", "titled")

    def __init__(self, tag: str, start: int, inner: int, parent: Element | None, attributes: str):
        self.tag, self.start, self.inner, self.end, self.parent = tag, start, inner, -1, parent
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        # An article's own header is part of it.
        self.by_tag = tag in NAMED_BOILERPLATE or (tag == "header" and not self.in_article) or (parent is not None and parent.by_tag)
        self.by_name = 0 if self.by_tag else _named_boilerplate(tag, attributes, self.in_article)
        self.unwanted = False
        # Characters of text inside, and whether a main heading is among them.
        self.size, self.titled = 0, tag == "h1"


class Page:
    """Block elements of a page and the text between all tags."""

    def __init__(self, html: str):
        self.html = html = HIDDEN.sub("", html)
        self.elements: list[Element] = []
        # (text, innermost block element, whether a block starts here), in page order.
        self.parts: list[tuple[str, Element | None, bool]] = []
        current: Element | None = None
        at, breaks = 0, True
        for tag in TAG.finditer(html):
            if tag.start() > at:
                self.parts.append((html[at : tag.start()], current, breaks))
                breaks = False
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name in INLINE:
                if name not in EMPTY:
                    current = self._inline(current, name, tag)
                continue
            breaks = True
            if name in EMPTY:
                continue
            if tag[1]:
                current = self._closed(current, name, tag.start(), tag.end())
                continue
            while name in ENDS_ITSELF and current is not None and current.tag in INLINE:
                current.end = tag.start()
                current = current.parent
            if name in ENDS_ITSELF and current is not None and current.tag == name:
                current = self._closed(current, name, tag.start(), tag.start())
            current = Element(name, tag.start(), tag.end(), current, tag[3])
            self.elements.append(current)
        if at < len(html):
            self.parts.append((html[at:].partition("<")[0] if re.match(r"[^<]*<[a-zA-Z/!]", html[at:]) else html[at:], current, breaks))
        while current is not None:
            current.end = len(html)
            current = current.parent
        if any(e.by_name for e in self.elements):
            self._keep_article()
        for element in self.elements:
            element.unwanted = element.by_tag or element.by_name > 0 or (element.parent is not None and element.parent.unwanted)

    def _inline(self, current: Element | None, name: str, tag: re.Match) -> Element | None:
        """The element open after an inline tag.

        Inline tags are part of the block around them, but for those called a word for boilerplate,
        such as an advert or a share link, and what has the same tag inside these.
        """
        above = current
        while above is not None and above.tag in INLINE and above.tag != name:
            above = above.parent
        inside = above is not None and above.tag == name
        if tag[1]:
            return self._closed(current, name, tag.start(), tag.end()) if inside else current
        if not inside and _named_boilerplate(name, tag[3], False) < CALLED_SO:
            return current
        element = Element(name, tag.start(), tag.end(), current, tag[3])
        self.elements.append(element)
        return element

    def _keep_article(self) -> None:
        """Forget the names of elements that are or hold the page's article.

        That is the article with the main heading, or else the longest, and
        inside it every element with more than half of its text. Comments and
        teasers may be articles too: one that is called just that, or lies in
        such an element, is the page's only with a heading or most of the text.
        """
        for text, element, _ in self.parts:
            if element is not None and not element.by_tag:
                element.size += len(text.strip())
        for element in reversed(self.elements):
            if element.parent is not None and not element.by_tag:
                element.parent.size += element.size
                element.parent.titled |= element.titled
        total = sum(e.size for e in self.elements if e.parent is None)
        plain: dict[int, bool] = {}
        for element in self.elements:
            plain[id(element)] = element.by_name < CALLED_SO and (element.parent is None or plain[id(element.parent)])
        articles = [
            e for e in self.elements
            if e.tag in ("article", "main") and not e.by_tag and (plain[id(e)] or e.titled or 2 * e.size > total)
        ]
        article = max(articles, key=lambda e: (e.titled, e.size), default=None)
        above = article
        while above is not None:
            above.by_name = 0
            above = above.parent
        # Without an article, the page's text is that of its body.
        least = (total if article is None else article.size) / 2
        for element in self.elements:
            inside = article is None or article.start <= element.start < article.end
            if inside and element.size > least and (element.by_name < CALLED_SO or element.tag == "article"):
                element.by_name = 0

    @staticmethod
    def _closed(current: Element | None, name: str, inner_end: int, end: int) -> Element | None:
        """The element open after an end tag, which also closes what is open inside; stray end tags do nothing."""
        element = current
        while element is not None and element.tag != name:
            element = element.parent
        if element is None:
            return current
        while current is not element:
            current.end = inner_end
            current = current.parent
        element.end = end
        return element.parent

    def hash(self, element: Element) -> int:
        return _signed(self.html[element.start : element.end])

    def may_repeat(self, element: Element) -> bool:
        """Whether deletion by count is for this element: no page frame, and no prose of an article."""
        if element.tag in ("html", "body", "article", "main") or element.unwanted:
            return False
        return not (element.in_article and element.tag in PROSE)

    def text(self, deleted: frozenset[int] = frozenset()) -> str:
        """Blocks of the articles (or the body) that are neither boilerplate nor ``deleted``."""
        gone = {id(e) for e in self.elements if deleted and self.may_repeat(e) and self.hash(e) in deleted}
        has_article = any(e.tag in ("article", "main") and not e.unwanted for e in self.elements)
        kept: dict[int, bool] = {}

        def wanted(element: Element | None) -> bool:
            if element is None:
                return not has_article
            known = kept.get(id(element))
            if known is None:
                inside = not has_article or element.in_article or element.tag in ("article", "main")
                known = inside and not element.unwanted
                above: Element | None = element
                while known and above is not None:
                    known = id(above) not in gone
                    above = above.parent
                kept[id(element)] = known
            return known

        out = []
        for text, element, breaks in self.parts:
            if wanted(element):
                out.append(" " + unescape(text) if breaks else unescape(text))
            elif breaks:
                out.append(" ")
        return " ".join("".join(out).split())


def _named_boilerplate(tag: str, attributes: str, in_article: bool) -> int:
    """Whether a class, id or role is a word for boilerplate (CALLED_SO) or has one in it (HAS_WORD), or 0."""
    if tag in ("html", "body", "main") or not attributes or "=" not in attributes:
        return 0
    found = 0
    for _, double, single, bare in ATTRIBUTE.findall(attributes):
        value = (double or single or bare).lower()
        words = NAME.findall(value)
        if not BOILERPLATE.isdisjoint(words) or (not in_article and not HEADER.isdisjoint(words)):
            names = value.split()
            if not BOILERPLATE.isdisjoint(names) or not HEADER.isdisjoint(names):
                return CALLED_SO
            found = HAS_WORD
    return found
