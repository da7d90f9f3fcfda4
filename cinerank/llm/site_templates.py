"""Main text of web pages, without the parts a site repeats on its pages.

Every element outside running text is hashed with all it holds, and Spark counts on how
many different pages of a host each hash occurs. Elements on a few of them are the site's
template and go, however many pages the host has. Menus, adverts and the like that no
other page repeats, as on hosts with few pages, go by their tag or name.

Copied articles are articles: pages with the same articles count as one page, no
element that holds an article is part of a template, and paragraphs within an article
stay even if other pages repeat them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.page_elements import INLINE, PROSE, Element, Page, hash_text
from cinerank.llm.workers import text_column
from cinerank.session import scratch_dir

MIN_PAGES = 3  # different pages of a host from which on an element is part of its template
PARTS = 32  # tasks that the pages with one element can spread over

# Elements and names (of class, id or role) that are no part of an article. Those of
# the first two sets can hold articles of their own: teasers of other pages.
SITE_TAGS = frozenset("head nav footer aside button select dialog menu object audio video canvas".split())
TEASER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner complementary contentinfo footer menu modal nav navbar "
    "navigation newsletter popup promo promoted related recommended sidebar sponsor sponsored widget".split())
FURNITURE_NAMES = TEASER_NAMES | frozenset(
    "breadcrumb breadcrumbs combobox comment comments consent cookie cookies disqus login notice pagination replies "
    "search share sharing signup skip social subscribe toolbar".split())
COMMENT_NAMES = frozenset({"comment", "comments", "reply"})

LISTS = frozenset({"ul", "ol", "dl"})
SEPARATORS = frozenset(["", *"<>|/-\u00b7\u2022\u00bb\u203a"])  # what stands between links of a menu


def _is_furniture(page: Page, element: Element) -> bool:
    if element.tag in SITE_TAGS or element.tag == "form":
        return True
    if element.names & FURNITURE_NAMES and element.tag not in ("html", "body", "article", "main"):
        return True
    if element.tag == "header" or "header" in element.names and element.tag == "div":
        return not any(x.tag in ("article", "main") for x in _above(page, element))  # there it holds the title
    return element.tag == "article" and bool(element.names & COMMENT_NAMES)


def _above(page: Page, element: Element) -> Iterator[Element]:
    while element.parent >= 0:
        element = page.elements[element.parent]
        yield element


def _outermost(elements: list[Element]) -> list[Element]:
    """``elements``, ordered by beginning, without those inside another."""
    out: list[Element] = []
    for e in elements:
        if not out or e.begin >= out[-1].end:
            out.append(e)
    return out


def _holds(outer: Element, inner: Element) -> bool:
    return outer.begin <= inner.begin and inner.end <= outer.end


def _running_text(page: Page) -> Callable[[Element], int]:
    """A function that tells how much text an element holds outside links, labels and the site's own elements."""
    articles = [e for e in page.elements if e.tag == "article"]
    apart = _outermost([e for e in page.elements[1:] if e.tag in ("a", "label") or e.tag in SITE_TAGS and not any(
        _holds(e, x) for x in articles)])
    places, totals, at, k = [0], [0], 0, 0
    for begin, end, _ in [*page.marks, (len(page.source), len(page.source), True)]:
        while k < len(apart) and apart[k].end <= at:
            k += 1
        size = 0 if k < len(apart) and apart[k].begin <= at else len(page.source[at:begin].strip())
        places.append(begin)
        totals.append(totals[-1] + size)
        at = end
    return lambda e: totals[bisect_right(places, e.end) - 1] - totals[bisect_right(places, e.begin) - 1]


def _articles_and_furniture(page: Page) -> tuple[list[Element], list[Element]]:
    """The page's own articles, and the outermost elements that go by their tag or name.

    Names mislead: a form or a "sidebar-left" can be around the whole page. So no
    element goes that holds an article of the page or, without any, most of its text.
    """
    furniture = [e for e in page.elements[1:] if _is_furniture(page, e)]
    found = [e for e in page.elements if e.tag == "article"]
    size = _running_text(page)
    most = lambda e: 2 * size(e) > size(page.elements[0])
    teasers = _outermost([e for e in furniture if (e.tag in SITE_TAGS or e.names & TEASER_NAMES) and not most(e)])
    found = [e for e in found if not any(_holds(t, e) for t in teasers)]
    articles = [e for e in found if not e.names & COMMENT_NAMES] or [e for e in found if most(e)]
    held = (lambda e: any(_holds(e, x) for x in articles)) if articles else most
    return _outermost(articles), _outermost([e for e in furniture if not held(e)])


def _amid_text(page: Page, element: Element) -> bool:
    """Whether an inline element, or one around it, has text right before or after it."""
    while element.tag in INLINE:
        before = page.source[max(0, element.begin - 20):element.begin].rstrip()[-1:]
        after = page.source[element.end:element.end + 20].lstrip()[:1]
        if before not in SEPARATORS or after not in SEPARATORS:
            return True
        element = page.elements[element.parent]
    return False


def _candidates(page: Page, articles: list[Element], furniture: list[Element]) -> list[Element]:
    """Elements that could belong to a site's template: none that is or holds running text of an article.

    ``furniture`` is counted as a whole, without the elements inside.
    """
    texts = articles or _outermost([e for e in page.elements if e.tag == "main"])
    size = None
    prose: list[Element] = []
    for e in page.elements:
        if any(_holds(x, e) for x in texts):
            if e.tag in LISTS and size is None:
                size = _running_text(page)
            if e.tag in PROSE or e.tag in LISTS and size(e):  # a list of links alone can be a menu
                prose.append(e)
    prose = _outermost(prose)
    kept = [*articles, *prose]
    out = [e for e in furniture if e.tag != "head"]
    for e in page.elements[1:]:
        if e.tag in ("html", "head", "body", "article", "main") or any(_holds(f, e) for f in furniture):
            continue
        if any(_holds(e, x) for x in kept) or any(_holds(x, e) for x in prose) or _amid_text(page, e):
            continue
        out.append(e)
    return out


def main_text(source: str, template: set[int]) -> str:
    """A page's main text: its articles and the rest of its main element, or else all that is not the site's.

    ``template`` holds the hashes of the elements its site repeats. A page that has
    nothing else keeps them.
    """
    page = Page(source)
    articles, gone = _articles_and_furniture(page)
    repeated = [e for e in _candidates(page, articles, gone) if page.digest(e) in template] if template else []
    text = _text_without(page, articles, _outermost(sorted(gone + repeated, key=lambda e: (e.begin, -e.end))))
    return text or (_text_without(page, articles, gone) if repeated else "")


def digests_outside_text(source: str) -> tuple[int, set[int]]:
    """A hash of the page's articles (of all of it, if it has none), and those of all elements that could be template."""
    page = Page(source)
    articles, furniture = _articles_and_furniture(page)
    found = {page.digest(e) for e in _candidates(page, articles, furniture)}
    return hash_text(" ".join(page.text(e.begin, e.end, []) for e in articles) or source) if found else 0, found


def _text_without(page: Page, articles: list[Element], gone: list[Element]) -> str:
    ranges = [(e.begin, e.end) for e in gone]
    mains = [e for e in page.elements if e.tag == "main"]
    named = [e for e in page.elements if e.tag == "div" and "main" in e.names]
    for found in (articles + mains, named):
        found = _outermost(sorted(found, key=lambda e: (e.begin, -e.end)))
        texts = [page.text(e.begin, e.end, [r for r in ranges if e.begin <= r[0] < e.end])
                 for e in found if not any(_holds(g, e) for g in gone)]
        if any(texts):
            return " ".join(filter(None, texts))
    return page.text(0, len(page.source), ranges)


def _host(url):
    return F.coalesce(F.lower(F.regexp_extract(url.cast("string"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _page_key(pages: DataFrame):
    return F.xxhash64(pages["url"].cast("string"), text_column(pages, "html"))


def _page_elements(pages: DataFrame) -> DataFrame:
    """host, page, content and digest of every element that could belong to a template.

    ``page`` tells pages apart, and ``content`` those with different articles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, contents, digests = [], [], []
            for i, source in enumerate(batch.column("html").to_pylist()):
                content, found = digests_outside_text(source)
                row += [i] * len(found)
                contents += [content] * len(found)
                digests += found
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(row), batch.column("page").take(row), pa.array(contents, pa.int64()),
                 pa.array(digests, pa.int64())], names=["host", "page", "content", "digest"])

    texts = pages.select(_host(pages["url"]).alias("host"), _page_key(pages).alias("page"), text_column(pages, "html").alias("html"))
    return texts.mapInArrow(run, "host string, page bigint, content bigint, digest bigint")


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """page and template: the hashes of a page's elements that are on ``min_pages`` different pages of its host.

    Pages without such elements are left out.
    """
    spark = pages.sparkSession
    path = scratch_dir(spark, "site-templates")
    _page_elements(pages).write.parquet(f"{path}/elements")  # read twice
    elements = spark.read.parquet(f"{path}/elements").withColumn("part", F.pmod("page", F.lit(PARTS)).cast("int"))
    # Bit i of ``parts`` tells that part i has pages with the element.
    bits = F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")
    counts = elements.groupBy("host", "digest", "content").agg(bits).groupBy("host", "digest").agg(
        F.count("*").alias("pages"), F.bit_or("parts").alias("parts"))
    part = F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("parts", i) == 1)).alias("part")
    often = counts.where(F.col("pages") >= min_pages).select("host", "digest", part)
    found = elements.join(often, ["host", "digest", "part"]).groupBy("page").agg(F.collect_set("digest").alias("template"))
    # Of a written table Spark knows the size before it joins, and need not shuffle the pages if it is small.
    found.write.parquet(f"{path}/templates")
    return spark.read.parquet(f"{path}/templates")


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``: the main text of each page.

    ``pages`` needs url and html and keeps its other columns, but for any named text.
    Null and empty pages have empty texts. A null or odd url belongs to the host
    without a name. Pages with the same articles count once for the template.
    """
    kept = pages.drop("text", "__page", "__template")
    templates = site_templates(pages, min_pages).select(F.col("page").alias("__page"), F.col("template").alias("__template"))
    joined = kept.withColumn("__page", _page_key(kept)).join(templates, "__page", "left").drop("__page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source or "", set(template or ())) for source, template in zip(
                batch.column("html").to_pylist(), batch.column("__template").to_pylist())]
            names = [c for c in batch.schema.names if c not in ("html", "__template")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())],
                                             names=[*names, "text"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name != "html")
    return joined.mapInArrow(run, f"{schema}text string")
