"""The main text of web pages: their article without menus, adverts and other parts around it.

Two things tell an article from what surrounds it. Markup often names its
purpose: ``nav``, ``footer``, ``class="sidebar"``. Where it doesn't, the other
pages of the site do: the documents of all pages of a host are merged into one
tree of styles, in which an element holds every sequence of children that it has
on some page, and each branch that ends in text every text. Where both have low
entropy, a branch looks and reads alike on all pages and is left out.

Pages are parsed once. Only digests of their nodes are counted; page texts move
only where a page has parts that the tree has to decide about.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.llm.columns import packed, unpacked
from gridscout.scratch import Scratch

TAG = re.compile(r"""<!--(?s:.*?)(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|</[^A-Za-z>][^>]*+(?:>|\Z)|</>"""
                 r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)""")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"'>]+)))?""")

#: elements without an end tag
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: elements whose content is not markup
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: elements that are part of the line of text they stand in
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr q ruby rb rp rt s samp
                      small span strike strong sub sup time tt u var""".split())
#: elements within a line that hold no text of it
WIDGETS = frozenset("button select datalist noscript template svg canvas audio video object applet map".split())
#: elements that never hold an article's text
NOT_TEXT = frozenset("nav footer aside form menu dialog".split())
#: roles that never hold an article's text
NOT_TEXT_ROLES = frozenset("""navigation banner contentinfo complementary search form menu menubar toolbar dialog alertdialog alert
                              tablist""".split())
#: words of a class or id that name a part around the article
AROUND = frozenset("""ad ads advert adverts advertisement advertising adsense adslot sponsor sponsored sponsors promo promoted promotion
                      banner nav navbar navigation menu menus breadcrumb breadcrumbs sidebar sidebars footer masthead topbar toolbar
                      pagination pager cookie cookies consent gdpr notice notices notification notifications alert popup modal newsletter
                      subscribe subscription signup login register search share sharing social comment comments disqus respond reply
                      replies related recommended recommendations copyright disclaimer skip paywall""".split())
#: of these, the ones that set an article apart from the one that the page is about
OTHER_ARTICLES = frozenset("comment comments reply replies related recommended".split())
#: words after which a name only says what else is on the page, or isn't ("has-sidebar")
BESIDE = frozenset("has with without no not".split())
#: words that mark a header as that of an article
OF_ARTICLE = frozenset("article post entry story".split())
#: start tags that end open elements of the first kind, back to one of the second
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tbody": ("thead tbody tfoot tr td th", "table"),
        "tfoot": ("thead tbody tr td th", "table")}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
PARAGRAPH = frozenset(["p"]), frozenset()
#: elements that an article's text is made of
TEXT_BLOCKS = frozenset("""p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption hgroup header address details summary
                           table thead tbody tfoot tr td th caption main article""".split())


class Element:
    """An element of a page; ``parts`` are its child elements and its own texts, in order."""

    __slots__ = ("tag", "label", "parts", "around", "form", "article", "sure")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        found = {}
        if attributes.strip(" \t\r\n/"):
            found = {a.lower(): html.unescape(b or c or d) for a, b, c, d in ATTRIBUTE.findall(attributes)}
        names = found.get("class", "")
        self.tag, self.parts = tag, []
        self.label = f"{tag}.{re.sub('[0-9]+', '', names)}" if names else tag
        self.article = tag == "article" or parent is not None and parent.article
        #: in an article, with nothing but paragraphs, headings, lists and the like between
        self.sure = tag == "article" or parent is not None and parent.sure and tag in TEXT_BLOCKS
        #: left out for no other reason than a form around it, which on some sites holds the whole page
        self.form = tag == "form" and not (parent and parent.around) or parent is not None and parent.form
        self.around = parent is not None and parent.around and not (parent.form and tag in ("article", "main"))
        if self.around:
            return
        self.form = tag == "form"
        self.around = (tag in NOT_TEXT or tag == "header" and not self.article or "hidden" in found
                       or found.get("aria-hidden") == "true" or found.get("role", "").lower() in NOT_TEXT_ROLES
                       or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", "")) is not None
                       or any(self._around(name) for name in f"{names} {found.get('id', '')}".split()))

    def _around(self, name: str) -> bool:
        """Whether a class or id names a part around the article."""
        words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & BESIDE or self.tag == "main":
            return False
        if self.tag == "article":
            return bool(words & OTHER_ARTICLES)
        return bool(words & AROUND) or "header" in words and not self.article and not words & OF_ARTICLE


class Parser:
    """Reads a page, with end tags left out and in the wrong order, into elements."""

    def __init__(self, page: str):
        self.page, self.path, self.opened, self.line = page, [Element("html")], Counter(), []
        self.never_ended = set()

    def end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.path[-1].parts.append(text)

    def end(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> bool:
        """End the last open element of these tags and all in it, unless one of ``within`` was opened since."""
        if not any(self.opened[tag] for tag in tags):
            return False
        depth = next(k for k in range(len(self.path) - 1, -1, -1) if self.path[k].tag in tags or self.path[k].tag in within)
        if self.path[depth].tag not in tags:
            return False
        self.end_line()
        for element in self.path[depth:]:
            self.opened[element.tag] -= 1
        del self.path[depth:]
        return True

    def after(self, tag: str, at: int) -> int:
        """Where an element within a line that starts before ``at`` ends. One that never ends has no content."""
        depth = 1
        for found in () if tag in self.never_ended else TAG.finditer(self.page, at):
            name = (found[2] or "").lower()
            if name == tag:
                depth += -1 if found[1] else 1
                if not depth:
                    return found.end()
            elif name and tag in INLINE and name not in INLINE and name not in VOID:
                return found.start()
        self.never_ended.add(tag)
        return at

    def after_raw(self, tag: str, at: int) -> int:
        close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(self.page, at)
        return close.end() if close else len(self.page)

    def elements(self) -> Element:
        at = 0
        while at < len(self.page):
            found = TAG.search(self.page, at)
            self.line.append(html.unescape(self.page[at:found.start() if found else None]))
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if tag == "br":
                self.line.append(" ")
            elif tag == "hr":
                self.end_line()
            elif tag in VOID:
                continue
            elif found[1]:
                if tag not in INLINE and not self.end(frozenset([tag])):
                    self.end_line()
            elif tag in RAW:
                at = self.after_raw(tag, at)
            elif tag in WIDGETS:
                at = self.after(tag, at)
            elif tag in INLINE:
                if found[3] and not self.path[-1].around and Element(tag, found[3], self.path[-1]).around:
                    at = self.after(tag, at)
            else:
                self.end_line()
                while self.end(*ENDS.get(tag, PARAGRAPH)):
                    pass
                element = Element(tag, found[3], self.path[-1])
                self.path[-1].parts.append(element)
                self.path.append(element)
                self.opened[tag] += 1
        self.end_line()
        return self.path[0]


MASK = (1 << 63) - 1


def _digest(*parts) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) & MASK


def read_page(page: str, host: str) -> tuple[list[tuple], list[tuple]]:
    """The page's possible texts as (text, key), and its nodes in the host's tree of styles as (key, within, value).

    A key is the digest of the node's place in the tree; a run of paragraphs or the
    like has one place. The value of an element is the digest of its sequence of
    children. That of a text is the digest of the text, and ``within`` the key of the
    closest element above it that has other parts too; elements have none.

    Texts that surely belong to the article have no key; if there is an article,
    those outside it are left out.
    """
    texts, nodes = [], set()
    waiting = [(Parser(page).elements(), None, _digest(host), None)]
    while waiting:
        part, parent, key, within = waiting.pop()
        if isinstance(part, str):
            nodes.add((key, within, _digest(part)))
            if not parent.around:
                texts.append((part, None if parent.sure else key, parent.article))
            continue
        labels = [x.label if isinstance(x, Element) else "" for x in part.parts]
        runs, places, before = [], [], None
        for x, label in zip(part.parts, labels):
            if label != before or label and x.tag not in TEXT_BLOCKS:
                runs.append(label)
            places.append(len(runs))
            before = label
        nodes.add((key, None, _digest(*labels)))
        below = _digest(key, *runs)
        within = key if len(labels) > 1 or within is None else within
        waiting.extend([(x, part, below + k & MASK, within) for x, k in zip(reversed(part.parts), reversed(places))])
    if any(article for *_, article in texts):
        texts = [x for x in texts if x[2]]
    return [x[:2] for x in texts], list(nodes)


NODE = {"key": pa.int64(), "within": pa.int64(), "value": pa.int64(), "first": pa.int32()}
PARSED = "id long, texts array<struct<text string, key long>>, nodes array<struct<key long, within long, value long, first int>>"


def _lists(rows: list[list[tuple]], fields: dict[str, pa.DataType]) -> pa.Array:
    """A column of lists of structs."""
    flat = [x for row in rows for x in row]
    columns = [pa.array([x[k] for x in flat], kind) for k, kind in enumerate(fields.values())]
    return pa.ListArray.from_arrays(pa.array(accumulate(map(len, rows), initial=0), pa.int32()),
                                    pa.StructArray.from_arrays(columns, names=list(fields)))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 100):
            some = batch.slice(at, 100)
            texts, nodes = [], []
            for page, host in zip(some.column("text").to_pylist(), some.column("host").to_pylist()):
                found, merged = read_page(page or "", host or "")
                texts.append(found)
                seen = set()
                # one row of each key counts the page
                nodes.append([(*x, int(x[0] not in seen and not seen.add(x[0]))) for x in merged])
            yield pa.RecordBatch.from_arrays(
                [some.column("row"), pa.array([random.getrandbits(63) for _ in texts], pa.int64()),
                 _lists(texts, {"text": pa.string(), "key": pa.int64()}), _lists(nodes, NODE)],
                names=["row", "id", "texts", "nodes"])


def alike_branches(nodes: DataFrame, least_pages: int, least_importance: float) -> DataFrame:
    """(key): the branches of all hosts' trees of styles that end in text and whose importance is below the given one.

    ``nodes`` has a row for every node of every page. The importance of an element
    is the entropy of its sequences of children over the pages that have it, to the
    base of their number: 1 if all differ, 0 if all are the same. That of a text is
    1 less the mean, over its wordings, of the entropy of each one's spread over the
    pages. A branch has the mean importance of its text and the element it is within.
    Nodes on too few pages to tell count as important.
    """
    values = nodes.groupBy("key", "within", "value").agg(F.count("*").alias("n"), F.sum("first").alias("pages"))
    n = F.col("n")
    found = values.groupBy("key", "within").agg(
        F.sum("pages").alias("pages"), F.sum(n).alias("total"), F.sum(n * F.log(n)).alias("n_log_n"), F.avg(F.log(n)).alias("spread"))
    found = found.filter(F.col("pages") >= max(2, least_pages))
    texts = found.filter("within is not null").groupBy("key").agg(
        F.min("within").alias("within"), F.min(1 - F.col("spread") / F.log("pages")).alias("reads"))
    choice = F.log("total") - F.col("n_log_n") / F.col("total")
    elements = found.filter("within is null").select(F.col("key").alias("within"), (choice / F.log("pages")).alias("looks"))
    return (texts.filter(F.col("reads") < 2 * least_importance).join(elements, "within")
            .filter((F.col("reads") + F.col("looks")) / 2 < least_importance).select("key"))


SPREAD = 32  # tasks that share the pages of one branch


def extract(pages: DataFrame, html_col: str = "html", url_col: str = "url", to: str = "text", least_pages: int = 5,
            least_importance: float = 0.4, least_share: float = 0.1) -> DataFrame:
    """All columns but ``html_col``, and the main text of every page in ``to``, its blocks set apart by an empty line.

    Parts whose markup names another purpose than the article are left out, and so
    are texts outside an ``article`` element if the page has one. Of the rest,
    branches below ``least_importance`` in their host's tree of styles go, except
    for paragraphs, headings and lists right in an article. Pages that would keep less
    than ``least_share`` of their text, such as copies of one page, keep it all.

    Null, empty and textless pages have an empty text; pages without a host are
    taken as those of one site. Repeated rows are kept.
    """
    scratch = Scratch(pages.sparkSession, "main_text")
    rows = packed(pages, html_col)
    url = F.col(f"row.c{pages.columns.index(url_col)}")
    rows = rows.withColumn("host", F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)))
    read = scratch.keep(rows.mapInArrow(_read_pages, f"row {rows.schema['row'].dataType.simpleString()}, {PARSED}"))
    alike = scratch.keep(alike_branches(read.select(F.inline("nodes")), least_pages, least_importance))

    doubtful = F.exists("texts", lambda x: x["key"].isNotNull())
    keys = F.array_compact(F.array_distinct(F.col("texts.key")))
    part = F.pmod(F.col("id"), F.lit(SPREAD))
    judged = read.filter(doubtful)
    out = (judged.select("id", part.alias("part"), F.explode(keys).alias("key"))
           .join(alike.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), ["key", "part"])
           .groupBy("id").agg(F.collect_set("key").alias("out")))
    kept = F.filter("texts", lambda x: ~F.coalesce(F.array_contains("out", x["key"]), F.lit(False)))
    size = lambda texts: F.aggregate(texts, F.lit(0).cast("long"), lambda n, x: n + F.length(x["text"]))
    judged = judged.join(out, "id", "left").withColumn("kept", kept)
    judged = judged.withColumn("texts", F.when(size(F.col("kept")) >= least_share * size(F.col("texts")), F.col("kept")).otherwise(F.col("texts")))
    found = read.filter(~doubtful).select("row", "texts").union(judged.select("row", "texts"))
    found = found.select("row", F.array_join(F.col("texts.text"), "\n\n").alias("text"))
    return unpacked(found, pages, html_col, {to: "text"}).drop(*{html_col} - {to})
