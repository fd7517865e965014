"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged into one tree: a node is a path of elements with
their classes, such as body/div.content/p. Over all pages that have it, a node has
a presentation entropy (how much the layout of its children varies) and a content
entropy (how much its text varies), both from 0, the same on every page, to 1, new on
every page. Template parts vary in neither; such branches are removed.

What a page declares about itself comes first: elements and classes named for menus,
adverts, forms, comments and the like are no main text however much they vary, and
if a page marks its article, the main text is in there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.llm.shared import broadcast_if_small, settled

# Elements that begin and end a block of text; all others run within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose end tag may be left out: each is closed by the next of its group.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

ARTICLE = frozenset({"article", "main"})

# Elements, and words in classes, ids and roles, that declare something other than the main text.
OTHER_ELEMENTS = frozenset("aside button dialog footer form head iframe menu nav noscript script select style svg template textarea".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "footer login menu modal nav navbar navigation newsletter notice popup promo related search share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Elements that may stand in a head; any other ends it.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
NAME_PARTS = re.compile(r"[^\W_]+")

# A branch goes if neither its layout nor its text reaches this entropy over this many pages.
LEAST_ENTROPY = 0.3
LEAST_PAGES = 10


class _Element:
    __slots__ = ("tag", "node", "kept", "repeated", "article", "named", "children", "content")

    def __init__(self, tag: str, node: int, kept: bool, repeated: bool, article: bool, named: tuple[int, ...]):
        self.tag, self.node, self.kept, self.repeated, self.article, self.named = tag, node, kept, repeated, article, named
        self.children: list[str] = []
        self.content = xxhash.xxh64()


class _Page(HTMLParser):
    """One reading of a page: its blocks of text and its nodes in the site's style tree."""

    def __init__(self, html: str, removed: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.removed = removed
        self.open = [_Element("", 0, True, False, False, ())]
        self.blocks: list[tuple[bool, tuple[int, ...], str]] = []  # whether it lies in an article, containers named for other things, text
        self.containers = 0
        self.articles: list[tuple[str, tuple[int, ...]]] = []  # element, containers named for other things
        self.nodes: list[tuple[int, int, int]] = []  # node, hash of its layout, hash of its text
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._close_down_to(0)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            at = self.open[-1]
            at.content.update(text.encode("utf-8", "replace"))
            if at.kept and not at.repeated:
                self.blocks.append((at.article, at.named, text))

    def _close_down_to(self, depth: int) -> None:
        while len(self.open) > max(depth, 1):
            if self.open[-1].tag in BLOCKS:
                self._end_block()
            done = self.open.pop()
            self.nodes.append((done.node, xxhash.xxh64_intdigest(" ".join(done.children)), done.content.intdigest()))
            self.open[-1].content.update(done.content.digest())
        if not depth:
            self._end_block()

    def _depth(self, tags: set[str] | frozenset[str]) -> int | None:
        """Place of the innermost open element of the given tags, not looking outside a list or table cell."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in ("ul", "ol", "dl", "table"):
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self.handle_endtag("head")
        if tag in BLOCKS:
            self._end_block()
            if depth := self._depth({"p"}):
                self._close_down_to(depth)
        if (group := CLOSED_BY_NEXT.get(tag)) and (depth := self._depth(group)):
            self._close_down_to(depth)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
        above = self.open[-1]
        label = f"{tag}.{'.'.join(sorted(set(NAME_PARTS.findall(named))))}" if named else tag
        if above.children[-1:] != [label]:  # a run of like children is one part of the layout
            above.children.append(label)
        node = xxhash.xxh64_intdigest(f"{above.node}/{label}") >> 1
        other = tag in OTHER_ELEMENTS or tag == "header" and not above.article
        containers = above.named
        if tag not in ("html", "body") and OTHER_NAMES.intersection(NAME_PARTS.findall(named)):
            self.containers += 1
            containers = (*containers, self.containers)
        elif tag in ARTICLE:
            self.articles.append((tag, containers))
        article = above.article or tag in ARTICLE
        repeated = tag not in ARTICLE and (above.repeated or node in self.removed)  # a declared article is never a template
        self.open.append(_Element(tag, node, above.kept and not other, repeated, article, containers))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_down_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        if self.open[-1].tag not in ("script", "style"):
            self.text.append(data)

    def main_text(self) -> str:
        """The article's blocks, or all if none is marked, outside containers named for other things.

        A class such as has-sidebar may also name the container of the article itself:
        one that holds the article, and more text than lies outside, is read as well.
        """

        def main(inside: set[int]) -> list[tuple[tuple[int, ...], str]]:
            blocks = [block for block in self.blocks if inside.issuperset(block[1])]
            marked = any(article for article, _, _ in blocks)
            return [(named, text) for article, named, text in blocks if article or not marked]

        found, inside = main(set()), set()
        for tag in ARTICLE:
            places = [named for element, named in self.articles if element == tag]
            inside.update(*(named for named in places if len(named) == min(map(len, places))))
        if inside:
            wider = main(inside)
            if sum(len(text) for named, text in wider if named) > sum(len(text) for _, text in found):
                found = wider
        return "\n\n".join(text for _, text in found) or "\n\n".join(text for article, _, text in self.blocks if article)


def page_text(html: str | None, removed: frozenset[int] = frozenset()) -> str:
    """Main text of one page, without the given nodes of its site's style tree."""
    return _Page(html or "", removed).main_text()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _joint_hash(hashes: list[int]) -> int:
    return xxhash.xxh64_intdigest(b"".join(x.to_bytes(8) for x in hashes))


def _style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, html) to one row for each node of each page: host, article (hash of the text), node, layout, content.

    All elements of a node on a page count together, such as the paragraphs of an article.
    """
    for batch in batches:
        for host, html in zip(batch.column(0), batch.column(1)):
            found: dict[int, tuple[set[int], list[int]]] = {}
            page = _Page(html.as_py() or "")
            article = _signed(xxhash.xxh64_intdigest(page.main_text().encode("utf-8", "replace")))
            for node, layout, content in page.nodes:
                layouts, contents = found.setdefault(node, (set(), []))
                layouts.add(layout)
                contents.append(content)
            hashed = [(node, _joint_hash(sorted(layouts)), _joint_hash(contents)) for node, (layouts, contents) in found.items()]
            columns = [[article] * len(found), *([_signed(row[i]) for row in hashed] for i in range(3))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([host.as_py()] * len(found), pa.string()), *[pa.array(x, pa.int64()) for x in columns]], ["host", "article", "node", "layout", "content"]
            )


def node_importance(pages: DataFrame) -> DataFrame:
    """One row per host and node of its style tree: host, node, pages, presentation, content (entropies from 0 to 1).

    ``pages`` has the columns host and html. Pages of a host with the same declared
    main text count as one, so copies are no evidence of a template. Equal layouts and texts are counted
    before they meet by node, so a host with very many pages is no single task's work.
    """
    nodes = pages.select("host", "html").mapInArrow(_style_nodes, "host string, article long, node long, layout long, content long")
    nodes = nodes.groupBy("host", "article", "node").agg(F.min("layout").alias("layout"), F.min("content").alias("content"))
    sides = nodes.select("host", "node", F.posexplode(F.array("layout", "content")).alias("side", "value"))
    counts = sides.groupBy("host", "node", "side", "value").agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "node", "side").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("n_ln_n"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("n_ln_n") / (F.col("pages") * F.ln("pages"))).otherwise(1.0)
    return sums.groupBy("host", "node").agg(
        F.max("pages").alias("pages"),
        F.max(F.when(F.col("side") == 0, entropy)).alias("presentation"),
        F.max(F.when(F.col("side") == 1, entropy)).alias("content"),
    )


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: id, url, text (main text, empty if there is none).

    White space inside a block is one space; blocks follow in page order, an empty
    line between them. Null pages have no text. Pages without a host, or of hosts with fewer
    than ten different pages, go by what they declare only. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host"))
    low = (F.col("pages") >= LEAST_PAGES) & (F.greatest("presentation", "content") < LEAST_ENTROPY)
    removed = settled(node_importance(rows.where("host != ''")).where(low).groupBy("host").agg(F.collect_list("node").alias("removed")))
    removed = broadcast_if_small(removed, F.octet_length("host") + 8 * F.size("removed") + 64)

    @F.pandas_udf("string")
    def text(html: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([page_text(h, frozenset(() if r is None else r.tolist())) for h, r in zip(html, removed)], dtype=object)

    return rows.join(removed, "host", "left").select(F.col("id").alias(id_col), F.col("url").alias(url_col), text("html", "removed").alias("text"))
