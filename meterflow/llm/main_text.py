"""The main text of web pages, found by what the pages of a host have in common.

A host's pages come from one template. Their region trees (see ``page_tree``) are
aligned by simple tree matching and merged into one wrapper for the host, which
tells for each region how much text it holds and whether that text changes from
page to page. The changing region with the running text is the article; regions
that stay the same, or that frame an article by their kind or name, are not.
Every page is then aligned with its host's wrapper to find its own article.

Each task merges the pages it reads before anything is shuffled, so a host with a
third of all pages costs one small wrapper a task, and wrappers are merged in two
steps. All pages take part. Pages meet their wrapper in a plain join, which Spark
broadcasts when the wrappers are few and splits where a host is very large.

Text is whatever is left of the article without its scripts, styles, forms,
menus and comments, one line per block (paragraph, heading, list item, cell),
character references decoded, white space as single spaces.

Defined results: null or empty html gives an empty text; plain text without
markup is its own article; pages without a host in their url, and hosts with few
pages, are judged by their own structure; rows that repeat are treated alike;
other columns are never read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.page_tree import Region, align, fold_runs, merge, parse
from meterflow.session import scratch_path

#: Hosts whose wrappers a task holds before it passes them on, and regions kept of a wrapper.
HELD_HOSTS, WRAPPER_REGIONS = 2000, 400
#: Wrappers of one host are merged in this many parts first.
MERGE_PARTS = 64
#: From this many pages on, text that stays the same is the template's.
TEMPLATE_PAGES = 5
ARTICLES = ("article", "main")


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, or null."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def _pruned(wrapper: Region) -> Region:
    """A wrapper without its rarest regions when there are very many. Pages that
    have them are judged by the region around."""
    every, todo = [], [wrapper]
    while todo:
        node = todo.pop()
        every.append(node)
        todo += node.children
    if len(every) > WRAPPER_REGIONS:
        least = sorted((n.pages for n in every), reverse=True)[WRAPPER_REGIONS // 2]
        for node in every:
            node.children = [c for c in node.children if c.pages > least]
    return wrapper


class _Wrappers:
    """Wrappers of several hosts on their way to the next merge."""

    def __init__(self) -> None:
        self.by_host: dict[str, Region] = {}

    def add(self, host: str, tree: Region) -> None:
        known = self.by_host.get(host)
        self.by_host[host] = tree if known is None else _pruned(merge(known, tree))

    def take(self) -> pa.RecordBatch:
        hosts, trees = list(self.by_host), [json.dumps(t.to_list()) for t in self.by_host.values()]
        self.by_host = {}
        return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(trees, pa.string())], ["host", "wrapper"])


def _merged(rows: DataFrame, column: str, read) -> DataFrame:
    """One wrapper per host and task from the trees that ``read`` makes of
    ``column``."""

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Wrappers()
        for batch in batches:
            for host, value in zip(batch.column("host"), batch.column(column)):
                held.add(host.as_py(), read(value.as_py()))
                if len(held.by_host) >= HELD_HOSTS:
                    yield held.take()
        yield held.take()

    return rows.select("host", column).mapInArrow(merge_all, "host string, wrapper string")


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host in ``pages`` (host, html): host, wrapper."""
    spark, path = pages.sparkSession, scratch_path(pages.sparkSession, "wrappers")
    known = pages.where("host is not null and html != ''")
    parts = _merged(known, "html", lambda html: fold_runs(parse(html)[0]))
    stored = lambda text: Region.from_list(json.loads(text))
    parts = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS)))
    parts = _merged(parts.repartition("host", "part").sortWithinPartitions("host"), "wrapper", stored)
    _merged(parts.repartition("host").sortWithinPartitions("host"), "wrapper", stored).write.parquet(path)
    return spark.read.parquet(path)


def _is_template(node: Region) -> bool:
    """Whether nine of ten pages say the same here."""
    return node.pages >= TEMPLATE_PAGES and node.same >= 0.8 * node.pages


def _running_text(root: Region) -> dict[int, int]:
    """Characters outside links, frames and fixed text, by region with all it holds."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [] if node.framing else node.children
    held: dict[int, int] = {}
    for node in reversed(order):
        own = 0 if node.framing or _is_template(node) else max(0, node.chars - node.linked)
        held[id(node)] = own + sum(held.get(id(c), 0) for c in node.children)
    return held


def _only_article(root: Region) -> Region | None:
    """The one article below ``root``, if there is just one."""
    found, todo = [], list(root.children)
    while todo:
        node = todo.pop()
        if node.tag in ARTICLES and not node.framing:
            found.append(node)
        elif not node.framing:
            todo += node.children
    return found[0] if len(found) == 1 else None


def find_article(root: Region) -> Region:
    """The region whose text is the article: the only one marked as such, else
    the smallest that has most of the running text together with its heading."""
    node = root
    while article := _only_article(node):
        node = article
    if node is not root:
        return node
    held = _running_text(root)
    while node.children and not node.headings:
        largest = max(node.children, key=lambda c: held.get(id(c), 0))
        if held.get(id(largest), 0) <= 0.6 * held[id(node)]:
            break
        node = largest
    return node


def article_regions(root: Region) -> tuple[Region, set[int]]:
    """The article of a tree and all its regions that belong to the text."""
    article = find_article(root)
    kept, todo = set(), [article]
    while todo:
        node = todo.pop()
        kept.add(id(node))
        for child in node.children:
            frames = child.framing and not (child.tag == "header" and child.headings)
            fixed = child.chars and _is_template(child) and 3 * child.chars < article.chars
            if not frames and not fixed and 2 * child.linked <= child.chars:
                todo.append(child)
    return article, kept


@lru_cache(maxsize=1000)
def _known_wrapper(text: str) -> tuple[Region, Region, set[int]]:
    wrapper = Region.from_list(json.loads(text))
    return wrapper, *article_regions(wrapper)


def main_text(html: str | None, wrapper: str | None = None) -> str:
    """The text of a page's article, by the host's wrapper where there is one."""
    if not html:
        return ""
    root, blocks = parse(html)
    kept = None
    if wrapper:
        known, article, belongs = _known_wrapper(wrapper)
        pairs = align(fold_runs(root), known)
        if any(theirs is article for _, theirs in pairs):
            kept = {id(mine) for mine, theirs in pairs if id(theirs) in belongs}
            aligned = {id(mine) for mine, _ in pairs}
            todo = [mine for mine, _ in pairs if id(mine) in kept]
            while todo:  # regions that the wrapper lacks go with the one around them
                for child in todo.pop().children:
                    if id(child) not in aligned and not child.framing:
                        kept.add(id(child))
                        todo.append(child)
    if kept is None:
        kept = article_regions(root)[1]
    lines = []
    for region, text in blocks:
        while region.joined:
            region = region.joined
        if id(region) in kept:
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of every page (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host_of(F.col("url")).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                texts = [main_text(html.as_py(), wrapper.as_py()) for html, wrapper in zip(batch.column("html"), batch.column("wrapper"))]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    met = rows.join(learn_wrappers(rows), "host", "left").select("page_id", "url", "html", "wrapper")
    return met.mapInArrow(extract, "page_id long, url string, text string")
