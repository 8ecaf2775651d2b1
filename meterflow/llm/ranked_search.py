"""Ranked lexical search: the best documents for each item of a query set.

Every document is reduced once to a vector: the terms it shares with the items,
each with its count. Terms are ordered by how many documents hold them, so
vectors that agree on their common terms begin alike, and a distributed sort
brings them together. Over each sorted stretch a task builds a prefix tree whose
nodes know the highest count of every term and the smallest length factor below
them. No document of a subtree can score more than those two allow, so an item's
depth-first search leaves out every subtree that can't reach its ten best so far.
Documents are scored in integers, in runs of neighbours.

The items are taken in blocks of a bounded number of terms, each against all
documents. Every task returns at most ``top`` documents an item, which are
ranked once more together.

A document's score sums, over an item's distinct terms, the term's weight times
``10**9 * tf div (1000 * tf + 8 * m)``; ``m`` grows with the document's length.

Defined results: a text that is null or has no term is never found, and an item
without one finds nothing; rows of ``docs`` that repeat are ranked as often as
they occur; rows of ``items`` that repeat are answered once, different texts
under one item_id each have their own ranking; documents without an id rank last
among equals; other columns are never read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import scratch_path

#: Terms of the items that are searched together, about.
BLOCK_TERMS = 20_000
#: Documents of one tree, and of one run at its leaves.
TREE_DOCUMENTS, LEAF_DOCUMENTS = 16_384, 64
NO_ID = 2**63 - 1
# Bytes that are no part of a term become spaces, A-Z becomes lower case; bytes above 127 belong to terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(TERM_BYTES).split()


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's length in terms, and its terms among ``numbers`` with
    their counts, as packed integers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                lengths, terms, counts = [], [], []
                for text in batch.column("text"):
                    words = terms_of(text.as_py())
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    lengths.append(len(words))
                    terms.append(np.fromiter(found.keys(), "<i4", len(found)).tobytes())
                    counts.append(np.fromiter(found.values(), "<i4", len(found)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                    ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, terms binary, counts binary")


def _document_counts(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=n_terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(held[term], pa.int64())], ["term", "n"])

    held = np.zeros(n_terms, np.int64)
    for row in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        held[row["term"]] = row["n"]
    return held


def _in_tree_order(vectors: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Vectors with their terms by falling frequency, sorted over the cluster.
    The terms are written so that their bytes sort as the numbers do."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, counts = [], []
            for terms, tf in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                rank = ranks[np.frombuffer(terms, "<i4")]
                by_rank = np.argsort(rank)
                paths.append(rank[by_rank].astype(">u4").tobytes())
                counts.append(np.frombuffer(tf, "<i4")[by_rank].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("m"), pa.array(paths, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "m", "path", "counts"])

    ordered = vectors.mapInArrow(order, "doc_id long, m long, path binary, counts binary")
    parts = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return ordered.repartitionByRange(parts, "path", "doc_id").sortWithinPartitions("path", "doc_id")


def _term_score(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 10**9 * tf // (1000 * tf + 8 * m)


class DocumentTree:
    """Prefix tree over documents sorted by their terms.

    A node is a stretch of neighbours that agree on their first terms; small
    neighbouring stretches share a leaf. ``limits[node, term]`` is the most that
    the term can score in the node: that of its highest count there with the
    smallest length factor.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, paths: list[bytes], counts: list[bytes], n_terms: int):
        sizes = np.array([len(p) // 4 for p in paths], np.int64)
        self.doc_ids, self.starts = doc_ids, np.concatenate([[0], np.cumsum(sizes)])
        self.terms = np.frombuffer(b"".join(paths), ">u4").astype(np.int64)
        self.tf = np.frombuffer(b"".join(counts), "<i4").astype(np.int64)
        self.m, self.sizes = m, sizes
        self.scores = _term_score(self.tf, np.repeat(m, sizes))
        self.spans: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow()
        self._set_limits(n_terms)

    def _grow(self) -> None:
        todo = [(0, len(self.sizes), 0, None)]
        while todo:
            first, end, depth, parent = todo.pop()
            node = len(self.spans)
            self.spans.append((first, end))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            # Documents that end here come first; the rest part by their next term.
            while end - first > LEAF_DOCUMENTS:
                has_next = self.sizes[first:end] > depth
                at = np.minimum(self.starts[first:end] + depth, len(self.terms) - 1)
                following = np.where(has_next, self.terms[at], -1)
                cuts = np.flatnonzero(np.diff(following)) + 1
                if len(cuts):
                    todo += self._stretches(first, end, cuts, depth, node)
                    break
                if following[0] < 0:
                    break  # equal vectors: one leaf, whatever their number
                depth += 1

    def _stretches(self, first: int, end: int, cuts: np.ndarray, depth: int, parent: int) -> list[tuple]:
        """Child stretches of ``first:end``; runs of small ones are joined."""
        out, start, before = [], first, first
        for cut in [*(cuts + first).tolist(), end]:
            if cut - start > LEAF_DOCUMENTS and before > start:
                out.append((start, before, depth, parent))
                start = before
            if cut - start > LEAF_DOCUMENTS:
                out.append((start, cut, depth + 1, parent))
                start = cut
            before = cut
        if start < end:
            out.append((start, end, depth, parent))
        return out

    def _set_limits(self, n_terms: int) -> None:
        most = np.zeros((len(self.spans), n_terms), np.int32)
        least = np.empty(len(self.spans), np.int64)
        for node in reversed(range(len(self.spans))):  # children come after their parent
            if self.children[node]:
                most[node] = most[self.children[node]].max(0)
                least[node] = least[self.children[node]].min()
            else:
                first, end = self.spans[node]
                entries = slice(self.starts[first], self.starts[end])
                np.maximum.at(most[node], self.terms[entries], self.tf[entries])
                least[node] = self.m[first:end].min()
        self.limits = np.empty_like(most)
        for node, tf in enumerate(most):
            self.limits[node] = _term_score(tf.astype(np.int64), least[node])

    def search(self, terms: np.ndarray, weights: np.ndarray, by_term: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """``best`` (score, doc_id) with this tree's documents, the highest
        ``top``. ``by_term`` holds the weights at their terms, else zeros."""
        bounds = self.limits[:, terms].astype(np.int64) @ weights
        todo = [0]
        while todo:
            node = todo.pop()
            floor = best[-1][0] if len(best) == top else 1
            if bounds[node] < floor:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, end = self.spans[node]
            entries = slice(self.starts[first], self.starts[end])
            scores = np.add.reduceat(by_term[self.terms[entries]] * self.scores[entries], self.starts[first:end] - self.starts[first])
            found = np.flatnonzero(scores >= floor)
            if len(found):
                if len(found) > top:
                    found = found[np.lexsort((self.doc_ids[first:end][found], -scores[found]))[:top]]
                best = sorted([*best, *zip(scores[found].tolist(), self.doc_ids[first:end][found].tolist())], key=lambda x: (-x[0], x[1]))[:top]
        return best


def _search_block(docs: DataFrame, items: list[tuple[int, int | None, list[bytes]]], top: int) -> DataFrame:
    """The best documents of each task for every item (number, item_id, terms)."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, _, terms in items for t in terms}))}
    path = scratch_path(spark, "term_vectors")
    _vectors(docs, numbers).write.parquet(path)
    vectors = spark.read.parquet(path)
    held = _document_counts(vectors, len(numbers))
    total = vectors.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["documents"], total["terms"] or 1
    ranks = np.empty(len(held), np.int64)
    ranks[np.argsort(-held, kind="stable")] = np.arange(len(held))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held]
    queries = []
    for number, item_id, terms in items:
        wanted = [numbers[t] for t in set(terms)]
        queries.append((number, item_id, ranks[wanted], np.array([weight[t] for t in wanted], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        by_term = np.zeros(len(held), np.int64)
        for ids, m, paths, counts in _chunks(batches):
            tree = DocumentTree(ids, m, paths, counts, len(held))
            for i, (_, _, terms, weights) in enumerate(queries):
                by_term[terms] = weights
                best[i] = tree.search(terms, weights, by_term, best[i], top)
                by_term[terms] = 0
        rows = [(q[0], q[1], None if doc_id == NO_ID else doc_id, score) for q, found in zip(queries, best) for score, doc_id in found]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "item_id", "doc_id", "score"])

    m = F.lit(10) + F.expr(f"cast(cast(90 as decimal(38,0)) * n * {n_docs} div {n_terms} as long)")
    found = _in_tree_order(vectors.where("length(terms) > 0").withColumn("m", m), ranks)
    return found.mapInArrow(search, "item long, item_id long, doc_id long, score long")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Neighbouring documents, as many as make one tree."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple:
        table = pa.Table.from_batches(held)
        ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
        return ids, table.column("m").to_numpy(), table.column("path").to_pylist(), table.column("counts").to_pylist()

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TREE_DOCUMENTS:
            yield joined()
            held.clear()
    if sum(b.num_rows for b in held):
        yield joined()


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores above 0 for
    each item (item_id, text): item_id, rank from 1, doc_id, score. Equal scores
    rank by doc_id."""
    spark = docs.sparkSession
    queries = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 6 / block_terms))
    out, number = spark.createDataFrame([], "item long, item_id long, doc_id long, score long"), 0
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = [(number + i, r["item_id"], terms_of(bytes(r["text"]))) for i, r in enumerate(rows)]
        found = [f for f in found if f[2]]
        number += len(rows)
        if found:
            out = out.unionByName(_search_block(docs, found, top))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
