"""Exact Jaccard join of documents by their word n-grams.

A document is the set of hashes of its distinct n-grams; documents with equal
sets are one set from the start. The join finds which sets link (Jaccard
similarity of at least ``percent``) and groups documents by links.

*Index lists.* The hash range is cut into as many positions as two linked sets
of a size class can differ in elements, and a few more. Two linked sets then
hold exactly the same elements at one position at least. Lists are kept by
(size class, position, elements there), so a set meets only sets of fitting size
and position; all other blocks of the index are skipped. A passage that many
documents share fills a whole position only where little else is, so it does not
make long lists, as lists of single n-grams would. Sets with too many empty
positions are listed by their smallest hashes too, as many as linked sets need.

*Derived answers.* In every list the set that occurs in most lists is the hub,
and the others are first compared with it alone. A set that links to the hub
takes over the hub's group. Sets that are in one group by then are not compared,
nor are two sets whose overlaps with their common hub, or whose parity sketches,
rule out a link. Only what is left in a list is compared element by element.

Nothing is capped: every link between different sets is found directly or
through sets that link.

Defined results: A-Z equal a-z; a text with fewer words than an n-gram is one
element; a null or empty text has an empty set and no links; rows that repeat are
in one group; a null doc_id never names a group that has other ids; other columns
are never read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import row_key
from meterflow.session import release_shuffles, scratch_path

#: Texts are hashed together up to this size.
BYTES_AT_ONCE = 1 << 20
KNOWN_SETS = 500_000
#: 64-bit words of a set's parity sketch.
PARITY_WORDS = 8


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


#: A value for every byte, the same for A-Z and a-z; none for the bytes between words.
_LETTERS = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8) + np.uint64(1))
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
_BETWEEN_WORDS = re.compile(rb"[ \t-\r]")
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(2)
def _powers(factor: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, factor, np.uint64))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    starts, hashes, at = [], [], 0
    while at < len(text):
        gap = _BETWEEN_WORDS.search(text, at + BYTES_AT_ONCE)
        end = gap.start() if gap else len(text)
        letters = _LETTERS[np.frombuffer(text, np.uint8, end - at, at)]
        inside = letters != 0
        first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(first):
            bits = max(21, len(letters).bit_length())
            letters *= _powers(_FACTOR, bits)[: len(letters)]
            hashes.append(mix(np.add.reduceat(letters, first) * _powers(pow(_FACTOR, -1, 1 << 64), bits)[first]))
            starts.append(first + at)
        at = end
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out) + hashes[i : len(hashes) - n + 1 + i]
    return mix(out)


def shingles(texts: list[str | None], n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    starts, hashes = word_hashes(b" ".join(coded))
    ends = np.searchsorted(starts, np.cumsum([len(c) + 1 for c in coded])).tolist()
    windows, found = _windows(hashes, n) if len(hashes) >= n else None, []
    for start, end in zip([0, *ends], ends):
        own = np.sort(windows[start : end - n + 1] if end - start >= n else _windows(hashes[start:end], end - start)) if end > start else hashes[:0]
        found.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return found


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of about ``BYTES_AT_ONCE`` of text;
    a longer text is a block of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).tolist()
        first, held = 0, 0
        for i, size in enumerate(sizes):
            if i > first and held + size > BYTES_AT_ONCE:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)


def parity(elements: np.ndarray) -> np.ndarray:
    """A bit for every bucket of hashes: whether the set has an odd number there."""
    odd = np.bincount((elements & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """Names sets that are not empty; as signed 64-bit numbers."""
    if not sets:
        return np.zeros(0, np.int64)
    sizes = np.array([len(x) for x in sets])
    sums = np.add.reduceat(mix(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D)), np.cumsum(sizes) - sizes)
    return mix(mix(sums + sizes.astype(np.uint64))).view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Sets link when 100 * common elements >= percent * elements of either."""

    words: int
    percent: int
    _tops: list[int] = field(default_factory=lambda: [2], compare=False)

    def size_class(self, size: int) -> int:
        """Sizes of linked sets are in the same class or in adjacent ones."""
        while self._tops[-1] <= size:
            self._tops.append(-(-self._tops[-1] * 100 // self.percent))
        return int(np.searchsorted(self._tops, size, side="right"))

    def positions(self, number: int) -> tuple[int, int]:
        """Positions of the class, and how many of them may be empty."""
        largest = self._tops[number] - 1
        both = largest + largest * 100 // self.percent
        differ = (100 - self.percent) * both // (100 + self.percent)
        spare = 1 + differ // 20 if differ else 0
        return differ + 1 + spare, spare

    def list_keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The index lists that sets, none of them empty, are in: key, and
        which of the sets."""
        sizes, elements, keys, owners = np.array([len(x) for x in sets]), np.concatenate(sets), [], []
        own = np.array([self.size_class(n) for n in sizes.tolist()])
        positions = np.array([self.positions(k) for k in range(own.max() + 1)])
        owner = np.repeat(np.arange(len(sets)), sizes)
        for number, wanted in ((own - 1, own > 0), (own, own >= 0)):
            count, spare = positions[np.maximum(number, 0)].T
            classes = number.astype(np.uint64)
            position = (elements >> np.uint64(32)) * count.astype(np.uint64)[owner] >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], (position[1:] != position[:-1]) | (owner[1:] != owner[:-1])]))
            content = np.add.reduceat(mix(elements + classes[owner]), first)
            of = owner[first]
            listed = wanted[of]
            keys.append(mix(content ^ mix(position[first] + (classes << np.uint64(32))[of]))[listed])
            owners.append(of[listed])
            for i in np.flatnonzero(wanted & (count - np.bincount(of, minlength=len(sets)) > spare)).tolist():
                few = len(sets[i]) - -(-self.percent * len(sets[i]) // 100) + 1
                keys.append(mix(sets[i][:few] + classes[i]))
                owners.append(np.full(few, i))
        return np.concatenate(keys).view(np.int64), np.concatenate(owners)

    def may_link(self, x: str, y: str) -> Column:
        """Whether two sets of a list, both compared with its hub, can link."""
        col = lambda side, name: F.col(f"{side}.{name}")
        size = col(x, "size") + col(y, "size")
        # They share at most what both share with the hub and what both have beside it,
        most = F.least(col(x, "common"), col(y, "common")) + F.least(
            col(x, "size") - col(x, "common"), col(y, "size") - col(y, "common"))
        # and differ in at least as many elements as their parities differ in bits.
        differ = sum(F.bit_count(col(x, f"parity{i}").bitwiseXOR(col(y, f"parity{i}"))) for i in range(PARITY_WORDS))
        return self.links(most, size, 0) & (2 * self.percent * size <= (100 + self.percent) * (size - differ))

    def links(self, common: Column | int, a: Column | int, b: Column | int) -> Column | bool:
        return (100 + self.percent) * common >= self.percent * (a + b)


def _sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """doc_id, row, set and size of every document; no set if it is empty."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            found = shingles(batch.column("text").to_pylist(), rule.words)
            names = iter(set_ids([x for x in found if len(x)]).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([next(names) if len(x) else None for x in found], pa.int64()),
                 pa.array([len(x) for x in found], pa.int64())], ["doc_id", "row", "set", "size"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
    return rows.mapInArrow(name, "doc_id long, row long, set long, size long")


def _lists(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Index lists that hold more than one set: key, set."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_blocks(batches):
            sets = [x for x in shingles(batch.column("text").to_pylist(), rule.words) if len(x)]
            new = {}
            for name, elements in zip(set_ids(sets).tolist(), sets):
                if name not in seen:
                    new[name] = elements
            if len(seen) < KNOWN_SETS:  # copies in one task are listed once
                seen.update(new)
            if new:
                keys, owners = rule.list_keys(list(new.values()))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.array(list(new), np.int64)[owners])], ["key", "set"])

    listed = docs.select("text").mapInArrow(index, "key long, set long")
    shared = listed.repartition("key").selectExpr(
        "key", "set", "min(set) over (partition by key) low", "max(set) over (partition by key) high")
    return shared.where("low != high").select("key", "set").distinct()


def _compare(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of both sets and of what they share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                sizes.append((len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))))
            columns = np.array(sizes, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *map(pa.array, columns)], ["a", "b", "size_a", "size_b", "common"])

    x = elements.select(F.col("set").alias("a"), F.col("elements").alias("x"))
    y = elements.select(F.col("set").alias("b"), F.col("elements").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(count, "a long, b long, size_a long, size_b long, common long")


def _listed_elements(docs: DataFrame, sets: DataFrame, lists: DataFrame, rule: Similarity) -> DataFrame:
    """Elements, size and parity sketch of every set in ``lists``, from one
    document that has it."""
    words = [f"parity{i}" for i in range(PARITY_WORDS)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            sets = shingles(batch.column("text").to_pylist(), rule.words)
            parities = np.array([parity(x) for x in sets], np.int64).reshape(-1, PARITY_WORDS).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("set"), pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([len(x) for x in sets], pa.int64()),
                 *(pa.array(np.ascontiguousarray(p)) for p in parities)], ["set", "elements", "size", *words])

    lowest = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "row")
    holders = sets.join(lists.select("set").distinct(), "set").groupBy("set").agg(F.min(lowest).alias("h")).select("set", "h.*")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), row_key().alias("row"), "text")
    return texts.join(holders, ["id", "row"]).select("set", "text").mapInArrow(read, ", ".join(["set long, elements binary, size long", *(f"{w} long" for w in words)])).dropDuplicates(["set"])


def _set_groups(docs: DataFrame, sets: DataFrame, rule: Similarity) -> tuple[DataFrame, DataFrame]:
    """Groups of sets (node, component) from links to hubs, and which of those
    groups, or sets without one, further links join (node, component)."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "similar_sets")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    lists = stored(_lists(docs, rule), "lists")
    elements = stored(_listed_elements(docs, sets, lists, rule), "elements")
    occurs = lists.groupBy("set").agg(F.count("*").alias("n"))
    hubs = lists.join(occurs, "set").groupBy("key").agg(F.max(F.struct("n", "set")).alias("hub")).select("key", F.col("hub.set").alias("b"))
    pairs = lists.join(hubs, "key").where("set != b").select(F.col("set").alias("a"), "b").distinct()
    compared = stored(_compare(pairs, elements), "compared")
    linked = compared.where(rule.links(F.col("common"), F.col("size_a"), F.col("size_b"))).select("a", "b")

    groups = connected_components(linked)
    grouped = lists.join(groups, lists["set"] == groups["node"], "left").select("key", "set", F.coalesce("component", "set").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    to_hub = compared.select(F.col("a").alias("set"), "b", "common")
    rest = grouped.join(mixed, "key").join(hubs, "key").where("set != b").join(to_hub, ["set", "b"])
    rest = stored(rest.join(elements.drop("elements"), "set").drop("b"), "open")
    x, y = rest.alias("x"), rest.alias("y")
    unsure = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") < F.col("y.group")) & rule.may_link("x", "y"))
    unsure = unsure.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    late = _compare(unsure, elements).where(rule.links(F.col("common"), F.col("size_a"), F.col("size_b")))
    for end in ("a", "b"):
        late = late.join(groups.withColumnsRenamed({"node": end, "component": "group"}), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
    return groups, connected_components(late)


def _placed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: doc_id, row, size, group (one of the sets that links reach,
    the same for all of them; null if the document has no words)."""
    rule, spark = Similarity(words, percent), docs.sparkSession
    release_shuffles(spark)
    path = scratch_path(spark, "document_sets")
    _sets(docs, rule).write.parquet(path)
    sets = spark.read.parquet(path)
    placed = sets.withColumnRenamed("set", "group")
    for groups in _set_groups(docs, sets.where("set is not null"), rule):
        placed = placed.join(groups, placed["group"] == groups["node"], "left").select("doc_id", "row", "size", F.coalesce("component", "group").alias("group"))
    return placed


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, row (hash of its text), n_shingles, component_id
    (the smallest doc_id that links reach, its own included)."""
    placed = _placed(docs, words, percent)
    least = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "group", "left").select(
        "doc_id", "row", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the
    smallest doc_id. Documents without words have no copies and stay. Ids don't
    make a group: different texts stay if they share an id or have none."""
    path = scratch_path(docs.sparkSession, "kept_documents")
    found = _placed(docs, words, percent)
    first = found.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("d")).select("d.*")
    first.unionByName(found.where("group is null").select("doc_id", "row")).write.parquet(path)
    kept = docs.sparkSession.read.parquet(path).distinct().select(F.col("doc_id").alias("_id"), F.col("row").alias("_row"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_d"), F.col("doc_id").alias("_id"), row_key().alias("_row"))
    rows = rows.alias("r").join(kept.alias("k"), F.expr("r._row = k._row and r._id <=> k._id"), "left_semi").dropDuplicates(["_id", "_row"])
    return rows.select(*[F.col(f"_d.`{c}`") for c in docs.columns])
