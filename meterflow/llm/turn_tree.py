"""Prefix tree of conversations: which openings they share, and what storing or
encoding each shared opening only once would save.

Distinct turns (role and text) are numbered, so a conversation becomes a sequence
of numbers. The sequences are sorted over the cluster, which puts all that begin
alike next to each other. Each stretch of the order becomes a ternary search
tree, filled from the median outwards so that it stays balanced. A pass from its
last node to its first adds up members, leaves and savings.

Only nodes on a stretch's first and last sequence can go on in a neighbouring
stretch. These few, a path at each end, are merged in order by a single pass that
holds one path at a time. A sequence that very many conversations share spreads
over stretches like any other.

Defined results: turns are ordered by ``turn`` (null first), then role and text,
so repeated rows are turns of their own; a null role or text is empty; turns
without a conv_id belong to no conversation and are left out; an empty table has
no tree; other columns are never read. A conversation has to fit into a task at a
few hundred bytes a turn; its texts don't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import scratch_path

#: Conversations and turns of one search tree, about.
TREE_CONVERSATIONS, TREE_TURNS = 10_000, 200_000
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
PART_SCHEMA = ("shard long, place long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, size long, ends string")
MERGED_SCHEMA = "key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``ids`` (the numbers of its turns in
    order; equal turns have equal numbers) and ``sizes`` (their texts' bytes)."""
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "turns")
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256))
    said.select("conv_id", place.alias("place"), digest.alias("digest"), F.octet_length("text").cast("long").alias("size")).write.parquet(f"{path}/turns")
    said = spark.read.parquet(f"{path}/turns")
    said.select("digest").distinct().withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{path}/numbers")
    numbered = said.join(spark.read.parquet(f"{path}/numbers"), "digest")
    whole = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "id", "size"))).alias("t"))
    return whole.select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes"))


class TurnTree:
    """Ternary search tree over the turn sequences of one stretch. Nodes are
    numbered as they are made, so every node comes after its parent."""

    def __init__(self) -> None:
        self.codes, self.low, self.same, self.high = [0], [0], [0], [0]
        self.parents, self.depths, self.sizes = [-1], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [()]

    def _child(self, parent: int, code: int, size: int) -> int:
        """The node of turn ``code`` after ``parent``; made if it is new."""
        links, at = self.same, parent
        while links[at]:
            at = links[at]
            if code == self.codes[at]:
                return at
            links = self.low if code < self.codes[at] else self.high
        node = links[at] = len(self.codes)
        for column, value in ((self.codes, code), (self.low, 0), (self.same, 0), (self.high, 0), (self.parents, parent),
                              (self.depths, self.depths[parent] + 1), (self.sizes, size), (self.members, 0), (self.smallest, None), (self.ends, ())):
            column.append(value)
        return node

    def add(self, ids: list[int], sizes: list[int], convs: list[int]) -> None:
        """A sequence with the conversations (ascending) that consist of it."""
        path = [0]
        for code, size in zip(ids, sizes):
            path.append(self._child(path[-1], code, size))
        for node in path:
            self.members[node] += len(convs)
            self.smallest[node] = convs[0] if self.smallest[node] is None else min(convs[0], self.smallest[node])
        self.ends[path[-1]] = convs

    def path(self, ids: list[int]) -> list[int]:
        nodes = [0]
        for code in ids:
            nodes.append(self._child(nodes[-1], code, 0))
        return nodes

    def totals(self, open_nodes: set[int]) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and savings of every node. What may go on in another
        stretch (``open_nodes``) isn't counted for its parent yet."""
        n = len(self.codes)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for node in range(n - 1, 0, -1):
            if node in open_nodes:
                continue
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.sizes[node]
            parent = self.parents[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        return children, leaves, saved


def _joined(convs) -> str:
    return ",".join(map(str, convs))


def _from_the_median(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    todo = [(0, n)]
    while todo:
        first, end = todo.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            todo += [(middle + 1, end), (first, middle)]


def _parts(sequences: list[tuple[list[int], list[int], list[int]]], shard: int) -> list[tuple]:
    """Rows of one stretch: finished nodes, and open ones (with their place) on
    its first and last sequence."""
    tree = TurnTree()
    for i in _from_the_median(len(sequences)):
        tree.add(*sequences[i])
    keys: dict[int, bytes] = {0: b""}
    for ids in (sequences[0][0], sequences[-1][0]):
        for node in tree.path(ids)[1:]:
            if node not in keys:
                keys[node] = hashlib.sha256(keys[tree.parents[node]] + tree.codes[node].to_bytes(8, "little")).digest()
    children, leaves, saved = tree.totals(keys.keys())
    places = {node: i for i, node in enumerate(keys)}
    rows = []
    for node, parent in enumerate(tree.parents):
        ends, is_open = _joined(tree.ends[node]), node in keys
        rows.append((
            shard, places.get(node), keys.get(node), keys.get(parent), tree.smallest[node], tree.depths[node],
            None if parent in keys or is_open else tree.smallest[parent], tree.members[node], children[node], leaves[node], saved[node],
            None if is_open else hashlib.sha256(ends.encode()).hexdigest(), tree.sizes[node], ends if is_open else None))
    return rows


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search trees over stretches of sorted sequences."""
    shard, sequences, convs, turns = TaskContext.get().partitionId() << 33, [], 0, 0
    for whole in batches:
        for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
            for conv_id, ids, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "sizes"))):
                if convs >= TREE_CONVERSATIONS or turns >= TREE_TURNS:
                    yield _batch(_parts(sequences, shard), PART_SCHEMA)
                    shard, sequences, convs, turns = shard + 1, [], 0, 0
                if sequences and sequences[-1][0] == ids:
                    sequences[-1][2].append(conv_id)
                else:
                    sequences.append((ids, sizes, [conv_id]))
                    turns += len(ids)
                convs += 1
    if sequences:
        yield _batch(_parts(sequences, shard), PART_SCHEMA)


@dataclass
class _Open:
    """A node that may go on in the next stretch."""

    row: dict
    digest: object = field(default_factory=hashlib.sha256)
    ended: bool = False

    def add(self, row: dict) -> None:
        """The same node's part in a later stretch (or, at first, this one)."""
        if row is not self.row:
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                self.row[column] += row[column]
            self.row["conv_id"] = min(self.row["conv_id"], row["conv_id"])
        if row["ends"]:
            self.digest.update((b"," if self.ended else b"") + row["ends"].encode())
            self.ended = True

    def close(self, parent: "_Open | None") -> tuple:
        r = self.row
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
        if parent:
            parent.row["n_children"] += 1
            parent.row["n_leaves"] += r["n_leaves"]
            parent.row["saved_tokens"] += r["saved_tokens"]
        return (r["key"], r["parent_key"], r["conv_id"], r["depth"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], self.digest.hexdigest())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open nodes of all stretches, in order, as finished ones. Only the path
    to the latest node is held."""
    path: list[_Open] = []

    def close(depth: int) -> list[tuple]:
        done = []
        while len(path) > depth:
            node = path.pop()
            done.append(node.close(path[-1] if path else None))
        return done

    for whole in batches:
        for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
            done = []
            for row in batch.to_pylist():
                depth = row["depth"]
                if len(path) <= depth or path[depth].row["key"] != row["key"]:
                    done += close(depth)
                    path.append(_Open(row))
                path[depth].add(row)
            yield _batch(done, MERGED_SCHEMA)
    yield _batch(close(0), MERGED_SCHEMA)


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """The prefix tree of turn sequences (see :func:`turn_sequences`), a row per
    distinct opening: conv_id (its smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (bytes of repeated turns in its
    subtree) and ends_sha256 (digest of the members that end there)."""
    spark, path = sequences.sparkSession, scratch_path(sequences.sparkSession, "turn_tree")
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = sequences.select("conv_id", "ids", "sizes").repartitionByRange(parts, "ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    ordered.mapInArrow(_grow, PART_SCHEMA).write.parquet(f"{path}/parts")
    nodes = spark.read.parquet(f"{path}/parts")
    open_parts = nodes.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
    open_parts.mapInArrow(_merge, MERGED_SCHEMA).write.parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    every = nodes.where("place is null").drop("shard", "place", "size", "ends").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    return every.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(*NODE_COLUMNS)


def conversation_tree(turns: DataFrame) -> DataFrame:
    """The prefix tree of the conversations in ``turns`` (conv_id, turn, role, text)."""
    return prefix_nodes(turn_sequences(turns))
