"""The trie of conversations' common beginnings.

A node is a distinct sequence of first turns, known by a 128-bit digest: the
exclusive or of one hash for each turn and its place.  So Spark computes the
digests of a conversation piece by piece, however long it is, and a node's
parent has the same digest without the last turn's hash.

Totals over subtrees are summed in shards.  A shard holds stretches of
conversations; a minimal perfect hash numbers its distinct nodes, and their
values lie in flat arrays in which every node adds itself to its parent, the
deepest first.  Each node's own value counts in one shard only, that of its
smallest conversation, so partial totals of a node add up to its total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.arrays import mix
from feedlane.llm.storage import stored

#: Turns of one conversation that a shard handles together.
STRETCH = 4096
#: Rows in a shard, about.
SHARD_ROWS = 1_000_000

NODE = ["node_a", "node_b"]
ENDS_OF_NONE = hashlib.sha256(b"").hexdigest()


class PerfectHash:
    """Numbers distinct 128-bit keys from 0 without gaps.

    Each level is a table in which keys that fall on a place alone take it; the
    others go on to the next.  ``find`` compares the key that owns a number
    with the one asked for, so a key that isn't there gets -1.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, numbered = np.arange(len(first)), 0
        while len(rest):
            size = 2 * len(rest)
            place = self._place(first[rest], second[rest], len(self.levels), size)
            taken = np.bincount(place, minlength=size) == 1
            self.levels.append((taken, numbered + np.cumsum(taken) - 1))
            numbered, rest = numbered + int(taken.sum()), rest[~taken[place]]
        self.first, self.second = first, second
        number = self._number(first, second)
        self.first, self.second = np.empty_like(first), np.empty_like(second)
        self.first[number], self.second[number] = first, second

    @staticmethod
    def _place(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first + mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _number(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        number, rest = np.full(len(first), -1), np.arange(len(first))
        for level, (taken, numbers) in enumerate(self.levels):
            place = self._place(first[rest], second[rest], level, len(taken))
            hit = taken[place]
            number[rest[hit]] = numbers[place[hit]]
            rest = rest[~hit]
        return number

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        number = self._number(first, second)
        if len(self.first):
            number[(self.first[number] != first) | (self.second[number] != second)] = -1
        return number


def _running_xor(column: str, window: Window) -> F.Column:
    return F.expr(f"bit_xor({column})").over(window)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's nodes, the root included: ``conv_id, depth, node_a, node_b, up_a, up_b, size, ends``.

    ``up_a`` and ``up_b`` are the parent's digest, ``size`` the UTF-8 bytes of
    the last text, and ``ends`` tells whether the conversation has no more turns.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64(*text).alias("x"), F.xxhash64(F.lit(1), *text[::-1]).alias("y"), F.octet_length(text[1]).cast("long").alias("size"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "x", "y"]
    turns = turns.filter("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    # rows now stand in order; a long conversation lies in several partitions, each of which has a run of its turns
    turns = stored(turns.withColumn("at", F.monotonically_increasing_id()).withColumn("run", F.shiftright("at", 33)), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = turns.groupBy("conv_id", "run").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select("conv_id", "run", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"))
    rows = turns.join(runs, ["conv_id", "run"]).withColumn("depth", F.expr("at - first + before + 1"))
    rows = rows.withColumn("step_a", F.xxhash64("x", "y", "depth")).withColumn("step_b", F.xxhash64("depth", "y", "x"))
    within = Window.partitionBy("conv_id", "run").orderBy("depth")
    carried = rows.groupBy("conv_id", "run").agg(F.expr("bit_xor(step_a)").alias("run_a"), F.expr("bit_xor(step_b)").alias("run_b"))
    carried = carried.select("conv_id", "run", *(_running_xor(f"run_{k}", earlier).alias(f"carried_{k}") for k in "ab")).filter("carried_a is not null")
    rows = rows.withColumn("node_a", _running_xor("step_a", within)).withColumn("node_b", _running_xor("step_b", within)).join(carried, ["conv_id", "run"], "left")
    node = [F.col(f"node_{k}").bitwiseXOR(F.coalesce(f"carried_{k}", F.lit(0))) for k in "ab"]
    rows = rows.select("conv_id", "depth", *(n.alias(c) for n, c in zip(node, NODE, strict=True)), *(n.bitwiseXOR(F.col(f"step_{k}")).alias(f"up_{k}") for n, k in zip(node, "ab", strict=True)), "size", (F.col("depth") == F.col("turns")).alias("ends"))
    known = runs.select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(True).alias("ends")).filter("conv_id is not null"))
    zero = F.lit(0).cast("long")
    roots = known.groupBy("conv_id").agg(F.every("ends").alias("ends")).select("conv_id", *(zero.alias(c) for c in ("depth", *NODE, "up_a", "up_b", "size")), "ends")
    return stored(rows.unionByName(roots), "paths")


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids, ascending and joined by commas.

    A digest runs along a node's rows in order, so one batch of them is in memory at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            a, b, ids = (batch[c].to_numpy() for c in (*NODE, "conv_id"))
            edges = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1), len(a)]
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if begin == end:
                    continue
                node, joined = (int(a[begin]), int(b[begin])), ",".join(map(str, ids[begin:end].tolist())).encode()
                if node == current:
                    state.update(b"," + joined)
                else:
                    done += [(*current, state.hexdigest())] if state else []
                    current, state = node, hashlib.sha256(joined)
            yield table(done)
        yield table([(*current, state.hexdigest())] if state else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], [*NODE, "ends_sha256"])

    ends = paths.filter("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ends.mapInArrow(run, "node_a long, node_b long, ends_sha256 string")


def subtree_totals(shard: pa.Table) -> pa.Table:
    """Add up ``saved`` and ``leaves`` of a shard's rows over subtrees: one row per distinct node."""
    keys = [shard[c].to_numpy().view(np.uint64) for c in (*NODE, "up_a", "up_b")]
    order = np.lexsort(keys[:2])
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[0][order]) != 0) | (np.diff(keys[1][order]) != 0)
    distinct = order[new]
    slots = PerfectHash(keys[0][distinct], keys[1][distinct])
    slot, at = slots.find(*keys[:2]), slots.find(keys[0][distinct], keys[1][distinct])
    parent, depth = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
    depth[at] = shard["depth"].to_numpy()[distinct]
    # what a stretch's first nodes sum up goes to the stretch before as a whole
    first = shard["first"].to_numpy()[distinct]
    parent[at] = np.where(first, -1, slots.find(keys[2][distinct], keys[3][distinct]))
    totals = []
    for column in ("saved", "leaves"):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, slot, shard[column].to_numpy())
        totals.append(total)
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[level], total[level])
    return pa.table({"node_a": slots.first.view(np.int64), "node_b": slots.second.view(np.int64), "saved": totals[0], "leaves": totals[1]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct beginning of conversations ``(conv_id, turn, role, text)``.

    A node's members are the conversations that begin with its ``depth`` turns.
    ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node
    one turn shorter (NULL for the root, which all belong to); ``n_convs``
    counts members, ``n_children`` nodes one turn longer, and ``n_leaves`` the
    childless nodes of the subtree.  ``saved_tokens`` is what storing each node
    of the subtree once saves: the UTF-8 bytes of its last text, for all
    members but one.  ``ends_sha256`` digests the ids of members without
    further turns, ascending and joined by commas.

    Turns follow ``turn``, NULL first; equal ones stand in an arbitrary but
    fixed order.  A NULL role or text is empty, repeated rows are repeated
    turns, and rows with a NULL ``conv_id`` are left out.  ``conversations``
    may name further ``conv_id`` values that have no turns.  Without any
    conversation there are no nodes.
    """
    paths = conversation_paths(turns, conversations)
    size = [F.max(c).alias(c) for c in ("size", "up_a", "up_b")]
    nodes = stored(paths.groupBy("depth", *NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), *size), "nodes")
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"))

    # conversations that are no node's smallest add nothing: copies of others leave here
    rows = paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves"])
    rows = stored(rows.withColumn("stretch", F.expr(f"depth div {stretch}")), "values")
    below = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    later = rows.groupBy("conv_id", "stretch").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    later = later.select("conv_id", "stretch", *(F.sum(c).over(below).alias(f"later_{c}") for c in ("saved", "leaves"))).filter("later_saved is not null")
    # what lies below a stretch enters at its deepest node
    later = later.withColumn("depth", (F.col("stretch") + 1) * stretch - 1).drop("stretch")
    rows = rows.join(later, ["conv_id", "depth"], "left")
    rows = rows.select(*NODE, "up_a", "up_b", "depth", (F.col("depth") % stretch == 0).alias("first"), *((F.col(c) + F.coalesce(f"later_{c}", F.lit(0))).alias(c) for c in ("saved", "leaves")), F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(rows.count() // shard_rows + 1)).alias("shard"))
    partial = rows.groupBy("shard").applyInArrow(subtree_totals, "node_a long, node_b long, saved long, leaves long")
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    totals = partial.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    found = nodes.join(totals, NODE).join(children, NODE, "left").join(parents, ["up_a", "up_b", "depth"], "left").join(_end_digests(paths), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(ENDS_OF_NONE)).alias("ends_sha256"),
    )
