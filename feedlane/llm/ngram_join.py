"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of five-word shingles are similar enough.
Under any order of all shingles, linked sets share a shingle among the first
few of each (the prefix filter).  Here candidates must pass that filter under
several different orders at once.  Each puts shingles that no other document
has first and those of the most documents last, so that a passage which many
unrelated documents share brings few of them together.  Candidates are
verified on their whole sets.

Work shrinks before any pairs form: documents with too many shingles of their
own can't link and leave first, equal sets become one, and each round links
sets to one likely partner, so that members of a large group meet its first
member rather than each other.  Only sets still in different groups are then
paired in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import mix, shingle_hashes, slices, word_hashes
from feedlane.llm.blocks import Block, bucket_bits, in_several_rows, shared_with_others, store_blocks, with_shared_keys
from feedlane.llm.components import components
from feedlane.llm.storage import read_documents, stored

WIDTH = 5
#: Similarity from which documents link, in percent.
PERCENT = 75
ORDERS = 3
#: Rounds that link each set to one partner before the full join.
ROUNDS = 2
#: Sets in one side of a tile of the full join.
TILE = 500

SETS = "doc_id long, n_shingles long, set_a long, set_b long, shingles binary"


#: The top bits of a stored shingle tell how many blocks of documents have it, as a power of two.
LEVEL_BITS = 4
_LEVEL = np.uint64(((1 << LEVEL_BITS) - 1) << (64 - LEVEL_BITS))


#: Classes of levels, by the first level of each.
CLASSES = (0, 1, 2, 4)
OF_SET = ["n", "reach", "weight", *(f"class_{k}" for k in range(len(CLASSES)))]


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows, _ = shingle_hashes(*word_hashes(block.data, block.offsets), WIDTH)
    return hashes, rows


def shingle_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each document's set: its size, a 128-bit digest, and, if it can link at all, the shingles that others have too."""
    blocks = store_blocks(docs, "shingled")
    bits = bucket_bits(blocks, 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, more in Block.read(batch):
                hashes, rows = _shingles(block)
                number, level = shared_with_others(hashes, more["shared"], bits)
                shared = (level > 0) | in_several_rows(number, rows, len(level))
                distinct = np.zeros(len(shared), np.uint64)
                distinct[number] = hashes
                leveled = distinct & ~_LEVEL | np.minimum(level, (1 << LEVEL_BITS) - 1).astype(np.uint64) << np.uint64(64 - LEVEL_BITS)
                members = np.unique(rows * np.int64(max(1, len(shared))) + number)
                rows, number = np.divmod(members, max(1, len(shared)))
                bounds = np.searchsorted(rows, np.arange(len(block.offsets)))
                out = []
                for k, doc_id in enumerate(block.ids):
                    own = number[bounds[k] : bounds[k + 1]]
                    common, values = own[shared[own]], distinct[own]
                    links = len(own) > 0 and 100 * len(common) >= percent * len(own)
                    digest = [int(mix(values + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
                    out.append((doc_id, len(own), *digest, leveled[common].tobytes() if links else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*[pa.int64()] * 4, pa.binary()], strict=True)], [f.split()[0] for f in SETS.split(", ")])

    return stored(with_shared_keys(blocks, lambda b: _shingles(b)[0], bits, spread=True).mapInArrow(run, SETS), "sets")


def ranks(shingles: np.ndarray, turn: int) -> np.ndarray:
    """Places of shingles in order ``turn``: by how many blocks have them, then by a hash."""
    return shingles & _LEVEL | mix(shingles + np.uint64(turn)) >> np.uint64(LEVEL_BITS)


def prefixes(sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """``turn, shingle, id, place`` and columns ``OF_SET``: under each order, the shingles of each set that a linked set must share one of.

    ``place`` is the shingle's place in the whole set, from 0, where those that
    no other document has come first.  With them come the set's size ``n``; ``reach``, the size of the largest set
    it can link with, given that its own shingles are lost to any overlap;
    ``weight``, how widely its shingles are spread on average; and how many of
    its shingles are in each of the ``CLASSES`` of levels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "shingles"):
            firsts, places, lengths, of_sets = [], [], [], []
            for n, shingles in zip(part["n"].to_pylist(), part["shingles"], strict=True):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                # n - ceil(n * percent / 100) + 1 shingles, of which those that no other document has come first
                own = n - len(shingles)
                length = n + (-n * percent) // 100 + 1 - own
                for turn in range(orders):
                    rank = ranks(shingles, turn)
                    first = np.argpartition(rank, length - 1)[:length]
                    firsts.append(shingles[first[np.argsort(rank[first])]])
                    places.append(np.arange(own, own + length, dtype=np.int32))
                lengths.append(length)
                levels = (shingles >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)
                classes = np.bincount(np.searchsorted(CLASSES, levels, side="right") - 1, minlength=len(CLASSES))
                of_sets.append((n, len(shingles) * (100 + percent) // percent - n, 1000 * int(levels.sum()) // n, *classes))
            repeats = np.repeat(lengths, orders)
            ids = np.repeat(np.repeat(part["id"].to_numpy(), orders), repeats)
            turns = np.repeat(np.tile(np.arange(orders, dtype=np.int32), part.num_rows), repeats)
            of_sets = np.repeat(np.array(of_sets, np.int32), np.array(lengths) * orders, axis=0).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (turns, np.concatenate(firsts).view(np.int64), ids, np.concatenate(places), *map(np.ascontiguousarray, of_sets))], ["turn", "shingle", "id", "place", *OF_SET])

    return sets.select("id", "n", "shingles").mapInArrow(run, "turn int, shingle long, id long, place int, " + ", ".join(f"{c} int" for c in OF_SET))


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets can link, given how many shingles they have in each class; the arguments lead their columns' names."""
    overlap = sum((F.least(f"{one}class_{k}", f"{other}class_{k}") for k in range(1, len(CLASSES))), F.least(f"{one}class_0", f"{other}class_0"))
    return overlap * (100 + percent) >= (F.col(f"{one}n") + F.col(f"{other}n")) * percent


def needed(n: Column, m: Column, percent: int) -> Column:
    """How many shingles two linked sets of sizes ``n`` and ``m`` have in common at least."""
    return F.ceil((n + m) * percent / (100 + percent))


def may_begin(one: str, other: str, percent: int) -> Column:
    """Whether a shingle can be the first that two linked sets have in common; the arguments lead their columns' names.

    All they share then stands from its place on.  Copies of one text that
    were changed in different places first meet late in both sets, where too
    little is left: so they never pair up, however many they are.
    """
    n, m = F.col(f"{one}n"), F.col(f"{other}n")
    return F.least(n - F.col(f"{one}place"), m - F.col(f"{other}place")) >= needed(n, m, percent)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n, m in zip(batch["x"], batch["y"], batch["n"].to_pylist(), batch["m"].to_pylist(), strict=True):
                common = len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), assume_unique=True))
                keep.append(100 * common >= percent * (n + m - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("n"), F.col("shingles").alias("x"))
    second = sets.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long")


def linked_in_tiles(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """As ``linked``, for sets with many partners each.

    Sets that candidate pairs connect are dealt into parts of about ``TILE``
    sets; two parts make a tile, which verifies the pairs between them.  So a
    set travels once for each part of its group, not once for each partner.
    """
    pairs = stored(pairs.select("a", "b"), "pairs")
    groups = stored(components(pairs), "connected")
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    members = groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    place = lambda side: members.select(F.col("node").alias(side), F.col("part").alias(f"part_{side}"), *(["component"] if side == "a" else []))
    tile = lambda one, two: (F.least(one, two).alias("low"), F.greatest(one, two).alias("high"))
    wanted = stored(pairs.join(place("a"), "a").join(place("b"), "b").select("component", *tile("part_a", "part_b"), "a", "b"), "tiles")
    sent = members.select("component", "node", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    sent = sent.select("component", *tile("part", "other"), F.col("node").alias("id")).join(sets.select("id", "n", "shingles"), "id")

    def verify(sets: pa.Table, pairs: pa.Table) -> pa.Table:
        own = {i: (n, np.frombuffer(x.as_buffer(), np.uint64)) for i, n, x in zip(sets["id"].to_pylist(), sets["n"].to_pylist(), sets["shingles"], strict=True)}
        keep = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            (n, x), (m, y) = own[a], own[b]
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= percent * (n + m - common))
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    at = ["component", "low", "high"]
    return sent.groupBy(*at).cogroup(wanted.groupBy(*at)).applyInArrow(verify, "a long, b long")


def likely_pairs(met: DataFrame, sizes: DataFrame, percent: int, orders: int) -> DataFrame:
    """Pairs ``a, b`` that share enough of their first shingles under every order, and in ``lists`` how many in all.

    ``met`` has a row for each list (``turn, shingle``) that a pair is in.  All
    that two sets share beyond the shorter reach of their first shingles is at
    most the rest of one set, so the first shingles must make up what is
    missing to the overlap that a link needs.
    """
    by_turn = [F.sum((F.col("turn") == k).cast("int")).alias(f"in_{k}") for k in range(orders)]
    counts = met.groupBy("a", "b").agg(*by_turn).withColumn("least", F.least(*(f"in_{k}" for k in range(orders))) if orders > 1 else F.col("in_0"))
    counts = counts.filter("least > 0").withColumn("lists", sum((F.col(f"in_{k}") for k in range(1, orders)), F.col("in_0")))
    counts = counts.join(sizes.select(F.col("id").alias("a"), F.col("n")), "a").join(sizes.select(F.col("id").alias("b"), F.col("n").alias("m")), "b")
    overlap = needed(F.col("n"), F.col("m"), percent)
    return counts.filter(overlap - F.ceil(F.greatest("n", "m") * percent / 100) + 1 <= F.col("least")).select("a", "b", "lists")


def link_sets(sets: DataFrame, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """``node, component`` of the sets (``id, n, shingles``) that link with others."""
    sizes = sets.select("id", "n")
    entries = prefixes(sets, percent, orders)
    entries = stored(entries, "prefixes").withColumn("component", F.col("id"))
    links = sets.sparkSession.createDataFrame([], "a long, b long")
    for turn in range(ROUNDS + 1):
        # lists of one component have nothing left to find, now or later
        lists = entries.groupBy("turn", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least")).filter("low != high")
        # nor has a set that can't link with even the smallest one of its list
        entries = stored(entries.join(lists.drop("high"), ["turn", "shingle"]).filter("least <= reach").drop("least"), "open")
        if turn < ROUNDS:
            # each set meets one other: first the one most like all the rest, from which copies were likely made, then one that is linked already
            head = F.max_by(F.struct("id", "component", *OF_SET), F.struct("weight", -F.col("id")) if turn == 0 else F.struct(-F.col("component"), F.col("id")))
            heads = entries.groupBy("turn", "shingle").agg(head.alias("head"))
            met = entries.join(heads, ["turn", "shingle"]).filter((F.col("component") != F.col("head.component")) & may_link("", "head.", percent))
            met = met.select("turn", F.col("id").alias("a"), F.col("head.id").alias("b"))
            pairs = likely_pairs(met, sizes, percent, orders).groupBy("a").agg(F.max_by("b", F.struct("lists", -F.col("b"))).alias("b"))
        else:
            counts = entries.groupBy("turn", "shingle", "component").agg(F.count("*").alias("size"))
            main = counts.groupBy("turn", "shingle").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
            # members of a list's main component meet all others, and not each other
            few = entries.join(main, ["turn", "shingle"]).filter("component != main")
            few = few.select("turn", "shingle", "main", F.col("id").alias("x"), F.col("component").alias("other"), *(F.col(c).alias(f"x_{c}") for c in ["place", *OF_SET]))
            met = few.join(entries, ["turn", "shingle"]).filter("component != other and (component = main or x < id)")
            met = met.filter(may_begin("", "x_", percent) & may_link("", "x_", percent)).select("turn", F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))
            # linked sets have a first common shingle under every order
            pairs = met.groupBy("a", "b").agg(F.bit_or(F.expr("shiftleft(1, turn)")).alias("turns")).filter(F.col("turns") == (1 << orders) - 1)
        verify = linked if turn < ROUNDS else linked_in_tiles
        links = stored(links.unionByName(verify(pairs, sets, percent)), "links")
        groups = stored(components(links), "groups")
        entries = entries.drop("component", "low").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    return groups


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row per document.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A text of fewer than five words has one shingle, all its
    words; one without words or a NULL text has none and links with nothing.
    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Rows of one id count as one document's copies if equal; a
    NULL id has a NULL component unless it is equal to a text with an id.
    """
    sets = shingle_sets(docs, percent)
    digest = ["n_shingles", "set_a", "set_b"]
    candidates = sets.filter("shingles is not null and doc_id is not null")
    single = candidates.groupBy(*digest).agg(F.min("doc_id").alias("id"), F.first("shingles").alias("shingles"))
    single = stored(single.withColumnRenamed("n_shingles", "n"), "single")
    groups = link_sets(single.select("id", "n", "shingles"), percent)
    known = single.select(F.col("n").alias("n_shingles"), "set_a", "set_b", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = known.select(*digest, F.coalesce("component", "id").alias("component"))
    return sets.drop("shingles").join(known, digest, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate ``documents``."""
    return near_duplicates(read_documents(spark, root))
