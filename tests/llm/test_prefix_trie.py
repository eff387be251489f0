"""The trie of common beginnings against a plain version."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedlane.llm.prefix_trie import PerfectHash, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node_a string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("stretch", "shard_rows"), [(4096, 1_000_000), (3, 20)])
def test_trie_equals_a_plain_version(spark, stretch, shard_rows):
    rng = random.Random(5)
    # made-up turns of few different texts, so that beginnings coincide
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["é", "ab"])) for _ in range(rng.randint(0, 7))] for c in range(-3, 90)}
    conversations |= {c: [("user", "same"), ("", "")] * 2 for c in range(100, 130)} | {200: [("user", "long")] * 150, 201: [("user", "long")] * 149}
    rows = [(c, None if k == 0 else k, r or None, t or None, 1, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", 1, "x")], SCHEMA).repartition(5)
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), stretch, shard_rows).collect()
    assert sorted(map(tuple, found), key=repr) == plain(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(turns).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(turns, spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_perfect_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 50, 3000).astype(np.uint64), np.arange(3000, dtype=np.uint64)
    table = PerfectHash(first, second)
    assert sorted(table.find(first, second)) == list(range(3000))
    assert (table.find(first, second + np.uint64(3000)) == -1).all()
