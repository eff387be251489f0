"""Near-duplicates, repeated strings and passages against brute force."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path

import numpy as np

from feedlane.llm.blocks import BLOCK_BYTES, store_blocks
from feedlane.llm.components import components
from feedlane.llm.ngram_join import near_duplicates
from feedlane.llm.suffix_dedup import SENDER_BYTES, remove_repeats
from tests.llm.conftest import sentence


def _sets(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = {}
    for i, t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", (t or "").translate(lower))
        out[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return out


def _components(sets):
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_copies_changed_here_and_there_match_all_pairs(spark):
    rng = random.Random(12)
    base, texts = sentence(rng, 150).split(), []
    for i in range(400):
        words = list(base)
        for _ in range(rng.choice([1, 2, 4, 6, 8])):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], ["changed"], [words[at], "more"], [sentence(rng, 1)]])
        texts.append((i, " ".join(words)))
    sets = _sets(texts)
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 6), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == _components(sets) and 20 < len(set(found.values())) < 380


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = _sets([(i, t) for i, t in texts if i is not None])
    root = _components(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates(no_docs).count() == 0


def _without_repeats(texts):
    seen, expected = set(), {}
    for i, t in sorted(texts, key=lambda x: (x[0] is None, x[0])):
        data = (t or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        spans = int(np.sum(gone & ~np.r_[False, gone[:-1]]))
        expected[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return expected


def test_removed_strings_match_brute_force(docs, texts, no_docs):
    rows = remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == _without_repeats(texts)
    assert all(r.rest.block == "b" and r.rest.n == 7 for r in rows)
    assert remove_repeats(no_docs).count() == 0


def test_strings_repeated_inside_a_document_are_removed_at_every_place(spark):
    rng = random.Random(8)
    line = sentence(rng, 40)
    # the later texts share only the middle of the line with the first, so that passages are not equal as a whole
    longer = f"{sentence(rng, 6)} {line[20:150]} {sentence(rng, 6)}"
    texts = [(1, f"{sentence(rng, 60)} {line} {sentence(rng, 60)}")]
    texts += [(2, " ".join(f"{longer} {sentence(rng, 9)}" for _ in range(20))), (3, f"{line} {sentence(rng, 5)} " * 20)]
    # one partition, and so one block, for each text
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, len(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == _without_repeats(texts)


def test_few_rows_are_sent_for_many_documents(spark):
    rng = random.Random(9)
    lines = [sentence(rng, 60) for _ in range(300)]
    texts = [(k, f"{sentence(rng, 30)} {lines[k % 300]} {sentence(rng, 20)} " * 4) for k in range(2400)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 1), "doc_id long, text string")
    assert sum(len(t) for _, t in texts) > 3 * BLOCK_BYTES
    # each block sends a row to every bucket, so the rows would grow with the square of the input if blocks were small
    assert store_blocks(docs, "searched", SENDER_BYTES).count() == 1
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == _without_repeats(texts)


def _shingles_with_changes(changes, n):
    """Numbers for the five-word shingles of n words, and of the same words with some changed."""
    a = np.arange(n - 4)
    b = a.copy()
    for k in changes:
        b[max(0, k - 4) : k + 1] += 1_000_000 + 1000 * k
    return a.astype(np.uint64), b.astype(np.uint64)


def _similar_spans(a, b, length, similarity):
    """All spans of ``a`` whose counterpart in ``b`` is similar."""
    place = {v: k for k, v in reversed(list(enumerate(b.tolist())))}
    out = []
    for i in range(len(a)):
        for j in range(i + length, len(a) + 1):
            x = a[i:j].tolist()
            at = [place[v] for v in x if v in place]
            y = set(b[min(at) : max(at) + 1].tolist()) if at else set()
            if len(y & set(x)) >= similarity * len(y | set(x)):
                out.append((i, j - 1))
    return out


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(1)
    path = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(200, 260)]
    edges = path + star + [(1, 1), (300, 301), (301, 300)]
    rng.shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, 5: 5, **{k: 5 for k in range(200, 260)}, 300: 300, 301: 300}
