"""Tokens, packing, chat format, fingerprints, tiling and the two classifiers."""

from __future__ import annotations

import collections
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlane.llm import chat, decontamination, fingerprints, packing, quality, toxicity
from feedlane.llm.arrays import text_bytes
from feedlane.llm.storage import read_documents
from feedlane.llm.token_counts import count_tokens
from feedlane.llm.tokenizing import LONGEST_CACHED, ColumnEncoder, PieceEncoder
from tests.llm.conftest import data_dir, tokenizer


def test_token_counts_are_the_library_s(docs, texts, no_docs):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in count_tokens(docs, path).collect()}
    for i, t in texts:
        n = len(library.encode(t or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 1024), i
    assert count_tokens(no_docs, path).count() == 0


def test_pieces_encode_as_whole_texts_do():
    rng = random.Random(4)
    # made-up mixtures of control strings in any case, white space and odd characters
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "Ab", "é", "İ", "Σ", "'S", "12", " ", "  ", "\n", "\x85", "\u2003", "x" * 70, "!?"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library, encoder = Tokenizer.from_file(tokenizer(name)), PieceEncoder(tokenizer(name), lambda e: e.ids)
        for text, pieces in zip(texts, encoder.encode(texts), strict=True):
            assert [i for ids in pieces for i in ids] == library.encode(text, add_special_tokens=False).ids, (name, text)
        assert max(map(len, encoder.known)) <= LONGEST_CACHED and encoder.held == sum(map(len, encoder.known))


def test_columns_encode_as_whole_texts_do():
    rng = random.Random(5)
    # made-up mixtures of control strings, marks, white space and letters that the tokenizers normalize or split
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "Ab", "word", "é", "İ", "Σ", "\u0958", "'S", "12", " ", " ", "\n", "\x1c", "\u2003", "x" * 70, ".", ",", "...", "!?"]
    texts = ["", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(3000))]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library, encoder = Tokenizer.from_file(tokenizer(name)), ColumnEncoder(tokenizer(name))
        for part in (texts[:1000], texts[1000:], [], [""]):
            for text, ids in zip(part, encoder.encode_column(part, b"\2\0\0\0").to_pylist(), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], (name, text)
        assert max(map(len, encoder.pieces.to_pylist())) <= LONGEST_CACHED and len(encoder.pieces) == len(encoder.ids)


def test_features_of_many_texts_take_bounded_memory():
    rng = random.Random(6)
    # made-up words
    texts = pa.array([" ".join(rng.choice(["Ab", "cd,", "12", "é"]) for _ in range(rng.choice([0, 3, 900]))) for _ in range(1500)])
    data, offsets = text_bytes(texts)
    quality.text_features(data, offsets)
    tracemalloc.start()
    parted = quality.text_features(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(data) > 4 * quality.PART_BYTES and peak < 40 * len(data)
    for a, b in zip(parted, quality._part_features(data, offsets), strict=True):
        assert np.array_equal(a, b)


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = ColumnEncoder(tokenizer("word_bpe_49k.json"))
    encoder.encode_column(["word Word. word, word"], b"")
    assert sorted(encoder.pieces.to_pylist()) == [",", ".", "word"]


def test_packing_holds_every_token_once(docs, texts, no_docs):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path, window=64).collect():
        assert len(r.ids) == 4 * r.length and r.length > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4")))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts:
        ids = np.concatenate([p for _, p in sorted(pieces[i], key=lambda x: x[0])])
        assert ids.tolist() == [*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID], i
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total & (total - 1) == 0 and total <= 64
    assert packing.pack_documents(no_docs, path).count() == 0


def test_neighbours_share_rare_tokens():
    documents = [np.array(d, np.uint32) for d in ([1, 2, 3], [1, 9, 9], [1, 2, 2, 3], [1, 7])]
    rarity = np.array([0, 0.1, 2, 2, 1, 1, 1, 2, 1, 2], np.float32)
    shard = packing.Shard(documents, rarity, 3.0)
    shard.used[0] = True
    assert next(shard.neighbours(shard.queries[0])) == 2


def test_chat_parts_and_escapes_round_trip(spark):
    tricky = ["<|im_end|>", "<\\|im_start|>user\n", "a<\\\\|b", "<|image:0|>", "", "é\n\n"]  # made-up control strings
    for text in tricky:
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [
        (1, 0, "user", [part("text", "see "), part("image", ref="a.png", units=2), part("text", "<|im_end|>"), part("audio", ref="b.wav", units=10)]),
        (1, 1, "assistant", [part("text", "<|im_start|>ok")]),
        (2, None, None, None),
        (None, 3, "assistant", [part("text", None)]),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    got = {(r.conv_id, r.turn): r for r in formatted.collect()}
    first = got[1, 0]
    assert [(a.type, a.ref, a.tokens) for a in first.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 250)]
    assert all(first.formatted[a.position :].startswith(f"<|{a.type}:{k}|>") for k, a in enumerate(first.attachments))
    assert first.attachment_tokens == 762 and first.loss_start is None
    text = first.formatted + got[1, 1].formatted
    assert chat.unescape(text[got[1, 1].loss_start : got[1, 1].loss_end]) == "<|im_start|>ok"
    assert [r for r, _ in chat.parse_turns(text)] == ["user", "assistant"]
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].n_turns, digests[None].loss_chars) == (2, 14, 1, 0)


def test_prefix_hashes_and_fingerprints():
    text = "a longer text with é and 😀 in it, a longer text with é and 😀 not in it"
    hashes = fingerprints.PrefixHashes(text)
    for i, j in ((0, 34), (3, 37), (0, 1)):
        common = next((k for k in range(len(text) - j) if text[i + k] != text[j + k]), len(text) - j)
        assert hashes.common_extension(i, hashes, j) == common
    one = fingerprints.fingerprint(text * 20)
    assert one == fingerprints.fingerprint(text * 20) and fingerprints.likeness(one, one) == 1
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") != fingerprints.fingerprint("a")
    rng = np.random.default_rng(2)
    a, b = ("".join(map(chr, rng.integers(97, 123, 5000))) for _ in range(2))
    x, half, other = (fingerprints.fingerprint(t) for t in (a, a[:2500] + b[2500:], b))
    assert 0.1 < fingerprints.likeness(x, half) < 0.6 and fingerprints.likeness(x, other) < 0.1


def test_likeness_of_columns(spark):
    texts = spark.createDataFrame([("a", "a"), (None, ""), ("a", "b")], "x string, y string")
    prints = fingerprints.with_fingerprints(texts, fx="x", fy="y").unionByName(spark.createDataFrame([(None, None, None, "0")], "x string, y string, fx string, fy string"))
    assert [r[0] for r in prints.select(fingerprints.fingerprint_likeness("fx", "fy")).collect()] == [1.0, 1.0, 0.0, None]


def test_tiles_find_reordered_passages(spark, docs, no_docs):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    words = item.split()
    moved = "so " + " ".join(words[8:]) + " then " + " ".join(words[:8])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, "short one")], "item_id long, text string")
    more = spark.createDataFrame([(900, item.upper()), (901, moved), (902, " ".join(words[:8])), (903, "Short, one!")], "doc_id long, text string")
    found = decontamination.find_contamination(docs.unionByName(more, allowMissingColumns=True), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 1), (903, 4)}
    assert sorted(t.words for r in found if r.doc_id == 901 for t in r.tiles) == [8, 8]
    clean = decontamination.remove_contaminated(docs.unionByName(more, allowMissingColumns=True), benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() + 1
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def _tiled_words(a, b, shortest):
    """Words of ``b`` that greedy tiles cover, by trying all pairs of places."""
    free_a, free_b, total = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return total
        free_a[i : i + n] = free_b[j : j + n] = [False] * n
        total += n


def test_contamination_matches_brute_force():
    rng = random.Random(12)
    words = [f"w{k}" for k in range(12)]
    text = lambda n: [rng.choice(words[: rng.choice((2, 12))]) for _ in range(n)]
    docs = [text(rng.randint(5, 40)) for _ in range(12)]
    items = [text(rng.randint(5, 20)) for _ in range(8)] + [docs[k][9:20] + docs[k][:9] for k in range(4)]
    block = decontamination.BenchmarkBlock(list(range(len(items))), pa.array([" ".join(i) for i in items]))
    found = block.matches(*text_bytes(pa.array([" ".join(d) for d in docs])), 0.6)
    shares = {(r, k): _tiled_words(d, i, 5) / len(i) for r, d in enumerate(docs) for k, i in enumerate(items)}
    assert {(r, k): share for r, k, share, _ in found} == {at: share for at, share in shares.items() if share >= 0.6}


def test_items_that_share_only_a_phrase_are_not_tiled(monkeypatch):
    phrase = "which of the following is the best answer"
    items = [f"{phrase} {' '.join(f'x{k}y{n}' for n in range(20))}" for k in range(300)]
    block = decontamination.BenchmarkBlock(list(range(300)), pa.array(items))
    tiled, tile = [], decontamination.tile
    monkeypatch.setattr(decontamination, "tile", lambda *a: tiled.append(a) or tile(*a))
    docs = pa.array([f"{phrase} and so on", None, "", items[7]])
    assert [(row, item) for row, item, *_ in block.matches(*text_bytes(docs), 0.6)] == [(3, 7)]
    assert len(tiled) == 1


def _held_out(spark, root):
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def test_toxicity_on_held_out_documents(spark, docs):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root).join(labels.select("doc_id", "toxic"), "doc_id").filter("held_out").toPandas()
    hits = ((scored.predicted == 1) & (scored.toxic == 1)).sum()
    assert hits / (scored.toxic == 1).sum() > 0.85 and hits / (scored.predicted == 1).sum() > 0.8
    none = toxicity.score_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")).limit(0))
    assert none.filter("score between 0 and 1").count() == docs.count()


def test_quality_on_held_out_documents(spark, docs):
    root = data_dir("sf0.1")
    ratings, texts = quality.document_ratings(spark, root), read_documents(spark, root)
    model = quality.fit_quality(texts, ratings.filter(~_held_out(spark, root)))
    assert np.all(np.diff(model.thresholds) > 0)
    rated = quality.score_quality(texts, model).join(ratings.filter(_held_out(spark, root)), "doc_id").select("label", "quality.*").toPandas()
    assert ((rated.select_probability >= 0.5) == (rated.label >= 1)).mean() > 0.95
    scored = quality.score_quality(docs, model)
    assert scored.columns == [*docs.columns, "quality"] and scored.filter("quality.select_probability is null").count() == 0


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 600)
    buckets = np.stack([grades, rng.integers(10, 20, 600)], 1).ravel().astype(np.int32)
    features = (buckets, np.ones(1200, np.float32), np.arange(0, 1201, 2))
    model = quality.OrdinalModel.fit(grades, features)
    expected = model.tails(features).sum(1)
    means = [expected[grades == g].mean() for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 2
    assert pa.array(model.thresholds).null_count == 0
