"""Sum-of-squares packing: every token once, gapless sequences, few of them."""

from __future__ import annotations

import collections

import numpy as np
from tokenizers import Tokenizer

from feedlane.llm.best_fit import END_ID, SumOfSquares, best_fit_documents, pack_best_fit
from feedlane.llm.byte_level import ByteLevelEncoder
from tests.llm.conftest import data_dir, tokenizer


def test_ids_are_the_library_s(texts):
    path = tokenizer("byte_bpe_50k.json")
    library, ours = Tokenizer.from_file(path), ByteLevelEncoder(path)
    odd = ["<|ENDOFTEXT|>", "a <|endoftext|>  b", "  <|endoftext|>\n", "  \x85x\x1c y", "x" * 5000, "it's 12 o'clock\t\t!"]  # made-up control strings
    for text in [t or "" for _, t in texts] + odd:
        assert ours.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]
    library.encode_special_tokens = True
    for text in odd:
        ids = ours.plain_ids(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert b"".join(ours.token_bytes[i] for i in ids) == text.encode()


def test_every_token_in_one_gapless_place(docs, texts, no_docs):
    path, window = tokenizer("byte_bpe_50k.json"), 64
    library = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_best_fit(docs, path, window).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4")))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts:
        own = sorted(pieces[i], key=lambda p: p[0])
        assert np.concatenate([p[2] for p in own]).tolist() == [*library.encode(t or "", add_special_tokens=False).ids, END_ID], i
        assert [p[0] for p in own] == list(range(len(own))) and all(len(p[2]) == window for p in own[1:])
        assert [p[1] for p in own] == np.cumsum([0, *(len(p[2]) for p in own[:-1])]).tolist()
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= window and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    assert pack_best_fit(no_docs, path).count() == 0


def test_places_keep_the_sum_of_squares_smallest():
    rng, packer, gaps = np.random.default_rng(1), SumOfSquares(40, 0), {}
    for length in rng.integers(1, 41, 3000).tolist():
        counts = collections.Counter(g for g in gaps.values() if g)
        squares = {}
        for gap in {g for g in gaps.values() if g >= length}:
            after = counts - collections.Counter([gap]) + collections.Counter([gap - length] if gap > length else [])
            squares[gap] = sum(n * n for n in after.values())
        sequence, offset = packer.place(length)
        if squares:
            assert squares[40 - offset] == min(squares.values()) and gaps[sequence] == 40 - offset
        else:
            assert offset == 0 and sequence not in gaps
        gaps[sequence] = 40 - offset - length


def test_few_sequences(spark):
    packed = best_fit_documents(spark, data_dir("sf0.1")).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert packed.max() <= 1024 and len(packed) <= 1.005 * np.ceil(packed.sum() / 1024)
