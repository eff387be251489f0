"""Alignment of two tokenizers against a plain version, and fragments over any cuts."""

from __future__ import annotations

import collections
import functools
import hashlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlane.llm import alignment
from feedlane.llm.alignment import SUMS, Pair, Tokens, align_tokenizers, cut_ranges, fragment
from tests.llm.conftest import tokenizer

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain(texts: list[str | None]) -> list[tuple]:
    """What the alignment must give, token by token."""
    first, second = Tokenizer.from_file(tokenizer(FILES[0])), SentencePieceProcessor(model_file=tokenizer(FILES[1]))
    first.encode_special_tokens = True
    names = {i: t for t, i in first.get_vocab().items()}
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    all_links, out = [], []
    for text in texts:
        groups, links = [], []
        if text:
            a = [(i, bytes(byte_of[c] for c in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                spans = [[(i, end - len(t), end) for (i, t), end in zip(x, np.cumsum([len(t) for _, t in x]).tolist(), strict=True)] for x in (a, b)]
                begin = 0
                for end in sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]}):
                    own = [[s for s in x if begin < s[2] <= end] for x in spans]
                    groups.append(own)
                    links += [(x[0], y[0]) for x in own[0] for y in own[1] if x[1] < y[2] and y[1] < x[2]]
                    begin = end
        all_links.append(links)
        described = ";".join("|".join(",".join(str(s[0]) for s in side) for side in own) for own in groups)
        out.append([sum(len(own[0]) for own in groups), sum(len(own[1]) for own in groups), len(groups), len(links), hashlib.sha256(described.encode()).hexdigest() if groups else ""])
    counts = collections.Counter(link for links in all_links for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*o[:4], sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), o[4]) for o, links in zip(out, all_links, strict=True)]


@pytest.mark.parametrize("size", [alignment.RANGE, 150])
def test_alignment_equals_a_plain_version(spark, docs, texts, no_docs, size, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    paths = [tokenizer(f) for f in FILES]
    short = docs.filter("doc_id is null or doc_id != 78")  # its plain version takes long
    odd = [(900, "a▁b and more"), (901, "tab\tand  <s>   \r\n end "), (902, " "), (903, "two words " * 60 + "▁" + " two words" * 60)]
    short = short.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    rows = [r for r in texts if r[0] != 78] + odd
    expected = dict(zip([i for i, _ in rows], plain([t for _, t in rows]), strict=True))
    got = align_tokenizers(short, *paths, size=size).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[c] for c in (*SUMS, "groups_sha256")) == expected[r.doc_id], r.doc_id
    assert align_tokenizers(no_docs, *paths).count() == 0


def test_fragments_join_in_any_order():
    pair = Pair(*map(tokenizer, FILES))
    text = " " + "Unbelievably extraordinary 1234567 Straßenbahnhaltestellen; " * 4
    tokens, sound = pair.encode(text)
    ends = pair.ends(tokens)
    rng = np.random.default_rng(0)
    for _ in range(30):
        cuts = [0, *sorted(rng.choice(np.arange(1, len(text)), 6, replace=False).tolist()), len(text.encode())]
        parts, count = [], 0
        for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            own = [(low < e) & (e <= high) for e in ends]
            part, whole = fragment(Tokens(tokens.a[own[0]], tokens.b[own[1]]), *(e[o] for e, o in zip(ends, own, strict=True)), k)
            parts.append(part)
            count += len(np.intersect1d(*pair.ends(whole)))
        left = functools.reduce(lambda x, y: x + y, parts)
        right = functools.reduce(lambda x, y: y + x, reversed(parts))
        assert sound and [(p, t.a.tolist(), t.b.tolist()) for p, t in left.joined] == [(p, t.a.tolist(), t.b.tolist()) for p, t in right.joined]
        assert len(left.head.a) == len(left.tail.a) == len(left.tail.b) == 0
        assert count + len(left.joined) == len(np.intersect1d(*ends))


def test_ranges_cover_a_text_once():
    text = " some words and a \n" + "x" * 40_000 + " more of them" * 5000
    ranges = cut_ranges(text, 1000)
    assert b"".join(t.encode()[low:high] for t, low, high in ranges) == text.encode() and len(ranges) > 50
