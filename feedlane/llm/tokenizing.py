"""Encoding of texts with the ``tokenizers`` library, each distinct piece once.

The libraries' pre-tokenizers split a text wherever white space begins, so a
text's ids are those of its white-space-led pieces in turn.  Natural text
repeats its words, so each Python worker keeps what recent pieces encode to
and hands the library only batches of new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedlane.llm.arrays import text_bytes

#: White space followed by the word it leads, or white space at the end.
_PIECE = re.compile(r"\s*\S+|\s+")

#: Controls that Python takes for white space and the tokenizers do not: text
#: with one of them is encoded uncut.
_UNSAFE = re.compile(r"[\x1c-\x1f]")

#: Characters of the pieces that a worker keeps, and of the longest one worth keeping.
CACHED_CHARACTERS = 6 << 20
LONGEST_CACHED = 64

#: Words that are encoded as one text.
JOINED_WORDS = 200

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@cache
def load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    return Tokenizer.from_file(path)


class PieceEncoder:
    """``encode(texts)`` gives, for each text, the ``keep`` values of its pieces in order."""

    def __init__(self, path: str, keep: Callable) -> None:
        self.tokenizer, self.keep, self.known, self.held = load(path), keep, {}, 0
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        # what the vocabulary makes no difference between is made equal, so that fewer pieces are distinct
        self.drops_space = ids(" a\n b ") == ids("a b")
        self.lowers = ids("Ab CDÉ") == ids("ab cdé")

    def lowered(self, text: str) -> str:
        if not self.lowers or "Σ" in text:  # how Python lowers a sigma depends on where it stands
            return text
        lowered = text.lower()
        # an added token counts only as it is written, so no other text may turn into one
        return text if any(token in lowered for token in self.added) else lowered

    def cut(self, text: str) -> list[str]:
        if _UNSAFE.search(text):
            return [text]
        text = self.lowered(text)
        return text.split() if self.drops_space else _PIECE.findall(text)

    def encode(self, texts: list[str]) -> list[list]:
        pieces = [self.cut(t) for t in texts]
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        known = self.known
        new = [p for p in set(chain.from_iterable(pieces)) if p not in known]
        for begin in range(0, len(new), 20_000):
            part = new[begin : begin + 20_000]
            encodings = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update(zip(part, map(self.keep, encodings), strict=True))
        found = [list(map(known.__getitem__, p)) for p in pieces]
        self.held += sum(map(len, new))
        for piece in new:
            if len(piece) > LONGEST_CACHED:
                del known[piece]
                self.held -= len(piece)
        return found


@cache
def piece_encoder(path: str, keep: Callable) -> PieceEncoder:
    """One encoder for each Python worker, so that later tasks find its pieces."""
    return PieceEncoder(path, keep)


class ColumnEncoder(PieceEncoder):
    """Encodes columns of texts to 32-bit ids.

    What pieces encode to is kept in Arrow arrays: they take a fraction of a
    dictionary's memory, and are searched and put together without a Python
    object for each piece.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path, None)
        self.clear()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: [text]
        #: Marks that the tokenizer parts from a letter before them.
        self.marks = [m for m in ".," if self.drops_space and len(split(f"ab{m}")) == 2 and not any(m in token for token in self.added)]

    def clear(self) -> None:
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def part_marks(self, texts: pa.Array) -> pa.Array:
        """Put a space between a letter and a mark, so that a word is the same piece with and without one."""
        data, offsets = text_bytes(texts)
        at = np.flatnonzero(np.isin(data[1:], [ord(m) for m in self.marks]) & _LETTER[data[:-1]]) + 1
        offsets = offsets + np.searchsorted(at, offsets)
        return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(np.insert(data, at, 32))])

    def cut_column(self, texts: list[str]) -> pa.Array:
        if self.drops_space:
            return pc.ascii_split_whitespace(self.part_marks(pa.array(map(self.lowered, texts), pa.large_string())))
        return pa.array(map(self.cut, texts), pa.list_(pa.large_string()))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces; plain words are encoded as running text, which takes the library half the time."""
        words = [p for p in pieces if p.isalpha()] if self.drops_space else []
        found = {}
        for begin in range(0, len(words), 100 * JOINED_WORDS):
            parts = [words[i : i + JOINED_WORDS] for i in range(begin, min(len(words), begin + 100 * JOINED_WORDS), JOINED_WORDS)]
            for part, encoding in zip(parts, self.tokenizer.encode_batch(list(map(" ".join, parts)), add_special_tokens=False), strict=True):
                bounds = (4 * np.flatnonzero(np.diff(encoding.word_ids, prepend=-1, append=-1))).tolist()
                if len(bounds) == len(part) + 1:  # otherwise the tokenizer splits one of the words
                    ids = np.array(encoding.ids, "<u4").tobytes()
                    found.update(zip(part, (ids[a:b] for a, b in pairwise(bounds)), strict=True))
        alone = [p for p in pieces if p not in found]
        for begin in range(0, len(alone), 20_000):
            part = alone[begin : begin + 20_000]
            encodings = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(part, encodings, strict=True))
        return [found[p] for p in pieces]

    def encode_column(self, texts: list[str], end: bytes) -> pa.Array:
        """The ids of each text as bytes, followed by ``end``."""
        cut = self.cut_column(texts)
        coded, bounds = cut.flatten().cast(pa.string()).dictionary_encode(), cut.offsets.to_numpy()
        if self.pieces.nbytes > 2 * CACHED_CHARACTERS:
            self.clear()
        place = pc.index_in(coded.dictionary, value_set=self.pieces)
        new = coded.dictionary.filter(place.is_null())
        new_ids = pa.array(self.encode_pieces(new.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        known = pa.concat_arrays([self.ids, new_ids, pa.array([end], pa.large_binary())])
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = np.arange(len(self.ids), len(known) - 1)
        short = pc.less_equal(pc.utf8_length(new), LONGEST_CACHED)
        self.pieces = pa.concat_arrays([self.pieces, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, new_ids.filter(short)])
        found = known.take(pa.array(np.insert(place[coded.indices.to_numpy()], bounds[1:], len(known) - 1)))
        _, offsets, data = found.buffers()
        offsets = np.frombuffer(offsets, np.int64)[bounds + np.arange(len(bounds))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


@cache
def column_encoder(path: str) -> ColumnEncoder:
    """One encoder for each Python worker, so that later tasks find its pieces."""
    return ColumnEncoder(path)
