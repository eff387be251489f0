"""Byte-level BPE vocabularies: token ids as numpy arrays, and each token's bytes.

The vocabulary comes from a ``tokenizers`` JSON file.  ``tiktoken`` encodes
with it, since it takes whole texts at several times the speed and gives the
same ids.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

#: How byte-level vocabularies split a text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: itself if it is printable, else from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevelEncoder:
    """Encodes texts as the ``tokenizers`` library does with the same file, adding no special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        splitter, model = described["pre_tokenizer"], described["model"]
        if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"] or described["normalizer"]:
            raise ValueError(f"not a plain byte-level vocabulary: {path}")
        added = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"ids don't follow the order of merges: {path}")
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        by_id = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in added.items()}
        self.token_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def ids(self, text: str) -> np.ndarray:
        """Ids in which a special token's string is that token."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def plain_ids(self, text: str) -> np.ndarray:
        """Ids in which a special token's string is ordinary text."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())


@cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each Python worker."""
    return ByteLevelEncoder(path)
