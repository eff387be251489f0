"""Small documents for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import data_dir

#: Columns whose names clash with those the operators use inside.
SCHEMA = "doc_id long, text string, block string, shared int, n long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefghij") + rng.choice(["la", "né", "tu", "ox"]) * rng.randint(1, 4) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, shared passages, odd rows."""
    rng = random.Random(3)
    base, passage = sentence(rng, 300), sentence(rng, 80)
    words = base.split(" ")
    rows: list = [(i, sentence(rng, rng.randint(1, 250))) for i in range(10, 40)]
    rows += [(40 + i, base) for i in range(4)]
    rows += [(50 + i, " ".join(w if k != 40 * i + 7 else "changed" for k, w in enumerate(words))) for i in range(6)]
    rows += [(60 + i, f"{sentence(rng, 120)} {passage} {sentence(rng, 90)}") for i in range(5)]
    rows += [(70, None), (71, ""), (72, " \n\t"), (73, "one"), (74, "ONE"), (75, "same " * 400), (76, "<|endoftext|> a\x1c b\r\n\n  c"), (None, "no id " * 5)]
    rows += [(77, "x" * 3000), (78, sentence(rng, 40_000)), (79, "😀é" * 90)]
    return rows


@pytest.fixture()
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "b", None, 7) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


__all__ = ["data_dir", "sentence", "tokenizer"]
