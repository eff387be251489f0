"""Token counts of whole texts.

Arrow batches are cut into slices of about equal bytes, texts are split where
white space begins (where no token can reach across), the pieces are encoded
in batches, and only their lengths leave the function.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import slices, text_bytes
from feedlane.llm.storage import read_documents
from feedlane.llm.tokenizing import piece_encoder

CONTEXT_TOKENS = 1024


def count_tokens(docs: DataFrame, tokenizer: str, context: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor
    can read.  Counts are those of the library without begin, end or other
    added tokens; a special token's string inside a text counts as that one
    token.  ``over_limit`` says whether the text exceeds ``context`` tokens.
    A NULL text counts as empty, a NULL id stays NULL, repeated rows are
    counted one by one, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, len)
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            tokens = [sum(counts) for counts in encoder.encode(texts)]
            n_bytes = np.diff(text_bytes(part.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, by the byte-level vocabulary in ``$TOKENIZER_DIR`` unless another is given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, root), tokenizer)
