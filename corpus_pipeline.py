"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns documents with the same
columns; the last returns pieces of documents packed into sequences.

``run(spark, folder)`` applies all stages to the folder's ``documents``, and
writes each stage's result once, to the folder that executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.decontamination import remove_contaminated
from feedlane.llm.ngram_join import near_duplicates
from feedlane.llm.packing import default_tokenizer, pack_documents
from feedlane.llm.quality import document_ratings, select_documents
from feedlane.llm.storage import read_documents, stored
from feedlane.llm.suffix_dedup import remove_repeats


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the ratings in ``labels`` teach to be poor text; a column named ``quality`` is kept as it is."""
    own = "quality"
    while own in docs.columns:
        own += "_"
    selected = select_documents(docs.withColumnRenamed("quality", own), document_ratings(spark, sf_dir))
    return selected.select(*(F.col(own if c == "quality" else c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates; rows without an id stay."""
    groups = near_duplicates(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every byte string that an earlier document has; drop documents of which nothing is left."""
    kept = remove_repeats(docs, as_text=True).filter("kept != '' or n_removed = 0")
    text = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*(text.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of ``benchmark``."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
