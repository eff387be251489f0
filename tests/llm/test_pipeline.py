"""The corpus pipeline's stages on small documents."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from feedlane.llm.storage import read_documents
from tests.llm.conftest import data_dir


def test_stages_keep_columns_and_drop_what_they_find(spark):
    root = data_dir("sf0.001")
    docs = read_documents(spark, root).withColumn("quality", F.col("doc_id") * 2)
    kept = corpus_pipeline.select_quality(spark, docs, root)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.filter("quality != doc_id * 2").count() == 0
    first = docs.filter("length(text) > 500").orderBy("doc_id").first()
    copies = spark.createDataFrame([first, (*(10**9,), *first[1:])], docs.schema)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, copies, root).collect()] == [first.doc_id]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, copies, root).collect()}
    assert list(cut) == [first.doc_id] and cut[first.doc_id].text == first.text
    item = spark.read.parquet(f"{root}/benchmark.parquet").filter("length(text) > 100").first()
    leaked = spark.createDataFrame([first, (10**9, f"so: {item.text}", *first[2:])], docs.schema)
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, leaked, root).collect()] == [first.doc_id]
