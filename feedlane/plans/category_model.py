"""Predicting the missing category of posts from their text.

A post without a category scores zero in the category reports.  A
multinomial naive Bayes model over hashed word counts of the title,
description and tag list is trained on categorized posts; training is one
distributed aggregation of word counts per category, so it grows with the
data like any group-by.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import functions as fx
from feedlane.plans.cleaning import clean_feed, store
from feedlane.session import job_folder

# Categories are lower-case slugs; other spellings are not used as labels.
LABEL_SHAPE = r"^[a-z][a-z0-9_-]*$"
# Posts whose id starts with one of these characters are held out.
HOLDOUT_PREFIXES = ("0", "1")
HASHED_FEATURES = 1 << 18


def post_text(df: DataFrame) -> DataFrame:
    """Adds ``text``: title, description and tags, placeholders left out."""
    parts = [F.coalesce(fx.null_placeholder(c), F.lit("")) for c in ("title", "description", "tag_list")]
    return df.withColumn("text", F.concat_ws(" ", *parts))


def is_holdout(unique_id) -> F.Column:
    return F.coalesce(F.substring(unique_id, 1, 1).isin(*HOLDOUT_PREFIXES), F.lit(False))


def category_pipeline() -> Pipeline:
    """Label index, word tokens, hashed counts, naive Bayes."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def train_category_model(pin: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the model on labelled posts outside the holdout; returns (model, holdout)."""
    labelled = post_text(pin.filter(F.col("category").rlike(LABEL_SHAPE)))
    train = labelled.filter(~is_holdout(F.col("unique_id")))
    holdout = labelled.filter(is_holdout(F.col("unique_id")))
    return category_pipeline().fit(train), holdout


def predicted_labels(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_category``; ``df`` needs no category column."""
    indexer, *rest = model.stages
    scored = PipelineModel(rest).transform(post_text(df))
    return IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels).transform(scored)


def holdout_accuracy(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """Share of held-out labelled posts whose category the model predicts."""
    scored = predicted_labels(model, holdout.drop("text"))
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("accuracy"),
    )


def predict_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of each post id whose clean rows all lack a category.

    Writes the held-out accuracy and the predictions to their own tables in
    the job folder and returns the predictions.  Copies of one post share
    their text; the smallest predicted label of an id is kept.
    """
    pin = clean_feed(spark, root, "pin")
    folder = job_folder(spark, "predict_missing_category", root)
    model, holdout = train_category_model(pin)
    store(holdout_accuracy(model, holdout), f"{folder}/holdout_accuracy")
    ids = pin.filter(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.max("category").alias("known"))
    missing = pin.join(ids.filter(F.col("known").isNull()).select("unique_id"), "unique_id", "left_semi")
    scored = predicted_labels(model, missing.drop("category"))
    best = scored.groupBy("unique_id").agg(F.min("predicted_category").alias("predicted_category"))
    return store(best, f"{folder}/predictions")
