"""Sentence sentiment from a trained classifier (classes 0 to 4, minus 2)."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.operators.models import score_with_function, score_with_model, train_classifier
from commentstream.operators.sentiment import Lexicon, split_sentences
from commentstream.plans.common import comments, table
from commentstream.session import run_folder


def model_sentence_sentiment(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """``msg_id, position, sentence_score`` from ``model``: a fitted Spark ML
    model, or a Python function from a pandas Series of sentences to classes.

    Without a model, one is trained on the comment sentences themselves,
    labelled by the lexicon scorer (class = lexicon score + 2), so the
    classifier generalises the lexicon to words it does not list.
    """
    sents = split_sentences(comments(spark, folder, fields=("body",)))
    if model is None:
        lexicon = Lexicon(table(spark, folder, "sentiment_lexicon"))
        # Training reads its rows several times: comments are parsed, split and labelled once.
        stored = run_folder(spark, "model_sentence_sentiment")
        lexicon.score_sentences(sents, keep=("sentence",)).write.parquet(stored)
        labelled = spark.read.parquet(stored)
        model = train_classifier(labelled.withColumn("label", F.col("sentence_score") + 2))
        sents = labelled.drop("sentence_score")
    if isinstance(model, Transformer):
        scored = score_with_model(sents, model)
    else:
        scored = score_with_function(sents, model)
    return scored.select("msg_id", "position", "sentence_score")
