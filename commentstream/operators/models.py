"""Sentence scores from a trained classifier giving classes 0 to 4.

Any fitted Spark ML model that reads a text column and writes a
``prediction`` column in 0..4 can score sentences, and so can a Python model
given as a function from a pandas Series of sentences to a Series of classes,
which runs as an Arrow-batched pandas UDF. The score is the class minus 2, on
the same [-2, 2] scale as the lexicon scorer. ``train_classifier``
fits such a model with Spark ML (tokenizer, hashed term frequencies,
multinomial logistic regression) from labelled sentences, for example
sentences labelled by the lexicon scorer.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_classifier(labelled: DataFrame, text: str = "sentence", label: str = "label",
                     features: int = 1 << 16, max_iter: int = 30) -> Transformer:
    """A Spark ML pipeline fitted on ``text`` with integer classes ``label``."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="__tokens", pattern="[a-z']+", gaps=False),
        HashingTF(inputCol="__tokens", outputCol="__features", numFeatures=features),
        LogisticRegression(featuresCol="__features", labelCol="__label", family="multinomial",
                           maxIter=max_iter, regParam=0.01),
    ])
    return pipeline.fit(labelled.withColumn("__label", F.col(label).cast("double")))


def score_with_model(sentences: DataFrame, model: Transformer, text: str = "sentence",
                     out: str = "sentence_score") -> DataFrame:
    """Adds ``out`` = predicted class - 2 to each sentence row."""
    scored = model.transform(sentences.withColumnRenamed(text, "sentence") if text != "sentence"
                             else sentences)
    keep = [c for c in sentences.columns]
    return scored.select(*keep, (F.col("prediction").cast("int") - 2).alias(out))


def score_with_function(sentences: DataFrame, predict: Callable[[pd.Series], pd.Series],
                        text: str = "sentence", out: str = "sentence_score") -> DataFrame:
    """Adds ``out`` = ``predict(sentences)`` - 2, calling ``predict`` once per
    Arrow batch of sentences; classes outside 0..4 are an error."""

    @F.pandas_udf("int")
    def classes(batch: pd.Series) -> pd.Series:
        predicted = pd.Series(predict(batch), index=batch.index).astype("int64")
        if ((predicted < 0) | (predicted > 4)).any():
            raise ValueError("a sentiment model must return classes 0 to 4")
        return predicted - 2

    return sentences.withColumn(out, classes(F.col(text)))
