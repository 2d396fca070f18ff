"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, and only the bag has
a label. Each sentence gets a probability from its words and stems, and the document
is toxic if at least one sentence is (noisy-or). Training fits the word weights to the
document labels through that rule, so blame settles on the sentences that toxic
documents have and clean ones lack. The same probabilities locate these sentences.

The model is fitted on a bounded sample of labelled documents and is a small table of
word weights; every document is then scored where it lies, without a shuffle.

Defined results for odd input: null and empty texts have no sentences and score 0;
rows without a label and labels without a row teach nothing; of several labels for a
document the highest counts; without any labelled text every document scores 0;
repeated rows are scored alike; other columns pass through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.llm.common import stored, with_columns

TRAINING_DOCUMENTS = 20_000  # labelled documents that the model is fitted on, at most
LEAST_DOCUMENTS = 5  # training documents that must hold a word or stem before it gets a weight
STEPS = 300
BATCH_DOCUMENTS = 500
LEARNING_RATE = 0.1
SHRINKAGE = 0.5  # pull of each weight towards zero, in documents
STEM = 5  # letters that inflected forms of a word share
OFFENDING = 0.3  # probability from which a sentence or document is reported

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Log odds of a sentence: ``base`` plus the weights of its distinct words and stems."""

    base: float
    weights: dict[str, float]


def sentence_features(sentence: str) -> set[str]:
    """The words of a sentence and the stems of its longer words, marked by a hyphen."""
    words = set(WORD.findall(sentence.lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


class Bags(NamedTuple):
    """Labelled documents as flat arrays: the features of all sentences, one after the other."""

    toxic: np.ndarray  # for each document
    sentences: np.ndarray  # number for each document
    sizes: np.ndarray  # number of features for each sentence
    features: np.ndarray


def _fit(bags: Bags, n_features: int) -> np.ndarray:
    """The feature weights, then the base, that fit the labels: gradient descent over batches of documents."""
    rate = min(max(bags.toxic.mean(), 0.01), 0.99)
    toxic_share = -math.log1p(-rate) * len(bags.toxic) / len(bags.sizes)  # of sentences, at that rate of documents
    weights = np.append(np.zeros(n_features), math.log(toxic_share))
    sentence_ends, feature_ends = (np.append(0, np.cumsum(sizes)) for sizes in (bags.sentences, bags.sizes))
    speed, size, first = np.zeros_like(weights), np.zeros_like(weights), 0
    for step in range(1, STEPS + 1):
        toxic = bags.toxic[first:first + BATCH_DOCUMENTS]
        start, end = sentence_ends[[first, first + len(toxic)]]
        document = np.repeat(np.arange(len(toxic)), bags.sentences[first:first + len(toxic)])
        sentence = np.repeat(np.arange(end - start), bags.sizes[start:end])
        feature = bags.features[feature_ends[start]:feature_ends[end]]
        odds = weights[-1] + np.bincount(sentence, weights[feature], end - start)
        clean = np.exp(-np.bincount(document, np.logaddexp(0, odds), len(toxic)))
        blame = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1)
        pull = blame[document] * np.exp(-np.logaddexp(0, -odds))
        gradient = np.append(np.bincount(feature, pull[sentence], n_features), pull.sum())
        gradient[:-1] += SHRINKAGE * len(toxic) / len(bags.toxic) * weights[:-1]
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient ** 2
        weights -= LEARNING_RATE * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
        first = (first + BATCH_DOCUMENTS) * (first + BATCH_DOCUMENTS < len(bags.toxic))
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most_documents: int = TRAINING_DOCUMENTS,
                 least_documents: int = LEAST_DOCUMENTS) -> ToxicityModel:
    """A model of the documents that ``labels`` marks with 1 or 0.

    Above ``most_documents`` labels, a fixed pseudo-random sample of that size is used.
    """
    chosen = (labels.where(f"{id_col} is not null and {label_col} is not null").groupBy(id_col)
              .agg(F.max(label_col).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(most_documents))
    sample = docs.select(id_col, F.col(text_col).alias("body")).join(F.broadcast(chosen), id_col).select(
        "label", F.coalesce("body", F.lit("")).alias("body"))

    def split(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        bags = [[sorted(sentence_features(sentence)) for sentence in SENTENCE.findall(text)]
                for text in batch.column("body").to_pylist()]
        return {"bag": pa.array(bags, pa.list_(pa.list_(pa.string())))}

    bags = stored(with_columns(sample, "bag array<array<string>>", split).select("label", "bag"), "toxicity_sample")
    known = (bags.select(F.explode(F.array_distinct(F.flatten("bag"))).alias("feature")).groupBy("feature").count()
             .where(F.col("count") >= least_documents))
    number = {row.feature: i for i, row in enumerate(known.orderBy("feature").collect())}

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        numbered = [[[number[name] for name in sentence if name in number] for sentence in bag]
                    for bag in batch.column("bag").to_pylist()]
        return {"numbers": pa.array(numbered, pa.list_(pa.list_(pa.int32())))}

    rows = with_columns(bags, "numbers array<array<int>>", encode).select("label", "numbers").toArrow()
    numbers = rows["numbers"].combine_chunks()
    sentences = numbers.flatten()
    if not len(sentences):
        return ToxicityModel(-math.inf, {})
    weights = _fit(Bags(rows["label"].to_numpy() > 0, pc.list_value_length(numbers).to_numpy(),
                        pc.list_value_length(sentences).to_numpy(), sentences.flatten().to_numpy()), len(number))
    return ToxicityModel(float(weights[-1]), dict(zip(number, weights.tolist(), strict=False)))


def noisy_or(text: str, model: ToxicityModel) -> tuple[float, Iterable[tuple[int, int, float]]]:
    """The probability that ``text`` is toxic, and the start, end and probability of its offending sentences."""
    weight, clean, offending = model.weights.get, 0.0, []
    for found in SENTENCE.finditer(text):
        odds = model.base + sum(weight(word, 0.0) for word in sentence_features(found[0]))
        if odds > -30:
            clean -= math.log1p(math.exp(odds)) if odds < 30 else odds
            if (chance := 1 / (1 + math.exp(-odds))) >= OFFENDING:
                offending.append((*found.span(), chance))
    return -math.expm1(clean), offending


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``score``, ``predicted`` (1 from a score of 0.3) and the ``offending`` sentences.

    These have ``start`` and ``end`` in characters and their own ``score``.
    """
    fields = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores, offending = zip(*(noisy_or(text.as_py() or "", model) for text in batch.column(text_col)), strict=True)
        return {"score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(score >= OFFENDING) for score in scores], pa.int32()),
                "offending": pa.array([[dict(zip(("start", "end", "score"), span, strict=True)) for span in spans]
                                       for spans in offending], pa.list_(fields))}

    return with_columns(docs, "score double, predicted int, "
                              "offending array<struct<start: int, end: int, score: double>>", run)
