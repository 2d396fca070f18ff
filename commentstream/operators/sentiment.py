"""Lexicon sentiment of comments: sentences, sentence scores, comment means
and labels.

A sentence is a run of characters other than ``. ! ?`` and line feed plus the
closing punctuation after it, trimmed of spaces; blank ones are dropped.
Tokens are runs of ``a-z`` and apostrophes in the lower-cased sentence. Each
token weighs its lexicon weight (0 if absent); a directly preceding negator
flips the sign. A sentence scores the clamped sum, in [-2, 2], and a comment
the unweighted mean of its sentence scores (null without sentences). Bodies
are spell-corrected first (see ``spelling``).

When the lexicon and correction tables are proven small they travel inside
the plan as map literals: scoring is then a per-row expression, with no
shuffle. Larger tables are joined per token instead. Streams and SQL callers use
``functions.text_sentiment``, which gives the same scores.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentstream.functions.scoring import (
    corrected_sql, lexicon_map, mean_score_sql, sentence_score_sql)
from commentstream.functions.text import SCORING_TOKEN, sentences
from commentstream.operators.joins import sized
from commentstream.operators.spelling import MAP_LOOKUP_LIMIT, Speller

SCORE_MIN, SCORE_MAX = -2, 2

# Labels of the mean score, from most to least positive, as reports show them.
LABEL_VERY_POSITIVE = "Very Positive"
LABEL_POSITIVE = "Positive"
LABEL_NEUTRAL = "Neutral"
LABEL_NEGATIVE = "Negative"
LABEL_VERY_NEGATIVE = "Very negative"


def sentiment_label(score: Column | str) -> Column:
    """Above 1: Very Positive; (0, 1]: Positive; 0: Neutral; [-1, 0):
    Negative; below -1: Very negative; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s > 1, LABEL_VERY_POSITIVE).when(s > 0, LABEL_POSITIVE)
            .when(s == 0, LABEL_NEUTRAL).when(s >= -1, LABEL_NEGATIVE)
            .when(s < -1, LABEL_VERY_NEGATIVE))


def split_sentences(frame: DataFrame, key: str = "msg_id", text: str = "body") -> DataFrame:
    """``key, position, sentence``: sentences in order, numbered from 1."""
    return frame.select(key, F.posexplode(sentences(text)).alias("position", "sentence")) \
        .withColumn("position", (F.col("position") + 1).cast("int"))


class Lexicon:
    """Sentence scoring with one lexicon (``word, weight, negates``)."""

    def __init__(self, lexicon: DataFrame, map_limit: int = MAP_LOOKUP_LIMIT):
        self.table = lexicon.select(F.lower("word").alias("word"), "weight", "negates")
        rows = self.table.limit(map_limit + 1).collect()
        self.small = len(rows) <= map_limit
        self._map = lexicon_map(sorted((r["word"], r["weight"], r["negates"]) for r in rows)) \
            if self.small else None

    def map_literal(self) -> str:
        """The lexicon as one SQL map literal; the size is checked."""
        if not self.small:
            raise ValueError("lexicon exceeds the per-row size bound; use score_sentences")
        return self._map

    def sentence_expression(self, sentence: str) -> str:
        return sentence_score_sql(f"`{sentence}`", self.map_literal())

    def score_sentences(self, sents: DataFrame, key: str = "msg_id", keep: Iterable[str] = ()) -> DataFrame:
        """``key, position, sentence_score`` for rows of ``split_sentences``, with the columns ``keep`` in between."""
        if self.small:
            return sents.select(key, "position", *keep,
                                F.expr(self.sentence_expression("sentence")).alias("sentence_score"))
        toks = sents.select(key, "position", F.posexplode(F.regexp_extract_all(
            F.lower("sentence"), F.lit(SCORING_TOKEN), 0)).alias("i", "word"))
        looked = toks.join(sized(self.table), "word", "left")
        prev = Window.partitionBy(key, "position").orderBy("i")
        weight = F.coalesce("weight", F.lit(0))
        signed = looked.select(key, "position", F.when(
            F.coalesce(F.lag("negates").over(prev), F.lit(False)), -weight).otherwise(weight).alias("w"))
        sums = signed.groupBy(key, "position").agg(F.sum("w").alias("total"))
        scored = sents.select(key, "position", *keep).join(sums, [key, "position"], "left")
        return scored.select(key, "position", *keep, F.greatest(F.lit(SCORE_MIN), F.least(
            F.lit(SCORE_MAX), F.coalesce("total", F.lit(0)))).cast("int").alias("sentence_score"))


def _once_text(value: str, body: str) -> str:
    """``body`` over the variable ``ct`` bound to ``value`` (evaluated once)."""
    return f"element_at(transform(array({value}), ct -> {body}), 1)"


class SentimentModel:
    """Comment sentiment: spell-correct, split, score and average.

    ``texts`` is the corpus whose vocabulary the correction table covers.
    """

    def __init__(self, texts: DataFrame | None, dictionary: DataFrame, lexicon: DataFrame | Lexicon,
                 text: str = "body", map_limit: int = MAP_LOOKUP_LIMIT,
                 correction_table: DataFrame | None = None):
        self.speller = Speller(texts, dictionary, text, map_limit=map_limit,
                               correction_table=correction_table)
        self.lexicon = lexicon if isinstance(lexicon, Lexicon) else Lexicon(lexicon, map_limit)

    def per_row(self) -> bool:
        return self.lexicon.small and self.speller.fits_rows()

    def expression(self, text: str, strict: bool = True) -> str:
        """SQL for the comment score of column (or SQL parameter) ``text``."""
        known, fixes = self.speller.maps()
        corrected = f"({corrected_sql(text, known, fixes, strict)})"
        return _once_text(corrected, mean_score_sql("ct", self.lexicon.map_literal()))

    def score_frame(self, frame: DataFrame, key: str = "msg_id", text: str = "body",
                    out: str = "sentiment") -> DataFrame:
        """Adds ``out`` to each row of ``frame`` (any lookup size)."""
        if self.per_row():
            return frame.withColumn(out, F.expr(self.expression(f"`{text}`")))
        cols = [key] if key == text else [key, text]
        corrected = self.speller.apply_frame(frame.select(*cols).distinct(), key, text, "__fixed")
        sents = split_sentences(corrected, key, "__fixed")
        means = (self.lexicon.score_sentences(sents, key).groupBy(key)
                 .agg(F.avg(F.col("sentence_score").cast("double")).alias(out)))
        return frame.join(means, key, "left")
