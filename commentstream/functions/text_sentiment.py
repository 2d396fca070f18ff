"""Sentiment of any text, from the dictionary and the lexicon alone.

Batch reports correct a corpus's vocabulary once, by joins (see
``operators.spelling``). A stream or an SQL caller brings texts nobody has seen
yet, so this function corrects each new word when it first meets it. Both give
the same score.

The nearest dictionary words are found by segments: a word cut into three parts
keeps at least one of them, shifted by at most two places, in every text within
two edits of it (as in Li et al., "Pass-Join", 2011). Only words that share such
a part, and nearly the same letters, are compared in full.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.functions.text import SCORING_TOKEN, SENTENCE, SPELLING_TOKEN

EDITS = 2
WORD_LIMIT = 1_000_000  # words each worker can hold; larger tables are joined instead
REMEMBERED = 200_000  # corrections a worker keeps


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (left != right))
    return row[-1]


def _segments(length: int) -> list[tuple[int, int]]:
    """Start and end of the parts of a word; there is one more part than edits."""
    cuts = [length * part // (EDITS + 1) for part in range(EDITS + 2)]
    return list(zip(cuts, cuts[1:]))


def _letters(word: str) -> int:
    """The distinct characters of a word as a bit set; an edit changes at most two bits."""
    bits = 0
    for letter in word:
        bits |= 1 << (ord(letter) & 63)
    return bits


class TextScorer:
    """Corrects and scores texts; workers build the word index on first use."""

    def __init__(self, frequencies: dict[str, int], lexicon: dict[str, tuple[int, bool]]):
        self.frequencies = frequencies
        self.lexicon = lexicon
        self._nearest = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_nearest": None}

    def _build(self):
        index = defaultdict(list)
        for word in self.frequencies:
            entry = (word, _letters(word))
            for part, (start, end) in enumerate(_segments(len(word))):
                index[len(word), part, word[start:end]].append(entry)

        @lru_cache(REMEMBERED)
        def nearest(token: str) -> str | None:
            letters, seen, best = _letters(token), set(), None
            for length in range(max(0, len(token) - EDITS), len(token) + EDITS + 1):
                for part, (start, end) in enumerate(_segments(length)):
                    for at in range(max(0, start - EDITS), start + EDITS + 1):
                        for word, bits in index.get((length, part, token[at:at + end - start]), ()):
                            if word in seen or (bits ^ letters).bit_count() > 2 * EDITS:
                                continue
                            seen.add(word)
                            rank = (edit_distance(token, word), -self.frequencies[word], word)
                            if rank[0] <= EDITS and (best is None or rank < best):
                                best = rank
            return best and best[2]

        return nearest

    def correct(self, text: str) -> str:
        """The text with unknown words corrected; unchanged if one has no correction."""
        if self._nearest is None:
            self._nearest = self._build()
        parts = re.split(f"({SPELLING_TOKEN})", text)
        for at in range(1, len(parts), 2):
            token = parts[at]
            if token.lower() in self.frequencies:
                continue
            found = self._nearest(token.lower())
            if found is None:
                return text
            parts[at] = found[:1].upper() + found[1:] if token[0].isupper() else found
        return "".join(parts)

    def sentence_score(self, sentence: str) -> int:
        total, negated = 0, False
        for token in re.findall(SCORING_TOKEN, sentence.lower()):
            weight, negates = self.lexicon.get(token, (0, False))
            total += -weight if negated else weight
            negated = negates
        return max(-2, min(2, total))

    def score(self, text: str | None) -> float | None:
        """Mean sentence score; null for a null text or one without sentences."""
        if text is None:
            return None
        found = [s for s in re.findall(SENTENCE, self.correct(text)) if s.strip(" ")]
        return sum(map(self.sentence_score, found)) / len(found) if found else None


def _bounded(frame: DataFrame, what: str) -> list:
    rows = frame.limit(WORD_LIMIT + 1).collect()
    if len(rows) > WORD_LIMIT:
        raise ValueError(f"the {what} has over {WORD_LIMIT} words; score tables with SentimentModel.score_frame")
    return rows


def register_sentiment(spark: SparkSession, dictionary: DataFrame, lexicon: DataFrame,
                       name: str = "Sentiment") -> None:
    """Makes ``name(text)`` callable from SQL, in batch and on streams.

    ``dictionary`` has ``word, freq`` and ``lexicon`` has ``word, weight, negates``.
    Both are word lists of a language, whose size does not follow the data. Each Python
    worker holds them, with some 400 bytes a word, so lists of over a million words are
    refused; ``SentimentModel.score_frame`` scores tables and micro batches with any size.
    """
    words = dictionary.where("word is not null").groupBy(F.lower("word").alias("word")).agg(F.max("freq").alias("freq"))
    weights = lexicon.where("word is not null").select(
        F.lower("word").alias("word"), F.coalesce("weight", F.lit(0)).alias("weight"),
        F.coalesce("negates", F.lit(False)).alias("negates"))
    shared = spark.sparkContext.broadcast(TextScorer(
        {row["word"]: row["freq"] or 0 for row in _bounded(words, "dictionary")},
        {row["word"]: (row["weight"], row["negates"]) for row in _bounded(weights, "lexicon")}))

    @F.pandas_udf("double")
    def sentiment(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    spark.udf.register(name, sentiment)
