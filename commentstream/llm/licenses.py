"""Licence scan through a positional index of rare words, in DataFrame functions only.

Each notice is a short word sequence with a key phrase that must be present.
The corpus tells how many documents hold each notice word; the index keeps the
two rarest words of every notice with their positions. A document looks up its
indexed words once, each notice intersects the starts that its two words imply,
and the key phrase is then verified at those starts. Everything happens inside
the row, so there is no shuffle and no skew.

``BASE`` notices are exact phrases. ``NOTICES`` are longer texts whose key
phrase must match and whose remaining words count towards the score.

Defined results for odd input: a null text is empty; a document without words
or matches has zero counts, null positions, empty labels and score 0; rows are
judged one by one, so repeated rows and other columns have no effect.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word of the lower-cased text; capitals count as letters here and are lower-cased word by word.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ANCHORS = 2


class Notice(NamedTuple):
    label: str
    text: str
    key_phrase: str


BASE = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)

# Openings of well-known licence notices, each with the phrase that identifies it.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license version 2", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
)


def _lower_ascii(word: Column) -> Column:
    """``lower`` where it changes A-Z only: other capitals would change the byte length or stay non-ASCII."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(word)


def _documents_with(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each notice word occurs; one row for each word reaches the driver."""
    found = F.array_intersect(F.transform("words", _lower_ascii), F.array(*map(F.lit, vocabulary)))
    rows = texts.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {row.word: row["count"] for row in rows}


def _anchors(notice: Notice, counts: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest words of the key phrase with their positions in it."""
    words = notice.key_phrase.split()
    first = {word: words.index(word) for word in words}
    return sorted(first.items(), key=lambda item: (counts.get(item[0], 0), item))[:ANCHORS]


def _starts(notice: Notice, anchors: list[tuple[str, int]]) -> Column:
    """Word positions where the key phrase stands."""
    def implied(word: str, offset: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit.word == word), lambda hit: hit.at - offset)

    aligned = reduce(F.array_intersect, (implied(*anchor) for anchor in anchors))
    size = len(notice.key_phrase.split())
    here = lambda start: F.array_join(F.transform(F.slice("words", start + 1, size), _lower_ascii), " ")
    return F.filter(aligned, lambda start: (start >= 0) & F.when(start >= 0, here(start) == notice.key_phrase))


def _coverage(notice: Notice, starts: Column) -> Column:
    """The share of the notice's words that stand in place around its key phrase, at the best start."""
    words = notice.text.split()
    phrase = notice.key_phrase.split()
    lead = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)

    def share(start: Column) -> Column:
        hits = [(_lower_ascii(F.get("words", start + (i - lead))) == word).cast("int") for i, word in enumerate(words)]
        return reduce(lambda a, b: a + b, (F.coalesce(hit, F.lit(0)) for hit in hits)) / len(words)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def _places(starts: str, label: str) -> Column:
    return F.transform(starts, lambda start: F.struct(F.lit(label).alias("label"), start.alias("start")))


def scan_licenses(docs: DataFrame, text_col: str = "text", base: tuple[Notice, ...] = BASE,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Each row as ``doc`` with word counts, places, labels and a score.

    ``n_words``; ``places`` (label and start of each base phrase); ``base_labels``
    and ``labels`` (sorted arrays); ``score``: 1 with a base phrase, else the best
    share of a notice's words found in place.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    vocabulary = sorted({word for notice in (*base, *notices) for word in notice.key_phrase.split()})
    counts = _documents_with(rows, vocabulary)
    index = {notice: _anchors(notice, counts) for notice in (*base, *notices)}
    rare = sorted({word for anchors in index.values() for word, _ in anchors})

    lowered = lambda word, at: F.when(
        _lower_ascii(word).isin(rare), F.struct(_lower_ascii(word).alias("word"), at.alias("at")))
    rows = rows.withColumn("hits", F.array_compact(F.transform("words", lowered)))
    starts = {f"starts_{i}": _starts(notice, index[notice]) for i, notice in enumerate((*base, *notices))}
    rows = rows.withColumns(starts)

    named = list(zip(starts, (*base, *notices), strict=True))
    places = F.flatten(F.array(*(_places(name, notice.label) for name, notice in named[:len(base)])))
    extra = F.array_compact(F.array(*(F.when(F.size(name) > 0, F.lit(n.label)) for name, n in named[len(base):])))
    score = F.greatest(F.lit(0.0), *(_coverage(notice, F.col(name)) for name, notice in named))
    rows = rows.select("doc", F.size("words").cast("long").alias("n_words"), places.alias("places"),
                       extra.alias("extra"), score.alias("score"))
    labels = F.array_sort(F.array_distinct(F.transform("places", lambda place: place.label)))
    return rows.select("doc", "n_words", "places", labels.alias("base_labels"),
                       F.array_sort(F.array_union(labels, F.col("extra"))).alias("labels"), "score")
