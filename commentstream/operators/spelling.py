"""Spelling correction over a whole corpus.

The vocabulary is corrected once, not each text: distinct unknown tokens are
matched to dictionary words by an equi-join on shared deletion variants
(symmetric deletion, as in Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007): two words within Levenshtein distance 2 always share a
string reachable by at most two deletions from each, so the join finds every
candidate and ``levenshtein`` confirms it. No candidate is cut.

Tokens are maximal runs of ASCII letters and apostrophes. A token is flagged
when its lower-case form is not a dictionary word; its correction is the
dictionary word at the smallest distance (at most 2), ties to higher
frequency, then to the word first in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.functions.scoring import SEGMENT, TOKEN_START, corrected_sql, sql_map
from commentstream.functions.text import SPELLING_TOKEN
from commentstream.operators.joins import sized

MAX_DISTANCE = 2
# Up to this many entries a lookup travels inside the plan as a map value
# and is probed per row; beyond it the lookup is joined instead.
MAP_LOOKUP_LIMIT = 5_000


def body_tokens(texts: DataFrame, text: str = "body") -> DataFrame:
    """``token``: every token occurrence, lower-cased."""
    return texts.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(SPELLING_TOKEN), 0))
                        .alias("raw")).select(F.lower("raw").alias("token"))


def dictionary_from_corpus(texts: DataFrame, min_count: int = 5, text: str = "body") -> DataFrame:
    """``word, freq``: lower-cased runs of ASCII letters seen at least
    ``min_count`` times."""
    found = texts.select(F.explode(F.regexp_extract_all(F.col(text), F.lit("[A-Za-z]+"), 0))
                         .alias("raw")).select(F.lower("raw").alias("word"))
    return (found.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
            .where(F.col("freq") >= min_count))


def _deletions(word: Column) -> Column:
    """The word and every string made by deleting one or two characters."""
    n = F.length(word)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def drop(w, i):
        return F.concat(F.substring(w, 1, i - 1), F.substr(w, i + 1))

    ones = F.transform(positions, lambda i: drop(word, i))
    twos = F.flatten(F.transform(positions, lambda i: F.transform(
        F.filter(positions, lambda j: j > i), lambda j: drop(drop(word, j), i))))
    return F.array_distinct(F.concat(F.array(word), ones, twos))


def flagged_vocabulary(texts: DataFrame, dictionary: DataFrame, text: str = "body") -> DataFrame:
    """``token``: distinct lower-case tokens that are not dictionary words."""
    words = dictionary.select(F.col("word").alias("token"))
    return body_tokens(texts, text).distinct().join(sized(words), "token", "left_anti")


def corrections(flagged: DataFrame, dictionary: DataFrame,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``token, correction`` for each flagged token with a dictionary word
    within ``max_distance``; the others are left out."""
    longest = dictionary.agg(F.max(F.length("word"))).scalar()
    reachable = flagged.where(F.length("token") <= longest + max_distance)
    dict_keys = dictionary.select("word", "freq", F.explode(_deletions(F.col("word"))).alias("key"))
    token_keys = reachable.select("token", F.explode(_deletions(F.col("token"))).alias("key"))
    pairs = token_keys.join(dict_keys, "key").select("token", "word", "freq").distinct()
    scored = pairs.select("token", "word", "freq",
                          F.levenshtein("token", "word", max_distance).alias("dist"))
    best = (scored.where(F.col("dist") >= 0)
            .groupBy("token")
            .agg(F.min(F.struct("dist", (-F.col("freq")).alias("neg_freq"), "word")).alias("best")))
    return best.select("token", F.col("best.word").alias("correction"))


def _cased(original: Column, correction: Column) -> Column:
    """The correction, with its first letter upper-cased when the token's is."""
    return F.when(F.substring(original, 1, 1).rlike("^[A-Z]$"),
                  F.concat(F.upper(F.substring(correction, 1, 1)), F.substr(correction, F.lit(2)))
                  ).otherwise(correction)


class Speller:
    """Correction tables for one dictionary and one body corpus.

    When both lookups are proven small, ``expression`` corrects text row by
    row from map literals, with no shuffle of the texts; ``apply_frame``
    handles any size by joining token occurrences and regrouping per row key.
    """

    def __init__(self, texts: DataFrame | None, dictionary: DataFrame, text: str = "body",
                 max_distance: int = MAX_DISTANCE, map_limit: int = MAP_LOOKUP_LIMIT,
                 correction_table: DataFrame | None = None):
        """Corrections come from ``texts`` (every unknown token in them), or
        ready-made from ``correction_table`` (``token, correction``)."""
        self.dictionary = dictionary.select(F.lower("word").alias("word"), "freq")
        if correction_table is not None:
            self.corrections = correction_table.select("token", "correction")
        else:
            flagged = flagged_vocabulary(texts, self.dictionary, text)
            self.corrections = corrections(flagged, self.dictionary, max_distance)
        self.map_limit = map_limit
        self._maps: tuple[str, str] | None = None
        self._small: bool | None = None

    def _load(self) -> None:
        """Fetches both lookups once, at most ``map_limit + 1`` rows each; more
        rows than the limit means the lookups are joined instead."""
        if self._small is not None:
            return
        bound = self.map_limit + 1
        # Map lookups scan entries in order, so frequent words go first.
        ranked = self.dictionary.groupBy("word").agg(F.max("freq").alias("freq"))
        words = [r["word"] for r in ranked.orderBy(F.col("freq").desc(), "word").limit(bound).collect()]
        fixes = [] if len(words) >= bound else self.corrections.limit(bound).collect()
        self._small = len(words) < bound and len(fixes) < bound
        if self._small:
            pairs = sorted((r["token"], r["correction"]) for r in fixes if r["correction"] is not None)
            self._maps = (sql_map(((w, True) for w in words), "boolean"), sql_map(pairs, "string"))

    def fits_rows(self) -> bool:
        self._load()
        return bool(self._small)

    def maps(self) -> tuple[str, str]:
        """(known words, corrections) as SQL lookup tables, complete at any size.

        Streams and the SQL function have no other way to look tokens up, so
        larger tables also travel in the expression; batch callers ask
        ``fits_rows`` first and join instead.
        """
        if not self.fits_rows() and self._maps is None:
            words = self.dictionary.select("word").distinct().collect()
            fixes = self.corrections.where(F.col("correction").isNotNull()).collect()
            self._maps = (sql_map(((r["word"], True) for r in words), "boolean"),
                          sql_map(((r["token"], r["correction"]) for r in fixes), "string"))
        return self._maps

    def expression(self, text: str, strict: bool = True) -> str:
        """SQL for the corrected text of column ``text``."""
        known, fixes = self.maps()
        return corrected_sql(f"`{text}`", known, fixes, strict)

    def apply_frame(self, frame: DataFrame, key: str, text: str, out: str,
                    strict: bool = True) -> DataFrame:
        """Adds ``out``, the corrected ``text``, to rows identified by ``key``.

        Small lookups: a per-row expression. Otherwise only flagged token
        occurrences are joined to the corrections and regrouped by ``key``;
        the regrouped edits then join back to the rows.
        """
        if self.fits_rows():
            return frame.withColumn(out, F.expr(self.expression(text, strict)))
        segs = frame.select(key, F.posexplode(F.regexp_extract_all(F.col(text), F.lit(SEGMENT), 0))
                            .alias("pos", "seg"))
        toks = segs.where(F.col("seg").rlike(TOKEN_START)).withColumn("word", F.lower("seg"))
        unknown = toks.join(sized(self.dictionary.select("word").distinct()), "word", "left_anti")
        fixed = unknown.join(sized(self.corrections.withColumnRenamed("token", "word")), "word", "left")
        edits = fixed.groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct("pos", _cased(F.col("seg"), F.col("correction"))))
                               ).alias("__edits"),
            F.max(F.col("correction").isNull()).alias("__missing"))
        joined = frame.join(edits, key, "left")
        segments = F.regexp_extract_all(F.col(text), F.lit(SEGMENT), 0)
        rebuilt = F.array_join(F.transform(segments, lambda s, i: F.coalesce(
            F.element_at(F.col("__edits"), i), s)), "")
        corrected = F.when(F.col("__edits").isNull(), F.col(text)).otherwise(rebuilt)
        if strict:
            corrected = F.when(F.coalesce(F.col("__missing"), F.lit(False)), F.col(text)).otherwise(corrected)
        return joined.withColumn(out, F.when(F.col(text).isNotNull(), corrected)) \
            .drop("__edits", "__missing")
