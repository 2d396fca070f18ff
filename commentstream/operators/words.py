"""Word occurrences, word lists and word counts.

Words come from normalised text (ASCII letters only, lower-cased) split on
white space. Counting is a ``groupBy`` with map-side partial aggregation, so
only one row per distinct word and partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentstream.functions.text import raw_tokens, words
from commentstream.operators.joins import join_lookup


def word_occurrences(frame: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``."""
    return frame.select(*keep, F.explode(words(text)).alias("word"))


def filter_word_list(occurrences: DataFrame, word_list: DataFrame, keep: bool = False,
                     column: str = "word") -> DataFrame:
    """Drops (``keep=False``) or keeps only (``keep=True``) words equal to a
    listed word. Works on streams too (stream-static join)."""
    listed = word_list.select(F.col("word").alias(column)).distinct()
    kept = join_lookup(occurrences, listed, column, "left_semi" if keep else "left_anti")
    return kept.select(*occurrences.columns)


def count_words(occurrences: DataFrame, column: str = "word") -> DataFrame:
    """``word, n`` over all occurrences."""
    return occurrences.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 50, column: str = "word") -> DataFrame:
    """The ``k`` largest counts, ties by word ascending, with ``rank`` 1..k.

    The limit runs as a distributed top-k (each partition keeps k rows), so
    only k rows per partition reach the final single-partition step.
    """
    order = [F.col("n").desc(), F.col(column).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def long_tokens(lines: DataFrame, text: str = "line", min_length: int = 2,
                keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Raw tokens (split on white space, not normalised) of at least
    ``min_length`` characters."""
    tokens = lines.select(*keep, F.explode(raw_tokens(text)).alias("token"))
    return tokens.where(F.char_length("token") >= min_length)


def frequent_words(occurrences: DataFrame, support: float = 0.001,
                   column: str = "word") -> DataFrame:
    """Words whose count is at least ``support`` of all occurrences.

    Counts are exact: a partial-aggregated ``groupBy`` already ships one row
    per distinct word and partition, and the total is a scalar subquery over
    those counts, so no row-level join is needed.
    """
    counts = count_words(occurrences, column)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(support)).select(column, "n")
