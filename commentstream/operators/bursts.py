"""Burst periods of words: runs of windows in which a word is used far more often than usual.

In a burst a word is expected at twice its overall share ``p`` of all words. A window
with ``r`` occurrences among ``d`` words gains ``r ln 2 + (d - r) ln((1 - 2p) / (1 - p))``,
and every burst costs ``ln m`` for ``m`` windows. The bursts of a word are the runs of
windows with the greatest total, found by a two-state dynamic programme.

Only windows that hold a word are rows of its series: those between them lose in
proportion to their words, which a running total tells. A series is thus bounded by
the number of windows, however frequent the word. Words too rare to pay for one burst
are left out before the series are built.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentstream.operators.joins import join_lookup
from commentstream.operators.words import word_occurrences
from commentstream.session import run_folder


def best_runs(gains: list[float], gaps: list[float], skipped: list[int], cost: float) -> list[tuple[int, int]]:
    """First and last place of the runs with the greatest total gain, less ``cost`` for each run.

    ``gaps`` holds what a run gains (less than nothing) between the place before and each
    place, and ``skipped`` the windows in between. Of equal totals, the one over fewer windows wins.
    """
    outside, inside = (0.0, 0), (-math.inf, 0)  # the best total so far and minus its windows
    entered, ended = [], []  # for each place: whether a run begins here, whether the best total ends a run here
    for gain, gap, between in zip(gains, gaps, skipped, strict=True):
        begun = outside[0] - cost + gain, outside[1] - 1
        going_on = inside[0] + gap + gain, inside[1] - between - 1
        inside = max(begun, going_on)
        entered.append(begun >= going_on)
        ended.append(inside > outside)
        outside = max(outside, inside)
    runs, last = [], None
    for place in reversed(range(len(gains))):
        if last is None and ended[place]:
            last = place
        if last is not None and entered[place]:
            runs.append((place, last))
            last = None
    return runs[::-1]


def _bursts(n_windows: int, n_words: int):
    cost = math.log(n_windows)

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("number", ignore_index=True)
        share = series["total"].iloc[0] / n_words
        miss = math.log((1 - 2 * share) / (1 - share))
        gains = series["n"] * math.log(2) + (series["words"] - series["n"]) * miss
        between = series["before"] - (series["before"] + series["words"]).shift(fill_value=0)
        skipped = series["number"].diff().fillna(1).astype(int) - 1
        rows = []
        for first, last in best_runs(gains.tolist(), (between * miss).tolist(), skipped.tolist(), cost):
            start, end = series.iloc[first], series.iloc[last]
            n = int(series["n"].iloc[first:last + 1].sum())
            words = int(end["before"] + end["words"] - start["before"])
            rows.append((start["word"], start["window_start"], end["window_end"], n,
                         n * math.log(2) + (words - n) * miss - cost))
        return pd.DataFrame(rows, columns=["word", "burst_start", "burst_end", "n", "weight"])

    return run


def word_bursts(comments: DataFrame, size: str = "2 minutes") -> DataFrame:
    """``word, burst_start, burst_end, n, weight`` for every burst in the bodies of ``comments``.

    Rows without ``ts`` or ``body`` have no part; windows without any word don't count.
    Words that are half of all words or more have no bursts.
    """
    occurrences = word_occurrences(comments.where("ts is not null"), "body", keep=("ts",))
    # One row for each word and window: nothing later depends on the number of comments.
    counts = occurrences.groupBy("word", F.window("ts", size).alias("window")).agg(
        F.count(F.lit(1)).alias("n")).select("word", F.col("window.start").alias("window_start"),
                                             F.col("window.end").alias("window_end"), "n")
    stored = run_folder(comments.sparkSession, "word_bursts")
    counts.write.parquet(stored)
    counts = comments.sparkSession.read.schema(counts.schema).parquet(stored)
    earlier = Window.orderBy("window_start")
    windows = counts.groupBy("window_start").agg(F.sum("n").alias("words")).select(
        "window_start", "words", F.row_number().over(earlier).alias("number"),
        (F.sum("words").over(earlier) - F.col("words")).alias("before"))
    size_of = counts.agg(F.count_distinct("window_start").alias("windows"), F.sum("n").alias("words")).first()
    schema = "word string, burst_start timestamp, burst_end timestamp, n long, weight double"
    if not size_of.windows:
        return comments.sparkSession.createDataFrame([], schema)
    promising = counts.groupBy("word").agg(F.sum("n").alias("total")).where(
        (F.col("total") * math.log(2) > math.log(size_of.windows)) & (F.col("total") * 2 < size_of.words))
    series = join_lookup(counts.join(promising, "word"), windows, "window_start", "inner")
    return series.groupBy("word").applyInPandas(_bursts(size_of.windows, size_of.words), schema)
