"""Sliding top lists over the keys that can lead a window, against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commentstream.operators.leaderboards import top_authors
from commentstream.operators.windows import sliding_sum

MINUTE, START = 60, 1_777_852_800


def plain(rows, k):
    counts = Counter((second // MINUTE - back, author) for second, author in rows
                     if second is not None and author is not None and not author.startswith("[deleted]")
                     for back in range(60))
    windows = {}
    for (minute, author), n in counts.items():
        windows.setdefault(minute, []).append((-n, author))
    return {(minute * MINUTE, rank, author, -n) for minute, found in windows.items()
            for rank, (n, author) in enumerate(sorted(found)[:k], 1)}


def frame_of(spark, rows):
    return spark.createDataFrame(rows, "second long, author string").select(
        F.timestamp_seconds("second").alias("ts"), "author")


def made_up(kind):
    draw = random.Random(kind)
    if kind == "crowded":  # a few authors write most comments, one of them a fifth
        return [(START + draw.randrange(4 * 3600), f"a{min(int(draw.paretovariate(0.7)), 400)}") for _ in range(3000)]
    if kind == "bursts":  # authors write for ten minutes each, across the edges of half hours
        return [(START + 600 * i + draw.randrange(600), f"a{i % 23}") for i in range(40) for _ in range(i % 7 + 1)]
    return [(START + draw.randrange(20 * 3600), f"a{draw.randrange(30)}") for _ in range(60)]  # mostly ties


@pytest.mark.parametrize("kind", ["crowded", "bursts", "sparse"])
def test_top_authors_equal_a_plain_count(spark, kind):
    rows = made_up(kind)
    rows += rows[:20] + [(None, "a1"), (START, None), (START, "[deleted] user"), (START, ""), (-90, "a2")]
    got = {(int(row["s"]), row["rank"], row["author"], row["n"]) for row in top_authors(
        frame_of(spark, rows), k=3).withColumn("s", F.unix_seconds("window_start")).collect()}
    assert got == plain(rows, 3)


def test_authors_who_cannot_lead_are_not_spread_over_windows(spark):
    frame = frame_of(spark, made_up("crowded"))
    every = sliding_sum(frame, "ts", "60 minutes", "1 minute", ["author"]).count()
    assert sliding_sum(frame, "ts", "60 minutes", "1 minute", ["author"], first=3).count() < every / 2
