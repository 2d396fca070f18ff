"""Word bursts against a plain search over all sets of runs, on comments made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from commentstream.operators.bursts import word_bursts

START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def plain(rows):
    """Every word's best set of runs, by the best end of each window for each possible start."""
    windows = defaultdict(Counter)
    for at, body in rows:
        if at is not None and body is not None:
            windows[(at - START) // timedelta(minutes=2)].update(re.findall("[a-z]+", body))
    windows = {key: words for key, words in sorted(windows.items()) if words}
    keys, total = [*windows], sum((words for words in windows.values()), Counter())
    out = set()
    for word, n in total.items():
        p = n / total.total()
        if p >= 0.5:
            continue
        gains = [w[word] * math.log(2) + (w.total() - w[word]) * math.log((1 - 2 * p) / (1 - p))
                 for w in windows.values()]
        best = [(0.0, 0, ())]
        for end in range(len(keys)):
            best.append(max([best[-1], *(
                (best[first][0] + sum(gains[first:end + 1]) - math.log(len(keys)),
                 best[first][1] - (end + 1 - first), (*best[first][2], (first, end))) for first in range(end + 1))]))
        for first, last in best[-1][2]:
            out.add((word, keys[first], keys[last] + 1, sum(windows[k][word] for k in keys[first:last + 1]),
                     round(sum(gains[first:last + 1]) - math.log(len(keys)), 6)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_search(spark, seed):
    draw = random.Random(seed)
    rows = []
    for window in (w for w in range(40) if w % 7):  # some windows have no comment
        loud = {5: "storm", 6: "storm", 8: "storm", 20: "goal", 30: "storm", 31: "goal"}.get(window)
        for _ in range(draw.randrange(1, 6)):
            words = [draw.choice("abcdefgh") for _ in range(draw.randrange(1, 9))]
            words += [loud] * draw.randrange(3) if loud else []
            rows.append((START + timedelta(minutes=2 * window, seconds=draw.randrange(120)), " ".join(words)))
    rows += rows[:10] + [(None, "storm storm"), (START, None), (START + timedelta(hours=9), "...")]
    found = word_bursts(spark.createDataFrame(rows, "ts timestamp, body string")).collect()
    minutes = [tuple((at.astimezone(timezone.utc) - START) // timedelta(minutes=2)
                     for at in (row.burst_start, row.burst_end)) for row in found]
    assert len(found) > 1
    assert {(row.word, *at, row.n, round(row.weight, 6)) for row, at in zip(found, minutes, strict=True)} == plain(rows)


def test_without_words_there_are_no_bursts(spark):
    rows = [(START, "..."), (None, "word")]
    assert word_bursts(spark.createDataFrame(rows, "ts timestamp, body string")).count() == 0
