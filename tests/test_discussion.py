"""Reports on replies, arrival order and subtitles, on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from commentstream.operators.discussion import author_influence
from commentstream.operators.running import running_max
from commentstream.operators.subtitles import subtitle_cues


def test_influence_equals_a_plain_loop(spark):
    draw = random.Random(5)
    names = ["ann", "bo", "cy", "di", "[deleted]", None]
    rows = [(f"c{i}", draw.choice(["t3_x", "t1_gone", None, f"t1_c{draw.randrange(60)}"]), draw.choice(names))
            for i in range(60)]
    by_id = {row[0]: row[2] for row in rows}
    replies = [(author, by_id[parent[3:]]) for _, parent, author in rows
               if parent and parent.startswith("t1_") and parent[3:] in by_id]
    replies = [(a, b) for a, b in replies if a != b and not {a, b} & {None, "[deleted]"}]
    authors = {name for pair in replies for name in pair}
    value = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(20):
        new = dict.fromkeys(authors, 0.15 / len(authors))
        for name in authors:
            to = [b for a, b in replies if a == name] or list(authors)
            for other in to:
                new[other] += 0.85 * value[name] / len(to)
        value = new
    got = author_influence(spark.createDataFrame(rows, "id string, parent_id string, author string")).collect()
    assert {row.author: row.received for row in got} == {a: sum(b == a for _, b in replies) for a in authors}
    assert {row.author: row.influence for row in got} == pytest.approx(value)
    assert sum(row.influence for row in got) == pytest.approx(1)


def test_influence_without_replies_is_empty(spark):
    nodes = spark.createDataFrame([("a", "t3_x", "ann")], "id string, parent_id string, author string")
    assert author_influence(nodes).collect() == []


def test_running_max_carries_over_spans(spark):
    draw = random.Random(3)
    values = [draw.choice([None, draw.randrange(1000)]) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(values)), "at long, value int").repartition(7)
    got = running_max(rows, F.col("value"), ["at"], F.floor(F.col("at") / 4), F.floor(F.col("at") / 20), "before")
    for row in got.collect():
        assert row.before == max((v for v in values[:row.at] if v is not None), default=None)


def test_cues_end_at_empty_and_timing_lines(spark):
    lines = ["stray", "1", "00:00:01,500 --> 00:00:02,000", "Hello", " ", "there", "", "left out",
             "00:00:05,000 --> 00:00:04,000", "01:00:00,000 --> 01:00:00,001", "last", "00:00:01,500 --> 00:00:02,000 "]
    far = 1 << 33  # line numbers may leave gaps of any size
    frame = spark.createDataFrame([(i + (far if i > 4 else 0), line) for i, line in enumerate(lines)],
                                  "line_no long, line string")
    assert sorted(map(tuple, subtitle_cues(frame).collect())) == [
        (2, 1500, 2000, "Hello\n \nthere"), (far + 8, 5000, 4000, ""),
        (far + 9, 3_600_000, 3_600_001, "last\n00:00:01,500 --> 00:00:02,000 ")]
