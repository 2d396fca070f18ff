"""Related categories against a plain loop, with authors that comment in very many categories."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from commentstream.operators.overlap import _next_by_size, related_categories


def plain(rows, most):
    members = defaultdict(set)
    for category, author in rows:
        members[category].add(author)
    out = set()
    for category, mine in members.items():
        scored = sorted((-len(mine & theirs) / len(mine | theirs), name, len(mine & theirs))
                        for name, theirs in members.items() if name != category and mine & theirs)
        out |= {(category, rank, name, shared, -score)
                for rank, (score, name, shared) in enumerate(scored[:most], 1)}
    return out


@pytest.mark.parametrize("everywhere", [0, 1, 3])
def test_equals_a_plain_loop(spark, everywhere):
    draw = random.Random(everywhere)
    names = [f"c{i:02}" for i in range(60)]
    rows = [(draw.choice(names), f"a{draw.randrange(90)}") for _ in range(250)]
    rows += [(name, f"bot{i}") for i in range(everywhere) for name in names if i == 0 or draw.random() < 0.7]
    rows += rows[:20]
    frame = spark.createDataFrame(rows, "subreddit string, author string")
    got = {tuple(row) for row in related_categories(frame, most=3, busy_categories=4).collect()}
    assert got == plain(rows, 3)


def test_categories_with_equal_sets_end_the_search_at_once(spark):
    rows = [(f"c{i:03}", "bot") for i in range(200)]
    frame = spark.createDataFrame(rows, "subreddit string, author string")
    assert {tuple(row) for row in related_categories(frame, most=2, busy_categories=4).collect()} == plain(rows, 2)
    assert related_categories(frame.limit(0)).count() == 0


def test_a_longer_search_leaves_out_the_places_reached_before(spark):
    members = spark.createDataFrame([(name, "bot") for name in "abcdef"], "category string, author string")
    sizes = spark.createDataFrame([(name, 9 - i) for i, name in enumerate("abcdef")], "category string, size long")
    found = [[row["related"] for row in _next_by_size(members, sizes, *places).orderBy("place").collect()]
             for places in ((0, 2), (2, 8))]
    assert found == [["f", "e"], ["d", "c", "b", "a"]]


def test_pairs_found_early_keep_their_direct_authors_in_longer_searches(spark):
    """Small categories of bots alone come first, so the search goes on after the direct pairs are ranked."""
    rows = [(f"s{i:02}", bot) for i in range(40) for bot in ("bot1", "bot2")]
    rows += [(name, author) for name in ("big1", "big2", "big3", "") for author in (
        "bot1", "bot2", "bot3", *(f"{name[:3]}{i}" for i in range(6)), *(f"own {name} {i}" for i in range(4)))]
    rows += [(f"t{i:02}", "bot3") for i in range(20)]
    frame = spark.createDataFrame(rows + rows[::3], "subreddit string, author string")
    assert {tuple(row) for row in related_categories(frame, most=3, busy_categories=6).collect()} == plain(rows, 3)
