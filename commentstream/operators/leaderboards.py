"""Windowed reports over comments: likes, down-votes, rising comments and the
sliding top lists.

Every function takes comments with an event time ``ts`` (see
``parsing.parse_comments``) and returns ``window_start, window_end, ...``.
Tumbling reports are single aggregations and run unchanged on streams.
Sliding top lists use panes (see ``windows``) and rank per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentstream.functions.text import strip_newlines, words
from commentstream.operators.filters import live_body, named_author, vote_bounds
from commentstream.operators.windows import (
    flatten_window, pane_sums, pane_top_rows, sliding_sum, spread_panes, top_k_per_window, tumbling_agg)
from commentstream.operators.words import filter_word_list

TUMBLING = "2 minutes"
SLIDING = "60 minutes"
SLIDE = "1 minute"


def likes_by_category(comments: DataFrame, with_messages: bool = False,
                      size: str = TUMBLING) -> DataFrame:
    """Sum of ``ups`` per window and subreddit (``category``), no filter.

    With ``with_messages`` also ``messages``: comments with a non-null body.
    """
    aggs = [F.sum(F.col("ups").cast("bigint")).alias("likes")]
    if with_messages:
        aggs.append(F.count("body").alias("messages"))
    cats = comments.withColumnRenamed("subreddit", "category")
    return tumbling_agg(cats, "ts", size, ["category"], aggs)


def downvoted_authors(comments: DataFrame, per_author: bool = False,
                      size: str = TUMBLING) -> DataFrame:
    """Down-votes (``ups < 0``) of named authors per window.

    Groups by author and vote value together (the default), so
    votes -2, -2 and -5 give rows -4 and -5; ``per_author`` sums them to -9.
    """
    kept = comments.where(vote_bounds("ups", below=0) & named_author("exact"))
    keys = ["author"] if per_author else ["author", "ups"]
    out = tumbling_agg(kept, "ts", size, keys,
                       [F.sum(F.col("ups").cast("bigint")).alias("dislikes")])
    return out.select("window_start", "window_end", "author", "dislikes")


def rising_bodies(comments: DataFrame, above: int = 50, size: str = TUMBLING) -> DataFrame:
    """Distinct live comments scoring above ``above`` per window, bodies unchanged."""
    kept = comments.where(vote_bounds("score", above=above) & named_author("exact")
                          & live_body("exact", drop_empty=True))
    return tumbling_agg(kept, "ts", size, ["score", "author", "subreddit", "body"], [])


def rising_comments(comments: DataFrame, above: int = 50, size: str = TUMBLING) -> DataFrame:
    """``rising_bodies`` with line feeds removed after deduplication."""
    return rising_bodies(comments, above, size).select("window_start", "window_end", "score", "author", "subreddit",
                           strip_newlines("body").alias("message"))


def highest_rising(rising: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` highest-scoring of distinct ``rising_bodies``, numbered by ``rank``."""
    order = [F.col("score").desc(), *(F.col(name).asc_nulls_last() for name in (
        "window_start", "author", "subreddit", "message", "body"))]
    first = rising.withColumn("message", strip_newlines("body")).orderBy(*order).limit(rows)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def category_panes(comments: DataFrame) -> DataFrame:
    """``pane, category, part``: comments per one-minute pane and subreddit."""
    cats = comments.where(F.col("subreddit").isNotNull()).withColumnRenamed("subreddit", "category")
    return pane_sums(cats, "ts", SLIDE, ["category"])


def rank_category_panes(panes: DataFrame, k: int = 10) -> DataFrame:
    counts = spread_panes(panes, SLIDING, SLIDE, ["category"])
    return top_k_per_window(counts, [F.col("n").desc(), F.col("category").asc()], k)


def top_categories(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most commented subreddits per sliding window."""
    return rank_category_panes(category_panes(comments), k)


def top_authors(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active named authors per sliding window; authors whose
    name starts with ``[deleted]`` are left out."""
    kept = comments.where(named_author("prefix"))
    counts = sliding_sum(kept, "ts", SLIDING, SLIDE, ["author"], first=k)
    return top_k_per_window(counts, [F.col("n").desc(), F.col("author").asc()], k)


def body_words(comments: DataFrame) -> DataFrame:
    """``ts, word`` for every word of every body (null bodies give none)."""
    return comments.where(F.col("ts").isNotNull()).select(
        "ts", F.explode(words("body")).alias("word"))


def word_panes(comments: DataFrame, word_list: DataFrame) -> DataFrame:
    """``pane, word, part``: unlisted word occurrences per one-minute pane."""
    unlisted = filter_word_list(body_words(comments), word_list, keep=False)
    return pane_sums(unlisted, "ts", SLIDE, ["word"])


def rank_word_panes(panes: DataFrame, k: int = 50) -> DataFrame:
    counts = spread_panes(panes, SLIDING, SLIDE, ["word"])
    return top_k_per_window(counts, [F.col("n").desc(), F.col("word").asc()], k)


def trending_words(comments: DataFrame, word_list: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most used unlisted words per sliding window."""
    return rank_word_panes(word_panes(comments, word_list), k)


def tracked_topic_words(comments: DataFrame, word_list: DataFrame) -> DataFrame:
    """Mentions of each listed word per sliding window, every word kept."""
    listed = filter_word_list(body_words(comments), word_list, keep=True)
    return sliding_sum(listed, "ts", SLIDING, SLIDE, ["word"])


def liked_order() -> list:
    """Most liked first, then subreddit, body and author; nulls last everywhere."""
    return [F.col("ups").desc_nulls_last(), F.col("subreddit").asc_nulls_last(),
            F.col("body").asc_nulls_last(), F.col("author").asc_nulls_last()]


LIKED_COLUMNS = ("ups", "subreddit", "body", "author")


def liked_panes(comments: DataFrame, k: int = 50) -> DataFrame:
    """``pane, ts, ups, subreddit, body, author``: each pane's ``k`` most liked
    comments, the only candidates any window covering the pane can rank."""
    return pane_top_rows(comments, "ts", SLIDE, liked_order(), k, LIKED_COLUMNS)


def rank_liked_panes(panes: DataFrame, k: int = 50) -> DataFrame:
    spread = panes.select(F.window("pane", SLIDING, SLIDE).alias("window"), *LIKED_COLUMNS)
    return top_k_per_window(flatten_window(spread), liked_order(), k)


def top_liked_comments(comments: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most liked single comments per sliding window, unfiltered."""
    return rank_liked_panes(liked_panes(comments, k), k)
