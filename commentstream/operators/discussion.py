"""Who replies to whom, how much discussion a comment or author draws, and how late comments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentstream.functions.text import words
from commentstream.operators.filters import named_author
from commentstream.operators.running import running_max
from commentstream.operators.windows import flatten_window
from commentstream.operators.words import filter_word_list
from commentstream.session import checkpoint_root


def _replied_to():
    """The comment id that a reply's ``parent_id`` names; null for other parents."""
    parent = F.col("parent_id")
    return F.when(parent.startswith("t1_"), F.substring(parent, F.lit(4), F.length(parent)))


def reply_fanout(nodes: DataFrame) -> DataFrame:
    """``id, link_id, replies, thread_rank`` for ``nodes`` (``id, link_id, parent_id``, ids unique).

    Ranks come from the number of comments per thread and reply count. A thread
    has few distinct reply counts, however many comments it has.
    """
    replies = nodes.select(_replied_to().alias("id")).where("id is not null").groupBy("id").agg(
        F.count("*").alias("replies"))
    counted = nodes.select("id", "link_id").join(replies, "id", "left").select(
        "id", "link_id", F.coalesce("replies", F.lit(0)).cast("long").alias("replies"))
    more = Window.partitionBy("link_id").orderBy(F.col("replies").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("link_id", "replies").agg(F.count("*").alias("n")).select(
        F.col("link_id").alias("thread"), F.col("replies").alias("of_replies"),
        (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("thread_rank"))
    return counted.join(ranks, F.col("link_id").eqNullSafe(F.col("thread")) & (F.col("replies") == F.col("of_replies"))
                        ).select("id", "link_id", "replies", "thread_rank")


def author_influence(nodes: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``author, received, influence`` over replies between named authors.

    ``nodes`` has ``id, parent_id, author`` with unique ids. Each round passes
    every author's value on to those they replied to, in proportion to the
    replies; authors who gave none pass theirs to everybody. Each round is
    checkpointed; only one sum a round reaches the driver.
    """
    checkpoint_root(nodes.sparkSession)
    named = nodes.where(named_author("exact"))
    asked = named.select(F.col("id").alias("parent"), F.col("author").alias("to"))
    replies = (named.select(_replied_to().alias("parent"), F.col("author").alias("from")).join(asked, "parent")
               .where(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.count("*").alias("n"))).checkpoint()
    given = replies.groupBy(F.col("from").alias("author")).agg(F.sum("n").alias("given"))
    received = replies.groupBy(F.col("to").alias("author")).agg(F.sum("n").alias("received"))
    authors = given.join(received, "author", "full").select(
        "author", "given", F.coalesce("received", F.lit(0)).cast("long").alias("received")).checkpoint()
    total = authors.count()
    if not total:
        return authors.select("author", "received", F.lit(None).cast("double").alias("influence"))
    current = authors.withColumn("influence", F.lit(1.0 / total))
    for _ in range(rounds):
        spare = current.where("given is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        passed = (replies.join(current.select(F.col("author").alias("from"), "given", "influence"), "from")
                  .groupBy(F.col("to").alias("author"))
                  .agg(F.sum(F.col("influence") * F.col("n") / F.col("given")).alias("passed")))
        current = authors.join(passed, "author", "left").withColumn(
            "influence", F.lit((1 - damping + damping * spare) / total)
            + damping * F.coalesce("passed", F.lit(0.0))).drop("passed").checkpoint()
    return current.select("author", "received", "influence")


def case_variants(comments: DataFrame) -> DataFrame:
    """``lower_name, subreddit, comments`` for names that occur in several spellings."""
    spellings = comments.where("subreddit is not null").groupBy("subreddit").agg(F.count("*").alias("comments"))
    lower = spellings.withColumn("lower_name", F.lower("subreddit"))
    return lower.withColumn("n", F.count("*").over(Window.partitionBy("lower_name"))).where("n > 1").select(
        "lower_name", "subreddit", "comments")


def late_arrivals(comments: DataFrame, delay: str = "10 minutes", size: str = "2 minutes") -> DataFrame:
    """Comments per window, those behind the watermark on arrival, and those whose window had closed.

    ``comments`` arrive in the order of ``broker_ts`` and ``msg_id``; the
    watermark is the latest ``ts`` that arrived earlier, minus ``delay``.
    """
    arrived = running_max(comments.where("ts is not null").select("msg_id", "broker_ts", "ts"), F.col("ts"),
                          ("broker_ts", "msg_id"), F.date_trunc("second", "broker_ts"),
                          F.date_trunc("hour", "broker_ts"), "latest")
    windowed = flatten_window(arrived.select(
        F.window("ts", size).alias("window"), "ts", (F.col("latest") - F.expr(f"INTERVAL {delay}")).alias("watermark")))
    return windowed.groupBy("window_start", "window_end").agg(
        F.count("*").alias("arrived"), F.count_if(F.col("ts") < F.col("watermark")).alias("late"),
        F.count_if(F.col("window_end") <= F.col("watermark")).alias("lost"))


def mentions(comments: DataFrame, word_list: DataFrame) -> DataFrame:
    """``msg_id, author, body, word``: each listed word once for every comment whose body has it."""
    found = comments.select("msg_id", "author", "body", F.explode(F.array_distinct(words("body"))).alias("word"))
    return filter_word_list(found, word_list, keep=True)


def word_report(mentioned: DataFrame, word_list: DataFrame) -> DataFrame:
    """Comments, authors and sentiment per listed word; ``mentioned`` has ``word, author, sentiment``."""
    author = F.when(named_author("exact"), F.col("author"))
    found = mentioned.groupBy("word").agg(
        F.count("*").alias("comments"), F.count_distinct(author).alias("authors"),
        F.avg("sentiment").alias("mean_sentiment"), F.count_if(F.col("sentiment") > 0).alias("positive"),
        F.count_if(F.col("sentiment") < 0).alias("negative"))
    return word_list.select("word").join(found, "word", "left").na.fill(
        0, ["comments", "authors", "positive", "negative"])
