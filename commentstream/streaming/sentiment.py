"""Sentiment of a live comment stream.

Every comment is scored as it arrives. Feeds join each micro batch's words with the
dictionary and the lexicon, whatever their size; windowed reports use the SQL function
``Sentiment(text)``. Both correct words from the dictionary alone, so a comment's score
does not depend on what came before it and equals the score of a batch job.

Windowed reports keep each batch's scores by 2-minute window and re-aggregate
only the windows a batch touched (see ``streaming.windows``), so late comments
update their old windows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.operators.filters import filter_regex, live_body, named_author
from commentstream.operators.parsing import parse_comments
from commentstream.operators.sentiment import sentiment_label
from commentstream.operators.windows import tumbling_agg
from commentstream.plans.sentiment import model_for, register_sentiment_function
from commentstream.sources.topics import read_topic
from commentstream.streaming.runner import StreamRun, read_output, run_available
from commentstream.streaming.windows import run_windowed_report

TUMBLE = timedelta(minutes=2)


def _scored(spark: SparkSession, folder: str, keep: list[str], max_files: int | None) -> DataFrame:
    """``ts``, the ``keep`` fields and ``sentiment`` of every comment with a time."""
    register_sentiment_function(spark, folder)
    topic = read_topic(spark, folder, streaming=True, max_files_per_trigger=max_files)
    c = parse_comments(topic, fields=(*keep, "body")).where(F.col("ts").isNotNull())
    return c.select("ts", *keep, F.expr("Sentiment(body)").alias("sentiment"))


def _by_window(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.withColumn("pane", F.window("ts", "2 minutes").start)


def category_sentiment_by_window(spark: SparkSession, folder: str, max_files: int | None = None,
                                 run_root: str | None = None) -> DataFrame:
    """Mean comment sentiment per subreddit in 2-minute windows of a stream."""
    def report(scored: DataFrame) -> DataFrame:
        cats = scored.withColumnRenamed("subreddit", "category")
        return tumbling_agg(cats, "ts", "2 minutes", ["category"],
                            [F.count("sentiment").alias("scored"), F.avg("sentiment").alias("mean_sentiment")])

    return run_windowed_report(spark, "category_sentiment_stream", _scored(spark, folder, ["subreddit"], max_files),
                               _by_window, report, window=TUMBLE, run_root=run_root)


def label_counts_by_window(spark: SparkSession, folder: str, max_files: int | None = None,
                           run_root: str | None = None) -> DataFrame:
    """Comments per sentiment label in 2-minute windows of a stream."""
    def report(scored: DataFrame) -> DataFrame:
        labelled = scored.withColumn("label", sentiment_label("sentiment"))
        return tumbling_agg(labelled, "ts", "2 minutes", ["label"], [F.count(F.lit(1)).alias("n")])

    return run_windowed_report(spark, "label_counts_stream", _scored(spark, folder, [], max_files),
                               _by_window, report, window=TUMBLE, run_root=run_root)


def sentiment_feed(spark: SparkSession, folder: str, pattern: str | None = None,
                   topics=("comments.live", "comments.backfill"), max_files: int | None = None,
                   run_root: str | None = None) -> DataFrame:
    """Distinct live comments of both topics with their score, most positive first.

    Each micro batch stores its distinct (ts, subreddit, body) rows; the score
    depends on the body alone, so the distinct rows of all batches are the feed
    over all comments.
    """
    run = StreamRun.at(spark, "sentiment_feed" if pattern is None else "keyword_sentiment_feed", run_root)
    topic = read_topic(spark, folder, streaming=True, topics=topics, max_files_per_trigger=max_files)
    c = parse_comments(topic, fields=("subreddit", "body", "author"))
    kept = c.where(F.col("ts").isNotNull() & named_author("exact") & live_body("exact", drop_empty=False))
    if pattern is not None:
        kept = filter_regex(kept, pattern)

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.select("ts", "subreddit", "body").distinct()
        return model_for(batch.sparkSession, folder, rows).score_frame(rows, "body", out="se_val").select(
            "ts", "subreddit", "body", "se_val")

    run_available(kept, run, "append", transform=score)
    return read_output(spark, run).distinct().orderBy(F.col("se_val").desc_nulls_last())
