"""Streaming jobs over the comment topic, the course views and the server log.

Each ``*_job`` function takes a streaming DataFrame and a ``StreamRun`` and
processes what the source holds; each query function of ``(spark, folder)``
streams the folder's tables through its job and returns the job's durable
result as a batch DataFrame. Its ``run_root`` is the folder of an earlier run to
resume, or a ``StreamRun`` that also sets a trigger and a target. The transformations are the batch operators of
``commentstream.operators``, so a stream's final result equals the batch
result over the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentstream.functions.json import json_object, json_object_parsed, parse_json_object, utf8_text
from commentstream.functions.text import log_event_time, log_level
from commentstream.operators import courses, leaderboards
from commentstream.operators.filters import live_body, named_author, filter_regex
from commentstream.operators.parsing import ENVELOPE_COLUMNS, parse_comments, parse_texts, with_validity
from commentstream.plans.common import FIELDS_SQL, with_comments
from commentstream.session import run_folder
from commentstream.sources.tables import read_table, stream_table
from commentstream.sources.topics import decode_messages, publish, read_topic
from commentstream.streaming.runner import StreamRun, read_output, run_available, start
from commentstream.streaming.windows import run_windowed_report

log = logging.getLogger(__name__)

COMMENT_TOPICS = ("comments.live", "comments.backfill")


def topic_stream(spark: SparkSession, folder: str, topics=None, max_files: int | None = None) -> DataFrame:
    return read_topic(spark, folder, streaming=True, topics=topics, max_files_per_trigger=max_files)


# ---- complete-mode reports -------------------------------------------------

def complete_report(spark: SparkSession, job: str, report: DataFrame,
                    run_root: str | None = None) -> DataFrame:
    """Runs an aggregating stream in complete mode: each trigger writes the
    whole current table; the result is the last one. Passing the
    ``run_root`` of an earlier run resumes it from its checkpoint, with the
    aggregation state restored."""
    run = StreamRun.at(spark, job, run_root)
    run_available(report, run, "complete")
    return read_output(spark, run, output_mode="complete")


def likes_by_category(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Likes per subreddit in 2-minute windows, most liked first, streamed in complete mode."""
    c = parse_comments(topic_stream(spark, folder), fields=("subreddit", "ups"))
    return complete_report(spark, "likes_by_category", leaderboards.likes_by_category(c), run_root) \
        .orderBy(F.col("likes").desc())


def downvoted_authors(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    c = parse_comments(topic_stream(spark, folder), fields=("author", "ups"))
    return complete_report(spark, "downvoted_authors", leaderboards.downvoted_authors(c), run_root)


def rising_comments(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    c = parse_comments(topic_stream(spark, folder), fields=("score", "author", "subreddit", "body"))
    return complete_report(spark, "rising_comments", leaderboards.rising_comments(c), run_root) \
        .orderBy(F.col("score").desc())


RISING_SCHEMA = ("window_start timestamp, window_end timestamp, score int, author string, subreddit string, "
                 "body string, message string, rank int")


def live_rising_report(spark: SparkSession, folder: str, rows: int = 15, max_files: int | None = None,
                       run_root: str | None = None) -> DataFrame:
    """The ``rows`` highest-scoring rising comments so far, replaced on every trigger.

    Each trigger ranks its own rising comments with those of the report before,
    so nothing but the report is kept. Returns the last report.
    """
    run = StreamRun.at(spark, "live_rising_report", run_root)
    if not run.to_files:
        raise ValueError("the report reads its last version back and needs a file format")
    c = parse_comments(topic_stream(spark, folder, max_files=max_files),
                       fields=("score", "author", "subreddit", "body"))

    def renew(batch: DataFrame, batch_id: int) -> DataFrame:
        rising = leaderboards.rising_bodies(batch)
        if batch_id:
            before = spark.read.format(run.fmt).schema(RISING_SCHEMA).load(f"{run.output}/batch_id={batch_id - 1}")
            rising = rising.unionByName(before.select(*rising.columns)).distinct()
        return leaderboards.highest_rising(rising, rows)

    run_available(c, run, "append", transform=renew)
    schema = spark.createDataFrame([], RISING_SCHEMA).schema
    return read_output(spark, run, schema, "complete").select(
        "rank", "window_start", "window_end", "score", "author", "subreddit", "message").orderBy("rank")


def replay_dump_through_topic(spark: SparkSession, folder: str, topic_root: str | None = None,
                              run_root: str | None = None) -> DataFrame:
    """Publishes the comment dump to a topic and sums likes per subreddit from what a stream consumes there.

    Every call publishes the dump of ``folder`` to the topic in ``topic_root`` (a
    new one by default); with ``run_root`` the consumer goes on where it stopped.
    """
    topic_root = topic_root or run_folder(spark, "replay")
    publish(read_table(spark, folder, "comment_dump"), "line", f"{topic_root}/replayed.parquet", "comments.replayed")
    consumed = read_topic(spark, topic_root, "replayed", streaming=True)
    likes = leaderboards.likes_by_category(parse_comments(consumed, fields=("subreddit", "ups")))
    return complete_report(spark, "replay_dump_through_topic", likes, run_root)


def watch_time_tumbling(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Seconds watched per course in 2-minute windows of the view stream."""
    views = stream_table(spark, folder, "course_views")
    named = courses.lookup_course_names(views, read_table(spark, folder, "courses"))
    return complete_report(spark, "watch_time_tumbling", courses.watch_time_tumbling(named), run_root)


def log_levels_sliding(spark: SparkSession, folder: str, max_files: int | None = None,
                       run_root: str | None = None) -> DataFrame:
    """Lines per level over 2-minute windows sliding every 2 seconds, kept
    incrementally: each batch stores its 2-second pane counts and only the
    windows it touched are recounted (see ``streaming.windows``)."""
    from datetime import timedelta

    from commentstream.operators.windows import pane_sums, spread_panes

    lines = stream_table(spark, folder, "server_log", max_files_per_trigger=max_files)
    timed = lines.select(log_level("line").alias("level"), log_event_time("line").alias("ts"))
    return run_windowed_report(
        spark, "log_levels_sliding", timed,
        lambda batch, _: pane_sums(batch, "ts", "2 seconds", ["level"]),
        lambda panes: spread_panes(panes, "2 minutes", "2 seconds", ["level"]),
        window=timedelta(minutes=2), run_root=run_root)


def watch_time_sliding(spark: SparkSession, folder: str, max_files: int | None = None,
                       run_root: str | None = None) -> DataFrame:
    """Courses ranked by seconds watched per sliding hour, maintained as views stream in."""
    views = stream_table(spark, folder, "course_views", max_files_per_trigger=max_files)
    named = courses.lookup_course_names(views, read_table(spark, folder, "courses"))
    return run_windowed_report(spark, "watch_time_sliding", named.select("viewed_at", "course_name"),
                               lambda batch, _: courses.watch_panes(batch), courses.rank_watch_panes,
                               run_root=run_root)


def likes_by_category_watermarked(spark: SparkSession, folder: str, delay: str = "10 minutes",
                                  run_root: str | None = None) -> DataFrame:
    """Likes per subreddit in 2-minute windows, in append mode.

    A window is emitted once the watermark (latest event time seen minus
    ``delay``) passes its end, and rows older than the watermark are
    dropped, so the state holds only open windows.
    """
    c = parse_comments(topic_stream(spark, folder), fields=("subreddit", "ups"))
    watermarked = c.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    report = leaderboards.likes_by_category(watermarked)
    return append_stream(spark, "likes_by_category_watermarked", report, run_root)


def dedupe_comments_by_id(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """One message per comment id (earliest broker time, then smallest
    msg_id), kept as a streaming aggregation in complete mode."""
    from commentstream.operators.aggregates import first_copy

    c = parse_comments(topic_stream(spark, folder), fields=("id",), keep=("msg_id", "broker_ts"))
    return complete_report(spark, "dedupe_comments_by_id",
                           first_copy(c, "id", ["broker_ts", "msg_id"], ["msg_id"]), run_root)


def distinct_comments(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Distinct (subreddit, author, body, score) over the topic stream."""
    from commentstream.operators.aggregates import distinct_rows

    keys = ["subreddit", "author", "body", "score"]
    c = parse_comments(topic_stream(spark, folder), fields=keys)
    return complete_report(spark, "distinct_comments", distinct_rows(c, keys), run_root)


# ---- sliding rankings ----------------------------------------------------

def top_categories(spark: SparkSession, folder: str, max_files: int | None = None,
                   run_root: str | None = None) -> DataFrame:
    """Ten most commented subreddits per sliding window, maintained as the
    topic streams in (``max_files`` files per micro batch)."""
    rows = parse_comments(topic_stream(spark, folder, max_files=max_files), fields=("subreddit",))
    return run_windowed_report(spark, "top_categories", rows.select("ts", "subreddit"),
                               lambda batch, _: leaderboards.category_panes(batch),
                               leaderboards.rank_category_panes,
                               run_root=run_root)


def top_liked_comments(spark: SparkSession, folder: str, max_files: int | None = None,
                       run_root: str | None = None) -> DataFrame:
    rows = parse_comments(topic_stream(spark, folder, max_files=max_files),
                          fields=("ups", "subreddit", "body", "author"))
    return run_windowed_report(spark, "top_liked_comments",
                               rows.select("ts", "ups", "subreddit", "body", "author"),
                               lambda batch, _: leaderboards.liked_panes(batch),
                               leaderboards.rank_liked_panes,
                               run_root=run_root)


def trending_words(spark: SparkSession, folder: str, max_files: int | None = None,
                   run_root: str | None = None) -> DataFrame:
    rows = parse_comments(topic_stream(spark, folder, max_files=max_files), fields=("body",))
    word_list = read_table(spark, folder, "topic_words")
    return run_windowed_report(spark, "trending_words", rows.select("ts", "body"),
                               lambda batch, _: leaderboards.word_panes(batch, word_list),
                               leaderboards.rank_word_panes, run_root=run_root)


# ---- topic reading ---------------------------------------------------------

def append_stream(spark: SparkSession, job: str, stream: DataFrame,
                  run_root: str | None = None) -> DataFrame:
    """Runs a stream in append mode (resuming ``run_root`` when given) and
    returns everything it has written."""
    run = StreamRun.at(spark, job, run_root)
    run_available(stream, run, "append")
    return read_output(spark, run)


def read_topic_stream(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Every message of the topic once, payload decoded, from the earliest
    offset; consumed offsets are kept in the run's checkpoint."""
    return append_stream(spark, "read_topic", decode_messages(topic_stream(spark, folder)), run_root)


def union_topics(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """The live and backfill topics read as one stream; duplicates stay."""
    stream = decode_messages(topic_stream(spark, folder, topics=COMMENT_TOPICS), with_topic=True)
    return append_stream(spark, "union_topics", stream, run_root)


def read_log_stream(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """Server log lines as a stream, unchanged."""
    return append_stream(spark, "read_log_stream",
                         stream_table(spark, folder, "server_log").select("line_id", "line"), run_root)


def read_comment_dump(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Parsed comments of every dump line holding a JSON object.

    Lines that are not JSON objects are counted and logged apart. Batch and
    incremental reads give the same rows.
    """
    log.warning("read_comment_dump: %d lines are not JSON objects", count_bad_dump_lines(spark, folder))
    if streaming:
        lines = stream_table(spark, folder, "comment_dump")
        return append_stream(spark, "read_comment_dump", parse_texts(lines, "line"))
    lines = read_table(spark, folder, "comment_dump")
    return parse_texts(lines, "line")


def count_bad_dump_lines(spark: SparkSession, folder: str) -> int:
    """Number of dump lines that are not JSON objects (blank or broken)."""
    lines = read_table(spark, folder, "comment_dump")
    return with_validity(lines, "line").where(~F.col("valid")).count()


# ---- archives --------------------------------------------------------------

ARCHIVE_COLUMNS = ENVELOPE_COLUMNS


def archive_batch(batch: DataFrame, batch_id: int, quarantine: str) -> DataFrame:
    """One micro batch of the archive: rejected messages are written to the
    batch's quarantine folder; the valid ones are returned as documents."""
    judged = with_validity(batch)
    rejected = judged.where(~F.col("valid")).select(*ARCHIVE_COLUMNS, "msg_value")
    rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    return judged.where("valid").select(*ARCHIVE_COLUMNS, utf8_text("msg_value").alias("document"))


def archive_job(messages: DataFrame, run: StreamRun, quarantine: str) -> None:
    """Stores each valid message unchanged as a document, with its envelope;
    other messages go to ``quarantine``.

    A batch replayed after a failure overwrites its own folders, so restarts
    neither lose nor double documents.
    """
    run_available(messages, run, "append",
                  transform=lambda batch, batch_id: archive_batch(batch, batch_id, quarantine))


def archive_raw_messages(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """The archive of valid messages (resuming ``run_root`` when given)."""
    run = StreamRun.at(spark, "archive_raw_messages", run_root)
    archive_job(topic_stream(spark, folder), run, f"{run.root}/quarantine")
    rejected = spark.read.parquet(f"{run.root}/quarantine").count()
    log.warning("archive_raw_messages: %d messages quarantined", rejected)
    return read_output(spark, run)


def resume_comment_ingest(spark: SparkSession, folder: str, run_root: str | None = None) -> DataFrame:
    """The archive's ``msg_id, document`` after a stop: it is stopped once its first micro
    batch is stored, wherever it is by then, and a new run goes on from the saved progress.

    The stopped run takes one file a batch, the new one all that is left at once.
    """
    run = StreamRun.at(spark, "resume_comment_ingest", run_root)
    quarantine = f"{run.root}/quarantine"
    query = start(topic_stream(spark, folder, max_files=1), StreamRun(run.root, every="0 seconds"),
                  transform=lambda batch, batch_id: archive_batch(batch, batch_id, quarantine))
    while query.isActive and not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    archive_job(topic_stream(spark, folder), run, quarantine)
    return read_output(spark, run).select("msg_id", "document")


# DuckDB: every valid message once, with its text unchanged.
RESUME_COMMENT_INGEST_SQL = with_comments("SELECT msg_id, s AS document FROM valid")


def archive_comment_field(spark: SparkSession, folder: str, field: str = "author",
                          run_root: str | None = None) -> DataFrame:
    """One document ``{key: <field>}`` per valid message of the stream."""
    run = StreamRun.at(spark, "archive_comment_field", run_root)

    def keyed(batch: DataFrame, batch_id: int) -> DataFrame:
        # One parse per message gives both the verdict and the chosen field.
        text = F.col("msg_value").cast("string")
        parsed = parse_json_object(text, T.StructType([T.StructField(field, T.StringType())]))
        judged = batch.select("msg_id", "topic", "topic_partition", "msg_offset", F.inline(F.array(
            F.struct(json_object_parsed(text, parsed).alias("valid"),
                     json_object(parsed)[field].alias("key")))))
        bad = judged.where(~F.col("valid")).select("msg_id", "topic", "topic_partition", "msg_offset")
        bad.write.mode("overwrite").parquet(f"{run.root}/rejected/batch_id={batch_id}")
        return judged.where("valid").select("msg_id", "key")

    run_available(topic_stream(spark, folder), run, "append", transform=keyed)
    log.warning("archive_comment_field: %d messages rejected",
                spark.read.parquet(f"{run.root}/rejected").count())
    return read_output(spark, run)


def enrich_and_store(spark: SparkSession, folder: str,
                     analysed_at: str = "2026-05-04T12:00:00Z", run_root: str | None = None) -> DataFrame:
    """Enriches every valid message of the topic stream and stores it.

    Each stored document is the original JSON object with
    ``current_timestamp``, ``sentiment_value`` and ``sentiment_value_num``
    appended. Batches land in their own folders, so a restart neither loses
    nor doubles documents. Returns the added fields read back per msg_id.
    """
    from commentstream.plans.io import ENRICHED_SCHEMA, enrich_documents, json_documents

    run = StreamRun.at(spark, "enrich_and_store", run_root)
    # A batch is kept for its vocabulary and its scores, so parse it before.
    run_available(json_documents(topic_stream(spark, folder)), run, "append",
                  transform=lambda batch, batch_id: enrich_documents(batch, folder, analysed_at))
    stored = read_output(spark, run)
    fields = F.from_json("document", ENRICHED_SCHEMA)
    return stored.select("msg_id", fields.alias("f")).select(
        "msg_id", "f.current_timestamp", "f.sentiment_value", "f.sentiment_value_num")


# ---- sentiment feeds ------------------------------------------------------

def sentiment_feed_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                          run_root: str | None = None) -> DataFrame:
    """The sentiment feed over both comment topics read as one stream, scored
    by joins with the word lists (see ``streaming.sentiment``)."""
    from commentstream.streaming.sentiment import sentiment_feed

    return sentiment_feed(spark, folder, pattern, COMMENT_TOPICS, run_root=run_root)


def keyword_sentiment_feed(spark: SparkSession, folder: str, pattern: str = "zorvex|vantrix",
                           run_root: str | None = None) -> DataFrame:
    return sentiment_feed_stream(spark, folder, pattern, run_root)


# ---- reference SQL (DuckDB) for the streamed results ----------------------

READ_LOG_STREAM_SQL = "SELECT line_id, line FROM server_log"

READ_COMMENT_DUMP_SQL = f"""
WITH lines AS (SELECT line AS s FROM comment_dump),
valid AS (SELECT s::JSON AS j FROM lines
          WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT')
SELECT {FIELDS_SQL.strip()} FROM valid"""

ARCHIVE_RAW_MESSAGES_SQL = with_comments(
    "SELECT msg_id, topic, topic_partition, msg_offset, broker_ts, s AS document FROM valid")

ARCHIVE_COMMENT_FIELD_SQL = with_comments("SELECT msg_id, j->>'author' AS key FROM valid")

REPLAY_DUMP_THROUGH_TOPIC_SQL = f"""
WITH comments AS ({READ_COMMENT_DUMP_SQL})
SELECT make_timestamp(CAST(floor(epoch(ts) / 120) * 120 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(epoch(ts) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end,
       subreddit AS category, CAST(sum(ups) AS BIGINT) AS likes
FROM comments WHERE ts IS NOT NULL GROUP BY ALL"""

LIVE_RISING_REPORT_SQL = with_comments("""
SELECT CAST(row_number() OVER (ORDER BY score DESC, window_start, author, subreddit NULLS LAST, message) AS INTEGER)
       AS rank, window_start, window_end, score, author, subreddit, message
FROM (SELECT *, replace(body, chr(10), '') AS message FROM (
  SELECT DISTINCT make_timestamp(CAST(floor(epoch(ts) / 120) * 120 AS BIGINT) * 1000000) AS window_start,
         make_timestamp(CAST(floor(epoch(ts) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end,
         score, author, subreddit, body
  FROM comments WHERE score > 50 AND ts IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
    AND body IS NOT NULL AND body <> '[deleted]' AND body <> ''))
QUALIFY rank <= 15""")
