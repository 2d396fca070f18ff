"""Streams give the batch result; sinks read back what they wrote."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commentstream.plans import comments, courses, io, sentiment, text, windows
from commentstream.sources.tables import read_table
from commentstream.streaming import jobs
from commentstream.streaming import sentiment as streamed_sentiment
from conftest import folders, normalise

PAIRS = [
    (jobs.likes_by_category, windows.likes_by_category),
    (jobs.downvoted_authors, windows.downvoted_authors),
    (jobs.rising_comments, windows.rising_comments),
    (jobs.top_categories, windows.top_categories),
    (jobs.top_liked_comments, windows.top_liked_comments),
    (jobs.trending_words, windows.trending_words),
    (jobs.watch_time_tumbling, courses.watch_time_tumbling),
    (jobs.log_levels_sliding, text.log_levels_sliding),
    (jobs.watch_time_sliding, courses.watch_time_sliding),
    (jobs.sentiment_feed_stream, sentiment.sentiment_feed),
    (jobs.dedupe_comments_by_id, comments.dedupe_comments_by_id),
    (jobs.distinct_comments, comments.distinct_comments),
    (streamed_sentiment.category_sentiment_by_window, sentiment.category_sentiment_by_window),
    (streamed_sentiment.label_counts_by_window, sentiment.label_counts_by_window),
]


@pytest.mark.parametrize("stream_plan,batch_plan", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, stream_plan, batch_plan):
    folder = folders()[0]
    got = stream_plan(spark, folder).toPandas()
    expected = batch_plan(spark, folder).toPandas()
    assert normalise(got) == normalise(expected[list(got.columns)])


def test_topic_reads_keep_every_message(spark):
    folder = folders()[0]
    n = read_table(spark, folder, "comment_messages").count()
    assert jobs.read_topic_stream(spark, folder).select("msg_id").distinct().count() == n
    assert jobs.union_topics(spark, folder).count() == n
    assert jobs.read_log_stream(spark, folder).count() == read_table(spark, folder, "server_log").count()


def test_archive_holds_valid_messages_once(spark):
    folder = folders()[0]
    archive = jobs.archive_raw_messages(spark, folder)
    valid = comments.drop_malformed(spark, folder).where("valid")
    assert sorted(r[0] for r in archive.select("msg_id").collect()) == sorted(r[0] for r in valid.collect())
    field = jobs.archive_comment_field(spark, folder)
    assert field.count() == valid.count()


def test_dump_stream_equals_batch(spark):
    folder = folders()[0]
    streamed = jobs.read_comment_dump(spark, folder, streaming=True).toPandas()
    batch = jobs.read_comment_dump(spark, folder).toPandas()
    assert normalise(streamed) == normalise(batch)
    total = read_table(spark, folder, "comment_dump").count()
    assert len(batch) + jobs.count_bad_dump_lines(spark, folder) == total


def test_sinks_round_trip(spark):
    folder = folders()[0]
    titles = read_table(spark, folder, "course_titles")
    assert sorted(io.store_documents(spark, folder).collect()) == sorted(titles.collect())
    dump = read_table(spark, folder, "comment_dump")
    published = io.publish_comment_dump(spark, folder)
    assert published.where(F.col("msg_key").isNotNull()).count() == 0
    assert sorted(r[0] for r in published.select("msg_value").collect()) == sorted(r[0] for r in dump.collect())
    views = io.publish_course_views(spark, folder)
    names = courses.lookup_course_names(spark, folder).select("view_id", "course_name")
    assert sorted(views.collect()) == sorted(names.collect())


def test_enriched_documents_keep_original_fields(spark):
    folder = folders()[0]
    stored = io.enrich_and_store(spark, folder, analysed_at="t0")
    scores = dict(sentiment.comment_sentiment(spark, folder).collect())
    rows = stored.collect()
    assert len(rows) == len(scores)
    for r in rows:
        assert r["current_timestamp"] == "t0"
        assert r["sentiment_value_num"] == scores[r["msg_id"]]


def test_streamed_enrichment_equals_batch(spark):
    folder = folders()[0]
    streamed = jobs.enrich_and_store(spark, folder, analysed_at="t1").toPandas()
    batch = io.enrich_and_store(spark, folder, analysed_at="t1").toPandas()
    assert normalise(streamed) == normalise(batch)


def test_enrichment_parses_each_message_once(spark, tmp_path, monkeypatch):
    """The rows kept for vocabulary and scores are parsed already; broken, empty and repeated
    messages (made up for the test) are stored as in a batch."""
    values = ['{"body": "A good day. Bad luck!", "x": 1}', '{"body": null}', "{}", '{"body": "..."}', "[1]", None,
              '{"body": "A good day. Bad luck!", "x": 1}', '{"body": "cut of']
    read_table(spark, folders()[0], "comment_messages").limit(len(values)).drop("msg_id", "msg_value").coalesce(
        1).withColumn("msg_id", F.monotonically_increasing_id()).withColumn("msg_value", F.try_element_at(
            F.array(*[F.lit(v).cast("binary") for v in values]), (F.col("msg_id") + 1).cast("int"))).write.parquet(
        str(tmp_path / "comment_messages.parquet"))
    for name in ("spelling_dictionary", "sentiment_lexicon"):
        read_table(spark, folders()[0], name).write.parquet(str(tmp_path / f"{name}.parquet"))
    given, enrich = [], io.enrich_documents
    monkeypatch.setattr(io, "enrich_documents", lambda batch, *rest: given.append(batch.columns) or enrich(batch, *rest))
    stored = {row["msg_id"]: row for row in jobs.enrich_and_store(spark, str(tmp_path)).collect()}
    assert given == [["msg_id", "text", "body"]]
    assert sorted(stored) == [0, 1, 2, 3, 6]
    assert stored[0]["sentiment_value_num"] is not None and stored[0][1:] == stored[6][1:]
    assert all(stored[i]["sentiment_value"] is None for i in (1, 2))


def test_quarantine_holds_rejected_messages(spark, tmp_path):
    folder = folders()[0]
    verdicts = comments.drop_malformed(spark, folder, quarantine=str(tmp_path / "q"))
    rejected = spark.read.parquet(str(tmp_path / "q"))
    assert sorted(r[0] for r in rejected.select("msg_id").collect()) == sorted(
        r[0] for r in verdicts.where(~F.col("valid")).select("msg_id").collect())


def test_complete_report_resumes_from_its_checkpoint(spark, tmp_path):
    """The topic arrives in two parts; the second run resumes the first from
    its checkpoint (aggregation state included) and ends with the batch result."""
    folder = folders()[0]
    topic = tmp_path / "topic"
    messages = read_table(spark, folder, "comment_messages")
    middle = messages.agg(F.percentile_approx(F.unix_timestamp("broker_ts"), 0.5)).first()[0]
    early = messages.where(F.unix_timestamp("broker_ts") <= middle)
    late = messages.where(F.unix_timestamp("broker_ts") > middle)
    early.coalesce(1).write.parquet(str(topic / "comment_messages.parquet"))
    run_root = str(tmp_path / "run")
    first = jobs.likes_by_category(spark, str(topic), run_root=run_root).count()
    late.coalesce(1).write.mode("append").parquet(str(topic / "comment_messages.parquet"))
    resumed = jobs.likes_by_category(spark, str(topic), run_root=run_root).toPandas()
    expected = windows.likes_by_category(spark, folder).toPandas()
    assert 0 < first < len(expected)
    assert normalise(resumed) == normalise(expected)


def test_payloads_decode_with_replacement_characters(spark):
    folder = folders()[-1]
    raw = dict(read_table(spark, folder, "comment_messages").select("msg_id", "msg_value").collect())
    decoded = dict(jobs.read_topic_stream(spark, folder).select("msg_id", "value").collect())
    assert decoded == {k: (None if v is None else bytes(v).decode("utf-8", errors="replace"))
                       for k, v in raw.items()}


@pytest.mark.parametrize("stream_plan,batch_plan", [
    (jobs.top_categories, windows.top_categories),
    (jobs.top_liked_comments, windows.top_liked_comments),
], ids=["top_categories", "top_liked_comments"])
def test_sliding_rankings_absorb_late_rows_across_batches(spark, tmp_path, stream_plan, batch_plan):
    """The topic is laid out as hourly segments by broker time and read one
    segment per micro batch, so rows whose event time lags their broker time
    arrive after their windows were first ranked."""
    folder = folders()[0]
    messages = read_table(spark, folder, "comment_messages")
    topic = tmp_path / "comment_messages.parquet"
    hour = F.date_trunc("hour", "broker_ts")
    hours = sorted(r[0] for r in messages.select(hour).distinct().collect())
    for h in hours:
        messages.where(hour == F.lit(h)).coalesce(1).write.mode("append").parquet(str(topic))
    got = stream_plan(spark, str(tmp_path), max_files=1).toPandas()
    expected = batch_plan(spark, folder).toPandas()
    assert len(hours) > 1
    assert normalise(got) == normalise(expected[list(got.columns)])


def test_caller_sql_over_a_streaming_view(spark):
    from commentstream.operators.filters import sql_over_view
    from commentstream.operators.parsing import parse_comments

    folder = folders()[0]
    stream = parse_comments(jobs.topic_stream(spark, folder))
    report = sql_over_view(stream, "comment_stream", comments.DOWNVOTES_SQL.replace("comment_view", "comment_stream"),
                           {"below": 0})
    streamed = jobs.complete_report(spark, "caller_sql", report).toPandas()
    batch = comments.sql_over_comment_view(spark, folder).toPandas()
    assert normalise(streamed) == normalise(batch[list(streamed.columns)])


def _hourly_topic(spark, folder, target):
    messages = read_table(spark, folder, "comment_messages")
    hour = F.date_trunc("hour", "broker_ts")
    hours = sorted(r[0] for r in messages.select(hour).distinct().collect())
    for h in hours:
        messages.where(hour == F.lit(h)).coalesce(1).write.mode("append").parquet(str(target))
    return len(hours)


@pytest.mark.parametrize("name", ["category_sentiment_by_window", "label_counts_by_window"])
def test_stream_sentiment_with_growing_corrections_equals_batch(spark, tmp_path, name):
    """One hourly segment per micro batch: misspellings first seen in later
    batches are corrected as they arrive, so the streamed windows equal the
    batch report over all comments."""
    from commentstream.streaming import sentiment as streamed

    folder = folders()[0]
    for table_name in ("spelling_dictionary", "sentiment_lexicon"):
        read_table(spark, folder, table_name).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert _hourly_topic(spark, folder, tmp_path / "comment_messages.parquet") > 1
    got = getattr(streamed, name)(spark, str(tmp_path), max_files=1).toPandas()
    expected = getattr(sentiment, name)(spark, folder).toPandas()
    assert normalise(got) == normalise(expected[list(got.columns)])


def test_stream_feed_with_growing_corrections_equals_batch(spark, tmp_path):
    from commentstream.streaming import sentiment as streamed

    folder = folders()[0]
    for table_name in ("spelling_dictionary", "sentiment_lexicon"):
        read_table(spark, folder, table_name).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert _hourly_topic(spark, folder, tmp_path / "comment_messages.parquet") > 1
    got = streamed.sentiment_feed(spark, str(tmp_path), max_files=1).toPandas()
    expected = sentiment.sentiment_feed(spark, folder).toPandas()
    assert normalise(got) == normalise(expected[list(got.columns)])


def test_log_levels_stream_in_arrival_order_equals_batch(spark, tmp_path):
    """The log arrives in four parts in line order; lines stamped earlier
    than lines already seen update their old windows."""
    folder = folders()[0]
    lines = read_table(spark, folder, "server_log")
    bounds = lines.approxQuantile("line_id", [0.25, 0.5, 0.75], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    target = tmp_path / "server_log.parquet"
    for lo, hi in zip(edges, edges[1:]):
        lines.where((F.col("line_id") > lo) & (F.col("line_id") <= hi)).coalesce(1) \
            .write.mode("append").parquet(str(target))
    got = jobs.log_levels_sliding(spark, str(tmp_path), max_files=1).toPandas()
    expected = text.log_levels_sliding(spark, folder).toPandas()
    assert normalise(got) == normalise(expected[list(got.columns)])
