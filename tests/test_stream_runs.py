"""Targets, triggers, restarts and late rows of streaming jobs; small tables are made up for the test."""

from __future__ import annotations

import threading
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from commentstream.operators import leaderboards
from commentstream.operators.sentiment import SentimentModel
from commentstream.schema import TOPIC_SCHEMA
from commentstream.sources.tables import read_table
from commentstream.sources.topics import publish, read_topic
from commentstream.streaming import jobs
from commentstream.streaming.runner import StreamRun, console_report, read_output, run_available
from commentstream.streaming.windows import run_windowed_report
from conftest import folders, normalise


def test_a_very_late_row_rewrites_only_its_own_windows(spark, tmp_path):
    source, run = tmp_path / "rows", StreamRun(str(tmp_path / "run"))
    schema = "ts timestamp, subreddit string"

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(schema).parquet(str(source))
        return run_windowed_report(spark, "late", stream, lambda batch, _: leaderboards.category_panes(batch),
                                   leaderboards.rank_category_panes, run_root=run)

    arrive(*((datetime(2026, 5, day, 12, 30), "rivers") for day in range(1, 5)))
    got = arrive((datetime(2026, 5, 4, 12, 31), "lakes"), (datetime(2019, 1, 1, 8, 5), "rivers"))
    rows = spark.read.schema(schema).parquet(str(source))
    expected = leaderboards.rank_category_panes(leaderboards.category_panes(rows))
    assert normalise(got.toPandas()) == normalise(expected.select(got.columns).toPandas())
    rewritten = spark.read.parquet(run.output).where("batch_id = 1").select(F.to_date("window_start")).distinct()
    assert {str(row[0]) for row in rewritten.collect()} == {"2019-01-01", "2026-05-04"}


def test_published_messages_can_be_consumed(spark, tmp_path):
    lines = spark.createDataFrame([("a",), ("",), (None,), ("a",)], "line string")
    for _ in range(2):
        publish(lines, "line", str(tmp_path / "dump.parquet"), "comments.dump")
    messages = read_topic(spark, str(tmp_path), "dump", topics=["comments.dump"]).collect()
    assert len({row.msg_id for row in messages}) == len({(row.topic_partition, row.msg_offset) for row in messages}) == 8
    assert all(None not in (row.msg_id, row.topic_partition, row.msg_offset, row.broker_ts) for row in messages)
    assert sorted(str(row.msg_value and bytes(row.msg_value)) for row in messages) == sorted(
        ["b'a'", "b'a'", "b''", "None"] * 2)


@pytest.mark.parametrize("job", [jobs.archive_raw_messages, jobs.archive_comment_field, jobs.enrich_and_store])
def test_archives_write_to_a_chosen_target_and_resume(spark, tmp_path, job):
    folder = folders()[0]
    run = StreamRun(str(tmp_path / "run"), target=str(tmp_path / "documents"), fmt="json",
                    options={"compression": "gzip"})
    first = job(spark, folder, run_root=run)
    count = first.count()
    assert count == job(spark, folder).count() > 0
    assert list((tmp_path / "documents").glob("batch_id=*/*.json.gz"))
    assert job(spark, folder, run_root=run).count() == count


@pytest.mark.parametrize("job", [jobs.union_topics, jobs.read_log_stream, jobs.likes_by_category_watermarked,
                                 jobs.keyword_sentiment_feed])
def test_streams_resume_without_repeating_rows(spark, tmp_path, job):
    folder = folders()[0]
    count = job(spark, folder, run_root=str(tmp_path)).count()
    assert job(spark, folder, run_root=str(tmp_path)).count() == count


def test_a_resumed_archive_takes_all_files_that_are_left_at_once(spark, tmp_path):
    # Made-up messages in many small files.
    rows = [(i, "comments.live", 0, i, None, b'{"ups": 1}', datetime(2026, 5, 4)) for i in range(64)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(16).write.parquet(str(tmp_path / "comment_messages.parquet"))
    archived = jobs.resume_comment_ingest(spark, str(tmp_path), run_root=str(tmp_path / "run"))
    assert sorted(row.msg_id for row in archived.collect()) == list(range(64))
    assert 2 <= len(list((tmp_path / "run" / "output").glob("batch_id=*"))) <= 8


def test_a_job_with_an_interval_runs_until_it_is_stopped(spark, tmp_path):
    source, run = str(tmp_path / "lines"), StreamRun(str(tmp_path / "run"), every="100 milliseconds")
    spark.createDataFrame([("one",)], "line string").write.parquet(source)
    stream = spark.readStream.schema("line string").parquet(source)
    job = threading.Thread(target=run_available, args=(stream, run))
    job.start()
    while not (active := spark.streams.active) or active[0].lastProgress is None:
        time.sleep(0.1)
    spark.createDataFrame([("two",)], "line string").write.mode("append").parquet(source)
    active[0].processAllAvailable()
    assert job.is_alive()
    active[0].stop()
    job.join(30)
    assert not job.is_alive()
    assert {row.line for row in read_output(spark, run).collect()} == {"one", "two"}


def test_console_report_prints_each_trigger(spark):
    lines = jobs.stream_table(spark, folders()[0], "server_log")
    report = console_report(lines.groupBy().count(), rows=5)
    report.processAllAvailable()
    assert report.lastProgress is not None and report.exception() is None
    assert report.recentProgress[0]["numInputRows"] == read_table(spark, folders()[0], "server_log").count()
    report.stop()


def test_streamed_feeds_take_word_lists_of_any_size(spark, monkeypatch):
    """With both lookup limits lowered, feeds join their word lists and give the same scores."""
    folder = folders()[0]
    expected = normalise(jobs.sentiment_feed_stream(spark, folder).toPandas())
    enriched = normalise(jobs.enrich_and_store(spark, folder).toPandas())
    monkeypatch.setattr("commentstream.functions.text_sentiment.WORD_LIMIT", 10)
    monkeypatch.setattr("commentstream.plans.sentiment.SentimentModel", partial(SentimentModel, map_limit=10))
    assert normalise(jobs.sentiment_feed_stream(spark, folder).toPandas()) == expected
    assert normalise(jobs.enrich_and_store(spark, folder).toPandas()) == enriched
