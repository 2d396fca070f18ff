"""The hourly archive under shuffled arrivals, stops and replayed batches. All messages are made up for the test."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from commentstream.sources.topics import read_topic
from commentstream.streaming.jobs import archive_job
from commentstream.streaming.runner import StreamRun

SCHEMA = "msg_id long, topic string, topic_partition int, msg_offset long, msg_key binary, msg_value binary, broker_ts timestamp"
START = datetime(2026, 5, 4)


def messages():
    """Comments with late, repeated and undated ones; the copies of comment c7 name different hours."""
    draw = random.Random(3)
    rows = []
    for i in range(120):
        comment = draw.randrange(60)
        created = None if comment % 13 == 0 else str(1777852800 + comment * 300 + (i * 3600 if comment == 7 else 0))
        text = "broken" if i % 17 == 0 else json.dumps(
            {"id": f"c{comment}", "body": f"text {comment}", "created_utc": created, "ups": i})
        rows.append((i, "comments.live", i % 3, i, None, text.encode(), START + timedelta(seconds=draw.randrange(90))))
    draw.shuffle(rows)
    return rows


def rows_of(frame):
    return sorted((tuple(row) for row in frame.select("id", "msg_id", "ts", "ups", "hour").collect()), key=repr)


def test_a_half_written_batch_of_the_message_archive_is_written_again(spark, tmp_path, monkeypatch):
    table = spark.createDataFrame(messages(), SCHEMA)
    table.repartition(4).write.parquet(f"{tmp_path}/topic/comment_messages.parquet")
    stream = read_topic(spark, f"{tmp_path}/topic", streaming=True, max_files_per_trigger=1)
    run, write = StreamRun(f"{tmp_path}/run"), StreamRun.write

    def write_half(self, frame, batch_id):
        write(self, frame.where("msg_id % 2 = 0") if batch_id == 1 else frame, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped while writing")

    with monkeypatch.context() as broken:
        broken.setattr(StreamRun, "write", write_half)
        with pytest.raises(StreamingQueryException, match="stopped while writing"):
            archive_job(stream, run, f"{run.root}/quarantine")
    archive_job(stream, run, f"{run.root}/quarantine")
    stored = [row.msg_id for row in spark.read.parquet(run.output).collect()]
    assert sorted(stored) == sorted(row[0] for row in messages() if row[5] != b"broken")
