"""Queries without an exact answer: error bounds, held-out accuracy and
watermark behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentstream.operators.models import score_with_model, train_classifier
from commentstream.operators.sentiment import Lexicon, split_sentences
from commentstream.plans import comments as plans
from commentstream.plans import models
from commentstream.plans.common import comments, table
from conftest import folders


@pytest.mark.parametrize("folder", folders())
def test_approximate_distinct_authors_within_five_percent(spark, folder):
    c = comments(spark, folder, fields=("subreddit", "author"))
    named = c.where(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    exact = dict(named.groupBy("subreddit").agg(F.count_distinct("author")).collect())
    got = dict(plans.approx_distinct_authors_by_category(spark, folder).collect())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", folders())
def test_quantile_ranks_within_one_percent(spark, folder):
    c = comments(spark, folder, fields=("subreddit", "ups")).where(F.col("ups").isNotNull())
    values: dict = {}
    for sub, ups in c.select("subreddit", "ups").collect():
        values.setdefault(sub, []).append(ups)
    for row in plans.ups_quantiles_by_category(spark, folder).collect():
        ups = sorted(values[row["category"]])
        n = len(ups)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lowest = sum(1 for u in ups if u < v) + 1
            highest = sum(1 for u in ups if u <= v)
            assert lowest - 0.01 * n - 1 <= q * n <= highest + 0.01 * n + 1, (row["category"], name)


def test_classifier_learns_lexicon_labels_on_held_out_sentences(spark):
    folder = folders()[0]
    sents = split_sentences(comments(spark, folder, fields=("body",)))
    scored = Lexicon(table(spark, folder, "sentiment_lexicon")).score_sentences(sents)
    labelled = scored.join(sents, ["msg_id", "position"]).withColumn("label", F.col("sentence_score") + 2)
    train, held_out = labelled.randomSplit([0.7, 0.3], seed=11)
    model = train_classifier(train)
    predicted = score_with_model(held_out.select("msg_id", "position", "sentence", "sentence_score")
                                 .withColumnRenamed("sentence_score", "lexicon_score"), model)
    rows = predicted.select("lexicon_score", "sentence_score").collect()
    accuracy = sum(r[0] == r[1] for r in rows) / len(rows)
    majority = max(sum(r[0] == s for r in rows) for s in range(-2, 3)) / len(rows)
    assert accuracy >= majority
    assert accuracy >= 0.8


def test_training_and_scoring_read_sentences_that_were_split_once(spark, monkeypatch):
    folder, seen = folders()[0], []
    monkeypatch.setattr(models, "train_classifier", lambda labelled: seen.append(labelled) or train_classifier(labelled))
    scored = models.model_sentence_sentiment(spark, folder)
    assert not [file for frame in (seen[0], scored) for file in frame.inputFiles() if "comment_messages" in file]
    sents = split_sentences(comments(spark, folder, fields=("body",)))
    assert seen[0].count() == scored.count() == sents.count()


def test_watermark_drops_rows_behind_it(spark, tmp_path):
    """Made-up comments: after a row at minute 30 moves the watermark to
    minute 20, a row from minute 1 is dropped while the earlier windows stay."""
    from commentstream.operators.leaderboards import likes_by_category
    from commentstream.streaming.runner import StreamRun, read_output, run_available

    base = dt.datetime(2024, 1, 1)
    schema = "ts timestamp, subreddit string, ups int"
    src = tmp_path / "src"
    batches = [[(base, "a", 1), (base + dt.timedelta(minutes=30), "a", 2)],
               [(base + dt.timedelta(minutes=1), "a", 100), (base + dt.timedelta(minutes=31), "a", 4)]]
    run = StreamRun(str(tmp_path / "run"))
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(src))
        stream = spark.readStream.schema(schema).parquet(str(src)).withWatermark("ts", "10 minutes")
        run_available(likes_by_category(stream), run, "append")
    out = {(r["window_start"], r["likes"]) for r in read_output(spark, run).collect()}
    assert (base, 1) in out
    assert all(likes != 101 for _, likes in out)


def test_python_model_scores_through_an_arrow_batched_function(spark):
    from commentstream.operators.models import score_with_function

    # Made-up sentences and a made-up rule standing in for a trained model.
    sents = spark.createDataFrame([(1, 1, "Great day!"), (1, 2, "awful"), (2, 1, "fine")],
                                  "msg_id long, position int, sentence string")

    def predict(batch):
        return batch.str.contains("Great").astype(int) * 4 + batch.str.contains("fine").astype(int) * 2

    got = {(r[0], r[1]): r[2] for r in score_with_function(sents, predict)
           .select("msg_id", "position", "sentence_score").collect()}
    assert got == {(1, 1): 2, (1, 2): -2, (2, 1): 0}


def test_fail_fast_parse_stops_on_a_broken_message(spark):
    from pyspark.errors import PySparkException

    from commentstream.operators.parsing import parse_comments
    from commentstream.schema import TOPIC_SCHEMA

    # Made-up messages: one valid object, one truncated.
    rows = [(1, "t", 0, 0, None, b'{"ups": 1}', dt.datetime(2024, 1, 1)),
            (2, "t", 0, 1, None, b'{"ups": ', dt.datetime(2024, 1, 1))]
    messages = spark.createDataFrame(rows, TOPIC_SCHEMA)
    assert parse_comments(messages).count() == 1
    with pytest.raises(PySparkException):
        parse_comments(messages, fail_fast=True).collect()
