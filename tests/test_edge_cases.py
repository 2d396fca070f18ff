"""Hand-built rows for the rules that small tables rarely exercise.

All messages, comments and log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from commentstream.functions.json import is_json_object
from commentstream.functions.text import log_event_time, log_level
from commentstream.operators import aggregates, filters, leaderboards, parsing, words
from commentstream.operators.sentiment import Lexicon, SentimentModel, sentiment_label
from commentstream.operators.spelling import Speller
from commentstream.operators.windows import sliding_sum
from commentstream.schema import TOPIC_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def messages(spark, payloads):
    rows = [(i, "comments.live", 0, i, None, p, BASE) for i, p in enumerate(payloads, 1)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_json_validity(spark):
    payloads = [b"{}", b'  {"a":1}\n', b"{bad", b"", b"null", b"[1]", b'"s"', b"12", b'{"a":1} x',
                b"{'a':1}", b"\xff\xfe{}", None, b'{"a":"\xc3\xa9"}', b'{"a":1}}', b'{"a":1}{"b":2}',
                b'{"a":1},{"b":2}', b'{"a":1}]', b'{"a":{"b":[1,{}]}}']
    got = [r[0] for r in messages(spark, payloads).select(is_json_object("msg_value")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, False, False, False, True,
                   False, False, False, False, True]


def test_parse_rules(spark):
    payloads = [json.dumps({"ups": "4", "edited": False, "extra": 1, "created_utc": "1704067200"}).encode(),
                json.dumps({"ups": 4.5, "score": " 7", "created_utc": 1704067201, "body": "a\nb"}).encode(),
                json.dumps({"ups": "99999999999", "created_utc": "", "gilded": {"x": [1, 2]}}).encode()]
    rows = parsing.parse_comments(messages(spark, payloads)).orderBy("msg_id").collect()
    assert rows[0]["ups"] == 4 and rows[0]["edited"] == "false" and rows[0]["ts"] == BASE
    assert rows[1]["ups"] is None and rows[1]["score"] is None and rows[1]["body"] == "a\nb"
    assert rows[1]["ts"] == BASE + dt.timedelta(seconds=1)
    assert rows[2]["ups"] is None and rows[2]["ts"] is None and rows[2]["gilded"] == '{"x":[1,2]}'


def comments_of(spark, rows):
    schema = "msg_id long, ts timestamp, author string, subreddit string, ups int, score int, body string"
    return spark.createDataFrame(
        [(i, BASE + dt.timedelta(seconds=s), a, c, u, u, b) for i, (s, a, c, u, b) in enumerate(rows)], schema)


EIGHT = [(0, "ann", "news", 60, "Good\nday"), (10, "ann", "news", 60, "Good\nday"),
         (20, "bob", "news", -2, "Bad, very bad"), (30, "bob", "pics", -2, "Tesla  rocket go"),
         (119, "bob", "pics", -5, "[deleted]"), (120, "[deleted]", "news", 99, "hello"),
         (130, "cy", "pics", 50, "edge"), (140, "cy", "pics", 51, "")]


def test_tumbling_reports(spark):
    c = comments_of(spark, EIGHT)
    likes = {(r[0], r[2]): r[3] for r in leaderboards.likes_by_category(c).collect()}
    two = BASE + dt.timedelta(minutes=2)
    assert likes == {(BASE, "news"): 118, (two, "pics"): 101, (two, "news"): 99, (BASE, "pics"): -7}
    down = sorted(r["dislikes"] for r in leaderboards.downvoted_authors(c).collect())
    assert down == [-5, -4]
    assert [r["dislikes"] for r in leaderboards.downvoted_authors(c, per_author=True).collect()] == [-9]
    rising = leaderboards.rising_comments(c).collect()
    assert [(r["score"], r["author"], r["message"]) for r in rising] == [(60, "ann", "Goodday")]


def test_sliding_words_and_authors(spark):
    c = comments_of(spark, EIGHT)
    listed = spark.createDataFrame([("tesla",), ("rocket",)], "word string")
    first = leaderboards.trending_words(c, listed).where(F.col("window_start") == BASE).collect()
    got = [(r["word"], r["n"]) for r in sorted(first, key=lambda r: r["rank"])]
    assert got == [("bad", 2), ("day", 2), ("good", 2), ("deleted", 1), ("edge", 1), ("go", 1),
                   ("hello", 1), ("very", 1)]
    authors = leaderboards.top_authors(c).where(F.col("window_start") == BASE).orderBy("rank").collect()
    assert [(r["author"], r["n"]) for r in authors] == [("bob", 3), ("ann", 2), ("cy", 2)]
    liked = leaderboards.top_liked_comments(c).where(F.col("window_start") == BASE).orderBy("rank").collect()
    assert [r["ups"] for r in liked] == [99, 60, 60, 51, 50, -2, -2, -5]


def test_panes_equal_direct_windows(spark):
    c = comments_of(spark, EIGHT * 3)
    panes = sliding_sum(c, "ts", "60 minutes", "1 minute", ["subreddit"])
    direct = (c.groupBy(F.window("ts", "60 minutes", "1 minute").alias("w"), "subreddit")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "subreddit", "n"))
    assert sorted(panes.collect()) == sorted(direct.collect())


def test_filters(spark):
    c = comments_of(spark, [(0, "[deleted] by x", "AskAnything", 1, "[deleted] by moderator request"),
                            (1, None, None, None, "Unmasked"), (2, "[deleted]", "askme", -1, "")])

    def ids(df):
        return sorted(r["msg_id"] for r in df.collect())

    assert ids(filters.filter_named_authors(c)) == [0]
    assert ids(filters.filter_named_authors(c, "prefix")) == []
    assert ids(filters.filter_live_bodies(c)) == [0, 1]
    assert ids(filters.filter_live_bodies(c, "prefix")) == [1]
    assert ids(filters.filter_keyword(c, "MASK")) == [1]
    assert ids(filters.filter_category(c, "ask")) == [0, 2]
    assert ids(filters.filter_category(c, "ask", case_sensitive=True)) == [2]
    assert ids(filters.filter_category(c, "/")) == [0, 1, 2]
    assert ids(filters.filter_votes(c, "ups", below=0)) == [2]


def test_spelling_and_sentiment_rules(spark):
    dictionary = spark.createDataFrame([("great", 10), ("day", 5), ("good", 3), ("not", 9)],
                                       "word string, freq long")
    texts = spark.createDataFrame([(1, "Graet day"), (2, "graet zzzz"), (3, None)], "msg_id long, body string")
    speller = Speller(texts, dictionary)
    strict = dict(speller.apply_frame(texts, "msg_id", "body", "c").select("msg_id", "c").collect())
    loose = dict(speller.apply_frame(texts, "msg_id", "body", "c", strict=False).select("msg_id", "c").collect())
    assert strict == {1: "Great day", 2: "graet zzzz", 3: None}
    assert loose[2] == "great zzzz"
    lexicon = spark.createDataFrame([("great", 2, False), ("good", 1, False), ("not", 0, True),
                                     ("bad", -1, False)], "word string, weight int, negates boolean")
    sents = spark.createDataFrame([(1, 1, "Great great good!"), (1, 2, "not good"), (1, 3, "bad not")],
                                  "msg_id long, position int, sentence string")
    scores = [r["sentence_score"] for r in Lexicon(lexicon).score_sentences(sents).orderBy("position").collect()]
    assert scores == [2, -1, -1]
    model = SentimentModel(texts, dictionary, lexicon)
    bodies = spark.createDataFrame([(1, "Great. Not good. day"), (2, "..."), (3, None)], "msg_id long, body string")
    got = dict(model.score_frame(bodies).select("msg_id", "sentiment").collect())
    assert got[1] == pytest.approx(1 / 3) and got[2] is None and got[3] is None


def test_corrections_read_the_texts_once(spark, tmp_path):
    texts = str(tmp_path / "texts")
    spark.createDataFrame([("graet zzzz",), ("graet day",), (None,)], "body string").write.parquet(texts)
    dictionary = spark.createDataFrame([("great", 10), ("day", 5)], "word string, freq long")
    found = Speller(spark.read.parquet(texts), dictionary).corrections
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert [tuple(row) for row in found.collect()] == [("graet", "great")]


def test_labels(spark):
    df = spark.createDataFrame([(-1.5,), (-1.0,), (0.0,), (1.0,), (1.5,), (None,)], "s double")
    assert [r[0] for r in df.select(sentiment_label("s")).collect()] == [
        "Very negative", "Negative", "Neutral", "Positive", "Very Positive", None]


def test_log_lines(spark):
    lines = spark.createDataFrame([("WARN: Tuesday 4 September 0405",), ("ERROR,Mon May 04 00:01:01 UTC 2026",),
                                   (" debug,Sun May 03 23:56:21 UTC 2026",), ("FATAL,Tue May 04 00:01:01 UTC 2026",),
                                   ("",), ("INFO no separator",)], "line string")
    got = lines.select(log_level("line").alias("l"), log_event_time("line").alias("t")).collect()
    assert [r["l"] for r in got] == ["WARN", "ERROR", " debug", "FATAL", "", "INFO no separator"]
    assert [r["t"] for r in got] == [None, dt.datetime(2026, 5, 4, 0, 1, 1), dt.datetime(2026, 5, 3, 23, 56, 21),
                                     None, None, None]
    counts = dict(aggregates.log_level_counts(lines).collect())
    assert counts[""] == 1


def test_word_list_membership_is_exact(spark):
    occ = spark.createDataFrame([(1, "zorvex"), (1, "zorvexes"), (2, "zorvex")], "line_no long, word string")
    listed = spark.createDataFrame([("zorvex",)], "word string")
    assert sorted(words.filter_word_list(occ, listed, keep=True).collect()) == [(1, "zorvex"), (2, "zorvex")]
    assert words.filter_word_list(occ, listed).collect() == [(1, "zorvexes")]


def test_typed_csv_keeps_spaces_and_text_lines_stream(spark, tmp_path):
    from pyspark.sql import types as T

    from commentstream.sources.tables import read_csv_typed, stream_lines

    # Made-up course titles with a trailing space and a comma inside quotes.
    (tmp_path / "titles.csv").write_text('1,Intro \n2,"Spark, Streams"\n')
    schema = T.StructType([T.StructField("course_id", T.IntegerType()), T.StructField("title", T.StringType())])
    rows = read_csv_typed(spark, str(tmp_path / "titles.csv"), schema).orderBy("course_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Intro "), (2, "Spark, Streams")]
    lines_dir = tmp_path / "lines"
    lines_dir.mkdir()
    (lines_dir / "a.txt").write_text("WARN,x\n\nINFO: y\n")
    query = (stream_lines(spark, str(lines_dir)).writeStream.format("memory").queryName("lines_probe")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r[0] for r in spark.sql("SELECT line FROM lines_probe").collect()) == ["", "INFO: y", "WARN,x"]


def test_sliding_top_rows_equal_direct_ranking(spark):
    from pyspark.sql import Window

    from commentstream.operators.windows import sliding_top_rows, sorted_report

    c = comments_of(spark, EIGHT * 2 + [(3600 + 5, "dan", "news", 7, "late")])
    order = [F.col("ups").desc_nulls_last(), F.col("author").asc_nulls_last(), F.col("body").asc_nulls_last()]
    got = sliding_top_rows(c, "ts", "60 minutes", "1 minute", order, 3, ["ups", "author", "body"])
    direct = (c.select(F.window("ts", "60 minutes", "1 minute").alias("w"), "ups", "author", "body")
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "ups", "author", "body")
              .withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy(*order)))
              .where("rank <= 3"))
    assert sorted(got.collect()) == sorted(direct.select(*got.columns).collect())
    top = sorted_report(c, [F.col("ups").desc(), F.col("msg_id").asc()], k=2).collect()
    assert [r["ups"] for r in top] == [99, 99]


def test_read_lines_keeps_blank_lines(spark, tmp_path):
    from commentstream.sources.tables import read_lines

    # Made-up log text.
    (tmp_path / "log.txt").write_text("WARN: a\n\nERROR: b\n")
    assert [r["line"] for r in read_lines(spark, str(tmp_path / "log.txt")).collect()] == ["WARN: a", "", "ERROR: b"]


@pytest.mark.parametrize("bucket", ["1 hour", "2 hours", "1 day"])
def test_event_sums_equal_direct_windows_across_buckets(spark, bucket):
    """Random made-up events over three days, with gaps, a null key and
    several partials for one pane, against direct sliding-window counts."""
    import random

    from commentstream.operators.windows import pane_sums, spread_panes

    rng = random.Random(5)
    rows = []
    for _ in range(600):
        day = rng.choice([0, 0, 1, 2])
        rows.append((BASE + dt.timedelta(days=day, seconds=rng.randrange(0, 86400 if day else 20000)),
                     rng.choice(["a", "b", None])))
    frame = spark.createDataFrame(rows, "ts timestamp, k string")
    panes = pane_sums(frame, "ts", "1 minute", ["k"])
    doubled = panes.unionByName(panes.withColumn("part", F.lit(0).cast("bigint")))
    got = spread_panes(doubled, "60 minutes", "1 minute", ["k"], bucket=bucket)
    direct = (frame.groupBy(F.window("ts", "60 minutes", "1 minute").alias("w"), "k")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "k", "n"))
    assert sorted(got.collect(), key=repr) == sorted(direct.collect(), key=repr)


def test_random_texts_correct_like_brute_force(spark):
    """Made-up texts built from dictionary words, typos, apostrophes, accents,
    digits and punctuation, corrected by Spark and by a plain loop."""
    import random
    import re

    words = {"great": 9, "day": 7, "grate": 7, "dog": 5, "don't": 4, "a": 20, "the": 30, "sad": 3}
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyz'"

    def typo(w):
        i = rng.randrange(len(w))
        return w[:i] + rng.choice(alphabet) + w[i + 1:] if rng.random() < 0.5 else w[:i] + w[i + 1:]

    pieces = list(words) + ["zzzzqq", "café", "Éa", "42", "Great", "DOG", "x"]
    texts = []
    for _ in range(300):
        out = []
        for _ in range(rng.randrange(1, 8)):
            w = rng.choice(pieces)
            w = typo(w) if rng.random() < 0.4 and len(w) > 1 else w
            w = w.capitalize() if rng.random() < 0.2 else w
            out.append(w + rng.choice(["", " ", ", ", ". ", "!\n", "  "]))
        texts.append("".join(out))

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    def brute(text):
        out, missing, pos = [], False, 0
        for m in re.finditer(r"[A-Za-z']+", text):
            out.append(text[pos:m.start()])
            tok, low = m.group(0), m.group(0).lower()
            if low in words:
                out.append(tok)
            else:
                best = min(((lev(low, w), -f, w) for w, f in words.items()), default=None)
                if best is None or best[0] > 2:
                    missing = True
                    out.append(tok)
                else:
                    fix = best[2]
                    out.append(fix[0].upper() + fix[1:] if "A" <= tok[0] <= "Z" else fix)
            pos = m.end()
        out.append(text[pos:])
        return text if missing else "".join(out)

    frame = spark.createDataFrame(list(enumerate(texts)), "msg_id long, body string")
    dictionary = spark.createDataFrame(list(words.items()), "word string, freq long")
    for limit in (5000, 1):
        speller = Speller(frame, dictionary, map_limit=limit)
        got = dict(speller.apply_frame(frame, "msg_id", "body", "fixed").select("msg_id", "fixed").collect())
        assert got == {i: brute(t) for i, t in enumerate(texts)}, limit


def test_random_sentences_score_like_brute_force(spark):
    """Made-up sentences from a small lexicon with negators, scored by both
    lookup paths and by a plain loop."""
    import random
    import re

    lexicon = {"good": (1, False), "great": (2, False), "bad": (-1, False), "awful": (-2, False),
               "not": (0, True), "never": (0, True), "don't": (0, True)}
    rng = random.Random(9)
    vocab = list(lexicon) + ["day", "the", "Good", "NOT", "café", "x1", "it's"]
    sentences = [" ".join(rng.choice(vocab) for _ in range(rng.randrange(0, 9))) + rng.choice(["", "!", "?"])
                 for _ in range(300)]

    def brute(sentence):
        total, neg = 0, False
        for tok in re.findall(r"[a-z']+", sentence.lower()):
            w, n = lexicon.get(tok, (0, False))
            total += -w if neg else w
            neg = n
        return max(-2, min(2, total))

    sents = spark.createDataFrame([(i, 1, s) for i, s in enumerate(sentences)],
                                  "msg_id long, position int, sentence string")
    table = spark.createDataFrame([(w, x, n) for w, (x, n) in lexicon.items()],
                                  "word string, weight int, negates boolean")
    expected = {i: brute(s) for i, s in enumerate(sentences)}
    for limit in (5000, 1):
        scored = Lexicon(table, map_limit=limit).score_sentences(sents)
        assert dict((r["msg_id"], r["sentence_score"]) for r in scored.collect()) == expected, limit
