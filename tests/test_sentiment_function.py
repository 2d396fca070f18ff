"""``Sentiment(text)`` on words it has never seen; all words and texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from commentstream.functions.text_sentiment import TextScorer, edit_distance, register_sentiment
from commentstream.operators.sentiment import SentimentModel

LETTERS = "abcdeilmnorst'"


def made_up_words(count: int, seed: int) -> list[str]:
    source = random.Random(seed)
    return sorted({"".join(source.choices(LETTERS, k=source.randint(1, 9))) for _ in range(count)})


def test_nearest_word_equals_a_search_of_the_whole_dictionary():
    words = {word: len(word) * 7 % 5 for word in made_up_words(1_500, 1)}
    scorer = TextScorer(words, {})
    for token in made_up_words(300, 2):
        if token in words:
            continue
        ranks = [(edit_distance(token, word), -freq, word) for word, freq in words.items()]
        best = min(ranks)
        assert scorer.correct(token) == (best[2] if best[0] <= 2 else token)


def test_thousands_of_words_and_misspellings_score_as_in_batch(spark):
    words = made_up_words(20_000, 3)
    dictionary = spark.createDataFrame([(w, len(w)) for w in words], "word string, freq long")
    lexicon = spark.createDataFrame([(w, i % 5 - 2, i % 11 == 0) for i, w in enumerate(words) if i % 3 == 0],
                                    "word string, weight int, negates boolean")
    unknown = made_up_words(6_000, 4)
    texts = [(i, " ".join(unknown[i * 20:i * 20 + 7]) + ". " + " ".join(words[i * 5:i * 5 + 6]) + "!")
             for i in range(len(unknown) // 20)]
    frame = spark.createDataFrame([*texts, (-1, None), (-2, ""), (-3, " . ")], "msg_id long, body string")
    register_sentiment(spark, dictionary, lexicon)
    got = {r.msg_id: r.score for r in frame.select("msg_id", F.expr("Sentiment(body)").alias("score")).collect()}
    model = SentimentModel(frame.select("body"), dictionary, lexicon)
    assert got == {r.msg_id: r.sentiment for r in model.score_frame(frame).collect()}


def test_the_function_scores_a_streaming_view(spark, tmp_path):
    from commentstream.streaming.jobs import append_stream

    dictionary = spark.createDataFrame([("great", 5), ("a", 9), ("day", 3)], "word string, freq long")
    lexicon = spark.createDataFrame([("great", 2, False)], "word string, weight int, negates boolean")
    register_sentiment(spark, dictionary, lexicon)
    spark.createDataFrame([("a great day",), ("A greaat day",), (None,)], "body string").write.parquet(
        str(tmp_path / "texts"))
    spark.readStream.schema("body string").parquet(str(tmp_path / "texts")).createOrReplaceTempView("live_texts")
    scored = append_stream(spark, "live_scores", spark.sql("SELECT body, Sentiment(body) AS score FROM live_texts"))
    assert {r.body: r.score for r in scored.collect()} == {"a great day": 2.0, "A greaat day": 2.0, None: None}
