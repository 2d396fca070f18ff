"""Sentiment plans: spelling correction, sentences, scores, labels, feeds and
windowed sentiment reports.

The correction table is built from the whole body corpus once per plan;
scores are then per-row expressions (see ``operators.sentiment``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.functions.text_sentiment import register_sentiment
from commentstream.operators import filters
from commentstream.operators.aggregates import distinct_rows
from commentstream.operators.sentiment import (
    Lexicon, SentimentModel, sentiment_label as label_of, split_sentences as sentences_of)
from commentstream.operators.spelling import Speller, dictionary_from_corpus as corpus_dictionary
from commentstream.operators.windows import tumbling_agg
from commentstream.plans.common import comments, table, with_comments


def model_for(spark: SparkSession, folder: str, texts: DataFrame | None = None) -> SentimentModel:
    """A sentiment model over the folder's dictionary and lexicon, with the
    correction table built from ``texts`` (default: all comment bodies)."""
    if texts is None:
        texts = comments(spark, folder, fields=("body",))
    return SentimentModel(texts.select("body"), table(spark, folder, "spelling_dictionary"),
                          table(spark, folder, "sentiment_lexicon"))


def register_sentiment_function(spark: SparkSession, folder: str) -> None:
    """``Sentiment(text)`` for SQL, over the folder's dictionary and lexicon."""
    register_sentiment(spark, table(spark, folder, "spelling_dictionary"), table(spark, folder, "sentiment_lexicon"))


def correct_spelling(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    bodies = comments(spark, folder, fields=("body",))
    speller = Speller(bodies.select("body"), table(spark, folder, "spelling_dictionary"))
    return speller.apply_frame(bodies, "msg_id", "body", "corrected", strict).select("msg_id", "corrected")


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentences_of(comments(spark, folder, fields=("body",)))


def sentence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    sents = sentences_of(comments(spark, folder, fields=("body",)))
    return Lexicon(table(spark, folder, "sentiment_lexicon")).score_sentences(sents)


def comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    bodies = comments(spark, folder, fields=("body",))
    return model_for(spark, folder, bodies).score_frame(bodies).select("msg_id", "sentiment")


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    scored = comment_sentiment(spark, folder)
    return scored.select("msg_id", "sentiment", label_of("sentiment").alias("label"))


def sentiment_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """``Sentiment(body)`` selected through SQL over a view of the comments."""
    register_sentiment_function(spark, folder)
    comments(spark, folder, fields=("body",)).createOrReplaceTempView("comment_bodies")
    return spark.sql("SELECT msg_id, Sentiment(body) AS se_val FROM comment_bodies")


def feed_rows(c: DataFrame, pattern: str | None = None) -> DataFrame:
    """Distinct (ts, subreddit, body) of live comments by named authors;
    empty bodies stay. With ``pattern``, only bodies matching it."""
    kept = c.where(F.col("ts").isNotNull() & filters.named_author("exact")
                   & filters.live_body("exact", drop_empty=False))
    if pattern is not None:
        kept = filters.filter_regex(kept, pattern)
    return distinct_rows(kept, ["ts", "subreddit", "body"])


def sentiment_feed(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Distinct live comments scored, most positive first."""
    c = comments(spark, folder, fields=("subreddit", "body", "author"))
    rows = feed_rows(c, pattern)
    # The score depends on the body alone, so the body is the join key when
    # the lookups are too large for per-row scoring.
    scored = model_for(spark, folder, c).score_frame(rows, key="body", text="body", out="se_val")
    return scored.select("ts", "subreddit", "body", "se_val").orderBy(F.col("se_val").desc_nulls_last())


def keyword_sentiment_feed(spark: SparkSession, folder: str,
                           pattern: str = "zorvex|vantrix") -> DataFrame:
    return sentiment_feed(spark, folder, pattern)


def category_sentiment_by_window(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit", "body"))
    scored = model_for(spark, folder, c).score_frame(c).withColumnRenamed("subreddit", "category")
    return tumbling_agg(scored, "ts", "2 minutes", ["category"],
                        [F.count("sentiment").alias("scored"), F.avg("sentiment").alias("mean_sentiment")])


def label_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    scored = model_for(spark, folder, c).score_frame(c)
    labelled = scored.withColumn("label", label_of("sentiment"))
    return tumbling_agg(labelled, "ts", "2 minutes", ["label"], [F.count(F.lit(1)).alias("n")])


def dictionary_from_corpus(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    return corpus_dictionary(comments(spark, folder, fields=("body",)), min_count)


# ---- reference SQL (DuckDB) ----------------------------------------------

SENTENCES_CTE = """
split AS (
    SELECT msg_id, list_filter(list_transform(regexp_extract_all(body, '[^.!?\\n]+[.!?]*'),
                                              lambda x: trim(x, ' ')), lambda x: x <> '') AS sents
    FROM comments WHERE body IS NOT NULL
),
sents AS (
    SELECT msg_id, CAST(generate_subscripts(sents, 1) AS INTEGER) AS position, unnest(sents) AS sentence
    FROM split
)"""

SPLIT_SENTENCES_SQL = with_comments("SELECT msg_id, position, sentence FROM sents", SENTENCES_CTE)

SENTENCE_SENTIMENT_SQL = with_comments("""
SELECT s.msg_id, s.position, CAST(greatest(-2, least(2, coalesce(sum(g.sw), 0))) AS INTEGER) AS sentence_score
FROM sents s LEFT JOIN signed g USING (msg_id, position)
GROUP BY s.msg_id, s.position""", SENTENCES_CTE + """,
toks AS (
    SELECT msg_id, position, generate_subscripts(t, 1) AS i, unnest(t) AS tok
    FROM (SELECT msg_id, position, regexp_extract_all(lower(sentence), '[a-z'']+') AS t FROM sents)
),
weighted AS (
    SELECT toks.*, coalesce(l.weight, 0) AS weight, coalesce(l.negates, false) AS neg
    FROM toks LEFT JOIN sentiment_lexicon l ON l.word = toks.tok
),
signed AS (
    SELECT msg_id, position,
           CASE WHEN coalesce(lag(neg) OVER (PARTITION BY msg_id, position ORDER BY i), false)
                THEN -weight ELSE weight END AS sw
    FROM weighted
)""")

DICTIONARY_FROM_CORPUS_SQL = with_comments("""
SELECT word, count(*) AS freq
FROM (SELECT lower(unnest(regexp_extract_all(body, '[A-Za-z]+'))) AS word FROM comments WHERE body IS NOT NULL)
GROUP BY word HAVING count(*) >= 5""")

# Spelling correction in SQL: segments with their positions, unknown tokens
# joined to the best dictionary word within distance 2, text rebuilt in order.
CORRECTED_CTE = """
segments AS (
    SELECT msg_id, body, generate_subscripts(segs, 1) AS pos, unnest(segs) AS seg
    FROM (SELECT msg_id, body, regexp_extract_all(body, '[A-Za-z'']+|[^A-Za-z'']+') AS segs
          FROM comments WHERE body IS NOT NULL)
),
unknown AS (
    SELECT s.*, lower(s.seg) AS token FROM segments s
    WHERE regexp_matches(s.seg, '^[A-Za-z'']')
      AND lower(s.seg) NOT IN (SELECT lower(word) FROM spelling_dictionary)
),
fixes AS (
    SELECT token, arg_min(word, (dist, -freq, word)) AS correction
    FROM (SELECT t.token, d.word, d.freq, levenshtein(t.token, lower(d.word)) AS dist
          FROM (SELECT DISTINCT token FROM unknown) t, spelling_dictionary d)
    WHERE dist <= 2 GROUP BY token
),
edits AS (
    SELECT u.msg_id, u.pos,
           CASE WHEN f.correction IS NULL THEN NULL
                WHEN regexp_matches(u.seg, '^[A-Z]') THEN upper(f.correction[1]) || f.correction[2:]
                ELSE f.correction END AS piece
    FROM unknown u LEFT JOIN fixes f USING (token)
),
rebuilt AS (
    SELECT s.msg_id, any_value(s.body) AS body,
           bool_or(e.msg_id IS NOT NULL AND e.piece IS NULL) AS missing,
           string_agg(coalesce(e.piece, s.seg), '' ORDER BY s.pos) AS fixed
    FROM segments s LEFT JOIN edits e USING (msg_id, pos)
    GROUP BY s.msg_id
),
corrected AS (
    SELECT c.msg_id, CASE WHEN c.body IS NULL THEN NULL WHEN r.missing THEN c.body
                          ELSE coalesce(r.fixed, c.body) END AS corrected
    FROM comments c LEFT JOIN rebuilt r USING (msg_id)
)"""

CORRECT_SPELLING_SQL = with_comments("SELECT msg_id, corrected FROM corrected", CORRECTED_CTE)

# Sentence scores of the corrected bodies, averaged per comment.
SCORES_CTE = CORRECTED_CTE + """,
csplit AS (
    SELECT msg_id, list_filter(list_transform(regexp_extract_all(corrected, '[^.!?\\n]+[.!?]*'),
                                              lambda x: trim(x, ' ')), lambda x: x <> '') AS sents
    FROM corrected WHERE corrected IS NOT NULL
),
csents AS (
    SELECT msg_id, generate_subscripts(sents, 1) AS position, unnest(sents) AS sentence FROM csplit
),
ctoks AS (
    SELECT msg_id, position, generate_subscripts(t, 1) AS i, unnest(t) AS tok
    FROM (SELECT msg_id, position, regexp_extract_all(lower(sentence), '[a-z'']+') AS t FROM csents)
),
cweighted AS (
    SELECT ctoks.*, coalesce(l.weight, 0) AS weight, coalesce(l.negates, false) AS neg
    FROM ctoks LEFT JOIN sentiment_lexicon l ON l.word = ctoks.tok
),
csigned AS (
    SELECT msg_id, position,
           CASE WHEN coalesce(lag(neg) OVER (PARTITION BY msg_id, position ORDER BY i), false)
                THEN -weight ELSE weight END AS sw
    FROM cweighted
),
cscored AS (
    SELECT s.msg_id, s.position, greatest(-2, least(2, coalesce(sum(g.sw), 0))) AS score
    FROM csents s LEFT JOIN csigned g USING (msg_id, position) GROUP BY s.msg_id, s.position
),
scores AS (
    SELECT c.msg_id, c.ts, c.subreddit, c.author, c.body, m.sentiment
    FROM comments c LEFT JOIN (SELECT msg_id, avg(score)::DOUBLE AS sentiment FROM cscored GROUP BY msg_id) m
    USING (msg_id)
)"""

LABEL_SQL = """CASE WHEN sentiment > 1 THEN 'Very Positive' WHEN sentiment > 0 THEN 'Positive'
     WHEN sentiment = 0 THEN 'Neutral' WHEN sentiment >= -1 THEN 'Negative'
     WHEN sentiment < -1 THEN 'Very negative' END"""

COMMENT_SENTIMENT_SQL = with_comments("SELECT msg_id, sentiment FROM scores", SCORES_CTE)
SENTIMENT_SQL_FUNCTION_SQL = with_comments("SELECT msg_id, sentiment AS se_val FROM scores", SCORES_CTE)
SENTIMENT_LABEL_SQL = with_comments(f"SELECT msg_id, sentiment, {LABEL_SQL} AS label FROM scores", SCORES_CTE)

WINDOW_BOUNDS_SQL = ("make_timestamp(CAST(floor(epoch(ts) / 120) * 120 AS BIGINT) * 1000000) AS window_start, "
                     "make_timestamp(CAST(floor(epoch(ts) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end")

CATEGORY_SENTIMENT_BY_WINDOW_SQL = with_comments(f"""
SELECT {WINDOW_BOUNDS_SQL}, subreddit AS category, count(sentiment) AS scored, avg(sentiment) AS mean_sentiment
FROM scores WHERE ts IS NOT NULL GROUP BY ALL""", SCORES_CTE)

LABEL_COUNTS_BY_WINDOW_SQL = with_comments(f"""
SELECT {WINDOW_BOUNDS_SQL}, {LABEL_SQL} AS label, count(*) AS n
FROM scores WHERE ts IS NOT NULL GROUP BY ALL""", SCORES_CTE)

FEED_FILTER_SQL = ("ts IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]' "
                   "AND body IS NOT NULL AND body <> '[deleted]'")

SENTIMENT_FEED_SQL = with_comments(f"""
SELECT DISTINCT ts, subreddit, body, sentiment AS se_val FROM scores WHERE {FEED_FILTER_SQL}""", SCORES_CTE)

KEYWORD_SENTIMENT_FEED_SQL = with_comments(f"""
SELECT DISTINCT ts, subreddit, body, sentiment AS se_val FROM scores
WHERE {FEED_FILTER_SQL} AND regexp_matches(body, 'zorvex|vantrix')""", SCORES_CTE)
