"""Windowed comment reports in batch: tumbling likes and down-votes, rising
comments and the sliding top lists. The streaming jobs in
``commentstream.streaming`` run the same operators on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentstream.operators import leaderboards
from commentstream.plans.common import comments, table, with_comments

# DuckDB helpers: epoch-aligned window bounds as plain timestamps.
TUMBLE_SQL = ("make_timestamp(CAST(floor(epoch(ts) / 120) * 120 AS BIGINT) * 1000000) AS window_start, "
              "make_timestamp(CAST(floor(epoch(ts) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end")
# Every minute-aligned 60-minute window holding ts: starts 0..59 minutes before ts's minute.
SLIDING_CTE = """
slid AS (
    SELECT c.*, make_timestamp((CAST(floor(epoch(ts) / 60) AS BIGINT) - k) * 60000000) AS window_start,
           make_timestamp((CAST(floor(epoch(ts) / 60) AS BIGINT) - k + 60) * 60000000) AS window_end
    FROM comments c, range(0, 60) r(k)
    WHERE ts IS NOT NULL
)"""


def likes_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Likes per subreddit in 2-minute tumbling windows."""
    c = comments(spark, folder, fields=("subreddit", "ups"))
    return leaderboards.likes_by_category(c)


LIKES_BY_CATEGORY_SQL = with_comments(f"""
SELECT {TUMBLE_SQL}, subreddit AS category, CAST(sum(ups) AS BIGINT) AS likes
FROM comments WHERE ts IS NOT NULL GROUP BY ALL""")


def likes_and_messages_by_category(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit", "ups", "body"))
    return leaderboards.likes_by_category(c, with_messages=True)


LIKES_AND_MESSAGES_BY_CATEGORY_SQL = with_comments(f"""
SELECT {TUMBLE_SQL}, subreddit AS category, CAST(sum(ups) AS BIGINT) AS likes, count(body) AS messages
FROM comments WHERE ts IS NOT NULL GROUP BY ALL""")


def downvoted_authors(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("author", "ups"))
    return leaderboards.downvoted_authors(c)


DOWNVOTED_AUTHORS_SQL = with_comments(f"""
SELECT window_start, window_end, author, dislikes FROM (
  SELECT {TUMBLE_SQL}, author, ups, CAST(sum(ups) AS BIGINT) AS dislikes
  FROM comments WHERE ups < 0 AND ts IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
  GROUP BY ALL)""")


def downvoted_authors_total(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("author", "ups"))
    return leaderboards.downvoted_authors(c, per_author=True)


DOWNVOTED_AUTHORS_TOTAL_SQL = with_comments(f"""
SELECT {TUMBLE_SQL}, author, CAST(sum(ups) AS BIGINT) AS dislikes
FROM comments WHERE ups < 0 AND ts IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
GROUP BY ALL""")


def rising_comments(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("score", "author", "subreddit", "body"))
    return leaderboards.rising_comments(c)


RISING_COMMENTS_SQL = with_comments(f"""
SELECT window_start, window_end, score, author, subreddit, replace(body, chr(10), '') AS message FROM (
  SELECT DISTINCT {TUMBLE_SQL}, score, author, subreddit, body FROM comments
  WHERE score > 50 AND ts IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
    AND body IS NOT NULL AND body <> '[deleted]' AND body <> '')""")


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit",))
    return leaderboards.top_categories(c)


TOP_CATEGORIES_SQL = with_comments("""
SELECT * FROM (
  SELECT window_start, window_end, category, n,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, category) AS INTEGER) AS rank
  FROM (SELECT window_start, window_end, subreddit AS category, count(*) AS n
        FROM slid WHERE subreddit IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""", SLIDING_CTE)


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("author",))
    return leaderboards.top_authors(c)


TOP_AUTHORS_SQL = with_comments("""
SELECT * FROM (
  SELECT window_start, window_end, author, n,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, author) AS INTEGER) AS rank
  FROM (SELECT window_start, window_end, author, count(*) AS n
        FROM slid WHERE author IS NOT NULL AND NOT starts_with(author, '[deleted]') GROUP BY ALL))
WHERE rank <= 10""", SLIDING_CTE)

WORDS_CTE = """
words AS (
    SELECT ts, unnest(regexp_split_to_array(
        lower(regexp_replace(body, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')), '[ \\t\\n\\x0B\\f\\r]+')) AS word
    FROM comments WHERE ts IS NOT NULL AND body IS NOT NULL
),
slid AS (
    SELECT w.word, make_timestamp((CAST(floor(epoch(ts) / 60) AS BIGINT) - k) * 60000000) AS window_start,
           make_timestamp((CAST(floor(epoch(ts) / 60) AS BIGINT) - k + 60) * 60000000) AS window_end
    FROM words w, range(0, 60) r(k) WHERE word <> ''
)"""


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    return leaderboards.trending_words(c, table(spark, folder, "topic_words"))


TRENDING_WORDS_SQL = with_comments("""
SELECT * FROM (
  SELECT window_start, window_end, word, n,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT window_start, window_end, word, count(*) AS n FROM slid
        WHERE word NOT IN (SELECT word FROM topic_words) GROUP BY ALL))
WHERE rank <= 50""", WORDS_CTE)


def tracked_topic_words(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    return leaderboards.tracked_topic_words(c, table(spark, folder, "topic_words"))


TRACKED_TOPIC_WORDS_SQL = with_comments("""
SELECT window_start, window_end, word, count(*) AS n FROM slid
WHERE word IN (SELECT word FROM topic_words) GROUP BY ALL""", WORDS_CTE)


def top_liked_comments(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("ups", "subreddit", "body", "author"))
    return leaderboards.top_liked_comments(c)


TOP_LIKED_COMMENTS_SQL = with_comments("""
SELECT * FROM (
  SELECT window_start, window_end, ups, subreddit, body, author,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY ups DESC NULLS LAST,
              subreddit NULLS LAST, body NULLS LAST, author NULLS LAST) AS INTEGER) AS rank
  FROM slid)
WHERE rank <= 50""", SLIDING_CTE)
