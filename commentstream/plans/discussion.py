"""Who draws discussion, which names are spelt twice, how late comments arrive, what is said of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentstream.operators import discussion, overlap
from commentstream.operators.aggregates import first_copy
from commentstream.operators.filters import named_author
from commentstream.plans.common import comments, table, with_comments
from commentstream.plans.sentiment import SCORES_CTE, model_for


def reply_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Direct replies of every comment, and its rank by them in its thread."""
    c = comments(spark, folder, fields=("id", "link_id", "parent_id"))
    return discussion.reply_fanout(first_copy(c, "id", ["msg_id"], ["link_id", "parent_id"]))


REPLY_FANOUT_SQL = with_comments("""
SELECT n.id, n.link_id, coalesce(r.replies, 0) AS replies,
       rank() OVER (PARTITION BY n.link_id ORDER BY coalesce(r.replies, 0) DESC) AS thread_rank
FROM nodes n LEFT JOIN (SELECT parent_id, count(*) AS replies FROM nodes GROUP BY ALL) r
  ON r.parent_id = 't1_' || n.id""", """
nodes AS (SELECT id, link_id, parent_id FROM comments WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id) = 1)""")


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors by the discussion they draw; replies of influential authors weigh more."""
    c = comments(spark, folder, fields=("id", "parent_id", "author"))
    return discussion.author_influence(first_copy(c, "id", ["msg_id"], ["parent_id", "author"]))


def subreddit_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Subreddit names that differ only by case, to find communities counted apart by mistake."""
    return discussion.case_variants(comments(spark, folder, fields=("subreddit",)))


SUBREDDIT_CASE_VARIANTS_SQL = with_comments("""
SELECT lower(subreddit) AS lower_name, subreddit, count(*) AS comments
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
QUALIFY count(*) OVER (PARTITION BY lower(subreddit)) > 1""")


def late_arrivals_by_window(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Late and lost comments per 2-minute window under a watermark of ``delay``, to choose that delay."""
    c = comments(spark, folder, fields=("created_utc",), keep=("msg_id", "broker_ts"))
    return discussion.late_arrivals(c, delay)


LATE_ARRIVALS_BY_WINDOW_SQL = with_comments("""
SELECT window_start, window_end, count(*) AS arrived, count(*) FILTER (ts < watermark) AS late,
       count(*) FILTER (window_end <= watermark) AS lost
FROM (SELECT ts, make_timestamp(CAST(floor(epoch(ts) / 120) * 120 AS BIGINT) * 1000000) AS window_start,
             make_timestamp(CAST(floor(epoch(ts) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end,
             max(ts) OVER (ORDER BY broker_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTES AS watermark
      FROM comments WHERE ts IS NOT NULL)
GROUP BY ALL""")


def topic_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many comments and authors mention each topic word, and how they feel about it."""
    c = comments(spark, folder, fields=("author", "body"))
    word_list = table(spark, folder, "topic_words")
    mentioned = discussion.mentions(c, word_list)
    return discussion.word_report(model_for(spark, folder, mentioned).score_frame(mentioned), word_list)


TOPIC_WORD_REPORT_SQL = with_comments("""
SELECT t.word, count(m.msg_id) AS comments,
       count(DISTINCT CASE WHEN m.author <> '[deleted]' THEN m.author END) AS authors,
       avg(s.sentiment) AS mean_sentiment, count(*) FILTER (s.sentiment > 0) AS positive,
       count(*) FILTER (s.sentiment < 0) AS negative
FROM topic_words t LEFT JOIN mentions m USING (word) LEFT JOIN scores s USING (msg_id)
GROUP BY t.word""", SCORES_CTE + """,
mentions AS (
  SELECT DISTINCT msg_id, author, unnest(regexp_split_to_array(
      lower(regexp_replace(body, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')), '[ \\t\\n\\x0B\\f\\r]+')) AS word
  FROM comments)""")


def related_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten subreddits whose commenters overlap most with each subreddit's own, to recommend or merge communities."""
    c = comments(spark, folder, fields=("subreddit", "author"))
    return overlap.related_categories(c.where(named_author()).where("subreddit is not null"))


RELATED_CATEGORIES_SQL = with_comments("""
SELECT a.category, CAST(row_number() OVER (PARTITION BY a.category ORDER BY a.shared / (x.n + y.n - a.shared) DESC,
                                           a.related) AS INTEGER) AS rank,
       a.related, a.shared, a.shared / (x.n + y.n - a.shared) AS similarity
FROM (SELECT m.subreddit AS category, o.subreddit AS related, count(*) AS shared
      FROM members m JOIN members o ON m.author = o.author AND m.subreddit <> o.subreddit GROUP BY ALL) a
JOIN sizes x ON x.subreddit = a.category JOIN sizes y ON y.subreddit = a.related
QUALIFY rank <= 10""", """
members AS (SELECT DISTINCT subreddit, author FROM comments
            WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'),
sizes AS (SELECT subreddit, count(*) AS n FROM members GROUP BY subreddit)""")
