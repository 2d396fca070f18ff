"""Author sessions, thread activity and word bursts over the comment topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentstream.operators import activity, bursts
from commentstream.plans.common import comments, with_comments


def author_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions of named authors: comments at most 30 minutes apart."""
    c = comments(spark, folder, fields=("author",))
    return activity.author_sessions(c, gap_seconds)


AUTHOR_SESSIONS_SQL = with_comments("""
SELECT author, min(ts) AS session_start, max(ts) AS session_end, count(*) AS comments
FROM (SELECT author, ts, sum(new) OVER (PARTITION BY author ORDER BY ts, msg_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM (SELECT author, ts, msg_id,
                   CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY author ORDER BY ts, msg_id)) <= 1800
                        THEN 0 ELSE 1 END AS new
            FROM comments WHERE author IS NOT NULL AND author <> '[deleted]' AND ts IS NOT NULL))
GROUP BY author, session""")


def thread_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Comments and distinct named authors per thread in 2-minute windows."""
    c = comments(spark, folder, fields=("link_id", "author"))
    return activity.thread_activity(c)


THREAD_ACTIVITY_SQL = with_comments("""
SELECT make_timestamp(CAST(floor(epoch(ts) / 120) * 120 AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(floor(epoch(ts) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end,
       link_id, count(*) AS comments,
       count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS authors
FROM comments WHERE ts IS NOT NULL AND link_id IS NOT NULL GROUP BY ALL""")


def word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a word is used far more often than usual, to notice events while people talk about them."""
    return bursts.word_bursts(comments(spark, folder, fields=("body",)))
