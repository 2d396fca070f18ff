"""Loaders shared by the query plans, and the shared part of the reference SQL.

Every plan is a function of ``(spark, folder)``: ``folder`` holds the input
tables as Parquet (``<folder>/<table>.parquet``). Reference SQL is written
for DuckDB over the same tables registered as views under their names; tests
compare each plan with it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from commentstream.operators.parsing import parse_comments
from commentstream.sources.tables import balance, read_table


def comments(spark: SparkSession, folder: str, fields: Iterable[str] | None = None,
             keep: Iterable[str] = ("msg_id",)) -> DataFrame:
    """Comment records (all or the named fields) with ``ts``, one row per
    valid message of the comment topic."""
    messages = balance(read_table(spark, folder, "comment_messages"))
    return parse_comments(messages, keep=keep, fields=fields)


# Tables that grow with the data; small lookup tables are broadcast instead.
FACT_TABLES = ("comment_messages", "comment_dump", "course_views", "chapter_views",
               "server_log", "subtitle_lines")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    frame = read_table(spark, folder, name)
    return balance(frame) if name in FACT_TABLES else frame


# DuckDB: the comment fields of a valid JSON object ``j``, with event time ``ts``.
FIELDS_SQL = """
           CASE WHEN regexp_full_match(j->>'ups', '-?[0-9]+') THEN TRY_CAST(j->>'ups' AS INTEGER) END AS ups,
           j->>'body' AS body, j->>'score_hidden' AS score_hidden, j->>'name' AS name,
           j->>'link_id' AS link_id, j->>'downs' AS downs, j->>'created_utc' AS created_utc,
           CASE WHEN regexp_full_match(j->>'score', '-?[0-9]+') THEN TRY_CAST(j->>'score' AS INTEGER) END AS score,
           j->>'author' AS author, j->>'distinguished' AS distinguished, j->>'id' AS id,
           j->>'archived' AS archived, j->>'parent_id' AS parent_id, j->>'subreddit' AS subreddit,
           j->>'author_flair_css_class' AS author_flair_css_class,
           j->>'author_flair_text' AS author_flair_text, j->>'gilded' AS gilded,
           j->>'retrieved_on' AS retrieved_on, j->>'controversiality' AS controversiality,
           j->>'subreddit_id' AS subreddit_id, j->>'edited' AS edited,
           CASE WHEN regexp_full_match(j->>'created_utc', '-?[0-9]+')
                THEN make_timestamp(TRY_CAST(j->>'created_utc' AS BIGINT) * 1000000) END AS ts"""

# DuckDB: the comment record with its event time, one row per valid message.
COMMENTS_CTE = f"""
messages AS (
    SELECT msg_id, topic, topic_partition, msg_offset, broker_ts,
           try(decode(msg_value)) AS s
    FROM comment_messages
),
valid AS (
    SELECT *, s::JSON AS j FROM messages
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
),
comments AS (
    SELECT msg_id, topic, broker_ts, {FIELDS_SQL.strip()}
    FROM valid
)"""


def with_comments(select: str, ctes: str = "") -> str:
    """A query over ``comments`` (and optional further ``ctes``) preceded by
    the parsing CTEs."""
    more = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH {COMMENTS_CTE.strip()}{more}\n{select.strip()}"
