"""Plans over single comment records: parsing, filters, totals, text and
deduplication. Each function takes ``(spark, folder)`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from commentstream.functions.text import comment_summary as summary_of
from commentstream.functions.text import normalize_text as normalized
from commentstream.operators import aggregates, filters, parsing, replies
from commentstream.operators.words import frequent_words, word_occurrences
from commentstream.plans.common import comments, table, with_comments
from commentstream.session import run_folder

log = logging.getLogger(__name__)

# ---- parsing -------------------------------------------------------------

COMMENT_COLUMNS = ("msg_id, ups, body, score_hidden, name, link_id, downs, created_utc, score, "
                   "author, distinguished, id, archived, parent_id, subreddit, "
                   "author_flair_css_class, author_flair_text, gilded, retrieved_on, "
                   "controversiality, subreddit_id, edited, ts")


def parse_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid topic message as the flat comment record with ``ts``."""
    return comments(spark, folder)


PARSE_COMMENTS_SQL = with_comments(f"SELECT {COMMENT_COLUMNS} FROM comments")


def stamp_time(spark: SparkSession, folder: str, mode: str = "event") -> DataFrame:
    """``msg_id, ts``: the time windows use, from event or broker time."""
    base = comments(spark, folder, fields=("created_utc",), keep=("msg_id", "broker_ts"))
    return parsing.stamp_time(base, mode).select("msg_id", "ts")


STAMP_TIME_SQL = with_comments("SELECT msg_id, ts FROM comments")


def drop_malformed(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``msg_id, valid`` for every message of the topic.

    Rejected messages are appended, with their topic, partition and offset,
    to ``quarantine`` (a new folder under the checkpoint root by default),
    and their number is logged.
    """
    judged = parsing.with_validity(table(spark, folder, "comment_messages"))
    target = quarantine or f"{run_folder(spark, 'drop_malformed')}/quarantine"
    (judged.where(~judged["valid"])
     .select("msg_id", "topic", "topic_partition", "msg_offset", "msg_value")
     .write.mode("append").parquet(target))
    log.warning("drop_malformed: %d messages are not JSON objects; kept in %s",
                spark.read.parquet(target).count(), target)
    return judged.select("msg_id", "valid")


DROP_MALFORMED_SQL = with_comments(
    "SELECT m.msg_id, v.msg_id IS NOT NULL AS valid FROM messages m LEFT JOIN valid v USING (msg_id)")


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """``msg_id, ups, subreddit, body, author`` of each valid message."""
    return parsing.extract_fields(table(spark, folder, "comment_messages"))


EXTRACT_FIELDS_SQL = with_comments("SELECT msg_id, ups, subreddit, body, author FROM comments")

EXPLODED_FIELDS = ("subreddit", "author", "body", "ups")


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chosen field (subreddit, author, body, ups) of each valid message."""
    return parsing.explode_fields(table(spark, folder, "comment_messages"), EXPLODED_FIELDS)


EXPLODE_FIELDS_SQL = with_comments("""
SELECT msg_id, k AS field, j->>k AS value
FROM (SELECT msg_id, j, unnest(json_keys(j)) AS k FROM valid)
WHERE k IN ('subreddit', 'author', 'body', 'ups')""")

# ---- filters -------------------------------------------------------------


def filter_named_authors(spark: SparkSession, folder: str, match: str = "exact") -> DataFrame:
    c = comments(spark, folder, fields=("author",))
    return filters.filter_named_authors(c, match).select("msg_id")


FILTER_NAMED_AUTHORS_SQL = with_comments(
    "SELECT msg_id FROM comments WHERE author IS NOT NULL AND author <> '[deleted]'")


def filter_live_bodies(spark: SparkSession, folder: str, match: str = "exact",
                       drop_empty: bool = True) -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    return filters.filter_live_bodies(c, match, drop_empty).select("msg_id")


FILTER_LIVE_BODIES_SQL = with_comments(
    "SELECT msg_id FROM comments WHERE body IS NOT NULL AND body <> '[deleted]' AND body <> ''")


def filter_keyword(spark: SparkSession, folder: str, word: str = "great") -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    return filters.filter_keyword(c, word).select("msg_id")


FILTER_KEYWORD_SQL = with_comments(
    "SELECT msg_id FROM comments WHERE contains(lower(body), lower('great'))")


def filter_category(spark: SparkSession, folder: str, prefix: str | None = "ask",
                    case_sensitive: bool = False) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit",))
    return filters.filter_category(c, prefix, case_sensitive).select("msg_id")


FILTER_CATEGORY_SQL = with_comments(
    "SELECT msg_id FROM comments WHERE starts_with(lower(subreddit), 'ask')")


def filter_regex(spark: SparkSession, folder: str, pattern: str = "zorvex|vantrix") -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    return filters.filter_regex(c, pattern).select("msg_id")


FILTER_REGEX_SQL = with_comments(
    "SELECT msg_id FROM comments WHERE regexp_matches(body, 'zorvex|vantrix')")


def filter_votes(spark: SparkSession, folder: str, column: str = "ups",
                 above: int | None = None, below: int | None = 0) -> DataFrame:
    c = comments(spark, folder, fields=(column,))
    return filters.filter_votes(c, column, above, below).select("msg_id")


FILTER_VOTES_SQL = with_comments("SELECT msg_id FROM comments WHERE ups < 0")

DOWNVOTES_SQL = ("SELECT subreddit AS category, count(*) AS n, sum(ups) AS likes "
                 "FROM comment_view WHERE ups < :below GROUP BY subreddit")


def sql_over_comment_view(spark: SparkSession, folder: str, sql: str = DOWNVOTES_SQL,
                          args: dict | None = None) -> DataFrame:
    """Caller SQL over the comments exposed as the view ``comment_view``."""
    return filters.sql_over_view(comments(spark, folder), "comment_view", sql,
                                 args if args is not None else {"below": 0})

# ---- totals --------------------------------------------------------------


def ups_total(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.total_sum(comments(spark, folder, fields=("ups",)), "ups")


UPS_TOTAL_SQL = with_comments("SELECT CAST(sum(ups) AS BIGINT) AS total FROM comments")


def comment_count(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.total_count(comments(spark, folder, fields=()))


COMMENT_COUNT_SQL = with_comments("SELECT count(*) AS n FROM comments")


def ups_with_root(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("ups",))
    return aggregates.with_sqrt(c, "ups").select("msg_id", "ups", "root")


UPS_WITH_ROOT_SQL = with_comments("""
SELECT msg_id, ups, CASE WHEN ups < 0 THEN 'NaN'::DOUBLE ELSE sqrt(ups) END AS root FROM comments""")

# ---- text ----------------------------------------------------------------


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("body",))
    return c.select("msg_id", normalized("body").alias("text"))


NORMALIZE_TEXT_SQL = with_comments(
    "SELECT msg_id, lower(regexp_replace(body, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')) AS text FROM comments")


def comment_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit", "body", "author"))
    return c.select("msg_id", summary_of("subreddit", "body", "author").alias("summary"))


COMMENT_SUMMARY_SQL = with_comments("""
SELECT msg_id, '"' || coalesce(subreddit, 'null') || '","' || coalesce(body, 'null') || '","'
       || coalesce(author, 'null') || '"' AS summary FROM comments""")

# ---- deduplication -------------------------------------------------------

DISTINCT_KEYS = ("subreddit", "author", "body", "score")


def distinct_comments(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=DISTINCT_KEYS)
    return aggregates.distinct_rows(c, DISTINCT_KEYS)


DISTINCT_COMMENTS_SQL = with_comments("SELECT DISTINCT subreddit, author, body, score FROM comments")


def dedupe_comments_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One message per comment id: the earliest broker time, then smallest msg_id."""
    c = comments(spark, folder, fields=("id",), keep=("msg_id", "broker_ts"))
    return aggregates.first_copy(c, "id", ["broker_ts", "msg_id"], ["msg_id"])


DEDUPE_COMMENTS_BY_ID_SQL = with_comments(
    "SELECT id, arg_min(msg_id, (broker_ts, msg_id)) AS msg_id FROM comments WHERE id IS NOT NULL GROUP BY id")

# ---- approximate statistics ----------------------------------------------


def approx_distinct_authors_by_category(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit", "author"))
    named = filters.filter_named_authors(c).withColumnRenamed("subreddit", "category")
    return aggregates.approx_distinct(named, ["category"], "author", "authors")


def ups_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    c = comments(spark, folder, fields=("subreddit", "ups")).withColumnRenamed("subreddit", "category")
    return aggregates.approx_quantiles(c, ["category"], "ups", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def frequent_body_words(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all body words, with counts."""
    c = comments(spark, folder, fields=("body",))
    return frequent_words(word_occurrences(c, "body"), support)

# ---- reply trees ---------------------------------------------------------


def reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of every distinct comment id in its reply tree (copy with the
    smallest msg_id counts)."""
    c = comments(spark, folder, fields=("id", "parent_id"))
    nodes = aggregates.first_copy(c, "id", ["msg_id"], ["parent_id"])
    return replies.reply_depth(nodes)


REPLY_DEPTH_SQL = with_comments("""
SELECT n.id, CAST((SELECT min(steps) FROM walk w WHERE w.id = n.id AND starts_with(w.cur, 't3_')) AS INTEGER) AS depth
FROM nodes n""", """
nodes AS (SELECT id, arg_min(parent_id, msg_id) AS parent_id FROM comments WHERE id IS NOT NULL GROUP BY id),
walk AS MATERIALIZED (
  WITH RECURSIVE w(id, cur, steps) AS (
    SELECT id, parent_id, 0 FROM nodes
    UNION ALL
    SELECT w.id, n.parent_id, w.steps + 1 FROM w JOIN nodes n ON w.cur = 't1_' || n.id
    WHERE w.steps < (SELECT count(*) FROM nodes)
  )
  SELECT * FROM w
)""")


FREQUENT_BODY_WORDS_SQL = with_comments("""
SELECT word, n FROM counted WHERE n >= (SELECT sum(n) FROM counted) * 0.001""", """
occurrences AS (
    SELECT unnest(regexp_split_to_array(lower(regexp_replace(body, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')),
                                        '[ \\t\\n\\x0B\\f\\r]+')) AS word
    FROM comments WHERE body IS NOT NULL
),
counted AS (SELECT word, count(*) AS n FROM occurrences WHERE word <> '' GROUP BY word)""")


SQL_OVER_COMMENT_VIEW_SQL = with_comments("""
SELECT subreddit AS category, count(*) AS n, CAST(sum(ups) AS BIGINT) AS likes
FROM comments WHERE ups < 0 GROUP BY subreddit""")
