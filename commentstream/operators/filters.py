"""Row filters over comment records.

All are built-in predicates: Catalyst pushes them as far down as they go
(into the Parquet scan for columns stored as such) and keeps them in
whole-stage code generation. Null values never pass a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED = "[deleted]"


def _not_deleted(c: Column, match: str) -> Column:
    if match == "exact":
        return c != F.lit(DELETED)
    if match == "prefix":
        return ~c.startswith(DELETED)
    raise ValueError(f"match must be 'exact' or 'prefix', not {match!r}")


def named_author(match: str = "exact", column: str = "author") -> Column:
    """The author is present and not deleted (case-sensitive, untrimmed)."""
    c = F.col(column)
    return c.isNotNull() & _not_deleted(c, match)


def live_body(match: str = "exact", drop_empty: bool = True, column: str = "body") -> Column:
    """The body is present, not deleted and, with ``drop_empty``, not empty."""
    c = F.col(column)
    cond = c.isNotNull() & _not_deleted(c, match)
    if drop_empty:
        cond = cond & (c != F.lit(""))
    return cond


def filter_named_authors(comments: DataFrame, match: str = "exact") -> DataFrame:
    return comments.where(named_author(match))


def filter_live_bodies(comments: DataFrame, match: str = "exact", drop_empty: bool = True) -> DataFrame:
    return comments.where(live_body(match, drop_empty))


def filter_keyword(comments: DataFrame, word: str, column: str = "body") -> DataFrame:
    """Bodies containing ``word`` anywhere, ignoring case on both sides."""
    return comments.where(F.lower(F.col(column)).contains(F.lower(F.lit(word))))


def filter_category(comments: DataFrame, prefix: str | None, case_sensitive: bool = False,
                    column: str = "subreddit") -> DataFrame:
    """Subreddits starting with ``prefix``; ``/`` or None keeps everything."""
    if prefix is None or prefix == "/":
        return comments
    c = F.col(column)
    p = F.lit(prefix)
    if not case_sensitive:
        c, p = F.lower(c), F.lower(p)
    return comments.where(c.startswith(p))


def filter_regex(comments: DataFrame, pattern: str, column: str = "body") -> DataFrame:
    """Bodies with a match of ``pattern`` anywhere, case-sensitively.

    The pattern travels as a literal value, never as query text.
    """
    return comments.where(F.regexp(F.col(column), F.lit(pattern)))


def vote_bounds(column: str = "ups", above: int | None = None, below: int | None = None) -> Column:
    """Strict bounds on a vote column; null never passes."""
    c = F.col(column)
    cond = c.isNotNull()
    if above is not None:
        cond = cond & (c > F.lit(above))
    if below is not None:
        cond = cond & (c < F.lit(below))
    return cond


def filter_votes(comments: DataFrame, column: str = "ups", above: int | None = None,
                 below: int | None = None) -> DataFrame:
    return comments.where(vote_bounds(column, above, below))


def sql_over_view(comments: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Registers ``comments`` (batch or stream) as a temporary view and runs
    caller SQL over it; values go in as named parameters, not pasted text."""
    comments.createOrReplaceTempView(view)
    return comments.sparkSession.sql(sql, args=args or {})
