"""Author activity sessions and thread activity.

Sessions are maximal runs of an author's comments in which consecutive
comments are at most ``gap`` apart. Rows are first folded into one-minute
panes per author (count, first and last time). No gap of a minute or more
can fall inside a pane, so for any ``gap`` of at least a minute sessions
of panes equal sessions of comments. An author who writes a third of all
comments then contributes at most one row per active minute to the ordered
pass, instead of every comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentstream.operators.filters import named_author
from commentstream.operators.windows import tumbling_agg


def author_sessions(comments: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``author, session_start, session_end, comments`` for named authors."""
    if gap_seconds < 60:
        raise ValueError("sessions are built from one-minute panes; use a gap of at least 60 seconds")
    kept = comments.where(named_author("exact") & F.col("ts").isNotNull())
    panes = (kept.groupBy("author", F.window("ts", "1 minute").start.alias("pane"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    order = Window.partitionBy("author").orderBy("pane")
    gap = F.unix_timestamp("first") - F.unix_timestamp(F.lag("last").over(order))
    starts = panes.withColumn("new", F.coalesce((gap > gap_seconds).cast("int"), F.lit(1)))
    numbered = starts.withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("author", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("comments"))
            .select("author", "session_start", "session_end", "comments"))


def thread_activity(comments: DataFrame, size: str = "2 minutes") -> DataFrame:
    """Comments and distinct named authors per thread (``link_id``) and window."""
    authors = F.when(named_author("exact"), F.col("author"))
    return tumbling_agg(comments.where(F.col("link_id").isNotNull()), "ts", size, ["link_id"],
                        [F.count(F.lit(1)).alias("comments"), F.count_distinct(authors).alias("authors")])
