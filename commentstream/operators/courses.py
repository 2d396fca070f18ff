"""Course viewing reports: names, watch time and chapter views.

Course, chapter and title tables are lookups; they are joined by broadcast
when their size is proven small (see ``joins``). Each course view stands for
a fixed number of seconds watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentstream.operators.joins import join_lookup
from commentstream.operators.windows import pane_sums, spread_panes, top_k_per_window, tumbling_agg

SECONDS_PER_VIEW = 5


def lookup_course_names(views: DataFrame, courses: DataFrame) -> DataFrame:
    """Adds ``course_name``; unknown or null keys give null and stay.

    Works on a stream of views (stream-static join).
    """
    names = courses.select("course_key", "course_name")
    return join_lookup(views, names, "course_key", "left")


def watch_totals(named_views: DataFrame, seconds: int = SECONDS_PER_VIEW) -> DataFrame:
    """``course_name, seconds_watched, rank`` over all views, most watched
    first, ties by name with null last."""
    totals = named_views.groupBy("course_name").agg(
        (F.count(F.lit(1)) * F.lit(seconds)).cast("bigint").alias("seconds_watched"))
    order = Window.orderBy(F.col("seconds_watched").desc(), F.col("course_name").asc_nulls_last())
    # One row per course name: the ranking window sees a bounded table.
    return totals.withColumn("rank", F.row_number().over(order))


def watch_time_tumbling(named_views: DataFrame, ts: str = "viewed_at", size: str = "2 minutes",
                        seconds: int = SECONDS_PER_VIEW) -> DataFrame:
    """Seconds watched per tumbling window and course name (null is a group)."""
    return tumbling_agg(named_views, ts, size, ["course_name"],
                        [(F.count(F.lit(1)) * F.lit(seconds)).cast("bigint").alias("seconds_watched")])


def watch_time_sliding(named_views: DataFrame, ts: str = "viewed_at", k: int = 50,
                       size: str = "60 minutes", slide: str = "1 minute",
                       seconds: int = SECONDS_PER_VIEW) -> DataFrame:
    """Courses ranked by seconds watched in each sliding window."""
    return rank_watch_panes(watch_panes(named_views, ts, slide, seconds), k, size, slide)


def watch_panes(named_views: DataFrame, ts: str = "viewed_at", slide: str = "1 minute",
                seconds: int = SECONDS_PER_VIEW) -> DataFrame:
    """Seconds watched per course and pane of length ``slide``."""
    return pane_sums(named_views, ts, slide, ["course_name"], F.lit(seconds))


def rank_watch_panes(panes: DataFrame, k: int = 50, size: str = "60 minutes", slide: str = "1 minute") -> DataFrame:
    """The ``k`` most watched courses of each sliding window, from its panes."""
    sums = spread_panes(panes, size, slide, ["course_name"], name="seconds_watched")
    order = [F.col("seconds_watched").desc(), F.col("course_name").asc_nulls_last()]
    return top_k_per_window(sums, order, k)


def chapter_titles(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Every chapter with its course and the course title (null if none)."""
    return join_lookup(chapters.select("chapter_id", "course_id"),
                       titles.select("course_id", "title"), "course_id", "left") \
        .select("chapter_id", "course_id", "title")


def course_view_counts(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct (user, chapter) views and distinct viewers per course.

    The view log is deduplicated first, with map-side partial aggregation;
    chapters and titles are small lookups. Skewed users only make their own
    (user, chapter) groups larger, which partial aggregation absorbs.
    """
    distinct_views = views.select("user_id", "chapter_id").distinct()
    with_course = join_lookup(distinct_views, chapters.select("chapter_id", "course_id"),
                              "chapter_id", "inner")
    per_course = with_course.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("viewers"))
    named = join_lookup(per_course, titles.select("course_id", "title"), "course_id", "left")
    return named.select("course_id", "title", "viewers", "views")


def course_completion(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Viewers per course, the mean share of its chapters they viewed, and how many viewed all.

    The ranking compares exact decimal quotients, so equal fractions tie; it
    runs over one row per course.
    """
    sizes = chapters.groupBy("course_id").agg(F.count("*").alias("n_chapters"))
    per_viewer = (join_lookup(views.select("user_id", "chapter_id").distinct(),
                              chapters.select("chapter_id", "course_id"), "chapter_id", "inner")
                  .groupBy("course_id", "user_id").agg(F.count("*").alias("seen")))
    per_course = join_lookup(per_viewer, sizes, "course_id", "inner").groupBy("course_id", "n_chapters").agg(
        F.count("*").alias("viewers"), F.sum("seen").alias("seen"),
        F.count_if(F.col("seen") == F.col("n_chapters")).alias("finishers"))
    whole = F.col("viewers") * F.col("n_chapters")
    exact = F.col("seen").cast("decimal(18,0)") / whole.cast("decimal(18,0)")
    named = join_lookup(per_course, titles.select("course_id", "title"), "course_id", "left")
    return named.select("course_id", "title", "viewers", (F.col("seen") / whole).alias("completion"), "finishers",
                        F.row_number().over(Window.orderBy(exact.desc(), "course_id")).alias("rank"))
