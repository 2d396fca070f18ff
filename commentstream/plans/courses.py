"""Course viewing plans: names, watch time, chapter views and typed loads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from commentstream.operators import courses
from commentstream.plans.common import table

WINDOW_SQL = ("make_timestamp(CAST(floor(epoch(viewed_at) / 120) * 120 AS BIGINT) * 1000000) AS window_start, "
              "make_timestamp(CAST(floor(epoch(viewed_at) / 120) * 120 + 120 AS BIGINT) * 1000000) AS window_end")


def named_views(spark: SparkSession, folder: str) -> DataFrame:
    return courses.lookup_course_names(table(spark, folder, "course_views"),
                                       table(spark, folder, "courses"))


def lookup_course_names(spark: SparkSession, folder: str) -> DataFrame:
    return named_views(spark, folder).select("view_id", "course_key", "course_name")


LOOKUP_COURSE_NAMES_SQL = """
SELECT v.view_id, v.course_key, c.course_name
FROM course_views v LEFT JOIN courses c ON v.course_key = c.course_key"""


def course_watch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return courses.watch_totals(named_views(spark, folder))


COURSE_WATCH_TOTALS_SQL = """
SELECT course_name, seconds_watched,
       CAST(row_number() OVER (ORDER BY seconds_watched DESC, course_name NULLS LAST) AS INTEGER) AS rank
FROM (SELECT c.course_name, 5 * count(*) AS seconds_watched
      FROM course_views v LEFT JOIN courses c ON v.course_key = c.course_key GROUP BY ALL)"""


def watch_time_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return courses.watch_time_tumbling(named_views(spark, folder))


WATCH_TIME_TUMBLING_SQL = f"""
SELECT {WINDOW_SQL}, c.course_name, 5 * count(*) AS seconds_watched
FROM course_views v LEFT JOIN courses c ON v.course_key = c.course_key GROUP BY ALL"""


def watch_time_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return courses.watch_time_sliding(named_views(spark, folder))


WATCH_TIME_SLIDING_SQL = """
WITH slid AS (
  SELECT c.course_name,
         make_timestamp((CAST(floor(epoch(viewed_at) / 60) AS BIGINT) - k) * 60000000) AS window_start,
         make_timestamp((CAST(floor(epoch(viewed_at) / 60) AS BIGINT) - k + 60) * 60000000) AS window_end
  FROM course_views v LEFT JOIN courses c ON v.course_key = c.course_key, range(0, 60) r(k)
)
SELECT * FROM (
  SELECT window_start, window_end, course_name, seconds_watched,
         CAST(row_number() OVER (PARTITION BY window_start
                                 ORDER BY seconds_watched DESC, course_name NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT window_start, window_end, course_name, 5 * count(*) AS seconds_watched FROM slid GROUP BY ALL))
WHERE rank <= 50"""


def read_course_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every chapter with its course id and the untrimmed course title."""
    return courses.chapter_titles(table(spark, folder, "chapters"), table(spark, folder, "course_titles"))


READ_COURSE_TITLES_SQL = """
SELECT ch.chapter_id, ch.course_id, t.title FROM chapters ch LEFT JOIN course_titles t USING (course_id)"""


class ViewingTables(NamedTuple):
    """The three inputs of course reporting, each read with declared types."""

    views: DataFrame
    chapters: DataFrame
    titles: DataFrame


def load_viewing_tables(spark: SparkSession, folder: str) -> ViewingTables:
    """Chapter views (every shard of the log), chapters and titles (untrimmed)."""
    return ViewingTables(table(spark, folder, "chapter_views").select("user_id", "chapter_id"),
                         table(spark, folder, "chapters"), table(spark, folder, "course_titles"))


def load_viewing_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The chapter-view log (``user_id, chapter_id``), repeats and unknown
    chapters kept; chapters and titles are loaded alongside (see
    ``load_viewing_tables`` and ``course_view_counts``)."""
    return load_viewing_tables(spark, folder).views


LOAD_VIEWING_FIGURES_SQL = "SELECT user_id, chapter_id FROM chapter_views"


def course_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_viewing_tables(spark, folder)
    return courses.course_view_counts(tables.views, tables.chapters, tables.titles)


COURSE_VIEW_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views)
SELECT ch.course_id, t.title, count(DISTINCT v.user_id) AS viewers, count(*) AS views
FROM v JOIN chapters ch USING (chapter_id) LEFT JOIN course_titles t USING (course_id)
GROUP BY ALL"""


def course_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Courses ranked by how much of them their viewers watch."""
    return courses.course_completion(*load_viewing_tables(spark, folder))


COURSE_COMPLETION_SQL = """
WITH seen AS (
  SELECT course_id, user_id, count(*) AS n
  FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views) JOIN chapters USING (chapter_id) GROUP BY ALL),
sizes AS (SELECT course_id, count(*) AS size FROM chapters GROUP BY ALL),
totals AS (
  SELECT course_id, count(*) AS viewers, CAST(sum(n) AS DOUBLE) / (count(*) * any_value(size)) AS completion,
         count(*) FILTER (n = size) AS finishers
  FROM seen JOIN sizes USING (course_id) GROUP BY course_id)
SELECT course_id, title, viewers, completion, finishers,
       CAST(row_number() OVER (ORDER BY completion DESC, course_id) AS INTEGER) AS rank
FROM totals LEFT JOIN course_titles USING (course_id)"""
