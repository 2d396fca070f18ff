"""Timed cues from the lines of subtitle files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.operators.running import running_max

TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
SPAN_LINES = 1 << 16


def _milliseconds(line: str, start: int) -> Column:
    """The time ``hh:mm:ss,mmm`` that begins at character ``start``."""
    hours, minutes, seconds, rest = (
        F.substring(line, start + at, size).cast("long") for at, size in ((0, 2), (3, 2), (6, 2), (9, 3)))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + rest


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """``line_no, start_ms, end_ms, text`` for every timing line of ``lines`` (``line_no, line``).

    A cue's text ends before the next empty or timing line. Each line finds the
    last such line before it, so only one cue's lines ever come together.
    """
    timing = F.col("line").rlike(rf"\A{TIME} --> {TIME}\z")
    marked = lines.select("line_no", "line", timing.alias("timing"))
    limit = F.when(F.col("timing") | (F.col("line") == ""), F.struct("line_no", "timing"))
    placed = running_max(marked, limit, ("line_no",), F.floor(F.col("line_no") / SPAN_LINES),
                         F.floor(F.col("line_no") / SPAN_LINES ** 2), "opened")
    cue = F.when(F.col("timing"), F.col("line_no")).when(
        (F.col("line") != "") & F.col("opened.timing"), F.col("opened.line_no"))
    spoken = F.array_sort(F.collect_list(F.when(~F.col("timing"), F.struct("line_no", "line"))))
    return placed.withColumn("cue", cue).where("cue is not null").groupBy("cue").agg(
        F.max(F.when(F.col("timing"), F.col("line"))).alias("times"), spoken.alias("spoken")).select(
        F.col("cue").alias("line_no"), _milliseconds("times", 1).alias("start_ms"),
        _milliseconds("times", 18).alias("end_ms"), F.array_join("spoken.line", "\n").alias("text"))
