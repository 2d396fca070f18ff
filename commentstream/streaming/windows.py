"""Sliding-window rankings maintained incrementally over a stream.

Spark cannot rank rows inside a streaming aggregation, and a complete-mode
state of every sliding window grows without bound. This job keeps a durable
table of the stream in compacted form instead: each micro batch is reduced to
pane partials (counts per one-minute pane and key, or each pane's top rows)
before it is stored, partitioned by batch and by hour of pane. On each
trigger only the windows that reach into an hour the batch touched are
re-ranked, from the stored partials of the hours around it; the scan prunes all
others. One very late row costs its own few hours, not the time in between.

Partials of one pane from several batches combine exactly (counts add up; a
window's top rows lie within every batch's pane top rows), so late rows only
mark their old windows as changed, and the final ranking of every window
equals the batch ranking over all rows, however late they arrive. Storage
and re-reads grow with active panes and keys, not with rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentstream.streaming.runner import StreamRun, run_available

HOUR = 3600


def _in_hours(seconds: Column, hours: set[int]) -> Column:
    return seconds.isin(*hours) if hours else F.lit(False)


def run_windowed_report(spark: SparkSession, job: str, rows: DataFrame,
                        compact: Callable[[DataFrame, int], DataFrame],
                        report: Callable[[DataFrame], DataFrame],
                        window: timedelta = timedelta(minutes=60),
                        run_root: str | None = None) -> DataFrame:
    """Streams ``rows``, stores ``compact(batch, batch_id)`` (which has a
    ``pane`` column) and maintains ``report`` (partials -> ``window_start,
    window_end, ...``) for every window; returns each window's latest result."""
    run = StreamRun.at(spark, job, run_root)
    if not run.to_files:
        raise ValueError("a windowed report keeps versions of its windows and needs a file format")
    partials = f"{run.root}/partials"
    reach = math.ceil(window.total_seconds() / HOUR)

    def step(batch: DataFrame, batch_id: int) -> DataFrame:
        compacted = compact(batch, batch_id).withColumn("pane_hour", F.date_trunc("hour", "pane"))
        stored = f"{partials}/batch_id={batch_id}"
        compacted.write.mode("overwrite").partitionBy("pane_hour").parquet(stored)
        # Explicit schemas keep reads working when a batch stored no rows.
        # Distinct hours are few: a decade has under 90,000.
        hours = {row[0] for row in spark.read.schema(compacted.schema).parquet(stored).where("pane is not null")
                 .select(F.unix_timestamp("pane_hour")).distinct().collect()}
        around = {hour + HOUR * step for hour in hours for step in range(-reach, reach + 1)}
        with_batch = T.StructType(list(compacted.schema.fields) + [T.StructField("batch_id", T.IntegerType())])
        history = spark.read.schema(with_batch).parquet(partials).where(
            _in_hours(F.unix_timestamp("pane_hour"), around)).drop("pane_hour", "batch_id")
        start, end = F.unix_timestamp(F.date_trunc("hour", "window_start")), F.unix_timestamp("window_end")
        touched = (_in_hours(start + HOUR * step, hours) & (start + HOUR * step < end) for step in range(reach + 1))
        return report(history).where(reduce(Column.__or__, touched))

    run_available(rows, run, "append", transform=step)
    out = spark.read.format(run.fmt).load(run.output)
    latest = out.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return out.join(latest, ["window_start", "batch_id"]).drop("batch_id")
