"""Time windows, panes and per-window rankings.

Windows are epoch-aligned and half-open, ``[start, end)``; results carry them
flattened as ``window_start, window_end``.

Sliding windows are computed through panes (Li et al., "No Pane, No Gain",
SIGMOD Record 2005): rows are first aggregated into panes as long as the
slide, and only the pane partials are spread over the windows that cover
them. A 60-minute window sliding by a minute then copies one row per pane and
key 60 times instead of every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flatten_window(frame: DataFrame, column: str = "window") -> DataFrame:
    """Replaces a window struct by ``window_start, window_end`` in front."""
    rest = [c for c in frame.columns if c != column]
    return frame.select(F.col(f"{column}.start").alias("window_start"),
                        F.col(f"{column}.end").alias("window_end"), *rest)


def tumbling_agg(frame: DataFrame, ts: str, size: str, keys: Sequence[str],
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per tumbling window and key; rows with null ``ts`` drop out.

    With no ``aggs`` the result is the distinct (window, keys) combinations.
    """
    groups = (frame.where(F.col(ts).isNotNull())
              .groupBy(F.window(ts, size).alias("window"), *keys))
    grouped = groups.agg(*aggs) if aggs else groups.count().drop("count")
    return flatten_window(grouped)


def pane_sums(frame: DataFrame, ts: str, slide: str, keys: Sequence[str],
              value: Column | None = None, name: str = "part") -> DataFrame:
    """``pane, keys, part``: sum of ``value`` (default: count of rows) per
    pane of length ``slide``; rows with null ``ts`` drop out."""
    value = F.lit(1) if value is None else value
    return (frame.where(F.col(ts).isNotNull())
            .groupBy(F.window(ts, slide).start.alias("pane"), *keys)
            .agg(F.sum(value).alias(name)))


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def _join_carry(deltas: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds each bucket's carried count to its events; keys match null-safely,
    since a null key is a group of its own."""
    c = carried.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col("b").alias("__c_b"), "carry")
    cond = [deltas[k].eqNullSafe(c[f"__c_{k}"]) for k in keys] + [deltas["b"] == c["__c_b"]]
    return deltas.join(c, cond).drop(*[f"__c_{k}" for k in keys], "__c_b")


def spread_panes(panes: DataFrame, size: str, slide: str, keys: Sequence[str],
                 part: str = "part", name: str = "n", bucket: str = "1 day") -> DataFrame:
    """Window sums from pane partials; several rows for one pane and key
    (from different batches of a stream) simply add up.

    Each pane adds its partial to the windows starting from ``size - slide``
    before it up to its own start. Instead of copying the pane into each of
    those windows, it emits two events per key: ``+part`` where its first
    window starts and ``-part`` one slide after its last. A running sum over
    a key's events, in time order, gives the count of every window between
    two events, and only windows with a positive count are written out, so a
    key active in every pane yields one row per window, not one per window
    and covering pane.

    The running sum is computed in two levels so that no key's whole
    timeline lands in one task: events are cut into ``bucket``-long time
    buckets, each bucket starts from the sum of all earlier buckets of its
    key (a short ordered pass over bucket totals), and the ordered pass over
    events runs per key and bucket.
    """
    size_s, slide_s, bucket_s = _seconds(size), _seconds(slide), _seconds(bucket)
    if size_s % slide_s or bucket_s % slide_s or bucket_s < size_s:
        raise ValueError("size and bucket must be whole numbers of slides, and bucket at least size")
    start = F.unix_seconds(F.col("pane").cast("timestamp"))
    value = F.col(part).cast("bigint")
    events = panes.select(*keys, F.explode(F.array(
        F.struct((start - (size_s - slide_s)).alias("t"), value.alias("d")),
        F.struct((start + slide_s).alias("t"), (-value).alias("d")))).alias("e"))
    # One exchange by (key, bucket) serves the delta sums, the bucket totals,
    # the carry join and the ordered pass within each bucket.
    timed = events.select(*keys, F.col("e.t").alias("t"), F.col("e.d").alias("d"),
                          F.floor(F.col("e.t") / bucket_s).alias("b"))
    deltas = timed.repartition(*keys, "b").groupBy(*keys, "b", "t").agg(F.sum("d").alias("d"))
    # Sum of every earlier bucket of the key: the count in force as a bucket opens.
    totals = deltas.groupBy(*keys, "b").agg(F.sum("d").alias("total"), F.min("t").alias("first"))
    by_bucket = Window.partitionBy(*keys).orderBy("b")
    carried = totals.withColumn("carry", F.coalesce(
        F.sum("total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Windows from the bucket's start up to its first event keep the carried count.
    opening = carried.where((F.col("carry") > 0) & (F.col("first") > F.col("b") * bucket_s)).select(
        *keys, (F.col("b") * bucket_s).alias("t"), F.col("first").alias("next"), F.col("carry").alias(name))
    in_bucket = Window.partitionBy(*keys, "b").orderBy("t")
    running = _join_carry(deltas, carried, keys)
    segments = running.select(
        *keys, "t",
        F.coalesce(F.lead("t").over(in_bucket), (F.col("b") + 1) * bucket_s).alias("next"),
        (F.col("carry") + F.sum("d").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))).alias(name))
    positive = segments.unionByName(opening).where(F.col(name) > 0)
    starts = positive.select(*keys, name, F.explode(
        F.sequence("t", F.col("next") - slide_s, F.lit(slide_s))).alias("s"))
    return starts.select(F.timestamp_seconds("s").alias("window_start"),
                         F.timestamp_seconds(F.col("s") + size_s).alias("window_end"), *keys, name)


def leading_panes(panes: DataFrame, size: str, keys: Sequence[str], k: int, part: str = "part") -> DataFrame:
    """The panes that decide which ``k`` keys have the largest sums in each window of ``size``.

    Cut the time into halves of a window. Every window holds one half wholly and
    lies within that half and its two neighbours, so its k-th largest sum is at
    least the k-th largest of the half it holds. A key with less than a third of
    that in each of the three halves is not among the first ``k``, and its panes
    there are left out. Parts must not be negative, and keys not null.
    """
    half = F.floor(F.unix_seconds(F.col("pane").cast("timestamp")) / (_seconds(size) / 2))
    # Joins ask for filled halves; asking here lets all uses of the panes share one pass over their rows.
    timed = panes.withColumn("half", half).where(F.col("half").isNotNull())
    sums = timed.groupBy("half", *keys).agg(F.sum(part).alias("total"))
    # Counting the keys of each total finds the k-th largest without sorting the keys.
    from_top = Window.partitionBy("half").orderBy(F.col("total").desc())
    least = (sums.groupBy("half", "total").agg(F.count("*").alias("keys"))
             .withColumn("reached", F.sum("keys").over(from_top)).where(F.col("reached") >= k)
             .groupBy(F.col("half").alias("held")).agg(F.max("total").alias("least")))
    around = [F.lit(step) for step in (-1, 0, 1)]
    near = sums.select(*keys, "total", F.explode(F.array(*[F.col("half") + step for step in around])).alias("held"))
    leading = near.join(least, "held", "left").where(F.col("least").isNull() | (3 * F.col("total") >= F.col("least")))
    needed = leading.select(*keys, F.explode(F.array(*[F.col("held") + step for step in around])).alias("half"))
    return timed.join(needed.distinct(), [*keys, "half"]).select(*panes.columns)


def sliding_sum(frame: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str],
                value: Column | None = None, name: str = "n", first: int | None = None) -> DataFrame:
    """Sum of ``value`` (default: count of rows) per sliding window and key.

    Only windows holding at least one row appear. With ``first``, keys that are
    not among the ``first`` largest of a window may be missing there or have a
    smaller sum (see ``leading_panes``).
    """
    panes = pane_sums(frame, ts, slide, keys, value)
    if first is not None:
        panes = leading_panes(panes, size, keys, first)
    return spread_panes(panes, size, slide, keys, name=name)


def top_k_per_window(frame: DataFrame, order: Sequence[Column], k: int,
                     partition: Sequence[str] = ("window_start", "window_end"),
                     rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each window under ``order``, with ``rank``.

    ``order`` must break every tie that matters. Spark plans this as a
    window-group limit: each map task keeps only its own top ``k`` per window
    before the shuffle, so a crowded window cannot flood one reducer.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return frame.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def sliding_top_rows(frame: DataFrame, ts: str, size: str, slide: str,
                     order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The ``k`` first rows under ``order`` in each sliding window.

    A window's top ``k`` lies within the union of its panes' top ``k``, so
    each pane is cut to ``k`` rows before being copied to the windows that
    cover it.
    """
    pane_top = pane_top_rows(frame, ts, slide, order, k, columns)
    spread = pane_top.select(F.window("pane", size, slide).alias("window"), *columns)
    return top_k_per_window(flatten_window(spread), order, k)


def pane_top_rows(frame: DataFrame, ts: str, slide: str, order: Sequence[Column], k: int,
                  columns: Sequence[str]) -> DataFrame:
    """``pane, ts, columns``: the first ``k`` rows of each pane under ``order``."""
    rows = frame.where(F.col(ts).isNotNull()).select(
        F.window(ts, slide).start.alias("pane"), F.col(ts), *[c for c in columns if c != ts])
    return top_k_per_window(rows, order, k, partition=("pane",), rank="__pane_rank").drop("__pane_rank")


def sorted_report(frame: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """The whole result (or its first ``k`` rows) in ``order`` across all
    windows; with ``k`` Spark runs a distributed top-k instead of a sort."""
    ordered = frame.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered
