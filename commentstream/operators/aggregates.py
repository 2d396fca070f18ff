"""Whole-table aggregates, deduplication and approximate statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.functions.text import log_level


def total_sum(frame: DataFrame, column: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of non-null values (null when there are none)."""
    return frame.agg(F.sum(F.col(column).cast("bigint")).alias(name))


def total_count(frame: DataFrame, name: str = "n") -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias(name))


def with_sqrt(frame: DataFrame, column: str, name: str = "root") -> DataFrame:
    """Adds the square root as a double: NaN for negatives, null for null."""
    return frame.withColumn(name, F.sqrt(F.col(column).cast("double")))


def log_level_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """``level, n``: lines per level (text before the first comma or colon)."""
    return (lines.select(log_level(column).alias("level"))
            .groupBy("level").agg(F.count(F.lit(1)).alias("n")))


def distinct_rows(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``keys`` (null equals null).

    Written as a ``groupBy`` with no aggregate, which streaming queries accept
    in every output mode.
    """
    return frame.groupBy(*keys).count().select(*keys)


def first_copy(frame: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row that sorts first by ``order``.

    ``min_by`` over a struct of the order columns is a partial aggregate, so
    a key sent a million times still crosses the shuffle once per partition.
    """
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__keep_{c}") for c in keep])
    best = (frame.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(ordered).alias("__first")))
    return best.select(key, *[F.col(f"__first.__keep_{c}").alias(c) for c in keep])


def approx_distinct(frame: DataFrame, keys: Sequence[str], column: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative standard
    deviation ``rsd``); sketches merge map-side, so hot groups stay cheap."""
    return frame.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles(frame: DataFrame, keys: Sequence[str], column: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 1000) -> DataFrame:
    """Exact count ``n`` and approximate quantiles of ``column`` per group.

    Each quantile is a value of the group whose rank is within ``n /
    accuracy`` of the requested rank (0.1% by default, ten times inside a 1%
    tolerance); digests merge map-side and their size grows with
    ``accuracy``, so it is kept no larger than needed.
    """
    q = F.percentile_approx(column, list(quantiles), accuracy)
    agg = (frame.where(F.col(column).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("__q")))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
