"""Running maxima over a whole table in a given order, without one task that sees every row.

The order is cut into spans and the spans into longer stretches. Each stretch
takes over the maximum of those before it, then each span, then each row, so
every window function works on one span's rows or one stretch's spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _earlier(value: str, window) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def running_max(rows: DataFrame, value: Column, order: Sequence[str], span: Column, stretch: Column,
                name: str) -> DataFrame:
    """``rows`` with ``name``: the largest non-null ``value`` of all rows earlier in ``order``, or null.

    ``span`` and ``stretch`` never decrease along ``order`` and are never null;
    rows of one span are in one stretch.
    """
    rows = rows.withColumn("__value", value).withColumn("__span", span).withColumn("__stretch", stretch)
    spans = rows.groupBy("__stretch", "__span").agg(F.max("__value").alias("__most"))
    stretches = spans.groupBy("__stretch").agg(F.max("__most").alias("__most")).select(
        "__stretch", _earlier("__most", Window.orderBy("__stretch")).alias("__carried"))
    carried = spans.join(stretches, "__stretch").select("__span", F.greatest(
        "__carried", _earlier("__most", Window.partitionBy("__stretch").orderBy("__span"))).alias("__carry"))
    here = _earlier("__value", Window.partitionBy("__span").orderBy(*order))
    return rows.join(carried, "__span").withColumn(name, F.greatest("__carry", here)).drop(
        "__value", "__span", "__stretch", "__carry")
