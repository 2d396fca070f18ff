"""Joins against lookup tables whose size is checked before broadcasting.

Word lists, lexicons, dictionaries and course names are small today, but a
caller may hand in a table that grows with the data. Each join counts the
lookup side first: up to ``max_rows`` rows it is broadcast (no shuffle of the
big side); beyond that the join falls back to a shuffle join, where adaptive
query execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 25 MB of short keys: small enough to ship to every executor.
BROADCAST_ROW_LIMIT = 500_000


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when a batch lookup table has at most ``max_rows`` rows."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def sized(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The lookup side, marked for broadcast only when its size is proven small."""
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``big`` joined to a lookup table, broadcasting it when it is small."""
    return big.join(sized(lookup, max_rows), on, how)
