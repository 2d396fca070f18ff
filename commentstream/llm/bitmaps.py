"""Key sets as broadcast bitmaps of fixed size, in DataFrame functions only.

A bitmap has one bit for each hashed key, so it is small enough to broadcast at
any input size. It tells which rows surely lack a key; only the others need an
exact join. Keys that share a bit, or a bitmap that fills up, only send more
rows to that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.llm.common import stored

BITMAP_BITS = 1 << 25  # 4 MB to broadcast, whatever the input


def key_bitmap(keys: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """The bitmap of the first column of ``keys``."""
    slot = F.pmod(F.xxhash64(keys.columns[0]), F.lit(bits))
    return stored(
        keys.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
        .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap")), "bitmap")


def mark(rows: DataFrame, key: Column, bitmap: DataFrame, flag: str, bits: int = BITMAP_BITS) -> DataFrame:
    """``rows`` with ``flag``: false if the key is surely not in the bitmap's set."""
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    position = F.bitmap_bit_position(slot)
    byte = F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(value, (position % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("bucket", F.bitmap_bucket_number(slot))
            .join(F.broadcast(bitmap), "bucket", "left")
            .withColumn(flag, is_set).drop("bucket", "bitmap"))


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids``; rows that surely stay are not shuffled."""
    ids = ids.select(F.col(ids.columns[0]).alias("dropped_id"))
    rows = mark(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id")), F.col("id"),
                key_bitmap(ids), "maybe")
    checked = rows.where("maybe").join(ids, F.col("id") == F.col("dropped_id"), "left_anti")
    return rows.where("not maybe").unionByName(checked).select("doc.*")
