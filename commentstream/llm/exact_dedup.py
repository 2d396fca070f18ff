"""Exact duplicates by progressive refinement, in DataFrame functions only.

Documents are grouped by text length, then by the hash of a short prefix, and
only those that still share a group get their full text hashed. What one level
learns reaches the next as a bitmap of fixed size: one bit per hashed group key
that occurs more than once. The bitmap is small enough to broadcast at any
input size, so texts are never shuffled to find duplicates. Two keys that share
a bit, or a bitmap that fills up on a very large corpus, only cause more full
hashes, never a wrong result.

Defined results for odd input:

* a null text equals the empty text;
* a null id loses against any id; if no copy has an id, ``keep_id`` is null;
* rows that repeat both id and text count in ``group_size`` and all carry the
  same verdict; :func:`drop_exact_duplicates` keeps one of them;
* an empty table gives an empty result, and other columns have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.llm.bitmaps import BITMAP_BITS, key_bitmap, mark

PREFIX_CHARS = 128


def _repeated(rows: DataFrame, key: Column, bits: int) -> DataFrame:
    """The bitmap of keys found in more than one row."""
    return key_bitmap(rows.select(key.alias("key")).groupBy("key").count().where("count > 1"), bits)


def refine(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           bits: int = BITMAP_BITS) -> DataFrame:
    """Each row as ``doc`` (all its columns), ``id`` and ``text_key``.

    ``text_key`` is the SHA-256 of the text where another document has the same
    length and prefix, and null where the text is surely unique.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text.alias("body"))
    length = F.octet_length("body")
    prefix = F.struct(length, F.xxhash64(F.substring("body", 1, PREFIX_CHARS)))

    lengths = _repeated(rows, length, bits)
    same_length = mark(rows, length, lengths, "shared", bits)
    prefixes = _repeated(same_length.where("shared"), prefix, bits)
    same_prefix = mark(same_length, F.when(F.col("shared"), prefix), prefixes, "suspect", bits)
    return same_prefix.select(
        "doc", "id", F.when(F.col("shared") & F.col("suspect"), F.sha2("body", 256)).alias("text_key"))


def _winners(rows: DataFrame) -> DataFrame:
    """For each full hash: the largest id and the number of rows."""
    return (rows.where("text_key is not null").groupBy("text_key")
            .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row as ``doc`` with ``keep_id``, ``group_size`` and ``kept``."""
    rows = refine(docs, id_col, text_col).withColumn("join_key", F.unhex("text_key"))
    # A key of its own gives both join sides their own shuffle, so that adaptive
    # execution can split the copies of one very frequent text over many tasks.
    winners = _winners(rows).select(F.unhex("text_key").alias("join_key"), "keep_id", "group_size")
    unique = rows.where("text_key is null").select(
        "doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    shared = rows.where("text_key is not null").join(winners, "join_key", "left").select(
        "doc", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
    return unique.unionByName(shared)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: the one with the largest id.

    The join runs on hash and id together, so the copies of one text spread
    over all tasks, and surely unique rows are never shuffled.
    """
    rows = refine(docs, id_col, text_col)
    winners = _winners(rows).select(F.col("text_key").alias("key"), "keep_id")
    shared = (rows.where("text_key is not null")
              .join(winners, (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi")
              .dropDuplicates(["text_key", "id"]))
    return rows.where("text_key is null").unionByName(shared).select("doc.*")
