"""Lines that many documents share, found with two Bloom filters and confirmed exactly.

A line counts by its key: surrounding white space stripped and A-Z lower-cased.
One pass over the texts sets bits in a filter of keys seen once and a filter of
keys seen twice; both have a fixed size, are merged by Spark and only the second
one is broadcast. Lines outside it are surely unique and never leave their
document. Only suspected repeats are shuffled, as digests, to count documents
exactly and to choose the first occurrence. A filter that fills up on a very
large corpus lets more lines through to the exact count; results never change.

Defined results for odd input: a null text is empty and has one empty line;
empty keys are never repeats; rows with equal ids or texts count as documents
of their own; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.llm.bitmaps import key_bitmap, mark
from commentstream.llm.common import stored, with_columns

FILTER_BITS = 1 << 24  # 2 MB for each filter
BLOCK_BITS = 1 << 19  # filters are merged in blocks of 64 KB
MIN_DOCUMENTS = 10


def line_key(line: bytes) -> bytes:
    return line.strip().lower()  # on bytes: ASCII white space and A-Z only


def _digests(text: bytes) -> list[bytes]:
    """A digest for each distinct non-empty key of a text."""
    return [xxhash.xxh3_128_digest(key) for key in {line_key(line) for line in text.split(b"\n")} if key]


def _places(digests: list[bytes], bits: int) -> np.ndarray:
    """Two filter positions for each digest."""
    return (np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2) % np.uint64(bits)).astype(np.int64)


def _seen_twice(docs: DataFrame, text_col: str, bits: int) -> np.ndarray:
    """The filter of keys that at least two documents hold, as booleans."""
    schema = "block int, once binary, twice binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for text in batch.column(0):
                places = np.unique(_places(_digests(text.as_py()), bits))
                twice[places[once[places]]] = True
                once[places] = True
        yield blocks(enumerate(zip(once.reshape(-1, BLOCK_BITS), twice.reshape(-1, BLOCK_BITS), strict=True)))

    def blocks(rows) -> pa.RecordBatch:
        ids, once, twice = zip(*((i, np.packbits(a).tobytes(), np.packbits(b).tobytes()) for i, (a, b) in rows),
                               strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())],
            ["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                new_once, new_twice = (np.unpackbits(np.frombuffer(row[name], np.uint8)) for name in ("once", "twice"))
                once, twice = merged.get(row["block"], (np.zeros_like(new_once), np.zeros_like(new_twice)))
                merged[row["block"]] = once | new_once, twice | new_twice | once & new_once
        if merged:
            yield blocks(merged.items())

    partial = docs.select(F.coalesce(text_col, F.lit("")).cast("binary")).mapInArrow(build, schema)
    merged = partial.repartition(max(1, bits // BLOCK_BITS), "block").mapInArrow(merge, schema)
    out = np.zeros((bits // BLOCK_BITS, BLOCK_BITS), bool)
    for row in merged.select("block", "twice").collect():  # bounded by the filter's fixed size
        out[row.block] = np.unpackbits(np.frombuffer(row.twice, np.uint8))
    return out.ravel()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = MIN_DOCUMENTS, keep_first: bool = False,
                        bits: int = FILTER_BITS) -> DataFrame:
    """Each row as ``doc`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines whose key at least ``min_documents`` documents hold are dropped. With
    ``keep_first``, the document with the smallest id keeps its first such line.
    """
    spark = docs.sparkSession
    seen = spark.sparkContext.broadcast(np.packbits(_seen_twice(docs, text_col, bits)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text.alias("body"))

    def suspect(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = []
        for body in batch.column("body").cast(pa.binary()):
            digests = _digests(body.as_py())
            places = _places(digests, bits)
            hit = (seen.value[places >> 3] >> (7 - (places & 7)) & 1).all(axis=1)
            found.append([digest for digest, twice in zip(digests, hit, strict=True) if twice])
        return {"suspects": pa.array(found, pa.list_(pa.binary()))}

    text_key = F.sha2("body", 256)
    suspects = stored(with_columns(rows.select("id", text_key.alias("text_key"), "body"), "suspects array<binary>",
                                   suspect).select("id", "text_key", F.explode("suspects").alias("line")), "lines")
    repeated = (suspects.groupBy("line").agg(F.count("*").alias("documents"), F.min("id").alias("first_id"))
                .where(F.col("documents") >= min_documents).select("line", "first_id"))
    # Copies of a text share their list; its length is bounded by the lines of one text.
    hot_key = F.hex("line").alias("hot_key")
    dropped = stored(
        suspects.select("text_key", "line", hot_key).distinct()
        .join(repeated.select(hot_key, "first_id"), "hot_key").groupBy("text_key").agg(F.collect_list(F.struct("line", "first_id")).alias("dropped")), "dropped_lines")

    def rewrite(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, n_lines, n_dropped = [], [], []
        for own, body, drop in zip(batch.column("id").to_pylist(), batch.column("body").to_pylist(),
                                   batch.column("dropped").to_pylist(), strict=True):
            lines = body.split("\n")
            first = {row["line"]: row["first_id"] for row in drop or ()}
            kept = []
            for line in lines if first else ():
                digest = xxhash.xxh3_128_digest(line_key(line.encode()))
                if digest not in first:
                    kept.append(line)
                elif keep_first and own is not None and first[digest] == own:
                    kept.append(line)
                    first[digest] = None
            texts.append("\n".join(kept) if first else body)
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept) if first else 0)
        return {"kept_text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64())}

    # Texts that surely have nothing to drop stay where they are. For the rest, the recoded key gives the
    # small side a shuffle of its own, so that adaptive execution can split a hot text over many tasks.
    marked = mark(rows.withColumn("text_key", text_key), F.col("text_key"),
                  key_bitmap(dropped.select("text_key")), "maybe")
    key = F.unhex("text_key").alias("key")
    shared = marked.where("maybe").select("doc", "id", "body", key).join(
        dropped.select(key, "dropped"), "key", "left").drop("key")
    unshared = marked.where("not maybe").select("doc", "id", "body", F.lit(None).cast(
        dropped.schema["dropped"].dataType).alias("dropped"))
    return with_columns(unshared.unionByName(shared), "kept_text string, n_lines long, n_dropped long",
                        rewrite).select("doc", "kept_text", "n_lines", "n_dropped")
