"""Best-two-fit packing of tokenised documents into fixed-length training sequences.

Documents become token ids plus one separator; only those longer than a
sequence are cut, and then the first piece takes the remainder so that all
others are full. Pieces are dealt by hash into shards of bounded size, each
packed on its own: a sequence is filled greedily with the longest piece that
fits, then its smallest piece gives way to two unpacked pieces if they fill the
widened gap more tightly. Each shard leaves about one sequence part-filled, so
splitting costs a small fraction of a per cent and no task grows with the input.

Defined results for odd input: a null text is empty and gives one piece with
the separator alone; repeated rows and null ids are packed as documents of
their own; other columns have no effect; no documents give no pieces.
"""

from __future__ import annotations

import functools
import json
import math
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from commentstream.llm.common import ROWS_AT_ONCE, slices, stored

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
PIECES_PER_SHARD = 16_384
LONG_SPACE = 50_000

# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """Encoder for the JSON text of a byte-level BPE vocabulary whose ids follow merge order."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        symbols = byte_of_symbol()
        self.bytes_of = {rank: bytes(map(symbols.__getitem__, token))
                         for token, rank in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, special_tokens=special,
                                      mergeable_ranks={token: rank for rank, token in self.bytes_of.items()})
        self.vocabulary = vocabulary

    @functools.cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Token ids of ``text``; with ``special``, the names of special tokens in it stand for these tokens.

        The fast encoder can't split very long runs of white space; those texts take the slower one.
        """
        if len(text) >= LONG_SPACE and re.search(rf"(?<!\s)\s{{{LONG_SPACE}}}", text):
            self.library.encode_special_tokens = not special
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@functools.cache
def byte_level_encoder(vocabulary: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(vocabulary)


def cut(n_tokens: int, capacity: int) -> list[int]:
    """Piece lengths of a document: all full but the first, which takes the remainder."""
    if n_tokens <= capacity:
        return [n_tokens]
    first = n_tokens % capacity
    return [first] * bool(first) + [capacity] * (n_tokens // capacity)


def tokenize_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row for each piece: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType)])
    for field in docs.sparkSession.createDataFrame([], fields).schema:
        schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary)
        for batch in (part for whole in batches for part in slices(whole, ROWS_AT_ONCE)):
            parent, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py(), special=True), SEPARATOR_ID)
                tokens = tokens.astype("<u4")
                sizes = cut(len(tokens), capacity)
                for i, (size, end) in enumerate(zip(sizes, accumulate(sizes), strict=True)):
                    part = tokens[end - size:end]
                    parent.append(row)
                    piece.append(i)
                    start.append(end - size)
                    length.append(size)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part.astype("<i4"))
            columns = [batch.column(0).take(pa.array(parent, pa.int32())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        pa.default_memory_pool().release_unused()  # the worker may stay idle for long

    return rows.mapInArrow(run, schema)


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and offset of each length; lengths lie between 1 and ``capacity``.

    ``unpacked`` has a bit for each length that is still to be placed, so the
    longest one within a gap is a mask and a bit count away.
    """
    waiting: dict[int, list[int]] = {}
    for item in reversed(range(len(lengths))):
        waiting.setdefault(lengths[item], []).append(item)
    unpacked = sum(1 << length for length in waiting)

    def longest_within(gap: int) -> int:
        return (unpacked & ((2 << gap) - 1)).bit_length() - 1

    def take(length: int) -> int:
        nonlocal unpacked
        item = waiting[length].pop()
        if not waiting[length]:
            unpacked &= ~(1 << length)
        return item

    def put_back(length: int, item: int) -> None:
        nonlocal unpacked
        waiting[length].append(item)
        unpacked |= 1 << length

    def tightest_pair(least: int, most: int) -> tuple[int, int] | None:
        """Two unpacked lengths with the largest sum above ``least`` and up to ``most``."""
        best, pair = least, None
        long = longest_within(most - 1)
        while long > 0 and 2 * long > best:
            short = longest_within(min(most - long, long))
            if short == long and len(waiting[long]) < 2:
                short = longest_within(long - 1)
            if short > 0 and long + short > best:
                best, pair = long + short, (long, short)
                if best == most:
                    break
            long = longest_within(long - 1)
        return pair

    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    bin_id = 0
    while unpacked:
        gap, content = capacity, []
        while gap and (length := longest_within(gap)) > 0:
            content.append((length, take(length)))
            gap -= length
        if gap:
            smallest, item = content[-1]
            if pair := tightest_pair(smallest, smallest + gap):
                content[-1:] = [(length, take(length)) for length in pair]
                put_back(smallest, item)
        offset = 0
        for length, item in content:
            bins[item], offsets[item] = bin_id, offset
            offset += length
        bin_id += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = PIECES_PER_SHARD) -> DataFrame:
    """``pieces`` (any columns, with ``length``) plus ``sequence_id`` and ``offset``.

    Only keys and lengths are packed; the places found are joined back to the stored pieces.
    """
    pieces = stored(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    dealt = pieces.select("piece_key", "length", F.pmod(F.xxhash64("piece_key"), F.lit(shards)).alias("shard"))

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("piece_key", ignore_index=True)  # the same after a lost task is run again
        bins, offsets = best_two_fit(shard["length"].tolist(), capacity)
        first = int(shard["shard"].iloc[0]) << 32
        return pd.DataFrame({"piece_key": shard["piece_key"], "sequence_id": np.array(bins, "int64") + first,
                             "offset": offsets})

    places = dealt.groupBy("shard").applyInPandas(pack_shard, "piece_key long, sequence_id long, offset long")
    return pieces.join(places, "piece_key").drop("piece_key")


def pack_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every document's pieces, if asked for with their token ids, and the sequence and offset where each one stands."""
    return pack(tokenize_pieces(docs, vocabulary_path, id_col, text_col, capacity, with_ids), capacity)
