"""Alignment of two tokenizers over the same texts, and how well each link is supported by the corpus.

Both tokenizers cut a text into tokens of known byte lengths. A dictionary for each
side maps every token end to its index; the ends in both dictionaries, sorted, slice
the two id lists into groups. As ends are small whole numbers, each dictionary is an
array addressed by the end itself, and the common ends come out sorted. Inside a group every pair of tokens whose bytes overlap
is a link. A link's support is the number of documents that hold the same id pair.

Both tokenizers cut before a single space between two other characters, so a long text
is aligned block by block between such spaces. Links are counted by Spark. Their table grows with the two vocabularies and not with
the corpus; it is broadcast if it is small and joined by shuffle otherwise.

Defined results for odd input: null and empty texts have no tokens, nor have texts
whose bytes a tokenizer does not keep; special tokens in a text are plain text;
repeated rows and null ids are documents of their own; other columns pass through.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from commentstream.llm.common import stored, with_columns
from commentstream.llm.packing import byte_level_encoder
from commentstream.operators.joins import sized

BLOCK_CHARS = 1 << 16  # text that is aligned at once
CACHED_GROUPS = 50_000
ROWS_AT_ONCE = 500  # results are several times the size of their texts
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
PIECE_SPACE = "▁"


class Alignment(NamedTuple):
    """Numbers of tokens, the ids of each group in writing, and all links with both ids in one number."""

    n_a: int
    n_b: int
    groups: list[str]
    links: np.ndarray


class LinkText(dict):
    """The writing of groups with one token on each side, by their link."""

    def __missing__(self, link: int) -> str:
        text = self[link] = f"{link >> 32}|{link & 0xFFFFFFFF}"
        return text


def _index_by_end(ends: np.ndarray, size: int) -> np.ndarray:
    """The dictionary from a token's end to its number, from 1; 0 where none ends."""
    table = np.zeros(size + 1, np.int32)
    table[ends] = np.arange(1, len(ends) + 1)
    return table


class Aligner:
    """Aligns a byte-level vocabulary (A) with a sentence-piece model (B)."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.encoder = byte_level_encoder(vocabulary)
        self.pieces = SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i)
                        else name.replace(PIECE_SPACE, " ").encode() for i, name in enumerate(names)]
        self.lengths_a = np.zeros(max(self.encoder.bytes_of) + 1, np.int64)
        for i, token in self.encoder.bytes_of.items():
            self.lengths_a[i] = len(token)
        self.lengths_b = np.array(list(map(len, self.bytes_b)))
        self.separable = not any(PIECE_SPACE in name.lstrip(PIECE_SPACE) for name in names)
        self.link_text = LinkText()
        self.group = functools.lru_cache(CACHED_GROUPS)(self._group)

    def _blocks(self, text: str) -> Iterator[str]:
        at = 0
        while self.separable and (cut := BETWEEN.search(text, at + BLOCK_CHARS)):
            yield text[at:cut.start()]
            at = cut.end()
        yield text[at:]

    def _group(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, list[int]]:
        """The writing of a group and the links between its tokens that share bytes."""
        ends_a, ends_b = np.cumsum(self.lengths_a[[*a]]).tolist(), np.cumsum(self.lengths_b[[*b]]).tolist()
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append(a[i] << 32 | b[j])
            i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        return f"{','.join(map(str, a))}|{','.join(map(str, b))}", links

    def _align_block(self, block: str) -> Alignment | None:
        """The alignment of a block with a space before it, or None if a tokenizer does not keep its bytes."""
        source = " " + block
        a, b = self.encoder.encode(source), self.pieces.encode(block)
        if b"".join(map(self.bytes_b.__getitem__, b)) != source.encode():
            return None  # side A is byte-level and keeps any text
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        after_a, after_b = (_index_by_end(ends, ends_a[-1]) for ends in (ends_a, ends_b))
        common = np.flatnonzero((after_a > 0) & (after_b > 0))
        stops_a, stops_b = after_a[common], after_b[common]
        starts_a, starts_b = np.append(0, stops_a[:-1]), np.append(0, stops_b[:-1])
        single = (stops_a - starts_a == 1) & (stops_b - starts_b == 1)
        linked = np.where(single, a[starts_a].astype(np.int64) << 32 | np.array(b)[starts_b], 0)
        groups, links = list(map(self.link_text.__getitem__, linked.tolist())), []
        wide, ids_a = np.flatnonzero(~single), a.tolist()
        for at, *bounds in zip(wide.tolist(), *(bound[wide].tolist() for bound in (starts_a, stops_a, starts_b, stops_b)),
                               strict=True):
            start_a, stop_a, start_b, stop_b = bounds
            groups[at], more = self.group(tuple(ids_a[start_a:stop_a]), tuple(b[start_b:stop_b]))
            links += more
        return Alignment(len(a), len(b), groups, np.append(linked[single], np.array(links, np.int64)))

    def align(self, text: str) -> list[Alignment]:
        """The alignments of all blocks of a text; none if it has no tokens."""
        found = [self._align_block(block) for block in self._blocks(text)] if text else []
        return [] if None in found else found


@functools.cache
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus the alignment of each text.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups. ``groups`` writes the
    ids of each group in order, as in ``12,7|3;9|4,5``. ``links`` holds each distinct
    id pair ``a``, ``b`` with the number of ``times`` it is linked.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        aligner = _aligner(vocabulary, model)
        counts, groups, pairs, times = [], [], [], []
        for text in batch.column(text_col):
            found = aligner.align(text.as_py() or "")
            counts.append([sum(part.n_a for part in found), sum(part.n_b for part in found),
                           sum(len(part.groups) for part in found)])
            groups.append(";".join(chain.from_iterable(part.groups for part in found)))
            linked = np.concatenate([np.zeros(0, np.int64), *(part.links for part in found)])
            for column, values in zip((pairs, times), np.unique(linked, return_counts=True), strict=True):
                column.append(values)
        all_pairs, all_times = np.concatenate(pairs), np.concatenate(times)
        links = pa.StructArray.from_arrays(
            [pa.array(values.astype(np.int32)) for values in (all_pairs >> 32, all_pairs & 0xFFFFFFFF, all_times)],
            ["a", "b", "times"])
        ends = pa.array([0, *accumulate(map(len, pairs))], pa.int32())
        n_a, n_b, n_groups = (pa.array(column, pa.int64()) for column in zip(*counts, strict=True))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": pa.array(groups, pa.string()),
                "links": pa.ListArray.from_arrays(ends, links)}

    return with_columns(docs, "n_a long, n_b long, n_groups long, groups string, "
                              "links array<struct<a: int, b: int, times: int>>", run, ROWS_AT_ONCE)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, the number of ``documents`` that hold them linked, and whether it is the ``best`` of ``a``."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(
        F.count("*").alias("documents"))
    partners = Window.partitionBy("a")  # never more rows than the other vocabulary has tokens
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(partners))


def with_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` plus ``n_links``, ``n_best`` and ``count_sum`` over the links of each row.

    ``n_best`` counts links to the partner that most documents give to their A token,
    and ``count_sum`` adds up the documents that support each link.
    """
    aligned = stored(aligned.withColumn("row_key", F.monotonically_increasing_id()), "aligned")
    counts = stored(link_counts(aligned), "link_counts")
    times = F.col("times").cast("long")
    sums = aligned.select("row_key", F.inline("links")).join(sized(counts), ["a", "b"]).groupBy("row_key").agg(
        F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"),
        F.sum(times * F.col("documents")).alias("count_sum"))
    names = ["n_links", "n_best", "count_sum"]
    return aligned.drop(*names).join(sums, "row_key", "left").drop("row_key").fillna(0, names)
