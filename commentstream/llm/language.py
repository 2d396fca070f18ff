"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is its letters'
vectors, rotated by their place and multiplied; a text is the sum of its
trigrams, and so is a language over all its labelled texts. A document gets the
language whose sum has the largest cosine with its own.

Defined results for odd input: a null text, or one without letters, is ``und``
with score 0, as is everything when no text has a label; equal cosines take the
first language in order; rows are judged one by one, so null or repeated ids
and other columns have no effect. The number of distinct labels is taken to be
small: one vector for each label reaches the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.llm.common import slices, with_columns

UNDETERMINED = "und"
DIMENSIONS = 1024
SYMBOLS = 64  # 0 for anything but letters, 1 to 26 for a to z, the rest shared by other letters
LETTER_POINTS = 0x40000  # Unicode has no letters from here on
SEGMENT_CHARS = 1 << 18  # text handled at once, so that memory does not grow with a document
ROWS_AT_ONCE = 500  # a document's vector is larger than most texts
WEIGHT_UNITS = 1 << 20  # fixed-point weight of one document, so that sums do not depend on order


@functools.cache
def _letters() -> np.ndarray:
    """The random vectors: a row for each symbol, the same in every process."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


@functools.cache
def _symbol_of() -> np.ndarray:
    """The symbol of every code point that may be a letter; letters count as their lower case."""
    table = np.zeros(LETTER_POINTS, np.int32)
    for point in range(LETTER_POINTS):
        letter = chr(point).lower()[0]
        if letter.isalpha():
            table[point] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % (SYMBOLS - 27)
    return table


def _trigrams(text: str) -> np.ndarray:
    """Codes of all trigrams with a letter; word ends count as a symbol."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    symbols = _symbol_of()[np.minimum(points, LETTER_POINTS - 1)]
    symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]  # one symbol between words
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return codes[codes > 0]


def _vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram code."""
    letters = _letters()
    first, second, third = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def _segments(texts: list[str | None]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Groups of about ``SEGMENT_CHARS`` characters: row numbers and their trigram codes."""
    rows, codes, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), SEGMENT_CHARS):
            part = text[at:at + SEGMENT_CHARS]
            rows.append(row)
            codes.append(_trigrams(part))
            size += len(part)
            if size >= SEGMENT_CHARS:
                yield rows, codes
                rows, codes, size = [], [], 0
    if rows:
        yield rows, codes


def _counts(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigram codes, and how often each part has each of them."""
    flat = np.concatenate(codes)
    seen = np.zeros(SYMBOLS**3, bool)
    seen[flat] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(SYMBOLS**3, np.int64)
    place[distinct] = np.arange(len(distinct))
    part = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    counts = np.bincount(part * len(distinct) + place[flat], minlength=len(codes) * len(distinct))
    return distinct, counts.reshape(len(codes), len(distinct))


def bundle(texts: list[str | None]) -> np.ndarray:
    """The vector of each text: the sum of its trigrams."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for rows, codes in _segments(texts):
        distinct, counts = _counts(codes)
        if len(distinct):
            np.add.at(out, rows, counts.astype(np.float32) @ _vectors(distinct).astype(np.float32))
    return out


def fit_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector for each label, over all rows that have a label.

    Each task sums its own rows; Spark adds the sums up by label and dimension,
    so neither a frequent language nor many partitions load a single task.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in slices(whole, ROWS_AT_ONCE)):
            labels = batch.column(1).to_pylist()
            vectors = bundle(batch.column(0).to_pylist())
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            weighted = np.rint(vectors / np.maximum(norms, 1) * WEIGHT_UNITS).astype(np.int64)
            for label in set(labels):
                chosen = [i for i, own in enumerate(labels) if own == label]
                total[label] = total.get(label, 0) + weighted[chosen].sum(axis=0)
        for label, vector in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)],
                ["label", "dimension", "value"])

    rows = (labelled.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
            .mapInArrow(sums, "label string, dimension int, value long")
            .groupBy("label", "dimension").agg(F.sum("value").alias("value")).collect())
    out: dict[str, np.ndarray] = {}
    for row in rows:
        out.setdefault(row.label, np.zeros(DIMENSIONS))[row.dimension] = row.value
    return {label: vector / norm for label, vector in sorted(out.items()) if (norm := np.linalg.norm(vector))}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the cosine with that language (0 if negative)."""
    names = [*prototypes, UNDETERMINED]
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def predict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        vectors = bundle(batch.column(text_col).to_pylist())
        norms = np.linalg.norm(vectors, axis=1)
        cosines = np.column_stack([vectors @ matrix.T / np.maximum(norms, 1)[:, None], np.full(len(vectors), -2)])
        best = np.where(norms > 0, cosines.argmax(axis=1), len(names) - 1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return {"lang_pred": pa.array([names[i] for i in best], pa.string()), "score": pa.array(score, pa.float64())}

    return with_columns(docs, "lang_pred string, score double", predict, ROWS_AT_ONCE)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all ids, kept from training so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))

