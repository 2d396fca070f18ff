"""Spelling variants in a corpus, grouped under the spelling that dominates them.

Words are counted over all texts. Two words are near if one inserted, deleted or
replaced letter turns one into the other. A rare word's form is its most frequent
near word, if that one is frequent enough, and following forms leads to the root.

Near words come from a bit-sliced position index: for each position and letter, a
bitset of the words that have this letter there. Reading a word letter by letter,
a few word-parallel steps on these bitsets, with shifted positions for inserted and
deleted letters, track the words without and with one difference all at once.
Words with one difference share their first or their last half, so the vocabulary
is dealt by halves into groups of bounded size, each with an index of its own; a
half that very many words share is split into pairs of blocks.

Defined results for odd input: a null text has no words; repeated rows count
again; other columns have no effect; no texts give no words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.llm.common import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
DOMINANCE = 5  # how many times more frequent a form is than its variant
GROUP_WORDS = 4096
BLOCK_WORDS = 16_384


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case; accented letters keep their case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of at least ``least_length`` letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(WORD.findall(lower_ascii(text.as_py() or "")))
            words = [word for word in counts if len(word) >= least_length]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([counts[word] for word in words], pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bitsets over ``words`` for each position and letter; bit i stands for word i."""

    def __init__(self, words: list[str]) -> None:
        self.all = (1 << len(words)) - 1
        self.having: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.of_length: defaultdict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.of_length[len(word)] |= 1 << i
            for place in enumerate(word):
                self.having[place] |= 1 << i

    def near(self, word: str, half: int) -> tuple[int, int]:
        """The words with exactly one difference from ``word``, and all words with its first ``half`` letters."""
        having = self.having.get
        same, same_half = self.all, self.all
        replaced = shorter = longer = 0  # one difference so far, by the number of letters read
        for at, letter in enumerate(word):
            if at == half:
                same_half = same
            here = having((at, letter), 0)
            replaced = replaced & here | same
            shorter = shorter & having((at - 1, letter), 0) | same
            longer = (longer | same) & having((at + 1, letter), 0)
            same &= here
        length = self.of_length.get
        return (replaced & ~same & length(len(word), 0) | shorter & length(len(word) - 1, 0)
                | (longer | same) & length(len(word) + 1, 0)), same_half


def _near_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """For each word of a group, the number of near words counted here and the most frequent one.

    Words are numbered by falling frequency, so the best near word is the lowest bit.
    A group is responsible for pairs whose shorter word has ``length`` letters and
    that share their first half or, in a group by last halves, that do not.
    """
    group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, counts, blocks = group["word"].tolist(), group["n"].tolist(), group["block"].tolist()
    length, by_end, one, other = group[["length", "by_end", "one", "other"]].iloc[0]
    index = PositionIndex(words)
    members: defaultdict[int, int] = defaultdict(int)
    for i, block in enumerate(blocks):
        members[block] |= 1 << i
    rows = []
    for word, block in zip(words, blocks, strict=True):
        near, same_half = index.near(word, length // 2)
        near &= members[other if block == one else one] & (~same_half if by_end else same_half)
        if len(word) > length:
            near &= index.of_length[length]
        if near:
            best = (near & -near).bit_length() - 1
            rows.append((word, near.bit_count(), counts[best], words[best]))
    return pd.DataFrame(rows, columns=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, group_words: int = GROUP_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``form_n`` and ``form`` (the most frequent near word) for words that have near words.

    ``words`` holds distinct words as ``word`` with their frequency ``n``.
    """
    buckets = math.ceil(words.count() / group_words) or 1

    def halves(length: Column) -> list[Column]:
        half = (length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(by_end).alias("by_end"),
                         F.pmod(F.xxhash64(text), F.lit(buckets)).alias("bucket"))
                for by_end, text in ((False, F.substring("word", F.lit(1), half)),
                                     (True, F.substring("word", F.length("word") - half + 1, half)))]

    key = ["length", "by_end", "bucket"]
    own = F.length("word")
    dealt = words.select("word", "n", F.explode(F.array(*halves(own), *halves(own - 1))).alias("key")).select(
        "word", "n", "key.*")
    sizes = dealt.groupBy(key).agg(F.ceil(F.count("*") / block_words).alias("blocks"), F.count("*").alias("size"))
    dealt = dealt.join(sizes.where("size > 1").drop("size"), key)
    block = F.pmod(F.xxhash64("word", F.lit("block")), F.col("blocks"))
    paired = (dealt.withColumn("block", block)
              .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("one", F.least("block", "partner")).withColumn("other", F.greatest("block", "partner"))
              .drop("blocks", "partner"))
    found = paired.repartition(buckets, *key, "one", "other").groupBy(*key, "one", "other").applyInPandas(
        _near_in_group, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form")


def _with_roots(words: DataFrame, dominance: int) -> DataFrame:
    """``words`` plus ``root``. Each form is ``dominance`` times as frequent, which bounds the chains."""
    most = words.agg(F.max("n")).first()[0] or 1
    longest = math.ceil(math.log(most, dominance))
    roots = words.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(longest.bit_length()):  # each step doubles the number of forms followed
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(following, "root").select("word", F.col("next").alias("root")), "roots")
    return words.join(roots, "word")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every frequent enough word of ``docs``.

    Ties for the form go to the word that is smallest in code-point order.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = stored(count_words(docs, text_col, least_length).where(F.col("n") >= least_count), "words")
    dominant = F.col("form_n") >= dominance * F.col("n")
    forms = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(dominant, F.col("form")).alias("form"), F.when(dominant, F.col("form_n")).alias("form_n")), "forms")
    return _with_roots(forms, dominance)
