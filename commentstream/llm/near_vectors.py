"""Near-duplicate vectors through a pivot-permutation index.

A bounded sample of the vectors serves as pivots, and each vector is described
by its nearest ones. Pivots keep a distance from each other: otherwise
a large group of similar vectors would hold many of them, and its members would
each name different ones. Inverted lists hold the vectors that name a pivot.
Two vectors are compared in the lists they share: the number of shared pivots
makes them a candidate, their cosine in double precision confirms the link, and
only the smallest shared pivot's list counts it. Long lists are compared in
blocks, so a group of any size is spread over many tasks, and a task returns
link counts and group labels, never all pairs. Equal vectors are one class
throughout. Vectors of each length have pivots of their own.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite components are linked with nothing, as are rows without an id;
vectors of different lengths are not linked; rows that share an id share its
component; labels and other columns have no effect.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.llm.common import stored
from commentstream.llm.links import components

COSINE = 0.9
PIVOTS_PER_ROOT = 4  # pivots for each unit of the square root of the number of vectors
LEAST_PIVOTS = 64
PIVOT_SPACING = 1.5  # least angle between two pivots, in multiples of the widest angle of a link
NEAREST = 8  # pivots that describe a vector
SHARED = 1  # pivots two vectors must share to be compared
UNLISTED = -1  # in place of a pivot that is too far away to matter
BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 1 << 17


def _spaced(vectors: np.ndarray, angle: float) -> np.ndarray:
    """The unit vectors that are at least ``angle`` away from every earlier one that stays."""
    near, kept = math.cos(min(angle, math.pi)), vectors[:0]
    for at in range(0, len(vectors), 1024):
        block = vectors[at:at + 1024]
        block = block[(block @ kept.T <= near).all(axis=1)]
        close, stays = block @ block.T > near, np.ones(len(block), bool)
        for i in range(len(block)):
            stays[i] = not (close[i, :i] & stays[:i]).any()
        kept = np.concatenate([kept, block[stays]])
    return kept


def _pivots(classes: DataFrame, cosine: float) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length, the number of its first pivot and its pivots.

    They come from a fixed pseudo-random sample that grows with the square root
    of the number of vectors.
    """
    pivots, first = {}, 0
    for length, count in classes.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect():
        rows = classes.where(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(
            max(LEAST_PIVOTS, PIVOTS_PER_ROOT * math.isqrt(count))).select("vector").collect()
        chosen = _spaced(_unit(np.array([row.vector for row in rows], np.float64)), PIVOT_SPACING * math.acos(cosine))
        pivots[length] = first, chosen
        first += len(chosen)
    return pivots


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the smallest one that the links ``a``, ``b`` lead to."""
    labels = np.arange(size)
    while True:
        least = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], least)
        np.minimum.at(new, labels[b], least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(cosine: float, shared: int):
    """Links between the two blocks of one group, summed up for each vector."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        pivot, one, other = group[["pivot", "one", "other"]].iloc[0]
        left, right = (np.flatnonzero(group["block"] == block) for block in (one, other))
        vectors = _unit(np.array(group["vector"].tolist(), np.float64))
        named = np.array(group["pivots"].tolist())
        least = min(shared, named.shape[1])  # few vectors have fewer pivots
        copies, ids = group["copies"].to_numpy(), group["id"].to_numpy()
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if one == other else (a, b)
        counted = np.zeros(len(a), bool)
        for at in range(0, len(a), PAIRS_AT_ONCE):
            mine, theirs = named[a[at:at + PAIRS_AT_ONCE]], named[b[at:at + PAIRS_AT_ONCE]]
            common = (mine[:, :, None] == theirs[:, None, :]).any(axis=2) & (mine != UNLISTED)
            smallest = np.where(common, mine, np.iinfo(mine.dtype).max).min(axis=1)
            counted[at:at + PAIRS_AT_ONCE] = (common.sum(axis=1) >= least) & (smallest == pivot)
        a, b = a[counted], b[counted]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype("int64"),
                             "reaches": ids[_labels(a, b, len(ids))[linked]]})

    return run


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                 nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    ``n_links`` counts the other vectors with at least the given cosine;
    ``component_id`` is the smallest id that links lead to. Ids are integers.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(
        finite & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull(), F.lit(False)).alias("usable"))

    key = F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    classes = stored(rows.where("usable").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                     "vectors")
    pivots = _pivots(classes, cosine)
    # A pivot further away than this from the nearest one finds no link that nearer pivots would miss.
    reach = 2 * math.acos(cosine) + 1e-6 if shared == 1 else math.pi

    def describe(batches):
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                first, known = pivots[length]
                n_named = min(nearest, len(known))
                near = -(_unit(np.array(part["vector"].tolist(), np.float64)) @ known.T)
                chosen = np.argpartition(near, n_named - 1, axis=1)[:, :n_named]
                angles = np.arccos(np.clip(-np.take_along_axis(near, chosen, axis=1), -1, 1))
                listed = angles <= angles.min(axis=1, keepdims=True) + reach
                yield part.assign(pivots=list(np.where(listed, chosen + first, UNLISTED).astype("int32")))

    index = stored(classes.select("id", "copies", "vector").mapInPandas(
        describe, "id long, copies long, vector array<double>, pivots array<int>"), "pivot_index")
    postings = index.select("*", F.explode("pivots").alias("pivot")).where(F.col("pivot") != UNLISTED)
    # One row for each pivot: in how many blocks its list is compared.
    lengths = postings.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = (postings.join(F.broadcast(lengths), "pivot")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("one", F.least("block", "partner")).withColumn("other", F.greatest("block", "partner")))
    found = stored(blocks.select("pivot", "one", "other", "block", "id", "copies", "vector", "pivots")
                   .groupBy("pivot", "one", "other")
                   .applyInPandas(_compare(cosine, shared), "id long, links long, reaches long"), "vector_links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = components(found.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    described = (classes.join(counts, "id", "left").join(linked, F.col("id") == F.col("node"), "left")
                 .select(key.alias("key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    out = rows.where("usable").select("id", key.alias("key")).join(described, "key").select(
        "id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
