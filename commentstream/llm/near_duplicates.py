"""Near-duplicate documents with a MinHash LSH forest and exact confirmation.

A document is the set of its five-word shingles. Each tree of the forest is a
sorted order of all documents by a sequence of MinHash values. Documents with
the longest common prefix stand next to each other there, whatever its length:
crowded regions are compared at greater depth than sparse ones, without a
bucket size to choose. Neighbours whose sketches (four bits of each MinHash)
agree well enough for the wanted similarity are candidates, and the full
shingle sets confirm every link. Documents with equal sets are one
class throughout, so copies never multiply the work.

Candidates are confirmed in two passes: first the closest few of each document,
then all others whose two documents the first pass has not joined already. The
components are those of all candidates, yet a crowded region of similar texts
costs little more than a chain through it. Many variants of one template can be
closer to it than to each other, and too many to stand beside it. So the second
pass also compares documents that have unlinked neighbours with the centre of
each region they lie in: the document that shares whole prefixes most often, as
a template does with its variants.

Where more documents share a region than the orders compare, a last pass looks at
every pair of them that is still in different components: in blocks, by sketch
first, then by full shingle sets. A task returns which components its links join,
never the pairs.

Defined results for odd input: a null or blank text has no shingles and is
linked with nothing; a text of fewer than five words is one shingle; rows
without an id are linked with nothing and stay; rows that share an id share its
component; other columns have no effect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.llm.bitmaps import key_bitmap, mark, without_ids
from commentstream.llm.common import stored, with_columns
from commentstream.llm.links import components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TREES, DEPTH = 10, 8
WINDOW = 8  # neighbours looked at on each side
REGION_DEPTH = 2  # equal MinHash values, from the start of an order, that make a region
CLOSEST = 2  # candidates of one order that the first pass confirms; the second takes the rest
SKETCH_BITS = 4  # of each MinHash
SKETCH_ROWS, TEXT_ROWS = 1024, 256  # documents of a region that a task compares with as many others
DEVIATIONS = 5  # a pair is a candidate unless its sketches agree this far below what is expected

_RANDOM = np.random.default_rng(11)
_PLACE = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_FACTORS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, np.uint32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; lower-casing and splitting are ASCII only."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(len(words), SHINGLE_WORDS)
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        mixed += hashes[place:len(words) - size + 1 + place] * _PLACE[place]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def min_hashes(members: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a non-empty set."""
    folded = (members >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 512):
        np.minimum(least, (folded[at:at + 512] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def least_agreement(percent: int) -> float:
    """The share of equal sketch values that a pair of ``percent`` similarity all but surely reaches."""
    similarity = percent / 100
    expected = similarity + (1 - similarity) / (1 << SKETCH_BITS)
    return expected - DEVIATIONS * (expected * (1 - expected) / (TREES * DEPTH)) ** 0.5


def _describe(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    sizes, keys, signatures = [], [], []
    for text in batch.column("body"):
        members = shingles(text.as_py())
        sizes.append(len(members))
        keys.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
        signatures.append(min_hashes(members).astype(">u4").tobytes() if len(members) else None)
    return {"n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
            "signature": pa.array(signatures, pa.binary())}


def _sketch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4").reshape(len(batch), -1)
    low = (values & 15).astype(np.uint8)
    return {"sketch": pa.array([row.tobytes() for row in low[:, ::2] << 4 | low[:, 1::2]], pa.binary())}


PAIRS = "a long, b long, closest boolean, tree int, prefix binary, sketch binary"


def _neighbours(agreement: float, borders: bool):
    """Candidate pairs of one sorted partition; with ``borders``, also its first and last rows.

    A pair row has both ids; a border row has one id and its sort keys.
    """
    names = ["a", "b", "closest", "tree", "prefix", "sketch"]

    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, tree = rows["id"].to_numpy(), rows["tree"].to_numpy()
        first = np.array([prefix[:4] for prefix in rows["prefix"].to_pylist()])
        packed = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        sketch = np.concatenate([packed >> 4, packed & 15], axis=1)
        taken, found, closest = np.zeros(len(ids), int), [], []
        for step in range(1, min(WINDOW, len(ids) - 1) + 1):
            at = np.flatnonzero((first[step:] == first[:-step]) & (tree[step:] == tree[:-step]))
            at = at[(sketch[at] == sketch[at + step]).mean(axis=1) >= agreement]
            closest.append(taken[at] < CLOSEST)
            taken[at] += 1
            found.append(np.stack([ids[at], ids[at + step]]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), ids.dtype)
        return pairs.min(axis=0), pairs.max(axis=0), np.concatenate([np.zeros(0, bool), *closest])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, edge = None, []
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if tail is None:
                edge.append(rows.slice(0, WINDOW))
            rows = pa.concat_tables([tail, rows]) if tail is not None else rows
            a, b, closest = compare(rows)
            none = pa.nulls(len(a), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(closest, pa.bool_()),
                 pa.nulls(len(a), pa.int32()), none, none], names)
            tail = rows.slice(max(0, len(rows) - WINDOW))
        for rows in [*edge, tail] if borders and tail is not None else []:
            for batch in rows.combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.bool_()),
                     batch["tree"], batch["prefix"], batch["sketch"]], names)

    return run


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of neighbours over all sorted orders of ``id`` and ``signature``.

    ``closest`` marks those among the closest candidates of a document in any order.
    """
    size = 4 * DEPTH
    prefixes = F.array(*(F.substring("signature", 1 + size * tree, size) for tree in range(TREES)))

    rows = with_columns(classes, "sketch binary", _sketch).select(
        "id", "sketch", F.posexplode(prefixes).alias("tree", "prefix"))
    partitions = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "tree", "prefix").sortWithinPartitions("tree", "prefix", "id")
    agreement = least_agreement(percent)
    found = stored(ordered.mapInArrow(_neighbours(agreement, borders=True), PAIRS), "neighbours")
    # Neighbours that a partition border separates: a few rows for each partition, sorted once more.
    borders = found.where("b is null").select(F.col("a").alias("id"), "sketch", "tree", "prefix")
    across = borders.distinct().repartition(1).sortWithinPartitions("tree", "prefix", "id").mapInArrow(
        _neighbours(agreement, borders=False), PAIRS)
    return found.where("b is not null").unionByName(across).where("a <> b").groupBy("a", "b").agg(
        F.max("closest").alias("closest"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; ``texts`` has ``id`` and ``body``."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    needed = mark(texts, F.col("id"), key_bitmap(members), "needed").where("needed").select("id", "body")

    def similar(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out, known = [], {}
        for a, left, right in zip(*(batch.column(name).to_pylist() for name in ("a", "left", "right")), strict=True):
            if a not in known:
                known = {a: shingles(left)}
            one, other = known[a], shingles(right)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * shared >= percent * (len(one) + len(other) - shared))
        return {"similar": pa.array(out, pa.bool_())}

    left = needed.select(F.col("id").alias("a"), F.col("body").alias("left"))
    right = needed.select(F.col("id").alias("b"), F.col("body").alias("right"))
    return with_columns(pairs.join(left, "a").join(right, "b"), "similar boolean", similar).where(
        "similar").select("a", "b")


def _to_centres(unsettled: DataFrame, joined: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of each ``unsettled`` id with the centre of every region it lies in.

    Centres are sought among these documents and the ``joined`` ones.
    """
    about = stored(unsettled.withColumn("unsettled", F.lit(True)).join(
        joined.select(F.col("node").alias("id")).distinct(), "id", "full"), "region_members")
    prefixes = F.array(*(F.substring("signature", 1 + 4 * DEPTH * tree, 4 * DEPTH) for tree in range(TREES)))
    members = stored(
        mark(classes, F.col("id"), key_bitmap(about), "needed").where("needed").join(about, "id")
        .select("id", "unsettled", F.posexplode(prefixes).alias("tree", "prefix")), "regions")
    sharing = members.groupBy("tree", "prefix").agg(F.count("*").alias("n_sharing")).where("n_sharing > 1")
    central = members.join(sharing, ["tree", "prefix"]).groupBy("id").agg(F.sum("n_sharing").alias("n_shared"))
    region = F.substring("prefix", 1, 4 * REGION_DEPTH).alias("region")
    centres = members.join(central, "id").groupBy("tree", region).agg(
        F.max_by("id", F.struct("n_shared", -F.col("id"))).alias("centre"))
    return members.where("unsettled").select("id", "tree", region).join(centres, ["tree", "region"]).where(
        "id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose documents are in different components of ``joined``."""
    left = joined.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    right = joined.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    return pairs.join(left, "a", "left").join(right, "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).drop("of_a", "of_b")


def _dealt(members: DataFrame, rows: int) -> DataFrame:
    """Each region's members in blocks: every ``outside`` one ``asks`` in a cell with every member."""
    blocks = members.groupBy("tree", "region").agg(
        F.ceil(F.count("*") / rows).cast("int").alias("blocks"),
        F.ceil(F.count_if("outside") / rows).cast("int").alias("asking_blocks")).where("asking_blocks > 0")
    each = members.join(blocks, ["tree", "region"])

    def block(count: str):
        return F.pmod(F.xxhash64("id"), count).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asked = each.select("*", F.lit(False).alias("asks"), block("blocks").alias("other"),
                        every("asking_blocks").alias("one"))
    asking = each.where("outside").select("*", F.lit(True).alias("asks"), every("blocks").alias("other"),
                                          block("asking_blocks").alias("one"))
    return asked.unionByName(asking).drop("blocks", "asking_blocks")


def _with_similar_sketch(agreement: float):
    """The documents of a cell whose sketch is similar to one of another component."""
    most = int((1 - agreement) * TREES * DEPTH)

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        words = np.frombuffer(b"".join(cell["sketch"]), np.uint64).reshape(len(cell), -1)
        component, asks = cell["component"].to_numpy(), cell["asks"].to_numpy()
        asked, similar = np.flatnonzero(~asks), np.zeros(len(cell), bool)
        others, theirs = words[asked], component[asked]
        for one in np.flatnonzero(asks):
            differing = others ^ words[one]
            differing |= differing >> np.uint64(1)
            differing |= differing >> np.uint64(2)
            n_differing = np.bitwise_count(differing & np.uint64(0x1111111111111111)).sum(axis=1)
            near = (n_differing <= most) & (theirs != component[one])
            similar[one] = near.any()
            similar[asked[near]] = True
        return cell.loc[similar, ["tree", "region", "id", "component", "outside"]]

    return run


def _joining(percent: int):
    """Which components the similar documents of a cell join: ``a`` and a smaller ``b``."""
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(body) for body in cell["body"]]
        sizes = np.array([len(members) for members in sets])
        labels, place = np.unique(cell["component"], return_inverse=True)
        reaches = np.arange(len(labels))
        asks = cell["asks"].to_numpy()
        asked = np.flatnonzero(~asks)
        if not len(asked):
            return pd.DataFrame({"a": labels[:0], "b": labels[:0]})
        values, owners = np.concatenate([sets[i] for i in asked]), np.repeat(np.arange(len(asked)), sizes[asked])
        order = values.argsort()
        values, owners = values[order], owners[order]
        for one in np.flatnonzero(asks):
            start = values.searchsorted(sets[one])
            counts = values.searchsorted(sets[one], "right") - start
            found = np.repeat(start - counts.cumsum() + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[found], minlength=len(asked))
            linked = 100 * shared >= percent * (sizes[one] + sizes[asked] - shared)
            joined = reaches[np.append(place[asked[linked]], place[one])]
            reaches[np.isin(reaches, joined)] = joined.min()
        moved = np.flatnonzero(reaches != np.arange(len(reaches)))
        return pd.DataFrame({"a": labels[moved], "b": labels[reaches[moved]]})

    return run


def _across_crowds(classes: DataFrame, joined: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between components of ``joined`` that meet in a region too crowded for the sorted orders."""
    regions = F.array(*(F.substring("signature", 1 + 4 * DEPTH * tree, 4 * REGION_DEPTH) for tree in range(TREES)))
    known = stored(with_columns(classes, "sketch binary", _sketch).join(joined, F.col("id") == F.col("node"), "left")
                   .select("id", "sketch", F.coalesce("component", "id").alias("component"),
                           regions.alias("regions")), "sketches")
    members = known.select("id", "sketch", "component", F.posexplode("regions").alias("tree", "region"))
    crowded = members.groupBy("tree", "region", "component").agg(F.count("*").alias("n")).groupBy(
        "tree", "region").agg(F.sum("n").alias("n_members"), F.count("*").alias("n_components"),
                              F.max_by("component", F.struct("n", "component")).alias("main")).where(
        (F.col("n_members") > WINDOW + 1) & (F.col("n_components") > 1)).select("tree", "region", "main")
    crowds = stored(members.join(crowded, ["tree", "region"]).withColumn(
        "outside", F.col("component") != F.col("main")).drop("main"), "crowds")
    # A hash of its own deals the cells of one region to many tasks. Cells that share a
    # hash are compared with each other as well, which adds no false link.
    cell = F.xxhash64("tree", "region", "one", "other").alias("cell")
    similar = stored(_dealt(crowds, SKETCH_ROWS).groupBy(cell).applyInPandas(
        _with_similar_sketch(least_agreement(percent)),
        "tree int, region binary, id long, component long, outside boolean").distinct(), "similar_sketches")
    needed = mark(texts, F.col("id"), key_bitmap(similar.select("id").distinct()), "needed").where("needed").select(
        "id", "body")
    return stored(_dealt(similar, TEXT_ROWS).join(needed, "id").groupBy(cell).applyInPandas(
        _joining(percent), "a long, b long").distinct(), "joining")


def _as_links(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _joined(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` over all candidate pairs that are similar enough."""
    first = stored(components(_confirmed(pairs.where("closest").select("a", "b"), texts, percent)), "components")
    apart = stored(_apart(pairs, first), "apart")
    unsettled = apart.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    further = apart.where("not closest").select("a", "b").unionByName(
        _apart(_to_centres(unsettled, first, classes), first)).distinct()
    confirmed = _confirmed(stored(further, "further_candidates"), texts, percent)
    second = stored(components(_as_links(first).unionByName(confirmed)), "components")
    return components(_as_links(second).unionByName(_across_crowds(classes, second, texts, percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked if their sets share at least ``percent`` of their
    union. The smallest id of each component is kept. Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("body"))
    described = stored(with_columns(texts, "n_shingles long, set_key binary, signature binary", _describe)
                       .drop("body"), "shingle_sets")
    linkable = described.where("id is not null and set_key is not null")
    classes = stored(linkable.groupBy("set_key").agg(F.min(F.struct("id", "signature")).alias("first"))
                     .select("set_key", "first.*"), "classes")

    pairs = stored(_candidates(classes.select("id", "signature"), percent), "candidates")
    linked = _joined(pairs, classes.select("id", "signature"), texts, percent)
    # The recoded key lets adaptive execution split a class that very many documents share.
    key = F.hex("set_key").alias("key")
    component = classes.join(linked, F.col("id") == F.col("node"), "left").select(
        key, F.coalesce("component", "id").alias("component_id"))
    found = linkable.select(key, "id", "n_shingles").join(component, "key").select("id", "n_shingles", "component_id")
    alone = described.where("id is null or set_key is null").select(
        "id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each component."""
    dropped = stored(near_duplicates(docs, id_col, text_col, percent).where("not kept").select("id"), "dropped")
    return without_ids(docs, dropped, id_col)
