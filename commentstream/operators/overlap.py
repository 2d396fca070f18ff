"""Categories whose commenters overlap most, as an exact top-k search over sets of authors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentstream.session import checkpoint_root

BUSY_CATEGORIES = 100  # an author in more categories than this is busy


def _direct_pairs(members: DataFrame) -> DataFrame:
    """Both directions of every pair of categories that share one of ``members``, with the number shared."""
    other = members.select("author", F.col("category").alias("related"))
    one_way = members.join(other, "author").where("category < related").groupBy("category", "related").agg(
        F.count("*").alias("shared"))
    return one_way.unionByName(one_way.select(F.col("related").alias("category"), F.col("category").alias("related"),
                                              "shared"))


def _next_by_size(members: DataFrame, sets: DataFrame, reached: int, depth: int) -> DataFrame:
    """``related, author, size, place``: each author's categories by rising size, after place ``reached`` up to ``depth``."""
    by_size = Window.partitionBy("author").orderBy("size", "related")
    return members.join(sets.select("category", "size"), "category").withColumnRenamed(
        "category", "related").withColumn("place", F.row_number().over(by_size)).where(
        F.col("place").between(reached + 1, depth))


def related_categories(comments: DataFrame, most: int = 10, busy_categories: int = BUSY_CATEGORIES) -> DataFrame:
    """``category, rank, related, shared, similarity``: the ``most`` similar others of each category.

    ``comments`` has ``subreddit`` and ``author``, both filled. Similarity is the
    number of shared authors over the number of authors in either category.

    Authors in few categories give the pairs they share directly. A busy one (a bot
    that comments everywhere) would give all pairs, so categories that share only busy
    authors are searched instead: by rising size, as the smallest are the most similar.
    A category is finished once no unseen one can enter its list; the others are
    searched four times as far, where only categories not yet reached are compared.
    """
    checkpoint_root(comments.sparkSession)
    members = comments.select(F.col("subreddit").alias("category"), "author").distinct().checkpoint()
    # Busy authors get numbers, as sets of numbers are compared faster than sets of names.
    numbers = members.groupBy("author").agg(F.count("*").alias("categories")).where(
        F.col("categories") > busy_categories).select(
        "author", F.monotonically_increasing_id().alias("busy")).checkpoint()
    members = members.join(numbers, "author", "left").checkpoint()
    direct = _direct_pairs(members.where("busy is null").drop("busy")).checkpoint()
    # collect_set skips the nulls of authors who are not busy.
    sets = members.groupBy("category").agg(
        F.count("*").alias("size"), F.collect_set("busy").alias("busy")).checkpoint()
    of_busy = members.where("busy is not null").select(F.col("busy").alias("author"), "category")
    best_first = Window.partitionBy("category").orderBy(F.col("similarity").desc(), "related")
    of_related = sets.select(F.col("category").alias("related"), F.col("size").alias("related_size"),
                             F.col("busy").alias("related_busy"))

    # What earlier searches found: all direct pairs at first, then the best of each category. A pair
    # that was compared and not listed may come again; without its direct authors it ranks no higher.
    known, waiting, reached, depth, found = direct, sets, 0, most + 1, []
    while not waiting.isEmpty():
        lists = _next_by_size(of_busy, sets, reached, depth)
        seen = waiting.select("category").join(of_busy, "category").join(lists, "author")
        candidates = seen.where("category <> related").select("category", "related", F.lit(0).alias("shared")).unionByName(
            known.join(waiting.select("category"), "category")).groupBy("category", "related").agg(
            F.sum("shared").alias("direct"))
        scored = candidates.join(waiting, "category").join(of_related, "related").withColumn(
            "shared", F.col("direct") + F.size(F.array_intersect("busy", "related_busy"))).withColumn(
            "similarity", F.col("shared") / (F.col("size") + F.col("related_size") - F.col("shared")))
        ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most).select(
            "category", "rank", "related", "shared", "similarity", "direct").checkpoint()
        # An unseen category comes after the last one seen of a list, so it is at least as large.
        last_seen = seen.where(F.col("place") == depth).groupBy("category").agg(
            F.min(F.struct("size", "related")).alias("last"))
        bound = F.size("busy") / (F.col("size") + F.col("last.size") - F.size("busy"))
        worst = ranked.where(F.col("rank") == most).select(
            "category", F.col("similarity").alias("worst"), F.col("related").alias("worst_name"))
        open_ended = (F.col("worst").isNull() | (F.col("worst") < bound)
                      | ((F.col("worst") == bound) & (F.col("worst_name") > F.col("last.related"))))
        waiting = waiting.join(last_seen, "category").join(worst, "category", "left").where(open_ended).select(
            *sets.columns).checkpoint()
        found.append(ranked.drop("direct").join(waiting, "category", "left_anti"))
        known = ranked.select("category", "related", F.col("direct").alias("shared"))
        reached, depth = depth, depth * 4
    return reduce(DataFrame.unionByName, found) if found else comments.sparkSession.createDataFrame(
        [], "category string, rank int, related string, shared long, similarity double")
