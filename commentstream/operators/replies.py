"""Depth of every comment in its reply tree.

A comment whose parent is the thread (``t3_...``) has depth 0; a reply to a
present comment (``t1_<id>``) is one deeper than it. Chains that reach a
missing comment, a malformed parent or a loop give null.

Depths are found by pointer jumping: each round joins every unresolved
comment to the comment its pointer names and moves the pointer to that
comment's pointer, doubling the distance covered. Long chains resolve in
about log2(chain length) rounds of one join each, instead of one round per
level. Each round's state is checkpointed to the shared checkpoint folder,
so lineage stays short and a lost executor costs at most one round. After
ceil(log2(n)) + 1 rounds every chain that ends has ended; what is left loops.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.operators.joins import sized
from commentstream.session import checkpoint_root


def reply_depth(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """``id, depth`` for nodes with unique ids and their parent links."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    # Read once; the join with itself and every round start from this table.
    nodes = nodes.select(id_col, parent_col).checkpoint()
    partitions = nodes.rdd.getNumPartitions()
    parent = F.col(parent_col)
    state = nodes.select(
        F.col(id_col).alias("id"),
        F.when(parent.startswith("t1_"), F.substring(parent, F.lit(4), F.length(parent))).alias("ptr"),
        F.when(parent.startswith("t3_"), F.lit(0).cast("long")).alias("depth"),
        F.lit(1).cast("long").alias("dist"),
    )
    # A pointer to an id that is not present resolves to null at once.
    present = nodes.select(F.col(id_col).alias("ptr"))
    state = state.join(sized(present).withColumn("__present", F.lit(True)), "ptr", "left").select(
        "id", F.when(F.col("__present"), F.col("ptr")).alias("ptr"), "depth", "dist")
    state = state.checkpoint()
    total = state.count()
    rounds = math.ceil(math.log2(max(total, 2))) + 1
    for _ in range(rounds):
        open_rows = state.where(F.col("ptr").isNotNull() & F.col("depth").isNull())
        if open_rows.limit(1).count() == 0:
            break
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("depth").alias("t_depth"), F.col("dist").alias("t_dist"))
        stepped = open_rows.join(target, "ptr", "left").select(
            "id",
            F.when(F.col("t_depth").isNull(), F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_depth")).alias("depth"),
            (F.col("dist") + F.col("t_dist")).alias("dist"))
        done = state.where(F.col("ptr").isNull() | F.col("depth").isNotNull())
        state = done.unionByName(stepped).coalesce(partitions).checkpoint()
    return state.select("id", F.when(F.col("ptr").isNull(), F.col("depth")).cast("int").alias("depth"))
