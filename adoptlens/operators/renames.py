"""Resolve chains of package renames by pointer jumping.

Each round replaces every name's pointer by its pointer's pointer, so a chain of
length L resolves in about log2(L) rounds of one join each, however long the chains
are and however many names there are.  Names on or leading into a cycle never reach
a final name; names whose rename is ambiguous (one old name, several new names) poison
every name leading into them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptlens.session import ensure_checkpoint_dir

FINAL, PENDING, POISON = 0, 1, 2


def resolve_renames(renames: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """One row per name appearing in ``renames`` (old_package -> new_package):
    ``name, final_name, hops``; NULL final_name and hops on cycles and ambiguities."""
    spark = renames.sparkSession
    edges = renames.select(F.col("old_package").alias("name"), F.col("new_package").alias("next"))
    out = (edges.groupBy("name")
                .agg(F.count_distinct("next").alias("n_next"), F.min("next").alias("next")))
    names = (edges.select("name").union(edges.select(F.col("next").alias("name")))
                  .distinct().join(out, "name", "left"))
    state = names.select(
        "name",
        F.when(F.col("n_next").isNull(), F.col("name")).otherwise(F.col("next")).alias("ptr"),
        F.when(F.col("n_next").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.when(F.col("n_next").isNull(), F.lit(FINAL))
         .when(F.col("n_next") > 1, F.lit(POISON)).otherwise(F.lit(PENDING)).alias("status"))
    ensure_checkpoint_dir(spark)
    state = state.checkpoint()
    n = state.count()
    # After r rounds a pending name has followed 2**r renames; a chain without a cycle
    # has at most n - 1, so anything still pending after that is in or behind a cycle.
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    for r in range(rounds):
        target = state.select(F.col("name").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("hops").alias("t_hops"), F.col("status").alias("t_status"))
        step = state.join(target, "ptr", "left")
        pending = F.col("status") == PENDING
        state = step.select(
            "name",
            F.when(pending, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(pending, F.col("hops") + F.col("t_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(pending, F.col("t_status")).otherwise(F.col("status")).alias("status"))
        if (r + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    final = F.col("status") == FINAL
    return state.select("name", F.when(final, F.col("ptr")).alias("final_name"),
                        F.when(final, F.col("hops")).cast("int").alias("hops"))
