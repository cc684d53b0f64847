"""Mix sources to target weights in whole blocks of words.

Sainte-Laguë apportionment turns the sources' targets into numbers of equal blocks, and each
source's number into quotas of its shards. Within a shard the documents lie end to end in a
seeded order; the quota takes the blocks from the front, and starts again after the last one.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adoptlens.llm.tables import read_documents, written

BLOCK_WORDS = 32
#: A shard holds about this many documents, or more where there would be over MAX_SHARDS shards.
SHARD_DOCS, MAX_SHARDS = 1000, 100_000
WORD = r"[^\x20\x09-\x0D]+"


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: give ``seats`` seats one by one to the highest quotient weight / (2 n + 1).

    A divisor that gives at most all seats is found by halving; the few seats left are then
    given by their quotients. Ties go to the earlier weight.
    """
    weights = np.asarray(weights, float)
    if seats <= 0 or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)
    given = lambda d: np.floor(weights / d + 0.5).astype(np.int64)
    low, high = weights.sum() / seats / 4, 3 * weights.max()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if given(middle).sum() <= seats else (middle, high)
    out = given(high)
    queue = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, out)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(out.sum())):
        i = queue[0][1]
        out[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * out[i] + 1), i))
    return out


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``, none above ``most`` times its own size.

    What a limited source cannot take is shared among the others by weight, until none is
    above its limit.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free = np.zeros(len(sizes)), sizes > 0
    while free.any():
        share = weights * free * (sizes.sum() - out[~free].sum()) / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, out)
        out[over], free = most * sizes[over], free & ~over
    return out


def _place(seed: int) -> Column:
    """Where a document stands in its shard's seeded order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Choose how many words of each document a mix of the sources takes.

    Sources in code-point order, null last, weigh ``weights`` in turn and together fill the
    size of all documents; no source takes more than ``most`` times its words. Returns one row
    per document: doc_id, source, size (words), source_size, target (its source's), taken (words,
    repeats counted, at most ``most`` times the size rounded up to a whole pass) and place (its
    hash in the seeded order).
    A null or empty text has size 0 and takes nothing. Repeated rows count as documents of
    their own. Reruns over the same rows give the same mix. Other columns are ignored.

    The driver handles one number per source and per shard, at most ``MAX_SHARDS`` shards
    besides one for each source.
    """
    spark = docs.sparkSession
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                .cast("long").alias("size"), _place(seed).alias("place")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")).toPandas()
    per_source = per_source.iloc[sorted(range(len(per_source)), key=lambda i: (
        pd.isna(per_source.source[i]), per_source.source[i] if not pd.isna(per_source.source[i]) else ""))].reset_index(drop=True)
    n = len(per_source)
    per_source["number"] = np.arange(n)
    per_source["target"] = targets(per_source.source_size, np.resize(np.array(weights, float), n), most)
    per_source["blocks"] = apportion(per_source.target, round(per_source.target.sum() / BLOCK_WORDS))
    room = max(SHARD_DOCS, per_source.docs.sum() / MAX_SHARDS)
    per_source["shards"] = np.ceil(per_source.docs / room).astype(np.int64)

    sources = spark.createDataFrame(
        [(None if pd.isna(r.source) else r.source, int(r.number), int(r.source_size), float(r.target), int(r.shards))
         for r in per_source.itertuples()], "name string, number int, source_size long, target double, shards long")
    sized = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64("place"), "shards"))
    shards = sized.groupBy("number", "shard").agg(F.sum("size").alias("shard_size")).toPandas().sort_values(["number", "shard"])
    shards["quota"] = 0
    for number, part in shards.groupby("number"):
        shards.loc[part.index, "quota"] = apportion(part.shard_size, int(per_source.blocks[number])) * BLOCK_WORDS
    shards["quota"] = np.minimum(shards.quota, np.floor(most * shards.shard_size)).astype(np.int64)
    quotas = spark.createDataFrame([tuple(map(int, r)) for r in shards[["number", "shard", "shard_size", "quota"]].itertuples(index=False)],
                                   "number int, shard long, shard_size long, quota long")

    line = Window.partitionBy("number", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.expr("quota % nullif(shard_size, 0)")
    return (sized.join(quotas, ["number", "shard"]).withColumn("before", F.coalesce(F.sum("size").over(line), F.lit(0)))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") == 0, 0).otherwise(
                        F.expr("quota div nullif(shard_size, 0)") * F.col("size")
                        + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))).cast("long").alias("taken"), "place"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
                    seed: int = 17) -> DataFrame:
    """The documents of the mix that :func:`mix_sources` chooses, with all columns of ``docs``.

    A document that the mix takes several times gives as many rows. A text of which it takes a
    part is cut after that many words. Documents without words are not in the mix. Repeated rows
    share their words evenly. ``n_chars`` follows the text, if there is such a column.
    """
    chosen = mix_sources(docs, weights, most, seed).groupBy("place").agg(
        F.expr("sum(taken) div count(*)").alias("taken"), F.min("size").alias("size")).where("taken > 0")
    passes = docs.select(F.struct("*").alias("row"), _place(seed).alias("place")).join(chosen, "place").select(
        "row", "size", "taken", F.explode(F.expr("sequence(0, (taken - 1) div size)")).alias("before"))
    words = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    here = F.expr("least(size, taken - before * size)").cast("int")
    text = F.when(here == F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(words, F.lit(1), here), ""))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return passes.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 1 : 2 : 3 mix of the sources takes from each document."""
    return mix_sources(read_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")
