"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingles gives two signature values, its smallest and its
largest, so a signature costs half the hash evaluations of plain MinHash. Bands of signature
values bring similar documents into common buckets. Within the groups that buckets form, links
are found and confirmed on the full shingle sets without comparing every pair:

* a group's centre holds the shingles of more than half of its members, and each member is
  described by its difference from the centre;
* two members u, v with differences D are linked when
  ``9 |Du| - |u| + 9 |Dv| - |v| <= 18 |Du & Dv|`` (a Jaccard similarity of 0.8 or more);
* if the left side is at most 0, both are also linked to the member nearest to the centre, so
  one comparison with that member settles all such pairs;
* any other linked pair shares one of the ``|u| // 4 + 1`` rarest elements of its differences,
  and only documents that share one, with enough other elements left to share, are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adoptlens.llm import arrays
from adoptlens.llm.tables import components, join_keys, read_documents, written

#: With 40 bands of 5 values, a pair of similarity 0.8 shares no bucket once in 8 million pairs.
BANDS, BAND_VALUES = 40, 5
_FINGERPRINT = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_KEYS = ["n_shingles", "set_a", "set_b"]


def _sets(batch: pa.RecordBatch, words: int):
    """Distinct shingles of each text in rising order, offsets, and two hashes of each set."""
    data, offsets = arrays.text_bytes(batch.column("text"))
    data = arrays.LOWER[data]
    starts, ends, before = arrays.word_bounds(data, offsets)
    hashes, doc = arrays.distinct(*arrays.shingles(arrays.span_hashes(data, starts, ends), before, words))
    at = np.searchsorted(doc, np.arange(batch.num_rows + 1))
    both = []
    for values in (hashes, arrays.mix(hashes)):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        both.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
    return hashes, at, both


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """One row per document: the size and two hashes of its shingle set, and its band hashes."""

    def run(batches):
        n = BANDS * BAND_VALUES // 2
        keys = arrays.mix(np.arange(2 * n, dtype=np.uint64) + np.uint64(7))
        for batch in arrays.chunks(batches, limit=arrays.HASHED_BYTES):
            hashes, at, (a, b) = _sets(batch, words)
            sizes = np.diff(at)
            full = np.flatnonzero(sizes)
            signature = np.zeros((2 * n, len(full)), np.uint64)
            if len(full):
                for k in range(n):
                    turned = (hashes ^ keys[2 * k]) * (keys[2 * k + 1] | np.uint64(1))
                    np.minimum.reduceat(turned, at[:-1][full], out=signature[2 * k])
                    np.maximum.reduceat(turned, at[:-1][full], out=signature[2 * k + 1])
            bands = np.zeros((len(full), BANDS), np.uint64)
            for k in range(BANDS):
                for value in signature[k * BAND_VALUES:(k + 1) * BAND_VALUES]:
                    bands[:, k] = arrays.mix(bands[:, k] + value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(a), pa.array(b),
                 _lists(bands.reshape(-1), arrays.fill(BANDS * (sizes > 0)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, _FINGERPRINT)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in arrays.chunks(batches, limit=arrays.HASHED_BYTES):
            hashes, at, (a, b) = _sets(batch, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(at)), pa.array(a), pa.array(b),
                 _lists(hashes, at)], ["doc_id", *_KEYS, "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, shingles array<long>")


def confirmed_links(members: DataFrame) -> DataFrame:
    """Links (a, b) that join the same members as all links would.

    ``members(node, family, n_shingles, shingles)`` holds distinct sets; only members of one
    family can be linked.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("members"))
    centres = (members.select("family", F.explode("shingles").alias("x")).groupBy("family", "x").count()
               .join(sizes, "family").where("2 * count > members")
               .groupBy("family").agg(F.collect_list("x").alias("centre")))
    apart = members.join(centres, "family", "left").select(
        "family", "node", "n_shingles",
        F.when(F.col("centre").isNull(), F.col("shingles")).otherwise(
            F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))).alias("apart"))
    apart = written(apart.withColumn("excess", 9 * F.size("apart") - F.col("n_shingles")), "apart")

    nearest = apart.groupBy("family").agg(F.min(F.struct("excess", "node")).alias("near"))
    apart = apart.join(nearest, "family").withColumn("tied", F.expr("excess + near.excess <= 0"))
    star = apart.where("tied and node != near.node").select(F.col("node").alias("a"), F.col("near.node").alias("b"))

    each = apart.select("family", "node", "tied", "excess", "n_shingles", F.size("apart").alias("n_apart"),
                        F.explode("apart").alias("x"))
    shared = each.groupBy("family", "x").agg(F.count("*").alias("among"), F.min("tied").alias("all_tied")).where("among > 1")
    each = each.join(shared, ["family", "x"])
    mine = Window.partitionBy("node")
    rare = (each.withColumn("left", F.count("*").over(mine) - F.row_number().over(mine.orderBy("among", "x")) + 1)
            .where("n_apart - left < floor(n_shingles / 4) + 1 and not all_tied"))
    holder = lambda name: rare.select("family", "x", F.col("node").alias(name), *[
        F.col(c).alias(f"{c}_{name}") for c in ("tied", "excess", "left")])
    # Where x is the rarest element that two members share, they share no more than either has left.
    pairs = (holder("a").where("not tied_a").join(holder("b"), ["family", "x"])
             .where("(tied_b or a < b) and excess_a + excess_b <= 18 * least(left_a, left_b)")
             .select("a", "b").distinct())
    side = lambda name: apart.select(F.col("node").alias(name), F.col("apart").alias(f"apart_{name}"),
                                     F.col("excess").alias(f"excess_{name}"))
    more = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.col("excess_a") + F.col("excess_b") <= 18 * F.size(F.array_intersect("apart_a", "apart_b")))
            .select("a", "b"))
    return star.union(more)


def near_copy_groups(docs: DataFrame, words: int = 4) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of 0.8.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether the document is that one).

    Words are lower-cased over A-Z. A text with fewer words than a shingle counts as one
    shingle; a null text, or one without words, is linked with nothing and kept. Equal sets
    are collapsed first, so copies cost one row each. Repeated rows get equal results. A null
    doc_id joins the group of an equal text, but cannot stand for a group. Other columns are
    ignored.
    """
    found = written(fingerprints(docs, words), "fingerprints")
    classes = written(found.where("n_shingles > 0").groupBy(*_KEYS).agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "bands")).alias("least")).select(
        *_KEYS, F.col("least.doc_id").alias("node"), F.col("least.bands").alias("bands")), "classes")
    buckets = classes.where("node is not null").select("node", F.posexplode("bands").alias("band", "value"))
    leaders = buckets.groupBy("band", "value").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    # A document and all leaders of its buckets are tied to the least of these: few edges, as
    # the members of a large group share their leaders.
    led = buckets.join(leaders, ["band", "value"]).select(
        "node", "leader", F.min("leader").over(Window.partitionBy("node")).alias("least"))
    families = written(components(led.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct().union(
        led.select("leader", "least").distinct())), "families")

    wanted = classes.join(families, "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), *[F.col(k).alias(f"own_{k}") for k in _KEYS])
    texts = join_keys(docs.select("doc_id", "text"), wanted.select("doc_id").distinct(), "doc_id")
    members = (_shingle_sets(texts, words).join(wanted, "doc_id")
               .where(" and ".join(f"{k} = own_{k}" for k in _KEYS)).dropDuplicates(["doc_id", "family"])
               .select(F.col("doc_id").alias("node"), "family", "n_shingles", "shingles"))
    groups = components(confirmed_links(written(members, "members")))

    named = classes.join(groups, "node", "left").select(
        *_KEYS, F.coalesce("component", "node").alias("component_id"))
    return found.join(named, _KEYS, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5) -> DataFrame:
    """Keep one document of each group of near copies, with all columns.

    Documents without words stay. Of rows that repeat an id and a text, one stays. Rows with a
    null doc_id stay.
    """
    groups = written(near_copy_groups(docs, words), "groups")
    gone = groups.where("not kept and doc_id is not null").select("doc_id").distinct()
    again = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    rest = join_keys(docs, gone, "doc_id", "left_anti")
    return join_keys(rest, again, "doc_id", "left_anti").unionByName(
        join_keys(rest, again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, on shingles of four words."""
    return near_copy_groups(read_documents(spark, tables_dir), words=4)
