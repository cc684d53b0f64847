"""Join of documents by the Jaccard similarity of their shingle sets, with signature trees.

The sets of a task are the leaves of a tree. A leaf holds a bitmap of its shingles and its size; a
node above holds its children's bitmaps combined by OR and their range of sizes. Two nodes are
walked together from the top: what their bitmaps share is the most that any two sets below them can
share, so a pair of nodes is left as soon as that is too little for the sizes below. Pairs whose sets
are all linked already are left too, so a group of copies costs few comparisons. Bitmaps have one bit for
every shingle that two sets of the task share, which makes the comparison of two leaves exact.

Documents are dealt to tasks by family: sets that min-max hashing brings into common buckets. A
family larger than a tree is spread over several; what these leave apart is compared tree by tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.near_copies import fingerprints
from adoptlens.llm.tables import components, join_keys, read_documents, written

#: Children of a node; sets and shingles in a tree.
FAN, TREE_SETS, TREE_SHINGLES = 8, 1024, 500_000
#: Bitmap words compared at once.
_WORDS = 1 << 21
_SET = ["n_shingles", "set_a", "set_b"]
_MEMBER = "family long, tree long, node long, part long"


class _Tree:
    """The sets of one task; ``part`` numbers each one's part: the sets it is linked with so far."""

    def __init__(self, sets: list[np.ndarray], part: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[shingle] > 1
        # A set is compared only if it shares at least 4/5 of its shingles with all others together.
        self.leaves = np.flatnonzero(5 * np.bincount(owner[shared], minlength=len(sets)) >= 4 * sizes)
        self.part, self.all_parts = np.unique(part, return_inverse=True)[1][self.leaves], part
        place = np.full(len(sets), -1)
        place[self.leaves] = np.arange(len(self.leaves))
        shared &= place[owner] >= 0
        _, bit = np.unique(shingle[shared], return_inverse=True)
        bits = np.zeros((len(self.leaves), (bit.max(initial=0) >> 6) + 1), np.uint64)
        np.bitwise_or.at(bits, (place[owner[shared]], bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
        self.levels = [(bits, sizes[self.leaves], sizes[self.leaves])]
        while len(self.levels[-1][0]) > 1:
            bits, least, most = self.levels[-1]
            first = np.arange(0, len(bits), FAN)
            self.levels.append((np.bitwise_or.reduceat(bits, first), np.minimum.reduceat(least, first),
                                np.maximum.reduceat(most, first)))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Make one part of the parts of each pair of leaves."""
        while (apart := self.part[a] != self.part[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.minimum(self.part[a], self.part[b]), np.maximum(self.part[a], self.part[b])
            to = np.arange(self.part.max() + 1)
            np.minimum.at(to, high, low)
            while (to[to] != to).any():
                to = to[to]
            self.part = to[self.part]

    def _walk(self, level: int, a: np.ndarray, b: np.ndarray) -> None:
        bits, least, most = self.levels[level]
        step = max(1, _WORDS // bits.shape[1] >> (2 if level else 0))
        for k in range(0, len(a), step):
            i, j = a[k:k + step], b[k:k + step]
            first = np.arange(0, len(self.part), FAN ** level)
            low, high = np.minimum.reduceat(self.part, first), np.maximum.reduceat(self.part, first)
            fits = ((np.minimum(low[i], low[j]) < np.maximum(high[i], high[j]))
                    & (5 * most[i] >= 4 * least[j]) & (5 * most[j] >= 4 * least[i]))
            i, j = i[fits], j[fits]
            shared = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64)
            # 100 * shared >= 80 * (size + size - shared)
            alike = 9 * shared >= 4 * (least[i] + least[j])
            i, j = i[alike], j[alike]
            if not level:
                self._join(i, j)
                continue
            below = np.arange(FAN)
            i, j = (np.broadcast_to(x, (len(i), FAN, FAN)).reshape(-1) for x in (
                (FAN * i[:, None] + below)[:, :, None], (FAN * j[:, None] + below)[:, None, :]))
            n = len(self.levels[level - 1][0])
            real = (i < n) & (j < n) & ((i <= j) if level > 1 else (i < j))
            self._walk(level - 1, i[real], j[real])

    def linked(self, nodes: np.ndarray) -> np.ndarray:
        """The part of each set once all links are found: the least node or earlier part in it."""
        out = self.all_parts.copy()
        if len(self.leaves) > 1:
            self._walk(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
            least = np.full(self.part.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, self.part, out[self.leaves])
            out[self.leaves] = least[self.part]
        return out


def _by_trees(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Link the sets of each tree: ``rows(family, node, part, shingles)`` to (family, tree, node, part).

    Rows are taken in their order. A tree ends when it is full or, once half full, where a family
    ends; with ``by``, it ends where that column changes.
    """
    sets, shingles = TREE_SETS, TREE_SHINGLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, key = [], 0, None

        def done() -> pa.RecordBatch:
            family, node, part = (np.array([row[k] for row in held], np.int64) for k in range(3))
            part = _Tree([row[3] for row in held], part).linked(node)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (family, np.full(len(node), node[0]), node, part)],
                                              ["family", "tree", "node", "part"])

        for batch in batches:
            plain = [batch.column(c).to_numpy() for c in ("family", "node", "part", by or "family")]
            for family, node, part, now, found in zip(*plain, batch.column("shingles")):
                found = found.values.to_numpy()
                filled = max(len(held) / sets, (size + len(found)) / shingles)
                if held and (now != key if by else filled >= 1 or filled > 0.5 and now != key):
                    yield done()
                    held, size = [], 0
                # A copy, so that the batch itself can go.
                held.append((family, node, part, found.copy()))
                size, key = size + len(found), now
        if held:
            yield done()

    return rows.mapInArrow(run, _MEMBER)


def _in_order(rows: DataFrame) -> DataFrame:
    """Deal sets to tasks by family, those with the same least shingle side by side."""
    rows = rows.withColumn("least", F.col("shingles")[0])
    return rows.repartitionByRange("family", "least", "node").sortWithinPartitions("family", "least", "node").drop("least")


def linked_sets(members: DataFrame) -> DataFrame:
    """Link ``members(family, node, shingles)``: (node, component), the smallest node reachable.

    Nodes are distinct sets of at least one shingle, in rising order of hashes. Only members of one
    family are sure to be compared. A node without links may be missing.
    """
    trees = found = written(_by_trees(_in_order(members.withColumn("part", F.col("node")))), "tree_links")
    edges = found.select("node", "part")
    spread = trees.groupBy("family").agg(F.countDistinct("tree").alias("trees")).where("trees > 1")
    # One set stands for each part of a family spread over several trees, for as long as that
    # halves the parts. Copies of one text come together in this way.
    before = float("inf")
    while True:
        heads = found.where("node = part").join(spread, "family", "left_semi")
        spread = written(heads.groupBy("family").count().where("count > 1").select("family"), "spread_families")
        heads = written(heads.join(spread, "family", "left_semi").select("node", "part").distinct(), "tree_heads")
        now = heads.count()
        if 2 * now > before or not now:
            break
        before = now
        found = written(_by_trees(_in_order(members.join(heads, "node"))), "tree_links")
        edges = edges.union(found.select("node", "part"))
    linked = components(edges.toDF("a", "b"))
    if not now:
        return linked
    apart = _across_trees(members, trees.join(spread, "family", "left_semi"), written(linked, "linked_sets"))
    return components(edges.union(apart).toDF("a", "b"))


def _across_trees(members: DataFrame, trees: DataFrame, linked: DataFrame) -> DataFrame:
    """Links between sets of different trees of a family, where these are not all linked already."""
    rows = written(members.join(trees.select("node", "tree").distinct(), "node").join(linked, "node", "left").select(
        "family", "tree", "node", F.coalesce("component", "node").alias("part"), "shingles"), "spread_sets")
    tops = rows.groupBy("family", "tree").agg(F.min(F.size("shingles")).alias("least"), F.max(F.size("shingles")).alias("most"),
                                              F.min("part").alias("low"), F.max("part").alias("high"))
    other = tops.select("family", *[F.col(c).alias(f"{c}_b") for c in tops.columns[1:]])
    pairs = tops.join(other, "family").where(
        "tree < tree_b and 5 * most >= 4 * least_b and 5 * most_b >= 4 * least and least(low, low_b) < greatest(high, high_b)")
    pairs = pairs.select("family", F.struct("family", "tree", "tree_b").alias("pair"), F.explode(F.array("tree", "tree_b")).alias("tree"))
    both = rows.join(pairs, ["family", "tree"]).withColumn("pair", F.xxhash64("pair"))
    both = both.repartition("pair").sortWithinPartitions("pair", F.col("shingles")[0])
    return written(_by_trees(both, by="pair"), "tree_links").select("node", "part")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each document's distinct shingles, as hashes in rising order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            data, offsets = arrays.text_bytes(batch.column("text"))
            data = arrays.LOWER[data]
            starts, ends, before = arrays.word_bounds(data, offsets)
            found, doc = arrays.distinct(*arrays.shingles(arrays.span_hashes(data, starts, ends), before, words))
            cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("family"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.view(np.int64)))],
                ["node", "family", "shingles"])

    return docs.select("node", "family", "text").mapInArrow(run, "node long, family long, shingles array<long>")


def similar_documents(docs: DataFrame, words: int = 5) -> DataFrame:
    """Join documents whose sets of ``words``-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per document: doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached over links, its own included.

    Words are lower-cased over A-Z. A text with fewer words than a shingle counts as one shingle; a
    null text, or one without words, is linked with nothing. Equal sets are joined once, as one. Rows
    that repeat an id are linked with each other over it. A row without an id
    joins the component of an equal text, but cannot stand for one. An empty table gives an empty
    one. Other columns are ignored.
    """
    found = written(fingerprints(docs, words), "fingerprints")
    classes = written(found.where("n_shingles > 0 and doc_id is not null").groupBy(*_SET).agg(
        F.min(F.struct("doc_id", "bands")).alias("least")).select(*_SET, "least.doc_id", "least.bands"), "classes")
    # A set and the leaders of its buckets are tied to the least of them, so a bucket costs a row per set.
    buckets = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    leaders = buckets.groupBy("band", "value").agg(F.min("doc_id").alias("leader"), F.count("*").alias("sets")).where("sets > 1")
    led = buckets.join(leaders, ["band", "value"]).groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
    families = components(led.select(F.explode(F.concat("leaders", F.array("doc_id"))).alias("a"), F.array_min("leaders").alias("b")))
    families = written(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families")

    texts = join_keys(docs.select("doc_id", "text"), families, "doc_id").withColumnRenamed("doc_id", "node")
    # Where an id stands for several texts, all their sets are compared, and are linked over the id.
    members = written(_shingle_sets(texts, words).where("size(shingles) > 0").distinct(), "members")
    linked = linked_sets(members)
    named = classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *_SET, F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(named, _SET, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The components of similar documents among all documents, on shingles of five words."""
    return similar_documents(read_documents(spark, tables_dir), words=5)
