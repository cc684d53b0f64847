"""Prefix trie of conversations, summed up in bands of depth.

Conversations that begin with the same turns share the nodes of those turns. Sums over the subtree
of every node are found without walking the trie turn by turn:

* a band holds the nodes of ``BAND`` successive depths; each node adds its values to its ancestors
  in its own band only, so it is copied at most ``BAND`` times;
* the top nodes of the bands form a trie that is ``BAND`` times as shallow, with the sums of their
  bands as values. It is summed up in the same way, until one band holds it all;
* then the finished sum of each top node is added to its ancestors in the band above.

The number of steps grows with the logarithm of the longest conversation. A node is known by two
64-bit hashes, each the exclusive or of one hash for every turn at its place; leaving out the last
turn gives the parent's hashes. Texts are hashed where they are read and not shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.llm.tables import written

#: Depths in a band.
BAND = 16
#: Turns are numbered in blocks of so many turn numbers, so that a long conversation takes many tasks.
BLOCK = 4096
_ROOT = "named_struct('a', 0L, 'b', 0L)"
_SUMS = ["n_leaves", "saved_tokens"]


def _running(rows: DataFrame, order: list, aggregate: Callable[[Column | str], Column],
             merge: Callable[[Column, Column], Column], **values: Column) -> DataFrame:
    """Running aggregates over each conversation: over the rows of a block, then over earlier blocks."""
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[aggregate(v).alias(k) for k, v in values.items()]).select(
        "conv_id", "block", *[aggregate(k).over(earlier).alias(f"earlier_{k}") for k in values])
    blocks = blocks.where(F.col(f"earlier_{next(iter(values))}").isNotNull())
    out = rows.select("*", *[aggregate(v).over(inside).alias(k) for k, v in values.items()])
    return out.join(blocks, ["conv_id", "block"], "left").select(*rows.columns, *[
        merge(F.col(k), F.coalesce(f"earlier_{k}", F.lit(0))).alias(k) for k in values])


def numbered(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Add ``place``: 1, 2, 3, ... over each conversation in the order of ``turn``, nulls first.

    Turns of one number are ordered by the columns ``ties``.
    """
    rows = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))))
    return _running(rows, [F.asc_nulls_first("turn"), *ties], F.sum, lambda a, b: a + b, place=F.lit(1)).drop("block")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes: conv_id, depth, node, the parent's node and the words of the last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = numbered(written(rows, "turn_hashes"), ["a", "b"]).select(
        "conv_id", F.col("place").alias("depth"), F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"),
        "words", F.floor(F.col("place") / BLOCK).alias("block"))
    rows = _running(written(rows, "numbered_turns"), ["depth"], F.bit_xor, lambda a, b: a.bitwiseXOR(b),
                    node_a=F.col("a"), node_b=F.col("b"))
    return rows.select("conv_id", "depth", "words", F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node"),
                       F.expr("struct(node_a ^ a as a, node_b ^ b as b)").alias("parent"))


def _ancestors(prefixes: DataFrame, unit: int) -> DataFrame:
    """The ancestors of each node whose depth is a multiple of ``unit``, at such depths: (node, above, path).

    ``path`` holds those in the node's own band, the node included. The top node of a band has
    another row, with ``above`` set, for those in the band above.
    """
    height = unit * BAND
    band = F.expr(f"depth div {height}")
    rows = prefixes.where(f"depth % {unit} = 0").select("conv_id", "depth", "node", F.explode(
        F.when(F.expr(f"depth % {height} = 0"), F.array(band, band - 1)).otherwise(F.array(band))).alias("band"))
    bands = rows.groupBy("conv_id", "band").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("steps"))
    root = F.expr(f"if(band = 0, array({_ROOT}), array())")
    steps = bands.select("band", F.concat(root, F.col("steps.node")).alias("nodes"), F.size(root).alias("more"),
                         F.posexplode("steps").alias("at", "step"))
    above = F.expr(f"step.depth div {height} > band")
    paths = steps.select("step.node", above.alias("above"), F.slice(
        "nodes", F.lit(1), F.col("at") + F.col("more") + F.when(above, 0).otherwise(1)).alias("path"))
    paths = paths.groupBy("node", "above").agg(F.first("path").alias("path"))
    return paths.union(prefixes.sparkSession.range(1).selectExpr(_ROOT, "false", f"array({_ROOT})"))


def _added(values: DataFrame, paths: DataFrame) -> DataFrame:
    """Every node's values, given to all nodes of its path."""
    return values.join(paths, "node").select(F.explode("path").alias("node"), *_SUMS)


def _summed(values: DataFrame) -> DataFrame:
    return values.groupBy("node").agg(*[F.sum(c).alias(c) for c in _SUMS])


def subtree_sums(prefixes: DataFrame, values: DataFrame) -> DataFrame:
    """Sums of ``values(node, n_leaves, saved_tokens)`` over the subtree of every node, its top included."""
    deepest = prefixes.agg(F.max("depth")).first()[0] or 0
    levels, unit = [], 1
    while True:
        paths = written(_ancestors(prefixes, unit), "ancestors")
        inner = written(_summed(_added(values, paths.where("not above"))), "band_sums")
        levels.append((paths.where("above"), inner))
        unit *= BAND
        if unit > deepest:
            break
        tops = levels[-1][0].select("node").union(prefixes.sparkSession.range(1).selectExpr(_ROOT))
        values = inner.join(tops, "node", "left_semi")
    _, total = levels.pop()
    for above, inner in reversed(levels):
        total = written(_summed(inner.union(_added(total, above))), "subtree_sums")
    return total


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in rising order.

    The ids are joined in short lists, 1,024 successive numbers each; a task reads these in order,
    so that it never holds all ids of a node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    lists = ends.groupBy("node", F.shiftright("conv_id", 10).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    return (lists.repartition("node").sortWithinPartitions("node", "part").select("node.a", "node.b", "ids")
            .mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                      ["a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of ``turns(conv_id, turn, role, text)``.

    A node stands for a distinct sequence of first turns (role and text), the root for none. Its
    members are the conversations that begin with it. ``conversations(conv_id)`` names further
    conversations, which have no turns.

    * conv_id: the smallest member; depth: the number of turns; parent_conv_id: conv_id of the
      parent, null for the root;
    * n_convs: members; n_children: children; n_leaves: childless nodes in the subtree;
    * saved_tokens: the words that members need not store again, ``(n_convs - 1) * words of the last
      text``, summed over the subtree;
    * ends_sha256: SHA-256 of the ids of the members that end here, in rising order, joined by commas.

    Turns are ordered by ``turn``, nulls first; those of one number in an order that depends on their
    contents only. A null role or text counts as an empty one, and repeated rows as repeated turns.
    Rows without a conv_id are left out. Without conversations there are no nodes. Other columns are
    ignored.
    """
    prefixes = written(_prefixes(turns), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ids = turns.select(F.col("conv_id").cast("long"))
    ids = (ids if conversations is None else ids.union(conversations.select(F.col("conv_id").cast("long")))).distinct()
    ends = written(ids.where("conv_id is not null").join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("node", F.expr(_ROOT)).alias("node")), "conversation_ends")

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        f"{_ROOT} as node", "cast(null as struct<a: long, b: long>) as parent", "0L as depth", "conv_id", "n_convs", "0L as words")
    nodes = prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.first("words").alias("words"))
    nodes = written(nodes.union(root.select(nodes.columns)), "trie_nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie_nodes")

    sums = subtree_sums(prefixes, nodes.select("node", F.expr("if(n_children = 0, 1L, 0L)").alias("n_leaves"),
                                               F.expr("(n_convs - 1) * words").alias("saved_tokens")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(_id_digests(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", *_SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
