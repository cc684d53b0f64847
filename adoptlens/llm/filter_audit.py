"""How document filters interact: what each removes, in every order they can be applied.

The ids that fail a filter are kept as sorted lists, one per filter, part of the corpus and range of
ids. Lists of one range are merged by galloping: each list is searched for in the union of those
before it, and what is missing there is what the filter adds. The sizes for every set of filters, added up
over the ranges, answer all orders at once, so texts are read once however many filters there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import read_documents, written

#: The filters of :func:`filter_failures`; a document fails the filter if ...
FILTERS = {
    "A": "it has under 50 words",
    "B": "under 65% of its words are distinct",
    "C": "over 5% of its characters are the capitals A-Z",
    "D": "it holds one of # $ % & * |",
    "E": "a document with a smaller id has the same text",
}
_COUNTS = ["failing", "good", "toxic"]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sign = np.zeros(256, bool)
    sign[np.frombuffer(b"#$%&*|", np.uint8)] = True
    for batch in arrays.chunks(batches):
        data, offsets = arrays.text_bytes(batch.column("text"))
        starts, ends, before = arrays.word_bounds(data, offsets)
        words = np.diff(before)
        doc = np.repeat(np.arange(len(words)), words)
        distinct = np.bincount(arrays.distinct(arrays.span_hashes(data, starts, ends), doc)[1], minlength=len(words))

        def held(kind: np.ndarray) -> np.ndarray:
            return np.diff(arrays.fill(kind)[offsets])

        fails = [words < 50, 100 * distinct < 65 * words,
                 100 * held((data >= 65) & (data <= 90)) > 5 * held((data & 0xC0) != 0x80), held(sign[data]) > 0]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("part"), batch.column("digest"),
             pa.array(sum(f.astype(np.int32) << k for k, f in enumerate(fails)), pa.int32())],
            ["doc_id", "part", "digest", "fails"])


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each document fails: (part, doc_id, fails, good, toxic), with ``fails`` one bit per filter.

    A part is a source; a null one counts as an empty string, and a null text as an empty one. Rows
    without a doc_id are left out. Rows that repeat an id are one document in each of their parts,
    which fails whatever one of them fails.
    """
    text = F.coalesce("text", F.lit(""))
    found = written(docs.where("doc_id is not null").select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest")).mapInArrow(
        _measured, "doc_id long, part string, digest binary, fails int"), "filter_failures")
    # Joined by id, not by text: however many copies a text has, they are spread over all tasks.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    copy = F.when(F.col("is_first"), 0).otherwise(1 << list(FILTERS).index("E"))
    return (found.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .groupBy("doc_id", "part").agg(F.bit_or(F.col("fails").bitwiseOR(copy)).alias("fails"),
                                           F.coalesce(F.max("good"), F.lit(False)).alias("good"),
                                           F.coalesce(F.max("toxic"), F.lit(False)).alias("toxic")))


def failure_lists(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Sorted lists of failing ids, one row per part and range of ids.

    Columns: part, documents (in the range), lists (the ids that fail each filter), good and toxic
    (ids so labelled). Ranges are cut where the sorted rows are, so a large part has many.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)] if len(part) else [0]
            ids, fails = batch.column("doc_id").to_numpy(), batch.column("fails").to_numpy()
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            rows = [(batch.column("part")[a].as_py(), b - a,
                     [ids[a:b][fails[a:b] >> k & 1 > 0] for k in range(len(filters))], ids[a:b][good[a:b]], ids[a:b][toxic[a:b]])
                    for a, b in zip(cuts, cuts[1:])]
            kinds = [pa.string(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             ["part", "documents", "lists", "good", "toxic"])

    return failures.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").mapInArrow(
        lists, "part string, documents long, lists array<array<long>>, good array<long>, toxic array<long>")


def _places(wanted: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id is or would be in ``ids``, and whether it is there.

    Both are sorted, so each search begins where the last one ended.
    """
    at = np.searchsorted(ids, wanted)
    return at, ids[np.minimum(at, len(ids) - 1)] == wanted if len(ids) else np.zeros(len(wanted), bool)


def union_sizes(lists: list[np.ndarray], marked: list[np.ndarray]) -> np.ndarray:
    """For each set of filters (bit k for list k): how many ids fail any, and how many of them are in each marked list."""
    unions = [np.zeros(0, np.int64)]
    sizes = np.zeros((1 << len(lists), 1 + len(marked)), np.int64)
    for subset in range(1, 1 << len(lists)):
        last = subset.bit_length() - 1
        rest = subset ^ 1 << last
        at, known = _places(lists[last], unions[rest])
        added = lists[last][~known]
        unions.append(np.insert(unions[rest], at[~known], added))
        sizes[subset] = sizes[rest] + [len(added), *(_places(added, ids)[1].sum() for ids in marked)]
    return sizes


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, documents, lists, *marked in zip(*batch.columns):
            ids = [x.values.to_numpy() for x in (*lists, *marked)]
            sizes = union_sizes(ids[:len(lists)], ids[len(lists):])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(sizes), pa.string()), pa.array(np.arange(len(sizes), dtype=np.int32)),
                 pa.array([documents.as_py()] * len(sizes), pa.int64()), *map(pa.array, sizes.T.copy())],
                ["part", "subset", "documents", *_COUNTS])


def filter_interactions(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes from each part, for every order of the filters and each step in it.

    ``failures(part, doc_id, fails, good, toxic)`` has one row per part and document; bit k of
    ``fails`` stands for ``filters[k]``. Returns one row per part, filter_order and step:

    * kept: documents left after the step; removed: those it removes; redundant: those that fail its
      filter but were removed before; unique_fails: those that fail its filter only;
    * good_lost, toxic_lost: removed documents labelled good or toxic;
    * shapley: documents that its filter removes, summed over all orders.

    Without documents there are no rows.
    """
    k = len(filters)
    orders = list(permutations(range(k)))
    step = np.tile(np.arange(k), len(orders))
    bit = 1 << np.array(orders).reshape(-1)
    after = np.bitwise_or.accumulate(1 << np.array(orders), axis=1).reshape(-1)
    before = after ^ bit
    names = pa.array(["".join(filters[f] for f in order) for order in orders for _ in order])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, documents, subsets in zip(*(batch.column(c).to_pylist() for c in ("part", "documents", "subsets"))):
                failing, good, toxic = np.array([[s[c] for s in subsets] for c in _COUNTS])
                removed = failing[after] - failing[before]
                shapley = np.bincount(bit, removed, 1 << k).astype(np.int64)[bit]
                columns = {"kept": documents - failing[after], "removed": removed, "redundant": failing[bit] - removed,
                           "unique_fails": failing[-1] - failing[(1 << k) - 1 ^ bit], "good_lost": good[after] - good[before],
                           "toxic_lost": toxic[after] - toxic[before], "shapley": shapley}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(bit), pa.string()), names, pa.array((step + 1).astype(np.int32)),
                     *map(pa.array, columns.values())], ["part", "filter_order", "step", *columns])

    sums = written(failure_lists(failures, filters), "failure_lists").mapInArrow(
        _sizes, "part string, subset int, documents long, failing long, good long, toxic long").groupBy("part", "subset").agg(
        *[F.sum(c).alias(c) for c in ("documents", *_COUNTS)])
    parts = sums.groupBy("part").agg(F.first("documents").alias("documents"),
                                     F.sort_array(F.collect_list(F.struct("subset", *_COUNTS))).alias("subsets"))
    return parts.mapInArrow(report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                    "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of the five filters of :func:`filter_failures` in each source of all documents."""
    failures = filter_failures(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return filter_interactions(written(failures, "failures"), list(FILTERS))
