"""Find hashes that occur more than once among all documents.

Tasks send their hashes in packed arrays, one for each range of hash values, with the place
each hash came from. The task that receives a range sorts it and reports the repeated places,
which are packed and dealt in the same way to be listed by document.
A frequent hash weighs no more than its occurrences: 20 bytes each, in no group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import join_keys

#: Hashes that one task sorts at once.
RANGE_HASHES = 1_500_000
#: Hashes that are packed at once.
PACKED_HASHES = 1 << 18


def clear_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents whose id is known and stands for one text, and the bytes of all texts."""
    ids = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"),
                                     F.sum(F.octet_length("text")).alias("size"))
    unclear = docs.sparkSession.createDataFrame([], "doc_id long")
    several, size = ids.agg(F.count(F.when(F.expr("a < b and doc_id is not null"), 1)), F.sum("size")).first()
    if several:
        unclear = ids.where("a < b").select("doc_id")
    docs = docs.where("doc_id is not null")
    return (join_keys(docs, unclear, "doc_id", "left_anti") if several else docs), size or 0


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def repeated_places(docs: DataFrame, hashes: Callable, expected: float, first: str = "as others",
                    give_hashes: bool = False) -> DataFrame:
    """Places whose hash occurs elsewhere: (doc_id, places), one row per document.

    ``hashes(batch)`` gives the hash, document row and place in the document of every item of
    an Arrow batch of all columns of ``docs``; about ``expected`` items are expected in all. The
    ``first`` occurrence of each, by doc_id and place, is given "as others", or "left out", or
    "marked" by the place -1 - place. With "odd sought", all occurrences of a hash are left out
    unless one of its places is odd. ``give_hashes`` adds a list of the hashes of the places.
    """
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(expected / RANGE_HASHES))

    names, kinds = ["ids", "places", "hashes"][:2 + give_hashes], [np.int64, np.int32, np.int64][:2 + give_hashes]
    column = "text" if "text" in docs.columns else docs.columns[1]

    def hashed(batches):
        got, size = [], 0
        for batch in arrays.chunks(batches, column, limit=arrays.HASHED_BYTES):
            values, row, place = hashes(batch)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[row]
            got.append((values, ids, place.astype(np.int32)))
            size += len(values)
            if size >= PACKED_HASHES:
                yield map(np.concatenate, zip(*got))
                got, size = [], 0
        if size:
            yield map(np.concatenate, zip(*got))

    def send(batches):
        edges = np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)
        for values, ids, place in hashed(batches):
            order = np.argsort(values)
            values = values[order]
            cuts = np.append(np.searchsorted(values, edges), len(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(ranges, dtype=np.int32)), _packed(values, cuts), _packed(ids[order], cuts),
                 _packed(place[order], cuts)], ["part", "hashes", "ids", "places"]).filter(
                pa.array(np.diff(cuts) > 0))

    def find(batches):
        got = [[], [], []]
        for batch in batches:
            for k, kind in enumerate((np.uint64, np.int64, np.int32)):
                got[k] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(k + 1)]
        if not got[0]:
            return
        values, ids, places = map(np.concatenate, got)
        got.clear()
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        several = np.zeros(len(order), bool)
        several[1:], several[:-1] = same, several[:-1] | same
        several[1:] |= same
        order = order[several]
        values, ids, places = values[order], ids[order], places[order]
        if first == "odd sought" and len(values):
            new = np.append(True, values[1:] != values[:-1])
            sought = np.logical_or.reduceat(places % 2 == 1, np.flatnonzero(new))[np.cumsum(new) - 1]
            values, ids, places = values[sought], ids[sought], places[sought]
        elif first != "as others" and len(values):
            order = np.lexsort((places, ids, values))
            values, ids, places = values[order], ids[order], places[order]
            new = np.append(True, values[1:] != values[:-1])
            leader = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (ids != ids[leader]) | (places != places[leader])
            if first == "marked":
                places = np.where(later, places, -1 - places)
            else:
                values, ids, places = values[later], ids[later], places[later]
        part = (arrays.mix(ids.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(ranges + 1))
        columns = [ids, places.astype(np.int32), values][:len(kinds)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(ranges, dtype=np.int32)), *[_packed(c[order], cuts) for c in columns]],
            ["part", *names]).filter(pa.array(np.diff(cuts) > 0))

    def gather(batches):
        got = [[np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, kinds)]
               for batch in batches for row in zip(*[batch.column(c) for c in names])]
        if not got:
            return
        ids, *lists = map(np.concatenate, zip(*got))
        order = np.argsort(ids, kind="stable")
        ids, lists = ids[order], [x[order] for x in lists]
        starts = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids))
        for k in range(0, len(starts) - 1, 10_000):
            cut = starts[k:k + 10_001]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[cut[:-1]]), *[pa.ListArray.from_arrays(pa.array((cut - cut[0]).astype(np.int32)),
                                                                     pa.array(x[cut[0]:cut[-1]])) for x in lists]],
                ["doc_id", *names[1:]])

    found = "part int, ids binary, places binary" + ", hashes binary" * give_hashes
    listed = "doc_id long, places array<int>" + ", hashes array<long>" * give_hashes
    return (docs.mapInArrow(send, "part int, hashes binary, ids binary, places binary")
            .repartitionById(ranges, F.col("part")).mapInArrow(find, found)
            .repartitionById(ranges, F.col("part")).mapInArrow(gather, listed))
