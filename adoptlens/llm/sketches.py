"""Document fingerprints by one-permutation MinHash, and their likeness.

Every shingle is hashed once and falls into one of ``BINS`` bins, which keeps its smallest
value. Empty bins copy a full one found along a fixed random sequence of the bin (optimal
densification), and eight low-order bits of each bin are stored. Two unlike bins agree in
those bits once in 256 times; the likeness is corrected for that.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import read_documents

BINS, SHINGLE_WORDS = 256, 5
PART_DOCS = 20_000
#: For every bin, the order in which it looks at the others: a permutation of all bins.
PROBES = np.argsort(arrays.mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(99)).reshape(BINS, BINS), axis=1)
OUTPUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``BINS`` bytes per text. A text without words gives zeros only."""
    data, offsets = arrays.text_bytes(texts)
    starts, ends, before = arrays.word_bounds(data, offsets)
    hashes, doc = arrays.shingles(arrays.span_hashes(data, starts, ends), before, words)
    least = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(least, doc * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64((1 << 56) - 1))
    least = least.reshape(-1, BINS)
    full = least != _EMPTY
    row, column = np.nonzero(~full & full.any(axis=1)[:, None])
    for probe in range(BINS):
        if not len(row):
            break
        other = PROBES[column, probe]
        found = full[row, other]
        least[row[found], column[found]] = least[row[found], other[found]]
        row, column = row[~found], column[~found]
    return np.where(full.any(axis=1)[:, None], arrays.mix(least) & np.uint64(255), np.uint64(0)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets behind each pair of rows."""
    empty_a, empty_b = ~a.any(axis=1), ~b.any(axis=1)
    same = ((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
    return np.where(empty_a | empty_b, (empty_a & empty_b).astype(float), np.clip(same, 0, 1))


def _in_order(docs: DataFrame) -> DataFrame:
    """Deal documents to parts by doc_id, each part sorted and followed by its successor.

    The successor of a part is the first document of the next one, and for the last part the
    first of all, marked ``beyond``. So every document meets the next one inside a partition.
    Only one id for each part is gathered.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(docs.count() / PART_DOCS))
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = np.array(sorted({int(c) for c in cuts}), np.int64)
    lowest = np.iinfo(np.int64).min

    def part_of(batch):
        ids = pc.fill_null(batch.column("doc_id"), lowest).to_numpy(zero_copy_only=False)
        return ids, np.searchsorted(cuts, ids, "right")

    def least(batches):
        for batch in batches:
            ids, part = part_of(batch)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(ids)], ["part", "id"])

    firsts = sorted((r.part, r.id) for r in docs.select("doc_id").mapInArrow(least, "part long, id long")
                    .groupBy("part").agg(F.min("id").alias("id")).collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    def deal(batches):
        for batch in arrays.chunks(batches):
            ids, part = part_of(batch)
            again = np.flatnonzero(np.isin(ids, list(before)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(np.zeros(len(ids), bool)), *batch.columns], ["part", "beyond", "doc_id", "text"])
            if len(again):
                copy = batch.take(pa.array(again))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([before[i] for i in ids[again]], pa.int64()), pa.array(np.ones(len(again), bool)),
                     *copy.columns], ["part", "beyond", "doc_id", "text"])

    return (docs.mapInArrow(deal, "part long, beyond boolean, doc_id long, text string")
            .repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "beyond", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it.

    In the edited text the last half of the code points (rounded down) gives way to the first
    as many, or all, of the next document by doc_id; the first document follows the last.
    Returns one row per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal), near_edited and near_next, the likeness (0 to 1) of its
    fingerprint to that of the edited text and of the next document.

    A null text counts as empty. Two texts without words are alike (1), one is unlike any
    other (0); fewer words than a shingle count as one shingle. A null doc_id comes first, and
    rows with one id follow each other by text. Other columns are ignored.
    """
    hexed = lambda rows: pa.array([bytes(r).hex() for r in rows], pa.string())

    def run(batches):
        held = None
        for batch in arrays.chunks(batches):
            if held is not None:
                batch = pa.concat_batches([held, batch])
            held = batch.slice(batch.num_rows - 1)
            own = np.flatnonzero(~batch.column("beyond").to_numpy(zero_copy_only=False)[:-1])
            if not len(own):
                continue
            texts = batch.column("text").to_pylist()
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own]
            prints, other = fingerprint(batch.column("text")), fingerprint(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), hexed(prints[own]), hexed(other),
                 pa.array(likeness(prints[own], other)), pa.array(likeness(prints[own], prints[own + 1]))],
                [c.split()[0] for c in OUTPUT.split(", ")])

    return _in_order(docs).mapInArrow(run, OUTPUT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, beside those of half-replaced versions."""
    return compare_with_edits(read_documents(spark, tables_dir))
