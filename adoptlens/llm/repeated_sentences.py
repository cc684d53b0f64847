"""Remove sentences that repeat earlier text, found by hashing runs of sentences.

A sentence ends at a line break, at one of ``. ! ? , ; :`` before white space, at a full-width
stop, or after about one word in 24, chosen by the word itself. Short units keep a copied
passage recognisable where it is joined to other text in the middle of a sentence. A run is
``RUN_SENTENCES`` sentences, or more where they have fewer than ``RUN_WORDS`` words.

Longer sentences are also cut into pieces: of every ``WINDOW`` words without an end, the one with
the smallest hash ends a piece. Pieces of ``PIECE_WORDS`` words or more make a run too. Ends depend
on no more than ``WINDOW`` words around them, so any ``4 * WINDOW + PIECE_WORDS - 3`` words in a row
(50) hold a whole run wherever they are copied to. In scripts written without spaces every
character counts as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.repeats import clear_ids, repeated_places
from adoptlens.llm.tables import join_keys, read_documents, written

RUN_SENTENCES, RUN_WORDS = 3, 12
WINDOW, PIECE_WORDS = 7, 25
_STOP = np.isin(np.arange(256), list(b".!?,;:"))
_WIDE_STOPS = np.array([int.from_bytes(c.encode(), "big") for c in "。、．！？，；：｡､"])


def _piece_ends(words: np.ndarray, close: np.ndarray) -> np.ndarray:
    """The word of smallest hash, and of equal ones the last, in all windows without an end."""
    closed = np.append(0, np.cumsum(close))
    at = np.flatnonzero(closed[WINDOW:] == closed[:-WINDOW]) if len(words) >= WINDOW else np.zeros(0, np.int64)
    keys = words & ~np.uint64(15)
    least = np.full(len(at), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for k in range(WINDOW):
        least = np.minimum(least, keys[at + k] | np.uint64(15 - k))
    return at + 15 - (least & np.uint64(15)).astype(np.int64)


def _runs(batch: pa.RecordBatch):
    """Pieces (first byte, sentence, number before each document) and runs (hash, first, end)."""
    data, offsets = arrays.text_bytes(batch.column("text"))
    starts, ends, before = arrays.word_or_sign_bounds(data, offsets)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return data, offsets, empty, empty, np.zeros(len(offsets), np.int64), empty.astype(np.uint64), empty, empty
    words = arrays.span_hashes(data, starts, ends)
    lines = np.append(0, np.cumsum(data == 10))
    after = np.append(starts[1:], len(data))
    close = _STOP[data[ends - 1]] | (lines[after] > lines[ends]) | (words % np.uint64(24) == 0)
    wide = np.flatnonzero(data[ends - 1] >= 128)
    tail = [data[ends[wide] - k].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3)]
    close[wide[np.isin(sum(tail), _WIDE_STOPS)]] = True
    close[before[1:][before[1:] > 0] - 1] = True
    cut = close.copy()
    cut[_piece_ends(words, close)] = True
    last = np.flatnonzero(cut)
    first = np.append(0, last[:-1] + 1)
    pieces = np.searchsorted(first, before)
    whole = close[last]
    sentence = np.append(0, np.cumsum(whole)[:-1])

    # Runs of sentences, then runs of pieces wherever one of these ends or begins inside a sentence.
    begin = np.append(np.flatnonzero(np.append(True, whole[:-1])), len(first))
    k = np.arange(len(begin) - 1)
    end = np.maximum(k + RUN_SENTENCES, np.searchsorted(last[whole], first[begin[:-1]] + RUN_WORDS - 1) + 1)
    k, end = begin[k], np.append(begin, np.full(RUN_SENTENCES, len(first) + 1))[end]
    piece = np.arange(len(first))
    piece_end = np.searchsorted(last, first + PIECE_WORDS - 1) + 1
    parts = np.append(0, np.cumsum(~whole))
    inside = parts[np.minimum(piece_end, len(first))] > parts[np.maximum(piece - 1, 0)]
    k, end = np.append(k, piece[inside]), np.append(end, piece_end[inside])
    fits = end <= pieces[1:][np.searchsorted(pieces, k, "right") - 1]
    k, end = np.divmod(np.unique(k[fits] * (len(first) + 1) + end[fits]), len(first) + 1)

    total = np.append(np.uint64(0), np.cumsum(words * arrays.powers("up", len(words))))
    a, b = first[k], last[end - 1] + 1
    hashes = arrays.mix((total[b] - total[a]) * arrays.powers("down", len(words))[a] + (b - a).astype(np.uint64))
    return data, offsets, starts[first], sentence, pieces, hashes, k, end


def _hashes(batch: pa.RecordBatch):
    *_, pieces, hashes, k, _ = _runs(batch)
    row = np.searchsorted(pieces, k, "right") - 1
    return hashes, row, np.arange(len(k)) - np.searchsorted(k, pieces)[row]


def drop_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Cut from each text the sentences of every run that occurs earlier, by doc_id and place.

    Returns all rows and columns of ``docs`` with the shortened text, n_chars brought up to date
    if there is such a column, and n_removed, the number of sentences cut in whole or in part (a
    column of that name is replaced). Texts without repeated runs, null and empty ones stay as they are; a text of
    repeated runs only becomes empty. Rows that repeat an id and its text count as one document.
    Rows with a null doc_id, or one that stands for several texts, are neither searched nor cut.
    """
    clear, size = clear_ids(docs)
    places = written(repeated_places(clear.select("doc_id", "text"), _hashes, size / 20, first="left out"), "repeated_runs")
    others = [c for c in docs.columns if c not in ("text", "n_removed")]

    def cut(batches):
        for batch in arrays.chunks(batches, limit=arrays.HASHED_BYTES):
            data, offsets, begins, sentence, pieces, _, k, end = _runs(batch)
            runs = np.searchsorted(k, pieces)
            gone = np.zeros(len(begins) + 1, np.int64)
            for row, found in enumerate(batch.column("places").to_pylist()):
                if found:
                    run = np.array(found) + runs[row]
                    np.add.at(gone, k[run], 1)
                    np.add.at(gone, end[run], -1)
            gone = np.cumsum(gone)[:-1] > 0
            touched = np.flatnonzero(gone)[np.unique(sentence[gone], return_index=True)[1]]
            removed = np.diff(np.searchsorted(touched, pieces))
            edge = np.zeros(len(data) + 1, np.int64)
            stops = np.append(begins[1:], len(data))
            stops = np.minimum(stops, offsets[1:][np.searchsorted(pieces, np.arange(len(begins)), "right") - 1])
            np.add.at(edge, begins[gone], 1)
            np.add.at(edge, stops[gone], -1)
            keep = np.cumsum(edge)[:-1] == 0
            sizes = np.append(0, np.cumsum(keep))[offsets]
            text = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [
                None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[keep]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), text.cast(pa.string()), pa.array(removed, pa.int64())], ["row", "text", "n_removed"])

    ids = places.select("doc_id")
    found = join_keys(docs, ids, "doc_id", "left_semi").select("doc_id", "text", F.struct(*others).alias("row")).join(places, "doc_id")
    schema = found.select("row", "text", F.lit(0).cast("long").alias("n_removed")).schema
    found = found.select("row", "text", "places").mapInArrow(cut, schema).select("row.*", "text", "n_removed")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    out = join_keys(docs, ids, "doc_id", "left_anti").withColumn("n_removed", F.lit(0).cast("long")).unionByName(found)
    return out.select(*[c for c in docs.columns if c != "n_removed"], "n_removed")


def repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without sentences that repeat earlier ones."""
    return drop_repeated_sentences(read_documents(spark, tables_dir))
