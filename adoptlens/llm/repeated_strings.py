"""Remove every long byte string that occurs more than once.

Texts are split into phrases at places that the bytes around them decide, so equal passages have
equal phrases. Each string of ``LENGTH`` bytes belongs to the first phrase start that its own
bytes decide, and is looked for in steps that leave less and less to compare:

* the span of all strings of a phrase start is compared as a whole, which settles the inner part
  of repeated passages with one hash per phrase;
* other strings can only repeat where the ``CORE`` bytes after their phrase start do;
* strings that pass both, at the edges of repeated passages, are compared one by one. So are the
  few in text without places to split it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.repeats import repeated_places
from adoptlens.llm.tables import free_shuffles, join_keys, read_documents, release, written

#: Length in bytes of the strings that must not repeat.
LENGTH = 400
#: A phrase begins where the next SEED bytes hash lower than at any place within RADIUS bytes.
SEED, RADIUS = 8, 32
#: Bytes after the start of a phrase that all strings with this start have in common.
CORE = 150
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def phrase_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where phrases begin; whole texts decide, not what stands before or after them."""
    if len(data) < SEED:
        return np.zeros(0, np.int64)
    gap = RADIUS + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    seeds = np.ndarray(len(data) - SEED + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
    inside = np.arange(len(seeds)) + SEED <= offsets[1:][row[:len(seeds)]]
    values = np.full(len(data) + gap * (len(offsets) + 1), _NEVER)
    at = np.arange(len(seeds)) + gap * (row[:len(seeds)] + 1)
    values[at] = np.where(inside, arrays.mix(seeds), _NEVER)
    least, width = values, 1  # the least of ``width`` values from each place on
    while 2 * width <= RADIUS:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - RADIUS + width], least[RADIUS - width:])
    here = values[at]
    return np.flatnonzero((here < least[at - RADIUS]) & (here <= least[np.minimum(at + 1, len(least) - 1)]) & (here < _NEVER))


class _Groups:
    """Phrase starts of a batch of texts, and the strings that belong to each.

    The strings of ``cuts[k]`` start from ``begins[k]`` to ``lasts[k]``, in bytes of all texts together.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = arrays.text_bytes(column)
        cuts = phrase_starts(self.data, self.offsets)
        row = np.searchsorted(self.offsets, cuts, "right") - 1
        before = np.append(-LENGTH, cuts[:-1])[:len(cuts)] + 1 - RADIUS
        begins = np.maximum(np.maximum(before, self.offsets[row]), cuts - (LENGTH - CORE))
        lasts = np.minimum(cuts - RADIUS, self.offsets[row + 1] - LENGTH)
        some = begins <= lasts
        self.cuts, self.row, self.begins, self.lasts = cuts[some], row[some], begins[some], lasts[some]

    def alone(self) -> np.ndarray:
        """Where strings start that belong to no phrase start."""
        free = np.zeros(len(self.data) + 1, np.int32)
        long = np.diff(self.offsets) >= LENGTH
        np.add.at(free, self.offsets[:-1][long], 1)
        np.add.at(free, self.offsets[1:][long] - LENGTH + 1, -1)
        np.add.at(free, self.begins, -1)
        np.add.at(free, self.lasts + 1, 1)
        return np.flatnonzero(np.cumsum(free) > 0)

    def chosen(self, row: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which phrase starts are among these places of texts."""
        return np.isin(self.cuts, places + self.offsets[row])


#: What a hash stands for; a place is given as 4 * place + kind, so texts may have 2**29 bytes.
_STRING, _SPAN, _CORE = range(3)


def _first_look(batch: pa.RecordBatch):
    """Spans and cores of all phrase starts, and the strings that belong to none."""
    here = _Groups(batch.column("text"))
    alone = here.alone()
    starts = np.concatenate([alone, here.begins, here.cuts])
    ends = np.concatenate([alone + LENGTH, here.lasts + LENGTH, here.cuts + CORE])
    kind = np.repeat([_STRING, _SPAN, _CORE], [len(alone), len(here.cuts), len(here.cuts)])
    row = np.concatenate([np.searchsorted(here.offsets, alone, "right") - 1, here.row, here.row])
    place = np.concatenate([alone, here.cuts, here.cuts]) - here.offsets[row]
    return arrays.mix(arrays.span_hashes(here.data, starts, ends) + kind.astype(np.uint64)), row, 4 * place + kind


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column, and the row of each."""
    column = batch.column(name)
    offsets = column.offsets.to_numpy()
    return (column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]],
            np.repeat(np.arange(batch.num_rows), np.diff(offsets)))


def _edges(batch: pa.RecordBatch):
    """Repeated cores whose spans are not repeated, as odd places, and those to compare them with.

    A repeated span stands for its strings where it occurs first; its other places are left out.
    """
    places, row = _flat(batch, "places")
    first, places = places < 0, np.where(places < 0, -1 - places, places).astype(np.int64)
    kind, key = places & 3, row << 32 | places >> 2
    core = kind == _CORE
    sought = core & ~np.isin(key, key[kind == _SPAN])
    take = sought | core & np.isin(key, key[(kind == _SPAN) & first])
    return _flat(batch, "hashes")[0].view(np.uint64)[take], row[take], (places[take] >> 2) * 2 + sought[take]


def _strings(batch: pa.RecordBatch):
    """All strings of the phrase starts in ``edges``."""
    here = _Groups(batch.column("text"))
    edges, row = _flat(batch, "edges")
    take = here.chosen(row, edges >> 1)
    begins, n = here.begins[take], (here.lasts - here.begins + 1)[take]
    places = np.repeat(begins - arrays.fill(n)[:-1], n) + np.arange(n.sum())
    row = np.repeat(here.row[take], n)
    return arrays.span_hashes(here.data, places, places + LENGTH), row, places - here.offsets[row]


def _cut(batches):
    """Cut spans and strings: ``places`` as of the first look, and ``strings`` found later."""
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    for batch in arrays.chunks(batches):
        here = _Groups(batch.column("text"))
        places, row = _flat(batch, "places")
        places = np.where(places < 0, -1 - places, places)
        whole = here.chosen(row[places & 3 == _SPAN], places[places & 3 == _SPAN] >> 2)
        alone = (places >> 2)[places & 3 == _STRING] + here.offsets[row[places & 3 == _STRING]]
        more, row = _flat(batch, "strings")
        more = np.concatenate([alone, more + here.offsets[row]])
        change = np.zeros(len(here.data) + 1, np.int64)
        for starts, ends in ((here.begins[whole], here.lasts[whole] + LENGTH), (more, more + LENGTH)):
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)
        gone, out = np.cumsum(change)[:-1] > 0, []
        for a, b in zip(here.offsets, here.offsets[1:]):
            turns = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]]).astype(np.int8)))
            out.append((here.data[a:b][~gone[a:b]].tobytes(), [{"begin": x, "end": y} for x, y in turns.reshape(-1, 2).tolist()]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(here.offsets)), pa.array([k for k, _ in out], pa.binary()),
             pa.array([s for _, s in out], pa.list_(span))], ["doc_id", "n_bytes", "kept", "spans"])


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of ``LENGTH`` bytes which also starts elsewhere.

    Elsewhere is any other place in any text, the same one included; places may overlap, and
    all are judged on the texts as given. Returns one row per document: doc_id, n_bytes, kept
    (the remaining bytes, which may begin or end inside a character) and spans (begin and end of
    every maximal cut, in bytes). A null text counts as empty and is kept, as is any text shorter
    than ``LENGTH``. Repeated rows are repeated texts. Other columns are ignored.
    """
    # Equal rows share a key; each still sends its own places, so its text is found twice.
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("doc_id", "text").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select("doc_id", "text")
    look = written(repeated_places(texts, _first_look, size / 30, first="marked", give_hashes=True), "repeated_phrases")
    edges = written(repeated_places(look.select("doc_id", "places", "hashes"), _edges, size / 100, first="odd sought")
                    .withColumnRenamed("places", "edges"), "edges")
    free_shuffles(docs.sparkSession)
    strings = repeated_places(texts.join(edges, "doc_id"), _strings, size / 50).withColumnRenamed("places", "strings")
    none = F.array().cast("array<int>")
    found = written(look.select("doc_id", F.filter("places", lambda p: F.when(p < 0, -1 - p).otherwise(p) % 4 != _CORE).alias("places"))
                    .where("size(places) > 0").join(strings, "doc_id", "full")
                    .select("doc_id", *[F.coalesce(c, none).alias(c) for c in ("places", "strings")]), "repeated_strings")
    release(look, edges)

    changed = docs.join(found, "doc_id").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, spans array<struct<begin: int, end: int>>")
    same = join_keys(docs, found.select("doc_id"), "doc_id", "left_anti").select(
        F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.encode("text", "UTF-8").alias("kept"), F.array().cast("array<struct<begin: int, end: int>>").alias("spans"))
    return same.union(changed)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without repeated strings, as sizes and a digest."""
    return cut_repeated_strings(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
