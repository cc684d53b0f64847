"""Find benchmark items in training text with a BM25 index of the items.

Every passage of every document is a query against an inverted index of the items. A BM25
score is taken relative to the score that the item gives itself. Postings lie in blocks of
items with the largest weight of each term (block-max WAND). A passage whose terms cannot reach
the threshold anywhere is passed over. Its commonest terms, which can add little but have the longest
postings, are set aside; the others must reach what is then missing, first in a block and then for an item.
Only scores of such items are completed. All items above the threshold are retrieved, and count if
the passage repeats both their question and their answer.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import read_documents, to_tasks

K1, B = 1.2, 0.75
#: Least score of a passage, as a share of the item's own score, and least share of the
#: three-word runs of the question and of the answer that the passage repeats.
LEAST_SCORE, LEAST_OVERLAP = 0.5, 0.5
#: The most that the terms set aside can add to any item's score.
SET_ASIDE = 0.25
BLOCK_ITEMS = 16
#: An index holds about this many bytes of items; a larger benchmark takes several in turn.
INDEX_BYTES = 8 << 20
LEAST_STEP = 64
LEAKS = ("doc_id long, item_id long, score double, question_overlap double, answer_overlap double, "
         "first_word long, last_word long")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.text_bytes(texts)
    data = arrays.LOWER[data]
    starts, ends, before = arrays.word_bounds(data, offsets, arrays.LETTER)
    return arrays.span_hashes(data, starts, ends), before


def _word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row."""
    count = max(0, len(words) - size + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs = arrays.mix(runs + words[k:k + count])
    return runs


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count."""
    return np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())


class ItemIndex:
    """Inverted index of items; each is a question and an answer in words."""

    def __init__(self, ids: np.ndarray, questions: pa.Array, answers: pa.Array):
        (q, q_at), (a, a_at) = _words(questions), _words(answers)
        parts = [(q[q_at[i]:q_at[i + 1]], a[a_at[i]:a_at[i + 1]]) for i in range(len(ids))]
        full = [i for i, (x, y) in enumerate(parts) if len(x) + len(y)]
        # Items that share their most common word lie together, so blocks differ in vocabulary.
        words, n = np.unique(np.concatenate([np.unique(np.concatenate(parts[i])) for i in full] or [q]), return_counts=True)
        common = {i: max((n[k], int(k)) for k in np.searchsorted(words, np.unique(np.concatenate(parts[i])))) for i in full}
        full.sort(key=lambda i: common[i])
        self.ids = ids[full]
        runs = lambda x: (min(3, len(x)), _word_runs(x, min(3, len(x)))) if len(x) else None
        self.parts = [tuple(map(runs, parts[i])) for i in full]
        lengths = np.array([sum(map(len, parts[i])) for i in full], np.int64)
        self.step = max([LEAST_STEP, *lengths])

        self.terms = words
        self.blocks = max(1, math.ceil(len(full) / BLOCK_ITEMS))
        item = np.repeat(np.arange(len(full)), lengths)
        term = np.searchsorted(words, np.concatenate([np.concatenate(parts[i]) for i in full] or [q]))
        pair, times = np.unique(term * max(1, len(full)) + item, return_counts=True)
        self.pair = pair
        term, self.item = pair // max(1, len(full)), pair % max(1, len(full))
        rarity = np.log(1 + (len(full) - n + 0.5) / (n + 0.5))
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.item] / max(1, lengths.mean() if full else 1)))
        self.weight = weight / np.bincount(self.item, weight, len(full))[self.item]

        place = term * self.blocks + self.item // BLOCK_ITEMS
        self.entry = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, np.int64)
        self.entry_size = np.diff(np.append(self.entry, len(place)))
        self.entry_block = self.item[self.entry] // BLOCK_ITEMS
        self.entry_most = np.maximum.reduceat(self.weight, self.entry) if len(place) else np.zeros(0)
        self.term_entry = np.searchsorted(term[self.entry], np.arange(len(words) + 1))
        self.term_most = np.array([self.entry_most[a:b].max() for a, b in zip(self.term_entry, self.term_entry[1:])])

    def retrieve(self, passage: np.ndarray, term: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (passage, item, score) of at least LEAST_SCORE, from distinct (passage, term)."""
        live = np.bincount(passage, self.term_most[term], passages)[passage] >= LEAST_SCORE
        passage, term = passage[live], term[live]
        order = np.lexsort((self.term_most[term], passage))
        passage, term = passage[order], term[order]
        most = np.append(0, np.cumsum(self.term_most[term]))
        aside = most[1:] - most[np.searchsorted(passage, passage)] <= SET_ASIDE
        rest_passage, rest = passage[aside], term[aside]
        # A little less than needed, as sums are rounded.
        least = LEAST_SCORE - np.bincount(rest_passage, self.term_most[rest], passages) - 1e-9
        passage, term = passage[~aside], term[~aside]
        counts = self.term_entry[term + 1] - self.term_entry[term]
        entry, passage = _ranges(self.term_entry[term], counts), np.repeat(passage, counts)
        place = passage * self.blocks + self.entry_block[entry]
        live = np.bincount(place, self.entry_most[entry], passages * self.blocks)[place] >= least[passage]
        entry, passage = entry[live], passage[live]
        posting = _ranges(self.entry[entry], self.entry_size[entry])
        pair, which = np.unique(np.repeat(passage, self.entry_size[entry]) * len(self.ids) + self.item[posting], return_inverse=True)
        score = np.bincount(which, self.weight[posting], len(pair))
        passage, item = pair // len(self.ids), pair % len(self.ids)
        near = score >= least[passage]
        passage, item, score = passage[near], item[near], score[near]
        first = np.searchsorted(rest_passage, passage)
        counts = np.searchsorted(rest_passage, passage, "right") - first
        which = np.repeat(np.arange(len(passage)), counts)
        wanted = rest[_ranges(first, counts)] * len(self.ids) + item[which]
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        score += np.bincount(which, np.where(self.pair[at] == wanted, self.weight[at], 0), len(passage))
        found = score >= LEAST_SCORE
        return passage[found], item[found], score[found]

    def leaks(self, texts: pa.Array) -> list[tuple]:
        """(row, item_id, score, question overlap, answer overlap, first word, last word)."""
        words, before = _words(texts)
        if not len(words) or not len(self.ids):
            return []
        n = np.diff(before)
        row = np.repeat(np.arange(len(texts)), n)
        # A passage is two steps long and overlaps the next one by a step.
        cells = np.append(0, np.cumsum(-(-n // self.step)))
        cell = cells[row] + (np.arange(len(words)) - before[row]) // self.step
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        cell, at = cell[known], at[known]
        again = cell > cells[row[known]]
        pairs = np.unique(np.append(cell, cell[again] - 1) * len(self.terms) + np.append(at, at[again]))
        best: dict[tuple, tuple] = {}
        for passage, item, score in zip(*self.retrieve(pairs // len(self.terms), pairs % len(self.terms), int(cells[-1]))):
            r = int(np.searchsorted(cells, passage, "right")) - 1
            start = int(passage - cells[r]) * self.step
            here = words[before[r] + start:min(before[r + 1], before[r] + start + 2 * self.step)]
            runs = {size: _word_runs(here, size) for size, _ in filter(None, self.parts[item])}
            overlaps = [1.0 if part is None else float(np.isin(part[1], runs[part[0]]).mean()) for part in self.parts[item]]
            if min(overlaps) >= LEAST_OVERLAP:
                same = [(np.flatnonzero(np.isin(runs[size], part)) + start, size) for size, part in filter(None, self.parts[item])]
                key, new = (r, int(self.ids[item])), (float(score), *overlaps, int(min(at[0] for at, _ in same)),
                                                      int(max(at[-1] + size - 1 for at, size in same)))
                best[key] = max(best.get(key, new), new)
        return [(*key, *value) for key, value in sorted(best.items())]


def _indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes of bounded size that together hold all items."""
    if "question" not in items.columns:
        # A single text counts as a question in its first half and the answer in the second; one
        # too short for a run of three words in each is not divided.
        words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
        half = F.when(F.size(words) < 6, F.size(words)).otherwise(F.ceil(F.size(words) / 2).cast("int"))
        items = items.where("text is not null").select(
            "item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
            F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "question", "answer").distinct()
    size = items.agg(F.sum(F.expr("ifnull(octet_length(question), 0) + ifnull(octet_length(answer), 0)"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    out = []
    for k in range(parts):
        found = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).orderBy("item_id", "question", "answer").toArrow()
        found = found.combine_chunks()
        column = lambda c: pa.concat_arrays(found[c].chunks) if found.num_rows else pa.array([], found.schema.field(c).type)
        out.append(ItemIndex(column("item_id").to_numpy(zero_copy_only=False), column("question"), column("answer")))
    return out


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that documents repeat: one row per document and item.

    ``items`` has item_id and either text or question and answer. Returns doc_id, item_id,
    score (the passage's BM25 score as a share of the item's own), question_overlap and
    answer_overlap (shares of their three-word runs; a part of one or two words
    is looked for as a whole) and the first and last word of the
    repeated part. Words are runs of letters and digits, lower-cased over A-Z. Null, empty and
    clean texts give no row, nor do items without words or id; repeated rows give equal rows.
    """
    out = None
    for index in _indexes(items):
        sent = to_tasks(docs.sparkSession, index)

        def run(batches, sent=sent):
            index = pickle.loads(sent.value)
            for batch in arrays.chunks(batches, limit=arrays.HASHED_BYTES):
                ids = batch.column("doc_id").to_pylist()
                found = [(ids[r], *rest) for r, *rest in index.leaks(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if k in (0, 1, 5, 6) else pa.float64()) for k, c in enumerate(zip(*found))] if found
                    else [pa.array([], pa.int64() if k in (0, 1, 5, 6) else pa.float64()) for k in range(7)],
                    [c.split()[0] for c in LEAKS.split(", ")])

        part = docs.select("doc_id", "text").mapInArrow(run, LEAKS)
        out = part if out is None else out.union(part)
    return out


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that repeat no benchmark item, with all columns; see :func:`find_leaks`."""
    for index in _indexes(items):
        sent = to_tasks(docs.sparkSession, index)

        def run(batches, sent=sent):
            index = pickle.loads(sent.value)
            for batch in arrays.chunks(batches, limit=arrays.HASHED_BYTES):
                clean = np.ones(batch.num_rows, bool)
                clean[[r for r, *_ in index.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items repeated anywhere in the documents."""
    return find_leaks(read_documents(spark, tables_dir), benchmark_items(spark, tables_dir))
