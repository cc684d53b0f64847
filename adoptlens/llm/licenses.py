"""Find license texts in documents.

Runs of three words are hashed and winnowed: of every three neighbouring hashes the smallest is
a fingerprint, so five words in common share one. An inverted index of the templates'
fingerprints picks candidates and the place where the template would begin. Aligning the two
word sequences in a band around that place tells how much of the template is there, and where.

Notices of different licenses often differ in a name or a number only. Templates mark these words with
asterisks, and a document must hold each marked phrase word for word.
"""

from __future__ import annotations

import pickle
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import read_documents, to_tasks

RUN_WORDS, WINDOW = 3, 3
#: An alignment strays at most this many words from the candidate's place.
BAND = 8
#: Least share of a template's words that a document must match, in order.
LEAST_COVERAGE = 0.8
FOUND = "doc_id long, license string, coverage double, begin long, end long"
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def license_templates() -> list[tuple[str, str]]:
    """(license, text) of the notices and licenses in ``license_texts.txt``, with phrases marked by asterisks."""
    parts = Path(__file__).with_name("license_texts.txt").read_text("utf-8").split("== ")[1:]
    return [tuple(x.strip() for x in part.split("\n", 1)) for part in parts]


def _words(texts: pa.Array):
    data, offsets = arrays.text_bytes(texts)
    lower = arrays.LOWER[data]
    starts, ends, before = arrays.word_bounds(lower, offsets, arrays.LETTER)
    return data, offsets, starts, ends, before, arrays.span_hashes(lower, starts, ends)


def _fingerprints(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of word runs, and the first word of each."""
    left = np.repeat(before[1:], np.diff(before)) - np.arange(len(words))
    padded = np.append(words, np.zeros(RUN_WORDS, np.uint64))
    runs = np.zeros(len(words), np.uint64)
    for k in range(RUN_WORDS):
        runs = arrays.mix(runs + padded[k:k + len(words)])
    runs[left < RUN_WORDS] = _NEVER
    chosen = np.zeros(len(runs), bool)
    edge = np.append(runs, np.full(WINDOW, _NEVER))
    for first in range(1 - WINDOW, 1):  # the window may reach over the end of a text, which is never smaller
        least = np.full(len(runs), _NEVER)
        for k in range(first, first + WINDOW):
            least = np.minimum(least, edge[np.arange(len(runs)) + k])
        chosen |= runs == least
    at = np.flatnonzero(chosen & (runs != _NEVER))
    return runs[at], at


def align(template: tuple, words: tuple, place: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence within a band: (words matched, first and last matched word).

    Template word i may match ``words[place + i - band]`` to ``words[place + i + band]``. Of equal
    matches the shortest span in ``words`` is taken.
    """
    none = (0, 0, -1, -1)  # matched, minus the span, first, last
    above = [none] * (2 * band + 2)
    for i, word in enumerate(template):
        row = [none] * (2 * band + 2)
        for k in range(2 * band + 1):
            j = place + i + k - band
            best = max(above[k + 1], row[k - 1] if k else none)
            if 0 <= j < len(words) and words[j] == word:
                n, _, first, _ = above[k]
                first = j if first < 0 else first
                best = max(best, (n + 1, first - j, first, j))
            row[k] = best
        above = row
    n, _, first, last = max(above)
    return n, first, last


def _holds(words: list, phrase: tuple) -> bool:
    """Whether ``phrase`` stands in ``words`` without a gap."""
    return any(tuple(words[k:k + len(phrase)]) == phrase for k, word in enumerate(words) if word == phrase[0])


class LicenseIndex:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]):
        _, _, _, _, before, words = _words(pa.array([text.replace("*", "") for _, text in templates], pa.string()))
        marked = [text.split("*")[1::2] for _, text in templates]
        _, _, _, _, at, phrases = _words(pa.array([phrase for each in marked for phrase in each], pa.string()))
        phrases = iter([tuple(phrases[a:b].tolist()) for a, b in zip(at, at[1:])])
        self.phrases = [[next(phrases) for _ in each] for each in marked]
        self.names = [name for name, _ in templates]
        self.words = [tuple(words[a:b].tolist()) for a, b in zip(before, before[1:])]
        hashes, at = _fingerprints(words, before)
        order = np.argsort(hashes, kind="stable")
        self.hashes, at = hashes[order], at[order]
        self.template = np.searchsorted(before, at, "right") - 1
        self.place = at - before[self.template]

    def search(self, texts: pa.Array) -> list[tuple]:
        """(row, license, coverage, begin, end) of every license found, in code points."""
        data, offsets, starts, ends, before, words = _words(texts)
        hashes, at = _fingerprints(words, before)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        hits = np.flatnonzero(high > low)
        entry = np.concatenate([np.arange(a, b) for a, b in zip(low[hits], high[hits])] or [np.zeros(0, np.int64)])
        at = np.repeat(at[hits], (high - low)[hits])
        row = np.searchsorted(before, at, "right") - 1
        # Hits of one template in neighbouring places within the band need one alignment.
        places = np.unique(np.stack([row, self.template[entry], (at - self.place[entry] - before[row]) // (BAND // 2)]), axis=1)
        aligned = lru_cache(10_000)(align)  # notices are often copied with the text around them
        found: dict[int, list] = {}
        for r, t, place in places.T.tolist():
            start = max(0, place * (BAND // 2) - BAND)
            end = place * (BAND // 2) + len(self.words[t]) + 2 * BAND
            here = words[before[r] + start:min(before[r + 1], before[r] + end)]
            n, first, last = aligned(self.words[t], tuple(here.tolist()), place * (BAND // 2) - start, BAND)
            if n >= LEAST_COVERAGE * len(self.words[t]) and all(
                    _holds(here[first:last + 1].tolist(), phrase) for phrase in self.phrases[t]):
                found.setdefault(r, []).append((n / len(self.words[t]), n, self.names[t], start + first, start + last))
        out = []
        for r, each in found.items():
            kept: list[tuple] = []
            # Of overlapping finds the longest stays, unless a shorter one matches it better.
            for coverage, _, name, first, last in sorted(each, key=lambda x: (-round(x[1] * x[0] ** 9, 6), x[2], x[3])):
                if all(last < a or first > b for _, _, a, b in kept):
                    kept.append((name, coverage, first, last))
            chars = lambda b: len(data[offsets[r]:b].tobytes().decode("utf-8"))
            out += [(r, name, coverage, chars(starts[before[r] + first]), chars(ends[before[r] + last]))
                    for name, coverage, first, last in sorted(kept, key=lambda x: x[2])]
        return out


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licenses named or quoted in documents: one row for each place.

    ``templates`` are pairs of license and text, by default common notices and licenses; phrases between
    asterisks must match exactly. Returns
    doc_id, license, coverage (matched share of the template's words) and begin and end of the
    matched span in code points. Words are runs of letters and digits, lower-cased over A-Z. Of
    overlapping finds the best is returned. Null, empty and clean texts give no row; repeated
    rows give equal rows. Other columns are ignored.
    """
    sent = to_tasks(docs.sparkSession, LicenseIndex(license_templates() if templates is None else templates))

    def run(batches):
        index = pickle.loads(sent.value)
        kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        for batch in arrays.chunks(batches):
            found = index.search(batch.column("text"))
            ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array([f[k] for f in found], kinds[k]) for k in range(1, 5)]],
                [c.split()[0] for c in FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FOUND)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses found in all documents."""
    return find_licenses(read_documents(spark, tables_dir))
