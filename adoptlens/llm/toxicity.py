"""Toxic passages by maximum-scoring segment search over word log-odds.

Word scores are log-odds between toxic and other labelled documents, smoothed with a Dirichlet
prior taken from both together. Words without a significant excess cost a small constant, so
that a random text scores below zero. One linear scan finds every maximal segment. Scores of
the best segments follow an extreme-value law whose location grows with the logarithm of the
length; the score less that location, joined with a fit on the labelled documents, gives the
probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import read_documents, written

#: The fit uses up to this many labelled documents, chosen by a hash of doc_id.
SAMPLE_DOCS = 20_000
#: The prior weighs as much as this many documents of each kind.
PRIOR_DOCS = 10.0
#: A toxic word has at least these log-odds and this likelihood ratio (chi-squared, 1 degree).
LEAST_ODDS, LEAST_RATIO = 1.0, 16.0
#: What every other word costs.
DRIFT = 0.05


def _words(batch: pa.RecordBatch):
    data, offsets = arrays.text_bytes(batch.column("text"))
    data = arrays.LOWER[data]
    starts, ends, before = arrays.word_bounds(data, offsets, arrays.LETTER)
    return arrays.span_hashes(data, starts, ends), before


def lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-odds of the words that occur in significantly more toxic documents.

    ``labelled(text, toxic)`` is a bounded sample, which bounds the words gathered. Documents
    are counted, not occurrences, so that one long text cannot make a word toxic.
    """

    def run(batches):
        for batch in arrays.chunks(batches):
            words, before = _words(batch)
            words, doc = arrays.distinct(words, np.repeat(np.arange(batch.num_rows), np.diff(before)))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[doc]
            for label in (0, 1):
                word, n = np.unique(words[toxic == label], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(n * (label == 0)), pa.array(n * (label == 1))], ["word", "n0", "n1"])

    n0, n1 = labelled.agg(*[F.count(F.when(F.col("toxic") == k, 1)) for k in (0, 1)]).first()
    if not n0 or not n1:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = labelled.mapInArrow(run, "word long, n0 long, n1 long").groupBy("word").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    share = (F.col("n0") + F.col("n1")) / (n0 + n1)
    odds = lambda y, n: F.log(y + PRIOR_DOCS * share) - F.log(n + PRIOR_DOCS * (1 - share) - y + 0.5)
    part = lambda y, expected: F.when(y > 0, y * F.log(y / expected)).otherwise(0)
    ratio = 2 * sum(part(y, n * share) + part(n - y, n * (1 - share))
                    for y, n in ((F.col("n0"), F.lit(n0)), (F.col("n1"), F.lit(n1))))
    found = counts.select("word", (odds(F.col("n1"), n1) - odds(F.col("n0"), n0)).alias("odds"), ratio.alias("ratio")).where(
        f"odds >= {LEAST_ODDS} and ratio >= {LEAST_RATIO}").select("word", "odds").collect()
    words = np.array([r.word for r in found], np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([r.odds for r in found], float)[order]


def segments(places: np.ndarray, scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, last word) of one document.

    ``places`` are the positions of scoring words; every other word scores ``-DRIFT``. Words
    between two scoring ones are taken as one step, so the scan is linear in scoring words.
    """
    stack: list[list] = []  # sum before the segment, sum after it, first word, last word
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= DRIFT * (place - last - 1)
        new = [total, total + score, place, place]
        total, last = total + score, place
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][0] >= new[0]:
                k -= 1
            if k < 0 or stack[k][1] >= new[1]:
                break
            new[0], new[2] = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append(new)
    return [(after - before, first, final) for before, after, first, final in stack]


def _scored(docs: DataFrame, words: np.ndarray, odds: np.ndarray, kept: str) -> DataFrame:
    """The best segment of each document, less the logarithm of its length, and all segments."""
    names = [c.split()[0] for c in kept.split(", ")]

    def run(batches):
        for batch in arrays.chunks(batches):
            hashes, before = _words(batch)
            at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
            hits = np.flatnonzero(words[at] == hashes) if len(words) else np.zeros(0, np.int64)
            cut = np.searchsorted(hits, before)
            found = [segments(hits[a:b] - start, odds[at[hits[a:b]]]) if b > a else []
                     for a, b, start in zip(cut, cut[1:], before)]
            best = np.array([max((s for s, _, _ in f), default=0.0) for f in found])
            length = np.log(np.maximum(1, np.diff(before)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(best), pa.array(length),
                 pa.array([[dict(zip(("score", "first_word", "last_word"), s)) for s in f] for f in found],
                          pa.list_(pa.struct([("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])))],
                [*names, "best", "length", "passages"])

    return docs.mapInArrow(run, f"{kept}, best double, length double, "
                                "passages array<struct<score: double, first_word: long, last_word: long>>")


def calibrate(best: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights (constant, score beyond the extreme-value location, no segment) of a logistic fit."""
    x, y = _features(best, length), toxic.astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def _features(best: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(best)), np.where(best > 0, best - length, 0) / 10, best <= 0], axis=1)


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Score every document's toxicity from its whole text.

    ``labelled(doc_id, toxic)`` names the documents to learn from; null ids and labels are left
    out, and an id labelled twice counts as toxic if one label says so. Of these, the
    ``sample_docs`` first by a hash of doc_id are used. Returns doc_id, score (0 to 1),
    predicted (score of 0.5 or more) and passages, the toxic segments as score and first and
    last word. A null or empty text gets the score of a text without toxic passages. Without
    labels of both kinds nothing is toxic. Repeated rows get equal results.
    """
    sample = written(labelled.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("long")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs), "sample")
    texts = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").dropDuplicates(), "labelled")
    words, odds = lexicon(texts)
    weights = np.array([-10.0, 0, 0])
    if len(words):
        fit = _scored(texts, words, odds, "toxic long").select("toxic", "best", "length").toPandas()
        weights = calibrate(fit.best.to_numpy(), fit.length.to_numpy(), fit.toxic.to_numpy())
    constant, beyond, none = map(float, weights)
    line: Column = F.lit(constant) + F.when(F.col("best") > 0, (F.col("best") - F.col("length")) / 10 * beyond).otherwise(none)
    return _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), words, odds, "doc_id long").withColumn(
        "score", 1 / (1 + F.exp(-line))).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels were never used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score_toxicity(read_documents(spark, tables_dir), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
