"""Text quality by the perplexity of a Kneser-Ney language model.

An interpolated Kneser-Ney model of words, of order three, is trained on all trusted documents.
Its n-grams lie in a table dealt over the cluster, which grows with the text. The log
probability of a text is a sum of one value for each of its n-grams in that table, so every
document's n-grams are counted first and then joined with it. A document is poor if its
perplexity lies far above what is usual among the trusted documents of its language.

An n-gram that occurs once is discounted in full. It has no count left without its own
document, so trusted documents are judged like all others.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm import arrays
from adoptlens.llm.tables import free_shuffles, join_keys, read_documents, release, to_tasks, written, written_in_turns

#: A document is poor beyond the language's median by this many times its interquartile range.
FENCE = 2.0
#: The median counts as this many words of every document, so that short texts vary less.
PRIOR_WORDS = 20
#: The quantiles of all languages count as this many trusted documents of each language.
PRIOR_DOCS = 100
#: N-grams whose values every task holds, the most frequent ones: no key is left to weigh on one task.
FREQUENT = 1 << 19
#: Size of the filter that keeps most n-grams unknown to the model from being sent, in words of 64 bits.
FILTER_WORDS = 1 << 21
#: The model is learned, and texts are scored, in this many turns, as the n-grams of all texts take more room than the texts.
LEARNING_TURNS, SCORING_TURNS = 2, 3
_BEGIN, _END = np.uint64(1), np.uint64(2)
#: The pair of begins, which stands for the number of texts.
_START = _BEGIN << np.uint64(32) | _BEGIN


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of 32 bits, two begins before and an end after each text, their rows, words by row."""
    data, offsets = arrays.text_bytes(batch.column("text"))
    data = arrays.LOWER[data]
    starts, ends, before = arrays.word_or_sign_bounds(data, offsets)
    n = np.diff(before)
    sizes = np.where(n > 0, n + 3, 0)
    at = arrays.fill(sizes)
    words = np.full(at[-1], _BEGIN, np.uint64)
    row = np.repeat(np.arange(len(n)), n)
    words[np.arange(len(starts)) - before[row] + at[row] + 2] = arrays.span_hashes(data, starts, ends) >> np.uint64(32)
    words[at[1:][n > 0] - 1] = _END
    return words, np.repeat(np.arange(len(n)), sizes), n


def _key(*words: np.ndarray) -> np.ndarray:
    key = np.uint64(len(words))
    for word in words:
        key = arrays.mix(word + key)
    return key


def _finder(keys: np.ndarray):
    """As ``np.searchsorted(keys, sought)``, but faster: sorted hashes are looked up by their first 19 bits."""
    first = lambda x: (x >> np.uint64(45)).astype(np.int64)
    sizes = np.bincount(first(keys), minlength=1 << 19)
    begins, most, keys = arrays.fill(sizes), sizes.max(), np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))

    def find(sought: np.ndarray) -> np.ndarray:
        place = begins[first(sought)]
        for _ in range(most):
            place += keys[place] < sought
        return place
    return find


def _runs(turn: int):
    """Runs (a, b, c) of three words with their number, ``bc`` in one column; and the number of texts.

    Each turn gives the runs of its own share of the pairs ``bc``; the number of texts has a pair too.
    """
    mine = lambda bc: arrays.mix(bc) % np.uint64(LEARNING_TURNS) == turn

    def run(batches):
        for batch in arrays.chunks(batches):
            words, row, n = _sequences(batch)
            at = np.flatnonzero(row[2:] == row[:-2])
            bc = words[at + 1] << np.uint64(32) | words[at + 2]
            here = mine(bc)
            at, bc = at[here], bc[here]
            _, first, times = np.unique(_key(words[at], bc), return_index=True, return_counts=True)
            bc, a, times = np.append(bc[first], _START), np.append(words[at[first]], np.uint64(0)), np.append(times, np.count_nonzero(n))
            here = mine(bc)
            yield pa.RecordBatch.from_arrays([pa.array(x[here].astype(np.int64)) for x in (bc, a, times)], ["bc", "a", "n"])
    return run


def _tallied(batches):
    """Tally runs sorted by ``bc`` and ``a``: rows (a, b, c, n, m) for runs, pairs and words.

    A run seen more than once gives (a, b, c, its number, null). A pair seen more than once gives (null,
    b, c, the words seen before it, its number). Each word gives, in parts, (null, word, null, the words
    seen before it, the runs it is the middle of). What is seen once needs no row of its own.
    """
    u = np.uint64
    held = [np.zeros(0, np.int64)] * 3
    pair = np.zeros((3, 1), np.int64)  # the last pair: itself, the words before it, its number
    words, size = [], 0

    def rows(*columns):
        kinds = [np.zeros(0, np.int64) if c is None else c for c in columns]
        length = max(map(len, kinds))
        return pa.RecordBatch.from_arrays([pa.nulls(length, pa.int64()) if c is None else pa.array(c.astype(np.int64)) for c in columns],
                                          ["a", "b", "c", "n", "m"])

    def by_word():
        bc, before = map(np.concatenate, zip(*words))
        bc, before = bc[bc.view(u) != _START], before[bc.view(u) != _START]
        b, c = bc.view(u) >> u(32), bc.view(u) & u(0xFFFFFFFF)
        word, place = np.unique(np.concatenate([b, c]), return_inverse=True)
        return rows(None, word, None, np.bincount(place[len(b):], minlength=len(word)), np.bincount(place[:len(b)], before, len(word)))

    def tally(last):
        """Split what is held into whole runs and pairs; the last of each waits for more, unless it is the end."""
        nonlocal held, pair, size
        bc, a, n = held
        new = np.flatnonzero(np.append(True, (bc[1:] != bc[:-1]) | (a[1:] != a[:-1])))
        bc, a, n = bc[new], a[new], np.add.reduceat(n, new)
        keep = len(bc) if last else len(bc) - 1
        held = [bc[keep:], a[keep:], n[keep:]]
        bc, a, n = bc[:keep], a[:keep], n[:keep]
        often = (n > 1) & (bc.view(u) != _START)
        yield rows(a[often], bc[often].view(u) >> u(32), bc[often].view(u) & u(0xFFFFFFFF), n[often], None)
        bc, before, n = (np.append(p, x) for p, x in zip(pair, (bc, np.ones(len(bc), np.int64), n)))
        new = np.flatnonzero(np.append(True, bc[1:] != bc[:-1]))
        bc, before, n = bc[new], np.add.reduceat(before, new), np.add.reduceat(n, new)
        keep = len(bc) if last else len(bc) - 1
        pair = np.array([bc[keep:], before[keep:], n[keep:]])
        real = n[:keep] > 0
        bc, before, n = bc[:keep][real], before[:keep][real], n[:keep][real]
        often = n > 1
        yield rows(None, bc[often].view(u) >> u(32), bc[often].view(u) & u(0xFFFFFFFF), before[often], n[often])
        words.append((bc, before))
        size += len(bc)
        if last or size > 1 << 20:
            yield by_word()
            words.clear()
            size = 0

    for batch in batches:
        held = [np.append(h, batch.column(k).to_numpy()) for k, h in enumerate(held)]
        if len(held[0]):
            yield from tally(False)
    if len(held[0]):
        yield from tally(True)


def _discounts(found: dict[int, int]) -> tuple[float, float]:
    """What is taken off counts of two, and of three and more, from how many n-grams have each count."""
    once, twice, thrice, four = (max(1, found.get(k, 0)) for k in (1, 2, 3, 4))
    y = once / (once + 2 * twice)
    return tuple(min(max(x, 0.1), k) for k, x in ((2, 2 - 3 * y * thrice / twice), (3, 3 - 4 * y * four / thrice)))


def _left(grams: DataFrame, singles: int) -> DataFrame:
    """Add ``left``, the discounted count ``n``; ``singles`` more n-grams have a count of one."""
    found = {r.n: r["count"] for r in grams.where("n <= 4").groupBy("n").count().collect()}
    two, three = _discounts(found | {1: found.get(1, 0) + singles})
    return grams.withColumn("left", F.expr(f"CASE n WHEN 1 THEN 0D WHEN 2 THEN 2 - {two!r}D ELSE n - {three!r}D END"))


def kneser_ney(docs: DataFrame) -> tuple[DataFrame, float] | None:
    """Learn from ``docs(text)``: values of n-grams (key, value, weight), and the log probability of an unknown word.

    The log probability of a text is that of as many unknown words, plus the values of all its
    runs of one, two and three words. Shorter runs count in how many longer ones they occur.
    A value says how much likelier a run makes its last word, and, as a context, what share it
    leaves to shorter ones. Runs of value 0 are left out; all that occur once are among them. Without
    words there is no model.

    Runs are dealt by their last two words, so one shuffle serves the counts of all three lengths.
    """
    counts = written_in_turns(docs.sparkSession, (
        docs.select("text").mapInArrow(_runs(turn), "bc long, a long, n long").repartition("bc")
        .sortWithinPartitions("bc", "a").mapInArrow(_tallied, "a long, b long, c long, n long, m long")
        for turn in range(LEARNING_TURNS)), "word_counts")
    words = written(counts.where("c is null").groupBy("b").agg(F.sum("n").alias("n"), F.sum("m").alias("middle")), "words")
    free_shuffles(docs.sparkSession)
    total, middle, known = words.agg(F.sum("n"), F.sum("middle"), F.count(F.when(F.col("n") > 0, 1))).first()
    if not total:
        return None
    threes = counts.where("a is not null")
    pairs = counts.where("a is null and c is not null")
    threes = _left(threes, middle - threes.count())
    twos = pairs.where(f"b <> {_BEGIN} or c <> {_BEGIN}")
    twos = _left(twos, total - twos.count())

    ones = _left(words.where("n > 0"), 0)
    unknown = (1 - ones.agg(F.sum("left")).first()[0] / total) / (known + 1)
    ones = ones.select(F.col("b").alias("c"), (F.col("left") / total + unknown).alias("p"), F.col("n").alias("weight"))
    after_one = written(twos.where("left > 0").groupBy("b").agg(F.sum("left").alias("left")).join(words, "b").select(
        "b", "middle", (1 - F.col("left") / F.col("middle")).alias("free")), "after_one")
    # Of a word that is followed by no frequent pair, all is free.
    twos = twos.join(ones.drop("weight"), "c").join(after_one, "b", "left").select(
        "b", "c", F.col("m").alias("weight"), F.coalesce(F.col("left") / F.col("middle"), F.lit(0.0)).alias("own"), (F.coalesce("free", F.lit(1.0)) * F.col("p")).alias("rest"))
    twos = written(twos, "two_word_odds")
    after_two = threes.groupBy("a", "b").agg(F.sum("left").alias("left")).join(
        pairs.select(F.col("b").alias("a"), F.col("c").alias("b"), F.col("m").alias("total")), ["a", "b"])
    after_two = written(after_two.select("a", "b", "total", (1 - F.col("left") / F.col("total")).alias("free")), "after_two")
    free_shuffles(docs.sparkSession)

    def three(turn: int) -> DataFrame:
        here = threes.where(F.pmod(F.xxhash64("b", "c"), F.lit(LEARNING_TURNS)) == turn)
        odds = twos.where(F.pmod(F.xxhash64("b", "c"), F.lit(LEARNING_TURNS)) == turn).select("b", "c", (F.col("own") + F.col("rest")).alias("shorter"))
        return here.select("a", "b", "c", "n", "left").join(after_two.hint("shuffle_hash"), ["a", "b"]).select(
            "a", "b", "c", "n", (F.col("left") / F.col("total") / F.col("free")).alias("odds")).join(odds.hint("shuffle_hash"), ["b", "c"]).select(
            "a", "b", "c", F.log1p(F.col("odds") / F.col("shorter")).alias("value"), F.col("n").alias("weight"))

    context = lambda t, total, *names: t.select(*[F.col(x).alias(y) for x, y in names], F.log("free").alias("value"), F.col(total).alias("weight"))
    two = twos.select("b", "c", F.log1p(F.col("own") / F.col("rest")).alias("value"), "weight").union(
        context(after_two, "total", ("a", "b"), ("b", "c")))
    one = ones.select("c", F.log(F.col("p") / unknown).alias("value"), "weight").union(context(after_one, "middle", ("b", "c")))

    def keyed(table, names):
        def run(batches):
            for batch in batches:
                words = [batch.column(x).to_numpy(zero_copy_only=False).view(np.uint64) for x in names]
                yield pa.RecordBatch.from_arrays([pa.array(_key(*words).view(np.int64)), batch.column("value"), batch.column("weight")],
                                                 ["key", "value", "weight"])
        return table.where("abs(value) > 1e-9").mapInArrow(run, "key long, value double, weight long")

    def parts():
        """Runs of three words have one value each; shorter ones may have a second one, as a context."""
        yield keyed(two, "bc").union(keyed(one, "c")).groupBy("key").agg(F.sum("value").cast("float").alias("value"), F.max("weight").alias("weight"))
        for turn in range(LEARNING_TURNS):
            yield keyed(three(turn), "abc").withColumn("value", F.col("value").cast("float"))

    model = written_in_turns(docs.sparkSession, parts(), "model")
    release(counts, words, after_one, twos, after_two)
    return model, math.log(unknown)


def _most_frequent(model: DataFrame) -> DataFrame:
    """About ``FREQUENT`` n-grams, those of the highest weight; hashes decide between equal weights.

    They lie above a quantile, which takes no sorting and brings no n-grams together in one task.
    """
    n = model.count()
    rank = F.expr("weight + shiftrightunsigned(key, 11) / 9007199254740992D")
    least = model.agg(F.percentile_approx(rank, max(0.0, 1 - FREQUENT / max(n, 1)), max(10_000, 20 * n // FREQUENT))).first()[0]
    return model.where(rank >= F.lit(least))


def text_entropies(docs: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """Words and mean cost (the logarithm of the perplexity) of each distinct text, by its hash."""
    # Stored first: the shuffle files of a result that is sent to the driver may stay while texts are scored.
    filled = written(model.groupBy(F.expr(f"key & {FILTER_WORDS - 1}").alias("at")).agg(F.bit_or(F.expr(
        "shiftleft(1L, cast(shiftrightunsigned(key, 58) as int)) | shiftleft(1L, cast(shiftrightunsigned(key, 52) & 63 as int))"
    )).alias("bits")), "known_ngrams")
    bits = filled.toArrow()
    known = np.zeros(FILTER_WORDS, np.uint64)
    known[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    top = _most_frequent(model).select("key", "value").toArrow()
    keys, values = top["key"].to_numpy().view(np.uint64), top["value"].to_numpy()
    order = np.argsort(keys)
    sent = to_tasks(docs.sparkSession, (known, keys[order], values[order]))
    del bits, top, known, keys, values
    release(filled)

    def run(batches):
        known, keys, values = pickle.loads(sent.value)
        find = _finder(keys)
        for batch in arrays.chunks(batches, limit=arrays.HASHED_BYTES):
            words, row, n = _sequences(batch)
            texts = batch.column("hash").to_numpy(zero_copy_only=False)
            # One row for each text with its length and the sum of its frequent n-grams.
            sums = np.where(n > 0, (n + 1) * unknown, 0)
            rows, grams = [], []
            for size in (1, 2, 3):
                at = np.flatnonzero(row[size - 1:] == row[:len(row) - size + 1])
                if size == 1:
                    at = at[np.append(False, row[1:] == row[:-1])[at]]
                key, r = _key(*[words[at + k] for k in range(size)]), row[at]
                bits = np.uint64(1) << (key >> np.uint64(58)) | np.uint64(1) << (key >> np.uint64(52) & np.uint64(63))
                here = known[(key & np.uint64(FILTER_WORDS - 1)).astype(np.int64)] & bits == bits
                key, r = key[here], r[here]
                place = np.minimum(find(key), len(keys) - 1)
                often = keys[place] == key
                sums += np.bincount(r[often], values[place[often]], len(n))
                rows.append(r[~often])
                grams.append(key[~often])
            rows, grams = np.concatenate(rows), np.concatenate(grams)
            _, first, times = np.unique(arrays.mix(grams + rows.astype(np.uint64)), return_index=True, return_counts=True)
            # The row of a text itself has the text's hash as key, which spreads these rows; it is marked by its words.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(texts, texts[rows[first]])), pa.array(np.append(texts, grams[first].view(np.int64))),
                 pa.array(np.append(sums, times).astype(np.float32)), pa.array(np.append(n + (n > 0), np.full(len(first), -1)).astype(np.int32))],
                ["hash", "key", "amount", "words"])

    def scored(texts: DataFrame) -> DataFrame:
        found = texts.mapInArrow(run, "hash long, key long, amount float, words int")
        cost = F.when(F.col("words") >= 0, -F.col("amount")).otherwise(-F.col("amount") * F.coalesce("value", F.lit(0.0))).cast("float")
        # Keys of the model are unique, so its parts are even and small enough to look up without sorting.
        values = model.select("key", "value").hint("shuffle_hash")
        each = found.join(values, "key", "left").select("hash", "words", cost.alias("cost"))
        # Copies of a text add up in both sums alike; its length is that of one.
        words = F.greatest("words", F.lit(0))
        return each.groupBy("hash").agg(
            F.max(words).alias("words"), (F.sum("cost") / F.nullif(F.sum(words), F.lit(0))).alias("entropy"))

    texts = docs.select("text", F.xxhash64("text").alias("hash"))
    return written_in_turns(docs.sparkSession, (
        scored(texts.where(F.pmod("hash", F.lit(SCORING_TURNS)) == turn)) for turn in range(SCORING_TURNS)), "entropies")


def _judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The columns of :func:`judge_quality` and the hash of each text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", F.xxhash64("text").alias("hash"))
    trusted = trusted.where("doc_id is not null").distinct()
    learned = kneser_ney(join_keys(docs.select("doc_id", "text"), trusted, "doc_id", "left_semi"))
    if learned is None:
        return rows.select("doc_id", "lang", "hash", F.lit(None).cast("double").alias("perplexity"), F.lit(True).alias("accepted"))
    entropies = text_entropies(docs, *learned)
    scored = written(rows.join(entropies, "hash"), "scored")
    release(learned[0], entropies)

    usual = join_keys(scored, trusted, "doc_id", "left_semi").where("entropy is not null")
    quarters = F.percentile_approx("entropy", [0.25, 0.5, 0.75], 10_000).alias("q")
    q = usual.agg(quarters).first().q
    weight = F.col("n") / (F.col("n") + PRIOR_DOCS)
    langs = usual.groupBy("lang").agg(quarters, F.count("*").alias("n")).select(
        F.col("lang").alias("of"), (weight * F.col("q")[1] + (1 - weight) * q[1]).alias("median"),
        (weight * (F.col("q")[2] - F.col("q")[0]) + (1 - weight) * (q[2] - q[0])).alias("spread"))
    judged = scored.join(F.broadcast(langs), F.col("lang").eqNullSafe(F.col("of")), "left").withColumns({
        "median": F.coalesce("median", F.lit(q[1])), "spread": F.greatest(F.coalesce("spread", F.lit(q[2] - q[0])), F.lit(0.01))})
    judged = judged.withColumn("entropy", F.coalesce("entropy", "median"))
    shrunk = (F.col("entropy") * F.col("words") + F.col("median") * PRIOR_WORDS) / (F.col("words") + PRIOR_WORDS)
    return judged.select("doc_id", "lang", "hash", F.exp("entropy").alias("perplexity"),
                         (shrunk <= F.col("median") + FENCE * F.col("spread")).alias("accepted"))


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The perplexity of every document, and whether its quality is accepted.

    ``trusted(doc_id)`` names the documents to learn from; every one of them counts. Returns
    doc_id, lang, perplexity and accepted, one row per document. A null or empty text gets its
    language's median and is accepted. A null language is one of its own. Without trusted text
    perplexities are null and all documents are accepted. Repeated rows get equal results.
    """
    return _judged(docs, trusted).drop("hash")


def drop_poor_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The accepted documents, with all columns; see :func:`judge_quality`."""
    poor = _judged(docs, trusted).where("not accepted").select(F.xxhash64("hash", "lang").alias("_text")).distinct()
    named = docs.withColumn("_text", F.xxhash64(F.xxhash64("text"), "lang"))
    return join_keys(named, written(poor, "poor_texts"), "_text", "left_anti").select(*docs.columns)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents, learned from those labelled as good."""
    return judge_quality(read_documents(spark, tables_dir), trusted_documents(spark, tables_dir))
