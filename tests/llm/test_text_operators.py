"""Document operators against brute force, and on odd rows. All texts are made up for the tests."""

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adoptlens.llm import (arrays, decontamination, licenses, mixing, near_copies, quality, repeated_sentences,
                           repeated_strings, repeats, sketches, tables, toxicity)

ROWS = "doc_id long, text string, lang string, source string, n_chars int, place string, size string, best string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(400)]


def _text(n):
    return " ".join(RNG.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, null, empty, blank, short and long texts, and clashing extra columns."""
    texts = [None, "", " \n\t", "a", "é ü", _text(40), _text(6000), "x" * 3000]
    rows = [(i, t, "en", "s", None if t is None else len(t), "p", None, "b") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[5], None, None, 1, None, None, None), (6, "other text", "de", None, 1, None, "z", None)]
    return spark.createDataFrame(rows, ROWS)


def _none(spark, columns):
    return spark.createDataFrame([], columns)


ONE_ROW_EACH = {
    "quality": lambda s, d: quality.judge_quality(d, d.select("doc_id")),
    "untrained quality": lambda s, d: quality.judge_quality(d, _none(s, "doc_id long")),
    "sentences": lambda s, d: repeated_sentences.drop_repeated_sentences(d),
    "strings": lambda s, d: repeated_strings.cut_repeated_strings(d),
    "near copies": lambda s, d: near_copies.near_copy_groups(d),
    "mix": lambda s, d: mixing.mix_sources(d),
    "fingerprints": lambda s, d: sketches.compare_with_edits(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, _none(s, "doc_id long, toxic int")),
    "leaks": lambda s, d: decontamination.drop_leaks(d, _none(s, "item_id long, text string")),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_odd_rows_give_one_row_each(spark, odd, name):
    if name != "fingerprints":
        assert ONE_ROW_EACH[name](spark, odd.limit(0)).count() == 0
    assert ONE_ROW_EACH[name](spark, odd).count() == odd.count()


GNU_NOTICE = ("This library is free software; you can redistribute it and/or modify it under the terms of the {} as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
NOTICES = {
    GNU_NOTICE.format("GNU General Public License", "2"): "GPL-2.0-or-later",
    GNU_NOTICE.format("GNU General Public License", "3"): "GPL-3.0-or-later",
    GNU_NOTICE.format("GNU Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
    GNU_NOTICE.format("GNU Lesser General Public License", "3"): "LGPL-3.0-or-later",
    GNU_NOTICE.format("GNU Affero General Public License", "3"): "AGPL-3.0-or-later",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Boost Software License": "BSL-1.0", "Licensed under the Eclipse Public License 2.0": "EPL-2.0",
    "Licensed under the EUPL, Version 1.2": "EUPL-1.2", "Licensed under the Apache License, Version 1.1": None,
    "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Licensed under CC BY 3.0": None,
    "Licensed under the Quiet License": None, "licensed under the mit license": "MIT",
}


def test_notices_that_differ_in_a_name_or_number(spark):
    docs = [(k, f"Some words before. {text} And some after.") for k, text in enumerate(NOTICES)]
    found = {r.doc_id: r.license for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found.get(k) for k in range(len(docs))] == list(NOTICES.values())


def test_licenses_with_span_and_coverage(spark):
    docs = spark.createDataFrame([(1, "é. Released under the MIT License."), (2, "under the License"), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in licenses.find_licenses(docs).collect()] == [(1, "MIT", 1.0, 3, 33)]


def test_short_answers_are_found(spark):
    question = _text(12)
    docs = [(1, _text(80) + " " + question + " avalon " + _text(80)), (2, _text(80) + " " + question + " " + _text(80)),
            (3, _text(70) + " red kite over oslo " + _text(70)), (4, "red " + _text(20) + " kite over " + _text(20) + " oslo")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, question, "Avalon"), (8, _text(12), "new york")], "item_id long, question string, answer string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 7)]
    single = spark.createDataFrame([(9, "Red kite over Oslo")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, single).collect()] == [(3, 9)]


def test_any_fifty_repeated_words_hold_a_common_run():
    for gap in (0, 20):
        words = lambda n: [RNG.choice(WORDS) + "." * (gap > 0 and RNG.randrange(gap) == 0) for _ in range(n)]
        for _ in range(300):
            copied = words(50)
            texts = [" ".join(words(RNG.randint(1, 60)) + copied + words(RNG.randint(1, 60))) for _ in range(2)]
            hashes, row, _ = repeated_sentences._hashes(pa.record_batch([pa.array(texts)], ["text"]))
            assert np.isin(hashes[row == 0], hashes[row == 1]).any()


def test_repeats_are_cut_in_text_without_spaces(spark):
    # Random characters, made up for the test.
    signs = lambda n: "".join(chr(RNG.randrange(0x4E00, 0x9000)) for _ in range(n))
    copied, ends = signs(20) + "。" + signs(60), [signs(30) for _ in range(4)]
    docs = spark.createDataFrame([(1, ends[0] + copied + ends[1]), (2, ends[2] + copied + ends[3])], "doc_id long, text string")
    first, second = [r.text for r in repeated_sentences.drop_repeated_sentences(docs).orderBy("doc_id").collect()]
    assert first == ends[0] + copied + ends[1]
    assert second.startswith(ends[2]) and second.endswith(ends[3]) and len(second) < 60 + len(copied) / 2


def test_leaks_need_question_and_answer(spark):
    items = [(k, _text(30)) for k in range(40)]
    half = " ".join(items[3][1].split()[:15])
    docs = [(1, _text(200) + " " + items[7][1] + " " + _text(90)), (2, _text(300)), (3, half + " " + _text(50)), (4, items[0][1].upper())]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (4, 0)}


def _brute_force_odds(texts):
    """p(word, context) of a Kneser-Ney model in which an n-gram that occurs once is discounted in full."""
    runs = [("<", "<", *t.split(), ">") for t in texts]
    counts = [Counter(r[i:i + 3] for r in runs for i in range(len(r) - 2))]
    counts = [Counter(g[1:] for g in counts[0]), *counts]
    counts = [Counter(g[1:] for g in counts[0]), *counts]

    def left(grams, n):
        c1, c2, c3, c4 = (max(1, sum(x == k for x in grams.values())) for k in (1, 2, 3, 4))
        y = c1 / (c1 + 2 * c2)
        return n - [0, 1, min(2, max(0.1, 2 - 3 * y * c3 / c2)), min(3, max(0.1, 3 - 4 * y * c4 / c3))][min(n, 3)]

    tables = [{g: left(grams, n) for g, n in grams.items()} for grams in counts]
    totals = [Counter() for _ in counts]
    kept = [Counter() for _ in counts]
    for k, grams in enumerate(counts):
        for g, n in grams.items():
            totals[k][g[:-1]] += n
            kept[k][g[:-1]] += tables[k][g]

    def odds(word, context):
        k = len(context)
        lower = odds(word, context[1:]) if k else 1 / (len(counts[0]) + 1)
        total = totals[k][context]
        return (tables[k].get((*context, word), 0) + (total - kept[k][context]) * lower) / total if total else lower

    return odds, [g[0] for g in counts[0]]


def test_perplexity_is_that_of_a_word_model(spark):
    texts = [" ".join(RNG.choices(WORDS[:12], range(1, 13), k=RNG.randint(1, 60))) for _ in range(60)]
    odds, known = _brute_force_odds(texts[:40])
    for context in ((), (WORDS[3],), (WORDS[11], WORDS[10]), ("<", "<")):
        assert np.isclose(sum(odds(w, context) for w in [*known, "unknown"]), 1)
    texts += ["unknown words " + texts[0], WORDS[11]]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    for r in quality.judge_quality(docs, docs.where("doc_id < 40").select("doc_id")).collect():
        run = ("<", "<", *texts[r.doc_id].split(), ">")
        assert np.isclose(np.log(r.perplexity), -np.mean([np.log(odds(run[i], run[i - 2:i])) for i in range(2, len(run))]))


def test_seats_go_to_the_highest_quotients():
    weights = np.array([53.0, 24, 23, 0])
    seats = np.zeros(4, int)
    for _ in range(57):
        seats[np.argmax(weights / (2 * seats + 1))] += 1
    assert mixing.apportion(weights, 57).tolist() == seats.tolist()


def _cut(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    for t in data:
        keep = np.ones(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                keep[p:p + length] = False
        yield hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[keep])).hexdigest()


def test_repeated_strings_are_cut_exactly(spark):
    base = [_text(RNG.randint(1, 250)) for _ in range(20)]
    texts = [*base, None, "", "a" * 900, "ab" * 500, "a" * 399]
    for size in (380, 399, 400, 401, 450, 900) * 6:
        a, b = RNG.choice(base), RNG.choice(base)
        start = RNG.randrange(len(a))
        texts.append(b[:RNG.randrange(len(b))] + a[start:start + size] + RNG.choice(WORDS))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: hashlib.sha256(bytes(r.kept)).hexdigest() for r in repeated_strings.cut_repeated_strings(docs).collect()}
    assert got == dict(enumerate(_cut(texts, repeated_strings.LENGTH)))


def test_words_are_hashed_in_little_room():
    """Workers keep the memory they once took, so it has to stay a small multiple of the text."""
    rng = np.random.default_rng(5)
    data = np.where(rng.random(3 << 20) < 0.1, 32, rng.integers(97, 123, 3 << 20)).astype(np.uint8)
    data[1 << 20:2 << 20] = 120  # one word longer than what is hashed at once
    starts, ends, _ = arrays.word_bounds(data, np.array([0, len(data)]))
    arrays._powers.clear()
    tracemalloc.start()
    found = arrays.span_hashes(data, starts, ends)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20 * len(data)
    for k in (*range(0, len(starts), 5000), int(np.argmax(ends - starts))):
        word = data[starts[k]:ends[k]]
        assert found[k] == arrays.span_hashes(word, np.array([0]), np.array([len(word)]))[0]
    turned = arrays.span_hashes(data, starts[::-1], ends[::-1])
    assert (turned[::-1] == found).all()


def test_repeats_are_sought_in_few_texts_at_a_time(spark):
    def hashes(batch):
        assert batch.num_rows <= 30
        first = np.array([int(t[:4]) for t in batch.column("text").to_pylist()], np.uint64)
        return arrays.mix(first), np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)

    docs = spark.range(0, 400, numPartitions=2).selectExpr("id as doc_id", "rpad(lpad(id % 390, 4, '0'), 10000, 'x') as text")
    found = repeats.repeated_places(docs, hashes, 400).collect()
    assert sorted(r.doc_id for r in found) == [*range(10), *range(390, 400)]


def test_near_copy_groups_are_those_of_all_pairs(spark):
    base, texts = [RNG.choice(WORDS) for _ in range(90)], []
    for _ in range(120):
        words = list(base)
        for _ in range(RNG.randint(0, 4)):
            words[RNG.randrange(len(words))] = f"x{RNG.randrange(9999)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[j:j + 4]) for j in range(len(w) - 3)} for w in (re.findall(r"\S+", t) for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                least, most = sorted((group[a], group[b]))
                group = [least if g == most else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs, 4).collect()} == dict(enumerate(group))


def test_copies_group_beside_a_row_without_id(spark):
    text = _text(90)
    docs = spark.createDataFrame([(None, text), (4, text), (2, text), (3, text + " more"), (5, _text(90))], "doc_id long, text string")
    groups = near_copies.near_copy_groups(docs, 4).collect()
    assert {r.doc_id: (r.component_id, r.kept) for r in groups} == {
        None: (2, False), 4: (2, False), 2: (2, True), 3: (2, False), 5: (5, True)}


def test_pruned_search_finds_what_a_full_search_finds():
    rng = np.random.default_rng(2)
    # Word k is about as frequent as 1 / k, so a few common words have long postings.
    text = lambda n: " ".join(f"w{int(k)}" for k in np.minimum(rng.zipf(1.3, n), 3000))
    items = [text(rng.integers(5, 60)) for _ in range(400)]
    index = decontamination.ItemIndex(np.arange(400), pa.array(items), pa.array([""] * 400))
    passages = [text(100) for _ in range(60)] + [" ".join([text(30), x, text(30)]) for x in items[::7]] + items[:20]
    words, before = decontamination._words(pa.array(passages))
    at = np.searchsorted(index.terms, words)
    known = np.take(index.terms, at, mode="clip") == words
    pairs = np.unique(np.stack([np.repeat(np.arange(len(passages)), np.diff(before))[known], at[known]]), axis=1)
    scores = np.zeros((len(passages), 400))
    weights = np.zeros((len(index.terms), 400))
    weights.reshape(-1)[index.pair] = index.weight
    for passage, term in pairs.T:
        scores[passage] += weights[term]
    found = {(p, i): s for p, i, s in zip(*index.retrieve(*pairs, len(passages)))}
    assert set(found) == set(zip(*np.nonzero(scores >= decontamination.LEAST_SCORE)))
    assert all(np.isclose(s, scores[key]) for key, s in found.items())
    assert len(found) > 70


def test_hashes_are_found_where_a_search_finds_them():
    made = np.random.default_rng(3).integers(0, 1 << 64, 4000, dtype=np.uint64)
    for keys in (np.sort(made[:3000]), made[:1], made[:0]):
        assert (quality._finder(keys)(made) == np.searchsorted(keys, made)).all()


def test_shuffles_of_stored_tables_are_freed_at_once(spark):
    """Disk has to hold the shuffles of one turn only."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: sum(f.getName().endswith(".data") and f.getName().startswith("shuffle_") for f in
                       map(blocks.getAllFiles().apply, range(blocks.getAllFiles().size())))
    tables.free_shuffles(spark)
    time.sleep(1)
    before = held()
    out = tables.written_in_turns(spark, (spark.range(k, k + 100).repartition("id") for k in (0, 100)), "numbers")
    for _ in range(50):
        if held() <= before:
            break
        time.sleep(0.1)
    assert held() <= before
    assert sorted(r.id for r in out.collect()) == list(range(200))


def test_what_is_gathered_for_scoring_takes_no_shuffle(spark, monkeypatch):
    """Its shuffle files would stay on disk while texts are scored."""
    docs = spark.createDataFrame([(i, "en", _text(30)) for i in range(20)], "doc_id long, lang string, text string")
    plans, gather = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: plans.append(df._jdf.queryExecution().toString()) or gather(df))
    assert quality.judge_quality(docs, docs.select("doc_id")).count() == 20
    assert plans and not any(re.search("Exchange|TakeOrdered", plan) for plan in plans)


def test_frequent_ngrams_are_those_of_the_highest_weights(spark, monkeypatch):
    keys = np.random.default_rng(4).integers(0, 1 << 64, 1000, dtype=np.uint64)
    rows = [(int(k), n % 7) for n, k in enumerate(keys.view(np.int64))]
    model = spark.createDataFrame(rows, "key long, weight long")
    ranked = [k for k, _ in sorted(rows, key=lambda r: (r[1], r[0] % (1 << 64)), reverse=True)]
    for most in (200, 5000):
        monkeypatch.setattr(quality, "FREQUENT", most)
        found = {r.key for r in quality._most_frequent(model).collect()}
        assert found in (set(ranked[:most]), set(ranked[:most + 1]))
    assert quality._most_frequent(model.where("weight > 9")).count() == 0
