"""The text operators that shape a corpus, against plain Python, and their stages on odd rows.

All texts are made up for the tests.
"""

import random
import re
from collections import defaultdict

import pytest
import tokenizers

import corpus_pipeline
from adoptlens.llm import mixing, sketches, token_counts, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(rng, n):
    return " ".join(" ".join(rng.choices("abcdefghijklm", k=rng.randint(4, 9))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A tables folder whose documents are odd: nulls, blanks, copies, one long text, one leaked item."""
    rng = random.Random(8)
    item = " ".join(f"item{k}" for k in range(40))
    texts = [sentences(rng, 30) for _ in range(60)]
    texts += [texts[0], texts[0], None, "", " \n", "one", sentences(rng, 20) + " " + item, sentences(rng, 4000)]
    docs = [(k, t, rng.choice(["en", "de", None]), rng.choice(["web", "books", None]), None if t is None else len(t)) for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, 1, k % 2) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_whole_pipeline(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == docs.columns
    kept = {r.doc_id for r in out.collect()}
    assert kept and 66 not in kept and not {60, 61} & kept  # the leak, and the copies of the first text
    assert len(kept) > 40


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_and_empty_tables(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "'x' as place", "cast(null as long) as size")
    odd = docs.union(docs.limit(3)).union(docs.limit(2).selectExpr("cast(null as long)", *docs.columns[1:]))
    out = stage(spark, odd, tables)
    assert out.columns == docs.columns and 0 < out.count() <= 3 * odd.count()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_mix_comes_near_its_targets(spark, tables):
    rows = mixing.source_mix(spark, tables).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id].text or ""))
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    free, left, targets = set(names), sum(sizes.values()), {}
    while free:  # shares beyond three times a source's size go to the others
        unit = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * unit > 3 * sizes[s]}
        for s in over or free:
            targets[s] = 3 * sizes[s] if over else weights[s] * unit
        left -= sum(3 * sizes[s] for s in over)
        free = free - over if over else set()
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 2000 for s in names)


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=900)) for _ in range(8)]
    rows = [(2 * k, t) for k, t in enumerate(texts)] + [(2 * k + 1, t) for k, t in enumerate(texts)]
    got = sketches.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = defaultdict(set)
    for r in got:
        prints[dict(rows)[r.doc_id]].add(r.fingerprint)
        assert r.near_next > 0.99 if r.doc_id % 2 == 0 else r.near_next < 0.3
    assert all(len(p) == 1 for p in prints.values()) and len(set.union(*prints.values())) == 8


def test_toxicity_is_learned(spark):
    rng = random.Random(3)
    mild, harsh = [f"mild{k}" for k in range(80)], [f"harsh{k}" for k in range(20)]
    rows, labels = [], []
    for k in range(400):
        words = rng.choices(mild, k=60)
        if k % 3 == 0:
            words[20:30] = rng.choices(harsh, k=10)
        rows.append((k, " ".join(words)))
        if k < 300:
            labels.append((k, int(k % 3 == 0)))
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    unseen = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored if r.doc_id >= 300]
    assert sum(unseen) >= 0.95 * len(unseen)


def test_tokens_are_counted_once_per_text(spark, tmp_path):
    # A vocabulary made up for the test; a word outside it is one token.
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel({"?": 0, "one": 1, "two": 2, "[end]": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.add_special_tokens(["[end]"])
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    texts = ["one two", "one two", None, "", " \n", "né, one[end]two!", "one " * 1025]

    def counts(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = token_counts.count_tokens(docs, f"{tmp_path}/tokenizer.json", f"{tmp_path}/cache").collect()
        return sorted(map(tuple, found), key=str)

    def plain(rows):
        sizes = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
        return sorted([(*r, r[2] > 1024) for r in sizes], key=str)

    rows = list(enumerate(texts)) + [(None, "two")]
    assert counts(rows) == plain(rows)
    assert spark.read.parquet(f"{tmp_path}/cache").count() == 6
    more = rows + [(50, "two two"), (51, "one two")]
    assert counts(more) == plain(more)
    assert spark.read.parquet(f"{tmp_path}/cache").count() == 7
    assert counts([]) == []
