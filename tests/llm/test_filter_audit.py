"""The filter audit against counting in plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from adoptlens.llm.filter_audit import FILTERS, filter_failures, filter_interactions, union_sizes

DOCS, LABELS = "doc_id long, text string, source string, good string", "doc_id long, quality int, toxic int"
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": any(i < doc_id and (t or "") == text for i, t, *_ in docs)}.items() if fails)


def plain_audit(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    parts = {}
    for i, text, source, *_ in docs:
        parts.setdefault(source or "", []).append((i, failed(i, text or "", docs)))
    out = []
    for part, rows in parts.items():
        shapley, steps = Counter(), []
        for order in map("".join, permutations(FILTERS)):
            left = rows
            for k, name in enumerate(order):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                steps.append((name, part, order, k + 1, len(left), len(gone), sum(name in f for _, f in rows) - len(gone),
                              sum(f == name for _, f in rows), len(good & set(gone)), len(toxic & set(gone))))
        out += [(*row, shapley[name]) for name, *row in steps]
    return sorted(out)


def audit(spark, docs, labels):
    failures = filter_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    return filter_interactions(failures, list(FILTERS))


def test_all_orders_against_plain_counting(spark):
    rng = random.Random(5)
    words = ["apple", "Zürich", "né", "of", "THE", "x#y", "a b", "\U0001F600"] + [f"w{k}" for k in range(60)]
    docs = [(k - 3, rng.choice(["\t\n", " ", "  "]).join(rng.choices(words, k=rng.choice([0, 3, 49, 50, 51, 90]))),
             rng.choice(["web", "web", "web", "books", "", None]), None) for k in range(150)]
    docs += [(1000 + k, docs[rng.randrange(150)][1], "web", "x") for k in range(60)]
    docs += [(2000, None, None, None), (2001, "", "web", None), (2002, "LOUD " * 30_000, "books", None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in docs[::2]] + [(99_999, 1, 1)]
    got = audit(spark, docs, labels)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)


def test_repeated_and_missing_ids(spark):
    docs = [(1, "a b", "web", None), (1, "a b", "web", None), (1, "#", "books", None), (None, "a b", "web", None)]
    rows = [r for r in audit(spark, docs, []).collect() if r.filter_order == "ABCDE"]
    assert [(r.part, r.removed, r.redundant) for r in sorted(rows, key=lambda r: (r.part, r.step))] == [
        ("books", 1, 0), ("books", 0, 0), ("books", 0, 0), ("books", 0, 1), ("books", 0, 0),
        ("web", 1, 0), ("web", 0, 0), ("web", 0, 0), ("web", 0, 0), ("web", 0, 0)]


def test_empty_tables(spark):
    assert audit(spark, [], []).collect() == []


def test_union_sizes_of_random_lists():
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 300, n)) for n in (0, 5, 200, 80)]
    marked = [np.unique(rng.integers(0, 300, 90))]
    for subset, sizes in enumerate(union_sizes(lists, marked)):
        ids = set().union(*(set(x) for k, x in enumerate(lists) if subset >> k & 1))
        assert list(sizes) == [len(ids), len(ids & set(marked[0]))]
