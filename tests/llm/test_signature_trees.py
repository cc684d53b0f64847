"""The signature-tree join against comparing all pairs. All texts are made up for the tests."""

import random
import re

import pytest

from adoptlens.llm import signature_trees
from adoptlens.llm.signature_trees import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(docs):
    sets = [(i, shingles(t)) for i, t, *_ in docs]
    least = {i: i for i, _ in sets}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and 100 * len(x & y) >= 80 * len(x | y):
                high, low = sorted((top(a), top(b)), reverse=True)
                least[high] = low
    return sorted((i, len(x), top(i)) for i, x in sets)


def versions(rng, n, edits, words=120):
    """Texts made from one another by changing some words, so that similar ones form chains."""
    texts = [[rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(words)]]
    for _ in range(n - 1):
        text = list(rng.choice(texts[-12:]))
        for _ in range(rng.randrange(edits)):
            text[rng.randrange(words)] = str(rng.randrange(10_000))
        texts.append(text)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("tree_sets", [8, 1024])
def test_same_components_as_all_pairs(spark, monkeypatch, tree_sets):
    monkeypatch.setattr(signature_trees, "TREE_SETS", tree_sets)
    rng = random.Random(3)
    texts = versions(rng, 150, 5) + versions(rng, 60, 3) + versions(rng, 40, 2, words=7)
    texts += [t.upper().replace(" ", "\t\n") for t in rng.choices(texts, k=20)]
    texts += [" ".join(versions(rng, 1, 2)) for _ in range(30)] + ["", " \t", None, "one", "One", "one two", "né", "NÉ", "é " * 9000]
    rng.shuffle(texts)
    docs = [(k, t, "more") for k, t in enumerate(texts)]
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string, family string").repartition(6))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == plain_components(docs)


def test_two_versions_of_a_template_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(signature_trees, "TREE_SETS", 16)
    rng = random.Random(4)
    base = [f"w{k}" for k in range(200)]
    other = base[:170] + [f"v{k}" for k in range(30)]
    docs = []
    for k in range(120):
        text = list(other if k % 3 else base)
        text[rng.randrange(160)] = f"x{k}"
        docs.append((k, " ".join(text)))
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_components(docs)


def test_repeated_and_missing_ids_and_empty_table(spark):
    same = "a b c d e f g h"
    docs = [(7, same), (7, same), (9, same), (None, same), (None, "z y x"), (11, None), (12, "q r s t u"), (12, "k l m n o"), (13, "k l m n o")]
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(7, 4, 7), (7, 4, 7), (9, 4, 7), (None, 4, 7), (None, 1, None), (11, 0, 11), (12, 1, 12), (12, 1, 12), (13, 1, 12)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
