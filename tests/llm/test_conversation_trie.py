"""The conversation trie against one built in plain Python. All turns are made up for the tests."""

import hashlib
import re
from collections import defaultdict

from adoptlens.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns, more=()):
    talks = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(v)) for c, v in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


def test_long_shared_openings_with_odd_rows(spark):
    long = [(1, 100 * k, "user" if k % 2 else "assistant", f"turn {k} of many") for k in range(300)]
    turns = long + [(2, t, r, x) for _, t, r, x in long[:290]] + [(3, t, r, x) for _, t, r, x in long[:33]]
    turns += [(2, 99_999, "user", "another end"), (3, 99_999, "user", "another end")]
    turns += [(-5, None, None, None), (-5, None, None, None), (-5, 0, "", "né à  Zürich hier"), (7, None, "", ""),
              (8, 4, "user", ""), (9, 4, "user", ""), (None, 1, "user", "of no conversation")]
    turns += [(5000 + k, 0, "user", "hello") for k in range(2500)]
    got = conversation_trie(spark.createDataFrame(turns, TURNS).repartition(5),
                            spark.createDataFrame([(7,), (11,), (None,)], "conv_id long"))
    assert nodes(got) == plain_trie(turns, more=[7, 11])


def test_same_turn_numbers_give_one_order(spark):
    turns = [(c, 1, role, text) for c in (1, 2) for role, text in (("a", "x"), ("b", "y"), ("a", "z"))]
    got = nodes(conversation_trie(spark.createDataFrame(turns + [(2, 2, "a", "end")], TURNS)))
    assert [(r[1], r[3]) for r in sorted(got, key=lambda r: r[1])] == [(0, 2), (1, 2), (2, 2), (3, 2), (4, 1)]


def test_empty_table(spark):
    assert nodes(conversation_trie(spark.createDataFrame([], TURNS))) == []


def test_no_turns_but_conversations(spark):
    got = conversation_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,), (3,), (4,)], "conv_id int"))
    assert nodes(got) == plain_trie([], more=[3, 4])
