"""Rename chains resolve like a brute-force walk of the rename table."""

import datetime as dt

import pytest

from adoptlens.operators.renames import resolve_renames
from adoptlens.plans import approx_jobs
from tests.compare import duck_rows


def brute_force(edges):
    """name -> (final_name, hops) by walking each chain one rename at a time."""
    targets = {}
    for old, new in edges:
        targets.setdefault(old, set()).add(new)
    names = {n for e in edges for n in e}
    out = {}
    for name in names:
        seen, cur, hops = {name}, name, 0
        result = None
        while True:
            nxt = targets.get(cur)
            if nxt is None:
                result = (cur, hops)
                break
            if len(nxt) > 1:
                break
            cur = next(iter(nxt))
            hops += 1
            if cur in seen:
                break
            seen.add(cur)
        out[name] = result if result else (None, None)
    return out


def _resolved(df):
    rows = df.collect()
    assert len({r.name for r in rows}) == len(rows)
    return {r.name: (r.final_name, r.hops) for r in rows}


def test_made_up_chains(spark):
    # Invented package names: a chain, a cycle, a tail into the cycle, an ambiguous
    # rename with a name leading into it, a repeated row, and a self-rename.
    edges = [("a", "b"), ("b", "c"), ("c", "d"),
             ("x", "y"), ("y", "x"), ("t", "x"),
             ("p", "q1"), ("p", "q2"), ("o", "p"),
             ("a", "b"), ("s", "s")]
    chain = [(f"n{i}", f"n{i + 1}") for i in range(40)]
    edges += chain
    df = spark.createDataFrame([(o, n, dt.date(2024, 1, 1)) for o, n in edges],
                               "old_package string, new_package string, renamed_month date")
    got = _resolved(resolve_renames(df))
    assert got == brute_force(edges)
    assert got["a"] == ("d", 3)
    assert got["n0"] == ("n40", 40)
    assert got["t"] == (None, None)
    assert got["o"] == (None, None)
    assert got["q1"] == ("q1", 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rename_table(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, edges = duck_rows(tables, "SELECT old_package, new_package FROM package_renames "
                                 "WHERE old_package IS NOT NULL AND new_package IS NOT NULL")
    got = _resolved(approx_jobs.rename_resolution(spark, tables))
    assert got == brute_force(edges)
