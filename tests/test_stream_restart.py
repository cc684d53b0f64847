"""Streams survive stops and restarts without loss or double counting.

The events below are made up for the test: drops of files land in a source folder, the
second one redelivering some events of the first.  The stream is stopped after each drop
and restarted on the same checkpoint.  The top-N stream keeps only N rows per month yet
matches a brute-force count over everything seen so far.
"""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from adoptlens.streaming.jobs import top_n, top_projects_stream, unique_star_events_stream

UTC = dt.timezone.utc
ALIASES = [("acme/agent", "acme/agent"), ("old-owner/agent", "acme/agent"),
           ("beta/rag", "beta/rag")]


def _ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


FIRST = [
    (1, _ts(2024, 1, 3), "acme/agent", "WatchEvent", 10),
    (2, _ts(2024, 1, 31, 23), "old-owner/agent", "WatchEvent", 11),
    (3, _ts(2024, 2, 1), "acme/agent", "WatchEvent", 10),
    (4, _ts(2024, 2, 2), "acme/agent", "PushEvent", 10),
    (5, _ts(2018, 12, 31, 23), "acme/agent", "WatchEvent", 12),
    (6, _ts(2024, 2, 5), "untracked/thing", "WatchEvent", 13),
    (7, _ts(2024, 2, 9), "beta/rag", "WatchEvent", None),
    (7, _ts(2024, 2, 9), "beta/rag", "WatchEvent", None),
    (8, _ts(2024, 3, 1), "Acme/Agent", "WatchEvent", 14),
]
SECOND = [
    (1, _ts(2024, 1, 3), "acme/agent", "WatchEvent", 10),
    (7, _ts(2024, 2, 9), "beta/rag", "WatchEvent", None),
    (9, _ts(2024, 1, 20), "acme/agent", "WatchEvent", 15),
    (10, _ts(2024, 4, 1), "beta/rag", "WatchEvent", 16),
    (11, _ts(2019, 1, 1), "old-owner/agent", "WatchEvent", 17),
]


def _write(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({
        "event_id": pa.array(cols[0], pa.int64()),
        "created_at": pa.array(cols[1], pa.timestamp("us", tz="UTC")),
        "repo_name": pa.array(cols[2], pa.string()),
        "event_type": pa.array(cols[3], pa.string()),
        "actor_id": pa.array(cols[4], pa.int64()),
    })
    pq.write_table(table, os.path.join(folder, name))


def _expected(rows):
    mapping = dict(ALIASES)
    ids = defaultdict(set)
    for event_id, ts, repo_name, kind, _ in rows:
        if kind == "WatchEvent" and ts >= _ts(2019, 1, 1) and repo_name in mapping:
            ids[(dt.date(ts.year, ts.month, 1), mapping[repo_name])].add(event_id)
    out, running = set(), defaultdict(int)
    for (month, repo) in sorted(ids, key=lambda k: (k[1], k[0])):
        running[repo] += len(ids[(month, repo)])
        out.add((month, repo, len(ids[(month, repo)]), running[repo]))
    return out


def _rows(df):
    return {(r.month, r.repo, r.new_stars, r.cumulative_stars) for r in df.collect()}


def test_restart_resumes_without_loss_or_double_counting(spark):
    source = tempfile.mkdtemp(prefix="adoptlens-src-")
    state = tempfile.mkdtemp(prefix="adoptlens-state-")
    aliases = spark.createDataFrame(ALIASES, "alias string, repo string")

    _write(source, "repo_events-0001.parquet", FIRST[:5])
    _write(source, "repo_events-0002.parquet", FIRST[5:])
    first = unique_star_events_stream(spark, source, aliases, state, max_files_per_trigger=1)
    assert _rows(first.read()) == _expected(FIRST)

    _write(source, "repo_events-0003.parquet", SECOND)
    second = unique_star_events_stream(spark, source, aliases, state)
    assert _rows(second.read()) == _expected(FIRST + SECOND)


def _write_downloads(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({
        "ts": pa.array(cols[0], pa.timestamp("us", tz="UTC")),
        "project": pa.array(cols[1], pa.string()),
        "version": pa.array(["1.0"] * len(rows), pa.string()),
        "installer": pa.array(["pip"] * len(rows), pa.string()),
        "python": pa.array(["3.12"] * len(rows), pa.string()),
        "country_code": pa.array(["DE"] * len(rows), pa.string()),
        "file_type": pa.array(["bdist_wheel"] * len(rows), pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def _brute_top(rows, n):
    counts = defaultdict(int)
    for ts, project in rows:
        counts[(dt.date(ts.year, ts.month, 1), project)] += 1
    by_month = defaultdict(list)
    for (month, project), c in counts.items():
        by_month[month].append((-c, project))
    out = set()
    for month, items in by_month.items():
        for rank, (neg, project) in enumerate(sorted(items)[:n], start=1):
            out.add((month, rank, project, -neg))
    return out


def test_top_projects_stream_across_batches(spark):
    # Made-up downloads in four drops: a late climber overtakes earlier leaders, a
    # project ties the boundary, and one drop lands rows in an earlier month.
    source = tempfile.mkdtemp(prefix="adoptlens-src-")
    state = tempfile.mkdtemp(prefix="adoptlens-state-")
    jan, feb = _ts(2024, 1, 10), _ts(2024, 2, 10)
    drops = [
        [(jan, "alpha")] * 5 + [(jan, "beta")] * 4 + [(jan, "gamma")] * 1 + [(feb, "alpha")] * 2,
        [(jan, "delta")] * 3 + [(feb, "beta")] * 2 + [(feb, "gamma")] * 2,
        [(jan, "gamma")] * 6 + [(feb, "delta")] * 1,
        [(jan, "delta")] * 1 + [(feb, "epsilon")] * 3 + [(jan, "beta")] * 1,
    ]
    seen = []
    for i, drop in enumerate(drops):
        _write_downloads(source, f"download_log-{i:04d}.parquet", drop)
        seen += drop
        table = top_projects_stream(spark, source, state, n=2).read()
        assert table.count() <= 2 * 2
        got = {(r.month, r.rank, r.project, r.downloads) for r in top_n(table, 2).collect()}
        assert got == _brute_top(seen, 2)
