"""Bounded-error summaries hold their stated bounds against exact answers.

The exact answers are brute-force GROUP BY queries run by DuckDB over the same tables.
"""

import bisect
from collections import defaultdict

import pytest

from adoptlens.plans import approx_jobs
from tests.compare import duck_rows

MONTH = "CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE)"

EXACT_COUNTS = f"""
SELECT {MONTH} AS month, project, COUNT(*) AS n FROM download_log GROUP BY 1, 2
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def exact(tables):
    """month -> {project: rows} from a plain GROUP BY."""
    _, rows = duck_rows(tables, EXACT_COUNTS)
    out = defaultdict(dict)
    for month, project, n in rows:
        out[month][project] = n
    return out


def test_heavy_hitters_bounds(spark, tables, exact):
    got = defaultdict(dict)
    for r in approx_jobs.approx_top_packages(spark, tables).collect():
        assert r.project not in got[r.month]
        got[r.month][r.project] = r.est_downloads
    assert set(got) <= set(exact)
    for month, counts in exact.items():
        total = sum(counts.values())
        listed = got.get(month, {})
        assert len(listed) <= 200
        for project, n in counts.items():
            if n >= 0.01 * total:
                assert project in listed, (month, project)
        for project, est in listed.items():
            true = counts.get(project, 0)
            assert true >= 0.005 * total, (month, project)
            assert abs(est - true) <= 0.001 * total


def test_distinct_projects_within_two_percent(spark, tables, exact):
    got = {r.month: r.distinct_projects
           for r in approx_jobs.approx_distinct_projects(spark, tables).collect()}
    want = {m: sum(1 for p in c if p is not None) for m, c in exact.items()}
    want = {m: n for m, n in want.items() if n > 0}
    assert set(got) == set(want)
    for month, n in want.items():
        assert abs(got[month] - n) <= 0.02 * n, (month, got[month], n)


def test_package_rank_bounds(spark, tables, exact):
    _, cohort = duck_rows(tables, "SELECT package FROM cohort WHERE package IS NOT NULL")
    members = {p for (p,) in cohort}
    rows = approx_jobs.approx_package_rank(spark, tables).collect()
    keys = [(r.month, r.package) for r in rows]
    assert len(keys) == len(set(keys))
    want_keys = {(m, p) for m, c in exact.items() for p in c if p in members}
    assert set(keys) == want_keys
    for r in rows:
        counts = [n for p, n in exact[r.month].items() if p is not None]
        true_rank = 1 + sum(1 for n in counts if n > exact[r.month][r.package])
        slack = max(1, 0.01 * len(counts))
        assert abs(r.est_rank - true_rank) <= slack
        assert abs(r.projects - len(counts)) <= 0.02 * len(counts)


def test_size_quantiles_rank_error(spark, tables, exact):
    rows = {r.month: r for r in approx_jobs.approx_project_size_quantiles(spark, tables).collect()}
    assert set(rows) == set(exact)
    for month, counts in exact.items():
        values = sorted(counts.values())
        n = len(values)
        r = rows[month]
        assert r.projects == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in counts.values()
            # Ranks (0-based, ascending) the estimate can take among equal values.
            lo = bisect.bisect_left(values, est)
            hi = bisect.bisect_right(values, est) - 1
            target = q * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= max(1, 0.005 * n), (month, q, est, target)


def test_stargazers_within_two_percent(spark, tables):
    _, rows = duck_rows(tables, """
        SELECT CAST(date_trunc('month', e.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
               a.repo, COUNT(DISTINCT e.actor_id) AS n
        FROM repo_events e JOIN aliases a ON e.repo_name = a.alias
        WHERE e.event_type = 'WatchEvent'
          AND e.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
          AND e.actor_id IS NOT NULL
        GROUP BY 1, 2""")
    want = {(m, repo): n for m, repo, n in rows}
    got = {(r.month, r.repo): r.est_stargazers
           for r in approx_jobs.approx_stargazers(spark, tables).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.02 * n, (key, got[key], n)
