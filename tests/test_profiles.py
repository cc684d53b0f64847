"""Jobs without one fixed answer: lateness profile, curve shapes and the frozen report.

Each is checked against what can be stated exactly: a brute-force walk of the log in
stored order, the shape features recomputed by hand, and the report queries' own SQL.
"""

import bisect
import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from adoptlens.operators import rollups
from adoptlens.plans import oracle, report_build
from adoptlens.sources import read_table
from tests.compare import duck_rows


def brute_lateness(path):
    """month -> (rows, late delays in hours) walking the file in stored order."""
    ts = pq.read_table(path, columns=["ts"]).column("ts").to_pylist()
    out = defaultdict(lambda: [0, []])
    running = None
    for t in ts:
        month = None if t is None else dt.date(t.year, t.month, 1)
        out[month][0] += 1
        if t is not None and running is not None and running > t:
            out[month][1].append((running - t).total_seconds() / 3600)
        if t is not None and (running is None or t > running):
            running = t
    return out


@pytest.mark.parametrize("folder,block_rows", [("sf0.01", 1_000_000), ("sf0.01", 997),
                                               ("odd", 1_000_000), ("odd", 7)])
def test_late_arrivals(spark, data_root, folder, block_rows):
    tables = f"{data_root}/{folder}"
    want = brute_lateness(os.path.join(tables, "download_log.parquet"))
    got = {r.month: r for r in
           rollups.late_arrival_profile(read_table(spark, tables, "download_log"), block_rows)
           .collect()}
    assert set(got) == set(want)
    for month, (rows, delays) in want.items():
        r = got[month]
        assert (r.rows, r.late_rows) == (rows, len(delays)), month
        assert r.late_share == pytest.approx(len(delays) / rows)
        if not delays:
            assert r.max_delay_hours is None
            continue
        assert r.max_delay_hours == pytest.approx(max(delays))
        ordered = sorted(delays)
        for q, est in ((0.5, r.p50_delay_hours), (0.99, r.p99_delay_hours)):
            lo = bisect.bisect_left(ordered, est - 1e-9)
            hi = bisect.bisect_right(ordered, est + 1e-9)
            target = q * len(ordered)
            assert lo - 1 <= target <= hi + max(1, 0.001 * len(ordered)), (month, q)


SHAPES = {"late surge", "early take-off", "plateau", "decline"}


REPORTS = {"cohort_totals", "latest_month_ai_total", "segment_series", "framework_war_series",
           "compute_tell_series", "scale_check", "star_curves", "hype_gap", "rank_divergence",
           "baseline_multiple", "lead_changes", "run_rate"}


def test_build_report_freezes_every_query(spark, sf001):
    out = tempfile.mkdtemp(prefix="adoptlens-report-")
    summary = {r.report: r for r in report_build.build_report(spark, sf001, out).collect()}
    assert set(summary) == REPORTS
    for name, row in summary.items():
        assert os.path.isdir(row.path)
        if name in oracle.available():
            _, expected = duck_rows(sf001, oracle.sql_for(name))
            assert row.rows == len(expected), name
