"""Longer star histories, streamed alerts and constant series, on rows made up for the tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from adoptlens import schemas
from adoptlens.operators import growth, history
from adoptlens.streaming.alerts import surge_alert_stream, surge_days

UTC = dt.timezone.utc
ALIASES = [("old/x", "new/x"), ("new/x", "new/x"), ("b/b", "b/b"), ("c/c", "c/c")]


def test_levels_are_carried_on_by_events(spark):
    def star(event_id, month, repo, day=2):
        return (event_id, dt.datetime(2024, month, day, tzinfo=UTC), repo, "WatchEvent", 1)

    events = [star(1, 1, "old/x"), star(2, 1, "new/x"), star(3, 2, "new/x"), star(3, 2, "new/x"), star(4, 3, "new/x"),
              star(5, 5, "new/x", 31), star(6, 7, "old/x"), star(7, 1, "c/c"), star(8, 1, "b/b"), star(9, 2, "b/b")]
    levels = [(dt.date(2024, 3, 1), "new/x", 10), (dt.date(2024, 5, 1), "new/x", 20), (dt.date(2024, 4, 1), "b/b", 1)]
    got = history.extended_star_history(
        spark.createDataFrame(levels, "month date, repo string, cumulative_stars long"),
        spark.createDataFrame(events, schemas.TABLES["repo_events"]), spark.createDataFrame(ALIASES, schemas.TABLES["aliases"]))
    assert {(r.repo, r.month.month): (r.stars, r.source) for r in got.collect()} == {
        ("new/x", 1): (7, "events"), ("new/x", 2): (9, "events"), ("new/x", 3): (10, "ranking"), ("new/x", 4): (11, "events"),
        ("new/x", 5): (20, "ranking"), ("new/x", 6): (21, "events"), ("new/x", 7): (21, "events"),
        ("b/b", 1): (0, "events"), ("b/b", 2): (0, "events"), ("b/b", 3): (1, "events"), ("b/b", 4): (1, "ranking")}


def test_alerts_do_not_depend_on_order_or_batches(spark, tmp_path):
    first = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(first + dt.timedelta(days=d), "steady") for d in range(60) for _ in range(20)]
    rows += [(first + dt.timedelta(days=40), "steady")] * 41 + [(first + dt.timedelta(days=50), "leap")] * 10
    # Late rows: the first withdraws the alert of day 50, the second raises one.
    late = [(first + dt.timedelta(days=30), "leap")] * 100 + [(first + dt.timedelta(days=59), "steady")] * 300

    def land(name, part):
        n = len(part)
        pq.write_table(pa.table({
            "ts": pa.array([t for t, _ in part], pa.timestamp("us", tz="UTC")), "project": [p for _, p in part], "version": ["1"] * n,
            "installer": pa.array([None] * n, pa.string()), "python": ["3"] * n, "country_code": ["DE"] * n, "file_type": ["sdist"] * n}),
            tmp_path / "log" / f"download_log-{name}.parquet")

    def alerts(df):
        return {(r.project, (r.day - first.date()).days): (r.downloads, r.level) for r in df.collect()}

    source, state = f"{tmp_path}/log", f"{tmp_path}/state"
    (tmp_path / "log").mkdir()
    land("a", rows[::2])
    land("b", rows[1::2])
    found = alerts(surge_alert_stream(spark, source, state, max_files_per_trigger=1).read())
    assert found["leap", 50] == (10, 0.0) and ("steady", 40) in found and ("steady", 59) not in found
    land("c", late)
    found = alerts(surge_alert_stream(spark, source, state).read())
    daily = spark.createDataFrame([(p, t.date(), 1) for t, p in rows + late], "project string, day date, n long")
    assert found == alerts(surge_days(daily))
    assert ("leap", 50) not in found and ("steady", 59) in found and ("leap", 30) in found


def test_exactly_the_factor_is_no_leap(spark):
    days = [("p", dt.date(2024, 1, d), 7 if d < 29 else 21) for d in range(1, 30)]
    assert [r.day.day for r in surge_days(spark.createDataFrame(days, "project string, day date, n long"), min_downloads=8).collect()] == []


def test_steady_growth_has_no_correlation(spark):
    months = [dt.date(2023 + k // 12, k % 12 + 1, 1) for k in range(14)]
    stars = spark.createDataFrame([(m, "r", 2 ** k) for k, m in enumerate(months)], "month date, repo string, new_stars long")
    use = [(m, "p", 10 + k * k % 7) for k, m in enumerate(months) if k != 5]
    bridge = spark.createDataFrame([("r", "p"), ("none", "p")], "repo string, package string")
    got = growth.star_install_lag(stars, bridge, spark.createDataFrame(use, "month date, package string, downloads long"), max_lag=2)
    assert sorted(map(tuple, got.collect())) == [("none", "p", k, 0, None) for k in range(3)] + [
        ("r", "p", 0, 11, None), ("r", "p", 1, 10, None), ("r", "p", 2, 9, None)]
