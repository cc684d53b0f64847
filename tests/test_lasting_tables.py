"""Tables that outlive a run: published together, refreshed from new input only, never half replaced.

All logs and snapshots below are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from adoptlens import schemas
from adoptlens.operators import replay
from adoptlens.plans import publish, replay_jobs, rollup_jobs, stream_jobs
from adoptlens.plans.common import keep, kept
from adoptlens.sources import find_tables, register_tables, snapshots
from adoptlens.sources.editions import SLOTS, Editions
from adoptlens.streaming.state import state_of


def add(spark, folder, name, rows, mode="append"):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def downloads(*rows):
    return [(dt.datetime(2024, month, 3, tzinfo=dt.timezone.utc), project, "1", "pip", None, None, "sdist") for month, project in rows]


def counts(df):
    return {(r.month.month, r.package): r.downloads for r in df.collect()}


def test_refresh_takes_new_files_only(spark, tmp_path):
    tables = str(tmp_path)
    add(spark, tables, "cohort", [("a", "x/a", None, "A"), ("b", "x/b", None, "B")])
    add(spark, tables, "download_log", downloads((1, "a"), (1, "a"), (2, "b"), (2, "c")))
    assert counts(stream_jobs.refresh_monthly_downloads(spark, tables)) == {(1, "a"): 2, (2, "b"): 1}
    add(spark, tables, "download_log", downloads((1, "a"), (3, "b")))
    assert counts(stream_jobs.refresh_monthly_downloads(spark, tables)) == {(1, "a"): 3, (2, "b"): 1, (3, "b"): 1}
    assert counts(stream_jobs.refresh_monthly_downloads(spark, tables)) == {(1, "a"): 3, (2, "b"): 1, (3, "b"): 1}

    cohort = spark.read.parquet(f"{tables}/cohort.parquet")
    state = state_of(spark, "refresh_monthly_downloads", tables, "download_log", cohort)
    taken = [json.loads(line)["path"] for n in (0, 1) for line in open(f"{state.removeprefix('file:')}/checkpoint/sources/0/{n}")
             if line.startswith("{")]
    assert len(taken) == len(set(taken)) == 2

    # Files seen before have gone, so what was counted from them has to go too.
    add(spark, tables, "download_log", downloads((5, "a")), mode="overwrite")
    assert counts(stream_jobs.refresh_monthly_downloads(spark, tables)) == {(5, "a"): 1}
    add(spark, tables, "cohort", [("c", "x/c", None, "C")], mode="overwrite")
    assert counts(stream_jobs.refresh_monthly_downloads(spark, tables)) == {}


def test_replay_reads_only_months_that_changed(spark, tmp_path):
    tables = str(tmp_path)

    def revision(seq, month, count):
        add(spark, tables, "revision_log", [(seq, "downloads", f"sha{seq}", dt.date(2024, month, 20), "Deploy")])
        text = count if isinstance(count, str) else json.dumps({"rows": [{"project": "a", "download_count": count}]})
        add(spark, tables, "pkg_archive", [(f"sha{seq}", snapshots.SNAPSHOT_FILE, text)], "overwrite")

    add(spark, tables, "cohort", [("a", "x/a", None, "A")])
    revision(1, 1, 5)
    assert counts(stream_jobs.incremental_replay_downloads(spark, tables)) == {(1, "a"): 5}
    # Each time the archive holds the newest file only: older ones are not asked for again.
    revision(2, 2, 7)
    assert counts(stream_jobs.incremental_replay_downloads(spark, tables)) == {(1, "a"): 5, (2, "a"): 7}
    revision(3, 2, "{")
    with pytest.raises(replay.SnapshotError):
        stream_jobs.incremental_replay_downloads(spark, tables)
    revision(4, 2, 9)
    for _ in range(2):
        assert counts(stream_jobs.incremental_replay_downloads(spark, tables)) == {(1, "a"): 5, (2, "a"): 9}


def test_published_tables_are_replaced_together(spark, sf001, monkeypatch):
    summary = {r.table_name: tuple(r)[1:] for r in publish.publish_tables(spark, sf001).collect()}
    sources = {"downloads": replay_jobs.replay_downloads, "stars": replay_jobs.replay_stars,
               "installer_share": rollup_jobs.rollup_installer_breakdown}
    for name, job in sources.items():
        table, expected = publish.published_table(spark, sf001, name), job(spark, sf001)
        assert sorted(table.collect(), key=str) == sorted(expected.collect(), key=str)
        months = [r["month"] for r in table.collect()] if "month" in table.columns else [None]
        assert summary[name] == (expected.count(), min(months), max(months))
    assert summary["cohort"] == (48, None, None)

    before = sorted(map(tuple, publish.published_table(spark, sf001, "downloads").collect()))
    monkeypatch.setattr(publish.rollups, "installer_breakdown", lambda *_: spark.range(1).selectExpr("raise_error('stop')"))
    with pytest.raises(Exception, match="stop"):
        publish.publish_tables(spark, sf001)
    assert sorted(map(tuple, publish.published_table(spark, sf001, "downloads").collect())) == before
    monkeypatch.undo()
    assert {r.table_name: tuple(r)[1:] for r in publish.publish_tables(spark, sf001).collect()} == summary


def test_old_editions_do_not_pile_up(spark, tmp_path):
    for n in range(2 * SLOTS):
        keep(spark, str(tmp_path), "numbers", {"one": spark.range(n), "two": spark.range(1)})
    editions = kept(spark, str(tmp_path), "numbers")
    assert editions.table("one").count() == 2 * SLOTS - 1
    assert sum(name.startswith("slot-") for name in os.listdir(editions.root.removeprefix("file:"))) == SLOTS
    assert Editions(spark, f"{tmp_path}/none").table("one") is None


def test_find_every_table(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/deep/year=2024")
    spark.range(2).write.parquet(f"{tmp_path}/flat.parquet")
    for name in ("_hidden.parquet", ".hidden.parquet", "notes.txt"):
        (tmp_path / name).write_text("x")
    (tmp_path / "empty").mkdir()
    assert sorted(find_tables(spark, str(tmp_path))) == ["deep", "flat"]
    assert {name: df.count() for name, df in register_tables(spark, str(tmp_path)).items()} == {"deep": 3, "flat": 2}


def test_a_numeric_project_is_present(spark):
    def files(*texts):
        return spark.createDataFrame([(str(k), snapshots.SNAPSHOT_FILE, t) for k, t in enumerate(texts)], schemas.TABLES["pkg_archive"])

    good, number = '{"rows": [{"project": "a", "download_count": 5000000000}]}', '{"rows": [{"project": 7, "download_count": 1}]}'
    archive = files(good, number, '{"rows": []}', '{"rows": [{"project": "a"}]}', '{"rows": [{"project": "a", "download_count": 1.5}]}', "[1]", "{")
    assert {r.sha: (r.status, r.entries) for r in replay.document_check(archive).collect()} == {
        "0": ("ok", 1), "1": ("ok", 1), "2": ("ok", 0), "3": ("bad_entry", 1), "4": ("bad_entry", 1),
        "5": ("missing_rows", None), "6": ("malformed", None)}
    entries = replay.archived_entries(archive)
    assert [tuple(r) for r in replay.snapshot_entries(entries).collect()] == [("0", 1, "a", 5_000_000_000, None)]
    assert {r.sha: r.reason for r in replay.skipped_files(entries).collect()} == {
        "1": "project_not_text", "2": "empty_list", "3": "bad_entry", "4": "bad_entry", "5": "missing_rows", "6": "malformed"}
