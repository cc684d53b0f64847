"""Dimension tables survive a CSV round trip and mirror back to Parquet unchanged; the
revision log survives a round trip through its text export."""

import datetime as dt
import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.operators import replay
from adoptlens.sources import sinks, snapshots
from adoptlens.sources import (read_dimension_csv, read_revision_log_text, read_table,
                               register_tables, write_dimension_parquet,
                               write_revision_log_text)


@pytest.mark.parametrize("name", ["cohort", "aliases", "bridge"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_csv_round_trip(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    original = read_table(spark, tables, name)
    out = tempfile.mkdtemp(prefix="adoptlens-dim-")
    # Reverse the column order on disk: the reader binds by header name.
    (original.select(*reversed(original.columns)).coalesce(1).write.mode("overwrite")
             .option("header", "true").option("ignoreTrailingWhiteSpace", "false")
             .option("ignoreLeadingWhiteSpace", "false").option("escape", '"')
             .csv(f"{out}/csv"))
    back = read_dimension_csv(spark, f"{out}/csv", name)
    assert back.columns == original.columns
    assert sorted(back.collect(), key=repr) == sorted(original.collect(), key=repr)

    write_dimension_parquet(back, f"{out}/parquet", name)
    mirrored = spark.read.parquet(f"{out}/parquet")
    assert mirrored.schema == original.schema
    assert sorted(mirrored.collect(), key=repr) == sorted(original.collect(), key=repr)


def test_register_tables_for_sql(spark, sf001):
    register_tables(spark, sf001, ["cohort", "aliases"])
    n = spark.sql("SELECT COUNT(*) AS n FROM cohort").first().n
    assert n == read_table(spark, sf001, "cohort").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revision_log_text_round_trip(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    log = read_table(spark, tables, "revision_log")
    out = tempfile.mkdtemp(prefix="adoptlens-revlog-")
    write_revision_log_text(log, f"{out}/log")
    back = read_revision_log_text(spark, f"{out}/log")
    assert back.schema == log.schema
    assert sorted(back.collect(), key=repr) == sorted(log.collect(), key=repr)
    manifest_a = replay.revision_manifest(log).collect()
    manifest_b = replay.revision_manifest(back).collect()
    assert sorted(manifest_a, key=repr) == sorted(manifest_b, key=repr)


def test_revision_log_text_odd_messages(spark):
    # Made-up revisions: a multi-line message, quotes, a backslash, Unicode, an empty
    # message and a missing one.
    rows = [(1, "downloads", "a" * 40, dt.date(2024, 1, 15), 'Deploy\nsecond "line"'),
            (2, "stars", "b" * 40, dt.date(2024, 2, 1), 'Fix "typo"\n\tin README \\ \u00e9'),
            (3, "downloads", "c" * 40, dt.date(2024, 3, 15), ""),
            (4, "downloads", "d" * 40, dt.date(2024, 4, 15), None)]
    log = spark.createDataFrame(rows, schemas.REVISION_LOG)
    out = tempfile.mkdtemp(prefix="adoptlens-revlog-")
    write_revision_log_text(log, f"{out}/log")
    assert sorted(read_revision_log_text(spark, f"{out}/log").collect()) == sorted(log.collect())


def test_json_result_keeps_nulls_and_order(spark):
    rows = [("b", 2, None), ("a", 3, "x"), ("c", 1, "y")]
    df = spark.createDataFrame(rows, "k string, v int, note string")
    out = tempfile.mkdtemp(prefix="adoptlens-json-")
    sinks.write_json_result(df, f"{out}/all", ["v"])
    back = spark.read.json(f"{out}/all")
    assert sorted((r.k, r.v, r.note) for r in back.collect()) == sorted(rows)
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/all/*.json")))
    assert '"note":null' in text
    sinks.write_json_result(df, f"{out}/down", [F.desc("v")])
    lines = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/down/*.json"))).splitlines()
    assert [json.loads(x)["k"] for x in lines] == ["a", "b", "c"]


def test_ranking_field_of_any_length(spark):
    files = spark.createDataFrame([("s", "p", "repo_url,description\nu,\"" + "x" * 200_000 + "\"\n")],
                                  "sha string, path string, content string")
    assert len(snapshots.parse_ranking_files(files).first().description) == 200_000


def test_entry_without_project_is_bad(spark):
    files = spark.createDataFrame([("s", '{"rows": [{"download_count": 5}]}')], "sha string, content string")
    assert snapshots.parse_snapshot_documents(files).first().status == snapshots.BAD_ENTRY
