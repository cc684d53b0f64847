"""Archives kept as real files: only chosen files are opened, and long ones are read in pieces.

The archive below is made up for the tests.
"""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.operators import replay
from adoptlens.sources import csv_records
from adoptlens.sources.archive_files import listed_files, opened_files
from adoptlens.sources.snapshots import SNAPSHOT_FILE


def put(root, sha, path, text):
    file = root / sha / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)


@pytest.fixture
def short_files_only(spark):
    """Reading the content of a longer file is an error, so opening one that wasn't chosen shows."""
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "500")
    yield
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_only_chosen_snapshots_are_opened(spark, tmp_path, short_files_only):
    rows = []
    for seq, month in enumerate([1, 1, 2, 3]):
        chosen = seq != 0
        text = json.dumps({"rows": [{"project": "a", "download_count": seq}] * (1 if chosen else 100)})
        put(tmp_path / "file store", f"sha{seq}", SNAPSHOT_FILE, text)
        put(tmp_path / "file store", f"sha{seq}", "docs/file store/notes é.txt", "x" * 900)
        rows.append((seq, "downloads", f"sha{seq}", dt.date(2024, month, 20), "Deploy"))
    listing = listed_files(spark, f"{tmp_path}/file store")
    assert {(r.sha, r.path) for r in listing.collect()} == {
        (f"sha{k}", p) for k in range(4) for p in (SNAPSHOT_FILE, "docs/file store/notes é.txt")}
    picks = replay.download_picks(spark.createDataFrame(rows, schemas.TABLES["revision_log"]))
    chosen = listing.where(F.col("path") == SNAPSHOT_FILE).join(picks, "sha", "left_semi")
    entries = replay.chosen_entries(picks, opened_files(chosen))
    assert {(r.month.month, r.download_count) for r in entries.collect()} == {(1, 1), (2, 2), (3, 3)}
    assert opened_files(listing.limit(0)).count() == 0
    with pytest.raises(Exception, match="exceeds the max length"):
        opened_files(listing).collect()


@pytest.mark.parametrize("header", ["repo_url,stars", "stars,description,repo_url"])
def test_long_ranking_files_come_in_pieces(header):
    n = 2 * csv_records.RECORDS_PER_BATCH + 5
    text = header + "\n" + "\n".join(",".join(f"{name} {k}" for name in header.split(",")) for k in range(n))
    batch = pd.DataFrame({"sha": ["s", "t", "u"], "path": ["p"] * 3, "content": [text, None, text]})
    sizes, seen = [], []
    for piece in csv_records.parse_ranking_batches(iter([batch, batch.iloc[:0]])):
        sizes.append(len(piece))
        seen += zip(piece.sha, piece.record, piece.repo_url, piece.stars)
    assert max(sizes) == csv_records.RECORDS_PER_BATCH
    assert seen == [(s, k + 1, f"repo_url {k}", f"stars {k}") for s in "su" for k in range(n)]
