"""Incremental replay of the download-snapshot archive.

The archive grows by revisions with higher ``seq``.  Each run recomputes the per-month
picks from the revision log (one row per month), compares them with the picks stored
by the last committed run, and reads snapshot files only for months whose chosen
refresh changed or is new.  The stored table is replaced month by month: a month
taken over by a newer refresh loses its old rows, every other month keeps its rows
without being reread.

Run state (picks and table) lives in a :class:`VersionedTable`; a run that stops
midway leaves the last committed version untouched, and re-running it produces the
same next version, so nothing is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import replay
from adoptlens.session import new_run_dir
from adoptlens.streaming.versioned import VersionedTable


def replay_downloads_incremental(spark: SparkSession, revision_log: DataFrame,
                                 archive: DataFrame, cohort: DataFrame,
                                 state_dir: str) -> VersionedTable:
    """Bring the replayed table under ``state_dir`` up to date and return it.

    The stored table has ``month, package, downloads`` plus the ``sha`` it came from.
    Processed revisions are recorded as the stored picks (``month, sha, seq``).
    """
    table = VersionedTable(spark, f"{state_dir}/table")
    picks_log = VersionedTable(spark, f"{state_dir}/picks")
    version = (table.committed_version() or 0) + 1

    current = replay.download_picks(revision_log).select("month", "sha", "seq")
    previous = picks_log.read(before=version)
    if previous is None:
        changed = current
    else:
        same = (current.join(previous.select("month", "sha"), ["month", "sha"], "left_semi"))
        changed = current.join(same.select("month"), "month", "left_anti")
        if changed.isEmpty():
            return _Result(table)

    entries_dir = new_run_dir(spark, "chosen_entries")
    replay.chosen_entries(changed, archive).write.parquet(entries_dir)
    entries = spark.read.parquet(entries_dir)
    replay.check_entries(entries)
    fresh = replay.replay_downloads(entries, cohort).join(changed.select("month", "sha"), "month")

    stored = table.read(before=version)
    if stored is None:
        merged = fresh
    else:
        merged = stored.join(changed.select("month"), "month", "left_anti").unionByName(fresh)
    # The table version is the commit point: picks of an uncommitted run are ignored
    # because they are read only below the table's committed version.
    picks_log.write(version, current)
    table.write(version, merged)
    return _Result(table)


class _Result(VersionedTable):
    """The table view returned to callers: month, package and downloads only."""

    def __init__(self, table: VersionedTable):
        super().__init__(table.spark, table.root)

    def read(self, before: int | None = None) -> DataFrame | None:
        df = super().read(before)
        return None if df is None else df.select("month", "package", "downloads")
