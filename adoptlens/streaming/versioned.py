"""A Parquet table that a stream or an incremental job replaces update by update.

Update ``n`` is derived only from updates committed before it, so running it again after a
failure (a replayed micro-batch, a restarted job) stores the same rows, and a half-written update is
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adoptlens.sources.editions import Editions


class VersionedTable(Editions):
    """One table of which each update writes a complete new version."""

    def committed_version(self, before: int | None = None) -> int | None:
        return self.latest(before)

    def read(self, before: int | None = None) -> DataFrame | None:
        return self.table("data", before)

    def write(self, version: int, df: DataFrame) -> None:
        self.publish({"data": df}, version)


def upsert(previous: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not in ``changes``, plus all of ``changes``.

    Keys are matched NULL-safely, so a NULL installer or segment is a key like any other.
    """
    if previous is None:
        return changes
    prev = previous.select(*changes.columns)
    cond = None
    for k in keys:
        c = prev[k].eqNullSafe(changes[k])
        cond = c if cond is None else cond & c
    kept = prev.join(changes.select(*keys), cond, "left_anti")
    return kept.unionByName(changes)
