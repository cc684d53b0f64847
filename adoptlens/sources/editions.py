"""Stored tables that are replaced as a whole and keep their place between runs.

An edition is a set of Parquet tables written under one number. It goes to a slot that neither the
current edition nor the one before uses, and becomes current when its number is appended to
the list of editions, in one file. A job that fails before that leaves the current edition as it is, and its
next run writes the same slot again. Slots are reused in turn, so old editions don't pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The current edition, the one before for those who still read it, and the one being written.
SLOTS = 3


class Editions:
    """The tables stored under the folder ``root``, which nothing else may use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self, before: int | None = None) -> int | None:
        """Number of the current edition, or of the last one below ``before``."""
        try:
            numbers = self.spark.read.schema("edition long").parquet(f"{self.root}/editions")
        except AnalysisException:
            return None
        if before is not None:
            numbers = numbers.where(F.col("edition") < before)
        return numbers.agg(F.max("edition")).first()[0]

    def _path(self, edition: int, name: str) -> str:
        return f"{self.root}/slot-{edition % SLOTS}/{name}"

    def table(self, name: str, before: int | None = None) -> DataFrame | None:
        """Table ``name`` of the current edition (or of the last one below ``before``), if there is one."""
        edition = self.latest(before)
        return None if edition is None else self.spark.read.parquet(self._path(edition, name))

    def publish(self, tables: Mapping[str, DataFrame | Callable[[str], None]],
                edition: int | None = None) -> dict[str, DataFrame]:
        """Write all ``tables``, then make them the current edition; returns them as stored.

        A table is a DataFrame, or a function that writes it to the path it is given, replacing what
        is there. ``edition`` repeats an update under its own number; by default the next is taken.
        """
        if edition is None:
            latest = self.latest()
            edition = 0 if latest is None else latest + 1
        for name, table in tables.items():
            path = self._path(edition, name)
            table(path) if callable(table) else table.write.mode("overwrite").parquet(path)
        self.spark.range(edition, edition + 1, 1, 1).toDF("edition").write.mode("append").parquet(f"{self.root}/editions")
        return {name: self.spark.read.parquet(self._path(edition, name)) for name in tables}
