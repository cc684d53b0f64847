"""Shared inputs of the jobs: the monthly tables every report builds on."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from adoptlens.operators import rollups
from adoptlens.session import lasting_dir, new_run_dir
from adoptlens.sources import read_table
from adoptlens.sources.editions import Editions


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def monthly_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort downloads from the raw log (from 2019, mirrors excluded)."""
    return rollups.monthly_downloads(table(spark, tables_dir, "download_log"),
                                     table(spark, tables_dir, "cohort"))


def monthly_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly stars of tracked repositories under their current names."""
    return rollups.monthly_stars(table(spark, tables_dir, "repo_events"),
                                 table(spark, tables_dir, "aliases"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a rollup to the shared folder and read it back, so its raw table is scanned once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(spark: SparkSession, tables_dir: str, job: str) -> Editions:
    """The tables that ``job`` keeps for this tables folder, where later runs and other jobs find them."""
    return Editions(spark, lasting_dir(spark, job, tables_dir))


def keep(spark: SparkSession, tables_dir: str, job: str, tables: Mapping[str, DataFrame | Callable[[str], None]],
         out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the tables of a job, replacing those of its last run, and read them back.

    They are written below ``out_dir`` if that is given. Otherwise they are kept where :func:`kept`
    finds them, and replaced together once all are written.
    """
    if out_dir is None:
        return kept(spark, tables_dir, job).publish(tables)
    for name, table in tables.items():
        path = f"{out_dir}/{name}"
        table(path) if callable(table) else table.write.mode("overwrite").parquet(path)
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}


def stored_monthly_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`monthly_downloads` for reports that use the table several times."""
    return stored(monthly_downloads(spark, tables_dir), "monthly_downloads")


def as_series(monthly: DataFrame, key: str = "package", value: str = "downloads") -> DataFrame:
    """A ``key, month, value`` series view of a monthly table."""
    return monthly.selectExpr(f"`{key}` AS key", "month", f"`{value}` AS value")
