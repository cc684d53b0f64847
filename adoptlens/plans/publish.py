"""Rebuild the stored tables of the report and publish them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.operators import replay, rollups
from adoptlens.plans.common import kept, table
from adoptlens.plans.replay_jobs import chosen_entries
from adoptlens.sources import sinks

JOB = "publish_tables"


def published_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """A table of the current edition: downloads, stars, cohort or installer_share."""
    return kept(spark, tables_dir, JOB).table(name)


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four tables of the report from the archives and the log, and publish them as one edition.

    They are ``downloads`` and ``stars``, replayed from the archives, the ``cohort`` as it is, and
    ``installer_share``, the downloads per package and installer. If one fails, the edition before stays
    the current one. Returns a row per table: its rows, and its first and latest month.
    """
    cohort, log = table(spark, tables_dir, "cohort"), table(spark, tables_dir, "revision_log")
    stars = replay.replay_stars(log, table(spark, tables_dir, "rank_archive"), table(spark, tables_dir, "aliases"))
    tables = kept(spark, tables_dir, JOB).publish({
        "downloads": sinks.sorted_table(replay.replay_downloads(chosen_entries(spark, tables_dir), cohort),
                                        ["month", "package"], schemas.MONTHLY_DOWNLOADS),
        "stars": sinks.sorted_table(stars.select("month", "repo", "cumulative_stars", "new_stars"), ["month", "repo"]),
        "cohort": cohort,
        "installer_share": rollups.installer_breakdown(table(spark, tables_dir, "download_log"), cohort)})
    return reduce(DataFrame.union, [_summary(name, rows) for name, rows in tables.items()])


def _summary(name: str, rows: DataFrame) -> DataFrame:
    month = F.col("month") if "month" in rows.columns else F.lit(None).cast("date")
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.min(month).alias("first_month"),
                    F.max(month).alias("latest_month")).select(F.lit(name).alias("table_name"), "*")
