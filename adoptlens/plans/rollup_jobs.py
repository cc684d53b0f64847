"""Jobs over the raw download and repository-event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.operators import growth, history, projects, rollups
from adoptlens.plans.common import keep, monthly_downloads, monthly_stars, stored, table
from adoptlens.sources import sinks


def rollup_monthly_downloads(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Monthly downloads per cohort package from the raw log, mirrors excluded.

    Keeps the table as ``monthly_downloads``, sorted by month, package, and returns it in that order.
    """
    monthly = sinks.sorted_table(monthly_downloads(spark, tables_dir), ["month", "package"], schemas.MONTHLY_DOWNLOADS)
    tables = keep(spark, tables_dir, "rollup_monthly_downloads", {"monthly_downloads": monthly}, out_dir)
    return tables["monthly_downloads"].orderBy("month", "package")


def rollup_installer_breakdown(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """All-time downloads per cohort package and installer, mirrors included.

    Keeps the table as ``installer_breakdown`` and returns it ordered by package, downloads desc.
    """
    df = rollups.installer_breakdown(table(spark, tables_dir, "download_log"),
                                     table(spark, tables_dir, "cohort"))
    tables = keep(spark, tables_dir, "rollup_installer_breakdown", {"installer_breakdown": df}, out_dir)
    return tables["installer_breakdown"].orderBy(F.asc("package"), F.desc("downloads"))


def rollup_monthly_stars(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Monthly new stars and running totals per tracked repo (current names only).

    Keeps the table as ``monthly_stars``, sorted by month, repo, and returns it in that order.
    """
    monthly = sinks.sorted_table(monthly_stars(spark, tables_dir), ["month", "repo"], schemas.MONTHLY_STARS)
    tables = keep(spark, tables_dir, "rollup_monthly_stars", {"monthly_stars": monthly}, out_dir)
    return tables["monthly_stars"].orderBy("month", "repo")


def mirror_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of cohort downloads made by mirroring clients."""
    return rollups.mirror_traffic_share(table(spark, tables_dir, "download_log"),
                                        table(spark, tables_dir, "cohort"))


def installer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each installer's share of a cohort package's all-time downloads."""
    return rollups.installer_share(table(spark, tables_dir, "download_log"),
                                   table(spark, tables_dir, "cohort"))


def monthly_installer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how cohort downloads split across installers."""
    return rollups.monthly_installer_mix(table(spark, tables_dir, "download_log"),
                                         table(spark, tables_dir, "cohort"))


def python_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how each cohort package's downloads split across Python versions."""
    return rollups.python_version_mix(table(spark, tables_dir, "download_log"),
                                      table(spark, tables_dir, "cohort"))


def country_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how cohort downloads split across countries."""
    return rollups.country_mix(table(spark, tables_dir, "download_log"),
                               table(spark, tables_dir, "cohort"))


def wheel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, the share of each cohort package's downloads that were wheels."""
    return rollups.wheel_share(table(spark, tables_dir, "download_log"),
                               table(spark, tables_dir, "cohort"))


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how each package's downloads split across its major versions."""
    return rollups.version_adoption(table(spark, tables_dir, "download_log"))


def surge_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package's gain over the latest three months, split over client profiles."""
    return growth.surge_attribution(table(spark, tables_dir, "download_log"), table(spark, tables_dir, "cohort"))


def installed_version_age(spark: SparkSession, tables_dir: str, old_days: int = 365) -> DataFrame:
    """Per month and project, how old the versions are that clients install."""
    return projects.installed_version_age(table(spark, tables_dir, "download_log"), old_days)


def typosquat_candidates(spark: SparkSession, tables_dir: str, ratio: int = 100) -> DataFrame:
    """Projects whose name is one typo away from a far busier project's."""
    return projects.typosquat_candidates(table(spark, tables_dir, "download_log"), ratio)


def cohort_candidates(spark: SparkSession, tables_dir: str, min_months: int = 12) -> DataFrame:
    """Projects outside the cohort whose adoption follows one of its categories."""
    monthly = stored(rollups.all_project_monthly(table(spark, tables_dir, "download_log")), "project_months")
    return projects.cohort_candidates(monthly, table(spark, tables_dir, "cohort"), min_months)


def stargazer_engagement(spark: SparkSession, tables_dir: str, window: int = 90) -> DataFrame:
    """Per repository and month, how many new stargazers go on to take part."""
    return history.stargazer_engagement(table(spark, tables_dir, "repo_events"), table(spark, tables_dir, "aliases"), window)


def repo_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly stars, pushes and forks of each tracked repository, old names folded in."""
    return rollups.repo_activity(table(spark, tables_dir, "repo_events"),
                                 table(spark, tables_dir, "aliases"))


def near_miss_project_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log names that match a cohort package only after normalisation."""
    return rollups.near_miss_names(table(spark, tables_dir, "download_log"),
                                   table(spark, tables_dir, "cohort"))


def top_n_from_log(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Monthly top-``n`` busiest projects of the whole log (every row counts)."""
    monthly = rollups.all_project_monthly(table(spark, tables_dir, "download_log"),
                                          since=None, exclude_mirrors=False)
    return rollups.top_projects(monthly, n).withColumn("rank", F.col("rank").cast("int"))


def first_sighting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last and peak month of each cohort package in the monthly table."""
    return rollups.first_sighting(monthly_downloads(spark, tables_dir))


def daily_download_cube(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Daily counts by project, version, installer, Python, country and file type.

    Keeps them as ``daily_counts``, partitioned by month; the returned frame reads them back.
    """
    cube = rollups.daily_download_cube(table(spark, tables_dir, "download_log")).withColumn("month", F.trunc("date", "month"))
    tables = keep(spark, tables_dir, "daily_download_cube", {
        "daily_counts": lambda path: sinks.write_partitioned_parquet(cube, path, ["month"], ["date", "project"])}, out_dir)
    return tables["daily_counts"].select(
        "date", "project", "version", "installer", "python", "country_code", "file_type",
        "downloads")


def rollup_from_daily_counts(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Monthly downloads per cohort package and installer from stored daily counts.

    It keeps ``daily_counts`` and, from these, ``monthly_downloads`` (from 2019, mirrors excluded) and
    ``installer_breakdown`` (all time, mirrors included), without rereading the raw log.
    """
    daily = daily_download_cube(spark, tables_dir, out_dir)
    counts = stored(rollups.monthly_installer_counts(daily, table(spark, tables_dir, "cohort")),
                    "monthly_installer_counts")
    counted = counts.where(F.col("month") >= F.lit(rollups.HISTORY_START)).where(
        F.col("installer").isNull() | ~F.col("installer").isin(*rollups.MIRROR_INSTALLERS))
    keep(spark, tables_dir, "rollup_from_daily_counts", {
        "monthly_downloads": sinks.sorted_table(counted.groupBy("month", "package").agg(F.sum("downloads").alias("downloads")),
                                                ["month", "package"], schemas.MONTHLY_DOWNLOADS),
        "installer_breakdown": counts.groupBy("package", "installer").agg(F.sum("downloads").alias("downloads"))}, out_dir)
    return counts


def rollup_all_projects(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Monthly downloads of every project in the log, mirrors excluded; kept as ``project_months``."""
    df = rollups.all_project_monthly(table(spark, tables_dir, "download_log"))
    return keep(spark, tables_dir, "rollup_all_projects",
                {"project_months": sinks.sorted_table(df, ["month", "project"])}, out_dir)["project_months"]


def normalized_project_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly downloads per normalised project name, with the number of spellings."""
    return rollups.normalized_project_monthly(table(spark, tables_dir, "download_log"))


def fastest_growing_projects(spark: SparkSession, tables_dir: str,
                             min_end: int = 1000) -> DataFrame:
    """Every busy project ranked by growth over the last twelve months."""
    monthly = rollups.all_project_monthly(table(spark, tables_dir, "download_log"), since=None)
    return rollups.fastest_growing(stored(monthly, "project_months"), min_end)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many rows were stored after later-timed rows, and how late."""
    return rollups.late_arrival_profile(table(spark, tables_dir, "download_log"))


def dedupe_repo_events(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Drop redelivered events (one row per event id) and keep the clean table as ``repo_events``."""
    clean = rollups.dedupe_events(table(spark, tables_dir, "repo_events"))
    return keep(spark, tables_dir, "dedupe_repo_events", {"repo_events": clean}, out_dir)["repo_events"]


def canonical_monthly_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly stars with events under old repository names folded into the current name."""
    return rollups.canonical_monthly_stars(table(spark, tables_dir, "repo_events"),
                                           table(spark, tables_dir, "aliases"))


def unique_stargazers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distinct stargazers per tracked repo and how many are new to it."""
    return rollups.unique_stargazers(table(spark, tables_dir, "repo_events"),
                                     table(spark, tables_dir, "aliases"))
