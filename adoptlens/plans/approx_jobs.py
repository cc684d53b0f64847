"""Whole-index summaries with bounded error, and other misc jobs over the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptlens.operators import approx, quality, renames, rollups, shapes
from adoptlens.plans.common import as_series, keep, stored_monthly_downloads, table


def approx_top_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the projects holding at least 1% of all downloads, with their counts."""
    return approx.heavy_hitters(table(spark, tables_dir, "download_log"))


def approx_distinct_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct projects downloaded each month."""
    return approx.distinct_projects(table(spark, tables_dir, "download_log"))


def approx_package_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each cohort package among all projects per month."""
    return approx.package_rank(table(spark, tables_dir, "download_log"),
                               table(spark, tables_dir, "cohort"))


def approx_project_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: projects, and p50 / p90 / p99 of downloads per project."""
    return approx.project_size_quantiles(table(spark, tables_dir, "download_log"))


def approx_stargazers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated monthly distinct stargazers per tracked repository, old names folded in."""
    rows = rollups.canonical_star_rows(table(spark, tables_dir, "repo_events"),
                                       table(spark, tables_dir, "aliases"), extra=("actor_id",))
    return approx.approx_stargazers(rows)


def rename_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every renamed package resolved through chains of renames to its final name."""
    return renames.resolve_renames(table(spark, tables_dir, "package_renames"))


def cohort_dimension_check(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Problems of the cohort dimension; the checked dimension is kept as ``cohort``."""
    cohort = table(spark, tables_dir, "cohort")
    return quality.cohort_problems(keep(spark, tables_dir, "cohort_dimension_check", {"cohort": cohort}, out_dir)["cohort"])


def trajectory_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cohort packages grouped by the shape of their adoption curves."""
    return shapes.trajectory_clusters(as_series(stored_monthly_downloads(spark, tables_dir)), k)
