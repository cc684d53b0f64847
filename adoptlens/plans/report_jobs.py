"""Report jobs: headline figures and charts over the monthly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptlens.operators import growth, report, rollups
from adoptlens.plans.common import monthly_downloads, monthly_stars, stored_monthly_downloads, table


def cohort_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total downloads, non-baseline downloads and the latest month."""
    return report.cohort_totals(monthly_downloads(spark, tables_dir),
                                table(spark, tables_dir, "cohort"))


def latest_month_ai_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-baseline downloads in the latest month."""
    return report.latest_month_ai_total(stored_monthly_downloads(spark, tables_dir),
                                        table(spark, tables_dir, "cohort"))


def segment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly downloads per non-baseline segment: the headline chart."""
    return report.segment_series(monthly_downloads(spark, tables_dir),
                                 table(spark, tables_dir, "cohort"))


def framework_war_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines of six competing SDKs and frameworks under their labels."""
    return report.member_series(monthly_downloads(spark, tables_dir),
                                table(spark, tables_dir, "cohort"), report.FRAMEWORK_WAR)


def compute_tell_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines of five training and serving infrastructure packages."""
    return report.member_series(monthly_downloads(spark, tables_dir),
                                table(spark, tables_dir, "cohort"), report.COMPUTE_TELL)


def scale_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-month downloads of ten packages, baselines against AI packages."""
    return report.scale_check(stored_monthly_downloads(spark, tables_dir),
                              table(spark, tables_dir, "cohort"))


def star_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative star curves of six repositories."""
    return report.star_curves(monthly_stars(spark, tables_dir))


def latest_stars_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked repo's star total at its own latest month."""
    return report.latest_stars_per_repo(monthly_stars(spark, tables_dir))


def hype_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs per star of each bridged repository."""
    return report.hype_gap(monthly_stars(spark, tables_dir), table(spark, tables_dir, "bridge"),
                           stored_monthly_downloads(spark, tables_dir))


def hype_gap_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs per star of each bridged repository in every month with both figures."""
    return report.hype_gap_monthly(monthly_stars(spark, tables_dir),
                                   table(spark, tables_dir, "bridge"),
                                   monthly_downloads(spark, tables_dir))


def rank_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rank against install rank and the extremes of installs per star."""
    return report.rank_divergence(hype_gap(spark, tables_dir))


def category_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading package of each category in each month."""
    return report.category_leaders(monthly_downloads(spark, tables_dir),
                                   table(spark, tables_dir, "cohort"))


def baseline_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-baseline package's latest downloads over each baseline's."""
    return report.baseline_multiple(stored_monthly_downloads(spark, tables_dir),
                                    table(spark, tables_dir, "cohort"))


def run_rate(spark: SparkSession, tables_dir: str, target: float = 1e10) -> DataFrame:
    """Non-baseline share and months to add ``target`` downloads at the latest rate."""
    return report.run_rate(stored_monthly_downloads(spark, tables_dir),
                           table(spark, tables_dir, "cohort"), target)


def star_install_lag(spark: SparkSession, tables_dir: str, max_lag: int = 12) -> DataFrame:
    """Whether a repository's star growth runs ahead of its package's install growth, and by how long."""
    stars = rollups.canonical_monthly_stars(table(spark, tables_dir, "repo_events"), table(spark, tables_dir, "aliases"))
    return growth.star_install_lag(stars, table(spark, tables_dir, "bridge"), monthly_downloads(spark, tables_dir), max_lag)
