"""Series analytics jobs over the monthly download and star tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import report, series, trends
from adoptlens.plans.common import as_series, monthly_stars, stored_monthly_downloads, table

# Baskets compared in the report.
API_CLIENTS = ("promptly", "tokenwire", "routerly", "chainweave")
SERVING_INFRA = ("tensorkit", "transformo", "servellm", "speedup", "adaptr")
SDK_BASKET = ("promptly", "tokenwire", "routerly")
FRAMEWORK_BASKET = ("chainweave", "graphflow", "indexloom")
DEFAULT_BASE_MONTH = dt.date(2022, 10, 1)
DEFAULT_EVENT_DATE = dt.date(2022, 12, 1)


def _downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_series(stored_monthly_downloads(spark, tables_dir))


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package's downloads against the same month one year earlier."""
    return series.year_over_year(_downloads(spark, tables_dir))


def growth_multiple(spark: SparkSession, tables_dir: str,
                    base_month: dt.date = DEFAULT_BASE_MONTH) -> DataFrame:
    """How many times larger each package's latest month is than ``base_month``."""
    return series.growth_multiple(_downloads(spark, tables_dir), base_month)


def growth_before_after(spark: SparkSession, tables_dir: str,
                        event_date: dt.date = DEFAULT_EVENT_DATE) -> DataFrame:
    """Linear slope and compound monthly growth before and after ``event_date``."""
    return series.growth_before_after(_downloads(spark, tables_dir), event_date)


def inflection_points(spark: SparkSession, tables_dir: str, min_segment: int = 6) -> DataFrame:
    """Take-off month of each package and a possible second acceleration."""
    return series.inflection_points(_downloads(spark, tables_dir), min_segment)


def _members(spark, tables_dir, members=report.FRAMEWORK_WAR):
    return _downloads(spark, tables_dir).where(F.col("key").isin(*members))


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which the download lead among the competing packages changes hands."""
    return series.lead_changes(_members(spark, tables_dir))


def leader_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who leads the competing packages at the end of the table, by how much, since when."""
    all_rows = _downloads(spark, tables_dir)
    members = all_rows.where(F.col("key").isin(*report.FRAMEWORK_WAR))
    return series.leader_margin(members, end=series.end_month(all_rows))


def growth_concentration(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Share of each package's gain since first sighting made in the final months."""
    return series.growth_concentration(_downloads(spark, tables_dir), months)


def plateau_runs(spark: SparkSession, tables_dir: str, lookback: int = 3, tol: float = 0.05,
                 min_len: int = 3) -> DataFrame:
    """Runs of months in which a package's downloads stay flat against a look-back month."""
    return series.plateau_runs(_downloads(spark, tables_dir), lookback, tol, min_len)


def basket_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly downloads of API client packages per download of serving infrastructure."""
    return series.basket_ratio(_downloads(spark, tables_dir), API_CLIENTS, SERVING_INFRA)


def indexed_growth(spark: SparkSession, tables_dir: str,
                   base_month: dt.date = DEFAULT_BASE_MONTH) -> DataFrame:
    """Each package indexed to 100 at its first month on or after ``base_month``."""
    return series.indexed_growth(_downloads(spark, tables_dir), base_month)


def share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shares of the SDK and framework baskets and their monthly change."""
    return series.basket_shares(_downloads(spark, tables_dir),
                                {"sdk": SDK_BASKET, "framework": FRAMEWORK_BASKET})


def category_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each non-baseline category and its change from the month before."""
    monthly = stored_monthly_downloads(spark, tables_dir)
    rows = report.with_cohort(monthly, table(spark, tables_dir, "cohort"), ["category"]) \
        .where(report.is_ai()).select("month", "category", F.col("downloads").alias("value"))
    return series.shares_by_group(rows, "category")


def time_to_threshold(spark: SparkSession, tables_dir: str, threshold: float = 50000) -> DataFrame:
    """Months from a repository's first star month until its total reaches ``threshold``."""
    stars = as_series(monthly_stars(spark, tables_dir), key="repo", value="cumulative_stars")
    return series.time_to_threshold(stars, threshold).withColumnRenamed("key", "repo")


def segment_ranking(spark: SparkSession, tables_dir: str, lookback: int = 18) -> DataFrame:
    """Segments present at the end ranked by size and by growth over ``lookback`` months."""
    seg = report.segment_series(stored_monthly_downloads(spark, tables_dir),
                                table(spark, tables_dir, "cohort"))
    return series.rank_keys(as_series(seg, key="segment"), lookback)


def validate_annotations(spark: SparkSession, tables_dir: str, tol: float = 0.01) -> DataFrame:
    """Proposed chart marks whose point exists and whose claimed value is close enough."""
    return series.validate_annotations(table(spark, tables_dir, "marks"),
                                       _downloads(spark, tables_dir), tol)


def merge_renamed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines with each renamed package's old and new names summed."""
    return series.merge_renamed(_downloads(spark, tables_dir),
                                table(spark, tables_dir, "package_renames"))


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent log-linear trend of each package and its next three months."""
    return trends.trend_forecast(_downloads(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the trend forecast predicted each package one to three months ahead."""
    return trends.forecast_backtest(_downloads(spark, tables_dir))


def anomaly_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a package breaks sharply from its own recent trend."""
    return trends.anomaly_months(_downloads(spark, tables_dir))
