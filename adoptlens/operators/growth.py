"""Where growth comes from, and whether attention runs ahead of use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import correlation, month_index, utc_instant, utc_month
from adoptlens.operators import rollups

#: What tells one kind of client from another.
PROFILE = ["installer", "python", "country_code"]


def surge_attribution(log: DataFrame, cohort: DataFrame, months: int = 3) -> DataFrame:
    """Each cohort package's gain over the latest ``months`` months, split over client profiles.

    A profile is a combination of installer, Python version and country, each of which may be NULL.
    The latest month is found first, so the second scan reads two months of the log only. The gains
    of a package's profiles add up to its gain; a large share held by one profile points to an
    automated pipeline rather than to broad adoption.
    """
    rows = rollups.cohort_log_rows(log, cohort, columns=("ts", "project", *PROFILE))
    end = rows.agg(F.max(utc_month("ts"))).first()[0] or rollups.HISTORY_START
    at = end.year * 12 + end.month - 1 - months
    base, after_base = (utc_instant(dt.date(t // 12, t % 12 + 1, 1)) for t in (at, at + 1))
    in_end = F.col("ts") >= utc_instant(end)
    near = rows.where(in_end | (F.col("ts") >= base) & (F.col("ts") < after_base))
    counts = near.groupBy(F.col("project").alias("package"), *PROFILE).agg(
        F.count(F.when(~in_end, 1)).alias("base_downloads"), F.count(F.when(in_end, 1)).alias("end_downloads"))
    counts = counts.withColumn("gain", F.col("end_downloads") - F.col("base_downloads"))
    package = Window.partitionBy("package")
    return counts.select(
        "package", *PROFILE, "base_downloads", "end_downloads", "gain",
        F.try_divide("gain", F.sum("gain").over(package)).alias("gain_share"),
        F.rank().over(package.orderBy(F.desc("gain"))).cast("long").alias("gain_rank"))


def monthly_growth(series: DataFrame, key: str, value: str) -> DataFrame:
    """``key, t, growth``: log growth from one calendar month (number ``t`` - 1) to the next.

    A month without a value has no growth, and neither has the month after it.
    """
    before = Window.partitionBy(key).orderBy("t")
    rows = series.select(key, month_index("month").alias("t"), F.col(value).cast("double").alias("value"))
    rows = rows.select(key, "t", "value", F.lag("t").over(before).alias("last_t"), F.lag("value").over(before).alias("last"))
    return rows.where("t = last_t + 1 and value > 0 and last > 0").select(key, "t", F.log(F.col("value") / F.col("last")).alias("growth"))


def star_install_lag(stars: DataFrame, bridge: DataFrame, monthly: DataFrame, max_lag: int = 12) -> DataFrame:
    """Correlation of a repository's star growth with its package's install growth some months later.

    One row per bridged pair and lag from 0 to ``max_lag`` months. ``months`` counts the pairs of growth
    rates; with fewer than 3, or a rate that never changes, there is no correlation. The lag at which it
    peaks tells by how many months attention runs ahead of use. Growth rates ignore the size of a
    series, so a package that counts every install twice gives the same rows.
    """
    pairs = bridge.select("repo", "package", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    attention = monthly_growth(stars, "repo", "new_stars").select("repo", "t", F.col("growth").alias("x"))
    use = monthly_growth(monthly, "package", "downloads").select("package", F.col("t").alias("later"), F.col("growth").alias("y"))
    both = pairs.join(attention, "repo").withColumn("later", F.col("t") + F.col("lag")).join(use, ["package", "later"])
    found = both.groupBy("repo", "package", "lag").agg(
        F.count(F.lit(1)).alias("months"),
        F.when(F.count(F.lit(1)) >= 3, correlation("x", "y")).alias("correlation"))
    return pairs.join(found, ["repo", "package", "lag"], "left").select(
        "repo", "package", "lag", F.coalesce("months", F.lit(0)).alias("months"), "correlation")
