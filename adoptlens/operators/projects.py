"""Searches and measures over every project of the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import correlation, normalize_name, utc_date
from adoptlens.operators import rollups
from adoptlens.operators.report import is_ai


def _counted():
    return F.col("installer").isNull() | ~F.col("installer").isin(*rollups.MIRROR_INSTALLERS)


def installed_version_age(log: DataFrame, old_days: int = 365) -> DataFrame:
    """Per month and project: how old the versions are that clients install.

    A version's age counts from its first day in the log, whoever downloaded it, so it is a lower
    bound. The log is first counted by day and version; medians come from the counts per age, so no task
    holds a project's downloads.
    """
    days = log.groupBy("project", "version", utc_date("ts").alias("day")).agg(F.count(F.when(_counted(), 1)).alias("n"))
    first = F.min("day").over(Window.partitionBy("project", "version"))
    ages = days.withColumn("age", F.datediff("day", first)).where((F.col("n") > 0) & (F.col("day") >= F.lit(rollups.HISTORY_START)))
    ages = ages.groupBy(F.trunc("day", "month").alias("month"), "project", "age").agg(F.sum("n").alias("n"))
    line = Window.partitionBy("month", "project")
    ages = ages.withColumns({"total": F.sum("n").over(line), "up_to": F.sum("n").over(line.orderBy("age"))})
    return ages.groupBy("month", "project").agg(
        F.sum("n").alias("downloads"), (F.sum(F.col("n") * F.col("age")) / F.sum("n")).alias("mean_age"),
        F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("age"))).alias("median_age"),
        (F.sum(F.when(F.col("age") > old_days, F.col("n")).otherwise(0)) / F.sum("n")).alias("old_share"))


def typosquat_candidates(log: DataFrame, ratio: int = 100) -> DataFrame:
    """Pairs of projects whose names are one typo apart, where ``target`` is far busier than ``suspect``.

    A typo inserts, deletes or replaces a character or swaps two neighbours. Two such names have a
    text in common once one character is left out of either or both, so names meet over these texts
    rather than pair by pair.
    """
    names = log.where(_counted()).groupBy("project").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("seen"))
    names = names.groupBy(normalize_name("project").alias("name")).agg(F.sum("n").alias("n"), F.min("seen").alias("seen"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.struct(
        F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name"))).alias("text"),
        at.alias("at"), F.substring("name", at, F.lit(1)).alias("sign")))
    whole = F.array(F.struct(F.col("name").alias("text"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("sign")))
    texts = names.select("name", "n", "seen", F.explode(F.when(F.length("name") > 0, F.concat(whole, shorter)).otherwise(whole)).alias("part"))
    texts = texts.select("name", "n", "seen", "part.*")
    busy = texts.where(F.col("n") >= ratio).select("text", *[F.col(c).alias(f"{c}_t") for c in ("name", "n", "at", "sign")])
    # Leaving out one character on each side: the same place is a replacement, neighbouring places and
    # the same character a swap.
    one = F.expr("(at is null) <> (at_t is null) or at = at_t or (abs(at - at_t) = 1 and sign = sign_t)")
    pairs = texts.join(busy, "text").where((F.col("n_t") >= ratio * F.col("n")) & (F.col("name") != F.col("name_t")) & one)
    return pairs.select(F.col("name").alias("suspect"), F.col("name_t").alias("target"), F.col("n").alias("suspect_downloads"),
                        F.col("n_t").alias("target_downloads"), utc_date("seen").alias("first_seen")).distinct()


def cohort_candidates(monthly: DataFrame, cohort: DataFrame, min_months: int = 12) -> DataFrame:
    """Projects outside the cohort whose share of all downloads moves with that of a cohort category.

    ``monthly`` (month, project, downloads) covers every project. Shares are compared on a log scale, over
    the months in which both have downloads; at least ``min_months`` are needed.
    """
    total = monthly.groupBy("month").agg(F.sum("downloads").alias("total"))
    latest = total.agg(F.max("month")).first()[0]
    tracked = cohort.select(F.col("package").alias("project"), "category").where(F.col("project").isNotNull())
    groups = monthly.join(tracked.where(is_ai()), "project").groupBy("category", "month").agg(F.sum("downloads").alias("d"))
    groups = groups.join(total, "month").select("category", "month", "total", (F.col("d") / F.col("total")).alias("y"))
    others = monthly.join(tracked, "project", "left_anti")
    both = others.join(groups, "month").select("project", "category", (F.col("downloads") / F.col("total")).alias("x"), "y")
    found = both.groupBy("project", "category").agg(
        F.count(F.lit(1)).alias("months"), correlation(F.log("x"), F.log("y")).alias("correlation")).where(F.col("months") >= min_months)
    now = others.where(F.col("month") == F.lit(latest)).select("project", F.col("downloads").alias("latest_downloads"))
    return found.join(now, "project", "left").select("project", "category", "months", "correlation",
                                                     F.coalesce("latest_downloads", F.lit(0)).alias("latest_downloads"))
