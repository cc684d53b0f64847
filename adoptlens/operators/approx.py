"""Sketch-based and bounded-error summaries of the whole download log.

These answer questions about every project in the index, where the number of
(month, project) groups grows with the index rather than with the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions import utc_month, value_ranks


def month_project_counts(log: DataFrame) -> DataFrame:
    """Row count per month and exact project name (partial aggregation absorbs hot names)."""
    return (log.select("ts", "project")
               .groupBy(utc_month("ts").alias("month"), "project")
               .agg(F.count(F.lit(1)).alias("downloads")))


def heavy_hitters(log: DataFrame, support: float = 0.01) -> DataFrame:
    """Per month, the projects holding at least ``support`` of the month's rows.

    Counts per (month, project) are exact: after map-side partial aggregation the
    shuffle carries one row per project and map task, which is smaller than shipping
    per-task frequency sketches.  Exact counts satisfy any additive error bound, and at
    most 1 / support projects can pass the threshold.
    """
    counts = month_project_counts(log)
    total = counts.groupBy("month").agg(F.sum("downloads").alias("total"))
    return (counts.join(total, "month").where(F.col("downloads") >= F.lit(support) * F.col("total"))
                  .select("month", "project", F.col("downloads").alias("est_downloads")))


# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2 ** 16) = 0.4%, a 32 KiB sketch per month and map task at most.
HLL_LG_K = 16


def hll_estimate(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Distinct count of ``col`` from a DataSketches HLL sketch.

    The sketch is exact while small (list and set modes) and switches to a fixed-size
    register array beyond that; sketches of map tasks are merged, so the shuffle carries
    one sketch per group and task whatever the input size.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def distinct_projects(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of distinct projects per month (relative standard error about 0.4%)."""
    return (log.select("ts", "project").where(F.col("project").isNotNull())
               .groupBy(utc_month("ts").alias("month"))
               .agg(hll_estimate("project", lg_k).alias("distinct_projects")))


def package_rank(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rank of each cohort package among all projects per month (1 + projects with more rows),
    with the month's number of distinct projects."""
    counts = month_project_counts(log).where(F.col("project").isNotNull())
    members = cohort.select(F.col("package").alias("project")).distinct()
    return (counts.join(members, "project", "left_semi").join(value_ranks(counts, "downloads", ["month"]), ["month", "downloads"])
                  .select("month", F.col("project").alias("package"), F.col("value_rank").alias("est_rank"),
                          F.col("keys").alias("projects")))


def project_size_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: number of projects and approximate p50, p90 and p99 of their row counts.

    ``percentile_approx`` keeps a bounded-size summary per month, so a month with
    millions of projects needs no full sort; rank error is at most 1 / accuracy.
    """
    counts = month_project_counts(log)
    q = F.percentile_approx("downloads", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("month")
                  .agg(F.count(F.lit(1)).cast("long").alias("projects"), q.alias("q"))
                  .select("month", "projects", F.col("q")[0].cast("long").alias("p50"),
                          F.col("q")[1].cast("long").alias("p90"),
                          F.col("q")[2].cast("long").alias("p99")))


def approx_stargazers(star_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of distinct actors per repo and month.

    ``star_rows`` has created_at, repo, actor_id.  The sketch is merged map-side, so a
    hot repository costs one sketch per task rather than a shuffle of its users.
    """
    return (star_rows.where(F.col("actor_id").isNotNull())
                     .groupBy(utc_month("created_at").alias("month"), "repo")
                     .agg(hll_estimate("actor_id", lg_k).alias("est_stargazers")))
