"""Build the report once: materialise the monthly tables, run every report query over
them and freeze each result as JSON files.

The monthly download and star tables are computed from the raw logs once and written
to the output folder (which also cuts the lineage of everything after), so the
report queries read a few thousand pre-aggregated rows instead of rescanning the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.operators import report, series
from adoptlens.plans.common import as_series, monthly_downloads, monthly_stars, table
from adoptlens.session import new_run_dir
from adoptlens.sources import sinks


def report_queries(monthly: DataFrame, stars: DataFrame, cohort: DataFrame,
                   bridge: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The report's queries over the monthly tables, with their display order."""
    gap = report.hype_gap(stars, bridge, monthly)
    members = as_series(monthly).where(F.col("key").isin(*report.FRAMEWORK_WAR))
    return {
        "cohort_totals": (report.cohort_totals(monthly, cohort), []),
        "latest_month_ai_total": (report.latest_month_ai_total(monthly, cohort), []),
        "segment_series": (report.segment_series(monthly, cohort), ["month", "segment"]),
        "framework_war_series": (report.member_series(monthly, cohort, report.FRAMEWORK_WAR),
                                 ["month", "package"]),
        "compute_tell_series": (report.member_series(monthly, cohort, report.COMPUTE_TELL),
                                ["month", "package"]),
        "scale_check": (report.scale_check(monthly, cohort), [F.desc("downloads")]),
        "star_curves": (report.star_curves(stars), ["month", "repo"]),
        "hype_gap": (gap, [F.desc("installs_per_star")]),
        "rank_divergence": (report.rank_divergence(gap), ["star_rank"]),
        "baseline_multiple": (report.baseline_multiple(monthly, cohort), ["package", "baseline"]),
        "lead_changes": (series.lead_changes(members), ["month"]),
        "run_rate": (report.run_rate(monthly, cohort), []),
    }


def build_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Freeze every report query as JSON under ``out_dir``; returns one row per result
    with its name, row count and folder."""
    out_dir = out_dir or new_run_dir(spark, "report")
    sinks.write_sorted_parquet(monthly_downloads(spark, tables_dir), f"{out_dir}/monthly_downloads",
                               ["month", "package"], schemas.MONTHLY_DOWNLOADS)
    sinks.write_sorted_parquet(monthly_stars(spark, tables_dir), f"{out_dir}/monthly_stars",
                               ["month", "repo"], schemas.MONTHLY_STARS)
    monthly = spark.read.parquet(f"{out_dir}/monthly_downloads")
    stars = spark.read.parquet(f"{out_dir}/monthly_stars")
    results = []
    for name, (df, order) in report_queries(monthly, stars, table(spark, tables_dir, "cohort"),
                                            table(spark, tables_dir, "bridge")).items():
        path = f"{out_dir}/results/{name}"
        sinks.write_json_result(df, path, order)
        results.append((name, path))
    frozen = [spark.read.json(p).select(F.lit(n).alias("report"), F.lit(p).alias("path"))
              for n, p in results]
    union = frozen[0]
    for f in frozen[1:]:
        union = union.unionByName(f)
    counts = union.groupBy("report", "path").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame(results, "report string, path string")
    return (names.join(counts, ["report", "path"], "left")
                 .select("report", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "path"))
