"""Checks of the dimension tables before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The categories a cohort package may carry.
KNOWN_CATEGORIES = ("llm_sdk", "framework", "vector_rag", "infra", "baseline")


def _padded(col: str):
    return F.col(col).rlike(r"^\s|\s$")


def cohort_problems(cohort: DataFrame) -> DataFrame:
    """One row per cohort row and problem: duplicate_package, null_category,
    unknown_category, package_whitespace, label_whitespace."""
    dup = F.count(F.lit(1)).over(Window.partitionBy("package")) > 1
    checks = [
        ("duplicate_package", dup),
        ("null_category", F.col("category").isNull()),
        ("unknown_category", F.col("category").isNotNull()
         & ~F.col("category").isin(*KNOWN_CATEGORIES)),
        ("package_whitespace", F.coalesce(_padded("package"), F.lit(False))),
        ("label_whitespace", F.coalesce(_padded("label"), F.lit(False))),
    ]
    flagged = cohort.select("package", F.array(*[
        F.when(cond, F.lit(name)) for name, cond in checks]).alias("problems"))
    return (flagged.select("package", F.explode("problems").alias("problem"))
                   .where(F.col("problem").isNotNull()))
