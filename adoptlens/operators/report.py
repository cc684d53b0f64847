"""Report queries over the monthly tables.

``monthly`` is a flow table ``month, package, downloads`` (summable over time);
``stars`` is a level table ``month, repo, new_stars, cumulative_stars`` (never summed
over time).  Dimensions are joined through a size-checked broadcast, and scalar
"latest month" values are computed before any member filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BASELINE = "baseline"

# Display names of the non-baseline segments, by cohort category.
SEGMENT_NAMES = {
    "llm_sdk": "LLM SDKs",
    "framework": "Frameworks & agents",
    "vector_rag": "Vector DBs & RAG",
    "infra": "Training & serving infra",
}

# Competing SDKs and frameworks of the headline comparison.
FRAMEWORK_WAR = ("chainweave", "graphflow", "indexloom", "promptly", "tokenwire", "routerly")
# Training and serving infrastructure packages whose downloads track compute spend.
COMPUTE_TELL = ("tensorkit", "transformo", "servellm", "speedup", "adaptr")
# Packages compared in the latest month: four baselines and six AI packages.
SCALE_CHECK = ("httpkit", "cloudsdk", "numarray", "tableframe", "routerly", "promptly",
               "chainweave", "modelhub-hub", "transformo", "tokenwire")
# Repositories whose star curves are charted.
STAR_CURVES = ("lbind/localllm", "lbind/llamabind", "chainweave/chainweave",
               "modelhub/transformo", "servellm-project/servellm", "autonomo/autonomo")


def is_ai(category: str = "category"):
    """Non-baseline: category present and not 'baseline' (an unlisted category counts)."""
    return F.col(category).isNotNull() & (F.col(category) != BASELINE)


def with_cohort(monthly: DataFrame, cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    dim = cohort.select("package", *columns)
    return monthly.join(dim, "package")


def latest_month(monthly: DataFrame):
    """The greatest month of the whole table, as a scalar-subquery column.

    Taken before any member filter, so it is the end of the whole table.  Catalyst
    evaluates it once and uses it as a literal filter in the outer plan.
    """
    return monthly.select(F.max("month")).scalar()


def cohort_totals(monthly: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row: total downloads, non-baseline downloads and the latest month."""
    joined = with_cohort(monthly, cohort, ["category"])
    return joined.agg(F.sum("downloads").cast("long").alias("total_downloads"),
                      F.sum(F.when(is_ai(), F.col("downloads"))).cast("long").alias("ai_downloads"),
                      F.max("month").alias("latest_month"))


def latest_month_ai_total(monthly: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row: non-baseline downloads in the latest month of the whole table."""
    joined = (with_cohort(monthly, cohort, ["category"])
              .where(F.col("month") == latest_month(monthly))
              .where(is_ai()))
    return joined.agg(F.sum("downloads").cast("long").alias("ai_monthly"))


def segment_of(category: str = "category"):
    expr = None
    for cat, name in SEGMENT_NAMES.items():
        expr = (F.when(F.col(category) == cat, F.lit(name)) if expr is None
                else expr.when(F.col(category) == cat, F.lit(name)))
    return expr


def segment_series(monthly: DataFrame, cohort: DataFrame) -> DataFrame:
    """Monthly downloads per non-baseline segment; unlisted categories form a NULL segment."""
    joined = with_cohort(monthly, cohort, ["category"]).where(is_ai())
    return (joined.groupBy("month", segment_of().alias("segment"))
                  .agg(F.sum("downloads").cast("long").alias("downloads"))
                  .orderBy(F.asc("month"), F.asc_nulls_last("segment")))


def member_series(monthly: DataFrame, cohort: DataFrame, members: Sequence[str]) -> DataFrame:
    """Monthly lines of the member packages under their display labels (``package`` holds
    the label), ordered by month then label."""
    rows = monthly.where(F.col("package").isin(*members))
    joined = with_cohort(rows, cohort, ["label"])
    return (joined.select("month", F.col("label").alias("package"), "downloads")
                  .orderBy("month", "package"))


def scale_check(monthly: DataFrame, cohort: DataFrame, members: Sequence[str] = SCALE_CHECK
                ) -> DataFrame:
    """Latest-month downloads of the members, tagged baseline or AI cohort, largest first."""
    rows = (monthly.where(F.col("package").isin(*members))
                   .where(F.col("month") == latest_month(monthly)))
    joined = with_cohort(rows, cohort, ["category", "label"])
    kind = F.when(F.col("category") == BASELINE, F.lit("Boring baseline")).otherwise(F.lit("AI cohort"))
    return (joined.select(F.col("label").alias("package"), kind.alias("kind"), "downloads")
                  .orderBy(F.desc("downloads")))


def star_curves(stars: DataFrame, repos: Sequence[str] = STAR_CURVES) -> DataFrame:
    return (stars.where(F.col("repo").isin(*repos))
                 .select("month", "repo", "cumulative_stars").orderBy("month", "repo"))


def latest_stars_per_repo(stars: DataFrame) -> DataFrame:
    """Each repo's cumulative stars at its own latest month (not necessarily its highest)."""
    return stars.groupBy("repo").agg(
        F.max_by("cumulative_stars", "month").alias("cumulative_stars"))


def hype_gap(stars: DataFrame, bridge: DataFrame, monthly: DataFrame) -> DataFrame:
    """Installs per star: latest-month downloads of each bridged package against its repo's
    latest star total.  Ordered by installs_per_star descending."""
    latest_stars = latest_stars_per_repo(stars).withColumnRenamed("cumulative_stars", "stars")
    latest_dl = (monthly.where(F.col("month") == latest_month(monthly))
                        .select("package", "downloads"))
    joined = (latest_stars.join(bridge.select("repo", "package"), "repo")
                          .join(latest_dl, "package"))
    ratio = F.round(F.try_divide(F.col("downloads").cast("double"),
                                 F.col("stars").cast("double")), 0)
    ratio = F.when(F.col("stars") != 0, ratio)
    return (joined.select("repo", "stars", F.col("downloads").alias("monthly_installs"),
                          ratio.alias("installs_per_star"))
                  .orderBy(F.desc_nulls_last("installs_per_star")))


def hype_gap_monthly(stars: DataFrame, bridge: DataFrame, monthly: DataFrame) -> DataFrame:
    """Installs per star for each bridged repo in every month where both figures exist."""
    joined = (stars.join(bridge.select("repo", "package"), "repo")
                   .join(monthly, ["package", "month"]))
    ratio = F.when(F.col("cumulative_stars") != 0,
                   F.col("downloads") / F.col("cumulative_stars"))
    return joined.select("month", "repo", "package",
                         F.col("cumulative_stars").alias("stars"),
                         F.col("downloads").alias("installs"),
                         ratio.alias("installs_per_star"))


def rank_divergence(gap: DataFrame) -> DataFrame:
    """Star rank against install rank, flagging the lowest and highest installs per star.

    ``gap`` is the (bounded: one row per bridged pair) hype-gap result, so the global
    windows here run over a handful of rows.
    """
    all_rows = Window.partitionBy(F.lit(1))
    star_rank = F.rank().over(Window.orderBy(F.desc("stars"))).cast("long")
    install_rank = F.rank().over(Window.orderBy(F.desc("monthly_installs"))).cast("long")
    lo = F.min("installs_per_star").over(all_rows)
    hi = F.max("installs_per_star").over(all_rows)
    ranked = gap.select("repo", "installs_per_star", star_rank.alias("star_rank"),
                        install_rank.alias("install_rank"), lo.alias("lo"), hi.alias("hi"))
    return ranked.select(
        "repo", "star_rank", "install_rank",
        (F.col("install_rank") - F.col("star_rank")).alias("rank_gap"),
        F.coalesce(F.col("installs_per_star") == F.col("lo"), F.lit(False)).alias("is_lowest"),
        F.coalesce(F.col("installs_per_star") == F.col("hi"), F.lit(False)).alias("is_highest"))


def category_leaders(monthly: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per month and (non-NULL) category: the package with most downloads and its share."""
    joined = with_cohort(monthly, cohort, ["category"]).where(F.col("category").isNotNull())
    leader = F.min_by(F.struct("package", "downloads"),
                      F.struct((-F.col("downloads")).alias("neg"), F.col("package")))
    grouped = (joined.groupBy("month", "category")
                     .agg(leader.alias("lead"), F.sum("downloads").alias("total")))
    return grouped.select("month", "category", F.col("lead.package").alias("leader"),
                          F.col("lead.downloads").alias("downloads"),
                          (F.col("lead.downloads") / F.col("total")).alias("share"))


def baseline_multiple(monthly: DataFrame, cohort: DataFrame) -> DataFrame:
    """Latest-month downloads of each non-baseline package over each baseline package's.

    The pairing is an equi-join on the latest month; the baseline side is a handful of
    packages and small.
    """
    latest = with_cohort(monthly.where(F.col("month") == latest_month(monthly)), cohort,
                         ["category"])
    ai = latest.where(is_ai()).select("month", "package", "downloads")
    base = latest.where(F.col("category") == BASELINE).select(
        "month", F.col("package").alias("baseline"), F.col("downloads").alias("base_downloads"))
    pairs = ai.join(base, "month")
    return pairs.select("package", "baseline",
                        F.try_divide(F.col("downloads").cast("double"),
                                     F.col("base_downloads").cast("double")).alias("ratio"))


def run_rate(monthly: DataFrame, cohort: DataFrame, target: float = 1e10) -> DataFrame:
    """Non-baseline share of all downloads and months to add ``target`` at the latest rate.

    Totals and the latest-month total come out of one aggregation over the monthly
    table, with the latest month as a scalar subquery.
    """
    joined = with_cohort(monthly, cohort, ["category"]).withColumn("end", latest_month(monthly))
    agg = joined.agg(
        F.sum("downloads").cast("long").alias("total_downloads"),
        F.sum(F.when(is_ai(), F.col("downloads"))).cast("long").alias("ai_downloads"),
        F.sum(F.when(is_ai() & (F.col("month") == F.col("end")),
                     F.col("downloads"))).cast("long").alias("ai_monthly"))
    return agg.select(
        F.try_divide(F.col("ai_downloads").cast("double"),
                     F.col("total_downloads").cast("double")).alias("ai_share"),
        "ai_monthly",
        F.try_divide(F.lit(float(target)), F.col("ai_monthly").cast("double")).alias("months_to_target"))


def route_reconciliation(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         left_name: str, right_name: str, compare: str) -> DataFrame:
    """Full outer match of two monthly tables on ``keys`` with a ratio or difference."""
    joined = left.join(right, list(keys), "full_outer")
    if compare == "ratio":
        extra = F.try_divide(F.col(left_name).cast("double"), F.col(right_name).cast("double"))
    else:
        extra = F.col(left_name) - F.col(right_name)
    return joined.select(*keys, left_name, right_name, extra.alias(compare))
