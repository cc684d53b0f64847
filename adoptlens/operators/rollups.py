"""Aggregations over the raw event logs.

All of them follow one plan shape: pruned Parquet scan -> pushed-down filters ->
size-checked broadcast semi join with the (small) dimension -> partial aggregate on
each map task -> shuffle of the already-aggregated rows -> final aggregate.  Partial
aggregation is what keeps a hot package (one project can hold a third of the log)
from turning into one giant task: each map task emits at most one row per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import (normalize_name, utc_date, utc_instant,
                                 utc_month, value_ranks)

# Installers that mirror whole indexes rather than install packages.
MIRROR_INSTALLERS = ("bandersnatch", "devpi")
# Start of the tracked history; earlier rows are ignored by the monthly rollups.
HISTORY_START = dt.date(2019, 1, 1)
STAR_EVENT = "WatchEvent"


def _not_mirror(installer: str = "installer"):
    return F.col(installer).isNull() | ~F.col(installer).isin(*MIRROR_INSTALLERS)


def cohort_members(cohort: DataFrame, column: str = "project") -> DataFrame:
    """The cohort's package ids as a one-column frame, ready for a semi join."""
    return (cohort.select(F.col("package").alias(column)).where(
        F.col(column).isNotNull()))


def cohort_log_rows(log: DataFrame, cohort: DataFrame, since: dt.date | None = HISTORY_START,
                    exclude_installers: Sequence[str] | None = MIRROR_INSTALLERS,
                    columns: Sequence[str] = ("ts", "project", "installer")) -> DataFrame:
    """Download-log rows of cohort packages (exact name match), optionally floored and
    without mirror clients.  A repeated cohort key never multiplies rows (semi join)."""
    rows = log.select(*columns)
    if since is not None:
        rows = rows.where(F.col("ts") >= utc_instant(since))
    if exclude_installers:
        rows = rows.where(F.col("installer").isNull()
                          | ~F.col("installer").isin(*exclude_installers))
    return rows.join(cohort_members(cohort), "project", "left_semi")


def monthly_downloads(log: DataFrame, cohort: DataFrame, since: dt.date | None = HISTORY_START,
                      exclude_installers: Sequence[str] | None = MIRROR_INSTALLERS) -> DataFrame:
    """Monthly download counts per cohort package from the raw log.

    Each log row is one download (exact repeats included).  Returns ``month, package,
    downloads``, one row per month and package with at least one counted row.
    """
    rows = cohort_log_rows(log, cohort, since, exclude_installers)
    return (rows.groupBy(utc_month("ts").alias("month"), F.col("project").alias("package"))
                .agg(F.count(F.lit(1)).alias("downloads")))


def installer_breakdown(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """All-time downloads per cohort package and installer, mirrors included, no floor.

    A NULL installer is its own group.  Returns ``package, installer, downloads``.
    """
    rows = cohort_log_rows(log, cohort, since=None, exclude_installers=None,
                           columns=("project", "installer"))
    return (rows.groupBy(F.col("project").alias("package"), "installer")
                .agg(F.count(F.lit(1)).alias("downloads")))


def installer_share(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each installer's share of its package's all-time downloads (shares sum to 1)."""
    counts = installer_breakdown(log, cohort)
    total = F.sum("downloads").over(Window.partitionBy("package"))
    return counts.withColumn("share", F.col("downloads") / total)


def mirror_traffic_share(log: DataFrame, cohort: DataFrame,
                         since: dt.date = HISTORY_START) -> DataFrame:
    """Per month and cohort package: all downloads, mirror downloads and their share."""
    rows = cohort_log_rows(log, cohort, since, exclude_installers=None)
    is_mirror = F.col("installer").isin(*MIRROR_INSTALLERS)
    return (rows.groupBy(utc_month("ts").alias("month"), F.col("project").alias("package"))
                .agg(F.count(F.lit(1)).alias("all_downloads"),
                     F.count(F.when(is_mirror, 1)).alias("mirror_downloads"))
                .withColumn("mirror_share", F.col("mirror_downloads") / F.col("all_downloads")))


def monthly_installer_mix(log: DataFrame, cohort: DataFrame,
                          since: dt.date = HISTORY_START) -> DataFrame:
    """Per month and installer (NULL its own group), cohort downloads and share of the month."""
    rows = cohort_log_rows(log, cohort, since, exclude_installers=None)
    counts = (rows.groupBy(utc_month("ts").alias("month"), "installer")
                  .agg(F.count(F.lit(1)).alias("downloads")))
    total = F.sum("downloads").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("downloads") / total)


def python_version_mix(log: DataFrame, cohort: DataFrame,
                       since: dt.date = HISTORY_START) -> DataFrame:
    """Per month, cohort package and Python minor version (NULL its own group): downloads
    and share of the package's month.  Mirror clients are left out: they copy files for
    every interpreter and say nothing about who runs the package."""
    rows = cohort_log_rows(log, cohort, since, columns=("ts", "project", "installer", "python"))
    counts = (rows.groupBy(utc_month("ts").alias("month"), F.col("project").alias("package"),
                           "python")
                  .agg(F.count(F.lit(1)).alias("downloads")))
    total = F.sum("downloads").over(Window.partitionBy("month", "package"))
    return counts.withColumn("share", F.col("downloads") / total)


def version_adoption(log: DataFrame, since: dt.date = HISTORY_START) -> DataFrame:
    """Per month, package and major version: downloads and share of the package's month.

    The major version is the number at the very start of ``version``; versions without one, or
    with one beyond 64 bits, form a NULL group.  Every project counts under the name it was sent
    with.  Mirror clients are left out."""
    major = F.regexp_extract("version", "^[0-9]+", 0).try_cast("bigint")
    rows = log.where(F.col("ts") >= utc_instant(since)).where(_not_mirror())
    counts = (rows.groupBy(utc_month("ts").alias("month"), F.col("project").alias("package"),
                           major.alias("major"))
                  .agg(F.count(F.lit(1)).alias("downloads")))
    total = F.sum("downloads").over(Window.partitionBy("month", "package"))
    return counts.withColumn("share", F.col("downloads") / total)


def country_mix(log: DataFrame, cohort: DataFrame, since: dt.date = HISTORY_START) -> DataFrame:
    """Per month and country (NULL its own group): cohort downloads and share of the month.
    Mirror clients are left out: a mirror's country says nothing about its users."""
    rows = cohort_log_rows(log, cohort, since,
                           columns=("ts", "project", "installer", "country_code"))
    counts = (rows.groupBy(utc_month("ts").alias("month"), "country_code")
                  .agg(F.count(F.lit(1)).alias("downloads")))
    total = F.sum("downloads").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("downloads") / total)


def wheel_share(log: DataFrame, cohort: DataFrame, since: dt.date = HISTORY_START) -> DataFrame:
    """Per month and cohort package: downloads, wheel (``bdist_wheel``) downloads and the
    wheel share of the month.  Mirror clients are left out."""
    rows = cohort_log_rows(log, cohort, since,
                           columns=("ts", "project", "installer", "file_type"))
    is_wheel = F.coalesce(F.col("file_type") == F.lit("bdist_wheel"), F.lit(False))
    return (rows.groupBy(utc_month("ts").alias("month"), F.col("project").alias("package"))
                .agg(F.count(F.lit(1)).alias("downloads"),
                     F.count(F.when(is_wheel, F.lit(1))).alias("wheel_downloads"))
                .withColumn("wheel_share", F.col("wheel_downloads") / F.col("downloads")))


def all_project_monthly(log: DataFrame, since: dt.date | None = HISTORY_START,
                        exclude_mirrors: bool = True) -> DataFrame:
    """Monthly downloads of every project in the log (``month, project, downloads``)."""
    rows = log.select("ts", "project", "installer")
    if since is not None:
        rows = rows.where(F.col("ts") >= utc_instant(since))
    if exclude_mirrors:
        rows = rows.where(_not_mirror())
    return (rows.groupBy(utc_month("ts").alias("month"), "project")
                .agg(F.count(F.lit(1)).alias("downloads")))


def normalized_project_monthly(log: DataFrame, since: dt.date = HISTORY_START) -> DataFrame:
    """Monthly downloads per normalised project name and the number of raw spellings."""
    rows = (log.select("ts", "project", "installer")
               .where(F.col("ts") >= utc_instant(since)).where(_not_mirror()))
    # Count per raw spelling first (partial aggregation absorbs hot names), then fold.
    per_spelling = (rows.groupBy(utc_month("ts").alias("month"), "project")
                        .agg(F.count(F.lit(1)).alias("downloads")))
    return (per_spelling.groupBy("month", normalize_name("project").alias("project"))
                        .agg(F.sum("downloads").alias("downloads"),
                             F.count(F.lit(1)).alias("spellings")))


def daily_download_cube(log: DataFrame) -> DataFrame:
    """Daily counts per project, version, installer, Python, country and file type.

    Every row counts; NULL is a value of its own in each grouping column.
    """
    keys = ["project", "version", "installer", "python", "country_code", "file_type"]
    return (log.groupBy(utc_date("ts").alias("date"), *keys)
               .agg(F.count(F.lit(1)).alias("downloads")))


def top_projects(monthly: DataFrame, n: int, value: str = "downloads",
                 entity: str = "project") -> DataFrame:
    """Per month, the ``n`` largest entities by ``value`` (ties by name ascending)."""
    order = Window.partitionBy("month").orderBy(F.desc(value), F.asc(entity))
    return (monthly.withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= n)
                   .select("month", "rank", entity, value))


def near_miss_names(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Log project names that equal a cohort package only after normalisation.

    Returns ``project, package, rows`` where rows counts all log rows of that project.
    """
    per_project = log.groupBy("project").agg(F.count(F.lit(1)).alias("rows"))
    packages = cohort.select("package").where(F.col("package").isNotNull()).distinct()
    keyed = packages.withColumn("norm", normalize_name("package"))
    matches = (per_project.where(F.col("project").isNotNull())
               .join(packages.withColumnRenamed("package", "project"),
                     "project", "left_anti")
               .withColumn("norm", normalize_name("project"))
               .join(keyed, "norm"))
    return matches.select("project", "package", "rows")


def first_sighting(monthly: DataFrame) -> DataFrame:
    """Per package: first and last month, months present and the (earliest) peak month."""
    peak = F.min_by(F.struct(F.col("month"), F.col("downloads")),
                    F.struct((-F.col("downloads")).alias("neg"), F.col("month")))
    return (monthly.groupBy("package")
                   .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                        F.count(F.lit(1)).alias("months_present"), peak.alias("peak"))
                   .select("package", "first_month", "last_month", "months_present",
                           F.col("peak.month").alias("peak_month"),
                           F.col("peak.downloads").alias("peak_downloads")))


def fastest_growing(monthly: DataFrame, min_end: int = 1000, months: int = 12) -> DataFrame:
    """Rank every project with at least ``min_end`` downloads in the latest month by its
    growth multiple over ``months`` months (NULL multiples ranked last, tied)."""
    end = monthly.agg(F.max("month")).first()[0]
    if end is None:
        return monthly.sparkSession.createDataFrame(
            [], "project string, end_downloads bigint, base_downloads bigint, "
                "multiple double, growth_rank int")
    base = F.add_months(F.lit(end), -months)
    at_end = monthly.where(F.col("month") == F.lit(end)).where(F.col("downloads") >= min_end)
    at_base = monthly.where(F.col("month") == base).select(
        "project", F.col("downloads").alias("base_downloads"))
    joined = (at_end.select("project", F.col("downloads").alias("end_downloads"))
                    .join(at_base, "project", "left")
                    .withColumn("base_downloads", F.coalesce("base_downloads", F.lit(0)).cast("long"))
                    .withColumn("multiple", F.try_divide(F.col("end_downloads"),
                                                         F.col("base_downloads").cast("double"))))
    known = joined.where(F.col("multiple").isNotNull())
    ranks = value_ranks(known, "multiple").select("multiple", "value_rank")
    # Without a multiple, a project comes after all that have one.
    last = F.lit(known.count() + 1)
    return joined.join(ranks, "multiple", "left").select(
        "project", "end_downloads", "base_downloads", "multiple", F.coalesce("value_rank", last).cast("int").alias("growth_rank"))


# ------------------------------------------------------------------- repository events

def star_rows(events: DataFrame, since: dt.date | None = HISTORY_START,
              event_type: str = STAR_EVENT,
              columns: Sequence[str] = ("created_at", "repo_name")) -> DataFrame:
    rows = events.select(*set(columns) | {"event_type", "created_at"}).where(
        F.col("event_type") == event_type)
    if since is not None:
        rows = rows.where(F.col("created_at") >= utc_instant(since))
    return rows.select(*columns)


def running_total(monthly: DataFrame, entity: str = "repo", value: str = "new_stars",
                  out: str = "cumulative_stars") -> DataFrame:
    """Add the running sum of ``value`` over each entity's months (bounded window per entity)."""
    w = (Window.partitionBy(entity).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn(out, F.sum(value).over(w))


def monthly_stars(events: DataFrame, aliases: DataFrame,
                  since: dt.date | None = HISTORY_START) -> DataFrame:
    """Monthly new stars and running totals per tracked repository (current names only).

    Events under an old repository name are not counted, so totals start at zero at
    ``since`` and never fall.  Returns ``month, repo, new_stars, cumulative_stars``.
    """
    tracked = aliases.select(F.col("repo").alias("repo_name")).distinct()
    rows = star_rows(events, since).join(tracked, "repo_name", "left_semi")
    counts = (rows.groupBy(utc_month("created_at").alias("month"), F.col("repo_name").alias("repo"))
                  .agg(F.count(F.lit(1)).alias("new_stars")))
    return running_total(counts).select("month", "repo", "new_stars", "cumulative_stars")


def canonical_star_rows(events: DataFrame, aliases: DataFrame,
                        since: dt.date | None = HISTORY_START,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Star events whose repo_name is a known alias, filed under the canonical repo."""
    mapping = aliases.select(F.col("alias").alias("repo_name"), "repo")
    rows = star_rows(events, since, columns=("created_at", "repo_name", *extra))
    return rows.join(mapping, "repo_name").drop("repo_name")


def canonical_monthly_stars(events: DataFrame, aliases: DataFrame,
                            since: dt.date | None = HISTORY_START) -> DataFrame:
    """Monthly new stars and running totals with old names folded into the current name."""
    rows = canonical_star_rows(events, aliases, since)
    counts = (rows.groupBy(utc_month("created_at").alias("month"), "repo")
                  .agg(F.count(F.lit(1)).alias("new_stars")))
    return running_total(counts).select("month", "repo", "new_stars", "cumulative_stars")


def unique_stargazers(events: DataFrame, aliases: DataFrame,
                      since: dt.date | None = HISTORY_START) -> DataFrame:
    """Distinct users starring each repo per month, and how many of them are new to it."""
    rows = (canonical_star_rows(events, aliases, since, extra=("actor_id",))
            .where(F.col("actor_id").isNotNull())
            .select(utc_month("created_at").alias("month"), "repo", "actor_id"))
    # One row per (repo, user, month): the grouping key includes the user, so a hot
    # repository spreads over many shuffle partitions.
    per_user_month = rows.distinct()
    monthly = per_user_month.groupBy("month", "repo").agg(F.count(F.lit(1)).alias("stargazers"))
    first = (per_user_month.groupBy("repo", "actor_id").agg(F.min("month").alias("month"))
             .groupBy("month", "repo").agg(F.count(F.lit(1)).alias("new_stargazers")))
    return (monthly.join(first, ["month", "repo"], "left")
                   .select("month", "repo", "stargazers",
                           F.coalesce("new_stargazers", F.lit(0)).cast("long").alias("new_stargazers")))


def repo_activity(events: DataFrame, aliases: DataFrame,
                  since: dt.date | None = HISTORY_START) -> DataFrame:
    """Per month and tracked repository (old names folded in): stars, pushes, forks and
    all events, each event id counted once per repository.

    Redeliveries are dropped by (event id, repository) first, a shuffle spread over
    event ids whatever the repository; the monthly counts then combine map-side.
    """
    mapping = aliases.select(F.col("alias").alias("repo_name"), "repo")
    rows = events.select("event_id", "created_at", "repo_name", "event_type").where(
        F.col("event_id").isNotNull())
    if since is not None:
        rows = rows.where(F.col("created_at") >= utc_instant(since))
    rows = rows.join(mapping, "repo_name").dropDuplicates(["event_id", "repo"])

    def count_of(kind: str):
        return F.count(F.when(F.col("event_type") == kind, F.lit(1)))
    return (rows.groupBy(utc_month("created_at").alias("month"), "repo")
                .agg(count_of(STAR_EVENT).alias("stars"), count_of("PushEvent").alias("pushes"),
                     count_of("ForkEvent").alias("forks"), F.count(F.lit(1)).alias("events")))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id: redeliveries repeat the whole row, so any copy will do."""
    return events.dropDuplicates(["event_id"]).select(
        "event_id", "created_at", "repo_name", "event_type", "actor_id")


def late_arrival_profile(log: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """Per month of ts: how many rows were stored after a row with a later timestamp.

    Storage order is (file, row index in the file).  The running maximum of earlier
    timestamps is computed in two levels so no single task sees the whole log:
    within fixed-size blocks of each file, then across the (few) block maxima.
    Returns ``month, rows, late_rows, late_share, max_delay_hours, p50_delay_hours,
    p99_delay_hours`` where delay = (latest earlier timestamp - ts) for late rows.
    """
    rows = log.select("ts", F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.row_index").alias("idx"))
    rows = rows.withColumn("block", F.floor(F.col("idx") / block_rows))
    in_block = (Window.partitionBy("file", "block").orderBy("idx")
                      .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("prev_max_in_block", F.max("ts").over(in_block))
    blocks = rows.groupBy("file", "block").agg(F.max("ts").alias("block_max"))
    # Blocks are few (input size / block size); a global window over them is cheap.
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("prev_max_blocks", F.max("block_max").over(before))
    joined = rows.join(blocks.select("file", "block", "prev_max_blocks"),
                       ["file", "block"])
    prev_max = F.greatest("prev_max_in_block", "prev_max_blocks")
    delay_h = (F.unix_micros(prev_max) - F.unix_micros("ts")) / F.lit(3_600_000_000)
    flagged = joined.select(utc_month("ts").alias("month"),
                            F.when(prev_max > F.col("ts"), delay_h).alias("delay_h"))
    return (flagged.groupBy("month")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count("delay_h").alias("late_rows"),
                        F.max("delay_h").alias("max_delay_hours"),
                        F.percentile_approx("delay_h", [0.5, 0.99], 10000).alias("q"))
                   .select("month", "rows", "late_rows",
                           (F.col("late_rows") / F.col("rows")).alias("late_share"),
                           "max_delay_hours",
                           F.col("q")[0].alias("p50_delay_hours"),
                           F.col("q")[1].alias("p99_delay_hours")))


def monthly_installer_counts(daily: DataFrame, cohort: DataFrame) -> DataFrame:
    """Monthly downloads per cohort package and installer from daily counts.

    A row of ``daily`` stands for as many downloads as its ``downloads`` says.  Mirrors and
    all dates are included; a NULL installer is its own group.
    """
    rows = daily.join(cohort_members(cohort), "project", "left_semi")
    return (rows.groupBy(F.trunc("date", "month").alias("month"), F.col("project").alias("package"),
                         "installer")
                .agg(F.sum("downloads").cast("long").alias("downloads")))
