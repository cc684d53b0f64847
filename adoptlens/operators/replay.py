"""Rebuild monthly tables from the archives of dated snapshots.

The revision log is the manifest: position (``seq``) decides which revision of a month
is used, the printed author date only supplies the month label.  Spark picks the
revisions first and then reads only the chosen files (a broadcast of at most one
pick per month joined to the archive), so the archive is never parsed as a whole for
a replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.operators.rollups import HISTORY_START
from adoptlens.session import ensure_checkpoint_dir
from adoptlens.sources import snapshots
from adoptlens.sources.snapshots import SNAPSHOT_FILE

DOWNLOADS = "downloads"
STARS = "stars"
# A download refresh has a message line starting with this word (case-sensitive).
REFRESH_PATTERN = r"(?m)^Deploy"
# Download snapshots describe the 30 days before the refresh: shift the author date
# back this many days before taking its month, so the 15th labels the month before.
DOWNLOAD_SHIFT_DAYS = 15
# Prefix of repository URLs in the ranking files.
REPO_URL_PREFIX = "https://repohost.example/"


class SnapshotError(ValueError):
    """A chosen snapshot file cannot be used; the replay writes nothing."""


def revision_manifest(log: DataFrame, since: dt.date = HISTORY_START,
                      shift_days: int = DOWNLOAD_SHIFT_DAYS) -> DataFrame:
    """Every revision with its refresh flag, period month and whether it is in range."""
    is_dl = F.col("archive") == DOWNLOADS
    refresh = F.when(is_dl, F.coalesce(F.col("message").rlike(REFRESH_PATTERN), F.lit(False))) \
               .otherwise(F.col("archive") == STARS)
    month = F.when(is_dl, F.trunc(F.date_sub("authored", shift_days), "month")) \
             .when(F.col("archive") == STARS, F.trunc("authored", "month"))
    return (log.select("seq", "archive", "sha", "authored",
                       refresh.alias("is_refresh"), month.alias("month"))
               .withColumn("in_range", F.col("month") >= F.lit(since)))


def download_picks(log: DataFrame, since: dt.date = HISTORY_START,
                   shift_days: int = DOWNLOAD_SHIFT_DAYS) -> DataFrame:
    """Per labelled month, the refresh with the highest seq: ``month, sha, seq, authored``."""
    m = revision_manifest(log, since, shift_days)
    refreshes = m.where((F.col("archive") == DOWNLOADS) & F.col("is_refresh") & F.col("in_range"))
    pick = F.max_by(F.struct("sha", "seq", "authored"), "seq")
    return (refreshes.groupBy("month").agg(pick.alias("p"))
                     .select("month", "p.sha", "p.seq", "p.authored"))


def star_picks(log: DataFrame, since: dt.date = HISTORY_START) -> DataFrame:
    """Per authored month, the ranking revision with the lowest seq."""
    m = revision_manifest(log, since)
    revisions = m.where((F.col("archive") == STARS) & F.col("in_range"))
    pick = F.min_by(F.struct("sha", "seq", "authored"), "seq")
    return (revisions.groupBy("month").agg(pick.alias("p"))
                     .select("month", "p.sha", "p.seq", "p.authored"))


def resolve_star_files(picks: DataFrame, archive: DataFrame) -> DataFrame:
    """The ranking file each pick reads: ``Data/ranking-<date>.csv`` if present, else the
    alphabetically first CSV directly under ``Data/``, else NULL; with ``used_fallback``."""
    expected = F.concat(F.lit("Data/ranking-"), F.date_format("authored", "yyyy-MM-dd"),
                        F.lit(".csv"))
    p = picks.select("month", "sha", expected.alias("expected"))
    csvs = (archive.select("sha", "path")
                   .where(F.col("path").startswith("Data/") & F.col("path").endswith(".csv")
                          & ~F.expr("substring(path, 6)").contains("/")))
    cand = csvs.join(p, "sha")
    best = cand.groupBy("month").agg(
        F.max(F.when(F.col("path") == F.col("expected"), F.col("path"))).alias("exact"),
        F.min("path").alias("first"))
    out = picks.select("month", "sha", expected.alias("expected")).join(best, "month", "left")
    path = F.coalesce("exact", "first")
    return out.select("month", "sha", path.alias("path"),
                      (path.isNotNull() & (path != F.col("expected"))).alias("used_fallback"))


def chosen_download_files(picks: DataFrame, archive: DataFrame) -> DataFrame:
    """Picks joined to their snapshot file (content NULL when the revision lacks it)."""
    files = (archive.where(F.col("path") == SNAPSHOT_FILE).select("sha", "content")
                    .join(picks.select("sha").distinct(), "sha", "left_semi"))
    return picks.join(files, "sha", "left")


def document_check(archive: DataFrame) -> DataFrame:
    """Status of every archived download snapshot file: ok, malformed, missing_rows or
    bad_entry, and its entry count (for ok and bad_entry)."""
    docs = snapshots.parse_snapshot_documents(
        archive.where(F.col("path") == SNAPSHOT_FILE).select("sha", "content"))
    return docs.select("sha", "status", F.col("n_entries").alias("entries"))


def archived_entries(archive: DataFrame) -> DataFrame:
    """Every entry of every archived snapshot file, with its file's status and last update.

    A file without entries gives one row without a position. Store the result where several tables
    are made from it, so that each file is parsed once.
    """
    docs = snapshots.parse_snapshot_documents(archive.where(F.col("path") == SNAPSHOT_FILE).select("sha", "content"))
    docs = docs.withColumn("last_update", F.try_variant_get("doc", "$.last_update", "string"))
    return snapshots.explode_entries(docs).drop("doc")


def snapshot_entries(entries: DataFrame) -> DataFrame:
    """The entries of the usable files among :func:`archived_entries`, in which every project is a string."""
    return entries.where((F.col("status") == snapshots.OK) & F.col("named") & F.col("position").isNotNull()).select(
        "sha", "position", "project", "download_count", "last_update")


def skipped_files(entries: DataFrame) -> DataFrame:
    """Why files among :func:`archived_entries` give no entries: sha and reason."""
    reason = (F.when(F.col("status") != snapshots.OK, F.col("status")).when(~F.col("named"), F.lit("project_not_text"))
              .when(F.col("position").isNull(), F.lit("empty_list")))
    return entries.select("sha", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def chosen_entries(picks: DataFrame, archive: DataFrame) -> DataFrame:
    """Every entry of the snapshot file chosen for each month: month, sha, status, n_entries, position,
    project, download_count.

    A file without entries gives one row without a position, and a pick without a file one without
    a status. Store the result where several tables are made from it, so that each file is parsed once.
    """
    docs = snapshots.parse_snapshot_documents(chosen_download_files(picks, archive).select("month", "sha", "content"))
    docs = docs.withColumn("status", F.when(F.col("content").isNotNull(), F.col("status")))
    return snapshots.explode_entries(docs).drop("doc", "named")


def check_entries(entries: DataFrame) -> None:
    """Stop with an error if any chosen snapshot file is unusable."""
    bad = entries.where(F.col("status") != snapshots.OK).select("month", "sha", "status").distinct()
    rows = bad.orderBy("month").limit(20).collect()
    if rows:
        detail = ", ".join(f"{r.month} {r.sha[:10]} {r.status}" for r in rows)
        raise SnapshotError(f"unusable snapshot files: {detail}")


def replay_downloads(entries: DataFrame, cohort: DataFrame) -> DataFrame:
    """Monthly downloads per cohort package: one row per listed entry, repeated ones included."""
    members = cohort.select(F.col("package").alias("project")).distinct()
    return (entries.where(F.col("status") == snapshots.OK).join(members, "project", "left_semi")
                   .select("month", F.col("project").alias("package"), F.col("download_count").alias("downloads")))


def ingest_audit(entries: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per labelled month: chosen sha, loaded/skipped, list length and cohort hits."""
    members = (cohort.select(F.col("package").alias("project")).where(F.col("package").isNotNull())
                     .distinct().withColumn("member", F.lit(1)))
    months = entries.join(members, "project", "left").groupBy("month").agg(
        F.first("sha").alias("sha"), F.max("status").isNotNull().alias("loaded"),
        F.max("n_entries").alias("n_entries"), F.count("member").alias("matched"))
    return months.select(
        "month", "sha", F.when(F.col("loaded"), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        F.when(F.col("loaded"), F.col("n_entries")).alias("snapshot_rows"),
        F.when(F.col("loaded"), F.col("matched")).alias("matched"))


def snapshot_cutoff(entries: DataFrame) -> DataFrame:
    """Per month whose chosen file has entries: list length, smallest and largest count."""
    return (entries.where(F.col("position").isNotNull()).groupBy("month")
                   .agg(F.count(F.lit(1)).alias("list_size"), F.min("download_count").alias("min_downloads"),
                        F.max("download_count").alias("max_downloads")))


def censoring_bounds(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Least and greatest possible total downloads of ``members(package)`` in each month.

    A package that the month's list leaves out had at most as many downloads as the last one on
    it, so the month's total lies between the listed sum and that sum plus the cutoff for every unlisted
    member. Months whose list is missing or empty have no bounds.
    """
    members = members.select(F.col("package").alias("project")).where(F.col("package").isNotNull()).distinct()
    cutoff = snapshot_cutoff(entries).select("month", F.col("min_downloads").alias("cutoff"))
    found = entries.where(F.col("position").isNotNull()).join(members, "project", "left_semi").groupBy("month", "project").agg(
        F.sum("download_count").alias("downloads")).groupBy("month").agg(
        F.count(F.lit(1)).alias("listed"), F.sum("downloads").alias("floor_downloads"))
    out = cutoff.join(found, "month", "left").select(
        "month", "cutoff", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("listed", "floor_downloads")])
    out = out.withColumn("unlisted", F.lit(members.count()) - F.col("listed"))
    return out.select("month", "cutoff", "listed", "unlisted", "floor_downloads",
                      (F.col("floor_downloads") + F.col("unlisted") * F.col("cutoff")).alias("ceiling_downloads"))


def ranking_records(archive: DataFrame) -> DataFrame:
    """Every record of every ranking CSV under ``Data/``, fields bound by header name."""
    files = archive.where(F.col("path").startswith("Data/") & F.col("path").endswith(".csv"))
    return snapshots.parse_ranking_files(files)


_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def replay_stars(log: DataFrame, archive: DataFrame, aliases: DataFrame,
                 prefix: str = REPO_URL_PREFIX, strict: bool = True) -> DataFrame:
    """Monthly star levels of tracked repositories from the first ranking of each month.

    Old names map to the current one through ``aliases`` (which is also the allow-list);
    a repository listed several times keeps its largest count, floored at zero.
    ``new_stars`` is the change since the repository's previous observed month.  With
    ``strict`` a non-integer star count on a tracked record raises :class:`SnapshotError`.
    """
    picks = star_picks(log)
    chosen = resolve_star_files(picks, archive).where(F.col("path").isNotNull())
    files = (archive.join(chosen.select("sha", "path", "month"),
                          ["sha", "path"]))
    records = snapshots.parse_ranking_files(files.select("sha", "path", "content"))
    records = records.join(chosen.select("sha", "path", "month"), ["sha", "path"])
    url = F.coalesce(F.col("repo_url"), F.lit(""))
    name = F.when(url.startswith(prefix), F.substring(url, F.lit(len(prefix) + 1), F.length(url))).otherwise(url)
    mapping = aliases.select(F.col("alias").alias("name"), "repo")
    tracked = records.select("month", name.alias("name"), "stars").join(mapping, "name")
    valid = F.col("stars").rlike(_INTEGER_TEXT) & F.trim("stars").try_cast("bigint").isNotNull()
    tracked = tracked.select("month", "repo", "stars",
                             F.coalesce(valid, F.lit(False)).alias("valid"))
    # Parsing runs once: the tracked records (a few per repo and month) are written to
    # the shared checkpoint folder, then validated and aggregated from there.
    ensure_checkpoint_dir(tracked.sparkSession)
    tracked = tracked.checkpoint(eager=True)
    if strict:
        bad = tracked.where(~F.col("valid")).limit(5).collect()
        if bad:
            raise SnapshotError("non-integer star counts of tracked repositories: "
                                + ", ".join(f"{r.month} {r.repo} {r.stars!r}" for r in bad))
    levels = (tracked.where(F.col("valid"))
                     .groupBy("month", "repo")
                     .agg(F.greatest(F.max(F.trim("stars").try_cast("bigint")), F.lit(0))
                          .alias("cumulative_stars")))
    return level_to_delta(levels)


def level_to_delta(levels: DataFrame, entity: str = "repo") -> DataFrame:
    """Add ``new_stars``: change since the entity's previous observed row (NULL at the first)."""
    prev = F.lag("cumulative_stars").over(Window.partitionBy(entity).orderBy("month"))
    return levels.select("month", entity, "cumulative_stars",
                         (F.col("cumulative_stars") - prev).alias("new_stars"))
