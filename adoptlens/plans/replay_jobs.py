"""Jobs over the snapshot archives: manifests, picks, parsing, replays and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens import schemas
from adoptlens.operators import history, replay, report, series
from adoptlens.plans.common import as_series, keep, monthly_downloads, monthly_stars, stored, table
from adoptlens.sources import sinks


def chosen_entries(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """The entries of each month's chosen download snapshot, parsed once and stored.

    With ``strict`` an unusable chosen file is an error.
    """
    picks = replay.download_picks(table(spark, tables_dir, "revision_log"))
    entries = stored(replay.chosen_entries(picks, table(spark, tables_dir, "pkg_archive")), "chosen_entries")
    if strict:
        replay.check_entries(entries)
    return entries


def revision_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh flag and period month of every revision of both archives."""
    return replay.revision_manifest(table(spark, tables_dir, "revision_log"))


def download_snapshot_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh revision chosen for each month of the download archive."""
    return replay.download_picks(table(spark, tables_dir, "revision_log"))


def star_snapshot_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking revision and file read for each month, and whether it fell back."""
    picks = replay.star_picks(table(spark, tables_dir, "revision_log"))
    return replay.resolve_star_files(picks, table(spark, tables_dir, "rank_archive"))


def snapshot_document_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every archived download snapshot as usable or broken, without stopping.

    Keeps the check as ``documents`` and the broken files, with their status, as ``quarantine``.
    """
    archive = table(spark, tables_dir, "pkg_archive")
    checked = stored(replay.document_check(archive), "document_check")
    broken = checked.where(F.col("status") != "ok").select("sha", "status")
    files = archive.where(F.col("path") == replay.SNAPSHOT_FILE).join(broken, "sha")
    return keep(spark, tables_dir, "snapshot_document_check", {"documents": checked, "quarantine": files}, out_dir)["documents"]


def snapshot_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every entry of every usable download snapshot.

    Keeps them as ``entries``, and the files that give none, with the reason, as ``skipped``.
    """
    entries = stored(replay.archived_entries(table(spark, tables_dir, "pkg_archive")), "archived_entries")
    return keep(spark, tables_dir, "snapshot_entries", {
        "entries": replay.snapshot_entries(entries), "skipped": replay.skipped_files(entries)}, out_dir)["entries"]


def replay_downloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly downloads per cohort package rebuilt from the chosen snapshot of each month.

    An unusable chosen file stops the job before anything is replaced. It keeps three tables
    together: ``monthly_downloads`` sorted by month and package, the ``cohort`` used, and
    ``audit``, which tells the loaded and skipped months.
    """
    entries = chosen_entries(spark, tables_dir)
    cohort = table(spark, tables_dir, "cohort")
    facts = sinks.sorted_table(replay.replay_downloads(entries, cohort), ["month", "package"], schemas.MONTHLY_DOWNLOADS)
    return keep(spark, tables_dir, "replay_downloads", {
        "monthly_downloads": facts, "cohort": cohort, "audit": replay.ingest_audit(entries, cohort)}, out_dir)["monthly_downloads"]


def downloads_table_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly download table as it stood after every refresh.

    Keeps it as ``history``, and the refreshes whose file is unusable as ``set_aside``.
    """
    log = table(spark, tables_dir, "revision_log")
    entries = stored(replay.archived_entries(table(spark, tables_dir, "pkg_archive")), "archived_entries")
    return keep(spark, tables_dir, "downloads_table_history", {
        "history": history.downloads_table_history(log, entries, table(spark, tables_dir, "cohort")),
        "set_aside": history.refresh_files(log, entries).where(F.col("status") != "ok")}, out_dir)["history"]


def complete_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replayed monthly downloads with marked estimates in their holes."""
    entries = chosen_entries(spark, tables_dir)
    return history.complete_downloads(replay.replay_downloads(entries, table(spark, tables_dir, "cohort")), replay.snapshot_cutoff(entries))


def extended_star_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star levels of every repository ever ranked, carried on by star events to the months without a ranking."""
    aliases = table(spark, tables_dir, "aliases")
    levels = replay.replay_stars(table(spark, tables_dir, "revision_log"), table(spark, tables_dir, "rank_archive"), aliases)
    return history.extended_star_history(levels, table(spark, tables_dir, "repo_events"), aliases)


def censoring_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of each month's non-baseline downloads, as packages below the list's cutoff are missing, not zero."""
    members = table(spark, tables_dir, "cohort").where(report.is_ai())
    return replay.censoring_bounds(chosen_entries(spark, tables_dir), members)


def snapshot_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled month: whether its chosen snapshot loaded, list length and cohort hits."""
    return replay.ingest_audit(chosen_entries(spark, tables_dir, strict=False), table(spark, tables_dir, "cohort"))


def snapshot_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List length and smallest listed count of each loaded download snapshot."""
    return replay.snapshot_cutoff(chosen_entries(spark, tables_dir, strict=False))


def ranking_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every ranking CSV, bound by header name."""
    return replay.ranking_records(table(spark, tables_dir, "rank_archive"))


def replay_stars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly star levels of tracked repositories from the first ranking of each month.

    Keeps the per-month file choice (with the fallback flag) as ``picks`` and the table, sorted by
    month and repo, as ``monthly_stars``; a bad tracked star count stops it before that.
    """
    log = table(spark, tables_dir, "revision_log")
    archive = table(spark, tables_dir, "rank_archive")
    picks = replay.resolve_star_files(replay.star_picks(log), archive)
    levels = replay.replay_stars(log, archive, table(spark, tables_dir, "aliases"))
    levels = sinks.sorted_table(levels.select("month", "repo", "cumulative_stars", "new_stars"), ["month", "repo"])
    return keep(spark, tables_dir, "replay_stars", {"picks": picks, "monthly_stars": levels}, out_dir)["monthly_stars"]


def download_route_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-based against log-based monthly downloads, per month and package."""
    facts = replay.replay_downloads(chosen_entries(spark, tables_dir), table(spark, tables_dir, "cohort"))
    snap = facts.groupBy("month", "package").agg(F.sum("downloads").alias("snapshot_downloads"))
    logm = monthly_downloads(spark, tables_dir).withColumnRenamed("downloads", "log_downloads")
    return report.route_reconciliation(snap, logm, ["month", "package"], "snapshot_downloads",
                                       "log_downloads", "ratio")


def star_route_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking-snapshot star levels against totals rebuilt from events, per month and repo."""
    levels = replay.replay_stars(table(spark, tables_dir, "revision_log"),
                                 table(spark, tables_dir, "rank_archive"),
                                 table(spark, tables_dir, "aliases"))
    snap = levels.select("month", "repo", F.col("cumulative_stars").alias("snapshot_stars"))
    ev = monthly_stars(spark, tables_dir).select(
        "month", "repo", F.col("cumulative_stars").alias("event_stars"))
    return report.route_reconciliation(snap, ev, ["month", "repo"], "snapshot_stars",
                                       "event_stars", "difference")


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each package's snapshot series: no snapshot, or below the cutoff."""
    entries = chosen_entries(spark, tables_dir)
    facts = replay.replay_downloads(entries, table(spark, tables_dir, "cohort"))
    loaded = entries.where(F.col("status").isNotNull()).select("month").distinct()
    return series.coverage_gaps(as_series(facts), loaded.select("month"))
