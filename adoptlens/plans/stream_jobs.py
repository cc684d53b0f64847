"""Streaming and incremental jobs over a tables folder.

``stream_*`` jobs run their stream in a fresh state folder until all input is processed.
``refresh_*`` and ``incremental_*`` jobs find the state of their last run, so each run takes only
what is new and a stopped run is resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptlens.plans.common import table
from adoptlens.session import lasting_dir, new_run_dir
from adoptlens.streaming import alerts, incremental
from adoptlens.streaming import jobs as streams
from adoptlens.streaming.state import fingerprint, state_of


def stream_monthly_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort download counts maintained from the log read as a stream."""
    state = new_run_dir(spark, "stream_monthly_downloads")
    return streams.monthly_downloads_stream(spark, tables_dir, table(spark, tables_dir, "cohort"),
                                            state).read()


def refresh_monthly_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental refresh of the monthly download table: new log files only."""
    cohort = table(spark, tables_dir, "cohort")
    state = state_of(spark, "refresh_monthly_downloads", tables_dir, "download_log", cohort)
    return streams.monthly_downloads_stream(spark, tables_dir, cohort, state).read()


def stream_installer_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time per-installer download counts maintained from the log stream."""
    state = new_run_dir(spark, "stream_installer_breakdown")
    return streams.installer_breakdown_stream(spark, tables_dir,
                                              table(spark, tables_dir, "cohort"), state).read()


def stream_segment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline monthly segment series maintained from the log stream."""
    state = new_run_dir(spark, "stream_segment_series")
    return streams.segment_series_stream(spark, tables_dir, table(spark, tables_dir, "cohort"),
                                         state).read()


def stream_monthly_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new stars and running totals maintained from the event stream."""
    state = new_run_dir(spark, "stream_monthly_stars")
    return streams.monthly_stars_stream(spark, tables_dir, table(spark, tables_dir, "aliases"),
                                        state).read()


def refresh_monthly_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental refresh of the monthly star table: new event files only."""
    aliases = table(spark, tables_dir, "aliases")
    state = state_of(spark, "refresh_monthly_stars", tables_dir, "repo_events", aliases)
    return streams.monthly_stars_stream(spark, tables_dir, aliases, state).read()


def stream_unique_star_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly stars from the event stream with redelivered events dropped by id."""
    state = new_run_dir(spark, "stream_unique_star_events")
    return streams.unique_star_events_stream(spark, tables_dir,
                                             table(spark, tables_dir, "aliases"), state).read()


def stream_top_n_from_log(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Monthly top-``n`` busiest projects maintained from the log stream."""
    state = new_run_dir(spark, "stream_top_n_from_log")
    top = streams.top_projects_stream(spark, tables_dir, state, n).read()
    return streams.top_n(top, n)


def incremental_replay_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the download archive extended with the revisions not yet processed."""
    cohort = table(spark, tables_dir, "cohort")
    state = lasting_dir(spark, "incremental_replay_downloads", tables_dir, fingerprint(cohort))
    return incremental.replay_downloads_incremental(
        spark, table(spark, tables_dir, "revision_log"), table(spark, tables_dir, "pkg_archive"),
        cohort, state).read()


def stream_surge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a project's downloads leapt above their recent level, from the log read as a stream."""
    return alerts.surge_alert_stream(spark, tables_dir, new_run_dir(spark, "stream_surge_alerts")).read()
