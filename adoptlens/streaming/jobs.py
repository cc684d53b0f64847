"""Streaming rollups of the download and repository-event logs.

Every job reads its table folder as a file stream (a declared schema, new files are
picked up as they land), keeps its running totals in checkpointed streaming state,
and upserts each micro-batch's changed totals into a :class:`VersionedTable`.

* ``available_now=True`` processes whatever input has not been processed yet and stops:
  the incremental refresh.  The file source's log in the checkpoint records which
  input files were processed, so a later run takes only new files and a restarted run
  resumes without loss or double counting.
* ``available_now=False`` keeps the query running (processing-time trigger).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adoptlens import schemas
from adoptlens.functions import utc_instant, utc_month
from adoptlens.operators import report, rollups
from adoptlens.sources.tables import log_source
from adoptlens.streaming.versioned import VersionedTable, upsert

#: The first run of a stream takes a long log in several batches.
FILES_PER_BATCH = 2000


def read_stream(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a log of ``source_dir`` with its declared schema; see :func:`log_source` for its files.

    A batch takes at most ``FILES_PER_BATCH`` files unless told otherwise.
    """
    folder, pattern = log_source(spark, source_dir, name)
    return (spark.readStream.schema(schemas.TABLES[name]).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH)).parquet(folder))


def run_upsert_stream(totals: DataFrame, keys: list[str], state_dir: str,
                      finish: Callable[[DataFrame], DataFrame] | None = None,
                      available_now: bool = True,
                      processing_time: str = "1 minute") -> StreamingQuery | VersionedTable:
    """Run the streaming aggregate ``totals`` (update mode) into a versioned table.

    ``finish`` post-processes the whole upserted table (e.g. running totals) before it
    is written.  With ``available_now`` the call blocks until all input is processed
    and returns the table; otherwise it returns the running query.
    """
    spark = totals.sparkSession
    table = VersionedTable(spark, f"{state_dir}/table")

    def merge(batch: DataFrame, epoch: int) -> None:
        batch.persist()  # the upsert reads it twice
        merged = upsert(table.read(before=epoch), batch, keys)
        if finish is not None:
            merged = finish(merged)
        table.write(epoch, merged)
        batch.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
                    .option("checkpointLocation", f"{state_dir}/checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return table
    return writer.trigger(processingTime=processing_time).start()


def _download_rows(spark: SparkSession, source_dir: str, cohort: DataFrame,
                   since: dt.date | None, exclude_mirrors: bool,
                   max_files_per_trigger: int | None) -> DataFrame:
    rows = read_stream(spark, source_dir, "download_log", max_files_per_trigger)
    return rollups.cohort_log_rows(rows, cohort, since,
                                   rollups.MIRROR_INSTALLERS if exclude_mirrors else None)


def _star_running_total(table: DataFrame) -> DataFrame:
    return rollups.running_total(table.select("month", "repo", "new_stars")).select(
        "month", "repo", "new_stars", "cumulative_stars")


def monthly_downloads_stream(spark: SparkSession, source_dir: str, cohort: DataFrame,
                             state_dir: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Monthly cohort downloads (from 2019, mirrors excluded) kept current from the log."""
    rows = _download_rows(spark, source_dir, cohort, rollups.HISTORY_START, True,
                          max_files_per_trigger)
    totals = (rows.groupBy(utc_month("ts").alias("month"), F.col("project").alias("package"))
                  .agg(F.count(F.lit(1)).alias("downloads")))
    return run_upsert_stream(totals, ["month", "package"], state_dir,
                             available_now=available_now)


def installer_breakdown_stream(spark: SparkSession, source_dir: str, cohort: DataFrame,
                               state_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None):
    """All-time downloads per cohort package and installer, mirrors included."""
    rows = _download_rows(spark, source_dir, cohort, None, False, max_files_per_trigger)
    totals = (rows.groupBy(F.col("project").alias("package"), "installer")
                  .agg(F.count(F.lit(1)).alias("downloads")))
    return run_upsert_stream(totals, ["package", "installer"], state_dir,
                             available_now=available_now)


def segment_series_stream(spark: SparkSession, source_dir: str, cohort: DataFrame,
                          state_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Monthly downloads per non-baseline segment, kept current from the log."""
    rows = _download_rows(spark, source_dir, cohort, rollups.HISTORY_START, True,
                          max_files_per_trigger)
    dim = (cohort.select(F.col("package").alias("project"), "category")
                                  .where(report.is_ai()))
    totals = (rows.join(dim, "project")
                  .groupBy(utc_month("ts").alias("month"), report.segment_of().alias("segment"))
                  .agg(F.count(F.lit(1)).alias("downloads")))
    return run_upsert_stream(totals, ["month", "segment"], state_dir,
                             available_now=available_now)


def top_projects_stream(spark: SparkSession, source_dir: str, state_dir: str, n: int = 100,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Monthly top-``n`` projects by row count, kept current from the log stream.

    The log only grows, so a project's monthly count never falls.  A project outside a
    month's top ``n`` whose count a batch did not change therefore cannot enter it: each
    batch merges its changed counts into the stored top ``n`` and keeps ``n`` per month.
    The stored table stays at months x ``n`` rows, while the full per-project counts
    live only in the (distributed) streaming state.
    """
    rows = read_stream(spark, source_dir, "download_log", max_files_per_trigger)
    totals = (rows.groupBy(utc_month("ts").alias("month"), "project")
                  .agg(F.count(F.lit(1)).alias("downloads")))

    def keep_top(table: DataFrame) -> DataFrame:
        return rollups.top_projects(table, n).select("month", "project", "downloads")
    return run_upsert_stream(totals, ["month", "project"], state_dir, finish=keep_top,
                             available_now=available_now)


def monthly_stars_stream(spark: SparkSession, source_dir: str, aliases: DataFrame,
                         state_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Monthly new stars and running totals of tracked repositories (current names)."""
    events = read_stream(spark, source_dir, "repo_events", max_files_per_trigger)
    tracked = aliases.select(F.col("repo").alias("repo_name")).distinct()
    rows = rollups.star_rows(events).join(tracked, "repo_name", "left_semi")
    totals = (rows.groupBy(utc_month("created_at").alias("month"),
                           F.col("repo_name").alias("repo"))
                  .agg(F.count(F.lit(1)).alias("new_stars")))
    return run_upsert_stream(totals, ["month", "repo"], state_dir, finish=_star_running_total,
                             available_now=available_now)


def unique_star_events_stream(spark: SparkSession, source_dir: str, aliases: DataFrame,
                              state_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Monthly stars per tracked repository (old names folded in), each event id once,
    however late its redelivery arrives.  The set of seen event ids is streaming state."""
    events = read_stream(spark, source_dir, "repo_events", max_files_per_trigger)
    mapping = aliases.select(F.col("alias").alias("repo_name"), "repo")
    # Tracked repositories only, so the seen ids do not grow with all other events. Copies of an
    # event agree in every column, so the join keeps all of them or none.
    stars = (events.where(F.col("event_type") == rollups.STAR_EVENT)
                   .where(F.col("created_at") >= utc_instant(rollups.HISTORY_START))
                   .select("event_id", "created_at", "repo_name")
                   .join(mapping, "repo_name").dropDuplicates(["event_id"]))
    totals = (stars.groupBy(utc_month("created_at").alias("month"), "repo")
                   .agg(F.count(F.lit(1)).alias("new_stars")))
    return run_upsert_stream(totals, ["month", "repo"], state_dir, finish=_star_running_total,
                             available_now=available_now)


def top_n(counts: DataFrame, n: int = 100) -> DataFrame:
    """Monthly top-``n`` projects of a month/project count table."""
    return rollups.top_projects(counts, n).withColumn("rank", F.col("rank").cast("int"))
