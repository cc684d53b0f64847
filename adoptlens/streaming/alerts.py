"""Alerts for days on which a project's downloads leap, kept current from the log read as a stream.

Each batch adds its daily counts to a store and judges anew the projects it touched, from all their
counts. So a late row raises or withdraws alerts of its own day and of later ones, and neither the order of
the rows nor the cut into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptlens.functions import utc_date
from adoptlens.operators import rollups
from adoptlens.streaming.jobs import read_stream
from adoptlens.streaming.versioned import VersionedTable

#: Days that make up a project's usual level.
LEVEL_DAYS = 28


def surge_days(daily: DataFrame, factor: int = 3, min_downloads: int = 10) -> DataFrame:
    """Days with over ``factor`` times the mean of the 28 days before: project, day, downloads, level.

    ``daily`` (project, day, n) may hold several counts for a day. Days without any count as 0.
    """
    days = daily.groupBy("project", "day").agg(F.sum("n").alias("downloads")).withColumn("at", F.unix_date("day"))
    before = F.coalesce(F.sum("downloads").over(Window.partitionBy("project").orderBy("at").rangeBetween(-LEVEL_DAYS, -1)), F.lit(0))
    days = days.withColumn("before", before)
    # Compared as whole numbers: a day of exactly ``factor`` times the level is no leap.
    leap = (F.col("downloads") >= min_downloads) & (LEVEL_DAYS * F.col("downloads") > factor * F.col("before"))
    return days.where(leap).select("project", "day", "downloads", (F.col("before") / LEVEL_DAYS).alias("level"))


def surge_alert_stream(spark: SparkSession, source_dir: str, state_dir: str, factor: int = 3, min_downloads: int = 10,
                       max_files_per_trigger: int | None = None) -> VersionedTable:
    """Take all log rows not yet seen and bring the alerts under ``state_dir`` up to date."""
    rows = read_stream(spark, source_dir, "download_log", max_files_per_trigger)
    rows = rows.where(F.col("installer").isNull() | ~F.col("installer").isin(*rollups.MIRROR_INSTALLERS))
    alerts, counts = VersionedTable(spark, f"{state_dir}/table"), f"{state_dir}/daily_counts"
    schema = "project string, day date, n long, batch long"

    def judge(batch: DataFrame, epoch: int) -> None:
        # One folder per batch: a batch that is run again replaces its own counts.
        batch.groupBy("project", utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{counts}/batch={epoch}")
        daily = spark.read.schema(schema).parquet(counts).where(F.col("batch") <= epoch)
        touched = daily.where(F.col("batch") == epoch).select("project").distinct()
        found = surge_days(daily.join(touched, "project", "left_semi"), factor, min_downloads)
        stored = alerts.read(before=epoch)
        alerts.write(epoch, found if stored is None else stored.join(touched, "project", "left_anti").unionByName(found))

    query = rows.writeStream.foreachBatch(judge).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return alerts
