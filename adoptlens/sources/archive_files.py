"""Archives kept as real files: one folder per revision, named by its sha, with the files inside.

The folder is listed without opening a file. A replay needs one file per month, so revisions and
paths are chosen from the list first, and only the chosen files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def listed_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every file of the archive: sha, path (inside the revision's folder) and file (where it lies)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archive_dir).select(F.col("path").alias("file"))
    above = spark._jvm.org.apache.hadoop.fs.Path(archive_dir)
    above = above.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(above).toString()
    inside = F.substring("file", F.lit(len(above) + 2), F.length("file"))
    return files.select(F.substring_index(inside, "/", 1).alias("sha"), inside.alias("inside"), "file").select(
        "sha", F.expr("substring(inside, length(sha) + 2)").alias("path"), "file")


def opened_files(files: DataFrame) -> DataFrame:
    """Read the files of a (chosen part of a) list: sha, path and content as text.

    The list goes to the driver: a replay chooses one file per month.
    """
    spark = files.sparkSession
    chosen = [row.file for row in files.select("file").distinct().collect()]
    if not chosen:
        return files.select("sha", "path", F.lit("").alias("content")).limit(0)
    read = spark.read.format("binaryFile").load(chosen).select(F.col("path").alias("file"), F.decode("content", "UTF-8").alias("content"))
    return files.join(read, "file").select("sha", "path", "content")
