"""Declared schemas of the input tables.

Every reader binds these instead of trusting the files, so a drifted file fails loudly
rather than silently changing a type (counts are always 64-bit).
"""

from pyspark.sql import types as T

DOWNLOAD_LOG = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("installer", T.StringType()),
    T.StructField("python", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("file_type", T.StringType()),
])

REPO_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor_id", T.LongType()),
])

REVISION_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("archive", T.StringType()),
    T.StructField("sha", T.StringType()),
    T.StructField("authored", T.DateType()),
    T.StructField("message", T.StringType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

COHORT = T.StructType([
    T.StructField("package", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("label", T.StringType()),
])

ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("repo", T.StringType()),
])

BRIDGE = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("package", T.StringType()),
])

PACKAGE_RENAMES = T.StructType([
    T.StructField("old_package", T.StringType()),
    T.StructField("new_package", T.StringType()),
    T.StructField("renamed_month", T.DateType()),
])

MARKS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

TABLES = {
    "download_log": DOWNLOAD_LOG,
    "repo_events": REPO_EVENTS,
    "revision_log": REVISION_LOG,
    "pkg_archive": ARCHIVE_FILES,
    "rank_archive": ARCHIVE_FILES,
    "cohort": COHORT,
    "aliases": ALIASES,
    "bridge": BRIDGE,
    "package_renames": PACKAGE_RENAMES,
    "marks": MARKS,
}

# Output of the monthly download rollup and of the snapshot replay.
MONTHLY_DOWNLOADS = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("package", T.StringType()),
    T.StructField("downloads", T.LongType()),
])

MONTHLY_STARS = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("repo", T.StringType()),
    T.StructField("new_stars", T.LongType()),
    T.StructField("cumulative_stars", T.LongType()),
])
