"""Longer and fuller histories: past states of a table, filled holes, levels carried on by events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import month_index, month_of_index, utc_instant, utc_month
from adoptlens.operators import replay, rollups
from adoptlens.sources import snapshots


def refresh_files(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Every refresh of the download archive with its month and the status of its file, NULL if it has none."""
    status = entries.groupBy("sha").agg(F.first("status").alias("status"))
    refreshes = replay.revision_manifest(log).where((F.col("archive") == replay.DOWNLOADS) & F.col("is_refresh") & F.col("in_range"))
    return refreshes.select("month", "seq", "sha").join(status, "sha", "left")


def downloads_table_history(log: DataFrame, entries: DataFrame, cohort: DataFrame) -> DataFrame:
    """What the replayed download table held for each month and package, and from which refresh to which.

    ``entries`` are those of all archived files (:func:`replay.archived_entries`). A refresh replaces
    its month's rows by what its file lists, or by nothing if it has no file. One with an unusable file
    changes nothing. Successive refreshes that give a package the same downloads make one row:
    ``from_seq`` is the first of them, ``to_seq`` the refresh that ended it, NULL if it still holds.
    """
    by_month = Window.partitionBy("month").orderBy("seq")
    states = refresh_files(log, entries).where(F.coalesce(F.col("status") == snapshots.OK, F.lit(True))).select(
        "month", "seq", "sha", F.row_number().over(by_month).alias("at"), F.lead("seq").over(by_month).alias("next_seq"))
    members = cohort.select(F.col("package").alias("project")).distinct()
    listed = entries.where(F.col("position").isNotNull()).join(members, "project", "left_semi").groupBy("sha", "project").agg(
        F.sum("download_count").alias("downloads"))
    held = states.join(listed, "sha")
    line = Window.partitionBy("month", "project").orderBy("at")
    same = (F.lag("at").over(line) == F.col("at") - 1) & (F.lag("downloads").over(line) == F.col("downloads"))
    held = held.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("new").over(line))
    return held.groupBy("month", "project", "run", "downloads").agg(
        F.min("seq").alias("from_seq"), F.max_by("next_seq", "at").alias("to_seq")).select(
        "month", F.col("project").alias("package"), "from_seq", "to_seq", "downloads")


def complete_downloads(facts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Fill the holes of a monthly table ``month, package, downloads`` with marked estimates.

    A hole lies between two months of its package and is filled on a line of constant growth. Where the
    month has a list that leaves the package out, it had at most the last listed count
    (``cutoffs``: month, min_downloads). Nothing is added before a package's first month or after its last.
    """
    known = facts.groupBy("package", month_index("month").alias("t")).agg(F.sum("downloads").cast("double").alias("v"))
    line = Window.partitionBy("package").orderBy("t")
    known = known.select("package", "t", "v", F.lead("t").over(line).alias("t1"), F.lead("v").over(line).alias("v1"))
    holes = known.where("t1 > t + 1").select("*", F.explode(F.sequence(F.col("t") + 1, F.col("t1") - 1)).alias("at"))
    growth = F.col("v") * F.pow(F.try_divide("v1", "v"), (F.col("at") - F.col("t")) / (F.col("t1") - F.col("t")))
    holes = holes.select("package", month_of_index("at").alias("month"),
                         F.when((F.col("v") > 0) & (F.col("v1") > 0), growth).otherwise(0.0).alias("guess"))
    holes = holes.join(cutoffs.select("month", F.col("min_downloads").cast("double").alias("cutoff")), "month", "left")
    return known.select(month_of_index("t").alias("month"), "package", F.col("v").alias("downloads"), F.lit(False).alias("estimated")).union(
        holes.select("month", "package", F.least("guess", "cutoff"), F.lit(True)))


def extended_star_history(levels: DataFrame, events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Carry each repository's star levels on to the months without one, by the stars given in between.

    ``levels`` (month, repo, cumulative_stars) are totals at the start of their month. A month
    without a level counts from the last level before it, or back from the first one, but never below
    zero. ``source`` tells the two apart: 'ranking' or 'events'.
    """
    stars = rollups.canonical_star_rows(events, aliases, extra=("event_id",)).dropDuplicates(["event_id", "repo"])
    given = stars.groupBy("repo", month_index(utc_month("created_at")).alias("t")).agg(F.count(F.lit(1)).alias("given"))
    levels = levels.select("repo", month_index("month").alias("t"), F.col("cumulative_stars").alias("level"))
    seen = levels.join(given, ["repo", "t"], "full")
    months = seen.groupBy("repo").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count("level").alias("levels")).where("levels > 0")
    months = months.select("repo", F.explode(F.sequence("first", "last")).alias("t"))
    line = Window.partitionBy("repo").orderBy("t")
    before, after = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing)
    rows = months.join(seen, ["repo", "t"], "left").withColumn("total", F.coalesce(F.sum("given").over(before), F.lit(0)))
    # The total of events at a level's month turns the level into an offset that other months share.
    offset = F.col("level") - F.col("total")
    rows = rows.withColumn("offset", F.coalesce(F.last(offset, True).over(line), F.first(offset, True).over(after)))
    return rows.select(month_of_index("t").alias("month"), "repo",
                       F.coalesce("level", F.greatest(F.col("offset") + F.col("total"), F.lit(0))).cast("long").alias("stars"),
                       F.when(F.col("level").isNotNull(), "ranking").otherwise("events").alias("source"))


def stargazer_engagement(events: DataFrame, aliases: DataFrame, window: int = 90) -> DataFrame:
    """How many of a repository's new stargazers take part in it within ``window`` days.

    A user joins with their first star. Any other event of theirs in the repository, from then until
    ``window`` times 24 hours later, makes them involved. Old repository names count for the current one.
    """
    mapping = aliases.select(F.col("alias").alias("repo_name"), "repo")
    rows = events.where((F.col("created_at") >= utc_instant(rollups.HISTORY_START)) & F.col("actor_id").isNotNull())
    rows = rows.select("created_at", "repo_name", "event_type", "actor_id").join(mapping, "repo_name")
    star = F.col("event_type") == rollups.STAR_EVENT
    joined = rows.where(star).groupBy("repo", "actor_id").agg(F.min("created_at").alias("since"))
    later = F.unix_micros("created_at") - F.unix_micros("since")
    involved = (rows.where(~star).join(joined, ["repo", "actor_id"]).where((later >= 0) & (later <= window * 86_400_000_000))
                    .select("repo", "actor_id").distinct().withColumn("involved", F.lit(1)))
    return joined.join(involved, ["repo", "actor_id"], "left").groupBy(utc_month("since").alias("month"), "repo").agg(
        F.count(F.lit(1)).alias("stargazers"), F.count("involved").alias("involved")).withColumn(
        "involved_share", F.col("involved") / F.col("stargazers"))
