"""Analytics over monthly series.

A series is ``key, month, value`` with one row per key and month.  A missing month is
missing, never zero: every look-back ("n months earlier") is calendar arithmetic on
``t = year * 12 + month``, so a gap yields NULL rather than the previous observed row.
Windows are partitioned by key (at most one row per month per key), and the few
unpartitioned windows run over one row per month or per key, never over raw events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import month_index, month_of_index


def _with_t(series: DataFrame) -> DataFrame:
    return series.withColumn("t", month_index("month"))


def value_at_offset(series: DataFrame, months: int, out: str) -> DataFrame:
    """Add the key's value exactly ``months`` calendar months earlier (NULL if no row)."""
    w = Window.partitionBy("key").orderBy("t").rangeBetween(-months, -months)
    return _with_t(series).withColumn(out, F.first("value").over(w)).drop("t")


def end_month(series: DataFrame) -> Column:
    """The latest month of the whole series, as a scalar subquery."""
    return series.select(F.max("month")).scalar()


def year_over_year(series: DataFrame) -> DataFrame:
    """Each value against the same calendar month one year earlier."""
    out = value_at_offset(series, 12, "prior_value")
    yoy = F.when(F.col("prior_value") != 0, F.col("value") / F.col("prior_value") - 1)
    return out.select("key", "month", "value", "prior_value", yoy.alias("yoy"))


def growth_multiple(series: DataFrame, base_month: dt.date) -> DataFrame:
    """End value over the value at ``base_month``, per key."""
    end = end_month(series)
    agg = series.groupBy("key").agg(
        F.max(F.when(F.col("month") == F.lit(base_month), F.col("value"))).alias("base_value"),
        F.max(F.when(F.col("month") == end, F.col("value"))).alias("end_value"))
    return agg.withColumn("multiple", F.try_divide(F.col("end_value").cast("double"),
                                                   F.col("base_value").cast("double")))


def growth_before_after(series: DataFrame, event_date: dt.date) -> DataFrame:
    """Linear slope and compound monthly growth of each key before and after an event."""
    s = _with_t(series).withColumn(
        "side", F.when(F.col("month") <= F.lit(event_date), F.lit("before")).otherwise(F.lit("after")))
    logv = F.when(F.col("value") > 0, F.log(F.col("value").cast("double")))
    agg = s.groupBy("key", "side").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("t").alias("nt"),
        F.regr_slope(F.col("value").cast("double"), F.col("t").cast("double")).alias("slope"),
        F.count(logv).alias("nlog"),
        F.regr_slope(logv, F.col("t").cast("double")).alias("log_slope"))
    return agg.select(
        "key", "side", F.col("n").cast("long").alias("n"),
        F.when(F.col("nt") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("nlog") >= 2, F.exp("log_slope") - 1).alias("monthly_growth"))


def _split_search(rows: DataFrame, min_segment: int) -> DataFrame:
    """Best split of each key's rows into a left and right least-squares line.

    ``rows``: key, i (1-based position), x, y, month.  For each split k (left = rows
    1..k) the fit of each part comes from prefix sums, so the search is a handful of
    windows per key rather than one fit per candidate.  Among splits whose right slope
    exceeds the left one, returns the least summed squared error, earliest on ties.
    """
    by_key = Window.partitionBy("key")
    prefix = by_key.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows
    for name, expr in [("sx", F.col("x")), ("sy", F.col("y")), ("sxx", F.col("x") * F.col("x")),
                       ("sxy", F.col("x") * F.col("y")), ("syy", F.col("y") * F.col("y"))]:
        sums = sums.withColumn("p_" + name, F.sum(expr).over(prefix)).withColumn(
            "t_" + name, F.sum(expr).over(by_key))
    sums = sums.withColumn("n_all", F.count(F.lit(1)).over(by_key))

    def fit(n, sx, sy, sxx, sxy, syy):
        cxx = sxx - sx * sx / n
        cxy = sxy - sx * sy / n
        cyy = syy - sy * sy / n
        slope = cxy / cxx
        return slope, cyy - cxy * cxy / cxx

    nl = F.col("i").cast("double")
    nr = (F.col("n_all") - F.col("i")).cast("double")
    ls, le = fit(nl, F.col("p_sx"), F.col("p_sy"), F.col("p_sxx"), F.col("p_sxy"), F.col("p_syy"))
    rs, re_ = fit(nr, F.col("t_sx") - F.col("p_sx"), F.col("t_sy") - F.col("p_sy"),
                  F.col("t_sxx") - F.col("p_sxx"), F.col("t_sxy") - F.col("p_sxy"),
                  F.col("t_syy") - F.col("p_syy"))
    cand = (sums.where((F.col("i") >= min_segment) & (F.col("n_all") - F.col("i") >= min_segment))
                .select("key", "i", ls.alias("left_slope"), rs.alias("right_slope"),
                        F.round(le + re_, 9).alias("sse"))
                # A smaller gain is rounding noise of the prefix sums.
                .where(F.col("right_slope") > F.col("left_slope") + 1e-9))
    best = cand.groupBy("key").agg(F.min_by(F.struct("i", "left_slope", "right_slope"),
                                            F.struct("sse", "i")).alias("b"))
    best = best.select("key", F.col("b.i").alias("k"), F.col("b.left_slope").alias("left_slope"),
                       F.col("b.right_slope").alias("right_slope"))
    first_right = rows.select("key", F.col("i").alias("k1"), "month")
    return (best.join(first_right, (best.key == first_right.key) & (first_right.k1 == best.k + 1))
                .select(best.key, "k", "month", "left_slope", "right_slope"))


def inflection_points(series: DataFrame, min_segment: int = 6) -> DataFrame:
    """Take-off month of each key where log-growth accelerates most cleanly, and a second
    acceleration searched once in the part after it."""
    pos = (_with_t(series).where(F.col("value") > 0)
           .withColumn("y", F.log(F.col("value").cast("double"))))
    # Centre t on each key's first month so prefix sums stay small and exact.
    first_t = F.min("t").over(Window.partitionBy("key"))
    pos = pos.withColumn("x", (F.col("t") - first_t).cast("double")).withColumn(
        "i", F.row_number().over(Window.partitionBy("key").orderBy("t")))
    rows = pos.select("key", "i", "x", "y", "month")
    first = _split_search(rows, min_segment)
    tail = (rows.join(first.select("key", "k"), "key").where(F.col("i") > F.col("k"))
                .select("key", (F.col("i") - F.col("k")).alias("i"), "x", "y", "month"))
    second = _split_search(tail, min_segment)

    def shape(df, ordinal):
        return df.select("key", F.lit(ordinal).cast("int").alias("ordinal"), "month",
                         (F.exp("left_slope") - 1).alias("growth_before"),
                         (F.exp("right_slope") - 1).alias("growth_after"))
    return shape(first, 1).unionByName(shape(second, 2))


def leaders(series: DataFrame) -> DataFrame:
    """Per month: the key with the strictly greatest value (NULL leader when tied)."""
    top = F.max_by(F.col("key"), F.col("value"))
    agg = series.groupBy("month").agg(F.max("value").alias("top"), top.alias("cand"),
                                      F.count(F.lit(1)).alias("n"))
    ties = (series.join(agg.select("month", "top"), "month")
                  .where(F.col("value") == F.col("top"))
                  .groupBy("month").agg(F.count(F.lit(1)).alias("at_top")))
    return (agg.join(ties, "month")
               .select("month", F.when(F.col("at_top") == 1, F.col("cand")).alias("leader")))


def lead_changes(series: DataFrame) -> DataFrame:
    """Months in which the lead changes hands (months tied for first are skipped).

    The window over months runs on one row per month.
    """
    led = leaders(series).where(F.col("leader").isNotNull())
    prev = F.lag("leader").over(Window.orderBy("month"))
    return (led.withColumn("old_leader", prev)
               .where(F.col("old_leader").isNotNull() & (F.col("old_leader") != F.col("leader")))
               .select("month", "old_leader", F.col("leader").alias("new_leader")))


def leader_margin(series: DataFrame, end: Column | None = None) -> DataFrame:
    """Who leads at ``end`` (default: the series' latest month), by how much and since when.

    No row when the end month is tied for first or has no rows.  ``leading_since`` is
    the earliest month from which every led month up to the end has this leader.
    """
    end = end if end is not None else end_month(series)
    at_end = series.where(F.col("month") == end)
    ordered = Window.orderBy(F.desc("value"), F.asc("key"))  # at most one row per key
    top2 = (at_end.withColumn("r", F.row_number().over(ordered)).where(F.col("r") <= 2)
                  .agg(F.max(F.when(F.col("r") == 1, F.col("key"))).alias("leader"),
                       F.max(F.when(F.col("r") == 1, F.col("value"))).alias("v1"),
                       F.max(F.when(F.col("r") == 2, F.col("key"))).alias("runner_up"),
                       F.max(F.when(F.col("r") == 2, F.col("value"))).alias("v2")))
    final = top2.select("leader").scalar()
    led = leaders(series).where(F.col("leader").isNotNull() & (F.col("month") <= end))
    last_other = led.where(F.col("leader") != final).select(F.max("month")).scalar()
    since = (led.where((F.col("leader") == final)
                       & (last_other.isNull() | (F.col("month") > last_other)))
                .select(F.min("month")).scalar())
    tied = F.col("v2").isNotNull() & (F.col("v1") == F.col("v2"))
    return (top2.where(F.col("leader").isNotNull() & ~tied)
                .select("leader", "runner_up", (F.col("v1") - F.col("v2")).alias("margin"),
                        since.alias("leading_since")))


def growth_concentration(series: DataFrame, months: int = 3) -> DataFrame:
    """Share of each key's gain since first sighting that came in the final ``months``."""
    end = end_month(series)
    first = F.min_by("value", "month")
    agg = series.groupBy("key").agg(
        first.alias("first_value"),
        F.max(F.when(F.col("month") == end, F.col("value"))).alias("end_value"),
        F.max(F.when(F.col("month") == F.add_months(end, -months), F.col("value"))).alias("back"))
    total = F.col("end_value") - F.col("first_value")
    recent = F.col("end_value") - F.col("back")
    return agg.select("key", recent.alias("recent_gain"), total.alias("total_gain"),
                      F.try_divide(recent.cast("double"), total.cast("double")).alias("recent_share"))


def plateau_runs(series: DataFrame, lookback: int = 3, tol: float = 0.05,
                 min_len: int = 3) -> DataFrame:
    """Runs of consecutive months whose value stays within ``tol`` of the value
    ``lookback`` calendar months earlier."""
    s = value_at_offset(series, lookback, "back")
    qualifies = ((F.col("back").isNotNull()) & (F.col("back") != 0)
                 & (F.abs(F.col("value") / F.col("back") - 1) <= tol))
    q = _with_t(s.where(qualifies))
    grp = F.col("t") - F.row_number().over(Window.partitionBy("key").orderBy("t"))
    runs = (q.withColumn("g", grp).groupBy("key", "g")
             .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                  F.count(F.lit(1)).cast("int").alias("months")))
    return runs.where(F.col("months") >= min_len).select("key", "first_month", "last_month",
                                                          "months")


def basket_ratio(series: DataFrame, numerator: Sequence[str],
                 denominator: Sequence[str]) -> DataFrame:
    """Monthly sum of one basket per unit of another (NULL when a basket is absent)."""
    rows = series.where(F.col("key").isin(*numerator, *denominator))
    agg = rows.groupBy("month").agg(
        F.sum(F.when(F.col("key").isin(*numerator), F.col("value"))).cast("long").alias("numerator"),
        F.sum(F.when(F.col("key").isin(*denominator), F.col("value"))).cast("long").alias("denominator"))
    return agg.withColumn("ratio", F.try_divide(F.col("numerator").cast("double"),
                                                F.col("denominator").cast("double")))


def indexed_growth(series: DataFrame, base_month: dt.date) -> DataFrame:
    """Each key indexed to 100 at its first month on or after ``base_month``."""
    s = series.where(F.col("month") >= F.lit(base_month))
    w = Window.partitionBy("key")
    anchor = F.min("month").over(w)
    anchor_value = F.min_by("value", "month").over(w)
    out = s.withColumn("anchor_month", anchor).withColumn("anchor_value", anchor_value)
    return out.select("key", "month", "anchor_month",
                      F.try_divide(F.col("value") * F.lit(100.0),
                                   F.col("anchor_value").cast("double")).alias("index_value"))


def basket_shares(series: DataFrame, baskets: Mapping[str, Sequence[str]],
                  out: str = "basket") -> DataFrame:
    """Monthly downloads and share of each basket, and the change of its share since the
    previous calendar month (NULL when the basket had no row then)."""
    member = None
    for name, keys in baskets.items():
        cond = F.col("key").isin(*keys)
        member = F.when(cond, F.lit(name)) if member is None else member.when(cond, F.lit(name))
    return shares_by_group(series.withColumn(out, member).where(F.col(out).isNotNull()), out)


def shares_by_group(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` has month, value and a group column; returns month, group, downloads,
    share of the month and share_change against the previous calendar month."""
    agg = rows.groupBy("month", group).agg(F.sum("value").cast("long").alias("downloads"))
    share = F.col("downloads") / F.sum("downloads").over(Window.partitionBy("month"))
    agg = _with_t(agg.withColumn("share", share))
    prev = F.first("share").over(Window.partitionBy(group).orderBy("t").rangeBetween(-1, -1))
    return agg.select("month", group, "downloads", "share",
                      (F.col("share") - prev).alias("share_change"))


def time_to_threshold(series: DataFrame, threshold: float) -> DataFrame:
    """Months from each key's first month until its value first reaches ``threshold``."""
    agg = series.groupBy("key").agg(
        F.min("month").alias("first_month"),
        F.min(F.when(F.col("value") >= threshold, F.col("month"))).alias("reached_month"))
    months = month_index("reached_month") - month_index("first_month")
    return agg.select("key", "first_month", "reached_month", months.cast("int").alias("months"))


def rank_keys(series: DataFrame, lookback: int = 18) -> DataFrame:
    """Rank the keys present at the end by size and by growth over ``lookback`` months.

    One row per key, so the rank windows run over a handful of rows.
    """
    end = end_month(series)
    agg = series.groupBy("key").agg(
        F.max(F.when(F.col("month") == end, F.col("value"))).alias("end_value"),
        F.max(F.when(F.col("month") == F.add_months(end, -lookback), F.col("value"))).alias("back"))
    agg = agg.where(F.col("end_value").isNotNull())
    multiple = F.try_divide(F.col("end_value").cast("double"), F.col("back").cast("double"))
    agg = agg.withColumn("multiple", multiple)
    non_null = F.count("multiple").over(Window.partitionBy(F.lit(1)))
    growth = F.when(F.col("multiple").isNotNull(),
                    F.rank().over(Window.orderBy(F.desc_nulls_last("multiple")))
                    ).otherwise(non_null + 1)
    return agg.select("key", F.col("end_value").cast("long").alias("end_value"),
                      F.rank().over(Window.orderBy(F.desc("end_value"))).cast("long").alias("size_rank"),
                      "multiple", growth.cast("long").alias("growth_rank"))


def validate_annotations(marks: DataFrame, series: DataFrame, tol: float = 0.01) -> DataFrame:
    """Keep the marks whose (key, month) point exists and whose claimed value is within
    relative ``tol`` of it; kept rows are unchanged and keep their multiplicity."""
    pts = series.select(F.col("key").alias("p_key"), F.col("month").alias("p_month"),
                        F.col("value").alias("p_value"))
    cond = ((marks.key == pts.p_key) & (marks.month == pts.p_month)
            & (marks.value.isNull() | (F.abs(marks.value - pts.p_value) <= tol * pts.p_value)))
    return marks.join(pts, cond, "left_semi")


def coverage_gaps(series: DataFrame, loaded_months: DataFrame) -> DataFrame:
    """Months missing from each key's series between its first month and the last loaded
    month, labelled ``no_snapshot`` (month not loaded) or ``below_cutoff``."""
    end = loaded_months.select(F.max("month")).scalar()
    spans = series.groupBy("key").agg(F.min("month").alias("first"))
    months = spans.select("key", F.explode(F.sequence(F.col("first"), end,
                                                      F.expr("INTERVAL 1 MONTH"))).alias("month"))
    missing = months.join(series.select("key", "month"), ["key", "month"], "left_anti")
    loaded = (loaded_months.select("month").distinct()
                               .withColumn("loaded", F.lit(True)))
    return (missing.join(loaded, "month", "left")
                   .select("key", "month",
                           F.when(F.col("loaded"), F.lit("below_cutoff"))
                            .otherwise(F.lit("no_snapshot")).alias("reason")))


def merge_renamed(series: DataFrame, renames: DataFrame) -> DataFrame:
    """Sum each renamed key's old and new names into one line; other keys pass through."""
    mapping = (renames.select(F.col("old_package").alias("key"),
                                               F.col("new_package").alias("new_key")))
    mapped = series.join(mapping, "key", "left").withColumn("key", F.coalesce("new_key", "key"))
    return mapped.groupBy("month", "key").agg(F.sum("value").cast("long").alias("downloads"))
