"""Ranks over many keys, and the correlation of two measures, as plain aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per doubling of the value.
RANGES = 1024


def value_ranks(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank from the top of every distinct positive ``value``, within the groups ``by``.

    Returns ``by``, ``value``, ``value_rank`` (1 + the rows with a larger value) and ``keys`` (the rows
    of the group), to be joined with whichever rows need a rank. Equal values are counted first. The counts
    are dealt into ranges of values, each ranked on its own, after the sizes of the ranges above.
    """
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("range", F.floor(F.log2(value) * RANGES))
    sizes = counts.groupBy(*by, "range").agg(F.sum("rows").alias("in_range"))
    group = Window.partitionBy(*by)
    above = group.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*by, "range", F.coalesce(F.sum("in_range").over(above), F.lit(0)).alias("above"),
                         F.sum("in_range").over(group).alias("keys"))
    larger = Window.partitionBy(*by, "range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("larger", F.coalesce(F.sum("rows").over(larger), F.lit(0))).join(sizes, [*by, "range"]).select(
        *by, value, (F.col("above") + F.col("larger") + 1).alias("value_rank"), "keys")


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation of two columns, between -1 and 1; NULL where one of them never changes."""
    found = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    changes = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(changes, F.greatest(F.least(found, F.lit(1.0)), F.lit(-1.0)))
