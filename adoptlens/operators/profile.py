"""Column profiles of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column, in the order of the table: column_name, type, rows, nulls, distinct_values.

    ``distinct_values`` counts the different non-NULL values; it is NULL for lists, structs and maps.
    Values are counted by 128-bit hashes, all columns in one pass over the table, so a long text
    costs no more than a number once it is read, and a frequent value one row per task.
    """
    fields = table.schema.fields
    # By position: names may hold dots or differ in case only.
    rows = table.toDF(*[f"c{k}" for k in range(len(fields))])
    nested = [isinstance(f.dataType, _NESTED) for f in fields]
    values = [F.struct(F.lit(k).alias("at"), F.col(f"c{k}").isNull().alias("missing"),
                       *[F.lit(0).cast("long").alias(a) if nested[k] else F.xxhash64(F.lit(a), f"c{k}").alias(a) for a in "ab"])
              for k in range(len(fields))]
    each = rows.select(F.explode(F.array(*values)).alias("value")).select("value.*")
    found = each.groupBy("at", "missing", "a", "b").agg(F.count(F.lit(1)).alias("n")).groupBy("at").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("missing"), F.col("n"))).alias("nulls"),
        F.count(F.when(~F.col("missing"), 1)).alias("distinct_values"))
    names = table.sparkSession.createDataFrame(
        [(k, f.name, f.dataType.simpleString(), nested[k]) for k, f in enumerate(fields)],
        "at int, column_name string, type string, nested boolean")
    return names.join(found, "at", "left").select(
        "column_name", "type", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.when(~F.col("nested"), F.coalesce("distinct_values", F.lit(0))).alias("distinct_values"))
