"""Look over a tables folder before a rebuild relies on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators.profile import column_profile
from adoptlens.sources import find_tables


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table found in the folder.

    Types are those that the files hold, whatever schema the library declares for a table.
    """
    empty = spark.createDataFrame([], "table_name string, column_name string, type string, rows long, nulls long, distinct_values long")
    profiles = [column_profile(spark.read.parquet(path)).select(F.lit(name).alias("table_name"), "*")
                for name, path in sorted(find_tables(spark, tables_dir).items())]
    return reduce(DataFrame.union, profiles, empty)
