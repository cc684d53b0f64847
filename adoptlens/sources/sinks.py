"""Writers: sorted Parquet tables, month-partitioned tables and frozen JSON results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_sorted_parquet(df: DataFrame, path: str, keys: Sequence[str],
                         schema: T.StructType | None = None) -> None:
    """Replace the table at ``path`` with ``df`` range-partitioned and sorted by ``keys``.

    Sorted files carry tight min/max statistics per row group, so later reads that
    filter on the leading key skip most of the data.
    """
    if schema is not None:
        df = cast_to(df, schema)
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .write.mode("overwrite").parquet(path))


def sorted_table(df: DataFrame, keys: Sequence[str], schema: T.StructType | None = None) -> Callable[[str], None]:
    """A function that writes ``df`` to a path as :func:`write_sorted_parquet` does."""
    return lambda path: write_sorted_parquet(df, path, keys, schema)


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: Sequence[str],
                              cluster_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``, one folder per value of ``partition_by``.

    Rows are range-partitioned on the partition columns followed by ``cluster_by``, so
    a large partition value (a busy month) is split over many tasks instead of landing
    in one, while each task still covers a narrow key range and writes to few folders.
    Within a task rows are sorted the same way, which keeps row-group statistics tight.
    """
    keys = [*partition_by, *cluster_by]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .write.mode("overwrite").partitionBy(*partition_by).parquet(path))


def write_json_result(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None) -> None:
    """Freeze a (small) report result as JSON files in ``order_by`` order, keeping NULL fields."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
