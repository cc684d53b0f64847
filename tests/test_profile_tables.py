"""Column profiles equal counting in an independent engine, for every table of a folder."""

import os

import duckdb
import pytest

from adoptlens.plans.profile_jobs import profile_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_of_all_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values) for r in profile_tables(spark, tables).collect()}
    expected, con = {}, duckdb.connect()
    for file in os.listdir(tables):
        source = f"read_parquet('{tables}/{file}')"
        for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall():
            nested = kind.endswith("]") or kind.startswith(("STRUCT", "MAP"))
            row = con.execute(f'SELECT COUNT(*), COUNT(*) - COUNT("{name}"), COUNT(DISTINCT "{name}") FROM {source}').fetchone()
            expected[file.removesuffix(".parquet"), name] = (*row[:2], None if nested else row[2])
    assert got == expected


def test_odd_names_empty_and_nested_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, None, [1], 0.0), (None, "", None, -0.0)], "`a.b` int, `A B` string, `list` array<int>, x double")
    df.write.parquet(f"{tmp_path}/Some table.parquet")
    df.limit(0).write.parquet(f"{tmp_path}/none")
    rows = {tuple(r) for r in profile_tables(spark, str(tmp_path)).collect()}
    assert rows == {
        ("Some table", "a.b", "int", 2, 1, 1), ("Some table", "A B", "string", 2, 1, 1),
        ("Some table", "list", "array<int>", 2, 1, None), ("Some table", "x", "double", 2, 0, 1),
        ("none", "a.b", "int", 0, 0, 0), ("none", "A B", "string", 0, 0, 0), ("none", "list", "array<int>", 0, 0, None),
        ("none", "x", "double", 0, 0, 0)}
