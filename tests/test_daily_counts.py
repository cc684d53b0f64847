"""Tables derived from daily counts equal those counted from the raw log."""

import datetime as dt

import pytest

from adoptlens.operators import rollups
from adoptlens.plans import rollup_jobs


def _rows(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_the_raw_log(spark, data_root, tmp_path, tables):
    tables, out = f"{data_root}/{tables}", str(tmp_path)
    rollup_jobs.rollup_from_daily_counts(spark, tables, out)
    for name, job in [("monthly_downloads", rollup_jobs.rollup_monthly_downloads),
                      ("installer_breakdown", rollup_jobs.rollup_installer_breakdown)]:
        expected = job(spark, tables)
        assert _rows(spark.read.parquet(f"{out}/{name}"), expected.columns) == _rows(
            expected, expected.columns)


def test_a_row_weighs_its_downloads(spark):
    day = dt.date(2024, 5, 7)
    daily = spark.createDataFrame(
        [(day, "a", None, 3), (day, "a", None, 4), (day, "a", "pip", 2), (day, "A", "pip", 9)],
        "date date, project string, installer string, downloads long")
    cohort = spark.createDataFrame([("a",)], "package string")
    got = rollups.monthly_installer_counts(daily, cohort).collect()
    assert {(r.package, r.installer, r.downloads) for r in got} == {("a", None, 7), ("a", "pip", 2)}
    assert {r.month for r in got} == {dt.date(2024, 5, 1)}
