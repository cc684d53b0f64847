"""Report tables worked out by hand, and streams over a table stored as a folder."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adoptlens.operators import report, trends
from adoptlens.streaming.jobs import monthly_downloads_stream
from tests.test_stream_restart import _write_downloads

MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
COHORT = [("httpkit", "baseline", "HttpKit"), ("promptly", "llm_sdk", "Promptly"),
          ("chainweave", "framework", "Chainweave"), ("loose", None, "Loose"), ("odd", "other", "Odd")]
MONTHLY = [(MAY, "httpkit", 90), (MAY, "promptly", 5), (JUNE, "httpkit", 100), (JUNE, "promptly", 7),
           (JUNE, "chainweave", 70), (JUNE, "loose", 9), (JUNE, "odd", 3)]


def _tables(spark):
    return (spark.createDataFrame(MONTHLY, "month date, package string, downloads long"),
            spark.createDataFrame(COHORT, "package string, category string, label string"))


def test_scale_check_lists_the_latest_month_largest_first(spark):
    rows = [tuple(r) for r in report.scale_check(*_tables(spark)).collect()]
    assert rows == [("HttpKit", "Boring baseline", 100), ("Chainweave", "AI cohort", 70), ("Promptly", "AI cohort", 7)]


def test_segments_leave_out_baselines_and_packages_without_category(spark):
    rows = [tuple(r) for r in report.segment_series(*_tables(spark)).collect()]
    assert rows == [(MAY, "LLM SDKs", 5), (JUNE, "Frameworks & agents", 70), (JUNE, "LLM SDKs", 7), (JUNE, None, 3)]


def test_constant_series_has_no_anomaly(spark):
    months = [dt.date(2023 + k // 12, k % 12 + 1, 1) for k in range(14)]
    series = spark.createDataFrame([("p", m, 6 if k == 13 else 5) for k, m in enumerate(months)], "key string, month date, value long")
    assert trends.anomaly_months(series).isEmpty()


def test_stream_reads_the_files_of_a_table_folder(spark):
    source = tempfile.mkdtemp(prefix="adoptlens-src-")
    rows = [(dt.datetime(2024, 5, k + 1, tzinfo=dt.timezone.utc), "promptly") for k in range(6)]
    os.makedirs(f"{source}/download_log.parquet")
    for k in range(3):
        _write_downloads(f"{source}/download_log.parquet", f"part-{k}.parquet", rows[2 * k:2 * k + 2])
    _write_downloads(source, "download_log_old.parquet", rows)
    cohort = _tables(spark)[1]
    out = monthly_downloads_stream(spark, source, cohort, tempfile.mkdtemp(prefix="adoptlens-state-"))
    assert out.read().agg(F.sum("downloads")).first()[0] == 6
