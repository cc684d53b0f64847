"""Reports that use the monthly table several times read the raw log only to build it."""

import pytest

from adoptlens.plans import report_jobs, rollup_jobs, series_jobs


@pytest.mark.parametrize("job", [series_jobs.leader_margin, series_jobs.trend_forecast,
                                 report_jobs.scale_check, rollup_jobs.fastest_growing_projects])
def test_result_reads_a_stored_rollup(spark, sf0001, job):
    files = job(spark, sf0001).inputFiles()
    assert files and not any("download_log" in f for f in files)
