"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from adoptlens.plans import (approx_jobs, oracle, replay_jobs, report_jobs, rollup_jobs,
                             series_jobs, stream_jobs)
from tests.compare import assert_same

MODULES = [rollup_jobs, report_jobs, series_jobs, replay_jobs, approx_jobs, stream_jobs]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


JOBS = [n for n in oracle.available() if _job(n) is not None]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(_job(name)(spark, sf001), sf001, oracle.sql_for(name))
