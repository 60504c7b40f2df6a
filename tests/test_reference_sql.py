"""Every query with reference SQL returns what DuckDB returns, on regular and odd tables."""

import pytest

from compare import diff, duckdb_result, rows_of
from reelscope.plans import candles, catalog_jobs, linked_ratings, market_jobs, monitoring_jobs
from reelscope.plans.reference_sql import reference_sql
from reelscope.streaming import jobs as stream_jobs

JOB_MODULES = (candles, catalog_jobs, linked_ratings, market_jobs, monitoring_jobs, stream_jobs)
NAMES = sorted(reference_sql())


def job_for(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = rows_of(job_for(name)(spark, data_dir).toPandas())
    want = rows_of(duckdb_result(reference_sql()[name], data_dir))
    problem = diff(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"
