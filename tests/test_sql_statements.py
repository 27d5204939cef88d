"""Each job against its DuckDB statement, on a clean and on a dirty data folder."""

import pytest

from compare import compare, duckdb_connection
from spendlens.plans import dimension_jobs, log_jobs, sql_statements, runs, stored_jobs
from spendlens.streaming import jobs as stream_jobs

JOB_MODULES = (stored_jobs, log_jobs, dimension_jobs, runs, stream_jobs)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = sorted(sql_statements.JOB_SQL)
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statements(spark, folder, name):
    path, con = folder
    ok, message = compare(job(name)(spark, path), con, sql_statements.JOB_SQL[name])
    assert ok, f"{name}: {message}"
