"""Every job with a SQL statement of its result agrees with DuckDB on the sample tables.

Runs over the smallest scale and over the sample with nulls, repeated rows
and repeated keys.
"""

import pytest

from mixlens import jobs
from mixlens.plans.result_sql import RESULT_SQL
from tests.compare import compare, duckdb_over

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    result = getattr(jobs, name)(spark, folder)
    duck = con.execute(RESULT_SQL[name])
    assert result.columns == [c[0] for c in duck.description]
    problem = compare(result.collect(), duck.fetchall())
    assert problem is None, problem
