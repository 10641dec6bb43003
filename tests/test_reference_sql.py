"""Each job with reference SQL returns the rows DuckDB computes over the same tables."""

import pytest

from marketlake.plans.reference_sql import BY_JOB
from tests.compare import assert_same_rows, duckdb_result
from tests.jobs_by_name import JOBS


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_matches_reference_on_sample_lake(spark, lake, name):
    got = JOBS[name](spark, lake).toPandas()
    assert_same_rows(got, duckdb_result(lake, BY_JOB[name]))


@pytest.mark.parametrize("name", sorted(n for n in BY_JOB if not n.startswith("stream_")))
def test_matches_reference_on_odd_rows(spark, odd_lake, name):
    got = JOBS[name](spark, odd_lake).toPandas()
    assert_same_rows(got, duckdb_result(odd_lake, BY_JOB[name]))
