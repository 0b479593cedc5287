"""Every query with reference SQL returns the same rows as that SQL over the same tables."""

import os

import pytest

from cohortkit import jobs
from cohortkit.plans.reference import reference_sql, reference_sql_names
from compare import diff_results, duckdb_result, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, tables)
    cols, rows = duckdb_result(tables, reference_sql(name))
    problems = diff_results(df.columns, spark_rows(df), cols, rows)
    assert not problems, "\n".join(problems)
