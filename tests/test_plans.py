"""Physical plans stay in the JVM, prune columns and push filters into the scan."""

import contextlib
import io
import os

import pytest

from cohortkit import jobs
from cohortkit.plans.reference import reference_sql_names

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", reference_sql_names())
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_log_filters_reach_the_scan(spark, data_root):
    df = jobs.attendance_trend(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(alc_code), IsNotNull(week_number), Not(EqualTo(week_number,99))" in plan


def test_roster_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.lowest_completion(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    roster_schema = [line for line in plan.splitlines() if "fellows_cohort" in line]
    assert roster_schema and all("phone_number" not in line and "first_name" not in line for line in roster_schema)


def test_dedup_combines_before_the_shuffle(spark, data_root):
    df = jobs.first_response_per_week(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "partial_min" in plan


def test_latest_report_is_hash_aggregated(spark, data_root):
    df = jobs.centre_weekly_capacity(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    nodes = [block for block in plan.split("\n\n") if "partial_max_by" in block]
    assert nodes and all("HashAggregate" in block.strip().splitlines()[0] for block in nodes), plan


def test_zone_top_k_limits_before_each_shuffle(spark, data_root):
    df = jobs.centre_employer_leads(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.count("WindowGroupLimit") >= 2, plan
