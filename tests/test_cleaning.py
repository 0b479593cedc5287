"""The roster cleaner on a worked example, its failure cases, and its laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import cleaning

ROSTER_SCHEMA = (
    "ingest_seq long, fellow_id string, first_name string, last_name string, state string, alc_code string, "
    "cohort_number int, track string, enrollment_date string, completion_status string, "
    "certification_status string, phone_number string"
)
# A made-up roster: repeats, a bad id, a missing id, state spellings, bad dates and phones.
ROWS = [
    (1, "FLW-00000001", "Ada", "Obi", "Lagos", "ALC-000001", 4, "Data", "2024-02-01", "complete", "certified", "0803 123 4567"),
    (2, "FLW-00000001", "Ada", "Obi", "Lagos", "ALC-000001", 4, "Data", "2024-02-01", "complete", "certified", "0803 123 4567"),
    (3, "FLW-00000001", "Ada", "Obi", "Lagos", "ALC-000002", 4, "Data", "2024-01-15", "complete", "certified", "08031234567"),
    (4, "FLW-00000002", "Bo", "Eze", " LAGOS ", None, 4, "Data", "2024-02-30", "incomplete", "pending", "+234-803-123-4568"),
    (5, "FLW-123", "Cy", "Udo", "Kano", "ALC-000001", 4, "Data", "2024-02-01", "complete", "certified", "08031234569"),
    (6, None, "Di", "Ola", "Kano", "ALC-000001", 4, "Data", "2024-02-01", "complete", "certified", "08031234560"),
    (7, "FLW-00000003", "Ed", "Ali", "akwa ibom", "ALC-000003", 3, "Cloud", None, "incomplete", "pending", "12345"),
    (8, "FLW-00000004", "Fe", "Ike", "Kano", "ALC-000003", 4, "Cloud", "2024-01-10", "incomplete", "pending", None),
]


@pytest.fixture
def roster(spark):
    return spark.createDataFrame(ROWS, ROSTER_SCHEMA)


def test_clean_roster_worked_case(roster):
    out = {r.fellow_id: r for r in cleaning.clean_roster(roster).collect()}
    assert sorted(out) == ["FLW-00000001", "FLW-00000002", "FLW-00000003", "FLW-00000004"]
    assert out["FLW-00000001"].alc_code == "ALC-000001"
    assert out["FLW-00000001"].phone_number == "2348031234567"
    assert out["FLW-00000002"].state == "Lagos"
    assert out["FLW-00000002"].enrollment_date is None
    assert out["FLW-00000003"].state == "Akwa Ibom"
    assert out["FLW-00000003"].phone_number == ""
    assert out["FLW-00000004"].enrollment_date == dt.date(2024, 1, 10)


def test_clean_roster_earliest_keeps_earliest_enrolment(roster):
    out = {r.fellow_id: r for r in cleaning.clean_roster_earliest(roster).collect()}
    assert out["FLW-00000001"].alc_code == "ALC-000002"
    assert out["FLW-00000001"].ingest_seq == 3


def test_run_log_counts(roster):
    log = cleaning.roster_run_log(roster).first()
    assert (log.rows_in, log.rows_out, log.rows_dropped) == (8, 4, 4)
    assert (log.malformed_fellow_id, log.exact_duplicate_rows, log.duplicate_fellow_id) == (2, 1, 1)
    assert (log.states_before, log.states_after) == (4, 3)
    assert (log.missing_alc_code, log.unparseable_enrollment_date, log.unrecognisable_phone) == (1, 2, 2)
    assert log.first_rejected == [5, 6]
    assert log.status == "SUCCESS"


def test_quarantine_accounts_for_every_removed_row(roster):
    q = {r.ingest_seq: (r.reason, r.kept_ingest_seq) for r in cleaning.roster_quarantine(roster).collect()}
    assert q == {
        2: ("exact_duplicate_row", 1),
        3: ("duplicate_fellow_id", 1),
        5: ("malformed_fellow_id", None),
        6: ("malformed_fellow_id", None),
    }
    assert len(q) + cleaning.clean_roster(roster).count() == roster.count()


def test_missing_required_column_is_rejected(roster):
    with pytest.raises(cleaning.MissingColumnsError, match="track"):
        cleaning.clean_roster(roster.drop("track"))


def test_optional_columns_may_be_absent_and_extra_columns_pass(roster):
    out = cleaning.clean_roster(roster.drop("phone_number", "first_name").withColumn("notes", F.lit("x")))
    assert out.count() == 4
    assert {r.phone_number for r in out.collect()} == {""}


def test_cleaning_twice_changes_nothing(spark, roster):
    once = cleaning.clean_roster(roster)
    again_input = once.withColumn("enrollment_date", F.date_format("enrollment_date", "yyyy-MM-dd"))
    twice = cleaning.clean_roster(again_input)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_result_does_not_depend_on_partitioning(roster):
    base = sorted(map(tuple, cleaning.clean_roster(roster).collect()))
    for n in (1, 3, 7):
        assert sorted(map(tuple, cleaning.clean_roster(roster.repartition(n)).collect())) == base


def test_clean_roster_within_run_ids_cleans_each_run_alone(roster):
    two_runs = roster.withColumn("run_id", F.lit("a")).unionByName(roster.withColumn("run_id", F.lit("b")))
    out = cleaning.clean_roster(two_runs, within=["run_id"])
    assert out.count() == 8
    assert out.columns[0] == "run_id"


def test_rerun_supersedes_only_its_own_version(spark, roster, scratch):
    from cohortkit.plans import runs

    root = os.path.join(scratch, "runs")
    first = runs.clean_and_persist_roster(roster, root)
    other = runs.clean_and_persist_roster(roster.where("ingest_seq <= 6"), root)
    again = runs.clean_and_persist_roster(roster, root)
    assert first == again != other
    logs = runs.stored_runs(spark, root).collect()
    assert sorted(r.run_id for r in logs) == sorted([first, other])
    assert {r.run_id: r.rows_out for r in logs}[first] == 4
    clean = runs.stored_clean(spark, root)
    assert clean.where(F.col("run_id") == first).count() == 4


def test_each_cleaner_quarantines_exactly_the_rows_it_removes(spark, data_root):
    from cohortkit.plans.cleaning import run_roster_cleaner
    from cohortkit.sources.tables import read_table

    roster = read_table(spark, f"{data_root}/odd", "fellows_cohort")
    rows = sorted(r.ingest_seq for r in roster.select("ingest_seq").collect())
    for keep in ("first", "earliest"):
        run = run_roster_cleaner(roster, keep)
        kept = [r.ingest_seq for r in run.clean.select("ingest_seq").collect()]
        removed = [r.ingest_seq for r in run.quarantine.select("ingest_seq").collect()]
        assert sorted(kept + removed) == rows
        log, clean = run.log.first(), run.clean.collect()
        assert log.rows_out == len(clean) and log.missing_alc_code == sum(r.alc_code is None for r in clean)
        assert log.states_after == len({r.state for r in clean} - {None})
