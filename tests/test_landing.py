"""Landed files merged into the tables, run on their own and run again, checked against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import file_runs, landing, runs
from cohortkit.plans.history import fellow_record_history
from cohortkit.plans.programme import absence_changes, absent_members
from cohortkit.plans.release import anonymised_release
from cohortkit.sources.landed import file_statuses
from cohortkit.sources.schemas import TABLE_SCHEMAS
from cohortkit.sources.tables import ENGAGEMENT, INGEST_LEDGER, LANDED_FILES, ROSTER, SURVEY, WEEKLY_LOG, Tables

HEADER = "fellow_id,state,alc_code,cohort_number,track,enrollment_date,completion_status,certification_status"
SURVEY_HEADER = "fellow_id,week,response_timestamp,survey_score,phone_number,email"


def _line(number, date="2024-02-01", centre="ALC-000001", status="complete"):
    return f"FLW-{number:08d},lagos,{centre},4.0,Data,{date},{status},certified"


# Made-up files: a roster whose last record spans lines, a copy of it, a later roster, a survey with a title line, and three bad files.
CONTENTS = {
    "a.csv": f'{HEADER},notes\n{_line(1, "2023-12-01")},x\n{_line(9)},x\n{_line(9)},x\n{_line(9, "2024-03-01")},x\nbad,1,2\nFLW-1,a,b,4,c,d,e,f,g\n{_line(3)},"two\n\nlines, ""quoted"""\n',
    "copy.CSV": None,
    "b.csv": f"{HEADER}\n{_line(9, '2024-03-01', 'ALC-000002')}\n{_line(3, status='incomplete')}\n",
    "survey.csv": f"Export,,\n{SURVEY_HEADER}\nFLW-00000001,5.0,2024-03-05 10:00:00,4.5,08031234567,a@x.test\nFLW-00000001,x,2024-02-30 10:00:00,1e3,,\n",
    "notes.txt": f"{HEADER}\n{_line(5)}\n",
    "other.csv": "a,b\n1,2\n",
    "empty.csv": f"{HEADER}\n\n",
}
CONTENTS["copy.CSV"] = CONTENTS["a.csv"]


@pytest.fixture
def tables(spark, scratch):
    start = dt.datetime(2024, 3, 1)
    files = [(i, name, start + dt.timedelta(days=i), text) for i, (name, text) in enumerate(CONTENTS.items(), start=1)]
    roster = [
        (1, "FLW-00000001", "A", "B", " lagos", "ALC-000007", 4, "Data", "2024-01-01", "incomplete", None, "08031234567"),
        (2, "FLW-00000002", "C", "D", "kano", None, 4, "Data", "bad", "complete", None, None),
    ]
    survey = [(1, "FLW-00000002", 6, None, 4.0, None, None, start)]
    rows = {ROSTER: roster, SURVEY: survey, WEEKLY_LOG: [], ENGAGEMENT: [], LANDED_FILES: files, INGEST_LEDGER: []}
    return Tables(spark, scratch).replaced({name: spark.createDataFrame(r, TABLE_SCHEMAS[name]) for name, r in rows.items()})


def test_statuses_count_records_not_lines(tables):
    found = {r.file_name: (r.status, r.error, r.rows_in) for r in file_statuses(tables.landed_files, tables.ledger).collect()}
    assert found == {
        "a.csv": ("processed", None, 7),
        "copy.CSV": ("skipped_duplicate", None, None),
        "b.csv": ("processed", None, 2),
        "survey.csv": ("processed", None, 2),
        "notes.txt": ("rejected", "unsupported_extension", None),
        "other.csv": ("rejected", "unrecognised_columns", None),
        "empty.csv": ("rejected", "no_records", None),
    }


def test_landed_files_change_the_analyses_once(spark, tables, scratch):
    published = landing.publish(spark, tables, landing.ALL_KINDS, f"{scratch}/first")
    rows = {r.fellow_id: (str(r.enrollment_date), r.alc_code, r.cohort_number, r.file_id, r.line_no) for r in landing.loaded_roster(spark, f"{scratch}/first").collect()}
    assert rows == {
        "FLW-00000001": ("2023-12-01", "ALC-000001", 4, 1, 2),
        "FLW-00000002": ("None", None, 4, None, None),
        "FLW-00000003": ("2024-02-01", "ALC-000001", 4, 1, 8),
        "FLW-00000009": ("2024-02-01", "ALC-000001", 4, 1, 3),
    }
    origins = sorted(map(str, ((r.table_name, r.ingest_seq, r.file_id, r.line_no) for r in landing.loaded_activity(spark, f"{scratch}/first").collect())))
    assert origins == sorted(map(str, [(SURVEY, 1, None, None), (SURVEY, None, 4, 3), (SURVEY, None, 4, 4)]))
    survey = {r.ingest_seq: (r.week, r.response_timestamp, r.survey_score) for r in published.survey.collect()}
    assert [survey[k] for k in sorted(survey)][1:] == [(5, dt.datetime(2024, 3, 5, 10), 4.5), (None, None, None)]

    before = {r.fellow_id: r.weeks_absent for r in absent_members(tables.roster, tables.survey).collect()}
    after = {r.fellow_id: r.weeks_absent for r in absent_members(published.roster, published.survey).collect()}
    assert before == {"FLW-00000001": 6} and after == {"FLW-00000003": 6, "FLW-00000009": 6}
    sides = [absent_members(t.roster, t.survey) for t in (tables, published)]
    changes = {r.fellow_id: (r.weeks_before, r.weeks_after, r.change) for r in absence_changes(*sides, published.roster).collect()}
    assert changes == {"FLW-00000001": (6, None, "returned"), "FLW-00000003": (None, 6, "new"), "FLW-00000009": (None, 6, "new")}
    unchanged = absence_changes(sides[0], sides[0], published.roster).collect()
    assert [(r.weeks_before, r.weeks_after, r.change) for r in unchanged] == [(6, 6, "still")]

    again = landing.publish(spark, published, landing.ALL_KINDS, f"{scratch}/second")
    for kind in landing.ALL_KINDS:
        assert sorted(map(str, again.get(kind).collect())) == sorted(map(str, published.get(kind).collect()))


def test_counts_of_file_runs_add_up_and_reruns_replace_them(spark, tables, scratch):
    store = file_runs.FileRuns(spark, f"{scratch}/runs")
    decided = file_statuses(tables.landed_files, tables.ledger)
    store.write(decided)
    logs = {r.file_name: r for r in store.logs().collect()}
    assert len(logs) == len(CONTENTS)
    assert [logs["a.csv"][r] for r in (*file_runs.REASONS, "rows_out")] == [1, 1, 1, 1, 3]
    assert all(logs[n].rows_out is None for n in ("copy.CSV", "notes.txt", "other.csv", "empty.csv"))
    assert {(r.line_no, r.reason) for r in store.quarantine().where("file_id = 1").collect()} == {
        (4, "exact_duplicate_rows"), (5, "duplicate_fellow_id"), (6, "malformed_records"), (7, "invalid_rows")
    }
    first = sorted(map(str, store.clean(ROSTER).drop("attempt").collect()))
    assert len(first) == 5

    # All files are in the ledger now. Taking back one entry runs that file again and leaves the others as they are.
    ledger = landing.extended_ledger(tables.ledger, decided.where("status = 'processed'"))
    remaining, found = file_runs.files_to_rerun(tables.landed_files, ledger, F.col("file_name") == "b.csv")
    assert remaining.count() == ledger.count() - 1
    assert [(r.file_id, r.deleted_entries, r.status, r.rows_in) for r in found.collect()] == [(3, 1, "processed", 2)]
    store.write(found.drop("deleted_entries"))
    assert sorted(map(str, store.clean(ROSTER).drop("attempt").collect())) == first
    newer = {r.file_name: r.attempt for r in store.logs().collect()}
    assert {n for n in newer if newer[n] != newer["a.csv"]} == {"b.csv"}


def test_one_bad_table_leaves_an_error_and_the_others_finish(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")

    def read(name):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        return table.drop("week", "email") if name == SURVEY else table

    for _ in range(2):  # a repeated run replaces its own version
        runs.clean_all_tables(spark, read, scratch)
    logs = {r.table_name: r for r in runs.table_logs(spark, scratch).collect()}
    assert logs[SURVEY].status == "ERROR" and "week, email" in logs[SURVEY].message and logs[SURVEY].rows_in is None
    others = [logs[n] for n in (ROSTER, WEEKLY_LOG, ENGAGEMENT)]
    assert all(r.status == "SUCCESS" and r.seconds > 0 and r.input_digest and r.output_digest for r in others)
    assert all(r.rows_dropped == (r.rejected_rows or 0) + r.exact_duplicate_rows + (r.duplicate_fellow_id or 0) for r in others)


def test_returning_to_old_values_is_a_new_version(spark):
    start = dt.datetime(2024, 3, 1)
    centres = ["ALC-000001", "ALC-000001", "ALC-000002", "ALC-000001", None, None]
    files = [(i, f"r{i}.csv", start + dt.timedelta(days=i), f"{HEADER}\n{_line(1, f'2024-01-0{i + 1}', centre or 'NA')}\n{_line(1, centre='ALC-000009')}\n") for i, centre in enumerate(centres)]
    files.append((9, "again.csv", start + dt.timedelta(days=9), files[2][3]))  # the bytes of an earlier file
    history = fellow_record_history(spark.createDataFrame(files, TABLE_SCHEMAS[LANDED_FILES])).orderBy("version").collect()
    assert [(r.version, r.file_id, r.records, r.alc_code) for r in history] == [
        (1, 0, 2, "ALC-000001"), (2, 2, 1, "ALC-000002"), (3, 3, 1, "ALC-000001"), (4, 4, 2, None)
    ]
    assert [r.valid_to for r in history] == [*[r.valid_from for r in history[1:]], None]


def test_released_groups_are_large_and_pseudonyms_need_the_secret(spark, data_root):
    roster = Tables(spark, os.path.join(data_root, "sf0.01")).roster
    one, two, other = (anonymised_release(roster, secret).collect() for secret in (b"made up", b"made up", b"another"))
    groups = {}
    for r in one:
        groups[r.state, r.track, r.cohort_number] = groups.get((r.state, r.track, r.cohort_number), 0) + 1
    assert min(groups.values()) >= 5 and len(one) > 3000
    assert {r.pseudonym for r in one} == {r.pseudonym for r in two} and len({r.pseudonym for r in one}) == len(one)
    assert not {r.pseudonym for r in one} & {r.pseudonym for r in other}
    with pytest.raises(ValueError):
        anonymised_release(roster, b"")


def test_forecasts_err_less_than_the_last_report(spark, data_root):
    import math

    tables = os.path.join(data_root, "sf0.1")
    reports = {}
    for r in Tables(spark, tables).weekly_log.where("week_number between 1 and 12 and fellows_present >= 0 and alc_code is not null").orderBy("ingest_seq").collect():
        reports.setdefault(r.alc_code, {})[r.week_number] = r.fellows_present
    latest = max(w for own in reports.values() for w in own)
    found = {r.alc_code: r for r in jobs.attendance_forecast(spark, tables).collect()}
    assert set(found) == {c for c, own in reports.items() if min(own) < latest}
    assert all(r.actual == reports[c].get(latest) and r.backtest >= 0 and r.forecast >= 0 for c, r in found.items())
    tried = [c for c, own in reports.items() if latest in own and len(own) > 3]

    def error(value):
        return sum(abs(math.log1p(value(c)) - math.log1p(reports[c][latest])) for c in tried)

    assert error(lambda c: found[c].backtest) <= 0.9 * error(lambda c: reports[c][max(w for w in reports[c] if w < latest)])
