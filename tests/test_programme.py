"""The five programme analyses on a small made-up programme with known answers."""

import datetime as dt

import pytest

from cohortkit.plans import centres, programme

ROSTER = [
    (1, "F1", "Lagos", "A1", 4, "Data", "2024-01-10", "complete", "certified"),
    (2, "F1", "Lagos", "A2", 4, "Data", "2024-03-01", "incomplete", "pending"),
    (3, "F2", "lagos", "A1", 4, "Data", "2024-01-10", "incomplete", "pending"),
    (4, "F3", "LAGOS", "A1", 4, "Cloud", "2024-02-17", "incomplete", "pending"),
    (5, "F4", " Lagos", "A2", 4, "Cloud", "2024-02-18", "incomplete", "certified"),
    (6, "F5", "Kano", "A2", 4, "Data", "2024-01-10", "complete", "certified"),
    (7, "F6", "Kano", "A2", 4, "Data", "2024-01-10", "complete", "certified"),
    (8, "F7", "Kano", None, 4, "Cloud", "2024-01-10", "incomplete", "pending"),
    (9, "F8", "Oyo", "A3", 3, "Data", "2024-01-10", "complete", "pending"),
]
ROSTER_SCHEMA = (
    "ingest_seq long, fellow_id string, state string, alc_code string, cohort_number int, track string, "
    "enrollment_date string, completion_status string, certification_status string"
)
SURVEY = [
    (1, "F1", 1, "2024-02-05 09:00:00", 5.0),
    (2, "F1", 12, "2024-04-28 09:00:00", 5.0),
    (3, "F2", 8, "2024-03-25 09:00:00", 4.0),
    (4, "F2", 9, "2024-04-01 09:00:00", 3.0),
    (5, "F2", 9, "2024-04-01 10:00:00", 5.0),
    (6, "F4", 10, "2024-04-08 09:00:00", 2.0),
    (7, "F5", 12, "2024-04-22 09:00:00", 4.0),
    (8, "F6", 12, "2024-04-22 09:00:00", 4.0),
    (9, "F7", 11, "2024-04-15 09:00:00", 1.0),
    (10, "F8", 12, "2024-04-22 09:00:00", 3.0),
    (11, "F9", 2, "2024-02-12 09:00:00", 3.0),
]
LOG = [
    (1, "A1", 4, "South-West", 10, 1),
    (2, "A1", 5, "South-West", 20, 3),
    (3, "A3", 5, "South-West", 5, 1),
    (4, "A1", 12, "North-West", 7, 0),
    (5, "A2", 99, "North-West", 50, 5),
    (6, None, 12, "North-West", 9, 1),
]


@pytest.fixture
def tables(spark):
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA)
    survey = spark.createDataFrame(
        SURVEY, "ingest_seq long, fellow_id string, week int, ts string, survey_score double"
    ).selectExpr("*", "to_timestamp_ntz(ts) as response_timestamp").drop("ts")
    log = spark.createDataFrame(
        LOG,
        "ingest_seq long, alc_code string, week_number int, geopolitical_zone string, "
        "fellows_present int, sessions_held int",
    )
    return roster, survey, log


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lowest_completion(tables):
    roster, _, log = tables
    got = rows(programme.lowest_completion(roster, log, min_fellows=3))
    assert got == [("A1", "South-West", 3, 1, 33.33), ("A2", None, 3, 2, 66.67)]


def test_absent_members(tables):
    roster, survey, _ = tables
    got = sorted(rows(programme.absent_members(roster, survey)))
    assert got == [("F2", "A1", "Data", 9, 3), ("F3", "A1", "Cloud", None, 12)]


def test_attendance_trend(tables):
    _, _, log = tables
    got = sorted(rows(centres.attendance_trend(log)), key=lambda r: (r[0], r[1]))
    assert got == [("North-West", 12, 0, 7, 1, None), ("South-West", 5, 4, 25, 2, 6.25)]


def test_certification_ranking(tables):
    roster, _, _ = tables
    got = sorted(rows(programme.certification_ranking(roster)))
    assert got == [
        ("KANO", "Data", 2, 2, 100.0, 1, 1),
        ("LAGOS", "Cloud", 2, 1, 50.0, 1, 2),
        ("LAGOS", "Data", 2, 1, 50.0, 1, 2),
    ]


def test_at_risk_members(tables):
    roster, survey, _ = tables
    got = sorted(rows(programme.at_risk_members(roster, survey)))
    assert got == [
        ("F2", "A1", "lagos", "Data", 4, dt.date(2024, 1, 10), 9, 3.5, "AT-RISK"),
        ("F3", "A1", "LAGOS", "Cloud", 4, dt.date(2024, 2, 17), None, None, "AT-RISK"),
    ]


def test_null_survey_ids_never_empty_the_never_responded_branch(spark, tables):
    roster, survey, _ = tables
    with_null = survey.unionByName(
        spark.createDataFrame([(12, None, 12, 4.0)], "ingest_seq long, fellow_id string, week int, survey_score double")
        .selectExpr("*", "to_timestamp_ntz('2024-04-28 10:00:00') as response_timestamp")
    )
    assert sorted(rows(programme.absent_members(roster, with_null))) == sorted(
        rows(programme.absent_members(roster, survey))
    )


def test_absence_streaks(tables):
    roster, survey, _ = tables
    got = sorted(rows(programme.absence_streaks(roster, survey)))
    assert ("F1", 2, 11, 10, True) in got
    assert ("F3", 1, 12, 12, False) in got
    assert ("F2", 1, 7, 7, True) in got
    assert all(r[3] >= 3 for r in got)


def test_null_aware_switch_follows_not_in(spark, tables):
    roster, survey, _ = tables
    with_null = survey.unionByName(
        spark.createDataFrame([(12, None, 12, 4.0)], "ingest_seq long, fellow_id string, week int, survey_score double")
        .selectExpr("*", "to_timestamp_ntz('2024-04-28 10:00:00') as response_timestamp")
    )
    absent = sorted(rows(programme.absent_members(roster, with_null, null_aware=True)))
    assert absent == [("F2", "A1", "Data", 9, 3)]
    assert rows(programme.at_risk_members(roster, with_null, null_aware=True)) == []
    assert len(rows(programme.at_risk_members(roster, with_null))) == 2
