"""Streaming jobs on small made-up landing folders: restarts, late rows and replays."""

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.dedup import drop_exact_duplicates
from cohortkit.plans.cleaning import SURVEY_COMPARED
from cohortkit.sources.tables import Tables
from cohortkit.streaming import jobs as streams
from cohortkit.streaming.survey import SurveyDeduplicator, weekly_counter, weekly_response_counts

SURVEY_SCHEMA = (
    "ingest_seq long, fellow_id string, week int, response_timestamp timestamp_ntz, survey_score double, "
    "phone_number string, email string, received_at timestamp_ntz"
)


def _survey(spark, rows):
    return spark.createDataFrame(
        [
            (seq, fid, week, None, score, None, None, None)
            for seq, fid, week, score in rows
        ],
        SURVEY_SCHEMA,
    ).withColumn("received_at", F.to_timestamp_ntz(F.lit("2024-03-01 00:00:00")) + F.make_dt_interval(hours=F.col("ingest_seq")))


def _land(df, landing):
    """Add one Parquet file to the landing folder, as a new arrival."""
    df.coalesce(1).write.mode("append").parquet(landing)


def test_weekly_counts_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    first = _survey(spark, [(1, "FLW-00000001", 1, 4.0), (2, "FLW-00000001", 1, None), (3, "FLW-00000002", 2, 3.0)])
    _land(first, landing)
    streams.stream_weekly_response_counts(spark, landing, state)
    # A later file, with a row for week 1 arriving late and a repeat respondent.
    second = _survey(spark, [(4, "FLW-00000003", 1, 5.0), (5, "FLW-00000002", 2, 1.0), (6, None, 2, 2.0)])
    _land(second, landing)
    out = {r.week: tuple(r) for r in streams.stream_weekly_response_counts(spark, landing, state).collect()}
    assert out == {1: (1, 3, 2, 2, 4.5), 2: (2, 3, 1, 3, 2.0)}


def test_replayed_batch_changes_nothing(spark, scratch):
    counter = weekly_counter(spark, os.path.join(scratch, "weekly"))
    batch0 = _survey(spark, [(1, "FLW-00000001", 1, 4.0)])
    batch1 = _survey(spark, [(2, "FLW-00000001", 1, 2.0), (3, "FLW-00000002", 1, 5.0)])
    counter.process(batch0, 0)
    counter.process(batch1, 1)
    before = sorted(map(tuple, weekly_response_counts(counter).collect()))
    counter.process(batch1, 1)
    after = sorted(map(tuple, weekly_response_counts(counter).collect()))
    assert before == after == [(1, 3, 2, 3, 11.0 / 3)]


def test_survey_dedup_keeps_first_loaded_copy(spark, scratch):
    dedup = SurveyDeduplicator(spark, os.path.join(scratch, "dedup"))
    rows = _survey(spark, [(1, "FLW-00000001", 1, 4.0), (2, "FLW-00000001", 1, 4.0), (3, "FLW-00000002", 1, 4.0)])
    same_time = rows.withColumn("received_at", F.to_timestamp_ntz(F.lit("2024-03-01 00:00:00")))
    dedup.process(same_time.where("ingest_seq <= 2"), 0)
    dedup.process(same_time.where("ingest_seq = 3"), 1)
    dedup.process(same_time.where("ingest_seq = 3"), 1)
    kept = sorted(r.ingest_seq for r in dedup.result(["ingest_seq"]).collect())
    assert kept == [1, 3]


def test_survey_dedup_knows_copies_that_arrive_a_year_later(spark, scratch):
    dedup = SurveyDeduplicator(spark, os.path.join(scratch, "dedup-late"))
    rows = _survey(spark, [(1, "FLW-00000001", 1, 4.0), (2, "FLW-00000001", 1, 4.0), (3, None, None, None), (4, None, None, None)])
    late = rows.withColumn("received_at", F.to_timestamp_ntz(F.lit("2024-03-01 08:00:00")) + F.make_dt_interval(days=365 * F.col("ingest_seq")))
    for batch, seq in enumerate((1, 3, 2, 4)):
        dedup.process(late.where(f"ingest_seq = {seq}"), batch)
    assert sorted(r.ingest_seq for r in dedup.result(["ingest_seq"]).collect()) == [1, 3]


def test_survey_stream_equals_the_rule_over_the_whole_table(spark, scratch, data_root):
    survey = Tables(spark, os.path.join(data_root, "sf0.1")).survey
    landing = os.path.join(scratch, "landing")
    for part in range(4):
        _land(survey.where((F.col("ingest_seq") > part * 60_000) & (F.col("ingest_seq") <= (part + 1) * 60_000)), landing)
    landed = survey.where("ingest_seq <= 240000")
    found = streams.stream_survey_dedup(spark, landing, os.path.join(scratch, "state"))
    expected = drop_exact_duplicates(landed, compare=SURVEY_COMPARED)
    assert found.exceptAll(expected.select(found.columns)).count() == 0 and found.count() == expected.count()


def test_upsert_roster_any_batching_gives_same_table(spark, scratch):
    schema = (
        "ingest_seq long, fellow_id string, first_name string, last_name string, state string, alc_code string, "
        "cohort_number int, track string, enrollment_date string, completion_status string, "
        "certification_status string, phone_number string"
    )
    rows = [
        (1, "FLW-00000001", "A", "B", "lagos", "ALC-000001", 4, "Data", "2024-02-01", "complete", None, None),
        (2, "FLW-00000001", "A", "B", "lagos", "ALC-000002", 4, "Data", "2024-01-01", "complete", None, None),
        (3, "FLW-00000002", "C", "D", "kano", "ALC-000001", 4, "Data", "bad", "complete", None, None),
        (4, "FLW-00000002", "C", "D", "kano", "ALC-000003", 4, "Data", "2024-01-01", "complete", None, None),
        (5, "bad-id", "E", "F", "kano", "ALC-000001", 4, "Data", "2024-01-01", "complete", None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    results = []
    for split in (1, 3):
        landing = os.path.join(scratch, f"landing{split}")
        _land(df.where(f"ingest_seq <= {split}"), landing)
        _land(df.where(f"ingest_seq > {split}"), landing)
        out = streams.upsert_roster(spark, landing, os.path.join(scratch, f"state{split}"))
        results.append(sorted((r.fellow_id, r.ingest_seq, r.alc_code) for r in out.collect()))
    assert results[0] == results[1] == [("FLW-00000001", 2, "ALC-000002"), ("FLW-00000002", 3, "ALC-000001")]


def test_ingest_inbox_folder(spark, scratch):
    import hashlib
    import time

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    # Made-up exports: a roster, an identical resend, a text file, and a survey under a title line.
    roster = (
        "fellow_id,state,alc_code,cohort_number,track,enrollment_date,completion_status,certification_status\n"
        "FLW-00000001,lagos,ALC-000001,4,Data,2024-02-01,complete,certified\n"
        "FLW-00000001,lagos,ALC-000001,4,Data,2024-02-01,complete,certified\n"
        "bad,kano,ALC-000002,4,Data,2024-02-01,complete,certified\n"
    )
    survey = "Survey export,,\nfellow_id,week,response_timestamp,survey_score,phone_number,email\nFLW-00000001,2,2024-02-13 10:00:00,4,0803 123 4567,a@b\n"
    files = [("fellows_cohort_1.csv", roster), ("fellows_cohort_1_resend.csv", roster), ("notes.txt", roster), ("reflection_survey_1.csv", survey)]
    for name, text in files:
        with open(os.path.join(inbox, name), "w", encoding="utf-8") as f:
            f.write(text)
        time.sleep(0.05)
    seen = hashlib.md5(b"old content").hexdigest()
    ledger = spark.createDataFrame([(seen,)], "content_md5 string")
    state = os.path.join(scratch, "state")
    out = {r.file_name: (r.status, r.kind, r.rows_in) for r in streams.ingest_inbox_folder(spark, inbox, state, ledger).collect()}
    assert out["fellows_cohort_1.csv"] == ("processed", "fellows_cohort", 3)
    assert out["fellows_cohort_1_resend.csv"] == ("skipped_duplicate", "fellows_cohort", None)
    assert out["notes.txt"][0] in ("rejected", "skipped_duplicate")
    assert out["reflection_survey_1.csv"] == ("processed", "reflection_survey", 1)
    clean_roster = spark.read.parquet(os.path.join(state, "clean", "fellows_cohort")).collect()
    assert [(r.fellow_id, r.state) for r in clean_roster] == [("FLW-00000001", "Lagos")]
    clean_survey = spark.read.parquet(os.path.join(state, "clean", "reflection_survey")).collect()
    assert [r.phone_number for r in clean_survey] == ["2348031234567"]
    ledger_hashes = {r.content_md5 for r in spark.read.parquet(os.path.join(state, "ledger")).collect()}
    assert hashlib.md5(roster.encode()).hexdigest() in ledger_hashes
    assert spark.read.parquet(os.path.join(state, "parse_errors")).count() == 0
    # Running again with nothing new changes nothing.
    again = {r.file_name: r.status for r in streams.ingest_inbox_folder(spark, inbox, state, ledger).collect()}
    assert again == {k: v[0] for k, v in out.items()}


def test_attendance_table_is_the_same_for_any_batches_and_restarts(spark, scratch):
    schema = (
        "ingest_seq long, alc_code string, week_number int, state string, geopolitical_zone string, "
        "fellows_present int, sessions_held int, facilitator_name string, data_quality_flag string"
    )
    rows = [(i, f"ALC-00000{i % 3}", 1 + i % 2, None, "Z", i, 1, None, None) for i in range(12)]
    df = spark.createDataFrame(rows, schema)
    results = []
    for parts in (1, 3):
        landing, state = os.path.join(scratch, f"landing{parts}"), os.path.join(scratch, f"state{parts}")
        for part in range(parts):
            _land(df.where(f"ingest_seq % {parts} = {part}"), landing)
            out = streams.stream_centre_attendance(spark, landing, state)  # goes on where the last call stopped
        results.append(sorted(map(tuple, out.collect())))
    assert results[0] == results[1]
    assert [r[2:5] for r in results[0]] == [(2, 6, 6), (2, 9, 9), (2, 10, 10), (2, 7, 7), (2, 8, 8), (2, 11, 11)]


def test_contacts_table_keeps_newest_values(spark, scratch):
    from cohortkit.plans.fellows import latest_contact_per_fellow

    # Made-up responses from two fellows; the second batch is newer for one of them only.
    schema = SURVEY_SCHEMA
    rows = [
        (1, "FLW-00000001", 1, "2024-02-06 10:00:00", 4.0, "08031234567", " A@X.test ", "2024-02-13 00:00:00"),
        (2, "FLW-00000002", 1, "2024-02-07 10:00:00", 3.0, "junk", "b@x.test", "2024-02-13 00:00:00"),
        (3, "FLW-00000001", 2, "2024-02-14 10:00:00", 5.0, "08039999999", "", "2024-02-20 00:00:00"),
        (4, "FLW-00000002", 1, "2024-02-01 10:00:00", 2.0, "07031111111", "old@x.test", "2024-02-20 00:00:00"),
    ]
    df = spark.createDataFrame(
        [(a, b, c, None, e, f, g, None) for a, b, c, _, e, f, g, _ in rows], schema
    ).withColumn("response_timestamp", F.to_timestamp_ntz(F.lit(None)))
    stamps = {r[0]: r[3] for r in rows}
    received = {r[0]: r[7] for r in rows}
    ts = F.create_map(*[x for k, v in stamps.items() for x in (F.lit(k), F.lit(v))])
    rc = F.create_map(*[x for k, v in received.items() for x in (F.lit(k), F.lit(v))])
    df = df.withColumn("response_timestamp", F.to_timestamp_ntz(ts[F.col("ingest_seq")])).withColumn(
        "received_at", F.to_timestamp_ntz(rc[F.col("ingest_seq")])
    )
    landing = os.path.join(scratch, "landing")
    _land(df.where("ingest_seq <= 2"), landing)
    _land(df.where("ingest_seq > 2"), landing)
    got = sorted(map(tuple, streams.stream_latest_contacts(spark, landing, os.path.join(scratch, "state")).collect()))
    assert got == sorted(map(tuple, latest_contact_per_fellow(df).collect()))
    assert [g[1:3] for g in got] == [("2348039999999", "a@x.test"), ("2347031111111", "b@x.test")]
