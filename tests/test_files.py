"""Reading and writing files on disk, each test in a fresh folder with made-up contents."""

import hashlib
import os

import pytest

from cohortkit.plans.cleaning import MissingColumnsError
from cohortkit.sources import files, landed

# A made-up roster export: a quoted field with a comma, a doubled quote, NA tokens, padding.
ROSTER_CSV = (
    "fellow_id,state,alc_code,cohort_number,track,enrollment_date,completion_status,certification_status,phone_number\n"
    'FLW-00000001, Lagos ,ALC-000001,4,"Data, Science",2024-02-01,complete,certified,0803 123 4567\n'
    'FLW-00000002,"Kano ""North""",NA,4,Cloud,N/A,incomplete,pending,\n'
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_read_csv_table(spark, scratch):
    path = _write(scratch, "roster.csv", ROSTER_CSV)
    df = files.read_csv_table(spark, path, required=["fellow_id", "track"])
    rows = {r.fellow_id: r for r in df.collect()}
    assert rows["FLW-00000001"].state == " Lagos "
    assert rows["FLW-00000001"].track == "Data, Science"
    assert rows["FLW-00000001"].cohort_number == "4"
    assert rows["FLW-00000002"].state == 'Kano "North"'
    assert rows["FLW-00000002"].alc_code is None
    assert rows["FLW-00000002"].enrollment_date is None
    assert rows["FLW-00000002"].phone_number is None


def test_read_csv_table_names_missing_columns(spark, scratch):
    path = _write(scratch, "roster.csv", ROSTER_CSV)
    with pytest.raises(MissingColumnsError, match="email"):
        files.read_csv_table(spark, path, required=["fellow_id", "email"])


def test_write_csv_round_trip(spark, scratch):
    src = files.read_csv_table(spark, _write(scratch, "roster.csv", ROSTER_CSV))
    out = os.path.join(scratch, "out")
    files.write_csv(src, out, order_by=["fellow_id"])
    back = files.read_csv_table(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_fingerprint_paths_matches_hashlib(spark, scratch):
    a = _write(scratch, "a.csv", ROSTER_CSV)
    _write(scratch, "b.txt", "ÌLÀRÓ\n")
    got = {os.path.basename(r.path): (r.content_md5, r.n_bytes) for r in files.fingerprint_paths(spark, scratch).collect()}
    data = open(a, "rb").read()
    assert got["a.csv"] == (hashlib.md5(data).hexdigest(), len(data))
    assert got["b.txt"][1] == len("ÌLÀRÓ\n".encode("utf-8"))


def test_landed_files_from_disk_are_detected_and_parsed(spark, scratch):
    _write(scratch, "fellows_cohort_1.csv", ROSTER_CSV)
    _write(scratch, "reflection_survey_2.csv", "Weekly survey,,,\nfellow_id,week,response_timestamp,survey_score,phone_number,email\nFLW-1,3,,4,,x@y\n")
    found = landed.detect_file_kind(files.read_landed_files(spark, scratch))
    kinds = sorted((r.kind, r.header_line, r.has_title) for r in found.collect())
    assert kinds == [("fellows_cohort", 1, False), ("reflection_survey", 2, True)]
    parsed = landed.parse_landed_csv(files.read_landed_files(spark, scratch)).collect()
    assert sorted((r.kind, r.line_no, r.field_count, r.well_formed) for r in parsed) == [
        ("fellows_cohort", 2, 9, True),
        ("fellows_cohort", 3, 9, True),
        ("reflection_survey", 3, 6, True),
    ]
