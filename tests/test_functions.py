"""Column expressions on small made-up values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import (
    employer_key,
    normalise_state,
    parse_date,
    rate_pct,
    ratio_half_up,
    standardise_phone,
    strip_unicode,
    valid_fellow_id,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


PHONES = [
    ("2348031234567", "2348031234567"),
    ("2341234567890", "2341234567890"),
    ("+234 803 123 4567", "2348031234567"),
    ("002348031234567", "2348031234567"),
    ("008031234567", "2348031234567"),
    ("0803-123-4567", "2348031234567"),
    ("8031234567", "2348031234567"),
    ("0803 123\t4567", "2348031234567"),
    ("06031234567", ""),
    ("(0803)1234567", ""),
    ("8031234567.0", ""),
    ("+2348031234567 ", "2348031234567"),
    ("+0803123456", ""),
    ("٠٨٠٣١٢٣٤٥٦٧", ""),
    ("", ""),
    (None, ""),
]


def test_standardise_phone_rules(spark):
    got = _one(spark, [p for p, _ in PHONES], standardise_phone("v"))
    assert got == [e for _, e in PHONES]


def test_standardise_phone_is_idempotent_and_well_formed(spark):
    once = _one(spark, [p for p, _ in PHONES], standardise_phone("v"))
    twice = _one(spark, once, standardise_phone("v"))
    assert once == twice
    assert all(p == "" or (len(p) == 13 and p.isdigit() and p.startswith("234")) for p in once)


def test_legacy_double_zero_keeps_nine_digits(spark):
    assert _one(spark, ["008031234567"], standardise_phone("v", legacy_double_zero=True)) == ["234031234567"]


STATES = [
    (" LAGOS ", "Lagos"),
    ("akwa ibom", "Akwa Ibom"),
    ("akwa-ibom", "Akwa-Ibom"),
    (" cross\t ikot\n", "Cross\t Ikot"),
    ("ÌLÀRÓ", "Ìlàró"),
    ("o'neill", "O'Neill"),
    ("new  alaro", "New  Alaro"),
    ("", ""),
    (None, None),
]


def test_normalise_state(spark):
    assert _one(spark, [s for s, _ in STATES], normalise_state("v")) == [e for _, e in STATES]


def test_normalise_state_laws(spark):
    raw = [s for s, _ in STATES if s is not None]
    once = _one(spark, raw, normalise_state("v"))
    assert _one(spark, once, normalise_state("v")) == once
    assert _one(spark, [s.upper() for s in raw], normalise_state("v")) == once


def test_strip_unicode_and_employer_key(spark):
    assert _one(spark, ["  Arc Labs  \n"], strip_unicode("v")) == ["Arc Labs"]
    assert _one(spark, [" arc labs", "ARC LABS\t"], employer_key("v")) == ["ARC LABS", "ARC LABS"]


DATES = [
    ("2024-01-15", dt.date(2024, 1, 15)),
    ("2024/01/15", None),
    ("15/01/2024", None),
    ("2024-1-5", None),
    ("2024-02-30", None),
    ("2024-01-15 00:00:00", None),
    ("not-a-date", None),
    ("2024-02-29", dt.date(2024, 2, 29)),
    (None, None),
]


def test_parse_date_iso_only(spark):
    assert _one(spark, [d for d, _ in DATES], parse_date("v")) == [e for _, e in DATES]


def test_parse_date_extra_formats(spark):
    got = _one(spark, ["2024/01/15", "15/01/2024"], parse_date("v", ["yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy"]))
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 15)]


IDS = [
    ("FLW-00000001", True),
    (" FLW-00000001", False),
    ("FLW-00000001\n", False),
    ("flw-00000001", False),
    ("FLW_00000001", False),
    ("FLW-0000001", False),
    ("", False),
    (None, False),
]


def test_valid_fellow_id(spark):
    assert _one(spark, [i for i, _ in IDS], valid_fellow_id("v")) == [e for _, e in IDS]


@pytest.mark.parametrize(
    "n,d,expected",
    [(1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (201, 20000, 1.01), (0, 5, 0.0), (5, 5, 100.0), (1, 0, None)],
)
def test_rate_pct_rounds_half_up(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(rate_pct("n", "d")).first()[0] == expected


def test_ratio_half_up_negative(spark):
    df = spark.createDataFrame([(-1, 8), (-1, 3), (7, 0)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up("n", "d")).collect()] == [-0.13, -0.33, None]


def test_round_trip_of_expressions_keeps_row_count(spark):
    df = spark.createDataFrame([(p,) for p, _ in PHONES], "v string")
    assert df.select(standardise_phone("v"), F.lit(1)).count() == len(PHONES)


def test_csv_fields_split_only_at_commas_outside_quotes(spark):
    from cohortkit.sources.landed import csv_fields

    long = "y" * 100_000
    records = {'"a,b"x,c': 2, f'"{long},{long}",2': 2, ",": 2, "": 1, 'a,"b ""c"", d",e': 3, '1,"open, to the end': 2}
    rows = spark.createDataFrame([(r,) for r in records], "record string")
    found = {r.record: len(r.fields) for r in rows.select("record", csv_fields(rows.record).alias("fields")).collect()}
    assert found == records
