"""Roster building blocks shared by the programme analyses.

Every analysis counts a fellow once, using the roster line with the earliest
enrolment.  ``earliest_enrolment`` is that choice; ``kept_roster`` is the same
without the group of rows whose id is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import ISO_DATE, parse_date, valid_fellow_id
from cohortkit.operators.dedup import earliest_per_key

ENROLLED_ON = "enrolled_on"


def with_enrolment_date(roster: DataFrame, formats: Sequence[str] = (ISO_DATE,)) -> DataFrame:
    """Add ``enrolled_on``: the enrolment date parsed from text, null when unparseable."""
    return roster.withColumn(ENROLLED_ON, parse_date("enrollment_date", formats))


def earliest_enrolment(
    roster: DataFrame,
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
    include_null_id: bool = True,
) -> DataFrame:
    """One row per fellow_id (exact text): earliest parsed enrolment, null first, then load order.

    All rows with a null id form one group unless ``include_null_id`` is false.
    ``keep`` lists the roster columns to carry (``enrolled_on`` and
    ``ingest_seq`` may be named); fewer columns mean a smaller shuffle.
    """
    r = roster if include_null_id else roster.where(F.col("fellow_id").isNotNull())
    r = with_enrolment_date(r)
    return earliest_per_key(r, "fellow_id", F.col(ENROLLED_ON), keep=keep, count_as=count_as)


def kept_roster(roster: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The fellows the analyses count: ``earliest_enrolment`` without the null-id group."""
    return earliest_enrolment(roster, keep=keep, include_null_id=False)


def rostered_ids(roster: DataFrame) -> DataFrame:
    """Distinct non-null roster fellow ids."""
    return roster.where(F.col("fellow_id").isNotNull()).select("fellow_id").distinct()


def valid_rostered_ids(roster: DataFrame) -> DataFrame:
    """Distinct roster fellow ids in the standard id format."""
    return roster.where(valid_fellow_id("fellow_id")).select("fellow_id").distinct()
