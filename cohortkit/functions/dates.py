"""Date parsing expressions that never fail a job on bad text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.common import as_col

ISO_DATE = "yyyy-MM-dd"

# A strict shape check for each accepted pattern: Spark's parser alone would
# accept unpadded months or a trailing time for some patterns.
_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def parse_date(col, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """The date the text spells in the first matching format, else null.

    Only exact shapes in ``formats`` are accepted, and the date must exist in
    the calendar, so "2024-02-30", "2024-1-5" and "2024-01-15 00:00:00" give
    null while the row is kept.
    """
    c = as_col(col)
    parsed = [F.when(c.rlike(_SHAPES[f]), F.try_to_date(c, f)) for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_timestamp(col) -> Column:
    """The time that a text spells as yyyy-MM-dd HH:mm:ss, null if it has another shape or does not exist."""
    c = as_col(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), c.try_cast("timestamp_ntz"))


def week_end(week, programme_start: str = "2024-02-05") -> Column:
    """Timestamp at which programme week ``week`` ends (week 1 ends seven days after the start)."""
    start = F.to_timestamp_ntz(F.lit(programme_start + " 00:00:00"))
    return start + F.make_dt_interval(days=as_col(week) * 7)
