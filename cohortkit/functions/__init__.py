"""Column expressions: text, dates, phones and exact rounding."""

from cohortkit.functions.common import as_col, rate_pct, ratio_half_up, round2
from cohortkit.functions.dates import ISO_DATE, parse_date, week_end
from cohortkit.functions.phones import standardise_phone
from cohortkit.functions.text import (
    CENTRE_CODE_PATTERN,
    FELLOW_ID_PATTERN,
    KIOSK_FELLOW_ID,
    email_key,
    employer_key,
    matches_whole,
    normalise_state,
    standard_centre_code,
    state_group_key,
    strip_spaces,
    strip_unicode,
    title_case,
    valid_fellow_id,
)

__all__ = [
    "CENTRE_CODE_PATTERN",
    "FELLOW_ID_PATTERN",
    "ISO_DATE",
    "KIOSK_FELLOW_ID",
    "as_col",
    "email_key",
    "employer_key",
    "matches_whole",
    "normalise_state",
    "parse_date",
    "rate_pct",
    "ratio_half_up",
    "round2",
    "standard_centre_code",
    "standardise_phone",
    "state_group_key",
    "strip_spaces",
    "strip_unicode",
    "title_case",
    "valid_fellow_id",
    "week_end",
]
