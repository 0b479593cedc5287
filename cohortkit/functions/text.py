"""Text clean-up expressions: white space, title case, identifiers and keys.

Every function returns a Column built from native Spark SQL expressions, so
the work stays in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.common import as_col

# Fellow ids on the programme roster: "FLW-" and eight ASCII digits.
FELLOW_ID_PATTERN = r"^FLW-[0-9]{8}\z"
# Centre codes: "ALC-" and six ASCII digits.
CENTRE_CODE_PATTERN = r"^ALC-[0-9]{6}\z"
# The shared kiosk account that many fellows submit surveys from.
KIOSK_FELLOW_ID = "FLW-00000000"

# The characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Runs of cased letters (upper, lower and title case) and runs of everything else.
_LETTER_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def strip_unicode(col) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, line breaks)."""
    return F.btrim(as_col(col), F.lit(UNICODE_WHITE_SPACE))


def strip_spaces(col) -> Column:
    """Remove leading and trailing U+0020 spaces only, keeping tabs and other white space."""
    return F.btrim(as_col(col), F.lit(" "))


def title_case(col) -> Column:
    """Upper-case a letter at the start or after anything but a cased letter; lower-case the rest.

    Spark's ``initcap`` only starts words after white space, so "akwa-ibom"
    would become "Akwa-ibom".  Splitting the text into runs of cased letters
    and runs of other characters, and capitalising each letter run, gives
    "Akwa-Ibom".
    """
    runs = F.regexp_extract_all(as_col(col), F.lit(_LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def normalise_state(col) -> Column:
    """Strip outer Unicode white space and title-case; inner spacing is kept, null stays null."""
    return title_case(strip_unicode(col))


def state_group_key(col) -> Column:
    """Grouping key for states in rankings: outer spaces removed, upper-cased."""
    return F.upper(strip_spaces(col))


def matches_whole(col, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; null text gives false."""
    return F.coalesce(as_col(col).rlike(pattern), F.lit(False))


def valid_fellow_id(col="fellow_id", pattern: str = FELLOW_ID_PATTERN) -> Column:
    """True for a non-null id in the roster's id format (case-sensitive, untrimmed)."""
    return matches_whole(col, pattern)


def standard_centre_code(col="alc_code", pattern: str = CENTRE_CODE_PATTERN) -> Column:
    """True for a non-null centre code in the standard format."""
    return matches_whole(col, pattern)


def employer_key(col="employer_name") -> Column:
    """One key per employer: outer Unicode white space removed, upper-cased."""
    return F.upper(strip_unicode(col))


def email_key(col="email") -> Column:
    """E-mail compared without outer white space or case; empty text becomes null."""
    e = F.lower(strip_unicode(col))
    return F.when(e != "", e)
