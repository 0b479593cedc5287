"""Nigerian phone numbers rewritten to the international form 234 + ten digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.common import as_col

# Unicode white space and hyphens are separators people type inside numbers.
_SEPARATORS = r"(?U)[\s-]"
# Every accepted shape, after separators are removed: 234, +234 or 00234 then ten digits
# (group 1), or 00, 0 or nothing then ten digits starting 7, 8 or 9 (group 2).
_SHAPES = r"^(?:234|\+234|00234)([0-9]{10})\z|^(?:00|0)?([789][0-9]{9})\z"
_STANDARD = r"^234[0-9]{10}\z"


def standardise_phone(col="phone_number", legacy_double_zero: bool = False) -> Column:
    """'234' plus ten ASCII digits, or '' when the number is missing or unrecognisable.

    After deleting white space and hyphens, the number must have one of these shapes:

    ========================  ============================
    shape                     result
    ========================  ============================
    234 + 10 digits           unchanged
    +234 + 10 digits          drop the '+'
    00234 + 10 digits         drop the '00'
    00 + [789] + 9 digits     '234' + the ten digits after '00'
    0 + [789] + 9 digits      '234' + the ten digits after '0'
    [789] + 9 digits          '234' prepended
    anything else             ''
    ========================  ============================

    Every shape has its own length, so at most one can match, and each result
    is '234' followed by ten digits taken from the number.  One anchored
    pattern captures those digits and one replacement builds the result; a
    text that does not match is left as it was and then fails the final
    '234' + ten digits test.

    ``legacy_double_zero=True`` reproduces an older cleaner that dropped three
    characters for the '00' + [789] shape, keeping only nine digits.
    """
    p = F.regexp_replace(as_col(col), _SEPARATORS, "")
    rewritten = F.regexp_replace(p, _SHAPES, "234$1$2")
    standard = F.when(rewritten.rlike(_STANDARD), rewritten).otherwise(F.lit(""))
    if legacy_double_zero:
        legacy = F.concat(F.lit("234"), F.substring(p, 4, 1 << 20))
        return F.when(p.rlike(r"^00[789][0-9]{9}\z"), legacy).otherwise(standard)
    return standard
