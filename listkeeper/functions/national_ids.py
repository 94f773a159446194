"""Checks on national ids of the form ``NNNNNNNN-D`` (modulo-11 check digit)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of 1-9 digits, a dash, then a digit or upper-case K.
NATIONAL_ID_PATTERN = r"^[0-9]{1,9}-[0-9K]\z"


def expected_check_digit(national_id: Column) -> Column:
    """The modulo-11 check digit of the digits before the dash.

    Digits are weighted 2, 3, 4, 5, 6, 7 repeating from the rightmost one;
    d = 11 - (sum mod 11); 11 gives '0', 10 gives 'K', else the digit.
    Computed with a higher-order ``aggregate`` so it stays in generated code.
    """
    body = F.reverse(F.substring_index(national_id, "-", 1))
    positions = F.sequence(F.lit(0), F.length(body) - 1)
    total = F.aggregate(
        positions,
        F.lit(0),
        lambda acc, i: acc + F.substring(body, i + 1, 1).try_cast("int") * (i % 6 + 2),
    )
    d = F.lit(11) - total % 11
    return F.when(d == 11, F.lit("0")).when(d == 10, F.lit("K")).otherwise(d.cast("string"))


def given_check_digit(national_id: Column) -> Column:
    return F.substring_index(national_id, "-", -1)
