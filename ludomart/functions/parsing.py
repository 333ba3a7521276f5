"""Strict parsing of numbers and dates. Invalid values become null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, trim, when

DAY_FIRST = "dd-MM-yyyy"

_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double.

    A plain cast would also accept padding, exponents, `NaN` and `Infinity`. Adding zero
    normalizes -0.0 to 0.0.
    """
    return when(text.rlike(_PLAIN_NUMBER), text.cast("double") + 0.0)


def parse_date(text: Column, layout: str = DAY_FIRST) -> Column:
    """Parse a valid Gregorian date that exactly matches `layout` after trimming spaces.

    `layout` must contain `yyyy`, `MM` and `dd`, with any separators. The result does not depend
    on the session's ANSI mode or parser policy.
    """
    if any(layout.count(field) != 1 for field in _DATE_FIELDS):
        raise ValueError(
            f"a date layout needs yyyy, MM and dd once each, not {layout!r}"
        )
    regex = re.sub(
        "|".join(_DATE_FIELDS), lambda match: _DATE_FIELDS[match[0]], re.escape(layout)
    )
    text = trim(text)
    fields = [
        text.substr(layout.index(field) + 1, len(field)) for field in _DATE_FIELDS
    ]
    return when(text.rlike(rf"\A{regex}\z"), concat_ws("-", *fields).try_cast("date"))


def in_range(
    value: Column, low: float | None = None, high: float | None = None
) -> Column:
    """Check whether the value is within inclusive bounds. A bound of None means unbounded."""
    if low is None:
        return value.isNotNull() if high is None else value <= high
    return value >= low if high is None else value.between(low, high)
