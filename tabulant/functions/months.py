"""Month-year text such as ``Mar 2021``.

A value parses only when it is exactly a three-letter month abbreviation
(letter case ignored), one space and four ASCII digits. Full month names,
``yyyy-MM``, padding and junk do not parse. The rule is a regular expression
plus a lookup, so it stays inside generated JVM code and never raises, unlike
pattern-based date parsing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations in calendar order; position + 1 is the month number.
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

MONTH_YEAR_PATTERN = (
    "^(?i)(" + "|".join(m.lower() for m in MONTH_ABBREVIATIONS) + r") [0-9]{4}\z"
)


def is_month_year(text: Column) -> Column:
    """True when ``text`` is a valid month-year value; NULL stays NULL."""
    return text.rlike(MONTH_YEAR_PATTERN)


def month_year_parts(text: Column) -> tuple[Column, Column]:
    """(year, month_no) of a month-year text, both NULL when it does not parse."""
    valid = is_month_year(text)
    lookup = F.array(*[F.lit(m.lower()) for m in MONTH_ABBREVIATIONS])
    month_no = F.array_position(lookup, F.lower(F.substring(text, 1, 3))).cast("int")
    year = F.substring(text, 5, 4).cast("int")
    return (
        F.when(valid, year).otherwise(F.lit(None).cast("int")),
        F.when(valid, month_no).otherwise(F.lit(None).cast("int")),
    )


def month_index(text: Column) -> Column:
    """Months since year 0 (year * 12 + month), NULL when the text does not parse."""
    year, month_no = month_year_parts(text)
    return year * 12 + month_no
