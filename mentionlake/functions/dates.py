"""Date parsing as native Spark column expressions.

Spark's date patterns are more lenient than the formats the data promises
(``d/M/yyyy`` accepts ``001/01/2019`` and year 0000), so every format is first
checked with a strict regular expression and only then parsed with
``try_to_date``, which yields null for impossible days such as 31/02/2019.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlake.functions.text import clean

# The publication date formats, in the order they are tried: the name used in
# reports, the strict shape, and the Spark pattern that parses that shape.
# Day and month take one or two digits, the year exactly four and never 0000;
# month names are English and matched in any letter case.
PUBLICATION_DATE_FORMATS = (
    ("d Month yyyy", r"^\d{1,2} [A-Za-z]+ (?!0000)\d{4}$", "d MMMM yyyy"),
    ("d/m/yyyy", r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$", "d/M/yyyy"),
    ("yyyy-m-d", r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
)

DAY_FIRST = PUBLICATION_DATE_FORMATS[1]


def _parse_as(text: Column, shape: str, pattern: str) -> Column:
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_day_first(text: Column) -> Column:
    """``d/m/yyyy`` with one- or two-digit day and month and nothing around it."""
    _, shape, pattern = DAY_FIRST
    return _parse_as(text, shape, pattern)


def _single_spaced(text: Column) -> Column:
    return F.regexp_replace(text, "  +", " ")


def parse_cleaned_publication_date(cleaned: Column) -> Column:
    """Parse already cleaned text, trying the formats in order; null if none fits.

    Runs of spaces count as one space.
    """
    s = _single_spaced(cleaned)
    return F.coalesce(*[_parse_as(s, shape, pattern) for _, shape, pattern in PUBLICATION_DATE_FORMATS])


def with_parsed_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace the cleaned date text in ``column`` by the date it spells, in place.

    Parsing refers to its input once per format. Taking the cleaned text from a
    column of the previous projection, rather than from an inline ``clean``
    expression, keeps the plan from repeating the cleaning six times; Catalyst
    does not inline a costly column that is referenced more than once.
    """
    return df.select(
        *[parse_cleaned_publication_date(F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def parse_publication_date(raw: Column) -> Column:
    """Clean a raw publication date text and parse it; null if no format fits."""
    return parse_cleaned_publication_date(clean(raw))


def publication_date_format(raw: Column) -> Column:
    """Which format a raw date uses: 'empty', a format name, or 'unparsed'."""
    s = _single_spaced(clean(raw))
    out = F.when(s == "", F.lit("empty"))
    for name, shape, pattern in PUBLICATION_DATE_FORMATS:
        out = out.when(_parse_as(s, shape, pattern).isNotNull(), F.lit(name))
    return out.otherwise(F.lit("unparsed"))


def utc_date(ts: Column, session_time_zone: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))
