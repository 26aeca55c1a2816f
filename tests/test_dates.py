"""Publication date parsing agrees with the plain rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain_rules as R
from mentionlake.functions.dates import parse_publication_date

DATE_TEXTS = [
    None, "", "  ", "1 January 2020", "01 JANUARY 2020", "25 march  2019", "3 Mars 2020",
    "31/02/2019", "29/02/2020", "1/1/2019", "001/01/2019", "2020-02-30", "2020-1-1",
    "0000-01-01", "1/1/0000", "2019-13-01", "12/25/2020", " 2020-01-02 ", "2020-01-02.5",
    "2020-01-02T00:00", "\\x32020-01-01", '"5/6/2021"',
]


def test_parse_odd_dates(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(DATE_TEXTS)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_publication_date(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(DATE_TEXTS):
        assert got[i] == R.parse_date(t), (t, got[i])
    assert got[DATE_TEXTS.index("1 January 2020")] == dt.date(2020, 1, 1)
    assert got[DATE_TEXTS.index("31/02/2019")] is None
