"""Landed CSV lines, journal keys and distinct-count estimates. All lines and names here are made up for the tests."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from mentionlake.plans import mention_reports, quality, sales

LINES = ["a,b", ",a", ',"t, x",2020-01-01,"J"', '"a ""b"" c",,', '"",x', '"x\u2028y"z,1', ",", '"open, to the end', "a,b\r"]


def test_journal_keys_join_spellings_and_keep_journals_apart(spark):
    names = ["J. Clin. Oncol.", "J. Sleep Med.", "Pharmacoth\\xc3\\xa9rapy", "PHARMACOTHÉRAPY ", "Журнал", None, "Journal of X. Series B, Y", "The journal of x", "a\\xc3\\x28b"]
    rows = spark.createDataFrame(list(enumerate(names)), "i int, name string").select("i", quality.journal_alias_key(F.col("name")).alias("key")).collect()
    keys = [row.key for row in sorted(rows)]
    assert keys == ["journal clinical oncol", "journal sleep medicine", "pharmacotherapy", "pharmacotherapy", "журнал", "", "journal of x", "journal of x", "a b"]


def test_estimates_stay_within_five_percent(spark, small):
    exact = mention_reports.distinct_drugs_by_journal(spark, small)
    count = next(c for c in exact.columns if c != "journal")
    both = exact.join(mention_reports.approx_distinct_drugs_by_journal(spark, small), "journal")
    assert both.count() and both.where(F.abs(F.col("distinct_drugs_estimate") - F.col(count)) > 0.05 * F.col(count)).isEmpty()
    days = sales.approx_daily_distinct_clients(spark, small)
    assert days.count() and days.where("clients_estimate < 1").isEmpty()
