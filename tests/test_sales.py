"""Each sales report equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from mentionlake.plans import sales
from mentionlake.plans.sales_sql import SALES_REPORT_SQL


def _value(v):
    return tuple(v) if isinstance(v, list) else v


def _duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for table in ("purchases", "product_nomenclature"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return [tuple(_value(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(SALES_REPORT_SQL))
def test_report_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    df = getattr(sales, name)(spark, data)
    got = [tuple(_value(v) for v in r) for r in df.collect()]
    expected = _duckdb_rows(data, SALES_REPORT_SQL[name])
    assert Counter(got) == Counter(expected)
    if name == "daily_sales_2019":
        assert [r[0] for r in got] == sorted(r[0] for r in got)


def test_day_reading_is_strict(spark):
    rows = [("1/2/2019",), ("01/02/2019",), ("31/06/2019",), ("001/01/2019",), ("1/1/0000",), ("2019-01-01",), (None,), (" 1/2/2019",)]
    df = spark.createDataFrame(rows, "date string").select(sales.sale_day(F.col("date")).alias("d"))
    got = [r["d"] for r in df.collect()]
    assert [d.isoformat() if d else None for d in got] == ["2019-02-01", "2019-02-01", None, None, None, None, None, None]
