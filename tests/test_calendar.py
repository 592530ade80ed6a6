"""Fiscal calendar expressions against a plain Python rule on every day of four years."""

import datetime as dt

from pyspark.sql import functions as F

from omnilens.functions import calendar as cal


def _python_rule(d):
    fy = d.year + (1 if d.month >= 2 else 0)
    fm = (d.month + 10) % 12 + 1
    start = dt.date(fy - 1, 2, 1)
    return fy, fm, (fm - 1) // 3 + 1, (d - start).days // 7 + 1


def test_calendar_matches_rule(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(4 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(
        "d",
        cal.fiscal_year("d").alias("fy"),
        cal.fiscal_month("d").alias("fm"),
        cal.fiscal_quarter("d").alias("fq"),
        cal.fiscal_week("d").alias("fw"),
    ).collect()
    for r in got:
        assert (r.fy, r.fm, r.fq, r.fw) == _python_rule(r.d)


def test_quarter_number_edges(spark):
    # 31 Jan, 1 Feb, 30 Apr, 1 May and next 30 Apr of fiscal year 2018.
    days = ["2017-01-31", "2017-02-01", "2017-04-30", "2017-05-01", "2018-04-30"]
    df = spark.createDataFrame([(d,) for d in days], "s string").select(F.to_date("s").alias("d"))
    got = [r.q for r in df.select(cal.quarter_number("d", 2018).alias("q")).collect()]
    assert got == [0, 1, 1, 2, 5]


def test_python_date_helpers():
    assert cal.add_months(dt.date(2018, 3, 31), -10) == dt.date(2017, 5, 31)
    assert cal.add_months(dt.date(2018, 3, 31), -1) == dt.date(2018, 2, 28)
    assert cal.fiscal_year_bounds(2018) == (dt.date(2017, 2, 1), dt.date(2018, 1, 31))
    assert cal.rolling_bounds("2018-03-31", 90) == (dt.date(2017, 12, 31), dt.date(2018, 3, 31))
