"""Forecasts and lasting changes of level in sales over time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.operators import distinct_lines
from omnilens.sources import tables

# Units a year at which a store's own sales of a department count as much as what store and department suggest.
TRUSTED_UNITS = 100
YEAR = 52


def store_demand_forecast(txn: DataFrame, as_of: str | dt.date = "2018-03-31", weeks: int = 13) -> DataFrame:
    """Expected weekly units of each store and department for the ``weeks`` after ``as_of``.

    The level is the weekly average of the last 52 weeks, or of those since the
    store's first sale.  Series with few units borrow: their level moves towards
    the department's share of all sales in the store's total.  The season is
    that of the department over all stores in the same week a year earlier and
    the weeks around it.
    """
    day = cal.as_date(as_of)
    known = txn.where((F.col("channel") == "STORE") & F.col("store_nbr").isNotNull() & (F.col("visit_date") <= F.lit(day)))
    lines = distinct_lines(known, ["store_nbr", "dept", "visit_date", "qty"])
    back = F.floor(cal.days_before("visit_date", day) / 7).cast("int")
    by_week = lines.groupBy("store_nbr", "dept", back.alias("back")).agg(F.sum("qty").alias("units"))
    recent = F.when(F.col("back") < YEAR, F.col("units")).otherwise(0)
    own = by_week.groupBy("store_nbr", "dept").agg(F.sum(recent).alias("own"))
    stores = by_week.groupBy("store_nbr").agg(
        F.sum(recent).alias("store"), F.least(F.max("back") + 1, F.lit(YEAR)).alias("age")
    )
    depts = own.groupBy("dept").agg(F.sum("own").alias("dept_units"))
    total = own.agg(F.sum("own").alias("total"))

    # Weeks of the year before, numbered by the coming week they stand for, with their neighbours.
    ahead = F.explode(F.array(*[YEAR - F.col("back") + F.lit(i) for i in (-1, 0, 1)]))
    season = by_week.where(F.col("back") < YEAR + 1).groupBy("dept", "back").agg(F.sum("units").alias("units"))
    season = season.select("dept", "units", ahead.alias("week")).where(F.col("week").between(1, weeks))
    season = season.groupBy("dept", "week").agg((F.sum("units") / 3).alias("around"))

    level = own.join(stores, "store_nbr").join(depts, "dept").crossJoin(total)
    expected = F.col("store") * F.col("dept_units") / F.nullif("total", F.lit(0))
    trust = F.greatest("own", F.lit(0)) / (F.greatest("own", F.lit(0)) + TRUSTED_UNITS)
    level = level.withColumn("level", (trust * F.col("own") + (1 - trust) * F.coalesce(expected, F.lit(0))) / F.col("age"))
    coming = level.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).join(season, ["dept", "week"], "left")
    index = F.when(F.col("dept_units") > 0, F.coalesce("around", F.lit(0)) * YEAR / F.col("dept_units")).otherwise(1)
    return coming.select(
        "store_nbr",
        "dept",
        F.date_add(F.lit(day), F.col("week") * 7 - 6).alias("week_start"),
        F.greatest(F.col("level") * index, F.lit(0)).cast("double").alias("forecast_units"),
    )


def store_demand_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_demand_forecast(tables.txn_lines(spark, tables_dir))


def best_spans(values: np.ndarray, shortest: int = 28, weight: float = 3.0) -> list[int]:
    """First days of the spans whose means fit ``values`` best at the lowest cost.

    The cost is the squared distance from the means plus ``weight * v * ln(n)``
    for each further span, ``v`` being half the mean squared difference of
    successive values.  Of equally good cuts the one with fewest spans wins.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    penalty = weight * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    slack = 1e-9 * (squares[-1] + penalty)
    cost, spans, before = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        within = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + within + penalty
        good = np.flatnonzero(total <= total.min() + slack)
        best = good[np.argmin(spans[good])]
        cost[end], spans[end], before[end] = total[best], spans[best] + 1, best
    starts, end = [], n
    while end:
        end = int(before[end])
        starts.append(end)
    return starts[::-1]


def trend_breaks(txn: DataFrame, as_of: str | dt.date = "2018-03-31", shortest: int = 28) -> DataFrame:
    """Spans of days on which a department's daily sales in a channel kept one level.

    Lines are summed by day before the series meet; a series has one number per
    calendar day, however large the table is.
    """
    day = cal.as_date(as_of)
    rows = txn.where(F.col("visit_date") <= F.lit(day))
    daily = distinct_lines(rows, ["channel", "dept", "visit_date", "total_auth_amount"])
    daily = daily.groupBy("channel", "dept", "visit_date").agg(F.sum("total_auth_amount").cast("double").alias("amount"))
    first = rows.agg(F.min("visit_date")).first()[0]

    def spans(series: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(first, day)
        values = np.zeros(len(days))
        values[(pd.to_datetime(series["visit_date"]) - days[0]).dt.days] = series["amount"]
        starts = best_spans(values, shortest)
        ends = [*starts[1:], len(days)]
        return pd.DataFrame(
            {
                "channel": series["channel"].iloc[0],
                "dept": series["dept"].iloc[0],
                "start_date": days[starts].date,
                "end_date": days[[e - 1 for e in ends]].date,
                "daily_amount": [values[a:b].mean() for a, b in zip(starts, ends, strict=True)],
            }
        )

    shape = "channel string, dept string, start_date date, end_date date, daily_amount double"
    return daily.groupBy("channel", "dept").applyInPandas(spans, shape)


def trend_breaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_breaks(tables.txn_lines(spark, tables_dir))
