"""What each marketing vehicle is worth: customers who stay, and credit for keeping them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import order_key
from omnilens.operators import distinct_lines
from omnilens.sources import tables

# Points of a path that are no vehicles, and the mark of a missing vehicle.
START, KEPT, LOST, NONE = "start", "kept", "lost", "none"


def vehicle_retention(
    txn: DataFrame, base: DataFrame, start: str | dt.date = "2016-02-01", end: str | dt.date = "2017-01-31", days: int = 365
) -> DataFrame:
    """First-year repeat rate and spend of new DOTCOM customers by the vehicle of their first order.

    Customers joined from ``start`` to ``end`` by ``base``; those without a line
    on their first day are left out.  Lines are first summed by customer and
    day, so the join never meets the raw lines of a very large account.
    """
    start, end = cal.as_date(start), cal.as_date(end)
    joined = base.where((F.col("channel") == "DOTCOM") & cal.in_range("fp_dt", start, end)).select("ugc_id", "fp_dt").distinct()
    period = (F.col("channel") == "DOTCOM") & cal.in_range("visit_date", start, end + dt.timedelta(days=days - 1))
    lines = txn.where(period & F.col("ugc_id").isNotNull()).withColumn("order_key", order_key())
    lines = distinct_lines(lines, ["ugc_id", "visit_date", "order_key", "mkt_veh", "total_auth_amount"])
    orders = lines.groupBy("ugc_id", "visit_date", "order_key").agg(
        F.min("mkt_veh").alias("mkt_veh"), F.sum("total_auth_amount").alias("amount")
    )
    by_day = orders.groupBy("ugc_id", "visit_date").agg(
        F.min(F.struct("order_key", "mkt_veh")).alias("first_order"), F.sum("amount").alias("amount")
    )
    since = F.datediff("visit_date", "fp_dt")
    customers = by_day.join(joined, "ugc_id").where(since.between(0, days - 1)).groupBy("ugc_id").agg(
        F.max(F.when(since == 0, F.col("first_order"))).alias("first_order"),
        F.max((since > 0).cast("int")).alias("repeat"),
        F.sum("amount").alias("amount"),
    )
    return customers.where(F.col("first_order").isNotNull()).groupBy(F.col("first_order.mkt_veh").alias("mkt_veh")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("repeat").cast("bigint").alias("repeat_customers"),
        F.avg("repeat").alias("repeat_rate"),
        F.sum("amount").cast("decimal(28,2)").alias("first_year_spend"),
    )


def vehicle_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_retention(tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir))


VEHICLE_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT ugc_id, fp_dt FROM channel_base
           WHERE channel = 'DOTCOM' AND fp_dt BETWEEN DATE '2016-02-01' AND DATE '2017-01-31'),
l AS (SELECT DISTINCT line_id, ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok, mkt_veh, total_auth_amount
      FROM txn_lines WHERE channel = 'DOTCOM'),
f AS (SELECT l.*, b.fp_dt, min(CASE WHEN visit_date = fp_dt THEN ok END) OVER (PARTITION BY ugc_id) AS first_key
      FROM l JOIN b USING (ugc_id) WHERE visit_date BETWEEN fp_dt AND fp_dt + 364),
c AS (SELECT ugc_id, min(mkt_veh) FILTER (WHERE visit_date = fp_dt AND ok = first_key) AS mkt_veh,
             max(CASE WHEN visit_date > fp_dt THEN 1 ELSE 0 END) AS rep, sum(total_auth_amount) AS amount
      FROM f WHERE first_key IS NOT NULL GROUP BY ugc_id)
SELECT mkt_veh, count(*) AS customers, CAST(sum(rep) AS BIGINT) AS repeat_customers, avg(rep) AS repeat_rate,
       CAST(sum(amount) AS DECIMAL(28,2)) AS first_year_spend
FROM c GROUP BY ALL
"""


def path_steps(txn: DataFrame, as_of: str | dt.date, days: int) -> DataFrame:
    """How often each step ``here`` to ``there`` occurs on the customers' paths.

    Steps inside a day are found among that day's orders, and steps to the next
    day among the customer's days, of which there are few however many orders
    an account places.
    """
    rows = txn.where((F.col("channel") == "DOTCOM") & F.col("ugc_id").isNotNull() & (F.col("visit_date") <= F.lit(cal.as_date(as_of))))
    orders = rows.groupBy("ugc_id", "visit_date", order_key().alias("order_key")).agg(F.min("mkt_veh").alias("mkt_veh"))
    # The mark keeps a missing vehicle apart from one of the same name.
    orders = orders.withColumn("here", F.coalesce(F.concat(F.lit("="), "mkt_veh"), F.lit(NONE)))
    in_day = Window.partitionBy("ugc_id", "visit_date").orderBy("order_key")
    inside = orders.select("here", F.lead("here").over(in_day).alias("there")).where("there is not null")
    by_day = orders.groupBy("ugc_id", "visit_date").agg(
        F.min(F.struct("order_key", "here")).alias("first"), F.max(F.struct("order_key", "here")).alias("last")
    )
    in_life = Window.partitionBy("ugc_id").orderBy("visit_date")
    end = F.when(cal.days_before("visit_date", as_of) < days, KEPT).otherwise(LOST)
    after = by_day.select(F.col("last.here").alias("here"), F.coalesce(F.lead("first.here").over(in_life), end).alias("there"))
    first = by_day.groupBy("ugc_id").agg(F.min(F.struct("visit_date", "first.here")).alias("f"))
    begin = first.select(F.lit(START).alias("here"), F.col("f.here").alias("there"))
    return inside.union(after).union(begin).groupBy("here", "there").count()


def removal_effects(steps: dict[tuple[str, str], int]) -> dict[str, float]:
    """For each vehicle, the part of the way to ``KEPT`` that is lost without it."""
    points = sorted({p for step in steps for p in step} - {KEPT, LOST})
    place = {p: i for i, p in enumerate(points)}
    chance, kept = np.zeros((len(points), len(points))), np.zeros(len(points))
    for (here, there), n in steps.items():
        if there == KEPT:
            kept[place[here]] = n
        elif there != LOST:
            chance[place[here], place[there]] = n
    totals = np.zeros(len(points))
    for (here, _), n in steps.items():
        totals[place[here]] += n
    chance, kept = chance / totals[:, None], kept / totals

    def reached(without: int | None) -> float:
        moves = chance.copy()
        if without is not None:
            moves[:, without] = 0
        return float(np.linalg.solve(np.eye(len(points)) - moves, kept)[place[START]])

    whole = reached(None)
    return {v: 1 - reached(place[v]) / whole for v in points if v != START}


def vehicle_attribution(txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365) -> DataFrame:
    """Customers kept, credited to the vehicles of all their orders.

    A customer's path leads over the vehicles of its orders to ``KEPT`` or, after
    ``days`` without an order, to ``LOST``.  A vehicle's removal effect is the
    part of the chance to keep a customer that goes when every step to it loses
    the customer.  The chances come from step counts, one number per pair of
    vehicles, which are solved on the driver.
    """
    steps = {(r["here"], r["there"]): r["count"] for r in path_steps(txn, as_of, days).collect()}
    kept = sum(n for (_, there), n in steps.items() if there == KEPT)
    effects = removal_effects(steps) if kept else {}
    total = sum(effects.values())
    rows = [(None if v == NONE else v[1:], e, kept * e / total) for v, e in effects.items()]
    return txn.sparkSession.createDataFrame(rows, "mkt_veh string, removal_effect double, credited_customers double")


def vehicle_attribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_attribution(tables.txn_lines(spark, tables_dir))
