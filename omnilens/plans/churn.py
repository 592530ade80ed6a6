"""Churn: inactive customers, their baskets, churn by order number and over time.

Jobs
----
* ``churn_rate`` / ``inactive_customers`` - base customers without a purchase
  for at least a year.
* ``churned_baskets`` / ``orders_before_churn`` - what inactive customers
  bought before going quiet.
* ``churn_by_order_number`` - every order followed by a gap of a year or more
  is a churn event; events per position in the customer's order sequence.
* ``customers_to_date``     - running number of customers by first purchase.
* ``churn_percent``         - running churners per order number over the
  customers acquired up to the event date (as-of denominator, or only on
  dates that are some customer's first purchase).
* ``reactivated_customers`` - per fiscal month, active, new and won-back
  customers (an order a year or more after the previous one).
* ``next_order_interval``   - per order number, the share of orders followed
  by another within 30, 90 and 365 days.

Scale notes
-----------
Orders are numbered from per-(customer, day) counts: the running count over a
customer's *days* gives the number of the day's last order, and only the last
order of a day can be followed by a long gap.  Windows therefore run over at
most one row per calendar day of a customer, however many orders a hot
account places.  The running churner count per order number is a position
inside the order number by (day, customer), computed by ``with_positions``
over range partitions, so neither order number 1 nor a crowded day is one
task.  Date-level tables (first purchases per day, event days) are bounded by
the calendar and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import order_key
from omnilens.operators import distinct_lines_within, with_positions
from omnilens.sources import tables


def _inactive(base: DataFrame, as_of: dt.date, days: int, channel: str) -> DataFrame:
    cutoff = as_of - dt.timedelta(days=days)
    return base.where((F.col("channel") == channel) & (F.col("lp_dt") <= F.lit(cutoff)))


# ---------------------------------------------------------------- inactive


def churn_rate(
    base: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365, channel: str = "DOTCOM"
) -> DataFrame:
    """One row: churned base customers, all base customers, and their ratio."""
    cutoff = cal.as_date(as_of) - dt.timedelta(days=days)
    rows = base.where(F.col("channel") == channel)
    return rows.agg(
        F.count_if(F.col("lp_dt") <= F.lit(cutoff)).alias("churned"),
        F.count(F.lit(1)).alias("customers"),
    ).select(
        "churned",
        "customers",
        F.when(F.col("customers") > 0, F.col("churned") / F.col("customers")).alias("churn_rate"),
    )


def churn_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_rate(tables.channel_base(spark, tables_dir))


CHURN_RATE_SQL = """
SELECT count(*) FILTER (WHERE lp_dt <= DATE '2018-03-31' - INTERVAL 365 DAY) AS churned,
       count(*) AS customers,
       CASE WHEN count(*) > 0 THEN
         count(*) FILTER (WHERE lp_dt <= DATE '2018-03-31' - INTERVAL 365 DAY) / count(*) END AS churn_rate
FROM channel_base WHERE channel = 'DOTCOM'
"""


def inactive_customers(
    base: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365, channel: str = "DOTCOM"
) -> DataFrame:
    """Base customers with no purchase for ``days`` days, with days since the last."""
    as_of = cal.as_date(as_of)
    return _inactive(base, as_of, days, channel).select(
        "ugc_id", "lp_dt", cal.days_before("lp_dt", as_of).cast("int").alias("days_inactive")
    )


def inactive_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive_customers(tables.channel_base(spark, tables_dir))


INACTIVE_CUSTOMERS_SQL = """
SELECT ugc_id, lp_dt, CAST(date_diff('day', lp_dt, DATE '2018-03-31') AS INTEGER) AS days_inactive
FROM channel_base
WHERE channel = 'DOTCOM' AND lp_dt <= DATE '2018-03-31' - INTERVAL 365 DAY
"""


def churned_baskets(
    txn: DataFrame,
    base: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 365,
    channel: str = "DOTCOM",
) -> DataFrame:
    """Units per order (all dates) of base customers inactive for ``days`` days."""
    inactive = _inactive(base, cal.as_date(as_of), days, channel).select("ugc_id")
    rows = txn.where(F.col("channel") == channel).join(inactive, "ugc_id", "left_semi")
    lines = distinct_lines_within(rows, ["ugc_id", order_key().alias("order_key")], ["qty"])
    return lines.groupBy("ugc_id", "order_key").agg(
        F.sum("qty").cast("bigint").alias("basket_size")
    )


def orders_before_churn(
    txn: DataFrame,
    base: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 365,
    channel: str = "DOTCOM",
) -> DataFrame:
    """Histogram: inactive customers by the number of orders they placed."""
    inactive = _inactive(base, cal.as_date(as_of), days, channel).select("ugc_id")
    orders = (
        txn.where(F.col("channel") == channel)
        .join(inactive, "ugc_id", "left_semi")
        .select("ugc_id", order_key().alias("ok"))
        .distinct()
    )
    per = orders.groupBy("ugc_id").agg(F.count(F.lit(1)).alias("num_orders_before_churn"))
    return per.groupBy("num_orders_before_churn").agg(F.count(F.lit(1)).alias("num_of_customers"))


def churned_baskets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churned_baskets(tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir))


def orders_before_churn_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_before_churn(
        tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir)
    )


_INACTIVE_ORDERS = """
WITH i AS (SELECT ugc_id FROM channel_base
           WHERE channel = 'DOTCOM' AND lp_dt <= DATE '2018-03-31' - INTERVAL 365 DAY),
l AS (SELECT DISTINCT line_id, ugc_id, coalesce(group_order_nbr, visit_nbr) AS order_key, qty
      FROM txn_lines WHERE channel = 'DOTCOM' AND ugc_id IN (SELECT ugc_id FROM i))
"""

CHURNED_BASKETS_SQL = _INACTIVE_ORDERS + """
SELECT ugc_id, order_key, CAST(sum(qty) AS BIGINT) AS basket_size FROM l GROUP BY ALL
"""

ORDERS_BEFORE_CHURN_SQL = _INACTIVE_ORDERS + """
SELECT n AS num_orders_before_churn, count(*) AS num_of_customers FROM (
  SELECT ugc_id, count(DISTINCT order_key) AS n FROM l GROUP BY ugc_id) GROUP BY n
"""


# ------------------------------------------------------------ churn events


def churn_events(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365, channel: str = "DOTCOM"
) -> DataFrame:
    """(ugc_id, visit_date, txn_number) of every order followed by a gap of ``days``+.

    Orders are distinct (customer, date, order key) up to ``as_of``, numbered
    by date then order key; the last order's gap is closed by ``as_of``.
    """
    as_of = cal.as_date(as_of)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(as_of))
    )
    daily = (
        rows.select("ugc_id", "visit_date", order_key().alias("ok"))
        .distinct()
        .groupBy("ugc_id", "visit_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most one row per customer and calendar day.
    by_day = Window.partitionBy("ugc_id").orderBy("visit_date")
    daily = daily.select(
        "ugc_id",
        "visit_date",
        F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("last_number"),
        F.coalesce(F.lead("visit_date").over(by_day), F.lit(as_of)).alias("next_date"),
    )
    return daily.where(F.datediff("next_date", "visit_date") >= days).select(
        "ugc_id", "visit_date", F.col("last_number").cast("int").alias("txn_number")
    )


def churn_by_order_number(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365, channel: str = "DOTCOM"
) -> DataFrame:
    """Churn events per order number."""
    return churn_events(txn, as_of, days, channel).groupBy("txn_number").agg(
        F.count(F.lit(1)).alias("churn_customers")
    )


def churn_by_order_number_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_by_order_number(tables.txn_lines(spark, tables_dir))


_EVENTS_SQL = """
WITH o AS (
  SELECT DISTINCT ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31'),
n AS (
  SELECT ugc_id, visit_date,
         CAST(row_number() OVER (PARTITION BY ugc_id ORDER BY visit_date, ok) AS INTEGER) AS txn_number,
         coalesce(lead(visit_date) OVER (PARTITION BY ugc_id ORDER BY visit_date, ok), DATE '2018-03-31') AS next_date
  FROM o),
e AS (SELECT ugc_id, visit_date, txn_number FROM n WHERE date_diff('day', visit_date, next_date) >= 365)
"""

CHURN_BY_ORDER_NUMBER_SQL = _EVENTS_SQL + """
SELECT txn_number, count(*) AS churn_customers FROM e GROUP BY txn_number
"""


# ------------------------------------------------------- customers to date


def customers_to_date(base: DataFrame, channel: str = "DOTCOM") -> DataFrame:
    """Running count of base customers by first-purchase date."""
    daily = base.where(F.col("channel") == channel).groupBy("fp_dt").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per calendar day: a single ordered window is bounded by the calendar.
    running = Window.orderBy("fp_dt").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("fp_dt", F.sum("n").over(running).alias("number_of_customers"))


def customers_to_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_to_date(tables.channel_base(spark, tables_dir))


CUSTOMERS_TO_DATE_SQL = """
SELECT fp_dt, CAST(sum(count(*)) OVER (ORDER BY fp_dt) AS BIGINT) AS number_of_customers
FROM channel_base WHERE channel = 'DOTCOM' GROUP BY fp_dt
"""


def _running_per_number(events: DataFrame) -> DataFrame:
    """Add ``running``: events of the same txn_number up to this one by (date, ugc_id).

    Order numbers 1-3 hold most churn events and a single day can hold many
    of them, so neither a window per order number nor one per (number, day)
    is balanced.  ``with_positions`` range-partitions on (number, date,
    customer) and spreads any group over all tasks; (ugc_id, txn_number) is
    unique, so the order is total.
    """
    ranked = with_positions(
        events, ["txn_number"], [F.col("visit_date"), F.col("ugc_id")], "_pos"
    )
    return ranked.withColumn("running", F.col("_pos") + 1).drop("_pos")


def churn_percent(
    txn: DataFrame,
    base: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 365,
    channel: str = "DOTCOM",
    denominator: str = "as_of",
) -> DataFrame:
    """Running churners per order number over customers acquired to the event date.

    ``denominator='as_of'`` divides by the customers with a first purchase on
    or before the event date (null before the first one);
    ``'equal_date'`` keeps only events on a date that is some customer's
    first-purchase date, as an equality join on the date would.
    """
    events = churn_events(txn, as_of, days, channel)
    to_date = customers_to_date(base, channel)
    if denominator == "equal_date":
        kept = events.join(
            F.broadcast(to_date.withColumnRenamed("fp_dt", "visit_date")), "visit_date"
        )
        ranked = _running_per_number(kept)
        return ranked.select(
            "txn_number",
            "visit_date",
            "ugc_id",
            (F.col("running") / F.col("number_of_customers")).alias("churn_percent"),
        )
    if denominator != "as_of":
        raise ValueError("denominator must be 'as_of' or 'equal_date'")
    # Positions first: the ranked events are materialised once and also give
    # the event days, so the transactions are read a single time.
    ranked = _running_per_number(events)
    # As-of lookup over day tables: union event days with first-purchase days
    # and carry the running customer count forward in date order.
    event_days = ranked.select("visit_date").distinct().select(
        F.col("visit_date").alias("d"), F.lit(None).cast("bigint").alias("c"), F.lit(1).alias("e")
    )
    base_days = to_date.select(
        F.col("fp_dt").alias("d"), F.col("number_of_customers").alias("c"), F.lit(0).alias("e")
    )
    carried = event_days.unionByName(base_days).withColumn(
        "denominator",
        F.last("c", ignorenulls=True).over(
            Window.orderBy("d", "e").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    lookup = carried.where(F.col("e") == 1).select(
        F.col("d").alias("visit_date"), "denominator"
    )
    # One row per calendar day with an event: bounded by the calendar.
    ranked = ranked.join(F.broadcast(lookup), "visit_date")
    return ranked.select(
        "txn_number",
        "visit_date",
        "ugc_id",
        (F.col("running") / F.col("denominator")).alias("churn_percent"),
    )


def churn_percent_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_percent(tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir))


def churn_percent_equal_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_percent(
        tables.txn_lines(spark, tables_dir),
        tables.channel_base(spark, tables_dir),
        denominator="equal_date",
    )


CHURN_PERCENT_SQL = _EVENTS_SQL + """,
b AS (SELECT fp_dt FROM channel_base WHERE channel = 'DOTCOM'),
r AS (SELECT *, row_number() OVER (PARTITION BY txn_number ORDER BY visit_date, ugc_id) AS running FROM e)
SELECT txn_number, visit_date, ugc_id,
       running / (SELECT CASE WHEN count(*) > 0 THEN count(*) END FROM b WHERE b.fp_dt <= r.visit_date)
         AS churn_percent
FROM r
"""

CHURN_PERCENT_EQUAL_DATE_SQL = _EVENTS_SQL + """,
b AS (SELECT fp_dt, count(*) AS k FROM channel_base WHERE channel = 'DOTCOM' GROUP BY fp_dt),
c AS (SELECT fp_dt, sum(k) OVER (ORDER BY fp_dt) AS number_of_customers FROM b),
k AS (SELECT e.* , c.number_of_customers FROM e JOIN c ON e.visit_date = c.fp_dt),
r AS (SELECT *, row_number() OVER (PARTITION BY txn_number ORDER BY visit_date, ugc_id) AS running FROM k)
SELECT txn_number, visit_date, ugc_id, running / number_of_customers AS churn_percent FROM r
"""


# ------------------------------------------------------- reactivation


def reactivated_customers(
    txn: DataFrame, fy: int = 2018, days: int = 365, channel: str = "DOTCOM"
) -> DataFrame:
    """Monthly customer flow of ``fy``: active, new and won-back customers.

    For each fiscal month: customers with an order in the month, those whose
    first order ever falls in it (``new_customers``), and those with an order
    placed ``days`` or more after their previous one - customers who had
    churned and came back (``reactivated_customers``, the mirror image of a
    churn event).  ``reactivated_share`` is their share of the month's active
    customers.  History before ``fy`` is read so the previous order is known.

    Rows are reduced to one per (customer, day) before the window, so a
    customer with a very large share of all lines still has at most one row
    per calendar day in its window partition.  Both following aggregations
    combine on the map side.
    """
    start, end = cal.fiscal_year_bounds(fy)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(end))
    )
    daily = rows.select("ugc_id", "visit_date").distinct()
    by_day = Window.partitionBy("ugc_id").orderBy("visit_date")
    prev = F.lag("visit_date").over(by_day)
    flagged = daily.select(
        "ugc_id",
        "visit_date",
        prev.isNull().cast("int").alias("is_new"),
        F.coalesce((F.datediff("visit_date", prev) >= days).cast("int"), F.lit(0)).alias("is_back"),
    ).where(cal.in_range("visit_date", start, end))
    per_customer = flagged.groupBy("ugc_id", cal.fiscal_month("visit_date").alias("fiscal_month")).agg(
        F.max("is_new").alias("is_new"), F.max("is_back").alias("is_back")
    )
    return per_customer.groupBy("fiscal_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("is_new").cast("bigint").alias("new_customers"),
        F.sum("is_back").cast("bigint").alias("reactivated_customers"),
    ).select(
        F.lit(fy).alias("fiscal_year"),
        "fiscal_month",
        "active_customers",
        "new_customers",
        "reactivated_customers",
        (F.col("reactivated_customers") / F.col("active_customers")).alias("reactivated_share"),
    )


def reactivated_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reactivated_customers(tables.txn_lines(spark, tables_dir))


REACTIVATED_CUSTOMERS_SQL = """
WITH d AS (
  SELECT DISTINCT ugc_id, visit_date FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-01-31'),
g AS (SELECT ugc_id, visit_date, lag(visit_date) OVER (PARTITION BY ugc_id ORDER BY visit_date) AS prev FROM d),
m AS (
  SELECT ugc_id, (month(visit_date) + 10) % 12 + 1 AS fiscal_month,
         max(CASE WHEN prev IS NULL THEN 1 ELSE 0 END) AS is_new,
         max(CASE WHEN date_diff('day', prev, visit_date) >= 365 THEN 1 ELSE 0 END) AS is_back
  FROM g WHERE visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'
  GROUP BY ALL)
SELECT 2018 AS fiscal_year, fiscal_month, count(*) AS active_customers,
       sum(is_new) AS new_customers, sum(is_back) AS reactivated_customers,
       sum(is_back) / count(*) AS reactivated_share
FROM m GROUP BY fiscal_month
"""


# ------------------------------------------------------ time to next order


def next_order_interval(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    horizon: int = 365,
    channel: str = "DOTCOM",
) -> DataFrame:
    """How soon customers order again, by position in their order sequence.

    Orders are distinct (customer, date, order key) up to ``as_of``, numbered
    by date then order key as in ``churn_events``.  Only orders placed at
    least ``horizon`` days before ``as_of`` count, so the following
    ``horizon`` days are fully observed for every one of them.  Per order
    number: the ``orders`` counted, the share followed by another order at all
    (``reordered_share``, up to ``as_of``) and within 30, 90 and ``horizon``
    days.  Several orders on one day follow each other after 0 days.  The
    curve shows where a churn threshold such as "a year without an order"
    sits for first, second and later orders.

    Like the churn events, the window runs over one row per (customer, day);
    each day row is then expanded to its orders (usually one), and the
    per-number counts combine on the map side.
    """
    as_of = cal.as_date(as_of)
    last_counted = as_of - dt.timedelta(days=horizon)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(as_of))
    )
    daily = (
        rows.select("ugc_id", "visit_date", order_key().alias("ok"))
        .distinct()
        .groupBy("ugc_id", "visit_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_day = Window.partitionBy("ugc_id").orderBy("visit_date")
    days = daily.select(
        "visit_date",
        "n",
        F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("last_number"),
        F.lead("visit_date").over(by_day).alias("next_date"),
    ).where(F.col("visit_date") <= F.lit(last_counted))
    orders = days.select(
        F.explode(F.sequence(F.col("last_number") - F.col("n") + 1, F.col("last_number"))).alias(
            "txn_number"
        ),
        "last_number",
        F.datediff("next_date", "visit_date").alias("gap_of_last"),
    ).select(
        F.col("txn_number").cast("int").alias("txn_number"),
        F.when(F.col("txn_number") == F.col("last_number"), F.col("gap_of_last"))
        .otherwise(F.lit(0))
        .alias("gap"),
    )
    counted = F.count(F.lit(1))
    return orders.groupBy("txn_number").agg(
        counted.alias("orders"),
        (F.count("gap") / counted).alias("reordered_share"),
        (F.count_if(F.col("gap") <= 30) / counted).alias("within_30_share"),
        (F.count_if(F.col("gap") <= 90) / counted).alias("within_90_share"),
        (F.count_if(F.col("gap") <= horizon) / counted).alias("within_horizon_share"),
    )


def next_order_interval_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_order_interval(tables.txn_lines(spark, tables_dir))


NEXT_ORDER_INTERVAL_SQL = """
WITH o AS (
  SELECT DISTINCT ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31'),
n AS (
  SELECT visit_date,
         CAST(row_number() OVER (PARTITION BY ugc_id ORDER BY visit_date, ok) AS INTEGER) AS txn_number,
         lead(visit_date) OVER (PARTITION BY ugc_id ORDER BY visit_date, ok) AS next_date
  FROM o),
g AS (SELECT txn_number, date_diff('day', visit_date, next_date) AS gap FROM n WHERE visit_date <= DATE '2017-03-31')
SELECT txn_number, count(*) AS orders, count(gap) / count(*) AS reordered_share,
       count(*) FILTER (WHERE gap <= 30) / count(*) AS within_30_share,
       count(*) FILTER (WHERE gap <= 90) / count(*) AS within_90_share,
       count(*) FILTER (WHERE gap <= 365) / count(*) AS within_horizon_share
FROM g GROUP BY txn_number
"""
