"""Revenue, spend and channel trend reports.

Jobs
----
* ``pickup_never_above``          - pickup customers whose pickups never exceeded
  a dollar threshold (judged per line, or per order total).
* ``pickup_adoption``             - first pickup orders per fiscal month, and how
  many of those customers had ordered with another service before.
* ``cumulative_channel_revenue``  - running revenue through a fiscal year, per
  channel, in fiscal order (or calendar order as first written).
* ``vehicle_distribution``        - sales and units per marketing vehicle for the
  last twelve months and months 13-24, with shares (or per calendar year).
* ``rolling_spend_running``       - monthly spend and running total per customer.
* ``rolling_spend_split``         - spend in R12 and R13-24 per customer.
* ``daily_channel_trend``         - daily spend and orders per channel, with the
  busiest day (long, stacked or side-by-side layout).
* ``monthly_channel_kpis``        - customers, new customers, orders, units and
  revenue per channel and fiscal month.
* ``weekly_mdse_sales``           - lines, units and sales per fiscal week,
  merchandise level and channel.

Amounts stay ``decimal`` until the output, so sums do not depend on row order.
Every job that sums amounts or units first removes repeated deliveries of a
line (``distinct_lines``) on the filtered, projected rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import cust_id, order_key
from omnilens.operators import distinct_lines, distinct_lines_within
from omnilens.sources import tables

MONEY = "decimal(28,2)"


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ------------------------------------------------------------------ pickup


def pickup_never_above(
    txn: DataFrame,
    fy: int = 2018,
    threshold: Decimal | float | str = "35.00",
    service_ids: tuple[int, ...] = (8, 11),
    channel: str = "DOTCOM",
    grain: str = "line",
) -> DataFrame:
    """Pickup customers whose largest pickup line (or order) is at most ``threshold``.

    One row: ``customer_under_35_count``, ``pickup_customers`` and their ratio
    ``percentage`` (0-1, null without pickup customers).  A null
    ``service_id`` is not a pickup.
    """
    limit = F.lit(Decimal(str(threshold))).cast("decimal(18,2)")
    rows = txn.where(
        (F.col("fiscal_year_nbr") == fy)
        & (F.col("channel") == channel)
        & F.col("service_id").isin(*service_ids)
        & F.col("ugc_id").isNotNull()
    )
    if grain == "line":
        amounts = rows.select("ugc_id", F.col("total_auth_amount").alias("amount"))
    elif grain == "order":
        lines = distinct_lines_within(
            rows, ["ugc_id", "visit_date", order_key().alias("ok")], ["total_auth_amount"]
        )
        amounts = lines.groupBy("ugc_id", "visit_date", "ok").agg(
            F.sum("total_auth_amount").alias("amount")
        )
    else:
        raise ValueError("grain must be 'line' or 'order'")
    largest = amounts.groupBy("ugc_id").agg(F.max("amount").alias("largest"))
    return largest.agg(
        F.count_if(F.col("largest") <= limit).alias("customer_under_35_count"),
        F.count(F.lit(1)).alias("pickup_customers"),
    ).select(
        "customer_under_35_count",
        "pickup_customers",
        _ratio(F.col("customer_under_35_count"), F.col("pickup_customers")).alias("percentage"),
    )


def pickup_never_above_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_never_above(tables.txn_lines(spark, tables_dir))


def pickup_never_above_order_grain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_never_above(tables.txn_lines(spark, tables_dir), grain="order")


PICKUP_NEVER_ABOVE_SQL = """
WITH m AS (
  SELECT ugc_id, max(total_auth_amount) AS largest FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND channel = 'DOTCOM' AND service_id IN (8, 11)
    AND ugc_id IS NOT NULL
  GROUP BY ugc_id)
SELECT count(*) FILTER (WHERE largest <= 35.00) AS customer_under_35_count,
       count(*) AS pickup_customers,
       CASE WHEN count(*) > 0 THEN
         CAST(count(*) FILTER (WHERE largest <= 35.00) AS DOUBLE) / count(*) END AS percentage
FROM m
"""

PICKUP_NEVER_ABOVE_ORDER_GRAIN_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok,
         total_auth_amount
  FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND channel = 'DOTCOM' AND service_id IN (8, 11)
    AND ugc_id IS NOT NULL),
o AS (SELECT ugc_id, visit_date, ok, sum(total_auth_amount) AS amount FROM l GROUP BY ALL),
m AS (SELECT ugc_id, max(amount) AS largest FROM o GROUP BY ugc_id)
SELECT count(*) FILTER (WHERE largest <= 35.00) AS customer_under_35_count,
       count(*) AS pickup_customers,
       CASE WHEN count(*) > 0 THEN
         CAST(count(*) FILTER (WHERE largest <= 35.00) AS DOUBLE) / count(*) END AS percentage
FROM m
"""


def pickup_adoption(
    txn: DataFrame,
    fy: int = 2018,
    pickup_services: tuple[int, ...] = (8, 11),
    channel: str = "DOTCOM",
) -> DataFrame:
    """Customers whose first pickup order fell in each fiscal month of ``fy``.

    A customer adopts pickup on the date of their first order with a pickup
    service (store pickup or ship-to-store) over the whole history up to the
    end of ``fy``.  ``converted`` counts adopters who had ordered with another
    known service on an earlier date (a same-day order does not count as
    earlier); ``converted_share`` is their share of the month's adopters.
    Orders without a service id say nothing about the service and are left out.

    One hash aggregation per customer with two conditional minimums; a heavy
    account costs one partial buffer per task.
    """
    start, end = cal.fiscal_year_bounds(fy)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & F.col("service_id").isNotNull()
        & (F.col("visit_date") <= F.lit(end))
    )
    pickup = F.col("service_id").isin(*pickup_services)
    per = rows.groupBy("ugc_id").agg(
        F.min(F.when(pickup, F.col("visit_date"))).alias("first_pickup"),
        F.min(F.when(~pickup, F.col("visit_date"))).alias("first_other"),
    )
    adopters = per.where(cal.in_range("first_pickup", start, end))
    return (
        adopters.groupBy(cal.fiscal_month("first_pickup").alias("fiscal_month"))
        .agg(
            F.count(F.lit(1)).alias("adopters"),
            F.count_if(F.col("first_other") < F.col("first_pickup")).alias("converted"),
        )
        .select(
            F.lit(fy).alias("fiscal_year"),
            "fiscal_month",
            "adopters",
            "converted",
            (F.col("converted") / F.col("adopters")).alias("converted_share"),
        )
    )


def pickup_adoption_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_adoption(tables.txn_lines(spark, tables_dir))


PICKUP_ADOPTION_SQL = """
WITH per AS (
  SELECT ugc_id,
         min(visit_date) FILTER (WHERE service_id IN (8, 11)) AS first_pickup,
         min(visit_date) FILTER (WHERE service_id NOT IN (8, 11)) AS first_other
  FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL AND service_id IS NOT NULL
    AND visit_date <= DATE '2018-01-31'
  GROUP BY ugc_id)
SELECT 2018 AS fiscal_year, (month(first_pickup) + 10) % 12 + 1 AS fiscal_month,
       count(*) AS adopters, count(*) FILTER (WHERE first_other < first_pickup) AS converted,
       count(*) FILTER (WHERE first_other < first_pickup) / count(*) AS converted_share
FROM per WHERE first_pickup BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'
GROUP BY ALL
"""


# ------------------------------------------------------- cumulative revenue


def _monthly_channel_revenue(txn: DataFrame, fy: int, channels: tuple[str, ...]) -> DataFrame:
    rows = txn.where((F.col("fiscal_year_nbr") == fy) & F.col("channel").isin(*channels))
    lines = distinct_lines(rows, ["channel", "visit_date", "total_auth_amount"])
    return lines.groupBy(
        "channel", F.month("visit_date").cast("int").alias("calendar_month")
    ).agg(F.sum("total_auth_amount").alias("revenue"))


def cumulative_channel_revenue(
    txn: DataFrame,
    fy: int = 2018,
    channels: tuple[str, ...] = ("DOTCOM", "OG"),
    order: str = "fiscal",
) -> DataFrame:
    """Revenue per channel accumulated month by month through fiscal year ``fy``.

    ``order='fiscal'`` accumulates February to January and also returns the
    fiscal month; ``order='calendar'`` accumulates by calendar month number,
    so January comes first.
    """
    monthly = _monthly_channel_revenue(txn, fy, channels)
    # At most twelve rows per channel after the aggregation.
    if order == "fiscal":
        monthly = monthly.withColumn(
            "fiscal_month", ((F.col("calendar_month") + 10) % 12 + 1).cast("int")
        )
        w = Window.partitionBy("channel").orderBy("fiscal_month")
        cols = ["channel", "calendar_month", "fiscal_month"]
    elif order == "calendar":
        w = Window.partitionBy("channel").orderBy("calendar_month")
        cols = ["channel", "calendar_month"]
    else:
        raise ValueError("order must be 'fiscal' or 'calendar'")
    running = F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(*cols, running.cast(MONEY).alias("cumulative_sum"))


def cumulative_channel_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_channel_revenue(tables.txn_lines(spark, tables_dir))


def cumulative_channel_revenue_calendar_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_channel_revenue(tables.txn_lines(spark, tables_dir), order="calendar")


_MONTHLY_REVENUE_CTE = """
WITH l AS (
  SELECT DISTINCT line_id, channel, visit_date, total_auth_amount FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND channel IN ('DOTCOM', 'OG')),
m AS (SELECT channel, CAST(month(visit_date) AS INTEGER) AS calendar_month,
             sum(total_auth_amount) AS revenue FROM l GROUP BY ALL)
"""

CUMULATIVE_CHANNEL_REVENUE_SQL = _MONTHLY_REVENUE_CTE + """
SELECT channel, calendar_month, CAST((calendar_month + 10) % 12 + 1 AS INTEGER) AS fiscal_month,
       CAST(sum(revenue) OVER (PARTITION BY channel ORDER BY (calendar_month + 10) % 12
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_sum
FROM m
"""

CUMULATIVE_CHANNEL_REVENUE_CALENDAR_ORDER_SQL = _MONTHLY_REVENUE_CTE + """
SELECT channel, calendar_month,
       CAST(sum(revenue) OVER (PARTITION BY channel ORDER BY calendar_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_sum
FROM m
"""


# ------------------------------------------------------ vehicle distribution


def vehicle_distribution(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    channels: tuple[str, ...] = ("DOTCOM", "OG"),
) -> DataFrame:
    """Sales and units per marketing vehicle in R12 and R13_24, with shares.

    R12 is 0-365 days before ``as_of``, R13_24 366-730 days; later rows are
    excluded.  A null vehicle is its own group.
    """
    as_of = cal.as_date(as_of)
    start, end = cal.rolling_bounds(as_of, 730)
    rows = txn.where(F.col("channel").isin(*channels) & cal.in_range("visit_date", start, end))
    lines = distinct_lines(rows, ["mkt_veh", "visit_date", "total_auth_amount", "qty"])
    period = F.when(cal.days_before("visit_date", as_of) <= 365, "R12").otherwise("R13_24")
    grouped = lines.groupBy("mkt_veh", period.alias("period")).agg(
        F.sum("total_auth_amount").alias("sales"), F.sum("qty").cast("bigint").alias("qty")
    )
    # Two periods x a catalogue of vehicles: a small table.
    per_period = Window.partitionBy("period")
    return grouped.select(
        "mkt_veh",
        "period",
        "sales",
        "qty",
        _ratio(F.col("sales"), F.sum("sales").over(per_period)).alias("sales_share"),
        _ratio(F.col("qty"), F.sum("qty").over(per_period)).alias("qty_share"),
    )


def vehicle_distribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_distribution(tables.txn_lines(spark, tables_dir))


VEHICLE_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, mkt_veh, visit_date, total_auth_amount, qty FROM txn_lines
  WHERE channel IN ('DOTCOM', 'OG')
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 730 DAY AND DATE '2018-03-31'),
g AS (
  SELECT mkt_veh,
         CASE WHEN date_diff('day', visit_date, DATE '2018-03-31') <= 365 THEN 'R12' ELSE 'R13_24' END AS period,
         sum(total_auth_amount) AS sales, CAST(sum(qty) AS BIGINT) AS qty
  FROM l GROUP BY ALL)
SELECT mkt_veh, period, sales, qty,
       CASE WHEN sum(sales) OVER (PARTITION BY period) <> 0 THEN
         CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY period) AS DOUBLE) END AS sales_share,
       CASE WHEN sum(qty) OVER (PARTITION BY period) <> 0 THEN
         CAST(qty AS DOUBLE) / CAST(sum(qty) OVER (PARTITION BY period) AS DOUBLE) END AS qty_share
FROM g
"""


def vehicle_distribution_calendar_year(
    txn: DataFrame,
    start: str | dt.date = "2016-04-01",
    end: str | dt.date = "2018-03-31",
    channels: tuple[str, ...] = ("DOTCOM", "OG"),
) -> DataFrame:
    """Sales and units per marketing vehicle and calendar year, ``start``..``end``."""
    rows = txn.where(
        F.col("channel").isin(*channels)
        & cal.in_range("visit_date", cal.as_date(start), cal.as_date(end))
    )
    lines = distinct_lines(rows, ["mkt_veh", "visit_date", "total_auth_amount", "qty"])
    return lines.groupBy("mkt_veh", F.year("visit_date").cast("int").alias("year")).agg(
        F.sum("total_auth_amount").alias("sales"), F.sum("qty").cast("bigint").alias("qty")
    )


def vehicle_distribution_calendar_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_distribution_calendar_year(tables.txn_lines(spark, tables_dir))


VEHICLE_DISTRIBUTION_CALENDAR_YEAR_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, mkt_veh, visit_date, total_auth_amount, qty FROM txn_lines
  WHERE channel IN ('DOTCOM', 'OG') AND visit_date BETWEEN DATE '2016-04-01' AND DATE '2018-03-31')
SELECT mkt_veh, CAST(year(visit_date) AS INTEGER) AS year, sum(total_auth_amount) AS sales,
       CAST(sum(qty) AS BIGINT) AS qty
FROM l GROUP BY ALL
"""


# ------------------------------------------------------------ rolling spend


def _two_year_lines(txn: DataFrame, as_of: dt.date, channel: str) -> DataFrame:
    start, end = cal.rolling_bounds(as_of, 730)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & cal.in_range("visit_date", start, end)
    )
    return distinct_lines(rows, ["ugc_id", "visit_date", "total_auth_amount"])


def rolling_spend_running(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", channel: str = "DOTCOM"
) -> DataFrame:
    """Monthly spend and its running total per customer, inside R12 and R13-24.

    ``year_num`` is 1 for 0-365 days before ``as_of`` and 2 for 366-730; a
    calendar month cut by the boundary appears under both.  The running total
    is a window over at most thirteen monthly rows per customer and year.
    """
    as_of = cal.as_date(as_of)
    lines = _two_year_lines(txn, as_of, channel)
    year_num = F.when(cal.days_before("visit_date", as_of) <= 365, 1).otherwise(2)
    monthly = lines.groupBy(
        "ugc_id", year_num.alias("year_num"), cal.month_start("visit_date").alias("month")
    ).agg(F.sum("total_auth_amount").alias("spend"))
    w = Window.partitionBy("ugc_id", "year_num").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.select(
        "ugc_id",
        F.col("year_num").cast("int").alias("year_num"),
        "month",
        "spend",
        F.sum("spend").over(w).cast(MONEY).alias("running_spend"),
    )


def rolling_spend_running_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_spend_running(tables.txn_lines(spark, tables_dir))


ROLLING_SPEND_RUNNING_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, visit_date, total_auth_amount FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 730 DAY AND DATE '2018-03-31'),
m AS (
  SELECT ugc_id,
         CASE WHEN date_diff('day', visit_date, DATE '2018-03-31') <= 365 THEN 1 ELSE 2 END AS year_num,
         CAST(date_trunc('month', visit_date) AS DATE) AS month,
         sum(total_auth_amount) AS spend
  FROM l GROUP BY ALL)
SELECT ugc_id, CAST(year_num AS INTEGER) AS year_num, month, spend,
       CAST(sum(spend) OVER (PARTITION BY ugc_id, year_num ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_spend
FROM m
"""


def rolling_spend_split(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", channel: str = "DOTCOM"
) -> DataFrame:
    """Per customer of the last two years: R12 and R13-24 spend, ``NEW*`` without prior year."""
    as_of = cal.as_date(as_of)
    lines = _two_year_lines(txn, as_of, channel)
    recent = cal.days_before("visit_date", as_of) <= 365
    per = lines.groupBy("ugc_id").agg(
        F.sum(F.when(recent, F.col("total_auth_amount"))).alias("r12"),
        F.sum(F.when(~recent, F.col("total_auth_amount"))).alias("r13"),
        F.count_if(~recent).alias("prior_rows"),
    )
    return per.select(
        "ugc_id",
        F.coalesce(F.col("r12"), _zero_money()).alias("r12_spend"),
        F.coalesce(F.col("r13"), _zero_money()).alias("r13_24_spend"),
        F.when(F.col("prior_rows") == 0, F.lit("NEW*")).alias("prior_tag"),
    )


def rolling_spend_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_spend_split(tables.txn_lines(spark, tables_dir))


ROLLING_SPEND_SPLIT_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, visit_date, total_auth_amount,
         date_diff('day', visit_date, DATE '2018-03-31') AS d
  FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 730 DAY AND DATE '2018-03-31')
SELECT ugc_id,
       CAST(coalesce(sum(total_auth_amount) FILTER (WHERE d <= 365), 0) AS DECIMAL(28,2)) AS r12_spend,
       CAST(coalesce(sum(total_auth_amount) FILTER (WHERE d >= 366), 0) AS DECIMAL(28,2)) AS r13_24_spend,
       CASE WHEN count(*) FILTER (WHERE d >= 366) = 0 THEN 'NEW*' END AS prior_tag
FROM l GROUP BY ugc_id
"""


# ------------------------------------------------------- daily channel trend


def _daily_channel(
    txn: DataFrame, as_of: dt.date, days: int, channels: tuple[str, ...]
) -> DataFrame:
    start, end = cal.rolling_bounds(as_of, days)
    rows = txn.where(F.col("channel").isin(*channels) & cal.in_range("visit_date", start, end))
    lines = distinct_lines(
        rows, ["channel", "visit_date", "group_order_nbr", "visit_nbr", "total_auth_amount"]
    )
    return lines.groupBy("channel", "visit_date").agg(
        F.sum("total_auth_amount").alias("total_amount"),
        F.count_distinct(order_key()).alias("num_orders"),
    )


def daily_channel_trend(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 30,
    channels: tuple[str, ...] = ("DOTCOM", "STORE"),
    layout: str = "long",
) -> DataFrame:
    """Daily spend and distinct orders per channel over the last ``days`` days.

    ``layout='long'`` adds the channel's busiest-day order count and a 0/1
    flag for it; ``'union'`` stacks the channels sorted by date and channel;
    ``'wide'`` puts DOTCOM and STORE side by side, one row per date.
    """
    daily = _daily_channel(txn, cal.as_date(as_of), days, channels)
    if layout == "long":
        # One row per channel and day: a per-channel window over ~days rows.
        best = F.max("num_orders").over(Window.partitionBy("channel"))
        return daily.withColumn("max_orders_by_channel", best).withColumn(
            "is_max_day",
            F.when(F.col("num_orders") == F.col("max_orders_by_channel"), 1).otherwise(0),
        )
    if layout == "union":
        return daily.orderBy("visit_date", "channel")
    if layout == "wide":
        def pick(ch: str, col: str) -> Column:
            return F.max(F.when(F.col("channel") == ch, F.col(col)))

        return (
            daily.groupBy("visit_date")
            .agg(
                pick("DOTCOM", "total_amount").alias("total_dotcom_amount"),
                pick("DOTCOM", "num_orders").alias("num_dotcom_orders"),
                pick("STORE", "total_amount").alias("total_store_amount"),
                pick("STORE", "num_orders").alias("num_store_orders"),
            )
            .orderBy("visit_date")
        )
    raise ValueError("layout must be 'long', 'union' or 'wide'")


def daily_channel_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_channel_trend(tables.txn_lines(spark, tables_dir))


def daily_channel_trend_union_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_channel_trend(tables.txn_lines(spark, tables_dir), layout="union")


def daily_channel_trend_wide_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_channel_trend(tables.txn_lines(spark, tables_dir), layout="wide")


_DAILY_CTE = """
WITH l AS (
  SELECT DISTINCT line_id, channel, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok,
         total_auth_amount
  FROM txn_lines
  WHERE channel IN ('DOTCOM', 'STORE')
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 30 DAY AND DATE '2018-03-31'),
d AS (SELECT channel, visit_date, sum(total_auth_amount) AS total_amount,
             count(DISTINCT ok) AS num_orders FROM l GROUP BY ALL)
"""

DAILY_CHANNEL_TREND_SQL = _DAILY_CTE + """
SELECT channel, visit_date, total_amount, num_orders,
       max(num_orders) OVER (PARTITION BY channel) AS max_orders_by_channel,
       CASE WHEN num_orders = max(num_orders) OVER (PARTITION BY channel) THEN 1 ELSE 0 END AS is_max_day
FROM d
"""

DAILY_CHANNEL_TREND_UNION_SQL = _DAILY_CTE + """
SELECT channel, visit_date, total_amount, num_orders FROM d ORDER BY visit_date, channel
"""

DAILY_CHANNEL_TREND_WIDE_SQL = _DAILY_CTE + """
SELECT coalesce(a.visit_date, b.visit_date) AS visit_date,
       a.total_amount AS total_dotcom_amount, a.num_orders AS num_dotcom_orders,
       b.total_amount AS total_store_amount, b.num_orders AS num_store_orders
FROM (SELECT * FROM d WHERE channel = 'DOTCOM') a
FULL OUTER JOIN (SELECT * FROM d WHERE channel = 'STORE') b ON a.visit_date = b.visit_date
ORDER BY 1
"""


# ------------------------------------------------------------- monthly KPIs


def monthly_channel_kpis(txn: DataFrame) -> DataFrame:
    """Customers, new customers, orders, units and revenue per channel and fiscal month.

    Each measure is its own aggregation (distinct customers, distinct orders,
    first appearance, de-duplicated sums) and the small monthly results are
    joined; this avoids expanding every row once per distinct aggregate.
    """
    keys = ["channel", "fiscal_year", "fiscal_month"]
    month_cols = [
        F.col("channel"),
        F.col("fiscal_year_nbr").alias("fiscal_year"),
        cal.fiscal_month("visit_date").alias("fiscal_month"),
    ]
    lines = distinct_lines(
        txn, ["channel", "visit_date", "fiscal_year_nbr", "qty", "total_auth_amount"]
    )
    sums = lines.groupBy(*month_cols).agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("total_auth_amount").alias("revenue"),
    )
    customers = (
        txn.where(cust_id().isNotNull())
        .select(*month_cols, cust_id().alias("cust"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    orders = (
        txn.select(*month_cols, "visit_date", order_key().alias("ok"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    first = (
        txn.where(cust_id().isNotNull())
        .groupBy("channel", cust_id().alias("cust"))
        .agg(F.min(F.struct("visit_date", "fiscal_year_nbr")).alias("f"))
    )
    new = first.groupBy(
        "channel",
        F.col("f.fiscal_year_nbr").alias("fiscal_year"),
        cal.fiscal_month(F.col("f.visit_date")).alias("fiscal_month"),
    ).agg(F.count(F.lit(1)).alias("new_customers"))
    out = (
        sums.join(orders, keys, "left")
        .join(customers, keys, "left")
        .join(new, keys, "left")
    )
    return out.select(
        "channel",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "fiscal_month",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        "orders",
        "units",
        "revenue",
    )


def monthly_channel_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_channel_kpis(tables.txn_lines(spark, tables_dir))


MONTHLY_CHANNEL_KPIS_SQL = """
WITH t AS (
  SELECT *, coalesce(ugc_id, individual_id) AS cust,
         CAST((month(visit_date) + 10) % 12 + 1 AS INTEGER) AS fm
  FROM txn_lines),
l AS (SELECT DISTINCT line_id, channel, fiscal_year_nbr, fm, qty, total_auth_amount FROM t),
s AS (SELECT channel, fiscal_year_nbr, fm, CAST(sum(qty) AS BIGINT) AS units,
             sum(total_auth_amount) AS revenue FROM l GROUP BY ALL),
c AS (SELECT channel, fiscal_year_nbr, fm, count(DISTINCT cust) AS customers,
             count(DISTINCT (visit_date, coalesce(group_order_nbr, visit_nbr))) AS orders
      FROM t GROUP BY ALL),
f AS (SELECT channel, cust, arg_min(fiscal_year_nbr, (visit_date, fiscal_year_nbr)) AS fy,
             min(visit_date) AS d FROM t WHERE cust IS NOT NULL GROUP BY ALL),
n AS (SELECT channel, fy AS fiscal_year_nbr, CAST((month(d) + 10) % 12 + 1 AS INTEGER) AS fm,
             count(*) AS new_customers FROM f GROUP BY ALL)
SELECT s.channel, CAST(s.fiscal_year_nbr AS INTEGER) AS fiscal_year, s.fm AS fiscal_month,
       c.customers, coalesce(n.new_customers, 0) AS new_customers, c.orders, s.units, s.revenue
FROM s JOIN c USING (channel, fiscal_year_nbr, fm)
LEFT JOIN n USING (channel, fiscal_year_nbr, fm)
"""


# ------------------------------------------------------------- weekly mdse


def weekly_mdse_sales(txn: DataFrame) -> DataFrame:
    """Lines, units and sales per stored fiscal week, merchandise level and channel."""
    lines = distinct_lines(
        txn, ["fiscal_year_nbr", "wm_week_nbr", "mdse_l0", "channel", "qty", "total_auth_amount"]
    )
    return lines.groupBy("fiscal_year_nbr", "wm_week_nbr", "mdse_l0", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("total_auth_amount").alias("sales"),
    )


def weekly_mdse_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_mdse_sales(tables.txn_lines(spark, tables_dir))


WEEKLY_MDSE_SALES_SQL = """
WITH l AS (SELECT DISTINCT line_id, fiscal_year_nbr, wm_week_nbr, mdse_l0, channel, qty,
                  total_auth_amount FROM txn_lines)
SELECT fiscal_year_nbr, wm_week_nbr, mdse_l0, channel, count(*) AS lines,
       CAST(sum(qty) AS BIGINT) AS units, sum(total_auth_amount) AS sales
FROM l GROUP BY ALL
"""
