"""Customer-level reports: first orders, new versus repeat, spend tiers, splits.

Jobs
----
* ``tag_first_transaction``     - flag each customer's first order in a
  merchandise level (orders only, or every line of the table).
* ``rolling_new_repeat``        - NEW / REPEAT counts of the last twelve months.
* ``single_order_label``        - per recent order of customers first seen 1-2
  years back: NEW if the customer has one order, else REPEAT.
* ``spend_deciles``             - exact spend deciles per channel.
* ``three_year_active_spend``   - customers active in each of three calendar
  years, yearly spend and overall decile.
* ``acquisition_vehicle``       - marketing vehicle of a new customer's first order.
* ``average_basket_size``       - units per order by customer, service, platform.
* ``platform_split``            - orders and share per platform and customer.
* ``customer_channel_split``    - DOTCOM and OG orders and spend per customer.
* ``channel_overlap``           - base customers in DOTCOM only, OG only or both.
* ``new_customers_by_month``    - new base customers per fiscal month.
* ``customer_scorecard``        - one summary row per online customer.
* ``channel_migration``         - online channel mix last fiscal year versus
  this one, customers per cell.
* ``customer_lifetime_value``   - projected twelve-month spend from order rate
  and average order value.
* ``rfm_segments``              - recency, frequency and spend quintile scores
  per recently active online customer.

Skew: one online account can hold a large share of all lines.  "First order
of a customer" is a ``min`` over a struct inside a hash aggregation, and
results are joined back on the full order key (customer, date, order), never
on the customer alone, so no task receives all of one customer's rows.
Deciles use ``exact_ntile``, which range-partitions the customers of a
channel instead of sorting each channel in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import cust_id, order_key
from omnilens.operators import distinct_lines, distinct_lines_within, exact_ntile
from omnilens.sources import tables

MONEY = "decimal(28,2)"


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)


# ------------------------------------------------------ first transaction


def _twelve_month_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """From the day after ``as_of`` minus twelve months to ``as_of``."""
    return cal.add_months(as_of, -12) + dt.timedelta(days=1), as_of


def _first_orders(txn: DataFrame, as_of: dt.date, mdse: int, channel: str) -> DataFrame:
    start, end = _twelve_month_window(as_of)
    rows = txn.where(
        (F.col("channel") == channel)
        & (F.col("mdse_l0") == mdse)
        & F.col("ugc_id").isNotNull()
        & cal.in_range("visit_date", start, end)
    )
    return rows.select("ugc_id", "visit_date", order_key().alias("order_key")).distinct()


def tag_first_transaction(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    mdse: int = 50000,
    channel: str = "DOTCOM",
) -> DataFrame:
    """Distinct (customer, date, order) of the level; flag 1 on each customer's first."""
    orders = _first_orders(txn, cal.as_date(as_of), mdse, channel)
    first = (
        orders.groupBy("ugc_id")
        .agg(F.min(F.struct("visit_date", "order_key")).alias("f"))
        .select("ugc_id", "f.visit_date", "f.order_key", F.lit(1).alias("mdse_first_flag"))
    )
    keys = ["ugc_id", "visit_date", "order_key"]
    return orders.join(first, keys, "left").select(
        *keys, F.coalesce("mdse_first_flag", F.lit(0)).alias("mdse_first_flag")
    )


def tag_first_transaction_all_rows(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    mdse: int = 50000,
    channel: str = "DOTCOM",
) -> DataFrame:
    """Every distinct line with ``mdse_first_flag`` on lines of the first level order."""
    orders = _first_orders(txn, cal.as_date(as_of), mdse, channel)
    first = orders.groupBy("ugc_id").agg(F.min(F.struct("visit_date", "order_key")).alias("f"))
    first = first.select(
        F.col("ugc_id").alias("f_ugc"),
        F.col("f.visit_date").alias("f_date"),
        F.col("f.order_key").alias("f_key"),
    )
    lines = distinct_lines(
        txn,
        ["ugc_id", "visit_date", "group_order_nbr", "visit_nbr", "channel", "mdse_l0"],
    ).withColumn("order_key", order_key())
    cols = ["line_id", "ugc_id", "visit_date", "order_key"]
    # Store lines have no ugc_id: they cannot match and bypass the join, so
    # they do not all meet in the one task that a null join key hashes to.
    anonymous = lines.where(F.col("ugc_id").isNull()).select(
        *cols, F.lit(0).alias("mdse_first_flag")
    )
    known = lines.where(F.col("ugc_id").isNotNull())
    on = (
        (known["ugc_id"] == first["f_ugc"])
        & (known["visit_date"] == first["f_date"])
        & (known["order_key"] == first["f_key"])
    )
    flag = F.when(
        F.col("f_ugc").isNotNull() & (F.col("channel") == channel) & (F.col("mdse_l0") == mdse), 1
    ).otherwise(0)
    tagged = known.join(first, on, "left").select(*cols, flag.alias("mdse_first_flag"))
    return tagged.unionByName(anonymous)


def tag_first_transaction_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_first_transaction(tables.txn_lines(spark, tables_dir))


def tag_first_transaction_all_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_first_transaction_all_rows(tables.txn_lines(spark, tables_dir))


_FIRST_ORDERS_CTE = """
WITH o AS (
  SELECT DISTINCT ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS order_key
  FROM txn_lines
  WHERE channel = 'DOTCOM' AND mdse_l0 = 50000 AND ugc_id IS NOT NULL
    AND visit_date BETWEEN DATE '2017-04-01' AND DATE '2018-03-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY ugc_id ORDER BY visit_date, order_key) AS rn FROM o)
"""

TAG_FIRST_TRANSACTION_SQL = _FIRST_ORDERS_CTE + """
SELECT ugc_id, visit_date, order_key, CASE WHEN rn = 1 THEN 1 ELSE 0 END AS mdse_first_flag FROM r
"""

TAG_FIRST_TRANSACTION_ALL_ROWS_SQL = _FIRST_ORDERS_CTE + """,
l AS (SELECT DISTINCT line_id, ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS order_key,
             channel, mdse_l0 FROM txn_lines)
SELECT l.line_id, l.ugc_id, l.visit_date, l.order_key,
       CASE WHEN r.ugc_id IS NOT NULL AND l.channel = 'DOTCOM' AND l.mdse_l0 = 50000 THEN 1 ELSE 0 END
         AS mdse_first_flag
FROM l LEFT JOIN (SELECT * FROM r WHERE rn = 1) r
  ON l.ugc_id = r.ugc_id AND l.visit_date = r.visit_date AND l.order_key = r.order_key
"""


# ------------------------------------------------------------- new / repeat


def rolling_new_repeat(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", channel: str = "OG"
) -> DataFrame:
    """Customers active in the last 365 days: REPEAT if also active 366-730 days back."""
    as_of = cal.as_date(as_of)
    start, end = cal.rolling_bounds(as_of, 730)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & cal.in_range("visit_date", start, end)
    )
    recent = cal.days_before("visit_date", as_of) <= 365
    per = rows.groupBy("ugc_id").agg(
        F.max(recent.cast("int")).alias("r12"), F.max((~recent).cast("int")).alias("r13")
    )
    return (
        per.where(F.col("r12") == 1)
        .groupBy(F.when(F.col("r13") == 1, "REPEAT").otherwise("NEW").alias("customer_type"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def rolling_new_repeat_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_new_repeat(tables.txn_lines(spark, tables_dir))


ROLLING_NEW_REPEAT_SQL = """
WITH p AS (
  SELECT ugc_id,
         max(CASE WHEN date_diff('day', visit_date, DATE '2018-03-31') BETWEEN 0 AND 365 THEN 1 ELSE 0 END) AS r12,
         max(CASE WHEN date_diff('day', visit_date, DATE '2018-03-31') BETWEEN 366 AND 730 THEN 1 ELSE 0 END) AS r13
  FROM txn_lines WHERE channel = 'OG' AND ugc_id IS NOT NULL GROUP BY ugc_id)
SELECT CASE WHEN r13 = 1 THEN 'REPEAT' ELSE 'NEW' END AS customer_type, count(*) AS customers
FROM p WHERE r12 = 1 GROUP BY 1
"""


def single_order_label(
    txn: DataFrame,
    base: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    channel: str = "OG",
) -> DataFrame:
    """Orders of the last two years of customers first seen 365-730 days back.

    ``customer_type`` is NEW when the customer has exactly one such order.
    """
    as_of = cal.as_date(as_of)
    seen = base.where(
        (F.col("channel") == channel)
        & cal.in_range("fp_dt", as_of - dt.timedelta(days=730), as_of - dt.timedelta(days=365))
    ).select("ugc_id")
    start, end = cal.rolling_bounds(as_of, 730)
    rows = txn.where((F.col("channel") == channel) & cal.in_range("visit_date", start, end))
    orders = (
        rows.join(seen, "ugc_id", "left_semi")
        .select("ugc_id", order_key().alias("order_key"))
        .distinct()
    )
    counts = orders.groupBy("ugc_id").agg(F.count(F.lit(1)).alias("n"))
    return orders.join(counts, "ugc_id").select(
        "ugc_id",
        "order_key",
        F.when(F.col("n") == 1, "NEW").otherwise("REPEAT").alias("customer_type"),
    )


def single_order_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_order_label(
        tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir)
    )


SINGLE_ORDER_LABEL_SQL = """
WITH s AS (
  SELECT DISTINCT ugc_id FROM channel_base
  WHERE channel = 'OG' AND date_diff('day', fp_dt, DATE '2018-03-31') BETWEEN 365 AND 730),
o AS (
  SELECT DISTINCT ugc_id, coalesce(group_order_nbr, visit_nbr) AS order_key FROM txn_lines
  WHERE channel = 'OG' AND date_diff('day', visit_date, DATE '2018-03-31') BETWEEN 0 AND 730
    AND ugc_id IN (SELECT ugc_id FROM s))
SELECT ugc_id, order_key,
       CASE WHEN count(*) OVER (PARTITION BY ugc_id) = 1 THEN 'NEW' ELSE 'REPEAT' END AS customer_type
FROM o
"""


# ------------------------------------------------------------------ deciles


def spend_deciles(txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 180) -> DataFrame:
    """Exact spend deciles of each channel's customers over the last ``days`` days.

    Customers are ordered by spend then id; the first ``n mod 10`` deciles
    take one customer more (SQL ``NTILE``).  Computed with ``exact_ntile`` so
    a channel of any size is spread over all tasks.
    """
    start, end = cal.rolling_bounds(as_of, days)
    rows = txn.where(cal.in_range("visit_date", start, end) & cust_id().isNotNull())
    lines = distinct_lines(
        rows, ["channel", "ugc_id", "individual_id", "total_auth_amount"]
    )
    spend = lines.groupBy("channel", cust_id().alias("cust_id")).agg(
        F.sum("total_auth_amount").alias("spend")
    )
    tiled = exact_ntile(spend, ["channel"], [F.col("spend"), F.col("cust_id")], 10, "decile")
    return tiled.select(
        "channel",
        "cust_id",
        "spend",
        "decile",
        F.when(F.col("decile") == 10, 1).otherwise(0).alias("top_decile_customers"),
    )


def spend_deciles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_deciles(tables.txn_lines(spark, tables_dir))


SPEND_DECILES_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, channel, coalesce(ugc_id, individual_id) AS cust_id, total_auth_amount
  FROM txn_lines
  WHERE visit_date BETWEEN DATE '2018-03-31' - INTERVAL 180 DAY AND DATE '2018-03-31'
    AND coalesce(ugc_id, individual_id) IS NOT NULL),
s AS (SELECT channel, cust_id, sum(total_auth_amount) AS spend FROM l GROUP BY ALL),
d AS (SELECT *, CAST(ntile(10) OVER (PARTITION BY channel ORDER BY spend, cust_id) AS INTEGER) AS decile FROM s)
SELECT channel, cust_id, spend, decile, CASE WHEN decile = 10 THEN 1 ELSE 0 END AS top_decile_customers
FROM d
"""


def three_year_active_spend(txn: DataFrame, as_of: str | dt.date = "2018-03-31") -> DataFrame:
    """Customers with rows in each of the last three calendar years, with deciles."""
    as_of = cal.as_date(as_of)
    y = as_of.year
    rows = txn.where(
        cal.in_range("visit_date", dt.date(y - 2, 1, 1), as_of) & cust_id().isNotNull()
    )
    lines = distinct_lines(
        rows, ["visit_date", "ugc_id", "individual_id", "total_auth_amount"]
    )
    year = F.year("visit_date")

    def spend_in(k: int) -> Column:
        return F.coalesce(F.sum(F.when(year == k, F.col("total_auth_amount"))), _zero_money())

    per = lines.groupBy(cust_id().alias("cust_id")).agg(
        spend_in(y - 2).alias("spend_two_years_ago"),
        spend_in(y - 1).alias("spend_last_year"),
        spend_in(y).alias("spend_this_year"),
        F.count_distinct(year).alias("years"),
        F.sum("total_auth_amount").alias("spend_total"),
    )
    kept = per.where(F.col("years") == 3).drop("years")
    tiled = exact_ntile(kept, [], [F.col("spend_total"), F.col("cust_id")], 10, "decile")
    return tiled.select(
        "cust_id",
        "spend_two_years_ago",
        "spend_last_year",
        "spend_this_year",
        "spend_total",
        "decile",
        F.when(F.col("decile") == 10, 1).otherwise(0).alias("top_decile"),
    )


def three_year_active_spend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return three_year_active_spend(tables.txn_lines(spark, tables_dir))


THREE_YEAR_ACTIVE_SPEND_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, coalesce(ugc_id, individual_id) AS cust_id, year(visit_date) AS y,
         total_auth_amount
  FROM txn_lines
  WHERE visit_date BETWEEN DATE '2016-01-01' AND DATE '2018-03-31'
    AND coalesce(ugc_id, individual_id) IS NOT NULL),
p AS (
  SELECT cust_id,
         CAST(coalesce(sum(total_auth_amount) FILTER (WHERE y = 2016), 0) AS DECIMAL(28,2)) AS spend_two_years_ago,
         CAST(coalesce(sum(total_auth_amount) FILTER (WHERE y = 2017), 0) AS DECIMAL(28,2)) AS spend_last_year,
         CAST(coalesce(sum(total_auth_amount) FILTER (WHERE y = 2018), 0) AS DECIMAL(28,2)) AS spend_this_year,
         sum(total_auth_amount) AS spend_total
  FROM l GROUP BY cust_id HAVING count(DISTINCT y) = 3),
d AS (SELECT *, CAST(ntile(10) OVER (ORDER BY spend_total, cust_id) AS INTEGER) AS decile FROM p)
SELECT *, CASE WHEN decile = 10 THEN 1 ELSE 0 END AS top_decile FROM d
"""


# ------------------------------------------------------ acquisition vehicle


def acquisition_vehicle(
    txn: DataFrame,
    base: DataFrame,
    start: str | dt.date = "2017-02-01",
    end: str | dt.date = "2018-01-31",
    channel: str = "DOTCOM",
) -> DataFrame:
    """Marketing vehicle of the first order of customers who joined in the period.

    The first order is the smallest order key on the customer's first-purchase
    date; all its distinct vehicles are returned (null kept).
    """
    start, end = cal.as_date(start), cal.as_date(end)
    joined = base.where(
        (F.col("channel") == channel) & cal.in_range("fp_dt", start, end)
    ).select("ugc_id", "fp_dt").distinct()
    rows = txn.where((F.col("channel") == channel) & cal.in_range("visit_date", start, end))
    first_day = rows.join(
        joined,
        (rows["ugc_id"] == joined["ugc_id"]) & (rows["visit_date"] == joined["fp_dt"]),
        "inner",
    ).select(rows["ugc_id"], order_key().alias("order_key"), "mkt_veh")
    smallest = first_day.groupBy("ugc_id").agg(F.min("order_key").alias("order_key"))
    return first_day.join(smallest, ["ugc_id", "order_key"]).select("ugc_id", "mkt_veh").distinct()


def acquisition_vehicle_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquisition_vehicle(
        tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir)
    )


ACQUISITION_VEHICLE_SQL = """
WITH b AS (
  SELECT DISTINCT ugc_id, fp_dt FROM channel_base
  WHERE channel = 'DOTCOM' AND fp_dt BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'),
f AS (
  SELECT t.ugc_id, coalesce(t.group_order_nbr, t.visit_nbr) AS ok, t.mkt_veh
  FROM txn_lines t JOIN b ON t.ugc_id = b.ugc_id AND t.visit_date = b.fp_dt
  WHERE t.channel = 'DOTCOM' AND t.visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'),
r AS (SELECT *, rank() OVER (PARTITION BY ugc_id ORDER BY ok) AS rk FROM f)
SELECT DISTINCT ugc_id, mkt_veh FROM r WHERE rk = 1
"""


# ---------------------------------------------------------------- baskets


def average_basket_size(
    txn: DataFrame,
    fy: int = 2018,
    channel: str = "DOTCOM",
    exclude: tuple[int, ...] = (19, 20),
) -> DataFrame:
    """Mean units per order by (customer, service, platform); null services dropped."""
    rows = txn.where(
        (F.col("fiscal_year_nbr") == fy)
        & (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & F.col("service_id").isNotNull()
        & ~F.col("service_id").isin(*exclude)
    )
    lines = distinct_lines_within(
        rows, ["ugc_id", "service_id", "platform", order_key().alias("ok")], ["qty"]
    )
    baskets = lines.groupBy("ugc_id", "service_id", "platform", "ok").agg(
        F.sum("qty").alias("basket_size")
    )
    return baskets.groupBy("ugc_id", "service_id", "platform").agg(
        F.avg("basket_size").cast("double").alias("average_basket_size")
    )


def average_basket_size_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_basket_size(tables.txn_lines(spark, tables_dir))


AVERAGE_BASKET_SIZE_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, service_id, platform, coalesce(group_order_nbr, visit_nbr) AS ok, qty
  FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND channel = 'DOTCOM' AND ugc_id IS NOT NULL
    AND service_id IS NOT NULL AND service_id NOT IN (19, 20)),
b AS (SELECT ugc_id, service_id, platform, ok, sum(qty) AS basket_size FROM l GROUP BY ALL)
SELECT ugc_id, service_id, platform, CAST(avg(basket_size) AS DOUBLE) AS average_basket_size
FROM b GROUP BY ALL
"""


def _fy_online_rows(txn: DataFrame, fy: int) -> DataFrame:
    return txn.where(
        (F.col("fiscal_year_nbr") == fy)
        & F.col("channel").isin("DOTCOM", "OG")
        & F.col("ugc_id").isNotNull()
    )


def platform_split(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Orders per (customer, platform) and their share of the customer's orders.

    An order with several platforms counts under the first in code-point order.
    """
    orders = _fy_online_rows(txn, fy).groupBy("ugc_id", "channel", "visit_date", order_key().alias("ok")).agg(
        F.min("platform").alias("platform")
    )
    per_platform = orders.groupBy("ugc_id", "platform").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("ugc_id"))
    return per_platform.select("ugc_id", "platform", "orders", (F.col("orders") / total).alias("order_share"))


def platform_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_split(tables.txn_lines(spark, tables_dir))


PLATFORM_SPLIT_SQL = """
WITH o AS (
  SELECT ugc_id, channel, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok, min(platform) AS platform
  FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL GROUP BY ALL)
SELECT ugc_id, platform, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY ugc_id) AS order_share
FROM o GROUP BY ugc_id, platform
"""


def customer_channel_split(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """DOTCOM and OG orders and spend side by side, one row per online customer."""
    rows = _fy_online_rows(txn, fy)
    orders = (
        rows.select("ugc_id", "channel", "visit_date", order_key().alias("ok"))
        .distinct()
        .groupBy("ugc_id")
        .agg(
            F.count_if(F.col("channel") == "DOTCOM").alias("dotcom_orders"),
            F.count_if(F.col("channel") == "OG").alias("og_orders"),
        )
    )
    lines = distinct_lines(rows, ["ugc_id", "channel", "total_auth_amount"])

    def amount(ch: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("channel") == ch, F.col("total_auth_amount"))), _zero_money()
        )

    amounts = lines.groupBy("ugc_id").agg(
        amount("DOTCOM").alias("dotcom_amount"), amount("OG").alias("og_amount")
    )
    return orders.join(amounts, "ugc_id").select(
        "ugc_id", "dotcom_orders", "og_orders", "dotcom_amount", "og_amount"
    )


def customer_channel_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_channel_split(tables.txn_lines(spark, tables_dir))


CUSTOMER_CHANNEL_SPLIT_SQL = """
WITH r AS (
  SELECT * FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL),
o AS (
  SELECT ugc_id,
         count(DISTINCT CASE WHEN channel = 'DOTCOM' THEN (visit_date, coalesce(group_order_nbr, visit_nbr)) END) AS dotcom_orders,
         count(DISTINCT CASE WHEN channel = 'OG' THEN (visit_date, coalesce(group_order_nbr, visit_nbr)) END) AS og_orders
  FROM r GROUP BY ugc_id),
l AS (SELECT DISTINCT line_id, ugc_id, channel, total_auth_amount FROM r),
a AS (
  SELECT ugc_id,
         CAST(coalesce(sum(total_auth_amount) FILTER (WHERE channel = 'DOTCOM'), 0) AS DECIMAL(28,2)) AS dotcom_amount,
         CAST(coalesce(sum(total_auth_amount) FILTER (WHERE channel = 'OG'), 0) AS DECIMAL(28,2)) AS og_amount
  FROM l GROUP BY ugc_id)
SELECT ugc_id, dotcom_orders, og_orders, dotcom_amount, og_amount FROM o JOIN a USING (ugc_id)
"""


# ------------------------------------------------------------- base reports


def channel_overlap(base: DataFrame) -> DataFrame:
    """Base customers shopping DOTCOM only, OG only, or both."""
    per = base.groupBy("ugc_id").agg(
        F.max((F.col("channel") == "DOTCOM").cast("int")).alias("d"),
        F.max((F.col("channel") == "OG").cast("int")).alias("o"),
    )
    segment = (
        F.when((F.col("d") == 1) & (F.col("o") == 1), "BOTH")
        .when(F.col("d") == 1, "DOTCOM_ONLY")
        .when(F.col("o") == 1, "OG_ONLY")
    )
    return (
        per.where(segment.isNotNull())
        .groupBy(segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def channel_overlap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_overlap(tables.channel_base(spark, tables_dir))


CHANNEL_OVERLAP_SQL = """
WITH p AS (
  SELECT ugc_id, bool_or(channel = 'DOTCOM') AS d, bool_or(channel = 'OG') AS o
  FROM channel_base GROUP BY ugc_id)
SELECT CASE WHEN d AND o THEN 'BOTH' WHEN d THEN 'DOTCOM_ONLY' ELSE 'OG_ONLY' END AS segment,
       count(*) AS customers
FROM p WHERE d OR o GROUP BY 1
"""


def new_customers_by_month(base: DataFrame) -> DataFrame:
    """Base rows per channel, fiscal year and fiscal month of the first purchase."""
    return base.groupBy(
        "channel",
        cal.fiscal_year("fp_dt").alias("fiscal_year"),
        cal.fiscal_month("fp_dt").alias("fiscal_month"),
    ).agg(F.count(F.lit(1)).alias("new_customers"))


def new_customers_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_customers_by_month(tables.channel_base(spark, tables_dir))


NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT channel,
       CAST(year(fp_dt) + CASE WHEN month(fp_dt) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST((month(fp_dt) + 10) % 12 + 1 AS INTEGER) AS fiscal_month,
       count(*) AS new_customers
FROM channel_base GROUP BY ALL
"""


# ---------------------------------------------------------------- scorecard


def customer_scorecard(txn: DataFrame, as_of: str | dt.date = "2018-03-31") -> DataFrame:
    """One row per online customer: first/last order, orders, R12/R13-24 spend, type, churn."""
    as_of = cal.as_date(as_of)
    rows = txn.where(
        F.col("channel").isin("DOTCOM", "OG")
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(as_of))
    )
    lines = distinct_lines(
        rows,
        ["ugc_id", "channel", "visit_date", "group_order_nbr", "visit_nbr", "total_auth_amount"],
    )
    d = cal.days_before("visit_date", as_of)
    r12 = d <= 365
    r13 = (d >= 366) & (d <= 730)
    per = lines.groupBy("ugc_id").agg(
        F.min("visit_date").alias("first_order_date"),
        F.max("visit_date").alias("last_order_date"),
        F.count_distinct("channel", "visit_date", order_key()).alias("orders"),
        F.coalesce(F.sum(F.when(r12, F.col("total_auth_amount"))), _zero_money()).alias("r12_spend"),
        F.coalesce(F.sum(F.when(r13, F.col("total_auth_amount"))), _zero_money()).alias("r13_24_spend"),
        F.count_if(r12).alias("n12"),
        F.count_if(r13).alias("n13"),
    )
    customer_type = (
        F.when((F.col("n12") > 0) & (F.col("n13") > 0), "REPEAT").when(F.col("n12") > 0, "NEW")
    )
    churned = F.when(cal.days_before("last_order_date", as_of) >= 365, 1).otherwise(0)
    return per.select(
        "ugc_id",
        "first_order_date",
        "last_order_date",
        "orders",
        "r12_spend",
        "r13_24_spend",
        customer_type.alias("customer_type"),
        churned.alias("churned"),
    )


def customer_scorecard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_scorecard(tables.txn_lines(spark, tables_dir))


CUSTOMER_SCORECARD_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, channel, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok,
         total_auth_amount, date_diff('day', visit_date, DATE '2018-03-31') AS d
  FROM txn_lines
  WHERE channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31')
SELECT ugc_id, min(visit_date) AS first_order_date, max(visit_date) AS last_order_date,
       count(DISTINCT (channel, visit_date, ok)) AS orders,
       CAST(coalesce(sum(total_auth_amount) FILTER (WHERE d <= 365), 0) AS DECIMAL(28,2)) AS r12_spend,
       CAST(coalesce(sum(total_auth_amount) FILTER (WHERE d BETWEEN 366 AND 730), 0) AS DECIMAL(28,2)) AS r13_24_spend,
       CASE WHEN count(*) FILTER (WHERE d <= 365) > 0 AND count(*) FILTER (WHERE d BETWEEN 366 AND 730) > 0 THEN 'REPEAT'
            WHEN count(*) FILTER (WHERE d <= 365) > 0 THEN 'NEW' END AS customer_type,
       CASE WHEN date_diff('day', max(visit_date), DATE '2018-03-31') >= 365 THEN 1 ELSE 0 END AS churned
FROM l GROUP BY ugc_id
"""


# ------------------------------------------------------ channel migration


def _channel_mix(dotcom: Column, og: Column) -> Column:
    return (
        F.when((dotcom == 1) & (og == 1), "BOTH")
        .when(dotcom == 1, "DOTCOM")
        .when(og == 1, "OG")
        .otherwise("NONE")
    )


def channel_migration(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Online customers by the channels they used in ``fy - 1`` and in ``fy``.

    Each customer active online in either year falls in one cell of a 4 x 4
    matrix: ``DOTCOM``, ``OG``, ``BOTH`` or ``NONE`` (no online order that
    year) last year, the same this year.  ``share_of_from`` is the cell's
    share of its origin row, so the row ``DOTCOM`` reads "of last year's
    DOTCOM-only customers, this share moved to ...".  Store visits are not
    part of the mix: store customers carry a different id, so a store visit
    cannot be matched to an online account.

    One hash aggregation per customer (map-side partial aggregation keeps a
    heavy account to one buffer per task) and a second one over at most 16
    cells.
    """
    rows = txn.where(
        F.col("fiscal_year_nbr").isin(fy - 1, fy)
        & F.col("channel").isin("DOTCOM", "OG")
        & F.col("ugc_id").isNotNull()
    )

    def used(year: int, channel: str) -> Column:
        hit = (F.col("fiscal_year_nbr") == year) & (F.col("channel") == channel)
        return F.max(hit.cast("int"))

    per = rows.groupBy("ugc_id").agg(
        used(fy - 1, "DOTCOM").alias("d0"),
        used(fy - 1, "OG").alias("o0"),
        used(fy, "DOTCOM").alias("d1"),
        used(fy, "OG").alias("o1"),
    )
    cells = per.groupBy(
        _channel_mix(F.col("d0"), F.col("o0")).alias("from_channels"),
        _channel_mix(F.col("d1"), F.col("o1")).alias("to_channels"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    origin = Window.partitionBy("from_channels")
    return cells.select(
        F.lit(fy - 1).alias("from_fiscal_year"),
        "from_channels",
        F.lit(fy).alias("to_fiscal_year"),
        "to_channels",
        "customers",
        (F.col("customers") / F.sum("customers").over(origin)).alias("share_of_from"),
    )


def channel_migration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_migration(tables.txn_lines(spark, tables_dir))


CHANNEL_MIGRATION_SQL = """
WITH per AS (
  SELECT ugc_id,
         max(CASE WHEN fiscal_year_nbr = 2017 AND channel = 'DOTCOM' THEN 1 ELSE 0 END) AS d0,
         max(CASE WHEN fiscal_year_nbr = 2017 AND channel = 'OG' THEN 1 ELSE 0 END) AS o0,
         max(CASE WHEN fiscal_year_nbr = 2018 AND channel = 'DOTCOM' THEN 1 ELSE 0 END) AS d1,
         max(CASE WHEN fiscal_year_nbr = 2018 AND channel = 'OG' THEN 1 ELSE 0 END) AS o1
  FROM txn_lines
  WHERE fiscal_year_nbr IN (2017, 2018) AND channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL
  GROUP BY ugc_id),
cells AS (
  SELECT CASE WHEN d0 = 1 AND o0 = 1 THEN 'BOTH' WHEN d0 = 1 THEN 'DOTCOM' WHEN o0 = 1 THEN 'OG' ELSE 'NONE' END AS from_channels,
         CASE WHEN d1 = 1 AND o1 = 1 THEN 'BOTH' WHEN d1 = 1 THEN 'DOTCOM' WHEN o1 = 1 THEN 'OG' ELSE 'NONE' END AS to_channels,
         count(*) AS customers
  FROM per GROUP BY ALL)
SELECT 2017 AS from_fiscal_year, from_channels, 2018 AS to_fiscal_year, to_channels, customers,
       customers / sum(customers) OVER (PARTITION BY from_channels) AS share_of_from
FROM cells
"""


# ------------------------------------------------------- lifetime value


def customer_lifetime_value(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    channel: str = "DOTCOM",
    min_days: int = 90,
) -> DataFrame:
    """Projected spend of the next twelve months for each recently active customer.

    For every customer with an order in the last twelve months (``as_of - 365
    .. as_of``): orders and spend in that window, the average order value, and
    an annual order rate.  The rate counts the window's orders over the days
    the customer has been observed - from the first order ever to ``as_of``,
    at most 365 and at least ``min_days`` so a customer first seen last week
    is not extrapolated from a handful of days.  The projection is average
    order value times annual order rate; for customers known for a full year
    it equals their last twelve months' spend.

    Lines are de-duplicated on ``line_id`` before the sums; orders are distinct
    (date, order key).  A single hash aggregation per customer.
    """
    as_of = cal.as_date(as_of)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(as_of))
    )
    lines = distinct_lines(
        rows, ["ugc_id", "visit_date", "group_order_nbr", "visit_nbr", "total_auth_amount"]
    )
    recent = cal.days_before("visit_date", as_of) <= 365
    per = lines.groupBy("ugc_id").agg(
        F.min("visit_date").alias("first_order_date"),
        F.count_distinct(F.when(recent, F.col("visit_date")), order_key()).alias("orders_12m"),
        F.sum(F.when(recent, F.col("total_auth_amount"))).cast(MONEY).alias("spend_12m"),
    ).where(F.col("orders_12m") > 0)
    observed = F.least(
        F.lit(365), F.greatest(F.lit(min_days), cal.days_before("first_order_date", as_of) + 1)
    )
    aov = F.col("spend_12m").cast("double") / F.col("orders_12m")
    rate = F.col("orders_12m") * 365.0 / observed
    return per.select(
        "ugc_id",
        "first_order_date",
        "orders_12m",
        "spend_12m",
        aov.alias("avg_order_value"),
        rate.alias("annual_order_rate"),
        (aov * rate).alias("projected_12m_spend"),
    )


def customer_lifetime_value_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_lifetime_value(tables.txn_lines(spark, tables_dir))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok,
         total_auth_amount, date_diff('day', visit_date, DATE '2018-03-31') AS d
  FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31'),
per AS (
  SELECT ugc_id, min(visit_date) AS first_order_date,
         count(DISTINCT (visit_date, ok)) FILTER (WHERE d <= 365) AS orders_12m,
         CAST(sum(total_auth_amount) FILTER (WHERE d <= 365) AS DECIMAL(28,2)) AS spend_12m
  FROM l GROUP BY ugc_id HAVING count(*) FILTER (WHERE d <= 365) > 0),
r AS (
  SELECT *, CAST(spend_12m AS DOUBLE) / orders_12m AS aov,
         orders_12m * 365.0 / least(365, greatest(90, date_diff('day', first_order_date, DATE '2018-03-31') + 1)) AS rate
  FROM per)
SELECT ugc_id, first_order_date, orders_12m, spend_12m, aov AS avg_order_value,
       rate AS annual_order_rate, aov * rate AS projected_12m_spend
FROM r
"""


# ---------------------------------------------------------- RFM segments


def rfm_segments(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 365,
    channel: str = "DOTCOM",
    tiles: int = 5,
) -> DataFrame:
    """Recency, frequency and spend scores for every customer active in the last ``days``.

    Per customer with an order in ``as_of - days .. as_of``: days since the
    last order (``recency_days``), distinct orders and de-duplicated spend in
    the window.  Each measure is split into ``tiles`` equal-count tiles as SQL
    ``NTILE`` does, ties broken by ``ugc_id``; a higher score is better
    (more recent, more orders, more spend).  ``segment`` joins the three
    scores, e.g. ``"545"``.

    The per-customer measures come from one hash aggregation; the tiles are
    exact and distributed (``exact_ntile`` over range partitions), so the
    customer table is never sorted in one task.
    """
    start, end = cal.rolling_bounds(as_of, days)
    rows = txn.where(
        (F.col("channel") == channel)
        & F.col("ugc_id").isNotNull()
        & cal.in_range("visit_date", start, end)
    )
    lines = distinct_lines(
        rows.withColumn("ok", order_key()), ["ugc_id", "visit_date", "ok", "total_auth_amount"]
    )
    per = lines.groupBy("ugc_id").agg(
        F.datediff(F.lit(end), F.max("visit_date")).alias("recency_days"),
        F.count_distinct("visit_date", "ok").alias("orders"),
        F.sum("total_auth_amount").cast(MONEY).alias("spend"),
    )
    scored = exact_ntile(per, [], [F.col("recency_days").desc(), F.col("ugc_id")], tiles, "r_score")
    scored = exact_ntile(scored, [], [F.col("orders"), F.col("ugc_id")], tiles, "f_score")
    scored = exact_ntile(scored, [], [F.col("spend"), F.col("ugc_id")], tiles, "m_score")
    return scored.select(
        "ugc_id",
        "recency_days",
        "orders",
        "spend",
        "r_score",
        "f_score",
        "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("segment"),
    )


def rfm_segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_segments(tables.txn_lines(spark, tables_dir))


RFM_SEGMENTS_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, ugc_id, visit_date, coalesce(group_order_nbr, visit_nbr) AS ok, total_auth_amount
  FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL
    AND visit_date BETWEEN DATE '2017-03-31' AND DATE '2018-03-31'),
c AS (
  SELECT ugc_id, date_diff('day', max(visit_date), DATE '2018-03-31') AS recency_days,
         count(DISTINCT (visit_date, ok)) AS orders,
         CAST(sum(total_auth_amount) AS DECIMAL(28,2)) AS spend
  FROM l GROUP BY ugc_id),
s AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, ugc_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY orders, ugc_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY spend NULLS FIRST, ugc_id) AS INTEGER) AS m_score
  FROM c)
SELECT ugc_id, recency_days, orders, spend, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM s
"""
