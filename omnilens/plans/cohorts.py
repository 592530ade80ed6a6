"""Customer activity, first-purchase cohorts and repeat behaviour.

Jobs
----
* ``active_customers``           - distinct online customers of a fiscal year.
* ``active_ids_with_households`` - online ids stacked with store households.
* ``first_purchase_cohorts``     - customers by month of first purchase.
* ``cohort_second_purchase``     - of one month's cohort, when the second order
  came (order grain, or line grain as the original analysis numbered it),
  optionally with the running percentage in fiscal-month order.
* ``cohort_retention_matrix``    - active customers per month since joining.
* ``quarterly_repeat_rate``      - shoppers per fiscal quarter and the share
  seen again in the next quarter (bounded to one year, or over all history).

Scale notes: order numbers are never assigned with a window over a customer's
raw lines.  Lines are first reduced to (customer, day) counts - a hot account
with orders every day keeps at most one row per calendar day - and the n-th
order is found from running counts over those days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import order_key
from omnilens.operators import distinct_lines
from omnilens.sources import tables


def _fy_online(txn: DataFrame, fy: int) -> DataFrame:
    return txn.where((F.col("fiscal_year_nbr") == fy) & F.col("ugc_id").isNotNull())


# ---------------------------------------------------------------- active ids


def active_customers(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Distinct non-null ``ugc_id`` with a line in fiscal year ``fy`` (any channel)."""
    return _fy_online(txn, fy).select("ugc_id").distinct()


def active_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_customers(tables.txn_lines(spark, tables_dir))


ACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT ugc_id FROM txn_lines
WHERE fiscal_year_nbr = 2018 AND ugc_id IS NOT NULL
"""


def active_ids_with_households(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Distinct online ids (``id_kind='ugc'``) stacked with distinct households.

    The two lists are a bag: a number present in both appears once per kind.
    """
    year = txn.where(F.col("fiscal_year_nbr") == fy)
    ugc = (
        year.where(F.col("ugc_id").isNotNull())
        .select(F.col("ugc_id").alias("id"))
        .distinct()
        .withColumn("id_kind", F.lit("ugc"))
    )
    households = (
        year.where(F.col("household_id").isNotNull())
        .select(F.col("household_id").alias("id"))
        .distinct()
        .withColumn("id_kind", F.lit("household"))
    )
    return ugc.unionByName(households)


def active_ids_with_households_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_ids_with_households(tables.txn_lines(spark, tables_dir))


ACTIVE_IDS_WITH_HOUSEHOLDS_SQL = """
SELECT DISTINCT ugc_id AS id, 'ugc' AS id_kind FROM txn_lines
WHERE fiscal_year_nbr = 2018 AND ugc_id IS NOT NULL
UNION ALL
SELECT DISTINCT household_id AS id, 'household' AS id_kind FROM txn_lines
WHERE fiscal_year_nbr = 2018 AND household_id IS NOT NULL
"""


# ------------------------------------------------------------------ cohorts


def first_purchase_cohorts(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Customers per calendar month (1-12) of their first purchase in the year."""
    first = _fy_online(txn, fy).groupBy("ugc_id").agg(F.min("visit_date").alias("fp"))
    return (
        first.groupBy(F.month("fp").cast("int").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("cohort_count"))
    )


def first_purchase_cohorts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_purchase_cohorts(tables.txn_lines(spark, tables_dir))


FIRST_PURCHASE_COHORTS_SQL = """
SELECT CAST(month(fp) AS INTEGER) AS cohort, count(*) AS cohort_count
FROM (SELECT ugc_id, min(visit_date) AS fp FROM txn_lines
      WHERE fiscal_year_nbr = 2018 AND ugc_id IS NOT NULL GROUP BY ugc_id)
GROUP BY 1
"""


def _daily_counts(txn: DataFrame, fy: int, grain: str) -> DataFrame:
    """(ugc_id, visit_date, n): orders - or distinct lines - per customer and day."""
    rows = _fy_online(txn, fy)
    if grain == "order":
        units = rows.select("ugc_id", "visit_date", order_key().alias("unit")).distinct()
    elif grain == "line":
        units = distinct_lines(rows, ["ugc_id", "visit_date"]).withColumnRenamed(
            "line_id", "unit"
        )
    else:
        raise ValueError("grain must be 'order' or 'line'")
    return units.groupBy("ugc_id", "visit_date").agg(F.count(F.lit(1)).alias("n"))


def _second_purchase_months(txn: DataFrame, fy: int, cohort_month: int, grain: str) -> DataFrame:
    """Per month: cohort customers whose 2nd order fell in it, and cohort size."""
    daily = _daily_counts(txn, fy, grain)
    by_day = Window.partitionBy("ugc_id").orderBy("visit_date")
    daily = daily.withColumn(
        "cum", F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("first_date", F.min("visit_date").over(Window.partitionBy("ugc_id")))
    cohort = daily.where(F.month("first_date") == cohort_month)
    size = cohort.where(F.col("visit_date") == F.col("first_date")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    second = cohort.where((F.col("cum") >= 2) & (F.col("cum") - F.col("n") < 2))
    counts = second.groupBy(F.month("visit_date").cast("int").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("second_purchase_count")
    )
    # One-row cohort size: broadcasting it is always safe.
    return counts.crossJoin(F.broadcast(size)).select(
        "visit_month",
        "second_purchase_count",
        (F.lit(100.0) * F.col("second_purchase_count") / F.col("cohort_size")).alias(
            "month_wise_second_purchase_percentage"
        ),
    )


def cohort_second_purchase(
    txn: DataFrame, fy: int = 2018, cohort_month: int = 3, grain: str = "order"
) -> DataFrame:
    """Month of the second order of customers whose first order fell in ``cohort_month``.

    ``grain='order'`` numbers distinct orders (date, order key);
    ``grain='line'`` numbers item lines, as the original analysis did, so the
    "second purchase" may be the second line of the first order.
    """
    return _second_purchase_months(txn, fy, cohort_month, grain)


def cohort_second_purchase_cumulative(
    txn: DataFrame, fy: int = 2018, cohort_month: int = 3, grain: str = "order"
) -> DataFrame:
    """``cohort_second_purchase`` plus the running percentage, February first."""
    months = _second_purchase_months(txn, fy, cohort_month, grain)
    # At most twelve rows: a single-partition window is the right tool here.
    fiscal_order = (F.col("visit_month") + 10) % 12
    running = Window.orderBy(fiscal_order).rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn(
        "cumulative_second_purchase_percentage",
        F.sum("month_wise_second_purchase_percentage").over(running),
    )


def cohort_second_purchase_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_second_purchase(tables.txn_lines(spark, tables_dir))


def cohort_second_purchase_cumulative_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_second_purchase_cumulative(tables.txn_lines(spark, tables_dir))


def cohort_second_purchase_line_grain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_second_purchase(tables.txn_lines(spark, tables_dir), grain="line")


_SECOND_PURCHASE_CTE = """
WITH units AS (
  SELECT DISTINCT ugc_id, visit_date, {unit} AS unit FROM txn_lines
  WHERE fiscal_year_nbr = 2018 AND ugc_id IS NOT NULL
), numbered AS (
  SELECT ugc_id, visit_date,
         row_number() OVER (PARTITION BY ugc_id ORDER BY visit_date, unit) AS rn
  FROM units
), cohort AS (
  SELECT ugc_id FROM numbered WHERE rn = 1 AND month(visit_date) = 3
), per_month AS (
  SELECT CAST(month(n.visit_date) AS INTEGER) AS visit_month, count(*) AS second_purchase_count
  FROM numbered n WHERE n.rn = 2 AND n.ugc_id IN (SELECT ugc_id FROM cohort)
  GROUP BY 1
), months AS (
  SELECT visit_month, second_purchase_count,
         100.0 * second_purchase_count / (SELECT count(*) FROM cohort)
           AS month_wise_second_purchase_percentage
  FROM per_month
)
"""

COHORT_SECOND_PURCHASE_SQL = (
    _SECOND_PURCHASE_CTE.format(unit="coalesce(group_order_nbr, visit_nbr)")
    + "SELECT * FROM months"
)

COHORT_SECOND_PURCHASE_LINE_GRAIN_SQL = (
    _SECOND_PURCHASE_CTE.format(unit="line_id") + "SELECT * FROM months"
)

COHORT_SECOND_PURCHASE_CUMULATIVE_SQL = (
    _SECOND_PURCHASE_CTE.format(unit="coalesce(group_order_nbr, visit_nbr)")
    + """
SELECT *, sum(month_wise_second_purchase_percentage) OVER (
  ORDER BY (visit_month + 10) % 12 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS cumulative_second_purchase_percentage
FROM months
"""
)


# ---------------------------------------------------------------- retention


def cohort_retention_matrix(txn: DataFrame, as_of: str = "2018-03-31") -> DataFrame:
    """Active customers per (month of first order, whole months since it)."""
    as_of = cal.as_date(as_of)
    rows = txn.where(
        F.col("channel").isin("DOTCOM", "OG")
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(as_of))
    )
    months = rows.select("ugc_id", cal.month_start("visit_date").alias("month")).distinct()
    cohorts = months.groupBy("ugc_id").agg(F.min("month").alias("cohort_month"))
    since = months.join(cohorts, "ugc_id").withColumn(
        "months_since",
        ((F.year("month") - F.year("cohort_month")) * 12
         + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    matrix = since.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Small (cohort x month) table: a window per cohort gives the size.
    return matrix.withColumn(
        "cohort_size",
        F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
            Window.partitionBy("cohort_month")
        ),
    )


def cohort_retention_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention_matrix(tables.txn_lines(spark, tables_dir))


COHORT_RETENTION_MATRIX_SQL = """
WITH m AS (
  SELECT DISTINCT ugc_id, CAST(date_trunc('month', visit_date) AS DATE) AS month
  FROM txn_lines
  WHERE channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31'
), c AS (SELECT ugc_id, min(month) AS cohort_month FROM m GROUP BY ugc_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       count(DISTINCT m.ugc_id) AS active_customers,
       any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (ugc_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""


# -------------------------------------------------------------- repeat rate


def quarterly_repeat_rate(
    txn: DataFrame, fy: int = 2018, channel: str = "DOTCOM", bounded: bool = True
) -> DataFrame:
    """Shoppers per fiscal quarter and the share who shop again the next quarter.

    Quarters are numbered from the start of fiscal year ``fy``.  ``bounded``
    reads fifteen months (so quarter 4 can look into next year's quarter 1)
    and reports quarters 1-4; otherwise all history is numbered.
    """
    rows = txn.where((F.col("channel") == channel) & F.col("ugc_id").isNotNull())
    if bounded:
        start, _ = cal.fiscal_year_bounds(fy)
        end = cal.add_months(start, 15) - dt.timedelta(days=1)
        rows = rows.where(cal.in_range("visit_date", start, end))
    quarters = rows.select(
        "ugc_id", cal.quarter_number("visit_date", fy).alias("quarter")
    ).distinct()
    following = quarters.select(
        "ugc_id", (F.col("quarter") - 1).alias("quarter"), F.lit(1).alias("back")
    )
    joined = quarters.join(following, ["ugc_id", "quarter"], "left")
    if bounded:
        joined = joined.where(F.col("quarter").between(1, 4))
    return joined.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count("back").alias("count_repeat_customers"),
        (F.count("back") / F.count(F.lit(1))).alias("repeat_percent"),
    )


def quarterly_repeat_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_repeat_rate(tables.txn_lines(spark, tables_dir))


def quarterly_repeat_rate_unbounded_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_repeat_rate(tables.txn_lines(spark, tables_dir), bounded=False)


_REPEAT_SQL = """
WITH q AS (
  SELECT DISTINCT ugc_id,
         CAST(floor(((year(visit_date) - 2017) * 12 + month(visit_date) - 2) / 3) + 1 AS INTEGER) AS quarter
  FROM txn_lines
  WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL {bound}
)
SELECT a.quarter, count(*) AS shoppers, count(b.ugc_id) AS count_repeat_customers,
       count(b.ugc_id) / count(*) AS repeat_percent
FROM q a LEFT JOIN q b ON a.ugc_id = b.ugc_id AND b.quarter = a.quarter + 1
{outer}
GROUP BY a.quarter
"""

QUARTERLY_REPEAT_RATE_SQL = _REPEAT_SQL.format(
    bound="AND visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-04-30'",
    outer="WHERE a.quarter BETWEEN 1 AND 4",
)

QUARTERLY_REPEAT_RATE_UNBOUNDED_SQL = _REPEAT_SQL.format(bound="", outer="")
