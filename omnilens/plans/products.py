"""Merchandise reports: top categories, level order counts, subcategory share,
basket affinity and the cheapest department.

Jobs
----
* ``top_categories``          - the k categories with the most (or fewest)
  units in the last days, ties kept.
* ``mdse_order_list``         - orders containing a merchandise level, with the
  number of such orders on every row.
* ``mdse_order_count``        - the same number alone, optionally counting
  lines without an order number as one more order.
* ``subcat_share_of_top``     - subcategories selling at least a share of the
  best-selling one.
* ``basket_affinity``         - per store, the top subcategory and the others
  found in enough of the baskets that contain it.
* ``cheapest_department``     - the department(s) with the lowest amount per unit.
* ``category_penetration``    - share of each channel's customers buying from
  each category in a fiscal year.

Category, subcategory and department tables are bounded by the merchandise
catalogue, so ranking windows run over them only after aggregation.  Basket
affinity joins basket contents on the full basket key (store, date, visit),
so the work spreads over baskets rather than stores.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import cust_id
from omnilens.operators import distinct_lines, first_by
from omnilens.sources import tables


def _recent(txn: DataFrame, as_of: str | dt.date, days: int) -> DataFrame:
    start, end = cal.rolling_bounds(as_of, days)
    return txn.where(cal.in_range("visit_date", start, end))


# ------------------------------------------------------------- categories


def top_categories(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 90,
    k: int = 10,
    channel: str = "DOTCOM",
    ascending: bool = False,
) -> DataFrame:
    """Categories ranked by units over the last ``days`` days; ranks ``<= k`` kept.

    ``cat_rank`` is 1 plus the number of categories with more units (or
    fewer, with ``ascending=True``), so ties at the boundary add rows.
    """
    rows = _recent(txn, as_of, days).where(F.col("channel") == channel)
    lines = distinct_lines(rows, ["cat", "qty"])
    per_cat = lines.groupBy("cat").agg(F.sum("qty").cast("bigint").alias("qty"))
    order = F.col("qty").asc() if ascending else F.col("qty").desc()
    # One row per category: the ranking window runs over the catalogue only.
    ranked = per_cat.withColumn("cat_rank", F.rank().over(Window.orderBy(order)).cast("int"))
    return ranked.where(F.col("cat_rank") <= k)


def top_categories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories(tables.txn_lines(spark, tables_dir))


def bottom_categories_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories(tables.txn_lines(spark, tables_dir), ascending=True)


_CAT_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, cat, qty FROM txn_lines
  WHERE channel = 'DOTCOM'
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 90 DAY AND DATE '2018-03-31'),
c AS (SELECT cat, CAST(sum(qty) AS BIGINT) AS qty FROM l GROUP BY cat),
r AS (SELECT cat, qty, CAST(rank() OVER (ORDER BY qty {direction}) AS INTEGER) AS cat_rank FROM c)
SELECT * FROM r WHERE cat_rank <= 10
"""

TOP_CATEGORIES_SQL = _CAT_SQL.format(direction="DESC")
BOTTOM_CATEGORIES_SQL = _CAT_SQL.format(direction="ASC")


# ------------------------------------------------------------ level orders


def _level_rows(txn: DataFrame, as_of, days: int, mdse: int, channel: str) -> DataFrame:
    return _recent(txn, as_of, days).where(
        (F.col("channel") == channel) & (F.col("mdse_l0") == mdse)
    )


def mdse_order_list(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 27,
    mdse: int = 50000,
    channel: str = "DOTCOM",
) -> DataFrame:
    """Distinct order numbers with a line of the level, each with the total count."""
    orders = (
        _level_rows(txn, as_of, days, mdse, channel)
        .where(F.col("group_order_nbr").isNotNull())
        .select("group_order_nbr")
        .distinct()
    )
    total = orders.agg(F.count(F.lit(1)).alias("total_orders"))
    # A one-row total is always safe to broadcast.
    return orders.crossJoin(F.broadcast(total))


def mdse_order_count(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 27,
    mdse: int = 50000,
    channel: str = "DOTCOM",
    null_order: str = "skip",
) -> DataFrame:
    """One row ``total_orders``: distinct non-null order numbers of the level.

    ``null_order='count'`` adds one order when some selected line has no order
    number, as grouping or dense ranking by the order number would.
    """
    rows = _level_rows(txn, as_of, days, mdse, channel)
    total = F.count_distinct("group_order_nbr")
    if null_order == "count":
        total = total + F.max(F.col("group_order_nbr").isNull().cast("int"))
        total = F.coalesce(total, F.lit(0)).cast("bigint")
    elif null_order != "skip":
        raise ValueError("null_order must be 'skip' or 'count'")
    return rows.agg(total.alias("total_orders"))


def mdse_order_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdse_order_list(tables.txn_lines(spark, tables_dir))


def mdse_order_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdse_order_count(tables.txn_lines(spark, tables_dir))


def mdse_order_count_with_null_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdse_order_count(tables.txn_lines(spark, tables_dir), null_order="count")


_LEVEL_ROWS = """
SELECT * FROM txn_lines
WHERE channel = 'DOTCOM' AND mdse_l0 = 50000
  AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 27 DAY AND DATE '2018-03-31'
"""

MDSE_ORDER_LIST_SQL = f"""
WITH o AS (SELECT DISTINCT group_order_nbr FROM ({_LEVEL_ROWS}) WHERE group_order_nbr IS NOT NULL)
SELECT group_order_nbr, count(*) OVER () AS total_orders FROM o
"""

MDSE_ORDER_COUNT_SQL = f"""
SELECT count(DISTINCT group_order_nbr) AS total_orders FROM ({_LEVEL_ROWS})
"""

MDSE_ORDER_COUNT_WITH_NULL_SQL = f"""
SELECT CAST(max(r) AS BIGINT) AS total_orders FROM (
  SELECT dense_rank() OVER (ORDER BY group_order_nbr) AS r FROM ({_LEVEL_ROWS})
  UNION ALL SELECT 0)
"""


# ----------------------------------------------------------- subcategories


def subcat_share_of_top(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 90,
    min_share: float | str = "0.1",
) -> DataFrame:
    """Subcategories whose sales reach ``min_share`` of the best-selling one.

    The comparison is exact on decimals; ``share`` is reported as a double.
    All subcategories tied for the top are labelled ``TOP Sub Category``.
    """
    lines = distinct_lines(_recent(txn, as_of, days), ["subcat", "total_auth_amount"])
    per = lines.groupBy("subcat").agg(F.sum("total_auth_amount").alias("total"))
    top = per.agg(F.max("total").alias("top"))
    # One-row maximum: broadcast.
    both = per.crossJoin(F.broadcast(top)).where(F.col("top") > 0)
    threshold = F.lit(Decimal(str(min_share)))
    kept = both.where(F.col("total") >= F.col("top") * threshold)
    return kept.select(
        "subcat",
        "total",
        (F.col("total").cast("double") / F.col("top").cast("double")).alias("share"),
        F.when(F.col("total") == F.col("top"), "TOP Sub Category")
        .otherwise("ATLEAST 1/10 of Top subcat")
        .alias("subcat_sale_desc"),
    )


def subcat_share_of_top_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subcat_share_of_top(tables.txn_lines(spark, tables_dir))


SUBCAT_SHARE_OF_TOP_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, subcat, total_auth_amount FROM txn_lines
  WHERE visit_date BETWEEN DATE '2018-03-31' - INTERVAL 90 DAY AND DATE '2018-03-31'),
s AS (SELECT subcat, sum(total_auth_amount) AS total FROM l GROUP BY subcat),
t AS (SELECT max(total) AS top FROM s)
SELECT subcat, total, CAST(total AS DOUBLE) / CAST(top AS DOUBLE) AS share,
       CASE WHEN total = top THEN 'TOP Sub Category' ELSE 'ATLEAST 1/10 of Top subcat' END AS subcat_sale_desc
FROM s, t WHERE top > 0 AND total >= top * 0.1
"""


def basket_affinity(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 90,
    min_rate: float = 0.1,
) -> DataFrame:
    """Per store: top subcategory by units and the subcategories in at least
    ``min_rate`` of the baskets (distinct date and visit) that contain it."""
    rows = _recent(txn, as_of, days).where(
        (F.col("channel") == "STORE") & F.col("store_nbr").isNotNull()
    )
    lines = distinct_lines(rows, ["store_nbr", "visit_date", "visit_nbr", "subcat", "qty"])
    per = lines.groupBy("store_nbr", "subcat").agg(F.sum("qty").alias("qty"))
    top = first_by(per, ["store_nbr"], [-F.col("qty"), F.col("subcat")], ["subcat"])
    top = top.withColumnRenamed("subcat", "top_subcat")
    contents = lines.select("store_nbr", "visit_date", "visit_nbr", "subcat").distinct()
    # One row per store: bounded by the store count.
    with_top = contents.join(
        F.broadcast(top),
        (contents["store_nbr"] == top["store_nbr"]) & (contents["subcat"] == top["top_subcat"]),
    ).select(contents["store_nbr"], "visit_date", "visit_nbr", "top_subcat")
    top_counts = with_top.groupBy("store_nbr", "top_subcat").agg(
        F.count(F.lit(1)).alias("baskets_with_top")
    )
    both = (
        contents.join(with_top, ["store_nbr", "visit_date", "visit_nbr"])
        .where(F.col("subcat") != F.col("top_subcat"))
        .groupBy("store_nbr", "top_subcat", "subcat")
        .agg(F.count(F.lit(1)).alias("baskets_with_both"))
    )
    out = both.join(top_counts, ["store_nbr", "top_subcat"]).withColumn(
        "rate", F.col("baskets_with_both") / F.col("baskets_with_top")
    )
    return out.where(F.col("rate") >= min_rate).select(
        "store_nbr", "top_subcat", "subcat", "baskets_with_top", "baskets_with_both", "rate"
    )


def basket_affinity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_affinity(tables.txn_lines(spark, tables_dir))


BASKET_AFFINITY_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, store_nbr, visit_date, visit_nbr, subcat, qty FROM txn_lines
  WHERE channel = 'STORE' AND store_nbr IS NOT NULL
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 90 DAY AND DATE '2018-03-31'),
p AS (SELECT store_nbr, subcat, sum(qty) AS q FROM l GROUP BY ALL),
t AS (SELECT store_nbr, subcat AS top_subcat FROM (
        SELECT *, row_number() OVER (PARTITION BY store_nbr ORDER BY q DESC, subcat) AS rn FROM p)
      WHERE rn = 1),
c AS (SELECT DISTINCT store_nbr, visit_date, visit_nbr, subcat FROM l),
wt AS (SELECT c.store_nbr, c.visit_date, c.visit_nbr, t.top_subcat FROM c JOIN t
       ON c.store_nbr = t.store_nbr AND c.subcat = t.top_subcat),
n AS (SELECT store_nbr, top_subcat, count(*) AS baskets_with_top FROM wt GROUP BY ALL),
b AS (SELECT c.store_nbr, wt.top_subcat, c.subcat, count(*) AS baskets_with_both
      FROM c JOIN wt USING (store_nbr, visit_date, visit_nbr)
      WHERE c.subcat <> wt.top_subcat GROUP BY ALL)
SELECT b.store_nbr, b.top_subcat, b.subcat, n.baskets_with_top, b.baskets_with_both,
       b.baskets_with_both / n.baskets_with_top AS rate
FROM b JOIN n USING (store_nbr, top_subcat)
WHERE b.baskets_with_both / n.baskets_with_top >= 0.1
"""


# ------------------------------------------------------------ departments


def cheapest_department(txn: DataFrame, channel: str = "DOTCOM") -> DataFrame:
    """Department(s) with the lowest amount per unit; a zero unit sum never wins."""
    lines = distinct_lines(txn.where(F.col("channel") == channel), ["dept", "qty", "total_auth_amount"])
    per = lines.groupBy("dept").agg(
        F.sum("total_auth_amount").alias("amount"), F.sum("qty").alias("units")
    )
    per = per.select(
        "dept",
        F.when(F.col("units") != 0, F.col("amount").cast("double") / F.col("units").cast("double")).alias(
            "avg_item_price"
        ),
    )
    # One row per department: the minimum over all of them is a window on a
    # handful of rows, and the lines are aggregated only once.
    lowest = F.min("avg_item_price").over(Window.partitionBy())
    return (
        per.withColumn("lowest", lowest)
        .where(F.col("avg_item_price") == F.col("lowest"))
        .select("dept", "avg_item_price")
    )


def cheapest_department_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_department(tables.txn_lines(spark, tables_dir))


CHEAPEST_DEPARTMENT_SQL = """
WITH l AS (SELECT DISTINCT line_id, dept, qty, total_auth_amount FROM txn_lines WHERE channel = 'DOTCOM'),
d AS (SELECT dept, CASE WHEN sum(qty) <> 0 THEN CAST(sum(total_auth_amount) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS avg_item_price
      FROM l GROUP BY dept)
SELECT dept, avg_item_price FROM d WHERE avg_item_price = (SELECT min(avg_item_price) FROM d)
"""


# ------------------------------------------------------------ penetration


def category_penetration(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Share of each channel's customers who bought from each category in ``fy``.

    A customer is the online account, else the store customer (``cust_id``);
    lines without either are left out.  ``buyers`` counts the channel's
    customers with a line in the category, ``active_customers`` those with any
    line in the channel, and ``penetration`` is their ratio.

    Both counts are distinct keys gathered by hash aggregation with map-side
    combining, so a heavy customer adds one key per category and task.  The
    per-channel totals are at most three rows.
    """
    start, end = cal.fiscal_year_bounds(fy)
    rows = txn.where(cal.in_range("visit_date", start, end)).select(
        "channel", "cat", cust_id().alias("cid")
    ).where(F.col("cid").isNotNull())
    buyers = rows.select("channel", "cat", "cid").distinct().groupBy("channel", "cat").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    active = rows.select("channel", "cid").distinct().groupBy("channel").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # One row per channel.
    return buyers.join(F.broadcast(active), "channel").select(
        F.lit(fy).alias("fiscal_year"),
        "channel",
        "cat",
        "buyers",
        "active_customers",
        (F.col("buyers") / F.col("active_customers")).alias("penetration"),
    )


def category_penetration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_penetration(tables.txn_lines(spark, tables_dir))


CATEGORY_PENETRATION_SQL = """
WITH r AS (
  SELECT channel, cat, coalesce(ugc_id, individual_id) AS cid FROM txn_lines
  WHERE visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'
    AND coalesce(ugc_id, individual_id) IS NOT NULL),
b AS (SELECT channel, cat, count(DISTINCT cid) AS buyers FROM r GROUP BY ALL),
a AS (SELECT channel, count(DISTINCT cid) AS active_customers FROM r GROUP BY ALL)
SELECT 2018 AS fiscal_year, channel, cat, buyers, active_customers,
       buyers / active_customers AS penetration
FROM b JOIN a USING (channel)
"""
