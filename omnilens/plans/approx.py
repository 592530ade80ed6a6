"""Approximate measures for very large customer and order counts.

Exact distinct counts and exact quantiles need every distinct value of a
group shuffled to one place.  These jobs use Spark's mergeable sketches
instead: HyperLogLog++ (``approx_count_distinct``) for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.  Both
aggregate partially on the map side, so shuffles carry one small sketch per
group and task, whatever the data volume.

* ``approx_distinct_customers`` - distinct customers per channel and fiscal month.
* ``approx_order_count``        - distinct orders per channel and fiscal year.
* ``approx_median_basket_size`` - median units per order per channel and year.
* ``approx_spend_deciles``      - decile boundaries of customer spend per channel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import cust_id, order_key
from omnilens.operators import distinct_lines, distinct_lines_within
from omnilens.sources import tables

# Relative standard deviation of the distinct-count sketch; 1 % keeps
# estimates well inside a 5 % tolerance.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(txn: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per (channel, fiscal year, fiscal month)."""
    rows = txn.where(cust_id().isNotNull())
    return rows.groupBy(
        "channel", "fiscal_year_nbr", cal.fiscal_month("visit_date").alias("fiscal_month")
    ).agg(F.approx_count_distinct(cust_id(), rsd).cast("double").alias("approx_customers"))


def approx_order_count(txn: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders (date, order key) per channel and fiscal year."""
    order = F.xxhash64(F.col("visit_date"), order_key())
    return txn.groupBy("channel", "fiscal_year_nbr").agg(
        F.approx_count_distinct(order, rsd).cast("double").alias("approx_orders")
    )


def approx_median_basket_size(txn: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median units per order for each channel and fiscal year."""
    lines = distinct_lines_within(
        txn, ["channel", "fiscal_year_nbr", "visit_date", order_key().alias("ok")], ["qty"]
    )
    orders = lines.groupBy("channel", "fiscal_year_nbr", "visit_date", "ok").agg(
        F.sum("qty").alias("units")
    )
    return orders.groupBy("channel", "fiscal_year_nbr").agg(
        F.percentile_approx("units", 0.5, accuracy).cast("double").alias("median_units")
    )


def approx_spend_deciles(
    txn: DataFrame,
    as_of: str | dt.date = "2018-03-31",
    days: int = 180,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Nine approximate decile boundaries (k = 1..9) of customer spend per channel.

    Each boundary is an actual customer spend whose rank is within
    ``n / accuracy`` of ``k * n / 10``.
    """
    start, end = cal.rolling_bounds(as_of, days)
    rows = txn.where(cal.in_range("visit_date", start, end) & cust_id().isNotNull())
    lines = distinct_lines(rows, ["channel", "ugc_id", "individual_id", "total_auth_amount"])
    spend = lines.groupBy("channel", cust_id().alias("cust_id")).agg(
        F.sum("total_auth_amount").alias("spend")
    )
    qs = [k / 10 for k in range(1, 10)]
    bounds = spend.groupBy("channel").agg(
        F.percentile_approx("spend", qs, accuracy).alias("b")
    )
    return bounds.select(
        "channel", F.posexplode("b").alias("i", "boundary")
    ).select(
        "channel",
        (F.col("i") + 1).cast("int").alias("k"),
        F.col("boundary").cast("double").alias("boundary"),
    )


def approx_distinct_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers(tables.txn_lines(spark, tables_dir))


def approx_order_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_order_count(tables.txn_lines(spark, tables_dir))


def approx_median_basket_size_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_basket_size(tables.txn_lines(spark, tables_dir))


def approx_spend_deciles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_spend_deciles(tables.txn_lines(spark, tables_dir))
