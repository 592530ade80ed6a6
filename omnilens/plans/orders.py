"""Order grain: item lines lifted to one row per online order or store visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions.keys import cust_id, order_key
from omnilens.operators import distinct_lines_within
from omnilens.sources import tables


def build_orders(txn: DataFrame) -> DataFrame:
    """One row per (channel, visit_date, order_key) with customer, store and totals.

    ``order_key`` is the order number, or the visit number where it is null;
    store visits reuse numbers on other days, hence the date in the key.  Lines
    are shuffled by the whole row to remove copies and summed before the shuffle
    by order, so the work stays balanced even if very many lines share an order
    number.
    """
    lines = distinct_lines_within(
        txn,
        ["channel", "visit_date", order_key().alias("order_key")],
        ["ugc_id", "individual_id", "store_nbr", "qty", "total_auth_amount"],
    )
    return lines.groupBy("channel", "visit_date", "order_key").agg(
        F.max(cust_id()).alias("cust_id"),
        F.max("store_nbr").alias("store_nbr"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("total_auth_amount").alias("amount"),
    )


def build_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_orders(tables.txn_lines(spark, tables_dir))


BUILD_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT line_id, channel, visit_date, coalesce(group_order_nbr, visit_nbr) AS order_key,
                  coalesce(ugc_id, individual_id) AS cust_id, store_nbr, qty, total_auth_amount FROM txn_lines)
SELECT channel, visit_date, order_key, max(cust_id) AS cust_id, max(store_nbr) AS store_nbr,
       count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units, sum(total_auth_amount) AS amount
FROM l GROUP BY ALL
"""
