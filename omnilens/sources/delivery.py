"""Keep the stored lines and orders up to date, one delivery at a time.

Both tables are partitioned by the month of the visit.  A delivery holds recent
visits and a few late ones, so it reads and rewrites only the months it
touches: new lines are added to them, and their orders are built again from the
lines and replace those before.  Whatever step a run stops at, running the same
delivery again completes it and changes nothing that was complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from omnilens.functions import calendar as cal
from omnilens.functions.keys import order_key
from omnilens.plans.orders import build_orders
from omnilens.session import read_if_written, run_folder
from omnilens.sources import tables
from omnilens.sources.ingest import split_txn_lines, txn_rejection_reason

ORDER = ["channel", "visit_date", "order_key"]


def _of_months(table: DataFrame, months: list[dt.date]) -> DataFrame:
    """Rows of these partitions; the literals let Spark skip the other folders."""
    return table.where(F.col("visit_month").isin(months))


def _replace_months(rows: DataFrame, path: str) -> None:
    """Write ``rows`` over the months they belong to; all other months stay."""
    months = rows.withColumn("visit_month", cal.month_start("visit_date")).hint("rebalance", F.col("visit_month"))
    writer = months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("visit_month").parquet(path)


def apply_delivery(spark: SparkSession, delivery: DataFrame, root: str) -> DataFrame:
    """Add ``delivery`` (raw transaction lines) to the tables under ``root``.

    ``lines`` gains the accepted lines that it does not hold yet, ``quarantine``
    the others with their reasons, and ``orders`` is brought up to date.
    Returns one row per order with a line in the delivery: ``change`` (``NEW``
    or ``CHANGED``) and its lines, units and amount before and after.  An empty
    delivery changes nothing and returns no row.
    """
    clean, rejected = split_txn_lines(delivery)
    held = read_if_written(spark, f"{root}/quarantine")
    if held is not None:
        rejected = rejected.exceptAll(held.select(*rejected.columns))
    rejected.write.mode("append").parquet(f"{root}/quarantine")

    # At most one value per month of history.
    accepted = delivery.where(txn_rejection_reason().isNull())
    months = [r[0] for r in accepted.select(cal.month_start("visit_date")).distinct().collect()]
    stored = read_if_written(spark, f"{root}/lines")
    new = clean
    if stored is not None:
        new = clean.join(_of_months(stored, months).select("line_id"), "line_id", "left_anti")
    new = new.withColumn("visit_month", cal.month_start("visit_date")).hint("rebalance", F.col("visit_month"))
    new.write.mode("append").partitionBy("visit_month").parquet(f"{root}/lines")

    lines = spark.read.schema(StructType([*tables.TXN_LINES.fields, StructField("visit_month", DateType())])).parquet(f"{root}/lines")
    _replace_months(build_orders(_of_months(lines, months)), f"{root}/orders")

    delivered = clean.groupBy("channel", "visit_date", order_key().alias("order_key")).agg(
        F.count(F.lit(1)).alias("lines_new"),
        F.sum("qty").cast("bigint").alias("units_new"),
        F.sum("total_auth_amount").alias("amount_new"),
    )
    orders = spark.read.schema("channel string, visit_date date, order_key long, lines long, units long, amount decimal(28,2), visit_month date")
    after = _of_months(orders.parquet(f"{root}/orders"), months)
    both = after.join(delivered, ORDER)
    return both.select(
        *ORDER,
        F.when(F.col("lines") > F.col("lines_new"), "CHANGED").otherwise("NEW").alias("change"),
        (F.col("lines") - F.col("lines_new")).alias("lines_before"),
        F.col("lines").alias("lines_after"),
        (F.col("units") - F.col("units_new")).alias("units_before"),
        F.col("units").alias("units_after"),
        (F.col("amount") - F.col("amount_new")).cast("decimal(28,2)").alias("amount_before"),
        F.col("amount").alias("amount_after"),
    )


def apply_delivery_query(
    spark: SparkSession, tables_dir: str, since: str | dt.date = "2018-03-01", until: str | dt.date = "2018-04-01"
) -> DataFrame:
    """Store all lines loaded before ``since`` (UTC), then apply those loaded before ``until``."""
    txn, root = tables.txn_lines(spark, tables_dir), run_folder(spark, "delivery")
    first, end = (F.lit(dt.datetime.combine(cal.as_date(d), dt.time(), dt.timezone.utc)) for d in (since, until))
    apply_delivery(spark, txn.where(F.col("loaded_at") < first), root)
    return apply_delivery(spark, txn.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < end)), root)


APPLY_DELIVERY_SQL = """
WITH accepted AS (
  SELECT DISTINCT * FROM txn_lines
  WHERE loaded_at < TIMESTAMP '2018-04-01' AND line_id IS NOT NULL AND visit_date IS NOT NULL
    AND channel IN ('DOTCOM', 'OG', 'STORE') AND visit_nbr IS NOT NULL AND qty IS NOT NULL
    AND total_auth_amount IS NOT NULL AND retail_price IS NOT NULL
    AND fiscal_year_nbr = year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END
    AND wm_week_nbr = CAST(floor(date_diff('day',
          make_date(year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END - 1, 2, 1),
          visit_date) / 7) AS INTEGER) + 1),
o AS (
  SELECT channel, visit_date, coalesce(group_order_nbr, visit_nbr) AS order_key,
         count(*) FILTER (WHERE loaded_at < TIMESTAMP '2018-03-01') AS lines_before, count(*) AS lines_after,
         CAST(coalesce(sum(qty) FILTER (WHERE loaded_at < TIMESTAMP '2018-03-01'), 0) AS BIGINT) AS units_before,
         CAST(sum(qty) AS BIGINT) AS units_after,
         CAST(coalesce(sum(total_auth_amount) FILTER (WHERE loaded_at < TIMESTAMP '2018-03-01'), 0) AS DECIMAL(28,2)) AS amount_before,
         CAST(sum(total_auth_amount) AS DECIMAL(28,2)) AS amount_after
  FROM accepted GROUP BY ALL)
SELECT channel, visit_date, order_key, CASE WHEN lines_before > 0 THEN 'CHANGED' ELSE 'NEW' END AS change,
       lines_before, lines_after, units_before, units_after, amount_before, amount_after
FROM o WHERE lines_after > lines_before
"""
