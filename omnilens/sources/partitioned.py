"""Partitioned copy of recent store lines, by fiscal week and merchandise level.

The copy is written with dynamic partition overwrite: re-running replaces the
(week, level) partitions it writes and leaves the others alone, so it can be
re-run for the same period without doubling rows.  Rows are gathered by
partition before they are written, and Spark splits large partitions over
several tasks and joins small ones, by their measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.session import run_folder
from omnilens.sources import tables

PARTITION_KEYS = ["wm_week_nbr", "mdse_l0"]


def recent_store_lines(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", months: int = 10
) -> DataFrame:
    """STORE lines after the day ``months`` calendar months before ``as_of``, up to it."""
    as_of = cal.as_date(as_of)
    start = cal.add_months(as_of, -months) + dt.timedelta(days=1)
    rows = txn.where((F.col("channel") == "STORE") & cal.in_range("visit_date", start, as_of))
    return rows.distinct()


def write_store_partitioned(
    spark: SparkSession,
    txn: DataFrame,
    target: str,
    as_of: str | dt.date = "2018-03-31",
    months: int = 10,
) -> DataFrame:
    """Write the copy to ``target``; return one row per written partition with its row count."""
    rows = recent_store_lines(txn, as_of, months)
    (
        rows.hint("rebalance", *[F.col(c) for c in PARTITION_KEYS])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_KEYS)
        .parquet(target)
    )
    written = rows.select(*PARTITION_KEYS).distinct()
    back = spark.read.parquet(target)
    # The written partitions: at most 53 weeks x the merchandise levels.
    return (
        back.join(F.broadcast(written), PARTITION_KEYS, "left_semi")
        .groupBy(*PARTITION_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def write_store_partitioned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_store_partitioned(
        spark, tables.txn_lines(spark, tables_dir), run_folder(spark, "store_partitioned")
    )


WRITE_STORE_PARTITIONED_SQL = """
SELECT wm_week_nbr, mdse_l0, count(DISTINCT line_id) AS rows FROM txn_lines
WHERE channel = 'STORE' AND visit_date BETWEEN DATE '2017-06-01' AND DATE '2018-03-31'
GROUP BY ALL
"""
