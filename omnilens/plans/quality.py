"""Data-quality reports over the raw tables.

* ``txn_quality_report``     - counts of the known defects of the raw lines.
* ``fiscal_calendar_check``  - the fiscal calendar of every transaction date,
  checked against the fiscal year and week stored on the lines.
* ``base_consistency_check`` - the maintained customer base against the first
  and last purchase dates seen in the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.sources import tables

CHECKS = (
    "repeated_rows",
    "late_rows",
    "null_customer",
    "null_order",
    "negative_qty",
    "zero_qty",
    "future_rows",
    "fiscal_mismatch",
    "untrimmed_text",
)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def fiscal_mismatch() -> Column:
    """True where the stored fiscal year or week disagrees with ``visit_date``."""
    return (F.col("fiscal_year_nbr") != cal.fiscal_year("visit_date")) | (
        F.col("wm_week_nbr") != cal.fiscal_week("visit_date")
    )


def txn_quality_report(txn: DataFrame, as_of: str | dt.date = "2018-03-31") -> DataFrame:
    """One row per check (all nine, 0 when clean) with the number of rows hit.

    Every check is evaluated on the raw rows as a 0/1 flag, so the one shuffle
    (by ``line_id``, to count each line once) carries a few small integers
    per row instead of the text columns; copies of a line are identical, so
    the maximum flag of a line is its flag.
    """
    as_of = cal.as_date(as_of)
    online = F.col("channel").isin("DOTCOM", "OG")
    untrimmed = F.col("cat").rlike(r"^\s|\s$") | F.col("subcat").rlike(r"^\s|\s$")
    flags = {
        "late_rows": F.datediff(utc_date(F.col("loaded_at")), F.col("visit_date")) > 1,
        "null_customer": (online & F.col("ugc_id").isNull())
        | ((F.col("channel") == "STORE") & F.col("individual_id").isNull()),
        "null_order": online & F.col("group_order_nbr").isNull(),
        "negative_qty": F.col("qty") < 0,
        "zero_qty": F.col("qty") == 0,
        "future_rows": F.col("visit_date") > F.lit(as_of),
        "fiscal_mismatch": fiscal_mismatch(),
        "untrimmed_text": untrimmed,
    }
    marked = txn.select(
        "line_id", *[F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in flags.items()]
    )
    lines = marked.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.max(n).alias(n) for n in flags]
    )
    counts = lines.agg(
        F.sum(F.col("_copies") - 1).alias("repeated_rows"), *[F.sum(n).alias(n) for n in flags]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
            for c in CHECKS
        ]
    )
    return counts.select(F.explode(pairs).alias("p")).select("p.check", "p.rows")


def txn_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txn_quality_report(tables.txn_lines(spark, tables_dir))


TXN_QUALITY_REPORT_SQL = """
WITH l AS (SELECT line_id, count(*) AS copies, any_value(t) AS t FROM txn_lines t GROUP BY line_id),
x AS (SELECT copies, t.* FROM l),
c AS (
  SELECT sum(copies - 1) AS repeated_rows,
         count(*) FILTER (WHERE date_diff('day', visit_date, CAST(timezone('UTC', loaded_at) AS DATE)) > 1) AS late_rows,
         count(*) FILTER (WHERE (channel IN ('DOTCOM', 'OG') AND ugc_id IS NULL)
                             OR (channel = 'STORE' AND individual_id IS NULL)) AS null_customer,
         count(*) FILTER (WHERE channel IN ('DOTCOM', 'OG') AND group_order_nbr IS NULL) AS null_order,
         count(*) FILTER (WHERE qty < 0) AS negative_qty,
         count(*) FILTER (WHERE qty = 0) AS zero_qty,
         count(*) FILTER (WHERE visit_date > DATE '2018-03-31') AS future_rows,
         count(*) FILTER (WHERE fiscal_year_nbr <> year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END
                             OR wm_week_nbr <> CAST(floor(date_diff('day',
                                  make_date(year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END - 1, 2, 1),
                                  visit_date) / 7) AS INTEGER) + 1) AS fiscal_mismatch,
         count(*) FILTER (WHERE regexp_matches(cat, '^\\s|\\s$') OR regexp_matches(subcat, '^\\s|\\s$')) AS untrimmed_text
  FROM x)
SELECT "check", CAST(rows AS BIGINT) AS rows FROM (
  UNPIVOT c ON repeated_rows, late_rows, null_customer, null_order, negative_qty, zero_qty,
              future_rows, fiscal_mismatch, untrimmed_text
  INTO NAME "check" VALUE rows)
"""


def fiscal_calendar_check(txn: DataFrame) -> DataFrame:
    """One row per distinct visit date with its fiscal calendar and a stored-value check."""
    d = F.col("visit_date")
    return txn.groupBy("visit_date").agg(
        F.bool_and(~fiscal_mismatch()).alias("matches_stored")
    ).select(
        "visit_date",
        cal.fiscal_year(d).alias("fiscal_year"),
        cal.fiscal_quarter(d).alias("fiscal_quarter"),
        cal.fiscal_month(d).alias("fiscal_month"),
        cal.fiscal_week(d).alias("fiscal_week"),
        "matches_stored",
    )


def fiscal_calendar_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fiscal_calendar_check(tables.txn_lines(spark, tables_dir))


FISCAL_CALENDAR_CHECK_SQL = """
WITH d AS (
  SELECT visit_date,
         CAST(year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS fy,
         bool_and(fiscal_year_nbr = year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END
                  AND wm_week_nbr = CAST(floor(date_diff('day',
                        make_date(year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END - 1, 2, 1),
                        visit_date) / 7) AS INTEGER) + 1) AS matches_stored
  FROM txn_lines GROUP BY visit_date)
SELECT visit_date, fy AS fiscal_year,
       CAST(floor(((month(visit_date) + 10) % 12) / 3) + 1 AS INTEGER) AS fiscal_quarter,
       CAST((month(visit_date) + 10) % 12 + 1 AS INTEGER) AS fiscal_month,
       CAST(floor(date_diff('day', make_date(fy - 1, 2, 1), visit_date) / 7) + 1 AS INTEGER) AS fiscal_week,
       matches_stored
FROM d
"""


def base_consistency_check(base: DataFrame, txn: DataFrame) -> DataFrame:
    """Channel base against line-derived first and last purchase dates, per (customer, channel)."""
    seen = (
        txn.where(F.col("channel").isin("DOTCOM", "OG") & F.col("ugc_id").isNotNull())
        .groupBy("ugc_id", "channel")
        .agg(
            F.min("visit_date").alias("first_line_date"),
            F.max("visit_date").alias("last_line_date"),
        )
        .withColumn("has_lines", F.lit(True))
    )
    kept = base.select("ugc_id", "channel", "fp_dt", "lp_dt").withColumn("in_base", F.lit(True))
    both = kept.join(seen, ["ugc_id", "channel"], "full")
    return both.select(
        "ugc_id",
        "channel",
        "fp_dt",
        "lp_dt",
        "first_line_date",
        "last_line_date",
        F.coalesce("in_base", F.lit(False)).alias("in_base"),
        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
    )


def base_consistency_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base_consistency_check(
        tables.channel_base(spark, tables_dir), tables.txn_lines(spark, tables_dir)
    )


BASE_CONSISTENCY_CHECK_SQL = """
WITH s AS (
  SELECT ugc_id, channel, min(visit_date) AS first_line_date, max(visit_date) AS last_line_date
  FROM txn_lines WHERE channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.ugc_id, s.ugc_id) AS ugc_id, coalesce(b.channel, s.channel) AS channel,
       b.fp_dt, b.lp_dt, s.first_line_date, s.last_line_date,
       b.ugc_id IS NOT NULL AS in_base, s.ugc_id IS NOT NULL AS has_lines
FROM channel_base b FULL OUTER JOIN s ON b.ugc_id = s.ugc_id AND b.channel = s.channel
"""
