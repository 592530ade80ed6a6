"""How long customers last, how many there are in any period, and samples of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import ONLINE_CHANNELS
from omnilens.operators import customer_sample, distinct_lines
from omnilens.session import run_folder
from omnilens.sources import tables

# Entries of a sketch: 2 to this power, for a standard error of 0.8 %, in 128 KB at most.
SKETCH_SIZE = 14


# --------------------------------------------------------------- survival


def churn_survival(txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365) -> DataFrame:
    """Kaplan-Meier curve of DOTCOM customers by days since their first order.

    A customer churns on the first day that ends ``days`` without an order;
    those still active count as at risk for as long as they are known.  All
    windows run over distinct days, at most one row per calendar day.
    """
    day = cal.as_date(as_of)
    rows = txn.where((F.col("channel") == "DOTCOM") & F.col("ugc_id").isNotNull() & (F.col("visit_date") <= F.lit(day)))
    visits = rows.select("ugc_id", "visit_date").distinct()
    following = F.lead("visit_date").over(Window.partitionBy("ugc_id").orderBy("visit_date"))
    ends = F.date_add("visit_date", days)
    quiet = visits.select("ugc_id", "visit_date", F.when(F.coalesce(following, F.lit(day)) >= ends, ends).alias("churn_day"))
    customers = quiet.groupBy("ugc_id").agg(F.min("visit_date").alias("first"), F.min("churn_day").alias("churn_day"))
    observed = F.datediff(F.coalesce("churn_day", F.lit(day)), F.col("first"))
    by_day = customers.groupBy(observed.alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("seen"), F.count("churn_day").alias("churned")
    )
    later = Window.orderBy(F.desc("days_since_first"))
    known = by_day.withColumn("at_risk", F.sum("seen").over(later)).where("churned > 0")
    so_far = Window.orderBy("days_since_first")
    left = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return known.select("days_since_first", "at_risk", "churned", left.alias("survival"))


def churn_survival_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_survival(tables.txn_lines(spark, tables_dir))


CHURN_SURVIVAL_SQL = """
WITH v AS (SELECT DISTINCT ugc_id, visit_date FROM txn_lines
           WHERE channel = 'DOTCOM' AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31'),
q AS (SELECT a.ugc_id, min(a.visit_date) + 365 AS churn_day FROM v a
      WHERE a.visit_date + 365 <= DATE '2018-03-31' AND NOT EXISTS (
        SELECT 1 FROM v b WHERE b.ugc_id = a.ugc_id AND b.visit_date > a.visit_date AND b.visit_date < a.visit_date + 365)
      GROUP BY a.ugc_id),
c AS (SELECT v.ugc_id, date_diff('day', min(visit_date), coalesce(any_value(CAST(churn_day AS DATE)), DATE '2018-03-31')) AS observed,
             any_value(churn_day) IS NOT NULL AS gone
      FROM v LEFT JOIN q USING (ugc_id) GROUP BY v.ugc_id),
d AS (SELECT observed, count(*) FILTER (WHERE gone) AS churned FROM c GROUP BY ALL HAVING count(*) FILTER (WHERE gone) > 0),
r AS (SELECT observed, churned, (SELECT count(*) FROM c WHERE c.observed >= d.observed) AS at_risk FROM d)
SELECT CAST(observed AS INTEGER) AS days_since_first, at_risk, churned,
       product(1 - churned / at_risk) OVER (ORDER BY observed) AS survival FROM r
"""


# ------------------------------------------------------- customers of a period


def daily_customer_sketches(txn: DataFrame) -> DataFrame:
    """A theta sketch of the distinct customers per channel and day."""
    customer = F.when(F.col("channel").isin(*ONLINE_CHANNELS), F.col("ugc_id")).otherwise(F.col("individual_id"))
    rows = txn.select("channel", "visit_date", customer.alias("customer")).where("customer is not null")
    return rows.groupBy("channel", "visit_date").agg(F.theta_sketch_agg("customer", SKETCH_SIZE).alias("customers"))


def customers_any_period(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct customers of each period (first and last day) from daily sketches alone.

    ``both_customers`` bought in both online channels, on any days of the period.
    """
    asked = sketches.sparkSession.createDataFrame(periods, "period_start date, period_end date")
    inside = F.col("visit_date").between(F.col("period_start"), F.col("period_end"))
    merged = asked.join(sketches, inside, "left").groupBy("period_start", "period_end", "channel").agg(
        F.theta_union_agg("customers", SKETCH_SIZE).alias("customers")
    )
    sides = [F.max(F.when(F.col("channel") == c, F.col("customers"))).alias(c) for c in ("DOTCOM", "OG", "STORE")]
    wide = merged.groupBy("period_start", "period_end").agg(*sides)

    def estimate(sketch: F.Column) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))

    return wide.select(
        "period_start",
        "period_end",
        estimate(F.col("DOTCOM")).alias("dotcom_customers"),
        estimate(F.col("OG")).alias("og_customers"),
        estimate(F.theta_intersection("DOTCOM", "OG")).alias("both_customers"),
        estimate(F.col("STORE")).alias("store_customers"),
    )


def rolling_years(first: dt.date, months: int) -> list[tuple[dt.date, dt.date]]:
    """The twelve calendar months up to the end of each of ``months`` months from ``first`` on."""
    ends = [cal.add_months(first, i + 1) for i in range(months)]
    return [(cal.add_months(e, -12), e - dt.timedelta(days=1)) for e in ends]


def customers_any_period_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily sketches, then answer the years up to each month from January 2016 to July 2018."""
    path = run_folder(spark, "customer_sketches")
    daily_customer_sketches(tables.txn_lines(spark, tables_dir)).write.parquet(path)
    return customers_any_period(spark.read.parquet(path), rolling_years(dt.date(2016, 1, 1), 31))


# ------------------------------------------------------------------ sample


def customer_sample_query(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Write all lines of a random share of the online customers as a table and return it."""
    path = run_folder(spark, "customer_sample")
    columns = [f.name for f in tables.TXN_LINES.fields]
    distinct_lines(customer_sample(tables.txn_lines(spark, tables_dir), fraction, seed=seed), columns).write.parquet(path)
    return spark.read.parquet(path).select(*columns)
