"""Store reports: preferred store, store status, scorecard, reconciliation.

Jobs
----
* ``preferred_store``            - each store customer's most visited store in a
  period (ties by sales or by lowest store number), from the visit snapshot.
* ``preferred_store_share``      - share of assigned customers per store (one
  row per store, or one per customer as first written).
* ``store_status_report``        - NEW / EXISTING against last year's report,
  open-every-day flag, optionally days open and customers served.
* ``tag_preferred_store``        - every transaction line with its customer's
  preferred store over the last year.
* ``store_scorecard``            - one row per store for a fiscal year.
* ``snapshot_reconciliation``    - visits and sales per store and day in the
  transaction fact versus the visit snapshot.
* ``build_store_visits``         - the snapshot lifted to one row per visit.
* ``store_visit_frequency``      - distribution of days between a customer's
  consecutive visits to the same store.
* ``store_retention``            - last year's customers of each store who came
  back this year, and the store's new customers.

A visit is a distinct (``visit_date``, ``visit_nbr``): the same number on two
days is two visits.  Transaction lines without a store number cannot be
attributed to a store and are left out of every store-level result.  One flagship store holds a large share of visits, so
per-(customer, store) counts are hash aggregations keyed by the visit, and the
preferred store is chosen with ``first_by`` (a struct ``min``), never with a
window over the store's rows.  Store-level tables are bounded by the number
of stores and are broadcast where they meet customer- or line-level rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.operators import distinct_lines, distinct_scans, first_by
from omnilens.sources import tables
from omnilens.sources.store_report import LOAD_STORE_REPORT_SQL, report_stores

MONEY = "decimal(28,2)"
FY2018 = ("2017-02-01", "2018-01-31")


def _period_scans(scans: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return scans.where(cal.in_range("visit_date", start, end))


# ---------------------------------------------------------- preferred store


def store_visits_per_customer(
    scans: DataFrame, start: str | dt.date = FY2018[0], end: str | dt.date = FY2018[1]
) -> DataFrame:
    """(individual_id, store_nbr, num_visits, total_sales) over the period."""
    rows = _period_scans(scans, cal.as_date(start), cal.as_date(end)).where(
        F.col("vt_individual_customer_id").isNotNull()
    )
    rows = distinct_scans(
        rows, ["vt_individual_customer_id", "store_nbr", "visit_date", "visit_nbr", "retail_price"]
    )
    return rows.groupBy(
        F.col("vt_individual_customer_id").alias("individual_id"), "store_nbr"
    ).agg(
        F.count_distinct("visit_date", "visit_nbr").alias("num_visits"),
        F.coalesce(F.sum("retail_price"), F.lit(0).cast(MONEY)).alias("total_sales"),
    )


def preferred_store(
    scans: DataFrame,
    start: str | dt.date = FY2018[0],
    end: str | dt.date = FY2018[1],
    tie_break: str = "store",
) -> DataFrame:
    """Each customer's store with the most visits in the period.

    ``tie_break='store'``: ties go to the lowest store number; output
    ``individual_id, store_nbr, num_visits``.  ``tie_break='sales'``: ties go
    to the higher sales at the store, then the lowest store number; output
    adds ``total_sales``.
    """
    per = store_visits_per_customer(scans, start, end)
    if tie_break == "store":
        order = [-F.col("num_visits"), F.col("store_nbr")]
        payload = ["store_nbr", "num_visits"]
    elif tie_break == "sales":
        order = [-F.col("num_visits"), -F.col("total_sales"), F.col("store_nbr")]
        payload = ["store_nbr", "num_visits", "total_sales"]
    else:
        raise ValueError("tie_break must be 'store' or 'sales'")
    return first_by(per, ["individual_id"], order, payload)


def preferred_store_by_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferred_store(tables.visit_scans(spark, tables_dir))


def preferred_store_by_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferred_store(tables.visit_scans(spark, tables_dir), tie_break="sales")


_PER_CUSTOMER_CTE = """
WITH s AS (
  SELECT DISTINCT scan_id, vt_individual_customer_id AS individual_id, store_nbr, visit_date,
         visit_nbr, retail_price
  FROM visit_scans
  WHERE visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'
    AND vt_individual_customer_id IS NOT NULL),
p AS (
  SELECT individual_id, store_nbr, count(DISTINCT (visit_date, visit_nbr)) AS num_visits,
         CAST(coalesce(sum(retail_price), 0) AS DECIMAL(28,2)) AS total_sales
  FROM s GROUP BY ALL)
"""

PREFERRED_STORE_BY_VISITS_SQL = _PER_CUSTOMER_CTE + """
SELECT individual_id, store_nbr, num_visits FROM (
  SELECT *, row_number() OVER (PARTITION BY individual_id ORDER BY num_visits DESC, store_nbr) AS rn
  FROM p) WHERE rn = 1
"""

_BY_SALES = """
, b AS (
  SELECT individual_id, store_nbr, num_visits, total_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY individual_id
                                 ORDER BY num_visits DESC, total_sales DESC, store_nbr) AS rn
    FROM p) WHERE rn = 1)
"""

PREFERRED_STORE_BY_SALES_SQL = _PER_CUSTOMER_CTE + _BY_SALES + "SELECT * FROM b"


def preferred_store_share(
    scans: DataFrame,
    start: str | dt.date = FY2018[0],
    end: str | dt.date = FY2018[1],
    per_customer: bool = False,
) -> DataFrame:
    """Share of assigned customers preferring each store (ties by sales, then store).

    ``per_customer=True`` returns one row per customer with its store's share,
    the shape of the original report.
    """
    pref = preferred_store(scans, start, end, tie_break="sales")
    counts = pref.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("customers"))
    # One row per store: a store-catalogue-sized table.
    shares = counts.withColumn(
        "percentage", F.col("customers") / F.sum("customers").over(Window.partitionBy())
    )
    if not per_customer:
        return shares
    return pref.join(F.broadcast(shares.select("store_nbr", "percentage")), "store_nbr").select(
        "individual_id", "store_nbr", "percentage"
    )


def preferred_store_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferred_store_share(tables.visit_scans(spark, tables_dir))


def preferred_store_share_per_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preferred_store_share(tables.visit_scans(spark, tables_dir), per_customer=True)


PREFERRED_STORE_SHARE_SQL = _PER_CUSTOMER_CTE + _BY_SALES + """
SELECT store_nbr, count(*) AS customers, count(*) / sum(count(*)) OVER () AS percentage
FROM b GROUP BY store_nbr
"""

PREFERRED_STORE_SHARE_PER_CUSTOMER_SQL = _PER_CUSTOMER_CTE + _BY_SALES + """
SELECT individual_id, store_nbr,
       count(*) OVER (PARTITION BY store_nbr) / count(*) OVER () AS percentage
FROM b
"""


# ------------------------------------------------------------- store status


def store_status_report(
    scans: DataFrame,
    report_raw: DataFrame,
    start: str | dt.date = FY2018[0],
    end: str | dt.date = FY2018[1],
    households: bool = False,
) -> DataFrame:
    """Stores visited in the period: NEW / EXISTING against last year's report,
    and 1 if there was a visit on every day of the period.

    ``households=True`` adds ``days_open`` and ``total_households_impacted``
    (distinct known customers with a visit there in the period).
    """
    start, end = cal.as_date(start), cal.as_date(end)
    period_days = (end - start).days + 1
    rows = _period_scans(scans, start, end)
    days = rows.select("store_nbr", "visit_date").distinct().groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("days_open")
    )
    known = report_stores(report_raw).withColumn("in_report", F.lit(1))
    # The parsed report has one row per store: bounded by the store catalogue.
    out = days.join(F.broadcast(known), "store_nbr", "left").select(
        "store_nbr",
        F.when(F.col("in_report").isNotNull(), "EXISTING").otherwise("NEW").alias("store_status"),
        F.when(F.col("days_open") == period_days, 1).otherwise(0).alias("open_all_days"),
        "days_open",
    )
    if not households:
        return out.drop("days_open")
    served = (
        rows.where(F.col("vt_individual_customer_id").isNotNull())
        .select("store_nbr", "vt_individual_customer_id")
        .distinct()
        .groupBy("store_nbr")
        .agg(F.count(F.lit(1)).alias("total_households_impacted"))
    )
    return out.join(served, "store_nbr", "left").select(
        "store_nbr",
        "store_status",
        "open_all_days",
        "days_open",
        F.coalesce("total_households_impacted", F.lit(0)).alias("total_households_impacted"),
    )


def store_status_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_status_report(
        tables.visit_scans(spark, tables_dir), tables.store_report_raw(spark, tables_dir)
    )


def store_status_households_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_status_report(
        tables.visit_scans(spark, tables_dir),
        tables.store_report_raw(spark, tables_dir),
        households=True,
    )


_STATUS_CTE = """
WITH r AS ({report}),
v AS (SELECT * FROM visit_scans WHERE visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'),
s AS (
  SELECT store_nbr, count(DISTINCT visit_date) AS days_open,
         count(DISTINCT vt_individual_customer_id) AS total_households_impacted
  FROM v GROUP BY store_nbr)
"""

STORE_STATUS_REPORT_SQL = _STATUS_CTE.format(report=LOAD_STORE_REPORT_SQL) + """
SELECT s.store_nbr,
       CASE WHEN r.store_nbr IS NULL THEN 'NEW' ELSE 'EXISTING' END AS store_status,
       CASE WHEN days_open = 365 THEN 1 ELSE 0 END AS open_all_days
FROM s LEFT JOIN r ON s.store_nbr = r.store_nbr
"""

STORE_STATUS_HOUSEHOLDS_SQL = _STATUS_CTE.format(report=LOAD_STORE_REPORT_SQL) + """
SELECT s.store_nbr,
       CASE WHEN r.store_nbr IS NULL THEN 'NEW' ELSE 'EXISTING' END AS store_status,
       CASE WHEN days_open = 365 THEN 1 ELSE 0 END AS open_all_days,
       days_open, total_households_impacted
FROM s LEFT JOIN r ON s.store_nbr = r.store_nbr
"""


# ------------------------------------------------------ tag preferred store


def tag_preferred_store(
    txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 365
) -> DataFrame:
    """Every distinct line plus ``preferred_store`` of its ``individual_id``.

    The preference counts distinct STORE visits over the last ``days`` days,
    ties to the lowest store number.  Whole lines are shuffled once, by their
    id: copies are removed there, and the store found for each line id, a
    narrow table, is brought to them.  So neither a busy customer nor the many
    lines without a customer meet in one task.
    """
    start, end = cal.rolling_bounds(as_of, days)
    store_rows = txn.where(
        (F.col("channel") == "STORE")
        & F.col("individual_id").isNotNull()
        & F.col("store_nbr").isNotNull()
        & cal.in_range("visit_date", start, end)
    )
    per = (
        store_rows.select("individual_id", "store_nbr", "visit_date", "visit_nbr")
        .distinct()
        .groupBy("individual_id", "store_nbr")
        .agg(F.count(F.lit(1)).alias("num_visits"))
    )
    pref = first_by(
        per, ["individual_id"], [-F.col("num_visits"), F.col("store_nbr")], ["store_nbr"]
    ).withColumnRenamed("store_nbr", "preferred_store")
    cols = [f.name for f in tables.TXN_LINES.fields]
    key = ["line_id", "individual_id"]
    found = txn.select(*key).join(pref, "individual_id").groupBy(*key).agg(F.max("preferred_store").alias("preferred_store"))
    lines = txn.select(*cols).repartition(*key).distinct()
    return lines.join(found, key, "left").select(*cols, "preferred_store")


def tag_preferred_store_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_preferred_store(tables.txn_lines(spark, tables_dir))


TAG_PREFERRED_STORE_SQL = """
WITH v AS (
  SELECT DISTINCT individual_id, store_nbr, visit_date, visit_nbr FROM txn_lines
  WHERE channel = 'STORE' AND individual_id IS NOT NULL AND store_nbr IS NOT NULL
    AND visit_date BETWEEN DATE '2018-03-31' - INTERVAL 365 DAY AND DATE '2018-03-31'),
p AS (SELECT individual_id, store_nbr, count(*) AS n FROM v GROUP BY ALL),
b AS (SELECT individual_id, arg_min(store_nbr, (-n, store_nbr)) AS preferred_store FROM p GROUP BY ALL),
l AS (SELECT DISTINCT * FROM txn_lines)
SELECT l.*, b.preferred_store FROM l LEFT JOIN b USING (individual_id)
"""


# ---------------------------------------------------------------- scorecard


def store_scorecard(txn: DataFrame, report_raw: DataFrame, fy: int = 2018) -> DataFrame:
    """One row per store with STORE lines in fiscal year ``fy``."""
    rows = txn.where(
        (F.col("channel") == "STORE")
        & (F.col("fiscal_year_nbr") == fy)
        & F.col("store_nbr").isNotNull()
    )
    lines = distinct_lines(rows, ["store_nbr", "qty", "total_auth_amount"])
    sums = lines.groupBy("store_nbr").agg(
        F.sum("qty").cast("bigint").alias("units"), F.sum("total_auth_amount").alias("sales")
    )
    visits_rows = rows.select("store_nbr", "visit_date", "visit_nbr").distinct()
    visits = visits_rows.groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visit_date").alias("days_open")
    )
    customers = (
        rows.where(F.col("individual_id").isNotNull())
        .select("store_nbr", "individual_id")
        .distinct()
        .groupBy("store_nbr")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    per = (
        rows.where(F.col("individual_id").isNotNull())
        .select("individual_id", "store_nbr", "visit_date", "visit_nbr")
        .distinct()
        .groupBy("individual_id", "store_nbr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    preferring = (
        first_by(per, ["individual_id"], [-F.col("n"), F.col("store_nbr")], ["store_nbr"])
        .groupBy("store_nbr")
        .agg(F.count(F.lit(1)).alias("preferring_customers"))
    )
    known = report_stores(report_raw).withColumn("in_report", F.lit(1))
    out = (
        visits.join(sums, "store_nbr", "left")
        .join(customers, "store_nbr", "left")
        .join(preferring, "store_nbr", "left")
        .join(F.broadcast(known), "store_nbr", "left")
    )
    return out.select(
        "store_nbr",
        "visits",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        "units",
        "sales",
        "days_open",
        F.when(F.col("in_report").isNotNull(), "EXISTING").otherwise("NEW").alias("store_status"),
        F.coalesce("preferring_customers", F.lit(0)).alias("preferring_customers"),
    )


def store_scorecard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_scorecard(
        tables.txn_lines(spark, tables_dir), tables.store_report_raw(spark, tables_dir)
    )


STORE_SCORECARD_SQL = """
WITH r AS ({report}),
t AS (SELECT * FROM txn_lines WHERE channel = 'STORE' AND fiscal_year_nbr = 2018 AND store_nbr IS NOT NULL),
l AS (SELECT DISTINCT line_id, store_nbr, qty, total_auth_amount FROM t),
s AS (SELECT store_nbr, CAST(sum(qty) AS BIGINT) AS units, sum(total_auth_amount) AS sales FROM l GROUP BY ALL),
v AS (SELECT store_nbr, count(DISTINCT (visit_date, visit_nbr)) AS visits,
             count(DISTINCT individual_id) AS customers, count(DISTINCT visit_date) AS days_open
      FROM t GROUP BY ALL),
pv AS (SELECT individual_id, store_nbr, count(DISTINCT (visit_date, visit_nbr)) AS n
       FROM t WHERE individual_id IS NOT NULL GROUP BY ALL),
pb AS (SELECT individual_id, arg_min(store_nbr, (-n, store_nbr)) AS store_nbr FROM pv GROUP BY ALL),
pc AS (SELECT store_nbr, count(*) AS preferring_customers FROM pb GROUP BY ALL)
SELECT v.store_nbr, v.visits, v.customers, s.units, s.sales, v.days_open,
       CASE WHEN r.store_nbr IS NULL THEN 'NEW' ELSE 'EXISTING' END AS store_status,
       coalesce(pc.preferring_customers, 0) AS preferring_customers
FROM v JOIN s USING (store_nbr) LEFT JOIN pc USING (store_nbr)
LEFT JOIN r ON v.store_nbr = r.store_nbr
""".replace("{report}", LOAD_STORE_REPORT_SQL)


# ------------------------------------------------------------ reconciliation


def snapshot_reconciliation(
    txn: DataFrame,
    scans: DataFrame,
    start: str | dt.date = "2016-07-01",
    end: str | dt.date = "2018-07-31",
) -> DataFrame:
    """Visits and sales per (store, day) in the fact and in the snapshot, side by side.

    Lines without a store number form a group of their own.
    """
    start, end = cal.as_date(start), cal.as_date(end)
    t_rows = txn.where((F.col("channel") == "STORE") & cal.in_range("visit_date", start, end))
    t_lines = distinct_lines(t_rows, ["store_nbr", "visit_date", "visit_nbr", "total_auth_amount"])
    fact = t_lines.groupBy("store_nbr", "visit_date").agg(
        F.count_distinct("visit_nbr").alias("txn_visits"),
        F.sum("total_auth_amount").alias("txn_sales"),
    )
    s_rows = distinct_scans(
        _period_scans(scans, start, end), ["store_nbr", "visit_date", "visit_nbr", "retail_price"]
    )
    snap = s_rows.groupBy("store_nbr", "visit_date").agg(
        F.count_distinct("visit_nbr").alias("snapshot_visits"),
        F.sum("retail_price").alias("snapshot_sales"),
    )
    # Stacked and summed rather than joined, so rows without a store number meet as well.
    sides = fact.unionByName(snap, allowMissingColumns=True).groupBy("store_nbr", "visit_date")
    return sides.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("txn_visits", "snapshot_visits")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("txn_sales", "snapshot_sales")],
    )


def snapshot_reconciliation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_reconciliation(
        tables.txn_lines(spark, tables_dir), tables.visit_scans(spark, tables_dir)
    )


SNAPSHOT_RECONCILIATION_SQL = """
WITH t AS (
  SELECT DISTINCT line_id, store_nbr, visit_date, visit_nbr, total_auth_amount FROM txn_lines
  WHERE channel = 'STORE' AND visit_date BETWEEN DATE '2016-07-01' AND DATE '2018-07-31'),
f AS (SELECT store_nbr, visit_date, count(DISTINCT visit_nbr) AS tv, sum(total_auth_amount) AS ts
      FROM t GROUP BY ALL),
s AS (
  SELECT DISTINCT scan_id, store_nbr, visit_date, visit_nbr, retail_price FROM visit_scans
  WHERE visit_date BETWEEN DATE '2016-07-01' AND DATE '2018-07-31'),
g AS (SELECT store_nbr, visit_date, count(DISTINCT visit_nbr) AS sv, sum(retail_price) AS ss
      FROM s GROUP BY ALL)
SELECT coalesce(f.store_nbr, g.store_nbr) AS store_nbr, coalesce(f.visit_date, g.visit_date) AS visit_date,
       coalesce(tv, 0) AS txn_visits, coalesce(sv, 0) AS snapshot_visits,
       CAST(coalesce(ts, 0) AS DECIMAL(28,2)) AS txn_sales, CAST(coalesce(ss, 0) AS DECIMAL(28,2)) AS snapshot_sales
FROM f FULL OUTER JOIN g ON f.store_nbr IS NOT DISTINCT FROM g.store_nbr AND f.visit_date = g.visit_date
"""


# ------------------------------------------------------------- store visits


def build_store_visits(scans: DataFrame) -> DataFrame:
    """One row per visit (date, number) with store, customer, items and sales."""
    rows = distinct_scans(scans)
    return rows.groupBy("visit_date", "visit_nbr").agg(
        F.max("store_nbr").alias("store_nbr"),
        F.max("vt_individual_customer_id").alias("vt_individual_customer_id"),
        F.count(F.lit(1)).alias("items"),
        F.sum("retail_price").alias("sales"),
    )


def build_store_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_store_visits(tables.visit_scans(spark, tables_dir))


BUILD_STORE_VISITS_SQL = """
WITH s AS (SELECT DISTINCT * FROM visit_scans)
SELECT visit_date, visit_nbr, max(store_nbr) AS store_nbr,
       max(vt_individual_customer_id) AS vt_individual_customer_id,
       count(*) AS items, sum(retail_price) AS sales
FROM s GROUP BY ALL
"""


# --------------------------------------------------------- visit frequency


def store_visit_frequency(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """How many days pass between a customer's consecutive visits to a store.

    Within ``fy``, each (store customer, store) pair's visit days are put in
    order and every pair of consecutive days gives one gap.  The result is the
    distribution of gaps over all pairs: ``days_between``, the number of
    ``gaps`` of that length, their ``share`` and the ``cumulative_share`` up to
    that length.  Several visits on one day are one visit day; lines without a
    customer or store are left out.

    One shuffle: the pair's distinct visit days are gathered by a hash
    aggregation with map-side combining (``collect_set``), which holds at most
    the 366 days of a fiscal year however often the customer shops, then
    ordered and differenced as an array.  The gap histogram has at most 365
    rows, so its running share is computed over one small partition.
    """
    start, end = cal.fiscal_year_bounds(fy)
    rows = txn.where(
        (F.col("channel") == "STORE")
        & cal.in_range("visit_date", start, end)
        & F.col("individual_id").isNotNull()
        & F.col("store_nbr").isNotNull()
    )
    per_pair = rows.groupBy("individual_id", "store_nbr").agg(
        F.array_sort(F.collect_set("visit_date")).alias("days")
    )
    steps = F.transform(
        F.sequence(F.lit(2), F.size("days")),
        lambda i: F.datediff(F.element_at("days", i), F.element_at("days", i - 1)),
    )
    gaps = per_pair.where(F.size("days") >= 2).select(F.explode(steps).alias("days_between"))
    hist = gaps.groupBy("days_between").agg(F.count(F.lit(1)).alias("gaps"))
    total = Window.partitionBy()
    running = Window.orderBy("days_between").rowsBetween(Window.unboundedPreceding, 0)
    return hist.select(
        "days_between",
        "gaps",
        (F.col("gaps") / F.sum("gaps").over(total)).alias("share"),
        (F.sum("gaps").over(running) / F.sum("gaps").over(total)).alias("cumulative_share"),
    )


def store_visit_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_visit_frequency(tables.txn_lines(spark, tables_dir))


STORE_VISIT_FREQUENCY_SQL = """
WITH d AS (
  SELECT DISTINCT individual_id, store_nbr, visit_date FROM txn_lines
  WHERE channel = 'STORE' AND visit_date BETWEEN DATE '2017-02-01' AND DATE '2018-01-31'
    AND individual_id IS NOT NULL AND store_nbr IS NOT NULL),
g AS (
  SELECT date_diff('day', lag(visit_date) OVER (PARTITION BY individual_id, store_nbr ORDER BY visit_date),
                   visit_date) AS days_between
  FROM d),
h AS (SELECT days_between, count(*) AS gaps FROM g WHERE days_between IS NOT NULL GROUP BY days_between)
SELECT days_between, gaps, gaps / sum(gaps) OVER () AS share,
       sum(gaps) OVER (ORDER BY days_between ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(gaps) OVER () AS cumulative_share
FROM h
"""


# ------------------------------------------------------------- retention


def store_retention(txn: DataFrame, fy: int = 2018) -> DataFrame:
    """Per store, last fiscal year's customers who came back in ``fy``.

    ``last_year_customers`` visited the store in ``fy - 1``;
    ``retained_customers`` of them visited it again in ``fy``;
    ``new_customers`` visited in ``fy`` but not in ``fy - 1``.
    ``retention_rate`` is retained over last year's customers (null for a
    store without customers last year).  Lines without a store or customer
    are left out.

    Flags are gathered per (store, customer), which spreads the flagship
    store's visits over its many customers; the per-store sums then combine
    on the map side.
    """
    prev_start, prev_end = cal.fiscal_year_bounds(fy - 1)
    start, end = cal.fiscal_year_bounds(fy)
    rows = txn.where(
        (F.col("channel") == "STORE")
        & F.col("store_nbr").isNotNull()
        & F.col("individual_id").isNotNull()
        & cal.in_range("visit_date", prev_start, end)
    )
    per = rows.groupBy("store_nbr", "individual_id").agg(
        F.max((F.col("visit_date") <= F.lit(prev_end)).cast("int")).alias("prev"),
        F.max((F.col("visit_date") >= F.lit(start)).cast("int")).alias("cur"),
    )
    out = per.groupBy("store_nbr").agg(
        F.sum("prev").cast("bigint").alias("last_year_customers"),
        F.sum(F.col("prev") * F.col("cur")).cast("bigint").alias("retained_customers"),
        F.sum(F.col("cur") * (1 - F.col("prev"))).cast("bigint").alias("new_customers"),
    )
    return out.select(
        F.lit(fy).alias("fiscal_year"),
        "store_nbr",
        "last_year_customers",
        "retained_customers",
        "new_customers",
        F.when(
            F.col("last_year_customers") > 0,
            F.col("retained_customers") / F.col("last_year_customers"),
        ).alias("retention_rate"),
    )


def store_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_retention(tables.txn_lines(spark, tables_dir))


STORE_RETENTION_SQL = """
WITH p AS (
  SELECT store_nbr, individual_id,
         max(CASE WHEN visit_date <= DATE '2017-01-31' THEN 1 ELSE 0 END) AS prev,
         max(CASE WHEN visit_date >= DATE '2017-02-01' THEN 1 ELSE 0 END) AS cur
  FROM txn_lines
  WHERE channel = 'STORE' AND store_nbr IS NOT NULL AND individual_id IS NOT NULL
    AND visit_date BETWEEN DATE '2016-02-01' AND DATE '2018-01-31'
  GROUP BY ALL)
SELECT 2018 AS fiscal_year, store_nbr, sum(prev) AS last_year_customers,
       sum(prev * cur) AS retained_customers, sum(cur * (1 - prev)) AS new_customers,
       sum(prev * cur) / nullif(sum(prev), 0) AS retention_rate
FROM p GROUP BY store_nbr
"""
