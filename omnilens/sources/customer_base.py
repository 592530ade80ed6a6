"""The per-channel online customer base: first and last purchase date per
(customer, channel).

* ``build_customer_base``  - derive the base from the transaction lines.
* ``merge_customer_base``  - widen an existing base with newly loaded lines.
* ``upsert_customer_base`` - the merge written as the new current version of a
  versioned base table (see ``sources.versioned``), so the rewrite never reads
  and overwrites the same files; merging the same lines again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.session import run_folder
from omnilens.sources import tables, versioned

BASE_COLUMNS = ["ugc_id", "channel", "fp_dt", "lp_dt"]


def online_lines(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("channel").isin("DOTCOM", "OG") & F.col("ugc_id").isNotNull())


def build_customer_base(txn: DataFrame, as_of: str | dt.date | None = "2018-03-31") -> DataFrame:
    """First and last ``visit_date`` per (ugc_id, channel) up to ``as_of`` (None: no limit)."""
    rows = online_lines(txn)
    if as_of is not None:
        rows = rows.where(F.col("visit_date") <= F.lit(cal.as_date(as_of)))
    return rows.groupBy("ugc_id", "channel").agg(
        F.min("visit_date").alias("fp_dt"), F.max("visit_date").alias("lp_dt")
    )


def build_customer_base_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_customer_base(tables.txn_lines(spark, tables_dir))


BUILD_CUSTOMER_BASE_SQL = """
SELECT ugc_id, channel, min(visit_date) AS fp_dt, max(visit_date) AS lp_dt FROM txn_lines
WHERE channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL AND visit_date <= DATE '2018-03-31'
GROUP BY ALL
"""


def merge_customer_base(
    base: DataFrame, txn: DataFrame, loaded_until: dt.datetime | str | None = None
) -> DataFrame:
    """Base widened by the lines loaded up to ``loaded_until`` (all lines when None)."""
    rows = online_lines(txn)
    if loaded_until is not None:
        rows = rows.where(F.col("loaded_at") <= F.lit(loaded_until).cast("timestamp"))
    facts = rows.groupBy("ugc_id", "channel").agg(
        F.min("visit_date").alias("new_fp"), F.max("visit_date").alias("new_lp")
    )
    merged = base.select(*BASE_COLUMNS).join(facts, ["ugc_id", "channel"], "full")
    return merged.select(
        "ugc_id",
        "channel",
        F.coalesce(F.least("fp_dt", "new_fp"), "fp_dt", "new_fp").alias("fp_dt"),
        F.coalesce(F.greatest("lp_dt", "new_lp"), "lp_dt", "new_lp").alias("lp_dt"),
    )


def init_customer_base(base: DataFrame, root: str) -> int:
    """Start a versioned base table at ``root`` from an existing extract."""
    tables.check_schema(base, tables.CHANNEL_BASE, "channel_base")
    return versioned.publish(base.select(*BASE_COLUMNS), root)


def upsert_customer_base(
    spark: SparkSession,
    root: str,
    txn: DataFrame,
    loaded_until: dt.datetime | str | None = None,
) -> DataFrame:
    """Merge new lines into the current base at ``root`` and publish the result.

    Returns the new current version read back.
    """
    current = versioned.read_current(spark, root)
    versioned.publish(merge_customer_base(current, txn, loaded_until), root)
    return versioned.read_current(spark, root)


def upsert_customer_base_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "customer_base")
    init_customer_base(tables.channel_base(spark, tables_dir), root)
    return upsert_customer_base(spark, root, tables.txn_lines(spark, tables_dir))


UPSERT_CUSTOMER_BASE_SQL = """
WITH f AS (
  SELECT ugc_id, channel, min(visit_date) AS new_fp, max(visit_date) AS new_lp FROM txn_lines
  WHERE channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.ugc_id, f.ugc_id) AS ugc_id, coalesce(b.channel, f.channel) AS channel,
       coalesce(least(b.fp_dt, f.new_fp), b.fp_dt, f.new_fp) AS fp_dt,
       coalesce(greatest(b.lp_dt, f.new_lp), b.lp_dt, f.new_lp) AS lp_dt
FROM channel_base b FULL OUTER JOIN f ON b.ugc_id = f.ugc_id AND b.channel = f.channel
"""
