"""Batch ingest of the raw tables into clean tables.

``ingest_txn_lines`` and ``ingest_visit_scans`` validate the declared schema,
send rows that break a rule to a quarantine table with the reasons, drop
repeated deliveries of an id and write the clean table.  Transaction lines come
in many loads, each added to what is stored; the visit snapshot comes whole and
replaces the one before.  Re-running after a stop cannot duplicate an id.

The rules are column expressions (``rejection_reasons``) shared with the
streaming ingest, so batch and stream accept exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.session import read_if_written, run_folder
from omnilens.sources import tables

TXN_REQUIRED = (
    "line_id", "visit_date", "channel", "visit_nbr", "qty", "total_auth_amount", "retail_price",
)
SCAN_REQUIRED = ("scan_id", "store_nbr", "visit_date", "visit_nbr")
CHANNELS = ("DOTCOM", "OG", "STORE")


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """All failed rule names joined by '; ', or null when the row passes."""
    return F.nullif(F.concat_ws("; ", *[F.when(bad, F.lit(name)) for bad, name in checks]), F.lit(""))


def txn_rejection_reason() -> Column:
    """Why a raw transaction line is rejected (null when it is accepted)."""
    checks = [(F.col(c).isNull(), f"{c} is null") for c in TXN_REQUIRED]
    checks.append((~F.col("channel").isin(*CHANNELS), "unknown channel"))
    checks.append(
        (
            F.col("fiscal_year_nbr").isNull()
            | (F.col("fiscal_year_nbr") != cal.fiscal_year("visit_date")),
            "fiscal_year_nbr disagrees with visit_date",
        )
    )
    checks.append(
        (
            F.col("wm_week_nbr").isNull() | (F.col("wm_week_nbr") != cal.fiscal_week("visit_date")),
            "wm_week_nbr disagrees with visit_date",
        )
    )
    return _reasons(checks)


def scan_rejection_reason() -> Column:
    """Why a raw scan row is rejected (null when it is accepted)."""
    return _reasons([(F.col(c).isNull(), f"{c} is null") for c in SCAN_REQUIRED])


def split_txn_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: accepted lines once per ``line_id``; rejected rows with reason."""
    tables.check_schema(raw, tables.TXN_LINES, "txn_lines")
    cols = [f.name for f in tables.TXN_LINES.fields]
    marked = raw.select(*cols).withColumn("reason", txn_rejection_reason())
    quarantine = marked.where(F.col("reason").isNotNull())
    # Shuffled before copies are removed: a task then holds one shuffle partition, not all lines of its input.
    clean = marked.where(F.col("reason").isNull()).drop("reason").repartition("line_id").distinct()
    return clean, quarantine


def in_dates_of(load: DataFrame, dates: tuple | None = None) -> Column:
    """Condition on stored rows: a ``visit_date`` between the first and last of ``load``, or none.

    A caller that knows these two ``dates`` gives them, and ``load`` is not read for them.
    """
    first, last = dates or load.agg(F.min("visit_date"), F.max("visit_date")).first()
    day = F.col("visit_date")
    return day.isNull() if first is None else day.between(F.lit(first), F.lit(last)) | day.isNull()


def ingest_txn_lines(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Add one load to ``target/clean`` (partitioned by fiscal year) and ``target/quarantine``.

    Lines of earlier loads stay, and lines that are already stored are not
    added again, so a load may come in parts, late or twice.  Copies of a line
    agree in every column, so only stored lines from the dates of the load are
    read.  Returns the clean table read back, columns in declared order.
    """
    clean, quarantine = split_txn_lines(raw)
    stored = read_if_written(spark, f"{target}/clean")
    if stored is not None:
        accepted = raw.where(txn_rejection_reason().isNull())
        years = [r[0] for r in accepted.select("fiscal_year_nbr").distinct().collect()]
        same = stored.where(F.col("fiscal_year_nbr").isin(years) & in_dates_of(accepted))
        clean = clean.join(same.select("line_id"), "line_id", "left_anti")
    rejected = read_if_written(spark, f"{target}/quarantine")
    if rejected is not None:
        quarantine = quarantine.exceptAll(rejected.where(in_dates_of(quarantine)).select(*quarantine.columns))
    clean.write.mode("append").partitionBy("fiscal_year_nbr").parquet(f"{target}/clean")
    quarantine.write.mode("append").parquet(f"{target}/quarantine")
    cols = [f.name for f in tables.TXN_LINES.fields]
    return spark.read.parquet(f"{target}/clean").select(*cols)


def ingest_txn_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_txn_lines(
        spark, tables.txn_lines(spark, tables_dir), run_folder(spark, "ingest_txn_lines")
    )


def split_visit_scans(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of the visit snapshot."""
    tables.check_schema(raw, tables.VISIT_SCANS, "visit_scans")
    cols = [f.name for f in tables.VISIT_SCANS.fields]
    marked = raw.select(*cols).withColumn("reason", scan_rejection_reason())
    quarantine = marked.where(F.col("reason").isNotNull())
    clean = marked.where(F.col("reason").isNull()).drop("reason").distinct()
    return clean, quarantine


def ingest_visit_scans(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write ``target/clean`` and ``target/quarantine``; return the clean snapshot."""
    clean, quarantine = split_visit_scans(raw)
    clean.write.mode("overwrite").parquet(f"{target}/clean")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/clean")


def ingest_visit_scans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_visit_scans(
        spark, tables.visit_scans(spark, tables_dir), run_folder(spark, "ingest_visit_scans")
    )


INGEST_TXN_LINES_SQL = """
SELECT DISTINCT * FROM txn_lines
WHERE line_id IS NOT NULL AND visit_date IS NOT NULL AND channel IN ('DOTCOM', 'OG', 'STORE')
  AND visit_nbr IS NOT NULL AND qty IS NOT NULL AND total_auth_amount IS NOT NULL
  AND retail_price IS NOT NULL
  AND fiscal_year_nbr = year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END
  AND wm_week_nbr = CAST(floor(date_diff('day',
        make_date(year(visit_date) + CASE WHEN month(visit_date) >= 2 THEN 1 ELSE 0 END - 1, 2, 1),
        visit_date) / 7) AS INTEGER) + 1
"""

INGEST_VISIT_SCANS_SQL = """
SELECT DISTINCT * FROM visit_scans
WHERE scan_id IS NOT NULL AND store_nbr IS NOT NULL AND visit_date IS NOT NULL AND visit_nbr IS NOT NULL
"""
