"""Last year's store report: a comma-delimited text file with a fixed schema.

The delivered file is dirty: a header line, blank lines, spaces around fields,
trailing carriage returns, ``n/a`` in numeric fields, a fifth field, ``;`` as
separator, repeated lines and a ``TOTAL`` line.  ``parse_store_report`` turns
the raw lines (``line_nbr``, ``raw_line``) into the four declared columns and
sends every other line to a quarantine frame with its line number and reason.

Parsing is column expressions only (split, trim, regular-expression checks
and ``try_cast``), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.operators.ranking import first_by
from omnilens.session import run_folder
from omnilens.sources import tables

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _field(i: int) -> Column:
    return F.trim(F.try_element_at(F.col("_fields"), F.lit(i)))


def _checked(fields: DataFrame) -> DataFrame:
    f1, f2, f3, f4 = (_field(i) for i in range(1, 5))
    out = fields.select(
        "line_nbr",
        "raw_line",
        "_n",
        f1.alias("_s1"),
        f2.alias("_s2"),
        f3.alias("_s3"),
        f4.alias("_s4"),
    )

    def number(src: str, type_name: str) -> Column:
        return F.when(
            F.col(src).rlike(WHOLE_NUMBER), F.expr(f"try_cast({src} AS {type_name})")
        )

    out = out.select(
        "*",
        number("_s1", "smallint").alias("store_nbr"),
        F.col("_s2").alias("new_to_profile"),
        number("_s3", "smallint").alias("open_all_days"),
        number("_s4", "int").alias("total_households"),
    )
    reason = (
        F.when(F.col("_n") != 4, F.concat(F.lit("expected 4 fields, got "), F.col("_n").cast("string")))
        .when(F.col("store_nbr").isNull(), "store_nbr is not a small whole number")
        .when(F.length("new_to_profile") > 10, "new_to_profile longer than 10 characters")
        .when(F.col("open_all_days").isNull(), "open_all_days is not a small whole number")
        .when(F.col("total_households").isNull(), "total_households is not a whole number")
    )
    return out.withColumn("reason", reason)


def parse_store_report(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw report lines into ``(report, quarantine)``.

    ``report``: one row per ``store_nbr`` (the lowest line number wins among
    repeats) with ``store_nbr smallint, new_to_profile string,
    open_all_days smallint, total_households int``.
    ``quarantine``: ``line_nbr, raw_line, reason`` of rejected lines.
    Blank lines and the header (first field ``store_nbr``) are skipped.
    """
    tables.check_schema(raw, tables.STORE_REPORT_RAW, "store_report_raw")
    text = F.regexp_replace(F.col("raw_line"), r"\r$", "")
    lines = raw.select("line_nbr", "raw_line", text.alias("_text"))
    lines = lines.where(F.trim(F.col("_text")) != "")
    lines = lines.withColumn("_fields", F.split(F.col("_text"), ",", -1)).withColumn(
        "_n", F.size("_fields")
    )
    lines = lines.where(F.trim(F.try_element_at(F.col("_fields"), F.lit(1))) != "store_nbr")
    checked = _checked(lines)
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_nbr", "raw_line", "reason")
    accepted = checked.where(F.col("reason").isNull())
    report = first_by(
        accepted,
        ["store_nbr"],
        [F.col("line_nbr")],
        ["new_to_profile", "open_all_days", "total_households"],
    )
    return report, quarantine


def report_stores(raw: DataFrame) -> DataFrame:
    """Store numbers (as int) of the well-formed report lines."""
    report, _ = parse_store_report(raw)
    return report.select(F.col("store_nbr").cast("int").alias("store_nbr"))


def load_store_report(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Parse the report and write it to ``target/report``, replacing earlier contents.

    Rejected lines go to ``target/quarantine`` (also replaced).  Returns the
    report table read back from ``target/report``.
    """
    report, quarantine = parse_store_report(raw)
    report.write.mode("overwrite").parquet(f"{target}/report")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/report")


def load_store_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the report into a fresh folder below the session's checkpoint root."""
    target = run_folder(spark, "store_report")
    return load_store_report(spark, tables.store_report_raw(spark, tables_dir), target)


LOAD_STORE_REPORT_SQL = """
WITH l AS (
  SELECT line_nbr, regexp_replace(raw_line, '\\r$', '') AS t FROM store_report_raw),
f AS (
  SELECT line_nbr, string_split(t, ',') AS p FROM l
  WHERE trim(t) <> '' AND trim(string_split(t, ',')[1]) <> 'store_nbr'),
c AS (
  SELECT line_nbr,
         CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS SMALLINT) END AS store_nbr,
         trim(p[2]) AS new_to_profile,
         CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[3]) AS SMALLINT) END AS open_all_days,
         CASE WHEN regexp_full_match(trim(p[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4]) AS INTEGER) END AS total_households
  FROM f WHERE len(p) = 4),
ok AS (
  SELECT * FROM c WHERE store_nbr IS NOT NULL AND open_all_days IS NOT NULL
    AND total_households IS NOT NULL AND length(new_to_profile) <= 10)
SELECT store_nbr, arg_min(new_to_profile, line_nbr) AS new_to_profile,
       arg_min(open_all_days, line_nbr) AS open_all_days,
       arg_min(total_households, line_nbr) AS total_households
FROM ok GROUP BY store_nbr
"""
