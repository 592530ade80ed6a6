"""Declared schemas of the retail tables and their readers.

Tables live as Parquet in one folder (``<folder>/<name>.parquet``).  Every
reader checks the declared columns and types on entry, so a job fails at plan
time with a clear message instead of producing wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ugc_id", T.LongType()),
        T.StructField("individual_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("group_order_nbr", T.LongType()),
        T.StructField("visit_nbr", T.LongType()),
        T.StructField("store_nbr", T.IntegerType()),
        T.StructField("service_id", T.IntegerType()),
        T.StructField("platform", T.StringType()),
        T.StructField("mkt_veh", T.StringType()),
        T.StructField("mdse_l0", T.IntegerType()),
        T.StructField("dept", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("total_auth_amount", T.DecimalType(18, 2)),
        T.StructField("retail_price", T.DecimalType(18, 2)),
        T.StructField("fiscal_year_nbr", T.IntegerType()),
        T.StructField("wm_week_nbr", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

VISIT_SCANS = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("vt_individual_customer_id", T.LongType()),
        T.StructField("store_nbr", T.IntegerType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("visit_nbr", T.LongType()),
        T.StructField("retail_price", T.DecimalType(18, 2)),
    ]
)

CHANNEL_BASE = T.StructType(
    [
        T.StructField("ugc_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("fp_dt", T.DateType()),
        T.StructField("lp_dt", T.DateType()),
    ]
)

STORE_REPORT_RAW = T.StructType(
    [
        T.StructField("line_nbr", T.LongType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

STORE_REPORT = T.StructType(
    [
        T.StructField("store_nbr", T.ShortType()),
        T.StructField("new_to_profile", T.StringType()),
        T.StructField("open_all_days", T.ShortType()),
        T.StructField("total_households", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "txn_lines": TXN_LINES,
    "visit_scans": VISIT_SCANS,
    "channel_base": CHANNEL_BASE,
    "store_report_raw": STORE_REPORT_RAW,
}


class SchemaError(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Fail fast unless ``df`` has every column of ``schema`` with that type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and check its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    if name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df


def txn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def visit_scans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_scans")


def channel_base(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "channel_base")


def store_report_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_report_raw")
