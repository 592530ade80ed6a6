"""A table kept as numbered versions, so a rewrite never reads and deletes the
same files.

Each version is a ``version=<n>`` partition of one Parquet folder.  Writing
appends a new partition; readers take the highest version, and partition
pruning limits the scan to it.  Older versions stay readable until someone
removes them, which gives a simple history and makes a failed write harmless
(Spark commits a partition only when its job commits).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.session import read_if_written


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root``, or None when empty."""
    versions = read_if_written(spark, root)
    if versions is None:
        return None
    row = versions.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest version (without the version column)."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no version written under {root}")
    return spark.read.parquet(root).where(F.col("version") == version).drop("version")


def publish(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version under ``root`` and return its number."""
    if version is None:
        previous = latest_version(df.sparkSession, root)
        version = max(int(time.time() * 1000), (previous or 0) + 1)
    df.withColumn("version", F.lit(version).cast("bigint")).write.mode("append").partitionBy(
        "version"
    ).parquet(root)
    return version
