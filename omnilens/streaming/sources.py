"""Streaming input: transaction lines arriving as Parquet files in a landing folder.

Files are picked up oldest first (by modification time), ``files_per_batch``
per micro-batch.  Lines may arrive late and out of order, and a delivery may
repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnilens.sources import tables


def txn_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of the transaction lines landing in ``landing``."""
    return (
        spark.readStream.schema(tables.TXN_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
