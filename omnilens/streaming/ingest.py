"""Continuous ingest of arriving transaction lines into the clean fact table.

The rules are those of the batch ingest (``sources.ingest``).  Accepted lines
are compared by ``line_id`` with the clean table stored so far, so a repeated
delivery is dropped and a first delivery kept, however late either lands.
Rejected rows go to quarantine unchanged.  Each micro-batch writes its own
``batch=<id>`` folders (replaced on replay), and progress lives in the
checkpoint, so stopping and restarting at any point gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omnilens.sources import tables
from omnilens.sources.ingest import txn_rejection_reason
from omnilens.streaming.sinks import unseen
from omnilens.streaming.sources import txn_stream

COLUMNS = [f.name for f in tables.TXN_LINES.fields]


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        reason = txn_rejection_reason()
        dates, day = Observation(), F.when(F.col("reason").isNull(), F.col("visit_date"))
        # Each pass over a batch reads its landed files again, so the pass for the rejected rows also finds
        # the first and last date of the accepted ones.
        marked = batch.withColumn("reason", reason).observe(dates, F.min(day).alias("first"), F.max(day).alias("last"))
        rejected = marked.where(F.col("reason").isNotNull())
        rejected.write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")
        span = (dates.get["first"], dates.get["last"])
        clean = unseen(batch.where(reason.isNull()), f"{target}/clean", ["line_id"], batch_id, span)
        clean.write.mode("overwrite").partitionBy("fiscal_year_nbr").parquet(
            f"{target}/clean/batch={batch_id}"
        )

    return write


def start_stream_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into ``target/clean`` and ``target/quarantine``."""
    writer = txn_stream(spark, landing, files_per_batch).writeStream.foreachBatch(_write_batch(target)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """The clean fact table written by the ingest stream, columns in declared order."""
    return spark.read.parquet(f"{target}/clean").select(*COLUMNS)
