"""Continuously maintained aggregates over arriving transaction lines.

* ``start_customer_base_stream``   - first and last purchase date per
  (customer, channel); each micro-batch writes the minimum and maximum of
  the customers it touched, and ``read_customer_base`` folds them.
* ``start_daily_channel_totals``   - lines, orders, units and revenue per
  (channel, day), late lines included.
* ``start_store_day_visits``       - visits, customers and sales per
  (store, day) from STORE lines.

Distinct counts over a stream (distinct lines, orders, visits, customers)
are kept exact by "first sightings": the rows are projected into one row per
kind - a line id, an order key, a visit number, a customer - and each
micro-batch stores those that no earlier batch has seen
(``sinks.first_sighting_deltas``).  No line is too late to count.  The per-key
sums of the first sightings are written as the batch's own folder, which makes
a replayed batch harmless; the readers below fold the batches by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omnilens.functions.keys import order_key
from omnilens.streaming.sinks import Fold, batch_deltas, first_sighting_deltas, read_folded
from omnilens.streaming.sources import txn_stream

MONEY = "decimal(28,2)"


def _start(stream: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------- customer base


BASE_KEYS = ["ugc_id", "channel"]
BASE_FOLD: Fold = {"fp_dt": F.min, "lp_dt": F.max}


def _base_of_batch(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*BASE_KEYS).agg(
        F.min("visit_date").alias("fp_dt"), F.max("visit_date").alias("lp_dt")
    )


def start_customer_base_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the channel customer base at ``root``; read it with ``read_customer_base``."""
    lines = txn_stream(spark, landing, files_per_batch).where(
        F.col("channel").isin("DOTCOM", "OG") & F.col("ugc_id").isNotNull()
    )
    stream = lines.select(*BASE_KEYS, "visit_date")
    return _start(stream, batch_deltas(root, _base_of_batch), checkpoint, "append", available_now)


def read_customer_base(spark: SparkSession, root: str) -> DataFrame:
    """(ugc_id, channel, fp_dt, lp_dt) as maintained by the stream."""
    return read_folded(spark, root, BASE_KEYS, BASE_FOLD)


# ------------------------------------------------------------ per-day totals


def _sightings(lines: DataFrame, keys: list[Column], kinds: dict[str, Column]) -> DataFrame:
    """Rows (kind, keys..., item, qty, amount): one per kind and line."""
    parts = []
    for kind, item in kinds.items():
        is_line = kind == "line"
        parts.append(
            lines.select(
                F.lit(kind).alias("kind"),
                *keys,
                item.cast("string").alias("item"),
                (F.col("qty") if is_line else F.lit(0)).cast("bigint").alias("qty"),
                (F.col("total_auth_amount") if is_line else F.lit(0)).cast(MONEY).alias("amount"),
            )
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.where(F.col("item").isNotNull())


def _sums_of_batch(keys: list[str], measures: dict[str, Column]):
    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])

    return reduce


DAILY_KEYS = ["channel", "visit_date"]
DAILY_FOLD: Fold = {"lines": F.sum, "orders": F.sum, "units": F.sum, "revenue": F.sum}


def start_daily_channel_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain lines, orders, units and revenue per (channel, visit_date) at ``root``."""
    lines = txn_stream(spark, landing, files_per_batch)
    keys = [F.col("channel"), F.col("visit_date")]
    sightings = _sightings(
        lines, keys, {"line": F.col("line_id"), "order": order_key()}
    )
    kind = F.col("kind")
    reduce = _sums_of_batch(
        DAILY_KEYS,
        {
            "lines": F.count_if(kind == "line").cast("bigint"),
            "orders": F.count_if(kind == "order").cast("bigint"),
            "units": F.sum(F.when(kind == "line", F.col("qty"))).cast("bigint"),
            "revenue": F.sum(F.when(kind == "line", F.col("amount"))).cast(MONEY),
        },
    )
    return _start(sightings, first_sighting_deltas(root, ["kind", *DAILY_KEYS, "item"], reduce), checkpoint, "append", available_now)


def read_daily_channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """(channel, visit_date, lines, orders, units, revenue) as maintained by the stream."""
    return read_folded(spark, root, DAILY_KEYS, DAILY_FOLD)


STORE_DAY_KEYS = ["store_nbr", "visit_date"]
STORE_DAY_FOLD: Fold = {"visits": F.sum, "customers": F.sum, "sales": F.sum}


def start_store_day_visits(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain visits, customers and sales per (store_nbr, visit_date) at ``root``."""
    lines = txn_stream(spark, landing, files_per_batch).where(F.col("channel") == "STORE")
    keys = [F.col("store_nbr"), F.col("visit_date")]
    sightings = _sightings(
        lines,
        keys,
        {"line": F.col("line_id"), "visit": F.col("visit_nbr"), "customer": F.col("individual_id")},
    )
    kind = F.col("kind")
    reduce = _sums_of_batch(
        STORE_DAY_KEYS,
        {
            "visits": F.count_if(kind == "visit").cast("bigint"),
            "customers": F.count_if(kind == "customer").cast("bigint"),
            "sales": F.sum(F.when(kind == "line", F.col("amount"))).cast(MONEY),
        },
    )
    return _start(sightings, first_sighting_deltas(root, ["kind", *STORE_DAY_KEYS, "item"], reduce), checkpoint, "append", available_now)


def read_store_day_visits(spark: SparkSession, root: str) -> DataFrame:
    """(store_nbr, visit_date, visits, customers, sales) as maintained by the stream."""
    return read_folded(spark, root, STORE_DAY_KEYS, STORE_DAY_FOLD)
