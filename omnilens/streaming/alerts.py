"""Alerts on online customers who have gone a year without an order.

Orders less than a year apart form one session of their customer, and a
session that ends is a quiet year.  Event time is the day of the visit, and the
watermark trails it by the longest delay of a delivery, so a session ends when
no late line can prolong it any more, whether or not the customer ever returns.
The state holds one row per open session.  Alerts go to a Parquet table whose
log makes them appear once, also after a restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omnilens.functions import calendar as cal
from omnilens.streaming.sources import txn_stream

ALERT = "ugc_id long, last_order_date date, alert_date date"
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_days(lines: DataFrame) -> DataFrame:
    """(ugc_id, visit_date, visited) of online lines; ``visited`` is the start of the day."""
    own = lines.where((F.col("channel") == "DOTCOM") & F.col("ugc_id").isNotNull() & F.col("visit_date").isNotNull())
    start = F.timestamp_seconds(F.unix_date("visit_date").cast("long") * 86_400)
    return own.select("ugc_id", "visit_date", start.alias("visited"))


def start_inactivity_alerts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    days: int = 365,
    days_late: int = 45,
) -> StreamingQuery:
    """Append an alert to ``target`` for each DOTCOM customer without an order for ``days`` days.

    Lines may land up to ``days_late`` days after their visit; later ones are
    taken for repeats and ignored.  An order exactly ``days`` days later comes
    too late to prevent the alert, and a customer who returns and stops again
    gets another.
    """
    seen = order_days(txn_stream(spark, landing, files_per_batch)).withWatermark("visited", f"{days_late} days")
    # Half a day short of ``days``: an order exactly ``days`` days later opens a new session.
    session = F.session_window("visited", f"{24 * days - 12} hours")
    last = seen.groupBy("ugc_id", session).agg(F.max("visit_date").alias("last_order_date"))
    alerts = last.select("ugc_id", "last_order_date", F.date_add("last_order_date", days).alias("alert_date"))
    writer = alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # Keeps the state out of the heap; a query keeps the settings it was started with.
    before = spark.conf.get(STORE_SETTING, None)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        return writer.start(target)
    finally:
        if before is None:
            spark.conf.unset(STORE_SETTING)
        else:
            spark.conf.set(STORE_SETTING, before)


def read_alerts(spark: SparkSession, target: str, as_of: str | dt.date = "2018-03-31") -> DataFrame:
    """Alerts (ugc_id, last_order_date, alert_date) whose quiet year ended by ``as_of``."""
    return spark.read.schema(ALERT).parquet(target).where(F.col("alert_date") <= F.lit(cal.as_date(as_of)))
