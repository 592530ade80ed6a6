"""Deliveries applied one by one, again, and in one load give the same tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from omnilens.sources import tables
from omnilens.sources.delivery import _of_months, apply_delivery


def stored(spark, root, name):
    return sorted(map(str, spark.read.parquet(f"{root}/{name}").collect()))


def test_deliveries_in_turn_equal_one_load(spark, sf0001):
    txn = tables.txn_lines(spark, sf0001).where("visit_date >= '2018-01-01'")
    bad = txn.limit(5).withColumn("qty", F.lit(None).cast("int")).withColumn("line_id", F.col("line_id") + 10**15)
    raw = txn.unionByName(bad)
    whole, parts = (tempfile.mkdtemp() for _ in range(2))
    apply_delivery(spark, raw, whole)
    months = [r[0] for r in raw.select(F.trunc("loaded_at", "month")).distinct().orderBy(F.trunc("loaded_at", "month")).collect()]
    changes = set()
    for month in months:
        delivery = raw.where(F.trunc("loaded_at", "month") == F.lit(month))
        report = sorted(map(tuple, apply_delivery(spark, delivery, parts).collect()))
        changes |= {r[3] for r in report}
    again = sorted(map(tuple, apply_delivery(spark, delivery, parts).collect()))
    assert report == again and changes == {"NEW", "CHANGED"}
    for name in ("lines", "orders", "quarantine"):
        assert stored(spark, parts, name) == stored(spark, whole, name)
    assert len(stored(spark, parts, "quarantine")) == 5

    # A delivery reads only the months it touches.
    lines = spark.read.parquet(f"{parts}/lines")
    one = _of_months(lines, [months[0]])
    assert len(one.inputFiles()) == len(lines.inputFiles()) and one.count() < lines.count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_month" in plan or "PartitionFilters: [visit_month" in plan
    assert os.path.isdir(f"{parts}/orders/visit_month={months[0]}")
    assert apply_delivery(spark, raw.where("false"), parts).count() == 0
