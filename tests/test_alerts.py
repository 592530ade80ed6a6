"""Inactivity alerts over small streams, batch by batch."""

import datetime as dt
import tempfile

import pytest

from omnilens.sources import tables
from omnilens.streaming import alerts

FIRST = dt.date(2015, 3, 1)


def _land(spark, landing, lines):
    """One landed file; lines are (customer, days after the first day, channel)."""
    empty = dict.fromkeys(tables.TXN_LINES.names)
    rows = [
        empty | {"ugc_id": c, "visit_date": FIRST + dt.timedelta(days=d), "channel": channel} for c, d, channel in lines
    ]
    spark.createDataFrame(rows, tables.TXN_LINES).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("batches", [1, 2])
def test_alerts_come_once_and_without_another_line_of_the_customer(spark, batches):
    work = tempfile.mkdtemp(prefix="run-")
    files = [
        # 1 returns after exactly a year, 2 one day earlier, 3 never; 4 bought elsewhere only.
        [(1, 0, "DOTCOM"), (2, 0, "DOTCOM"), (2, 1, "DOTCOM"), (3, 5, "DOTCOM"), (3, 5, "DOTCOM"), (4, 0, "OG"), (None, 0, "DOTCOM")],
        [(1, 365, "DOTCOM"), (5, 380, "DOTCOM")],
        [(2, 365, "DOTCOM")],  # late, yet in time to keep customer 2
        [(6, 600, "DOTCOM"), (3, 5, "DOTCOM")],  # a repeat after the alert was due
        [(3, 5, "DOTCOM"), (6, 601, "DOTCOM")],
    ]
    for number, lines in enumerate(files):
        _land(spark, f"{work}/landing", lines)
        if number % batches == 0:  # every start continues where the last run stopped
            alerts.start_inactivity_alerts(spark, f"{work}/landing", f"{work}/out", f"{work}/progress").awaitTermination()
    found = alerts.read_alerts(spark, f"{work}/out", "2030-01-01").collect()
    expected = [(1, 0), (3, 5)]
    assert sorted((r["ugc_id"], (r["last_order_date"] - FIRST).days) for r in found) == expected
    assert all((r["alert_date"] - r["last_order_date"]).days == 365 for r in found)


def test_state_holds_one_row_per_customer_however_often_they_order(spark):
    work = tempfile.mkdtemp(prefix="run-")
    _land(spark, f"{work}/landing", [(c, d, "DOTCOM") for c in (1, 2, 3) for d in range(0, 700, 50)])
    query = alerts.start_inactivity_alerts(spark, f"{work}/landing", f"{work}/out", f"{work}/progress")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
