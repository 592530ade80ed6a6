"""Per-batch delta tables: replays, compaction and folding equal a plain aggregation."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from omnilens.sources import tables
from omnilens.sources.ingest import split_txn_lines
from omnilens.streaming import aggregates, ingest, sinks
from tests import rows as R


def _batch(spark, rows):
    return spark.createDataFrame(
        [(u, c, dt.date.fromisoformat(d)) for u, c, d in rows], "ugc_id long, channel string, visit_date date"
    )


def test_replayed_and_compacted_batches_fold_to_the_full_result(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write = sinks.batch_deltas(root, aggregates._base_of_batch)
    batches = [
        [(1, "DOTCOM", "2017-03-01"), (2, "OG", "2017-03-02")],
        [(1, "DOTCOM", "2016-12-31"), (1, "OG", "2017-04-01")],
        [(2, "OG", "2018-01-05"), (1, "DOTCOM", "2017-03-15")],
    ]
    write(_batch(spark, batches[0]), 0)
    write(_batch(spark, batches[1]), 1)
    write(_batch(spark, batches[1]), 1)  # a replay after a failure rewrites batch 1
    assert sinks.compact_deltas(spark, root, aggregates.BASE_KEYS, aggregates.BASE_FOLD) == 1
    write(_batch(spark, batches[2]), 2)
    before = sorted(map(tuple, aggregates.read_customer_base(spark, root).collect()))
    # A second compaction folds the first snapshot with the batches after it.
    assert sinks.compact_deltas(spark, root, aggregates.BASE_KEYS, aggregates.BASE_FOLD) == 2
    got = sorted(map(tuple, aggregates.read_customer_base(spark, root).collect()))
    assert got == before
    every = _batch(spark, [r for b in batches for r in b])
    full = every.groupBy("ugc_id", "channel").agg(F.min("visit_date"), F.max("visit_date"))
    assert got == sorted(map(tuple, full.collect()))
    assert got[0] == (1, "DOTCOM", dt.date(2016, 12, 31), dt.date(2017, 3, 15))


def test_sums_keep_their_declared_types(spark):
    root = tempfile.mkdtemp(prefix="run-")
    schema = "channel string, visit_date date, lines bigint, orders bigint, units bigint, revenue decimal(28,2)"
    day = dt.date(2017, 5, 1)
    write = sinks.batch_deltas(root, lambda b: b)
    write(spark.createDataFrame([("DOTCOM", day, 2, 1, 3, Decimal("5.50"))], schema), 0)
    write(spark.createDataFrame([("DOTCOM", day, 1, 0, 1, Decimal("1.25"))], schema), 1)
    out = aggregates.read_daily_channel_totals(spark, root)
    assert dict(out.dtypes)["revenue"] == "decimal(28,2)"
    assert [tuple(r) for r in out.collect()] == [("DOTCOM", day, 3, 1, 4, Decimal("6.75"))]


def test_lines_that_land_long_out_of_order_are_kept_once(spark, sf0001):
    txn = tables.txn_lines(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="omnilens-late-")
    early = F.col("loaded_at") < txn.agg(F.expr("percentile_approx(loaded_at, 0.2)")).first()[0]
    for part in (txn.where(~early), txn.where(early), txn.limit(500)):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    ingest.start_stream_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/progress").awaitTermination()
    clean = ingest.read_clean(spark, f"{folder}/out")
    expected, _ = split_txn_lines(txn)
    assert clean.count() == expected.count() == clean.join(expected, "line_id", "left_semi").count()

    for name, start, read in (
        ("daily", aggregates.start_daily_channel_totals, aggregates.read_daily_channel_totals),
        ("stores", aggregates.start_store_day_visits, aggregates.read_store_day_visits),
    ):
        found = []
        for files in (1, 3):  # one after the other, and all at once
            root = f"{folder}/{name}-{files}"
            start(spark, f"{folder}/landing", root, f"{root}-progress", files).awaitTermination()
            found.append(sorted(map(tuple, read(spark, root).collect()), key=str))
        assert found[0] == found[1] and found[0]


def _second_batch(spark, find):
    """What ``find`` keeps of three rows, of which one was stored before and two are copies; and its plan."""
    path, day = tempfile.mkdtemp(prefix="run-"), dt.date(2017, 5, 1)
    schema = "line_id long, visit_date date, qty long"
    spark.createDataFrame([(1, day, 5), (2, day, 6)], schema).write.parquet(f"{path}/batch=0")
    batch = spark.createDataFrame([(2, day, 6), (3, day, 7), (3, day, 7)], schema)
    found = find(batch, path, ["line_id"], 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    return [(r.line_id, r.qty) for r in found.collect()], plan


def test_repeated_lines_are_found_in_one_shuffle(spark):
    rows, plan = _second_batch(spark, sinks.unseen)
    assert rows == [(3, 7)]
    assert plan.count("Exchange") == 1


def test_repeated_sightings_are_found_in_one_shuffle_without_a_sort(spark):
    rows, plan = _second_batch(spark, sinks._unseen_numbers)
    assert rows == [(3, 7)]
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_ingest_reads_a_micro_batch_twice_and_keeps_each_line_once(spark):
    target, read = tempfile.mkdtemp(prefix="run-"), spark.sparkContext.accumulator(0)
    write = ingest._write_batch(target)

    def counted(lines):
        def seen(row):
            read.add(1)
            return row

        return spark.createDataFrame(R.txn(spark, lines).rdd.map(seen), tables.TXN_LINES)

    write(counted([{"line_id": 1, "visit_date": "2018-01-05"}, {"line_id": 2, "visit_date": "2018-03-01"}]), 0)
    read.value = 0
    second = [
        {"line_id": 1, "visit_date": "2018-01-05"},  # stored before
        {"line_id": 3, "visit_date": "2018-01-20"},
        {"line_id": 3, "visit_date": "2018-01-20"},
        {"line_id": 4, "visit_date": "2010-01-01", "channel": "PHONE"},
    ]
    write(counted(second), 1)
    assert read.value == 2 * len(second)
    write(counted([{"line_id": 5, "channel": None}]), 2)  # nothing to accept
    write(spark.createDataFrame([], tables.TXN_LINES), 3)
    assert sorted(r.line_id for r in ingest.read_clean(spark, target).collect()) == [1, 2, 3]
    rejected = spark.read.parquet(f"{target}/quarantine").select("batch", "line_id", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, 4, "unknown channel"), (2, 5, "channel is null")]
