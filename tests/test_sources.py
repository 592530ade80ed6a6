"""Ingest, customer base and partitioned-copy jobs: SQL equality and re-run laws."""

import tempfile

import pytest
from pyspark.sql import functions as F

from omnilens.session import read_if_written
from omnilens.sources import customer_base as cb
from omnilens.sources import ingest, partitioned, tables
from tests.compare import assert_same

CASES = [
    (ingest.ingest_txn_lines_query, ingest.INGEST_TXN_LINES_SQL),
    (ingest.ingest_visit_scans_query, ingest.INGEST_VISIT_SCANS_SQL),
    (cb.build_customer_base_query, cb.BUILD_CUSTOMER_BASE_SQL),
    (cb.upsert_customer_base_query, cb.UPSERT_CUSTOMER_BASE_SQL),
    (partitioned.write_store_partitioned_query, partitioned.WRITE_STORE_PARTITIONED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001) >= 0


def test_ingest_rerun_keeps_one_row_per_line(spark, sf0001):
    target = tempfile.mkdtemp(prefix="ingest-")
    raw = tables.txn_lines(spark, sf0001)
    first = ingest.ingest_txn_lines(spark, raw, target).count()
    again = ingest.ingest_txn_lines(spark, raw, target)
    assert again.count() == first
    assert again.select("line_id").distinct().count() == first
    quarantine = spark.read.parquet(f"{target}/quarantine")
    accepted = again.select("line_id")
    rejected = quarantine.select("line_id").distinct()
    assert accepted.join(rejected, "line_id").count() == 0
    assert first + rejected.count() == raw.select("line_id").distinct().count()


def test_ingest_in_parts_keeps_every_line(spark, sf0001):
    target = tempfile.mkdtemp(prefix="ingest-")
    raw = tables.txn_lines(spark, sf0001)
    # Made-up rejects: lines of a channel that does not exist.
    bad = raw.limit(5).withColumn("channel", F.lit("FAX"))
    late = raw.where("line_id % 3 = 0")
    ingest.ingest_txn_lines(spark, raw.where("line_id % 3 <> 0").union(bad), target)
    for _ in range(2):
        clean = ingest.ingest_txn_lines(spark, late, target)
    expected, _ = ingest.split_txn_lines(raw)
    assert sorted(r[0] for r in clean.select("line_id").collect()) == sorted(r[0] for r in expected.select("line_id").collect())
    assert spark.read.parquet(f"{target}/quarantine").count() == 5


def test_unreadable_table_is_an_error(spark, tmp_path):
    assert read_if_written(spark, f"{tmp_path}/none") is None
    (tmp_path / "bad.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, f"{tmp_path}/bad.parquet")


def test_large_partition_is_written_by_several_tasks(spark):
    target = tempfile.mkdtemp(prefix="partitioned-") + "/copy"
    txn = spark.range(60_000).selectExpr(
        "id as line_id", "date'2018-03-01' as visit_date", "'STORE' as channel", "4 as wm_week_nbr", "10000 as mdse_l0", "uuid() as cat"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        for _ in range(2):
            assert partitioned.write_store_partitioned(spark, txn, target).first()["rows"] == 60_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(target).inputFiles()) > 1


def test_partitioned_copy_rerun_does_not_double(spark, sf0001):
    target = tempfile.mkdtemp(prefix="partitioned-") + "/copy"
    txn = tables.txn_lines(spark, sf0001)
    once = partitioned.write_store_partitioned(spark, txn, target).agg(F.sum("rows")).first()[0]
    twice = partitioned.write_store_partitioned(spark, txn, target).agg(F.sum("rows")).first()[0]
    assert once == twice == partitioned.recent_store_lines(txn).count()


def test_upsert_twice_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="base-") + "/base"
    cb.init_customer_base(tables.channel_base(spark, sf0001), root)
    txn = tables.txn_lines(spark, sf0001)
    one = cb.upsert_customer_base(spark, root, txn)
    rows_one = sorted(map(tuple, one.collect()))
    two = cb.upsert_customer_base(spark, root, txn)
    assert sorted(map(tuple, two.collect())) == rows_one
    assert one.where(F.col("fp_dt") > F.col("lp_dt")).count() == 0


def test_store_report_reload_replaces(spark, sf0001):
    from omnilens.sources import store_report

    target = tempfile.mkdtemp(prefix="report-")
    raw = tables.store_report_raw(spark, sf0001)
    first = store_report.load_store_report(spark, raw, target).count()
    again = store_report.load_store_report(spark, raw, target)
    assert again.count() == first == again.select("store_nbr").distinct().count()


def test_partitioned_copy_keeps_other_partitions(spark, sf0001):
    target = tempfile.mkdtemp(prefix="partitioned-") + "/copy"
    txn = tables.txn_lines(spark, sf0001)
    early = partitioned.write_store_partitioned(spark, txn, target, as_of="2017-03-31")
    early_keys = {(r.wm_week_nbr, r.mdse_l0): r.rows for r in early.collect()}
    late = partitioned.write_store_partitioned(spark, txn, target, as_of="2018-03-31")
    late_keys = {(r.wm_week_nbr, r.mdse_l0) for r in late.collect()}
    table = spark.read.parquet(target)
    kept = table.groupBy("wm_week_nbr", "mdse_l0").count().collect()
    for r in kept:
        key = (r.wm_week_nbr, r.mdse_l0)
        if key not in late_keys:
            assert r["count"] == early_keys[key]


def test_upsert_respects_loaded_until(spark, sf0001):
    txn = tables.txn_lines(spark, sf0001)
    base = tables.channel_base(spark, sf0001)
    cut = "2016-06-30 00:00:00"
    merged = cb.merge_customer_base(base, txn, loaded_until=cut)
    early = txn.where(F.col("loaded_at") <= F.lit(cut).cast("timestamp"))
    expected = cb.merge_customer_base(base, early)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))
    assert merged.count() >= base.count()
