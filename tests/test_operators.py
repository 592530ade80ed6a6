"""Operators against brute-force versions on seeded random and hand-built rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from omnilens.operators import exact_ntile, first_by, with_positions


def _frame(spark, n, groups, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice(groups), i, rng.choice([0, 1, 2, 3, 5, 8, None]) if i % 7 else None)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "g string, id long, v int")


def _ntile_brute(df, n):
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    return {(r.g, r.id): r.t for r in df.withColumn("t", F.ntile(n).over(w)).collect()}


def test_exact_ntile_equals_window_ntile(spark):
    for seed, size, n, parts in [(1, 257, 10, 5), (2, 40, 3, 7), (3, 5, 10, 4), (4, 1, 10, 2), (5, 1000, 7, 16)]:
        df = _frame(spark, size, ["a", "b", None], seed)
        got = exact_ntile(df, ["g"], [F.col("v"), F.col("id")], n, "t", partitions=parts)
        got = {(r.g, r.id): r.t for r in got.collect()}
        assert got == _ntile_brute(df, n)


def test_exact_ntile_without_groups(spark):
    df = _frame(spark, 123, ["x"], 9)
    got = exact_ntile(df, [], [F.col("v"), F.col("id")], 10, "t", partitions=6)
    expected = {r.id: r.t for r in df.withColumn("t", F.ntile(10).over(Window.orderBy(F.col("v").asc_nulls_first(), "id"))).collect()}
    assert {r.id: r.t for r in got.collect()} == expected


def test_positions_are_dense_and_ordered(spark):
    df = _frame(spark, 300, ["a", "b", "c"], 11)
    got = with_positions(df, ["g"], [F.col("id")], "pos", partitions=9, size_name="size").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.id, r.pos, r.size))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p, _ in rows] == list(range(len(rows)))
        assert all(s == len(rows) for _, _, s in rows)


def test_first_by_breaks_ties_by_order(spark):
    rows = [(1, 7, 2, "x"), (1, 3, 2, "y"), (1, 9, 1, "z"), (2, 4, 5, "w"), (2, 2, 5, "v")]
    df = spark.createDataFrame(rows, "k int, store int, visits int, tag string")
    got = first_by(df, ["k"], [-F.col("visits"), F.col("store")], ["store", "tag"])
    assert sorted(map(tuple, got.collect())) == [(1, 3, "y"), (2, 2, "v")]


def test_distinct_lines_within_equals_plain_dedup(spark):
    from omnilens.operators import distinct_lines, distinct_lines_within

    rng = random.Random(5)
    rows = []
    for line in range(400):
        order = line // 7
        row = (line, order % 13, order, rng.randint(-2, 9))
        rows.extend([row] * rng.choice([1, 1, 1, 2, 3]))
    df = spark.createDataFrame(rows, "line_id long, ugc_id long, ok long, qty int")
    a = distinct_lines_within(df, ["ugc_id", "ok"], ["qty"]).groupBy("ugc_id", "ok").agg(F.sum("qty").alias("q"))
    b = distinct_lines(df).groupBy("ugc_id", "ok").agg(F.sum("qty").alias("q"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_left_join_spread_nulls_equals_left_join(spark):
    from omnilens.operators import left_join_spread_nulls

    left = spark.createDataFrame(
        [(i, None if i % 3 else i % 5) for i in range(60)], "line_id long, k long"
    )
    right = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (7, "z")], "k long, v string")
    got = left_join_spread_nulls(left, right, "k", "line_id", buckets=7)
    want = left.join(right, "k", "left").select("line_id", "k", "v")
    assert sorted(map(tuple, got.select("line_id", "k", "v").collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str
    )


def test_customer_sample_keeps_whole_customers(spark):
    from omnilens.operators import customer_sample

    df = spark.createDataFrame(
        [(i % 200 if i % 11 else None, i) for i in range(2000)], "ugc_id long, line_id long"
    )
    sample = customer_sample(df, 0.1)
    chosen = {r.ugc_id for r in sample.select("ugc_id").distinct().collect()}
    assert 0 < len(chosen) < 200
    kept = sample.groupBy("ugc_id").count().collect()
    full = dict(df.groupBy("ugc_id").count().collect())
    assert all(full[r.ugc_id] == r["count"] for r in kept)
    assert {r.ugc_id for r in customer_sample(df, 0.1).select("ugc_id").distinct().collect()} == chosen
