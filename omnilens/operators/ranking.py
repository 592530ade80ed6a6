"""Ranking operators that stay correct and balanced when one key is huge.

Two shapes of ranking appear in the jobs:

* "best row per key" (preferred store of a customer, first order of a
  customer, top subcategory of a store).  ``first_by`` expresses it as a
  ``min`` over a struct inside a hash aggregation: partial aggregation runs on
  the map side, so a customer or store holding a large share of all rows never
  lands in a single task as a sorted window partition would.

* exact positions inside a few very large groups (deciles of customers per
  channel, running counts of churn events per order number).  A window with
  ``partitionBy(channel)`` would put each channel in one task, and a window
  without ``partitionBy`` all rows.  ``with_positions`` instead range-partitions
  on the group and sort keys, numbers rows inside each range partition,
  and adds the sizes of the earlier partitions of the same group.  The ranged
  data is checkpointed to the session's shared checkpoint folder first, so the
  per-partition counts and the numbered rows come from the same materialised
  partitions even if an executor is lost and tasks are re-run.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnilens.session import ensure_checkpoint_dir


def first_by(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    payload: list[str],
) -> DataFrame:
    """The first row of each ``keys`` group by ascending ``order``.

    ``order`` must make the choice unique (append a tie-break column); for a
    descending criterion pass its negation.  Strings compare by code point.
    Returns ``keys + payload`` columns, one row per group.
    """
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(p).alias(p) for p in payload],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[p].alias(p) for p in payload])


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def with_positions(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
    size_name: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row inside its ``by`` group.

    Rows are ordered by ``order`` (which must be a total order inside a group,
    i.e. end in a unique tie-break).  Meant for few, large groups; the work is
    spread over ``partitions`` range partitions whatever the group sizes.
    ``size_name`` also adds the size of the row's group.

    This is an action: it checkpoints the range-partitioned rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c) for c in by] + list(order)
    numbered = (
        df.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Writing the checkpoint reads the persisted partitions instead of
    # sorting them again; afterwards only the checkpoint files are used.
    ranged = numbered.checkpoint(eager=True)
    numbered.unpersist()
    blocks = ranged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_name:
        blocks = blocks.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*by)))
    blocks = blocks.drop("_n")
    blocks = blocks.select(
        "_part", *[F.col(c).alias(f"_b_{c}") for c in by], "_offset", "_first",
        *([size_name] if size_name else []),
    )
    cond = ranged["_part"] == blocks["_part"]
    for c in by:
        cond = cond & ranged[c].eqNullSafe(blocks[f"_b_{c}"])
    joined = ranged.join(blocks, cond, "inner")
    out = joined.withColumn(name, F.col("_offset") + F.col("_seq") - F.col("_first"))
    drop = ["_seq", "_first", "_offset"] + [f"_b_{c}" for c in by]
    return out.drop(ranged["_part"]).drop(blocks["_part"]).drop(*drop)


def tile_of(position: Column, size: Column, n: int) -> Column:
    """Tile 1..n of a 0-based position among ``size`` rows (as SQL ``NTILE``).

    With q = size div n and r = size mod n the first r tiles hold q+1 rows and
    the others q; groups with fewer than n rows get tiles 1..size.
    """
    q = F.floor(size / n)
    r = size % n
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / q) + 1)
        .cast("int")
    )


def exact_ntile(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    n: int,
    name: str = "tile",
    partitions: int | None = None,
) -> DataFrame:
    """``NTILE(n) OVER (PARTITION BY by ORDER BY order)``, computed distributed."""
    ranked = with_positions(df, by, order, "_pos", partitions, size_name="_size")
    return ranked.withColumn(name, tile_of(F.col("_pos"), F.col("_size"), n)).drop(
        "_pos", "_size"
    )
