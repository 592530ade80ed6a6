"""Exactly-once sinks for ``foreachBatch``.

A micro-batch may run again after a failure (same batch id, same rows).
Every sink here writes to a location named by the batch id and replaces it,
so a replay rewrites the same output instead of adding to it.

* ``batch_deltas`` / ``read_folded`` - a result table maintained by key.
  Each batch writes only its own per-key partial result (``batch=<id>``);
  readers fold all batches with the table's combining functions (``min``,
  ``max``, ``sum``).  A batch costs the size of the batch, not of the table,
  and the stream keeps no per-key state: a customer base with hundreds of
  millions of customers is never rewritten, nor held in the state store.
* ``compact_deltas`` - folds the batches up to one id into a snapshot that
  readers start from, so the number of folders read stays small on a
  long-running stream.  Nothing is removed; the batches it covers are
  skipped by partition pruning.
* ``unseen`` - rows whose keys no earlier batch has stored, however long ago or
  out of order they arrive.
* ``first_sighting_deltas`` - ``batch_deltas`` over such rows; what has been
  seen is kept as a table of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.session import read_if_written
from omnilens.sources.ingest import in_dates_of

Fold = dict[str, Callable[[Column], Column]]

_BATCHES = "batches"
_SNAPSHOTS = "snapshots"
_SEEN = "seen"
_STORED = "_stored"
_PLACE = "_place"


def _write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    (
        df.withColumn(column, F.lit(value).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def batch_deltas(root: str, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``summarise(batch)`` as batch ``batch_id`` under ``root``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partition(summarise(batch), f"{root}/{_BATCHES}", "batch", batch_id)

    return write_batch


def _beside_stored(batch: DataFrame, path: str, keys: list[str], batch_id: int, dates: tuple | None = None) -> DataFrame:
    """Rows of ``batch`` and the keys in earlier ``batch=<id>`` folders of ``path``, marked ``_stored``; equal keys meet.

    Repeats agree in ``visit_date``, so only stored rows from the dates of the
    batch are read; Parquet skips the files and row groups of other dates.
    """
    rows = batch.withColumn(_STORED, F.lit(False))
    stored = read_if_written(batch.sparkSession, path)
    if stored is not None:
        # A replayed batch must not meet what its first run has written.
        before = stored.where((F.col("batch") < batch_id) & in_dates_of(batch, dates)).select(*keys)
        rows = rows.unionByName(before.withColumn(_STORED, F.lit(True)), allowMissingColumns=True)
    # Shuffled before copies are removed: a task then holds one shuffle partition, not all rows of its input.
    return rows.repartition(*keys)


def unseen(batch: DataFrame, path: str, keys: list[str], batch_id: int, dates: tuple | None = None) -> DataFrame:
    """Rows of ``batch``, one per key, whose keys are in no earlier ``batch=<id>`` folder of ``path``.

    ``dates`` are the first and last ``visit_date`` of ``batch`` where they are known already.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(_STORED).desc()))
    first = _beside_stored(batch, path, keys, batch_id, dates).withColumn(_PLACE, place).where(F.col(_PLACE) == 1)
    return first.where(~F.col(_STORED)).select(*batch.columns)


def _unseen_numbers(batch: DataFrame, path: str, keys: list[str], batch_id: int) -> DataFrame:
    """``unseen`` for rows with only numbers beside their keys, which are grouped without a sort."""
    numbers = [F.first(c).alias(c) for c in batch.columns if c not in keys]
    once = _beside_stored(batch, path, keys, batch_id).groupBy(*keys).agg(F.max(_STORED).alias(_STORED), *numbers)
    return once.where(~F.col(_STORED)).select(*batch.columns)


def first_sighting_deltas(
    root: str, keys: list[str], summarise: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``summarise(rows)`` for the rows whose ``keys`` appear for the first time."""
    write_delta = batch_deltas(root, summarise)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/{_SEEN}/batch={batch_id}"
        _unseen_numbers(batch, f"{root}/{_SEEN}", keys, batch_id).write.mode("overwrite").parquet(path)
        write_delta(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)

    return write_batch


def _fold(df: DataFrame, keys: list[str], fold: Fold) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    # Keep the declared types: a sum of decimals would otherwise widen.
    return df.groupBy(*keys).agg(*[f(F.col(n)).cast(types[n]).alias(n) for n, f in fold.items()])


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    snaps = read_if_written(spark, f"{root}/{_SNAPSHOTS}")
    if snaps is None:
        return None, -1
    row = snaps.agg(F.max("upto").alias("v")).first()
    if row is None or row["v"] is None:
        return None, -1
    upto = int(row["v"])
    return snaps.where(F.col("upto") == upto).drop("upto"), upto


def read_folded(spark: SparkSession, root: str, keys: list[str], fold: Fold) -> DataFrame:
    """Current table under ``root``: latest snapshot plus later batches, folded by key."""
    snapshot, upto = _latest_snapshot(spark, root)
    batches = read_if_written(spark, f"{root}/{_BATCHES}")
    parts = []
    if snapshot is not None:
        parts.append(snapshot)
    if batches is not None:
        parts.append(batches.where(F.col("batch") > upto).drop("batch"))
    if not parts:
        raise FileNotFoundError(f"no batch written under {root}")
    cols = keys + list(fold)
    union = parts[0].select(*cols)
    for part in parts[1:]:
        union = union.unionByName(part.select(*cols))
    return _fold(union, keys, fold)


def compact_deltas(spark: SparkSession, root: str, keys: list[str], fold: Fold) -> int:
    """Write the folded table as a snapshot covering every batch so far; returns its batch id."""
    batches = read_if_written(spark, f"{root}/{_BATCHES}")
    if batches is None:
        raise FileNotFoundError(f"no batch written under {root}")
    row = batches.agg(F.max("batch").alias("v")).first()
    upto = int(row["v"])
    snapshot, before = _latest_snapshot(spark, root)
    covered = batches.where((F.col("batch") > before) & (F.col("batch") <= upto)).drop("batch")
    cols = keys + list(fold)
    union = covered.select(*cols)
    if snapshot is not None:
        union = snapshot.select(*cols).unionByName(union)
    _write_partition(_fold(union, keys, fold), f"{root}/{_SNAPSHOTS}", "upto", upto)
    return upto
