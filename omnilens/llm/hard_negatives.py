"""Mine hard negatives: close vectors of another label, yet not as close as a positive.

Each positive of an anchor allows negatives in a window of scores below its own.
The windows overlap, but their upper limits cut the scores into slots that do
not.  Every task keeps the best few rows per anchor and slot, and the answer for
a positive is the best of its own slot and all lower ones.

Anchors are taken in blocks of bounded size, each block against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.llm.stored import stored
from omnilens.session import run_folder

# Bytes of anchors that are shared with the tasks at once, and numbers kept per anchor beside its vector.
BLOCK_BYTES = 16 << 20
KEPT_NUMBERS = 64
# Scores that a task works out at once.
CELLS = 1 << 20
FOUND = "anchor_id long, slot int, vec_id long, score long"


class Anchors:
    """Anchors with vectors of one length, and the best rows of each of their slots.

    Slot ``j`` of an anchor holds the scores above ``limits[j + 1]`` up to
    ``limits[j]``.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, limits: np.ndarray, k: int):
        self.ids, self.labels, self.points, self.limits = ids, labels, points, limits
        self.scores = np.full((len(ids), limits.shape[1] - 1, k), -np.inf)
        self.found = np.zeros(self.scores.shape, np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, same_label: bool) -> None:
        """Take rows into the slots; those with the anchor's own id never count."""
        order = np.argsort(ids, kind="stable")
        ids, labels, points = ids[order], labels[order], points[order]
        step = max(1, CELLS // len(ids))
        for start in range(0, len(self.ids), step):
            part = slice(start, start + step)
            scores = self.points[part] @ points.T
            scores[(self.labels[part, None] == labels) != same_label] = -np.inf
            scores[self.ids[part, None] == ids] = -np.inf
            for slot in range(self.scores.shape[1]):
                low, high = self.limits[part, slot + 1, None], self.limits[part, slot, None]
                # Rows that cannot enter the slot's best are out before any sorting.
                low = np.maximum(low, np.nextafter(self.scores[part, slot, -1, None], -np.inf))
                self._keep(part, slot, np.where((scores > low) & (scores <= high), scores, -np.inf), ids)

    def _keep(self, part: slice, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.flatnonzero(scores.max(axis=1) > -np.inf)
        if not len(rows):
            return
        scores, own = scores[rows], rows + part.start
        best, names = [self.scores[own, slot]], [self.found[own, slot]]
        for _ in range(self.scores.shape[2]):
            # The first of equal scores has the smallest id.
            at = scores.argmax(axis=1)[:, None]
            best.append(np.take_along_axis(scores, at, 1))
            names.append(ids[at])
            np.put_along_axis(scores, at, -np.inf, 1)
        best, names = np.concatenate(best, axis=1), np.concatenate(names, axis=1)
        order = np.lexsort((names, -best), axis=1)[:, : self.scores.shape[2]]
        self.scores[own, slot] = np.take_along_axis(best, order, 1)
        self.found[own, slot] = np.take_along_axis(names, order, 1)

    def rows(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores > -np.inf)
        columns = (self.ids[anchor], slot.astype(np.int32), self.found[anchor, slot, place], self.scores[anchor, slot, place].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])


def _by_length(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows, one group per length of vector."""
    ids, labels = (np.asarray(table[c]) for c in ("vec_id", "label"))
    vectors = table["vector"].combine_chunks() if isinstance(table, pa.Table) else table["vector"]
    sizes, flat = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten())
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], labels[rows], flat[starts[rows, None] + np.arange(size)].reshape(len(rows), size)


def labelled_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component ``x`` as ``floor(256 * x)``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    return rows.dropna().where(finite).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))


def _best(rows: DataFrame, anchors: pa.Table, limits: dict[int, list[float]], slots: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best of ``rows`` per anchor and slot, ties to smaller ids."""
    groups = []
    for ids, labels, points in _by_length(anchors):
        edges = np.full((len(ids), slots + 1), -np.inf)
        edges[:, 0] = np.inf if not limits else -np.inf
        for i, own in enumerate(ids.tolist()):
            edges[i, : len(limits.get(own, []))] = limits.get(own, [])
        groups.append((ids, labels, points, edges))
    shared = rows.sparkSession.sparkContext.broadcast(groups)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {g[2].shape[1]: Anchors(*g, k) for g in shared.value}
        for batch in batches:
            for ids, labels, points in _by_length(batch):
                if points.shape[1] in held:
                    held[points.shape[1]].add(ids, labels, points, same_label)
        yield from (anchors.rows() for anchors in held.values())

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    A score is the integer inner product with the anchor, exact up to 2**53.
    The positives of an anchor are the ``positives`` best other rows of its
    label; a negative has another label and a score of ``lowest`` to ``highest``
    percent of the positive's.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; ties go
    to the smaller id, and pairs without a negative have no row.

    Invalid rows take no part (see :func:`labelled_vectors`), vectors meet only
    those of their own length, rows that repeat an id are candidates each, and
    other columns are ignored.  Without anchors the result is empty.
    """
    spark = vectors.sparkSession
    rows = stored(labelled_vectors(vectors, id_column, vector_column, label_column), "labelled-vectors")
    asked = labelled_vectors(anchors, id_column, vector_column, label_column).dropDuplicates(["vec_id"])
    asked = stored(asked, "anchors")
    held = asked.agg(F.sum(8 * (F.size("vector") + KEPT_NUMBERS))).first()[0] or 0
    blocks = held // BLOCK_BYTES + 1
    near, far = run_folder(spark, "positives"), run_folder(spark, "negatives")
    shape = f"{FOUND}, rank int"
    for path in (near, far):
        spark.createDataFrame([], shape).write.parquet(path)
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        found = stored(_best(rows, block, {}, 1, positives, True), "positives-of-block")
        limits: dict[int, list[float]] = {}
        for row in found.select("anchor_id", "score").orderBy("anchor_id", F.desc("score")).toLocalIterator():
            limits.setdefault(row[0], []).append(float(row[1] * highest // 100))
        found.write.mode("append").parquet(near)
        if limits:
            _best(rows, block, limits, positives, negatives, False).write.mode("append").parquet(far)
    best = spark.read.schema(shape).parquet(near).select(
        "anchor_id", (F.col("rank") - 1).alias("from_slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    others = spark.read.schema(shape).parquet(far).select(
        "anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    order = Window.partitionBy("anchor_id", "from_slot").orderBy(F.desc("negative_score"), "negative_id")
    allowed = best.join(others, "anchor_id").where("slot >= from_slot")
    allowed = allowed.where(100 * F.col("negative_score") >= lowest * F.col("positive_score"))
    ranked = allowed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth of all ``embeddings``; every seventh vector takes the next label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
