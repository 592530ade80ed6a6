"""Exact search for the vectors with the highest inner products, with KD-trees.

The vectors are dealt to shards, and each shard is stored as a tree: median
splits on the widest dimension, with a tight box around every node.  The best
inner product a box can hold is known from its corners, so a search goes through
the nodes best first and stops when no box can beat the k-th score found so far.
That score is carried from shard to shard, and a first search of one shard gives
every task a floor to start from.

Queries are taken in blocks of bounded size, each block against all shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.llm.stored import stored
from omnilens.session import run_folder

LEAF = 64
SHARD_ROWS = 8192
QUERY_BLOCK = 20_000
TREE = "ids binary, points binary, low binary, high binary, spans binary, width long"
FOUND = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Tree:
    """Points in tree order and, for every node, its box and its span of points.

    The children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``; a node
    without children has an empty first child.
    """

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> Tree:
        # Empty vectors cannot be split; they all stay in one node.
        levels = max(0, int(np.ceil(np.log2(max(len(ids), 1) / LEAF)))) if points.shape[1] else 0
        spans = np.zeros((2 ** (levels + 1) - 1, 2), np.int64)
        low, high = (np.zeros((len(spans), points.shape[1])) for _ in range(2))
        order = np.arange(len(ids))
        spans[0] = 0, len(ids)
        for node, (start, end) in enumerate(spans):
            if start == end:
                continue
            own = points[order[start:end]]
            low[node], high[node] = own.min(axis=0), own.max(axis=0)
            if 2 * node + 2 < len(spans):
                middle = (end - start) // 2
                wide = int(np.argmax(high[node] - low[node]))
                order[start:end] = order[start:end][np.argpartition(own[:, wide], middle)]
                spans[2 * node + 1], spans[2 * node + 2] = (start, start + middle), (start + middle, end)
        return cls(ids[order], points[order], low, high, spans)

    def pack(self) -> dict:
        names = ("ids", "points", "low", "high", "spans")
        return {n: getattr(self, n).tobytes() for n in names} | {"width": self.points.shape[1]}

    @classmethod
    def unpack(cls, row: dict) -> Tree:
        ids, spans = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["spans"], np.int64).reshape(-1, 2)
        sizes = {"points": len(ids), "low": len(spans), "high": len(spans)}
        return cls(ids, *[np.frombuffer(row[k], np.float64).reshape(n, row["width"]) for k, n in sizes.items()], spans)

    def search(self, query: np.ndarray, own: int, best: Best) -> None:
        """Improve ``best`` with the points of this tree."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        bounds = {0: float(self.high[0] @ up + self.low[0] @ down)}
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < best.floor:
                return
            child = 2 * node + 1
            if child < len(self.spans):
                pair = self.high[child : child + 2] @ up + self.low[child : child + 2] @ down
                for i in (0, 1):
                    if pair[i] >= best.floor and self.spans[child + i, 0] < self.spans[child + i, 1]:
                        heapq.heappush(waiting, (-float(pair[i]), child + i))
                continue
            start, end = self.spans[node]
            scores = self.points[start:end] @ query
            for i in np.flatnonzero(scores >= best.floor).tolist():
                if self.ids[start + i] != own:
                    best.add(int(scores[i]), int(self.ids[start + i]))


class Best:
    """The k highest scores of one query, ties to smaller ids."""

    def __init__(self, k: int, floor: float):
        self.k, self.floor, self.heap = k, floor, []

    def add(self, score: int, vec_id: int) -> None:
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, (score, -vec_id))
        elif (score, -vec_id) > self.heap[0]:
            heapq.heapreplace(self.heap, (score, -vec_id))
        if len(self.heap) == self.k:
            self.floor = max(self.floor, self.heap[0][0])


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector``, each component ``x`` as ``floor(256 * x)``.

    Null ids and vectors and those with null or non-finite components are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    )


def _trees(whole: DataFrame) -> DataFrame:
    """One row per shard and vector length: the packed tree."""
    shards = whole.count() // SHARD_ROWS + 1

    def plant(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(groups))
        points = np.array(table["vector"].to_pylist(), np.float64).reshape(len(table), -1)
        yield pa.RecordBatch.from_pylist([Tree.build(table["vec_id"].to_numpy(), points).pack()])

    dealt = whole.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("width", F.size("vector"))
    return stored(dealt.groupBy("shard", "width").applyInArrow(plant, TREE), "trees")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` highest integer inner products of each of ``queries`` in ``vectors``.

    Both tables have an id and a vector column.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and
    rows with the query's own id are no candidates,
    and rows that repeat an id are candidates each.  Queries with fewer
    candidates of their length return all of them.  Invalid vectors take no
    part (see :func:`whole_vectors`); scores are exact up to 2**53.  Other
    columns are ignored; no query gives an empty result.
    """
    spark = vectors.sparkSession
    trees = _trees(whole_vectors(vectors, id_column, vector_column))
    asked = stored(whole_vectors(queries, id_column, vector_column).dropDuplicates(["vec_id"]), "queries")
    blocks = asked.count() // QUERY_BLOCK + 1
    out = run_folder(spark, "nearest")
    spark.createDataFrame([], FOUND).write.parquet(out)
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        _search_block(trees, block, k).write.mode("append").parquet(out)
    found = spark.read.schema(FOUND).parquet(out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(trees: DataFrame, block: DataFrame, k: int) -> DataFrame:
    """Candidates for a bounded block of queries from all trees, at most ``k`` per query and task."""
    first = trees.limit(1).collect()

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree.unpack(first[0].asDict()) if first else None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                best, query = Best(k, -np.inf), np.array(row["vector"])
                if tree and len(query) == tree.points.shape[1]:
                    tree.search(query, row["vec_id"], best)
                row["floor"] = float(best.floor)
                row["vector"] = query.tobytes()
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("vec_id", pa.int64()), ("vector", pa.binary()), ("floor", pa.float64())]))

    parts = int(block.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = block.repartition(parts, "vec_id").mapInArrow(start, "vec_id long, vector binary, floor double").collect()
    shared = block.sparkSession.sparkContext.broadcast([(q[0], np.frombuffer(q[1]), q[2]) for q in queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k, floor) for _, _, floor in shared.value]
        for batch in batches:
            for row in batch.to_pylist():
                tree = Tree.unpack(row)
                for (own, query, _), found in zip(shared.value, best, strict=True):
                    if len(query) == tree.points.shape[1]:
                        tree.search(query, own, found)
        rows = [(q[0], -v, s) for q, b in zip(shared.value, best, strict=True) for s, v in b.heap]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return trees.repartition(parts).mapInArrow(search, FOUND)


def nearest_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
