"""Order documents so that every stretch of the corpus holds the target mixture.

Each source is cut into blocks of equal length.  Pfair scheduling turns a
source's weight ``w`` into a window for its j-th block: not before slot
``(j - 1) / w`` and done by slot ``j / w``.  Filling each slot with the released
block of the earliest deadline keeps every source within one block of its share
at every point of the order.

When a source runs out, the others go on in a new phase with their weights
scaled up, so nothing is dropped or repeated.

Only the blocks are scheduled one after another, never the texts.  A corpus has
at most ``MAX_BLOCKS`` blocks; they grow with it beyond that.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Blocks that the schedule holds besides the last one of each source.
MAX_BLOCKS = 400_000
# Characters of one window task; texts of a source are spread over such buckets.
BUCKET_CHARS = 32_000_000
# Weights are whole multiples of this part of the largest.
WEIGHT_STEP = 2.0**-50


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[str, int, int]]:
    """Source, block number (from 0) and phase of every slot.

    Each slot goes to the released block with the earliest deadline.  A phase
    ends with the last block of a source.
    """
    largest = max(weights.values(), default=1.0)
    parts = {k: max(1, round(w / largest / WEIGHT_STEP)) for k, w in weights.items()}
    left, done, order, phase = {k: n for k, n in sorted(blocks.items()) if n > 0}, dict.fromkeys(blocks, 0), [], 0
    while left:
        phase, total, slot = phase + 1, sum(parts[k] for k in left), 0
        coming, ready, used = [(0, k, 1) for k in left], [], dict.fromkeys(left, 0)
        while True:
            while coming and coming[0][0] <= slot:
                _, source, j = heapq.heappop(coming)
                heapq.heappush(ready, (-(-j * total // parts[source]), source, j))
            _, source, j = heapq.heappop(ready)
            order.append((source, done[source] + j - 1, phase))
            used[source], slot = j, slot + 1
            if j == left[source]:
                break
            heapq.heappush(coming, (j * total // parts[source], source, j + 1))
        for k, n in used.items():
            done[k] += n
            left[k] -= n
        del left[source]
    return order


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
    block_chars: int = 100_000,
) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``, ``source``) in a mixed order.

    ``weights`` maps sources to positive target weights; without it a source
    weighs its length to the power ``exponent``, which lifts small sources.
    Sources missing from ``weights`` share the smallest weight given.  Adds:
    ``block`` (number within the source), ``slot`` (place of the block in the
    whole order, from 0), ``phase`` (1 while all sources last) and ``place``
    (character at which the text starts within its source).  Reading by
    ``slot``, then ``place`` gives the mixture; columns of these names are
    replaced.  Blocks hold ``block_chars`` characters, or an equal part of a
    corpus that would give more than ``MAX_BLOCKS``.

    Within a source texts are shuffled by a hash of ``doc_id``; repeated rows
    stay.  A text belongs to the block in which it starts; null and empty texts
    count one character.  Rows without a source count as the source ``""``.
    """
    added = ["block", "slot", "phase", "place"]
    own = [c for c in docs.columns if c not in added]
    # The row travels as one column, so its names cannot clash with those of the work.
    work = docs.select(
        F.struct(*own).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.greatest(F.length("text"), F.lit(1)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit("mix")).alias("hash"),
    )
    sizes = {r[0]: r[1] for r in work.groupBy("source").agg(F.sum("size")).collect()}
    block_chars = max(block_chars, -(-sum(sizes.values()) // MAX_BLOCKS))
    least = min(weights.values()) if weights else 0.0
    target = {k: weights.get(k, least) if weights else n**exponent for k, n in sizes.items()}
    spark = docs.sparkSession
    buckets = spark.createDataFrame([(k, n // BUCKET_CHARS + 1) for k, n in sizes.items()], "source string, buckets long")
    work = work.join(F.broadcast(buckets), "source").withColumn("bucket", F.pmod("hash", "buckets"))
    sums = work.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "bucket", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    running = Window.partitionBy("source", "bucket").orderBy("hash", "row.doc_id", F.xxhash64("row.text")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    work = work.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    work = work.join(offsets, ["source", "bucket"]).withColumn("place", F.col("offset") + F.col("before"))
    work = work.withColumn("block", F.expr(f"place div {block_chars}"))
    order = schedule({k: (n - 1) // block_chars + 1 for k, n in sizes.items()}, target)
    sources, blocks, phases = zip(*order, strict=True) if order else ((), (), ())
    slots = pa.table(
        {
            "source": pa.array(sources, pa.string()),
            "block": pa.array(blocks, pa.int64()),
            "phase": pa.array(phases, pa.int32()),
            "slot": pa.array(range(len(order)), pa.int64()),
        }
    )
    work = work.join(F.broadcast(spark.createDataFrame(slots)), ["source", "block"])
    return work.select("row.*", *added)


def mixture_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mixed order of all documents, small sources lifted by square-root weights."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs).select("doc_id", "source", "slot", "place", "block", "phase")
