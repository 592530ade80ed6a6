"""Exact set-similarity join of whole texts by partitioning the shingle universe.

Two sets of at most ``s`` shingles whose Jaccard similarity reaches the
threshold differ in at most ``H`` shingles.  Hashing deals the universe of
shingles into segments, and each segment is given an allowance: 1 finds equal
segments, 2 also finds segments that differ in one shingle (by indexing every
way to leave one out).  When the allowances add up to ``H + 1``, any similar
pair agrees within the allowance of some segment, so no link is missed.

Segments depend on the size of the larger set, so texts are dealt into size
bands and each text is also filed under the next band where a partner may be.
The split between the two kinds of allowance is chosen per band by cost:
leaving-one-out files more entries but, with segments twice as large, meets
fewer strangers, which pays for short texts in crowded bands.

Texts with equal shingle sets are one node of the graph throughout, so groups
of copies cost one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.llm.meeting import ENTRIES_PER_SHARD, blocks, entries_of, group_similar, set_key, sketch
from omnilens.llm.stored import stored
from omnilens.llm.words import mix, shingle_sets, slices

# Chance that a shingle of one text also occurs in an unrelated text of its
# band; only the cost estimate uses it.
SHARED_BY_CHANCE = 0.02


def most_different(a: int, b: int, percent: int) -> int:
    """Most shingles in which sets of sizes ``a`` and ``b`` may differ."""
    return (a + b) * (100 - percent) // (100 + percent)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Lowest size of each band; a partner is at most one band further up."""
    lows = [1]
    while lows[-1] <= largest:
        top = lows[-1] * 100 // percent
        lows.append(top * 100 // percent + 1)
    return np.array(lows)


def allocate(low: int, high: int, texts: int, percent: int) -> tuple[int, int]:
    """Segments of allowance 1 and 2 for one band, at the least expected cost."""
    need = most_different(high, high, percent) + 1
    best = None
    for double in sorted({0, need // 2, *range(min(need // 2, 8) + 1)}):
        single = need - 2 * double
        size = low / (single + double)
        entries = single + double * (size + 1)
        strangers = texts * SHARED_BY_CHANCE**size * (single + double * size / SHARED_BY_CHANCE)
        if best is None or entries + strangers < best[0]:
            best = (entries + strangers, single, double)
    return best[1], best[2]


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        sizes, keys, sketches = [], [], []
        for members in shingle_sets(batch.column(1), width):
            sizes.append(len(members))
            keys.append(set_key(members) if len(members) else None)
            sketches.append(sketch(members) if len(members) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "sketch"],
        )


def _signatures(members: np.ndarray, band: int, single: int, double: int) -> np.ndarray:
    """Bucket numbers under which a set is filed for one band."""
    count = single + double
    x = mix(members ^ np.uint64(band << 40))
    segment = ((x >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, segment, x)
    tags = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
    found = [mix(sums ^ tags)]
    if double:
        part = segment < double
        at = segment[part]
        found.append(mix((sums[at] - x[part]) ^ tags[at]))
    return np.concatenate(found)


def _file(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, lows: np.ndarray, plan: dict, shards: int
) -> Iterator[pa.RecordBatch]:
    """File every set under its buckets; entries leave in one block per shard."""

    held: list[np.ndarray] = []
    waiting = 0
    for batch in slices(batches):
        for members in shingle_sets(batch.column(0), width):
            size = len(members)
            if not size:
                continue
            band = int(np.searchsorted(lows, size, "right")) - 1
            filed = [_signatures(members, band, *plan[band])]
            if band + 1 in plan and size * 100 // percent >= lows[band + 1]:
                filed.append(_signatures(members, band + 1, *plan[band + 1]))
            held.append(entries_of(members, np.concatenate(filed)))
            waiting += len(held[-1])
            if waiting >= ENTRIES_PER_SHARD:
                yield blocks(held, shards)
                held, waiting = [], 0
    if held:
        yield blocks(held, shards)


def set_keys(text: Column, width: int = 5) -> Column:
    """The ``set_key`` that :func:`similar_groups` gives each text; null for texts without words."""

    @F.arrow_udf("long")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([set_key(s) if len(s) else None for s in shingle_sets(texts, width)], pa.int64())

    return keys(text)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose shingle sets are similar.

    Two texts link when ``100 * |A and B| >= percent * |A or B|`` over their
    distinct ``width``-word shingles.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id`` that
    links reach, ``set_key``, equal for texts with equal shingle sets, and
    ``stays``, true for one ``doc_id`` and ``set_key`` of each group and for
    texts without shingles.  Null, empty and blank texts have no shingles and stand
    alone; rows that repeat a ``doc_id`` each keep their own row and group; a
    null ``doc_id`` never names a group that has another id.  Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    shape = "doc_id long, n_shingles long, set_key long, sketch binary"
    sets = stored(docs.mapInArrow(partial(_describe, width=width, percent=percent), shape), "sets")
    keys = stored(
        sets.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")),
        "keys",
    )
    largest = keys.agg(F.max("n")).first()[0] or 0
    lows = size_bands(largest, percent)
    edges = F.array(*[F.lit(int(x)) for x in lows])
    band = F.size(F.filter(edges, lambda x: x <= F.col("n"))) - 1
    held = dict(keys.groupBy(band.alias("band")).count().collect())
    plan = {
        k: allocate(int(lows[k]), int(lows[k + 1]) - 1, held.get(k, 0) + held.get(k - 1, 0), percent)
        for k in range(len(lows) - 1)
    }
    entries = sum(
        n * 2 * (plan[k][0] + plan[k][1] + (int(lows[k]) if plan[k][1] else 0)) for k, n in held.items()
    )
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // ENTRIES_PER_SHARD)
    filed = docs.select("text").mapInArrow(
        partial(_file, width=width, percent=percent, lows=lows, plan=plan, shards=shards), "shard long, entries binary"
    )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [set_key(s) if len(s) else None for s in shingle_sets(batch.column(0), width)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column(0)], names=["set_key", "body"])

    def bodies(wanted: DataFrame) -> DataFrame:
        holders = keys.join(wanted, "set_key", "left_semi").select(F.col("doc_id").alias("holder")).distinct()
        texts = docs.join(holders, docs["doc_id"].eqNullSafe(holders["holder"]), "left_semi").select("text")
        return texts.mapInArrow(keyed, "set_key long, body string").where("set_key is not null")

    roots = group_similar(filed, sets.where("set_key is not null").select("set_key", "sketch"), bodies, width, percent)
    named = keys.join(roots, keys["set_key"] == roots["node"], "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root")
    )
    here = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "set_key")
    smallest = stored(named.groupBy("root").agg(F.min(here).alias("first")), "groups")
    named = stored(named.join(smallest, "root").select("set_key", "first"), "named")
    first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.set_key") == F.col("set_key"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), "set_key",
        (F.col("set_key").isNull() | first).alias("stays"),
    )


def similar_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 90 % of their three-word shingles."""
    groups = similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
