"""Compare sets that meet in a bucket, however many share it, and group the similar ones.

Sets are filed under bucket numbers chosen so that similar sets share one.  In
a crowded bucket the first round compares every member only with the bucket's
hub; a second round compares the members that are still in different
components.  Thus the pairs of a large group of near copies are never listed,
yet no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnilens.llm.components import connected_components
from omnilens.llm.stored import stored
from omnilens.llm.words import mix, shingle_sets

# Buckets up to this size list all their pairs at once.
SMALL_BUCKET = 8
# Entries that one task sorts in memory.
ENTRIES_PER_SHARD = 2_000_000
# Pairs that a task judges together, which bounds its memory beside the entries.
PAIRS_AT_ONCE = 250_000


def set_key(members: np.ndarray) -> int:
    """64-bit identity of a shingle set, as a signed integer."""
    return int(mix(members + np.uint64(len(members))).sum(dtype=np.uint64).astype(np.int64))


def sketch(members: np.ndarray) -> bytes:
    """Parities of a set's members over at least twice as many places as members.

    Each member in which two sets differ changes one place, so the number of
    changed places never exceeds that of differing members, and for unrelated
    sets comes close to it.
    """
    places = max(64, 1 << (2 * len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def set_keys(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """:func:`set_key` of several sets, none empty, that follow each other in ``members``."""
    if not len(sizes):
        return np.empty(0, np.int64)
    own = mix(members + np.repeat(sizes, sizes).astype(np.uint64))
    return np.add.reduceat(own, np.cumsum(sizes) - sizes).astype(np.int64)


def set_sketches(members: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """:func:`sketch` of several sets that follow each other in ``members``."""
    places = np.array([max(64, 1 << (2 * n - 1).bit_length()) for n in sizes.tolist()], np.int64)
    ends = np.cumsum(places)
    own = (members & np.repeat(places - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends - places, sizes)
    odd = np.bincount(own, minlength=places.sum()) & 1
    bits = np.packbits(odd.astype(np.uint8), bitorder="little")
    offsets = np.r_[0, ends // 8].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(bits)])


def folded(sketches: Sequence[bytes]) -> np.ndarray:
    """Sketches of different lengths, folded to the shortest, one row each."""
    least = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, least // 8), axis=0) for s in sketches])


ENTRY = np.dtype([("bucket", "<u8"), ("key", "<i8"), ("parity", "<u8"), ("size", "<i4")])


def ordered(entries: np.ndarray) -> np.ndarray:
    """Distinct entries by bucket, then key."""
    entries = entries[np.lexsort((entries["key"], entries["bucket"]))]
    same = (entries["bucket"][1:] == entries["bucket"][:-1]) & (entries["key"][1:] == entries["key"][:-1])
    return entries[np.r_[True, ~same]] if len(entries) else entries


def entries_of(members: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """One entry of the set ``members`` for each of ``buckets``."""
    entries = np.empty(len(buckets), ENTRY)
    entries["bucket"], entries["key"], entries["size"] = buckets, set_key(members), len(members)
    entries["parity"] = np.bitwise_xor.reduce(np.uint64(1) << (members & np.uint64(63)))
    return entries


def blocks(held: list[np.ndarray], shards: int) -> pa.RecordBatch:
    """The held entries, one row per shard."""
    entries = ordered(np.concatenate(held))
    shard = (entries["bucket"] >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    which, starts = np.unique(shard[order], return_index=True)
    parts = np.split(entries[order], starts[1:])
    return pa.RecordBatch.from_arrays(
        [pa.array(which.astype(np.int64)), pa.array([p.tobytes() for p in parts], pa.binary())],
        names=["shard", "entries"],
    )


def _plausible(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Pairs that sizes and parities leave possible.

    Each shingle in which two sets differ changes one bit of the parity, so
    more changed bits than allowed differences rule a pair out for certain.
    """
    small, large = np.minimum(a["size"], b["size"]), np.maximum(a["size"], b["size"])
    most = (small.astype(np.int64) + large) * (100 - percent) // (100 + percent)
    changed = np.bitwise_count(a["parity"] ^ b["parity"])
    return (small.astype(np.int64) * 100 >= large.astype(np.int64) * percent) & (changed <= most) & (a["key"] != b["key"])


def _meet(groups: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of one shard, and the members of its crowded buckets."""
    entries = ordered(np.concatenate([np.frombuffer(x.as_py(), ENTRY) for g in groups for x in g.column(1)]))
    starts = np.flatnonzero(np.r_[True, entries["bucket"][1:] != entries["bucket"][:-1]])
    counts = np.diff(np.r_[starts, len(entries)])
    pairs = []

    def keep(i: np.ndarray, j: np.ndarray) -> None:
        a, b = entries[i], entries[j]
        ok = _plausible(a, b, percent)
        pairs.append(np.stack([np.minimum(a["key"], b["key"]), np.maximum(a["key"], b["key"]), a["size"] + b["size"]], axis=1)[ok])

    for step in range(1, SMALL_BUCKET):
        for_step = (counts > step) & (counts <= SMALL_BUCKET)
        if not for_step.any():
            continue
        base, room = starts[for_step], counts[for_step] - step
        i = np.repeat(base, room) + np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
        for at in range(0, len(i), PAIRS_AT_ONCE):
            keep(i[at : at + PAIRS_AT_ONCE], i[at : at + PAIRS_AT_ONCE] + step)
    crowded = []
    for start, count in zip(starts[counts > SMALL_BUCKET], counts[counts > SMALL_BUCKET], strict=True):
        members = np.arange(start, start + count)
        # The hub is the member whose parity lies closest to the majority's.
        bits = (entries["parity"][members][:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        centre = bits.mean(axis=0) > 0.5
        hub = members[np.argmin((bits != centre).sum(axis=1))]
        keep(members, np.full(count, hub))
        crowded.append(entries[members])
    found = np.concatenate(pairs) if pairs else np.empty((0, 3), np.int64)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    found = found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][: len(found)]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.nulls(len(found), pa.int64()), pa.array(found[:, 2])],
        names=["a", "b", "bucket", "size"],
    )
    for members in crowded:
        bucket, size = (pa.array(members[c].astype(np.int64)) for c in ("bucket", "size"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(members["key"]), pa.nulls(len(members), pa.int64()), bucket, size], names=["a", "b", "bucket", "size"]
        )


def _meet_again(groups: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of one crowded bucket whose members are still in different components."""
    table = pa.Table.from_batches(list(groups)).sort_by("root")
    key, size, root = (table[c].to_numpy() for c in ("a", "size", "root"))
    bits = folded(table["sketch"].to_pylist())
    ends = np.searchsorted(root, root, "right")
    for i in np.flatnonzero(ends < len(root)):
        other = slice(ends[i], None)
        small, large = np.minimum(size[i], size[other]), np.maximum(size[i], size[other])
        changed = np.bitwise_count(bits[i] ^ bits[other]).sum(axis=1)
        ok = (small * 100 >= large * percent) & (changed * (100 + percent) <= (small + large) * (100 - percent))
        if ok.any():
            others = key[other][ok]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(key[i], others)), pa.array(np.maximum(key[i], others))], names=["a", "b"]
            )


def _close(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches leave them possible; ``size`` is the sum of their sizes."""
    for batch in batches:
        changed = []
        for two in zip(batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True):
            left, right = folded(two)
            changed.append(int(np.bitwise_count(left ^ right).sum()))
        ok = np.array(changed) * (100 + percent) <= batch["size"].to_numpy() * (100 - percent)
        yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))


def _verify(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True):
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= percent * (len(left) + len(right) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _similar(pairs: DataFrame, bodies: Callable[[DataFrame], DataFrame], width: int, percent: int) -> DataFrame:
    """The candidate pairs whose texts are similar, compared exactly."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    texts = stored(bodies(wanted).groupBy("set_key").agg(F.min("body").alias("body")), "texts")
    left = texts.select(F.col("set_key").alias("a"), F.col("body").alias("left"))
    right = texts.select(F.col("set_key").alias("b"), F.col("body").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return stored(both.mapInArrow(partial(_verify, width=width, percent=percent), "a long, b long"), "links")


def group_similar(
    filed: DataFrame, sketches: DataFrame, bodies: Callable[[DataFrame], DataFrame], width: int, percent: int
) -> DataFrame:
    """Components of the sets in ``filed`` (blocks of entries by ``shard``).

    ``sketches`` holds the :func:`sketch` of every set (``set_key``, ``sketch``),
    and ``bodies`` maps a table of set keys to their texts (``set_key``, ``body``).
    Returns ``node`` and ``root`` for every set that is similar to another.
    """

    def meet(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _meet(groups, percent)

    def meet_again(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _meet_again(groups, percent)

    shape = "a long, b long, bucket long, size long"
    met = stored(filed.groupBy("shard").applyInArrow(meet, shape), "met")
    own = stored(sketches.groupBy("set_key").agg(F.min("sketch").alias("sketch")), "sketches")
    pairs = met.where("b is not null").select("a", "b", "size").distinct()
    for side, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(own.select(F.col("set_key").alias(side), F.col("sketch").alias(name)), side)
    pairs = stored(pairs.mapInArrow(partial(_close, percent=percent), "a long, b long"), "pairs")
    links = _similar(pairs, bodies, width, percent)
    roots = connected_components(links)
    crowded = met.where("b is null").drop("b")
    if crowded.isEmpty():
        return roots
    labelled = crowded.join(roots, crowded["a"] == roots["node"], "left").join(own, F.col("a") == own["set_key"])
    labelled = labelled.select("a", "bucket", "size", F.coalesce("root", "a").alias("root"), "sketch")
    again = stored(labelled.groupBy("bucket").applyInArrow(meet_again, "a long, b long").distinct(), "again")
    if again.isEmpty():
        return roots
    return connected_components(links.union(_similar(again, bodies, width, percent)))
