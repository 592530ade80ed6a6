"""Find benchmark passages inside training documents, allowing for edits.

A passage is any stretch of an item, 100 characters long or the whole of a
shorter item.  A copy of ``m`` characters with at most ``k`` edits keeps at least
``m + 1 - q * (k + 1)`` of its q-grams (the q-gram lemma), all within ``k``
diagonals of each other.  Positions of a document whose q-gram occurs in no item
are ruled out with a bit table; the other shared q-grams are counted in
overlapping diagonal bands, for every stretch of an item at once.  Stretches that
reach the bound are verified by a banded alignment.

The items are indexed by Spark tasks, in parts of bounded size that are stored
in the shared folder and memory-mapped by the tasks that search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.llm.arrays import mapped_folder, save

GRAM = 8
# Characters of benchmark text that one part of the index holds.
INDEX_CHARS = 4_000_000
# Characters of documents that a task searches at once.
SEARCH_CHARS = 1 << 21
PARTS = ("ids", "grams", "owner", "place", "table", "letters", "starts")
MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("edits", pa.int32())])
MATCHES = "array<struct<item_id:long,start:int,length:int,edits:int>>"
# Stands between texts that are searched together; no character has this number.
GAP = np.array([0xFFFFFFFF], np.uint32)


def normal(text: str | None) -> str:
    """Lower-cased text with every run of white space as one space."""
    return " ".join(text.lower().split()) if text else ""


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` characters from each position."""
    h = points.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0xD6E8FEB86659FD93)):
        if len(h) <= step:
            return h[:0]
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
    return h


def alignment_cost(passage: np.ndarray, region: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a stretch of ``region``, and its end.

    Only the first ``width`` diagonals are computed; the stretch may start on
    any of them.
    """
    padded = np.full(len(passage) + width + 1, 0xFFFFFFFF, np.uint32)
    padded[: min(len(region), len(padded))] = region[: len(padded)]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(passage):
        changed = row + (padded[i : i + width] != letter)
        dropped = np.r_[row[1:], len(passage)] + 1
        row = np.minimum(changed, dropped)
        row = np.minimum.accumulate(row - steps) + steps
    best = int(row.argmin())
    return int(row[best]), min(len(passage) + best, len(region))


class PassageIndex:
    """Q-grams of some benchmark items, and the search for their passages."""

    def __init__(self, arrays: dict[str, np.ndarray], length: int, edit_rate: float):
        self.ids, self.grams, self.owner, self.place, self.table, self.letters, self.starts = (arrays[p] for p in PARTS)
        # Length, edits and shared q-grams of the passages of each item.
        self.sizes = np.minimum(np.diff(self.starts), length)
        self.budgets = (self.sizes * edit_rate).astype(np.int64)
        self.needs = self.sizes + 1 - GRAM * (self.budgets + 1)
        # Few q-grams are left of a short item with edits; it counts only as an exact copy.
        short = self.needs < GRAM
        self.budgets[short], self.needs[short] = 0, self.sizes[short] + 1 - GRAM

    @staticmethod
    def build(items: list[tuple[int, str]]) -> dict[str, np.ndarray]:
        """Arrays of the index over normalised items of at least ``GRAM`` characters."""
        letters = [codes(text) for _, text in items]
        grams = [gram_hashes(p) for p in letters]
        flat = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        bits = int(np.clip(np.ceil(np.log2(len(flat) + 1)) + 6, 16, 27))
        table = np.zeros(1 << bits, np.bool_)
        table[flat >> np.uint64(64 - bits)] = True
        places = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])
        return {
            "ids": np.array([i for i, _ in items], np.int64),
            "grams": flat[order],
            "owner": np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)[order],
            "place": places[order],
            "table": table,
            "letters": np.concatenate([np.empty(0, np.uint32), *letters]),
            "starts": np.cumsum([0, *[len(p) for p in letters]]),
        }

    def _near(self, seen: np.ndarray) -> np.ndarray:
        """Positions with a known q-gram in stretches that hold enough of them for the least demanding item."""
        span = min(int((self.sizes + self.budgets).max()), len(seen))
        sums = np.r_[0, np.cumsum(seen)]
        dense = np.flatnonzero(sums[span:] - sums[:-span] >= self.needs.min())
        cover = np.bincount(dense, minlength=len(seen) + 1) - np.bincount(dense + span, minlength=len(seen) + 1)
        return np.flatnonzero(seen & (np.cumsum(cover[:-1]) > 0))

    def search(self, points: np.ndarray, bounds: np.ndarray) -> list[tuple[int, dict]]:
        """Best match of each item in each text; text ``i`` lies between ``bounds[i]`` and the gap before ``bounds[i + 1]``."""
        grams = gram_hashes(points)
        if not len(self.grams) or not len(grams):
            return []
        bits = len(self.table).bit_length() - 1
        at = self._near(self.table[grams >> np.uint64(64 - bits)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        counts = high - low
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner, place = self.owner[entry], self.place[entry]
        longest = int(np.diff(self.starts).max())
        # Bands as wide as two budgets start every budget + 1 diagonals, so a copy stays inside one.
        band = (np.repeat(at, counts) - place + longest) // (self.budgets[owner] + 1) + 1
        width = len(points) + longest + 2
        cells = np.concatenate([owner * width + band, owner * width + band - 1]) * longest + np.r_[place, place]
        # A q-gram of an item counts once in a band, however often the text repeats it.
        cells = np.unique(cells)
        owner = cells // longest // width
        shared = np.searchsorted(cells, cells + np.minimum(self.sizes[owner] - GRAM, longest - 1 - cells % longest), "right") - np.arange(len(cells))
        good = np.flatnonzero(shared >= self.needs[owner])
        # Stretches that keep most q-grams have the fewest edits.
        found: dict[tuple[int, int], dict] = {}
        for i in good[np.argsort(-shared[good], kind="stable")].tolist():
            item, band, first = int(owner[i]), int(cells[i]) // longest % width, int(cells[i]) % longest
            size, most = int(self.sizes[item]), int(self.budgets[item])
            begin, end = self.starts[item], self.starts[item + 1]
            first = min(first, int(end - begin) - size)
            start = band * (most + 1) - longest + first - 2 * most
            text = int(np.searchsorted(bounds, max(0, start + 4 * most + size // 2), "right")) - 1
            if (text, item) in found or text >= len(bounds) - 1:
                continue
            start, stop = max(start, int(bounds[text])), int(bounds[text + 1]) - 1
            room = 6 * most + 2
            edits, last = alignment_cost(self.letters[begin + first : begin + first + size], points[start : min(start + size + room, stop)], room)
            if edits <= most:
                at_char = max(0, start + last - size - int(bounds[text]))
                found[text, item] = {"item_id": int(self.ids[item]), "start": at_char, "length": size, "edits": edits}
        return [(text, match) for (text, _), match in sorted(found.items(), key=lambda f: f[0])]


@lru_cache(maxsize=64)
def _stored_index(folder: str, part: int, length: int, edit_rate: float) -> PassageIndex:
    return PassageIndex({p: np.load(f"{folder}/{p}-{part}.npy", mmap_mode="r") for p in PARTS}, length, edit_rate)


def passage_indexes(benchmark: DataFrame, length: int = 100, edit_rate: float = 0.05) -> list[tuple]:
    """Index all items (``item_id``, ``text``) in the shared folder; returns the keys of its parts.

    Null ids and texts, and items under ``GRAM`` characters, which chance alone
    repeats, are left out.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS + 1
    folder = mapped_folder(benchmark.sparkSession, "passages")

    def store(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(groups))
        part = table["part"][0].as_py()
        texts = [normal(t) for t in table["text"].to_pylist()]
        held = [(i, t) for i, t in zip(table["item_id"].to_pylist(), texts, strict=True) if len(t) >= GRAM]
        for name, values in PassageIndex.build(held).items():
            save(folder, name, part, values)
        yield pa.RecordBatch.from_arrays([pa.array([part])], names=["part"])

    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    stored = dealt.groupBy("part").applyInArrow(store, "part long").collect()
    return [(folder, r[0], length, edit_rate) for r in stored]


def find_passages(texts: list[str | None], indexes: list[tuple]) -> list[list[dict]]:
    """Matches of every text, by item; positions refer to the normal form."""
    found: list[list[dict]] = [[] for _ in texts]
    points = [codes(normal(t)) for t in texts]
    bounds = np.cumsum([0, *[len(p) + 1 for p in points]])
    joined = np.concatenate([x for p in points for x in (p, GAP)]) if points else GAP
    for key in indexes:
        for text, match in _stored_index(*key).search(joined, bounds):
            found[text].append(match)
    return found


def benchmark_matches(text: Column, indexes: list[tuple]) -> Column:
    """Array of the benchmark items found in a text column."""

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(np.asarray(pc.utf8_length(texts).fill_null(0)), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SEARCH_CHARS)) + 1).tolist(), len(texts)]
        found = [m for a, b in zip(cuts, cuts[1:], strict=False) for m in find_passages(texts[a:b].to_pylist(), indexes)]
        return pa.array(found, pa.list_(MATCH))

    return search(text)


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``length`` of the best
    matching passage in the document's normal form (lower case, single spaces)
    and its ``edits``.  Documents without a match, with null or with empty text
    give no row; repeated documents each give theirs; an empty benchmark gives
    an empty result.  Items under eight characters are not searched.
    """
    found = docs.select("doc_id", benchmark_matches(F.col("text"), passage_indexes(benchmark)).alias("found"))
    return found.select("doc_id", F.explode("found").alias("m")).select("doc_id", "m.*")


def leaked_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in ``documents``."""
    return leaked_passages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
