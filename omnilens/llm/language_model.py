"""Interpolated modified Kneser-Ney language model over word pairs.

Spark counts words and word pairs in two passes.  Every task sums its own counts
first and sends them in blocks dealt by hash, so frequent words cost each task
one entry.  The counts are stored as sorted hash arrays in the shared folder;
scoring tasks map them into memory and look up a whole batch at a time.

A word's probability after the word before it is its discounted share of what
followed there, plus the discounted remainder spread by how many different
words each word follows.  The model grows with the corpus; nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.llm.arrays import Shards, mapped_folder, save, shard_of
from omnilens.llm.stored import stored
from omnilens.llm.words import mix, slices, word_hashes

# Closes every text and is predicted like a word; no word hashes to it in practice.
END = np.uint64(0x5EED0FE11D)
# Tokens that one task counts before it sends what it has.
HELD_TOKENS = 4_000_000
BLOCK = "shard long, keys binary, counts binary"
# Of each word: occurrences as first of a pair, different words seen once, twice and more often after it, different words before it.
WORD = np.dtype([("total", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("before", "<u4")])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and the bounds of the texts."""
    found, bounds = word_hashes(texts)
    return np.insert(found, bounds[1:], END), bounds + np.arange(len(bounds))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their summed counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def blocks(held: list[np.ndarray], shards: int) -> pa.RecordBatch:
    """Counts of the held keys, one row per shard."""
    keys, counts = np.unique(np.concatenate(held), return_counts=True)
    of = shard_of(keys, shards)
    which, starts = np.unique(of, return_index=True)
    ends = np.r_[starts[1:], len(keys)]
    spans = list(zip(starts, ends, strict=True))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(which.astype(np.int64)),
            pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
        ],
        names=["shard", "keys", "counts"],
    )


def merged(groups: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
    """Shard number, sorted keys and counts of all blocks of one shard."""
    shard, keys, counts = 0, [], []
    for batch in groups:
        for row in batch.to_pylist():
            shard = row["shard"]
            keys.append(np.frombuffer(row["keys"], np.uint64))
            counts.append(np.frombuffer(row["counts"], np.uint32))
    return shard, *summed(np.concatenate(keys), np.concatenate(counts).astype(np.uint64))


def counted(docs: DataFrame, keys_of, shards: int) -> DataFrame:
    """Blocks of counts of the keys that ``keys_of`` finds in each batch of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for part in slices(batches):
            held.append(keys_of(part.column(0)))
            waiting += len(held[-1])
            if waiting >= HELD_TOKENS:
                yield blocks(held, shards)
                held, waiting = [], 0
        if waiting:
            yield blocks(held, shards)

    return docs.select("text").mapInArrow(count, BLOCK)


def discounts(of: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many keys have count 1, 2, 3 and 4."""
    plain = np.array([0, 0.5, 1.0, 1.5])
    if not of.all():
        return plain
    share = of[0] / (of[0] + 2 * of[1])
    exact = np.array([0, *(i - (i + 1) * share * of[i] / of[i - 1] for i in (1, 2, 3))])
    return np.where((exact > 0) & (exact <= np.arange(4)), exact, plain)


def small_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: where its arrays lie, and the figures that every probability needs."""

    words: Shards
    pairs: Shards
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    different_pairs: int
    spare: float

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of each text, by the word shares alone and by the model."""
        found, bounds = tokens(texts)
        names, at = np.unique(found, return_inverse=True)
        ids = self.words.find(names)
        known, size = ids >= 0, int(self.words.starts[-1])
        count, word = np.zeros(len(names) + 1, np.uint64), np.zeros(len(names) + 1, WORD)
        order = np.argsort(ids[known])
        place = np.flatnonzero(known)[order]
        if len(place):
            count[place] = self.words.take(ids[place], "counts")
            word[place] = self.words.take(ids[place], "about")
        # The last entry stands for what comes before the first word of a text.
        before = np.r_[len(names), at[:-1]]
        before[bounds[:-1]] = len(names)
        ids = np.r_[ids, size]
        word[-1] = self.words.shard(0, "start")[0] if size else word[-1]

        follows = word["before"].astype(np.float64)
        alone = np.maximum(follows - self.word_discounts[np.minimum(word["before"], 3)], 0) + self.spare
        alone = alone / self.different_pairs if self.different_pairs else np.ones(len(alone))
        left = sum(self.pair_discounts[i + 1] * word[k] for i, k in enumerate(("once", "twice", "more")))
        total = word["total"].astype(np.float64)
        free = np.where(total > 0, left / np.maximum(total, 1), 1.0)

        both = (ids[before] >= 0) & (ids[at] >= 0)
        keys, where = np.unique(pair_keys(ids[before][both], ids[at][both]), return_inverse=True)
        spots = self.pairs.find(keys)
        seen = np.zeros(len(keys))
        seen[spots >= 0] = self.pairs.take(spots[spots >= 0], "pair_counts") if (spots >= 0).any() else 0
        share = np.zeros(len(found))
        share[both] = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3).astype(np.int64)], 0)[where]
        chance = share / np.maximum(total[before], 1) + free[before] * alone[at]
        base = np.log10((count + 1.0) / (self.tokens + size + 1))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, bounds[:-1]) if len(texts) else values[:0]

        return {
            "n_tokens": np.diff(bounds), "n_known": per_text((count[at] > 0).astype(np.int64)),
            "base_score": per_text(base[at]), "score": per_text(np.log10(chance)),
        }


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Scrambled keys of pairs of word numbers; different pairs have different keys."""
    return mix((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64))


def _undo(x: np.ndarray, shift: int) -> np.ndarray:
    out = x
    for _ in range(64 // shift):
        out = x ^ (out >> np.uint64(shift))
    return out


def pair_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of keys made by :func:`pair_keys`."""
    x = _undo(keys, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = _undo(x, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    x = _undo(x, 30)
    return (x >> np.uint64(32)).astype(np.int64), (x & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _starts(rows: list, shards: int) -> np.ndarray:
    sizes = np.zeros(shards, np.int64)
    for row in rows:
        sizes[row["shard"]] = row["size"]
    return np.r_[0, np.cumsum(sizes)]


def _store_about(groups: Iterator[pa.RecordBatch], words: Shards) -> Iterator[pa.RecordBatch]:
    """Store what the pairs say about the words of one shard; yields how many follow 1, 2, 3 and 4 words."""
    last, about = len(words.starts) - 1, None
    for batch in groups:
        for row in batch.to_pylist():
            if about is None:
                shard = row["part"]
                low, high = (words.starts[shard : shard + 2]) if shard < last else (words.starts[-1], words.starts[-1] + 1)
                about = np.zeros(high - low, WORD)
            part, spot = np.frombuffer(row["about"], WORD), np.frombuffer(row["ids"], np.int64) - low
            for field in WORD.names:
                about[field][spot] += part[field]
    # What comes before the first word of a text has an entry of its own behind all words.
    save(words.folder, *(("about", shard) if shard < last else ("start", 0)), about)
    yield pa.RecordBatch.from_pylist([{"few": small_counts(about["before"][about["before"] > 0]).tolist()}])


def fit(docs: DataFrame) -> LanguageModel:
    """Count the texts of ``docs`` (``text``) and store the model in the shared folder.

    Null and empty texts count as texts without words.  An empty table gives a
    model that knows no word.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = mapped_folder(spark, "language-model")

    def store_words(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = merged(groups)
        save(folder, "words", shard, keys)
        save(folder, "counts", shard, counts)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "size": len(keys), "total": int(counts.sum())}])

    rows = counted(docs, lambda texts: tokens(texts)[0], shards).groupBy("shard").applyInArrow(
        store_words, "shard long, size long, total long"
    ).collect()
    words = Shards(folder, "words", _starts(rows, shards))
    size = int(words.starts[-1])
    if size >= 1 << 32:
        raise ValueError("more than 2**32 different words; fit one model per language or part of the corpus")

    def word_pairs(texts: pa.Array) -> np.ndarray:
        found, bounds = tokens(texts)
        names, at = np.unique(found, return_inverse=True)
        ids = words.find(names)[at]
        before = np.r_[size, ids[:-1]]
        before[bounds[:-1]] = size
        return pair_keys(before, ids)

    def store_pairs(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts = merged(groups)
        save(folder, "pairs", shard, keys)
        save(folder, "pair_counts", shard, counts.astype(np.uint32))
        first, second = pair_of(keys)
        ids, at = np.unique(np.r_[first, second], return_inverse=True)
        about, front, back = np.zeros(len(ids), WORD), at[: len(keys)], at[len(keys) :]
        about["total"] = np.bincount(front, weights=counts, minlength=len(ids))
        for field, chosen in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            about[field] = np.bincount(front[chosen], minlength=len(ids))
        about["before"] = np.bincount(back, minlength=len(ids))
        cuts = np.searchsorted(ids, np.r_[words.starts, size + 1])
        sums = {"shard": shard, "size": len(keys), "few": small_counts(counts).tolist()}
        yield pa.RecordBatch.from_pylist([
            sums | {"part": i, "ids": ids[cuts[i] : cuts[i + 1]].tobytes(), "about": about[cuts[i] : cuts[i + 1]].tobytes()}
            for i in np.flatnonzero(np.diff(cuts)).tolist()
        ])

    def store_about(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _store_about(groups, words)

    found = counted(docs, word_pairs, shards).groupBy("shard").applyInArrow(
        store_pairs, "shard long, size long, few array<long>, part long, ids binary, about binary"
    )
    found = stored(found, "word-pairs")
    sizes = found.select("shard", "size", "few").distinct().collect()
    few = found.select("part", "ids", "about").groupBy("part").applyInArrow(store_about, "few array<long>").collect()
    pair_few, word_few = (np.sum([r["few"] for r in x] or [[0] * 4], axis=0) for x in (sizes, few))
    less = discounts(word_few)
    spread = less[1:] @ np.array([word_few[0], word_few[1], size - word_few[0] - word_few[1]])
    pairs = Shards(folder, "pairs", _starts(sizes, shards))
    return LanguageModel(
        words, pairs, sum(r["total"] for r in rows), discounts(pair_few), less, int(pairs.starts[-1]), spread / (size + 1)
    )


def scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the model has seen), ``base_score`` (log10 probability by smoothed word
    shares alone) and ``score`` (log10 probability by the model).  Null and
    empty texts hold only their end; repeated rows are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            found = model.scores(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    shape = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(score, shape)


def held_out(doc_id: Column) -> Column:
    """True for every seventh document by checksum; the model never learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
