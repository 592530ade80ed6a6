"""Find phrases whose words stand together more often than chance.

The text is parsed into chunks that begin at certain words, chosen by their
hash, so that equal passages give equal chunks wherever they stand.  A chunk
runs on into the next one by one word less than the longest phrase; phrases are
counted where they begin, so an overlap counts once.  Phrases are then counted
in the distinct chunks only, each weighted by how often it was parsed.

Counting goes from single words to longer phrases, and a phrase is looked at
only if both of the phrases one word shorter in it are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.llm.arrays import Shards, mapped_folder, save, shard_of
from omnilens.llm.stored import stored
from omnilens.llm.words import mix, runs, word_hashes, word_places

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = ".,;:!?\x0b\x0c\r"
# One word in this many begins a chunk.
CHUNK_WORDS = 16
# Text and phrases that a task works on at once, and entries that one task sums up.
GATHERED_BYTES = 1 << 23
HELD_ENTRIES = 1 << 22
ENTRIES_PER_SHARD = 4_000_000
# What is kept for each phrase: its hash, its count and the smallest mark of a chunk that holds it.
KINDS = {"keys": "<u8", "counts": "<i8", "marks": "<u2"}
BLOCK = "shard long, keys binary, counts binary, marks binary"


def _cut(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Chunks of the pieces of text, and the number of words that each has for its own."""
    for batch in batches:
        pieces = batch.column(1)
        hashes, bounds = word_hashes(pieces)
        first, last = word_places(pieces)
        begins = hashes % np.uint64(CHUNK_WORDS) == 0
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(begins)
        row = np.searchsorted(bounds, start, "right") - 1
        own = np.diff(np.r_[start, len(hashes)])
        end = np.minimum(start + own + longest - 1, bounds[row + 1])
        texts = pieces.to_pylist()
        chunks = [texts[r][a:b] for r, a, b in zip(row.tolist(), first[start].tolist(), last[end - 1].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), pa.array(chunks, pa.string()), pa.array(own)], names=["lang", "chunk", "words"]
        )


def parsed(docs: DataFrame, longest: int) -> DataFrame:
    """The distinct chunks: ``lang``, ``chunk``, ``words`` (its own) and ``times``."""
    text = F.translate(F.coalesce("text", F.lit("")), LETTERS + BREAKS + "\t", LETTERS.lower() + "\n" * len(BREAKS) + " ")
    pieces = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.explode(F.split(text, "\n")).alias("piece"))
    chunks = pieces.where("piece <> ''").mapInArrow(partial(_cut, longest=longest), "lang string, chunk string, words long")
    return stored(chunks.groupBy("lang", "chunk", "words").agg(F.count("*").alias("times")), "chunks")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, put together to larger ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > GATHERED_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


class Phrases:
    """Hashes of the phrases of a batch of chunks, by length."""

    def __init__(self, batch: pa.RecordBatch):
        self.hashes, self.bounds = word_hashes(batch["chunk"])
        self.chunk = np.repeat(np.arange(len(batch)), np.diff(self.bounds))
        self.own, self.times = batch["words"].to_numpy(), batch["times"].to_numpy()
        # A chunk's mark follows from its words, so it is the same in every job.
        sums = np.r_[np.uint64(0), np.cumsum(self.hashes)][self.bounds]
        self.marks = (mix(np.diff(sums)) >> np.uint64(48)).astype(np.uint16)
        langs = batch["lang"].dictionary_encode()
        salts = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
        self.salt = np.array(salts, np.uint64)[langs.indices.to_numpy()]

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that begin at these words."""
        return mix(runs(self.hashes, length)[starts] ^ self.salt[self.chunk[starts]])

    def inside(self, length: int) -> np.ndarray:
        """Words at which a phrase of this length begins and is the chunk's own."""
        start = np.arange(max(0, len(self.hashes) - length + 1))
        chunk = self.chunk[start]
        return start[(start < self.bounds[chunk] + self.own[chunk]) & (start + length <= self.bounds[chunk + 1])]


def _known(frequent: Shards, keys: np.ndarray) -> np.ndarray:
    """Positions of ``keys`` among the frequent phrases, or -1."""
    distinct, back = np.unique(keys, return_inverse=True)
    return frequent.find(distinct)[back]


def _summed(keys: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts, marks = keys[order], counts[order], marks[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    if not len(first):
        return keys, counts, marks
    return keys[first], np.add.reduceat(counts, first), np.minimum.reduceat(marks, first)


def _tally(batches: Iterator[pa.RecordBatch], length: int, shorter: Shards | None, shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of one length whose shorter ones are all frequent, dealt to shards."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def block() -> pa.RecordBatch:
        columns = _summed(*(np.concatenate(c) for c in zip(*held, strict=True)))
        which, starts = np.unique(shard_of(columns[0], shards), return_index=True)
        parts = [pa.array([p.tobytes() for p in np.split(c, starts[1:])][: len(which)], pa.binary()) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(which.astype(np.int64)), *parts], names=["shard", *KINDS])

    for batch in _gathered(batches):
        phrases = Phrases(batch)
        start = phrases.inside(length)
        for shift in (0, 1) if shorter else ():
            start = start[_known(shorter, phrases.at(start + shift, length - 1)) >= 0]
        chunk = phrases.chunk[start]
        held.append(_summed(phrases.at(start, length), phrases.times[chunk], phrases.marks[chunk]))
        if sum(len(h[0]) for h in held) > HELD_ENTRIES:
            yield block()
            held = []
    if held:
        yield block()


def _total(folder: str, length: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that adds up the counts of one shard and saves the frequent phrases."""

    def total(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(groups))
        shard = table["shard"][0].as_py()
        columns = _summed(*(np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[c]]) for c, kind in KINDS.items()))
        often = columns[1] >= least
        for name, values in zip(KINDS, columns, strict=True):
            save(folder, f"{name}{length}", shard, values[often])
        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([int(often.sum())])], names=["shard", "size"])

    return total


def frequent_phrases(chunks: DataFrame, longest: int, least: int) -> list[Shards]:
    """For each length from one word on, the hashes and counts of the phrases that occur ``least`` times."""
    folder = mapped_folder(chunks.sparkSession, "phrases")
    shards = (chunks.agg(F.sum("words")).first()[0] or 0) // ENTRIES_PER_SHARD + 1
    found: list[Shards] = []
    for length in range(1, longest + 1):
        tally = partial(_tally, length=length, shorter=found[-1] if found else None, shards=shards)
        sizes = np.zeros(shards + 1, np.int64)
        for shard, size in chunks.mapInArrow(tally, BLOCK).groupBy("shard").applyInArrow(_total(folder, length, least), "shard long, size long").collect():
            sizes[shard + 1] = size
        found.append(Shards(folder, f"keys{length}", np.cumsum(sizes)))
    return found


def _spelt(batches: Iterator[pa.RecordBatch], frequent: list[Shards]) -> Iterator[pa.RecordBatch]:
    """The text and count of every frequent phrase, from the chunks with the smallest mark that hold it."""
    for batch in _gathered(batches):
        phrases, texts = Phrases(batch), batch["chunk"].to_pylist()
        first, last = word_places(batch["chunk"])
        begun = np.ones(len(phrases.hashes), np.bool_)
        for length, table in enumerate(frequent, 1):
            start = phrases.inside(length)
            # Only what begins with a frequent phrase can be one.
            start = start[begun[start]]
            known = _known(table, phrases.at(start, length))
            start, known = start[known >= 0], known[known >= 0]
            begun[:] = False
            begun[start] = True
            if not len(known):
                break
            distinct, back = np.unique(known, return_inverse=True)
            own = table.take(distinct, f"marks{length}")[back] == phrases.marks[phrases.chunk[start]]
            new, at = np.unique(known[own], return_index=True)
            if not len(new):
                continue
            start = start[own][at]
            chunk = phrases.chunk[start]
            places = zip(chunk.tolist(), first[start].tolist(), last[start + length - 1].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["lang"].take(pa.array(chunk)),
                    pa.array([texts[c][a:b] for c, a, b in places], pa.string()),
                    pa.array(np.full(len(new), length)),
                    pa.array(table.take(new, f"counts{length}")),
                ],
                names=["lang", "phrase", "words", "a"],
            )


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together.

    ``docs`` has ``lang`` (null: ``und``) and ``text``.  Words stand between
    spaces and tabs, with A-Z lower-cased; sentence marks and line ends stop a
    phrase.  A phrase of 2 to ``longest`` words that occurs ``least`` times
    scores ``1000 * a * n / (l * r)``, rounded down: ``a`` counts the phrase,
    ``n`` all words of the language, ``l`` and ``r`` the two parts of the cut
    that gives the lowest score.  Phrases inside a longer one that occurs at
    least ``covered`` percent as often are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``, ties by ``a`` and then by the phrase.  Null and empty texts have
    no words, repeated rows count each, other columns are ignored, and an empty
    table gives an empty result.
    """
    chunks = parsed(docs, longest)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n"))
    frequent = frequent_phrases(chunks, longest, least)
    found = chunks.mapInArrow(partial(_spelt, frequent=frequent), "lang string, phrase string, words long, a long")
    found = stored(found.withColumn("phrase", F.regexp_replace("phrase", " +", " ")).distinct(), "frequent-phrases")

    # Phrases in between occur at least as often as the longest, so one word more is enough to look at.
    word = F.split("phrase", " ")
    parts = F.array(F.array_join(F.slice(word, 1, F.col("words") - 1), " "), F.array_join(F.slice(word, 2, F.col("words") - 1), " "))
    longer = found.where("words > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = found.where("words > 1").join(longer, ["lang", "phrase"], "left")
    kept = kept.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.array_join(F.slice(word, F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(word, F.col("k") + 1, F.col("words")), " "))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    # Products of counts may need more than 64 bits.
    score = F.expr("(1000BD * cast(a as decimal(18,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
