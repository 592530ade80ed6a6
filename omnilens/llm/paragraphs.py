"""Find and remove text that recurs across documents, exactly or nearly.

Paragraphs are long lines, and shorter lines joined with their neighbours.  Each
gets a MinHash signature over its five-word shingles, cut into bands; paragraphs
that agree in a band are compared exactly, and the similar ones form components.
The bands are tuned so that a pair at the threshold is met with high
probability.  Of each component one occurrence stays.

A passage may also recur inside paragraphs that are otherwise different, or
across their ends.  For these, runs of words are chosen by their content alone
(winnowing): of every few successive runs the one with the smallest hash.  Two
copies of a passage thus choose the same run, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.llm.meeting import ENTRIES_PER_SHARD, ENTRY, blocks, group_similar, set_keys, set_sketches
from omnilens.llm.stored import stored
from omnilens.llm.words import line_places, mix, runs, shingles, slices, word_hashes, word_places

# Shorter paragraphs recur by nature: headings, list items, licence lines.
MIN_WORDS = 40
# One of so many successive runs of words is chosen, so every repeated passage
# that is longer than a paragraph's least length by ten words is found.
WINDOW = 11
# Similarity of unrelated paragraphs in the same style.
BACKGROUND = 0.2


def tuned(percent: int, recall: float = 0.999) -> tuple[int, int]:
    """Bands and rows per band that reach ``recall`` at the threshold with least work.

    Work is the signature's length plus the strangers that the bands let through.
    """
    best = None
    for rows in range(1, 9):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - (percent / 100) ** rows)))
        cost = bands * (1 + rows / 2 + 1000 * BACKGROUND**rows)
        if best is None or cost < best[0]:
            best = (cost, bands, rows)
    return best[1], best[2]


def joined_lines(counts: list[int], min_words: int) -> list[tuple[int, int]]:
    """First and end line of each paragraph, given the words of each line.

    A line with ``min_words`` stands alone.  Shorter ones are joined up to the
    next such line, or to the first blank line after enough words.
    """
    found, first, held = [], 0, 0
    for k, n in enumerate([*counts, min_words]):
        if n >= min_words or (not n and held >= min_words):
            if held >= min_words:
                found.append((first, k))
            if n >= min_words and k < len(counts):
                found.append((k, k + 1))
            first, held = k + 1, 0
        elif not n and not held:
            first = k + 1
        else:
            held += n
    return found


def paragraphs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends in characters, and first and end words of the paragraphs of a column."""
    begins, ends, words, held = line_places(texts)
    counts, rows, first, last = np.diff(words).tolist(), [], [], []
    lines = held.tolist()
    for i in np.flatnonzero(np.diff(words[held]) >= min_words).tolist():
        for start, end in joined_lines(counts[lines[i] : lines[i + 1]], min_words):
            while not counts[lines[i] + end - 1]:
                end -= 1
            rows.append(i)
            first.append(lines[i] + start)
            last.append(lines[i] + end - 1)
    first, last = np.array(first, np.int64), np.array(last, np.int64)
    return np.array(rows, np.int64), begins[first], ends[last], words[first], words[last + 1]


def shingle_sets_of(found: np.ndarray, first: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each span of words, one set after the other, and the size of each set."""
    count = np.maximum(end - first - width + 1, 1)
    starts = np.cumsum(count) - count
    every = shingles(found, width)
    members = every[np.minimum(np.repeat(first - starts, count) + np.arange(count.sum()), len(every) - 1)]
    for i in np.flatnonzero(end - first < width):
        members[starts[i]] = shingles(found[first[i] : end[i]], width)[0]
    for start, stop in zip(starts.tolist(), (starts + count).tolist(), strict=True):
        members[start:stop].sort()
    new = np.r_[True, members[1:] != members[:-1]][: len(members)]
    new[starts] = True
    return members[new], np.add.reduceat(new, starts, dtype=np.int64) if len(starts) else count


def chosen(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the smallest of every ``WINDOW`` successive values that end before ``ends`` of their first."""
    n = len(marks) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64)
    least, place = marks[:n].copy(), np.zeros(n, np.int64)
    for step in range(1, WINDOW):
        less = marks[step : step + n] < least
        np.copyto(least, marks[step : step + n], where=less)
        place[less] = step
    picked = np.zeros(len(marks), np.bool_)
    picked[(np.arange(n) + place)[np.arange(n) + WINDOW <= ends[:n]]] = True
    return np.flatnonzero(picked)


def passages(texts: pa.Array, found: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts, lengths and hashes of the chosen runs of ``min_words`` words of a column with the words ``found``."""
    begins, ends = word_places(texts)
    marks = runs(found, min_words)
    at = chosen(marks, np.repeat(bounds[1:] - min_words + 1, np.diff(bounds)))
    return np.searchsorted(bounds, at, "right") - 1, begins[at], ends[at + min_words - 1] - begins[at], marks[at].astype(np.int64)


def band_buckets(members: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket number per band of the MinHash signatures of the sets that begin at ``starts``, a row for each set."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    places = mix(np.arange(bands * rows, dtype=np.uint64) + np.uint64(77))
    out = np.zeros((len(starts), bands), np.uint64)
    for k, (seed, place) in enumerate(zip(seeds, places, strict=True)):
        out[:, k // rows] += mix(np.minimum.reduceat(members * seed, starts) ^ place)
    return mix(out)


def _occurrences(batches: Iterator[pa.RecordBatch], width: int, min_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Paragraphs with their sketches, and passages with the start of the paragraph that holds them.

    ``filed`` of a paragraph holds the parity and the size of its set and its
    bucket numbers, by which it is compared with others.
    """
    names = ["doc_id", "start", "length", "set_key", "sketch", "filed", "inside"]
    for batch in slices(batches, 1):
        ids, texts = batch.column(0), batch.column(1)
        found, bounds = word_hashes(texts)
        row, start, stop, first, end = paragraphs(texts, min_words)
        if len(row):
            members, sizes = shingle_sets_of(found, first, end, width)
            begins = np.cumsum(sizes) - sizes
            parity = np.bitwise_xor.reduceat(np.uint64(1) << (members & np.uint64(63)), begins)
            filed = np.column_stack([parity, sizes.astype(np.uint64), band_buckets(members, begins, bands, rows)])
            places = [pa.array(x) for x in (start, stop - start, set_keys(members, sizes))]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), *places, set_sketches(members, sizes), pa.array([x.tobytes() for x in filed], pa.binary()), pa.nulls(len(row), pa.int64())],
                names=names,
            )
        of, at, size, keys = passages(texts, found, bounds, min_words)
        # Rows and starts in one number, so that one search serves all texts.
        far = np.int64(1) << np.int64(32)
        held = np.r_[np.int64(-1), row * far + start]
        last = np.r_[np.int64(-1), row * far + stop]
        holder = np.searchsorted(held, of * far + at, "right") - 1
        outside = of * far + at + size > last[holder]
        none = pa.nulls(len(of), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(of)), pa.array(at), pa.array(size), pa.array(keys), none, none, pa.array(held[holder] % far, mask=outside)],
            names=names,
        )


def _file(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Blocks of entries of the paragraphs (``set_key``, ``filed``), one entry for each of their buckets."""
    held, waiting, known = [], 0, set()
    for batch in batches:
        keys, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        new = [i for key, i in zip(keys.tolist(), first.tolist(), strict=True) if key not in known]
        if not new:
            continue
        known.update(keys.tolist())
        batch = batch.take(pa.array(new))
        filed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(len(new), -1)
        entries = np.empty((len(new), filed.shape[1] - 2), ENTRY)
        entries["key"], entries["bucket"] = batch.column(0).to_numpy()[:, None], filed[:, 2:]
        entries["parity"], entries["size"] = filed[:, :1], filed[:, 1:2]
        held.append(entries.ravel())
        waiting += entries.size
        if waiting >= ENTRIES_PER_SHARD:
            yield blocks(held, shards)
            held, waiting, known = [], 0, set()
    if held:
        yield blocks(held, shards)


def _repeated_passages(found: DataFrame, known: DataFrame) -> DataFrame:
    """Passages in ``found`` that recur, without those that the paragraphs ``known`` settle."""
    often = stored(found.groupBy("set_key").count().where("count > 1").select("set_key"), "often")
    spots = stored(found.join(often, "set_key", "left_semi"), "passages")
    here = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "start", "length")
    ends = spots.groupBy("set_key").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    # A run that only overlaps itself, as in one word said over and over, does not recur.
    apart = ~F.col("first.doc_id").eqNullSafe(F.col("last.doc_id")) | (F.col("last.start") >= F.col("first.start") + F.col("first.length"))
    # Stored, so that the rows of a very common passage can be dealt to several tasks of the join.
    firsts = stored(ends.where(apart).drop("last"), "firsts")
    rows = spots.join(firsts, "set_key").select(
        "doc_id", "start", "length", F.col("set_key").alias("component_id"), (~here.eqNullSafe(F.col("first"))).alias("removed"), "inside"
    )
    known = known.select(F.col("doc_id").alias("_of"), F.col("start").alias("_at"), F.col("removed").alias("_gone"))
    settled = F.col("doc_id").eqNullSafe(F.col("_of")) & (F.col("inside") == F.col("_at")) & (F.col("_gone") | ~F.col("removed"))
    return rows.join(known, settled, "left_anti").drop("inside")


def repeated_paragraphs(docs: DataFrame, width: int = 5, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence in ``docs`` (``doc_id``, ``text``) of a paragraph or passage that recurs.

    Returns ``doc_id``, ``start`` and ``length`` (characters of the text),
    ``component_id`` (equal for similar paragraphs and for equal passages) and
    ``removed``, false for the occurrence that stays: the one with the smallest
    ``doc_id``, then ``start``; a null ``doc_id`` comes last.  Passages are runs
    of ``min_words`` words and may overlap; those inside a paragraph that is
    listed have a row of their own only if they go and the paragraph stays.
    Any passage repeated word for word over ``min_words + 10`` words is found.
    Null and empty texts and paragraphs under ``min_words`` words give no row;
    rows that repeat a ``doc_id`` count as one document.  Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    bands, rows = tuned(percent)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shape = "doc_id long, start long, length long, set_key long, sketch binary, filed binary, inside long"
    every = stored(docs.mapInArrow(partial(_occurrences, width=width, min_words=min_words, bands=bands, rows=rows), shape), "paragraphs")
    found = every.where("sketch is not null").drop("inside")
    filed = found.select("set_key", "filed").mapInArrow(partial(_file, shards=shards), "shard long, entries binary")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, start, stop, first, end = paragraphs(batch.column(0), min_words)
            if len(row):
                keys = set_keys(*shingle_sets_of(word_hashes(batch.column(0))[0], first, end, width))
                texts = batch.column(0).to_pylist()
                body = [texts[i][a:b] for i, a, b in zip(row.tolist(), start.tolist(), stop.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(body, pa.string())], names=["set_key", "body"])

    def bodies(wanted: DataFrame) -> DataFrame:
        holders = found.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("holder"))
        texts = docs.join(holders.select("holder").distinct(), docs["doc_id"].eqNullSafe(F.col("holder")), "left_semi")
        return texts.select("text").mapInArrow(keyed, "set_key long, body string").join(wanted, "set_key", "left_semi")

    roots = group_similar(filed, found.select("set_key", "sketch"), bodies, width, percent)
    sizes = found.groupBy("set_key").agg(F.count("*").alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "start")).alias("first"))
    named = sizes.join(roots, sizes["set_key"] == roots["node"], "left").withColumn("component_id", F.coalesce("root", "set_key"))
    groups = named.groupBy("component_id").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1")
    repeated = stored(named.select("set_key", "component_id").join(groups, "component_id").drop("n"), "repeated")
    here = F.struct(F.col("doc_id").isNull(), "doc_id", "start")
    known = found.join(repeated, "set_key").select(
        "doc_id", "start", "length", "component_id", (~here.eqNullSafe(F.col("first"))).alias("removed")
    )
    known = stored(known, "known")
    return known.unionByName(_repeated_passages(every.where("sketch is null").drop("sketch", "filed"), known))


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the ``spans`` (start, length), and without the space that would be left double."""
    merged: list[list[int]] = []
    for start, length in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    out, at = [], 0
    for start, end in merged:
        if end < len(text) and text[end] in " \n" and (start == 0 or text[start - 1] == text[end]):
            end += 1
        elif end >= len(text) and start > at and text[start - 1] in " \n":
            start -= 1
        out.append(text[at:start])
        at = end
    return "".join([*out, text[at:]])


def without_repeats(docs: DataFrame, width: int = 5, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all but one occurrence of each recurring paragraph or passage cut from the texts."""
    spans = repeated_paragraphs(docs, width, percent, min_words).where("removed")
    spans = spans.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set(F.struct("start", "length")).alias("_cuts"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), cuts.to_pylist(), strict=True)
        return pa.array([without(t, [(c["start"], c["length"]) for c in some]) if t and some else t for t, some in pairs], pa.string())

    # Rows travel as one column, so that theirs may have any names.
    joined = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id").eqNullSafe(F.col("_of")), "left")
    row = F.col("row")
    return joined.select(*[(cut(row["text"], F.col("_cuts")) if c == "text" else row[c]).alias(c) for c in docs.columns])


def repeated_paragraphs_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recurring paragraphs and passages of all ``documents``."""
    return repeated_paragraphs(spark.read.parquet(f"{sf_dir}/documents.parquet"))
