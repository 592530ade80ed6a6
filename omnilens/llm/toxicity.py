"""Toxicity scores from a factorization machine over hashed terms.

A linear model gives every term its own weight, so an insult counts the same
whoever it is aimed at.  The factorization machine adds a weight for every pair
of terms, the inner product of their factor vectors, and so learns that an
insult next to the name of a group is worse than either alone.

Fitting uses a bounded sample of the labelled texts and happens in one process;
the finished model is a few megabytes whatever the size of the corpus, and
scoring is a narrow pass over whole texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERM = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct terms of a text.

    Terms are the lower-cased letter runs and their first four and five
    letters, so that an unseen ending of a known stem still counts.
    """
    found = set(TERM.findall(text.lower())) if text else set()
    stems = {f"{w[:4]}~" for w in found if len(w) > 4} | {f"{w[:5]}~" for w in found if len(w) > 5}
    found |= stems
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(t.encode()) for t in found), np.uint32, len(found)))


@dataclass(frozen=True)
class FactorizationMachine:
    """Logistic factorization machine over the presence of hashed terms.

    ``known`` holds the sorted term hashes that carry a weight; other terms
    contribute nothing.
    """

    bias: float
    known: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def rows(self, found: np.ndarray) -> np.ndarray:
        """Positions in ``known`` of the terms of one text."""
        if not len(self.known):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        return at[self.known[at] == found]

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        at = self.rows(found)
        v = self.factors[at]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        raw = self.bias + float(self.weights[at].sum()) + pairs
        return float(1.0 / (1.0 + np.exp(-np.clip(raw, -40, 40))))


def tie(hits: np.ndarray, seen: np.ndarray, share: float, total: int) -> np.ndarray:
    """Chi-square of each term with the label: ``hits`` of the ``seen`` texts with it are toxic, ``share`` of all ``total``."""
    if share in (0, 1):
        return np.zeros(len(seen))
    rest = np.maximum(1 - seen / total, 1 / total)
    return (hits - seen * share) ** 2 / (np.maximum(seen, 1) * share * (1 - share) * rest)


def partners(column: np.ndarray, begins: np.ndarray, toxic: np.ndarray, strong: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` terms, its closest tie to the label within the texts of one ``strong`` term.

    ``column`` holds the terms of all texts, text after text from ``begins`` on.
    A name may be neutral over all texts and yet decide whether an insult is meant.
    """
    owner = np.repeat(np.arange(len(toxic)), np.diff(begins))
    best = np.zeros(size)
    for term in strong:
        having = np.zeros(len(toxic), bool)
        having[owner[column == term]] = True
        cells = having[owner]
        seen = np.bincount(column[cells], minlength=size)
        hits = np.bincount(column[cells], weights=toxic[owner[cells]], minlength=size)
        share = float(toxic[having].mean())
        # Chi-square holds where at least five toxic and five other texts are expected.
        enough = seen * min(share, 1 - share) >= 5
        best = np.maximum(best, np.where(enough, tie(hits, seen, share, int(having.sum())), 0))
    return best


def fit(
    texts: list[np.ndarray], toxic: np.ndarray, max_terms: int = 1024, factors: int = 4,
    epochs: int = 60, rate: float = 0.1, penalty: float = 1e-4, seed: int = 7,
) -> FactorizationMachine:
    """Fit the model to term sets and 0/1 labels by AdaGrad on mini-batches.

    Up to ``max_terms`` terms get weights: those tied to the label over all
    texts (chi-square), then those tied to it only next to one of the 64 terms
    that mark toxic texts best.  With one class only, every text scores that
    class's smoothed share.
    """
    toxic = np.asarray(toxic, np.float64)
    total, positive = len(toxic), float(toxic.sum())
    bias = float(np.log((positive + 0.5) / (total - positive + 0.5)))
    none = FactorizationMachine(bias, np.empty(0, np.uint32), np.empty(0), np.empty((0, factors)))
    if positive in (0, total):
        return none
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(total), lengths)
    names, column = np.unique(np.concatenate(texts), return_inverse=True)
    seen = np.bincount(column, minlength=len(names)).astype(np.float64)
    hits = np.bincount(column, weights=toxic[owner], minlength=len(names))
    share = positive / total
    chi = np.where(seen > 2, tie(hits, seen, share, total), 0)
    strong = np.argsort(-np.where(hits > seen * share, chi, 0), kind="stable")[:64]
    beside = partners(column, np.r_[0, np.cumsum(lengths)], toxic, strong[chi[strong] > 10.8], len(names))
    # Chance ties of one in a thousand terms, and of one in a million where 64 times as many are tried.
    rank = np.where(chi > 10.8, chi + beside.max(initial=0), np.where(beside > 23.9, beside, -1))
    chosen = np.sort(np.argsort(-rank, kind="stable")[:max_terms])
    chosen = chosen[rank[chosen] > 0]
    if not len(chosen):
        return none
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    owner, column = owner[used], place[column][used]
    begins = np.searchsorted(owner, np.arange(total + 1))

    rng = np.random.default_rng(seed)
    w, v = np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), factors))
    past_w, past_v, past_b = np.full_like(w, 1e-6), np.full_like(v, 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(total)
        for batch in np.array_split(order, max(1, total // 256)):
            sizes = begins[batch + 1] - begins[batch]
            cell = np.repeat(begins[batch] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            row, col = np.repeat(np.arange(len(batch)), sizes), column[cell]
            sums = np.zeros((len(batch), factors))
            np.add.at(sums, row, v[col])
            squares = np.bincount(row, weights=(v[col] ** 2).sum(axis=1), minlength=len(batch))
            raw = bias + np.bincount(row, weights=w[col], minlength=len(batch)) + 0.5 * ((sums**2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - toxic[batch]) / len(batch)
            grad_w = np.bincount(col, weights=error[row], minlength=len(w)) + penalty * w
            grad_v = np.zeros_like(v)
            np.add.at(grad_v, col, error[row, None] * (sums[row] - v[col]))
            grad_v += penalty * v
            past_w += grad_w**2
            past_v += grad_v**2
            past_b += error.sum() ** 2
            w -= rate * grad_w / np.sqrt(past_w)
            v -= rate * grad_v / np.sqrt(past_v)
            bias -= rate * float(error.sum()) / float(np.sqrt(past_b))
    return FactorizationMachine(bias, names[chosen], w, v)


def held_out(doc_id: Column) -> Column:
    """True for every fifth document by checksum; their labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 10_000) -> FactorizationMachine:
    """Fit on at most ``max_texts`` labelled texts outside the held-out fold.

    The sample is the labelled ids with the lowest hashes.  Labels that are
    null are ignored; an id labelled both ways counts as toxic.  Only the term
    hashes of the sample reach the driver.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        usable.groupBy("doc_id").agg(F.max("toxic").alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )

    @F.arrow_udf("binary")
    def packed(text: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py()).tobytes() for t in text], pa.binary())

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("doc_id", "is_toxic", packed("text").alias("terms"))
    rows = sorted(sample.collect(), key=lambda r: (r["doc_id"], bytes(r["terms"])))
    return fit([np.frombuffer(r["terms"], np.uint32) for r in rows], np.array([r["is_toxic"] > 0 for r in rows]))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Toxicity between 0 and 1 of a text column; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(terms(t.as_py())) for t in texts], pa.float64())

    return score(text)


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
