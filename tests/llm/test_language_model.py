"""The stored language model against plain dictionaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from omnilens.llm.language_model import fit, held_out, scored

TEXTS = ["a b a b c", "A b a d", "b a b a", "c c c a b", "e f g", "a b", "", None, "a  b\na c", "x y z a b c d e f g a b", "d e", "b b b a", "é a É b"]


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def plain_model(texts):
    """Interpolated modified Kneser-Ney over pairs, from its definition."""
    pairs = Counter()
    for t in map(tokens, texts):
        pairs.update(zip(["start", *t[:-1]], t, strict=True))
    before = Counter(w for _, w in pairs)

    def discounts(counts):
        n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        if not all(n):
            return [0, 0.5, 1.0, 1.5]
        y = n[0] / (n[0] + 2 * n[1])
        exact = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
        return [0, *(e if 0 < e <= i else i / 2 for i, e in enumerate(exact, 1))]

    high, low = discounts(pairs), discounts(before)
    spare = sum(low[min(c, 3)] for c in before.values()) / (len(before) + 1)
    after = defaultdict(dict)
    for (h, w), c in pairs.items():
        after[h][w] = c

    def chance(h, w):
        alone = (max(before[w] - low[min(before[w], 3)], 0) + spare) / len(pairs)
        if h not in after:
            return alone
        total, c = sum(after[h].values()), after[h].get(w, 0)
        free = sum(high[min(x, 3)] for x in after[h].values()) / total
        return max(c - high[min(c, 3)], 0) / total + free * alone

    return chance, Counter(w for t in texts for w in tokens(t))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_scores_equal_the_definition(spark):
    model = fit(frame(spark, TEXTS))
    chance, counts = plain_model(TEXTS)
    size, total = len(counts), sum(counts.values())
    asked = [*TEXTS, "unseen words a b", "a unseen", "   ", "a " * 3000]
    rows = {r.doc_id: r for r in scored(frame(spark, asked), model).collect()}
    assert model.tokens == total and len(rows) == len(asked)
    for i, text in enumerate(asked):
        t = tokens(text)
        expected = sum(math.log10(chance(h, w)) for h, w in zip(["start", *t[:-1]], t, strict=True))
        base = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in t)
        assert rows[i].score == pytest.approx(expected), text
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))


def test_chances_sum_to_one():
    chance, counts = plain_model(TEXTS)
    for history in [*counts, "start", "never seen"]:
        assert sum(chance(history, w) for w in [*counts, "other"]) == pytest.approx(1)


def test_empty_table_and_extra_columns(spark):
    model = fit(frame(spark, []))
    docs = frame(spark, ["a b", None]).selectExpr("*", "1 as score", "doc_id as n_tokens")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.score) for r in scored(docs, model).collect()} == {(0, 3, 0, 0.0), (1, 1, 0, 0.0)}
    assert scored(frame(spark, []), model).count() == 0


def test_held_out_texts_gain_from_the_model(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit(docs.where(~held_out(docs.doc_id)))
    row = scored(docs.where(held_out(docs.doc_id)), model).selectExpr("sum(score) as a", "sum(base_score) as b").first()
    assert row.a > row.b
