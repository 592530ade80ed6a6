"""Hard negatives equal a plain search over all rows."""

from __future__ import annotations

import math
import random

from omnilens.llm import hard_negatives as module
from omnilens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def plain(rows, anchors, lowest=50, highest=95):
    """All answers by sorting every row's scores."""
    valid = [
        (i, [math.floor(256 * x) for x in v], y)
        for i, v, y, _ in rows
        if i is not None and v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, v, y in valid:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w, strict=True)), i, z) for i, w, z in valid if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == y][:5]:
            fits = [(i, -s) for s, i, z in scored if z != y and lowest * -p <= 100 * -s <= highest * -p]
            out += [(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fits[:3])]
    return sorted(out)


def mined(spark, rows, anchors):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives(vectors, vectors.where(vectors.vec_id.isin(anchors))).collect()))


def test_equals_a_plain_search(spark, monkeypatch):
    random.seed(3)
    # Few different values give many ties and repeated vectors; a third of the rows has one label.
    rows = [
        (i, [random.choice([-0.5, 0.1, 0.25, 0.5, 1.0]) for _ in range(4)], random.choice([0, 0, 1, 2, 3]), "x") for i in range(400)
    ]
    nan, inf = float("nan"), float("inf")
    rows += [(500, None, 1, "x"), (501, [0.1, None, 0.2, 0.3], 1, "x"), (502, [nan, 0.0, 0.0, 0.0], 1, None), (503, [inf] * 4, 0, "x")]
    rows += [(504, [0.1] * 4, None, "x"), (505, [0.5, 0.5], 1, "x"), (506, [0.5, 0.4], 1, "x"), (507, [0.5, 0.3], 2, "x")]
    rows += [(508, [], 1, "x"), (509, [], 2, "x"), (510, [], 1, "x"), (None, [0.5] * 4, 1, "x")]
    anchors = [*range(0, 400, 20), *range(500, 511)]
    want = plain(rows, anchors)
    assert len(want) > 100 and any(r[0] == 505 for r in want)
    monkeypatch.setattr(module, "CELLS", 2000)
    assert mined(spark, rows, anchors) == want
    # Anchors in several blocks give the same rows.
    monkeypatch.setattr(module, "BLOCK_BYTES", 9000)
    assert mined(spark, rows, anchors) == want


def test_without_rows_or_anchors(spark):
    assert mined(spark, [], [1]) == []
    assert mined(spark, [(1, [0.5], 1, "x"), (2, [0.5], 1, "x")], [7]) == []
    assert mined(spark, [(1, [0.5], 1, "x"), (2, [0.5], 1, "x")], [1]) == []
