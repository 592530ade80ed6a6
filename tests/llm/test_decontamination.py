"""Benchmark passages in documents, against plain searches."""

from __future__ import annotations

import random

from omnilens.llm.decontamination import find_passages, leaked_passages, normal, passage_indexes


def prose(n):
    return " ".join("".join(random.choices("abcdefghijklmnop", k=random.randint(2, 8))) for _ in range(n))


def fewest_edits(passage, text):
    """Plain alignment of a whole passage with any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def indexed(spark, items):
    return passage_indexes(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))


def test_exact_excerpts_are_found_at_every_offset(spark):
    random.seed(6)
    items = [prose(80), prose(60), "Short answer: 42 Ways", "tiny", None]
    keys = indexed(spark, items)
    whole = normal(items[0])
    excerpts = [whole[i : i + 100] for i in range(len(whole) - 99)]
    texts = [f"{prose(30)} {e} {prose(20)}" for e in excerpts]
    for text, found in zip(texts, find_passages(texts, keys), strict=True):
        assert [(m["item_id"], m["edits"]) for m in found] == [(0, 0)]
        at = found[0]["start"]
        assert normal(text)[at : at + 100] in whole
    assert [m["item_id"] for m in find_passages(["a SHORT  answer: 42 ways!"], keys)[0]] == [2]


def test_edited_passages_agree_with_plain_alignment(spark):
    random.seed(7)
    items = [prose(14)[:100] for _ in range(5)]
    keys = indexed(spark, items)
    texts, want = [], []
    for n in range(80):
        letters = list(normal(items[n % 5]))
        for _ in range(n % 11):
            at = random.randrange(len(letters))
            letters[at : at + 1] = random.choice([[], ["z"], [letters[at], "y"]])
        texts.append(f"{prose(9)} {''.join(letters)} {prose(9)}")
    found = find_passages(texts, keys)
    for text, matches in zip(texts, found, strict=True):
        best = {i: fewest_edits(normal(item), normal(text)) for i, item in enumerate(items)}
        want.append({i for i, e in best.items() if e <= len(normal(items[i])) // 20})
        assert {m["item_id"] for m in matches} == want[-1]
        assert all(best[m["item_id"]] <= m["edits"] <= 5 for m in matches)
    assert 20 < sum(map(len, want)) < 80


def test_odd_rows(spark):
    random.seed(9)
    item = prose(50)
    benchmark = spark.createDataFrame([(1, item, "x"), (None, item, "x"), (2, None, "x")], "item_id long, text string, found string")
    rows = [(1, None, 0), (2, "", 0), (3, item, 0), (3, item, 0), (None, f"{prose(30_000)} {item}", 0), (5, item[:60], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    assert sorted(str(r.doc_id) for r in leaked_passages(docs, benchmark).collect()) == ["3", "3", "None"]
    assert leaked_passages(docs, benchmark.where("false")).count() == 0
    assert leaked_passages(docs.where("false"), benchmark).count() == 0
