"""Similar texts and recurring paragraphs against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from omnilens.llm import meeting, paragraphs, words
from omnilens.llm.jaccard_join import similar_groups
from omnilens.llm.paragraphs import repeated_paragraphs, without_repeats


def sets_of(text, width):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def by_hand(texts, width, percent):
    """Smallest row reachable over all similar pairs."""
    sets, root = [sets_of(t, width) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = f"new{random.randrange(9999)}"
    return words


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, width, percent):
    random.seed(width)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", "  ", "a", "A", "a b", "a b c", "a b c d"]
    for _ in range(25):
        first = random.choices(vocabulary, k=random.randint(3, 260))
        texts += [" ".join(edited(first, random.randint(0, 1 + len(first) // 30))) for _ in range(random.randint(1, 4))]
    hub = random.choices(vocabulary, k=150)
    chain = hub
    for _ in range(60):  # a crowded group in which each text differs a little from the one before
        chain = edited(chain, 1)
        texts.append(" ".join(chain))
    rows = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width, percent).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == len(texts)
    assert [found[i] for i in range(len(texts))] == by_hand(texts, width, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "x y"), (7, None)], "doc_id long, text string")
    rows = sorted(similar_groups(docs.selectExpr("*", "1 as n_shingles", "2 as set_key")).collect(), key=str)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(None, 1, 3), (3, 1, 3), (7, 0, 7)} and len(rows) == 4
    assert similar_groups(docs.limit(0)).count() == 0


def test_recurring_paragraphs(spark):
    random.seed(9)

    def line(n):
        return " ".join(f"t{random.randrange(10**6)}" for _ in range(n))

    shared, short = line(60), line(12)
    near = " ".join(edited(shared.split(), 1))
    texts = [f"{line(50)}\n{shared}", f"{shared}\n{line(45)}\n{short}", f"{line(80)}\n{near}\n{short}", line(70), "", None, f"{short}\n{line(55)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_paragraphs(docs.selectExpr("*", "0 as start")).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.start + r.length], r.removed) for r in rows) == [
        (0, shared, False), (1, shared, True), (2, near, True)
    ]
    assert len({r.component_id for r in rows}) == 1
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert cut[0] == texts[0] and shared not in cut[1] and near not in cut[2] and [cut[i] for i in (3, 4, 5, 6)] == texts[3:]
    assert repeated_paragraphs(docs.limit(0)).count() == 0


def test_passages_across_short_lines_and_inside_long_ones(spark):
    random.seed(10)

    def words(n):
        return [f"é{random.randrange(10**6)}" for _ in range(n)]

    def lines(found, n):
        return "\n".join(" ".join(found[i : i + n]) for i in range(0, len(found), n))

    verse, quoted = words(60), words(50)
    texts = [
        lines(verse, 10), lines(edited(verse, 1), 12), " ".join(words(90) + quoted + words(70)),
        lines(words(33) + quoted + words(31), 9), " ".join(words(200)), "again " * 80,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.removed) for r in rows} == {(0, False), (1, True), (2, False), (3, True)}
    for r in rows:
        if r.doc_id > 1:
            assert " ".join(texts[r.doc_id][r.start : r.start + r.length].split()) in " ".join(quoted)
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert [cut[i] for i in (0, 2, 4, 5)] == [texts[i] for i in (0, 2, 4, 5)]
    assert cut[1] == "" and 64 <= len(cut[3].split()) <= 74


def test_texts_lose_repeats_whatever_their_other_columns(spark):
    line = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, line, 7, "a"), (2, f"{line}\nown end", 8, "b"), (3, None, 9, "c")], "doc_id long, text string, _of long, _cuts string")
    found = {r.doc_id: (r.text, r["_of"], r["_cuts"]) for r in without_repeats(docs).collect()}
    assert found == {1: (line, 7, "a"), 2: ("own end", 8, "b"), 3: (None, 9, "c")}


def test_a_column_is_hashed_in_as_many_steps_however_many_paragraphs_it_has(monkeypatch):
    steps = []
    for module in (paragraphs, meeting, words):
        monkeypatch.setattr(module, "mix", lambda x, real=words.mix: steps.append(1) or real(x))
    random.seed(5)
    lines = [" ".join(f"w{random.randrange(900)}" for _ in range(random.randint(40, 70))) for _ in range(300)]
    taken = []
    for some in (lines[:3], lines):
        steps.clear()
        batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["\n".join(some)])], names=["doc_id", "text"])
        found = next(paragraphs._occurrences(iter([batch]), 5, 40, 14, 4))
        taken.append(len(steps))
        sets = [np.unique(words.shingles(words.word_hashes(pa.array([x]))[0], 5)) for x in some]
        assert found["set_key"].to_pylist() == [meeting.set_key(x) for x in sets]
        assert found["sketch"].to_pylist() == [meeting.sketch(x) for x in sets]
    assert taken[0] == taken[1]
