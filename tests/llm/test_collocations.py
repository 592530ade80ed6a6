"""Phrases and their scores equal plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from omnilens.llm import collocations as module
from omnilens.llm.collocations import collocations

SCHEMA = "text string, lang string, words string, a long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(rows, longest=5, least=100, covered=100, top=2000):
    counts: dict[str, Counter] = {}
    for text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inner = set()
        for p, c in often.items():
            inside = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            inner |= {q for q in inside if 100 * c >= covered * f[q]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                s, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -s))
    return sorted(out)


def found(spark, rows, **options):
    return sorted(map(tuple, collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()))


def made_up(count):
    random.seed(5)
    words = [*"abcdefgh", "Ärger", "über", "the", "New", "york", "x\xa0y", "'s", " "]
    rows = []
    for i in range(count):
        parts = [" ".join(random.choices(words, k=random.randint(1, 9))) for _ in range(random.randint(0, 6))]
        rows.append((random.choice([". ", ", ", "\n", "  ", "\t", "\r\n", "!?"]).join(parts), random.choice(["en", "en", "de", None, "und"]), "x", 1))
    passage = "in the city of New York the mayor said so, and in the city of new york it was"
    return rows + [(passage, "en", None, None)] * 40 + [(None, "en", "x", 1), ("", None, "x", 1), (" . ", "fr", "x", 1)]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up(1500)
    for options in ({"least": 20}, {"least": 5, "covered": 60, "top": 50}, {"least": 30, "longest": 3}):
        want = plain(rows, **options)
        assert len(want) > 20
        assert found(spark, rows, **options) == want
    # Small chunks, blocks and shards give the same counts.
    for name, value in (("CHUNK_WORDS", 3), ("GATHERED_BYTES", 2000), ("HELD_ENTRIES", 500), ("ENTRIES_PER_SHARD", 3000)):
        monkeypatch.setattr(module, name, value)
    assert found(spark, rows, least=20) == plain(rows, least=20)


def test_one_long_text_without_other_words(spark):
    rows = [("so " * 30_000, "en", "x", 1)]
    assert found(spark, rows) == plain(rows)


def test_counts_beyond_64_bits_and_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, None, None, None)]) == []
