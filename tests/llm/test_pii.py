"""Personal data in texts.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from omnilens.llm.pii import luhn, personal_data, personal_data_query, plain_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def defined(text):
    """Plain identifiers by their definition."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((kind, *m.span()))
    return found


def test_plain_spans_equal_the_definition():
    random.seed(3)
    for alphabet in ("ab@.-+ ", "0123456789. -", "+0123456789 ().-", "a1@.+- 0٣é\n"):
        for _ in range(4000):
            text = "".join(random.choice(alphabet) for _ in range(random.randint(0, 40)))
            assert plain_spans(text) == defined(text), repr(text)


@pytest.mark.parametrize(("text", "kind", "part"), [
    ("write to jane (at) example (dot) org now", "email", "jane (at) example (dot) org"),
    ("write to jane at example dot org now", "email", "jane at example dot org"),
    ("jаne@example.com", "email", "jаne@example.com"),
    ("call plus four four two zero seven nine four six zero nine five eight today", "phone", "plus four four two zero seven nine four six zero nine five eight"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
    ("mail j​oe@exam­ple.com", "email", "j​oe@exam­ple.com"),
])
def test_disguised_identifiers_are_found_in_place(text, kind, part):
    start = text.index(part)
    assert (kind, start, start + len(part), True) in personal_data(text)
    assert part not in redact(text) and f"[{kind.upper()}]" in redact(text)


def test_plain_text_is_left_alone():
    for text in ("", None, "we met at noon. dot by dot", "one two three", "look at this dot", "Привет", "x" * 200_000, "@" * 50_000, "1 " * 100_000):
        assert personal_data(text) == [] and redact(text) == text


def test_query_digests(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = personal_data_query(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = defined(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == x for k, _, _ in base) for x in PATTERNS)
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(r.spans.split(","))
