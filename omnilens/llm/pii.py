"""Find personal data in whole texts, including identifiers written in disguise.

Plain identifiers are found in the text as it stands.  Then a chain of
transducers rewrites the text: look-alike characters become ASCII, spelled
digits become digits, and "name (at) host (dot) org" becomes an address.  Each
rewriting keeps, for every character it writes, the stretch of source text it
came from, so what is found in the rewritten text is reported at its place in
the original.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the ASCII letter beside them.
LOOK_ALIKES = dict(zip("аеорсухіѕјԁһԛԝАВЕКМНОРСТХІЅЈ", "aeopcyxisjdhqwABEKMHOPCTXISJ", strict=True)) | dict(
    zip("οανικρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "oavikpuABEZHIKMNOPTYX", strict=True)
)
# Hyphens, dashes and minus; full stops of other scripts; no-break and narrow spaces.
SIGNS = (
    dict.fromkeys("\u2010\u2011\u2012\u2013\u2014\u2212", "-")
    | dict.fromkeys("\u3002\u2024", ".")
    | dict.fromkeys("\u00a0\u2007\u2009\u202f", " ")
)
# Characters that take no room: soft hyphen, zero-width space and joiners, word joiner, byte order mark.
INVISIBLE = dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")
CHARACTERS = LOOK_ALIKES | SIGNS | INVISIBLE
# The listed characters, full-width forms, and digits of any script but ASCII.
SUSPECT = re.compile("[" + "".join(CHARACTERS) + r"！-～]|[^\W0-9a-zA-Z_](?<=\d)")

DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
NUMBER = "|".join(DIGITS)
SPELLED = re.compile(
    rf"(?i)(?:\bplus[ -]+)?\b(?:{NUMBER}|[0-9]+)(?:[ ,-]+(?:(?:dot|point)[ -]+)?(?:{NUMBER}|[0-9]+)\b){{3,}}"
)
PIECE = re.compile(rf"(?i)\b(?:{NUMBER}|plus|dot|point)\b|[0-9]+")
SPELLED_HINT = re.compile(rf"(?i)\b(?:{NUMBER})[ ,-]+(?:(?:dot|point)[ -]+)?(?:{NUMBER}|[0-9])")
AT, DOT = (rf"(?:\s*[\[({{<]\s*{w}\s*[\])}}>]\s*)" for w in ("at", "dot"))
ADDRESS = re.compile(
    rf"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+(?:{AT}[A-Za-z0-9-]++(?:(?:{DOT}|\s+dot\s+|\.)[A-Za-z0-9-]++)+"
    rf"|(?:\s+at\s+|@)[A-Za-z0-9-]++(?:(?:{DOT}|\s+dot\s+)[A-Za-z0-9-]++)+)"
)
ADDRESS_HINT = re.compile(r"(?i)[\[({<]\s*(?:at|dot)\s*[\])}>]|\sdot\s")
ADDRESS_SIGN = re.compile(r"(?i)\s*[\[({<]\s*(at|dot)\s*[\])}>]\s*|\s+(at|dot)\s+")


def luhn(digits: str) -> bool:
    """Check digit rule of payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, each as long as it can be.

    Works outwards from every ``@``, so long runs of letters cost no more than
    one look at each character.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written plainly: (kind, start, end) by kind, then start."""
    spans = [("email", *s) for s in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@dataclass
class Traced:
    """A rewritten text and the source stretch of each of its characters."""

    text: str
    starts: list[int] | range
    ends: list[int] | range

    def replace(self, changes: list[tuple[int, int, str]]) -> Traced:
        """Apply (start, end, replacement) changes, given from left to right."""
        parts, starts, ends, last = [], [], [], 0
        for start, end, new in changes:
            parts += [self.text[last:start], new]
            starts += [*self.starts[last:start], *[self.starts[start]] * len(new)]
            ends += [*self.ends[last:start], *[self.ends[end - 1]] * len(new)]
            last = end
        parts.append(self.text[last:])
        return Traced("".join(parts), [*starts, *self.starts[last:]], [*ends, *self.ends[last:]])


def ascii_character(char: str) -> str:
    """The ASCII character that ``char`` stands for, or nothing if it is invisible."""
    if char in CHARACTERS:
        return CHARACTERS[char]
    digit = unicodedata.decimal(char, None)
    return str(digit) if digit is not None else unicodedata.normalize("NFKC", char)


def undisguised(text: str) -> Traced | None:
    """``text`` with disguises resolved; None if it holds none."""
    now = Traced(text, range(len(text)), range(1, len(text) + 1))
    if not text.isascii():
        found = [(*m.span(), ascii_character(m[0])) for m in SUSPECT.finditer(text)]
        now = now.replace(found) if found else now
    if SPELLED_HINT.search(now.text):
        changes = []
        for run in SPELLED.finditer(now.text):
            pieces = [p[0].lower() for p in PIECE.finditer(run[0])]
            written = "".join({"plus": "+", "dot": ".", "point": "."}.get(p) or DIGITS.get(p, p) for p in pieces)
            changes.append((*run.span(), written))
        now = now.replace(changes) if changes else now
    if ADDRESS_HINT.search(now.text):
        changes = []
        for address in ADDRESS.finditer(now.text):
            for sign in ADDRESS_SIGN.finditer(now.text, *address.span()):
                changes.append((*sign.span(), "@" if (sign[1] or sign[2]).lower() == "at" else "."))
        now = now.replace(changes) if changes else now
    return None if now.text is text else now


def personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text: (kind, start, end, disguised), by kind, then start.

    Positions count code points of the original text, the end excluded.  A
    disguised identifier is added unless it lies inside a plain one.
    """
    if not text:
        return []
    plain = plain_spans(text)
    spans = [(*s, False) for s in plain]
    now = undisguised(text)
    if now:
        for kind, start, end in plain_spans(now.text):
            begin, stop = now.starts[start], now.ends[end - 1]
            if not any(s <= begin and stop <= e for _, s, e in plain):
                spans.append((kind, begin, stop, True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str | None) -> str | None:
    """``text`` with every identifier replaced by its kind, as in ``[EMAIL]``."""
    spans = sorted(personal_data(text), key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    parts, last = [], 0
    for kind, start, end, _ in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"


def personal_spans(text: Column) -> Column:
    """Array of the identifiers in a text column; empty for null texts."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        names = ("kind", "start", "end", "disguised")
        return pa.array([[dict(zip(names, s, strict=True)) for s in personal_data(t.as_py())] for t in texts], pa.list_(kind))

    return find(text)


def redacted(text: Column) -> Column:
    """A text column with identifiers replaced; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return clean(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifiers of every document.

    ``n_*`` and ``base_sha256`` cover those written plainly; ``spans`` lists
    these and the disguised ones.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    counts = [_count(plain, k).alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
