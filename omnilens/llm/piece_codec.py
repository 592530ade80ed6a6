"""Encode texts into the pieces of a sentencepiece BPE model, and decode them.

Merging pairs by their score leaves one sequence of pieces, and a sequence is
that one exactly if merging any two neighbours' text alone gives back the two.
So the encoder never merges a whole text: it takes the longest piece at a place,
checks it against the piece before, tries shorter ones, and goes back where
none fits.  Places from which no end was reached are marked, so that each is
tried once.  No piece crosses from a word to the space after it, so words are
encoded apart and remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from omnilens.llm.words import mix, slices

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text, the finest first; a model takes the first that cuts none of its pieces.
CUTS = [
    re.compile(f"{SPACE}*(?:[{LETTERS}]+|[0-9]|[^0-9{SPACE}{LETTERS}]+)|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(r"[\s\S]+"),
]
# Stands between words that are encoded together; no piece holds it.
GAP = "\0"
# Words and pairs of neighbours that a Python worker remembers, and texts whose words it encodes together.
KEPT_WORDS = 400_000
KEPT_PAIRS = 1 << 20
TEXTS_AT_ONCE = 200


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceCodec:
    """Encoder and decoder for the content of a ``.model`` file.

    Supports BPE models with byte fallback and without user-defined pieces.
    """

    def __init__(self, model: bytes):
        spec = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.starts_with_space = spec.normalizer_spec.add_dummy_prefix
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.texts = [p.piece for p in spec.pieces]
        self.cut = next(c for c in CUTS if all(c.match(p).end() == len(p) for p in self.scores)).findall
        self.byte_ids = np.zeros(256, np.uint32)
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
        self.silent = np.array([p.type == kinds.CONTROL for p in spec.pieces])
        others = {kinds.CONTROL: b"", kinds.UNKNOWN: spec.trainer_spec.unk_surface.encode()}
        self.surfaces = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else others.get(p.type, p.piece.replace(SPACE, " ").encode())
            for p in spec.pieces
        ]
        # A letter without a piece is numbered after the pieces, by its code point.
        ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.sizes = np.ones(len(spec.pieces) + 0x110000, np.int64)
        self.shorter = np.full(len(self.sizes), -1, np.int64)
        self.matches = ahocorasick.Automaton()
        for piece, i in ids.items():
            self.matches.add_word(piece, (len(piece) - 1, i))
            self.sizes[i] = len(piece)
            heads = (ids.get(piece[:n]) for n in range(len(piece) - 1, 0, -1))
            self.shorter[i] = next((h for h in heads if h is not None), self._letter(piece[0]) if len(piece) > 1 else -1)
        self.matches.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs, self.apart = np.zeros(KEPT_PAIRS, np.int64), np.zeros(KEPT_PAIRS, np.bool_)

    def _letter(self, letter: str) -> int:
        return len(self.texts) + ord(letter)

    def _text(self, piece: int) -> str:
        return "" if piece < 0 else self.texts[piece] if piece < len(self.texts) else chr(piece - len(self.texts))

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored pair, leftmost first, until none is left; for short texts."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether neighbours stay apart and whole when merged; ``left`` is -1 at the start of a word."""
        keys = (left + 1) << 32 | (right + 1)
        slots = (mix(keys.astype(np.uint64)) % np.uint64(KEPT_PAIRS)).astype(np.int64)
        out, new = self.apart[slots], np.flatnonzero(self.pairs[slots] != keys)
        if len(new):
            fresh, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            two = [(self._text(a), self._text(b)) for a, b in zip(left[new[first]].tolist(), right[new[first]].tolist(), strict=True)]
            held = np.array([self.merged(a + b) == [x for x in (a, b) if x] for a, b in two])
            out[new] = held[back]
            at = slots[new[first]]
            # Where two pairs want one slot, the last one gets it with its own answer.
            order = np.unique(at[::-1], return_index=True)[1]
            last = len(at) - 1 - order
            self.pairs[at[last]], self.apart[at[last]] = fresh[last], held[last]
        return out

    def pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in a row, and the place of each word's first and of the end.

        All words advance together by one step at a time: to the next piece, to
        a shorter one, or back.
        """
        text = GAP.join(words) + GAP
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes - 1
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + len(self.texts)
        longest = letters.tolist()
        # Matches come by their ends, so the last one from a place is its longest.
        for last, (back, piece) in self.matches.iter(text):
            longest[last - back] = piece
        longest = np.array(longest)
        chosen, before = np.full(len(text), -1), np.full(len(text), -1)
        dead = np.zeros(len(text), np.bool_)
        at, stop, piece = begins, begins + sizes, longest[begins]
        while len(at):
            end = at + self.sizes[piece]
            left = np.where(before[at] < 0, -1, chosen[before[at]])
            fits = ~dead[end]
            fits[fits] = self._meet(left[fits], piece[fits])
            chosen[at[fits]], before[end[fits]] = piece[fits], at[fits]
            at, piece = np.where(fits, end, at), np.where(fits, longest[end], self.shorter[piece])
            # Where nothing continues, take back the piece before and try a shorter one.
            stuck = np.flatnonzero(piece < 0)
            while len(stuck):
                dead[at[stuck]] = True
                at[stuck] = before[at[stuck]]
                piece[stuck] = self.shorter[chosen[at[stuck]]]
                chosen[at[stuck]] = -1
                stuck = stuck[piece[stuck] < 0]
            going = at < stop
            at, stop, piece = at[going], stop[going], piece[going]
        places = np.flatnonzero(chosen >= 0)
        return chosen[places], np.searchsorted(places, np.r_[begins, len(text)])

    def _learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        pieces, bounds = self.pieces(words)
        lone = np.flatnonzero(pieces >= len(self.texts))
        if len(lone):
            # A letter without a piece becomes one id for each of its bytes.
            spelt = [self.byte_ids[list(chr(x).encode())] for x in (pieces[lone] - len(self.texts)).tolist()]
            widths = np.ones(len(pieces), np.int64)
            widths[lone] = [len(x) for x in spelt]
            starts = np.r_[0, np.cumsum(widths)]
            pieces = np.repeat(pieces, widths)
            pieces[np.repeat(widths > 1, widths) | np.isin(np.arange(len(pieces)), starts[lone])] = np.concatenate(spelt)
            bounds = starts[bounds]
        body, cuts = pieces.astype("<u4").tobytes(), (bounds * 4).tolist()
        self.words.update((w, body[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.cut(self.normalize(t)) for t in texts]
        new = set().union(*cut) - self.words.keys()
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set().union(*cut)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """:meth:`encode` for a column of any length; null counts as empty."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self.encode([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])

    def decode(self, packed: bytes) -> str:
        """Text of packed piece ids; bytes that are no UTF-8 become U+FFFD each."""
        ids, surfaces = np.frombuffer(packed, "<u4"), self.surfaces
        # A control piece ends a run of bytes, which are decoded together.
        parts = np.split(ids, np.flatnonzero(self.silent[ids]))
        text = "".join([b"".join([surfaces[i] for i in p.tolist()]).decode("utf-8", "replace-each-byte") for p in parts])
        first = ids[~self.silent[ids]][:1]
        return text[1:] if self.starts_with_space and len(first) and self.texts[first[0]][0] == SPACE else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and Python worker, kept from task to task."""
    return PieceCodec(model)


def piece_ids(text: Column, model: bytes, begin: bool = True, end: bool = True) -> Column:
    """Piece ids of ``text`` as packed little-endian 32-bit integers; null counts as empty.

    ``model`` is the content of a ``.model`` file; ``begin`` and ``end`` add its
    begin and end ids.
    """

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        first, last = (np.array([i] * on, "<u4").tobytes() for i, on in ((own.begin, begin), (own.end, end)))
        for texts in batches:
            yield pa.array([first + ids + last for ids in own.encode_column(texts)], pa.binary())

    return encode(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """Text of packed piece ids as :func:`piece_ids` gives them; null stays null."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for packed in batches:
            yield pa.array([None if p is None else own.decode(p) for p in packed.to_pylist()], pa.string())

    return decode(ids)


def piece_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, the packed ``ids`` of each text with begin and end, and the ``decoded`` text.

    One row per row of ``docs``; null texts count as empty, repeated rows keep
    their rows, other columns are ignored.
    """

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        first, last = (np.array([i], "<u4").tobytes() for i in (own.begin, own.end))
        for batch in slices(batches, 1):
            ids = [first + x + last for x in own.encode_column(batch.column(1))]
            columns = [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(both_ways, f"doc_id {doc_id}, ids binary, decoded string")


def piece_digests_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the piece ids of all ``documents``, and the digest of their decoded texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        coded = piece_round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), file.read())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
