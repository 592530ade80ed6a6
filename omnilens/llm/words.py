"""Words, shingles and 64-bit hashes of whole texts, for use inside Spark tasks.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased;
other letters and other kinds of space stay as they are.  A whole column is
hashed at once: with ``r`` odd, the sum of ``letter * r**position`` over a word
times ``r**-start`` does not depend on where the word stands, so running sums
over the buffer give every word's hash without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, np.bool_)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes that are hashed together; a longer word extends its piece.
PIECE_BYTES = 1 << 19
# Text that a task works on at once.
SLICE_BYTES = 1 << 22
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# Odd multipliers that give each position of a shingle its own weight.
_WEIGHTS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


LETTERS = _letters()


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, INVERSE):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return body, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """The batches in parts with at most about ``SLICE_BYTES`` of text each, or one longer text."""
    for batch in batches:
        _, bounds = _buffers(batch.column(column))
        part = bounds[1:] // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and where each row's words begin and end.

    Row ``i`` holds the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    body, bounds = _buffers(texts)
    edge = np.zeros(len(body) + 1, np.bool_)
    edge[bounds] = True
    found, places, at, room = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0, PIECE_BYTES
    while at < len(body):
        piece = body[at : at + room]
        space = SPACE[piece]
        if at + len(piece) < len(body):
            cut = len(piece) - int(space[::-1].argmax()) if space.any() else 0
            if not cut:
                room *= 2
                continue
            piece, space = piece[:cut], space[:cut]
        new = edge[at : at + len(piece) + 1]
        begins, stops = ~space, ~space
        begins[1:] &= space[:-1] | new[1:-1]
        stops[:-1] &= space[1:] | new[1:-1]
        first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = _powers(1 << max(19, (len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(LETTERS[piece] * up[: len(piece)], out=sums[1:])
        found.append(mix((sums[last] - sums[first]) * down[first]))
        places.append(first + at)
        at, room = at + len(piece), PIECE_BYTES
    return np.concatenate(found), np.searchsorted(np.concatenate(places), bounds)


def _word_edges(body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes at which each word of a column begins and ends, in the order of :func:`word_hashes`."""
    solid, edge = ~SPACE[body], np.zeros(len(body) + 1, np.bool_)
    edge[bounds] = True
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def _characters(body: np.ndarray, bounds: np.ndarray, row: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
    """Places in ``body`` as characters of the text in ``row``."""
    # Bytes that continue a character do not count.
    more = np.flatnonzero((body & 0xC0) == 0x80)
    before = (bounds - np.searchsorted(more, bounds))[row]
    return [at - np.searchsorted(more, at) - before for at in places]


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of its text at which each word of a column begins and ends, in the order of :func:`word_hashes`."""
    body, bounds = _buffers(texts)
    first, last = _word_edges(body, bounds)
    begins, ends = _characters(body, bounds, np.searchsorted(bounds, first, "right") - 1, first, last)
    return begins, ends


def line_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters of its text at which each line of a column begins and ends, its first word, and each row's lines.

    Line ``k`` holds the words from ``words[k]`` to ``words[k + 1]``, and row
    ``i`` the lines from ``held[i]`` to ``held[i + 1]``.
    """
    body, bounds = _buffers(texts)
    breaks = np.flatnonzero(body == 10)
    of = np.searchsorted(bounds, breaks, "right") - 1
    lines = np.bincount(of, minlength=len(texts)) + 1
    held = np.r_[0, np.cumsum(lines)]
    first, last = np.empty(held[-1], np.int64), np.empty(held[-1], np.int64)
    first[held[:-1]], last[held[1:] - 1] = bounds[:-1], bounds[1:]
    # Each break ends one line and begins the next of its row.
    ended = np.arange(len(breaks)) + of
    last[ended], first[ended + 1] = breaks, breaks + 1
    begins, ends = _characters(body, bounds, np.repeat(np.arange(len(texts)), lines), first, last)
    known, _ = _word_edges(body, bounds)
    return begins, ends, np.r_[np.searchsorted(known, first), len(known)], held


def runs(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of exactly ``width`` words, however long."""
    n = len(word_hashes)
    if n < width:
        return word_hashes[:0]
    up, down = _powers(1 << max(19, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(word_hashes * up[:n], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: n - width + 1])


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order.

    A text with fewer words gives one shingle, its whole sequence; a text
    without words gives none.
    """
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    run = min(width, n)
    total = np.full(n - run + 1, run, dtype=np.uint64)
    for i in range(run):
        total += word_hashes[i : n - run + 1 + i] * _WEIGHTS[i]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a column."""
    found, bounds = word_hashes(texts)
    for i in range(len(texts)):
        yield np.unique(shingles(found[bounds[i] : bounds[i + 1]], width))
