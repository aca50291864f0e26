"""Words, lines and shingles of whole batches of texts as numpy arrays.

A batch of texts is one run of UTF-8 bytes plus offsets, which is how Arrow
hands it over.  Words are found and hashed for the whole batch at once, so a
text costs a few array passes per byte and no Python object per word.

Words are runs of characters other than space and U+0009 to U+000D.  A NULL
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
WINDOW_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on all inputs."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_kinds(*groups: tuple[int, ...], rest: int = 1) -> np.ndarray:
    """Kind of each byte value: 0 for the first group, then 2, 3, ...; ``rest`` elsewhere."""
    kinds = np.full(256, rest, np.uint8)
    for kind, group in zip((0, *range(2, 9)), groups, strict=False):
        kinds[list(group)] = kind
    return kinds


WORDS = byte_kinds(SPACES)
#: Letters, digits and all non-ASCII bytes form one kind of run, ASCII marks another.
WORDS_AND_MARKS = byte_kinds(
    SPACES, tuple(b for b in range(0x21, 0x7F) if not chr(b).isalnum()))

_EXACT = mix(np.arange(1, 257, dtype=_U))
_LOWER = _EXACT.copy()
_LOWER[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size + 1, base, _U)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Texts(NamedTuple):
    """Bytes of a batch of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Words of a batch: hashes, byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32, len(column) + 1,
                            column.offset * (8 if wide else 4)).astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return Texts(raw, offsets - offsets[0])


def sliced(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Batches cut so that each holds at most ``limit`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = texts_of(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(whole.offsets, whole.offsets[at] + limit, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            lo, hi = whole.offsets[at], whole.offsets[end]
            yield (batch.slice(at, end - at),
                   Texts(whole.data[lo:hi], whole.offsets[at:end + 1] - lo))
            at = end


def _windows(data: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about WINDOW_BYTES; each ends behind a separator or at the end."""
    lo, size = 0, len(data)
    while lo < size:
        hi = min(lo + WINDOW_BYTES, size)
        if hi < size:
            back = max(lo, hi - 4096)
            gaps = np.flatnonzero(kinds[data[back:hi]] == 0)
            if len(gaps):
                hi = back + int(gaps[-1]) + 1
            while not len(gaps) and hi < size:
                gaps = np.flatnonzero(kinds[data[hi:hi + WINDOW_BYTES]] == 0)
                hi = hi + int(gaps[0]) + 1 if len(gaps) else min(hi + WINDOW_BYTES, size)
        yield lo, hi
        lo = hi


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    size = len(data)
    up, down = _powers(WINDOW_BYTES if size <= WINDOW_BYTES else 1 << int(size).bit_length())
    sums = np.zeros(size + 1, _U)
    np.cumsum((_LOWER if lower else _EXACT)[data] * up[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """64-bit hash of each of the ascending byte ranges; equal bytes hash alike anywhere."""
    out = np.empty(len(starts), _U)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, base + WINDOW_BYTES, "right")))
        out[lo:hi] = _hashes(data[base:ends[hi - 1]], starts[lo:hi] - base, ends[lo:hi] - base,
                             lower)
        lo = hi
    return out


def words_of(texts: Texts, kinds: np.ndarray = WORDS, lower: bool = False) -> Spans:
    """All words of a batch in order; ``lower`` hashes A-Z as a-z."""
    data, offsets = texts
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    found: list[tuple[np.ndarray, ...]] = []
    for lo, hi in _windows(data, kinds):
        part = data[lo:hi]
        kind = kinds[part]
        new = np.ones(len(part), bool)
        np.not_equal(kind[1:], kind[:-1], out=new[1:])
        new[edge[np.searchsorted(edge, lo):np.searchsorted(edge, hi)] - lo] = True
        begins = np.flatnonzero(new)
        stops = np.append(begins[1:], len(part))
        inside = kind[begins] != 0
        begins, stops = begins[inside], stops[inside]
        found.append((_hashes(part, begins, stops, lower), begins + lo, stops + lo))
    if not found:
        none = np.zeros(0, np.int64)
        return Spans(none.astype(_U), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Spans(hashes, starts, ends, np.searchsorted(starts, offsets))


def lines_of(texts: Texts, hashed: bool = True) -> Spans:
    """All lines of a batch, split at newline only; an empty text has one empty line."""
    data, offsets = texts
    breaks = np.flatnonzero(data == 0x0A)
    # A text with b newlines has b + 1 lines.
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts = np.empty(first[-1], np.int64)
    ends = np.empty(first[-1], np.int64)
    text_of_break = np.searchsorted(offsets, breaks, "right") - 1
    at = np.arange(len(breaks)) + text_of_break
    starts[first[:-1]] = offsets[:-1]
    ends[first[1:] - 1] = offsets[1:]
    ends[at] = breaks
    starts[at + 1] = breaks + 1
    return Spans(span_hashes(data, starts, ends) if hashed else starts, starts, ends, first)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` adjacent words, and where each text's shingles begin.

    A text with fewer words has one shingle of all its words, an empty text
    none.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(counts)), per_text)
    at = first[:-1][text] + np.arange(out_first[-1]) - out_first[text]
    short = counts[text] < size
    padded = np.concatenate([words, np.zeros(size, _U)])
    out = np.zeros(len(at), _U)
    for step in range(size):
        word = padded[at + step]
        if short.any():
            word = np.where(short & (step >= counts[text]), _U(0), word)
        out = out * _U(0xD6E8FEB86659FD93) + word
    return mix(out), out_first


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    total = np.concatenate([np.zeros(1, np.float64 if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
