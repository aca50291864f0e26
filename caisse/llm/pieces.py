"""Exact byte-pair segmentation of many words at once.

Byte-pair encoding merges neighbours in the order of their ranks.  Its result
is the only division of a word into pieces in which each piece is what its own
text merges to and no two neighbours would have merged across their border.
That makes it a shortest-path problem over prefixes: the last piece of every
prefix is the one that may follow the last piece of the prefix before it.

Words of equal length advance together.  At each position the hashes of all
substrings that end there probe the sorted keys of the pieces, and the piece
that fits is stored as a back-pointer, with the number of pieces so far.

Words are arrays of units: characters, or bytes with a mark on a word's last.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np

from caisse.llm.words import mix

#: Longer words, which are hardly ever repeated, are merged one by one.
MAX_UNITS = 40

_BASE = np.uint64(0xD6E8FEB86659FD93)
_NEVER = 1 << 40
_MAYBE_BITS = 22
_MEMO_BITS = 20
_U = np.uint64


def _hashes(units: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of the rows of a matrix of units."""
    out = np.zeros((units.shape[1] + 1, len(units)), _U)
    for at in range(units.shape[1]):
        out[at + 1] = out[at] * _BASE + mix(units[:, at].astype(_U) + _U(1))
    return out


def spread(values: np.ndarray, starts: np.ndarray, rows: np.ndarray,
           ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[starts[r]:ends[r]]`` of all ``rows`` on end, and where each begins."""
    sizes = (ends - starts)[rows]
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(starts[rows] - first[:-1], sizes)
    return values[at], first


class Pieces:
    """Pieces with their units, and ranks of the pairs of pieces that merge."""

    def __init__(self, units: list[tuple[int, ...]], merges: Iterable[tuple[int, int, int, int]],
                 unknown: int = 0):
        """``merges`` holds left piece, right piece, merged piece and rank."""
        self.unknown = unknown
        self.size = len(units)
        rows = sorted({(a, b): (rank, to) for a, b, to, rank in merges}.items())
        self.pairs = np.array([a * self.size + b for (a, b), _ in rows], np.int64)
        self.ranks = np.array([rank for _, (rank, _) in rows], np.int64)
        self.merged = np.array([to for _, (_, to) in rows], np.int64)
        self.left = np.full(self.size, -1, np.int64)
        self.right = np.full(self.size, -1, np.int64)
        self.born = np.full(self.size, -1, np.int64)
        self.single = {u[0]: i for i, u in enumerate(units) if len(u) == 1}
        by_length: dict[int, list[int]] = {}
        for piece, own in enumerate(units):
            if len(own) == 1:
                by_length.setdefault(1, []).append(piece)
            elif own:
                history = self.merge(own)
                if [p for p, *_ in history] == [piece]:  # others never come out of merging
                    _, self.left[piece], self.right[piece], self.born[piece] = history[0]
                    by_length.setdefault(len(own), []).append(piece)
        self.keys: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.maybe = np.zeros(1 << _MAYBE_BITS, bool)
        for length, members in sorted(by_length.items()):
            keys = _hashes(np.array([units[p] for p in members]))[-1]
            order = np.argsort(keys)
            self.keys[length] = keys[order], np.array(members, np.int64)[order]
            self.maybe[keys >> _U(64 - _MAYBE_BITS)] = True

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_table", "_memo")}

    @cached_property
    def _table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist(),
                                                 strict=True), strict=True))

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << _MEMO_BITS, -1, np.int64), np.zeros(1 << _MEMO_BITS, bool)

    def merge(self, units: Iterable[int]) -> list[tuple[int, int, int, int]]:
        """Merge one word step by step: its pieces, each with its two parts and its rank."""
        found = [(self.single.get(u, self.unknown), -1, -1, -1) for u in units]
        after = list(range(1, len(found) + 1))
        before = list(range(-1, len(found) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(found):
                left, right = found[a][0], found[b][0]
                if rule := self._table.get(left * self.size + right):
                    heapq.heappush(heap, (rule[0], a, left, right, rule[1]))

        for at in range(len(found) - 1):
            offer(at, at + 1)
        gone = [False] * len(found)
        while heap:
            rank, a, left, right, to = heapq.heappop(heap)
            b = after[a]
            if gone[a] or b >= len(found) or found[a][0] != left or found[b][0] != right:
                continue
            found[a], gone[b] = (to, left, right, rank), True
            after[a] = after[b]
            if after[b] < len(found):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [f for f, out in zip(found, gone, strict=True) if not out]

    def _merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    def _borders_hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``a`` followed by ``b`` stays as it is.

        While both merge from their units, the parts at the border change.  Two
        parts merge across it if their pair ranks before what ends either of
        them; of equal pairs, the leftmost merges first.
        """
        holds = np.ones(len(a), bool)
        x, x_end = a, np.full(len(a), _NEVER)
        rows = np.arange(len(a))
        while len(rows):
            y, y_end, live = b[rows], np.full(len(rows), _NEVER), np.arange(len(rows))
            while len(live):
                rank = self._merge_ranks(x[live], y)
                crosses = ((rank < x_end[live]) & (rank <= y_end) & (rank < _NEVER)
                           & (self.born[x[live]] < y_end) & (self.born[y] < x_end[live]))
                holds[rows[live[crosses]]] = False
                deeper = (self.left[y] >= 0) & ~crosses
                live, y_end, y = live[deeper], self.born[y[deeper]], self.left[y[deeper]]
            deeper = (self.right[x] >= 0) & holds[rows]
            rows, x_end, x = rows[deeper], self.born[x[deeper]], self.right[x[deeper]]
        return holds

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_borders_hold``, remembering recent pairs."""
        keys, values = self._memo
        pair = a * self.size + b
        slot = (mix(pair.view(_U)) >> _U(64 - _MEMO_BITS)).astype(np.int64)
        known = keys[slot] == pair
        out = values[slot]
        if not known.all():
            new, back = np.unique(pair[~known], return_inverse=True)
            holds = self._borders_hold(new // self.size, new % self.size)
            out[~known] = holds[back]
            slot = (mix(new.view(_U)) >> _U(64 - _MEMO_BITS)).astype(np.int64)
            keys[slot] = new
            values[slot] = holds
        return out

    def advance(self, units: np.ndarray, final: int = 0) -> tuple[np.ndarray, ...]:
        """Last piece, its length and the number of pieces for each prefix of equally long words.

        Row ``i`` of the results is about the first ``i`` units of all words.
        ``final`` is added to the last unit of a word.
        """
        length, words = units.shape[1], len(units)
        if final:
            units = units.copy()
            units[:, -1] += final
        hashes = _hashes(units)
        powers = np.multiply.accumulate(np.full(length + 1, _BASE, _U)) * _U(
            pow(int(_BASE), -1, 1 << 64))
        last = np.full((length + 1, words), -1, np.int64)
        sizes = np.zeros((length + 1, words), np.int16)
        counts = np.zeros((length + 1, words), np.int16)
        for end in range(1, length + 1):
            left = np.arange(words)
            for size in sorted((s for s in self.keys if s <= end), reverse=True):
                key = hashes[end][left] - hashes[end - size][left] * powers[size]
                hit = np.flatnonzero(self.maybe[key >> _U(64 - _MAYBE_BITS)])
                keys, members = self.keys[size]
                at = np.minimum(np.searchsorted(keys, key[hit]), len(keys) - 1)
                same = keys[at] == key[hit]
                hit, piece = hit[same], members[at[same]]
                if size < end:
                    before = last[end - size][left[hit]]
                    fits = before >= 0
                    fits[fits] = self.may_follow(before[fits], piece[fits])
                    hit, piece = hit[fits], piece[fits]
                rows = left[hit]
                last[end][rows] = piece
                sizes[end][rows] = size
                counts[end][rows] = counts[end - size][rows] + 1
                left = np.delete(left, hit)
                if not len(left):
                    break
            if len(left) and self.unknown >= 0:
                # A unit that is no piece merges with nothing.
                lone = left[~np.isin(units[left, end - 1], np.fromiter(self.single, np.int64))]
                last[end][lone], sizes[end][lone] = self.unknown, 1
                counts[end][lone] = counts[end - 1][lone] + 1
        return last, sizes, counts

    def encode(self, units: np.ndarray, first: np.ndarray, final: int = 0,
               alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of many words on end, and where each word's begin.

        Word ``i`` has the units ``units[first[i]:first[i + 1]]``.  Words marked
        in ``alone``, and long ones, are merged one by one.
        """
        lengths = np.diff(first)
        slow = lengths > MAX_UNITS
        if alone is not None:
            slow |= alone
        counts = np.zeros(len(lengths), np.int64)
        # Pieces with the word they belong to and their number in it, from 1.
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths[~slow & (lengths > 0)]):
            words = np.flatnonzero((lengths == length) & ~slow)
            last, sizes, number = self.advance(units[first[words][:, None] + np.arange(length)],
                                               final)
            counts[words] = number[length]
            end, at = np.full(len(words), length), np.arange(len(words))
            while len(at):  # from the last piece to the first
                found.append((words[at], number[end, at], last[end, at]))
                end = end - sizes[end, at]
                at, end = at[end > 0], end[end > 0]
        for word in np.flatnonzero(slow):
            own = units[first[word]:first[word + 1]].tolist()
            own[-1] += final
            pieces = [p for p, *_ in self.merge(own)]
            counts[word] = len(pieces)
            found.append((np.full(len(pieces), word), np.arange(1, len(pieces) + 1),
                          np.array(pieces, np.int64)))
        out_first = np.concatenate([[0], np.cumsum(counts)])
        out = np.zeros(out_first[-1], np.int64)
        for words, number, pieces in found:
            out[out_first[words] + number - 1] = pieces
        return out, out_first
