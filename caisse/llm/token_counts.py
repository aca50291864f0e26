"""Token counts of whole texts and of all their beginnings.

Every text is counted once, word by word, with the exact segmentation of
``caisse.llm.pieces``.  The running totals at the word ends then answer any
question about a beginning of the text without encoding it again: how many
tokens it has, and where to cut a text to stay within a budget.

Counts equal those of the ``tokenizers`` library for a BPE vocabulary whose
words end in a marked piece, without begin, end or padding tokens; special
strings inside a text count as the one token they stand for.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.pieces import Pieces, spread
from caisse.llm.words import sliced, span_hashes, words_of

BUDGET = 2048

#: Added to the last byte of a word, whose pieces carry the end mark.
_FINAL = 1 << 10
#: White space that the tokenizer knows besides U+0020 and U+0009 to U+000D.
_OTHER_SPACES = re.compile("[\x85\xa0  -     　]+")


def load_pieces(vocabulary: str) -> tuple[Pieces, list[str]]:
    """Pieces and special strings of a tokenizer file's JSON text."""
    spec = json.loads(vocabulary)
    model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
    ids = model["vocab"]

    def units(piece: str) -> tuple[int, ...]:
        ends = piece.endswith(mark)
        own = [ord(c) for c in (piece.removesuffix(mark) if ends else piece)]
        if ends and own:
            own[-1] += _FINAL
        return tuple(own)

    by_id: list[tuple[int, ...]] = [()] * (max(ids.values()) + 1)
    for piece, number in ids.items():
        by_id[number] = units(piece)
    merges = []
    for rank, pair in enumerate(model["merges"]):
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        merges.append((ids[a], ids[b], ids[a + b], rank))
    return Pieces(by_id, merges, unknown=-1), [t["content"] for t in spec["added_tokens"]]


def _kinds() -> np.ndarray:
    """How characters up to U+00FF group: letters 1, digits 2, marks 3, not settled here 0."""
    kinds = np.full(256, 3, np.uint8)
    for code in range(256):
        group = unicodedata.category(chr(code))[0]
        kinds[code] = {"L": 1, "N": 2}.get(group, 3)
    kinds[[ord("'"), ord("<"), 0x85, 0xA0]] = 0
    return kinds


def _byte_units() -> np.ndarray:
    """The character that stands for each byte in the vocabulary.

    Printable characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    units = np.zeros(256, np.int64)
    units[printable] = printable
    others = np.setdiff1d(np.arange(256), printable)
    units[others] = 0x100 + np.arange(len(others))
    return units


_KINDS, _UNITS = _kinds(), _byte_units()


@lru_cache(maxsize=2)
def _splitter(vocabulary: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(vocabulary)


class WordCounter:
    """Counts tokens of single words; goes to the tasks once as a broadcast."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.pieces, specials = load_pieces(vocabulary)
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None

    def __call__(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[first[i]:first[i + 1]]``.

        Words of Latin letters, digits and marks are divided for all at once;
        the library's own rules divide those with other characters,
        apostrophes or special strings.
        """
        lead = data & 0xFC == 0xC0  # of U+0080 to U+00FF
        tail = np.zeros(len(data), bool)
        tail[1:] = lead[:-1]
        code = np.where(data < 0x80, data, 0)
        pair = np.flatnonzero(tail)
        code[pair] = (data[pair - 1] & 3) << 6 | data[pair] & 0x3F
        code[pair - 1] = code[pair]
        kind = np.where((data < 0x80) | lead | tail, _KINDS[code], 0)
        strange = np.concatenate([[0], np.cumsum(kind == 0)])
        plain = strange[first[1:]] == strange[first[:-1]]
        raise_by = ((code >= 0x41) & (code <= 0x5A)
                    | (code >= 0xC0) & (code <= 0xDE) & (code != 0xD7)) & ~lead
        small = data + raise_by.astype(np.uint8) * np.uint8(0x20)
        new = np.ones(len(data), bool)
        new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2) & ~tail[1:]
        new[first[:-1]] = True
        new &= np.repeat(plain, np.diff(first))
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        word = np.searchsorted(first, starts, "right") - 1
        ends = np.minimum(ends, first[word + 1])
        _, at, back = np.unique(span_hashes(small, starts, ends), return_index=True,
                                return_inverse=True)
        units, begins = spread(_UNITS[small], starts, at, ends)
        tokens = np.diff(self.pieces.encode(units, begins, _FINAL)[1])
        counts = np.bincount(word, tokens[back], len(first) - 1).astype(np.int64)
        rest = np.flatnonzero(~plain)
        raw = data.tobytes()
        counts[rest] = self.by_library([raw[first[i]:first[i + 1]].decode() for i in rest])
        return counts

    def by_library(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, divided by the tokenizer's own rules."""
        counts = np.zeros(len(words), np.int64)
        parts, owners = [], []
        for at, word in enumerate(words):
            texts = [word]
            if self.specials and "<" in word and self.specials.search(word):
                texts = self.specials.split(word)
                counts[at] = len(texts) - 1
            for text in texts:
                for part in (_OTHER_SPACES.split(text) if not text.isascii() else (text,)):
                    if part:
                        parts.append(part)
                        owners.append(at)
        if not parts:
            return counts
        rules = _splitter(self.vocabulary)
        plain = rules.normalizer.normalize_str(" ".join(parts))
        found = rules.pre_tokenizer.pre_tokenize_str(plain)
        text = "".join(piece for piece, _ in found)
        first = np.concatenate([[0], np.cumsum([len(piece) for piece, _ in found])])
        units = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        _, begins = self.pieces.encode(units, first, _FINAL)
        gaps = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 0x20)
        part = np.searchsorted(gaps, [start for _, (start, _) in found])
        np.add.at(counts, np.array(owners)[part], np.diff(begins))
        return counts


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                 budget: int = BUDGET, with_prefixes: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_bytes``.

    ``fitting_bytes`` is the length in bytes of the longest beginning that ends
    with a word and has at most ``budget`` tokens; ``over_limit`` tells if
    that isn't the whole text.  ``with_prefixes`` adds ``prefix_tokens``, the
    number of tokens up to and including each word.  NULL texts count as empty
    ones.  Columns of these names in ``docs`` are replaced.

    The vocabulary file is read here and sent to the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        counter = docs.sparkSession.sparkContext.broadcast(WordCounter(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "_counted_text"):
            words = words_of(texts)
            _, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            tokens = counter.value(*spread(texts.data, words.starts, at, words.ends))
            total = np.concatenate([[0], np.cumsum(tokens[back])])
            first, sizes = words.first, np.diff(texts.offsets)
            whole = total[first[1:]] - total[first[:-1]]
            # The last word within the budget; totals grow, so one search finds it for all.
            fit = np.minimum(np.searchsorted(total, total[first[:-1]] + budget, "right") - 1,
                             first[1:])
            cut = np.where(fit > first[:-1], np.append(words.ends, 0)[fit - 1]
                           - texts.offsets[:-1], 0)
            over = whole > budget
            columns = [*(batch.column(c) for c in keep), pa.array(sizes), pa.array(whole),
                       pa.array(over), pa.array(np.where(over, cut, sizes))]
            if with_prefixes:
                prefix = total[1:] - np.repeat(total[first[:-1]], np.diff(first))
                columns.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                                        pa.array(prefix)))
            yield pa.RecordBatch.from_arrays(columns, names)

    new = ["n_bytes", "n_tokens", "over_limit", "fitting_bytes",
           *(["prefix_tokens"] if with_prefixes else [])]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    names = keep + new
    kinds = {"over_limit": "boolean", "prefix_tokens": "array<long>"}
    schema = docs.select(*keep, *[F.lit(None).cast(kinds.get(c, "long")).alias(c)
                                  for c in new]).schema
    return docs.select(*keep, F.col(text_col).alias("_counted_text")).mapInArrow(run, schema)
