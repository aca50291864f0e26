"""Benchmark questions inside documents, also with other numbers, names and units.

Texts are compared by their templates: words in lower case without marks at
their ends, where words with digits, units behind them, and names (capitals
within a sentence) become typed placeholders.  Windows of five template words
are hash-joined with those of the benchmark.  A question reused with new
values keeps its template, and its slots change together: along one alignment
every value of the question stands for one value of the document, the one it
meets in most places.  Windows with other values don't count, unless their
words are those of the question.

Capitals tell names only in texts that use them as usual.  A second template
takes names for words like any other and so also finds copies in lower case or
in capitals.

Windows of mostly placeholders say nothing and are left out.  Questions that
lose windows this way, such as sums, are also looked for by windows of their
exact words in lower case, numbers and signs between words included.

The tasks know a fixed-size filter of the benchmark's windows, so only windows
that may match leave them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.filters import gathered, holds, position_column
from caisse.llm.words import Texts, byte_kinds, mix, shingles, sliced, span_hashes, words_of

WINDOW_WORDS = 5
#: A window of mostly placeholders says nothing.
MIN_LITERALS = 3
MIN_SHARE = 0.8
FILTER_BITS = 24
UNITS = ("%", "cm", "days", "dollars", "euros", "feet", "g", "hours", "inches", "kg", "km", "l",
         "m", "meters", "metres", "miles", "minutes", "ml", "mm", "months", "pounds", "seconds",
         "weeks", "years")

#: How a text's words are written: names as slots, names as words, or all words as they are.
NAMED, PLAIN, EXACT = range(3)

_U = np.uint64
NUMBER, UNIT, NAME = (mix(np.array([seed], _U))[0] for seed in (11, 12, 13))
#: Keeps windows of one way of writing from meeting those of another.
_APART = np.concatenate([np.zeros(1, _U), mix(np.array([14, 15], _U))])
_UNIT_HASHES = np.sort(np.array(
    [span_hashes(np.frombuffer(u.encode(), np.uint8), np.zeros(1, np.int64),
                 np.full(1, len(u.encode())))[0] for u in UNITS], _U))
_SOLID = np.array([b >= 0x80 or chr(b).isalnum() or chr(b) == "%" for b in range(256)])
_DIGIT = byte_kinds(tuple(range(0x30, 0x3A))) == 0
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?:"])


class Template(NamedTuple):
    """Template words of a batch: hashes and slot flags, both also with names as plain words,
    byte ranges, and where texts begin; then hashes of the exact words, those of marks alone
    included, and where texts begin among them."""

    hashes: np.ndarray
    slots: np.ndarray
    plain_hashes: np.ndarray
    plain_slots: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    exact_hashes: np.ndarray
    exact_first: np.ndarray


def templates(texts: Texts) -> Template:
    """Canonical words of each text; words of marks alone are in the exact words only."""
    data = texts.data
    words = words_of(texts)
    solid = np.flatnonzero(_SOLID[data])
    lo, hi = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.ends)
    held = hi > lo
    starts, ends = solid[lo[held]], solid[hi[held] - 1] + 1
    first = np.concatenate([[0], np.cumsum(held)])[words.first]
    whole_starts, whole_ends = words.starts.copy(), words.ends.copy()
    whole_starts[held], whole_ends[held] = starts, ends
    exact = span_hashes(data, whole_starts, whole_ends, lower=True)
    hashes = exact[held]
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = digits[ends] > digits[starts]
    initial = np.ones(len(starts), bool)
    # A sentence begins a text or follows a word that ends in a stop.
    initial[1:] = _STOPS[data[words.ends[held][:-1] - 1]]
    initial[first[:-1][np.diff(first) > 0]] = True
    lead, after = data[starts], data[np.minimum(starts + 1, len(data) - 1)] if len(data) else data
    capital = ((lead >= 0x41) & (lead <= 0x5A)) | ((lead == 0xC3) & (after >= 0x80)
                                                   & (after <= 0x9E))
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & np.isin(hashes[1:], _UNIT_HASHES)
    name = capital & ~initial & ~number & ~unit
    plain = np.where(number, NUMBER, np.where(unit, UNIT, hashes))
    return Template(np.where(name, NAME, plain), number | unit | name, plain, number | unit,
                    starts, ends, first, exact, words.first)


def _windows(rows: DataFrame, filter_words: np.ndarray | None, size: int) -> DataFrame:
    """``id``, ``kind`` (how words are written), ``at``, ``hash``, ``slots`` (values in order) and
    their ``places`` in the text, of the windows of each text.

    Without a filter, only texts that lose windows of their template have exact ones.
    """
    shared = (None if filter_words is None
              else rows.sparkSession.sparkContext.broadcast(filter_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            words = templates(texts)
            raw = texts.data.tobytes()
            partial = np.zeros(batch.num_rows, bool)
            for kind, template, is_slot, starts in (
                    (NAMED, words.hashes, words.slots, words.first),
                    (PLAIN, words.plain_hashes, words.plain_slots, words.first),
                    (EXACT, words.exact_hashes, np.zeros(len(words.exact_hashes), bool),
                     words.exact_first)):
                hashes, first = shingles(template, starts, size)
                hashes = hashes ^ _APART[kind]
                text = np.repeat(np.arange(batch.num_rows), np.diff(first))
                begin = starts[text] + np.arange(len(text)) - first[text]
                end = np.minimum(begin + size, starts[text + 1])
                slots = np.concatenate([[0], np.cumsum(is_slot)])
                use = (end - begin) - (slots[end] - slots[begin]) >= np.minimum(
                    MIN_LITERALS, end - begin)
                if kind == PLAIN:
                    partial[text[~use]] = True
                if shared is not None:
                    use &= holds(shared.value, hashes, FILTER_BITS)
                elif kind == EXACT:
                    use &= partial[text]
                use = np.flatnonzero(use)
                held = [[w for w in range(begin[i], end[i]) if is_slot[w]] for i in use]
                values = [[raw[words.starts[w]:words.ends[w]].decode("utf-8", "replace").lower()
                           for w in at] for at in held]
                places = [[w - starts[t] for w in at]
                          for at, t in zip(held, text[use], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text[use])),
                     pa.array(np.full(len(use), kind, np.int32)),
                     pa.array((begin - starts[text])[use]),
                     pa.array(hashes[use].view(np.int64)), pa.array(values, pa.list_(pa.string())),
                     pa.array(places, pa.list_(pa.int64()))],
                    ["id", "kind", "at", "hash", "slots", "places"])

    return rows.mapInArrow(run, "id long, kind int, at long, hash long, slots array<string>, "
                                "places array<long>")


def agreeing(windows: list[dict]) -> tuple[list[int], bool]:
    """Hashes of an alignment's windows that agree with its main mapping of values or have equal
    words, and whether any of them has a new value."""
    met = {(place, was, now) for w in windows
           for place, was, now in zip(w["places"], w["item_slots"], w["slots"], strict=True)}
    votes: dict[str, Counter] = defaultdict(Counter)
    for _, was, now in sorted(met):  # of values met equally often, the first counts
        votes[was][now] += 1
    main = {was: now.most_common(1)[0][0] for was, now in votes.items()}
    kept = [w for w in windows if w["slots"] == w["item_slots"]
            or w["slots"] == [main[was] for was in w["item_slots"]]]
    return (list({w["hash"] for w in kept}), any(w["slots"] != w["item_slots"] for w in kept))


def _agreeing_windows(aligned: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [agreeing(w) for w in batch.column("met").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "item", "kind")),
                 pa.array([f[0] for f in found], pa.list_(pa.int64())),
                 pa.array([f[1] for f in found], pa.bool_())],
                ["id", "item", "kind", "hashes", "new"])

    return aligned.select("id", "item", "kind", "met").mapInArrow(
        run, "id long, item long, kind int, hashes array<long>, new boolean")


def _filter(windows: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(_U)
            yield pa.RecordBatch.from_arrays([position_column(hashes, FILTER_BITS)], ["at"])

    return gathered(windows.select("hash").mapInArrow(run, "at int"), FILTER_BITS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               min_share: float = MIN_SHARE, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a benchmark item: ``id_col``, ``item_col``, ``share``, ``new_values``.

    ``share`` is the part of the item's distinct windows that the document
    holds, by the way of writing that finds more, at least ``min_share``;
    ``new_values`` tells if any number, name or unit differs.  An item with
    fewer words than a window is found only where it is the whole text.  Items
    with equal texts count as the one with the smallest id.  NULL and empty
    texts on either side, and rows with NULL ids, match nothing; rows that
    repeat an id count as one document.
    """
    items = (benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
             .groupBy(F.col(item_text_col).alias("text"))
             .agg(F.min(item_col).cast("long").alias("id")).select("id", "text"))
    asked = _windows(items, None, window_words)
    sizes = asked.groupBy(F.col("id").alias("item"), "kind").agg(
        F.countDistinct("hash").alias("windows"))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    met = (_windows(texts, _filter(asked), window_words).drop("kind", "places")
           .join(asked.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "hash",
                              F.col("slots").alias("item_slots"), "kind", "places"), "hash")
           .withColumn("shift", F.col("at") - F.col("item_at")))
    aligned = met.groupBy("id", "item", "kind", "shift").agg(
        F.collect_set(F.struct("hash", "places", "item_slots", "slots")).alias("met"))
    return (_agreeing_windows(aligned).groupBy("id", "item", "kind")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hashes")))).alias("held"),
                 F.max("new").alias("new_values"))
            .join(sizes, ["item", "kind"])
            .groupBy("id", "item").agg(F.max(F.col("held") / F.col("windows")).alias("share"),
                                       F.max("new_values").alias("new_values"))
            .where(F.col("share") >= min_share)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "new_values"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; NULL ids stay."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(
        F.col(id_col).alias("_leaked")).distinct()
    return docs.join(leaks, F.col(id_col) == F.col("_leaked"), "left_anti")
