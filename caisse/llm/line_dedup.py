"""Removal of lines that many documents repeat.

A line counts by its key: the line without spaces and U+0009 to U+000D at
either end, A-Z in lower case.  A key of at least ``min_chars`` code points
that at least ``min_docs`` documents hold loses all its lines except those of
the document with the largest id.

Almost all lines are unique, so they never leave the task that read them.  Each
task keeps two Bloom filters of fixed size, of key hashes seen once and seen
twice.  Their set positions are merged: a position that two tasks saw once, or
one saw twice, is set in the common twice-seen filter, which goes back to every
task.  Only lines it suspects are shuffled, counted exactly by key, and given to
their largest document.  A full filter suspects more lines but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.filters import gathered, holds, positions
from caisse.llm.stored import stored
from caisse.llm.words import SPACES, Spans, Texts, lines_of, sliced, span_hashes

MIN_CHARS = 40
MIN_DOCS = 5
#: Positions in each filter: 2^27 bits are 16 MB, whatever the size of the input.
FILTER_BITS = 27

_GAPS = bytes(SPACES)


def line_key(line: bytes) -> bytes:
    return line.strip(_GAPS).lower()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def long_keys(texts: Texts, min_chars: int) -> tuple[Spans, np.ndarray]:
    """The lines whose keys have ``min_chars`` code points, hashed by key, and their texts."""
    lines = lines_of(texts, hashed=False)
    data = texts.data
    solid = ~np.isin(data, np.array(SPACES, np.uint8))
    at = np.flatnonzero(solid)
    lo, hi = np.searchsorted(at, lines.starts), np.searchsorted(at, lines.ends)
    held = np.flatnonzero(hi > lo)
    starts, ends = at[lo[held]], at[hi[held] - 1] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    enough = points[ends] - points[starts] >= min_chars
    held, starts, ends = held[enough], starts[enough], ends[enough]
    text = np.searchsorted(lines.first, held, "right") - 1
    first = np.searchsorted(text, np.arange(len(lines.first)))
    return Spans(span_hashes(data, starts, ends, lower=True), starts, ends, first), text


class SeenLines:
    """Bloom filters of the key hashes that a task has seen once and twice."""

    def __init__(self, filter_bits: int):
        self.bits = filter_bits
        self.once, self.twice = np.zeros((2, 1 << filter_bits >> 3), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        at, seen = np.unique(positions(hashes, self.bits), return_counts=True)
        at = at.astype(np.int64)
        byte, bit = at >> 3, np.uint8(1) << (at & 7).astype(np.uint8)
        again = (seen > 1) | (self.once[byte] & bit != 0)
        np.bitwise_or.at(self.twice, byte[again], bit[again])
        np.bitwise_or.at(self.once, byte, bit)

    def set_positions(self, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions set in the once-seen filter, and whether the other has them too."""
        for lo in range(0, len(self.once), chunk):
            once, twice = (np.unpackbits(f[lo:lo + chunk], bitorder="little")
                           for f in (self.once, self.twice))
            at = np.flatnonzero(once)
            yield at + 8 * lo, twice[at].astype(bool)


def twice_seen(docs: DataFrame, text_col: str, min_chars: int, filter_bits: int) -> np.ndarray:
    """The twice-seen filter of all tasks, as 64-bit words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = SeenLines(filter_bits)
        for _, texts in sliced(batches, "text"):
            lines.add(long_keys(texts, min_chars)[0].hashes)
        for at, twice in lines.set_positions():
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.astype(np.int32)), pa.array(twice.astype(np.int32) + 1)],
                ["at", "seen"])

    filters = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "at int, seen int")
    twice = filters.groupBy("at").agg(F.sum("seen").alias("seen")).where("seen > 1")
    return gathered(twice, filter_bits)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """``id`` and ``drop``, the digests of the keys whose lines that document loses."""
    filter_words = docs.sparkSession.sparkContext.broadcast(
        twice_seen(docs, text_col, min_chars, filter_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = filter_words.value
        for batch, texts in sliced(batches, "text"):
            keys, text = long_keys(texts, min_chars)
            suspect = np.flatnonzero(holds(twice, keys.hashes, filter_bits))
            raw = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text[suspect])),
                 pa.array([_digest(raw[keys.starts[i]:keys.ends[i]].lower()) for i in suspect],
                          pa.binary())], ["id", "key"])

    known = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    suspects = stored(known.mapInArrow(run, "id long, key binary").distinct())
    # Stored, so that the join below deals its rows anew and can split those of a frequent line.
    repeated = stored(suspects.groupBy("key")
                      .agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
                      .where(F.col("docs") >= min_docs))
    return (suspects.join(repeated, "key").where("id != keeper")
            .groupBy("id").agg(F.collect_set("key").alias("drop")))


def _kept(text: str, drop: set[bytes], min_chars: int) -> tuple[str, int]:
    """``text`` without the lines whose keys are in ``drop``, and how many those are."""
    lines = text.split("\n")
    kept = []
    for line in lines:
        if len(line) >= min_chars and _digest(line_key(line.encode())) in drop:
            continue
        kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with the repeated lines gone from its text; the other lines stay, joined by newline.

    Adds ``n_lines`` (before the removal; a NULL or empty text has one empty
    line) and ``n_dropped``; columns of these names in ``docs`` are replaced.
    A NULL text stays NULL, a text that loses all lines becomes empty.  Rows
    with a NULL id keep their text and are not counted.  Rows that repeat an
    id count as one document.
    """
    keep = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    drops = repeated_lines(docs, id_col, text_col, min_chars, min_docs, filter_bits)

    @F.pandas_udf("struct<text string, dropped long>")
    def without(texts, drop):
        import pandas as pd
        rows = [(t, 0) if t is None or d is None else _kept(t, set(map(bytes, d)), min_chars)
                for t, d in zip(texts, drop, strict=True)]
        return pd.DataFrame(rows, columns=["text", "dropped"])

    joined = (docs.select(F.struct(*keep).alias("row"), F.col(id_col).cast("long").alias("id"),
                          F.col(text_col).alias("text")).join(drops, "id", "left"))
    # Untouched texts don't travel to Python.
    out = joined.withColumn("new", without(F.when(F.col("drop").isNotNull(), F.col("text")), "drop"))
    lines = F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")), F.lit(0)) + 1
    return out.select(
        *[F.col("row")[c].alias(c) if c != text_col else
          F.coalesce("new.text", "text").alias(text_col) for c in
          [c for c in docs.columns if c not in ("n_lines", "n_dropped")]],
        lines.cast("long").alias("n_lines"),
        F.coalesce("new.dropped", F.lit(0)).cast("long").alias("n_dropped"))
