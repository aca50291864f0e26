"""What each of several filters removes, alone and behind the others, in every order.

Each filter keeps sorted posting lists: the ids of the documents that fail it,
by part of the corpus.  Tasks hold the lists of a range of ids.  What a filter
removes behind others is the difference between its list and the union of
theirs, so the lists are merged once for each set of earlier filters, and the
sizes of the ranges are added up.  All orders are read from these sums; no
order runs on documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.llm.stored import stored
from caisse.llm.words import Texts, mix, sliced, sums_by_text, words_of

#: Fewer than 100 words; under 80 % distinct words; over 10 % capitals; marks; repeated texts.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKS = b"#$%&*|"

_REPEATED = 1 << FILTERS.index("E")
_SUMS = ("kept", "removed", "failing", "unique_fails", "good_lost", "toxic_lost")


def failures(texts: Texts) -> np.ndarray:
    """The filters that look at one text (all but the last) that each text fails, as bits."""
    words = words_of(texts)
    n_words = np.diff(words.first)
    text = words.text_of()
    _, first = np.unique(mix(words.hashes + text.astype(np.uint64)), return_index=True)
    distinct = np.bincount(text[first], minlength=len(n_words))
    data, offsets = texts
    capitals = sums_by_text((data >= ord("A")) & (data <= ord("Z")), offsets)
    points = sums_by_text((data & 0xC0) != 0x80, offsets)
    marks = sums_by_text(np.isin(data, np.frombuffer(MARKS, np.uint8)), offsets)
    fails = (n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words,
             100 * capitals > MAX_CAPITALS_PERCENT * points, marks > 0)
    return sum(f.astype(np.int32) << k for k, f in enumerate(fails))


def failing_documents(docs: DataFrame, labels: DataFrame, part_col: str, id_col: str,
                      text_col: str) -> DataFrame:
    """``part``, ``id``, the bits of all filters that a document fails, and its labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("id"), batch.column("digest"),
                 pa.array(failures(texts))], ["part", "id", "digest", "fails"])

    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.md5(F.coalesce(text_col, F.lit("")))).alias("digest"),
        F.col(text_col).alias("text"))
    judged = stored(rows.mapInArrow(run, "part string, id long, digest binary, fails int"))
    firsts = stored(judged.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").select("digest", "first"))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    repeated = F.when(F.col("id") > F.col("first"), _REPEATED).otherwise(0)
    return (judged.join(firsts, "digest", "left").join(marked, "id", "left")
            .select("part", "id", F.col("fails").bitwiseOR(repeated).alias("fails"),
                    F.coalesce("good", F.lit(False)).alias("good"),
                    F.coalesce("toxic", F.lit(False)).alias("toxic")))


def beyond(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ``ids`` that aren't in ``others``; both ascend, and each search starts at the last."""
    if not len(others):
        return ids
    at = np.searchsorted(others, ids)
    return ids[others[np.minimum(at, len(others) - 1)] != ids]


def merged(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The ascending union of two ascending lists without a common id."""
    return np.insert(ids, np.searchsorted(ids, more), more)


def range_sums(ids: np.ndarray, fails: np.ndarray, good: np.ndarray, toxic: np.ndarray
               ) -> list[tuple[int, ...]]:
    """Sums over documents with ascending ids, by the set of earlier filters and the filter.

    Rows that repeat an id are one document, which fails what any of them fails.
    """
    every = np.unique(ids)
    lists = [np.unique(ids[fails >> k & 1 == 1]) for k in range(len(FILTERS))]
    good, toxic = np.unique(ids[good]), np.unique(ids[toxic])
    unions = {0: ids[:0]}
    removed = {}
    for before in range(1 << len(FILTERS)):
        for k, failing in enumerate(lists):
            if before >> k & 1 == 0:
                new = removed[before, k] = beyond(failing, unions[before])
                if before | 1 << k not in unions:
                    unions[before | 1 << k] = merged(unions[before], new)
    full = (1 << len(FILTERS)) - 1
    return [(before, k, len(every) - len(unions[before | 1 << k]), len(new), len(lists[k]),
             len(removed[full ^ 1 << k, k]), len(new) - len(beyond(new, good)),
             len(new) - len(beyond(new, toxic))) for (before, k), new in removed.items()]


def summed(failing: DataFrame) -> DataFrame:
    """Document counts of each part by ``before``, a set of filters, and ``filter``, the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        parts = table["part"].combine_chunks().dictionary_encode()
        parts = parts.combine_chunks() if isinstance(parts, pa.ChunkedArray) else parts
        of = parts.indices.to_numpy()
        columns = [table[c].to_numpy() for c in ("id", "fails", "good", "toxic")]
        for k, part in enumerate(parts.dictionary.to_pylist()):
            rows = range_sums(*[c[of == k] for c in columns])
            values = [pa.array(v, pa.int64()) for v in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows)), *values], names)

    schema = pa.schema([("part", pa.string()), ("id", pa.int64()), ("fails", pa.int32()),
                        ("good", pa.bool_()), ("toxic", pa.bool_())])
    names = ["part", "before", "filter", *_SUMS]
    ranges = failing.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    out = "part string, " + ", ".join(f"{name} long" for name in names[1:])
    return ranges.mapInArrow(run, out).groupBy("part", "before", "filter").agg(
        *[F.sum(c).alias(c) for c in _SUMS])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each part, order of the filters and step, with document counts.

    ``kept`` are left after the step, ``removed`` go in it, ``redundant`` fail
    its filter but went before, ``unique_fails`` fail no other filter, and
    ``good_lost`` and ``toxic_lost`` go in the step and carry that label.
    ``shapley`` sums what the filter removes over all orders.

    NULL parts are the part ``''``; NULL texts are empty.  Rows that repeat an id
    within a part are one document, which fails what any of them fails.  Rows
    without an id are left out.  An empty table gives no rows.
    """
    orders = [("".join(order), step + 1,
               sum(1 << FILTERS.index(f) for f in order[:step]), FILTERS.index(order[step]))
              for order in itertools.permutations(FILTERS) for step in range(len(FILTERS))]
    steps = docs.sparkSession.createDataFrame(
        orders, "filter_order string, step int, before long, filter long")
    sums = summed(stored(failing_documents(docs, labels, part_col, id_col, text_col)))
    over = Window.partitionBy("part", "filter")
    return sums.join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost",
        "toxic_lost", F.sum("removed").over(over).alias("shapley"))
