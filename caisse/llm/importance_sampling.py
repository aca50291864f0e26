"""Selection of documents that read like a target, by importance resampling.

Two generative models over hashed word n-grams, one of the target texts and
one of all texts, give each document the log-ratio of its probabilities.
Adding Gumbel noise to these weights and keeping the largest draws documents
without replacement in proportion to their importance, in one pass and
without normalising.

Both models are tables of ``buckets`` numbers, whatever the size of the
corpus.  The smallest weight that is still drawn is found by narrowing down
its bits on counts, so no task sorts or gathers documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.llm.labelled import SAMPLE_ROWS, labelled_ids
from caisse.llm.stored import stored
from caisse.llm.words import WORDS_AND_MARKS, Texts, shingles, sliced, sums_by_text, words_of

BUCKETS = 1 << 14

_U = np.uint64


def ngram_buckets(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the words and word pairs of each text, and each text's first one.

    Words and runs of marks count apart, A-Z as a-z.
    """
    words = words_of(texts, WORDS_AND_MARKS, lower=True)
    pairs, starts = shingles(words.hashes, words.first, 2)
    single = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    double = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    text = np.concatenate([single, double])
    order = np.argsort(text, kind="stable")
    found = (np.concatenate([words.hashes, pairs]) % _U(buckets)).astype(np.int64)
    return found[order], np.searchsorted(text[order], np.arange(len(starts)))


def ngram_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """Counts by bucket over ``rows (text, target)``: all texts, then target texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch, texts in sliced(batches, "text"):
            found, first = ngram_buckets(texts, buckets)
            target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False),
                               np.diff(first))
            counts[0] += np.bincount(found, minlength=buckets)
            counts[1] += np.bincount(found[target], minlength=buckets)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets, dtype=np.int32)), pa.array(counts[0]),
             pa.array(counts[1])], ["bucket", "raw", "target"])

    table = (rows.mapInArrow(run, "bucket int, raw long, target long")
             .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
             .toArrow())
    out = np.zeros((2, buckets), np.int64)
    at = table["bucket"].to_numpy()
    out[0][at], out[1][at] = table["raw"].to_numpy(), table["target"].to_numpy()
    return out


def importance(docs: DataFrame, log_ratio: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``log_importance`` of each text; 0 for an empty or NULL one."""
    buckets = len(log_ratio)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            found, first = ngram_buckets(texts, buckets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sums_by_text(shared.value[found], first))],
                ["id", "log_importance"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
                       ).mapInArrow(run, "id long, log_importance double")


def gumbel(seed: int, *columns: str) -> Column:
    """Gumbel noise that a row keeps in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) * 2.0 ** -53
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, value: str, k: int, parts: int = 4096) -> float:
    """The ``k``-th largest of a column without NULL or NaN, by counting within ever finer ranges.

    Each pass counts ``parts`` equal ranges of what is left and goes on in the
    one that holds the value sought, until that holds a single distinct value.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / parts
        inside = df.where(F.col(value).between(low, high))
        part = F.least(F.floor((F.col(value) - low) / width), F.lit(parts - 1))
        counts = (inside.groupBy(part.alias("part"))
                  .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                  .orderBy(F.desc("part")).collect())
        for row in counts:
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", share: float | None = None, buckets: int = BUCKETS,
             seed: int = 0, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The drawn documents: ``id_col``, ``log_importance``, ``draw`` and ``kept`` (true).

    The target is the text of at most about ``max_rows`` documents labelled 1.
    ``share`` of all rows is drawn; by default the share of labelled documents
    that carry label 1.  Rows that tie at the last draw, which repeated rows
    do, are all kept.  NULL and empty texts weigh as much as an average text
    of either model.  An empty table gives an empty result.
    """
    ids = labelled_ids(labels, label_col, max_rows=max_rows)
    counts = ids.agg(F.count("*"), F.sum("label")).first()
    if share is None:
        share = (counts[1] or 0) / counts[0] if counts[0] else 1.0
    target = F.broadcast(ids.where("label = 1").select(F.col("id").alias("_id"),
                                                       F.lit(True).alias("target")))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    rows = texts.join(target, F.col("_doc") == F.col("_id"), "left").select(
        "text", F.coalesce("target", F.lit(False)).alias("target"))
    raw, wanted = ngram_counts(rows, buckets).astype(np.float64)
    # One more of each bucket, in the proportions of all texts, keeps unseen buckets neutral.
    prior = (raw + 1) / (raw.sum() + buckets)
    log_ratio = np.log((wanted + buckets * prior) / (wanted.sum() + buckets)) - np.log(prior)
    weights = stored(importance(docs, log_ratio, id_col, text_col)
                     .withColumn("draw", F.col("log_importance")
                                 + gumbel(seed, "id", "log_importance")))
    size = round(share * weights.count())
    drawn = weights.where(F.lit(False)) if not size else weights.where(
        F.col("draw") >= kth_largest(weights, "draw", size))
    return drawn.select(F.col("id").alias(id_col), "log_importance", "draw",
                        F.lit(True).alias("kept"))
