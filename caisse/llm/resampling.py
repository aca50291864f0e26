"""Documents drawn so that their words are spread like those of a target.

The texts, lower-cased from A to Z, go through a pre-tokeniser: a regular
expression that splits and was never trained.  It returns words with their
offsets, and each run of adjacent words is a feature, cut out by the offsets of
its first and last word.  Features fall into buckets by a CRC of their bytes.

The histograms of all texts and of the target give each bucket a gain, the
logarithm of how much more of the target it holds.  A document weighs the mean
gain of its features.  With noise from its id added, the highest scores are a
sample that leans towards the target, the same in every run.

Texts are tokenised once.  Their buckets are stored, and both histograms and
weights are read from there.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from caisse.llm.slices import slices
from caisse.llm.stored import stored

BUCKETS = 10_000
MAX_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Words hold digits, letters and all characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_GAP = re.compile(_BETWEEN.encode())


def splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(_BETWEEN + "+"), "removed")


def feature_buckets(text: bytes | None, split: pre_tokenizers.PreTokenizer, max_words: int,
                    buckets: int) -> tuple[list[int], int]:
    """Buckets of all runs of 1 to ``max_words`` words, and how many words there are."""
    out: list[int] = []
    n_words = 0
    before: list[str] = []
    for part in slices((text or b"").lower(), _GAP):
        words = [word for word, _ in split.pre_tokenize_str(part.decode())]
        n_words += len(words)
        out += [zlib.crc32(word.encode()) % buckets for word in words]
        if max_words > 1:
            # Joined by single spaces, a run of words is one slice between two offsets.
            line = " ".join(before + words).encode()
            ends = np.cumsum([len(w.encode()) + 1 for w in before + words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            for size in range(2, max_words + 1):
                last = np.arange(max(len(before), size - 1), len(before) + len(words))
                out += [zlib.crc32(line[a:b]) % buckets for a, b in
                        zip(starts[last - size + 1].tolist(), ends[last].tolist(), strict=True)]
            before = (before + words)[-(max_words - 1):]
    return out, n_words


def bucketed(docs: DataFrame, id_col: str | None, text_col: str, max_words: int = MAX_WORDS,
             buckets: int = BUCKETS) -> DataFrame:
    """``id``, ``n_words`` and the ``buckets`` of the features of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        for batch in batches:
            found, counts = [], []
            for text in batch.column("text"):
                at, n_words = feature_buckets(text.as_py(), split, max_words, buckets)
                found.append(np.array(at, np.int32))
                counts.append(n_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()),
                 pa.array(found, pa.list_(pa.int32()))], ["id", "n_words", "buckets"])

    key = F.col(id_col) if id_col else F.lit(None)
    return docs.select(key.cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
                       ).mapInArrow(run, "id long, n_words long, buckets array<int>")


def histogram(features: DataFrame, buckets: int) -> list[int]:
    """Features in each bucket; each task hands on one row a bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    found = (features.select("buckets").mapInArrow(run, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = [0] * buckets
    for row in found:
        out[row["bucket"]] = row["n"]
    return out


def gains(everything: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share of the target and of all features."""
    buckets = len(everything)
    rest, wanted = float(sum(everything) + buckets), float(sum(target) + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * rest / ((s + 1.0) * wanted)))
                     for s, t in zip(everything, target, strict=True)], np.int64)


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features."""
    shared = features.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("buckets")
            first = column.offsets.to_numpy() - column.offsets[0].as_py()
            total = np.concatenate([[0], np.cumsum(shared.value[column.flatten().to_numpy()])])
            size = np.diff(first).astype(np.int64)
            weight = (total[first[1:]] - total[first[:-1]]) // np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(size), pa.array(weight)],
                ["id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def noise(seed: int, id_col: str) -> Column:
    """Thousandths of Gumbel noise that an id keeps in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``rank`` by falling ``score``, then id; NULL beyond ``size``.

    Scores are whole numbers within some tens of thousands, so a count by score
    finds the last one drawn.  What remains is dealt to tasks by ranges of the
    order; a row's rank is its place in its range after all earlier ranges.
    """
    spark = rows.sparkSession
    left, least = size, None
    counts = rows.groupBy("score").count().orderBy(F.desc("score")).collect() if size else []
    for row in counts:
        least = row["score"]
        left -= row["count"]
        if left <= 0:
            break
    none = F.lit(None).cast("long")
    if least is None:
        return rows.withColumn("rank", none)
    order = (F.desc("score"), F.asc("id"))
    ranges = stored(rows.where(F.col("score") >= least).repartitionByRange(*order)
                    .withColumn("range", F.spark_partition_id()))
    before, offsets = 0, []
    for row in ranges.groupBy("range").count().orderBy("range").collect():
        offsets.append((row["range"], before))
        before += row["count"]
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    drawn = (ranges.withColumn("place", place)
             .join(F.broadcast(spark.createDataFrame(offsets, "range int, before long")), "range")
             .withColumn("rank", F.col("before") + F.col("place")))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    return drawn.select(*rows.columns, "rank").union(
        rows.where(F.col("score") < least).withColumn("rank", none))


def resample_by_words(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", target_text_col: str = "text",
                      percent: int = PERCENT, min_words: int = MIN_WORDS,
                      max_words: int = MAX_WORDS, buckets: int = BUCKETS,
                      seed: int = SEED) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the rows with at least ``min_words`` words are drawn and
    ranked from 1; the others have a NULL ``rank``.  A NULL or empty text has no
    feature and weight 0.  Rows with a NULL id count in the histogram, but have
    no score and are never drawn.  Rows that repeat an id are drawn on their own;
    equal ones rank next to each other.
    """
    features = stored(bucketed(docs, id_col, text_col, max_words, buckets))
    wanted = bucketed(target, None, target_text_col, max_words, buckets)
    gain = gains(histogram(features, buckets), histogram(wanted, buckets))
    scored = stored(weighed(features, gain).withColumn("score", F.col("weight") + noise(seed, "id")))
    long_enough = F.col("id").isNotNull() & (F.col("n_words") >= min_words)
    candidates = scored.where(long_enough)
    drawn = ranked(candidates, percent * candidates.count() // 100)
    return drawn.union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
                       ).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
