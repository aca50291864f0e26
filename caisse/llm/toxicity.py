"""Toxic passages by maximum-scoring segments of token log-odds.

1. **Weights.**  The numbers of toxic and clean labelled texts that hold a
   hashed token give log-odds with a Dirichlet prior in the proportions of
   both together.  Only tokens whose numbers chance can't explain carry
   weight, and every token pays a small toll, so that ordinary text scores
   below zero.
2. **Passages.**  A linear scan finds the disjoint segments of maximal score.
   Texts whose best segment is worth nothing are settled for a whole batch at
   once; the rest are scanned one by one.
3. **Calibration.**  Scores of the best segments of clean text follow an
   extreme-value law: ``K * tokens * exp(-lambda * score)`` such passages are
   expected by chance.  Both constants come from the clean labelled texts.
   How far the passages of a text exceed chance adds up to its evidence, and
   the evidence that parts toxic from clean labelled texts best scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.llm.labelled import SAMPLE_ROWS, labelled_ids, with_labels
from caisse.llm.stored import stored
from caisse.llm.words import WORDS_AND_MARKS, Texts, mix, shingles, sliced, words_of

#: Hashed tokens; two tables of this many counts are all that training gathers.
BUCKETS = 1 << 20
#: Weight of the prior: each token counts this share of its occurrences in both classes again.
PRIOR_SHARE = 0.01
TOLL = 0.3
#: Deviation from chance, in standard deviations, from which a token carries weight.  With a
#: million tokens tried, fewer would let some in by luck.
EVIDENCE = 5.0
#: How fast scores leave 0.5 with the evidence.
SHARPNESS = 0.2

_U = np.uint64


class ToxicityModel(NamedTuple):
    """Weights of token buckets, constants of the extreme-value law, evidence that scores 0.5."""

    weights: np.ndarray
    decay: float
    rate: float
    alarm: float


def _buckets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = words_of(texts, WORDS_AND_MARKS, lower=True)
    return (words.hashes % _U(size)).astype(np.int64), words.starts, words.ends, words.first


def token_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Texts that hold each token bucket over ``rows (text, label)``: label 0, then label 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch, texts in sliced(batches, "text"):
            found, _, _, first = _buckets(texts, buckets)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            once = np.unique(text * buckets + found)
            toxic = (batch.column("label").to_numpy() > 0)[once // buckets]
            counts[0] += np.bincount(once[~toxic] % buckets, minlength=buckets)
            counts[1] += np.bincount(once[toxic] % buckets, minlength=buckets)
        at = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)), pa.array(counts[0][at]), pa.array(counts[1][at])],
            ["bucket", "clean", "toxic"])

    table = (rows.select("text", "label").mapInArrow(run, "bucket int, clean long, toxic long")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .toArrow())
    out = np.zeros((2, buckets), np.float64)
    at = table["bucket"].to_numpy()
    out[0][at], out[1][at] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    return out


def _one_of_each(rows: DataFrame, keys: int = 4) -> DataFrame:
    """``id`` of one row of ``rows (id, text)`` for each group of copies.

    Near-copies mostly share the smallest hash of their phrases; of the rows
    that do, the smallest id stays, for one hash function after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            words = words_of(texts, lower=True)
            found, first = shingles(words.hashes, words.first, 5)
            has = np.flatnonzero(np.diff(first))
            least = [np.minimum.reduceat(mix(found + _U(key)), first[has]).view(np.int64)
                     if len(has) else np.zeros(0, np.int64) for key in range(keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(has)), *map(pa.array, least)],
                ["id", *(f"key{k}" for k in range(keys))])

    names = [f"key{k}" for k in range(keys)]
    left = stored(rows.mapInArrow(run, "id long, " + ", ".join(f"{n} long" for n in names)))
    for name in names:
        row = F.min(F.struct("id", *[n for n in names if n != name])).alias("row")
        left = left.groupBy(name).agg(row).select(name, "row.*")
    return left.select("id").distinct()


def token_weights(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket in toxic against clean text, where evident, less the toll."""
    both = counts.sum(axis=0)
    prior = PRIOR_SHARE * (both + 1)
    odds = []
    surprise = np.zeros(len(both))
    for part in counts:
        had = part + prior
        odds.append(np.log(had) - np.log(had.sum() - had))
        expected = np.maximum(both * (part.sum() / max(both.sum(), 1)), 1e-12)
        surprise += 2 * part * np.log(np.maximum(part, 1e-12) / expected)
    return np.where(surprise >= EVIDENCE ** 2, odds[1] - odds[0], 0) - TOLL


def decay_of(weights: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of ``sum(p * exp(x * weight)) = 1`` under clean text, up to 16."""
    share = (clean + 1e-3) / (clean + 1e-3).sum()

    def total(x: float) -> float:
        return float((share * np.exp(np.minimum(x * weights, 700))).sum())

    low, high = 0.0, 16.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if total(middle) < 1 else (low, middle)
    return max(low, 1e-3)


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments ``(start, end, score)`` with a positive score, in order.

    No part of a segment scores more than the whole, and none can be
    extended without first losing all it has.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, score before and behind it, and the last one before it that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0):
        start, low, high = int(at), float(total[at]), float(total[at + 1])
        back = len(found) - 1
        while back >= 0:
            if found[back][2] >= low:
                back = found[back][4]
            elif found[back][3] < high:
                start, _, low, _, before = found[back]
                del found[back:]
                back = before
            else:
                break
        found.append((start, int(at) + 1, low, high, back))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _segments(docs: DataFrame, weights: np.ndarray, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``n_tokens`` and ``segments`` (byte range and score) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                   ("score", pa.float64())]))
        for batch, texts in sliced(batches, "_text"):
            found, starts, ends, first = _buckets(texts, len(table))
            scores = table[found]
            text = np.searchsorted(first, np.flatnonzero(scores > 0), "right") - 1
            segments: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row in np.unique(text):
                lo, hi, base = first[row], first[row + 1], texts.offsets[row]
                segments[row] = [
                    {"start": int(starts[lo + a] - base), "end": int(ends[lo + b - 1] - base),
                     "score": score} for a, b, score in best_segments(
                         scores[lo:hi].astype(np.float64))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(np.diff(first)),
                 pa.array(segments, kind)], [*keep, "n_tokens", "segments"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(
        run, f"{fields}n_tokens long, segments array<struct<start: long, end: long, "
             "score: double>>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model learned from at most about ``max_rows`` labelled documents.

    Copies of a text, exact or near, count once as far as they can be told
    quickly, so a text that many pages repeat doesn't make its words telling.
    """
    ids = labelled_ids(labels, label_col, max_rows=max_rows)
    docs = docs.select(id_col, text_col)  # further columns may have the names used below
    once = _one_of_each(with_labels(docs, ids, id_col).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))).join(ids, "id")
    known = with_labels(docs, once, id_col).select(F.col(text_col).alias("text"), "label")
    counts = token_counts(known)
    weights = token_weights(counts)
    decay = decay_of(weights, counts[0])
    segments = stored(_segments(known, weights, "text", ["label"]))
    # Chance passages in clean text, counted beyond a few low scores, where they are many.
    levels = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    beyond = segments.where("label = 0").agg(F.sum("n_tokens"), *[
        F.sum(F.size(F.filter("segments", lambda s, x=x: s["score"] * decay >= x)))
        for x in levels]).first()
    tokens = max(beyond[0] or 0, 1)
    rate = max(max(n or 0, x == 1) / tokens * float(np.exp(x))
               for n, x in zip(beyond[1:], levels, strict=True))
    model = ToxicityModel(weights, decay, rate, 0.0)
    seen = segments.select("label", _evidence(model).alias("evidence")).toPandas()
    return model._replace(alarm=_best_cut(seen["evidence"].fillna(-np.inf).to_numpy(),
                                          seen["label"].to_numpy() > 0))


def _best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The evidence from which calling a text toxic makes the fewest errors, above 0."""
    order = np.argsort(-evidence, kind="stable")
    value, hits = evidence[order], np.cumsum(np.where(toxic[order], 1, -1))
    last = np.append(value[1:] != value[:-1], True) if len(value) else np.zeros(0, bool)
    can = np.flatnonzero(last & (value > 0))
    if not len(can):
        return 1.0
    best = can[np.argmax(hits[can])]
    under = value[best + 1] if best + 1 < len(value) else 0.0
    return float((value[best] + max(under, 0.0)) / 2)


def _chance(model: ToxicityModel) -> Column:
    """Log of the passages expected by chance in as many tokens, before their score counts."""
    return F.log(F.lit(model.rate) * F.greatest("n_tokens", F.lit(1)))


def _evidence(model: ToxicityModel) -> Column:
    """Sum of how far the passages exceed chance; if none does, the best one's shortfall."""
    worth = F.transform("segments", lambda s: s["score"] * F.lit(model.decay) - _chance(model))
    best = F.array_max(worth)
    return F.when(best > 0, F.aggregate(F.filter(worth, lambda x: x > 0), F.lit(0.0),
                                        lambda a, x: a + x)).otherwise(best)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``n_tokens`` and the toxic ``passages`` of each text.

    A passage has the byte range ``start`` to ``end`` of the text and its
    score; passages are those that clean text of this length has less than
    once by chance.  A text without a telling token, a NULL or an empty one
    scores 0.
    """
    found = _segments(docs, model.weights, text_col, [id_col])
    over = (_evidence(model) - F.lit(model.alarm)) * SHARPNESS
    return found.select(
        id_col, F.coalesce(F.pow(F.lit(0.5), F.exp(-over)), F.lit(0.0)).alias("score"), "n_tokens",
        F.filter("segments", lambda s: s["score"] * F.lit(model.decay) > _chance(model))
        .alias("passages"))
