"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A bit of a text's 64-bit fingerprint is set if it is set in over half of the
hashes of its shingles.  Fingerprints that differ in at most ``max_bits`` bits
are linked, and a component holds the documents that links connect.

Two fingerprints that differ in at most four bits, cut into three segments,
have a segment in which they differ by at most one.  So each fingerprint is
indexed under every segment with every one of its bits left out, 64 variants in
all, and fingerprints that share a variant meet in a bucket.  Each bucket is
compared within one task, which hands on links that join its members to
components, never all pairs.

A bucket with more than ``CROWD`` members isn't compared.  Its members are cut
again, over the bits that their variant doesn't fix yet, until all buckets are
small.  Fixed bits leave ever fewer distinct fingerprints to share a bucket, so
this ends, and no link is lost on the way.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.near_duplicates import connected
from caisse.llm.slices import slices
from caisse.llm.stored import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Members up to which a bucket is compared in one task: some 10^8 comparisons in numpy.
CROWD = 1 << 14

_GAP = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of ``size`` adjacent words joined by spaces; fewer words are one shingle."""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(size, len(words)) - 1:].tolist(), strict=False)
    return np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed number; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0

    def add(words: list[bytes]) -> None:
        nonlocal total
        hashes = _shingle_hashes(words, shingle_words).astype("<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[:] += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)

    words: list[bytes] = []
    for part in slices(text or b"", _GAP):
        words += part.lower().split()
        if len(words) >= shingle_words:
            add(words)
            words = words[len(words) - shingle_words + 1:]
    if words and not total:
        add(words)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())],
                                             ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text")
                       ).mapInArrow(run, "id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def cut(free: int, segments: int) -> list[tuple[int, int]]:
    """Segments of the bits in ``free``, each with every one of its bits to leave out."""
    bits = [1 << k for k in range(64) if free >> k & 1]
    parts = [part.tolist() for part in np.array_split(np.array(bits, object), segments)]
    return [(sum(part), bit) for part in parts for bit in part]


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a`` and ``b`` in ``root``, where each entry names its tree's least."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def bucket_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the similar fingerprints of each bucket; equal buckets are adjacent."""
    size = len(bucket)
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    stop = np.repeat(np.append(begins[1:], size), np.diff(np.append(begins, size)))
    root = np.arange(size)
    at = np.arange(size)
    for lag in itertools.count(1):
        at = at[at + lag < stop[at]]
        if not len(at):
            break
        pair = at[root[at] != root[at + lag]]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + lag]) <= max_bits]
        unite(root, pair, pair + lag)
    linked = np.flatnonzero(root != np.arange(size))
    return prints[linked], prints[root[linked]]


def _compared(members: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` within the buckets of ``members (bucket, fingerprint)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            end = len(bucket)
            if batch is not None:
                if not batch.num_rows:
                    continue
                bucket = np.concatenate([bucket, batch.column("bucket").to_numpy()])
                prints = np.concatenate(
                    [prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
                # The last bucket may go on in the next batch.
                end = int(np.searchsorted(bucket, bucket[-1]))
            if end:
                a, b = bucket_links(bucket[:end], prints[:end], max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            bucket, prints = bucket[end:], prints[end:]

    dealt = members.select("bucket", "fingerprint").repartition("bucket")
    return dealt.sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints in ``prints`` that are similar.

    Not every similar pair is a row, but each is connected by rows.
    """
    spark = prints.sparkSession
    segments = max_bits // 2 + 1
    # Stored, as the planner would turn a join on a constant into a nested loop.
    left = stored(prints.select("fingerprint", F.lit(0).cast("long").alias("fixed"),
                                F.lit(-1).cast("long").alias("free")))
    masks = {(1 << 64) - 1}
    links = None
    while True:
        # One row for each bit of each mask: a few thousand at most.
        cuts = spark.createDataFrame(
            [(_signed(free), _signed(part), _signed(part ^ bit))
             for free in masks for part, bit in cut(free, segments)],
            "free long, part long, kept long")
        members = left.join(F.broadcast(cuts), "free").select(
            "fingerprint", F.col("fixed").bitwiseOR(F.col("kept")).alias("fixed"),
            F.col("free").bitwiseXOR(F.col("part")).alias("free"))
        members = members.withColumn(
            "bucket", F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed"))))
        crowded = stored(members.groupBy("bucket").agg(F.count("*").alias("members"))
                         .where(F.col("members") > crowd).select("bucket"))
        masks = {free ^ part for free in masks for part, _ in cut(free, segments)} - {0}
        done = not masks or crowded.isEmpty()
        small = members if done else members.join(crowded, "bucket", "left_anti")
        found = _compared(small, max_bits)
        links = found if links is None else links.union(found)
        if done:
            return stored(links.distinct())
        left = stored(members.join(crowded, "bucket", "left_semi")
                      .select("fingerprint", "fixed", "free"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       crowd: int = CROWD) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (hexadecimal) and ``component_id``.

    ``component_id`` is the smallest id whose fingerprint is connected to the
    row's own.  Words are lower-cased from A to Z only; a text with fewer than
    ``shingle_words`` words is one shingle.  NULL texts and texts without words
    have fingerprint 0 and are linked like any other.  Each row is linked by its
    own text, also where rows repeat an id.  Rows with a NULL id take part, but
    name no component; one that only they form has a NULL ``component_id``.
    """
    signed = stored(fingerprints(docs, id_col, text_col, shingle_words))
    firsts = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    classes = connected(fingerprint_links(firsts, max_bits, crowd)).withColumnRenamed(
        "id", "fingerprint")
    known = firsts.join(classes, "fingerprint", "left").withColumn(
        "class", F.coalesce("class", "fingerprint"))
    least = known.groupBy("class").agg(F.min("first").alias("component_id"))
    named = stored(known.join(least, "class").select("fingerprint", "component_id"))
    return signed.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
