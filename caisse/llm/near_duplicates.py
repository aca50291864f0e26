"""Near-duplicate documents by weighted minwise signatures.

Two documents are near-duplicates if they share at least ``similarity`` of
their distinct five-word shingles (shared over all), and a class holds the
documents that such links connect.

1. **Signatures.**  Every shingle owns a region as wide as its weight (one,
   plus the logarithm of how often it occurs).  Darts fall on the region in
   rank order, each thrown by a hash of the shingle, each aimed at one of the
   signature's coordinates; a coordinate keeps the earliest dart that hits.
   Two documents agree in a coordinate with the probability of their weighted
   similarity.  A text that repeats shingles has a second signature with
   weight one for each, so that it also meets texts that hold them once.
2. **Bands.**  Documents that agree in all coordinates of a band meet in a
   bucket.  It isn't paired up at first: its members are compared with one
   hub, the member whose bands are shared most, which is the original that
   others were edited from.  Members that turn out unlike their hub are dealt
   anew among themselves, with a new hub, for ``rounds`` rounds.
3. **Check.**  Each pair of a member and its hub is compared on its whole
   sets of shingles.  Members of a bucket that the hubs leave in different
   classes then meet again by their rarest shingles, in which any two similar
   texts must agree, so no similar pair that met is passed over.
4. **Classes.**  Links are contracted in rounds that point each document to
   its smallest neighbour, until nothing changes.

Exact copies share one signature row from the start, so a group of copies of
any size costs one row in all later steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.llm.stored import stored
from caisse.llm.words import mix, shingles, sliced, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_COORDINATES = 4
ROUNDS = 4

_U = np.uint64


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((x >> _U(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def weighted_shingles(words: np.ndarray, first: np.ndarray,
                      size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 48-bit hash and weight."""
    hashes, starts = shingles(words, first, size)
    text = np.repeat(np.arange(len(starts) - 1, dtype=_U), np.diff(starts))
    keys = np.sort((text << _U(48)) | (hashes >> _U(16)))
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> _U(48)).astype(np.int64), keys & _U((1 << 48) - 1), 1.0 + np.log2(counts)


def earliest_darts(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
                   coordinates: int) -> np.ndarray:
    """Rank of the earliest dart in each coordinate of each text's signature.

    The rank names the dart: it comes from the dart's own hash, whichever text
    the element is in.  Coordinates of a text without elements hold infinity.
    """
    signature = np.full(texts * coordinates, np.inf)
    total = np.bincount(text, weights, minlength=texts)
    # Up to this rank, all coordinates of all but few texts have been hit.
    limit = coordinates * (np.log(coordinates) + 4.0) / np.maximum(total, 1.0)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[text])
        low, wide = np.zeros(len(live)), np.ones(len(live))
        while len(live):  # regions: [0, 1), [1, 2), [2, 4), ... of the weight
            _throw(text[live], elements[live], weights[live], low, wide, limit, coordinates,
                   signature)
            inside = low + wide < weights[live]
            live, low, wide = live[inside], (low + wide)[inside], wide[inside]
            wide = low.copy()
        missing = np.isinf(signature.reshape(texts, coordinates)).any(axis=1)
        todo &= missing
        limit = limit * 2
    return signature.reshape(texts, coordinates)


def _throw(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, low: np.ndarray,
           wide: np.ndarray, limit: np.ndarray, coordinates: int, signature: np.ndarray) -> None:
    """Throw darts on one region of each element until their ranks pass the text's limit."""
    state = mix(elements * _U(0x9E3779B97F4A7C15) + low.astype(_U))
    rank = np.zeros(len(text))
    stop = limit[text]
    while len(text):
        rank = rank - np.log(_uniform(state)) / wide
        going = rank <= stop
        text, weights, low, wide, stop, rank, state = (
            x[going] for x in (text, weights, low, wide, stop, rank, state))
        aim = mix(state + _U(0xA0761D6478BD642F))
        hit = low + wide * _uniform(aim) < weights
        where = text * coordinates + ((aim & _U(0xFFF)) % _U(coordinates)).astype(np.int64)
        np.minimum.at(signature, where[hit], rank[hit])
        state = mix(state + _U(0xE7037ED1A0B428DB))


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    ranks = np.ascontiguousarray(signature).view(_U).reshape(len(signature), bands, -1)
    out = np.broadcast_to(np.arange(bands, dtype=_U), ranks.shape[:2]).copy()
    for at in range(ranks.shape[2]):
        out = mix(out * _U(0xD6E8FEB86659FD93) + ranks[:, :, at])
    return out


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, bands: int,
               band_coordinates: int) -> DataFrame:
    """``id``, ``copy`` (hash of the words in order) and ``bands`` of each text with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            words = words_of(texts)
            text, elements, weights = weighted_shingles(words.hashes, words.first, shingle_words)
            signature = earliest_darts(text, elements, weights, batch.num_rows,
                                       bands * band_coordinates)
            # Without repeated shingles, both signatures are the same.
            repeats = np.bincount(text, weights > 1, batch.num_rows) > 0
            some = repeats[text]
            plain = earliest_darts((np.cumsum(repeats) - 1)[text[some]], elements[some],
                                   np.ones(some.sum()), int(repeats.sum()),
                                   bands * band_coordinates)
            owner = np.concatenate([np.arange(batch.num_rows), np.flatnonzero(repeats)])
            order = np.argsort(owner, kind="stable")
            keys = band_keys(np.concatenate([signature, plain])[order], bands).view(np.int64)
            has = np.diff(words.first) > 0
            ends = np.cumsum((1 + repeats[has]) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(has)),
                 batch.column("copy").filter(pa.array(has)),
                 pa.ListArray.from_arrays(
                     pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                     pa.array(keys[has[owner[order]]].ravel()))],
                ["id", "copy", "bands"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.unhex(F.md5(F.col(text_col))).alias("copy"))
    return rows.mapInArrow(run, "id long, copy binary, bands array<long>")


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and ``shingles``, the distinct shingles of each text as 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "text"):
            words = words_of(texts)
            text, elements, _ = weighted_shingles(words.hashes, words.first, shingle_words)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            values = (elements >> _U(16)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id long, shingles array<int>")


def _sets_of(wanted: DataFrame, docs: DataFrame, id_col: str, text_col: str,
             shingle_words: int) -> DataFrame:
    """Stored sets of shingles of the texts whose ids are ``wanted``."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(_shingle_sets(texts.join(wanted, "id", "left_semi"), shingle_words)
                  .dropDuplicates(["id"]))


def _compared(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``pairs (id, hub)`` and whether each is ``similar``, by whole sets of shingles."""
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return stored(
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
        .select("id", "hub", (shared >= similarity * (
            F.size("shingles") + F.size("hub_shingles") - shared)).alias("similar")))


def _left_apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``id`` and ``class`` of the members of all buckets that hold more than one class."""
    dealt = stored(members.join(classes, "id", "left").select(
        "bucket", "id", F.coalesce("class", "id").alias("class")))
    mixed = dealt.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    return stored(dealt.join(mixed.where("least < most"), "bucket", "left_semi")
                  .select("id", "class").distinct())


def _across(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(id, hub)`` of different classes, among them all that are similar.

    Each text's shingles are ranked by how many texts hold them, the rarest
    first.  All that two texts share come at or after the first one they share,
    so enough for ``similarity`` must be left from there on in both.  Texts edited
    from one original begin with shingles of their own, and seldom meet.
    """
    shingles = sets.select("id", F.size("shingles").alias("size"),
                           F.explode("shingles").alias("shingle"))
    often = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle"))
    ranked = (shingles.join(often, "shingle", "left")
              .withColumn("left", F.col("size") - rank + 1)
              # Rounding mustn't drop a pair that is just similar enough.
              .where((F.col("texts") > 1) & (F.col("left") >= similarity * F.col("size") - 1e-6)))
    early = stored(ranked.join(classes, "id").select("shingle", "id", "class", "size", "left"))
    mixed = early.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    later = early.join(mixed.where("least < most"), "shingle").where("class > least")
    other = early.select("shingle", *[F.col(c).alias(f"hub_{c}") for c in early.columns[1:]])
    enough = (F.least("left", "hub_left") * (1 + similarity)
              >= similarity * (F.col("size") + F.col("hub_size")) - 1e-6)
    return stored(later.join(other, "shingle").where(enough & (F.col("class") > F.col("hub_class")))
                  .select("id", F.col("hub_id").alias("hub")).distinct())


def _links(members: DataFrame, docs: DataFrame, id_col: str, text_col: str, similarity: float,
           shingle_words: int, rounds: int) -> DataFrame:
    """Pairs ``(a, b)`` of a document and a hub it is similar to, each checked in full."""
    spark = docs.sparkSession
    found = None
    buckets = members
    for _ in range(rounds):
        hubs = (buckets.groupBy("bucket")
                .agg(F.count("*").alias("members"),
                     F.max(F.struct("shared", (-F.col("id")).alias("id"))).alias("hub"))
                .where("members > 1").select("bucket", (-F.col("hub.id")).alias("hub")))
        met = stored(buckets.join(hubs, "bucket").where("id != hub"))
        pairs = met.select("id", "hub").distinct()
        if met.isEmpty():
            break
        wanted = pairs.select(F.explode(F.array("id", "hub")).alias("id")).distinct()
        sets = _sets_of(wanted, docs, id_col, text_col, shingle_words)
        checked = _compared(pairs, sets, similarity)
        linked = checked.where("similar").select(F.col("id").alias("a"), F.col("hub").alias("b"))
        found = linked if found is None else found.union(linked)
        buckets = (met.join(checked.where("not similar"), ["id", "hub"], "left_semi")
                   .select("bucket", "id", "shared"))
    return found if found is not None else spark.createDataFrame([], "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``class``, the smallest id linked to it, for each id in ``links (a, b)``.

    Each round points every neighbour of a document, then every neighbour
    with a smaller id, to the smallest one; the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = links.where("a != b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn(
            "m", F.least("a", "m"))
        large = (both.where("b > a").join(least, "a").where("b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(smallest, "a")
        small = joined.select("a", F.col("m").alias("b")).union(
            joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class"))
        before = now


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                           bands: int = BANDS, band_coordinates: int = BAND_COORDINATES,
                           rounds: int = ROUNDS) -> DataFrame:
    """One row for each row of ``docs``: its id and ``class_id``.

    ``class_id`` is the smallest id among the documents that are linked to it;
    a document on its own is its own class.  Documents without any word, NULL
    texts included, are never linked.  Rows that repeat an id share its class.
    A row whose id is NULL keeps NULL in both columns.
    """
    known = docs.where(F.col(id_col).isNotNull())
    signed = stored(signatures(known, id_col, text_col, shingle_words, bands, band_coordinates))
    copies = signed.groupBy("copy").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    firsts = stored(copies)
    members = firsts.select(F.col("first").alias("id"),
                            F.explode(F.array_distinct("bands")).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(members.distinct().join(sizes, "bucket"))
    shared = met.groupBy("id").agg(F.sum("size").alias("shared"))
    met = met.join(shared, "id").select("bucket", "id", "shared")
    links = _links(met, known, id_col, text_col, similarity, shingle_words, rounds)
    same = signed.join(firsts.select("copy", "first"), "copy").where("id != first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    classes = connected(links)
    rest = _left_apart(met.select("bucket", "id"), classes)
    sets = _sets_of(rest.select("id"), known, id_col, text_col, shingle_words)
    apart = _compared(_across(sets, rest, similarity), sets, similarity).where("similar")
    classes = connected(classes.union(apart.select("id", "hub")).toDF("a", "b"))
    # Copies take the class of their first document.
    by_copy = same.join(classes.select(F.col("id").alias("b"), "class"), "b", "left").select(
        F.col("a").alias("id"), F.coalesce("class", "b").alias("class"))
    found = by_copy.union(classes).groupBy("id").agg(F.min("class").alias("class"))
    ids = docs.select(F.col(id_col).alias("id"))
    return ids.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class", F.col("id")).alias("class_id"))
