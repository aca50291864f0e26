"""Perplexity under a hierarchical Pitman-Yor language model of the whole corpus.

Words follow a context, the two words before.  Every context is a Chinese
restaurant: a word either joins a table that serves it or opens a new one,
whose dish comes from the parent restaurant, that of the one word before.  New
tables there take their dishes from the root, which all contexts share, and
the root's from the known words and one slot for all unknown ones, evenly.
The seating is sampled by Gibbs sweeps that empty all tables of a dish and seat
its customers again, and predictive probabilities are averaged over the last
sweeps.

No task and no broadcast ever holds the vocabulary:

* texts are read in blocks; a block deals its distinct triples (a word and the
  two before it) into buckets by the word before, so that all restaurants of
  that word, and those of the pairs that end in it, lie in one bucket;
* a word that precedes more tokens than a bucket should hold is spread over
  several, by the word that follows.  Only its restaurants, and the root, have
  dishes in more than one bucket.  After each sweep, their customers and tables
  are added up by the hash of the context, and every bucket gets the sums that
  it needs for the next sweep;
* buckets answer each block with the probabilities it asked for, and blocks add
  up the scores of their texts.

Stored tables take a few times less room than the texts' triples would: words
are numbered within each part, numbers are compressed, large steps run on one
share of the buckets after the other, and tables go once no later step needs them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.llm.stored import Tables
from caisse.llm.words import Texts, mix, sliced, words_of

#: Text in a block.  The larger a block, the fewer triples it shares with others.
BLOCK_BYTES = 12 << 20
SWEEPS, SETTLING = 5, 2
STRENGTH = 1.0
SMOOTHING = 0.1
#: Shares of the buckets, and of the blocks, that are shuffled one after the other.
SHARES = 4

_U = np.uint64
_END = mix(np.array([0xE0D], _U))[0] >> _U(16)


class Model(NamedTuple):
    """What holds for all restaurants: known words, tokens, and the discounts of the root, of
    one-word and of two-word contexts."""

    words: int
    tokens: int
    discounts: tuple[float, float, float]


class Root(NamedTuple):
    """Customers and tables of the root restaurant."""

    customers: int
    tables: int


class Bucket(NamedTuple):
    """Triples with their customers, the ``pair`` of last words that each belongs to, and where
    the sums of its context, of its pairs' contexts and of their dishes at the root lie.

    Pairs may have ``more`` customers, whose triples aren't listed."""

    customers: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    shorter: np.ndarray
    dish: np.ndarray
    more: np.ndarray | int = 0


class Core(NamedTuple):
    """What sweeps may change in a bucket: triples and pairs with two customers or more.

    ``customers`` and ``tables`` are what all others add to the sums, place by place.
    """

    bucket: Bucket
    customers: np.ndarray
    tables: np.ndarray


class Seating(NamedTuple):
    """Tables of each triple and of each pair."""

    triples: np.ndarray
    pairs: np.ndarray


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(mix(a + _U(0x9E3779B97F4A7C15)) + b)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words as 48-bit hashes, and where texts begin.  Each text is closed by an end."""
    hashes, _, _, first = words_of(texts, lower=True)
    first = first + np.arange(len(first))
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    word = np.full(first[-1], _END, _U)
    word[inside] = hashes >> _U(16)
    return word, first


def _before(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What stands before each token; 0 at the beginning of a text."""
    before = np.concatenate([np.zeros(1, tokens.dtype), tokens[:-1]])
    before[first[:-1]] = 0
    return before


def _planes(values: np.ndarray) -> bytes:
    """Bytes of whole numbers, grouped by significance, which compresses far better.

    The first byte tells how many bytes the largest number takes.
    """
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return bytes([width]) + len(values).to_bytes(8, "little") + b"".join(
        (values >> values.dtype.type(8 * i)).astype(np.uint8).tobytes() for i in range(width))


def _from_planes(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[1:9], "little")
    out = np.zeros(size, np.int64)
    for i in range(data[0]):
        out |= np.frombuffer(data, np.uint8, size, 9 + i * size).astype(np.int64) << 8 * i
    return out


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers, behind the size that they have without compression."""
    data = _planes(values)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    return _from_planes(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd",
                                      asbytes=True))


def _pack_rising(values: np.ndarray) -> bytes:
    """The same for numbers that never fall, by their steps."""
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data))


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` in order, and where each of them was."""
    # Numbers that carry their place sort several times faster than places by their numbers.
    bits = len(keys).bit_length()
    over = max(int(keys.max()).bit_length() + bits - 64, 0)
    order = keys.astype(_U)
    order >>= _U(over)
    order <<= _U(bits)
    order |= np.arange(len(keys), dtype=_U)
    order.sort()
    order &= _U((1 << bits) - 1)
    order = order.view(np.int64)
    found = keys[order]
    if over and (found[1:] < found[:-1]).any():
        order = np.argsort(keys, kind="stable")
        found = keys[order]
    return found, order


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and the number of each key among them."""
    found, order = _sorted(keys)
    new = np.append(True, found[1:] != found[:-1])
    found = found[new]
    place = np.cumsum(new)
    place -= 1
    number = np.empty(len(keys), np.int64)
    number[order] = place
    return found, number


def _edges(keys: np.ndarray, bits: int) -> list[int]:
    """Where each part of sorted keys begins that shares its first bits, and the end."""
    return np.searchsorted(keys, np.arange(1 << bits, dtype=_U) << _U(64 - bits)).tolist() + [
        len(keys)]


def spread_words(rows: DataFrame, buckets: int) -> dict[int, int]:
    """Words that precede more tokens than the average bucket holds, and how many buckets each
    should fill.  There are fewer of them than buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in sliced(batches, "text", BLOCK_BYTES):
            word, first = _tokens(texts)
            before = _before(word, first)
            # Most words are rare, which counts by a few of their bits already tell.
            slot = (before & _U(0xFFFF)).astype(np.int64)
            before = before[(np.bincount(slot) * buckets >= len(word))[slot]]
            words, count = np.unique(before, return_counts=True)
            # A word with that share of all tokens has it in some block.
            often = count * buckets >= len(word)
            yield pa.RecordBatch.from_pydict({
                "word": np.append(words[often].astype(np.int64), -1),
                "n": np.append(count[often], len(word))})

    counts = rows.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))
    total = counts.where("word = -1").select(F.col("n").alias("total"))
    return {r["word"]: r["share"] for r in counts.where("word >= 0").join(F.broadcast(total)).select(
        "word", F.ceil(F.col("n") * buckets / F.col("total")).alias("share")).where("share > 1")
        .collect()}


def _shares(words: np.ndarray, spread: dict[int, int]) -> np.ndarray:
    """How many buckets each of the sorted ``words`` fills."""
    out = np.ones(len(words), _U)
    some = np.array(sorted(spread), _U)
    at = np.searchsorted(words, some)
    held = at < len(words)
    held[held] = words[at[held]] == some[held]
    out[at[held]] = np.array([spread[w] for w in sorted(spread)], _U)[held]
    return out


def read_blocks(rows: DataFrame, bucket_bits: int, spread: dict[int, int]) -> DataFrame:
    """Blocks of ``rows (id, text, learn)``.

    A row with ``share`` -1 holds a block's texts: ``ids``, ``sizes`` in tokens, how
    ``often`` each of its triples occurs, and in which text each time
    (``texts``).  The others hold its triples by bucket: the ``words`` in them;
    by their numbers, the ``last`` two words of triples, each pair once, and the
    ``earlier`` word of each triple; ``new``, which tells where the pair changes;
    and ``seen``, the triples' occurrences in texts to learn from.
    """
    def split(batch: pa.RecordBatch, texts: Texts, block: int) -> Iterator[pa.RecordBatch]:
        # A block has millions of tokens, so arrays of that length go as soon as they can.
        word, first = _tokens(texts)
        names, word = _numbered(np.append(word, _U(0)))
        word = word[:-1]
        before = _before(word, first)
        keys = before * len(names)
        keys += word
        del word
        pairs, pair = _numbered(keys)
        del keys
        left, right = np.divmod(pairs, len(names))
        del pairs
        shift = _join(names[left], names[right]) % _shares(names, spread)[left]
        bucket = ((mix(names[left]) + shift) & _U((1 << bucket_bits) - 1)).astype(np.int32)
        del shift
        # Pairs by bucket, then by their words; triples by pair, then by their first word.
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        left, right, bucket = left[order], right[order], bucket[order]
        keys = rank[pair]
        del order, rank, pair
        keys *= len(names)
        keys += _before(before, first)
        del before
        keys, place = _sorted(keys)
        text = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))[place]
        del place
        begins = np.flatnonzero(np.diff(keys, prepend=-1))
        often = np.diff(begins, append=len(keys))
        pair, earlier = np.divmod(keys[begins], len(names))
        del keys
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        seen = np.add.reduceat(learn[text], begins, dtype=np.int64)
        del begins
        ids = batch.column("id")
        yield pa.RecordBatch.from_pylist([{
            "share": -1, "block": block, "sizes": _pack(np.diff(first)),
            "ids": ids.fill_null(0).to_numpy().tobytes(),
            "known_ids": np.packbits(ids.is_valid().to_numpy(zero_copy_only=False)).tobytes(),
            "often": _pack(often), "texts": _pack(text)}], schema)
        del often, text
        edges = np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1))
        ends = np.searchsorted(pair, edges)
        for b in np.flatnonzero(np.diff(edges)).tolist():
            p, t = slice(edges[b], edges[b + 1]), slice(ends[b], ends[b + 1])
            held, number = _numbered(np.concatenate([left[p], right[p], earlier[t]]))
            size = edges[b + 1] - edges[b]
            yield pa.RecordBatch.from_pylist([{
                "share": b % SHARES, "block": block, "bucket": b,
                "words": _pack_rising(names[held]), "last": _pack(number[:2 * size]),
                "earlier": _pack(number[2 * size:]),
                "new": _pack_rising(pair[t] - edges[b]), "seen": _pack(seen[t])}], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (batch, texts) in enumerate(sliced(batches, "text", BLOCK_BYTES)):
            yield from split(batch, texts, first + number)

    names = ("words", "last", "earlier", "new", "seen", "ids", "known_ids", "sizes", "often", "texts")
    schema = pa.schema([("share", pa.int32()), ("block", pa.int64()), ("bucket", pa.int32()),
                        *((c, pa.binary()) for c in names)])
    return rows.mapInArrow(run, "share int, block long, bucket int, "
                           + ", ".join(f"{c} binary" for c in names))


_BUCKET = ("customers", "pair", "context", "shorter", "dish")


def _packed(bucket: Bucket) -> dict[str, bytes]:
    return {c: (_pack_rising if c == "pair" else _pack)(getattr(bucket, c)) for c in _BUCKET}


def merge_buckets(blocks: DataFrame, sum_bits: int, spread: dict[int, int]) -> DataFrame:
    """A row with ``part`` -1 for each bucket: its ``Bucket``, the ``sizes`` of the parts of shared
    sums that it needs and of its own sums, and what each of the ``blocks`` ``asked`` for, as
    numbers of triples.  The other rows hold the ``keys`` of the shared sums, by their first bits."""
    def merge(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        words = [_unpack_rising(r["words"]).astype(_U) for r in rows]
        names, number = _numbered(np.concatenate(words))
        number = np.split(number, np.cumsum([len(w) for w in words])[:-1])
        size = len(names)
        pairs, earlier, of_row = [], [], []
        for row, own in zip(rows, number, strict=True):
            left, right = np.split(own[_unpack(row["last"])], 2)
            pairs.append(left * size + right)
            of_row.append(_unpack_rising(row["new"]) + sum(map(len, pairs[:-1])))
            earlier.append(own[_unpack(row["earlier"])])
        pairs, pair = _numbered(np.concatenate(pairs))
        keys, back = _numbered(pair[np.concatenate(of_row)] * size + np.concatenate(earlier))
        customers = np.bincount(back, np.concatenate([_unpack(r["seen"]) for r in rows]),
                                len(keys)).astype(np.int64)
        asked = np.split(back, np.cumsum([len(x) for x in earlier])[:-1])
        pair, first = np.divmod(keys, size)
        before, word = np.divmod(pairs, size)
        contexts, context = _numbered(before[pair] * size + first)
        befores, shorter = _numbered(before)
        # Sums of words in several buckets are shared, and so are those of dishes at the root,
        # which have odd keys.
        wide = _shares(names, spread) > 1
        middle, first = np.divmod(contexts, size)
        dishes, dish = _numbered(word)
        even = ~_U(1)
        key = np.concatenate([_join(names[first], names[middle]) & even, mix(names[befores]) & even,
                              mix(names[dishes]) | _U(1)])
        shared = np.concatenate([wide[middle], wide[befores], np.ones(len(dishes), bool)])
        wanted, at = _numbered(key[shared])
        place = np.empty(len(key), np.int64)
        place[shared] = at
        place[~shared] = len(wanted) + np.arange(len(key) - len(at))
        edges = _edges(wanted, sum_bits)
        bucket = Bucket(customers, pair, place[context], place[len(contexts) + shorter],
                        place[len(contexts) + len(befores) + dish])
        return pa.Table.from_pylist([{
            "part": -1, "bucket": rows[0]["bucket"],
            "sizes": [*np.diff(edges).tolist(), len(key) - len(at)],
            **_packed(bucket),
            "blocks": [r["block"] for r in rows], "asked": [_pack_rising(x) for x in asked],
        }, *({"part": p, "bucket": rows[0]["bucket"], "keys": _pack_rising(wanted[a:b])}
             for p, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a)], schema)

    schema = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("sizes", pa.list_(pa.int64())),
                        *((c, pa.binary()) for c in _BUCKET), ("blocks", pa.list_(pa.int64())),
                        ("asked", pa.list_(pa.binary())), ("keys", pa.binary())])
    return (blocks.select("bucket", "block", "words", "last", "earlier", "new", "seen")
            .groupBy("bucket").applyInArrow(
                merge, "part int, bucket int, sizes array<long>, "
                + ", ".join(f"{c} binary" for c in _BUCKET)
                + ", blocks array<long>, asked array<binary>, keys binary"))


def _bucket(row: dict) -> Bucket:
    return Bucket(*((_unpack_rising if c == "pair" else _unpack)(row[c]) for c in _BUCKET))


def sum_places(keys: DataFrame) -> DataFrame:
    """One row for each ``part`` of the keys of sums: which are ``dishes``, and the numbers of the
    keys that each of the ``buckets`` ``asked`` for."""
    def run(group: pa.Table) -> pa.Table:
        keys = [_unpack_rising(k.as_py()).astype(_U) for k in group["keys"]]
        every, back = _numbered(np.concatenate(keys))
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({
            "part": group["part"][:1], "dishes": [_pack(every & _U(1))],
            "buckets": [group["bucket"].to_pylist()],
            "asked": [[_pack_rising(x) for x in np.split(back, ends[:-1])]]}, schema)

    schema = pa.schema([("part", pa.int32()), ("dishes", pa.binary()),
                        ("buckets", pa.list_(pa.int32())), ("asked", pa.list_(pa.binary()))])
    return keys.select("bucket", "part", "keys").groupBy("part").applyInArrow(
        run, "part int, dishes binary, buckets array<int>, asked array<binary>")


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float,
         random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, entering one after the other.

    ``new_table`` is the weight of opening a table.  From the ninth customer
    on they enter in groups that double, within which the odds stand still.
    """
    tables = np.minimum(customers, 1)
    live = np.flatnonzero(customers > 1)
    seated = 1
    while len(live):
        group = np.minimum(customers[live] - seated, max(1, seated // 8))
        odds = new_table[live] / (seated - discount * tables[live] + new_table[live])
        tables[live] += random.binomial(group, odds)
        seated += max(1, seated // 8)
        live = live[customers[live] > seated]
    return tables


def first_seating(bucket: Bucket) -> Seating:
    """One table for each dish that has customers."""
    triples = np.minimum(bucket.customers, 1)
    return Seating(triples, np.minimum(_by_pair(bucket, triples), 1))


def _by_pair(bucket: Bucket, values: np.ndarray) -> np.ndarray:
    return np.bincount(bucket.pair, values, len(bucket.dish)).astype(np.int64) + bucket.more


def _changing(bucket: Bucket) -> tuple[np.ndarray, np.ndarray]:
    """Triples, and pairs, that may take another number of tables than one."""
    return bucket.customers > 1, _by_pair(bucket, bucket.customers) > 1


def core_of(bucket: Bucket, size: int, shared: int) -> Core:
    """The core of a bucket with ``size`` places, of which the first ``shared`` are kept."""
    triples, pairs = _changing(bucket)
    number = np.cumsum(pairs) - 1
    alone = (bucket.customers == 1) & pairs[bucket.pair]
    core = Bucket(bucket.customers[triples], number[bucket.pair[triples]], bucket.context[triples],
                  bucket.shorter[pairs], bucket.dish[pairs],
                  np.bincount(number[bucket.pair[alone]], minlength=int(pairs.sum())))
    first = first_seating(bucket)
    sums = [a - b for a, b in zip(own_sums(bucket, first, size), own_sums(
        core, first_seating(core), size), strict=True)]
    held = np.zeros(size, bool)
    held[:shared] = held[core.context] = held[core.shorter] = True
    place = np.cumsum(held) - 1
    return Core(core._replace(context=place[core.context], shorter=place[core.shorter]),
                *(x[held] for x in sums))


def whole_seating(bucket: Bucket, core: Seating) -> Seating:
    """Tables of all triples and pairs of a bucket, from those of its core."""
    seating = first_seating(bucket)
    for tables, changing, own in zip(seating, _changing(bucket), core, strict=True):
        tables[changing] = own
    return seating


def own_sums(bucket: Bucket, seating: Seating, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What a bucket adds to the customers and to the tables of each of its keys.

    The root's customers are the tables of pairs; its tables are set where
    the sums are made.
    """
    at = np.concatenate([bucket.context, bucket.shorter, bucket.dish])
    customers = np.concatenate([bucket.customers, _by_pair(bucket, seating.triples), seating.pairs])
    tables = np.concatenate([seating.triples, seating.pairs, np.zeros(len(bucket.dish), np.int64)])
    return (np.bincount(at, customers, size).astype(np.int64),
            np.bincount(at, tables, size).astype(np.int64))


def predict(bucket: Bucket, seating: Seating, customers: np.ndarray, tables: np.ndarray,
            model: Model, root: Root) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each triple's last word in its context, and the weights of opening a table
    for each triple and for each pair.

    ``customers`` and ``tables`` are the sums over all buckets, by place.
    """
    top, middle, low = model.discounts
    fresh = (STRENGTH + top * root.tables) / (model.words + 1)
    alone = (np.maximum(customers[bucket.dish] - top * tables[bucket.dish], 0) + fresh) / (
        STRENGTH + root.customers)
    open_pair = (STRENGTH + middle * tables[bucket.shorter]) * alone
    after_one = (np.maximum(_by_pair(bucket, seating.triples) - middle * seating.pairs, 0)
                 + open_pair) / (STRENGTH + customers[bucket.shorter])
    open_triple = (STRENGTH + low * tables[bucket.context]) * after_one[bucket.pair]
    chance = (np.maximum(bucket.customers - low * seating.triples, 0) + open_triple) / (
        STRENGTH + customers[bucket.context])
    return chance, open_triple, open_pair


_SUMS = ("customers", "tables", "counts")
_STATE = "bucket int, part int, triples binary, pairs binary, " + ", ".join(
    f"{c} binary" for c in _SUMS)
_STATE_SCHEMA = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), *(
    (c, pa.binary()) for c in ("triples", "pairs", *_SUMS))])


def _state(row: dict, core: Core, seating: Seating, counts: np.ndarray | None = None) -> pa.Table:
    """A row with ``part`` -1 for the seating of a core, and what its bucket adds to each part's
    sums."""
    sums = [a + b for a, b in zip(own_sums(core.bucket, seating, len(core.customers)), core[1:],
                                  strict=True)]
    if counts is not None:
        sums.append(counts)
    ends = np.cumsum(row["sizes"][:-1])
    return pa.Table.from_pylist([
        {"bucket": row["bucket"], "part": -1, "triples": _pack(seating.triples),
         "pairs": _pack(seating.pairs)},
        *({"bucket": row["bucket"], "part": p,
           **{c: _pack(x[end - n:end]) for c, x in zip(_SUMS, sums, strict=False)}}
          for p, (n, end) in enumerate(zip(row["sizes"], ends, strict=False)) if n)], _STATE_SCHEMA)


def _core(row: dict) -> Core:
    return core_of(_bucket(row), sum(row["sizes"]), sum(row["sizes"][:-1]))


def start(buckets: DataFrame) -> DataFrame:
    """The first seating of each bucket, and its words' counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bucket, core = _bucket(row), _core(row)
                counts = np.bincount(bucket.dish, _by_pair(bucket, bucket.customers),
                                     sum(row["sizes"])).astype(np.int64)
                yield from _state(row, core, first_seating(core.bucket), counts).to_batches()

    return buckets.select("bucket", "sizes", *_BUCKET).mapInArrow(run, _STATE)


def cores(buckets: DataFrame) -> DataFrame:
    """The ``Core`` of each bucket, and the numbers that ``count_all`` adds up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bucket, core = _bucket(row), _core(row)
                seen, contexts = bucket.customers, _by_pair(bucket, bucket.customers > 0)
                yield pa.RecordBatch.from_pylist([{
                    "bucket": row["bucket"], "sizes": row["sizes"], **_packed(core.bucket),
                    "more": _pack(core.bucket.more), "own_customers": _pack(core.customers),
                    "own_tables": _pack(core.tables), "n": [int(x) for x in (
                        seen.sum(), (seen == 1).sum(), (seen == 2).sum(), (contexts == 1).sum(),
                        (contexts == 2).sum())]}], schema)

    names = (*_BUCKET, "more", "own_customers", "own_tables")
    schema = pa.schema([("bucket", pa.int32()), ("sizes", pa.list_(pa.int64())),
                        *((c, pa.binary()) for c in names), ("n", pa.list_(pa.int64()))])
    return buckets.select("bucket", "sizes", *_BUCKET).mapInArrow(
        run, "bucket int, sizes array<long>, " + ", ".join(f"{c} binary" for c in names)
        + ", n array<long>")


def add_sums(places: DataFrame, state: DataFrame, discount: float, fresh: float | None,
             sweep: int) -> DataFrame:
    """The sums over all buckets, for each bucket and part, and a row with ``part`` -1 that holds
    the ``root``: customers, tables, and dishes with any, one and two customers."""
    def run(_key, places: pa.Table, sums: pa.Table) -> pa.Table:
        row = places.to_pylist()[0]
        dishes = _unpack(row["dishes"]).astype(bool)
        asked = {b: _unpack_rising(x) for b, x in zip(row["buckets"], row["asked"], strict=True)}
        total = {}
        for name in _SUMS if fresh is None else _SUMS[:2]:
            total[name] = np.zeros(len(dishes), np.int64)
            for bucket, values in zip(sums["bucket"].to_pylist(), sums[name], strict=True):
                # A bucket asks for a key once.
                total[name][asked[bucket]] += _unpack(values.as_py())
        own = total["customers"][dishes]
        random = np.random.default_rng([sweep, row["part"], 1])
        tables = np.minimum(own, 1) if fresh is None else seat(
            own, np.full(len(own), fresh), discount, random)
        total["tables"][dishes] = tables
        return pa.Table.from_pylist([
            {"bucket": -1, "part": row["part"],
             "root": [int(own.sum()), int(tables.sum()), int((own > 0).sum()),
                      int((own == 1).sum()), int((own == 2).sum())]},
            *({"bucket": b, "part": row["part"], **{c: _pack(x[at]) for c, x in total.items()}}
              for b, at in asked.items())], schema)

    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int32()),
                        *((c, pa.binary()) for c in _SUMS), ("root", pa.list_(pa.int64()))])
    return (places.groupBy("part").cogroup(
        state.where("part >= 0").select("part", "bucket", *_SUMS).groupBy("part"))
        .applyInArrow(run, "bucket int, part int, customers binary, tables binary, "
                           "counts binary, root array<long>"))


def _root(sums: DataFrame) -> list[int]:
    found = sums.where("bucket < 0").agg(*[F.sum(F.get("root", F.lit(i))) for i in range(5)]).first()
    return [x or 0 for x in found]


def _discount(ones: int, twos: int) -> float:
    return min(max(ones / max(ones + 2 * twos, 1), 0.05), 0.95)


def count_all(cores: DataFrame, root: list[int]) -> Model:
    """Sums over all buckets; five numbers from each."""
    tokens, once, twice, lone, double = (x or 0 for x in cores.agg(
        *[F.sum(F.get("n", F.lit(i))) for i in range(5)]).first())
    return Model(root[2], tokens, (_discount(root[3], root[4]), _discount(lone, double),
                                   _discount(once, twice)))


def _shared(rows: list[dict], name: str) -> np.ndarray:
    return np.concatenate([_unpack(r[name]) for r in sorted(rows, key=lambda r: r["part"])
                           if r["part"] >= 0])


def _seating(rows: list[dict]) -> Seating:
    row = next(r for r in rows if r["part"] < 0)
    return Seating(_unpack(row["triples"]), _unpack(row["pairs"]))


def _all_sums(own: Iterable[np.ndarray], rows: list[dict]) -> list[np.ndarray]:
    """Customers and tables by place: the shared sums, then the bucket's ``own``."""
    return [np.concatenate([shared := _shared(rows, name), values[len(shared):]])
            for name, values in zip(_SUMS, own, strict=False)]


def _with_sums(state: DataFrame, sums: DataFrame, sweep: int = 0) -> DataFrame:
    return (state.where("part < 0").select("bucket", "part", "triples", "pairs").unionByName(
        sums.where("bucket >= 0").select("bucket", "part", "customers", "tables"),
        allowMissingColumns=True).withColumn("sweep", F.lit(sweep)))


def sweep_once(cores: DataFrame, state: DataFrame, sums: DataFrame, model: Model, root: Root,
               sweep: int) -> DataFrame:
    """Seat all customers again."""
    def run(_key, static: pa.Table, rows: pa.Table) -> pa.Table:
        row, rows = static.to_pylist()[0], rows.to_pylist()
        bucket = _bucket(row)._replace(more=_unpack(row["more"]))
        core = Core(bucket, _unpack(row["own_customers"]), _unpack(row["own_tables"]))
        own = own_sums(bucket, _seating(rows), len(core.customers))
        total = _all_sums((a + b for a, b in zip(own, core[1:], strict=True)), rows)
        _, open_triple, open_pair = predict(bucket, _seating(rows), *total, model, root)
        random = np.random.default_rng([sweep, row["bucket"]])
        triples = seat(bucket.customers, open_triple, model.discounts[2], random)
        pairs = seat(_by_pair(bucket, triples), open_pair, model.discounts[1], random)
        return _state(row, core, Seating(triples, pairs))

    return (cores.drop("n").groupBy("bucket").cogroup(_with_sums(state, sums).groupBy("bucket"))
            .applyInArrow(run, _STATE))


def average(buckets: DataFrame, sweeps: list[tuple[DataFrame, DataFrame, Root]], counts: DataFrame,
            model: Model) -> DataFrame:
    """For each bucket, the log10 probability of each triple, averaged over ``sweeps``, and the
    count of each pair's last word."""
    roots = [root for _, _, root in sweeps]

    def run(_key, static: pa.Table, rows: pa.Table) -> pa.Table:
        row = static.to_pylist()[0]
        bucket = _bucket(row)
        rows = rows.to_pylist()
        chance = np.zeros(len(bucket.customers))
        for sweep, root in enumerate(roots):
            some = [r for r in rows if r["sweep"] == sweep]
            seating = whole_seating(bucket, _seating(some))
            total = _all_sums(own_sums(bucket, seating, sum(row["sizes"])), some)
            chance += predict(bucket, seating, *total, model, root)[0]
        count = _shared([r for r in rows if r["sweep"] < 0], "counts")
        return pa.Table.from_pylist([{
            "bucket": row["bucket"], "pair": row["pair"], "counts": _pack(count[bucket.dish]),
            "scores": np.log10(chance / len(roots)).astype(np.float32).tobytes(),
            "blocks": row["blocks"], "asked": row["asked"]}], schema)

    schema = pa.schema([("bucket", pa.int32()), ("pair", pa.binary()), ("counts", pa.binary()),
                        ("scores", pa.binary()), ("blocks", pa.list_(pa.int64())),
                        ("asked", pa.list_(pa.binary()))])
    rows = counts.where("bucket >= 0").select("bucket", "part", "counts", F.lit(-1).alias("sweep"))
    for number, (state, sums, _) in enumerate(sweeps):
        rows = rows.unionByName(_with_sums(state, sums, number), allowMissingColumns=True)
    return (buckets.select("bucket", "sizes", *_BUCKET, "blocks", "asked").groupBy("bucket")
            .cogroup(rows.groupBy("bucket"))
            .applyInArrow(run, "bucket int, pair binary, counts binary, scores binary, "
                               "blocks array<long>, asked array<binary>"))


def _share_of_block(block: int) -> int:
    return (block ^ block >> 32) % SHARES


def answer_blocks(averages: DataFrame, share: int) -> DataFrame:
    """``block``, ``bucket``, the ``scores`` of the triples it asked for, the ``counts`` of their
    last words, each pair of words once, and ``new``, the number of the pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                scores, counts = np.frombuffer(row["scores"], np.float32), _unpack(row["counts"])
                pair = _unpack_rising(row["pair"])
                for block, asked in zip(row["blocks"], row["asked"], strict=True):
                    if _share_of_block(block) == share:
                        at = _unpack_rising(asked)
                        held, new = np.unique(pair[at], return_inverse=True)
                        yield pa.RecordBatch.from_pylist([{
                            "block": block, "bucket": row["bucket"], "scores": scores[at].tobytes(),
                            "counts": _pack(counts[held]), "new": _pack_rising(new)}], schema)

    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("scores", pa.binary()),
                        ("counts", pa.binary()), ("new", pa.binary())])
    return averages.mapInArrow(run, "block long, bucket int, scores binary, counts binary, new binary")


def score_blocks(texts: DataFrame, answers: DataFrame, model: Model) -> DataFrame:
    """Adds up the answers for each text."""
    def run(_key, texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        answers = answers.sort_by("bucket").to_pylist()
        often, text, sizes = _unpack(row["often"]), _unpack(row["texts"]), _unpack(row["sizes"])
        scores = np.concatenate([np.frombuffer(r["scores"], np.float32) for r in answers])
        counts = np.concatenate([_unpack(r["counts"])[_unpack_rising(r["new"])] for r in answers])
        base = np.log10((counts + SMOOTHING) / (model.tokens + SMOOTHING * (model.words + 1)))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, np.repeat(values, often), len(sizes))

        known = np.unpackbits(np.frombuffer(row["known_ids"], np.uint8), count=len(sizes))
        return pa.table({
            "id": pa.array(np.frombuffer(row["ids"], np.int64), mask=known == 0),
            "n_tokens": sizes, "n_known": by_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(sizes), model.tokens), "base_score": by_text(base),
            "score": by_text(scores)})

    return (texts.select("block", "ids", "known_ids", "sizes", "often", "texts").groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(run, "id long, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score`` and ``perplexity``.

    The model learns from the rows for which ``learn`` is true.  A text is its
    words, A-Z in lower case, and an end; NULL and empty texts are an end
    alone.  ``n_known`` counts tokens that learning has seen, ``score`` is the
    log10 probability of the text, and ``base_score`` that of single tokens with
    0.1 added to their counts.
    """
    spark = docs.sparkSession
    # A bucket should fit a task with ease: as many as the session shuffles into, at least 16.
    bits = max(4, (int(spark.conf.get("spark.sql.shuffle.partitions")) * 2 - 1).bit_length())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    spread = spread_words(rows, 1 << bits)
    tables = Tables(spark)
    blocks = tables.store_parts("blocks", read_blocks(rows, bits, spread), "share",
                                range(-1, SHARES))
    shares = []
    for share in range(SHARES):
        # Sums take far less room than triples, so fewer parts will do.
        merged = tables.store_parts(f"buckets{share}", merge_buckets(
            blocks[share], bits - 3, spread).withColumn("keyed", F.expr("int(part >= 0)")), "keyed",
            range(2))
        tables.drop(blocks[share])
        shares.append(merged)
    buckets = reduce(DataFrame.union, (s[0] for s in shares))
    places = tables.store("places", sum_places(reduce(DataFrame.union, (s[1] for s in shares))))
    for merged in shares:
        tables.drop(merged[1])
    state = tables.store("state0", start(buckets))
    counts = sums = tables.store("sums0", add_sums(places, state, 0.0, None, 0))
    found = _root(sums)
    core = tables.store("cores", cores(buckets))
    model = count_all(core, found)
    last = []
    for sweep in range(1, SWEEPS + 1):
        root = Root(*found[:2])
        before = state, sums
        state = tables.store(f"state{sweep}", sweep_once(core, state, sums, model, root, sweep - 1))
        fresh = (STRENGTH + model.discounts[0] * root.tables) / (model.words + 1)
        sums = tables.store(f"sums{sweep}", add_sums(places, state, model.discounts[0], fresh, sweep))
        found = _root(sums)
        if sweep > SETTLING:
            last.append((state, sums, Root(*found[:2])))
        if sweep <= SETTLING + 1:
            tables.drop(*(t for t in before if t is not counts))
    tables.drop(core, places)
    averages = []
    for share, merged in enumerate(shares):
        some = [(state.where(f"bucket % {SHARES} = {share}"), sums.where(f"bucket % {SHARES} = {share}"),
                 root) for state, sums, root in last]
        averages.append(tables.store(f"averages{share}", average(
            merged[0], some, counts.where(f"bucket % {SHARES} = {share}"), model)))
        tables.drop(merged[0])
    tables.drop(counts, *(t for state, sums, _ in last for t in (state, sums)))
    every = reduce(DataFrame.union, averages)
    in_share = F.expr(f"(block ^ shiftright(block, 32)) % {SHARES}")
    scored = reduce(DataFrame.union, [tables.store(f"scores{share}", score_blocks(
        blocks[-1].where(in_share == share), answer_blocks(every, share), model))
        for share in range(SHARES)])
    tables.drop(blocks[-1], *averages)
    return scored.withColumnRenamed("id", id_col).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
