"""SentencePiece encoding and decoding of whole tables.

A text is cut into segments, a run of spaces with the word behind it or a
single newline, that no piece reaches across.  Each distinct segment of a
batch is divided once by ``caisse.llm.pieces``, whose back-pointers give the
same pieces as merging does, and its pieces are copied to wherever the segment
occurs.

Ids equal those of the ``sentencepiece`` library for BPE models with byte
fallback that leave texts as they are but for a space put in front; there are
no begin or end tokens.  Decoding gives the text back exactly, save for U+2581,
which stands for a space in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.pieces import Pieces, spread
from caisse.llm.words import Texts, sliced, span_hashes

_BAR = 0x2581


class Codec:
    """A SentencePiece model as arrays; goes to the tasks once as a broadcast."""

    def __init__(self, model: bytes):
        import sentencepiece
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(size)]
        self.byte = np.full(256, source.unk_id(), np.int64)
        usable = {}
        surface = []
        for number, piece in enumerate(pieces):
            if source.is_byte(number):
                self.byte[int(piece[3:5], 16)] = number
                surface.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(number):
                surface.append(b"")
            elif source.is_unknown(number):
                surface.append(" ⁇ ".encode())
            else:
                usable[piece] = number
                surface.append(piece.replace("▁", " ").encode())
        scores = sorted({source.get_score(n) for n in usable.values()}, reverse=True)
        rank = {score: at for at, score in enumerate(scores)}
        merges = [(usable[piece[:at]], usable[piece[at:]], number, rank[source.get_score(number)])
                  for piece, number in usable.items() for at in range(1, len(piece))
                  if piece[:at] in usable and piece[at:] in usable]
        self.unknown = source.unk_id()
        self.pieces = Pieces([tuple(map(ord, p)) if p in usable else () for p in pieces], merges,
                             self.unknown)
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_first = np.concatenate([[0], np.cumsum([len(x) for x in surface])])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text's begin; texts start with the extra space."""
        data, offsets = texts
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        space, line = data == 0x20, data == 0x0A
        new = line.copy()
        new[0] = True
        new[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        _, at, back = np.unique(span_hashes(data, starts, ends), return_index=True,
                                return_inverse=True)
        ids, first = self._segments(*spread(data, starts, at, ends))
        out, begins = spread(ids, first[:-1], back, first[1:])
        return out, begins[np.searchsorted(starts, offsets)]

    def _segments(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        units = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        units[units == 0x20] = _BAR
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[first]
        # Runs of spaces have pieces of equal rank, whose order only merging settles.
        double = np.zeros(len(units) + 1, bool)
        double[1:-1] = (units[1:] == _BAR) & (units[:-1] == _BAR)
        double = np.concatenate([[0], np.cumsum(double)])
        alone = double[characters[1:]] > double[np.minimum(characters[:-1] + 1, len(units))]
        ids, begins = self.pieces.encode(units, characters, alone=alone)
        if not (ids == self.unknown).any():
            return ids, begins
        # Characters without a piece become the pieces of their bytes.
        word = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        width = np.diff(self.piece_units)[ids]
        unit = np.concatenate([[0], np.cumsum(width)])[:-1]
        leads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        odd = ids == self.unknown
        sizes = np.where(odd, leads[unit + 1] - leads[unit], 1)
        out = np.repeat(ids, sizes)
        place = np.repeat(odd, sizes)
        within = np.arange(len(out)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[place] = self.byte[data[(np.repeat(leads[unit], sizes) + within)[place]]]
        return out, np.concatenate([[0], np.cumsum(np.bincount(word, sizes, len(begins) - 1))]
                                   ).astype(np.int64)

    @property
    def piece_units(self) -> np.ndarray:
        """Where each piece's characters begin; one without text stands for one character."""
        leads = np.concatenate([[0], np.cumsum((self.surface & 0xC0) != 0x80)])
        sizes = np.diff(leads[self.surface_first])
        sizes[self.unknown] = 1
        return np.concatenate([[0], np.cumsum(sizes)])

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of ids on end; the extra space in front goes, broken characters become U+FFFD."""
        data, begins = spread(self.surface, self.surface_first[:-1], ids, self.surface_first[1:])
        offsets = begins[first]
        lead = offsets[:-1][np.diff(offsets) > 0]
        lead = lead[data[lead] == 0x20]
        keep = np.ones(len(data), bool)
        keep[lead] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        data = data[keep].tobytes()
        try:
            data.decode()
            return pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        except UnicodeDecodeError:
            return pa.array([data[a:b].decode("utf-8", "replace")
                             for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())


def load_codec(model_path: str) -> Codec:
    with open(model_path, "rb") as file:
        return Codec(file.read())


def encode(docs: DataFrame, codec: Codec, text_col: str = "text", ids_col: str = "ids",
           keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with the piece ids of each text in ``ids_col``, which is replaced if it exists.

    NULL texts have NULL ids, empty texts none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    keep = [c for c in (docs.columns if keep is None else keep) if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, "_encoded_text"):
            ids, first = shared.value.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                             pa.array(ids.astype(np.int32)),
                                             mask=batch.column("_encoded_text").is_null())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists],
                                             [*keep, ids_col])

    schema = docs.select(*keep, F.lit(None).cast("array<int>").alias(ids_col)).schema
    text = F.when(F.col(text_col) == "", "").otherwise(F.concat(F.lit(" "), F.col(text_col)))
    return docs.select(*keep, text.alias("_encoded_text")).mapInArrow(run, schema)


def decode(rows: DataFrame, codec: Codec, ids_col: str = "ids",
           text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of ``ids_col`` in ``text_col``, which is replaced if it exists.

    NULL ids give a NULL text; NULL entries of a list count as the unknown piece.
    """
    shared = rows.sparkSession.sparkContext.broadcast(codec)
    keep = [c for c in rows.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(ids_col).value_lengths().fill_null(0).to_numpy()
            total = np.concatenate([[0], np.cumsum(sizes)])
            at = 0
            while at < batch.num_rows:  # about a megabyte of pieces, or one text, at a time
                end = max(at + 1, int(np.searchsorted(total, total[at] + (1 << 19), "right")) - 1)
                part = batch.slice(at, end - at)
                ids = part.column(ids_col).flatten().fill_null(shared.value.unknown)
                texts = shared.value.decode(ids.to_numpy(), total[at:end + 1] - total[at])
                texts = pc.if_else(part.column(ids_col).is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), texts],
                                                 [*keep, text_col])
                at = end

    schema = rows.select(*keep, F.lit(None).cast("string").alias(text_col)).schema
    return rows.select(*keep).mapInArrow(run, schema)
