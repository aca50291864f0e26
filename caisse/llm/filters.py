"""One-hash Bloom filters of fixed size, built by Spark and used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_U = np.uint64


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Positions of 64-bit hashes in a filter of ``2 ** bits`` bits."""
    return hashes >> _U(64 - bits)


def gathered(rows: DataFrame, bits: int) -> np.ndarray:
    """The filter with the positions in ``rows (at int)`` set, as 64-bit words.

    At most ``2 ** (bits - 6)`` words come to the driver, however many rows
    there are.
    """
    words = (rows.groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, at & 63))").alias("bits"))).toArrow()
    out = np.zeros(max(1, 1 << (bits - 6)), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(_U)


def holds(words: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes the filter may hold; never wrong about one it does hold."""
    at = positions(hashes, bits)
    return ((words[at >> _U(6)] >> (at & _U(63))) & _U(1)).astype(bool)


def position_column(hashes: np.ndarray, bits: int) -> pa.Array:
    return pa.array(positions(hashes, bits).astype(np.int32))
