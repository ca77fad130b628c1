"""Bitmaps of bounded size that tell tasks which keys are worth sending on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 28  # at most 32 MB


def has(bitmap: np.ndarray, x: np.ndarray) -> np.ndarray:
    i = x & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[i >> np.uint64(6)] >> (i & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap(keys: DataFrame, column: str):
    """A broadcast bitmap of the low bits of stored keys, at 16 bits a key up to its fixed limit.

    It only saves work: keys that are let through by mistake are sorted out by the joins.
    """
    spark = keys.sparkSession
    bits = min(FILTER_BITS, max(16, (16 * keys.count()).bit_length()))
    i = F.col(column).bitwiseAND((1 << bits) - 1)
    found = keys.groupBy(F.shiftright(i, 6).alias("i")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), i.bitwiseAND(63).cast("int"))).alias("b")).toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.uint64)
    out[found["i"].to_numpy()] = found["b"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(out)
