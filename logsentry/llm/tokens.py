"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK = 1 << 20
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def _set(test) -> np.ndarray:
    return np.array([test(i) for i in range(256)])


# Bytes of words between ASCII white space, and of runs of letters and digits.
SPACED = _set(lambda b: b != 32 and not 9 <= b <= 13)
PLAIN = _set(lambda b: b >= 128 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


_POWERS: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th, for ``1 << bits`` places."""
    if (base, bits) not in _POWERS:
        if len(_POWERS) > 3:
            _POWERS.clear()
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            x = np.full(1 << bits, b, dtype=np.uint64)
            x[0] = 1
            out.append(np.multiply.accumulate(x))
        _POWERS[base, bits] = out[0], out[1]
    return _POWERS[base, bits]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, through one running sum."""
    up, down = powers(base, max(1, int(len(values) + 1).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _STEP)


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; no word crosses from one text into the next."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, taken block by block to keep the working arrays small."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK)))
        a = starts[i]
        out[i:j] = run_hashes(_BYTE[data[a:ends[j - 1]]], starts[i:j] - a, ends[i:j] - a, int(_BASE))
        i = j
    return out


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def blocks(data: bytes, limit: int = BLOCK) -> Iterator[bytes]:
    """Parts of at least ``limit`` bytes, save the last one, that end at white space and so split no word."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + limit) if start + limit < len(data) else None
        end = space.end() if space else len(data)
        yield data[start:end]
        start = end


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 * BLOCK):
    """Parts of a batch whose texts add up to ``limit`` bytes, or hold one longer text."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
