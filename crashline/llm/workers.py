"""Small helpers for the steps that run in Python workers."""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to binary, treating null as empty. `bytes.split` and `bytes.lower` only handle ASCII."""
    return coalesce(col(col_name), lit("")).cast("binary")


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash for each sliding window of `size` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, size):
        windows *= _ODD_MULTIPLIER
        windows += hashes[offset : offset + n_windows]
    return windows


def merge_ranges(ranges: Iterable[tuple]) -> list[list]:
    """Merge overlapping or adjacent (start, end, item) ranges into [start, end, items] lists, sorted by start."""
    merged = []
    for start, end, item in sorted(ranges, key=lambda entry: entry[0]):
        if not merged or start > merged[-1][1]:
            merged.append([start, end, []])
        merged[-1][1] = max(merged[-1][1], end)
        merged[-1][2].append(item)
    return merged
