"""Numpy helpers for ragged arrays and hashes, as used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the stretch that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The integer sum of each stretch of ``values``; zero for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Named arrays of one length as an Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SpanHasher:
    """Gives the 64-bit polynomial hash of any span of some bytes in constant time."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(data) + 1, base, np.uint64))

        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            mix64(np.arange(256)).take(data) * powers(_HASH_BASE)[:-1],
            out=self._prefixes[1:],
        )
        self._inverses = powers(pow(_HASH_BASE, -1, 2**64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
