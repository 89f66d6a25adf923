"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise. Once
the leftmost S-type (LMS) suffixes are sorted, a forward scan induces the order of all L-type
suffixes, and a backward scan that of all S-type suffixes. The same two scans sort the LMS
substrings, whose ranks form a reduced text, at most half as long, that is sorted recursively.
"""

from __future__ import annotations

import numpy as np

from fieldfix.llm.arrays import mark_run_starts, lengths_to_offsets, expand_ranges

# Sentinels for slots that stay empty during a scan, and slots the scan has yet to fill.
_EMPTY, _PENDING = -1, -2
_MIN_LOOKAHEAD = 1024
# Below this many slots, a plain loop is cheaper than array operations.
_MIN_SEGMENT_LENGTH = 96
# Approximate number of eight-byte words compared per step, even when few suffix pairs remain.
_WORDS_PER_STEP = 8192


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its sorted predecessor.

    Results are in text order. If both suffixes are preceded by the same byte, the value is
    reducible: one less than at the previous position. Only irreducible values need a comparison.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique zero sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.r_[False, is_s_type[1:] & ~is_s_type[:-1]]
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    partially_sorted = _induced_sort(
        text, is_s_type, bucket_sizes, lms_positions[np.argsort(text[lms_positions])]
    )
    reduced_text = _rank_lms_substrings(
        text, lms_positions, partially_sorted[is_lms[partially_sorted]]
    )
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(reduced_text)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of one symbol is S-type if a greater one follows."""
    run_starts = np.flatnonzero(mark_run_starts(text))
    symbols = text[run_starts]
    return np.repeat(
        np.r_[symbols[:-1] < symbols[1:], True], np.diff(run_starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    lms_index = np.empty(len(text), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_index = lms_index[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_index] + 1
    is_new_rank = mark_run_starts(lengths, text[sorted_lms])
    ties = np.flatnonzero(~is_new_rank)
    tie_lengths = lengths[ties]
    positions = expand_ranges(sorted_lms[ties], tie_lengths)
    is_mismatch = (
        text[positions]
        != text[
            positions + np.repeat(sorted_lms[ties - 1] - sorted_lms[ties], tie_lengths)
        ]
    )
    is_new_rank[np.repeat(ties, tie_lengths)[is_mismatch]] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_index] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket ends and induce the order of all suffixes."""
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    l_counts = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    type_counts = np.column_stack([l_counts, bucket_sizes - l_counts]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), type_counts)

    suffix_array = np.where(is_l_slot, np.int32(_PENDING), np.int32(_EMPTY))
    symbols = text[sorted_lms]
    shifts = bucket_offsets[1:] - np.cumsum(
        np.bincount(symbols, minlength=len(bucket_sizes))
    )
    suffix_array[shifts[symbols] + np.arange(len(sorted_lms))] = sorted_lms
    _scan(suffix_array, text, ~is_s_type, bucket_offsets[:-1].copy())

    suffix_array[1:][~is_l_slot[1:]] = _PENDING
    _scan(suffix_array[::-1], text, is_s_type, len(text) - bucket_offsets[1:])
    return suffix_array


def _scan(
    suffix_array: np.ndarray,
    text: np.ndarray,
    is_target_type: np.ndarray,
    heads: np.ndarray,
) -> None:
    """For each suffix ``i``, append suffix ``i - 1`` at its bucket head if it has the target type.

    Slots before the first pending one are final, so they are processed as one batch.
    """
    # The extra last entry is the one that an ``_EMPTY`` (-1) slot indexes.
    prev_bucket = np.full(len(text) + 1, -1, np.min_scalar_type(-len(heads)))
    prev_bucket[1:-1] = text[:-1] | is_target_type[:-1].view(np.int8) - 1
    views = suffix_array.data, prev_bucket.data, heads.data
    offset, lookahead = 0, _MIN_LOOKAHEAD
    while offset < len(suffix_array):
        batch = suffix_array[offset : offset + lookahead]
        if batch[first_pending := (batch == _PENDING).argmax()] == _PENDING:
            batch = batch[:first_pending]
        if len(batch) < _MIN_SEGMENT_LENGTH:
            batch = suffix_array[offset : offset + _MIN_SEGMENT_LENGTH]
            _append_sequential(batch.data, *views)
        else:
            _append_vectorized(batch, suffix_array, prev_bucket, heads)
        offset = offset + len(batch)
        lookahead = 2 * len(batch) + _MIN_LOOKAHEAD


def _append_sequential(
    suffixes: memoryview,
    suffix_array: memoryview,
    prev_bucket: memoryview,
    heads: memoryview,
) -> None:
    for suffix in suffixes:
        if (bucket := prev_bucket[suffix]) >= 0:
            suffix_array[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _append_vectorized(
    suffixes: np.ndarray,
    suffix_array: np.ndarray,
    prev_bucket: np.ndarray,
    heads: np.ndarray,
) -> None:
    buckets = prev_bucket.take(suffixes)
    source_indices = (buckets >= 0).nonzero()[0]
    sort_keys = buckets.take(source_indices).astype(np.int64) << 32 | source_indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    ranks = np.arange(len(sort_keys))
    run_starts = ranks.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads.take(buckets) + ranks - np.maximum.accumulate(run_starts)
    suffix_array[slots] = suffixes[sort_keys & 0xFFFFFFFF] - 1
    # When a bucket index is repeated, NumPy keeps the last value assigned.
    heads[buckets] = slots + 1


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    padded = np.r_[data, np.zeros(8 * _WORDS_PER_STEP + 8, np.uint8)]
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    max_lengths = len(data) - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(words[left] == words[right])
    while len(active):
        steps = 8 * np.arange(1, max(1, _WORDS_PER_STEP // len(active)) + 1)
        offsets = lcp[active, None] + steps
        is_mismatch = (
            words[left[active, None] + offsets] != words[right[active, None] + offsets]
        )
        has_mismatch = is_mismatch.any(axis=1)
        lcp[active] += np.where(
            has_mismatch, steps[is_mismatch.argmax(axis=1)], steps[-1]
        )
        active = active[~has_mismatch & (lcp[active] < max_lengths[active])]
    diff_bits = words[left + lcp] ^ words[right + lcp]
    lcp += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) // 8
    return np.minimum(lcp, max_lengths)
