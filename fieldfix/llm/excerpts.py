"""Split texts with content-defined chunking so identical substrings can be co-partitioned.

A *window* is a fixed-length substring at a given offset. Its *anchor* (minimizer) is the minimum
hash of its substrings of a given width, so it depends only on the window's bytes. Adjacent windows
usually share an anchor, and such a run is an *excerpt*: identical windows always fall in excerpts
with the same anchor. A *passage* groups a few dozen consecutive excerpts.
"""

from __future__ import annotations

import numpy as np

from fieldfix.llm.arrays import SpanHasher, mark_run_starts, mix64, expand_ranges
from fieldfix.llm.blocks import TextBlock

# ``start`` is a byte offset in the block; ``recurs`` flags an anchor that repeats in the excerpt.
EXCERPT_DTYPE = np.dtype(
    [("anchor", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("recurs", "?")]
)

# Windows hashed per batch, sized to fit in the CPU cache regardless of text length.
_STRIDE = 2**17
_MEAN_EXCERPTS_PER_PASSAGE = 32
_MAX_EXCERPTS_PER_PASSAGE = 256


def choose_anchor_width(length: int) -> int:
    """Choose a width that balances chance repeats (too narrow) and excerpt count (too wide)."""
    return (length + 1) // 2


def split_into_excerpts(block: TextBlock, length: int, width: int) -> np.ndarray:
    """Return ordered :data:`EXCERPT_DTYPE` records covering each window in a block exactly once.

    If the anchor width equals the window length, each window is its own excerpt.
    """
    window_counts = np.maximum(block.lengths - length + 1, 0)
    segment_lengths = np.column_stack(
        [window_counts, block.lengths - window_counts]
    ).ravel()
    # Labels are zero where no window starts and otherwise alternate between adjacent texts.
    labels = np.zeros(2 * len(block), np.int8)
    labels[::2] = np.cumsum(window_counts > 0) % 2 + 1
    labels = np.repeat(labels, segment_lengths)
    batches = [np.zeros(0, EXCERPT_DTYPE)]
    hashes_per_window = length - width + 1
    for offset in range(0, len(block.data) - length + 1, _STRIDE):
        hasher = SpanHasher(block.data[offset : offset + _STRIDE + length - 1])
        substring_hashes = hasher(np.s_[:-width], np.s_[width:])
        anchors = _sliding_min(substring_hashes, hashes_per_window)
        starts, counts = _find_anchor_runs(
            anchors, labels[offset : offset + len(anchors)], hashes_per_window
        )

        excerpts = np.zeros(len(starts), EXCERPT_DTYPE)
        excerpts["anchor"] = anchors[starts].view(np.int64)
        excerpts["start"], excerpts["windows"] = offset + starts, counts
        # An anchor repeats within an excerpt if it slides out of one window but is also in the next.
        anchor_exits = np.flatnonzero(substring_hashes[: len(anchors)] == anchors)
        last_windows = starts + counts - 1
        excerpts["recurs"] = anchor_exits.searchsorted(
            starts
        ) < anchor_exits.searchsorted(last_windows)
        batches.append(excerpts)
    return np.concatenate(batches)


def split_into_passages(block: TextBlock, length: int) -> np.ndarray:
    """Group :func:`split_into_excerpts` output into passages; near-duplicates likely share anchors.

    Boundaries are determined by anchors, so an edit does not shift later boundaries.
    """
    excerpts = split_into_excerpts(block, length, choose_anchor_width(length))
    hashes = mix64(excerpts["anchor"])
    indices = np.arange(len(excerpts))
    is_start = mark_run_starts(hashes) & (hashes % _MEAN_EXCERPTS_PER_PASSAGE == 0)
    is_start |= mark_run_starts(block.text_at(excerpts["start"]))
    distance_from_start = indices - np.maximum.accumulate(indices * is_start)
    starts = np.flatnonzero(distance_from_start % _MAX_EXCERPTS_PER_PASSAGE == 0)

    passages = np.zeros(len(starts), EXCERPT_DTYPE)
    passages["anchor"] = np.minimum.reduceat(hashes, starts).view(np.int64)
    passages["start"] = excerpts["start"][starts]
    passages["windows"] = np.add.reduceat(excerpts["windows"], starts)
    return passages


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    minima, covered = values, 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima


def _find_anchor_runs(
    anchors: np.ndarray, labels: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each same-anchor window run, split at ``max_size`` windows."""
    boundaries = np.r_[np.flatnonzero(mark_run_starts(anchors, labels)), len(anchors)]
    selected = np.flatnonzero(labels[boundaries[:-1]])
    starts = boundaries[selected]
    ends = boundaries[selected + 1]
    num_chunks = -((starts - ends) // max_size)
    starts = np.repeat(starts, num_chunks) + max_size * expand_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    return starts, np.minimum(np.repeat(ends, num_chunks) - starts, max_size)
