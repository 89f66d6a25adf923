"""Detect benchmark contamination using size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's word shingles that occur in a document. Jaccard
similarity is unsuitable because a short item is a tiny part of a long document. An item's MinHash
sketch (its shingles with the smallest hashes) is a random sample of the item, so the fraction of
the sketch found in a document estimates containment regardless of document length.

The required sketch length depends on item size, so items are partitioned by size, each partition
with its own sketch length and index. A document is sketched per partition by keeping its hashes up
to that partition's maximum. Sketches are longer than the number of missing shingles allowed in a
match, so there are no false negatives. Candidates are then verified against all their shingles.

The indexes are shipped to the executors, so documents are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, sort_array

from fieldfix.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from fieldfix.llm.blocks import (
    TextBlock,
    BlockWords,
    to_valid_utf8,
    make_block_udf,
    hash_ngrams,
)
from fieldfix.llm.frames import make_unique_column_name, with_index_matches

_MATCH_ARROW_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
_MATCHES_SCHEMA = "array<struct<item_id: bigint, containment: double>>"

# Extra sketch length beyond the number of missing shingles allowed in a match.
_SKETCH_MARGIN = 4


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    text_column: str = "text",
    result_column: str = "matches",
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add a sorted array of (``item_id``, ``containment``) benchmark matches for each text.

    An item in ``benchmark`` (``item_id``, ``text``) matches if the fraction of its distinct
    shingles found in the text is at least ``threshold``. Words are lowercased alphanumeric runs,
    and shingles are compared by 64-bit hash. The benchmark is indexed in blocks of about
    ``block_bytes`` of text; each block after the first requires another scan of the documents.

    Items shorter than a shingle must occur as a whole phrase, and items without words never match.
    Null and empty documents have no matches. Duplicate items are reported once, and items without
    an id are reported with a null id.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1] and a shingle at least one word"
        )
    items_df = benchmark.select(
        col("item_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    total_bytes = items_df.agg(expr("sum(octet_length(text) + 16L)")).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    def make_search_udf(block_id: int):
        block_df = items_df.where(
            f"text <> '' AND pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        )
        index = _BenchmarkIndex(block_df.distinct().toArrow(), threshold, shingle_words)
        return make_block_udf(index.search, _MATCHES_SCHEMA)

    matches_df = with_index_matches(
        docs,
        result_column,
        to_valid_utf8(text_column),
        [*map(make_search_udf, range(num_blocks))],
    )
    return matches_df.withColumn(result_column, sort_array(result_column))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows matched by :func:`with_benchmark_matches`, preserving the input schema."""
    matches_column = make_unique_column_name(docs, "matches")
    matches_df = with_benchmark_matches(
        docs, benchmark, result_column=matches_column, **options
    )
    return matches_df.where(size(matches_column) == 0).drop(matches_column)


class _Shingles:
    """Hashes of a block's fixed-width shingles, grouped by text."""

    def __init__(self, words: BlockWords, word_hashes: np.ndarray, width: int):
        starts, self.offsets = words.windows(width)
        self.hashes = hash_ngrams(word_hashes, width)[starts]
        self.texts = offsets_to_segment_ids(self.offsets)

    def of(self, text_id: int) -> np.ndarray:
        return self.hashes[self.offsets[text_id] : self.offsets[text_id + 1]]


class _BenchmarkIndex:
    """Index of each item's sorted, distinct shingle hashes, with sketches partitioned by size."""

    def __init__(self, items: pa.Table, threshold: float, shingle_words: int):
        self.item_ids = items["item_id"].to_pylist()
        words = TextBlock.of(items["text"].to_pylist()).plain_words()
        widths = np.minimum(np.diff(words.offsets), shingle_words)
        item_indices, self.hashes = _get_distinct_shingles(words, widths, shingle_words)
        self.sizes = np.bincount(item_indices, minlength=len(widths))
        self.offsets = lengths_to_offsets(self.sizes)
        # Round before ceil to absorb floating-point error: 0.8 of 15 shingles must be 12.
        self.needed = np.ceil(np.round(threshold * self.sizes, 9)).astype(np.int64)

        partition_keys = pd.DataFrame(
            {"width": widths, "size": np.frexp(self.sizes)[1]}
        )
        self.partitions = [
            _SketchPartition(self, members, int(width))
            for (width, _), members in partition_keys.groupby(
                ["width", "size"]
            ).indices.items()
            if width
        ]

    def search(self, block: TextBlock) -> pa.Array:
        words = block.plain_words()
        word_hashes = words.hashes()
        widths = {partition.width for partition in self.partitions}
        shingles_by_width = {
            width: _Shingles(words, word_hashes, width) for width in widths
        }
        matches = defaultdict(list)
        for partition in self.partitions:
            shingles = shingles_by_width[partition.width]
            for text_id, items in partition.candidates(shingles):
                matches[text_id] += self._verified(items, shingles.of(text_id))
        return pa.array(
            [matches[text_id] for text_id in range(len(block))],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _verified(
        self, items: np.ndarray, shingles: np.ndarray
    ) -> list[tuple[int, float]]:
        sizes = self.sizes[items]
        is_hit = np.isin(
            self.hashes[expand_ranges(self.offsets[items], sizes)], shingles
        )
        hit_counts = np.add.reduceat(
            is_hit, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        matched = np.flatnonzero(hit_counts >= self.needed[items])
        return [(self.item_ids[items[i]], hit_counts[i] / sizes[i]) for i in matched]


class _SketchPartition:
    """Inverted index over the sketches of items whose sizes are within a factor of two."""

    def __init__(self, index: _BenchmarkIndex, items: np.ndarray, width: int):
        self.items, self.width = items, width
        allowed_misses = index.sizes[items] - index.needed[items]
        lengths = np.minimum(index.sizes[items], allowed_misses.max() + _SKETCH_MARGIN)
        self.least_hits = lengths - allowed_misses
        self.least_shingles = index.needed[items].min()

        sketches = index.hashes[expand_ranges(index.offsets[items], lengths)]
        order = np.argsort(sketches)
        keys, self.posting_sizes = np.unique(sketches, return_counts=True)
        self.keys, self.ceiling = pd.Index(keys), keys[-1]
        self.postings = offsets_to_segment_ids(lengths_to_offsets(lengths))[order]
        self.posting_starts = lengths_to_offsets(self.posting_sizes)

    def candidates(self, shingles: _Shingles) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate items) for each text with enough sketch hits."""
        sketch = np.flatnonzero(shingles.hashes <= self.ceiling)
        text_ids = shingles.texts[sketch]
        keys = self.keys.get_indexer(shingles.hashes[sketch])
        is_hit = (keys >= 0) & (np.diff(shingles.offsets) >= self.least_shingles)[
            text_ids
        ]
        text_ids, starts = np.unique(text_ids[is_hit], return_index=True)
        # Expand posting lists one text at a time to bound memory when all items share a shingle.
        for text_id, hit_keys in zip(
            text_ids.tolist(), np.split(keys[is_hit], starts[1:]), strict=False
        ):
            hit_keys = np.unique(hit_keys)
            postings = self.postings[
                expand_ranges(
                    self.posting_starts[hit_keys], self.posting_sizes[hit_keys]
                )
            ]
            members, hit_counts = np.unique(postings, return_counts=True)
            if (is_candidate := hit_counts >= self.least_hits[members]).any():
                yield text_id, self.items[members[is_candidate]]


def _get_distinct_shingles(
    words: BlockWords, widths: np.ndarray, max_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, shingle hash) pairs using each text's shingle width."""
    word_hashes = words.hashes()
    text_ids, hashes = [], []
    for width in range(1, max_width + 1):
        shingles = _Shingles(words, word_hashes, width)
        matches_width = widths[shingles.texts] == width
        text_ids.append(shingles.texts[matches_width])
        hashes.append(shingles.hashes[matches_width])
    text_ids = np.concatenate(text_ids)
    hashes = np.concatenate(hashes)
    order = np.lexsort((hashes, text_ids))
    order = order[mark_run_starts(text_ids[order], hashes[order])]
    return text_ids[order], hashes[order]
