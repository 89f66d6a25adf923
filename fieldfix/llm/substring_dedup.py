"""Exact substring deduplication using sharded suffix arrays.

A suffix array of the whole corpus doesn't fit on one machine, and sharding by position would miss
duplicates across shards, so text is partitioned by content (see :mod:`fieldfix.llm.excerpts`). Each
shard's suffix array groups identical windows, and all but the first occurrence are removed. The
rest are split further and searched again, until each has been compared with all its duplicates:

1. Long passages are partitioned by similarity. This finds most duplicates and sorts each byte once.
2. Remaining excerpts are partitioned by anchor, which co-locates all identical windows.
3. Skewed keys with too many bytes for one shard are salted across several. Their remaining windows
   are then repartitioned individually until done; each round reduces thousands of copies to one.

Text that can't contain duplicates is filtered out first (see :mod:`fieldfix.llm.repeat_screen`).
Hashes only determine partitioning: every removal is confirmed by an exact suffix array match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, xxhash64

from fieldfix.llm.arrays import (
    to_list_array,
    to_struct_array,
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from fieldfix.llm.blocks import TextBlock, make_block_udf, iter_blocks
from fieldfix.llm.excerpts import (
    choose_anchor_width,
    split_into_excerpts,
    split_into_passages,
)
from fieldfix.llm.frames import document_id, document_key
from fieldfix.llm.repeat_screen import (
    group_round_robin,
    find_candidate_runs,
    round_up_to_partition_multiple,
    deduplicate_sorted_batches,
)
from fieldfix.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from fieldfix.operators.joins import checkpoint_with_size, prefilter
from fieldfix.workspace import checkpoint, eager_shuffle_cleanup, materialise_tables

_DOCUMENT_KEY = ["doc", "variant"]
# A run of windows is either ``removed``, or has its ``text`` and the ``pieces`` left to search.
_RUNS_SCHEMA = (
    "doc long, variant long, start int, windows int, removed boolean, text binary,"
    " pieces array<struct<skip: int, size: int, key: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Remove duplicate substrings, returning each row's id, ``n_bytes``, ``spans`` and ``kept``.

    A byte is removed if it is part of a ``length``-byte substring that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. Substrings are matched against
    the original input, may overlap, and never cross documents. ``spans`` holds the maximal removed
    ranges and ``kept`` the remaining bytes. Spans can split a character, so ``kept`` is binary.
    Each suffix array covers about ``shard_bytes``.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with the
    same id and text count as one document and get the same result. Different texts with the same id
    are ordered by hash, and null ids sort last. Other columns are dropped.
    """
    if length < 1:
        raise ValueError("a passage is at least one byte long")
    binary_text = (
        coalesce(col(text_column).cast("string"), lit("")).cast("binary").alias("text")
    )
    texts_df = docs.select(binary_text, *document_key(id_column, text_column))
    with eager_shuffle_cleanup(docs.sparkSession):
        duplicate_runs_df = checkpoint(
            reduce(DataFrame.union, _run_search_rounds(texts_df, length, shard_bytes))
            .where("removed")
            .groupBy(*_DOCUMENT_KEY)
            .agg(expr("collect_set(struct(start, windows)) AS runs"))
        )
    remove_spans_udf = make_block_udf(
        partial(_remove_duplicate_spans, length=length),
        "spans array<struct<start: int, end: int>>, kept binary",
    )
    return (
        texts_df.join(duplicate_runs_df, _DOCUMENT_KEY, "left")
        .withColumns(
            {
                "n_bytes": octet_length("text").cast("long"),
                "cut": remove_spans_udf("text", "runs"),
            }
        )
        .select(document_id().alias(id_column), "n_bytes", "cut.*")
    )


def _run_search_rounds(
    texts_df: DataFrame, length: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield materialised :data:`_RUNS_SCHEMA` tables: the candidates, then each round's output."""
    (candidates_df,) = materialise_tables(find_candidate_runs(texts_df, length))
    (runs,) = materialise_tables(
        prefilter(texts_df, candidates_df, "doc")
        .join(candidates_df.hint("merge"), _DOCUMENT_KEY)
        .select("text", *_DOCUMENT_KEY, "runs")
        .mapInArrow(partial(_extract_candidate_passages, length=length), _RUNS_SCHEMA)
    )
    for round_index in count():
        yield runs
        segments_df = runs.selectExpr(
            *_DOCUMENT_KEY, "start", "text", "inline(pieces)"
        ).selectExpr(
            *_DOCUMENT_KEY,
            "start + skip AS start",
            "key",
            "size",
            "substr(text, skip + 1, size) AS text",
        )
        if not (total_bytes := segments_df.agg(F.sum("size")).first()[0]):
            return
        if round_index > 1:
            # Rehash single windows every round so distinct ones don't keep sharing a skewed key.
            segments_df = segments_df.withColumn(
                "key", xxhash64(lit(round_index), "key", "text")
            )
        (runs,) = materialise_tables(
            _shard_and_search(
                segments_df,
                total_bytes,
                length,
                shard_bytes,
                are_passages=round_index == 0,
            )
        )


def _shard_and_search(
    segments_df: DataFrame,
    total_bytes: int,
    length: int,
    shard_bytes: int,
    are_passages: bool,
) -> DataFrame:
    """Partition segments into shards by ``key``, salting skewed keys, and search each shard."""
    max_key_bytes = max(shard_bytes // 2, 4 * length)
    salt_counts_df = segments_df.groupBy("key").agg(
        expr(f"ceil(sum(size) / {max_key_bytes}) AS salts")
    )
    salt_sql = "pmod(xxhash64(doc, variant, start), coalesce(salts, 1))"
    sharded_df = (
        checkpoint_with_size(salt_counts_df.where("salts > 1"))
        .added_to(segments_df, ["key"])
        .selectExpr(
            *segments_df.drop("size").columns,
            f"pmod(xxhash64(key, {salt_sql}), {round_up_to_partition_multiple(segments_df, total_bytes / shard_bytes)}) AS shard",
            # ``is_open`` marks segments whose windows may have duplicates in other shards.
            f"{are_passages} OR salts IS NOT NULL AS is_open",
        )
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(
            shard, length, choose_anchor_width(length) if are_passages else length
        )

    return group_round_robin(sharded_df, "shard").applyInArrow(search, _RUNS_SCHEMA)


@dataclass(frozen=True)
class _DocumentSegments:
    """A block of text segments, where segment ``n`` begins at byte ``start[n]`` of its document."""

    block: TextBlock
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> _DocumentSegments:
        """Return the given byte ranges of the block as new segments."""
        segment_ids = self.block.text_at(starts)
        texts = map(self.block.data.tobytes().__getitem__, map(slice, starts, ends))
        doc_offsets = self.start[segment_ids] + starts - self.block.offsets[segment_ids]
        return _DocumentSegments(
            TextBlock.of([*texts]),
            self.doc[segment_ids],
            self.variant[segment_ids],
            doc_offsets,
        )

    def covering(self, window_mask: np.ndarray, length: int) -> _DocumentSegments:
        """Return one segment covering each run of selected windows."""
        starts, ends = self.block.runs(window_mask)
        return self.parts(starts, ends + length - 1)

    def as_runs(self, length: int, excerpts: np.ndarray | None = None) -> pa.Table:
        """Build :data:`_RUNS_SCHEMA` rows with ``excerpts`` to search, or removed rows if None."""
        columns = {
            "doc": self.doc,
            "variant": self.variant,
            "start": self.start.astype(np.int32),
            "windows": (self.block.lengths - length + 1).astype(np.int32),
            "removed": np.full(len(self.block), excerpts is None),
        }
        if excerpts is None:
            return pa.table(columns)
        starts = excerpts["start"]
        offsets = self.block.offsets
        excerpt_array = to_struct_array(
            skip=(starts - offsets[self.block.text_at(starts)]).astype(np.int32),
            size=excerpts["windows"] + (length - 1),
            key=excerpts["anchor"].copy(),
        )
        text = self.block.to_arrow().cast(pa.binary())
        excerpt_array = to_list_array(starts.searchsorted(offsets), excerpt_array)
        return pa.table({**columns, "text": text, "pieces": excerpt_array})


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate windows, one passage per row. Input must be sorted by document key."""
    for block, docs, variants, runs in iter_blocks(deduplicate_sorted_batches(batches)):
        texts = _DocumentSegments(
            block, docs.to_numpy(), variants.to_numpy(), np.zeros(len(block), int)
        )
        candidates = texts.covering(_build_coverage_mask(block, runs, 1), length)
        excerpts = split_into_passages(candidates.block, length)
        passages = candidates.parts(
            excerpts["start"], excerpts["start"] + excerpts["windows"] + length - 1
        )
        excerpts["start"] = passages.block.offsets[:-1]
        yield from passages.as_runs(length, excerpts).to_batches()


def _search_shard(shard: pa.Table, length: int, next_anchor_width: int) -> pa.Table:
    """Return a shard's duplicate windows, and its unresolved windows with their next anchors."""
    has_shared_key = pd.Index(shard["key"].to_numpy()).duplicated(keep=False)
    shard = shard.filter(pc.or_(shard["is_open"], has_shared_key))
    shard = shard.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    block = TextBlock.of(shard["text"].combine_chunks())
    segments = _DocumentSegments(
        block, *(shard[name].to_numpy() for name in (*_DOCUMENT_KEY, "start"))
    )
    is_first, is_duplicate = _mark_first_and_duplicate_windows(segments, length)
    is_unresolved = np.repeat(shard["is_open"].to_numpy(), block.lengths)
    unresolved = segments.covering(is_first & is_unresolved, length)
    run_tables = (
        unresolved.as_runs(
            length, split_into_excerpts(unresolved.block, length, next_anchor_width)
        ),
        segments.covering(is_duplicate, length).as_runs(length),
    )
    return pa.concat_tables(run_tables, promote_options="default")


def _mark_first_and_duplicate_windows(
    segments: _DocumentSegments, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position masks marking each window's first occurrence and its later duplicates."""
    block = segments.block
    suffixes = build_suffix_array(block.data)
    group_ids = np.cumsum(compute_permuted_lcp(block.data, suffixes)[suffixes] < length)

    # Suffixes whose window would cross into the next segment keep position zero and are excluded.
    positions = np.zeros(len(block.data), np.int64)
    window_counts = block.lengths - length + 1
    start_positions = (
        np.cumsum(mark_run_starts(segments.doc, segments.variant)) << 32
        | segments.start
    )
    positions[expand_ranges(block.offsets[:-1], window_counts)] = expand_ranges(
        start_positions, window_counts
    )
    ranks = np.flatnonzero(positions := positions[suffixes])
    suffixes = suffixes[ranks]
    positions = positions[ranks]
    is_group_start = mark_run_starts(group_ids[ranks])
    group_ids = np.cumsum(is_group_start) - 1
    is_later = (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[group_ids]
    )

    is_first, is_duplicate = np.zeros((2, len(block.data)), bool)
    is_first[suffixes[~is_later][mark_run_starts(group_ids[~is_later])]] = True
    is_duplicate[suffixes[is_later]] = True
    return is_first, is_duplicate


def _build_coverage_mask(block: TextBlock, runs: pa.Array, length: int) -> np.ndarray:
    """Return a mask of the bytes covered by a ``length``-byte window in their text's ``runs``."""
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.fill_null(pc.list_value_length(runs), 0).to_numpy())
    )
    run_starts, window_counts = (
        runs.flatten().field(name).to_numpy() for name in ("start", "windows")
    )
    starts = block.offsets[text_ids] + run_starts
    coverage = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.subtract.at(coverage, starts + window_counts + length - 1, np.int32(1))
    return np.cumsum(coverage, out=coverage)[:-1] > 0


def _remove_duplicate_spans(block: TextBlock, runs: pa.Array, length: int) -> pa.Array:
    is_removed = _build_coverage_mask(block, runs, length)
    starts, ends = block.runs(is_removed)
    text_starts = block.offsets[block.text_at(starts)]
    span_offsets = np.searchsorted(starts, block.offsets)
    spans = to_struct_array(
        start=np.int32(starts - text_starts), end=np.int32(ends - text_starts)
    )
    deduplicated = TextBlock(
        block.data[~is_removed],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    return to_struct_array(
        spans=to_list_array(span_offsets, spans),
        kept=deduplicated.to_arrow().cast(pa.binary()),
    )
