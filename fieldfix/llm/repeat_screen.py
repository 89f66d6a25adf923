"""Prune the parts of a corpus that can't be duplicates, so their suffixes don't need sorting.

Identical windows have the same anchor (see :mod:`fieldfix.llm.excerpts`), so a window whose anchor
is unique in the corpus has no duplicate. Only anchors and positions are shuffled. Each task sends
one excerpt per anchor to that anchor's group, so heavily duplicated text doesn't cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from fieldfix.llm.arrays import mark_run_starts, mix64, lengths_to_offsets
from fieldfix.llm.blocks import TextBlock, iter_blocks, limit_arrow_batch_size
from fieldfix.llm.excerpts import (
    EXCERPT_DTYPE,
    choose_anchor_width,
    split_into_excerpts,
)

_DOC_EXCERPT_DTYPE = np.dtype(
    [*EXCERPT_DTYPE.descr, ("variant", "<i8"), ("doc", "<i8")]
)
_RUN_FIELDS = ("doc", "variant", "start", "windows")

# Target number of excerpts a task compares at a time, both before and after the shuffle.
_EXCERPTS_PER_GROUP = 500_000


def find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``runs`` (``start``, ``windows``) of candidate duplicate windows.

    ``texts`` has the columns ``text``, ``doc`` and ``variant``. Documents with no runs are omitted.
    """
    total_bytes = texts.agg(expr("sum(octet_length(text))")).first()[0] or 1
    groups = round_up_to_partition_multiple(
        texts, total_bytes / (length / 4 + 1) / _EXCERPTS_PER_GROUP
    )
    limit_arrow_batch_size(texts.sparkSession)
    # An excerpt's group depends on the surrounding rows, so sort to keep task retries deterministic.
    packed_excerpts = texts.sortWithinPartitions("doc", "variant").mapInArrow(
        partial(_partition_excerpts, length=length, groups=groups),
        "group long, pack binary",
    )
    return (
        group_round_robin(packed_excerpts, "group")
        .applyInArrow(
            _find_recurring_excerpts, "doc long, variant long, start int, windows int"
        )
        .repartition("doc", "variant")
        .groupBy("doc", "variant")
        .agg(expr("collect_list(struct(start, windows)) AS runs"))
    )


def round_up_to_partition_multiple(df: DataFrame, groups: float) -> int:
    """Round ``groups`` up to a positive multiple of the shuffle partition count."""
    return _get_shuffle_partitions(df) * max(
        1, math.ceil(groups / _get_shuffle_partitions(df))
    )


def group_round_robin(df: DataFrame, key: str) -> GroupedData:
    """Group by a zero-based integer key, assigning groups to partitions round-robin."""
    df = df.withColumn(key, col(key).cast("int"))
    return df.repartitionById(_get_shuffle_partitions(df), key).groupBy(key)


def deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per (``doc``, ``variant``). The input must be sorted by that key."""
    prev_key = None
    for batch in filter(len, batches):
        docs = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        is_new_key = mark_run_starts(docs, variants)
        is_new_key[0], prev_key = (docs[0], variants[0]) != prev_key, (
            docs[-1],
            variants[-1],
        )
        if is_new_key.any():
            yield batch.filter(is_new_key)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _partition_excerpts(
    batches: Iterator[pa.RecordBatch], length: int, groups: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's texts into excerpts and pack them by destination group."""
    buffer, num_buffered = [], 0
    for block, docs, variants in iter_blocks(deduplicate_sorted_batches(batches)):
        excerpts = split_into_excerpts(block, length, choose_anchor_width(length))
        text_indices = block.text_at(excerpts["start"])
        doc_excerpts = np.zeros(len(excerpts), _DOC_EXCERPT_DTYPE)
        doc_excerpts[list(EXCERPT_DTYPE.names)] = excerpts
        doc_excerpts["start"] -= block.offsets[text_indices]
        doc_excerpts["doc"], doc_excerpts["variant"] = (
            docs.to_numpy()[text_indices],
            variants.to_numpy()[text_indices],
        )
        buffer.append(doc_excerpts)
        if (num_buffered := num_buffered + len(doc_excerpts)) >= _EXCERPTS_PER_GROUP:
            yield _pack_excerpts(np.concatenate(buffer), groups)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _pack_excerpts(np.concatenate(buffer), groups)


def _pack_excerpts(excerpts: np.ndarray, groups: int) -> pa.RecordBatch:
    # To avoid skew, partition each anchor's first excerpt by anchor and the rest by position.
    anchor_ids, _ = pd.factorize(excerpts["anchor"])
    excerpts["recurs"] |= np.bincount(anchor_ids)[anchor_ids] > 1
    is_first = mark_run_starts(np.maximum.accumulate(anchor_ids))
    group_keys = np.where(
        is_first, excerpts["anchor"], _hash_excerpt_positions(excerpts)
    )
    group_keys = (mix64(group_keys) % np.uint64(groups)).astype(
        np.min_scalar_type(groups)
    )
    unique_keys, group_sizes = np.unique(group_keys, return_counts=True)
    excerpt_bytes = excerpts.take(np.argsort(group_keys, kind="stable")).view(np.uint8)
    payloads = TextBlock(
        excerpt_bytes, lengths_to_offsets(group_sizes) * _DOC_EXCERPT_DTYPE.itemsize
    ).to_arrow()
    return pa.record_batch(
        {"group": unique_keys.astype(np.int64), "pack": payloads.cast(pa.binary())}
    )


def _find_recurring_excerpts(group: pa.Table) -> pa.Table:
    """Return the group's excerpts with a repeated anchor, dropping copies from duplicate rows."""
    payloads = [TextBlock.of(chunk).data for chunk in group["pack"].chunks]
    excerpts = np.concatenate(payloads).view(_DOC_EXCERPT_DTYPE)
    excerpts = excerpts[
        excerpts["recurs"] | pd.Index(excerpts["anchor"]).duplicated(keep=False)
    ]
    excerpts = excerpts.take(
        np.lexsort([excerpts[name] for name in reversed(_RUN_FIELDS)])
    )
    excerpts = excerpts[mark_run_starts(*(excerpts[name] for name in _RUN_FIELDS))]
    return pa.table({name: excerpts[name] for name in _RUN_FIELDS})


def _hash_excerpt_positions(excerpts: np.ndarray) -> np.ndarray:
    return (
        mix64(excerpts["doc"]).view(np.int64) ^ excerpts["variant"] ^ excerpts["start"]
    )
