"""Group near duplicates by SimHash, using the pigeonring filter to find similar fingerprints.

Split two 64-bit fingerprints into ``m`` segments arranged in a ring. If the fingerprints differ in
at most ``d`` bits, there is a start from which every chain of ``l`` consecutive segments differs in
at most ``l * d / m`` bits. Short chains must match exactly, so their bits are a join key. Longer
chains prune the candidate pairs, and only the remaining pairs get the full Hamming distance check.

Texts are read once and never shuffled. Only distinct fingerprints are searched, so exact duplicates
collapse to one row, and each fingerprint has a bounded number of neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from fieldfix.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from fieldfix.llm.blocks import TextBlock, to_valid_utf8, make_block_udf
from fieldfix.llm.frames import document_key, join_by_key
from fieldfix.operators.components import connected_components
from fieldfix.operators.joins import lookup_join, checkpoint_with_size
from fieldfix.workspace import checkpoint, checkpoint_with_totals

_SEED = 42
_BITS = 64
# An oversized bucket is subdivided by splitting the rest of its longest chain into this many parts.
_NUM_SEGMENTS = 8
# Components are first merged locally, within tiles of about this many edges.
_LINKS_PER_TILE = 8_192
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Each shingle, including repeats,
    is joined by spaces and hashed with XXH64. A text with fewer than ``shingle_words`` words is one
    shingle. Null texts and texts without words have fingerprint zero.
    """
    return make_block_udf(
        partial(_compute_fingerprints, width=shingle_words), "bigint"
    )(to_valid_utf8(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, including those of
    texts without words. Duplicate rows are preserved. Null ids are ignored when labelling, so
    ``component_id`` is null only if every id in the component is null. Other columns are dropped.
    """
    fingerprint_col = simhash(text_column, shingle_words).alias("print")
    fingerprints_df = checkpoint(
        docs.select(col(id_column).alias("id"), fingerprint_col)
    )
    return _with_component_min(fingerprints_df, "id", max_distance).select(
        col("id").alias(id_column),
        col("print").alias("fingerprint"),
        col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with its original columns, per :func:`near_duplicate_groups` group.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by hash.
    """
    key_cols = document_key(id_column, text_column)
    fingerprints_df = checkpoint(
        docs.select(
            struct(*key_cols).alias("key"),
            simhash(text_column, shingle_words).alias("print"),
        )
        .groupBy("key", "print")
        .count()
    )
    duplicate_keys = checkpoint_with_size(
        _with_component_min(fingerprints_df, "key", max_distance)
        .filter("key <> least OR count > 1")
        .selectExpr("key.*", "key = least AS one_stays")
    )
    retained_df = join_by_key(docs, key_cols, duplicate_keys.join_side, "left_anti")
    tied_keys = checkpoint_with_size(duplicate_keys.rows.filter("one_stays"))
    if not tied_keys.count:
        return retained_df
    deduplicated_df = (
        join_by_key(docs, key_cols, tied_keys.join_side, "left_semi")
        .select(*key_cols, struct("*").alias("row"))
        .groupBy("doc", "variant")
        .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return retained_df.union(deduplicated_df.select("row.*"))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int, skew_threshold: int = 512
) -> DataFrame:
    """Find pairs ``a`` < ``b`` of distinct ``print`` values within ``max_distance`` bits.

    Buckets with more than ``skew_threshold`` fingerprints are subdivided. This never misses a pair
    but can return the same pair more than once.
    """
    ring = _Ring(max_distance)
    entries_df = fingerprints_df.selectExpr(
        "print", f"inline({ring.starts()})"
    ).withColumn("key", expr("print & exact"))
    bucket_sizes_df = entries_df.groupBy("start", "key").agg(expr("count(*) AS crowd"))
    skewed_buckets = checkpoint_with_size(
        bucket_sizes_df.filter(f"crowd > {skew_threshold}")
    )
    # Buckets are small until the self-join, so Spark must not coalesce partitions by size.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["key", "start", "part"]
    entries_df = (
        entries_df.join(skewed_buckets.join_side, ["start", "key"], "left")
        .selectExpr(
            "print", "start", "posexplode(if(crowd IS NULL, array(exact), finer))"
        )
        .selectExpr("print & col AS key", "start", "pos AS part", "print")
        .repartition(num_partitions, *join_keys)
    )
    return (
        entries_df.withColumnRenamed("print", "a")
        .join(entries_df.withColumnRenamed("print", "b").hint("merge"), join_keys)
        .filter(f"a < b AND {ring.is_viable('a ^ b')}")
        .filter(
            f"bit_count(a ^ b) <= {max_distance} AND start = {ring.first_viable('a ^ b')}"
        )
        .select("a", "b")
    )


@dataclass(frozen=True)
class _Ring:
    """SQL builder for the pigeonring filter at a given Hamming distance."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance <= _NUM_SEGMENTS:
            raise ValueError(f"the bit distance must be between 0 and {_NUM_SEGMENTS}")

    @property
    def segments(self) -> int:
        """The segment count: four per bit of distance, so chains of three must match exactly."""
        return max(1, 4 * self.distance)

    def budget(self, length: int) -> int:
        return length * self.distance // self.segments

    def longest(self, budget: int) -> int:
        """Return the maximum chain length for an error budget; its check subsumes shorter ones."""
        return max(n for n in range(1, self.segments + 1) if self.budget(n) <= budget)

    def chain(self, start: int, budget: int) -> list[int]:
        """Return the bit positions of the longest chain from ``start`` within an error budget."""
        start_bit, end_bit = (
            _BITS * n // self.segments for n in (start, start + self.longest(budget))
        )
        return [bit % _BITS for bit in range(start_bit, end_bit)]

    def finer_masks(self, start: int) -> list[str]:
        """Return longer join key masks; any pair viable from ``start`` matches on at least one."""
        max_errors = max(self.distance - 1, 0)
        bits = self.chain(start, max_errors)
        inexact_bits = bits[len(self.chain(start, 0)) :]
        chunks = [
            chunk.tolist() for chunk in np.array_split(inexact_bits, _NUM_SEGMENTS)
        ]
        return [
            _build_bitmask_sql(set(bits).difference(*excluded))
            for excluded in combinations(chunks, max_errors)
        ]

    def starts(self) -> str:
        """Build a SQL array of each ``start`` with its ``exact`` mask and its ``finer`` masks."""
        structs = (
            f"struct({start} AS start, {_build_bitmask_sql(self.chain(start, 0))} AS exact,"
            f" array({', '.join(self.finer_masks(start))}) AS finer)"
            for start in range(self.segments)
        )
        return f"array({', '.join(structs)})"

    def is_viable(self, xor_sql: str) -> str:
        """Build a SQL predicate that all chains from the ``start`` column are within budget."""
        cases = (
            f"WHEN {n} THEN {self._keeps(n, xor_sql)}" for n in range(self.segments)
        )
        return f"CASE start {' '.join(cases)} END"

    def first_viable(self, xor_sql: str) -> str:
        """Build SQL for the first viable start, the only one at which a pair is reported."""
        cases = (
            f"WHEN {self._keeps(n, xor_sql)} THEN {n}" for n in range(self.segments)
        )
        return f"CASE {' '.join(cases)} END"

    def _keeps(self, start: int, xor_sql: str) -> str:
        return " AND ".join(
            f"bit_count(({xor_sql}) & {_build_bitmask_sql(self.chain(start, budget))}) <= {budget}"
            for budget in range(max(self.distance, 1))
        )


def _build_bitmask_sql(bits) -> str:
    return f"{sum(-(2**63) if bit == 63 else 2**bit for bit in bits)}L"


def _with_component_min(
    fingerprints_df: DataFrame, value_column: str, max_distance: int
) -> DataFrame:
    """Add ``least``, the minimum of ``value_column`` over each row's connected component."""
    distinct_df = checkpoint(
        fingerprints_df.groupBy("print").agg(
            F.min(value_column).alias("first"), expr("count(*) AS copies")
        )
    )
    edges_df, totals = checkpoint_with_totals(
        find_near_duplicate_pairs(distinct_df, max_distance), links=expr("count(*)")
    )
    # Each fingerprint has a bounded number of edges, so the tiles are roughly equal in size.
    tile_col = expr(f"pmod(xxhash64(a), {1 + totals['links'] // _LINKS_PER_TILE})")
    leaves_df = connected_components(edges_df.withColumn("tile", tile_col)).toDF(
        "print", "component"
    )
    members_df = checkpoint(
        leaves_df.union(leaves_df.select("component", "component").distinct()).join(
            distinct_df, "print"
        )
    )
    component_min_df = members_df.groupBy("component").agg(expr("min(first) AS least"))
    # Most rows are singletons and need no entry in this lookup table.
    lookup_df = (
        lookup_join(members_df, component_min_df, ["component"])
        .select("print", "least")
        .union(distinct_df.filter("copies > 1").select("print", "first"))
        .groupBy("print")
        .agg(expr("min(least) AS least"))
    )
    return lookup_join(fingerprints_df, lookup_df, ["print"]).withColumn(
        "least", coalesce("least", value_column)
    )


def _compute_fingerprints(block: TextBlock, width: int) -> pa.Array:
    hashes, offsets = _hash_shingles(block, width)
    bin_offsets = offsets_to_segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(block)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _hash_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and each text's offset into them."""
    starts, ends = block.runs(is_visible := block.is_visible())
    byte_offsets = lengths_to_offsets(ends - starts + 1)
    word_bytes = block.data[is_visible]
    word_bytes |= ((word_bytes >= ord("A")) & (word_bytes <= ord("Z"))).view(
        np.uint8
    ) << 5
    # Insert one space after each word so that every shingle is a slice of this buffer.
    normalised = np.insert(word_bytes, np.cumsum(ends - starts), ord(" ")).tobytes()

    word_offsets = np.searchsorted(starts, block.offsets)
    widths = np.minimum(np.diff(word_offsets), width)
    shingle_counts = np.where(widths > 0, np.diff(word_offsets) - widths + 1, 0)
    first_words = expand_ranges(word_offsets[:-1], shingle_counts)
    shingle_ends = byte_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        normalised.__getitem__,
        map(slice, byte_offsets[first_words].data, shingle_ends.data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )
    return hashes, lengths_to_offsets(shingle_counts)
