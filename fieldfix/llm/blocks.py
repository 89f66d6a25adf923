"""Run NumPy kernels over a text column in bounded-size blocks.

Tasks never allocate a Python object per word. They process the UTF-8 bytes of many texts as one
array and run expensive operations only once per distinct word in the block.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from fieldfix.llm.arrays import SpanHasher, mix64, lengths_to_offsets, expand_ranges

# Target block size. Texts are never split, so a block with a long text can exceed it.
BLOCK_BYTES = 2 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TextBlock:
    """Texts in a contiguous byte buffer: text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list) -> TextBlock:
        """Build a block from strings or byte strings, treating nulls as empty."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.large_binary())
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.LargeStringArray:
        return self.to_arrow().cast(pa.large_string())

    def lower(self) -> TextBlock:
        return TextBlock.of(pc.utf8_lower(self.to_strings()))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return mix64(SpanHasher(self.data)(self.offsets[:-1], self.offsets[1:]))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def is_any_of(self, characters: bytes) -> np.ndarray:
        """Return a mask of bytes matching any of the given ASCII characters."""
        return np.isin(np.arange(256), list(characters)).take(self.data)

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def classify(self, classifier: Callable[[str], int]) -> np.ndarray:
        """Label each byte with its character's class, classifying each distinct character once."""

        def classify_code_points(code_points: list[int] | range) -> np.ndarray:
            return np.array(
                [classifier(chr(code_point)) for code_point in code_points], np.uint8
            )

        classes = classify_code_points(range(128)).take(self.data, mode="clip")
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        lead_bytes = self.data[lead_positions].astype(np.int32)
        widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x7F >> widths)
        for step in range(1, 4):
            extended = (
                code_points << 6
                | self.data.take(lead_positions + step, mode="clip") & 0x3F
            )
            code_points = np.where(step < widths, extended, code_points)
        distinct, inverse = np.unique(code_points, return_inverse=True)
        classes[expand_ranges(lead_positions, widths)] = np.repeat(
            classify_code_points(distinct.tolist())[inverse], widths
        )
        return classes

    def cuts(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of text boundaries and class changes over positions 0 to ``len(data)``."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        return is_boundary

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each maximal run of selected bytes within a text."""
        boundaries = np.flatnonzero(self.cuts(mask))
        is_run = mask[boundaries[:-1]]
        return boundaries[:-1][is_run], boundaries[1:][is_run]

    def split(
        self, mask: np.ndarray, is_boundary: np.ndarray | None = None
    ) -> BlockWords:
        """Split the selected bytes into words at ``is_boundary``, defaulting to maximal runs."""
        boundaries = np.flatnonzero(
            self.cuts(mask) if is_boundary is None else is_boundary
        )
        selected = np.flatnonzero(mask[boundaries[:-1]])
        encoded = (
            TextBlock(self.data, boundaries)
            .to_arrow()
            .take(selected)
            .dictionary_encode()
        )
        starts = boundaries[selected]
        return BlockWords(
            vocabulary=TextBlock.of(encoded.dictionary),
            ids=encoded.indices.to_numpy().astype(np.int64),
            starts=starts,
            offsets=np.searchsorted(starts, self.offsets),
        )

    def is_visible(self) -> np.ndarray:
        """Return a mask of bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def plain_words(self) -> BlockWords:
        """Tokenize into runs of Unicode letters, marks and numbers, ignoring punctuation."""
        return self.split(
            self.classify(lambda c: unicodedata.category(c)[0] in "LMN").view(bool)
        )


@dataclass(frozen=True)
class BlockWords:
    """A block's words in order, dictionary-encoded as ``ids`` into ``vocabulary``.

    ``starts`` holds their byte positions, and text ``n`` has words ``offsets[n]:offsets[n + 1]``.
    """

    vocabulary: TextBlock
    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        return self.vocabulary.lower().hashes()[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return expand_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += word_hashes[step : step + count]
    return mix64(hashes)


def to_valid_utf8(column: Column | str) -> Column:
    """Cast a column to string, replacing malformed UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def make_block_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel(block, *other_columns)`` in an Arrow UDF that returns one value per text."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*args) for args in _split_into_blocks(texts, *other_columns)]
        )

    # Mark as nondeterministic so Spark doesn't re-evaluate the UDF for each filter that uses it.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_blocks(
    df: DataFrame, kernel: Callable[..., pa.RecordBatch], result_schema: str
) -> DataFrame:
    """Apply ``kernel(block, *other_columns)`` to each block. The text column must come first."""
    limit_arrow_batch_size(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (kernel(*args) for args in iter_blocks(batches))

    return df.mapInArrow(apply, result_schema)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block of the first column with the matching slices of the other columns."""
    for batch in batches:
        yield from _split_into_blocks(*batch.columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BLOCK_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BLOCK_BYTES)


def _split_into_blocks(texts: pa.Array, *other_columns: pa.Array) -> Iterator[tuple]:
    byte_offsets = TextBlock.of(texts).offsets[:-1]
    start_rows = np.unique(byte_offsets // BLOCK_BYTES, return_index=True)[1].tolist()
    for start, end in zip(start_rows, [*start_rows[1:], len(texts)], strict=False):
        yield TextBlock.of(texts[start:end]), *(
            column[start:end] for column in other_columns
        )
