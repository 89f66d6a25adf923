r"""Pre-tokenize texts into words for byte-level BPE. Merges never cross word boundaries.

Words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

between special tokens. Matching is vectorized over a block using per-byte character classes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fieldfix.llm.arrays import expand_ranges
from fieldfix.llm.blocks import TextBlock, BlockWords

_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_SPACE_CLASS = 0
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(block: TextBlock, special_tokens: Collection[bytes]) -> BlockWords:
    """Split a block into words without dropping any bytes. Each special token is a single word."""
    classes = block.classify(_get_char_classifier())
    starts, ends = _find_special_token_spans(block, special_tokens)
    is_hard_boundary = np.zeros(len(block.data) + 1, bool)
    is_hard_boundary[np.r_[block.offsets, starts, ends]] = True
    is_boundary = block.cuts(classes) | is_hard_boundary
    _split_trailing_whitespace(
        block, classes == _SPACE_CLASS, is_hard_boundary, is_boundary
    )
    _split_contractions(block, is_hard_boundary, is_boundary)
    is_boundary[expand_ranges(starts + 1, ends - starts - 1)] = False
    return block.split(np.ones(len(block.data), bool), is_boundary)


def _get_char_classifier() -> Callable[[str], int]:
    """Build a classifier using ``tokenizers``, whose Unicode version may differ from Python's."""
    splitters = [
        Split(Regex(pattern), "removed").pre_tokenize_str
        for pattern in _CHAR_CLASS_PATTERNS
    ]
    return lambda c: next(
        (i for i, splitter in enumerate(splitters) if not splitter(c)),
        len(_CHAR_CLASS_PATTERNS),
    )


def _find_special_token_spans(
    block: TextBlock, tokens: Collection[bytes]
) -> np.ndarray:
    data, spans = block.data.tobytes(), []
    if any(token in data for token in tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for start, end in zip(block.offsets, block.offsets[1:], strict=False):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _split_trailing_whitespace(
    block: TextBlock,
    is_space: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; if a space, attach it to the word."""
    last_whitespace = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace[block.data[last_whitespace] == ord(" ")] + 1] = False
    is_continuation = block.is_continuation()
    while (is_mid_char := is_continuation[last_whitespace]).any():
        last_whitespace -= is_mid_char
    is_boundary[last_whitespace] = True


def _split_contractions(
    block: TextBlock, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((block.data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + step]]
            matches = matches[block.data[matches + step] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
