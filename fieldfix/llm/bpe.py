"""Encode and decode text with byte-level BPE, using speculative tokenization.

Pairwise merging is slow and often gives the same result as greedy longest match. A token sequence
is the BPE encoding if and only if every adjacent pair is *compatible*: re-encoding the pair on its
own yields the same two tokens. The encoder therefore tokenizes a block's distinct words greedily,
validates all adjacent pairs in one batch, and falls back to exact merging only for words with an
incompatible pair.

Texts are read once and never shuffled.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from fieldfix.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    expand_ranges,
)
from fieldfix.llm.blocks import (
    TextBlock,
    to_valid_utf8,
    make_block_udf,
    limit_arrow_batch_size,
)
from fieldfix.llm.bpe_vocabulary import BpeVocabulary
from fieldfix.llm.bpe_words import split_words
from fieldfix.llm.frames import with_struct_fields

_LONG_WORD_THRESHOLD = 64


def encode(text: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Encode text as token ids, recognizing special tokens. Null text yields an empty array."""
    return make_block_udf(partial(encode_block, vocabulary=vocabulary), "array<int>")(
        to_valid_utf8(text)
    )


def decode(ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    limit_arrow_batch_size(SparkSession.active())
    token_bytes = vocabulary.spellings

    def decode_batch(token_lists: pa.Array) -> pa.Array:
        return _decode_token_lists(token_lists, token_bytes)

    return arrow_udf(decode_batch, "string")(ids)


def with_token_ids(
    docs: DataFrame, vocabulary: BpeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``token_ids`` and token count, ``n_tokens``.

    No tokens are inserted, and there is no padding or truncation at any text or word length. Null
    and empty texts have no tokens. Existing columns with either name are overwritten.
    """
    encoded_df = docs.withColumn("token_ids", encode(text_column, vocabulary))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def with_round_trip(
    docs: DataFrame, vocabulary: BpeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add the :func:`with_token_ids` columns plus ``decoded``, the text decoded from the ids.

    Encoding and decoding in a single UDF uses one Python worker per task instead of two.
    """

    def encode_and_decode(block: TextBlock) -> pa.Array:
        ids = encode_block(block, vocabulary)
        counts = pc.list_value_length(ids).cast(pa.int64())
        decoded = _decode_token_lists(ids, vocabulary.spellings)
        return to_struct_array(token_ids=ids, n_tokens=counts, decoded=decoded)

    round_trip_udf = make_block_udf(
        encode_and_decode, "token_ids array<int>, n_tokens long, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(to_valid_utf8(text_column)))


def encode_block(block: TextBlock, vocabulary: BpeVocabulary) -> pa.Array:
    """Return the token ids for each text in a block."""
    words = split_words(block, vocabulary.special_ids)
    distinct_words = words.vocabulary
    tokens, offsets = speculate(distinct_words, vocabulary)
    starts = offsets[:-1].copy()
    counts = np.diff(offsets)

    failed = find_mistokenized_words(tokens, offsets, vocabulary)
    is_long = distinct_words.lengths[failed] > _LONG_WORD_THRESHOLD
    for word_ids, merge in (
        (failed[~is_long], merge_together),
        (failed[is_long], merge_one_by_one),
    ):
        merged, offsets = merge(
            TextBlock.of(distinct_words.to_arrow().take(word_ids)), vocabulary
        )
        starts[word_ids], counts[word_ids] = len(tokens) + offsets[:-1], np.diff(
            offsets
        )
        tokens = np.concatenate([tokens, merged], dtype=np.int32)

    counts = counts[words.ids]
    return to_list_array(
        lengths_to_offsets(counts)[words.offsets],
        tokens[expand_ranges(starts[words.ids], counts)],
    )


def speculate(
    words: TextBlock, vocabulary: BpeVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize left to right by greedy longest match, returning tokens and per-word offsets."""
    ends = np.repeat(words.offsets[1:], words.lengths)
    longest = vocabulary.longest_tokens(words.data, ends)
    lengths = vocabulary.spellings.lengths
    is_start = np.zeros(len(words.data), bool)
    cursors = words.offsets[:-1]
    while len(cursors):
        is_start[cursors] = True
        next_cursors = cursors + lengths[longest[cursors]]
        cursors = next_cursors[next_cursors < ends[cursors]]
    starts = np.flatnonzero(is_start)
    return longest[starts], np.searchsorted(starts, words.offsets)


def find_mistokenized_words(
    tokens: np.ndarray, offsets: np.ndarray, vocabulary: BpeVocabulary
) -> np.ndarray:
    """Return the indices of words that contain an incompatible pair of adjacent tokens."""
    pair_starts = expand_ranges(offsets[:-1], np.diff(offsets) - 1)
    conflicts = pair_starts[
        ~vocabulary.are_compatible(tokens[pair_starts], tokens[pair_starts + 1])
    ]
    return np.unique(np.searchsorted(offsets, conflicts, "right") - 1)


def merge_together(
    words: TextBlock, vocabulary: BpeVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized BPE from bytes, merging each word's leftmost lowest-rank pair per step."""
    tokens = np.take(vocabulary.byte_ids, words.data)
    byte_positions = np.arange(len(words.data))
    result = tokens.copy()
    sizes = words.lengths
    merged_ids = np.array(vocabulary.made_by_rank)
    # Merge rank of each token paired with its successor.
    ranks = vocabulary.ranks_of(tokens, np.roll(tokens, -1))
    ranks[words.offsets[1:] - 1] = len(merged_ids)
    while len(sizes):
        offsets = lengths_to_offsets(sizes)
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1])
        can_merge = best >> 32 < len(merged_ids)
        pos = best[can_merge] & 0xFFFFFFFF
        word_starts = offsets[:-1][can_merge]
        word_ends = offsets[1:][can_merge]
        tokens[pos] = result[byte_positions[pos]] = merged_ids[ranks[pos]]
        result[byte_positions[pos + 1]], ranks[pos] = -1, len(merged_ids)
        for left, gap in (
            (pos[pos > word_starts] - 1, 1),
            (pos[pos + 2 < word_ends], 2),
        ):
            ranks[left] = vocabulary.ranks_of(tokens[left], tokens[left + gap])
        is_active = np.repeat(can_merge, sizes)
        is_active[pos + 1] = False
        active = np.flatnonzero(is_active)
        tokens = tokens[active]
        byte_positions = byte_positions[active]
        ranks = ranks[active]
        sizes = sizes[can_merge] - 1
    starts = np.flatnonzero(result >= 0)
    return result[starts], np.searchsorted(starts, words.offsets)


def merge_one_by_one(
    words: TextBlock, vocabulary: BpeVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Run BPE on each word with a priority queue to avoid quadratic time on long words."""
    merged = [_merge_word(word, vocabulary) for word in words.to_arrow().to_pylist()]
    return np.fromiter(chain.from_iterable(merged), np.int64), lengths_to_offsets(
        [*map(len, merged)]
    )


def _merge_word(word: bytes, vocabulary: BpeVocabulary) -> list[int]:
    ranks = vocabulary.rank_of_pair
    merged_ids = vocabulary.made_by_rank
    vocab_size = vocabulary.size
    tokens = [vocabulary.byte_ids[byte] for byte in word]
    end = len(tokens)
    next_pos = [*range(1, end + 1)]
    prev_pos = [*range(-1, end)]
    pair_ranks = (
        ranks.get(left * vocab_size + right) for left, right in pairwise(tokens)
    )
    queue = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(queue)
    while queue:
        rank, pos = heapq.heappop(queue)
        successor = next_pos[pos]
        if (
            tokens[pos] < 0
            or successor == end
            or ranks.get(tokens[pos] * vocab_size + tokens[successor]) != rank
        ):
            continue
        tokens[pos], tokens[successor] = merged_ids[rank], -1
        next_pos[pos], prev_pos[next_pos[successor]] = next_pos[successor], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if left >= 0 and right < end:
                if (
                    rank := ranks.get(tokens[left] * vocab_size + tokens[right])
                ) is not None:
                    heapq.heappush(queue, (rank, left))
    return [token for token in tokens if token >= 0]


def _decode_token_lists(token_lists: pa.Array, token_bytes: TextBlock) -> pa.Array:
    ids = pc.fill_null(token_lists.flatten(), -1).to_numpy()
    is_known = (ids >= 0) & (ids < len(token_bytes))
    pieces = TextBlock.of(token_bytes.to_arrow().take(pa.array(ids, mask=~is_known)))
    counts = pc.fill_null(pc.list_value_length(token_lists), 0).to_numpy()
    texts = (
        TextBlock(pieces.data, pieces.offsets[lengths_to_offsets(counts)])
        .to_arrow()
        .to_pylist()
    )
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
