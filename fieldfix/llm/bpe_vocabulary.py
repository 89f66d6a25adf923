"""Array-backed byte-level BPE vocabulary with a merge table and a token trie."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from fieldfix.llm.blocks import TextBlock

# Tokenizer files map these bytes to their own code points, and the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BpeVocabulary:
    """Token ids keyed by bytes, merges in rank order, and special tokens that are never split.

    Every byte must be a token, and each merge must combine two earlier tokens into a new one.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[bytes, int] | None = None,
    ):
        self.special_ids = dict(special_ids or {})
        bytes_by_id = {
            token: token_bytes
            for token_bytes, token in {**ids, **self.special_ids}.items()
        }
        self.size = max(bytes_by_id) + 1
        self.spellings = TextBlock.of(
            [bytes_by_id.get(token, b"") for token in range(self.size)]
        )
        self.byte_ids = [ids[bytes([byte])] for byte in range(256)]

        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        left, right, merged_ids = np.array(merge_rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids))
        self._pairs = pd.Index(left * self.size + right)
        self.rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist(), strict=True))
        self.made_by_rank = merged_ids.tolist()
        self._rank, self._left, self._right = np.full((3, self.size), -1)
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left,
            right,
        )
        if (self._rank[merged_ids] != ranks).any() or (
            self._rank[[left, right]] >= ranks
        ).any():
            raise ValueError("each merge must make a new token of two earlier ones")

        # A token is unreachable unless encoding its own bytes yields that token.
        reachable = {*self.byte_ids, *self.special_ids.values()}
        for rank in np.flatnonzero(self.are_compatible(left, right, ranks)):
            if reachable.issuperset(merge_rules[rank][:2]):
                reachable.add(merge_rules[rank][2])
        self._edges, self._token_at = _build_trie(
            {bytes_by_id[token]: token for token in reachable}
        )

    @classmethod
    def load(cls, path: str | Path) -> BpeVocabulary:
        """Load a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        unicode_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        model = tokenizer["model"]
        special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in special_ids
            },
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            {content.encode(): token_id for content, token_id in special_ids.items()},
        )

    def longest_tokens(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the longest token matching a prefix of ``data[i:ends[i]]`` for each ``i``."""
        longest = np.empty(len(data), np.int32)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + depth]) + 1
            tokens = self._token_at[nodes]
            matched = np.flatnonzero(tokens >= 0)
            longest[starts[matched]] = tokens[matched]
            depth += 1
            active = np.flatnonzero((nodes > 0) & (starts + depth < ends[starts]))
            starts, nodes = starts[active], nodes[active]
        return longest

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each token pair's merge rank, or the maximum rank plus one if it has no merge."""
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def are_compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that no merge (of rank below ``rank_limit``) would cross each pair's boundary.

        Undoes the merges that built both tokens in reverse order. If the subtokens at the boundary
        have a merge that precedes the one just undone, BPE would have applied it instead.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = (
            np.full(len(left), len(self._pairs)) if rank_limit is None else rank_limit
        )
        while len(pairs):
            has_conflict = self.ranks_of(left, right) < rank_limit
            is_compatible[pairs[has_conflict]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Ties break leftmost first, so a boundary merge precedes an equal-rank one on the right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~has_conflict & (undo_left | (right_rank >= 0)))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or tokenizer["normalizer"])
        and not any(map(model.get, _UNSUPPORTED_OPTIONS))
        and not any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in match_options
        )
    )


def _build_trie(ids: Mapping[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return edge keys (``node << 8 | byte``) and each node's token. Edge n leads to node n + 1."""
    children: dict[int, int] = {}
    terminal_nodes = []
    for token_bytes in ids:
        node = 0
        for byte in token_bytes:
            node = children.setdefault(node << 8 | byte, len(children) + 1)
        terminal_nodes.append(node)
    token_by_node = np.full(len(children) + 1, -1, np.int32)
    token_by_node[terminal_nodes] = list(ids.values())
    return pd.Index(list(children)), token_by_node
