"""Count greedy longest-match WordPiece tokens in linear time, without materialising them.

Naive longest-match-first tokenisation backtracks and rescans the word after every token. Here the
vocabulary is a trie with failure links: for when the next character doesn't match, each node stores
how many tokens are complete and the node at which matching resumes. Each character is therefore
read once, and the token count is the sum of those numbers.

Texts are read once and never shuffled, and each distinct word in a block is processed once.
"""

from __future__ import annotations

import json
import string
import unicodedata
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fieldfix.llm.arrays import to_struct_array, segment_sum
from fieldfix.llm.blocks import TextBlock, BlockWords, to_valid_utf8, make_block_udf
from fieldfix.llm.frames import with_struct_fields

_CONTINUATION_MARK = "##"
_WORD_START_MARK = "▁"

_SPACE, _PUNCTUATION, _LETTER = range(3)
# The trie has one root for word-initial pieces and one for continuation pieces.
_START, _CONTINUE, _NOWHERE = 0, 1, -1


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: tuple[str, ...]
    continuing: tuple[str, ...]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> WordPieces:
        """Build a vocabulary from pieces, where a ``##`` prefix marks a continuation piece."""
        continuing, starting = _split_pieces_by_marker(pieces, _CONTINUATION_MARK)
        return cls(starting, continuing)

    @classmethod
    def load(cls, path: str | Path) -> WordPieces:
        """Load a SentencePiece ``.model``, a WordPiece ``.json`` or a one-piece-per-line file."""
        path = Path(path)
        if path.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_file=str(path))
            pieces = (
                model.id_to_piece(piece_id)
                for piece_id in range(len(model))
                if not (
                    model.is_control(piece_id)
                    or model.is_unknown(piece_id)
                    or model.is_byte(piece_id)
                )
            )
            starting, continuing = _split_pieces_by_marker(pieces, _WORD_START_MARK)
            # A SentencePiece model can start a word with any character in its vocabulary.
            characters = [piece for piece in continuing if len(piece) == 1]
            return cls(tuple(dict.fromkeys([*starting, *characters])), continuing)
        content = path.read_text(encoding="utf-8")
        if path.suffix != ".json":
            return cls.of(content.split("\n"))
        if (model := json.loads(content)["model"])["type"] != "WordPiece":
            raise ValueError(f"{path} holds no word-piece vocabulary")
        return cls.of(model["vocab"])


def with_token_counts(
    docs: DataFrame, pieces: WordPieces, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns for each text.

    Words are split on whitespace, and each punctuation mark is a separate word. A word that can't
    be tokenised counts as one unknown token; there is no maximum word length. Null and empty texts
    have zero counts, and existing columns with these names are replaced.
    """
    count_tokens_udf = make_block_udf(
        _WordPieceAutomaton(pieces).count_block,
        "n_words long, n_tokens long, n_unknown long",
    )
    return with_struct_fields(docs, count_tokens_udf(to_valid_utf8(text_column)))


class _WordPieceAutomaton:
    """A trie with per-node ``children``, ``failure`` links and emitted token counts (``pops``)."""

    def __init__(self, pieces: WordPieces):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in pieces.starting}
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in pieces.continuing
        }
        self.failure = [_NOWHERE] * len(self.children)
        self.pops = [0] * len(self.children)

        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._inherit(parent, character)
                )
                self.failure[node], self.pops[node] = link

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _inherit(self, parent: int, character: str) -> tuple[int, int]:
        """Follow failure links from ``parent`` to match ``character``; return (node, pop count)."""
        node = self.failure[parent]
        pop_count = self.pops[parent]
        while node != _NOWHERE and character not in self.children[node]:
            node, pop_count = self.failure[node], pop_count + self.pops[node]
        return (
            (_NOWHERE, 0)
            if node == _NOWHERE
            else (self.children[node][character], pop_count)
        )

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or zero if it can't be tokenised."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, num_tokens = _START, 0
        for character in word:
            while character not in children[node]:
                node, num_tokens = failure[node], num_tokens + pops[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][character]
        while node != _CONTINUE:
            node, num_tokens = failure[node], num_tokens + pops[node]
            if node == _NOWHERE:
                return 0
        return num_tokens

    def count_block(self, block: TextBlock) -> pa.Array:
        words = _split_words(block)
        distinct_words = words.vocabulary.to_strings().to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(self.count, distinct_words), np.int64, len(distinct_words)
        )[words.ids]
        return to_struct_array(
            n_words=np.diff(words.offsets),
            n_tokens=segment_sum(np.maximum(token_counts, 1), words.offsets),
            n_unknown=segment_sum(token_counts == 0, words.offsets),
        )


def _split_words(block: TextBlock) -> BlockWords:
    char_classes = block.classify(_classify_char)
    boundaries = block.cuts(char_classes)
    boundaries[:-1] |= (char_classes == _PUNCTUATION) & ~block.is_continuation()
    return block.split(char_classes != _SPACE, boundaries)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "Z" or character in "\t\n\v\f\r\x85":
        return _SPACE
    return (
        _PUNCTUATION if category == "P" or character in string.punctuation else _LETTER
    )


def _split_pieces_by_marker(
    pieces: Iterable[str], marker: str
) -> tuple[tuple[str, ...], ...]:
    pieces = [piece for piece in pieces if piece not in ("", marker)]
    marked = tuple(
        piece.removeprefix(marker) for piece in pieces if piece.startswith(marker)
    )
    return marked, tuple(piece for piece in pieces if not piece.startswith(marker))
