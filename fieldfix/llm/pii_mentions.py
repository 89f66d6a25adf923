"""Extract PII in known formats and other candidate identifiers, with their context patterns."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from fieldfix.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    expand_ranges,
)
from fieldfix.llm.blocks import TextBlock, hash_ngrams

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "learned"

# Word n-gram sizes for patterns, the phrases directly before or after a mention.
PHRASE_WIDTHS = (1, 2)

MENTION_SCHEMA = (
    "kind string, start int, end int, value long,"
    " patterns array<struct<is_before: boolean, phrase: long>>"
)

# These match the same text as the naive regexes, but avoid backtracking to run in linear time.
# Emails are matched on the domain, then extended leftwards over the local part.
_EMAIL_LOCAL_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# A candidate is a run of letters, digits and separators with a minimum length and digit count.
_SEPARATOR_CHARS = b"._-/+@ "
_MIN_CANDIDATE_LENGTH = 6
_MIN_CANDIDATE_DIGITS = 3


def find_base_matches(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each valid email, IPv4 address, card number and phone number.

    Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
    validation is dropped without trying a shorter one.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
    detectors = (
        ("ip", _IP_PATTERN, _is_valid_ipv4),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_mentions(block: TextBlock) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the text index and :data:`MENTION_SCHEMA` columns of each mention in a block.

    ``start`` and ``end`` are code point offsets. ``value`` is hashed to keep plaintext PII out of
    intermediate tables. Candidates have the kind ``learned`` and never overlap a base match.
    """
    is_digit = block.is_any_of(string.digits.encode())
    mentions = []
    for text_index in np.flatnonzero(block.count(is_digit | (block.data == ord("@")))):
        text_start, text_end = block.offsets[text_index : text_index + 2]
        matches = find_base_matches(block.data[text_start:text_end].tobytes())
        mentions += [
            (kind, text_start + start, text_start + end) for kind, start, end in matches
        ]
    mentions += [
        (LEARNED_KIND, *span) for span in _find_candidates(block, is_digit, mentions)
    ]

    starts, ends = np.array([span for _, *span in mentions], np.int64).reshape(-1, 2).T
    text_indices = block.text_at(starts)
    continuations = np.flatnonzero(block.is_continuation())

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    text_offsets = to_code_point_offsets(block.offsets[text_indices])
    values = TextBlock(
        block.data[expand_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    return text_indices, {
        "kind": pa.array([kind for kind, *_ in mentions], pa.string()),
        "start": (to_code_point_offsets(starts) - text_offsets).astype(np.int32),
        "end": (to_code_point_offsets(ends) - text_offsets).astype(np.int32),
        "value": values.lower().hashes().view(np.int64),
        "patterns": _extract_context_patterns(block, text_indices, starts, ends),
    }


def extract_phrase_hashes(block: TextBlock) -> np.ndarray:
    """Return one hash per occurrence of each n-gram in a block that could be a pattern."""
    words = block.plain_words()
    hashes = words.hashes()
    phrases = [
        hash_ngrams(hashes, width)[words.windows(width)[0]] for width in PHRASE_WIDTHS
    ]
    return np.concatenate(phrases).view(np.int64)


def hash_phrases(phrases: Sequence[str]) -> list[int]:
    """Hash phrases to match the ``phrase`` field of patterns."""
    hashes = []
    for phrase in phrases:
        word_hashes = TextBlock.of([phrase]).plain_words().hashes()
        if len(word_hashes) not in PHRASE_WIDTHS:
            raise ValueError(f"a cue has one or two words, unlike {phrase!r}")
        hashes += hash_ngrams(word_hashes, len(word_hashes)).view(np.int64).tolist()
    return hashes


def hash_values(values: Sequence[str]) -> list[int]:
    """Hash strings to match the ``value`` column of mentions."""
    return TextBlock.of(list(values)).lower().hashes().view(np.int64).tolist()


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b" ().+-")


def _is_valid_ipv4(match: bytes) -> bool:
    return all(
        int(octet.lstrip(b"0")[:4] or b"0") <= 255 for octet in match.split(b".")
    )


def _is_valid_card(match: bytes) -> bool:
    if not 14 <= len(digits := _extract_digits(match)) <= 19:
        return False
    luhn_terms = (
        (digit - ord("0")) << (position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0


def _is_valid_phone(match: bytes) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


def _find_candidates(
    block: TextBlock, is_digit: np.ndarray, base_matches: list
) -> Iterator[tuple[int, int]]:
    candidate_mask = (
        block.is_any_of(string.ascii_letters.encode() + _SEPARATOR_CHARS.strip())
        | is_digit
    )
    candidate_mask[1:-1] |= (
        (block.data[1:-1] == ord(" ")) & is_digit[:-2] & is_digit[2:]
    )
    for _, start, end in base_matches:
        candidate_mask[start:end] = False
    starts, ends = block.runs(candidate_mask)
    digit_run_ids = (
        np.searchsorted(starts, np.flatnonzero(is_digit & candidate_mask), "right") - 1
    )
    for run_id in np.flatnonzero(np.bincount(digit_run_ids) >= _MIN_CANDIDATE_DIGITS):
        value = (
            block.data[starts[run_id] : ends[run_id]].tobytes().lstrip(_SEPARATOR_CHARS)
        )
        start = ends[run_id] - len(value)
        length = len(value.rstrip(_SEPARATOR_CHARS))
        if length >= _MIN_CANDIDATE_LENGTH:
            yield start, start + length


def _extract_context_patterns(
    block: TextBlock, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    words = block.plain_words()
    hashes = words.hashes()
    start_words = np.searchsorted(words.starts, starts)
    end_words = np.searchsorted(words.starts, ends)
    lower_bounds = words.offsets[text_indices]
    upper_bounds = words.offsets[text_indices + 1]
    sides, phrases, in_bounds = [], [], []
    for width in PHRASE_WIDTHS:
        ngram_hashes = np.append(hash_ngrams(hashes, width).view(np.int64), 0)
        for is_before, ngram_starts in (
            (True, start_words - width),
            (False, end_words),
        ):
            sides.append(np.full(len(text_indices), is_before))
            phrases.append(ngram_hashes.take(ngram_starts, mode="clip"))
            in_bounds.append(
                (ngram_starts >= lower_bounds) & (ngram_starts + width <= upper_bounds)
            )
    sides, phrases, in_bounds = map(np.column_stack, (sides, phrases, in_bounds))
    patterns = to_struct_array(is_before=sides[in_bounds], phrase=phrases[in_bounds])
    return to_list_array(lengths_to_offsets(in_bounds.sum(axis=1)), patterns)
