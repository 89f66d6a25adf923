"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments. A lookup therefore takes
one step per label and segment of the URL, regardless of the number of rules. Pages are never
shuffled, so skew towards a single host adds no cost.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract,
    translate,
)

from fieldfix.llm.blocks import to_valid_utf8
from fieldfix.llm.frames import make_unique_column_name, with_index_matches

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_CASES = (string.ascii_uppercase, string.ascii_lowercase)
_TO_LOWER = str.maketrans(*_ASCII_CASES)

# Field order sets match precedence: longest rule, then longest host, then block over allow.
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<length: int, host_length: int, verdict: string, rule: string>>"
)

# A slash is a safe sentinel because no label or segment contains one. Under a host node it maps to
# the path subtrie. Under a path node it maps to the rules ending there, keyed by the length and then
# the text of their final, partial segment.
_TRIE_DESCENT_KEY = "/"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"{self.host!r} and {self.path!r} aren't a host and a path"
            )

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Parse a rule from a line such as ``block example.com/de/``."""
        verdict, target = line.split()
        host, slash, path = target.partition("/")
        return cls(verdict, host, slash + path)


def with_url_verdicts(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_column: str = "url",
    trie_characters: int = 4_000_000,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``. Ties between rules of equal
    length are broken by the longer host, then by block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Existing
    columns with any of the four output names are overwritten. Each trie holds up to
    ``trie_characters`` characters of rules; larger rule sets are split across several tries, each
    requiring another scan of the URLs.
    """
    url = to_valid_utf8(url_column)
    matches_column = make_unique_column_name(pages, "matches")
    host = translate(regexp_extract(url, _URL_PATTERN, 1), *_ASCII_CASES)
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _URL_PATTERN, 2)}
    )
    parsed = parsed.withColumns(
        {part: coalesce(part, lit("")) for part in ("host", "path")}
    )
    match_udfs = [
        _make_rule_match_udf(pages.sparkSession, trie)
        for trie in _build_tries(rules, trie_characters)
    ]
    best_match = array_max(matches_column)
    return (
        with_index_matches(parsed, matches_column, concat("host", "path"), match_udfs)
        .withColumns(
            {
                "rule": best_match["rule"],
                "verdict": coalesce(best_match["verdict"], lit(default)),
            }
        )
        .drop(matches_column)
    )


def _build_tries(rules: Iterable[UrlRule], max_chars: int) -> Iterator[dict]:
    trie, char_count = {}, 0
    for rule in rules:
        host = rule.host.translate(_TO_LOWER)
        rule_text = host + rule.path
        if char_count and char_count + len(rule_text) > max_chars:
            yield trie
            trie, char_count = {}, 0
        char_count += len(rule_text)
        *segments, last_segment = rule.path.split("/")
        node = trie
        for key in (
            *reversed(host.split(".")),
            _TRIE_DESCENT_KEY,
            *segments,
            _TRIE_DESCENT_KEY,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        match = (len(rule_text), len(host), rule.verdict, rule_text)
        node[last_segment] = max(match, node.get(last_segment, match))
    yield trie


def _find_matching_rules(trie: dict, target: str) -> Iterator[tuple]:
    """Yield the rules that match ``target``, a host concatenated with its path."""
    host, slash, path = target.partition("/")
    segments = (slash + path).split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_TRIE_DESCENT_KEY)
        for segment in segments:
            if node is None:
                break
            for prefix_length, rules_by_prefix in node.get(
                _TRIE_DESCENT_KEY, {}
            ).items():
                if match := rules_by_prefix.get(segment[:prefix_length]):
                    yield match
            node = node.get(segment)


def _make_rule_match_udf(spark: SparkSession, trie: dict) -> Callable[[Column], Column]:
    broadcast_trie = spark.sparkContext.broadcast(trie)

    def match_rules(targets: pa.Array) -> pa.Array:
        matches = [
            list(_find_matching_rules(broadcast_trie.value, target))
            for target in targets.to_pylist()
        ]
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    return arrow_udf(match_rules, _MATCHES_SCHEMA).asNondeterministic()
