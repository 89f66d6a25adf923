"""Detect PII by bootstrapping context patterns from known identifiers.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. Patterns are the words
adjacent to a seed or to any other candidate identifier. Spark scores the bipartite pattern-value
graph iteratively: a pattern's reliability is the mean confidence of its values, and a value's
confidence is the reliability of its best pattern. Trusted patterns thus discover identifiers in
formats that no regex covers, and those identifiers support further patterns.

A common word such as "the" precedes many identifiers by chance, so each pattern's phrase is counted
across the whole corpus and only patterns that are specific to identifiers are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, expr, lit, size, when

from fieldfix.llm import pii_mentions
from fieldfix.llm.blocks import TextBlock, to_valid_utf8, make_block_udf, map_blocks
from fieldfix.llm.frames import document_key, join_by_key, make_unique_column_name
from fieldfix.llm.pii_mentions import BASE_KINDS, LEARNED_KIND, MENTION_SCHEMA
from fieldfix.operators.joins import SizedDataFrame, checkpoint_with_size
from fieldfix.workspace import checkpoint

_PATTERN_KEY = ["is_before", "phrase"]
_PII_KINDS = ",".join((*BASE_KINDS, LEARNED_KIND))

# Size, in 64-bit words, of the bitmap filter sent to tasks. Fixed regardless of the phrase count.
_BITMAP_WORDS = 2**18


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping seeds and the thresholds a pattern must meet to be trusted.

    ``seed_values``
        Known identifiers to use as seeds in addition to the base matches.
    ``seed_cues``
        One- or two-word phrases. A candidate directly after a cue is also a seed.
    ``least_support``
        Minimum number of distinct known identifiers adjacent to a pattern.
    ``least_confidence``
        Minimum mean confidence of a pattern's values.
    ``least_specificity``
        Minimum fraction of a phrase's occurrences that are adjacent to a mention.
    ``passes``
        Maximum number of scoring iterations.
    """

    seed_values: Sequence[str] = ()
    seed_cues: Sequence[str] = (
        "api key",
        "iban",
        "passport",
        "password",
        "secret",
        "ssn",
        "token",
    )
    least_support: int = 3
    least_confidence: float = 0.6
    least_specificity: float = 0.1
    passes: int = 4


def with_pii_spans(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    result_column: str = "spans",
) -> DataFrame:
    """Add an array column of the PII spans (``kind``, ``start``, ``end``) in each text.

    Offsets are in code points, and the end is exclusive. The kind is ``email``, ``ip``, ``card``,
    ``phone`` or ``learned``. Spans are sorted by start, then by kind in that order, and may
    overlap. A value learned in one place is tagged wherever it occurs.

    Null and empty texts have no spans. Null and duplicate ids don't affect the result. Pattern
    support counts distinct values, so duplicate documents add no support.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(to_valid_utf8(text_column).alias("text"), *key)
    schema = f"doc long, variant long, {MENTION_SCHEMA}"
    mentions = checkpoint(map_blocks(texts, _build_mentions_batch, schema))
    identifiers = _find_identifiers(mentions, texts.select("text"), config)
    rank_expr = f"find_in_set(kind, '{_PII_KINDS}') AS rank"
    spans_column = make_unique_column_name(docs, "spans")
    spans = (
        identifiers.added_to(mentions.drop("patterns"), ["value"])
        .filter(f"kind <> '{LEARNED_KIND}' OR is_known")
        .groupBy("doc", "variant")
        .agg(
            expr(
                f"sort_array(collect_set(struct(start, {rank_expr}, kind, end))) AS ranked"
            )
        )
        .selectExpr(
            "doc",
            "variant",
            f"transform(ranked, s -> (s.kind, s.start, s.end)) AS {spans_column}",
        )
    )
    return (
        join_by_key(docs, key, checkpoint_with_size(spans).join_side, "left")
        .withColumn(result_column, coalesce(spans_column, array()))
        .drop(spans_column)
    )


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span found by :func:`with_pii_spans` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans (including
    nulls) and all other columns are unchanged.
    """
    spans_column = make_unique_column_name(docs, "found")
    redacted_column = make_unique_column_name(docs, "redacted")
    has_spans = size(spans_column) > 0
    # Only texts that have spans are sent to the Python UDF.
    redacted_text = make_block_udf(_redact_block, "string")(
        when(has_spans, to_valid_utf8(text_column)), spans_column
    )
    return (
        with_pii_spans(docs, config, id_column, text_column, spans_column)
        .withColumn(redacted_column, redacted_text)
        .withColumn(
            text_column,
            when(has_spans, col(redacted_column)).otherwise(col(text_column)),
        )
        .drop(spans_column, redacted_column)
    )


def _find_identifiers(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> SizedDataFrame:
    """Return the ``value`` of each candidate that is a seed or matches a trusted pattern."""
    mentions = mentions.withColumn("is_seed", _is_seed(config))
    values = mentions.filter(f"is_seed AND kind = '{LEARNED_KIND}'").select("value")
    edges = _build_pattern_value_edges(mentions, texts, config)
    if edges.count:
        scored = _score_values(edges.rows, config)
        values = values.union(scored.filter("confidence > 0").select("value"))
    return checkpoint_with_size(values.distinct().withColumn("is_known", lit(True)))


def _is_seed(config: BootstrapConfig) -> Column:
    cue_hashes = pii_mentions.hash_phrases(config.seed_cues)
    return (
        (col("kind") != LEARNED_KIND)
        | col("value").isin(pii_mentions.hash_values(config.seed_values))
        | exists(
            "patterns",
            lambda pattern: pattern["is_before"] & pattern["phrase"].isin(cue_hashes),
        )
    )


def _build_pattern_value_edges(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> SizedDataFrame:
    """Build pattern-value edges for patterns that meet the support and specificity thresholds."""
    edges = checkpoint(
        mentions.selectExpr("inline(patterns)", "value", "is_seed")
        .groupBy(*_PATTERN_KEY, "value")
        .agg(expr("any(is_seed) AS is_seed"), expr("count(*) AS mentions"))
    )
    supported_patterns = checkpoint_with_size(
        edges.groupBy(*_PATTERN_KEY)
        .agg(expr("count(*) AS support"), expr("sum(mentions) AS mentions"))
        .filter(f"support >= {config.least_support}")
    )
    specific_patterns = checkpoint_with_size(
        supported_patterns.rows.join(
            _count_corpus_phrases(texts, supported_patterns.rows), "phrase"
        )
        .filter(f"mentions >= {config.least_specificity} * occurrences")
        .select(*_PATTERN_KEY, "occurrences")
    )
    return checkpoint_with_size(
        specific_patterns.added_to(edges, _PATTERN_KEY).filter(
            "occurrences IS NOT NULL"
        )
    )


def _count_corpus_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the exact ``occurrences`` of each target ``phrase``, and of bitmap false positives."""
    bitmap_words = (
        target_phrases.groupBy(
            expr(f"shiftright(phrase, 6) & {_BITMAP_WORDS - 1} AS word")
        )
        .agg(expr("bit_or(shiftleft(1L, int(phrase & 63))) AS bits"))
        .toArrow()
    )
    count_phrases = partial(
        _count_block_phrases,
        words=bitmap_words["word"].to_numpy(),
        bits=bitmap_words["bits"].to_numpy(),
    )
    return (
        map_blocks(texts, count_phrases, "phrase long, occurrences long")
        .groupBy("phrase")
        .agg(expr("sum(occurrences) AS occurrences"))
    )


def _score_values(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Compute each value's ``confidence``, iterating until convergence or ``config.passes``."""

    def aggregate_confidence(scored_edges: DataFrame) -> SizedDataFrame:
        confidence = expr(
            "max(if(is_seed, 1D, coalesce(reliability, 0D))) AS confidence"
        )
        return checkpoint_with_size(scored_edges.groupBy("value").agg(confidence))

    values = aggregate_confidence(edges.selectExpr("*", "0D AS reliability"))
    prev_trusted_count = 0
    for _ in range(config.passes):
        # Smooth the mean with one extra zero-confidence value to penalise patterns with few values.
        trusted_patterns = checkpoint_with_size(
            values.added_to(edges, ["value"])
            .groupBy(*_PATTERN_KEY)
            .agg(
                expr("round(sum(confidence) / (count(*) + 1), 9) AS reliability"),
                expr("count_if(confidence > 0) AS support"),
            )
            .filter(f"support >= {config.least_support}")
            .filter(f"reliability >= {config.least_confidence}")
        )
        if trusted_patterns.count == prev_trusted_count:
            break
        values = aggregate_confidence(trusted_patterns.added_to(edges, _PATTERN_KEY))
        prev_trusted_count = trusted_patterns.count
    return values.rows


def _build_mentions_batch(
    block: TextBlock, docs: pa.Array, variants: pa.Array
) -> pa.RecordBatch:
    text_indices, columns = pii_mentions.find_mentions(block)
    return pa.record_batch(
        {
            "doc": docs.take(text_indices),
            "variant": variants.take(text_indices),
            **columns,
        }
    )


def _count_block_phrases(
    block: TextBlock, words: np.ndarray, bits: np.ndarray
) -> pa.RecordBatch:
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[words] = bits
    phrases = pii_mentions.extract_phrase_hashes(block)
    in_bitmap = bitmap[phrases >> 6 & _BITMAP_WORDS - 1] >> (phrases & 63) & 1
    phrases, counts = np.unique(phrases[in_bitmap == 1], return_counts=True)
    return pa.record_batch({"phrase": phrases, "occurrences": counts})


def _redact_block(block: TextBlock, spans: pa.Array) -> pa.Array:
    def redact(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    return pa.array(
        map(redact, block.to_strings().to_pylist(), spans.to_pylist()), pa.string()
    )
