"""Score document quality with two fixed rules and an isolation forest over all rule statistics.

Manual thresholds on symbols, capitals or duplicate lines must be tuned for every corpus. An
isolation forest instead learns from the corpus which combinations of these statistics are
anomalous, and labelled rows are used only to calibrate the anomaly threshold.

Texts are read once and never shuffled; all later steps work on a few counts per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from fieldfix.llm.arrays import to_struct_array, offsets_to_segment_ids, segment_sum
from fieldfix.llm.blocks import TextBlock, BlockWords, to_valid_utf8, make_block_udf
from fieldfix.llm.frames import with_struct_fields
from fieldfix.llm.isolation_forest import IsolationForest
from fieldfix.workspace import checkpoint

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
)
BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3

# Isolation forest features. All are ratios, so document length alone is never an anomaly.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_letterless_words", "n_words"),
)
# Scores are rounded to this many decimals to bound the rows collected to the driver in calibration.
_SCORE_DIGITS = 4


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly threshold above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add the ``anomaly`` score and ``kept`` to the result of :func:`with_rule_statistics`."""
        is_accepted = ~col("base_failed") & (col("anomaly") <= self.threshold)
        return statistics.withColumn(
            "anomaly", _compute_anomaly_score(self.forest)
        ).withColumn("kept", is_accepted)


def with_rule_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` columns and a ``base_failed`` flag for short or repetitive texts.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the non-blank lines and ``n_dup_lines`` the non-blank lines
    that duplicate an earlier one. ``n_repeat_words`` counts the words in any trigram that occurs
    more than once in the text. All counts are zero for a null or empty text, which therefore fails.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    docs_with_stats = with_struct_fields(
        docs, make_block_udf(_compute_statistics, schema)(to_valid_utf8(text_column))
    )
    return docs_with_stats.withColumn("base_failed", expr(BASE_FAILED_SQL))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    samples_per_tree: int = 64,
    rejection_cost: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> QualityModel:
    """Fit an isolation forest on the corpus's rule statistics and calibrate its threshold.

    Each tree is fitted on ``samples_per_tree`` documents, sampled by hash from the whole corpus;
    larger samples would make common kinds of low-quality text look normal. The threshold minimises
    errors on all labelled rows that pass the fixed rules (1 is good, 0 is bad), where rejecting a
    good document counts as ``rejection_cost`` errors. Other labels are ignored, and conflicting
    labels resolve to the minimum. Without a bad example, the forest rejects nothing.
    """
    stats_df = statistics.select(col(id_column).alias("id"), *STATISTICS, "base_failed")
    sample = (
        stats_df.orderBy(xxhash64(lit(seed), "id", *STATISTICS))
        .limit(num_trees * samples_per_tree)
        .select(*_build_ratio_columns())
        .toArrow()
    )
    forest = IsolationForest.grow(
        np.column_stack(sample.columns), num_trees, samples_per_tree, seed
    )
    valid_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(expr("min(label) AS label"))
    )
    label_counts = (
        stats_df.where("NOT base_failed")
        .join(valid_labels, "id")
        .select(_compute_anomaly_score(forest).alias("anomaly"), "label")
        .groupBy("anomaly")
        .agg(expr("count_if(label = 1) AS good"), expr("count_if(label = 0) AS bad"))
        .toArrow()
        .sort_by("anomaly")
    )
    return QualityModel(
        forest,
        _find_best_threshold(*map(np.asarray, label_counts.columns), rejection_cost),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fit a model on ``docs`` and return each row's id, rule statistics, ``anomaly`` and ``kept``.

    Null and empty texts are rejected, and identical texts get the same result. Rows with a null id
    are scored normally but have no label. All other columns are dropped.
    """
    docs_with_stats = with_rule_statistics(
        docs.select(id_column, text_column), text_column
    )
    statistics = checkpoint(docs_with_stats.drop(text_column))
    return fit_quality_model(statistics, labels, id_column=id_column).judge(statistics)


def _build_ratio_columns() -> list[Column]:
    return [
        expr(f"{numerator} / greatest({denominator}, 1) AS {numerator}")
        for numerator, denominator in _RATIOS
    ]


def _compute_anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(*ratios: pa.Array) -> pa.Array:
        return pa.array(forest.scores(np.column_stack(ratios)).round(_SCORE_DIGITS))

    return arrow_udf(score_batch, "double").asNondeterministic()(
        *_build_ratio_columns()
    )


def _find_best_threshold(
    scores: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    rejection_cost: float,
) -> float:
    """Return the lowest-cost threshold, midway between adjacent scores. Ties go to the highest."""
    costs = np.r_[0, np.cumsum(bad_counts - rejection_cost * good_counts)]
    split_index = len(scores) - np.argmin(costs[::-1])
    if split_index == len(scores):
        return 1.0
    lower_score = (
        scores[split_index - 1] if split_index else scores[0] - 10**-_SCORE_DIGITS
    )
    return float(lower_score + scores[split_index]) / 2


def _compute_statistics(block: TextBlock) -> pa.Array:
    is_visible = block.is_visible()
    is_first_byte = ~block.is_continuation()
    words = block.split(is_visible)
    lines = block.split(block.data != ord("\n"))
    letter_cases = block.classify(_classify_letter_case)
    is_letterless = (
        words.vocabulary.count(words.vocabulary.classify(_classify_letter_case) > 0)
        == 0
    )
    has_word = (lines.vocabulary.count(lines.vocabulary.is_visible()) > 0)[lines.ids]
    is_duplicate_line = pd.Index(
        offsets_to_segment_ids(lines.offsets) << 32 | lines.ids
    ).duplicated()
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=block.lengths - block.count(~(is_visible & is_first_byte)),
        n_symbols=block.count(block.is_any_of(_SYMBOLS)),
        n_dup_lines=segment_sum(has_word & is_duplicate_line, lines.offsets),
        n_repeat_words=segment_sum(_is_repeated(words), words.offsets),
        n_lines=segment_sum(has_word, lines.offsets),
        n_letters=block.lengths - block.count((letter_cases == 0) | ~is_first_byte),
        n_capitals=block.count((letter_cases == 2) & is_first_byte),
        n_letterless_words=segment_sum(is_letterless[words.ids], words.offsets),
    )


def _classify_letter_case(character: str) -> int:
    """Return 2 for an uppercase letter, 1 for any other letter and 0 for a non-letter."""
    return character.isalpha() * (1 + character.isupper())


def _is_repeated(words: BlockWords) -> np.ndarray:
    """Flag words in any n-gram that repeats within its text. N-gram ids are collision-free."""
    ngram_starts, offsets = words.windows(_REPEAT_NGRAM_SIZE)
    ngram_ids = offsets_to_segment_ids(offsets) << 32 | words.ids[ngram_starts]
    for step in range(1, _REPEAT_NGRAM_SIZE):
        has_duplicate_prefix = pd.Index(ngram_ids).duplicated(keep=False)
        ngram_starts = ngram_starts[has_duplicate_prefix]
        ngram_ids = (
            pd.factorize(ngram_ids[has_duplicate_prefix])[0] << 32
            | words.ids[ngram_starts + step]
        )
    ngram_starts = ngram_starts[pd.Index(ngram_ids).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[ngram_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return is_repeated
