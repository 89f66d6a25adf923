"""Toxicity scoring with a classifier trained to be insensitive to identity terms.

The model is a sparse logistic regression over word and stem features. Weights are non-negative and
a text's score is the maximum over its passages, so benign words can neither offset toxic content
nor accumulate into a toxic score.

Abuse often targets groups, so a naive fit learns to flag the identity terms themselves. To counter
this, each labelled sentence containing an identity term is paired with counterfactuals in which the
term is removed or replaced by another from the same category, and the loss penalises any score
difference within a pair.

Sampling, feature selection and pair generation run in Spark; the small model is fitted in numpy.
Scoring is a single pass over whole texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    expr,
    format_string,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    split,
    xxhash64,
)

from fieldfix.llm.arrays import (
    SpanHasher,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from fieldfix.llm.blocks import (
    TextBlock,
    BlockWords,
    to_valid_utf8,
    make_block_udf,
    map_blocks,
)
from fieldfix.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from fieldfix.operators.joins import checkpoint_with_size
from fieldfix.workspace import checkpoint_with_totals

# Lowercase identity terms, one category per line. Terms within a category are interchangeable.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "african american arab asian black chinese european indian latino mexican white",
        "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
        "bisexual gay heterosexual homosexual lesbian queer straight transgender",
        "boy girl man woman",
        "boys girls men women",
        "autistic blind deaf disabled elderly",
    )
)

DEFAULT_THRESHOLD = 0.7

_PASSAGE_WORDS = 400
# Maximum number of occurrences counted per feature.
_REPEATS = 2
# Lengths, in bytes, of the word prefixes used as stem features.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum likelihood-ratio statistic for a feature's association with toxicity (p < 0.001). Features
# at the threshold get the full L1 penalty; stronger ones get proportionally less.
_MIN_G_STATISTIC = 10.83
_FULL_PENALTY = 1.0

_WORD_CHAR_CLASS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of the selected ``features``, their ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text scores ``sigmoid(bias)``."""
        return make_block_udf(self._scores, "double")(to_valid_utf8(text))

    def _scores(self, block: TextBlock) -> pa.Array:
        words = block.plain_words()
        passage_counts = np.maximum(-(-np.diff(words.offsets) // _PASSAGE_WORDS), 1)
        passage_starts = np.repeat(
            words.offsets[:-1], passage_counts
        ) + _PASSAGE_WORDS * expand_ranges(0 * passage_counts, passage_counts)
        passage_words = replace(words, offsets=np.r_[passage_starts, len(words.ids)])
        passage_ids, feature_ids, _ = _extract_text_features(
            passage_words, self.features
        )
        weight_sums = np.bincount(
            passage_ids, self.weights[feature_ids], len(passage_starts)
        )
        return pa.array(
            sigmoid(
                np.maximum.reduceat(
                    weight_sums, lengths_to_offsets(passage_counts)[:-1]
                )
                + self.bias
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_features: int = 2_048,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    Training uses at most ``max_features`` features and ``max_rows`` distinct counterfactual pairs.
    A ``counterfactual_weight`` of zero disables the counterfactual penalty.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Identical
    texts are deduplicated, and conflicting labels resolve to toxic. With no labels, every text
    scores 0.5.
    """
    sample, totals = checkpoint_with_totals(
        _sample_labelled_texts(
            docs, labels, max_rows, id_column, text_column, label_column
        ),
        rows=expr("count(*)"),
        toxic=expr("count_if(label = 1)"),
    )
    features, g_statistics = _select_features(
        sample, totals["rows"], totals["toxic"], max_features
    )
    features_udf = make_block_udf(
        partial(_build_feature_lists, features=features), "array<int>"
    )
    examples = (
        sample.select("id", "label", features_udf("text").alias("held"))
        .toArrow()
        .sort_by("id")
    )
    pairs = (
        generate_counterfactuals(sample, identity_terms)
        .select(
            features_udf("sentence").alias("before"),
            features_udf("swapped").alias("after"),
        )
        .selectExpr(
            "array_except(before, after) AS lost",
            "array_except(after, before) AS gained",
        )
        .groupBy("lost", "gained")
        .count()
        .orderBy(desc("count"), "lost", "gained")
        .limit(max_rows)
        .toArrow()
    )
    to_matrix = partial(SparseMatrix.of_lists, width=len(features))
    weights, bias = fit_paired_logistic(
        to_matrix(examples["held"]),
        examples["label"].to_numpy(),
        to_matrix(pairs["gained"]).minus(to_matrix(pairs["lost"])),
        counterfactual_weight * pairs["count"].to_numpy(),
        _FULL_PENALTY * _MIN_G_STATISTIC / g_statistics,
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    The score depends only on the text. Null and empty texts are scored as having no features.
    """
    scored = docs.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.where(model.score(text_column) < threshold)


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each lowercased ``sentence`` of ``text`` that has an identity term with ``swapped`` variants.

    Each term yields two rows: one replaces it with another term from the same category, chosen by
    hash, and the other removes it.
    """
    alternatives = {
        term: [t for t in category if t != term]
        for category in identity_terms
        for term in category
    }
    terms = lit(list(alternatives)).cast("array<string>")
    replacements = lit(
        [" ".join(candidates) for candidates in alternatives.values()]
    ).cast("array<string>")
    replacement_sql = "others[pmod(hash(sentence, term), size(others))]"
    words = split("sentence", f"[^{_WORD_CHAR_CLASS}]+")
    whole_word_pattern = format_string(
        rf"(?<![{_WORD_CHAR_CLASS}])\Q%s\E(?![{_WORD_CHAR_CLASS}])", "term"
    )
    return (
        texts.select(explode(split(lower("text"), r"[.!?\n]+")).alias("sentence"))
        .withColumn("term", explode(array_intersect(terms, words)))
        .withColumn(
            "others", split(map_from_arrays(terms, replacements)[col("term")], " ")
        )
        .withColumn("stand_in", expr(f"explode(array({replacement_sql}, ''))"))
        .withColumn(
            "swapped", regexp_replace("sentence", whole_word_pattern, col("stand_in"))
        )
        .select("sentence", "swapped")
    )


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, each with one ``id`` and one ``label``."""
    texts = docs.select(
        col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    sampled_labels = checkpoint_with_size(
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(label) AS label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    return (
        texts.join(sampled_labels.join_side, "id")
        .groupBy("id", "label")
        .agg(expr("coalesce(min(text), '') AS text"))
        .groupBy("text")
        .agg(expr("min(id) AS id"), expr("max(label) AS label"))
    )


def _select_features(
    sample: DataFrame, row_count: int, toxic_count: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most strongly associated with toxicity, and their G-test statistics."""

    def entropy_sql(positives: str, total: str) -> str:
        class_counts = (positives, f"{total} - ({positives})")
        return " + ".join(
            f"({n}) * ln(greatest({total}, 1) / greatest({n}, 1))" for n in class_counts
        )

    conditional_entropy = f"{entropy_sql('toxic', 'texts')} + {entropy_sql(f'{toxic_count} - toxic', f'{row_count} - texts')}"
    top_features = (
        map_blocks(
            sample.select("text", "label"),
            _count_features,
            "feature long, texts long, toxic long",
        )
        .groupBy("feature")
        .agg(expr("sum(texts) AS texts"), expr("sum(toxic) AS toxic"))
        .withColumn(
            "evidence",
            expr(
                f"2 * ({entropy_sql(str(toxic_count), str(row_count))} - ({conditional_entropy}))"
            ),
        )
        .where(
            f"evidence >= {_MIN_G_STATISTIC} AND toxic * {row_count} > texts * {toxic_count}"
        )
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _extract_word_features(vocabulary: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and hashes for each word and its stems, ordered by word id."""
    lowercased = vocabulary.lower()
    span_lengths = np.column_stack(
        [lowercased.lengths, np.tile(_STEM_BYTES, (len(lowercased), 1))]
    )
    word_ids, form_ids = np.nonzero(span_lengths <= lowercased.lengths[:, None])
    starts = lowercased.offsets[word_ids]
    hashes = SpanHasher(lowercased.data)(
        starts, starts + span_lengths[word_ids, form_ids]
    )
    return word_ids, mix64(hashes + form_ids.astype(np.uint64)).view(np.int64)


def _extract_text_features(
    words: BlockWords, features: np.ndarray | None, repeats: int = _REPEATS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, feature index) pairs as two arrays, plus the indexed feature hashes."""
    word_ids, hashes = _extract_word_features(words.vocabulary)
    features = pd.unique(hashes) if features is None else features
    indexer = pd.Index(features).get_indexer(hashes)
    counts = np.bincount(word_ids[indexer >= 0], minlength=len(words.vocabulary))
    feature_ids = indexer[indexer >= 0][
        expand_ranges(lengths_to_offsets(counts)[words.ids], counts[words.ids])
    ]
    pairs = np.sort(
        np.repeat(offsets_to_segment_ids(words.offsets), counts[words.ids]) << 32
        | feature_ids
    )
    pairs = np.r_[pairs[:repeats], pairs[repeats:][pairs[repeats:] != pairs[:-repeats]]]
    return pairs >> 32, pairs & 0xFFFFFFFF, features


def _build_feature_lists(block: TextBlock, features: np.ndarray) -> pa.Array:
    text_ids, feature_ids, _ = _extract_text_features(block.plain_words(), features)
    return to_list_array(
        np.searchsorted(text_ids, np.arange(len(block) + 1)),
        feature_ids.astype(np.int32),
    )


def _count_features(block: TextBlock, labels: pa.Array) -> pa.RecordBatch:
    text_ids, feature_ids, features = _extract_text_features(
        block.plain_words(), None, repeats=1
    )
    is_toxic = labels.to_numpy()[text_ids] == 1
    return pa.record_batch(
        {
            "feature": features,
            "texts": np.bincount(feature_ids, minlength=len(features)),
            "toxic": np.bincount(feature_ids[is_toxic], minlength=len(features)),
        }
    )
