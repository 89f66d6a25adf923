import random
import re
from collections import Counter

import numpy as np
import pytest

from fieldfix.llm import queries
from fieldfix.llm.isolation_forest import IsolationForest
from fieldfix.llm.quality import STATISTICS, score_quality, with_rule_statistics
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = (*STATISTICS[:5], "base_failed")


def reference_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text := text or "")
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_noisy_corpus():
    """Generate prose texts, corrupting every tenth one in one of three ways."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    ]
    texts = [generate_prose(n, 80 + n) for n in range(600)]
    return [
        text if n % 10 else corruptions[n % 3](text) for n, text in enumerate(texts)
    ]


def test_base_statistics_match_reference(spark):
    rng = random.Random(1)
    alphabet = ["a", "b", "é", "A", "#", "<", " ", " ", " ", "\n", "\r", "\u00a0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(500)
    ]
    texts += [generate_prose(1, 400_000), generate_prose(2, 49), generate_prose(2, 50)]
    for row in collect_dicts(
        with_rule_statistics(with_clashing_columns(make_documents(spark, texts)))
    ):
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_statistics(
            row["text"]
        )


def test_extended_statistics_count_unicode_characters(spark):
    stats_df = with_rule_statistics(
        make_documents(spark, ["ÉTÉ été 日本\n12 -\n \nA1"])
    )
    assert collect_sorted_tuples(stats_df.select(*STATISTICS[5:])) == [(3, 9, 4, 2)]


def test_outliers_have_higher_anomaly_scores():
    points = np.random.default_rng(1).normal(size=(2_000, 3))
    forest = IsolationForest.grow(points, trees=100, tree_size=256, seed=1)
    centre_score, edge_score, outlier_score = forest.scores(
        np.array([[0, 0, 0], [2, 0, 0], [6, -6, 6]])
    )
    assert centre_score < edge_score < outlier_score
    assert centre_score < 0.45
    assert outlier_score > 0.7


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_identical_training_points_give_neutral_anomaly_scores(count):
    forest = IsolationForest.grow(np.ones((count, 2)), trees=5, tree_size=256, seed=1)
    assert forest.scores(np.array([[1, 1], [9, 9]])) == pytest.approx([0.5, 0.5])


def test_quality_model_generalizes_to_unlabelled_rows(spark):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 10 > 0)) for n in range(300)]
    )
    docs_df = make_documents(spark, [*make_noisy_corpus(), generate_prose(1, 30_000)])
    scored_df = score_quality(docs_df, labels_df)
    assert {
        row["doc_id"] for row in collect_dicts(scored_df) if not row["kept"]
    } == set(range(0, 600, 10))
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        score_quality(docs_df.repartition(5), labels_df)
    )


def test_only_base_rules_apply_without_low_quality_examples(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS + make_noisy_corpus()),
        *[(None, generate_prose(1, 60))] * 2,
        *[(20, "x")] * 2,
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(20, 1), (20, 1), (21, None), (22, 5), (None, 0), (9_999, 0)],
    )
    rows = collect_dicts(
        score_quality(
            with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows)),
            labels_df,
        )
    )
    assert len(rows) == len(input_rows)
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_query_statistics_match_reference_on_sample(spark, sample):
    expected = sorted(
        (doc_id, *reference_statistics(text))
        for doc_id, text in read_texts(sample).items()
    )
    scored_df = queries.quality_verdicts(spark, sample)
    assert collect_sorted_tuples(scored_df.select("doc_id", *BASE_COLUMNS)) == expected
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_held_out_accuracy_on_sample(spark, large_sample):
    docs_df = queries.read_corpus_table(spark, large_sample, "documents")
    labels_df = queries.read_corpus_table(spark, large_sample, "labels")
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    outcomes = collect_sorted_tuples(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert outcomes.count((1, False)) < 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, True)) < 0.05 * outcomes.count((0, False))
