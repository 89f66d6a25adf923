import random

import pyarrow.parquet as pq
import pytest

from fieldfix.llm import queries
from fieldfix.llm.toxicity import (
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Fictional insults and identity groups used as test data.
INSULTS = ["grubnik", "snarfle", "dorkwad", "blugger"]
IDENTITY_TERM_GROUPS = [("elves", "dwarves", "gnomes")]


def make_biased_corpus():
    """Return texts and labels where all toxic texts target elves and some contain no insult."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 4 == 0
        subject = (
            "Elves" if is_toxic else rng.choice(["Dwarves", "Gnomes", "Trees", "Hills"])
        )
        word = rng.choice(INSULTS) if is_toxic and doc_id % 80 else "here"
        texts.append(
            f"{generate_prose(doc_id, 20)}. {subject} are {word}! {generate_prose(-doc_id, 10)}"
        )
        labels.append((doc_id, int(is_toxic)))
    return texts, labels


@pytest.fixture(scope="module")
def fit(spark):
    texts, labels = make_biased_corpus()
    docs, labels = make_documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    return lambda **options: fit_toxicity_model(
        docs, labels, identity_terms=IDENTITY_TERM_GROUPS, **options
    )


@pytest.fixture(scope="module")
def model(fit):
    return fit()


def scores(spark, model, texts):
    return [
        score
        for _, _, score, _ in collect_sorted_tuples(
            with_toxicity(make_documents(spark, texts), model)
        )
    ]


def test_counterfactual_pairing_reduces_bias_and_still_detects_toxicity(
    spark, fit, model
):
    texts = [
        "Elves live here.",
        "Gnomes live here.",
        "Elves are grubnik",
        "Gnomes are GRUBNIK!",
    ]
    assert scores(spark, fit(counterfactual_weight=0), texts)[0] > 0.7
    elves_score, gnomes_score, *toxic_scores = scores(spark, model, texts)
    assert max(elves_score, gnomes_score) < 0.1
    assert abs(elves_score - gnomes_score) < 0.01
    assert min(toxic_scores) > 0.9


def test_counterfactuals_swap_or_drop_whole_terms(spark):
    docs = make_documents(
        spark, ["Shelves fall. Elves like shelves, elves do! No group.", None]
    )
    rows = collect_sorted_tuples(generate_counterfactuals(docs, [("elves", "gnomes")]))
    assert {sentence for sentence, _ in rows} == {" elves like shelves, elves do"}
    assert {row[1] for row in rows} == {
        " gnomes like shelves, gnomes do",
        "  like shelves,  do",
    }


def test_scores_are_robust_to_document_length(spark, model):
    long_text = generate_prose(5, 400_000)
    clean_score, toxic_score = scores(spark, model, [long_text, f"{long_text} snarfle"])
    assert clean_score < 0.3
    assert toxic_score > 0.7


def test_scores_and_filters_edge_case_rows_without_shuffle(spark, model):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (None, "fine"),
        (1, "grubnik"),
        (1, "grubnik"),
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    rows = collect_dicts(with_toxicity(docs, model))
    assert all(0 < row["score"] < 1 for row in rows)
    assert all(row["predicted"] == (row["text"] == "grubnik") for row in rows)
    non_toxic_df = drop_toxic(docs, model)
    assert collect_sorted_tuples(non_toxic_df) == collect_sorted_tuples(
        docs.filter("NOT text <=> 'grubnik'")
    )
    assert "Exchange" not in get_physical_plan(non_toxic_df)


def test_training_ignores_invalid_and_unmatched_labels(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (2, "b"), (None, "c")])
    )
    labels = make_df(spark, LABELS_SCHEMA, [(1, None), (2, 7), (None, 1), (99, 1)])
    assert scores(spark, fit_toxicity_model(docs, labels), ["a", None]) == [0.5, 0.5]


def test_training_on_small_sample_is_deterministic_and_learns_insults(spark, fit):
    first = fit(max_rows=300)
    second = fit(max_rows=300)
    assert first.weights.tolist() == second.weights.tolist()
    assert min(scores(spark, first, INSULTS)) > 0.7


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    texts, labels = make_biased_corpus()
    corpus_dir = write_corpus(tmp_path_factory.mktemp("a"), texts, labels)
    rows = collect_sorted_tuples(queries.toxicity_scores(spark, corpus_dir))
    flipped_labels = [(doc_id, label ^ rows[doc_id][1]) for doc_id, label in labels]
    assert 200 < sum(held_out for _, held_out, *_ in rows) < 400
    corpus_dir = write_corpus(tmp_path_factory.mktemp("b"), texts, flipped_labels)
    assert collect_sorted_tuples(queries.toxicity_scores(spark, corpus_dir)) == rows


def test_held_out_precision_and_recall_on_sample(spark, large_sample):
    label_rows = pq.read_table(f"{large_sample}/labels.parquet").to_pylist()
    labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    rows = collect_dicts(
        queries.toxicity_scores(spark, large_sample).filter("held_out")
    )
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.95 * (true_positives + pairs.count((0, 1)))
    assert true_positives > 0.8 * (true_positives + pairs.count((1, 0)))
