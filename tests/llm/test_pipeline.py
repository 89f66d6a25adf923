"""Tests for the corpus pipeline. All toxic terms and addresses are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldfix.llm import queries
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_prose(-1, 25)
CLEAN_TEXTS = [generate_prose(n, 120) for n in range(100, 220)]
TOXIC_TEXTS = [
    f"{generate_prose(n, 60)} grubnik {generate_prose(-n, 60)}" for n in range(300, 340)
]
LONG_TEXT = generate_prose(400, 4_000)
INJECTED_TEXTS = {
    "long": LONG_TEXT,
    "private": f"{generate_prose(401, 50)} write to a.b@example.org",
    "near copy": f"{LONG_TEXT} more",
    "copy": CLEAN_TEXTS[0].replace(" ", "  "),
    "leak": f"{generate_prose(402, 500)} {BENCHMARK_ITEM} {generate_prose(403, 500)}",
    "unlabelled abuse": f"{generate_prose(404, 200)} Grubnik!",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = enumerate([0] * len(CLEAN_TEXTS) + [1] * len(TOXIC_TEXTS))
    texts = [*CLEAN_TEXTS, *TOXIC_TEXTS, *INJECTED_TEXTS.values()]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), texts, labels, benchmark=[BENCHMARK_ITEM]
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(queries.BPE_FILE)))
    rows = sorted(
        collect_dicts(corpus_pipeline.run(spark, folder)), key=lambda row: row["doc_id"]
    )
    redacted_text = INJECTED_TEXTS["private"].replace("a.b@example.org", "[EMAIL]")
    assert [tokenizer.decode(row["token_ids"]) for row in rows] == [
        *CLEAN_TEXTS,
        LONG_TEXT,
        redacted_text,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[0]),
        (4, CLEAN_TEXTS[1]),
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    result_df = stage(spark, docs_df, folder)
    # Deduplication drops three of the four texts with no words, plus one duplicate row.
    assert len(collect_dicts(result_df)) == len(input_rows) - (
        4 if name == "simhash_near_dedup" else 0
    )
    if name != "bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_tuples(result_df)) <= set(
            collect_sorted_tuples(docs_df)
        )
    assert collect_dicts(stage(spark, docs_df.limit(0), folder)) == []


def test_redaction_updates_n_chars(spark, folder):
    input_rows = [(1, "é a.b@example.org", 17), (2, "x", None)]
    docs_df = make_df(spark, f"{DOCUMENTS_SCHEMA}, n_chars bigint", input_rows)
    assert collect_sorted_tuples(corpus_pipeline.redacted(spark, docs_df, folder)) == [
        (1, "é [EMAIL]", 9),
        input_rows[1],
    ]


@pytest.mark.parametrize(
    "query", [*(getattr(queries, n) for n in queries.__all__), corpus_pipeline.run]
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert collect_dicts(query(spark, write_corpus(tmp_path, []))) == []
