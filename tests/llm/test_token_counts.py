import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from fieldfix.llm import queries
from fieldfix.llm.token_counts import WordPieces, with_token_counts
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
    read_texts,
    with_clashing_columns,
)

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


@pytest.fixture(scope="module")
def pieces():
    return WordPieces.load(queries.get_tokenizer_path(queries.WORD_PIECE_FILE))


def build_reference_tokenizer(pieces):
    tokens = ["[UNK]", *pieces.starting, *(f"\n{piece}" for piece in pieces.continuing)]
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(tokens)},
        unk_token="[UNK]",
        continuing_subword_prefix="\n",
        max_input_chars_per_word=10**9,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = BertPreTokenizer()
    return tokenizer


def get_reference_token_counts(tokenizer, text):
    encoding = tokenizer.encode(text or "")
    return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)


@pytest.mark.parametrize("seed", range(6))
def test_counts_match_reference_tokenizer_on_random_vocabularies(spark, seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    pieces = WordPieces.of(
        {rng.choice(["", "##"]) + generate_word(5) for _ in range(15 + 12 * seed)}
    )
    tokenizer = build_reference_tokenizer(pieces)
    rows = collect_sorted_tuples(
        with_token_counts(
            make_documents(spark, [generate_word(12) for _ in range(1_500)]), pieces
        )
    )
    assert all(
        tuple(counts) == get_reference_token_counts(tokenizer, text)
        for _, text, *counts in rows
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, pieces):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    counts_df = with_token_counts(
        with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows)), pieces
    )
    rows = collect_dicts(counts_df)
    tokenizer = build_reference_tokenizer(pieces)
    assert len(rows) == len(input_rows)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == get_reference_token_counts(
            tokenizer, row["text"]
        )
        assert row["_fields"] == "_fields"
    assert "Exchange" not in get_physical_plan(counts_df)


def test_tokenizes_very_long_word_in_linear_time(spark):
    pieces = WordPieces.of(["a", "##a", "##" + "a" * 5_000 + "b"])
    counts_df = with_token_counts(make_documents(spark, ["a" * 3_000_000]), pieces)
    assert collect_sorted_tuples(counts_df.select(*COUNT_COLUMNS)) == [
        (1, 3_000_000, 0)
    ]


def test_loads_vocabulary_from_text_and_json(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##ne\n")
    Tokenizer(WordPiece({"un": 0, "##do": 1, "##ne": 2})).save(
        str(tmp_path / "vocab.json")
    )
    for name in ("vocab.txt", "vocab.json"):
        assert WordPieces.load(tmp_path / name) == WordPieces(("un",), ("do", "ne"))
    with pytest.raises(ValueError, match="no word-piece"):
        WordPieces.load(queries.get_tokenizer_path(queries.BPE_FILE))


def test_query_matches_reference_tokenizer_on_sample(spark, sample, pieces):
    tokenizer = build_reference_tokenizer(pieces)
    expected = [
        (doc_id, *get_reference_token_counts(tokenizer, text))
        for doc_id, text in read_texts(sample).items()
    ]
    assert collect_sorted_tuples(queries.word_piece_counts(spark, sample)) == sorted(
        expected
    )
