import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldfix.llm import bpe, queries
from fieldfix.llm.arrays import to_list_array
from fieldfix.llm.blocks import TextBlock
from fieldfix.llm.bpe_vocabulary import BpeVocabulary
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  \n\t'stdm1.é\u00a0\u3000",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "the",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.load(queries.get_tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(queries.get_tokenizer_path(queries.BPE_FILE)))


def encode_with_library(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_reference_for_adjacent_texts(vocabulary, library, texts):
    encoded = bpe.encode_block(TextBlock.of(texts), vocabulary)
    assert encoded.to_pylist() == encode_with_library(library, texts)


def test_encoding_matches_reference_for_random_fragments_and_rare_characters(
    vocabulary, library
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(30_000)
    ]
    texts += [
        f"a{chr(code)}'s {chr(code)}1"
        for code in range(0, 0x34000, 7)
        if code >> 11 != 27
    ]
    encoded = bpe.encode_block(TextBlock.of(texts), vocabulary)
    assert encoded.to_pylist() == encode_with_library(library, texts)


@pytest.mark.parametrize("seed", range(20))
def test_verification_flags_exactly_the_mistokenized_words(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens[: 3 + len(merges) // 2], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    all_tokens = [*(bytes([byte]) for byte in range(256)), *tokens[3:]]
    vocabulary = BpeVocabulary({token: n for n, token in enumerate(all_tokens)}, merges)

    words = [bytes(rng.choices(b"aabc", k=rng.randint(1, 10))) for _ in range(1_000)]
    block = TextBlock.of(words)
    speculative_ids, sequential_ids, batched_ids = (
        to_list_array(*reversed(tokenize(block, vocabulary))).to_pylist()
        for tokenize in (bpe.speculate, bpe.merge_one_by_one, bpe.merge_together)
    )
    mistokenized = [
        n for n in range(len(words)) if speculative_ids[n] != sequential_ids[n]
    ]
    assert batched_ids == sequential_ids
    assert 0 < len(mistokenized) < len(words)
    assert (
        bpe.find_mistokenized_words(
            *bpe.speculate(block, vocabulary), vocabulary
        ).tolist()
        == mistokenized
    )


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    long_word = generate_prose(2, 30_000).replace(" ", "").replace(".\n", "")
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 350_000), long_word]),
        *[(None, "twice")] * 2,
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    encoded_df = bpe.with_token_ids(docs_df, vocabulary)
    rows = collect_dicts(
        encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
    )
    assert len(rows) == len(input_rows)
    assert [row["token_ids"] for row in rows] == encode_with_library(
        library, [row["text"] for row in rows]
    )
    assert all(row["decoded"] == (row["text"] or "") for row in rows)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_decoding_matches_reference_for_invalid_and_unknown_ids(
    spark, vocabulary, library
):
    rng = random.Random(1)
    id_sequences = [None, [], [None, 50256, 99_999, -1, 64]]
    id_sequences += [rng.sample(range(300), 6) for _ in range(300)]
    ids_df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>")
    for row in collect_dicts(ids_df.withColumn("text", bpe.decode("ids", vocabulary))):
        ids = [n for n in row["ids"] or [] if n is not None and n >= 0]
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.load(queries.get_tokenizer_path("word_bpe_49k.json"))


def test_query_returns_expected_digests_and_encodes_each_text_once(
    spark, sample, library
):
    texts = read_texts(sample)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in zip(
            texts, encode_with_library(library, texts.values()), strict=True
        )
    ]
    digests_df = queries.bpe_round_trip(spark, sample)
    assert collect_sorted_tuples(digests_df) == sorted(expected)
    assert (
        get_physical_plan(digests_df).count("apply(")
        == get_physical_plan(digests_df).count("Python")
        == 1
    )
    assert "Exchange" not in get_physical_plan(digests_df)
