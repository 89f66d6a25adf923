import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfix.llm import queries
from fieldfix.llm.arrays import SpanHasher
from fieldfix.llm.blocks import TextBlock
from fieldfix.llm.excerpts import split_into_passages
from fieldfix.llm.repeat_screen import find_candidate_runs
from fieldfix.llm.substring_dedup import remove_repeated_passages
from fieldfix.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

FRAGMENTS = [b"a", b"b", b"ab", b"\0", b"\xff", b"banana"]


def reference_substring_dedup(texts, length):
    """Return the removed spans and remaining bytes of each text, computed by brute force."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(window)
        kept = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed)
        )
        results.append(([run.span() for run in re.finditer(b"\1+", removed)], kept))
    return results


def run_substring_dedup(docs, length, **options):
    rows = collect_dicts(remove_repeated_passages(docs, length, **options))
    rows.sort(key=lambda row: row["doc_id"])
    return [
        ([tuple(span.values()) for span in row["spans"]], row["kept"]) for row in rows
    ]


def assert_valid_suffix_and_lcp_arrays(data):
    array = np.frombuffer(data, np.uint8)
    suffix_array = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(array).tolist() == suffix_array
    plcp = compute_permuted_lcp(array, np.array(suffix_array, np.int32))
    for prev_start, start in zip(
        [len(data), *suffix_array], suffix_array, strict=False
    ):
        assert plcp[start] == len(
            os.path.commonprefix([data[prev_start:], data[start:]])
        )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(b"".join) | st.binary())
def test_suffix_array_matches_naive_sort(data):
    assert_valid_suffix_and_lcp_arrays(data)


def test_suffix_array_handles_deep_recursion_and_long_runs():
    shorter, longer = b"a", b"ab"
    while len(longer) < 2_000:
        shorter, longer = longer, longer + shorter
    for data in (longer, b"z" * 700, b"abc" * 300, generate_prose(1, 300).encode() * 2):
        assert_valid_suffix_and_lcp_arrays(data)


def test_chunked_induced_sorting_on_large_shards():
    rng = random.Random(2)
    noise = rng.randbytes(60_000)
    text = generate_prose(3, 12_000).encode()
    data = b"".join([text, noise, text, b"z" * 5_000, noise[:30_000], text[::-1]])
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array)
    plcp = compute_permuted_lcp(array, suffix_array)
    assert sorted(suffix_array) == list(range(len(data)))
    # Adjacent suffixes must be ordered by first byte, then by the rank of the remaining suffix.
    ranks = np.r_[np.argsort(suffix_array), -1]
    assert (
        np.diff(
            array[suffix_array].astype(int) * 2 * len(data) + ranks[suffix_array + 1]
        )
        > 0
    ).all()
    for rank in rng.sample(range(1, len(data)), 300):
        prev_start, start = suffix_array[rank - 1 : rank + 1]
        assert plcp[start] == len(
            os.path.commonprefix([data[prev_start:], data[start:]])
        )


def test_insertion_changes_few_passage_keys():
    text = generate_prose(1, 8_000)
    edited = f"{text[:500]} inserted {text[500:]}"
    keys, edited_keys = (
        set(split_into_passages(TextBlock.of([t]), 100)["anchor"])
        for t in (text, edited)
    )
    assert len(keys) > 30
    assert len(keys ^ edited_keys) <= 4


def test_candidate_runs_exclude_unique_text(spark):
    shared = generate_prose(0, 40)
    input_rows = [
        (1, generate_prose(1, 300)),
        (1, generate_prose(1, 300)),
        (2, shared + generate_prose(2, 300)),
        (3, shared),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, input_rows).coalesce(1)
    docs = docs.selectExpr("binary(text) AS text", "doc_id AS doc", "0L AS variant")
    candidates = {
        row["doc"]: row["runs"] for row in collect_dicts(find_candidate_runs(docs, 100))
    }
    assert set(candidates) == {2, 3}
    assert max(run["start"] + run["windows"] for run in candidates[2]) < len(
        shared.encode()
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    class WeakHasher(SpanHasher):
        def __call__(self, starts, ends):
            return super().__call__(starts, ends) % 3

    monkeypatch.setattr("fieldfix.llm.excerpts.SpanHasher", WeakHasher)
    texts = [f"{generate_prose(n, 30)} {generate_prose(n % 7, 25)}" for n in range(60)]
    results = run_substring_dedup(make_documents(spark, texts), 100, shard_bytes=50_000)
    assert results == reference_substring_dedup(texts, 100)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 2**21), (100, 3_000), (12, 2_000), (1, 99)]
)
def test_dedup_matches_brute_force_reference(spark, length, shard_bytes):
    rng = random.Random(length)
    passages = [generate_prose(n, rng.randint(5, 60)) for n in range(12)] + [
        "=" * 130,
        "ab" * 90,
    ]

    def generate_fragment(n):
        passage = rng.choice(passages)
        unique_text = generate_prose(100 + n, rng.randint(0, 20))
        return rng.choice([passage, passage[rng.randint(0, 60) :], unique_text])

    texts = EDGE_CASE_TEXTS + [
        "".join(generate_fragment(5 * n + k) for k in range(n % 5)) for n in range(300)
    ]
    texts += rng.choices(texts, k=40)
    docs = make_documents(spark, texts).repartition(5)
    expected = reference_substring_dedup(texts, length)
    assert run_substring_dedup(docs, length, shard_bytes=shard_bytes) == expected


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        f"1{passage}2",
        f"3{passage[:99]}4",
        passage[:50],
        passage[50:],
        f"5{passage}6",
    ]
    results = run_substring_dedup(make_documents(spark, texts).coalesce(1), 100)
    assert [spans for spans, _ in results] == [[], [], [], [], [(1, 101)]]


def test_removes_overlapping_duplicates_in_periodic_text(spark):
    units = [generate_prose(n, 20)[: n % 40 + 2] + str(n) for n in range(400)]
    texts = [
        f"<{(unit * 50)[: 100 + len(unit) + n % 9]}>" for n, unit in enumerate(units)
    ]
    assert run_substring_dedup(
        make_documents(spark, texts), 100
    ) == reference_substring_dedup(texts, 100)


def test_handles_long_texts_and_skewed_passages(spark):
    long_text = generate_prose(1, 330_000)
    shared = generate_prose(2, 40)
    texts = [
        f"{generate_prose(n, 15)} {shared} {generate_prose(-n, 15)}"
        for n in range(10, 900)
    ]
    texts += [
        f"{long_text} {shared} {long_text[5_000:900_000]}",
        long_text[-300_000:],
        "q" * 400_000,
    ]
    docs = make_documents(spark, texts)
    assert run_substring_dedup(
        docs, 100, shard_bytes=100_000
    ) == reference_substring_dedup(texts, 100)


def test_duplicate_and_null_ids_are_ordered_deterministically(spark):
    a = generate_prose(1, 60)
    b = generate_prose(2, 60)
    input_rows = [
        (None, a),
        (4, a),
        (4, a),
        (9, a),
        (9, a),
        (-1, f"x{b}"),
        (-1, f"y{b}"),
        (None, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, input_rows)
    ).repartition(3)
    rows = collect_sorted_tuples(
        remove_repeated_passages(docs).selectExpr("doc_id", "octet_length(kept)")
    )
    size_a = len(a.encode())
    size_b = len(b.encode()) + 1
    assert rows == [
        (-1, 1),
        (-1, size_b),
        *[(4, size_a)] * 2,
        *[(9, 0)] * 2,
        *[(None, 0)] * 2,
    ]


def test_query_matches_reference_on_sample(spark, sample):
    texts = dict(sorted(read_texts(sample).items()))
    results = reference_substring_dedup(texts.values(), 100)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, (spans, kept) in zip(texts, results, strict=True)
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, sample)) == expected
