import random
import re
from itertools import combinations

import pytest
import xxhash

from fieldfix.llm import queries
from fieldfix.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)


def fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + width]), 42) for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_component_ids(fingerprints, max_distance):
    """Map each document ID to the minimum ID in its connected component.

    ``fingerprints`` is keyed by document ID. Two documents share an edge when the
    Hamming distance between their fingerprints is at most ``max_distance``.
    """
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        *(generate_prose(n, n) for n in range(30)),
        generate_prose(1, 20_000),
    ]
    rows = collect_dicts(
        make_documents(spark, texts).withColumn("print", simhash("text", width))
    )
    assert all(row["print"] == signed(fingerprint(row["text"], width)) for row in rows)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 512), (1, 4), (2, 512), (2, 4), (3, 4), (5, 512)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 1)))
        for centre in centres * 120
    }
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, "print bigint", [(signed(value),) for value in fingerprints]
    )
    actual_pairs = collect_sorted_tuples(
        find_near_duplicate_pairs(fingerprints_df, distance, crowd)
    )
    assert set(actual_pairs) == {
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    }
    assert crowd < 512 or len(actual_pairs) == len(expected_pairs)


def test_query_groups_match_brute_force_on_sample(spark, sample):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(sample).items()
    }
    component_ids = reference_component_ids(fingerprints, 2)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample)) == expected


def test_groups_transitive_near_duplicates_without_broadcast(spark, nothing_is_small):
    words = generate_prose(1, 1_500).split()
    texts = [" ".join(words[n : n + 1_400]) for n in range(80)] + [
        generate_prose(2, 50)
    ] * 40
    component_ids = reference_component_ids(dict(enumerate(map(fingerprint, texts))), 2)
    assert 1 < len(set(component_ids.values())) < len(set(map(fingerprint, texts))) / 3
    docs_df = make_documents(spark, texts)
    assert (
        dict(collect_sorted_tuples(near_duplicate_groups(docs_df).drop("fingerprint")))
        == component_ids
    )
    assert {
        row["doc_id"] for row in collect_dicts(drop_near_duplicates(docs_df))
    } == set(component_ids.values())


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_prose(n, 60) for n in range(4))
    input_rows = [(5, a), (5, a), (7, a), (None, a), (None, b), (None, b)]
    input_rows += [(7, c), (1, None), (2, ""), (3, d)]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, None),
        (3, d),
        (5, a),
        (7, c),
        (None, b),
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(docs_df).drop("fingerprint")
    ) == [
        *[(1, 1), (2, 1), (3, 3), (5, 5), (5, 5), (7, 5), (7, 7)],
        *[(None, 5), (None, None), (None, None)],
    ]
