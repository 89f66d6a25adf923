import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
import regex

from fieldfix.llm import queries
from fieldfix.llm.decontamination import drop_contaminated, with_benchmark_matches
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
    read_texts,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def make_shingles(text, width):
    words = split_words(text)
    return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}


def brute_force_matches(text, items, threshold):
    shingles_by_width = {
        width: make_shingles(text, width)
        for width in {min(5, len(split_words(t))) for _, t in items}
    }
    matches = set()
    for item_id, item in items:
        if width := min(5, len(split_words(item))):
            containment = Fraction(
                len(make_shingles(item, width) & shingles_by_width[width]),
                len(make_shingles(item, width)),
            )
            if containment >= Fraction(str(threshold)):
                matches.add((item_id, float(containment)))
    return sorted(matches)


def make_contaminated_corpus():
    """Build benchmark items of varying length and documents with excerpts, contiguous or split in two."""
    rng = random.Random(1)
    items = [
        (n, generate_prose(n, size))
        for n, size in enumerate([3, 5, 6, 9, 14, 19, 40, 90, 300])
    ]
    texts = []
    for n in range(200):
        item_words = rng.choice(items)[1].split()
        excerpt = item_words[: round(len(item_words) * rng.uniform(0.6, 1.1))]
        split_at = rng.choice([0, len(excerpt) // 2])
        segments = [
            generate_prose(1_000 + n, 40),
            *excerpt[:split_at],
            generate_prose(2_000 + n, 200),
            *excerpt[split_at:],
        ]
        texts.append(" ".join(segments).upper() if n % 5 == 0 else " | ".join(segments))
    return items, texts


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 10**6), (0.5, 10**6), (1, 1_200)]
)
def test_benchmark_matches_agree_with_brute_force(spark, threshold, block_bytes):
    items, texts = make_contaminated_corpus()
    matches_df = with_benchmark_matches(
        make_documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        threshold,
        block_bytes=block_bytes,
    )
    rows = collect_dicts(matches_df)
    assert len(rows) == len(texts)
    assert 20 < sum(bool(row["matches"]) for row in rows) < 190
    for row in rows:
        expected = brute_force_matches(row["text"], items, threshold)
        assert [tuple(match.values()) for match in row["matches"]] == expected


def test_detects_short_item_at_end_of_long_document(spark):
    item = generate_prose(1, 12)
    docs_df = make_documents(
        spark, [f"{generate_prose(2, 500_000)} {item}", generate_prose(3, 1_000)]
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert collect_sorted_tuples(clean_df.select("doc_id")) == [(1,)]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_threshold_is_inclusive_and_shingles_do_not_span_documents(spark):
    item_words = [f"w{n}" for n in range(19)]
    docs_df = make_documents(
        spark,
        [
            " ".join(excerpt)
            for excerpt in (item_words[:16], item_words[:15], item_words[15:])
        ],
    )
    clean_df = drop_contaminated(
        docs_df.coalesce(1), make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))])
    )
    assert collect_sorted_tuples(clean_df.select("doc_id")) == [(1,), (2,)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_prose(1, 20)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, None), (2, ""), (3, "?!"), (4, item), (4, item), (None, item)],
    )
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (None, "clean"),
        (None, item),
        (1, item),
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items_df)
    ) == collect_sorted_tuples(docs_df.filter(~docs_df.text.eqNullSafe(item)))
    matches = [
        row["matches"]
        for row in collect_dicts(with_benchmark_matches(docs_df, items_df))
    ]
    assert [[match["item_id"] for match in row] for row in matches if row] == [
        [None, 4]
    ] * 2
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == len(input_rows)


def test_query_flags_contaminated_sample_documents(spark, sample):
    benchmark = pq.read_table(f"{sample}/benchmark.parquet")
    item_shingles = [make_shingles(text, 5) for text in benchmark["text"].to_pylist()]
    shingles_by_doc = {
        doc_id: make_shingles(text, 5) for doc_id, text in read_texts(sample).items()
    }
    expected = {
        doc_id: any(5 * len(item & doc) >= 4 * len(item) for item in item_shingles)
        for doc_id, doc in shingles_by_doc.items()
    }
    rows = collect_dicts(queries.benchmark_contamination(spark, sample))
    assert {row["doc_id"]: row["contaminated"] for row in rows} == expected
    assert any(expected.values())
