import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from fieldfix.llm import queries
from fieldfix.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_dicts,
    count_rows_per_partition,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    write_corpus,
)


def assert_balanced_and_contiguous(rows, shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n) for n in range(shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def reference_shuffle(n, seed):
    seed_hash = xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
    items = list(range(n))
    for i in range(n):
        unsigned_hash = xxhash.xxh64_intdigest(struct.pack("<i", i), seed_hash)
        j = (unsigned_hash - (unsigned_hash >> 63 << 64)) % (i + 1)
        items[i], items[j] = items[j], items[i]
    return sorted(range(n), key=items.__getitem__)


def test_fisher_yates_matches_reference_shuffle(spark):
    cases = [(n, seed) for n in (1, 2, 3, 4, 7, 8, 9, 64, 1_000) for seed in range(6)]
    permutations_df = make_df(spark, "n int, seed bigint", cases).withColumn(
        "to", fisher_yates("n", "seed")
    )
    assert all(
        row["to"] == reference_shuffle(row["n"], row["seed"])
        for row in collect_dicts(permutations_df)
    )


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = spark.range(12_000).select(fisher_yates("4", "id"))
    counts = Counter(
        tuple(permutation) for (permutation,) in collect_sorted_tuples(permutations_df)
    )
    assert len(counts) == 24
    assert all(400 < count < 600 for count in counts.values())


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = make_documents(spark, [f"text {n}" for n in range(1_003)])
    rows = collect_sorted_tuples(shuffle_into_shards(docs_df, 16, seed=1))
    assert rows == collect_sorted_tuples(
        shuffle_into_shards(docs_df.repartition(7), 16, seed=1)
    )
    reseeded_rows = collect_sorted_tuples(shuffle_into_shards(docs_df, 16, seed=2))
    assert sum(a == b for a, b in zip(rows, reseeded_rows, strict=True)) < 10
    assert len({shard for doc_id, _, shard, _ in rows if doc_id < 200}) == 16


@pytest.mark.parametrize("shards", [1, 5, 64])
def test_edge_case_and_duplicate_rows_each_get_one_slot(spark, shards):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "again")] * 9,
        (None, None),
        (None, None),
        (None, "x"),
    ]
    rows = collect_dicts(
        shuffle_into_shards(make_df(spark, DOCUMENTS_SCHEMA, input_rows), shards)
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert_balanced_and_contiguous(rows, shards)


def test_preserves_extra_columns_of_any_name_and_type(spark):
    docs_df = with_clashing_columns(make_documents(spark, ["a", "b"])).selectExpr(
        "*", "map(1, 2) AS tags"
    )
    rows = collect_dicts(shuffle_into_shards(docs_df.union(docs_df), 2))
    assert_balanced_and_contiguous(rows, 2)
    passthrough_values = [(row["hash"], row["record"], row["tags"]) for row in rows]
    assert passthrough_values == [("hash", "record", [(1, 2)])] * 4


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    partition_sizes = count_rows_per_partition(shuffle_into_shards(docs_df, 16))
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.5 * min(partition_sizes)


def test_bucket_count_scales_with_corpus_size_without_python_udfs(spark):
    docs_df = spark.range(2_000).selectExpr("id AS doc_id", "repeat('x', 1000) AS text")
    sharded_df = shuffle_into_shards(docs_df, 4, bucket_bytes=20_000)
    assert len(count_rows_per_partition(sharded_df)) >= 100
    assert "Python" not in get_physical_plan(sharded_df)


def test_shard_files_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(
        make_documents(spark, [str(n) for n in range(900)]), str(tmp_path / "out"), 3
    )
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    assert {path.parent.name for path in files} == {"shard=0", "shard=1", "shard=2"}
    for path in files:
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_query_reports_record_sizes_and_checksums(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 3
    rows = collect_dicts(queries.shuffled_shards(spark, write_corpus(tmp_path, texts)))
    assert_balanced_and_contiguous(rows, 16)
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (
            (1, 0)
            if text is None
            else (len(text.encode()) + 1, zlib.crc32(text.encode()))
        )
        for doc_id, text in enumerate(texts)
    }
