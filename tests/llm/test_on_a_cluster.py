"""Test the corpus operators under cluster conditions: task retries, data skew and code serialization."""

import random
import subprocess
import sys
from functools import partial
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle

from fieldfix.llm import queries
from fieldfix.llm.__main__ import main
from fieldfix.llm.blocks import TextBlock
from fieldfix.llm.bpe import encode_block
from fieldfix.llm.bpe_vocabulary import BpeVocabulary
from fieldfix.llm.pii import redact_personal_data
from fieldfix.llm.sharding import shuffle_into_shards
from fieldfix.llm.simhash import near_duplicate_groups
from fieldfix.llm.substring_dedup import remove_repeated_passages
from tests.helpers import (
    get_physical_plan,
    count_rows_per_partition,
    collect_sorted_tuples,
)
from tests.llm.corpus import make_documents, generate_prose, write_corpus

SHUFFLING_OPERATORS = {
    "sharding": partial(shuffle_into_shards, shards=4),
    "simhash": near_duplicate_groups,
    "redaction": redact_personal_data,
    "passages": remove_repeated_passages,
}


def make_duplicate_heavy_texts(count):
    """Generate texts where every third one is the same text, containing a synthetic email address."""
    duplicate_text = f"{generate_prose(0, 40)} a.b@example.org"
    return [generate_prose(n, 40) if n % 3 else duplicate_text for n in range(count)]


@pytest.mark.parametrize("name", SHUFFLING_OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))
        if attempt == 0:
            raise OSError("executor lost")

    operator = SHUFFLING_OPERATORS[name]
    docs_df = make_documents(spark, make_duplicate_heavy_texts(90)).coalesce(2)
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert collect_sorted_tuples(operator(flaky_df)) == collect_sorted_tuples(
        operator(docs_df)
    )


@pytest.mark.parametrize("name", SHUFFLING_OPERATORS)
def test_duplicate_heavy_input_does_not_skew_partitions(
    spark, nothing_is_small, configure, name
):
    configure({"spark.sql.shuffle.partitions": 12})
    partition_sizes = count_rows_per_partition(
        SHUFFLING_OPERATORS[name](
            make_documents(spark, make_duplicate_heavy_texts(9_000))
        )
    )
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 2 * median(partition_sizes)


def test_passage_removal_uses_single_file_scan(spark, nothing_is_small, sample):
    result_df = queries.repeated_passages(spark, sample)
    result_df.collect()
    executed_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan") == 1


def test_pickled_task_runs_without_package_installed():
    vocabulary = BpeVocabulary.load(queries.get_tokenizer_path(queries.BPE_FILE))
    pickled_task = cloudpickle.dumps(
        partial(encode_block, TextBlock.of(["Hello"]), vocabulary)
    )
    code = "import pickle, sys; print(pickle.load(sys.stdin.buffer)().to_pylist())"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", code], input=pickled_task, capture_output=True
    )
    assert worker.stdout.strip() == b"[[15496]]"


def test_cli_writes_query_result(spark, tmp_path):
    tables_dir = write_corpus(tmp_path, ["two words"])
    main(
        [
            "word_piece_counts",
            "--tables",
            tables_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert pq.read_table(tmp_path / "counts")["n_words"].to_pylist() == [2]
