"""Convert raw documents into training tokens.

The stages filter out toxic documents, remove near duplicates, drop documents that contain a
benchmark item, redact PII, and tokenize the remaining text. Each stage takes the session, the
previous stage's output, and the directory containing the labels and the benchmark. All stages
except the last preserve the input columns. See the individual operators for how nulls, duplicate
rows and empty tables are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from fieldfix.llm import queries
from fieldfix.llm.bpe import with_round_trip
from fieldfix.llm.bpe_vocabulary import BpeVocabulary
from fieldfix.llm.decontamination import drop_contaminated
from fieldfix.llm.frames import make_unique_column_name
from fieldfix.llm.pii import redact_personal_data
from fieldfix.llm.simhash import drop_near_duplicates
from fieldfix.llm.toxicity import drop_toxic
from fieldfix.session import get_session
from fieldfix.workspace import create_work_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7. Null or empty text scores as non-abusive."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Null and wordless texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in all documents and update ``n_chars`` where the text changed."""
    original_hash_col = make_unique_column_name(docs, "before")
    redacted_df = redact_personal_data(
        docs.withColumn(original_hash_col, xxhash64("text"))
    )
    if "n_chars" in docs.columns:
        length = when(
            xxhash64("text") != col(original_hash_col), F.length("text").cast("long")
        )
        redacted_df = redacted_df.withColumn("n_chars", coalesce(length, "n_chars"))
    return redacted_df.drop(original_hash_col)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` with token and text digests. Null text yields no tokens."""
    vocabulary = BpeVocabulary.load(queries.get_tokenizer_path(queries.BPE_FILE))
    tokens_df = with_round_trip(docs, vocabulary)
    return tokens_df.selectExpr(
        "doc_id", "n_tokens", *queries.TOKEN_DIGESTS, "token_ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("pii", redacted),
    ("bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. A stage's files are deleted once the next stage has
    written its output. The last stage's files are deleted when the application exits.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = create_work_folder(spark, name)
        stage_df.write.parquet(stage_dir / "rows")
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir / "rows")
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the tokens as Parquet"
    )
    args = parser.parse_args(argv)
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
