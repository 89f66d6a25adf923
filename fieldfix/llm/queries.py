"""Queries that run each corpus operator on a folder of tables with production settings.

The folder holds ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``) as Parquet.
Results have one row per input row, with digests in place of texts and token lists.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldfix.llm.bpe import with_round_trip
from fieldfix.llm.bpe_vocabulary import BpeVocabulary
from fieldfix.llm.decontamination import with_benchmark_matches
from fieldfix.llm.pii import with_pii_spans
from fieldfix.llm.pii_mentions import BASE_KINDS, LEARNED_KIND
from fieldfix.llm.quality import score_quality
from fieldfix.llm.sharding import write_shards
from fieldfix.llm.simhash import near_duplicate_groups
from fieldfix.llm.substring_dedup import remove_repeated_passages
from fieldfix.llm.token_counts import WordPieces, with_token_counts
from fieldfix.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from fieldfix.llm.url_filter import UrlRule, with_url_verdicts
from fieldfix.workspace import create_work_folder

__all__ = [
    "shuffled_shards",
    "benchmark_contamination",
    "simhash_groups",
    "toxicity_scores",
    "word_piece_counts",
    "url_verdicts",
    "personal_data",
    "bpe_round_trip",
    "quality_verdicts",
    "repeated_passages",
]

SHARDS = 16
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
TOKEN_DIGESTS = (
    "sha2(array_join(token_ids, ','), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)

# Hold out a third of the documents from training to evaluate the classifier.
_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, tables, "labels").filter(f"NOT {_HOLDOUT_FILTER}")
    return fit_toxicity_model(_read_documents(spark, tables), labels)


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents to 16 shards in random order and return each one's shard and slot.

    The balancing strategy (``law``) is ``rows``: shard sizes differ by at most one document.
    ``size`` is the text's byte length plus one, and ``text_crc32`` is the checksum of the text as
    read back. ``grown_shard`` is null because adding a shard moves every shard boundary. A null
    text has zero bytes and a checksum of zero.
    """
    path = create_work_folder(spark, "shards") / "documents"
    return write_shards(
        read_corpus_table(spark, tables, "documents"), path, SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles.

    ``items`` lists the matching item ids. ``containment`` is the maximum over them, or zero.
    """
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return with_benchmark_matches(_read_documents(spark, tables), benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "array_join(matches.item_id, ',') AS items",
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (Hamming distance <= 2)."""
    return near_duplicate_groups(_read_documents(spark, tables)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = with_toxicity(
        _read_documents(spark, tables), train_toxicity_model(spark, tables)
    )
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def word_piece_counts(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces and out-of-vocabulary words."""
    pieces = WordPieces.load(get_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    return with_token_counts(_read_documents(spark, tables), pieces).drop("text")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in :data:`URL_RULES` and verdict."""
    pages = read_corpus_table(spark, tables, "pages")
    verdicts = with_url_verdicts(pages, map(UrlRule.parse, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans and its match count for each base kind.

    ``spans`` lists ``kind:start:end`` entries, including learned identifiers. ``base_sha256`` is
    the digest of that list with learned identifiers excluded.
    """

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans_expr = f"filter(spans, s -> s.kind <> '{LEARNED_KIND}')"
    return with_pii_spans(_read_documents(spark, tables)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = BpeVocabulary.load(get_tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = with_round_trip(_read_documents(spark, tables), vocabulary)
    return encoded.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    scored = score_quality(
        _read_documents(spark, tables), read_corpus_table(spark, tables, "labels")
    )
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return per-document statistics."""
    return remove_repeated_passages(_read_documents(spark, tables)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents").select("doc_id", "text")
