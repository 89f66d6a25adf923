"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bä çu ño".split()

# Synthetic edge cases: null, empty, whitespace-only, Unicode and repetitive texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ǅ ß ſ K",
    "no\u00a0break\u2003em\u0085next\u200bzero\x1cfile\x00nul",
    "日本語のテキスト、句読点。 😀😀 𝔘𝔫𝔦 e\u0301",
    "it's we'll I'M they've 'd ''s x're'll '",
    "a" * 3_000,
    "ab " * 400,
    "line\nline\r\nline\n\n \n \nline",
    "!!! ### --- ???",
]

# Column names that operators use internally, for testing name collisions.
CLASHING_NAMES = """
    id doc variant key print hash size record bucket rank position copy count label row start end
    shard slot matches spans score predicted host path rule verdict n_words n_tokens token_ids kept
    fingerprint component_id _key0 _key1 _fields _spans _found _matches _more _before _redacted
""".split() + ["odd.name with `marks`"]


def generate_prose(seed, words):
    """Generate seeded random text of ``words`` synthetic words, with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([" "] * 11 + [".\n"])
        for _ in range(words)
    ).strip()


def make_documents(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at zero."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_corpus(folder, texts, toxic=(), quality=(), benchmark=(), urls=()):
    """Write the four corpus tables. ``toxic`` and ``quality`` map document IDs to labels."""
    toxic, quality = dict(toxic), dict(quality)
    labelled_ids = sorted({*toxic, *quality})

    def make_ids(values):
        return pa.array(range(len(values)), pa.int64())

    tables = {
        "documents": {
            "doc_id": make_ids(texts),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(["made-up"] * len(texts), pa.string()),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        },
        "labels": {
            "doc_id": pa.array(labelled_ids, pa.int64()),
            "quality": pa.array(map(quality.get, labelled_ids), pa.int32()),
            "toxic": pa.array(map(toxic.get, labelled_ids), pa.int32()),
        },
        "benchmark": {
            "item_id": make_ids(benchmark),
            "text": pa.array(benchmark, pa.string()),
        },
        "pages": {"page_id": make_ids(urls), "url": pa.array(urls, pa.string())},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder):
    """Read the documents table in ``folder`` as a mapping from document ID to text."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
