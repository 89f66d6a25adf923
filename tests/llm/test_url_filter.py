import random

import duckdb
import pyarrow as pa
import pytest

from fieldfix.llm import queries, queries_sql
from fieldfix.llm.url_filter import UrlRule, with_url_verdicts
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_dicts
from tests.llm.corpus import with_clashing_columns, write_corpus

# Synthetic URLs used as test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "http://example.net#/en/",
    "HTTP://WWW.EXAMPLE.NET/en/1",
    "http://example.net/EN/1",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:80/",
    "http://user@example.com/de/",
    "http://ÄRZTE.example.com/de/x?to=http://a.org/fr/",
    "http://net/",
    "http://.net//",
    "http://a.org./fr/",
    "http://a\nb.org/fr/\n",
    "http://" + "a." * 20_000 + "org/fr/" + "b/" * 20_000,
]


def run_reference_sql(corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
        return pa.table(connection.sql(queries_sql.URL_VERDICTS))


def test_query_matches_reference_sql(spark, sample, tmp_path):
    for corpus_dir in (sample, write_corpus(tmp_path, [], urls=EDGE_CASE_URLS)):
        assert_same_rows(
            queries.url_verdicts(spark, corpus_dir), run_reference_sql(corpus_dir)
        )


def test_query_avoids_shuffle_and_prunes_html_column(spark, sample):
    plan = get_physical_plan(queries.url_verdicts(spark, sample))
    assert "Exchange" not in plan
    assert "html" not in plan


@pytest.mark.parametrize("trie_characters", [10**6, 150])
def test_trie_lookup_matches_linear_scan_of_rules(spark, trie_characters):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path(3, 5))
        for _ in range(70)
    ]
    pages = make_df(
        spark,
        "url string",
        [("x://" + "".join(generate_host_and_path(4, 7)),) for _ in range(2_000)],
    )
    rows = collect_dicts(
        with_url_verdicts(pages, rules, "block", trie_characters=trie_characters)
    )
    assert len(rows) == 2_000
    for row in rows:
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{row['host']}".endswith(f".{rule.host}")
            and row["path"].startswith(rule.path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_block_rule_wins_ties_and_other_columns_are_preserved(spark):
    pages = with_clashing_columns(make_df(spark, "url string", [("http://a.b/c",)] * 2))
    rules = map(UrlRule.parse, ["allow a.b/", "block A.B/", "allow a.b/"])
    rows = collect_dicts(with_url_verdicts(pages, rules))
    actual = [(row["rule"], row["verdict"], row["_matches"]) for row in rows]
    assert actual == [("a.b/", "block", "_matches")] * 2
    assert {row["verdict"] for row in collect_dicts(with_url_verdicts(pages, []))} == {
        "allow"
    }


@pytest.mark.parametrize("line", ["deny a.b/", "block /path", "block"])
def test_rejects_malformed_rules(line):
    with pytest.raises(ValueError):
        UrlRule.parse(line)
