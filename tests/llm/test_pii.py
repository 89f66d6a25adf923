"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfix.llm import queries
from fieldfix.llm.pii import BootstrapConfig, redact_personal_data, with_pii_spans
from fieldfix.llm.pii_mentions import BASE_KINDS, find_base_matches
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
    write_corpus,
)

FRAGMENTS = [*"0123456789@.+- ()aé_\n", "255", "256"]
FRAGMENTS += ["a@b.c", "1.2.3.4", "4111111111111111", "+49 30"]


def is_valid_card_number(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_pii_matches(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: is_valid_card_number(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_learned_matches(spark, texts, **options):
    rows = collect_dicts(
        with_pii_spans(make_documents(spark, texts), BootstrapConfig(**options))
    )
    spans = ((row["text"], span) for row in rows for span in row["spans"])
    return {
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == "learned"
    }


def make_bootstrapping_corpus():
    """Build a corpus that requires two bootstrapping passes.

    Phone numbers support the cue "ring", which matches pager IDs. Those in turn
    support the cue "beep", which matches a badge ID.
    """
    lines = [f"ring +1 202 555 01{n:02}" for n in range(30)]
    lines += [f"{cue} PG-{n}000" for n in range(1, 9) for cue in ("ring", "Beep:")]
    lines += ["beep BADGE_77731", "é BADGE_77731.", "the 2020-01-01"]
    lines += [f"the u{n}@example.com" + " the end" * 12 for n in range(9)]
    lines += [f"invoice INV-{n}555" for n in range(9)]
    return [
        f"{generate_prose(n, 30)} x{n} {line} y{n} {generate_prose(-n, 30)}"
        for n, line in enumerate(lines)
    ]


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_matcher_agrees_with_reference_regexes(text):
    data = text.encode()
    assert list(find_base_matches(data)) == reference_pii_matches(
        data.decode("latin-1")
    )


def test_matcher_handles_long_character_runs_in_linear_time():
    text = (
        b"a" * 10**6
        + b"@ "
        + b"7" * 10**6
        + b" @" * 10**5
        + b" 1.2.3."
        + b"0" * 10**5
        + b"4"
    )
    assert [kind for kind, *_ in find_base_matches(text)] == ["ip"]


def test_query_reports_base_spans_in_code_points(spark, sample, tmp_path):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "😀".join(rng.choices(FRAGMENTS, k=3)) for _ in range(50)
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    for folder in (sample, write_corpus(tmp_path, texts)):
        texts_by_id = read_texts(folder)
        rows = collect_dicts(queries.personal_data(spark, folder))
        assert len(rows) == len(texts_by_id)
        for row in rows:
            spans = sorted(
                reference_pii_matches(texts_by_id[row["doc_id"]] or ""),
                key=lambda span: span[1],
            )
            serialized_spans = [":".join(map(str, span)) for span in spans]
            assert (
                row["base_sha256"]
                == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
            )
            assert [
                s for s in row["spans"].split(",") if s.startswith(BASE_KINDS)
            ] == serialized_spans
            assert all(
                row[f"n_{k}"] == sum(span[0] == k for span in spans) for k in BASE_KINDS
            )


@pytest.mark.parametrize("is_large", [False, True])
def test_bootstrapping_learns_identifiers_transitively(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    assert find_learned_matches(spark, make_bootstrapping_corpus()) == {
        "BADGE_77731",
        *(f"PG-{n}000" for n in range(1, 9)),
    }


def test_single_pass_learns_only_first_hop_identifiers(spark):
    assert find_learned_matches(spark, make_bootstrapping_corpus(), passes=1) == {
        f"PG-{n}000" for n in range(1, 9)
    }


def test_pattern_support_counts_seed_values_but_not_duplicates(spark):
    texts = ["ring +1 202 555 0100"] * 50 + ["ring PG-1000", 'Token = "abc123456"']
    texts += [f"staff E{n}0000" for n in range(5)]
    assert find_learned_matches(spark, texts) == {"abc123456"}
    seeds = [f"e{n}0000" for n in range(4)]
    assert find_learned_matches(spark, texts, seed_values=seeds, seed_cues=()) == {
        f"E{n}0000" for n in range(5)
    }


def test_redaction_replaces_only_pii_spans(spark):
    raw_text = "😀 a.b@example.org, 10.0.0.1@example.org é 4111 1111 1111 1111! +1 (202) 555-0100"
    expected_text = "😀 [EMAIL], [EMAIL] é [CARD]! [PHONE]"
    long_text = generate_prose(1, 400_000)

    def make_docs_df(text):
        input_rows = [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, text)] * 2,
            (1, text),
            (2, f"{long_text} {text}"),
        ]
        return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))

    redacted_df = redact_personal_data(make_docs_df(raw_text))
    assert redacted_df.columns == make_docs_df(expected_text).columns
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        make_docs_df(expected_text)
    )
