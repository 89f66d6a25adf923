"""Tests for consecutive ingest runs that share one fetched backlog. All rows are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest

from fieldfix.functions.times import change_time, timestamp_ntz_literal
from fieldfix.operators.extract import fetch, fetch_backlog
from fieldfix.plans import runs, runs_sql
from fieldfix.plans.ingest import IngestOptions, run_ingest
from fieldfix.sources.tables import SOURCE_TABLES, TrialSource
from tests.builders import (
    PRAIRIE,
    make_history_row,
    make_site,
    make_trial,
    make_coordinate_attributes,
)
from tests.helpers import (
    assert_same_rows,
    with_read_counter,
    run_sql,
    collect_sorted_tuples,
)

MAY, JUNE, JULY, AUGUST, SEPTEMBER = (
    datetime(2025, month, 1) for month in range(5, 10)
)

# Covers nulls, duplicates, versions on both sides of a cutoff, an update in the same second as
# the watermark, and invalid IDs.
EDGE_CASE_SOURCE = {
    "ensayo": [
        make_trial(1, JUNE.replace(microsecond=5)),
        make_trial(2, MAY),
        make_trial(2, JULY),
        make_trial(2, JULY),
        make_trial(2, SEPTEMBER, id_localidad=PRAIRIE),
        make_trial(3, created_at=AUGUST),
        make_trial(4, created_at=None),
        make_trial(5, JULY, id_localidad=None),
        make_trial(6, SEPTEMBER, activo=None),
        make_trial(7, MAY),
        make_trial(None, JULY),
    ],
    "ensayo_dato_complementario": [
        *make_coordinate_attributes(1, "-60.5", None),
        *[(2, 2, " 7", 1)] * 2,
        (3, 1, "7", 1),
        (3, 2, "none", 1),
        (3, 2, None, 1),
        (None, 2, "7", 1),
        (7, 2, "8", 1),
    ],
    "fecha_ensayo": [
        (2, 1, 1, MAY),
        (2, 1, 1, MAY),
        (3, 1, 1, None),
        (None, 1, 1, MAY),
    ],
    "lote": [
        make_site(7, -61.0, -34.0),
        make_site(7, -62.0, -35.0),
        make_site(8, -63.0, None),
        make_site(None, 1, 1),
    ],
    "establecimiento": [make_site(7, -64.0, -36.0)],
}


def assert_same_sinks(actual, expected):
    for name in ("staging", "history", "unified"):
        assert_same_rows(getattr(actual, name).read(), getattr(expected, name).read())


@pytest.mark.parametrize("is_large", [False, True])
def test_catch_up_reads_each_source_table_once(
    spark, request, monkeypatch, awkward, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    source = TrialSource.from_parquet(spark, awkward)
    instrumented = {
        name: with_read_counter(getattr(source, name)) for name in SOURCE_TABLES
    }
    source = replace(source, **{name: df for name, (df, _) in instrumented.items()})
    monkeypatch.setattr(TrialSource, "from_parquet", lambda *_: source)

    run_log = runs.ingest_consecutive_runs(spark, awkward)
    assert_same_rows(run_log, run_sql(awkward, runs_sql.CATCH_UP_LOG))
    assert {
        name: get_read_count() for name, (_, get_read_count) in instrumented.items()
    } == dict.fromkeys(instrumented, 1)


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_history_row(1, updated_at=JUNE.replace(microsecond=9))] * 2
        + [make_history_row(3)],
    ],
    ids=["no mark", "repeated id"],
)
def test_catch_up_matches_separate_runs_on_edge_case_rows(
    spark, monkeypatch, build, history
):
    tables = build(**EDGE_CASE_SOURCE, ensayo_historico=history)
    source = TrialSource.from_parquet(spark, tables)
    separate_sinks, catch_up_sinks = (
        runs.working_sinks(spark, tables) for _ in range(2)
    )
    cutoffs, expected = (MAY, AUGUST, None), []
    for batch_id, cutoff in enumerate(cutoffs, start=9001):
        trials = (
            source.trials.filter(change_time() < timestamp_ntz_literal(cutoff))
            if cutoff
            else source.trials
        )
        options = IngestOptions(report=False)
        run = run_ingest(
            replace(source, trials=trials), separate_sinks, str(batch_id), options
        )
        counts = (run.staged, run.history.inserted, run.history.replaced)
        expected.append(
            (batch_id, run.mark, *counts, separate_sinks.history.read().count())
        )
    assert [row[2] > 0 for row in expected] == [False, True, True]

    monkeypatch.setattr(runs, "working_sinks", lambda *_: catch_up_sinks)
    assert (
        collect_sorted_tuples(
            runs.ingest_consecutive_runs(spark, tables, cutoffs).drop("ignored")
        )
        == expected
    )
    assert_same_sinks(catch_up_sinks, separate_sinks)


def test_ingest_from_backlog_matches_direct_ingest(spark, build):
    tables = build(
        **EDGE_CASE_SOURCE, ensayo_historico=[make_history_row(1, updated_at=JULY)]
    )
    source = TrialSource.from_parquet(spark, tables)
    direct_sinks, backlog_sinks = (runs.working_sinks(spark, tables) for _ in range(2))
    assert run_ingest(fetch_backlog(source, MAY), backlog_sinks, "2") == run_ingest(
        source, direct_sinks, "2"
    )
    assert_same_sinks(backlog_sinks, direct_sinks)


def test_fetch_from_backlog_filters_large_site_table_to_referenced_sites(spark, build):
    tables = build(
        ensayo=[make_trial(1, MAY), make_trial(2, JULY), make_trial(3, SEPTEMBER)],
        ensayo_dato_complementario=[
            (trial_id, 2, str(trial_id), 1) for trial_id in (1, 2, 3)
        ],
        lote=[make_site(site_id, -61.0, -34.0) for site_id in (1, 2, 3)],
    )
    source = replace(TrialSource.from_parquet(spark, tables), has_few_sites=False)
    backlog = fetch_backlog(source, JUNE)
    assert collect_sorted_tuples(backlog.sites.select("site_id")) == [(2,), (3,)]
    assert collect_sorted_tuples(
        fetch(backlog, AUGUST, one_pass=True).sites.select("site_id")
    ) == [(3,)]
