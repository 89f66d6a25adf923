"""End-to-end tests for the daily ingest job and the sink maintenance jobs."""

import logging
from datetime import datetime, timedelta

import pytest

from fieldfix import errors, schemas
from fieldfix.operators.summaries import (
    RUN_SUMMARIES,
    change_calendar,
    country_counts,
    level_counts,
)
from fieldfix.operators.upsert import UpsertCounts
from fieldfix.plans import maintenance, runs_sql, timeline
from fieldfix.plans.ingest import IngestOptions, parse_batch_id, run_ingest
from fieldfix.plans.runs import working_sinks
from fieldfix.plans.trials import build_full_load, trial_clean
from fieldfix.sinks.parquet import ParquetSinks
from fieldfix.sinks.table import ParquetTable
from fieldfix.sources.tables import TrialSource, read_table
from tests.builders import (
    HALF_PLACED,
    PRAIRIE,
    UNPLACED,
    make_history_row,
    make_trial,
    make_coordinate_attributes,
)
from tests.helpers import assert_same_rows, make_df, run_sql, collect_sorted_tuples

WATERMARK = datetime(2025, 6, 1)
AFTER_WATERMARK = datetime(2025, 6, 2)
STRICT_OPTIONS = IngestOptions(strict=True)


def run(spark, tables, sinks, options=None, batch_id="9001"):
    return run_ingest(TrialSource.from_parquet(spark, tables), sinks, batch_id, options)


def versions(sinks):
    return [
        table.versions.current()
        for table in (sinks.staging, sinks.unified, sinks.history)
    ]


def test_batch_id_is_trimmed():
    assert [parse_batch_id(text) for text in (" 42\n", "+7", "-1")] == [42, 7, -1]


@pytest.mark.parametrize(
    "text", ["", "4.0", "1_000", "1e3", "٣", "7; DROP", str(2**63)]
)
def test_batch_id_must_be_an_integer(text):
    with pytest.raises(errors.BatchIdError):
        parse_batch_id(text)


def test_lookback_cannot_be_negative():
    with pytest.raises(ValueError, match="negative"):
        IngestOptions(lookback=timedelta(seconds=-1))


def test_full_load_then_incremental_load_then_noop(spark, build):
    sinks = working_sinks(spark)
    first_run = run(
        spark,
        build(ensayo=[make_trial(1, WATERMARK), make_trial(2)]),
        sinks,
        batch_id="1",
    )
    assert (first_run.mark, first_run.staged) == (None, 2)
    assert first_run.history == first_run.unified == UpsertCounts(inserted=2)

    updated_trials = [
        make_trial(trial_id, AFTER_WATERMARK, id_localidad=PRAIRIE)
        for trial_id in (1, 2, 3)
    ]
    tables = build(ensayo=updated_trials)
    second_run = run(spark, tables, sinks, batch_id="2")
    assert (second_run.mark, second_run.staged) == (WATERMARK, 3)
    assert (
        second_run.history == second_run.unified == UpsertCounts(inserted=1, replaced=1)
    )
    expected = [(1, "USA", 2), (2, "ARGENTINA", 1), (3, "USA", 2)]
    assert (
        collect_sorted_tuples(
            sinks.history.read().select("id_ensayo", "pais", "id_download_batch")
        )
        == expected
    )

    versions_before = versions(sinks)
    assert run(spark, tables, sinks, batch_id="3").staged == 0
    assert versions(sinks) == versions_before
    assert sinks.staging.read().count() == 3


def test_watermark_is_none_when_history_has_no_updated_at(spark, build):
    tables = build(
        ensayo=[make_trial(1), make_trial(2)], ensayo_historico=[make_history_row(1)]
    )
    result = run(spark, tables, working_sinks(spark, tables))
    assert (result.mark, result.staged, result.history) == (
        None,
        2,
        UpsertCounts(inserted=1),
    )


@pytest.mark.parametrize(
    "step", ["check_staging", "publish_unified", "publish_history"]
)
def test_interrupted_run_can_be_retried(spark, monkeypatch, awkward, step):
    def interrupt(*_):
        raise InterruptedError

    failing_sinks = working_sinks(spark, awkward)
    monkeypatch.setattr(failing_sinks, step, interrupt)
    with pytest.raises(InterruptedError):
        run(spark, awkward, failing_sinks)
    assert_same_rows(
        failing_sinks.history.read(), read_table(spark, awkward, schemas.HISTORY)
    )

    sinks = ParquetSinks(spark, failing_sinks.folder)
    run(spark, awkward, sinks)
    assert_same_rows(sinks.history.read(), run_sql(awkward, runs_sql.HISTORY_AFTER_RUN))
    assert_same_rows(sinks.unified.read(), run_sql(awkward, runs_sql.UNIFIED_AFTER_RUN))


def test_check_staging_rejects_duplicate_keys(spark):
    sinks = working_sinks(spark)
    sinks.stage(
        make_df(
            spark,
            schemas.STAGING.ddl,
            [make_history_row(1), make_history_row(1, -61.0)],
        )
    )
    with pytest.raises(errors.DuplicateKeyError):
        sinks.check_staging()


@pytest.mark.parametrize(
    ("trials", "attributes", "error"),
    [
        (
            [make_trial(1)],
            make_coordinate_attributes(1, "-60,5", "-33"),
            errors.InvalidNumberError,
        ),
        ([], [], errors.NoValidRowsError),
        (
            [make_trial(1, id_localidad=UNPLACED), make_trial(0)],
            [],
            errors.NoValidRowsError,
        ),
        (
            [make_trial(1), make_trial(2, id_localidad=HALF_PLACED)],
            [],
            errors.CoordinatesError,
        ),
        ([make_trial(1), make_trial(1, AFTER_WATERMARK)], [], errors.DuplicateKeyError),
    ],
)
def test_strict_run_fails_before_writing(
    spark, build, tmp_path, trials, attributes, error
):
    tables = build(ensayo=trials, ensayo_dato_complementario=attributes)
    with pytest.raises(error):
        run(spark, tables, ParquetSinks(spark, str(tmp_path)), STRICT_OPTIONS)
    assert not list(tmp_path.iterdir())


def test_strict_run_succeeds_when_all_points_are_out_of_range(spark, build):
    tables = build(
        ensayo=[make_trial(1)],
        ensayo_dato_complementario=make_coordinate_attributes(1, "-200", "-33"),
    )
    result = run(spark, tables, working_sinks(spark), STRICT_OPTIONS)
    assert (result.staged, result.counters["verdict"]) == (0, "nothing_to_ingest")


def test_counters_quarantine_and_summaries_cover_only_current_batch(
    spark, build, tmp_path, caplog
):
    changed_trials = [
        make_trial(2, AFTER_WATERMARK),
        make_trial(2, AFTER_WATERMARK),
        make_trial(3, AFTER_WATERMARK, id_localidad=UNPLACED),
    ]
    tables = build(
        ensayo=[make_trial(1, WATERMARK, id_localidad=PRAIRIE), *changed_trials],
        ensayo_dato_complementario=make_coordinate_attributes(2, "-33.25", "-60.5"),
        ensayo_historico=[make_history_row(1, updated_at=WATERMARK)],
    )
    options = IngestOptions(
        strict=True, quarantine=str(tmp_path), summaries=str(tmp_path)
    )
    with caplog.at_level(logging.WARNING, "fieldfix"):
        counters = run(spark, tables, working_sinks(spark, tables), options).counters

    expected = {
        "fetched": 3,
        "repeated": 1,
        "no_coordinates": 1,
        "swapped": 1,
        "staged": 1,
    }
    assert expected.items() <= counters.items()
    assert "USA has no trials" in caplog.text
    assert "ARGENTINA" not in caplog.text

    def read_output(table):
        return ParquetTable(spark, str(tmp_path), table).read()

    quarantined_df = read_output(schemas.QUARANTINE).select("id_ensayo", "reason")
    assert collect_sorted_tuples(quarantined_df) == [(3, "no_coordinates")]
    assert collect_sorted_tuples(read_output(schemas.LEVEL_COUNTS)) == [("ensayo", 1)]
    assert collect_sorted_tuples(read_output(schemas.DAY_COUNTS)) == [
        (AFTER_WATERMARK.date(), 1)
    ]
    assert collect_sorted_tuples(read_output(schemas.MARKERS).select("popup")) == [
        ("Location: (-33.25, -60.5)<br>",)
    ]
    assert [
        len(collect_sorted_tuples(read_output(table))) for table, _ in RUN_SUMMARIES
    ] == [27, 1, 5, 1, 1]


def test_default_run_logs_row_counts_and_warns_of_missing_countries(
    spark, build, caplog
):
    tables = build(
        ensayo=[
            make_trial(1),
            make_trial(2, id_localidad=UNPLACED),
            make_trial(3, id_localidad=PRAIRIE),
        ],
        ensayo_dato_complementario=make_coordinate_attributes(3, "-200", "41"),
    )
    with caplog.at_level(logging.INFO, "fieldfix"):
        counters = run(spark, tables, working_sinks(spark)).counters
    assert counters["absent_countries"] == ["BRASIL", "URUGUAY", "PARAGUAY"]
    assert "3 fetched" in caplog.text
    assert "1 no_coordinates" in caplog.text
    assert "BRASIL has no trials" in caplog.text


@pytest.mark.parametrize("summarise", [country_counts, level_counts, change_calendar])
def test_small_summaries_are_sorted_by_key(spark, nothing_is_small, sample, summarise):
    keys = [
        row[0]
        for row in summarise(read_table(spark, sample, schemas.HISTORY)).collect()
    ]
    assert len(keys) > 3
    assert keys == sorted(keys)


def test_merge_versions_orders_late_arriving_version_and_is_idempotent(
    spark, build, tmp_path
):
    history_rows = [
        make_history_row(1, updated_at=AFTER_WATERMARK),
        make_history_row(2),
    ]
    tables = build(
        ensayo=[make_trial(1, WATERMARK), make_trial(1, AFTER_WATERMARK)],
        ensayo_historico=history_rows,
    )
    table = ParquetTable(spark, str(tmp_path), schemas.TRIAL_VERSIONS)
    timeline.initialise_versions(table, read_table(spark, tables, schemas.HISTORY))
    assert [
        timeline.merge_versions(table, trial_clean(spark, tables)) for _ in range(2)
    ] == [2, 0]
    versions_df = table.read().select(
        "id_ensayo", "version_number", "valid_to", "id_download_batch"
    )
    assert collect_sorted_tuples(versions_df) == [
        (1, 1, AFTER_WATERMARK, 9001),
        (1, 2, None, 1),
        (2, 1, None, 1),
    ]


def test_by_bounds_option_fixes_points_that_standard_repair_mislocates(spark, build):
    raw_coordinates = {
        1: ("60.5", "33.25"),
        2: ("93.5", "41.5"),
        3: ("-10", "20"),
        4: ("-200", "-33"),
    }
    tables = build(
        ensayo=[
            make_trial(1),
            make_trial(2, id_localidad=PRAIRIE),
            make_trial(3),
            make_trial(4),
        ],
        ensayo_dato_complementario=[
            row
            for n, xy in raw_coordinates.items()
            for row in make_coordinate_attributes(n, *xy)
        ],
    )
    sinks = working_sinks(spark)
    counters = run(
        spark, tables, sinks, IngestOptions(by_bounds=True, report=True)
    ).counters
    points_df = sinks.history.read().select("id_ensayo", "longitud", "latitud")
    assert collect_sorted_tuples(points_df) == [
        (1, -60.5, -33.25),
        (2, -93.5, 41.5),
        (3, -10, -20),
    ]
    assert (counters["staged"], counters["out_of_range"]) == (3, 1)


def test_resync_history_matches_full_load(spark, awkward):
    history = working_sinks(spark, awkward).history
    full_load_df = build_full_load(spark, awkward)
    maintenance.resync_history(history, full_load_df)
    assert_same_rows(
        history.read().drop("id_download_batch"), full_load_df.drop("id_download_batch")
    )
    actions_df = (
        maintenance.resync_history(history, full_load_df)
        .select("merge_action")
        .distinct()
    )
    assert collect_sorted_tuples(actions_df) == [("unchanged",)]


def test_resync_unified_affects_only_trials_feed(spark, awkward):
    sinks = working_sinks(spark, awkward)
    maintenance.resync_unified(sinks)
    expected_sql = f"""FROM ensayo_unificado WHERE fuente <> 'TRIALS' UNION ALL
        {runs_sql.to_unified_sql("ensayo_historico")} WHERE fuente = 'TRIALS'"""
    assert_same_rows(sinks.unified.read(), run_sql(awkward, expected_sql))


def test_purge_deletes_retired_trials_only_from_trials_feed(spark, awkward):
    sinks = working_sinks(spark, awkward)
    trials_df = read_table(spark, awkward, schemas.TRIALS)
    assert maintenance.purge_retired(sinks, trials_df).count() > 0
    active_filter = "IN (SELECT id FROM ensayo WHERE activo = 1)"
    history_sql = f"FROM ensayo_historico WHERE id_ensayo {active_filter}"
    unified_sql = (
        f"FROM ensayo_unificado WHERE id_ensay {active_filter} OR fuente <> 'TRIALS'"
    )
    assert_same_rows(sinks.history.read(), run_sql(awkward, history_sql))
    assert_same_rows(sinks.unified.read(), run_sql(awkward, unified_sql))
    assert maintenance.purge_retired(sinks, trials_df).count() == 0


def test_repair_unified_is_idempotent(spark, awkward):
    sinks = working_sinks(spark, awkward)
    assert maintenance.repair_unified(sinks) != UpsertCounts()
    assert maintenance.repair_unified(sinks) == UpsertCounts()
