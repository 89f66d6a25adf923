"""Tests that streaming jobs handle out-of-order data and recover from a failure at any write."""

import re
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldfix.errors import MissingColumnsError
from fieldfix.plans import runs_sql
from fieldfix.plans.history import sink_reconciliation
from fieldfix.plans.ingest import run_ingest
from fieldfix.schemas import ATTRIBUTES, HISTORY, TRIALS, UNIFIED
from fieldfix.sinks.parquet import ParquetSinks
from fieldfix.sinks.versions import VersionLog
from fieldfix.sources.tables import TrialSource
from fieldfix.streaming import jobs, replays, replays_sql
from fieldfix.streaming.runner import read_stream
from tests.builders import make_trial, make_coordinate_attributes
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

BATCH_ID_COLUMN = "id_download_batch"
FIRST_LOAD_SQL = (
    f"SELECT * EXCLUDE ({BATCH_ID_COLUMN}) FROM ({runs_sql.HISTORY_AFTER_FIRST_LOAD})"
)

# Job name -> (source table, SQL for the expected result, table writes per micro-batch).
JOBS = {
    "continuous_ingest": (TRIALS, FIRST_LOAD_SQL, 3),
    "quality_counters": (TRIALS, replays_sql.OUTCOMES_PER_COUNTRY, 1),
    "latest_trials": (TRIALS, replays_sql.LATEST_TRIALS, 1),
    "change_calendar": (TRIALS, replays_sql.CHANGES_PER_DAY, 1),
    "coordinate_pairs": (ATTRIBUTES, replays_sql.ENTERED_COORDINATE_PAIRS, 2),
    "map_locations": (UNIFIED, replays_sql.LOCATIONS_OF_ALL_FEEDS, 2),
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_continuous_ingest_matches_full_load(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = replays.stream_ingest_upsert(spark, data_dir).toArrow()
    assert history[BATCH_ID_COLUMN].null_count == 0
    assert_same_rows(
        history.drop_columns(BATCH_ID_COLUMN), run_sql(data_dir, FIRST_LOAD_SQL)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_output_is_exactly_once_despite_failure_after_each_write(
    spark, monkeypatch, awkward, tmp_path, name
):
    table, expected_sql, writes_per_batch = JOBS[name]
    job_factory = getattr(jobs, name)
    if name in ("continuous_ingest", "quality_counters"):
        job_factory = partial(
            job_factory, read_source=lambda: TrialSource.from_parquet(spark, awkward)
        )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    original_publish = VersionLog.publish

    def publish_then_fail(version_log, version):
        original_publish(version_log, version)
        raise InterruptedError("stopped before the stream could log the batch")

    monkeypatch.setattr(VersionLog, "publish", publish_then_fail)

    def create_job():
        return job_factory(read_stream(spark, str(input_dir), table, 1), str(tmp_path))

    # The second half arrives first, including exact duplicates of rows in the first half.
    rows = pq.read_table(table.path_in(awkward))
    midpoint = len(rows) // 2
    for i, batch in enumerate([rows[midpoint:], rows[:midpoint]]):
        pq.write_table(batch, input_dir / f"{i}.parquet")
        for _ in range(writes_per_batch):
            with pytest.raises(StreamingQueryException, match="stopped before"):
                create_job().catch_up()
    job = create_job()
    job.catch_up()
    assert_same_rows(
        job.table.read().drop(BATCH_ID_COLUMN), run_sql(awkward, expected_sql)
    )


def test_coordinate_join_pairs_latitudes_only_with_longitudes_of_same_trial(spark):
    rows = [
        (1, "latitude", -33.0, 0),
        (1, "latitude", -34.0, 0),
        (1, "longitude", -60.5, 0),
    ]
    coordinates_df = make_df(spark, jobs.ENTERED_COORDINATES.ddl, rows)
    pairs_df = jobs.join_coordinate_pairs(coordinates_df, coordinates_df)
    assert re.search(
        r"Join \[.*\], \[id_ensayo#\w+, part#\w+\], Inner", get_physical_plan(pairs_df)
    )
    assert collect_sorted_tuples(pairs_df) == [
        (1, -34.0, -60.5, False),
        (1, -33.0, -60.5, False),
    ]


def test_continuous_ingest_reads_details_added_after_start(spark, build, tmp_path):
    input_dir = tmp_path / "inbox"
    source_dirs = [build()]
    input_dir.mkdir()
    stream = read_stream(spark, str(input_dir), TRIALS, 1)
    job = jobs.continuous_ingest(
        stream, str(tmp_path), lambda: TrialSource.from_parquet(spark, source_dirs[-1])
    )
    query = job.start()
    try:
        source_dirs.append(
            build(
                ensayo_dato_complementario=make_coordinate_attributes(
                    1, "-60.5", "-33.25"
                )
            )
        )
        pq.write_table(
            make_arrow_table(TRIALS.types, [make_trial(1)]),
            tmp_path / "delivery.parquet",
        )
        (tmp_path / "delivery.parquet").rename(input_dir / "delivery.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.table.read().select("longitud", "latitud")) == [
        (-60.5, -33.25)
    ]


def test_read_stream_raises_on_missing_required_column(spark, tmp_path):
    rows = make_arrow_table(TRIALS.types, [make_trial(1)]).drop_columns("activo")
    pq.write_table(rows, tmp_path / "delivery.parquet")
    with pytest.raises(MissingColumnsError, match="activo"):
        read_stream(spark, str(tmp_path), TRIALS, 1)


@pytest.mark.parametrize("earlier", [1, 2])
def test_new_file_with_missing_column_fails_job_until_fixed(
    spark, configure, tmp_path, earlier
):
    # With two earlier files, the file with the missing column is listed in a compacted source log.
    configure({"spark.sql.streaming.fileSource.log.compactInterval": 3})
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    job = jobs.latest_trials(
        read_stream(spark, str(input_dir), TRIALS, 1), str(tmp_path)
    )
    for i in range(earlier):
        pq.write_table(
            make_arrow_table(TRIALS.types, [make_trial(i)]), input_dir / f"{i}.parquet"
        )
    job.catch_up()

    new_rows = make_arrow_table(TRIALS.types, [make_trial(9)])
    pq.write_table(new_rows.drop_columns("activo"), input_dir / "late.parquet")
    with pytest.raises(MissingColumnsError, match="activo .*late.parquet"):
        job.catch_up()
    assert job.table.read().count() == earlier

    pq.write_table(new_rows, input_dir / "late.parquet")
    job.catch_up()
    assert collect_sorted_tuples(job.table.read().select("id", "activo", "deliveries"))[
        earlier:
    ] == [(9, 1, 1)]


def test_sinks_are_consistent_after_partial_stream_write_and_batch_ingest(
    spark, monkeypatch, build, tmp_path
):
    updates = [(1, 1), (2, 2), (1, 3), (3, 4), (4, 5)]
    rows = [make_trial(trial_id, datetime(2025, 6, day)) for trial_id, day in updates]
    source = TrialSource.from_parquet(spark, build(ensayo=rows))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sinks = ParquetSinks(spark, str(tmp_path))
    stream = read_stream(spark, str(input_dir), TRIALS, 1)
    job = jobs.continuous_ingest(stream, sinks.folder, lambda: source)
    pq.write_table(
        make_arrow_table(TRIALS.types, rows[:2]), input_dir / "first.parquet"
    )
    job.catch_up()

    original_publish = VersionLog.publish

    def fail_on_history_publish(version_log, version):
        if version_log.root.path.endswith(HISTORY.name):
            raise InterruptedError("stopped between the writes")
        original_publish(version_log, version)

    pq.write_table(
        make_arrow_table(TRIALS.types, rows[2:4]), input_dir / "second.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between"
    ):
        patch.setattr(VersionLog, "publish", fail_on_history_publish)
        job.catch_up()
    assert (sinks.history.read().count(), sinks.unified.read().count()) == (2, 3)

    for step in (partial(run_ingest, source, sinks, "9001"), job.catch_up):
        step()
        assert sinks.history.read().count() == 4
        assert collect_sorted_tuples(sink_reconciliation(spark, sinks.folder)) == []


def test_job_preserves_session_config(spark, empty):
    original_conf = spark.conf.getAll
    replays.stream_trial_latest(spark, empty)
    assert spark.conf.getAll == original_conf
