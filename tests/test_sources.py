"""Tests for multi-file tables and catalog tables with timezone-aware timestamps or numeric strings."""

import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from fieldfix import footers
from fieldfix.errors import InvalidNumberError, MissingColumnsError
from fieldfix.operators.extract import filter_changed_since, extract_trials, fetch
from fieldfix.plans import runs_sql
from fieldfix.plans.ingest import IngestOptions, run_ingest
from fieldfix.plans.runs import ingest_with_merge_actions, working_sinks
from fieldfix.schemas import TRIALS
from fieldfix.sources.tables import (
    CHANGE_DAY_SETTING,
    SOURCE_TABLES,
    TrialSource,
    read_table,
)
from tests.builders import PRAIRIE, make_history_row, make_site, make_trial
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def write_trial_files(data_dir, num_files, short=None):
    (table_dir := data_dir / "ensayo.parquet").mkdir()
    for i in range(num_files):
        arrow_table = make_arrow_table(TRIALS.types, [make_trial(i)])
        arrow_table = arrow_table.drop_columns("activo") if i == short else arrow_table
        pq.write_table(arrow_table, table_dir / f"part {i}.parquet")


@pytest.fixture
def catalog(spark, configure, tmp_path):
    """Copy source tables into a catalog, with timezone-aware timestamps and optional column overrides."""

    def register_tables(data_dir, **overrides):
        configure(
            {
                TIME_ZONE_KEY: "UTC",
                "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            }
        )
        for table in SOURCE_TABLES.values():
            timestamp_columns = [
                name
                for name, data_type in table.types.items()
                if data_type == "timestamp_ntz"
            ]
            column_exprs = {
                name: col(name).cast("timestamp") for name in timestamp_columns
            }
            column_exprs |= overrides.get(table.name, {})
            df = read_table(spark, data_dir, table).withColumns(column_exprs)
            df.write.parquet(path := table.path_in(tmp_path))
            spark.read.parquet(path).createOrReplaceGlobalTempView(table.name)
        return "global_temp"

    yield register_tables
    for table in SOURCE_TABLES.values():
        spark.catalog.dropGlobalTempView(table.name)


@pytest.mark.parametrize("short", [0, 1, 99])
def test_missing_column_error_includes_file_name(spark, tmp_path, short):
    write_trial_files(tmp_path, 100, short)
    with pytest.raises(
        MissingColumnsError, match=rf"columns: activo .*part%20{short}\.parquet"
    ):
        read_table(spark, str(tmp_path), TRIALS)


def test_footers_are_read_on_executors_when_table_has_many_files(
    spark, monkeypatch, tmp_path
):
    write_trial_files(tmp_path, 100)
    monkeypatch.setattr(
        footers, "_column_names", lambda _, file: pytest.fail(f"opened {file}")
    )
    assert read_table(spark, str(tmp_path), TRIALS).filter("activo = 1").count() == 100


def test_schema_is_validated_on_hadoop_only_filesystems(spark, configure, tmp_path):
    write_trial_files(tmp_path, 3, short=2)
    configure({"fs.viewfs.mounttable.store.link./tables": tmp_path.as_uri()})
    with pytest.raises(MissingColumnsError, match="part%202"):
        read_table(spark, "viewfs://store/tables", TRIALS)


def test_catalog_timestamps_are_read_as_utc_with_filter_pushdown_in_any_time_zone(
    spark, configure, build, catalog
):
    # Chicago's DST transitions skip an hour in spring and repeat one in autumn around these times.
    dst_start = datetime(2025, 3, 9, 2, 30)
    dst_end = datetime(2025, 11, 2, 1, 30)
    offsets = [timedelta(hours=i, microseconds=i) for i in range(-2, 9)]
    timestamps = [
        transition + offset for transition in (dst_start, dst_end) for offset in offsets
    ]
    data_dir = build(
        ensayo=[make_trial(i, ts) for i, ts in enumerate(timestamps, 1)]
        + [make_trial(99, created_at=dst_end)],
        fecha_ensayo=[(i, 1, 1, ts) for i, ts in enumerate(timestamps, 5)],
        ensayo_historico=[
            make_history_row(4, updated_at=dst_start),
            make_history_row(5),
        ],
    )
    namespace = catalog(data_dir)
    for time_zone in ("America/Chicago", "Asia/Tokyo"):
        configure(
            {TIME_ZONE_KEY: time_zone, "spark.sql.maxMetadataStringLength": 10_000}
        )
        source = TrialSource.from_catalog(spark, namespace)
        sinks = working_sinks(spark, data_dir)
        plan = get_physical_plan(filter_changed_since(source, dst_start).trials)
        assert "PushedFilters: [Or(GreaterThan(updated_at," in plan
        assert_same_rows(
            ingest_with_merge_actions(source, sinks),
            run_sql(data_dir, runs_sql.MERGE_ACTIONS),
        )
        assert_same_rows(
            sinks.unified.read(), run_sql(data_dir, runs_sql.UNIFIED_AFTER_RUN)
        )


@pytest.mark.parametrize(("table", "junk"), [("lote", "-31,4"), ("localidad", "1.5d")])
def test_malformed_stored_coordinate_is_null_by_default_and_raises_in_strict_mode(
    spark, build, catalog, table, junk
):
    data_dir = build(
        ensayo=[make_trial(1), make_trial(2, id_localidad=PRAIRIE)],
        ensayo_dato_complementario=[(1, 2, "1", 1)],
        lote=[make_site(1, -60.5, -33.25)],
    )
    overrides = {"latitud": expr(f"if(id = 1, '{junk}', string(latitud))")}
    source = TrialSource.from_catalog(spark, catalog(data_dir, **{table: overrides}))
    extracted_df = extract_trials(fetch(source))
    assert collect_sorted_tuples(extracted_df.select("id_ensayo", f"{table}_latitud"))[
        0
    ] == (1, None)
    result = run_ingest(source, working_sinks(spark), "1")
    assert (result.staged, result.counters["bad_number"]) == (2, 1)
    assert (
        run_ingest(
            source, working_sinks(spark), "1", IngestOptions(report=False)
        ).staged
        == 2
    )
    with pytest.raises(InvalidNumberError):
        run_ingest(source, working_sinks(spark), "1", IngestOptions(strict=True))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_incremental_load_prunes_earlier_date_partitions(
    spark, configure, build, catalog, tmp_path_factory, in_catalog
):
    data_dir = build(
        ensayo=[make_trial(day, datetime(2025, 6, day, 12)) for day in (1, 5, 6)]
    )
    partitioned_dir = tmp_path_factory.mktemp("partitioned")
    shutil.copytree(
        data_dir,
        partitioned_dir,
        ignore=lambda *_: ["ensayo.parquet"],
        dirs_exist_ok=True,
    )
    trials_df = read_table(spark, data_dir, TRIALS).selectExpr(
        "*", "date(updated_at) AS day"
    )
    trials_df.write.partitionBy("day").parquet(TRIALS.path_in(partitioned_dir))
    assert read_table(spark, str(partitioned_dir), TRIALS).columns == TRIALS.columns

    configure({CHANGE_DAY_SETTING: "day"})
    source = TrialSource.from_parquet(spark, str(partitioned_dir))
    if in_catalog:
        namespace = catalog(data_dir)
        spark.read.parquet(
            TRIALS.path_in(partitioned_dir)
        ).createOrReplaceGlobalTempView(TRIALS.name)
        source = TrialSource.from_catalog(spark, namespace)
    for file in partitioned_dir.glob("ensayo.parquet/day=2025-06-01/part-*"):
        file.write_text("deliberately corrupted for the test")
    assert collect_sorted_tuples(
        fetch(source, datetime(2025, 6, 5)).trials.select("id_ensayo")
    ) == [(5,), (6,)]
