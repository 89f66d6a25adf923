"""JDBC integration tests for the ingest job, using Apache Derby embedded in the test JVM."""

import uuid
from dataclasses import replace

import pytest

from fieldfix.errors import DuplicateKeyError
from fieldfix.operators.upsert import UpsertCounts
from fieldfix.plans import runs_sql
from fieldfix.plans.ingest import ingest_database_publish, run_ingest
from fieldfix.schemas import HISTORY, STAGING, UNIFIED
from fieldfix.sinks.database import (
    SETTINGS_PREFIX,
    DatabaseSettings,
    DatabaseSinks,
    create_table_sql,
)
from fieldfix.sources.tables import TrialSource, read_table
from tests.awkward import generate_edge_case_tables
from tests.builders import make_history_row
from tests.helpers import assert_same_rows, make_df, run_sql, write_tables


@pytest.fixture(scope="module")
def finite(tmp_path_factory):
    """Write the edge-case tables with nulls replacing NaN and infinity, which Derby can't store."""

    def sanitize_value(value):
        if value == "1e999" or isinstance(value, float) and not abs(value) < 1e308:
            return None
        return value

    def sanitize_row(row):
        if isinstance(row, dict):
            return {name: sanitize_value(value) for name, value in row.items()}
        return tuple(map(sanitize_value, row))

    tables = {
        name: map(sanitize_row, rows)
        for name, rows in generate_edge_case_tables(seed=12).items()
    }
    return write_tables(tmp_path_factory.mktemp("finite"), tables)


@pytest.fixture
def sinks(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = DatabaseSinks(spark, DatabaseSettings(url, connections=2))
    database.create_tables()
    return database


def test_database_ingest_matches_parquet_ingest(spark, configure, finite, sinks):
    for table in (HISTORY, UNIFIED):
        df = read_table(spark, finite, table)
        sinks.fill(table.name, df, df.count())
    sinks.stage(make_df(spark, STAGING.ddl, [make_history_row(10**6)]))
    configure({f"{SETTINGS_PREFIX}url": sinks.settings.url})

    history = ingest_database_publish(spark, finite, " 9001 ")
    assert_same_rows(history, run_sql(finite, runs_sql.HISTORY_AFTER_RUN))
    assert_same_rows(
        sinks.read(UNIFIED.name, UNIFIED), run_sql(finite, runs_sql.UNIFIED_AFTER_RUN)
    )
    assert_same_rows(
        sinks.read(STAGING.name, STAGING), run_sql(finite, runs_sql.STAGING_AFTER_RUN)
    )


def test_supports_column_mapping_for_existing_tables(spark, configure, finite, sinks):
    configure({f"{SETTINGS_PREFIX}url": sinks.settings.url})
    for sink, table in (
        ("staging", STAGING),
        ("history", HISTORY),
        ("unified", UNIFIED),
    ):
        df = read_table(spark, finite, UNIFIED if table is UNIFIED else HISTORY)
        sinks.fill(table.name, df, df.count())
        for column in (*table.key, "updated_at", "geometry_hex"):
            mapped_name = f'"{sink.title()} {column.title()}"'
            sinks.execute(f"RENAME COLUMN {table.name}.{column} TO {mapped_name}")
            configure({f"{SETTINGS_PREFIX}{sink}_columns.{column}": mapped_name})

    history = ingest_database_publish(spark, finite, "9001")
    assert_same_rows(history, run_sql(finite, runs_sql.HISTORY_AFTER_RUN))
    unified = DatabaseSinks(spark).read(UNIFIED.name, UNIFIED)
    assert_same_rows(unified, run_sql(finite, runs_sql.UNIFIED_AFTER_RUN))


def test_empty_database_gets_full_load_and_rerun_is_idempotent(spark, finite, sinks):
    source = TrialSource.from_parquet(spark, finite)
    first, second = (run_ingest(source, sinks, "9001") for _ in range(2))
    expected = run_sql(finite, runs_sql.HISTORY_AFTER_FIRST_LOAD)
    assert (first.mark, first.history) == (
        None,
        UpsertCounts(inserted=expected.num_rows),
    )
    assert second.mark is not None
    assert second.history == second.unified == UpsertCounts()
    assert_same_rows(sinks.read(HISTORY.name, HISTORY), expected)


def test_rejects_duplicate_keys_in_staging(spark, sinks):
    sinks.stage(make_df(spark, STAGING.ddl, [make_history_row(1), make_history_row(1)]))
    with pytest.raises(DuplicateKeyError):
        sinks.check_staging()


def test_rewrites_staging_when_task_retry_duplicates_rows(spark, monkeypatch, sinks):
    original_execute, truncations = sinks.execute, []

    def skip_first_truncation(statement):
        truncations.append(statement)
        return len(truncations) > 1 and original_execute(statement)

    df = make_df(spark, STAGING.ddl, [make_history_row(1)])
    sinks.stage(df)
    monkeypatch.setattr(sinks, "execute", skip_first_truncation)
    sinks.stage(df)
    assert len(truncations) == 2
    assert_same_rows(sinks.read(STAGING.name, STAGING), df)


def test_create_table_sql_supports_geometry_column():
    statement = create_table_sql("geo.trials", UNIFIED, "TEXT", "geometry(Point, 4326)")
    assert statement.startswith(
        "CREATE TABLE geo.trials (id_ensay bigint, geometry_hex geometry("
    )
    assert statement.endswith("PRIMARY KEY (id_ensay, fuente))")


def test_settings_load_from_session_and_hide_password(spark, configure):
    with pytest.raises(ValueError, match=f"{SETTINGS_PREFIX}url"):
        DatabaseSettings.from_session(spark)

    # The URL and password are dummy values.
    config = {
        "url": "jdbc:postgresql://db.invalid/trials",
        "password": "made-up",
        "history": "h.t",
    }
    configure({SETTINGS_PREFIX + name: value for name, value in config.items()})
    settings = DatabaseSettings.from_session(spark)
    assert settings == replace(
        DatabaseSettings(config["url"]), options={"password": "made-up"}, history="h.t"
    )
    assert settings.is_postgres
    assert "made-up" not in repr(settings)
