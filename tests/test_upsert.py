"""Tests for conditional upserts and their target Parquet tables."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from fieldfix.errors import ConcurrentWriteError, DuplicateKeyError
from fieldfix.operators.upsert import (
    UPDATE_CONDITIONS,
    UpsertCounts,
    require_unique_key,
)
from fieldfix.schemas import Table
from fieldfix.sinks.database import merge_statement, on_conflict_statement
from fieldfix.sinks.parquet import upsert
from fieldfix.sinks.table import MAX_UPDATE_FOLDERS, ParquetTable
from tests.helpers import make_df, collect_sorted_tuples

TARGET_TABLE = Table(
    "things", {"id": "bigint", "updated_at": "int", "value": "string"}, ("id",)
)

# Key -> (target, staged) updated_at. Cases: newer, equal, null target, older, null staged, both null.
VERSIONS = {
    1: (10, 11),
    2: (10, 10),
    3: (None, 11),
    4: (10, 9),
    5: (10, None),
    6: (None, None),
}
TARGET_ROWS = [
    *((key, target, "old") for key, (target, _) in VERSIONS.items()),
    (7, 10, "old"),
]
STAGED_ROWS = [
    *((key, staged, "new") for key, (_, staged) in VERSIONS.items()),
    (8, None, "new"),
]
UPDATED_KEYS_BY_GUARD = {"changed": {1, 4}, "newer": {1, 3}, "null_safe": {1, 3, 4, 5}}


def expected_rows_after_upsert(guard):
    upserted_keys = {*UPDATED_KEYS_BY_GUARD[guard], 8}
    return sorted(
        [r for r in TARGET_ROWS if r[0] not in upserted_keys]
        + [r for r in STAGED_ROWS if r[0] in upserted_keys]
    )


def make_upsert_df(spark, rows):
    return make_df(spark, TARGET_TABLE.ddl, rows)


@pytest.fixture
def table(spark, tmp_path):
    target_table = ParquetTable(spark, str(tmp_path), TARGET_TABLE)
    target_table.replace(make_upsert_df(spark, TARGET_ROWS))
    return target_table


@pytest.mark.parametrize("is_written", [False, True])
@pytest.mark.parametrize("guard", UPDATE_CONDITIONS)
def test_upsert_applies_update_condition_and_is_idempotent(
    spark, table, guard, is_written
):
    staged_df = make_upsert_df(spark, STAGED_ROWS)
    assert upsert(
        table, staged_df, UPDATE_CONDITIONS[guard], is_written
    ) == UpsertCounts(1, len(UPDATED_KEYS_BY_GUARD[guard]))
    assert collect_sorted_tuples(table.read()) == expected_rows_after_upsert(guard)

    version = table.versions.current()
    assert upsert(
        table, staged_df, UPDATE_CONDITIONS[guard], is_written
    ) == UpsertCounts(0, 0)
    assert table.versions.current() == version


@pytest.mark.parametrize("statement", [on_conflict_statement, merge_statement])
@pytest.mark.parametrize("guard", UPDATE_CONDITIONS)
def test_database_statements_apply_same_update_conditions(guard, statement):
    with duckdb.connect() as conn:
        for name, rows in (("target", TARGET_ROWS), ("staging", STAGED_ROWS)):
            conn.execute(f"CREATE TABLE {name} ({TARGET_TABLE.ddl}, PRIMARY KEY (id))")
            conn.executemany(f"INSERT INTO {name} VALUES (?, ?, ?)", rows)
        column_exprs = {column: f"s.{column}" for column in TARGET_TABLE.columns}
        conn.execute(
            statement(
                "target",
                "staging",
                column_exprs,
                TARGET_TABLE.key,
                UPDATE_CONDITIONS[guard],
            )
        )
        assert conn.sql(
            "FROM target ORDER BY id"
        ).fetchall() == expected_rows_after_upsert(guard)


def test_duplicate_key_raises_with_key_in_message(spark):
    require_unique_key(make_upsert_df(spark, STAGED_ROWS), TARGET_TABLE.key)
    with pytest.raises(DuplicateKeyError, match="'id': 8"):
        require_unique_key(
            make_upsert_df(spark, [*STAGED_ROWS, (8, 1, "again")]), TARGET_TABLE.key
        )


def test_update_writes_only_updated_rows(spark, table):
    table.update(make_upsert_df(spark, [(1, 12, "new")]))
    assert collect_sorted_tuples(table.last_update()) == [(1, 12, "new")]
    assert collect_sorted_tuples(table.read()) == [(1, 12, "new"), *TARGET_ROWS[1:]]


def test_auto_compaction_keeps_latest_row_per_key(spark, table):
    expected = {row[0]: row for row in TARGET_ROWS}
    for i in range(MAX_UPDATE_FOLDERS + 2):
        rows = [(i % 3, i, "updated"), (100 + i, None, "added")]
        table.update(make_upsert_df(spark, rows))
        expected |= {row[0]: row for row in rows}
    assert len(table.versions.current().folders) == 3
    assert len(table.versions.unused()) == MAX_UPDATE_FOLDERS + 1
    assert collect_sorted_tuples(table.read()) == sorted(expected.values())


def test_auto_compaction_skips_base_much_larger_than_updates(spark, table):
    table.replace(
        spark.range(20_000).selectExpr("id", "0 AS updated_at", "md5(hex(id)) AS value")
    )
    (base_folder,) = table.versions.current().folders
    for i in range(MAX_UPDATE_FOLDERS + 1):
        table.update(make_upsert_df(spark, [(i % 3, i, "updated")]))
    folders = table.versions.current().folders
    assert (folders[0], len(folders)) == (base_folder, 3)
    rows = collect_sorted_tuples(table.read())
    assert rows[:3] == [(0, 15, "updated"), (1, 16, "updated"), (2, 14, "updated")]
    assert len(rows) == 20_000

    table.compact()
    assert len(table.versions.current().folders) == 1
    assert collect_sorted_tuples(table.read()) == rows


def test_read_returns_latest_rows_for_requested_keys(spark, table):
    for version in (11, 12):
        table.update(
            make_upsert_df(spark, [(1, version, "new"), (version, None, "added")])
        )
    keys_df = make_upsert_df(spark, [(key, None, None) for key in (1, 2, 11, 99)])
    assert collect_sorted_tuples(table.read(wanted=keys_df)) == [
        (1, 12, "new"),
        TARGET_ROWS[1],
        (11, None, "added"),
    ]


@pytest.mark.parametrize("clock", [None, "at"])
def test_latest_timestamp_ignores_superseded_rows(spark, tmp_path, clock):
    table_spec = Table("edits", {"id": "bigint", "at": "timestamp_ntz"}, ("id",), clock)
    table = ParquetTable(spark, str(tmp_path), table_spec)
    assert table.latest("at") is None

    def update_and_get_latest_day(row_id, day):
        table.update(
            make_df(spark, table_spec.ddl, [(row_id, day and datetime(2025, 1, day))])
        )
        return table.latest("at").day

    assert update_and_get_latest_day(1, 20) == 20
    assert update_and_get_latest_day(2, 10) == 20
    assert update_and_get_latest_day(3, None) == 20
    assert update_and_get_latest_day(1, 5) == 10
    assert update_and_get_latest_day(3, 30) == 30
    assert update_and_get_latest_day(3, None) == 10
    table.replace(make_df(spark, table_spec.ddl, []))
    assert table.latest("at") is None


def test_advancing_high_water_mark_is_read_without_table_scan(
    spark, tmp_path, monkeypatch
):
    table_spec = Table(
        "edits", {"id": "bigint", "at": "timestamp_ntz"}, ("id",), clock="at"
    )
    source_table, table = (
        ParquetTable(spark, str(tmp_path / name), table_spec) for name in "ab"
    )
    # These timestamps fall in the DST gap of the session time zone.
    first_ts = datetime(2025, 3, 9, 2, 30)
    second_ts = datetime(2025, 3, 9, 2, 30, 0, 120)
    source_table.update(
        make_df(spark, table_spec.ddl, [(1, first_ts), (2, datetime(987, 1, 1))])
    )
    table.start_from(str(tmp_path / "a"))
    monkeypatch.delattr(ParquetTable, "read")
    assert table.latest("at") == first_ts
    table.update(make_df(spark, table_spec.ddl, [(2, second_ts), (3, None)]))
    assert table.latest("at") == second_ts


def test_replace_preserves_reader_snapshot_and_existing_files(spark, tmp_path, table):
    snapshot_df = table.read()
    paths_before = set(tmp_path.rglob("*"))
    table.replace(make_upsert_df(spark, STAGED_ROWS))
    assert collect_sorted_tuples(snapshot_df) == TARGET_ROWS
    assert collect_sorted_tuples(table.read()) == STAGED_ROWS
    assert paths_before < set(tmp_path.rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_upsert_df(spark, STAGED_ROWS).selectExpr(
        "id", "updated_at", "if(id = 8, raise_error('disk full'), value) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == TARGET_ROWS


@pytest.mark.parametrize("write", [ParquetTable.update, ParquetTable.replace])
def test_write_from_stale_version_raises(spark, table, write):
    stale_version = table.versions.current()
    table.update(make_upsert_df(spark, [(1, 12, "first")]))
    with pytest.raises(ConcurrentWriteError):
        write(table, make_upsert_df(spark, [(1, 13, "second")]), since=stale_version)
    assert (1, 12, "first") in collect_sorted_tuples(table.read())


def test_shallow_clone_does_not_modify_source_table(
    spark, tmp_path_factory, tmp_path, table
):
    table.update(make_upsert_df(spark, [(1, 12, "new")]))
    source_rows = collect_sorted_tuples(table.read())
    source_paths = sorted(tmp_path.rglob("*"))
    clone = ParquetTable(spark, str(tmp_path_factory.mktemp("copy")), TARGET_TABLE)
    clone.start_from(str(tmp_path))
    assert not list(Path(clone.versions.root.path).rglob("*.parquet"))

    clone.update(make_upsert_df(spark, [(9, None, "added")]))
    assert collect_sorted_tuples(clone.read()) == [*source_rows, (9, None, "added")]
    assert sorted(tmp_path.rglob("*")) == source_paths
    with pytest.raises(ConcurrentWriteError):
        clone.start_from(str(tmp_path))
