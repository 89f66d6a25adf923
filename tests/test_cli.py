"""End-to-end tests for the command-line interface."""

import json
import re
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldfix.cli import main
from fieldfix.queries import QUERIES
from fieldfix.schemas import TRIALS
from tests.builders import make_history_row, make_trial

UPDATED_AT = datetime(2025, 6, 1)


@pytest.fixture
def fieldfix(spark, capsys):
    """Provide a runner that executes a CLI command, asserts success and returns its stdout."""

    def run(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run


def column(path, name):
    return sorted(pq.read_table(path)[name].to_pylist())


def test_batch_commands_end_to_end(fieldfix, build, tmp_path):
    tables = build(
        ensayo=[make_trial(1), make_trial(2, UPDATED_AT)],
        ensayo_historico=[make_history_row(1), make_history_row(3)],
    )
    sink_args = ("--sinks", tmp_path / "sinks")
    source_args = ("--source", tables)
    fieldfix("adopt", "--tables", tables, *sink_args)

    result = json.loads(
        fieldfix("ingest", *source_args, *sink_args, "--batch-id", " 7 ")
    )
    assert (result["batch_id"], result["counters"]["fetched"]) == (7, 2)
    assert result["history"] == {"inserted": 1, "replaced": 0}

    assert json.loads(fieldfix("repair", *sink_args)) == {"inserted": 1, "replaced": 0}
    assert json.loads(
        fieldfix("versions", *source_args, *sink_args, "--batch-id", 8)
    ) == {"written": 0}
    assert "deleted" in fieldfix("purge", *source_args, *sink_args)
    assert "update" in fieldfix(
        "resync", *source_args, *sink_args, "--batch-id", 8, "--by-bounds"
    )
    fieldfix("compact", *sink_args)
    assert all(
        Path(path).is_dir() for path in fieldfix("unused", *sink_args).splitlines()
    )

    fieldfix(
        "read",
        "ensayo_historico",
        "--folder",
        sink_args[1],
        "--output",
        tmp_path / "history",
    )
    assert column(tmp_path / "history", "id_download_batch") == [7, 8]
    assert "Pampa" in fieldfix("query", "region_rollup", "--tables", sink_args[1])
    export_dir = fieldfix(
        "geojson", "--tables", sink_args[1], "--output", tmp_path / "map"
    ).strip()
    assert (Path(export_dir) / "country=ARGENTINA").is_dir()


def test_stream_then_read(fieldfix, build, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    shutil.copy(
        TRIALS.path_in(build(ensayo=[make_trial(1), make_trial(1, UPDATED_AT)])),
        input_dir,
    )
    fieldfix("stream", "latest_trials", "--inbox", input_dir, "--output", output_dir)
    fieldfix(
        "read", "latest_trials", "--folder", output_dir, "--output", tmp_path / "rows"
    )
    assert column(tmp_path / "rows", "updated_at") == [UPDATED_AT]


def test_read_prints_all_summary_rows_in_order(fieldfix, build, tmp_path):
    days = [UPDATED_AT + timedelta(days=n) for n in range(30)]
    tables = build(ensayo=[make_trial(-day.toordinal(), day) for day in days])
    output_args = ("--sinks", tmp_path, "--summaries", tmp_path)
    fieldfix("ingest", "--source", tables, "--batch-id", 1, *output_args)
    for table in ("day_counts", "run_log"):
        printed_dates = re.findall(
            r"\d{4}-\d\d-\d\d", fieldfix("read", table, "--folder", tmp_path)
        )
        assert printed_dates == [str(day.date()) for day in days]


def test_invalid_batch_id_prints_error_and_exits_with_status_1(
    spark, build, tmp_path, capsys
):
    assert (
        main(
            ["ingest", "--source", build(), "--sinks", str(tmp_path), "--batch-id", "x"]
        )
        == 1
    )
    assert "BatchIdError" in capsys.readouterr().err


def test_read_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="no job has written markers"):
        main(["read", "markers", "--folder", str(tmp_path)])


def test_lists_all_queries_with_descriptions(fieldfix):
    descriptions = dict(
        line.split(": ", 1) for line in fieldfix("queries").splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())
    assert "nothing_to_ingest" in fieldfix("queries", "ingest_strict_gate")
