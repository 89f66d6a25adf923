"""Tests for map marker sampling and the GeoJSON export."""

import json
import math
import random
from pathlib import Path
from urllib.parse import unquote, unquote_plus

import numpy as np

from fieldfix.plans.maps import map_geojson_export, map_marker_sample
from fieldfix.schemas import HISTORY
from fieldfix.sinks.geojson import export_features, read_features
from fieldfix.sources.tables import read_table
from tests.builders import make_history_row
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

EXPECTED_EXPORT_SQL = """
SELECT id_ensayo, pais, localidad, fuente_de_coordenadas,
       nullif(fecha_de_siembra::DATE, DATE '1980-01-01') AS sown_on, longitud, latitud
FROM ensayo_historico WHERE abs(longitud) <= 180 AND abs(latitud) <= 90"""


def test_marker_sample_is_uniform_and_independent_of_row_order(spark, build):
    grid = [
        (-70 + east / 10, -40 + north / 10) for east in range(60) for north in range(50)
    ]
    # Trials are skewed towards the westernmost locations, which must not bias the sample.
    locations = [("ARGENTINA", *point) for point in grid + grid[:100] * 60]
    locations += [
        ("USA", -93.0, 41.0),
        ("USA", 0.0, 41.0),
        ("USA", -0.0, 41.0),
        ("USA", math.nan, 0),
    ]
    history = [
        make_history_row(n, lon, lat, pais=country)
        for n, (country, lon, lat) in enumerate(locations)
    ]
    sample = collect_sorted_tuples(
        map_marker_sample(spark, build(ensayo_historico=history))
    )

    assert sample[500:] == [("USA", -93.0, 41.0, 2), ("USA", 0.0, 41.0, 2)]
    assert {(row[0], row[3]) for row in sample[:500]} == {("ARGENTINA", len(grid))}
    sampled_points = {row[1:3] for row in sample[:500]}
    assert len(sampled_points) == 500
    assert sampled_points <= set(grid)
    for sampled, population in zip(
        np.array(list(sampled_points)).T, np.array(grid).T, strict=True
    ):
        assert (
            max(
                abs(np.mean(sampled < threshold) - np.mean(population < threshold))
                for threshold in set(population)
            )
            < 0.08
        )

    random.Random(11).shuffle(history)
    assert (
        collect_sorted_tuples(map_marker_sample(spark, build(ensayo_historico=history)))
        == sample
    )


def test_geojson_export_round_trips(spark, awkward, empty):
    for tables in (awkward, empty):
        exported_df = map_geojson_export(spark, tables)
        assert_same_rows(
            exported_df.drop("feature"), run_sql(tables, EXPECTED_EXPORT_SQL)
        )


def test_export_writes_one_feature_per_line_partitioned_by_country(
    spark, awkward, tmp_path
):
    export_dir = Path(
        export_features(read_table(spark, awkward, HISTORY), str(tmp_path))
    )
    expected = {
        row["id_ensayo"]: row
        for row in run_sql(awkward, EXPECTED_EXPORT_SQL).to_pylist()
    }
    for file in export_dir.glob("country=*/part-*"):
        for line in file.read_bytes().splitlines():
            feature = json.loads(line)
            row = expected.pop(feature["properties"]["id_ensayo"])
            point = {"type": "Point", "coordinates": [row["longitud"], row["latitud"]]}
            assert (feature["type"], feature["geometry"]) == ("Feature", point)
            assert feature["properties"].get("localidad") == row["localidad"]
            if row["pais"]:
                assert (
                    unquote_plus(unquote(file.parent.name)) == f"country={row['pais']}"
                )
    assert not expected


def test_export_replaces_and_archives_previous_export(spark, tmp_path):
    export_dir = tmp_path / "map"
    initial_rows = [make_history_row(1), make_history_row(2, pais="USA")]
    export_features(make_df(spark, HISTORY.ddl, initial_rows), str(export_dir))
    (export_dir / "notes.txt").write_text("kept")
    export_features(
        make_df(spark, HISTORY.ddl, [make_history_row(3, pais="USA")]), str(export_dir)
    )

    def read_trial_ids(directory):
        lines = (
            line
            for file in directory.rglob("part-*")
            for line in file.read_text().splitlines()
        )
        return sorted(json.loads(line)["properties"]["id_ensayo"] for line in lines)

    assert sorted(path.name for path in export_dir.iterdir()) == [
        "country=USA",
        "notes.txt",
    ]
    assert (read_trial_ids(export_dir), read_trial_ids(tmp_path / "map.archive")) == (
        [3],
        [1, 2],
    )
    assert [
        row["id_ensayo"] for row in collect_dicts(read_features(spark, str(export_dir)))
    ] == [3]


def test_marker_sample_is_unchanged_above_window_group_limit_threshold(
    spark, configure, sample
):
    expected = collect_sorted_tuples(map_marker_sample(spark, sample, per_country=50))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 10})
    assert (
        collect_sorted_tuples(map_marker_sample(spark, sample, per_country=50))
        == expected
    )
