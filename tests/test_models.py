"""Tests for the ML models, using synthetic trials with ground-truth regions, dates and errors."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from fieldfix.plans import models
from tests.builders import make_history_row
from tests.helpers import collect_dicts, collect_sorted_tuples, write_tables

TRIALS = 3000
CLUSTER_CENTRES = np.array(
    [(-70 + 5 * east, -40 + 6 * north) for east in range(4) for north in range(3)]
)
MISLOCATED_IDS = set(range(7, TRIALS, 50))
OUT_OF_BOUNDS_IDS = {TRIALS, TRIALS + 1}


def make_field_trials():
    """Generate trials in twelve clusters, with later sowing in the south, plus edge-case rows."""
    rng = np.random.default_rng(10)
    rows = []
    for trial_id in range(TRIALS):
        region = int(rng.integers(12))
        crop = int(rng.integers(1, 3))
        lon, lat = rng.normal(CLUSTER_CENTRES[region], 0.4)
        sowing_day = 150 + 40 * crop - 3 * lat + rng.normal(0, 3)
        locality_coordinates = {
            "localidad_longitud": lon + 0.02,
            "localidad_latitud": lat,
        }
        point = (lat, lon) if trial_id in MISLOCATED_IDS else (lon, lat)
        sowing_date = (
            datetime(2025, 1, 1) + timedelta(days=sowing_day)
            if trial_id % 9
            else datetime(1980, 1, 1)
        )
        labels = {"macro_region": f"Region {region}", "tipo_semilla": crop}
        rows.append(
            make_history_row(
                trial_id,
                *point,
                fecha_de_siembra=sowing_date,
                **labels,
                **locality_coordinates,
            )
        )
    return [
        *rows,
        make_history_row(TRIALS, math.nan, -33.0),
        make_history_row(TRIALS + 1, -60.0, -91.0),
        make_history_row(TRIALS + 2, id_anio=None),
        make_history_row(TRIALS + 3, id_anio=2**31 - 1),
        make_history_row(
            TRIALS + 5, 180.0, 90.0, pais="CHILE", tipo_semilla=9, macro_region="Polo"
        ),
    ]


@pytest.fixture(scope="module")
def history():
    return {row["id_ensayo"]: row for row in make_field_trials()}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, history):
    return write_tables(
        tmp_path_factory.mktemp("trials"), {"ensayo_historico": history.values()}
    )


def scramble_test_labels(history):
    wrong_labels = {"macro_region": "Otra", "fecha_de_siembra": datetime(2025, 1, 2)}
    return [
        row | wrong_labels if trial_id % 5 == 0 else row
        for trial_id, row in history.items()
    ]


def test_sowing_date_model_beats_crop_mean_baseline_on_test_set(spark, tables, history):
    rows = collect_dicts(models.learned_sowing_dates(spark, tables))
    invalid_season_ids = {TRIALS + 2, TRIALS + 3}
    assert {row["id_ensayo"] for row in rows} == set(
        history
    ) - OUT_OF_BOUNDS_IDS - invalid_season_ids
    assert all(math.isfinite(row["predicted_day"]) for row in rows)

    sowing_days = defaultdict(list)
    rows_by_split = defaultdict(list)
    for row in rows:
        crop = history[row["id_ensayo"]]["tipo_semilla"]
        sowing_days[row["row_role"], crop].append(row["sowing_day"])
        rows_by_split[row["row_role"]].append((row, crop))
    assert {row["id_ensayo"] for row, _ in rows_by_split["unlabelled"]} == set(
        range(0, TRIALS, 9)
    )

    held_out = [(row, crop) for row, crop in rows_by_split["test"] if crop != 9]
    model_mae = np.mean(
        [abs(row["sowing_day"] - row["predicted_day"]) for row, _ in held_out]
    )
    baseline_mae = np.mean(
        [
            abs(row["sowing_day"] - np.mean(sowing_days["train", c]))
            for row, c in held_out
        ]
    )
    assert model_mae < 0.5 * baseline_mae


def test_region_model_predicts_regions_and_flags_mislocated_trials(
    spark, tables, history
):
    predictions = collect_dicts(models.learned_region_from_point(spark, tables))
    rows_by_id = {row["id_ensayo"]: row for row in predictions}
    assert set(rows_by_id) == set(history) - OUT_OF_BOUNDS_IDS
    held_out = [rows_by_id[trial_id] for trial_id in range(0, TRIALS, 5)]
    assert {row["row_role"] for row in held_out} == {"test"}
    assert np.mean([row["disagrees"] for row in held_out]) < 0.02
    assert (
        np.mean([rows_by_id[trial_id]["disagrees"] for trial_id in MISLOCATED_IDS])
        > 0.6
    )
    assert "Polo" not in {row["predicted_region"] for row in rows_by_id.values()}


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (models.learned_sowing_dates, "round(predicted_day, 6)"),
        (models.learned_region_from_point, "predicted_region"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, build, tables, history, query, prediction
):
    def collect_predictions(data_dir):
        return collect_sorted_tuples(
            query(spark, data_dir).selectExpr("id_ensayo", prediction)
        )

    relabelled_tables = build(ensayo_historico=scramble_test_labels(history))
    assert collect_predictions(relabelled_tables) == collect_predictions(tables)
    assert collect_predictions(build(ensayo_historico=[make_history_row(5)])) == [
        (5, None)
    ]


def get_validated_zones(spark, tables):
    """Return points, zero-based zone indices and centroids after asserting they are consistent."""
    result = np.array(collect_sorted_tuples(models.learned_trial_zones(spark, tables)))
    points = result[:, :2]
    zones = result[:, 3].astype(int) - 1
    centroids = np.unique(result[:, 4:], axis=0)
    assert (centroids[zones] == result[:, 4:]).all()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(points)), zones] <= distances.min(axis=1) + 1e-12
    ).all()
    for zone, centroid in enumerate(centroids):
        assert math.dist(centroid, points[zones == zone].mean(axis=0)) <= 0.1
    return points, zones, centroids


def test_zones_recover_twelve_ground_truth_clusters(spark, build, history):
    inliers = [
        row
        for trial_id, row in history.items()
        if trial_id < TRIALS and trial_id not in MISLOCATED_IDS
    ]
    _, _, centroids = get_validated_zones(spark, build(ensayo_historico=inliers))
    assert (
        np.linalg.norm(CLUSTER_CENTRES[:, None] - centroids, axis=2).min(axis=1).max()
        < 0.2
    )


def test_zones_with_outliers_have_lower_inertia_than_ground_truth(spark, tables):
    points, zones, centroids = get_validated_zones(spark, tables)
    assert len(centroids) == 12
    baseline_distances = np.linalg.norm(points[:, None] - CLUSTER_CENTRES, axis=2).min(
        axis=1
    )
    assert ((points - centroids[zones]) ** 2).sum() < (baseline_distances**2).sum()


@pytest.mark.parametrize(("locations", "step"), [(1, 1), (5, 1), (13, 1), (40, 1e-9)])
def test_few_or_near_duplicate_points_produce_no_empty_zones(
    spark, build, locations, step
):
    rows = [
        make_history_row(trial_id, -60 + trial_id % locations * step)
        for trial_id in range(2 * locations)
    ]
    points, _, centroids = get_validated_zones(spark, build(ensayo_historico=rows))
    assert (len(points), len(centroids)) == (locations, min(locations, 12))


def test_mislocated_points_get_highest_priority(spark, tables, history):
    scored_rows = collect_dicts(models.learned_misplaced_points(spark, tables))
    ranked_rows = sorted(scored_rows, key=lambda row: row["priority"])
    assert [row["priority"] for row in ranked_rows] == list(range(1, len(history) + 1))
    probabilities = [row["probability"] for row in ranked_rows]
    assert probabilities == sorted(probabilities, reverse=True)
    assert {
        row["id_ensayo"] for row in ranked_rows if row["probability"] > 0.5
    } == MISLOCATED_IDS | OUT_OF_BOUNDS_IDS


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_edge_case_and_empty_tables(spark, awkward, empty, name):
    query = getattr(models, name)
    edge_case_result = query(spark, awkward).toArrow()
    empty_result = query(spark, empty).toArrow()
    assert edge_case_result.num_rows > 0
    assert (empty_result.num_rows, empty_result.schema.types) == (
        0,
        edge_case_result.schema.types,
    )
