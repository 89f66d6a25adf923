"""Tests that sketch estimates stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldfix.plans import coordinate_audits_sql, estimates
from tests.builders import make_history_row
from tests.helpers import run_sql, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def many(tmp_path_factory):
    """Write tables whose cardinality exceeds every sketch's capacity, with a few edge-case rows."""
    rng = random.Random(9)
    unified = [
        {
            "id_ensay": trial_id,
            "fuente": rng.choice(["TRIALS", "TRIALS", "trials"]),
            "id_anio": rng.choice([None, 2024, 2025]),
            "lon": rng.choice([-60 - trial_id % 40_000 / 1e4] * 8 + [None, math.nan]),
            "lat": -33.0,
        }
        for trial_id in range(90_000)
    ]
    unified += [
        {"id_ensay": n, "fuente": "CERO", "lon": 0.0 * (n - 4), "lat": 1}
        for n in range(8)
    ]

    # Use frequencies above and below both thresholds, and append the frequent values last.
    values = [str(number) for number in range(40_000)]
    for value, rows in {
        "s/d": 8000,
        "": 500,
        " s/d": 1011,
        "S/D": 249,
        None: 3000,
    }.items():
        values += [value] * rows
    values += ["n" * 20_000 + suffix for suffix in "ab" for _ in range(120)]
    attributes = [(1, 5, value, 1) for value in values]
    attributes += [(1, 5, "retirado", 0), (1, None, "x", 1), (None, 6, "solo", 1)] * 600

    def sample_lot_offset():
        return rng.choice([0, 0.01, rng.paretovariate(1) / 1000])

    history = [
        make_history_row(
            trial_id, lote_longitud=-60 - sample_lot_offset(), lote_latitud=-33.0
        )
        for trial_id in range(30_000)
    ]
    rows = {"ensayo_unificado": unified, "ensayo_dato_complementario": attributes}
    return write_tables(
        tmp_path_factory.mktemp("many"), rows | {"ensayo_historico": history}
    )


@pytest.fixture(params=["many", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_locations(spark, tables):
    exact = defaultdict(list)
    rows = run_sql(tables, "SELECT fuente, id_anio, lon, lat FROM ensayo_unificado")
    for feed, season, *point in collect_sorted_tuples(rows):
        if None not in point and "NaN" not in point:
            exact[feed, False, season].append(tuple(point))
            exact[feed, True, None].append(tuple(point))

    result = collect_sorted_tuples(estimates.approx_distinct_locations(spark, tables))
    assert Counter(row[:3] for row in result) == Counter(exact.keys())
    for *group_key, trial_count, location_count in result:
        points = exact[tuple(group_key)]
        assert trial_count == len(points)
        assert location_count == pytest.approx(len(set(points)), rel=0.05, abs=2)


def test_offset_quantiles(spark, tables):
    exact = defaultdict(list)
    for row in run_sql(tables, coordinate_audits_sql.LEVEL_DISTANCES).to_pylist():
        exact[row["pais"], row["coordinate_level"]].append(row["distance_km"])

    result = collect_sorted_tuples(estimates.approx_offset_quantiles(spark, tables))
    assert [row[:2] for row in result] == sorted(exact)
    for country, level, trial_count, *quantiles in result:
        distances = np.array(exact[country, level])
        assert trial_count == len(distances)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert np.mean(distances < estimate * (1 - 1e-6)) <= probability + 0.005
            assert np.mean(distances <= estimate * (1 + 1e-6)) >= probability - 0.005


def test_frequent_values(spark, tables):
    rows = collect_sorted_tuples(
        run_sql(tables, "FROM ensayo_dato_complementario WHERE activo = 1")
    )
    exact = Counter(
        (code, value) for _, code, value, _ in rows if None not in (code, value)
    )
    totals = Counter(code for code, _ in exact.elements())

    result = collect_sorted_tuples(estimates.approx_frequent_values(spark, tables))
    reported = {row[:2] for row in result}
    assert len(reported) == len(result)
    assert reported >= {
        key for key, count in exact.items() if count >= 0.01 * totals[key[0]]
    }
    for code, value, attribute_rows, estimated_rows in result:
        assert attribute_rows == totals[code]
        assert exact[code, value] >= 0.005 * attribute_rows
        assert abs(estimated_rows - exact[code, value]) <= 0.005 * attribute_rows
