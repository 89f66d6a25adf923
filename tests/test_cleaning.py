"""Tests for cleaning against hand-computed results. The corrupted values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from fieldfix.errors import MissingColumnsError
from fieldfix.operators.cleaning import assess_rows, clean, preprocess
from fieldfix.rules import LEVEL_COORDINATE_COLUMNS
from fieldfix.schemas import CLEANED, EXTRACT
from tests.builders import CREATED_AT, make_extract_row
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples

NAN = float("nan")

# Each case holds the country, the (longitude, latitude) per level, and the expected result:
# either the selected level and coordinates or the reason the row is dropped.
COORDINATE_RESOLUTION_CASES = {
    "the most precise level wins": (
        "ARGENTINA",
        {"ensayo": ("-60.5", "-33.25"), "localidad": (-60, -33)},
        ("ensayo", -60.5, -33.25),
    ),
    "half a pair is passed over": (
        "BRASIL",
        {"ensayo": ("-50", None), "lote": (-51, -22)},
        ("lote", -51, -22),
    ),
    "zero is missing": (
        "URUGUAY",
        {"lote": (0, -32), "establecimiento": (-56, -33), "localidad": (-55, -34)},
        ("establecimiento", -56, -33),
    ),
    "NaN and unreadable text are missing": (
        "PARAGUAY",
        {"ensayo": ("-57,1", "-25"), "lote": (NAN, -25), "localidad": (-57.5, -25.5)},
        ("localidad", -57.5, -25.5),
    ),
    "a swapped pair": ("ARGENTINA", {"lote": (-33.25, -60.5)}, ("lote", -60.5, -33.25)),
    "a southern latitude in the USA": (
        "USA",
        {"lote": (-93.5, -41.5)},
        ("lote", -93.5, 41.5),
    ),
    "the swap comes before signs": (
        "ARGENTINA",
        {"lote": (60.5, 33.25)},
        ("lote", -33.25, -60.5),
    ),
    "northern Brazil goes south": ("BRASIL", {"lote": (-60, 2.5)}, ("lote", -60, -2.5)),
    "the bounds are in range": ("USA", {"lote": (-180, 90)}, ("lote", -180, 90)),
    "equal values": ("BRASIL", {"lote": (-30, -30)}, ("lote", -30, -30)),
    "out of range after the swap": (
        "USA",
        {"ensayo": ("93.5", "41.5")},
        "out_of_range",
    ),
    "no coarser level is tried": (
        "BRASIL",
        {"lote": (-200, -10), "localidad": (-50, -10)},
        "out_of_range",
    ),
    "levels never mix": (
        "USA",
        {"ensayo": ("-93", None), "lote": (None, 41)},
        "no_pair",
    ),
    "nothing but blanks": (
        "USA",
        {"ensayo": ("", "0"), "lote": (-0.0, NAN)},
        "no_coordinates",
    ),
}


def make_extract_df(spark, *rows):
    return make_df(spark, EXTRACT.ddl, rows)


def make_row_with_coordinates(number, **overrides):
    return make_extract_row(
        number, lote_longitud=-60.0, lote_latitud=-33.0, **overrides
    )


@pytest.fixture(scope="module")
def located(spark):
    rows = []
    for name, (country, coords_by_level, _) in COORDINATE_RESOLUTION_CASES.items():
        rows.append(make_extract_row(1, nombre_ensayo=name, pais=country))
        for level, coords in coords_by_level.items():
            rows[-1].update(zip(LEVEL_COORDINATE_COLUMNS[level], coords, strict=True))
    return {
        row["nombre_ensayo"]: row
        for row in collect_dicts(assess_rows(preprocess(make_extract_df(spark, *rows))))
    }


@pytest.mark.parametrize("case", COORDINATE_RESOLUTION_CASES)
def test_resolves_coordinates(located, case):
    row = located[case]
    point = row["fuente_de_coordenadas"], row["longitud"], row["latitud"]
    assert (
        point if row["outcome"] == "kept" else row["outcome"]
    ) == COORDINATE_RESOLUTION_CASES[case][2]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="pais, lote_latitud"):
        preprocess(make_extract_df(spark).drop("pais", "lote_latitud"))


def test_drops_extra_columns_before_deduplicating(spark):
    df = make_extract_df(
        spark, make_row_with_coordinates(1), make_row_with_coordinates(1)
    ).withColumn("extra", monotonically_increasing_id())
    result = preprocess(df)
    assert result.columns == [*EXTRACT.columns, "bad_number"]
    assert result.count() == 1


def test_deduplicates_before_parsing_values(spark):
    numeric_string_rows = [
        make_row_with_coordinates(1, ensayo_latitud=text) for text in ("1", "1", "1.0")
    ]
    missing_value_rows = [
        make_row_with_coordinates(2, localidad_latitud=value)
        for value in (None, NAN, 0.0, -0.0)
    ]
    result = preprocess(
        make_extract_df(spark, *numeric_string_rows, *missing_value_rows)
    )
    assert collect_sorted_tuples(
        result.select("id_ensayo", "ensayo_latitud", "localidad_latitud")
    ) == [
        (1, 1.0, None),
        (1, 1.0, None),
        (2, None, None),
        (2, None, None),
    ]


def test_drops_rows_missing_required_values(spark):
    valid_rows = [
        make_row_with_coordinates(1, id_anio=0),
        make_row_with_coordinates(2, macro_region=""),
        make_row_with_coordinates(3, lote="0"),
    ]
    invalid_rows = [
        make_row_with_coordinates(0),
        make_row_with_coordinates(4, tipo_semilla=0),
        make_row_with_coordinates(5, created_at=None),
    ]
    invalid_rows += [
        make_row_with_coordinates(6, **{name: None})
        for name in ("pais", "macro_region", "micro_region")
    ]
    result = clean(preprocess(make_extract_df(spark, *valid_rows, *invalid_rows)), 7)
    assert collect_sorted_tuples(result.select("id_ensayo", "id_anio", "lote")) == [
        (1, None, None),
        (2, 2025, None),
        (3, 2025, "0"),
    ]


def test_fills_defaults_and_adds_batch_columns(spark):
    sowing_date = datetime(2025, 11, 5)
    updated_at = datetime(2025, 2, 1)
    df = make_extract_df(
        spark,
        make_row_with_coordinates(1),
        make_row_with_coordinates(
            2, fecha_de_siembra=sowing_date, updated_at=updated_at
        ),
    )
    result = clean(preprocess(df), 7)
    assert dict(result.dtypes) == CLEANED.types
    columns = [
        "fecha_de_siembra",
        "updated_at",
        "feat_date",
        "fuente",
        "id_download_batch",
    ]
    assert collect_sorted_tuples(result.select(*columns)) == [
        (datetime(1980, 1, 1), None, CREATED_AT, "TRIALS", 7),
        (sowing_date, updated_at, updated_at, "TRIALS", 7),
    ]
