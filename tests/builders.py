"""Builders for valid rows whose fields tests can override. All data is synthetic."""

from datetime import datetime

from tests.helpers import point_hex

CREATED_AT = datetime(2025, 1, 1)

PAMPA, PRAIRIE, UNPLACED, HALF_PLACED = 1, 2, 3, 4


def make_locality(number, lon, lat, sub_region=1):
    return number, f"Localidad {number}", lat, lon, sub_region, 1


def make_lookups():
    """Build lookup tables with one stage and four localities (one in the USA, three in Argentina)."""
    return {
        "pais": [(1, "ARGENTINA"), (2, "USA")],
        "macro_region": [(1, "Pampa", 1, 1), (2, "Midwest", 2, 1)],
        "sub_region": [(1, "Norte", 1, 1), (2, "Iowa", 2, 1)],
        "localidad": [
            make_locality(PAMPA, -60.0, -33.0),
            make_locality(PRAIRIE, -93.0, 41.0, sub_region=2),
            make_locality(UNPLACED, None, None),
            make_locality(HALF_PLACED, -60.0, None),
        ],
        "estado_material": [(1, "Avanzado", 1)],
    }


def make_trial(number, updated_at=None, **overrides):
    return {
        "id": number,
        "id_anio": 2025,
        "id_tipo_semilla": 1,
        "id_estado_material": 1,
        "id_localidad": PAMPA,
        "activo": 1,
        "created_at": CREATED_AT,
        "updated_at": updated_at,
        **overrides,
    }


def make_site(number, lon, lat, name=None):
    return number, name or f"Sitio {number}", lat, lon


def make_coordinate_attributes(number, lon, lat):
    """Build the attribute rows for trial-level longitude and latitude."""
    return [(number, 74, lon, 1), (number, 73, lat, 1)]


def make_extract_row(number, **overrides):
    """Build an extract row with no coordinates by default."""
    return {
        "id_ensayo": number,
        "id_anio": 2025,
        "pais": "ARGENTINA",
        "micro_region": "Norte",
        "macro_region": "Pampa",
        "tipo_semilla": 1,
        "created_at": CREATED_AT,
        **overrides,
    }


def make_history_row(number, lon=-60.0, lat=-33.0, **overrides):
    """Build a history table row."""
    return {
        **make_extract_row(number),
        "localidad": "Localidad 1",
        "fecha_de_siembra": datetime(2025, 11, 1),
        "longitud": lon,
        "latitud": lat,
        "fuente": "TRIALS",
        "fuente_de_coordenadas": "ensayo",
        "id_download_batch": 1,
        "geometry_hex": point_hex(lon, lat),
        **overrides,
    }
