"""Generate random tables from small pools of edge-case values, so ties and bad data are common.

All data is synthetic, and much of it is deliberately malformed.
"""

import random
from datetime import datetime

from fieldfix.rules import COORDINATE_LEVELS
from tests.helpers import point_hex

NAN, INFINITY = float("nan"), float("inf")

NAMES = [
    None,
    "",
    "0",
    "Norte",
    "NORTE",
    " Norte",
    "Peña",
    "Peña",
    'a"b\\c\nd\r',
    "𝒳",
    "ｚ",
]
COUNTRIES = [
    "ARGENTINA",
    "BRASIL",
    "USA",
    "URUGUAY",
    "argentina",
    "SUDÁFRICA",
    "a/b",
    "",
]
DEGREES = [
    -60.5,
    -33.25,
    -58.0,
    41.5,
    -93.5,
    93.5,
    60.5,
    2.5,
    -90.0,
    90.0,
    -180.0,
    180.0,
]
EDGE_CASE_DEGREES = [None, 0.0, -0.0, NAN, -180.5, -6050.0, INFINITY, 1e-5, -0.00025]
COORDINATE_TEXT = [
    *map(str, DEGREES * 2),
    *(
        "-60.50",
        "+41.5",
        " -33.25\t",
        "\x0b-58.\n",
        "-.5",
        "-6.05e1",
        "1E-7",
        "1e999",
        "-181",
    ),
    *(
        None,
        "",
        " ",
        "0",
        "-0.0",
        "nan",
        "Infinity",
        "1.5d",
        "0x10",
        "1_0",
        ".",
        "-1.2.3",
        "٣",
    ),
    *(
        "-31,4",
        "−31.4",
        " 33°15'07.5\"S ",
        "060°05'00\"W",
        "33°60'00\"S",
        "33°15'07\"s",
    ),
]
ID_TEXT = [
    None,
    "",
    " 3 ",
    "+4",
    "0005",
    "3.0",
    "1e1",
    "-1",
    "0",
    "7;8",
    "9" * 24,
    "2\n",
    "٣",
]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 3, 10, 2, 30, 0, 250000),
    datetime(2025, 8, 20),
    datetime(2025, 9, 12, 18, 42, 7),
    datetime(2025, 9, 12, 18, 42, 7, 1),
    datetime(2025, 9, 12, 18, 42, 7, 612000),
]
LATER_TIMES = [
    datetime(2025, 9, 30),
    datetime(2025, 10, 1),
    datetime(2025, 11, 2, 1, 30),
]
LATER_TIMES += [datetime(2025, 12, 15)]
SOWING_TIMES = [datetime(1970, 1, 1), datetime(1980, 1, 1), datetime(1980, 1, 1, 9)]
SOWING_TIMES += [
    datetime(2024, 11, day, hour) for day in (1, 4, 5, 8) for hour in (0, 23)
]


def generate_edge_case_tables(seed, trials=300):
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice, rand = rng.choice, rng.random

    def random_active_flag():
        return 1 if rand() < 0.9 else choice([0, 2, None])

    def random_foreign_key(count):
        return rng.randrange(count) if rand() < 0.96 else choice([None, 10**6])

    def random_coordinates():
        if rand() < 0.35:
            return round(-60 - rand() / 100, 7), round(-33 - rand() / 100, 7)
        return tuple(
            choice(DEGREES if rand() < 0.6 else EDGE_CASE_DEGREES) for _ in "xy"
        )

    def make_site(site_id):
        lon, lat = random_coordinates()
        return {"id": site_id, "nombre": choice(NAMES), "longitud": lon, "latitud": lat}

    def make_trial():
        times = [None, *TIMES, *LATER_TIMES]
        codes = choice([None, 0, 2024, 2025]), choice([None, 0, *[1, 2] * 6])
        foreign_keys = random_foreign_key(8), random_foreign_key(60)
        audit_fields = random_active_flag(), choice(times), choice([None, *times])
        return rng.randrange(trials), *codes, *foreign_keys, *audit_fields

    def make_attribute():
        code = choice([1, 2, 73, 74] * 3 + [90, None])
        values = [*map(str, range(60)), *ID_TEXT] if code in (1, 2) else COORDINATE_TEXT
        notes = ["𝒳" * 70 + "a", "𝒳" * 70 + "b", "1" * 30_000 + "x"]
        return (
            random_foreign_key(trials),
            code,
            choice(notes if code == 90 else values),
            random_active_flag(),
        )

    def make_history_row(trial_id):
        lon, lat = (NAN if value is None else value for value in random_coordinates())
        row = {
            "id_ensayo": trial_id,
            "id_anio": choice([None, 0, 2021, 2023, 2024, 2024]),
            "pais": choice(COUNTRIES),
            "tipo_semilla": choice([1, 2]),
            "fecha_de_siembra": choice(SOWING_TIMES),
            "created_at": choice(TIMES),
            "updated_at": choice([None, *TIMES]),
            "longitud": lon,
            "latitud": lat,
            "fuente": choice(["TRIALS"] * 9 + ["trials"]),
            "fuente_de_coordenadas": choice([*COORDINATE_LEVELS, "ensayo"]),
            "id_download_batch": choice([-1, *range(40)]),
            "geometry_hex": point_hex(lon, lat),
            "lote": choice([None, None, "Bajo"]),
        }
        row |= {name: choice(NAMES[1:4]) for name in ("micro_region", "macro_region")}
        row |= {
            name: choice(NAMES)
            for name in ("nombre_ensayo", "localidad", "establecimiento")
        }
        for level in COORDINATE_LEVELS:
            row[f"{level}_longitud"], row[f"{level}_latitud"] = random_coordinates()
        return row

    def make_unified_row(trial_id, feed):
        lon, lat = random_coordinates()
        x, y = (NAN if value is None else value for value in (lon, lat))
        valid_hex = point_hex(x, y)
        geometries = [
            valid_hex,
            valid_hex,
            valid_hex.lower(),
            point_hex(y, x),
            point_hex(x + 1, y),
            None,
            "",
            "zz",
        ]
        geometries += [
            point_hex(x, y, None),
            point_hex(x, y, 2**32 - 1),
            valid_hex + "\n",
            valid_hex[:-2],
        ]
        return {
            "id_ensay": trial_id,
            "fuente": feed,
            "geometry_hex": choice(geometries),
            "fch_d_smb": choice([None, *SOWING_TIMES]),
            "nmbr_ens": choice(NAMES),
            "id_anio": choice([None, 2023, 2024]),
            "lon": lon,
            "lat": lat,
            "created_at": choice([None, *TIMES]),
            "updated_at": choice([None, *TIMES]),
            "id_download_batch": choice([None, 1, 2]),
        }

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def make_milestone():
        return (
            random_foreign_key(trials),
            choice([1, 1, 2, None]),
            random_active_flag(),
            choice([None, *SOWING_TIMES]),
        )

    countries = [*COUNTRIES[:4] * 3, "argentina", None]
    return {
        "pais": list(enumerate(countries)),
        "macro_region": [
            (n, choice(NAMES), random_foreign_key(len(countries)), random_active_flag())
            for n in range(20)
        ],
        "sub_region": [
            (n, choice(NAMES), random_foreign_key(20), random_active_flag())
            for n in range(30)
        ],
        "localidad": [
            make_site(n)
            | {"id_sub_region": random_foreign_key(30), "activo": random_active_flag()}
            for n in range(60)
        ],
        "estado_material": [(n, choice(NAMES), random_active_flag()) for n in range(8)],
        "establecimiento": [make_site(n) for n in range(-1, 55)],
        "lote": [make_site(n) for n in range(-1, 150)],
        "ensayo": add_duplicates([make_trial() for _ in range(3 * trials)]),
        "ensayo_dato_complementario": add_duplicates(
            [make_attribute() for _ in range(7 * trials)]
        ),
        "fecha_ensayo": add_duplicates([make_milestone() for _ in range(2 * trials)]),
        "ensayo_historico": [
            make_history_row(n) for n in range(trials + 20) if rand() < 0.7
        ],
        "ensayo_unificado": [
            make_unified_row(n, feed)
            for n in range(trials + 20)
            for feed in ("TRIALS", "trials", "OTRA")
            if rand() < 0.5
        ],
    }
