"""Test column expressions against Python's numeric handling. Malformed inputs are synthetic."""

import math
import random
import struct
from datetime import datetime
from decimal import Decimal

import pytest

from fieldfix.functions import text
from fieldfix.functions.coordinates import repair_pair_by_country_bounds, repair_pair
from fieldfix.functions.geometry import decode_point, encode_point
from fieldfix.functions.rows import unpack_struct
from fieldfix.functions.sphere import great_circle_km
from fieldfix.functions.times import changed_after, truncate_to_seconds
from tests.helpers import make_df, point_hex, collect_dicts, collect_sorted_tuples


def evaluate(spark, data_type, values, expression):
    """Evaluate an expression over column ``v`` and return the results in input order."""
    df = make_df(spark, f"n int, v {data_type}", list(enumerate(values)))
    return [result for _, result in collect_sorted_tuples(df.select("n", expression))]


def assert_maps(spark, data_type, expression, expected):
    assert (
        dict(
            zip(expected, evaluate(spark, data_type, expected, expression), strict=True)
        )
        == expected
    )


def random_doubles(count):
    rng = random.Random(7)
    arbitrary_doubles = (struct.unpack("<d", rng.randbytes(8))[0] for _ in range(count))
    degrees = [rng.uniform(-180, 180) for _ in range(count)]
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        2.0**-1022,
        math.nextafter(64, 0),
        64.0,
        math.inf,
        -math.inf,
    ]
    return [
        *(value for value in arbitrary_doubles if value == value),
        *degrees,
        *edge_cases,
    ]


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid_cases = {
        "-31.4": -31.4,
        "+5.": 5.0,
        ".5": 0.5,
        " 6E1\t": 60.0,
        "007": 7.0,
        "1e999": math.inf,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "-31,4",
        "nan",
        "Infinity",
        "1.5d",
        "0x10",
        ".",
        "1e",
        "1 2",
        "٣",
    ]
    assert_maps(
        spark,
        "string",
        text.parse_number("v"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_is_bad_number_flags_only_non_empty_unparseable_strings(spark):
    expected = {
        None: False,
        "": False,
        "0": False,
        " ": True,
        "s/d": True,
        "1" * 10**5 + "x": True,
    }
    assert_maps(spark, "string", text.is_bad_number("v"), expected)


def test_parse_id_accepts_only_integers_in_bigint_range(spark):
    valid_cases = {
        "12": 12,
        " +012\n": 12,
        "-3": -3,
        "0" * 40 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [None, "", "12.0", "1e1", "1;2", "x", str(2**63)]
    assert_maps(
        spark, "string", text.parse_id("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_local_decimal_and_sexagesimal_coordinates(spark):
    decimal_cases = {"-31,4": -31.4, "−31.4": -31.4, "1,234.5": None}
    assert_maps(spark, "string", text.parse_local_decimal("v"), decimal_cases)
    dms_cases = {
        "33°15'00\"S": -33.25,
        " 60°30'36.0\"E ": 60.51,
        "33°60'00\"S": None,
        "33°15'S": None,
    }
    assert_maps(spark, "string", text.parse_sexagesimal("v"), dms_cases)


def test_format_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(3)
    values = [rng.uniform(-180, 180) * 10 ** -rng.randrange(9) for _ in range(20_000)]
    values += [round(value, rng.randrange(1, 12)) or 1.0 for value in values]
    values += [
        -60.0,
        180.0,
        0.001,
        0.002,
        1e-7,
        5e-324,
        *(2.0**-power for power in range(40)),
    ]
    expected = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(spark, "double", values, text.format_plain_decimal("v")) == expected


def test_encode_point_is_bit_exact(spark):
    values = random_doubles(2000)
    expected = [point_hex(value, -33.25) for value in values]
    encoded = evaluate(spark, "double", [*values, None], encode_point("v", "-33.25D"))
    assert encoded == [*expected, None]


def test_decode_point_is_bit_exact(spark):
    values = random_doubles(2000)
    decoded = evaluate(
        spark, "string", [point_hex(1.5, v) for v in values], decode_point("v")["y"]
    )
    assert list(map(float.hex, decoded)) == list(map(float.hex, values))


def test_decode_point_accepts_only_well_formed_little_endian_points(spark):
    valid_hex = point_hex(1.0, 2.0)
    expected = {
        valid_hex.lower(): {"srid": 4326, "x": 1.0, "y": 2.0},
        point_hex(1.0, 2.0, None): {"srid": None, "x": 1.0, "y": 2.0},
        point_hex(1.0, 2.0, 2**32 - 1): {"srid": 2**32 - 1, "x": 1.0, "y": 2.0},
        **dict.fromkeys(
            [
                None,
                "",
                valid_hex[:-1],
                valid_hex + "0",
                valid_hex + "\n",
                "00" + valid_hex[2:],
            ]
        ),
    }
    assert_maps(spark, "string", decode_point("v"), expected)


def test_repair_pair_preserves_signs_for_country_without_rule(spark):
    df = make_df(spark, "x double, y double, pais string", [(20.0, -10.0, "CHILE")])
    assert collect_sorted_tuples(df.select(*repair_pair("x", "y", "pais"))) == [
        (-10.0, 20.0)
    ]


@pytest.mark.parametrize(
    ("country", "typed", "expected"),
    [
        ("ARGENTINA", (60.5, 33.25), (2, -60.5, -33.25)),
        ("BRASIL", (-60.0, 2.5), (1, -60.0, 2.5)),
        ("USA", (41.5, 93.5), (3, -93.5, 41.5)),
        ("URUGUAY", (-93.5, 41.5), (None, None, None)),
    ],
)
def test_repair_selects_candidate_within_country_bounds(
    spark, country, typed, expected
):
    df = make_df(spark, "x double, y double, pais string", [(*typed, country)])
    assert collect_sorted_tuples(
        df.select(unpack_struct(repair_pair_by_country_bounds("x", "y", "pais")))
    ) == [expected]


def test_great_circle_km_matches_known_distances(spark):
    km_per_degree = 6371 * math.pi / 180
    distances = evaluate(
        spark, "double", [180, -179, 0], great_circle_km("180", "0", "v", "0")
    )
    assert distances == [
        0,
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
    ]


def test_truncate_to_seconds_applies_no_timezone_shift(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 5)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    expected = {
        ts.replace(microsecond=999_999): ts for ts in (in_dst_gap, before_epoch)
    }
    assert_maps(spark, "timestamp_ntz", truncate_to_seconds("v"), expected)


def test_changed_after_uses_created_at_only_when_updated_at_is_null(spark):
    before, watermark, after = (
        datetime(2025, 1, 1, 0, 0, 5, 0).replace(day=day) for day in (1, 2, 3)
    )
    rows = [
        ("edited after", before, watermark.replace(microsecond=1)),
        ("edited at", before, watermark),
        ("edited before, created after", after, before),
        ("created after", after, None),
        ("undated", None, None),
    ]
    trials_df = make_df(
        spark, "name string, created_at timestamp_ntz, updated_at timestamp_ntz", rows
    )
    changed_names = {
        row["name"] for row in collect_dicts(trials_df.filter(changed_after(watermark)))
    }
    assert changed_names == {"edited after", "created after"}
    assert trials_df.filter(changed_after(None)).count() == len(rows)
