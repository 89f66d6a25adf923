"""Encode and decode points as hex EWKB, the geometry interchange format of spatial databases.

Spark has no built-in function for the bit pattern of a double, so these expressions call the JVM
through ``java_method``. This avoids using Python workers during ingest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, when

from fieldfix.rules import SRID

# Little-endian point headers, without and with an SRID.
_WKB_POINT_HEADER = "0101000000"
_EWKB_POINT_HEADER = "0101000020"
_POINT_HEX_PATTERN = rf"\A(?:{_WKB_POINT_HEADER}|{_EWKB_POINT_HEADER}\p{{XDigit}}{{8}})\p{{XDigit}}{{32}}\z"


def _reverse_bytes(bits: str) -> str:
    return f"bigint(java_method('java.lang.Long', 'reverseBytes', {bits}))"


def _double_to_hex(value: str) -> str:
    bits = f"bigint(java_method('java.lang.Double', 'doubleToLongBits', {value}))"
    return f"lpad(hex({_reverse_bytes(bits)}), 16, '0')"


def _hex_to_long(hex_digits: str) -> str:
    # A negative base makes the result signed.
    return _reverse_bytes(f"bigint(conv({hex_digits}, 16, -10))")


def _hex_to_double(hex_digits: str) -> str:
    return f"double(java_method('java.lang.Double', 'longBitsToDouble', {_hex_to_long(hex_digits)}))"


def encode_point(lon: str, lat: str) -> Column:
    """Encode a WGS-84 point as uppercase hex EWKB. Returns null if either coordinate is null."""
    header = _EWKB_POINT_HEADER + SRID.to_bytes(4, "little").hex().upper()
    point = f"concat('{header}', {_double_to_hex(lon)}, {_double_to_hex(lat)})"
    return expr(f"if({lon} IS NULL OR {lat} IS NULL, NULL, {point})")


def decode_point(geometry: str) -> Column:
    """Decode a little-endian hex point to a struct of ``srid``, ``x`` and ``y``, otherwise null."""
    srid = _hex_to_long(f"rpad(substring({geometry}, 11, 8), 16, '0')")
    x = _hex_to_double(f"substring({geometry}, -32, 16)")
    y = _hex_to_double(f"substring({geometry}, -16)")
    has_srid = f"startswith({geometry}, '{_EWKB_POINT_HEADER}')"
    point = f"struct(if({has_srid}, {srid}, NULL) AS srid, {x} AS x, {y} AS y)"
    return when(rlike(geometry, lit(_POINT_HEX_PATTERN)), expr(point))
