"""Validate, parse and format numbers and ids in manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract, rlike, translate, when

# Possessive quantifiers keep matching linear in the length of the text.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_SEXAGESIMAL_PATTERN = (
    r"""\A\s*+([0-9]++)°0*([0-5]?[0-9])'0*([0-5]?[0-9](?:\.[0-9]++)?)"([NSEW])\s*+\z"""
)


def is_number(text: Column | str) -> Column:
    """Check that text is a decimal number. A plain cast would also accept ``nan`` and ``1.5d``."""
    return rlike(text, lit(_NUMBER_PATTERN))


def is_bad_number(text: str) -> Column:
    """Flag non-numeric text. Null and empty strings count as missing rather than invalid."""
    return expr(f"coalesce({text}, '') <> ''") & ~is_number(text)


def parse_number(text: Column | str) -> Column:
    """Parse text to the nearest double, or return null if it isn't a number."""
    text = expr(text) if isinstance(text, str) else text
    return when(is_number(text), text.try_cast("double"))


def parse_id(text: str) -> Column:
    """Parse text as a 64-bit integer, or return null if it is invalid or out of range."""
    return when(rlike(text, lit(_INTEGER_PATTERN)), expr(f"try_cast({text} AS BIGINT)"))


def parse_local_decimal(text: str) -> Column:
    """Parse a number that may use a decimal comma or Unicode minus sign; null if invalid."""
    return parse_number(translate(text, ",\N{MINUS SIGN}", ".-"))


def parse_sexagesimal(text: str) -> Column:
    """Degrees from text such as ``33°15'07.5"S``, else null."""
    degrees, minutes, seconds = (
        regexp_extract(text, _SEXAGESIMAL_PATTERN, group).try_cast("double")
        for group in (1, 2, 3)
    )
    sign = when(
        regexp_extract(text, _SEXAGESIMAL_PATTERN, 4).isin("S", "W"), -1.0
    ).otherwise(1.0)
    return sign * (degrees + minutes / 60 + seconds / 3600)


def format_plain_decimal(degrees: str) -> Column:
    """Format a coordinate as the shortest decimal string that round-trips, without an exponent.

    Casting to string does this for magnitudes down to 0.001. Below that, the cast uses scientific
    notation and sometimes adds a redundant digit, so lower precisions are tried first.
    """
    magnitude = f"abs({degrees})"
    candidates = (
        f"format_string('%.{precision}e', {magnitude})" for precision in (0, 15, 16)
    )
    exact_matches = ", ".join(
        f"if(double({text}) = {magnitude}, {text}, NULL)" for text in candidates
    )
    scientific = f"coalesce({exact_matches})"
    digits = (
        f"trim(TRAILING '0' FROM replace(substring_index({scientific}, 'e', 1), '.'))"
    )
    leading_zeros = f"repeat('0', -int(substring_index({scientific}, 'e', -1)) - 1)"
    return expr(f"""CASE WHEN {magnitude} > 0 AND {magnitude} < 0.001D
                 THEN concat(if({degrees} < 0, '-0.', '0.'), {leading_zeros}, {digits})
                 ELSE string({degrees}) END""")
