"""Clean extracted trial rows and resolve their coordinates.

Instead of filtering in stages, :func:`assess_rows` tags every row with its repaired coordinates and
an outcome, so the valid rows, the quarantined rows and all counters derive from a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lit, when

from fieldfix.functions.coordinates import (
    select_most_precise_pair,
    repair_pair_by_country_bounds,
    repair_pair,
    is_valid_after_repair,
)
from fieldfix.functions.rows import unpack_struct
from fieldfix.functions.text import is_bad_number, parse_number
from fieldfix.functions.times import change_time, sowing_time_or_placeholder
from fieldfix.rules import FEED, LEVEL_COORDINATE_COLUMNS, MANDATORY_COLUMNS
from fieldfix.schemas import CLEANED, EXTRACT

KEPT = "kept"
# Reasons for dropping a row, in evaluation order.
DROP_REASONS = ("no_coordinates", "missing_mandatory", "no_pair", "out_of_range")

_COORDINATE_COLUMNS = [
    column for pair in LEVEL_COORDINATE_COLUMNS.values() for column in pair
]
_TEXT_COORDINATE_COLUMNS = LEVEL_COORDINATE_COLUMNS["ensayo"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Normalise double columns: replace NaN with null and negative zero with zero."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: expr(f"nanvl({name}, NULL) + 0D") for name in double_columns}
    )


def zero_and_nan_to_null(df: DataFrame) -> DataFrame:
    """Replace zero and NaN, the source's missing-value sentinels, with null in numeric columns."""
    missing_checks = {
        "int": "{0} = 0",
        "bigint": "{0} = 0",
        "double": "{0} = 0 OR isnan({0})",
    }
    return df.selectExpr(
        *(
            (
                f"if({missing_checks[dtype].format(name)}, NULL, {name}) AS {name}"
                if dtype in missing_checks
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def parse_values(df: DataFrame) -> DataFrame:
    """Parse text coordinates as numbers, flag unparseable values and replace zeros with null."""
    lon, lat = _TEXT_COORDINATE_COLUMNS
    parsed = df.withColumns(
        {
            "bad_number": is_bad_number(lon) | is_bad_number(lat),
            lon: parse_number(lon),
            lat: parse_number(lat),
        }
    )
    return zero_and_nan_to_null(parsed)


def preprocess(extract: DataFrame) -> DataFrame:
    """Validate an extract's columns, deduplicate its rows and parse its values.

    Deduplication runs before parsing, so rows with ``'1'`` and ``'1.0'`` remain separate.
    """
    EXTRACT.require(extract.columns)
    return parse_values(nan_to_null(extract.selectExpr(*EXTRACT.columns)).distinct())


def has_mandatory_values() -> Column:
    """Return whether a preprocessed row has every value required for publishing."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in MANDATORY_COLUMNS))


def assess_rows(preprocessed: DataFrame, by_bounds: bool = False) -> DataFrame:
    """Resolve each row's coordinates and assign a validation outcome.

    Adds the selected level (``fuente_de_coordenadas``), its raw coordinates (``typed_longitud``,
    ``typed_latitud``), the repaired coordinates (``longitud``, ``latitud``), and ``outcome``:
    ``kept`` or the first of :data:`DROP_REASONS` that applies. A row with out-of-range coordinates
    is rejected, with no fallback to a coarser level.

    With ``by_bounds``, coordinates are interpreted as a point inside the country's bounding box
    where possible, and fall back to the standard repair otherwise.
    """
    df = preprocessed.select("*", unpack_struct(select_most_precise_pair()))
    raw_columns = ("typed_longitud", "typed_latitud")
    lon, lat = repair_pair(*raw_columns, "pais")
    in_range = is_valid_after_repair(*raw_columns)
    if by_bounds:
        df = df.select(
            "*", unpack_struct(repair_pair_by_country_bounds(*raw_columns, "pais"))
        ).drop("candidate")
        lon = coalesce("longitud", lon)
        lat = coalesce("latitud", lat)
        in_range |= isnotnull("longitud")
    outcome = (
        when(
            expr(f"coalesce({', '.join(_COORDINATE_COLUMNS)}) IS NULL"),
            "no_coordinates",
        )
        .when(~has_mandatory_values(), "missing_mandatory")
        .when(isnull("fuente_de_coordenadas"), "no_pair")
        .when(~in_range, "out_of_range")
        .otherwise(KEPT)
    )
    return df.withColumns({"longitud": lon, "latitud": lat, "outcome": outcome})


def select_publishable_rows(assessed: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows that passed validation, with defaults and batch metadata columns added."""
    derived_columns = {
        "fecha_de_siembra": sowing_time_or_placeholder("fecha_de_siembra"),
        "fuente": lit(FEED),
        "id_download_batch": lit(batch_id).cast("bigint"),
        "feat_date": change_time(),
    }
    valid_rows = assessed.filter(f"outcome = '{KEPT}'")
    return valid_rows.withColumns(derived_columns).selectExpr(*CLEANED.columns)


def clean(preprocessed: DataFrame, batch_id: int, by_bounds: bool = False) -> DataFrame:
    """Validate preprocessed rows and return the publishable ones with repaired coordinates."""
    return select_publishable_rows(assess_rows(preprocessed, by_bounds), batch_id)
