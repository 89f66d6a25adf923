"""Deduplicate each trial to the single row that gets published.

Cleaned rows are ranked by latest change, with ties broken by the smallest row. Finding the top row
doesn't require every combination. Whether a combination passes cleaning depends only on the
category (``kind``) of each value, such as a lot with a usable pair or a lot without a pair.
Replacing a value with a smaller one of the same category therefore gives a row that also passes and
ranks higher. So the top row can only contain per-category minimums, which are a fixed number of
``min`` aggregates: a trial with a billion lots shuffles one row per task, with no join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id, when

from fieldfix.functions.coordinates import is_valid_after_repair
from fieldfix.functions.geometry import encode_point
from fieldfix.functions.rows import build_precedence_key, precedence_rank
from fieldfix.functions.text import parse_number
from fieldfix.functions.times import sowing_time_or_placeholder
from fieldfix.operators.cleaning import (
    KEPT,
    zero_and_nan_to_null,
    clean,
    has_mandatory_values,
)
from fieldfix.operators.combinations import explode_parts
from fieldfix.operators.extract import (
    DETAIL_COLUMNS,
    TrialBatch,
    extract_preprocessed_trials,
)
from fieldfix.operators.joins import prefilter
from fieldfix.rules import LEVEL_COORDINATE_COLUMNS
from fieldfix.schemas import EXTRACT, QUARANTINE, STAGING
from fieldfix.workspace import checkpoint

_SITE_KINDS = ("absent", "usable", "unusable")
_DEGREE_KINDS = ("absent", "either_axis", "longitude_only", "unusable")

# Maps each part of a trial to its value column and value categories.
_PARTS = {
    "trial": ("version", ("usable", "unusable")),
    "sowing": ("fecha", ("any",)),
    "farm": ("site", _SITE_KINDS),
    "lot": ("site", _SITE_KINDS),
    "latitude": ("degrees", _DEGREE_KINDS),
    "longitude": ("degrees", _DEGREE_KINDS),
}


def _get_publishable_versions(trials: DataFrame) -> DataFrame:
    """Return publishable trial rows, categorised by whether their locality's pair is usable."""
    lon, lat = LEVEL_COORDINATE_COLUMNS["localidad"]
    is_usable = expr(
        f"{lon} IS NOT NULL AND {lat} IS NOT NULL"
    ) & is_valid_after_repair(lon, lat)
    return (
        zero_and_nan_to_null(trials)
        .filter(has_mandatory_values())
        .select(
            "id_ensayo",
            expr("'trial' AS part"),
            when(is_usable, "usable").otherwise("unusable").alias("kind"),
            expr(f"{build_precedence_key(trials.columns[1:])} AS version"),
        )
    )


def _parse_detail_values(details: DataFrame) -> DataFrame:
    """Parse farms and lots into ``site`` and raw coordinates into ``degrees``, defaulting to zero.

    Sowing dates are returned as they will be stored. They don't affect which rows cleaning drops,
    so they share one category.
    """
    is_site = expr("part IN ('farm', 'lot')")
    site_kind = (
        when(expr("longitud IS NULL OR latitud IS NULL"), "absent")
        .when(is_valid_after_repair("longitud", "latitud"), "usable")
        .otherwise("unusable")
    )
    # The repair uses the smaller of the two raw values as the longitude.
    degree_kind = expr("""CASE WHEN degrees = 0 THEN 'absent'
                WHEN degrees BETWEEN -90 AND 90 THEN 'either_axis'
                WHEN degrees BETWEEN -180 AND -90 THEN 'longitude_only'
                ELSE 'unusable' END""")
    site_key = expr(
        build_precedence_key(["text", "latitud", "longitud"], latest_first=False)
    )
    is_sowing = expr("part = 'sowing'")
    return (
        zero_and_nan_to_null(details)
        .withColumn("degrees", coalesce(when(~is_site, parse_number("text")), lit(0.0)))
        .select(
            "id_ensayo",
            "part",
            when(is_sowing, "any")
            .when(is_site, site_kind)
            .otherwise(degree_kind)
            .alias("kind"),
            when(is_sowing, sowing_time_or_placeholder("fecha")).alias("fecha"),
            when(is_site, site_key).alias("site"),
            "degrees",
        )
    )


def _select_candidate_rows(batch: TrialBatch) -> DataFrame:
    """Return the few preprocessed rows per trial that could rank first."""

    def min_per_kind(part: str) -> Column:
        value_column, kinds = _PARTS[part]
        min_exprs = (
            f"min({value_column}) FILTER (WHERE part = '{part}' AND kind = '{k}')"
            for k in kinds
        )
        return expr(f"array_compact(array({', '.join(min_exprs)})) AS {part}_values")

    aggregated = (
        _get_publishable_versions(batch.trials)
        .unionByName(
            _parse_detail_values(batch.resolved_details()), allowMissingColumns=True
        )
        .groupBy("id_ensayo")
        .agg(*map(min_per_kind, _PARTS))
        .filter("size(trial_values) > 0")
    )
    source_exprs = {
        **DETAIL_COLUMNS,
        "id_ensayo": "id_ensayo",
        "ensayo_latitud": "nullif(latitude, 0)",
        "ensayo_longitud": "nullif(longitude, 0)",
        "fecha_de_siembra": "sowing",
    }
    return explode_parts(aggregated, list(_PARTS)).selectExpr(
        *(
            f"{source_exprs.get(column, f'trial.{column}')} AS {column}"
            for column in EXTRACT.columns
        )
    )


def build_staged_trials(
    batch: TrialBatch, batch_id: int, by_bounds: bool = False
) -> DataFrame:
    """Clean and deduplicate a batch in one pass; see :func:`deduplicate_for_staging`.

    The value categories assume the standard repair, so ``by_bounds`` ranks all combinations.
    """
    candidates = (
        extract_preprocessed_trials(batch)
        if by_bounds
        else _select_candidate_rows(batch)
    )
    return deduplicate_for_staging(clean(candidates, batch_id, by_bounds))


def deduplicate_for_staging(
    cleaned: DataFrame, key: Sequence[str] = STAGING.key
) -> DataFrame:
    """Return the top-ranked cleaned row per key, with its geometry, in the staging schema."""
    return (
        cleaned.withColumn("_rank", precedence_rank(key, EXTRACT.columns))
        .filter("_rank = 1")
        .withColumn("geometry_hex", encode_point("longitud", "latitud"))
        .selectExpr(*STAGING.columns)
    )


def get_rejected_rows(assessed: DataFrame) -> DataFrame:
    """Return the stored ``assessed`` rows that aren't staged, each with its rejection ``reason``.

    Valid rows outranked by another row of the same trial get ``duplicate_key``. Only trials with
    multiple valid rows are ranked. To avoid skew, each task emits only its top row per trial and
    the staged rows are then anti-joined on row ID, so no task receives a whole trial.
    """
    valid_rows = assessed.filter(f"outcome = '{KEPT}'")
    duplicate_keys = valid_rows.groupBy("id_ensayo").count().filter("count > 1")
    candidates = checkpoint(
        prefilter(valid_rows, duplicate_keys, "id_ensayo").withColumn(
            "_serial", monotonically_increasing_id()
        )
    )
    staged = (
        candidates.withColumn("_sown", sowing_time_or_placeholder("fecha_de_siembra"))
        .select(
            "_serial",
            precedence_rank(["id_ensayo"], _get_ranking_columns()).alias("_rank"),
        )
        .filter("_rank = 1")
    )
    duplicates = candidates.join(staged, "_serial", "left_anti")
    duplicates = duplicates.withColumn("reason", lit("duplicate_key"))
    invalid_rows = assessed.filter(f"outcome <> '{KEPT}'").withColumnRenamed(
        "outcome", "reason"
    )
    return invalid_rows.select(*QUARANTINE.columns).union(
        duplicates.select(*QUARANTINE.columns)
    )


def _get_ranking_columns() -> list[str]:
    """Return the sort columns that give assessed rows the same order as after cleaning."""
    columns = [
        "_sown" if name == "fecha_de_siembra" else name for name in EXTRACT.columns
    ]
    return [*columns, "bad_number"]
