"""Predict the sowing day from country, crop type and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fieldfix.operators.joins import checkpoint_with_size
from fieldfix.workspace import checkpoint_with_totals

HAS_VALID_SEASON = "id_anio BETWEEN 2000 AND 2100"

_MAX_SOWING_DAY = 500
_DISTRICT_DEGREES = 2
# Shrink each district's delay towards zero by adding this many zero-delay pseudo-observations.
_PRIOR_TRIALS = 2

_CROP_KEYS = ["pais", "tipo_semilla"]
_DISTRICT_KEYS = ["pais", "_east", "_north"]


def sowing_day() -> Column:
    """Return the days from 1 January of the season year to sowing, or null if implausible."""
    day_expr = f"datediff(date(fecha_de_siembra), make_date(if({HAS_VALID_SEASON}, id_anio, NULL), 1, 1))"
    return expr(f"if({day_expr} BETWEEN 0 AND {_MAX_SOWING_DAY}, {day_expr}, NULL)")


def predict_sowing_days(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_day``, fitted on ``sowing_day`` in ``train_df``; null without training data.

    The prediction is the mean day for the country and crop, plus the district's delay: the
    smoothed mean residual of its trials against their crop means. The training data is aggregated
    by crop and district in a single pass, and all later steps use those aggregates.
    """
    aggregates, totals = checkpoint_with_totals(
        _with_district(train_df)
        .groupBy("tipo_semilla", *_DISTRICT_KEYS)
        .agg(expr("count(*) AS trials"), expr("sum(sowing_day) AS days")),
        mean_day=expr("sum(days) / sum(trials)"),
    )
    crop_means = checkpoint_with_size(
        aggregates.groupBy(*_CROP_KEYS).agg(
            expr("sum(days) / sum(trials) AS _crop_day")
        )
    )
    delay_expr = f"sum(days - trials * _crop_day) / (sum(trials) + {_PRIOR_TRIALS})"
    district_delays = checkpoint_with_size(
        aggregates.join(crop_means.join_side, _CROP_KEYS)
        .groupBy(*_DISTRICT_KEYS)
        .agg(expr(f"{delay_expr} AS _delay"))
    )
    baseline_day = coalesce("_crop_day", lit(totals["mean_day"]))
    return (
        _with_district(df)
        .join(crop_means.join_side, _CROP_KEYS, "left")
        .join(district_delays.join_side, _DISTRICT_KEYS, "left")
        .withColumn("predicted_day", baseline_day + expr("coalesce(_delay, 0)"))
        .selectExpr(*df.columns, "predicted_day")
    )


def _with_district(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"floor(longitud / {_DISTRICT_DEGREES}) AS _east",
        f"floor(latitud / {_DISTRICT_DEGREES}) AS _north",
    )
