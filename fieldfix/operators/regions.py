"""Predict a point's region with a nearest-neighbour classifier trained on labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldfix.operators.joins import checkpoint_with_size
from fieldfix.operators.nearest import with_nearest

_CELLS_PER_DEGREE = 2
# A region's core is the circle around its median point that contains this fraction of its rows.
_CORE_QUANTILE = 0.9
# Points beyond this multiple of the core radius are outliers.
_OUTLIER_FACTOR = 3


def _build_reference_points(train_df: DataFrame) -> DataFrame:
    """Return one labelled reference point per grid cell, excluding outliers.

    Misplaced trials tend to cluster because they share the same error. Cells far from their
    region's core are dropped regardless of row count, so that such clusters can't validate
    themselves. A cell with several regions is labelled by majority vote.
    """
    lon_index, lat_index = (
        f"floor(({axis} + 180) * {_CELLS_PER_DEGREE})" for axis in ("lon", "lat")
    )

    def quantile_sql(column: str, quantile: float) -> str:
        return f"percentile({column}, {quantile}, votes) OVER (PARTITION BY region)"

    distance_to_median = (
        f"hypot(lon - {quantile_sql('lon', 0.5)}, lat - {quantile_sql('lat', 0.5)})"
    )
    return (
        train_df.groupBy(
            expr(f"{lon_index} * {361 * _CELLS_PER_DEGREE} + {lat_index} AS id"),
            "region",
        )
        .agg(
            expr("count(*) AS votes"), expr("avg(lon) AS lon"), expr("avg(lat) AS lat")
        )
        .selectExpr("*", f"{distance_to_median} AS from_middle")
        .selectExpr(
            "*", f"{quantile_sql('from_middle', _CORE_QUANTILE)} AS core_radius"
        )
        .filter(
            f"from_middle <= {_OUTLIER_FACTOR} * (core_radius + 1 / {_CELLS_PER_DEGREE})"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY votes DESC, region) AS place",
        )
        .filter("place = 1")
        .select("id", "lon", "lat", "region")
    )


def predict_regions(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_region`` based only on ``lon`` and ``lat``; null if ``train_df`` is empty.

    ``train_df`` must have ``lon``, ``lat`` and ``region``. Each row is assigned the region of its
    nearest reference point.
    """
    reference_points = checkpoint_with_size(_build_reference_points(train_df))
    if not reference_points.count:
        return df.selectExpr("*", "CAST(NULL AS string) AS predicted_region")
    labels = reference_points.join_side.selectExpr(
        "id AS nearest_id", "region AS predicted_region"
    )
    return (
        with_nearest(df, reference_points.rows)
        .join(labels, "nearest_id")
        .selectExpr(*df.columns, "predicted_region")
    )
