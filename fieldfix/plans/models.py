"""Models trained on the published trials to impute missing values and detect errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from fieldfix.operators.misplacement import score_misplacement
from fieldfix.operators.regions import predict_regions
from fieldfix.operators.running import with_row_number
from fieldfix.operators.sowing import HAS_VALID_SEASON, predict_sowing_days, sowing_day
from fieldfix.operators.zones import assign_zones, fit_zones
from fieldfix.plans.maps import read_mappable_trials
from fieldfix.schemas import HISTORY
from fieldfix.sources.tables import read_table
from fieldfix.workspace import checkpoint

__all__ = [
    "learned_sowing_dates",
    "learned_region_from_point",
    "learned_trial_zones",
    "learned_misplaced_points",
]

# Hold out every fifth trial as a test set, so a model can be evaluated from its output.
_TRAIN_TEST_SPLIT = "if(id_ensayo % 5 = 0, 'test', 'train')"


def learned_sowing_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each trial's sowing day, for imputing placeholder dates.

    Days are counted from 1 January of the season. The model is trained on the location and crop
    type of the ``train`` rows, and its error can be measured on the ``test`` rows. ``unlabelled``
    rows have no plausible sowing date.
    """
    trials = (
        read_mappable_trials(spark, tables)
        .filter(HAS_VALID_SEASON)
        .withColumn("sowing_day", sowing_day())
        .withColumn(
            "row_role",
            expr(f"if(sowing_day IS NULL, 'unlabelled', {_TRAIN_TEST_SPLIT})"),
        )
    )
    predictions = predict_sowing_days(trials, trials.filter("row_role = 'train'"))
    return predictions.select("id_ensayo", "row_role", "sowing_day", "predicted_day")


def learned_region_from_point(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each trial's macro-region from its point and flag mismatches with the recorded one.

    The model is trained on the coordinates of the ``train`` rows and can be evaluated on the
    ``test`` rows. Where ``disagrees`` is true, the coordinates or the locality may be wrong.
    """
    trials = read_mappable_trials(spark, tables).selectExpr(
        "id_ensayo",
        f"{_TRAIN_TEST_SPLIT} AS row_role",
        "macro_region AS region",
        "longitud AS lon",
        "latitud AS lat",
    )
    return predict_regions(trials, trials.filter("row_role = 'train'")).selectExpr(
        "id_ensayo",
        "row_role",
        "region AS macro_region",
        "predicted_region",
        "predicted_region IS DISTINCT FROM region AS disagrees",
    )


def learned_trial_zones(
    spark: SparkSession, tables: str, num_zones: int = 12
) -> DataFrame:
    """Cluster the distinct trial locations into compact zones, ignoring administrative borders.

    Zones are k-means clusters on degrees treated as planar coordinates, numbered from west to east.
    Every location has equal weight, regardless of its ``trials`` count.
    """
    locations = checkpoint(
        read_mappable_trials(spark, tables)
        .groupBy(expr("longitud AS x"), expr("latitud AS y"))
        .agg(expr("count(*) AS trials"))
    )
    return assign_zones(locations, fit_zones(locations, num_zones)).selectExpr(
        "x AS longitud",
        "y AS latitud",
        "trials",
        "zone_id",
        "centre_x AS centre_longitud",
        "centre_y AS centre_latitud",
    )


def learned_misplaced_points(spark: SparkSession, tables: str) -> DataFrame:
    """Score how likely each published point is to be misplaced, with features and review priority.

    The features are ``level_km``, the distance to the trial's nearest other coordinate level,
    ``neighbour_km``, the distance to the centre of its sub-region, and ``sowing_gap_days``, the
    deviation from the typical sowing date there. ``priority`` 1 is the most likely error.
    """
    scores = score_misplacement(read_table(spark, tables, HISTORY))
    return with_row_number(scores, "priority", [desc("log_odds"), "id_ensayo"]).drop(
        "log_odds"
    )
