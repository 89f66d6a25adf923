"""Queries for each step of the trial ingest pipeline, and the summaries of a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldfix.operators import summaries
from fieldfix.operators.cleaning import assess_rows, clean
from fieldfix.operators.extract import (
    extract_trials,
    fetch,
    extract_preprocessed_trials,
)
from fieldfix.operators.staging import build_staged_trials
from fieldfix.plans.ingest import get_high_water_mark
from fieldfix.schemas import HISTORY
from fieldfix.sources.tables import TrialSource, read_table

__all__ = [
    "trial_extract",
    "trial_extract_incremental",
    "trial_preprocess",
    "trial_clean",
    "summary_by_country",
    "summary_by_coordinate_source",
    "summary_change_calendar",
    "summary_column_profile",
]

# Default batch id that queries assign to their output rows.
BATCH_ID = 9001


def read_high_water_mark(spark: SparkSession, tables: str) -> datetime | None:
    """Return the high-water mark of the history table in ``tables``."""
    return get_high_water_mark(read_table(spark, tables, HISTORY))


def read_assessed_trials(spark: SparkSession, tables: str) -> DataFrame:
    """Return every preprocessed row with its resolved coordinates and validation outcome."""
    return assess_rows(trial_preprocess(spark, tables))


def build_full_load(
    spark: SparkSession, tables: str, batch_id: int = BATCH_ID
) -> DataFrame:
    """Return the rows that a full load (a run with no high-water mark) would stage."""
    return build_staged_trials(
        fetch(TrialSource.from_parquet(spark, tables), one_pass=True), batch_id
    )


def trial_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract active trials with their stage, regions, sowing date, farm, lot and raw coordinates.

    A trial needs an active stage, locality, sub-region and macro-region in a served country; the
    other details are null when missing. The result has one row per combination of a trial's
    details, including duplicates. ``nombre_ensayo`` is the name of its stage.
    """
    return extract_trials(fetch(TrialSource.from_parquet(spark, tables)))


def trial_extract_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the trials that changed after the history table's high-water mark.

    A row's change time is ``updated_at``, or ``created_at`` if it was never updated, and must be
    strictly after the high-water mark. Changes to other tables are not detected. With no
    high-water mark, this returns the full extract.
    """
    source = TrialSource.from_parquet(spark, tables)
    return extract_trials(fetch(source, read_high_water_mark(spark, tables)))


def trial_preprocess(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the extract, parse coordinate strings as numbers and replace zeros with null.

    ``bad_number`` flags rows in which a coordinate was entered but is not a plain decimal number,
    such as ``-31,4``. That coordinate is set to null.
    """
    return extract_preprocessed_trials(fetch(TrialSource.from_parquet(spark, tables)))


def trial_clean(
    spark: SparkSession, tables: str, batch_id: int = BATCH_ID
) -> DataFrame:
    """Return valid rows with defaults and corrected coordinates from their most precise level.

    ``fuente_de_coordenadas`` names the level that supplied ``longitud`` and ``latitud``, and
    ``feat_date`` is the time of the last change. A missing sowing date defaults to 1980-01-01. A
    trial can still have several rows here; staging deduplicates them.
    """
    return clean(trial_preprocess(spark, tables), batch_id)


def summary_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Count cleaned rows per country, in total and for the next run.

    Every served country has a row. A country with no trials in the run is flagged, as that often
    means its data has stopped arriving.
    """
    return summaries.country_counts(
        trial_clean(spark, tables), read_high_water_mark(spark, tables)
    )


def summary_by_coordinate_source(spark: SparkSession, tables: str) -> DataFrame:
    """Count cleaned rows by coordinate source: trial, lot, farm or locality.

    The more rows fall back to the locality, the coarser the map is.
    """
    return summaries.level_counts(trial_clean(spark, tables))


def summary_change_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Count cleaned rows by date of last change, for a calendar chart."""
    return summaries.change_calendar(trial_clean(spark, tables))


def summary_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the data type and the null and non-null counts of each column of the cleaned rows."""
    return summaries.column_profile(trial_clean(spark, tables))
