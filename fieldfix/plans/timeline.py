"""Track every version of each trial (SCD Type 2) so updates preserve previously published values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from fieldfix.functions.times import CHANGE_TIME
from fieldfix.operators.running import with_preceding_aggregate, with_row_number
from fieldfix.operators.staging import deduplicate_for_staging
from fieldfix.schemas import TRIAL_VERSIONS
from fieldfix.sinks.table import ParquetTable
from fieldfix.workspace import spooled

_VERSION_KEY = list(TRIAL_VERSIONS.key)


def initialise_versions(versions_table: ParquetTable, history_df: DataFrame) -> None:
    """Write each history row as the first and current version of its trial."""
    versions_table.replace(
        _with_open_validity_period(history_df).withColumn("version_number", expr("1L"))
    )


def merge_versions(versions_table: ParquetTable, cleaned_df: DataFrame) -> int:
    """Merge new versions into the table and return the number of rows written.

    Existing versions keep their values. New rows are deduplicated by trial and change time, keeping
    the smallest row, and late-arriving versions are inserted in chronological order. The merge is
    idempotent: it writes only new rows and those whose validity period or version number changes.
    """
    snapshot = versions_table.versions.current()
    incoming_df = _with_open_validity_period(
        deduplicate_for_staging(cleaned_df, ["id_ensayo", "feat_date"])
    )
    with spooled(
        versions_table.spark,
        incoming_df.join(versions_table.read(snapshot), _VERSION_KEY, "left_anti"),
    ) as new_df:
        combined_df = versions_table.read(snapshot, wanted=new_df).unionByName(
            new_df, allowMissingColumns=True
        )
        changed_df = (
            combined_df.join(
                _compute_validity_periods(combined_df.select(*_VERSION_KEY)),
                _VERSION_KEY,
            )
            .filter("NOT (valid_to <=> until AND version_number <=> number)")
            .withColumns({"valid_to": col("until"), "version_number": col("number")})
        )
        return versions_table.update(
            changed_df.select(*TRIAL_VERSIONS.columns), snapshot
        )


def _with_open_validity_period(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"{CHANGE_TIME} AS valid_from", "NULL::timestamp_ntz AS valid_to"
    )


def _compute_validity_periods(keys_df: DataFrame) -> DataFrame:
    """Add each version's ``number`` and the next version's start time, ``until``.

    Supports any number of versions per trial.
    """
    numbered_df = with_row_number(keys_df, "number", ["valid_from"], ["id_ensayo"])
    latest_first = [desc("valid_from")]
    return with_preceding_aggregate(
        numbered_df, "until", "min", "valid_from", latest_first, ["id_ensayo"]
    )
