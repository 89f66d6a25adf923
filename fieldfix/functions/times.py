"""Change timestamps and sowing dates. All are timezone-naive and ignore the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from fieldfix.rules import PLACEHOLDER_SOWING_DATE

CHANGE_TIME = "coalesce(updated_at, created_at)"
# Column prefix for the timezone-aware timestamps that a source keeps alongside the naive ones.
ZONED_PREFIX = "zoned_"
# Name of the column holding the change date by which a source is partitioned.
PARTITION_DAY = "partition_day"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain ``lit`` would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    """Convert a timezone-aware timestamp to naive UTC. A cast would use the session time zone."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp_col}), TIMESTAMP_NTZ '1970-01-01')"
    )


def change_time() -> Column:
    """Return a row's last change time: ``updated_at``, falling back to ``created_at``."""
    return expr(CHANGE_TIME)


def changed_after(watermark: datetime | None, columns: Collection[str] = ()) -> Column:
    """Build a filter for rows changed strictly after ``watermark``, or for all rows if it is None.

    To allow predicate pushdown and partition pruning, the filter avoids ``coalesce`` and uses the
    original timezone-aware timestamps and the partition date if they are in ``columns``. It may
    evaluate to null instead of false.
    """
    if watermark is None:
        return lit(True)

    def get_column_and_cutoff(timestamp_col: str) -> tuple[Column, Column]:
        if ZONED_PREFIX + timestamp_col in columns:
            return col(ZONED_PREFIX + timestamp_col), lit(watermark.replace(tzinfo=UTC))
        return col(timestamp_col), timestamp_ntz_literal(watermark)

    (updated_at, updated_cutoff), (created_at, created_cutoff) = get_column_and_cutoff(
        "updated_at"
    ), get_column_and_cutoff("created_at")
    is_newer = (updated_at > updated_cutoff) | (
        updated_at.isNull() & (created_at > created_cutoff)
    )
    if PARTITION_DAY not in columns:
        return is_newer
    # Include one extra day in case the data was partitioned in a different time zone.
    partition_day = col(PARTITION_DAY)
    return is_newer & (
        partition_day.isNull() | (partition_day >= watermark.date() - timedelta(days=1))
    )


def truncate_to_seconds(timestamp_col: str) -> Column:
    """Drop fractional seconds. ``date_trunc`` would convert through the session time zone."""
    return expr(
        f"{timestamp_col} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp_col}) % 1)"
    )


def sowing_time_or_placeholder(timestamp_col: str) -> Column:
    """Fill a null sowing timestamp with the placeholder that the sinks store."""
    return expr(f"coalesce({timestamp_col}, TIMESTAMP_NTZ '{PLACEHOLDER_SOWING_DATE}')")


def sowing_date_or_null(timestamp_col: str) -> Column:
    """Return the date of a stored sowing timestamp, or null if it is the placeholder."""
    return expr(f"nullif(date({timestamp_col}), DATE '{PLACEHOLDER_SOWING_DATE}')")
