"""Run summaries: row counts, daily change counts, a column profile and map markers.

Each accepts cleaned, staged or history rows. Small summaries are sorted by their key.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, format_string, lit

from fieldfix import schemas
from fieldfix.functions.geometry import encode_point
from fieldfix.functions.rows import build_stack_sql
from fieldfix.functions.text import format_plain_decimal
from fieldfix.functions.times import CHANGE_TIME, changed_after
from fieldfix.operators.counters import REPORTED_COUNTERS
from fieldfix.rules import SERVED_COUNTRIES


def country_counts(trials: DataFrame, mark: datetime | None = None) -> DataFrame:
    """Count rows per served country, in total and after the watermark ``mark``.

    Countries with no rows after the watermark are flagged with a warning.
    """
    country_exprs = (
        f"""'{country}' AS pais,
            count_if(pais = '{country}') AS trial_rows,
            count_if(pais = '{country}' AND in_run) AS run_rows"""
        for country in sorted(SERVED_COUNTRIES)
    )
    return (
        trials.withColumn("in_run", changed_after(mark))
        .selectExpr(build_stack_sql(country_exprs))
        .selectExpr("*", "run_rows = 0 AS no_trials_warning")
    )


def level_counts(trials: DataFrame) -> DataFrame:
    """Count rows per coordinate source level."""
    return _count_by_key_sorted(trials, "fuente_de_coordenadas")


def change_calendar(trials: DataFrame) -> DataFrame:
    """Count rows by date of last change."""
    return _count_by_key_sorted(
        trials.selectExpr(f"date({CHANGE_TIME}) AS change_day"), "change_day"
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and null count in one pass."""
    profile_exprs = (
        f"""'{name}' AS column_name, '{dtype}' AS data_type,
            count({name}) AS non_null_rows, count(*) - count({name}) AS null_rows"""
        for name, dtype in rows.dtypes
    )
    return rows.selectExpr(build_stack_sql(profile_exprs))


def markers(trials: DataFrame) -> DataFrame:
    """Return the distinct points with their geometries and popup labels."""
    popup = format_string(
        "Location: (%s, %s)<br>",
        format_plain_decimal("latitud"),
        format_plain_decimal("longitud"),
    )
    return (
        trials.select("longitud", "latitud")
        .distinct()
        .withColumns(
            {"geometry_hex": encode_point("longitud", "latitud"), "popup": popup}
        )
    )


def run_log(cleaned: DataFrame, counters: Row) -> DataFrame:
    """Union run counters, cleaned row counts by country, level and day, and column non-null counts.

    ``item_order`` numbers each ``section`` by ``item``, and ``warning`` flags absent countries.
    """
    counters_sql = build_stack_sql(
        f"'{name}' AS item, {counters[name]}L AS count" for name in REPORTED_COUNTERS
    )
    sections = {
        "counter": cleaned.sparkSession.sql(f"SELECT {counters_sql}"),
        "country": country_counts(cleaned).select("pais", "trial_rows"),
        "level": level_counts(cleaned),
        "day": change_calendar(cleaned).selectExpr("string(change_day)", "trial_rows"),
        "column": column_profile(cleaned).select("column_name", "non_null_rows"),
    }
    section_dfs = (
        df.toDF("item", "row_count").withColumn("section", lit(section))
        for section, df in sections.items()
    )
    is_absent = expr("section = 'country'") & col("item").isin(
        counters.absent_countries
    )
    return reduce(DataFrame.union, section_dfs).select(
        "section",
        "item",
        expr("row_number() OVER (PARTITION BY section ORDER BY item) AS item_order"),
        "row_count",
        is_absent.alias("warning"),
    )


def _count_by_key_sorted(df: DataFrame, key: str) -> DataFrame:
    """Count rows by a low-cardinality key, sorting in one partition to avoid a sampling pass."""
    counts = df.groupBy(key).agg(expr("count(*) AS trial_rows"))
    return counts.repartition(1).sortWithinPartitions(key)


# (output table, summary function) pairs for a run.
RUN_SUMMARIES = (
    (schemas.COLUMN_PROFILE, column_profile),
    (schemas.DAY_COUNTS, change_calendar),
    (schemas.COUNTRY_COUNTS, country_counts),
    (schemas.LEVEL_COUNTS, level_counts),
    (schemas.MARKERS, markers),
)
