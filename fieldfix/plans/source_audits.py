"""Data quality audits of the raw tables: excluded rows, join fan-out and unparseable values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, when

from fieldfix import rules, schemas
from fieldfix.functions import text
from fieldfix.functions.coordinates import is_present
from fieldfix.operators import extract
from fieldfix.operators.joins import prefilter
from fieldfix.operators.running import with_row_number
from fieldfix.schemas import ATTRIBUTES, FARMS, LOCALITIES, LOTS, MILESTONES, TRIALS
from fieldfix.sources.tables import SOURCE_TABLES, read_lookup, read_table

__all__ = [
    "extract_exclusion_reasons",
    "source_orphan_references",
    "attribute_wide_table",
    "attribute_fanout_audit",
    "attribute_profile",
    "coordinate_text_recovery",
    "site_fix_worklist",
]

# Foreign keys that must resolve for a trial, in join order: (child, column, parent).
_REQUIRED_FOREIGN_KEYS = (
    (TRIALS, "id_estado_material", schemas.STAGES),
    (TRIALS, "id_localidad", LOCALITIES),
    (LOCALITIES, "id_sub_region", schemas.SUB_REGIONS),
    (schemas.SUB_REGIONS, "id_macro_region", schemas.MACRO_REGIONS),
    (schemas.MACRO_REGIONS, "id_pais", schemas.COUNTRIES),
)
_FOREIGN_KEYS = (
    *_REQUIRED_FOREIGN_KEYS,
    (MILESTONES, "id_ensayo", TRIALS),
    (ATTRIBUTES, "id_ensayo", TRIALS),
)
# Attribute codes whose value is a site id, mapped to the referenced table.
_SITE_TABLES = {rules.FARM_CODE: FARMS, rules.LOT_CODE: LOTS}


def extract_exclusion_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trial row excluded from the extract, with the first check it fails.

    Foreign keys are checked from the trial through its stage and locality to its country. The
    ``reason`` is ``unknown`` for a null or orphaned id, ``inactive`` for an active flag other than 1,
    and ``not_served`` for a country with no exact match in the served list.
    """
    joined_df = read_table(spark, tables, TRIALS).alias(TRIALS.name)
    checks = [(TRIALS.name, "inactive", f"{TRIALS.name}.activo = 1")]
    for _, column, parent in _REQUIRED_FOREIGN_KEYS:
        name = parent.name
        lookup_df = read_lookup(spark, tables, parent).alias(name)
        joined_df = joined_df.join(lookup_df, F.expr(f"{name}.id = {column}"), "left")
        checks.append((name, "unknown", f"{name}.id IS NOT NULL"))
        if "activo" in parent.columns:
            checks.append((name, "inactive", f"{name}.activo = 1"))
        else:
            checks.append(
                (name, "not_served", f"{name}.nombre IN {rules.SERVED_COUNTRIES}")
            )
    failure_cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN struct('{name}' AS failed_table, '{reason}' AS reason)"
        for name, reason, condition in checks
    )
    return (
        joined_df.selectExpr(
            f"{TRIALS.name}.id AS id_ensayo",
            "updated_at",
            f"CASE {failure_cases} END AS failure",
        )
        .filter("failure IS NOT NULL")
        .selectExpr("id_ensayo", "updated_at", "failure.*")
    )


def source_orphan_references(spark: SparkSession, tables: str) -> DataFrame:
    """Count null and orphaned references for every foreign key used by the extract.

    Both active and inactive rows are counted. ``orphan_values`` is the number of distinct ids (or
    distinct raw strings, for site attributes) that have no parent row.

    Child and parent ids are matched by aggregation rather than a join, so rows with a hot key are
    partially aggregated before the shuffle.
    """
    source_dfs = {
        table.name: read_table(spark, tables, table) for table in SOURCE_TABLES.values()
    }
    relationships = [(child.name, parent.name) for child, _, parent in _FOREIGN_KEYS]
    relationships += [(ATTRIBUTES.name, site.name) for site in _SITE_TABLES.values()]
    name_structs = ", ".join(
        f"struct('{c}' AS child_table, '{p}' AS parent_table)" for c, p in relationships
    )

    child_dfs = [
        source_dfs[child.name].selectExpr(
            f"{fk_index} AS link",
            f"{column} AS id",
            f"{column} IS NULL AS is_null",
            "1L AS rows",
        )
        for fk_index, (child, column, _) in enumerate(_FOREIGN_KEYS)
    ]
    child_dfs.append(
        _count_raw_site_ids(source_dfs[ATTRIBUTES.name], first_link=len(_FOREIGN_KEYS))
    )
    parent_dfs = [
        source_dfs[parent].selectExpr(
            f"{fk_index} AS link", "id", "false AS is_null", "true AS is_known"
        )
        for fk_index, (_, parent) in enumerate(relationships)
    ]
    # Placeholder rows keep foreign keys with no data in the result without affecting the counts.
    placeholders_df = spark.range(len(relationships)).selectExpr(
        "int(id) AS link", "true AS is_null"
    )

    def sum_or_zero(expr: str, alias: str) -> Column:
        return F.expr(f"coalesce(sum({expr}), 0) AS {alias}")

    is_orphan = "NOT is_null AND is_known IS NULL"
    return (
        reduce(_union_by_name, [*child_dfs, *parent_dfs, placeholders_df])
        .groupBy("link", "id", "is_null")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("coalesce(sum(spellings), 1) AS spellings"),
            F.expr("any(is_known) AS is_known"),
        )
        .groupBy("link")
        .agg(
            sum_or_zero("rows", "child_rows"),
            sum_or_zero("if(is_null, rows, 0)", "null_rows"),
            sum_or_zero(f"if({is_orphan}, rows, 0)", "orphan_rows"),
            sum_or_zero(f"if({is_orphan}, spellings, 0)", "orphan_values"),
        )
        .selectExpr(f"inline(array(array({name_structs})[link]))", "*")
        .drop("link")
    )


def _count_raw_site_ids(attributes: DataFrame, first_link: int) -> DataFrame:
    """Count rows per foreign key index (``link``) and raw site id string, with the parsed ``id``."""
    indexed_codes = enumerate(_SITE_TABLES, start=first_link)
    fk_cases = " ".join(
        f"WHEN {code} THEN {fk_index}" for fk_index, code in indexed_codes
    )
    return (
        attributes.filter(f"id_dato_complementario IN {tuple(_SITE_TABLES)}")
        .groupBy(F.expr(f"CASE id_dato_complementario {fk_cases} END AS link"), "valor")
        .agg(F.expr("count(*) AS rows"))
        .withColumn("id", text.parse_id("valor"))
        .selectExpr("link", "id", "valor IS NULL AS is_null", "rows", "1 AS spellings")
    )


def _union_by_name(rows: DataFrame, others: DataFrame) -> DataFrame:
    return rows.unionByName(others, allowMissingColumns=True)


def attribute_wide_table(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the farm, lot and manually entered coordinate attributes to one row per trial.

    Conflicting values become null instead of fanning out as in the extract. ``conflicts`` counts the
    trial's attributes that have multiple distinct active values. Strings are compared exactly.
    """
    parts = extract.ATTRIBUTE_PARTS.values()
    # An attribute has exactly one distinct value if and only if its min equals its max.
    min_max_exprs = (
        F.expr(f"{agg_func}(valor) FILTER (WHERE part = '{part}') AS {agg_func}_{part}")
        for part in parts
        for agg_func in ("min", "max")
    )
    return (
        extract.get_location_attributes(read_table(spark, tables, ATTRIBUTES))
        .groupBy("id_ensayo")
        .agg(*min_max_exprs)
        .selectExpr(
            "id_ensayo",
            *(f"if(min_{p} = max_{p}, min_{p}, NULL) AS {p}_value" for p in parts),
            " + ".join(f"if(min_{p} < max_{p}, 1, 0)" for p in parts) + " AS conflicts",
        )
    )


def attribute_fanout_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return trials that fan out in the extract, with row counts per join input and their product.

    A trial with two active sowing dates and three lots is extracted six times, and only one of
    those rows can be published. ``fan_out`` is null if it overflows 64 bits.
    """
    part_sizes_df = extract.compute_part_sizes(
        extract.get_active_trial_ids(read_table(spark, tables, TRIALS)),
        read_table(spark, tables, MILESTONES),
        read_table(spark, tables, ATTRIBUTES),
    )
    return extract.with_fan_out(part_sizes_df).filter("fan_out IS DISTINCT FROM 1")


def attribute_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each attribute: how many trials use it and how many values are blank or numeric.

    Only active rows are counted. ``most_rows_per_trial`` above 1 means that joining the attribute
    to trials causes fan-out.
    """
    code_col = "id_dato_complementario"
    active_df = read_table(spark, tables, ATTRIBUTES).filter("activo = 1")
    trial_counts_df = (
        active_df.filter("id_ensayo IS NOT NULL")
        .groupBy(code_col, "id_ensayo")
        .agg(F.expr("count(*) AS trial_rows"))
        .drop("id_ensayo")
    )
    # Hash long values with SHA-256 to reduce shuffle size. Unhashed values are shorter than a
    # digest, so they cannot collide with one.
    value_key = F.expr("if(octet_length(valor) < 64, valor, sha2(valor, 256))")
    value_stats_df = (
        active_df.groupBy(code_col, value_key.alias("value"))
        .agg(
            F.expr("count(*) AS value_rows"),
            count_if(text.is_number("valor")).alias("numeric"),
            F.expr("max(char_length(valor)) AS length"),
        )
        .drop("value")
    )
    return (
        _union_by_name(value_stats_df, trial_counts_df)
        .groupBy(code_col)
        .agg(
            F.expr("sum(value_rows) AS active_rows"),
            F.expr("count(trial_rows) AS trials"),
            F.expr("coalesce(max(trial_rows), 0) AS most_rows_per_trial"),
            F.expr("sum(if(length > 0, 0, value_rows)) AS blank_rows"),
            F.expr("sum(numeric) AS numeric_rows"),
            F.expr("count(length) AS distinct_values"),
            F.expr("max(length) AS longest_value"),
        )
    )


def coordinate_text_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Return non-numeric coordinate strings, with the parsed value if the format is recognised.

    These are the values that fail a strict run. The ``spelling`` is ``decimal`` for a decimal comma
    or a Unicode minus sign, ``sexagesimal`` for degrees, minutes and seconds, and ``unreadable``
    otherwise.
    """
    parsed_cols = {
        "as_decimal": text.parse_local_decimal("valor"),
        "as_degrees": text.parse_sexagesimal("valor"),
    }
    return (
        read_table(spark, tables, ATTRIBUTES)
        .filter(
            "activo = 1 AND id_ensayo IS NOT NULL"
            f" AND id_dato_complementario IN ({rules.LATITUDE_CODE}, {rules.LONGITUDE_CODE})"
        )
        .filter(text.is_bad_number("valor"))
        .distinct()
        .withColumns(parsed_cols)
        .selectExpr(
            "id_ensayo",
            "id_dato_complementario",
            "valor",
            """CASE WHEN as_decimal IS NOT NULL THEN 'decimal'
                    WHEN as_degrees IS NOT NULL THEN 'sexagesimal'
                    ELSE 'unreadable' END AS spelling""",
            "coalesce(as_decimal, as_degrees) AS recovered",
        )
    )


def _get_site_references(attributes: DataFrame) -> DataFrame:
    """Return ``site_table``, ``site_id`` and ``id_ensayo`` for each active site attribute row."""
    table_cases = " ".join(
        f"WHEN {code} THEN '{table.name}'" for code, table in _SITE_TABLES.items()
    )
    return attributes.filter(
        f"activo = 1 AND id_dato_complementario IN {tuple(_SITE_TABLES)}"
    ).select(
        F.expr(f"CASE id_dato_complementario {table_cases} END AS site_table"),
        text.parse_id("valor").alias("site_id"),
        "id_ensayo",
    )


def site_fix_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Return lots, farms and localities with invalid coordinates, ranked by active trial count.

    The ``fault`` is the first of ``missing``, ``half_pair``, ``out_of_range``, ``unsigned`` and
    ``swapped`` that applies. ``priority`` starts at 1 within each table, so the sites that affect
    the most trials can be fixed first.
    """
    has_lon = is_present("longitud")
    has_lat = is_present("latitud")
    abs_coords = "abs(longitud), abs(latitud)"
    fault = (
        when(~(has_lon | has_lat), "missing")
        .when(~(has_lon & has_lat), "half_pair")
        .when(
            F.expr(f"greatest({abs_coords}) > 180 OR least({abs_coords}) > 90"),
            "out_of_range",
        )
        .when(F.expr("longitud > 0 AND latitud > 0"), "unsigned")
        .when(F.expr("longitud > latitud"), "swapped")
    )
    site_key = ["site_table", "site_id"]
    site_dfs = (
        read_table(spark, tables, table).selectExpr(
            f"'{table.name}' AS site_table", "id AS site_id", "longitud", "latitud"
        )
        for table in (LOTS, FARMS, LOCALITIES)
    )
    invalid_df = reduce(DataFrame.union, site_dfs).select(
        *site_key, fault.alias("fault")
    )
    invalid_df = invalid_df.filter("fault IS NOT NULL")

    trials_df = read_table(spark, tables, TRIALS).filter("activo = 1")
    references_df = _get_site_references(read_table(spark, tables, ATTRIBUTES)).union(
        trials_df.selectExpr(f"'{LOCALITIES.name}'", "id_localidad", "id")
    )
    active_references_df = (
        prefilter(references_df, invalid_df, "site_id")
        .distinct()
        .join(trials_df.select("id").distinct(), F.expr("id_ensayo = id"), "left_semi")
    )
    trial_counts_df = invalid_df.join(
        active_references_df.groupBy(*site_key).count(), site_key, "left"
    ).selectExpr(*site_key, "fault", "coalesce(count, 0) AS trials")
    return with_row_number(
        trial_counts_df, "priority", [desc("trials"), "site_id"], by=["site_table"]
    )
