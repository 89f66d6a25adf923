"""DuckDB SQL equivalents of the raw table audits."""

from fieldfix.plans.trials_sql import SERVED_COUNTRIES_SQL, number, site_id, trim_sql

EXCLUDED_TRIALS = f"""
WITH checked AS (
    SELECT trial.id, trial.updated_at, CASE
        WHEN trial.activo IS DISTINCT FROM 1 THEN ['ensayo', 'inactive']
        WHEN stage.id IS NULL THEN ['estado_material', 'unknown']
        WHEN stage.activo IS DISTINCT FROM 1 THEN ['estado_material', 'inactive']
        WHEN locality.id IS NULL THEN ['localidad', 'unknown']
        WHEN locality.activo IS DISTINCT FROM 1 THEN ['localidad', 'inactive']
        WHEN micro.id IS NULL THEN ['sub_region', 'unknown']
        WHEN micro.activo IS DISTINCT FROM 1 THEN ['sub_region', 'inactive']
        WHEN macro.id IS NULL THEN ['macro_region', 'unknown']
        WHEN macro.activo IS DISTINCT FROM 1 THEN ['macro_region', 'inactive']
        WHEN country.id IS NULL THEN ['pais', 'unknown']
        WHEN coalesce(country.nombre, '') NOT IN {SERVED_COUNTRIES_SQL} THEN ['pais', 'not_served'] END AS failure
    FROM ensayo trial
    LEFT JOIN estado_material stage ON stage.id = trial.id_estado_material
    LEFT JOIN localidad locality ON locality.id = trial.id_localidad
    LEFT JOIN sub_region micro ON micro.id = locality.id_sub_region
    LEFT JOIN macro_region macro ON macro.id = micro.id_macro_region
    LEFT JOIN pais country ON country.id = macro.id_pais
)
SELECT id AS id_ensayo, updated_at, failure[1] AS failed_table, failure[2] AS reason
FROM checked WHERE failure IS NOT NULL"""


def _foreign_key_audit_sql(
    child: str, column: str, parent: str, code: int | None = None
) -> str:
    is_orphan = f"""{column} IS NOT NULL
        AND ({site_id(column) if code else column} IN (SELECT id FROM {parent})) IS NOT TRUE"""
    return f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER (WHERE {is_orphan}) AS orphan_rows,
           count(DISTINCT {column}) FILTER (WHERE {is_orphan}) AS orphan_values
    FROM {child} {f"WHERE id_dato_complementario = {code}" if code else ""}"""


ORPHANS_PER_FOREIGN_KEY = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("ensayo", "id_estado_material", "estado_material"),
        _foreign_key_audit_sql("ensayo", "id_localidad", "localidad"),
        _foreign_key_audit_sql("localidad", "id_sub_region", "sub_region"),
        _foreign_key_audit_sql("sub_region", "id_macro_region", "macro_region"),
        _foreign_key_audit_sql("macro_region", "id_pais", "pais"),
        _foreign_key_audit_sql("fecha_ensayo", "id_ensayo", "ensayo"),
        _foreign_key_audit_sql("ensayo_dato_complementario", "id_ensayo", "ensayo"),
        _foreign_key_audit_sql(
            "ensayo_dato_complementario", "valor", "establecimiento", code=1
        ),
        _foreign_key_audit_sql("ensayo_dato_complementario", "valor", "lote", code=2),
    ]
)

WIDE_ATTRIBUTES = """
WITH per_attribute AS (
    SELECT id_ensayo, id_dato_complementario AS code, count(DISTINCT valor) AS variants,
           if(variants = 1, min(valor), NULL) AS only_value
    FROM ensayo_dato_complementario
    WHERE activo = 1 AND id_ensayo IS NOT NULL AND code IN (1, 2, 73, 74)
    GROUP BY id_ensayo, code
)
SELECT id_ensayo,
       max(only_value) FILTER (WHERE code = 1) AS farm_value,
       max(only_value) FILTER (WHERE code = 2) AS lot_value,
       max(only_value) FILTER (WHERE code = 73) AS latitude_value,
       max(only_value) FILTER (WHERE code = 74) AS longitude_value,
       (count(*) FILTER (WHERE variants > 1))::INT AS conflicts
FROM per_attribute GROUP BY id_ensayo"""


def _attribute_count_sql(code: int) -> str:
    return f"""(SELECT count(*) FROM ensayo_dato_complementario
            WHERE id_ensayo = id AND activo = 1 AND id_dato_complementario = {code})"""


TRIAL_JOIN_FANOUT = f"""
WITH sizes AS (
    SELECT id, trial_rows,
           (SELECT count(*) FROM fecha_ensayo
            WHERE id_ensayo = id AND activo = 1 AND tipo = 1) AS sowing_rows,
           {_attribute_count_sql(1)} AS farm_rows, {_attribute_count_sql(2)} AS lot_rows,
           {_attribute_count_sql(73)} AS latitude_rows, {_attribute_count_sql(74)} AS longitude_rows
    FROM (SELECT id, count(*) AS trial_rows FROM ensayo WHERE activo = 1 GROUP BY id)
)
SELECT id AS id_ensayo, * EXCLUDE (id),
       try(trial_rows * greatest(sowing_rows, 1) * greatest(farm_rows, 1) * greatest(lot_rows, 1)
           * greatest(latitude_rows, 1) * greatest(longitude_rows, 1)) AS fan_out
FROM sizes
WHERE greatest(trial_rows, sowing_rows, farm_rows, lot_rows, latitude_rows, longitude_rows) > 1"""

ATTRIBUTE_PROFILE = f"""
SELECT id_dato_complementario, count(*) AS active_rows, count(DISTINCT id_ensayo) AS trials,
       max(trial_rows) AS most_rows_per_trial,
       count(*) FILTER (WHERE coalesce(valor, '') = '') AS blank_rows,
       count({number("valor")}) AS numeric_rows, count(DISTINCT valor) AS distinct_values,
       max(length(valor))::INT AS longest_value
FROM (SELECT *, count(id_ensayo) OVER (PARTITION BY id_dato_complementario, id_ensayo) AS trial_rows
      FROM ensayo_dato_complementario WHERE activo = 1)
GROUP BY id_dato_complementario"""

RECOVERED_COORDINATES = f"""
WITH misspelt AS (
    SELECT DISTINCT id_ensayo, id_dato_complementario, valor FROM ensayo_dato_complementario
    WHERE activo = 1 AND id_ensayo IS NOT NULL AND id_dato_complementario IN (73, 74)
      AND valor <> '' AND {number("valor")} IS NULL
), readings AS (
    SELECT *, {number("replace(replace(valor, ',', '.'), chr(8722), '-')")} AS as_decimal,
           regexp_extract({trim_sql("valor")},
                          '^([0-9]+)°([0-9]+)''([0-9]+(?:[.][0-9]+)?)"([NSEW])$',
                          ['d', 'm', 's', 'side']) AS parts,
           try_cast(parts['d'] AS DOUBLE) AS arc_degrees,
           try_cast(parts['m'] AS DOUBLE) AS arc_minutes,
           try_cast(parts['s'] AS DOUBLE) AS arc_seconds,
           CASE WHEN arc_minutes < 60 AND arc_seconds < 60
                THEN if(parts['side'] IN ('S', 'W'), -1, 1)
                     * (arc_degrees + arc_minutes / 60 + arc_seconds / 3600) END AS as_arc
    FROM misspelt
)
SELECT id_ensayo, id_dato_complementario, valor,
       CASE WHEN as_decimal IS NOT NULL THEN 'decimal' WHEN as_arc IS NOT NULL THEN 'sexagesimal'
            ELSE 'unreadable' END AS spelling,
       coalesce(as_decimal, as_arc) AS recovered
FROM readings"""

FAULTY_SITES = f"""
WITH sites AS (
    SELECT 'lote' AS site_table, id AS site_id, longitud, latitud FROM lote
    UNION ALL SELECT 'establecimiento', id, longitud, latitud FROM establecimiento
    UNION ALL SELECT 'localidad', id, longitud, latitud FROM localidad
), faults AS (
    SELECT site_table, site_id,
           nullif(nullif(longitud, 0), 'NaN') AS x, nullif(nullif(latitud, 0), 'NaN') AS y,
           CASE WHEN x IS NULL AND y IS NULL THEN 'missing'
                WHEN x IS NULL OR y IS NULL THEN 'half_pair'
                WHEN greatest(abs(x), abs(y)) > 180 OR least(abs(x), abs(y)) > 90
                     THEN 'out_of_range'
                WHEN x > 0 AND y > 0 THEN 'unsigned'
                WHEN x > y THEN 'swapped' END AS fault
    FROM sites
), uses AS (
    SELECT 'localidad' AS site_table, id_localidad AS site_id, id FROM ensayo WHERE activo = 1
    UNION ALL
    SELECT if(id_dato_complementario = 1, 'establecimiento', 'lote'), {site_id("valor")}, trial.id
    FROM ensayo trial JOIN ensayo_dato_complementario detail ON detail.id_ensayo = trial.id
    WHERE trial.activo = 1 AND detail.activo = 1 AND id_dato_complementario IN (1, 2)
)
SELECT site_table, site_id, fault, count(DISTINCT id) AS trials,
       row_number() OVER (PARTITION BY site_table ORDER BY trials DESC, site_id) AS priority
FROM faults LEFT JOIN uses USING (site_table, site_id)
WHERE fault IS NOT NULL GROUP BY site_table, site_id, fault"""
