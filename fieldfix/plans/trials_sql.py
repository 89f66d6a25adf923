"""DuckDB reference SQL for the trial queries, and fragments shared with other ``*_sql`` modules.

The statements apply the business rules step by step, with plain joins and no tuning for scale. They
share no code with the Spark jobs, so they serve as an independent check on the results.
"""

SERVED_COUNTRIES_SQL = "('ARGENTINA', 'BRASIL', 'URUGUAY', 'PARAGUAY', 'USA')"
HIGH_WATER_MARK = "(SELECT date_trunc('second', max(updated_at)) FROM ensayo_historico)"

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]*"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({trim_sql(expr)}, '{pattern}'), {trim_sql(expr)}, NULL)::DOUBLE"


def site_id(expr: str) -> str:
    digits = f"if(regexp_full_match({trim_sql(expr)}, '[+-]?[0-9]+'), {trim_sql(expr)}, NULL)"
    return f"try_cast({digits} AS BIGINT)"


def reverse_bytes_sql(hex_expr: str) -> str:
    return f"array_to_string(list_reverse(regexp_extract_all({hex_expr}, '..')), '')"


def geometry_hex_sql(lon: str, lat: str) -> str:
    x, y = (reverse_bytes_sql(f"hex({value}::BIT::BLOB)") for value in (lon, lat))
    return f"'0101000020E6100000' || {x} || {y}"


def in_coordinate_range_sql(lon: str = "longitud", lat: str = "latitud") -> str:
    return f"(abs({lon}) <= 180 AND abs({lat}) <= 90)"


def is_usable_point_sql(lon: str = "longitud", lat: str = "latitud") -> str:
    return f"({in_coordinate_range_sql(lon, lat)} AND {lon} <> 0 AND {lat} <> 0)"


def distance_km(lon: str, lat: str, other_lon: str, other_lat: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))
        * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2))))"""


def changed_after_sql(cutoff: str) -> str:
    return f"({cutoff} IS NULL OR coalesce(updated_at, created_at) > {cutoff})"


def _attribute_join_sql(alias: str, code: int) -> str:
    return f"""LEFT JOIN (SELECT id_ensayo, valor, {site_id("valor")} AS site
                   FROM ensayo_dato_complementario
                   WHERE activo = 1 AND id_dato_complementario = {code}) {alias}
           ON {alias}.id_ensayo = trial.id"""


_SITE_COORDINATES = [
    f"{site}_{axis}"
    for site in ("localidad", "establecimiento", "lote")
    for axis in ("latitud", "longitud")
]
_LEVELS = ("ensayo", "lote", "establecimiento", "localidad")


def _first_complete_level_sql(template: str) -> str:
    branches = (
        f"WHEN {level}_longitud + {level}_latitud IS NOT NULL THEN {template.format(level)}"
        for level in _LEVELS
    )
    return f"CASE {' '.join(branches)} END"


# The ingest steps as common table expressions. Append a SELECT or further CTEs.
ASSESSMENT_CTES = f"""
WITH extracted AS (
    SELECT trial.id AS id_ensayo, stage.nombre AS nombre_ensayo, trial.id_anio,
           country.nombre AS pais, micro.nombre AS micro_region, macro.nombre AS macro_region,
           trial.id_tipo_semilla AS tipo_semilla, locality.nombre AS localidad,
           locality.latitud AS localidad_latitud, locality.longitud AS localidad_longitud,
           farm.nombre AS establecimiento, farm.latitud AS establecimiento_latitud,
           farm.longitud AS establecimiento_longitud,
           lot.nombre AS lote, lot.latitud AS lote_latitud, lot.longitud AS lote_longitud,
           typed_lat.valor AS ensayo_latitud, typed_lon.valor AS ensayo_longitud,
           sowing.fecha AS fecha_de_siembra, trial.created_at, trial.updated_at
    FROM ensayo trial
    JOIN estado_material stage ON stage.id = trial.id_estado_material AND stage.activo = 1
    JOIN localidad locality ON locality.id = trial.id_localidad AND locality.activo = 1
    JOIN sub_region micro ON micro.id = locality.id_sub_region AND micro.activo = 1
    JOIN macro_region macro ON macro.id = micro.id_macro_region AND macro.activo = 1
    JOIN pais country ON country.id = macro.id_pais AND country.nombre IN {SERVED_COUNTRIES_SQL}
    LEFT JOIN (FROM fecha_ensayo WHERE activo = 1 AND tipo = 1) sowing
           ON sowing.id_ensayo = trial.id
    {_attribute_join_sql("named_farm", 1)}
    {_attribute_join_sql("named_lot", 2)}
    {_attribute_join_sql("typed_lat", 73)}
    {_attribute_join_sql("typed_lon", 74)}
    LEFT JOIN establecimiento farm ON farm.id = named_farm.site
    LEFT JOIN lote lot ON lot.id = named_lot.site
    WHERE trial.activo = 1
), merged AS (
    SELECT DISTINCT * REPLACE (
        {", ".join(f"if(isnan({c}), NULL, {c}) AS {c}" for c in _SITE_COORDINATES)})
    FROM extracted
), preprocessed AS (
    SELECT * REPLACE (
               {", ".join(f"nullif({c}, 0) AS {c}" for c in _SITE_COORDINATES)},
               nullif(id_ensayo, 0) AS id_ensayo, nullif(id_anio, 0) AS id_anio,
               nullif(tipo_semilla, 0) AS tipo_semilla,
               nullif({number("m.ensayo_latitud")}, 0) AS ensayo_latitud,
               nullif({number("m.ensayo_longitud")}, 0) AS ensayo_longitud),
           coalesce(m.ensayo_latitud <> '' AND {number("m.ensayo_latitud")} IS NULL
                    OR m.ensayo_longitud <> '' AND {number("m.ensayo_longitud")} IS NULL,
                    false) AS bad_number
    FROM merged m
), assessed AS (
    SELECT *,
           {_first_complete_level_sql("'{}'")} AS fuente_de_coordenadas,
           {_first_complete_level_sql("{}_longitud")} AS x,
           {_first_complete_level_sql("{}_latitud")} AS y,
           -abs(if(x > y, y, x)) AS longitud,
           if(pais = 'USA', 1, -1) * abs(if(x > y, x, y)) AS latitud,
           CASE WHEN coalesce(ensayo_latitud, ensayo_longitud,
                              {", ".join(_SITE_COORDINATES)}) IS NULL THEN 'no_coordinates'
                WHEN id_ensayo IS NULL OR created_at IS NULL OR pais IS NULL
                     OR macro_region IS NULL OR micro_region IS NULL OR tipo_semilla IS NULL
                     THEN 'missing_mandatory'
                WHEN x IS NULL THEN 'no_pair'
                WHEN NOT {in_coordinate_range_sql()} THEN 'out_of_range'
                ELSE 'kept' END AS outcome
    FROM preprocessed
)"""


def build_load_ctes(assessed_relation: str) -> str:
    return f"""ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_ensayo, outcome
        ORDER BY coalesce(updated_at, created_at) DESC, nombre_ensayo, id_anio, pais, micro_region,
                 macro_region, tipo_semilla, localidad, localidad_latitud, localidad_longitud,
                 establecimiento, establecimiento_latitud, establecimiento_longitud,
                 lote, lote_latitud, lote_longitud, ensayo_latitud, ensayo_longitud,
                 coalesce(fecha_de_siembra, TIMESTAMP '1980-01-01'), created_at, updated_at
    ) AS place
    FROM {assessed_relation}
), kept AS (
    SELECT * EXCLUDE (bad_number, fuente_de_coordenadas, x, y, longitud, latitud, outcome)
             REPLACE (coalesce(fecha_de_siembra, TIMESTAMP '1980-01-01') AS fecha_de_siembra),
           latitud, longitud, 'TRIALS' AS fuente, fuente_de_coordenadas,
           9001::BIGINT AS id_download_batch
    FROM ranked WHERE outcome = 'kept'
), cleaned AS (
    SELECT * EXCLUDE (place), coalesce(updated_at, created_at) AS feat_date FROM kept
), loaded AS (
    SELECT * EXCLUDE (place), {geometry_hex_sql("longitud", "latitud")} AS geometry_hex
    FROM kept WHERE place = 1
)"""


PIPELINE_CTES = f"{ASSESSMENT_CTES}, {build_load_ctes('assessed')}"

# Selects each pair's first in-country candidate. Expects a `typed` table of distinct raw pairs.
IN_BOUNDS_CANDIDATE_CTES = """boxes(pais, west, east, south, north) AS (
    VALUES ('ARGENTINA', -74, -53, -56, -21), ('BRASIL', -74, -34, -34, 6),
           ('URUGUAY', -59, -53, -35, -30), ('PARAGUAY', -63, -54, -28, -19),
           ('USA', -125, -66, 24, 50)
), readings AS (
    SELECT *, unnest([1, 2, 3, 4]) AS candidate,
           unnest([-abs(x), -abs(x), -abs(y), -abs(y)]) AS longitud,
           unnest([y, -y, x, -x]) AS latitud
    FROM typed
), fitting AS (
    FROM readings JOIN boxes USING (pais)
    WHERE longitud BETWEEN west AND east AND latitud BETWEEN south AND north
    QUALIFY candidate = min(candidate) OVER (PARTITION BY id_ensayo, pais, x, y)
)"""

EXTRACTED_TRIALS = f"{PIPELINE_CTES} SELECT * FROM extracted"

CHANGED_TRIALS = f"{PIPELINE_CTES} SELECT * FROM extracted WHERE {changed_after_sql(HIGH_WATER_MARK)}"

PREPROCESSED_TRIALS = f"{PIPELINE_CTES} SELECT * FROM preprocessed"

CLEANED_TRIALS = f"{PIPELINE_CTES} SELECT * FROM cleaned"

ROWS_PER_COUNTRY = f"""{PIPELINE_CTES}
SELECT pais, count(id_ensayo) AS trial_rows,
       count(id_ensayo) FILTER (WHERE {changed_after_sql(HIGH_WATER_MARK)}) AS run_rows, run_rows = 0 AS no_trials_warning
FROM (SELECT unnest(list_value{SERVED_COUNTRIES_SQL}) AS pais) LEFT JOIN cleaned USING (pais)
GROUP BY pais"""

ROWS_PER_LEVEL = f"""{PIPELINE_CTES}
SELECT fuente_de_coordenadas, count(*) AS trial_rows FROM cleaned GROUP BY ALL"""

ROWS_PER_CHANGE_DAY = f"""{PIPELINE_CTES}
SELECT feat_date::DATE AS change_day, count(*) AS trial_rows FROM cleaned GROUP BY ALL"""

COLUMN_PROFILE = f"""{PIPELINE_CTES}, filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM cleaned)
    UNPIVOT (non_null_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       non_null_rows, (SELECT count(*) FROM cleaned) - non_null_rows AS null_rows
FROM filled JOIN (DESCRIBE {CLEANED_TRIALS}) USING (column_name)"""
