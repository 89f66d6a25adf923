"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from fieldfix.plans.trials_sql import PIPELINE_CTES, number, is_usable_point_sql

LATEST_TRIALS = """
SELECT *, count(*) OVER (PARTITION BY id) AS deliveries FROM ensayo
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, id_anio,
    id_tipo_semilla, id_estado_material, id_localidad, activo, created_at, updated_at)"""

CHANGES_PER_DAY = """
SELECT coalesce(updated_at, created_at)::DATE AS change_day,
       count(DISTINCT (id, created_at)) FILTER (WHERE updated_at IS NULL) AS creations,
       count(DISTINCT (id, updated_at)) FILTER (WHERE updated_at IS NOT NULL) AS edits
FROM ensayo WHERE change_day IS NOT NULL GROUP BY change_day"""

ENTERED_COORDINATE_PAIRS = f"""
WITH typed AS (
    SELECT id_ensayo, id_dato_complementario AS code, {number("valor")} AS degrees
    FROM ensayo_dato_complementario WHERE activo = 1 AND degrees <> 0
)
SELECT DISTINCT id_ensayo, lat.degrees AS latitud, lon.degrees AS longitud,
       longitud > latitud AS looks_swapped
FROM typed lat JOIN typed lon USING (id_ensayo) WHERE lat.code = 73 AND lon.code = 74"""

OUTCOMES_PER_COUNTRY = f"""{PIPELINE_CTES}
SELECT pais, outcome, count(*) AS trial_rows, count(*) FILTER (WHERE bad_number) AS bad_number_rows
FROM assessed GROUP BY ALL"""

LOCATIONS_OF_ALL_FEEDS = f"""
SELECT lon, lat, count(*) AS trials, count(DISTINCT fuente) AS feeds,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ensayo_unificado WHERE {is_usable_point_sql("lon", "lat")} GROUP BY lon, lat"""
