"""DuckDB reference SQL for the coverage queries."""

REGION_TOTALS = """
SELECT (3 - bit_count(grouping(pais, macro_region, micro_region)))::INT AS region_depth,
       pais, macro_region, micro_region, count(*) AS trials,
       count(DISTINCT (longitud, latitud)) AS locations,
       count(*) FILTER (WHERE fuente_de_coordenadas = 'ensayo') AS own_point_trials,
       count(*) FILTER (WHERE fecha_de_siembra::DATE = DATE '1980-01-01') AS undated_trials
FROM ensayo_historico GROUP BY ROLLUP (pais, macro_region, micro_region)"""

SOWING_WINDOWS = """
SELECT * EXCLUDE (dates), dates[(trials + 9) // 10] AS early_date,
       dates[(trials + 1) // 2] AS middle_date, dates[(9 * trials + 9) // 10] AS late_date
FROM (
    SELECT pais, macro_region, id_anio, tipo_semilla, count(*) AS trials,
           list_sort(list(fecha_de_siembra::DATE)) AS dates
    FROM ensayo_historico
    WHERE id_anio IS NOT NULL AND fecha_de_siembra::DATE <> DATE '1980-01-01' GROUP BY ALL
)"""

LOCATION_TURNOVER = """
WITH seasons AS (
    SELECT pais, list(DISTINCT id_anio::BIGINT) AS years FROM ensayo_historico
    WHERE id_anio IS NOT NULL GROUP BY pais, longitud, latitud
)
SELECT pais, season::INT AS id_anio, count(*) AS locations,
       count(*) FILTER (WHERE season = list_min(years)) AS new_locations,
       count(*) FILTER (WHERE list_contains(years, season - 1)) AS kept_locations,
       locations - new_locations - kept_locations AS returned_locations
FROM (SELECT *, unnest(years) AS season FROM seasons) GROUP BY pais, season"""
