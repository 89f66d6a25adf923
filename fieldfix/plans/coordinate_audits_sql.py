"""DuckDB reference SQL for the coordinate audits."""

from fieldfix.plans.trials_sql import (
    IN_BOUNDS_CANDIDATE_CTES,
    PIPELINE_CTES,
    distance_km,
    in_coordinate_range_sql,
    reverse_bytes_sql,
)


def _unpivot_levels_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT *, '{level}' AS coordinate_level, {level}_longitud AS x, {level}_latitud AS y
            FROM {table}"""
        for level in ("ensayo", "lote", "establecimiento", "localidad")
    )


REPAIR_STEPS = f"""{PIPELINE_CTES}
SELECT id_ensayo, pais, fuente_de_coordenadas, x AS typed_longitud, y AS typed_latitud,
       x > y AS swapped, longitud <> if(x > y, y, x) OR latitud <> if(x > y, x, y) AS sign_fixed,
       longitud, latitud, outcome
FROM assessed WHERE outcome IN ('kept', 'out_of_range')"""

REPAIR_COUNTS = f"""
SELECT pais, fuente_de_coordenadas, count(*) AS trial_rows,
       count(*) FILTER (WHERE r.swapped) AS swapped,
       count(*) FILTER (WHERE r.sign_fixed) AS sign_fixed,
       count(*) FILTER (WHERE outcome <> 'kept') AS out_of_range,
       count(*) FILTER (WHERE NOT r.swapped AND NOT r.sign_fixed AND outcome = 'kept') AS untouched
FROM ({REPAIR_STEPS}) r GROUP BY ALL"""

LEVEL_COVERAGE = f"""{PIPELINE_CTES}
SELECT pais, id_anio, coordinate_level, count(x + y) AS complete_rows,
       count(coalesce(x, y)) - count(x + y) AS half_rows,
       count(*) - count(coalesce(x, y)) AS empty_rows
FROM ({_unpivot_levels_sql("preprocessed")}) GROUP BY ALL"""

PAIRS_WITHIN_BOUNDS = f"""{PIPELINE_CTES}, typed AS (
    SELECT DISTINCT id_ensayo, pais, x, y FROM assessed
    WHERE id_ensayo IS NOT NULL AND x IS NOT NULL
), {IN_BOUNDS_CANDIDATE_CTES}
SELECT id_ensayo, pais, x AS typed_longitud, y AS typed_latitud, candidate, longitud, latitud
FROM typed LEFT JOIN fitting USING (id_ensayo, pais, x, y)"""

POINTS_OUTSIDE_COUNTRY = f"""
WITH typed AS (SELECT id_ensayo, pais, longitud AS x, latitud AS y FROM ensayo_historico),
{IN_BOUNDS_CANDIDATE_CTES}
SELECT id_ensayo, pais, x AS stored_longitud, y AS stored_latitud, longitud, latitud
FROM typed JOIN boxes b USING (pais) LEFT JOIN fitting USING (id_ensayo, pais, x, y)
WHERE NOT (x BETWEEN b.west AND b.east AND y BETWEEN b.south AND b.north)"""

DECODED_GEOMETRY = f"""
WITH decoded AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               upper(geometry_hex), '(0101000000|0101000020[0-9A-F]{{8}})[0-9A-F]{{32}}')
               THEN geometry_hex END AS digits,
           CASE WHEN length(digits) = 50
               THEN ('0x' || {reverse_bytes_sql("digits[11:18]")})::BIGINT END AS srid,
           unhex({reverse_bytes_sql("digits[-32:-17]")})::BIT::DOUBLE AS raw_x,
           unhex({reverse_bytes_sql("digits[-16:]")})::BIT::DOUBLE AS raw_y,
           isnan(raw_x) OR isnan(raw_y) AS is_empty
    FROM ensayo_unificado
)
SELECT id_ensay, fuente, srid, if(is_empty, NULL, raw_x) AS x, if(is_empty, NULL, raw_y) AS y,
       CASE WHEN geometry_hex IS NULL THEN 'missing' WHEN digits IS NULL THEN 'unreadable'
            WHEN is_empty THEN 'empty' WHEN srid IS DISTINCT FROM 4326 THEN 'wrong_srid'
            WHEN lon IS NULL OR lat IS NULL THEN 'no_columns' WHEN x = lon AND y = lat THEN 'ok'
            WHEN x = lat AND y = lon THEN 'flipped' ELSE 'moved' END AS status
FROM decoded"""

LEVEL_DISTANCES = f"""
WITH repaired AS MATERIALIZED (
    SELECT *, -abs(least(x, y)) AS lon, if(pais = 'USA', 1, -1) * abs(greatest(x, y)) AS lat
    FROM ({_unpivot_levels_sql("ensayo_historico")})
    WHERE coordinate_level <> fuente_de_coordenadas AND x <> 0 AND y <> 0
      AND {in_coordinate_range_sql("lon", "lat")} AND {in_coordinate_range_sql()}
)
SELECT id_ensayo, coordinate_level, pais,
       {distance_km("longitud", "latitud", "lon", "lat")} AS distance_km,
       distance_km > 50 AS suspect
FROM repaired"""
