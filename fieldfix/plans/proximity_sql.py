"""Brute-force DuckDB SQL equivalents of the proximity queries, suitable only for small tables."""

from fieldfix.plans.trials_sql import distance_km, is_usable_point_sql

_DISTANCE_KM = distance_km("a.longitud", "a.latitud", "b.longitud", "b.latitud")

NEAREST_LOCALITIES = f"""
WITH a AS MATERIALIZED (FROM ensayo_historico WHERE {is_usable_point_sql()}),
b AS MATERIALIZED (FROM localidad WHERE activo = 1 AND {is_usable_point_sql()}),
nearest AS (
    SELECT id_ensayo, localidad, min({{km: {_DISTANCE_KM}, id: b.id}}) AS best FROM a, b GROUP BY ALL
)
SELECT id_ensayo, b.id AS id_localidad, best.km AS distance_km,
       coalesce(b.nombre = localidad, false) AS same_name
FROM nearest JOIN b ON b.id = best.id"""

NEAREST_LOTS = f"""
WITH a AS MATERIALIZED (
    FROM ensayo_historico WHERE lote IS NULL AND fuente_de_coordenadas = 'ensayo' AND {is_usable_point_sql()}
), b AS MATERIALIZED (FROM lote WHERE {is_usable_point_sql()}),
near AS (SELECT id_ensayo, b.id, {_DISTANCE_KM} AS km FROM a, b WHERE km <= 0.5)
SELECT id_ensayo, count(id) AS candidates, first(id ORDER BY km, id) AS id_lote,
       min(km) AS distance_km
FROM a LEFT JOIN near USING (id_ensayo) GROUP BY id_ensayo"""

MATCHES_ACROSS_FEEDS = f"""
WITH sown AS MATERIALIZED (
    SELECT id_ensay, fuente, lon AS longitud, lat AS latitud, fch_d_smb::DATE AS sown_on
    FROM ensayo_unificado WHERE {is_usable_point_sql("lon", "lat")} AND sown_on <> DATE '1980-01-01'
), near AS (
    SELECT a.id_ensay, a.fuente, b.id_ensay AS id, {_DISTANCE_KM} AS km
    FROM sown a JOIN sown b ON b.sown_on BETWEEN a.sown_on - 3 AND a.sown_on + 3
    WHERE a.fuente <> 'TRIALS' AND b.fuente = 'TRIALS' AND km <= 0.2
)
SELECT id_ensay, fuente, count(*) AS candidates, first(id ORDER BY km, id) AS matched_id,
       min(km) AS distance_km
FROM near GROUP BY id_ensay, fuente"""

LOT_SITES = f"""
WITH RECURSIVE lots AS MATERIALIZED (FROM lote WHERE {is_usable_point_sql()}),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM lots a, lots b WHERE {_DISTANCE_KM} <= 0.1
), reachable AS (
    SELECT id AS start, id FROM lots
    UNION SELECT start, other FROM reachable JOIN links ON one = id
)
SELECT start AS id_lote, min(id) AS site_id, count(*) AS site_lots FROM reachable GROUP BY start"""
