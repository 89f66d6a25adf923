"""DuckDB SQL equivalents of the sink reconciliation and repair queries."""

from fieldfix.plans.runs_sql import to_unified_sql, upsert_sql
from fieldfix.plans.trials_sql import (
    HIGH_WATER_MARK,
    PIPELINE_CTES,
    distance_km,
    geometry_hex_sql,
    in_coordinate_range_sql,
)
from fieldfix.schemas import HISTORY

RELOAD_ACTIONS = f"""{PIPELINE_CTES}
SELECT id_ensayo, s.updated_at AS staged_updated_at, t.updated_at AS stored_updated_at,
       CASE WHEN t.id_ensayo IS NULL THEN 'insert'
            WHEN s.updated_at IS NOT DISTINCT FROM t.updated_at THEN 'keep_same'
            WHEN t.updated_at IS NULL THEN 'keep_frozen'
            WHEN s.updated_at IS NULL THEN 'keep_undated'
            WHEN s.updated_at > t.updated_at THEN 'replace_newer'
            ELSE 'replace_older' END AS merge_action
FROM loaded s LEFT JOIN ensayo_historico t USING (id_ensayo)"""

_IS_NEWER = "s.updated_at > coalesce(t.updated_at, TIMESTAMP '-infinity')"
HISTORY_WHERE_NEWER_WINS = f"""{PIPELINE_CTES}
{upsert_sql("ensayo_historico", "loaded", "id_ensayo", _IS_NEWER)}"""

RESYNC_ACTIONS = f"""{PIPELINE_CTES}, same AS (
    SELECT * EXCLUDE (id_download_batch) FROM loaded
    INTERSECT SELECT * EXCLUDE (id_download_batch) FROM ensayo_historico
)
SELECT id_ensayo,
       CASE WHEN t.id_ensayo IS NULL THEN 'insert' WHEN s.id_ensayo IS NULL THEN 'delete'
            WHEN same.id_ensayo IS NULL THEN 'update' ELSE 'unchanged' END AS merge_action,
       if(same.id_ensayo IS NULL, s.id_download_batch, t.id_download_batch) AS id_download_batch
FROM loaded s FULL JOIN ensayo_historico t USING (id_ensayo) LEFT JOIN same USING (id_ensayo)"""

RETIRED_TRIALS = """
WITH own AS (SELECT id_ensay AS id_ensayo FROM ensayo_unificado WHERE fuente = 'TRIALS')
SELECT id_ensayo, if(id_ensayo IN (SELECT id FROM ensayo), 'inactive', 'deleted') AS reason,
       h.id_ensayo IS NOT NULL AS in_history, own.id_ensayo IS NOT NULL AS in_unified
FROM ensayo_historico h FULL JOIN own USING (id_ensayo)
WHERE id_ensayo NOT IN (SELECT id FROM ensayo WHERE activo = 1)"""

_DIFFERS = "s.updated_at IS DISTINCT FROM t.updated_at"
REPAIRED_UNIFIED = f"""
WITH replayed AS ({to_unified_sql("ensayo_historico")})
{upsert_sql("ensayo_unificado", "replayed", "id_ensay, fuente", _DIFFERS)}"""

STALE_ROWS = f"""
SELECT id_ensayo, h.updated_at AS stored_updated_at, source_updated_at,
       CASE WHEN h.updated_at IS NULL THEN 'frozen'
            WHEN source_updated_at <= {HIGH_WATER_MARK} THEN 'behind_mark' ELSE 'pending' END AS cause,
       (source_updated_at::DATE - coalesce(h.updated_at, h.created_at)::DATE)::INT AS lag_days
FROM ensayo_historico h
JOIN (SELECT id, max(updated_at) AS source_updated_at FROM ensayo WHERE activo = 1 GROUP BY id)
  ON id = id_ensayo
WHERE source_updated_at > coalesce(h.updated_at, TIMESTAMP '-infinity')"""

YIELD_PER_LOOKBACK = f"""{PIPELINE_CTES}
SELECT lookback_days, count(s.id_ensayo) AS staged,
       count(s.id_ensayo) - count(t.id_ensayo) AS inserted,
       count(*) FILTER (WHERE s.updated_at <> t.updated_at) AS replaced
FROM (SELECT unnest([0, 1, 7, 30, 90, 365]) AS lookback_days, {HIGH_WATER_MARK} AS mark)
LEFT JOIN loaded s ON coalesce(s.updated_at, s.created_at)
                      > coalesce(mark - to_days(lookback_days), TIMESTAMP '-infinity')
LEFT JOIN ensayo_historico t ON t.id_ensayo = s.id_ensayo
GROUP BY lookback_days"""

_SAME_COORDINATES = " OR ".join(
    f"""(fresh_level = '{level}' AND s.{level}_longitud = t.{level}_longitud
         AND s.{level}_latitud = t.{level}_latitud)"""
    for level in ("ensayo", "lote", "establecimiento", "localidad")
)
MOVED_POINTS = f"""{PIPELINE_CTES}
SELECT id_ensayo, t.fuente_de_coordenadas AS stored_level, t.longitud AS stored_longitud,
       t.latitud AS stored_latitud, s.fuente_de_coordenadas AS fresh_level,
       s.longitud AS fresh_longitud, s.latitud AS fresh_latitud,
       CASE WHEN stored_level <> fresh_level THEN 'other_level'
            WHEN {_SAME_COORDINATES} THEN 'other_repair' ELSE 'edited_pair' END AS cause,
       CASE WHEN {in_coordinate_range_sql("t.longitud", "t.latitud")}
            THEN {distance_km("t.longitud", "t.latitud", "s.longitud", "s.latitud")}
       END AS distance_km
FROM loaded s JOIN ensayo_historico t USING (id_ensayo)
WHERE NOT (s.longitud = t.longitud AND s.latitud = t.latitud)"""

COLUMN_DRIFT = PIPELINE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{c}' AS column_name,
           count(*) FILTER (WHERE s.{c} IS NOT DISTINCT FROM t.{c}) AS same_rows,
           count(s.{c}) FILTER (WHERE t.{c} IS NULL) AS filled_rows,
           count(t.{c}) FILTER (WHERE s.{c} IS NULL) AS cleared_rows,
           count(*) FILTER (WHERE s.{c} <> t.{c}) AS changed_rows
    FROM loaded s JOIN ensayo_historico t USING (id_ensayo)"""
    for c in HISTORY.columns
    if c not in ("id_ensayo", "id_download_batch")
)

_SHARED_COLUMNS = (
    """created_at fch_d_smb geometry_hex id_anio id_download_batch lat lcldd_nm lon
    mcr_rgn_n nmbr_ens pas_nmbr sb_rgn_nm updated_at""".split()
)
_DIFFERING_COLUMNS = ", ".join(
    f"if(h.{c} IS DISTINCT FROM u.{c}, '{c}', NULL)" for c in _SHARED_COLUMNS
)
SINK_DISAGREEMENTS = f"""
WITH h AS ({to_unified_sql("ensayo_historico")}), u AS (FROM ensayo_unificado WHERE fuente = 'TRIALS')
SELECT id_ensay AS id_ensayo, 'differs' AS status, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM h JOIN u USING (id_ensay) WHERE differing_columns <> ''
UNION ALL SELECT id_ensay, 'only_history', NULL FROM h ANTI JOIN u USING (id_ensay)
UNION ALL SELECT id_ensay, 'only_unified', NULL FROM u ANTI JOIN h USING (id_ensay)"""

BATCH_LINEAGE = """
WITH batches AS (
    SELECT id_download_batch, date_trunc('second', max(max(updated_at)) OVER (
        ORDER BY id_download_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before
    FROM ensayo_historico GROUP BY id_download_batch
), changes AS (
    SELECT *, coalesce(updated_at, created_at) AS changed_at FROM ensayo_historico
)
SELECT h.id_download_batch, count(*) AS trials, min(changed_at) AS first_change,
       max(changed_at) AS last_change, mark_before,
       count(*) FILTER (WHERE changed_at <= mark_before) AS late_trials,
       count(*) - count(id_ensay) AS missing_in_unified
FROM changes h JOIN batches USING (id_download_batch)
LEFT JOIN ensayo_unificado u ON u.id_ensay = h.id_ensayo AND u.fuente = h.fuente
GROUP BY ALL"""

ALL_VERSIONS = f"""{PIPELINE_CTES}, offered AS (
    SELECT *, 0 AS place FROM ensayo_historico
    UNION ALL BY NAME
    SELECT *, {geometry_hex_sql("longitud", "latitud")} AS geometry_hex FROM kept
), versions AS (
    SELECT * EXCLUDE (place), coalesce(updated_at, created_at) AS valid_from FROM offered
    QUALIFY place = min(place) OVER (PARTITION BY id_ensayo, valid_from)
)
SELECT *, lead(valid_from) OVER trial AS valid_to, row_number() OVER trial AS version_number
FROM versions WINDOW trial AS (PARTITION BY id_ensayo ORDER BY valid_from)"""
