"""DuckDB SQL equivalents of the daily ingest job's outputs."""

from fieldfix.plans.trials_sql import (
    ASSESSMENT_CTES,
    IN_BOUNDS_CANDIDATE_CTES,
    HIGH_WATER_MARK,
    SERVED_COUNTRIES_SQL,
    PIPELINE_CTES,
    changed_after_sql,
    distance_km,
    build_load_ctes,
)


def to_unified_sql(relation: str) -> str:
    return f"""
    SELECT id_ensayo AS id_ensay, geometry_hex, fecha_de_siembra AS fch_d_smb,
           nombre_ensayo AS nmbr_ens, id_anio, localidad AS lcldd_nm, micro_region AS sb_rgn_nm,
           macro_region AS mcr_rgn_n, pais AS pas_nmbr, 0 AS altitud, fuente,
           'trials_ingest_automation' AS nmbr_rsp, latitud AS lat, longitud AS lon,
           created_at, updated_at, id_download_batch
    FROM {relation}"""


def upsert_sql(
    target: str,
    source: str,
    key: str,
    update_condition: str = "s.updated_at <> t.updated_at",
) -> str:
    changes_sql = f"""
        SELECT s.* FROM {source} s ANTI JOIN {target} t USING ({key})
        UNION ALL SELECT s.* FROM {source} s JOIN {target} t USING ({key}) WHERE {update_condition}"""
    return f"SELECT t.* FROM {target} t ANTI JOIN ({changes_sql}) USING ({key}) UNION ALL {changes_sql}"


_RUN_CTES = f"""{PIPELINE_CTES},
staged AS (FROM loaded WHERE {changed_after_sql(HIGH_WATER_MARK)}),
renamed AS ({to_unified_sql("staged")}),
history AS ({upsert_sql("ensayo_historico", "staged", "id_ensayo")}),
unified AS ({upsert_sql("ensayo_unificado", "renamed", "id_ensay, fuente")})"""

HISTORY_AFTER_FIRST_LOAD = f"{PIPELINE_CTES} SELECT * FROM loaded"

HISTORY_LOADED_BY_BOUNDS = f"""{ASSESSMENT_CTES},
typed AS (SELECT DISTINCT id_ensayo, pais, x, y FROM assessed),
{IN_BOUNDS_CANDIDATE_CTES}, placed AS (
    SELECT a.* REPLACE (
        coalesce(f.longitud, a.longitud) AS longitud, coalesce(f.latitud, a.latitud) AS latitud,
        if(outcome = 'out_of_range' AND candidate IS NOT NULL, 'kept', outcome) AS outcome)
    FROM assessed a LEFT JOIN fitting f USING (id_ensayo, pais, x, y)
), {build_load_ctes("placed")}
SELECT * FROM loaded"""

HISTORY_AFTER_RUN = f"{_RUN_CTES} SELECT * FROM history"

UNIFIED_AFTER_RUN = f"{_RUN_CTES} SELECT * FROM unified"

STAGING_AFTER_RUN = f"""{_RUN_CTES}
SELECT * FROM staged
UNION ALL
SELECT * FROM ensayo_historico
WHERE id_download_batch = (SELECT max(id_download_batch) FROM ensayo_historico)
  AND NOT EXISTS (FROM staged)"""

VERSIONS_AFTER_RUN = f"""{_RUN_CTES}
SELECT coalesce(id_ensayo, id_ensay) AS id_ensayo,
       h.updated_at AS history_updated_at, h.id_download_batch AS history_batch,
       u.updated_at AS unified_updated_at, u.id_download_batch AS unified_batch
FROM history h FULL JOIN (FROM unified WHERE fuente = 'TRIALS') u ON h.id_ensayo = u.id_ensay"""


def _catch_up_run_sql(run_number: int, cutoff: str) -> str:
    high_water_mark = (
        f"(SELECT date_trunc('second', max(updated_at)) FROM history_{run_number - 1})"
    )
    return f"""
staged_{run_number} AS MATERIALIZED (
    SELECT id_ensayo, updated_at FROM kept
    WHERE {changed_after_sql(high_water_mark)} AND coalesce(updated_at, created_at) < TIMESTAMP '{cutoff}'
    QUALIFY place = min(place) OVER (PARTITION BY id_ensayo)
), history_{run_number} AS MATERIALIZED (
    {upsert_sql(f"history_{run_number - 1}", f"staged_{run_number}", "id_ensayo")}
), log_{run_number} AS (
    SELECT {9000 + run_number}::BIGINT AS id_download_batch, {high_water_mark} AS mark, count(*) AS staged,
           count(*) FILTER (WHERE t.id_ensayo IS NULL) AS inserted,
           count(*) FILTER (WHERE s.updated_at <> t.updated_at) AS replaced,
           staged - inserted - replaced AS ignored,
           (SELECT count(*) FROM history_{run_number}) AS history_rows
    FROM staged_{run_number} s LEFT JOIN history_{run_number - 1} t USING (id_ensayo)
)"""


CATCH_UP_LOG = f"""{PIPELINE_CTES},
history_0 AS (SELECT id_ensayo, updated_at FROM ensayo_historico),
{_catch_up_run_sql(1, "2025-10-01")},
{_catch_up_run_sql(2, "2025-11-01")},
{_catch_up_run_sql(3, "2025-12-01")},
{_catch_up_run_sql(4, "infinity")},
{_catch_up_run_sql(5, "infinity")}
{" UNION ALL ".join(f"SELECT * FROM log_{run_number}" for run_number in range(1, 6))}"""

ROWS_WRITTEN_WITH_LOOKBACK = f"""{PIPELINE_CTES},
staged AS (FROM loaded WHERE {changed_after_sql(f"({HIGH_WATER_MARK} - INTERVAL 30 DAY)")})
SELECT id_ensayo, if(t.id_ensayo IS NULL, 'insert', 'replace') AS merge_action,
       coalesce(coalesce(s.updated_at, s.created_at) <= {HIGH_WATER_MARK}, false) AS is_late,
       coalesce(s.updated_at, s.created_at) AS changed_at,
       s.longitud, s.latitud, s.fuente_de_coordenadas
FROM staged s LEFT JOIN ensayo_historico t USING (id_ensayo)
WHERE t.id_ensayo IS NULL OR s.updated_at <> t.updated_at"""

RUN_COUNTERS = f"""{PIPELINE_CTES}, fetch_size AS (SELECT count(*) FROM extracted WHERE {changed_after_sql(HIGH_WATER_MARK)})
SELECT if({HIGH_WATER_MARK} IS NULL, 'full', 'incremental') AS load_mode, {HIGH_WATER_MARK} AS mark,
       (FROM fetch_size) AS fetched, (FROM fetch_size) - count(*) AS repeated,
       count(*) FILTER (WHERE bad_number) AS bad_number,
       count(*) FILTER (WHERE outcome = 'no_coordinates') AS no_coordinates,
       count(*) FILTER (WHERE outcome = 'missing_mandatory') AS missing_mandatory,
       count(*) FILTER (WHERE outcome = 'no_pair') AS no_pair,
       count(*) FILTER (WHERE outcome <> 'missing_mandatory' AND x > y) AS swapped,
       count(*) FILTER (WHERE outcome = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE outcome = 'kept' AND place > 1) AS duplicate_key,
       count(*) FILTER (WHERE outcome = 'kept' AND place = 1) AS staged
FROM ranked WHERE {changed_after_sql(HIGH_WATER_MARK)}"""

RUN_LOG = f"""{PIPELINE_CTES}, tonight AS (FROM cleaned WHERE {changed_after_sql(HIGH_WATER_MARK)}), items AS (
    SELECT 'counter' AS section, item, row_count, false AS warning
    FROM (SELECT * EXCLUDE (load_mode, mark) FROM ({RUN_COUNTERS}))
    UNPIVOT (row_count FOR item IN (COLUMNS(*)))
    UNION ALL
    SELECT 'country', served, (SELECT count(*) FROM tonight WHERE pais = served),
           served NOT IN (SELECT pais FROM assessed
                          WHERE {changed_after_sql(HIGH_WATER_MARK)} AND outcome IN ('kept', 'out_of_range'))
    FROM (SELECT unnest(list_value{SERVED_COUNTRIES_SQL}) AS served)
    UNION ALL
    SELECT 'level', fuente_de_coordenadas, count(*), false FROM tonight GROUP BY ALL
    UNION ALL
    SELECT 'day', strftime(feat_date, '%Y-%m-%d'), count(*), false FROM tonight GROUP BY ALL
    UNION ALL
    SELECT 'column', item, row_count, false
    FROM (SELECT count(COLUMNS(*)) FROM tonight) UNPIVOT (row_count FOR item IN (COLUMNS(*)))
)
SELECT section, item, (row_number() OVER (PARTITION BY section ORDER BY item))::INT AS item_order,
       row_count, warning
FROM items"""

MERGE_ACTIONS = f"""{_RUN_CTES}
SELECT id_ensayo,
       CASE WHEN t.id_ensayo IS NULL THEN 'insert' WHEN s.updated_at <> t.updated_at THEN 'replace'
            ELSE 'keep' END AS merge_action,
       s.fecha_de_siembra, s.created_at, s.updated_at, s.longitud, s.latitud
FROM staged s LEFT JOIN ensayo_historico t USING (id_ensayo)"""

VERDICTS_PER_DAY = f"""{PIPELINE_CTES}
SELECT coalesce(updated_at, created_at)::DATE AS change_day, count(*) AS batch_rows,
       count(*) FILTER (WHERE outcome = 'kept') AS kept_rows,
       CASE WHEN bool_or(bad_number) THEN 'bad_number'
            WHEN bool_and(outcome IN ('no_coordinates', 'missing_mandatory')) THEN 'no_values'
            WHEN bool_or(outcome = 'no_pair') THEN 'no_pair'
            WHEN kept_rows = 0 THEN 'nothing_to_ingest'
            WHEN kept_rows > count(DISTINCT id_ensayo) FILTER (WHERE outcome = 'kept')
                 THEN 'duplicate_key'
            ELSE 'publish' END AS verdict
FROM assessed GROUP BY change_day"""

QUARANTINED_ROWS = f"""{PIPELINE_CTES}
SELECT id_ensayo, if(outcome = 'kept', 'duplicate_key', outcome) AS reason,
       pais, micro_region, macro_region, tipo_semilla, localidad_latitud, localidad_longitud,
       establecimiento_latitud, establecimiento_longitud, lote_latitud, lote_longitud,
       ensayo_latitud, ensayo_longitud, created_at, updated_at
FROM ranked WHERE outcome <> 'kept' OR place > 1"""

HIGH_WATER_MARK_AND_BACKLOG = f"""
SELECT {HIGH_WATER_MARK} AS mark, count(DISTINCT id) AS waiting_trials,
       min(coalesce(updated_at, created_at)) AS oldest_change,
       max(coalesce(updated_at, created_at)) AS newest_change
FROM ensayo WHERE activo = 1 AND {changed_after_sql(HIGH_WATER_MARK)}"""

TRIALS_WITH_SEVERAL_ROWS = f"""{PIPELINE_CTES}
SELECT id_ensayo, count(*) AS cleaned_rows, count(DISTINCT feat_date) > 1 AS versions_differ,
       count(DISTINCT fecha_de_siembra) > 1 AS sowing_differs,
       {distance_km("min(longitud)", "min(latitud)", "max(longitud)", "max(latitud)")} AS spread_km
FROM cleaned GROUP BY id_ensayo HAVING cleaned_rows > 1"""
