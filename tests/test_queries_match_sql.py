"""Check that each deterministic query matches its reference SQL in rows and column types."""

import pytest

from fieldfix.plans import (
    coordinate_audits_sql,
    coverage_sql,
    history_sql,
    maps_sql,
    proximity_sql,
    runs_sql,
    source_audits_sql,
    trials_sql,
)
from fieldfix.queries import QUERIES
from fieldfix.streaming import replays_sql
from tests.helpers import assert_same_rows, run_sql

REFERENCE_SQL = {
    "ingest_first_load": runs_sql.HISTORY_AFTER_FIRST_LOAD,
    "ingest_load_by_bounds": runs_sql.HISTORY_LOADED_BY_BOUNDS,
    "ingest_daily_increment": runs_sql.HISTORY_AFTER_RUN,
    "ingest_unified_publish": runs_sql.UNIFIED_AFTER_RUN,
    "ingest_staging_refresh": runs_sql.STAGING_AFTER_RUN,
    "ingest_restart_after_stop": runs_sql.VERSIONS_AFTER_RUN,
    "ingest_consecutive_runs": runs_sql.CATCH_UP_LOG,
    "ingest_with_lookback": runs_sql.ROWS_WRITTEN_WITH_LOOKBACK,
    "ingest_logged_run": runs_sql.RUN_LOG,
    "ingest_run_report": runs_sql.RUN_COUNTERS,
    "ingest_strict_gate": runs_sql.VERDICTS_PER_DAY,
    "ingest_quarantine": runs_sql.QUARANTINED_ROWS,
    "ingest_mark_status": runs_sql.HIGH_WATER_MARK_AND_BACKLOG,
    "ingest_duplicate_keys": runs_sql.TRIALS_WITH_SEVERAL_ROWS,
    "trial_extract": trials_sql.EXTRACTED_TRIALS,
    "trial_extract_incremental": trials_sql.CHANGED_TRIALS,
    "trial_preprocess": trials_sql.PREPROCESSED_TRIALS,
    "trial_clean": trials_sql.CLEANED_TRIALS,
    "summary_by_country": trials_sql.ROWS_PER_COUNTRY,
    "summary_by_coordinate_source": trials_sql.ROWS_PER_LEVEL,
    "summary_change_calendar": trials_sql.ROWS_PER_CHANGE_DAY,
    "summary_column_profile": trials_sql.COLUMN_PROFILE,
    "upsert_action_log": history_sql.RELOAD_ACTIONS,
    "upsert_newer_wins": history_sql.HISTORY_WHERE_NEWER_WINS,
    "history_full_resync": history_sql.RESYNC_ACTIONS,
    "history_versions": history_sql.ALL_VERSIONS,
    "sinks_purge_retired": history_sql.RETIRED_TRIALS,
    "unified_repair_from_history": history_sql.REPAIRED_UNIFIED,
    "history_stale_rows": history_sql.STALE_ROWS,
    "history_lookback_yield": history_sql.YIELD_PER_LOOKBACK,
    "history_column_drift": history_sql.COLUMN_DRIFT,
    "history_moved_points": history_sql.MOVED_POINTS,
    "sink_reconciliation": history_sql.SINK_DISAGREEMENTS,
    "batch_lineage": history_sql.BATCH_LINEAGE,
    "extract_exclusion_reasons": source_audits_sql.EXCLUDED_TRIALS,
    "source_orphan_references": source_audits_sql.ORPHANS_PER_FOREIGN_KEY,
    "attribute_wide_table": source_audits_sql.WIDE_ATTRIBUTES,
    "attribute_fanout_audit": source_audits_sql.TRIAL_JOIN_FANOUT,
    "attribute_profile": source_audits_sql.ATTRIBUTE_PROFILE,
    "coordinate_text_recovery": source_audits_sql.RECOVERED_COORDINATES,
    "site_fix_worklist": source_audits_sql.FAULTY_SITES,
    "coordinate_repair_trace": coordinate_audits_sql.REPAIR_STEPS,
    "coordinate_repair_counts": coordinate_audits_sql.REPAIR_COUNTS,
    "coordinate_level_coverage": coordinate_audits_sql.LEVEL_COVERAGE,
    "coordinate_repair_by_bounds": coordinate_audits_sql.PAIRS_WITHIN_BOUNDS,
    "history_outside_country": coordinate_audits_sql.POINTS_OUTSIDE_COUNTRY,
    "geometry_decode_audit": coordinate_audits_sql.DECODED_GEOMETRY,
    "level_disagreement": coordinate_audits_sql.LEVEL_DISTANCES,
    "nearest_locality": proximity_sql.NEAREST_LOCALITIES,
    "nearest_lot": proximity_sql.NEAREST_LOTS,
    "cross_source_matches": proximity_sql.MATCHES_ACROSS_FEEDS,
    "lot_site_clusters": proximity_sql.LOT_SITES,
    "map_markers": maps_sql.MARKERS,
    "map_tile_counts": maps_sql.TILE_COUNTS,
    "region_rollup": coverage_sql.REGION_TOTALS,
    "sowing_windows": coverage_sql.SOWING_WINDOWS,
    "location_turnover": coverage_sql.LOCATION_TURNOVER,
    "stream_trial_latest": replays_sql.LATEST_TRIALS,
    "stream_change_calendar": replays_sql.CHANGES_PER_DAY,
    "stream_coordinate_pairs": replays_sql.ENTERED_COORDINATE_PAIRS,
    "stream_quality_counters": replays_sql.OUTCOMES_PER_COUNTRY,
    "stream_map_locations": replays_sql.LOCATIONS_OF_ALL_FEEDS,
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert tables == "empty" or expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "trial_extract",
        "trial_extract_incremental",
        "trial_preprocess",
        "ingest_first_load",
        "ingest_daily_increment",
        "ingest_quarantine",
        "history_versions",
        "ingest_run_report",
        "batch_lineage",
        "site_fix_worklist",
        "nearest_lot",
        "cross_source_matches",
        "lot_site_clusters",
    ],
)
def test_query_matches_sql_without_small_table_optimisations(
    spark, nothing_is_small, awkward, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward), run_sql(awkward, REFERENCE_SQL[name])
    )
