"""Reports and writing jobs compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from stormlake.plans import reports, store_jobs, upkeep

from .helpers import assert_same, data_root, duckdb_rows

CASES = [
    ("time_range_stats", reports.run_time_range_stats, reports.TIME_RANGE_STATS_SQL),
    ("assigned_range_stats", reports.run_assigned_range_stats, reports.ASSIGNED_RANGE_STATS_SQL),
    ("high_intensity_stats", reports.run_high_intensity_stats, reports.HIGH_INTENSITY_STATS_SQL),
    ("state_stats", reports.run_state_stats, reports.STATE_STATS_SQL),
    ("state_ranking", reports.run_state_ranking, reports.STATE_RANKING_SQL),
    ("filter_time_range", reports.run_filter_time_range, reports.FILTER_TIME_RANGE_SQL),
    ("filter_assigned", reports.run_filter_assigned, reports.FILTER_ASSIGNED_SQL),
    ("filter_intensity", reports.run_filter_intensity, reports.FILTER_INTENSITY_SQL),
    ("filter_flash_type", reports.run_filter_flash_type, reports.FILTER_FLASH_TYPE_SQL),
    ("filter_state_time", reports.run_filter_state_time, reports.FILTER_STATE_TIME_SQL),
    ("filter_near_point", reports.run_filter_near_point, reports.FILTER_NEAR_POINT_SQL),
    ("classify_intensity", reports.run_classify_intensity, reports.CLASSIFY_INTENSITY_SQL),
    ("make_point", reports.run_make_point, reports.MAKE_POINT_SQL),
    ("enrich_state", reports.run_enrich_state, reports.ENRICH_STATE_SQL),
    ("map_points", reports.run_map_points, reports.MAP_POINTS_SQL),
    ("class_counts", reports.run_class_counts, reports.CLASS_COUNTS_SQL),
    ("daily_summary_slice", reports.run_daily_summary_slice, reports.DAILY_SUMMARY_SLICE_SQL),
    ("partition_row_counts", reports.run_partition_row_counts, reports.PARTITION_ROW_COUNTS_SQL),
    ("batch_range_audit", reports.run_batch_range_audit, reports.BATCH_RANGE_AUDIT_SQL),
    ("constraint_audit", reports.run_constraint_audit, reports.CONSTRAINT_AUDIT_SQL),
    ("orphan_state_audit", reports.run_orphan_state_audit, reports.ORPHAN_STATE_AUDIT_SQL),
    ("unique_key_audit", reports.run_unique_key_audit, reports.UNIQUE_KEY_AUDIT_SQL),
    ("year_partition_write", store_jobs.run_year_partition_write, store_jobs.YEAR_PARTITION_WRITE_SQL),
    ("pruned_time_scan", store_jobs.run_pruned_time_scan, store_jobs.PRUNED_TIME_SCAN_SQL),
    ("clustered_write", store_jobs.run_clustered_write, store_jobs.CLUSTERED_WRITE_SQL),
    ("filter_place_time", store_jobs.run_filter_place_time, store_jobs.FILTER_PLACE_TIME_SQL),
    ("high_intensity_extract", store_jobs.run_high_intensity_extract, store_jobs.HIGH_INTENSITY_EXTRACT_SQL),
    ("reset_states", store_jobs.run_reset_states, store_jobs.RESET_STATES_SQL),
    ("master_view", store_jobs.run_master_view, store_jobs.MASTER_VIEW_SQL),
    ("daily_summary", store_jobs.run_daily_summary, reports.DAILY_SUMMARY_SQL),
    ("refresh_views", store_jobs.run_refresh_views, store_jobs.REFRESH_VIEWS_SQL),
    ("ground_flash_density", reports.run_ground_flash_density, reports.GROUND_FLASH_DENSITY_SQL),
    ("published_state_ranking", upkeep.run_published_state_ranking, upkeep.PUBLISHED_STATE_RANKING_SQL),
    ("reload_repair", upkeep.run_reload_repair, upkeep.RELOAD_REPAIR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    base = os.path.join(data_root(), scale)
    assert_same(job(spark, base), duckdb_rows(base, sql))
