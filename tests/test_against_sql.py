"""Every job with a reference query gives the same rows as DuckDB on the same tables.

Runs on the small scale and on the deliberately odd copy of the tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from immostar import queries as Q
from immostar.plans import listings_sql as LS
from immostar.plans import upkeep_sql as US
from immostar.plans import warehouse_sql as WS
from tests.oracle import assert_same, duck

CASES = [
    (Q.coerce_numeric_job, LS.COERCE_NUMERIC_SQL),
    (Q.parse_date_job, LS.PARSE_DATE_SQL),
    (Q.standardize_city_job, LS.STANDARDIZE_CITY_SQL),
    (Q.standardize_property_type_job, LS.STANDARDIZE_PROPERTY_TYPE_SQL),
    (Q.standardize_transaction_job, LS.STANDARDIZE_TRANSACTION_SQL),
    (Q.round_to_int_job, LS.ROUND_TO_INT_SQL),
    (Q.price_per_area_job, LS.PRICE_PER_AREA_SQL),
    (Q.age_from_year_job, LS.AGE_FROM_YEAR_SQL),
    (Q.price_tier_job, LS.PRICE_TIER_SQL),
    (Q.area_band_job, LS.AREA_BAND_SQL),
    (Q.date_parts_job, LS.DATE_PARTS_SQL),
    (Q.dedup_first_job, LS.DEDUP_FIRST_SQL),
    (Q.flag_duplicates_job, LS.FLAG_DUPLICATES_SQL),
    (Q.duplicate_kinds_job, LS.DUPLICATE_KINDS_SQL),
    (Q.fill_latest_date_job, LS.FILL_LATEST_DATE_SQL),
    (Q.fill_forward_job, LS.FILL_FORWARD_SQL),
    (Q.fill_backward_job, LS.FILL_BACKWARD_SQL),
    (Q.fill_group_mode_job, LS.FILL_GROUP_MODE_SQL),
    (Q.fill_from_keywords_job, LS.FILL_FROM_KEYWORDS_SQL),
    (Q.fill_by_threshold_job, LS.FILL_BY_THRESHOLD_SQL),
    (Q.fill_group_median_job, LS.FILL_GROUP_MEDIAN_SQL),
    (Q.fill_median_cascade_job, LS.FILL_MEDIAN_CASCADE_SQL),
    (Q.iqr_flag_job, LS.IQR_FLAG_SQL),
    (Q.iqr_filter_job, LS.IQR_FILTER_SQL),
    (Q.head_rows_job, LS.HEAD_ROWS_SQL),
    (Q.tail_rows_job, LS.TAIL_ROWS_SQL),
    (Q.column_profile_job, LS.COLUMN_PROFILE_SQL),
    (Q.table_shape_job, LS.TABLE_SHAPE_SQL),
    (Q.describe_numeric_job, LS.DESCRIBE_NUMERIC_SQL),
    (Q.distinct_values_job, LS.DISTINCT_VALUES_SQL),
    (Q.value_counts_job, LS.VALUE_COUNTS_SQL),
    (Q.top_frequent_job, LS.TOP_FREQUENT_SQL),
    (Q.bottom_values_job, LS.BOTTOM_VALUES_SQL),
    (Q.sort_by_date_job, LS.SORT_BY_DATE_SQL),
    (Q.surrogate_keys_job, LS.SURROGATE_KEYS_SQL),
    (Q.stage_raw_job, LS.STAGE_RAW_SQL),
    (Q.clean_listings_job, LS.CLEAN_LISTINGS_SQL),
    (Q.csv_sink_job, LS.CLEAN_LISTINGS_SQL),
    (Q.table_overwrite_job, LS.CLEAN_LISTINGS_SQL),
    (Q.date_to_string_job, LS.DATE_TO_STRING_SQL),
    (Q.select_rename_job, LS.SELECT_RENAME_SQL),
    (Q.price_per_m2_quick_job, LS.PRICE_PER_M2_QUICK_SQL),
    (Q.star_rejects_job, LS.STAR_REJECTS_SQL),
    (Q.rejects_by_reason_job, LS.REJECTS_BY_REASON_SQL),
    (Q.dim_date_job, LS.DIM_DATE_SQL),
    (Q.dim_location_job, LS.DIM_LOCATION_SQL),
    (Q.dim_property_job, LS.DIM_PROPERTY_SQL),
    (Q.dim_transaction_job, LS.DIM_TRANSACTION_SQL),
    (Q.dim_price_tier_job, LS.DIM_PRICE_TIER_SQL),
    (Q.lookup_single_key_job, LS.LOOKUP_SINGLE_KEY_SQL),
    (Q.lookup_null_safe_job, LS.LOOKUP_NULL_SAFE_SQL),
    (Q.lookup_property_job, LS.LOOKUP_PROPERTY_SQL),
    (Q.lookup_renamed_key_job, LS.LOOKUP_RENAMED_KEY_SQL),
    (Q.build_fact_job, LS.BUILD_FACT_SQL),
    (Q.build_star_job, LS.BUILD_STAR_SQL),
    (Q.star_full_refresh_job, LS.STAR_TABLE_COUNTS_SQL),
    (Q.quality_report_job, LS.STAR_QUALITY_REPORT_SQL),
    (Q.quality_gate_job, LS.STAR_QUALITY_REPORT_SQL),
    (Q.listings_end_to_end_job, LS.STAR_QUALITY_REPORT_SQL),
    (Q.row_count_audit_job, LS.ROW_COUNT_AUDIT_SQL),
    (Q.check_null_foreign_keys_job, WS.CHECK_NULL_FOREIGN_KEYS_SQL),
    (Q.check_invalid_measure_job, WS.CHECK_INVALID_MEASURE_SQL),
    (Q.check_duplicate_keys_job, WS.CHECK_DUPLICATE_KEYS_SQL),
    (Q.check_null_attribute_job, WS.CHECK_NULL_ATTRIBUTE_SQL),
    (Q.warehouse_quality_report_job, WS.WAREHOUSE_QUALITY_REPORT_SQL),
    (Q.enforce_not_null_job, WS.ENFORCE_NOT_NULL_SQL),
    (Q.enforce_primary_key_job, WS.ENFORCE_PRIMARY_KEY_SQL),
    (Q.enforce_foreign_keys_job, WS.ENFORCE_FOREIGN_KEYS_SQL),
    (Q.validate_warehouse_facts_job, WS.VALIDATE_WAREHOUSE_FACTS_SQL),
    (Q.table_scan_job, WS.TABLE_SCAN_SQL),
    (Q.kpi_overview_job, WS.KPI_OVERVIEW_SQL),
    (Q.listings_by_city_job, WS.LISTINGS_BY_CITY_SQL),
    (Q.listings_by_region_job, WS.LISTINGS_BY_REGION_SQL),
    (Q.price_distribution_job, WS.PRICE_DISTRIBUTION_SQL),
    (Q.price_per_m2_by_region_job, WS.PRICE_PER_M2_BY_REGION_SQL),
    (Q.arrival_delay_job, LS.ARRIVAL_DELAY_SQL),
    (Q.price_trend_job, WS.PRICE_TREND_SQL),
    (Q.price_per_m2_by_city_job, WS.PRICE_PER_M2_BY_CITY_SQL),
    (Q.property_type_mix_job, WS.PROPERTY_TYPE_MIX_SQL),
    (Q.listing_trend_job, WS.LISTING_TREND_SQL),
    (Q.star_flat_view_job, WS.STAR_FLAT_VIEW_SQL),
    (Q.repair_warehouse_job, US.REPAIR_WAREHOUSE_SQL),
    (Q.update_warehouse_prices_job, US.UPDATE_WAREHOUSE_PRICES_SQL),
    (Q.listing_price_history_job, US.LISTING_PRICE_HISTORY_SQL),
    (Q.reconcile_warehouse_job, US.RECONCILE_WAREHOUSE_SQL),
    (Q.consolidate_listings_job, US.CONSOLIDATE_LISTINGS_SQL),
    (Q.delivery_drift_job, US.DELIVERY_DRIFT_SQL),
]

DATASETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__.removesuffix("_job") for j, _ in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)
