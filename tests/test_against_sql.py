"""Each job against an independent SQL statement of its result (DuckDB),
on the 0.01 scale tables and on the small table with odd rows."""

from __future__ import annotations

import pytest

from vitalspark.plans import analysis, cleaning, curation, profiling
from vitalspark.plans import expected_sql as S
from vitalspark.plans.models import split_profile, train_test_split

from table_rows import assert_same_rows, data_dir, duck

CASES = [
    (profiling.table_shape, S.TABLE_SHAPE_SQL),
    (profiling.column_profile, S.COLUMN_PROFILE_SQL),
    (profiling.missing_counts, S.MISSING_COUNTS_SQL),
    (profiling.missing_counts_after_fill, S.MISSING_COUNTS_AFTER_FILL_SQL),
    (profiling.distinct_values, S.DISTINCT_VALUES_SQL),
    (profiling.value_counts_country, S.VALUE_COUNTS_COUNTRY_SQL),
    (profiling.value_counts_status, S.VALUE_COUNTS_STATUS_SQL),
    (profiling.period_coverage, S.PERIOD_COVERAGE_SQL),
    (profiling.preview_rows, S.PREVIEW_ROWS_SQL),
    (profiling.histogram_year, S.HISTOGRAM_YEAR_SQL),
    (profiling.histogram_life_expectancy, S.HISTOGRAM_LIFE_EXPECTANCY_SQL),
    (profiling.global_stats, S.GLOBAL_STATS_SQL),
    (profiling.country_year_mean, S.COUNTRY_YEAR_MEAN_SQL),
    (profiling.indicator_yearly_trends, S.INDICATOR_YEARLY_TRENDS_SQL),
    (profiling.year_status_mean, S.YEAR_STATUS_MEAN_SQL),
    (profiling.period_trend, S.PERIOD_TREND_SQL),
    (analysis.year_status_report, S.YEAR_STATUS_REPORT_SQL),
    (analysis.corr_pair_schooling_life, S.CORR_PAIR_SCHOOLING_LIFE_SQL),
    (analysis.per_country_life_trend, S.PER_COUNTRY_LIFE_TREND_SQL),
    (analysis.duplicate_and_revision_report, S.DUPLICATE_AND_REVISION_REPORT_SQL),
    (analysis.area_reference_check, S.AREA_REFERENCE_CHECK_SQL),
    (analysis.country_year_coverage_gaps, S.COUNTRY_YEAR_COVERAGE_GAPS_SQL),
    (analysis.region_year_life_mean, S.REGION_YEAR_LIFE_MEAN_SQL),
    (analysis.area_type_life_summary, S.AREA_TYPE_LIFE_SUMMARY_SQL),
    (analysis.late_arrival_report, S.LATE_ARRIVAL_REPORT_SQL),
    (cleaning.clean_gdp_amount, S.CLEAN_GDP_AMOUNT_SQL),
    (cleaning.gdp_parse_failures, S.GDP_PARSE_FAILURES_SQL),
    (cleaning.log_transform_target, S.LOG_TRANSFORM_TARGET_SQL),
    (cleaning.label_encode_country, S.LABEL_ENCODE_COUNTRY_SQL),
    (cleaning.label_encode_status, S.LABEL_ENCODE_STATUS_SQL),
    (cleaning.fill_missing_zero, S.FILL_MISSING_ZERO_SQL),
    (cleaning.prepare_model_table, S.PREPARE_MODEL_TABLE_SQL),
    (curation.dedupe_panel_latest, S.DEDUPE_PANEL_LATEST_SQL),
    (curation.merge_late_records, S.DEDUPE_PANEL_LATEST_SQL),
    (curation.validate_panel_rows, S.VALIDATE_PANEL_ROWS_SQL),
    (curation.batch_ingest_audit, S.BATCH_INGEST_AUDIT_SQL),
    (train_test_split, S.TRAIN_TEST_SPLIT_SQL),
    (cleaning.select_numeric_columns, S.SELECT_NUMERIC_COLUMNS_SQL),
    (profiling.describe_columns, S.DESCRIBE_COLUMNS_SQL),
    (analysis.corr_with_target, S.CORR_WITH_TARGET_SQL),
    (analysis.corr_with_log_target, S.CORR_WITH_LOG_TARGET_SQL),
    (analysis.corr_matrix, S.CORR_MATRIX_SQL),
    (analysis.pivot_sum_by_status_code, S.PIVOT_SUM_BY_STATUS_CODE_SQL),
    (split_profile, S.SPLIT_PROFILE_SQL),
    (curation.country_name_variants, S.COUNTRY_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = f"{data_dir()}/{folder}"
    got = job(spark, base).collect()
    want = duck(base).execute(sql).fetchall()
    assert_same_rows(got, want)
