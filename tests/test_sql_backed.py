"""Every job that has reference SQL returns the same rows as that SQL, on the
sf0.01 tables and on the small table set with nulls and repeated rows."""

from __future__ import annotations

import pytest

from flightlab.plans import cleaning, evaluation, profiles, reports
from tests.conftest import assert_matches_sql

CASES = [
    (cleaning.clean_flights, cleaning.CLEAN_FLIGHTS_SQL),
    (cleaning.clean_rejects, cleaning.CLEAN_REJECTS_SQL),
    (cleaning.rejects_by_reason_year, cleaning.REJECTS_BY_REASON_YEAR_SQL),
    (cleaning.cast_measures, cleaning.CAST_MEASURES_SQL),
    (cleaning.filter_clock_times, cleaning.FILTER_CLOCK_TIMES_SQL),
    (cleaning.filter_positive_durations, cleaning.FILTER_POSITIVE_DURATIONS_SQL),
    (cleaning.require_measures, cleaning.REQUIRE_MEASURES_SQL),
    (cleaning.drop_sparse_columns, cleaning.DROP_SPARSE_COLUMNS_SQL),
    (cleaning.fill_numeric_nulls, cleaning.FILL_NUMERIC_NULLS_SQL),
    (cleaning.delay_label, cleaning.DELAY_LABEL_SQL),
    (cleaning.select_model_inputs, cleaning.SELECT_MODEL_INPUTS_SQL),
    (cleaning.clean_csv_roundtrip, cleaning.CLEAN_CSV_ROUNDTRIP_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.area_under_roc, evaluation.AREA_UNDER_ROC_SQL),
    (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL),
    (profiles.describe_categorical, profiles.DESCRIBE_CATEGORICAL_SQL),
    (profiles.null_counts, profiles.NULL_COUNTS_SQL),
    (profiles.total_nulls, profiles.TOTAL_NULLS_SQL),
    (profiles.missing_by_year, profiles.MISSING_BY_YEAR_SQL),
    (profiles.period_coverage, profiles.PERIOD_COVERAGE_SQL),
    (profiles.range_violations, profiles.RANGE_VIOLATIONS_SQL),
    (profiles.duplicate_rows, profiles.DUPLICATE_ROWS_SQL),
    (reports.valid_flights_per_year, reports.VALID_FLIGHTS_PER_YEAR_SQL),
    (reports.year_month_counts, reports.YEAR_MONTH_COUNTS_SQL),
    (reports.correlation_matrix, reports.CORRELATION_MATRIX_SQL),
    (reports.airport_congestion_by_hour, reports.AIRPORT_CONGESTION_BY_HOUR_SQL),
    (reports.carrier_delay_vs_peers, reports.CARRIER_DELAY_VS_PEERS_SQL),
    (reports.delay_rate_by_carrier, reports.DELAY_RATE_BY_CARRIER_SQL),
    (reports.delay_rate_by_origin, reports.DELAY_RATE_BY_ORIGIN_SQL),
    (reports.route_traffic, reports.ROUTE_TRAFFIC_SQL),
    (reports.delay_causes_by_year, reports.DELAY_CAUSES_BY_YEAR_SQL),
    (reports.cancellations_by_year, reports.CANCELLATIONS_BY_YEAR_SQL),
    (reports.delay_by_hour, reports.DELAY_BY_HOUR_SQL),
    (reports.delay_by_day_of_week, reports.DELAY_BY_DAY_OF_WEEK_SQL),
    (reports.taxi_out_by_origin, reports.TAXI_OUT_BY_ORIGIN_SQL),
    (reports.top_origins, reports.TOP_ORIGINS_SQL),
    (reports.carrier_summary_named, reports.CARRIER_SUMMARY_NAMED_SQL),
    (reports.airport_traffic_named, reports.AIRPORT_TRAFFIC_NAMED_SQL),
    (reports.code_reference_check, reports.CODE_REFERENCE_CHECK_SQL),
    (reports.on_time_by_carrier_year, reports.ON_TIME_BY_CARRIER_YEAR_SQL),
    (reports.busiest_routes_by_year, reports.BUSIEST_ROUTES_BY_YEAR_SQL),
    (reports.route_delay_outliers, reports.ROUTE_DELAY_OUTLIERS_SQL),
    (profiles.tail_number_quality, profiles.TAIL_NUMBER_QUALITY_SQL),
    (reports.aircraft_utilisation, reports.AIRCRAFT_UTILISATION_SQL),
    (reports.delay_propagation, reports.DELAY_PROPAGATION_SQL),
    (reports.carrier_share_by_year, reports.CARRIER_SHARE_BY_YEAR_SQL),
    (reports.cancellations_by_origin, reports.CANCELLATIONS_BY_ORIGIN_SQL),
    (reports.schedule_padding_by_route, reports.SCHEDULE_PADDING_BY_ROUTE_SQL),
    (reports.aircraft_rotations, reports.AIRCRAFT_ROTATIONS_SQL),
    (reports.delay_recovery_by_distance, reports.DELAY_RECOVERY_BY_DISTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, rel_tol=1e-6)


def test_model_layouts_match_sql(spark, sf001):
    from flightlab.plans import models

    assert_matches_sql(models.category_dictionary(spark, sf001), sf001, models.CATEGORY_DICTIONARY_SQL)
    assert_matches_sql(models.feature_layout(spark, sf001), sf001, models.FEATURE_LAYOUT_SQL)
