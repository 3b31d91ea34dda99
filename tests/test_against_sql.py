"""Every job with a SQL statement of its result agrees with DuckDB.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from farelens.plans import audits, fares, movements, pipelines, profile, questions, summaries, trips
from tests.conftest import duck, normalise

CASES = [
    (questions.max_tip_in_zone, questions.MAX_TIP_IN_ZONE_SQL),
    (questions.max_tip_in_zone_local, questions.LOCAL_MAX_TIP_IN_ZONE_SQL),
    (questions.max_tolls_per_month, questions.MAX_TOLLS_PER_MONTH_SQL),
    (questions.max_tolls_per_month_local, questions.LOCAL_MAX_TOLLS_PER_MONTH_SQL),
    (questions.window_averages, questions.WINDOW_AVERAGES_SQL),
    (questions.window_averages_local, questions.LOCAL_WINDOW_AVERAGES_SQL),
    (questions.peak_hours, questions.PEAK_HOURS_SQL),
    (questions.peak_hours_local, questions.LOCAL_PEAK_HOURS_SQL),
    (questions.top_tip_weekdays, questions.TOP_TIP_WEEKDAYS_SQL),
    (questions.top_tip_weekdays_local, questions.LOCAL_TOP_TIP_WEEKDAYS_SQL),
    (questions.top_tip_days, questions.TOP_TIP_DAYS_SQL),
    (trips.read_trip_files, trips.READ_TRIP_FILES_SQL),
    (trips.read_zone_lookup, trips.READ_ZONE_LOOKUP_SQL),
    (trips.read_zone_lookup_typed, trips.READ_ZONE_LOOKUP_TYPED_SQL),
    (trips.trips_in_period, trips.TRIPS_IN_PERIOD_SQL),
    (trips.trips_non_negative, trips.TRIPS_NON_NEGATIVE_SQL),
    (trips.clean_trips, trips.CLEAN_TRIPS_SQL),
    (trips.trips_to_zone, trips.TRIPS_TO_ZONE_SQL),
    (trips.trips_with_pickup_zone, trips.TRIPS_WITH_PICKUP_ZONE_SQL),
    (trips.cross_zone_trips, trips.CROSS_ZONE_TRIPS_SQL),
    (trips.max_tip_overall, trips.MAX_TIP_OVERALL_SQL),
    (trips.rows_at_max_tip, trips.ROWS_AT_MAX_TIP_SQL),
    (trips.month_max_toll_per_trip, trips.MONTH_MAX_TOLL_PER_TRIP_SQL),
    (trips.max_tip_per_zone_month, trips.MAX_TIP_PER_ZONE_MONTH_SQL),
    (trips.dropoff_local_clock, trips.DROPOFF_LOCAL_CLOCK_SQL),
    (summaries.weekday_hour_max_passengers, summaries.WEEKDAY_HOUR_MAX_PASSENGERS_SQL),
    (summaries.month_weekday_tip_pct, summaries.MONTH_WEEKDAY_TIP_PCT_SQL),
    (summaries.window_trip_summary, summaries.WINDOW_TRIP_SUMMARY_SQL),
    (summaries.zone_name_repeats, summaries.ZONE_NAME_REPEATS_SQL),
    (summaries.route_trip_counts, summaries.ROUTE_TRIP_COUNTS_SQL),
    (summaries.top_dropoff_zones_per_pickup_zone, summaries.TOP_DROPOFF_ZONES_PER_PICKUP_ZONE_SQL),
    (summaries.monthly_trip_summary, summaries.MONTHLY_TRIP_SUMMARY_SQL),
    (summaries.top_pickup_zones, summaries.TOP_PICKUP_ZONES_SQL),
    (summaries.weekday_hour_trip_counts, summaries.WEEKDAY_HOUR_TRIP_COUNTS_SQL),
    (summaries.cross_zone_share_by_month, summaries.CROSS_ZONE_SHARE_BY_MONTH_SQL),
    (summaries.borough_window_averages, summaries.BOROUGH_WINDOW_AVERAGES_SQL),
    (summaries.tip_pct_by_payment_type, summaries.TIP_PCT_BY_PAYMENT_TYPE_SQL),
    (summaries.daily_trip_counts, summaries.DAILY_TRIP_COUNTS_SQL),
    (summaries.validate_trip_codes, summaries.VALIDATE_TRIP_CODES_SQL),
    (profile.profile_row_count, profile.PROFILE_ROW_COUNT_SQL),
    (profile.profile_missing, profile.PROFILE_MISSING_SQL),
    (profile.profile_co_missing, profile.PROFILE_CO_MISSING_SQL),
    (profile.profile_year_histogram, profile.PROFILE_YEAR_HISTOGRAM_SQL),
    (profile.profile_month_histogram, profile.PROFILE_MONTH_HISTOGRAM_SQL),
    (profile.profile_negatives, profile.PROFILE_NEGATIVES_SQL),
    (profile.profile_clean_count, profile.PROFILE_CLEAN_COUNT_SQL),
    (profile.profile_zero_fares, profile.PROFILE_ZERO_FARES_SQL),
    (profile.profile_repeated_trips, profile.PROFILE_REPEATED_TRIPS_SQL),
    (profile.profile_trip_data, profile.PROFILE_TRIP_DATA_SQL),
    (profile.quality_by_month, profile.QUALITY_BY_MONTH_SQL),
    (profile.dedupe_trips, profile.DEDUPE_TRIPS_SQL),
    (profile.total_mismatch_by_month, profile.TOTAL_MISMATCH_BY_MONTH_SQL),
    (profile.trip_time_anomalies_by_month, profile.TRIP_TIME_ANOMALIES_BY_MONTH_SQL),
    (trips.trips_in_month, trips.TRIPS_IN_MONTH_SQL),
    (trips.tolled_trips, trips.TOLLED_TRIPS_SQL),
    (trips.trips_with_calendar, trips.TRIPS_WITH_CALENDAR_SQL),
    (summaries.window_means_from_sums, questions.WINDOW_AVERAGES_SQL),
    (summaries.raw_window_counts, summaries.RAW_WINDOW_COUNTS_SQL),
    (summaries.borough_flows, summaries.BOROUGH_FLOWS_SQL),
    (summaries.rate_code_summary, summaries.RATE_CODE_SUMMARY_SQL),
    (summaries.airport_trips_by_month, summaries.AIRPORT_TRIPS_BY_MONTH_SQL),
    (summaries.zone_pair_skew_report, summaries.ZONE_PAIR_SKEW_REPORT_SQL),
    (pipelines.fare_per_mile_outliers, pipelines.FARE_PER_MILE_OUTLIERS_SQL),
    (pipelines.load_clean_trips, pipelines.LOAD_CLEAN_TRIPS_SQL),
    (pipelines.quarantine_rejected_trips, pipelines.QUARANTINE_REJECTED_TRIPS_SQL),
    (pipelines.write_trips_by_month, pipelines.WRITE_TRIPS_BY_MONTH_SQL),
    (pipelines.backfill_month, pipelines.BACKFILL_MONTH_SQL),
    (pipelines.export_clean_trips_csv, pipelines.EXPORT_CLEAN_TRIPS_CSV_SQL),
    (fares.monthly_revenue_statement, fares.MONTHLY_REVENUE_STATEMENT_SQL),
    (movements.late_trips_by_month, movements.LATE_TRIPS_BY_MONTH_SQL),
    (movements.trips_under_way, movements.TRIPS_UNDER_WAY_SQL),
    (audits.reconcile_deliveries, audits.RECONCILE_DELIVERIES_SQL),
    (audits.shareable_trips_by_zone, audits.SHAREABLE_TRIPS_BY_ZONE_SQL),
    (movements.wait_for_next_pickup, movements.WAIT_FOR_NEXT_PICKUP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    df = job(spark, folder)
    rel = duck(folder).sql(sql)
    assert df.columns == rel.columns
    assert normalise(df.collect()) == normalise(rel.fetchall())
