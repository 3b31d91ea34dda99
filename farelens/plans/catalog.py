"""Jobs by name, for the command line."""

from __future__ import annotations

from farelens.plans import approx, audits, compaction, demand, fares, movements, pipelines, profile, questions, rhythms, summaries, trips

JOBS = {
    "max_tip_in_zone": questions.max_tip_in_zone,
    "max_tip_in_zone_local": questions.max_tip_in_zone_local,
    "max_tolls_per_month": questions.max_tolls_per_month,
    "max_tolls_per_month_local": questions.max_tolls_per_month_local,
    "window_averages": questions.window_averages,
    "window_averages_local": questions.window_averages_local,
    "peak_hours": questions.peak_hours,
    "peak_hours_local": questions.peak_hours_local,
    "top_tip_weekdays": questions.top_tip_weekdays,
    "top_tip_weekdays_local": questions.top_tip_weekdays_local,
    "top_tip_days": questions.top_tip_days,
    "clean_trips": trips.clean_trips,
    "trips_in_period": trips.trips_in_period,
    "trips_non_negative": trips.trips_non_negative,
    "trips_to_zone": trips.trips_to_zone,
    "trips_with_pickup_zone": trips.trips_with_pickup_zone,
    "cross_zone_trips": trips.cross_zone_trips,
    "max_tip_overall": trips.max_tip_overall,
    "rows_at_max_tip": trips.rows_at_max_tip,
    "month_max_toll_per_trip": trips.month_max_toll_per_trip,
    "max_tip_per_zone_month": trips.max_tip_per_zone_month,
    "dropoff_local_clock": trips.dropoff_local_clock,
    "trips_with_calendar": trips.trips_with_calendar,
    "weekday_hour_max_passengers": summaries.weekday_hour_max_passengers,
    "weekday_hour_trip_counts": summaries.weekday_hour_trip_counts,
    "month_weekday_tip_pct": summaries.month_weekday_tip_pct,
    "window_trip_summary": summaries.window_trip_summary,
    "raw_window_counts": summaries.raw_window_counts,
    "zone_name_repeats": summaries.zone_name_repeats,
    "route_trip_counts": summaries.route_trip_counts,
    "top_dropoff_zones_per_pickup_zone": summaries.top_dropoff_zones_per_pickup_zone,
    "monthly_trip_summary": summaries.monthly_trip_summary,
    "daily_trip_counts": summaries.daily_trip_counts,
    "top_pickup_zones": summaries.top_pickup_zones,
    "cross_zone_share_by_month": summaries.cross_zone_share_by_month,
    "borough_window_averages": summaries.borough_window_averages,
    "tip_pct_by_payment_type": summaries.tip_pct_by_payment_type,
    "validate_trip_codes": summaries.validate_trip_codes,
    "borough_flows": summaries.borough_flows,
    "rate_code_summary": summaries.rate_code_summary,
    "airport_trips_by_month": summaries.airport_trips_by_month,
    "zone_pair_skew_report": summaries.zone_pair_skew_report,
    "approx_distinct_routes_by_month": approx.approx_distinct_routes_by_month,
    "approx_median_distance_by_window": approx.approx_median_distance_by_window,
    "approx_tip_pct_quantiles_by_weekday": approx.approx_tip_pct_quantiles_by_weekday,
    "approx_top_pickup_zones": approx.approx_top_pickup_zones,
    "profile_row_count": profile.profile_row_count,
    "profile_missing": profile.profile_missing,
    "profile_co_missing": profile.profile_co_missing,
    "profile_year_histogram": profile.profile_year_histogram,
    "profile_month_histogram": profile.profile_month_histogram,
    "profile_negatives": profile.profile_negatives,
    "profile_clean_count": profile.profile_clean_count,
    "profile_zero_fares": profile.profile_zero_fares,
    "profile_repeated_trips": profile.profile_repeated_trips,
    "quality_by_month": profile.quality_by_month,
    "total_mismatch_by_month": profile.total_mismatch_by_month,
    "trip_time_anomalies_by_month": profile.trip_time_anomalies_by_month,
    "dedupe_trips": profile.dedupe_trips,
    "late_trips_by_month": movements.late_trips_by_month,
    "trips_under_way": movements.trips_under_way,
    "wait_for_next_pickup": movements.wait_for_next_pickup,
    "monthly_revenue_statement": fares.monthly_revenue_statement,
    "estimate_fares": fares.estimate_fares,
    "forecast_zone_demand": demand.forecast_zone_demand,
    "zone_demand_shifts": demand.zone_demand_shifts,
    "group_zones_by_rhythm": rhythms.group_zones_by_rhythm,
    "shareable_trips_by_zone": audits.shareable_trips_by_zone,
}

# Jobs that write their own output folder(s); they take it as ``output``,
# ``table`` or ``quarantine`` and are not saved again.
WRITING_JOBS = {
    "profile_trip_data": profile.profile_trip_data,
    "load_clean_trips": pipelines.load_clean_trips,
    "quarantine_rejected_trips": pipelines.quarantine_rejected_trips,
    "write_trips_by_month": pipelines.write_trips_by_month,
    "backfill_month": pipelines.backfill_month,
    "export_clean_trips_csv": pipelines.export_clean_trips_csv,
    "fare_per_mile_outliers": pipelines.fare_per_mile_outliers,
    "compact_trip_files": compaction.compact_trip_files,
    "reconcile_deliveries": audits.reconcile_deliveries,
    "run_question_set": pipelines.run_question_set,
}
