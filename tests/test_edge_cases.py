"""Hand-built rows for the rules that are easiest to get wrong."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_trips, rejected_trips
from farelens.operators.ranking import rows_at_group_max
from farelens.plans import pipelines, profile, questions, summaries, trips
from farelens.schema import LOCAL_ZONE, TRIP_SCHEMA
from farelens.sources.tables import read_trip_files
from tests.conftest import trip


def _ts(*args) -> datetime:
    return datetime(*args)


def test_period_bounds_are_half_open(spark, dataset):
    times = [_ts(2021, 12, 31, 23, 59, 59), _ts(2022, 1, 1), _ts(2022, 6, 30, 23, 59, 59), _ts(2022, 7, 1)]
    folder = dataset([trip(tpep_dropoff_datetime=t, tpep_pickup_datetime=t) for t in times])
    kept = sorted(r[0] for r in trips.clean_trips(spark, folder).select("tpep_dropoff_datetime").collect())
    assert kept == [_ts(2022, 1, 1), _ts(2022, 6, 30, 23, 59, 59)]


def test_cleaning_drops_null_keeps_zero_and_nan(spark, dataset):
    folder = dataset([trip(passenger_count=v) for v in [None, -1.0, 0.0, float("nan")]])
    kept = [r[0] for r in trips.clean_trips(spark, folder).select("passenger_count").collect()]
    assert len(kept) == 2
    assert 0.0 in kept and any(math.isnan(v) for v in kept)


def test_cleaning_is_idempotent_and_rejects_complete_the_input(spark, dataset):
    rows = [trip(passenger_count=v) for v in [None, -1.0, 0.0]] + [trip(tpep_dropoff_datetime=_ts(2023, 1, 1))]
    rows += [trip(tip_amount=-1.0, fare_amount=-1.0), trip()]
    df = read_trip_files(spark, dataset(rows) + "/taxi_trips.parquet")
    once = clean_trips(df)
    assert sorted(clean_trips(once).collect()) == sorted(once.collect())
    rejects = rejected_trips(df)
    assert once.count() + rejects.count() == df.count()
    reasons = sorted(r[0] for r in rejects.select("reject_reason").collect())
    assert reasons == ["passenger_count", "passenger_count", "period", "tip_amount"]


def test_max_tip_keeps_ties_and_only_the_named_zone_in_march(spark, dataset):
    march = _ts(2022, 3, 5, 10)
    april = _ts(2022, 4, 5, 10)
    rows = [
        trip(tip_amount=9.0, DOLocationID=1, tpep_dropoff_datetime=march),
        trip(tip_amount=9.0, DOLocationID=1, tpep_dropoff_datetime=march),
        trip(tip_amount=4.0, DOLocationID=1, tpep_dropoff_datetime=march),
        trip(tip_amount=50.0, DOLocationID=4, tpep_dropoff_datetime=march),
        trip(tip_amount=50.0, DOLocationID=1, tpep_dropoff_datetime=april),
    ]
    result = questions.max_tip_in_zone(spark, dataset(rows)).collect()
    assert [r["tip_amount"] for r in result] == [9.0, 9.0]


def test_max_tip_without_candidates_is_empty(spark, dataset):
    rows = [trip(DOLocationID=4), trip(DOLocationID=1, tpep_dropoff_datetime=_ts(2022, 4, 2))]
    assert questions.max_tip_in_zone(spark, dataset(rows)).count() == 0


def test_month_max_toll_keeps_ties_and_skips_toll_free_months(spark, dataset):
    jan, feb = _ts(2022, 1, 10), _ts(2022, 2, 10)
    rows = [trip(tolls_amount=v, tpep_dropoff_datetime=jan) for v in [0.0, 6.0, 6.0]]
    rows += [trip(tolls_amount=0.0, tpep_dropoff_datetime=feb) for _ in range(2)]
    result = questions.max_tolls_per_month(spark, dataset(rows)).collect()
    assert [(r["tpep_dropoff_datetime"].month, r["tolls_amount"]) for r in result] == [(1, 6.0), (1, 6.0)]


def test_group_whose_values_are_all_null_gives_no_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", 1.0)], "g string, v double")
    assert sorted(tuple(r) for r in rows_at_group_max(df, ["g"], "v", max_groups=2).collect()) == [("b", 1.0), ("b", 1.0)]


def test_local_clock_moves_late_june_drop_off_into_july(spark, dataset):
    t = _ts(2022, 6, 30, 22)
    df = read_trip_files(spark, dataset([trip(tpep_dropoff_datetime=t)]) + "/taxi_trips.parquet")
    assert clean_trips(df).count() == 1
    assert clean_trips(df, zone=LOCAL_ZONE).count() == 0


def test_cross_zone_compares_names_not_ids(spark, dataset):
    routes = [(2, 3), (2, 2), (2, 4), (2, 5), (2, 99), (None, 4)]
    folder = dataset([trip(PULocationID=p, DOLocationID=d) for p, d in routes])
    result = [(r[0], r[1]) for r in trips.cross_zone_trips(spark, folder).select("PULocationID", "DOLocationID").collect()]
    assert result == [(2, 4)]


def test_window_edges(spark, dataset):
    times = [_ts(2022, 1, 15, 23, 59, 59), _ts(2022, 1, 16)]
    folder = dataset([trip(tpep_dropoff_datetime=t, PULocationID=2, DOLocationID=4) for t in times])
    starts = [r["window_start"] for r in questions.window_averages(spark, folder).collect()]
    assert starts == [_ts(2022, 1, 1), _ts(2022, 1, 16)]


def test_daylight_saving_shifts_local_window_labels(spark, dataset):
    folder = dataset([trip(tpep_dropoff_datetime=_ts(2022, 4, 5, 12), PULocationID=2, DOLocationID=4)])
    stored = questions.window_averages(spark, folder).first()
    local = questions.window_averages_local(spark, folder).first()
    assert stored["window_start"] == _ts(2022, 4, 1)
    assert local["window_start"] == _ts(2022, 4, 1, 1)
    assert local["window_end"] == _ts(2022, 4, 16, 1)


def test_peak_hours_ties_go_to_the_earlier_hour(spark, dataset):
    sunday = [_ts(2022, 1, 2, h) for h in (1, 2, 3, 4)]
    rows = [trip(tpep_dropoff_datetime=t, passenger_count=p) for t, p in zip(sunday, [6.0, 6.0, 6.0, 9.0])]
    result = [(r[0], r[1], r[2]) for r in questions.peak_hours(spark, dataset(rows)).collect()]
    assert result == [(1, 4, 9.0), (1, 1, 6.0), (1, 2, 6.0)]


def test_peak_hours_rank_a_maximum_not_a_sum(spark, dataset):
    rows = [trip(tpep_dropoff_datetime=_ts(2022, 1, 3, 8), passenger_count=3.0) for _ in range(3)]
    rows.append(trip(tpep_dropoff_datetime=_ts(2022, 1, 3, 9), passenger_count=4.0))
    result = questions.peak_hours(spark, dataset(rows)).collect()
    assert [r["dropoff_hour"] for r in result] == [9, 8]


def test_zero_fare_gives_no_ratio_and_no_error(spark, dataset):
    day = _ts(2022, 1, 3, 10)
    rows = [trip(tpep_dropoff_datetime=day, tip_amount=t, fare_amount=f) for t, f in [(1.0, 10.0), (10.0, 20.0), (5.0, 0.0)]]
    result = questions.top_tip_weekdays(spark, dataset(rows)).collect()
    assert len(result) == 1 and abs(result[0]["avg_tip_to_fare_pct"] - 30.0) < 1e-9


def test_missing_counts_look_at_types(spark, dataset):
    rows = [
        trip(trip_distance=1.0, store_and_fwd_flag="N"),
        trip(trip_distance=None, store_and_fwd_flag=None),
        trip(trip_distance=float("nan"), store_and_fwd_flag="NaN"),
    ]
    r = profile.profile_missing(spark, dataset(rows)).first()
    assert r["trip_distance"] == 2 and r["store_and_fwd_flag"] == 1


def test_bad_zone_id_matches_nothing_without_error(spark, dataset):
    zones = [("1", "Manhattan", "Battery Park", "Yellow Zone"), ("x", "Queens", "Battery Park", "Boro Zone")]
    folder = dataset([trip(DOLocationID=1)], zones)
    typed = trips.read_zone_lookup_typed(spark, folder).collect()
    assert sorted([r["LocationID"] for r in typed], key=repr) == sorted([1, None], key=repr)
    assert trips.trips_to_zone(spark, folder).count() == 1


def test_weekday_and_day_of_month_readings_differ(spark, dataset):
    rows = [trip(tpep_dropoff_datetime=_ts(2022, 1, d, 10)) for d in (3, 10)]
    folder = dataset(rows)
    assert questions.top_tip_weekdays(spark, folder).count() == 1
    assert questions.top_tip_days(spark, folder).count() == 2


def test_means_do_not_depend_on_partitioning(spark, sf001):
    df = read_trip_files(spark, f"{sf001}/taxi_trips.parquet")
    one = questions.month_day_tip_pct(clean_trips(df.coalesce(1)))
    many = questions.month_day_tip_pct(clean_trips(df.repartition(8)))
    a = {(r[0], r[1]): r[2] for r in one.collect()}
    b = {(r[0], r[1]): r[2] for r in many.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(tuple(r) for r in questions.window_averages_local(spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted(tuple(r) for r in questions.window_averages_local(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == tokyo and len(ny) == 13


def test_dedupe_copies_sum_to_row_count(spark, sf001):
    df = profile.dedupe_trips(spark, sf001)
    total = df.agg(F.sum("copies")).first()[0]
    assert total == read_trip_files(spark, f"{sf001}/taxi_trips.parquet").count()
    assert df.schema.fields[:19] == TRIP_SCHEMA.fields


def test_local_period_as_utc_range_equals_exact_conversion(spark):
    from farelens.functions.calendar import in_local_period, in_period, local_clock

    # Every 10 minutes across both 2022 daylight-saving changes in Athens.
    df = spark.sql(
        "SELECT explode(sequence(TIMESTAMP_NTZ '2022-03-26 20:00:00', TIMESTAMP_NTZ '2022-03-27 06:00:00', "
        "INTERVAL 10 MINUTES)) AS t UNION ALL SELECT explode(sequence(TIMESTAMP_NTZ '2022-10-29 20:00:00', "
        "TIMESTAMP_NTZ '2022-10-30 06:00:00', INTERVAL 10 MINUTES))"
    )
    bounds = [
        ("2022-03-27 02:00:00", "2022-03-27 05:00:00"),
        ("2022-10-30 01:30:00", "2022-10-30 05:00:00"),
        ("2022-10-30 03:30:00", "2022-10-30 05:00:00"),
        ("2022-03-27 03:30:00", "2022-10-30 03:10:00"),
    ]
    for start, end in bounds:
        fast = df.filter(in_local_period("t", start, end, LOCAL_ZONE)).count()
        exact = df.filter(in_period(local_clock("t", LOCAL_ZONE), start, end)).count()
        assert fast == exact, (start, end)


def test_nan_is_the_largest_tip_and_passenger_count(spark, dataset):
    nan = float("nan")
    rows = [trip(tip_amount=v) for v in (3.0, nan, nan, 7.0)]
    rows += [trip(tpep_dropoff_datetime=_ts(2022, 1, 2, 5), passenger_count=nan)]
    rows += [trip(tpep_dropoff_datetime=_ts(2022, 1, 2, 6), passenger_count=6.0)]
    folder = dataset(rows)
    assert math.isnan(trips.max_tip_overall(spark, folder).first()["max_tip"])
    at_max = [r["tip_amount"] for r in trips.rows_at_max_tip(spark, folder).collect()]
    assert len(at_max) == 2 and all(math.isnan(v) for v in at_max)
    sunday = [r for r in questions.peak_hours(spark, folder).collect() if r["dropoff_day"] == 1]
    assert sunday[0]["dropoff_hour"] == 5 and math.isnan(sunday[0]["max_passenger_count"])


def test_empty_input_gives_null_maximum_and_no_rows(spark, dataset):
    folder = dataset([trip(tpep_dropoff_datetime=_ts(2023, 5, 1))])
    assert trips.max_tip_overall(spark, folder).collect()[0]["max_tip"] is None
    assert trips.rows_at_max_tip(spark, folder).count() == 0
    assert questions.max_tolls_per_month(spark, folder).count() == 0


def test_dedupe_keeps_negative_zero_as_stored(spark, dataset):
    rows = [trip(extra=-0.0, tip_amount=-0.0), trip(extra=-0.0, tip_amount=-0.0), trip(extra=0.0)]
    out = profile.dedupe_trips(spark, dataset(rows)).collect()
    signs = sorted((math.copysign(1.0, r["extra"]), r["copies"]) for r in out)
    assert signs == [(-1.0, 2), (1.0, 1)]


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    from farelens.plans import summaries

    jobs = [
        questions.top_tip_weekdays,
        profile.profile_missing,
        trips.trips_with_pickup_zone,
        summaries.tip_pct_by_payment_type,
        summaries.validate_trip_codes,
    ]
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = [sorted(map(repr, job(spark, odd).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


def test_month_ranges_equal_calendar_month_on_both_clocks(spark):
    from farelens.functions.calendar import in_month, local_clock

    df = spark.sql(
        "SELECT explode(sequence(TIMESTAMP_NTZ '2021-12-31 18:00:00', TIMESTAMP_NTZ '2022-07-01 06:00:00', "
        "INTERVAL 37 MINUTES)) AS t"
    )
    start, end = "2022-01-01 00:00:00", "2022-07-01 00:00:00"
    for m in (1, 3, 6, 10):
        for zone in (None, LOCAL_ZONE):
            clock = F.col("t") if zone is None else local_clock("t", zone)
            exact = df.filter((clock >= F.lit(start).cast("timestamp_ntz")) & (clock < F.lit(end).cast("timestamp_ntz")))
            exact = exact.filter(F.month(clock) == m).count()
            assert df.filter(in_month("t", m, start, end, zone)).count() == exact, (m, zone)


def test_zone_pair_skew_by_hand(spark, dataset):
    folder = dataset([trip(PULocationID=4, DOLocationID=d) for d in (3, 3, 2, 2, 1)] + [trip(PULocationID=7, DOLocationID=7)] * 3)
    rows = sorted(map(tuple, summaries.zone_pair_skew_report(spark, folder).collect()))
    assert rows == [(4, 5, 0.625, 2, 2, 0.4), (7, 3, 0.375, 7, 3, 1.0)]


def test_fare_per_mile_outliers_by_hand(spark, dataset, tmp_path):
    nan = float("nan")
    fares = [(2.4, 1.0), (2.5, 1.0), (100.0, 1.0), (101.0, 1.0), (50.0, 0.0), (0.0, 0.0), (nan, 1.0)]
    folder, output = dataset([trip(fare_amount=f, trip_distance=d) for f, d in fares]), str(tmp_path / "outliers")
    counts = pipelines.fare_per_mile_outliers(spark, folder, output=output).collect()
    assert [tuple(r) for r in counts] == [(1.0, 2022, 3, 7, 1, 1)]
    assert sorted(r.fare_per_mile for r in spark.read.parquet(f"{output}/trips").collect()) == [2.4, 101.0]


def test_group_counts_and_means_by_hand(spark, dataset):
    """Two trips in January, one in March; the fourth is a refund."""
    january, march = _ts(2022, 1, 3, 9), _ts(2022, 3, 3, 9)  # a Monday and a Thursday
    folder = dataset(
        [
            trip(tpep_dropoff_datetime=january, trip_distance=1.0, total_amount=10.0, PULocationID=2),
            trip(tpep_dropoff_datetime=january, trip_distance=3.0, total_amount=20.0, PULocationID=2),
            trip(tpep_dropoff_datetime=march, trip_distance=5.0, total_amount=30.0, PULocationID=1),
            trip(tpep_dropoff_datetime=march, total_amount=-30.0, PULocationID=1),
        ]
    )
    months = sorted(map(tuple, summaries.monthly_trip_summary(spark, folder).collect()))
    assert months == [(2022, 1, 2, 2.0, 15.0), (2022, 3, 1, 5.0, 30.0)]
    assert sorted(map(tuple, summaries.weekday_hour_trip_counts(spark, folder).collect())) == [(2, 9, 2), (5, 9, 1)]
    top = summaries.top_pickup_zones(spark, folder, n=1).collect()
    assert [(r.PULocationID, r.trips, round(r.share, 6), r.position) for r in top] == [(2, 2, 0.666667, 1)]
    windows = summaries.raw_window_counts(spark, folder).collect()
    assert [(r.window_start, r.trips) for r in windows] == [(_ts(2022, 1, 1), 2), (_ts(2022, 3, 2), 2)]
    named = trips.trips_with_pickup_zone(spark, folder)
    assert sorted(r[-1] for r in named.collect()) == ["Battery Park", "Corona", "Corona"]
