"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_trips
from farelens.operators.lookups import cross_zone_trips
from farelens.operators.ranking import rows_at_group_max, rows_at_max
from farelens.operators.windows import tumbling_window
from farelens.plans import summaries
from farelens.sources.tables import TripTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _no_python(text: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_cleaning_pushes_period_and_measures_into_the_scan(spark, sf001):
    text = plan(clean_trips(TripTables(spark, sf001).trips()))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(tpep_dropoff_datetime" in pushed and "LessThan(tpep_dropoff_datetime" in pushed
    for c in ("tip_amount", "tolls_amount", "trip_distance", "total_amount", "passenger_count", "fare_amount"):
        assert f"GreaterThanOrEqual({c},0.0)" in pushed
    _no_python(text)


def test_cross_zone_windows_broadcast_the_lookup_and_prune_columns(spark, sf001):
    tables = TripTables(spark, sf001)
    crossed = cross_zone_trips(clean_trips(tables.trips()), tables.zones())
    q3 = tumbling_window(crossed.select("tpep_dropoff_datetime", "trip_distance", "total_amount"), "tpep_dropoff_datetime")
    agg = q3.groupBy("window_start").agg(F.avg("trip_distance"))
    text = plan(agg)
    assert text.split("\n\n")[0].count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line and "tip_amount" in line][0]
    for unused in ("VendorID", "store_and_fwd_flag", "extra", "airport_fee"):
        assert unused not in read_schema
    _no_python(text)


def test_maxima_filter_in_place_without_a_window_over_rows(spark, sf001):
    trips = clean_trips(TripTables(spark, sf001).trips())
    monthly = trips.withColumns({"y": F.year("tpep_dropoff_datetime"), "m": F.month("tpep_dropoff_datetime")})
    text = plan(rows_at_group_max(monthly, ["y", "m"], "tolls_amount", max_groups=6))
    assert "Window" not in text and "BroadcastHashJoin" in text and "LeftSemi" in text
    overall = plan(rows_at_max(trips, "tip_amount"))
    assert "Window" not in overall and "Subquery" in overall


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    text = plan(summaries.route_trip_counts(spark, sf001))
    assert "partial_count" in text and "partial_sum" in text
    _no_python(text)


def test_trip_profile_reads_the_trips_once(spark, sf001):
    from farelens.plans.profile import trip_data_profile

    text = plan(trip_data_profile(spark, sf001))
    locations = [line for line in text.splitlines() if line.startswith("Location:")]
    assert locations and not any("taxi_trips.parquet" in line for line in locations)
    assert any("profile_by_month" in line for line in locations)  # the saved counts
    _no_python(text)


def test_month_filter_reaches_the_scan(spark, sf001):
    from farelens.plans import trips

    text = plan(trips.trips_in_month(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "2022-03-01" in pushed and "2022-04-01" in pushed


def test_windows_reach_the_scan_as_a_time_range(spark, sf001):
    from farelens.plans.summaries import raw_window_counts

    pushed = [line for line in plan(raw_window_counts(spark, sf001)).splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(tpep_dropoff_datetime" in p and "LessThan(tpep_dropoff_datetime" in p for p in pushed)


def test_borough_summaries_join_the_zones_twice(spark, sf001):
    from farelens.plans.summaries import borough_flows, borough_window_averages

    for job in (borough_flows, borough_window_averages):
        details = plan(job(spark, sf001)).split("\n\n")[0]
        assert details.count("BroadcastHashJoin") == 2
