"""Profiles, derived columns and merged means with expected values written by
hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from farelens.plans import profile, summaries, trips
from farelens.schema import SPARSE_COLUMNS
from farelens.sources.tables import read_zone_lookup_inferred
from tests.conftest import trip


@pytest.fixture
def folder(dataset) -> str:
    """Six made-up trips: a repeated clean one, one without its sparse columns,
    one with negative money, one of another year, and one to another zone."""
    return dataset(
        [
            trip(),
            trip(),
            trip(**dict.fromkeys(SPARSE_COLUMNS)),
            trip(fare_amount=-1.0, tip_amount=-2.0, passenger_count=float("nan")),
            trip(tpep_dropoff_datetime=datetime(2008, 12, 31, 23, 59), RatecodeID=None),
            trip(tpep_dropoff_datetime=datetime(2022, 3, 16, 23, 59, 59), trip_distance=5.0, total_amount=20.0, fare_amount=8.0),
        ]
    )


def test_counts_of_rows(spark, folder):
    assert [tuple(r) for r in profile.profile_row_count(spark, folder).collect()] == [("taxi_trips", 6), ("taxi_zones", 5)]
    assert tuple(profile.profile_clean_count(spark, folder).first()) == (6, 3)
    assert tuple(profile.profile_repeated_trips(spark, folder).first()) == (6, 5, 1)
    assert tuple(profile.profile_co_missing(spark, folder).first()) == (1,)


def test_histograms(spark, folder):
    assert sorted(tuple(r) for r in profile.profile_year_histogram(spark, folder).collect()) == [(2008, 1), (2022, 5)]
    assert sorted(tuple(r) for r in profile.profile_month_histogram(spark, folder).collect()) == [(3, 5), (12, 1)]


def test_missing_and_negative_values(spark, folder):
    missing = {c: n for c, n in profile.profile_missing(spark, folder).first().asDict().items() if n}
    assert missing == {**dict.fromkeys(SPARSE_COLUMNS, 1), "passenger_count": 2, "RatecodeID": 2}
    assert {c: n for c, n in profile.profile_negatives(spark, folder).first().asDict().items() if n} == {"fare_amount": 1, "tip_amount": 1}


def test_repeated_zone_names(spark, folder):
    repeats = [tuple(r) for r in summaries.zone_name_repeats(spark, folder, 2).collect()]
    assert repeats == [("Corona", 2), (None, 1)]


def test_derived_columns(spark, folder):
    names = ["dropoff_year", "dropoff_month", "dropoff_weekday", "dropoff_hour", "tip_to_fare_pct"]
    found = sorted(tuple(r) for r in trips.trips_with_calendar(spark, folder).select(*names).collect())
    assert found == [(2022, 3, 4, 23, 25.0), (2022, 3, 5, 12, 20.0), (2022, 3, 5, 12, 20.0)]


def test_means_from_merged_sums(spark, folder):
    found = [tuple(r) for r in summaries.window_means_from_sums(spark, folder).collect()]
    assert found == [(datetime(2022, 3, 2), datetime(2022, 3, 17), 3.0, pytest.approx((12.8 + 12.8 + 20) / 3))]


def test_inferred_zone_types(spark, tmp_path):
    for name, last, kind in [("numbers", "2", "int"), ("text", "2b", "string")]:
        path = tmp_path / f"{name}.csv"
        path.write_text(f'LocationID,Borough,Zone,service_zone\n1,Queens,"A, B",\n{last},,C,Boro Zone\n')
        zones = read_zone_lookup_inferred(spark, str(path))
        assert dict(zones.dtypes) == {"LocationID": kind, "Borough": "string", "Zone": "string", "service_zone": "string"}
        first, second = (1, 2) if kind == "int" else ("1", "2b")
        assert [tuple(r) for r in zones.collect()] == [(first, "Queens", "A, B", None), (second, None, "C", "Boro Zone")]
