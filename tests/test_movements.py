"""Late deliveries, trips under way and waits, on rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from farelens.operators.timelines import largest_before
from farelens.plans.movements import late_trips, trips_under_way, under_way, wait_for_next_pickup
from farelens.schema import DROPOFF, TRIP_SCHEMA
from tests.conftest import trip

NOON = datetime(2022, 3, 10, 12)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def ride(start: float, end: float, zone: int = 4, to: int = 1) -> tuple:
    return trip(tpep_pickup_datetime=at(start), tpep_dropoff_datetime=at(end), PULocationID=zone, DOLocationID=to)


def test_late_trips_are_held_against_earlier_deliveries(spark):
    day = 24 * 60
    rows = [(at(0), at(-10)), (at(0), at(-90)), (at(60), at(-40)), (at(60), at(50)), (at(60 + 3 * day), at(49)), (at(60 + 3 * day), at(3 * day)), (at(5 * day), at(3 * day))]
    found = late_trips(spark.createDataFrame(rows, f"received_at timestamp_ntz, {DROPOFF} timestamp_ntz")).collect()
    assert sorted((r[1], r[2]) for r in found if r[2] is not None) == [(at(-40), 0.5), (at(49), pytest.approx(1 / 60))]
    assert len(found) == len(rows)


def test_largest_before_matches_a_running_maximum(spark):
    rows = [(NOON + timedelta(hours=7 * (i * 37 % 50)), (i * 61) % 97) for i in range(120)]
    found = {r[0]: r[1] for r in largest_before(spark.createDataFrame(rows, "t timestamp_ntz, v long"), "t", "v", "before").collect()}
    assert found == {t: max((v for u, v in rows if u < t), default=None) for t, _ in rows}


def test_trips_under_way_by_hand(spark):
    rides = [
        ride(-20, 0),  # ends on the hour, so it is over by noon
        ride(-10, 10), ride(10, 20), ride(15, 30), ride(15, 15), ride(40, 30),
        ride(50, 190),  # spans the hour from 13 to 14, in which nothing else happens
        ride(5, 6, zone=9),
    ]
    found = {(r[0], r[1].hour): (r[2], r[3]) for r in under_way(spark.createDataFrame(rides, TRIP_SCHEMA)).collect()}
    assert found == {(4, 11): (2, 2), (4, 12): (4, 2), (4, 13): (1, 1), (4, 14): (1, 1), (4, 15): (1, 1), (9, 12): (1, 1)}


def test_trips_that_began_before_the_period(dataset, spark):
    long = trip(tpep_pickup_datetime=datetime(2021, 11, 1), tpep_dropoff_datetime=datetime(2022, 1, 1, 2, 30))
    found = trips_under_way(spark, dataset([long, long])).orderBy("hour_start").collect()
    assert [tuple(r)[1:] for r in found] == [(datetime(2022, 1, 1, h), 2, 2) for h in range(3)]


def test_wait_for_next_pickup_by_hand(dataset, spark):
    week = 7 * 24 * 60
    rides = [
        ride(0, 10, zone=1, to=2), ride(0, 10, zone=1, to=2),  # a repeated row stays repeated
        ride(5, 20, zone=2, to=1),  # a pick-up in zone 2 before those drop-offs
        ride(10.5, 30, zone=2, to=3),
        ride(week, week + 5, zone=1, to=3),
        ride(week + 6, week + 6, zone=3, to=3),  # its own pick-up counts
    ]
    found = wait_for_next_pickup(spark, dataset(rides)).orderBy(DROPOFF, "PULocationID").collect()
    waits = [None if r.wait_seconds is None else r.wait_seconds / 60 for r in found]
    assert waits == [0.5, 0.5, week - 20, week + 6 - 30, 1.0, 0.0]
    assert found[0].next_pickup_datetime == at(10.5)
