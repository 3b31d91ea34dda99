"""Refunds, shared rides and reconciliation, on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from farelens.plans.audits import MONEY_COLUMNS, cancel_refunds, reconcile_deliveries, with_shareable
from farelens.schema import TRIP_SCHEMA
from tests.conftest import BASE_TRIP, normalise, trip


def refund(**overrides) -> tuple:
    row = {**BASE_TRIP, **overrides}
    return trip(**{**overrides, **{c: None if row[c] is None else -row[c] for c in MONEY_COLUMNS}})


def test_refunds_cancel_one_charge_each(spark, tmp_path):
    nan = float("nan")
    kept = [
        refund(fare_amount=7.0),  # the second of two refunds
        trip(VendorID=2), refund(VendorID=1, extra=9.0),  # alike but for the provider or an amount
        trip(total_amount=0.0), trip(total_amount=nan), trip(passenger_count=None), trip(passenger_count=None),
    ]
    gone = [
        trip(fare_amount=7.0), refund(fare_amount=7.0), trip(passenger_count=None), refund(passenger_count=None),
        trip(passenger_count=nan, tolls_amount=-0.0, airport_fee=None), refund(passenger_count=nan, tolls_amount=-0.0, airport_fee=None),
    ]
    cancelled = str(tmp_path / "cancelled")

    def plain(rows) -> list:
        return normalise([tuple(v + 0.0 if isinstance(v, float) else v for v in r) for r in rows])

    left = cancel_refunds(spark.createDataFrame(kept + gone, TRIP_SCHEMA), cancelled)
    assert plain(left.collect()) == plain(kept)
    assert plain(spark.read.parquet(cancelled).collect()) == plain(gone)
    assert plain(cancel_refunds(left, str(tmp_path / "again")).collect()) == plain(kept)


def test_shareable_trips_by_hand(spark):
    midnight = datetime(2022, 3, 11)

    def ride(minutes: float, party: float | None, zone: int) -> tuple:
        return trip(tpep_pickup_datetime=midnight + timedelta(minutes=minutes), passenger_count=party, PULocationID=zone)

    rides = {
        ride(-3, 1.0, 1): True, ride(2, 3.0, 1): True, ride(2.5, 4.0, 1): False,  # across midnight
        ride(10, 1.0, 2): False, ride(15.1, 1.0, 2): False,  # too far apart
        ride(10, 2.0, 3): True, ride(10, 2.0, 3)[:-1] + (1.25,): True,  # at the same time
        ride(10, 0.0, 4): True, ride(12, 4.0, 4): True, ride(12, 5.0, 4): False, ride(12, float("nan"), 4): False, ride(12, None, 4): False,
    }
    found = with_shareable(spark.createDataFrame(list(rides), TRIP_SCHEMA)).collect()
    assert normalise(found) == normalise([(*r, shareable) for r, shareable in rides.items()])


def test_deliveries_are_matched_by_time(dataset, spark, tmp_path):
    first, second = datetime(2022, 3, 10, 12), datetime(2022, 3, 10, 13)
    folder = dataset([trip(tpep_dropoff_datetime=t) for t in (first, first, second, datetime(2002, 1, 1))])
    arrivals = [(i, first, t) for i, t in enumerate([first, second, second, datetime(2022, 3, 12)])]
    spark.createDataFrame(arrivals, "arrival_id long, received_at timestamp_ntz, tpep_dropoff_datetime timestamp_ntz").write.parquet(f"{folder}/trip_arrivals.parquet")
    days = reconcile_deliveries(spark, folder, str(tmp_path / "out"))
    assert sorted(map(tuple, days.collect())) == [(date(2002, 1, 1), 0, 1, 0, 1), (date(2022, 3, 10), 3, 3, 1, 1), (date(2022, 3, 12), 1, 0, 1, 0)]
    differences = spark.read.parquet(str(tmp_path / "out/differences"))
    assert {r.tpep_dropoff_datetime: (r.missing, r.surplus) for r in differences.collect()} == {
        first: (0, 1), second: (1, 0), datetime(2002, 1, 1): (0, 1), datetime(2022, 3, 12): (1, 0)
    }
