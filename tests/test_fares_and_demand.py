"""Fare estimates, the revenue statement, demand forecasts and demand shifts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_trips
from farelens.plans.demand import PERIOD_COST, demand_shifts, forecast_demand, forecast_zone_demand, level_periods
from farelens.plans.fares import estimate_fares, revenue_statement
from farelens.schema import DROPOFF, TRIP_COLUMNS, TRIP_SCHEMA
from farelens.sources.tables import TripTables
from tests.conftest import trip


def test_revenue_by_hand(spark):
    rows = [
        trip(total_amount=10.0), trip(total_amount=10.0), trip(total_amount=2.25, VendorID=2), trip(total_amount=-4.0), trip(total_amount=-4.0, VendorID=2),
        trip(total_amount=float("nan"), tpep_dropoff_datetime=datetime(2023, 1, 1)), trip(total_amount=float("nan"), tpep_dropoff_datetime=datetime(2023, 1, 1)),
    ]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in revenue_statement(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    odd = [found.pop((2023, 1, vendor)) for vendor in (1, None)]
    assert found == {(2022, 3, 1): (1, 1, 10.0, -4.0, 6.0), (2022, 3, 2): (1, 1, 2.25, -4.0, -1.75), (2022, 3, None): (2, 2, 12.25, -8.0, 4.25)}
    assert all(r[:2] == (1, 0) and r[2] != r[2] and r[3] == 0 and r[4] != r[4] for r in odd)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_fares_are_estimated_closely(spark, data_root, folder):
    """A quarter of the error that one median fare for all trips makes."""
    source = f"{data_root}/{folder}"
    clean = clean_trips(TripTables(spark, source).trips())
    june = F.col(DROPOFF) >= F.lit("2022-06-01").cast("timestamp_ntz")
    usual = clean.where(~june & ~F.isnan("fare_amount")).agg(F.median("fare_amount")).first()[0]
    estimated = estimate_fares(spark, source)
    error, plain = estimated.where(~F.isnan("fare_amount")).agg(
        F.avg(F.abs(F.col("estimated_fare") - F.col("fare_amount"))), F.avg(F.abs(F.col("fare_amount") - usual))
    ).first()
    assert error <= plain / 4
    assert estimated.columns == [*TRIP_COLUMNS, "estimated_fare"]
    assert estimated.where("estimated_fare IS NULL OR isnan(estimated_fare)").count() == 0
    assert estimated.drop("estimated_fare").exceptAll(clean.where(june)).count() == 0 == clean.where(june).count() - estimated.count()


def test_estimates_use_no_june_fare_and_withstand_absurd_trips(dataset, spark):
    def at(day: datetime, miles: float, minutes: int, **other) -> tuple:
        fare = other.pop("fare_amount", 3 + 2 * miles + 0.5 * minutes)
        return trip(tpep_pickup_datetime=day, tpep_dropoff_datetime=day + timedelta(minutes=minutes), trip_distance=miles, fare_amount=fare, **other)

    draw = random.Random(1)
    march, june = datetime(2022, 3, 1), datetime(2022, 6, 9)
    rows = [at(march, draw.randint(1, 90) / 10, draw.randint(2, 40)) for _ in range(2000)]
    rows += [at(march, 250_000.0, 10, fare_amount=12.0), at(march, 2.0, 5, fare_amount=9e5), at(march, float("nan"), 9, fare_amount=8.0)]
    rows += [at(june, 4.0, 20, fare_amount=777.0), at(june, 90_000.0, 20), at(june, 4.0, -5), at(june, float("nan"), 0, RatecodeID=float("nan"))]
    found = [r.estimated_fare for r in estimate_fares(spark, dataset(rows)).orderBy("fare_amount", "trip_distance").collect()]
    assert pytest.approx(21.0, abs=0.2) in found
    assert len(found) == 4 and all(5 < x < 40 for x in found)


def test_no_earlier_trips_give_no_fare(dataset, spark):
    late = datetime(2022, 6, 9)
    assert [r.estimated_fare for r in estimate_fares(spark, dataset([trip(tpep_dropoff_datetime=late)])).collect()] == [0.0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_demand_is_forecast_closely(spark, data_root, folder):
    found = forecast_zone_demand(spark, f"{data_root}/{folder}")
    row = found.agg(
        F.avg((F.col("forecast") - F.col("trips")) ** 2).alias("error"), F.avg("trips").alias("n"), F.avg(F.col("trips") ** 2).alias("nn"),
        F.count_if(~(F.col("forecast") >= 0)).alias("bad"), F.count(F.lit(1)).alias("rows"), F.count_distinct("PULocationID").alias("zones"),
    ).first()
    assert row.error <= 1.5 * row.n + 0.05 * row.nn
    assert row.bad == 0 and row.rows == 720 * row.zones


def test_a_weekly_rhythm_is_forecast(spark):
    start = datetime(2022, 6, 1)
    weekly = [trip(tpep_pickup_datetime=start + timedelta(weeks=-w, hours=5, minutes=m)) for w in range(1, 21) for m in range(3)]
    other = [trip(PULocationID=7, tpep_pickup_datetime=start + timedelta(hours=1)), trip(PULocationID=8, tpep_pickup_datetime=datetime(2021, 12, 31))]
    june = [trip(tpep_pickup_datetime=start + timedelta(hours=6))] * 2
    found = forecast_demand(spark.createDataFrame(weekly + other + june, TRIP_SCHEMA), "2022-06-01", 200).collect()
    assert {r.PULocationID for r in found} == {4} and len(found) == 200
    assert {r.hour_start: r.forecast for r in found if r.forecast} == {start + timedelta(hours=h): pytest.approx(3) for h in (5, 173)}
    assert {r.hour_start: r.trips for r in found if r.trips} == {start + timedelta(hours=6): 2}


def by_brute_force(demand: list[int]) -> list[tuple[int, int]]:
    n = len(demand)
    price = Fraction(PERIOD_COST * sum((b - a) ** 2 for a, b in zip(demand, demand[1:], strict=False)), n - 1)
    options = []
    for periods in range(1, n + 1):
        for cuts in combinations(range(1, n), periods - 1):
            parts = [demand[a:b] for a, b in zip((0, *cuts), (*cuts, n), strict=True)]
            cost = sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) for p in parts) + price * periods
            options.append((cost, periods, cuts))
    cuts = min(options)[2]
    return [(a, b - 1) for a, b in zip((0, *cuts), (*cuts, n), strict=True)]


def test_periods_match_brute_force():
    draw = random.Random(2)
    cases = [[5] * 8, [0, 0, 0, 9, 9, 9], [1, 2], *([draw.choice([0, 1, 2, 20, 21]) for _ in range(9)] for _ in range(60))]
    cases += [[draw.choice([3, 4])] * draw.randint(1, 5) + [draw.choice([40, 41, 3])] * draw.randint(1, 5) for _ in range(40)]
    for demand in cases:
        assert level_periods(demand) == (by_brute_force(demand) if len(demand) > 1 else [(0, 0)]), demand


def test_a_lasting_shift_is_found(spark):
    rows = [
        trip(tpep_pickup_datetime=datetime(2022, 1, 3, 8) + timedelta(weeks=w), PULocationID=zone)
        for w in range(25) for zone in (4, 5) for _ in range((10 if zone == 5 or w < 12 else 30) + w % 2)
    ]
    found = sorted(tuple(r) for r in demand_shifts(spark.createDataFrame(rows, TRIP_SCHEMA)).collect())
    shift = date(2022, 1, 3) + timedelta(weeks=12)
    assert [r[:3] for r in found] == [(4, date(2022, 1, 3), shift - timedelta(days=1)), (4, shift, date(2022, 6, 26)), (5, date(2022, 1, 3), date(2022, 6, 26))]
    assert found[0][3] == 10.5
