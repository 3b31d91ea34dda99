"""Approximate jobs stay within their stated error bounds of exact answers."""

from __future__ import annotations

import pytest

from farelens.plans import approx
from tests.conftest import duck

CLEAN = """WITH clean AS (SELECT * FROM taxi_trips
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2022-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01'
    AND tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
    AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """Whether ``got`` is a value of ``values`` whose ascending rank lies
    within q*n +- 0.01*n."""
    n = len(values)
    ordered = sorted(values)
    if got not in ordered:
        return False
    lo = ordered.index(got) + 1
    hi = n - ordered[::-1].index(got)
    return lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n


def test_distinct_routes_within_five_percent(spark, folder):
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(folder).sql(
            f"""{CLEAN} SELECT year(tpep_dropoff_datetime), month(tpep_dropoff_datetime),
                count(DISTINCT (PULocationID, DOLocationID)) FROM clean GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_routes_by_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_median_distance_rank_within_one_percent(spark, folder):
    con = duck(folder)
    rows = con.sql(
        f"""{CLEAN} SELECT time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2022-01-01') AS w,
            list(trip_distance) FROM clean GROUP BY 1"""
    ).fetchall()
    exact = {w: vals for w, vals in rows}
    got = approx.approx_median_distance_by_window(spark, folder).collect()
    assert {r["window_start"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["window_start"]]
        assert r["trips"] == len(vals)
        assert _rank_ok(vals, r["p50_trip_distance"], 0.5)


def test_tip_pct_quantiles_rank_within_one_percent(spark, folder):
    rows = duck(folder).sql(
        f"""{CLEAN} SELECT dayofweek(tpep_dropoff_datetime) + 1, list(tip_amount / fare_amount * 100)
            FROM clean WHERE fare_amount <> 0 GROUP BY 1"""
    ).fetchall()
    exact = dict(rows)
    got = approx.approx_tip_pct_quantiles_by_weekday(spark, folder).collect()
    assert {r["dropoff_day"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["dropoff_day"]]
        assert _rank_ok(vals, r["p50_tip_to_fare_pct"], 0.5)
        assert _rank_ok(vals, r["p90_tip_to_fare_pct"], 0.9)


def test_heavy_pickup_zones(spark, folder):
    counts = dict(duck(folder).sql(f"{CLEAN} SELECT PULocationID, count(*) FROM clean GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approx.approx_top_pickup_zones(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert all(counts[k] >= 0.015 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)
