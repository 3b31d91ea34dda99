"""Groups of zones by weekly rhythm."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from farelens.plans.common import clean
from farelens.plans.rhythms import group_by_rhythm, group_zones_by_rhythm, zone_rhythms
from farelens.schema import TRIP_SCHEMA
from tests.conftest import trip


def nearest(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    return ((points[:, None] - means) ** 2).sum(axis=2)


def test_zones_of_one_rhythm_share_a_group(spark):
    sunday = datetime(2022, 2, 6)
    rows = [
        trip(PULocationID=10 * pattern + zone, tpep_pickup_datetime=sunday + timedelta(hours=30 * pattern + n % 2))
        for pattern in range(5) for zone in range(2) for n in range(2 * (pattern + 1 + zone))
    ]
    found = {r.PULocationID: (r.trips, r.group_number) for r in group_by_rhythm(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert found == {10 * p + z: (2 * (p + 1 + z), 5 - p) for p in range(5) for z in range(2)}
    rhythm = zone_rhythms(spark.createDataFrame(rows[:2], TRIP_SCHEMA)).first().rhythm
    assert rhythm == [0.5, 0.5] + [0.0] * 166
    assert group_by_rhythm(spark.createDataFrame([], TRIP_SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_are_close_and_settled(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    group_of = {r.PULocationID: r.group_number for r in group_zones_by_rhythm(spark, path).collect()}
    zones = zone_rhythms(clean(spark, path)).collect()
    points, weights = np.array([z.rhythm for z in zones]), np.array([z.trips for z in zones], float)
    groups = np.array([group_of[z.PULocationID] for z in zones]) - 1
    assert sorted(set(groups)) == [0, 1, 2, 3, 4] and len(group_of) == len(zones)

    def means(of: np.ndarray) -> np.ndarray:
        return np.array([np.average(points[of == g], axis=0, weights=weights[of == g]) for g in range(of.max() + 1)])

    apart = nearest(points, means(groups))
    own = apart[np.arange(len(zones)), groups]
    assert (own <= apart.min(axis=1) + 1e-9).all()
    single = weights @ nearest(points, means(np.zeros(len(zones), int)))[:, 0]
    best, random = single, np.random.default_rng(1)
    for _ in range(30):  # other groupings, from zones drawn at random
        centres = points[random.choice(len(points), 5, replace=False, p=weights / weights.sum())]
        for _ in range(30):
            near = nearest(points, centres).argmin(axis=1)
            centres = np.array([np.average(points[near == g], axis=0, weights=weights[near == g]) if (near == g).any() else centres[g] for g in range(5)])
        best = min(best, weights @ nearest(points, centres).min(axis=1))
    assert single - weights @ own >= 0.8 * (single - best)
