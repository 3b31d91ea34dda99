"""Groups of pick-up zones whose demand follows the same weekly rhythm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.plans.common import clean
from farelens.schema import PICKUP
from farelens.sources.workspace import new_run_dir

GROUPS = 5
#: Random starts from which groups are sought, each in a task of its own; the
#: closest grouping wins.
STARTS = 32


def zone_rhythms(trips: DataFrame) -> DataFrame:
    """PULocationID, trips and rhythm: the share of a zone's trips in each of the
    168 hours of the week, from Sunday midnight, by pick-up."""
    week_hour = (F.dayofweek(PICKUP) - 1) * 24 + F.hour(PICKUP)
    counts = trips.groupBy("PULocationID", week_hour.alias("week_hour")).agg(F.count(F.lit(1)).alias("n"))
    zones = counts.groupBy("PULocationID").agg(
        F.sum("n").alias("trips"), F.map_from_entries(F.collect_list(F.struct("week_hour", "n"))).alias("by_hour")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(167)), lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)) / F.col("trips")
    )
    return zones.select("PULocationID", "trips", share.alias("rhythm"))


def settle(points: np.ndarray, weights: np.ndarray, groups: int, seed: int) -> tuple[np.ndarray, float]:
    """The group of each weighted point, and the weighted sum of squared distances
    from the groups' means.

    Starts from groups around points drawn at random, then makes the move of one
    point that helps most, until none does.  No point is then nearer to another
    group's mean, and no group is empty.
    """
    n, groups = len(points), min(groups, len(points))
    drawn = np.random.default_rng(seed).choice(n, groups, replace=False)
    squares, every = (points**2).sum(axis=1), np.arange(n)

    def distances(means: np.ndarray) -> np.ndarray:
        return np.maximum(squares[:, None] - 2 * points @ means.T + (means**2).sum(axis=1), 0)

    group = distances(points[drawn]).argmin(axis=1)
    group[drawn] = np.arange(groups)
    while True:
        shares = (group[:, None] == np.arange(groups)) * weights[:, None]
        sizes = shares.sum(axis=0)
        apart = distances(shares.T @ points / sizes[:, None])
        own, left = apart[every, group], sizes[group] - weights
        gained = np.where(left > 0, weights * own * sizes[group] / np.maximum(left, 1), 0)
        gains = gained[:, None] - weights[:, None] * apart * sizes / (sizes + weights[:, None])
        gains[every, group] = 0
        point, target = np.unravel_index(gains.argmax(), gains.shape)
        if gains[point, target] <= 1e-9:
            return group, float(weights @ own)
        group[point] = target


def group_by_rhythm(trips: DataFrame, groups: int = GROUPS) -> DataFrame:
    """PULocationID, trips and group_number of each pick-up zone; group 1 has the
    most trips.

    Every zone counts as much as it has trips, and lies nearest to the mean rhythm
    of its own group.  With fewer zones than ``groups``, each is a group.
    """
    spark = trips.sparkSession
    path = new_run_dir(spark, "zone_rhythms")
    zone_rhythms(trips).write.parquet(path)
    zones = spark.read.parquet(path)

    def seek(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One start; one row a zone."""
        rows = rows.sort_values("PULocationID")
        group, cost = settle(np.stack(rows["rhythm"]), rows["trips"].to_numpy(float), groups, key[0])
        return rows[["PULocationID", "trips"]].assign(start=key[0], cost=cost, group=group)

    starts = zones.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(STARTS)))).groupBy("start")
    found = starts.applyInPandas(seek, "PULocationID long, trips long, start int, cost double, group int")
    path = new_run_dir(spark, "zone_groupings")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    best = found.agg(F.min(F.struct("cost", "start")).alias("best")).select("best.start")
    placed = found.join(F.broadcast(best), "start")  # one row
    largest_first = Window.orderBy(F.desc("group_trips"), "first_zone")  # one row a group
    numbers = (
        placed.groupBy("group").agg(F.sum("trips").alias("group_trips"), F.min("PULocationID").alias("first_zone"))
        .select("group", F.row_number().over(largest_first).alias("group_number"))
    )
    return placed.join(numbers, "group").select("PULocationID", "trips", "group_number")


def group_zones_by_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five groups of pick-up zones to plan taxis for, by the rhythm of their
    clean trips."""
    return group_by_rhythm(clean(spark, data_dir))
