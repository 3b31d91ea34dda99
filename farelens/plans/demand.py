"""Jobs on the demand of pick-up zones: a forecast and lasting shifts."""

from __future__ import annotations

from datetime import timedelta
from math import lcm

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import hours_after, in_period, ntz, parse_wall_clock, seconds_between
from farelens.plans.common import clean
from farelens.schema import PERIOD_START, PICKUP

#: Whole weeks that the weekly rhythm is learned from, and those that tell the
#: present level of demand.
RHYTHM_WEEKS = 20
LEVEL_WEEKS = 4
#: Trips that a zone's level must outweigh before it moves the forecast.
LEVEL_DAMPING = 10


def _hour_of(start: str) -> Column:
    """Whole hours from ``start`` to the pick-up."""
    return F.floor(seconds_between(ntz(start), F.col(PICKUP)) / 3600).cast("int")


def forecast_demand(trips: DataFrame, start: str, hours: int, known_since: str = PERIOD_START) -> DataFrame:
    """Forecast the pick-ups of each zone for ``hours`` hours from ``start``:
    PULocationID, hour_start, trips (what happened) and forecast.

    The forecast is the zone's mean for the hour of the week, times the change of
    its level in the last weeks.  It reads no pick-up from ``start`` on.  Zones
    with a pick-up between ``known_since`` and ``start`` take part.
    """
    first = parse_wall_clock(start)
    learn_from, recent_from = first - timedelta(weeks=RHYTHM_WEEKS), first - timedelta(weeks=LEVEL_WEEKS)
    week_hour = F.pmod(_hour_of(start), F.lit(168))  # counted from ``start``, before and after it
    known = trips.where(in_period(PICKUP, min(learn_from, parse_wall_clock(known_since)), start))
    rhythm = (
        known.groupBy("PULocationID", week_hour.alias("week_hour"))
        .agg(
            F.count_if(F.col(PICKUP) >= ntz(learn_from)).alias("n"),
            F.count_if(F.col(PICKUP) >= ntz(recent_from)).alias("recent"),
            F.max(F.col(PICKUP) >= ntz(known_since)).alias("known"),
        )
    )
    level = (F.sum("recent") + LEVEL_DAMPING * LEVEL_WEEKS / RHYTHM_WEEKS) / LEVEL_WEEKS / ((F.sum("n") + LEVEL_DAMPING) / RHYTHM_WEEKS)
    zones = rhythm.groupBy("PULocationID").agg(level.alias("level"), F.max("known").alias("known")).where("known")
    grid = zones.select("PULocationID", "level", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour")).withColumn(
        "week_hour", F.col("hour") % 168
    )
    happened = (
        trips.where(in_period(PICKUP, start, first + timedelta(hours=hours)))
        .groupBy("PULocationID", _hour_of(start).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    )
    return (
        grid.join(rhythm.select("PULocationID", "week_hour", "n"), ["PULocationID", "week_hour"], "left")
        .join(happened, ["PULocationID", "hour"], "left")
        .select(
            "PULocationID",
            hours_after(start, F.col("hour")).alias("hour_start"),
            F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
            F.coalesce(F.col("n") / RHYTHM_WEEKS * F.col("level"), F.lit(0.0)).alias("forecast"),
        )
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's pick-ups in every hour of June 2022, as forecast from the
    months before and as they were."""
    return forecast_demand(clean(spark, data_dir), "2022-06-01", 720)


#: Monday of the first of the weeks in which shifts are sought, and their number.
FIRST_WEEK = "2022-01-03"
WEEKS = 25
#: Cost of a period in mean squared differences of neighbouring weeks.
PERIOD_COST = 8


def level_periods(demand: list[int]) -> list[tuple[int, int]]:
    """Cut weekly counts into periods of level demand, as (first, last) week.

    The cuts have the least sum of squared distances from the periods' means plus
    a price per period that grows with the usual difference between neighbouring
    weeks.  Of equal costs fewer periods win, then earlier cuts.  All costs are
    whole numbers in units of 1 / ``scale``, so ties are exact.
    """
    n = len(demand)
    scale = lcm(*range(1, n + 1)) * max(n - 1, 1)
    steps = sum((b - a) ** 2 for a, b in zip(demand, demand[1:], strict=False))
    price = PERIOD_COST * steps * scale // max(n - 1, 1)
    sums, squares = [0], [0]
    for x in demand:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    for end in range(1, n + 1):
        options = []
        for start in range(end):
            cost, periods, cuts = best[start]
            total = sums[end] - sums[start]
            spread = (squares[end] - squares[start]) * scale - total * total * (scale // (end - start))
            options.append((cost + spread + price, periods + 1, (*cuts, start)))
        best.append(min(options))
    cuts = best[n][2]
    return [(a, b - 1) for a, b in zip(cuts, [*cuts[1:], n], strict=True)]


def demand_shifts(trips: DataFrame, first_week: str = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Periods of level weekly demand for each pick-up zone with a trip in the
    weeks: PULocationID, first_day, last_day and avg_weekly_trips."""
    week = F.floor(_hour_of(first_week) / 168).cast("int")
    taken = trips.where(in_period(PICKUP, first_week, parse_wall_clock(first_week) + timedelta(weeks=weeks)))
    counts = taken.groupBy("PULocationID", week.alias("week")).agg(F.count(F.lit(1)).alias("trips"))
    monday = parse_wall_clock(first_week).date()

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One zone; at most one row a week."""
        demand = [0] * weeks
        for number, trips in zip(rows["week"].tolist(), rows["trips"].tolist(), strict=True):
            demand[number] = trips
        return pd.DataFrame(
            [
                (key[0], monday + timedelta(weeks=a), monday + timedelta(weeks=b, days=6), sum(demand[a : b + 1]) / (b + 1 - a))
                for a, b in level_periods(demand)
            ],
            columns=["PULocationID", "first_day", "last_day", "avg_weekly_trips"],
        )

    return counts.groupBy("PULocationID").applyInPandas(cut, "PULocationID long, first_day date, last_day date, avg_weekly_trips double")


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which the demand of a zone moved to a lasting new level."""
    return demand_shifts(clean(spark, data_dir))
