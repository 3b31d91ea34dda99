"""Jobs on what trips cost: the monthly revenue statement and fare estimates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import ntz, seconds_between
from farelens.operators.dedupe import in_even_parts
from farelens.plans.common import clean
from farelens.schema import DROPOFF, PICKUP
from farelens.sources.tables import TripTables

MONTHLY_REVENUE_STATEMENT_SQL = """WITH once AS (SELECT DISTINCT * FROM taxi_trips),
sums AS (
  SELECT year(tpep_dropoff_datetime) AS y, month(tpep_dropoff_datetime) AS m, VendorID,
         count(*) FILTER (NOT total_amount < 0) AS charges, count(*) FILTER (total_amount < 0) AS refunds,
         COALESCE(sum(total_amount) FILTER (NOT total_amount < 0), 0) AS charged, COALESCE(sum(total_amount) FILTER (total_amount < 0), 0) AS refunded
  FROM once GROUP BY GROUPING SETS ((1, 2, 3), (1, 2))
)
SELECT CAST(y AS INTEGER) AS dropoff_year, CAST(m AS INTEGER) AS dropoff_month, VendorID, charges, refunds,
       round(charged, 2) AS charged, round(refunded, 2) AS refunded, round(charged + refunded, 2) AS net
FROM sums"""


def revenue_statement(trips: DataFrame) -> DataFrame:
    """Per drop-off month and provider (NULL: all of the month), the number and
    sum of charges and refunds, and the net, in cents; a row stored repeatedly
    counts once.

    Totals are taken over the providers' sums, not over the trips again.
    """
    amount = F.col("total_amount")
    refund = F.coalesce(amount < 0, F.lit(False))
    none = F.lit(0.0)
    providers = in_even_parts(trips).distinct().groupBy(F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month"), "VendorID").agg(
        F.count_if(~refund).alias("charges"),
        F.count_if(refund).alias("refunds"),
        F.coalesce(F.sum(F.when(~refund, amount)), none).alias("charged"),
        F.coalesce(F.sum(F.when(refund, amount)), none).alias("refunded"),
    )
    month = [F.col("dropoff_year"), F.col("dropoff_month")]
    sums = providers.groupingSets([[*month, F.col("VendorID")], month], *month, F.col("VendorID")).agg(
        *[F.sum(c).alias(c) for c in ("charges", "refunds", "charged", "refunded")]
    )
    return sums.select(
        "dropoff_year", "dropoff_month", "VendorID", "charges", "refunds",
        F.round("charged", 2).alias("charged"), F.round("refunded", 2).alias("refunded"), F.round(F.col("charged") + F.col("refunded"), 2).alias("net"),
    )


def monthly_revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was charged and refunded per month and meter provider."""
    return revenue_statement(TripTables(spark, data_dir).trips())


#: The most frequent rate codes get a tariff of their own if so many trips show it.
TARIFFS = 50
TARIFF_TRIPS = 30
#: Distances and durations above this share of all others tell nothing of a fare.
CREDIBLE_SHARE = 0.999
#: Passes in which trips far from their estimate lose weight.
PASSES = 5
#: Dollars within which an error is not held against a trip.
TOLERANCE = 0.25


class Tariffs:
    """Fares that grow evenly with miles and minutes, for each rate code."""

    def __init__(self, limits: tuple[float, float]):
        self.limits = limits
        self.by_code: list[tuple[float, list[list[float]]]] = []
        self.other: list[list[float]] = [[0.0] * 3] * 4

    def measures(self) -> tuple[Column, Column]:
        """Miles and minutes, NULL where they are not credible."""
        miles, minutes = F.col("trip_distance"), seconds_between(PICKUP, DROPOFF).cast("double") / 60
        return tuple(F.when((x > 0) & (x <= limit), x) for x, limit in zip((miles, minutes), self.limits, strict=True))

    @staticmethod
    def solve(row) -> list[list[float]]:
        """Start, mile and minute price with both measures known, only the miles,
        only the minutes, and neither."""
        square = np.array([[row["w"], row["wd"], row["wm"]], [row["wd"], row["wdd"], row["wdm"]], [row["wm"], row["wdm"], row["wmm"]]])
        right = np.array([row["wy"], row["wdy"], row["wmy"]])
        out = []
        for known in ([0, 1, 2], [0, 1], [0, 2], [0]):
            prices = np.zeros(3)
            prices[known] = np.linalg.lstsq(square[np.ix_(known, known)], right[known], rcond=None)[0]
            out.append(prices.tolist())
        return out

    def estimate(self, trips: DataFrame, out: str) -> DataFrame:
        """``trips`` with the estimated fare."""
        spark = trips.sparkSession
        codes = spark.createDataFrame(self.by_code, "__code double, __tariff array<array<double>>")  # TARIFFS rows at most
        other = F.array(*[F.array(*[F.lit(float(x)) for x in prices]) for prices in self.other])
        miles, minutes = self.measures()
        case = F.when(minutes.isNotNull(), F.when(miles.isNotNull(), 0).otherwise(2)).otherwise(F.when(miles.isNotNull(), 1).otherwise(3))
        joined = trips.join(F.broadcast(codes), F.col("RatecodeID") == F.col("__code"), "left")
        prices = F.get(F.coalesce("__tariff", other), case)
        fare = F.get(prices, F.lit(0)) + F.get(prices, F.lit(1)) * F.coalesce(miles, F.lit(0.0)) + F.get(prices, F.lit(2)) * F.coalesce(minutes, F.lit(0.0))
        return joined.select(*trips.columns, F.greatest(fare, F.lit(0.0)).alias(out))


def learn_tariffs(trips: DataFrame) -> Tariffs:
    """The tariffs that the fares of ``trips`` follow.

    Least squares from a few sums per rate code, repeated with less weight for
    trips that do not fit, so that wrong fares hardly count in the end.  Every
    pass reads five columns and shuffles one row per task and rate code.
    """
    learned = trips.where(~F.isnan("fare_amount")).select("RatecodeID", PICKUP, DROPOFF, "trip_distance", "fare_amount")
    everything = Tariffs((float("inf"), float("inf")))
    limits = learned.select(*everything.measures()).toDF("d", "m").agg(
        *[F.percentile_approx(F.when(F.col(c) < float("inf"), F.col(c)), CREDIBLE_SHARE, 10_000) for c in "dm"]
    ).first()
    tariffs = Tariffs(tuple(x or 0.0 for x in limits))
    miles, minutes = tariffs.measures()
    sums = {"w": F.lit(1), "wd": F.col("d"), "wm": F.col("m"), "wdd": F.col("d") ** 2, "wdm": F.col("d") * F.col("m"), "wmm": F.col("m") ** 2}
    sums |= {f"{name}y": sums[name] * F.col("fare_amount") for name in ("w", "wd", "wm")}
    for number in range(PASSES):
        rows = tariffs.estimate(learned, "estimate") if number else learned.withColumn("estimate", F.lit(None).cast("double"))
        error = F.greatest(F.abs(F.col("fare_amount") - F.col("estimate")), F.lit(TOLERANCE))
        weighed = rows.withColumns({"d": miles, "m": minutes, "weight": F.coalesce(1 / error, F.lit(1.0))}).where("d IS NOT NULL AND m IS NOT NULL")
        found = weighed.groupBy("RatecodeID").agg(F.count(F.lit(1)).alias("trips"), *[F.sum(F.col("weight") * x).alias(c) for c, x in sums.items()])
        total = found.agg(*[F.sum(c).alias(c) for c in sums]).first()
        if total["w"] is None:
            break
        tariffs.other = Tariffs.solve(total)
        frequent = found.where((F.col("trips") >= TARIFF_TRIPS) & F.col("RatecodeID").isNotNull()).orderBy(F.desc("trips"), "RatecodeID").limit(TARIFFS)
        tariffs.by_code = [(r["RatecodeID"], Tariffs.solve(r)) for r in frequent.collect()]
    return tariffs


def estimate_fares(spark: SparkSession, data_dir: str, since: str = "2022-06-01") -> DataFrame:
    """The clean trips that ended from ``since`` on with ``estimated_fare``,
    learned from the clean trips before: a fare far from its estimate may be a
    wrong charge.  Estimates rest on times, distance and rate code only."""
    trips = clean(spark, data_dir)
    tariffs = learn_tariffs(trips.where(F.col(DROPOFF) < ntz(since)))
    return tariffs.estimate(trips.where(F.col(DROPOFF) >= ntz(since)), "estimated_fare")
