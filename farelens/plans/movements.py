"""Jobs that follow trips through time: late deliveries, trips under way and the
wait for the next passenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.calendar import hours_after, ntz, parse_wall_clock, seconds_between
from farelens.operators.cleaning import filter_period
from farelens.operators.timelines import largest_before, next_at_or_after
from farelens.plans.common import clean
from farelens.plans.questions import CLEAN_TRIPS_CTE, TRIP_COLUMNS_SQL
from farelens.schema import DROPOFF, PERIOD_END, PERIOD_START, PICKUP
from farelens.sources.tables import table_path

LATE_TRIPS_BY_MONTH_SQL = """WITH arrived AS (
  SELECT received_at, tpep_dropoff_datetime FROM trip_arrivals
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01 00:00:00'
),
deliveries AS (SELECT received_at, max(tpep_dropoff_datetime) AS latest FROM arrived GROUP BY 1),
before AS (SELECT received_at, max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM deliveries),
judged AS (
  SELECT tpep_dropoff_datetime,
         CASE WHEN tpep_dropoff_datetime < latest THEN date_diff('microsecond', tpep_dropoff_datetime, latest) / 3600e6 END AS hours_behind
  FROM arrived JOIN before USING (received_at)
)
SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year, CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS trips, count(hours_behind) AS late_trips, avg(hours_behind) AS avg_hours_behind, max(hours_behind) AS max_hours_behind
FROM judged GROUP BY 1, 2"""

TRIPS_UNDER_WAY_SQL = f"""WITH {CLEAN_TRIPS_CTE},
under_way AS (SELECT PULocationID AS zone, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM clean WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
touched AS (
  SELECT zone, unnest(generate_series(date_trunc('hour', greatest(a, TIMESTAMP '2022-01-01 00:00:00')), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start, a, b
  FROM under_way
),
moves AS (
  SELECT zone, hour_start, greatest(a, hour_start) AS moment, 1 AS change FROM touched
  UNION ALL SELECT zone, hour_start, b, -1 FROM touched WHERE b < hour_start + INTERVAL 1 HOUR
),
running AS (SELECT zone, hour_start, sum(change) OVER (PARTITION BY zone, hour_start ORDER BY moment) AS at_once FROM moves)
SELECT zone AS PULocationID, hour_start, trips, most_at_once
FROM (SELECT zone, hour_start, count(*) AS trips FROM touched GROUP BY 1, 2)
JOIN (SELECT zone, hour_start, CAST(max(at_once) AS BIGINT) AS most_at_once FROM running GROUP BY 1, 2) USING (zone, hour_start)"""

WAIT_FOR_NEXT_PICKUP_SQL = f"""WITH {CLEAN_TRIPS_CTE},
pickups AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS moment FROM clean)
SELECT {TRIP_COLUMNS_SQL}, moment AS next_pickup_datetime, date_diff('microsecond', tpep_dropoff_datetime, moment) / 1e6 AS wait_seconds
FROM clean ASOF LEFT JOIN pickups ON DOLocationID = zone AND tpep_dropoff_datetime <= moment"""


def late_trips(arrivals: DataFrame) -> DataFrame:
    """``arrivals`` (received_at, drop-off) with ``hours_behind``: how far the
    drop-off lies before the latest one that had arrived earlier, NULL for a
    trip in order.  Trips received at the same time arrived together."""
    latest = largest_before(arrivals, "received_at", DROPOFF, "latest")
    behind = seconds_between(DROPOFF, "latest").cast("double") / 3600
    return arrivals.join(latest, "received_at").withColumn("hours_behind", F.when(F.col(DROPOFF) < F.col("latest"), behind)).drop("latest")


def late_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off month, trips that arrived out of drop-off order and the mean
    and largest time that they were behind: how long a stream should wait."""
    arrivals = spark.read.parquet(table_path(data_dir, "trip_arrivals")).select("received_at", DROPOFF)
    judged = late_trips(filter_period(arrivals))
    return judged.groupBy(F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("hours_behind").alias("late_trips"),
        F.avg("hours_behind").alias("avg_hours_behind"),
        F.max("hours_behind").alias("max_hours_behind"),
    )


def under_way(trips: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per pick-up zone and hour from ``start`` (a whole hour) to ``end``:
    ``trips`` under way at any moment of the hour and ``most_at_once``; hours
    without any are left out.

    Each trip adds one where it starts and takes one away where it ends, however
    long it lasts.  The changes are summed within each hour first, and the hours'
    totals carried on, so a busy zone is shared out by hour.
    """
    hours = int((parse_wall_clock(end) - parse_wall_clock(start)).total_seconds()) // 3600
    taken = trips.where((F.col(PICKUP) < F.col(DROPOFF)) & (F.col(DROPOFF) > ntz(start)) & (F.col(PICKUP) < ntz(end)))
    changes = F.array(
        F.struct(seconds_between(ntz(start), F.greatest(F.col(PICKUP), ntz(start))).alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(seconds_between(ntz(start), F.col(DROPOFF)).alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    moments = (
        taken.select("PULocationID", F.explode(changes).alias("change")).select("PULocationID", "change.*")
        .where(F.col("at") < hours * 3600)
        .groupBy("PULocationID", "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
        .withColumn("hour", F.floor(F.col("at") / 3600).cast("int"))
    )
    within = Window.partitionBy("PULocationID", "hour").orderBy("at")
    on_the_hour = F.col("at") == F.col("hour") * 3600
    by_hour = moments.withColumn("running", F.sum(F.col("started") - F.col("ended")).over(within)).groupBy("PULocationID", "hour").agg(
        F.sum("started").alias("started"),
        F.sum(F.col("started") - F.col("ended")).alias("change"),
        # a trip that ends on the hour is not under way in it
        F.sum(F.when(on_the_hour, F.col("ended")).otherwise(0)).alias("over"),
        F.max("running").alias("peak"),
        F.max(on_the_hour).alias("on_the_hour"),
    )
    in_order = Window.partitionBy("PULocationID").orderBy("hour")  # one row an hour
    carried = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peak = F.when(F.col("on_the_hour"), F.col("peak")).otherwise(F.greatest("peak", F.lit(0)))
    known = by_hour.select(
        "PULocationID", "hour",
        (carried - F.col("over") + F.col("started")).alias("trips"),
        (carried + peak).alias("most_at_once"),
        (carried + F.col("change")).alias("left"),
        F.coalesce(F.lead("hour").over(in_order), F.lit(hours)).alias("next"),
    )
    # hours in which nothing starts or ends keep the trips of the hour before
    quiet = known.where("left > 0 AND next > hour + 1").select(
        "PULocationID", F.explode(F.expr("sequence(hour + 1, next - 1)")).alias("hour"), F.col("left").alias("trips"), F.col("left").alias("most_at_once")
    )
    return known.where("trips > 0").select("PULocationID", "hour", "trips", "most_at_once").unionByName(quiet).select(
        "PULocationID", hours_after(start, F.col("hour")).alias("hour_start"), "trips", "most_at_once"
    )


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up zone and hour, the clean trips under way and the most at one
    moment: how many taxis a zone keeps busy."""
    return under_way(clean(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with the next pick-up in the zone where it ended
    (``next_pickup_datetime``) and the seconds until then (``wait_seconds``);
    both NULL if the zone has no later pick-up."""
    trips = clean(spark, data_dir)
    pickups = trips.select(F.col("PULocationID").alias("DOLocationID"), F.col(PICKUP).alias("at"))
    found = next_at_or_after(trips, "DOLocationID", DROPOFF, pickups, "at", "next_pickup_datetime")
    return found.withColumn("wait_seconds", seconds_between(DROPOFF, "next_pickup_datetime").cast("double"))
