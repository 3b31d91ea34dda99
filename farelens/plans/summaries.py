"""Aggregated views of the clean trips: grids, windows, routes, zones.

Aggregations run with partial (map-side) aggregation, so a hot key such as
a busy pick-up zone costs one row per task in the shuffle.  Where zone names
are needed for many trips, trips are first counted per id pair and the names
attached to those counts, so the join touches at most one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.measures import tip_to_fare_pct
from farelens.operators.lookups import (
    bounded_broadcast,
    cross_zone_trips,
    fits_broadcast,
    hinted,
    is_cross_zone,
    with_zone_names,
    zone_ids,
)
from farelens.operators.ranking import top_k_per_group, top_n
from farelens.operators.windows import bounded_tumbling_window, tumbling_window
from farelens.plans.common import clean
from farelens.plans.questions import (
    CLEAN_TRIPS_CTE,
    MONTH_WEEKDAY_TIP_PCT_SQL,
    WEEKDAY_HOUR_MAX_PASSENGERS_SQL,
    ZONE_NAMES_CTE,
    month_day_tip_pct,
    weekday_hour_max,
)
from farelens.schema import DROPOFF
from farelens.sources.tables import TripTables

__all__ = ["MONTH_WEEKDAY_TIP_PCT_SQL", "WEEKDAY_HOUR_MAX_PASSENGERS_SQL"]

WINDOW_TRIP_SUMMARY_SQL = f"""WITH {CLEAN_TRIPS_CTE},
w AS (SELECT time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2022-01-01 00:00:00') AS window_start, * FROM clean)
SELECT window_start, window_start + INTERVAL 15 DAY AS window_end, count(*) AS trips,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM w GROUP BY window_start ORDER BY window_start"""

ZONE_NAME_REPEATS_SQL = """SELECT Zone, count(*) AS ids FROM taxi_zones GROUP BY Zone
ORDER BY ids DESC, Zone ASC NULLS FIRST LIMIT 5"""

ROUTE_TRIP_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE}
SELECT p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone, count(*) AS trips
FROM clean c JOIN names p ON c.PULocationID = p.location_id JOIN names d ON c.DOLocationID = d.location_id
GROUP BY 1, 2"""

TOP_DROPOFF_ZONES_PER_PICKUP_ZONE_SQL = f"""WITH routes AS ({ROUTE_TRIP_COUNTS_SQL}),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_zone ORDER BY trips DESC, dropoff_zone) AS INTEGER) AS position FROM routes)
SELECT pickup_zone, dropoff_zone, trips, position FROM ranked WHERE position <= 5"""

MONTHLY_TRIP_SUMMARY_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS trips, avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM clean GROUP BY 1, 2"""

TOP_PICKUP_ZONES_SQL = f"""WITH {CLEAN_TRIPS_CTE},
counts AS (SELECT PULocationID, count(*) AS trips FROM clean GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, PULocationID) AS INTEGER) AS position FROM counts)
SELECT PULocationID, trips, trips / (SELECT sum(trips) FROM counts) AS share, position
FROM ranked WHERE position <= 10"""

WEEKDAY_HOUR_TRIP_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER) AS dropoff_day,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour, count(*) AS trips
FROM clean GROUP BY 1, 2"""

CROSS_ZONE_SHARE_BY_MONTH_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
flagged AS (
  SELECT c.tpep_dropoff_datetime,
         COALESCE(p.zone_name <> d.zone_name, false) AS crossed
  FROM clean c LEFT JOIN names p ON c.PULocationID = p.location_id
  LEFT JOIN names d ON c.DOLocationID = d.location_id
)
SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS trips, count(*) FILTER (WHERE crossed) AS cross_zone_trips,
       count(*) FILTER (WHERE crossed) / count(*) AS cross_zone_share
FROM flagged GROUP BY 1, 2"""

BOROUGH_WINDOW_AVERAGES_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
crossed AS (
  SELECT c.*, p.borough AS pickup_borough FROM clean c
  JOIN names p ON c.PULocationID = p.location_id
  JOIN names d ON c.DOLocationID = d.location_id
  WHERE p.zone_name <> d.zone_name AND p.borough IS NOT NULL
),
w AS (SELECT time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2022-01-01 00:00:00') AS window_start, * FROM crossed)
SELECT pickup_borough, window_start, window_start + INTERVAL 15 DAY AS window_end,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM w GROUP BY pickup_borough, window_start"""

TIP_PCT_BY_PAYMENT_TYPE_SQL = f"""WITH {CLEAN_TRIPS_CTE},
agg AS (SELECT payment_type, count(*) AS trips, avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS avg_tip_to_fare_pct
        FROM clean GROUP BY 1)
SELECT a.payment_type, p.description, a.trips, a.avg_tip_to_fare_pct
FROM agg a LEFT JOIN payment_types p ON a.payment_type = p.payment_type"""

DAILY_TRIP_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM clean GROUP BY 1"""

VALIDATE_TRIP_CODES_SQL = """WITH zone_ids AS (SELECT TRY_CAST(LocationID AS INTEGER) AS id FROM taxi_zones),
checks AS (
  SELECT 'PULocationID' AS "column", CAST(PULocationID AS DOUBLE) AS value FROM taxi_trips
  WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT id FROM zone_ids WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'DOLocationID', CAST(DOLocationID AS DOUBLE) FROM taxi_trips
  WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT id FROM zone_ids WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'payment_type', CAST(payment_type AS DOUBLE) FROM taxi_trips
  WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT payment_type FROM payment_types)
  UNION ALL
  SELECT 'RatecodeID', RatecodeID FROM taxi_trips
  WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (SELECT CAST(RatecodeID AS DOUBLE) FROM rate_codes)
)
SELECT "column", value, count(*) AS trips FROM checks GROUP BY 1, 2"""


def weekday_hour_max_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full weekday-by-hour grid of the largest passenger count."""
    return weekday_hour_max(clean(spark, data_dir))


def month_weekday_tip_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full month-by-weekday grid of trips and mean tip percentage."""
    return month_day_tip_pct(clean(spark, data_dir), "weekday", with_trips=True)


def window_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-day window: clean trips, mean distance, mean total."""
    narrow = clean(spark, data_dir).select(DROPOFF, "trip_distance", "total_amount")
    return (
        tumbling_window(narrow, DROPOFF)
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
        )
        .orderBy("window_start")
    )


def zone_name_repeats(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` zone names carried by the most lookup rows (NULL is a name
    here); ties by name in code-point order, NULL first."""
    zones = TripTables(spark, data_dir).zones()
    counts = zones.groupBy("Zone").agg(F.count(F.lit(1)).alias("ids"))
    return top_n(counts, [F.col("ids").desc(), F.col("Zone").asc_nulls_first()], n)


def _route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = clean(spark, data_dir).groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    named = with_zone_names(pairs, TripTables(spark, data_dir).zones())
    return named.groupBy("pickup_zone", "dropoff_zone").agg(F.sum("n").alias("trips"))


def route_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per (pick-up name, drop-off name); unnamed ends left out,
    ids sharing a name pooled."""
    return _route_counts(spark, data_dir)


def top_dropoff_zones_per_pickup_zone(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per pick-up name, the ``k`` drop-off names reached by most trips."""
    routes = _route_counts(spark, data_dir)
    order = [F.col("trips").desc(), F.col("dropoff_zone").asc()]
    top = top_k_per_group(routes, ["pickup_zone"], order, k, position="position")
    return top.select("pickup_zone", "dropoff_zone", "trips", "position")


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off month: clean trips, mean distance, mean total."""
    trips = clean(spark, data_dir)
    return trips.groupBy(
        F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def top_pickup_zones(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pick-up ids with most clean trips, their share of all clean
    trips and their position; ties to the smaller id."""
    counts = clean(spark, data_dir).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.select(F.sum("trips")).scalar()
    order = [F.col("trips").desc(), F.col("PULocationID").asc()]
    top = top_n(counts, order, n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("PULocationID", "trips", (F.col("trips") / total).alias("share"), "position")


def weekday_hour_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per (weekday, hour): the demand grid."""
    return clean(spark, data_dir).groupBy(
        F.dayofweek(DROPOFF).alias("dropoff_day"), F.hour(DROPOFF).alias("dropoff_hour")
    ).agg(F.count(F.lit(1)).alias("trips"))


def cross_zone_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off month: clean trips, cross-zone trips and their share.

    Trips are first counted per (month, pick-up id, drop-off id); names are
    attached to those counts only.
    """
    trips = clean(spark, data_dir)
    pairs = trips.groupBy(
        F.year(DROPOFF).alias("dropoff_year"),
        F.month(DROPOFF).alias("dropoff_month"),
        "PULocationID",
        "DOLocationID",
    ).agg(F.count(F.lit(1)).alias("n"))
    flagged = is_cross_zone(pairs, TripTables(spark, data_dir).zones())
    out = flagged.groupBy("dropoff_year", "dropoff_month").agg(
        F.sum("n").alias("trips"),
        F.coalesce(F.sum(F.when(F.col("cross_zone"), F.col("n"))), F.lit(0)).cast("bigint").alias("cross_zone_trips"),
    )
    return out.withColumn("cross_zone_share", F.col("cross_zone_trips") / F.col("trips"))


def borough_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 per pick-up borough: per (borough, 15-day window) mean distance and
    total of cross-zone clean trips; NULL boroughs dropped."""
    named = with_zone_names(
        clean(spark, data_dir).select("PULocationID", "DOLocationID", DROPOFF, "trip_distance", "total_amount"),
        TripTables(spark, data_dir).zones(),
        pickup_borough_out="pickup_borough",
    ).filter("pickup_borough IS NOT NULL AND pickup_zone <> dropoff_zone")
    windowed = tumbling_window(named, DROPOFF)
    return windowed.groupBy("pickup_borough", "window_start", "window_end").agg(
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def tip_pct_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment code: label, clean trips and mean tip percentage."""
    tables = TripTables(spark, data_dir)
    agg = clean(spark, data_dir).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(tip_to_fare_pct()).alias("avg_tip_to_fare_pct")
    )
    labels = bounded_broadcast(tables.payment_types().withColumnRenamed("payment_type", "__code"))
    joined = agg.join(labels, agg["payment_type"] == labels["__code"], "left")
    return joined.select("payment_type", "description", "trips", "avg_tip_to_fare_pct")


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and mean total per calendar day of drop-off."""
    return clean(spark, data_dir).groupBy(F.to_date(DROPOFF).alias("dropoff_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )


def validate_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip codes with no lookup row: (column, value, trips).

    One scan: each trip yields its four codes, which are counted per
    (column, value) with partial aggregation; only those counts meet the
    lookups, in a left anti join against the union of the known codes.
    """
    tables = TripTables(spark, data_dir)
    trips = tables.trips()
    codes = trips.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                    for c in ["PULocationID", "DOLocationID", "payment_type", "RatecodeID"]
                ]
            )
        ).alias("code")
    ).select("code.column", "code.value")
    counts = codes.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("trips")
    )
    zone_ids = tables.zones().select(F.col("LocationID").try_cast("int").cast("double").alias("value"))
    known = (
        zone_ids.select(F.lit("PULocationID").alias("column"), "value")
        .unionByName(zone_ids.select(F.lit("DOLocationID").alias("column"), "value"))
        .unionByName(tables.payment_types().select(F.lit("payment_type").alias("column"), F.col("payment_type").cast("double").alias("value")))
        .unionByName(tables.rate_codes().select(F.lit("RatecodeID").alias("column"), F.col("RatecodeID").cast("double").alias("value")))
        .filter(F.col("value").isNotNull())
    )
    known = bounded_broadcast(known)
    return counts.join(known, ["column", "value"], "left_anti")


RAW_WINDOW_COUNTS_SQL = """WITH w AS (
  SELECT time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2022-01-01 00:00:00') AS window_start
  FROM taxi_trips)
SELECT window_start, window_start + INTERVAL 15 DAY AS window_end, count(*) AS trips FROM w
WHERE window_start >= TIMESTAMP '2022-01-01 00:00:00' AND window_start < TIMESTAMP '2022-07-01 00:00:00'
GROUP BY 1 ORDER BY 1"""


def window_means_from_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3's window means computed as sums and counts merged per window and
    divided at the end (``try_divide``, so an empty count gives NULL).

    The same answer as ``questions.window_averages``: Spark plans the
    partial sums on every task and the division after the merge.
    """
    tables = TripTables(spark, data_dir)
    crossed = cross_zone_trips(clean(spark, data_dir), tables.zones())
    windowed = tumbling_window(crossed.select(DROPOFF, "trip_distance", "total_amount"), DROPOFF)
    sums = windowed.groupBy("window_start", "window_end").agg(
        F.sum("trip_distance").alias("distance"),
        F.count("trip_distance").alias("distance_n"),
        F.sum("total_amount").alias("total"),
        F.count("total_amount").alias("total_n"),
    )
    return sums.select(
        "window_start",
        "window_end",
        F.try_divide("distance", "distance_n").alias("avg_trip_distance"),
        F.try_divide("total", "total_n").alias("avg_total_amount"),
    ).orderBy("window_start")


def raw_window_counts(
    spark: SparkSession, data_dir: str, origin: str = "2022-01-01 00:00:00", until: str = "2022-07-01 00:00:00"
) -> DataFrame:
    """Stored (uncleaned) trips per 15-day window, keeping only the windows
    that start in ``[origin, until)``: stray dates fall outside and vanish."""
    trips = TripTables(spark, data_dir).trips().select(DROPOFF)
    windowed = bounded_tumbling_window(trips, DROPOFF, origin=origin, until=until)
    return (
        windowed.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("window_start")
    )


BOROUGH_FLOWS_SQL = f"""WITH {CLEAN_TRIPS_CTE},
boroughs AS (
  SELECT CAST(TRY_CAST(LocationID AS INTEGER) AS BIGINT) AS location_id, Borough AS borough
  FROM taxi_zones WHERE TRY_CAST(LocationID AS INTEGER) IS NOT NULL AND Borough IS NOT NULL
)
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
       avg(c.total_amount) AS avg_total_amount
FROM clean c JOIN boroughs p ON c.PULocationID = p.location_id JOIN boroughs d ON c.DOLocationID = d.location_id
GROUP BY 1, 2"""

RATE_CODE_SUMMARY_SQL = f"""WITH {CLEAN_TRIPS_CTE},
agg AS (SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS avg_fare_amount,
               avg(trip_distance) AS avg_trip_distance FROM clean GROUP BY 1)
SELECT a.RatecodeID, r.description, a.trips, a.avg_fare_amount, a.avg_trip_distance
FROM agg a LEFT JOIN rate_codes r ON a.RatecodeID = CAST(r.RatecodeID AS DOUBLE)"""

AIRPORT_TRIPS_BY_MONTH_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS trips, avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM clean WHERE airport_fee > 0 GROUP BY 1, 2"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and mean total per (pick-up borough, drop-off borough).

    Ends whose id has no lookup row or a NULL borough leave the trip out.
    Trips are first summed per pair of ids; only those sums are joined to the
    boroughs.
    """
    tables = TripTables(spark, data_dir)
    zones = tables.zones()
    boroughs = zone_ids(zones).filter(F.col("borough").isNotNull())
    small = fits_broadcast(zones)
    pu = hinted(boroughs.select(F.col("location_id").alias("__pu"), F.col("borough").alias("pickup_borough")), small)
    do = hinted(boroughs.select(F.col("location_id").alias("__do"), F.col("borough").alias("dropoff_borough")), small)
    pairs = clean(spark, data_dir).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total")
    )
    joined = pairs.join(pu, pairs["PULocationID"] == pu["__pu"]).join(do, F.col("DOLocationID") == do["__do"])
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"), (F.sum("total") / F.sum("n")).alias("avg_total_amount")
    )


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate code among clean trips: its label from the rate lookup
    (matched numerically, NULL when unlisted), trips, mean fare and mean
    distance."""
    tables = TripTables(spark, data_dir)
    agg = clean(spark, data_dir).groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )
    labels = bounded_broadcast(
        tables.rate_codes().select(F.col("RatecodeID").cast("double").alias("__code"), "description")
    )
    joined = agg.join(labels, agg["RatecodeID"] == labels["__code"], "left")
    return joined.select("RatecodeID", "description", "trips", "avg_fare_amount", "avg_trip_distance")


def airport_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off month, clean trips that paid the airport fee: trips,
    mean distance and mean total."""
    trips = clean(spark, data_dir).filter(F.col("airport_fee") > 0)
    return trips.groupBy(
        F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


ZONE_PAIR_SKEW_REPORT_SQL = f"""WITH {CLEAN_TRIPS_CTE},
pairs AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM clean GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, DOLocationID NULLS LAST) AS place,
                  CAST(sum(trips) OVER (PARTITION BY PULocationID) AS BIGINT) AS zone_trips FROM pairs)
SELECT PULocationID, zone_trips AS trips, zone_trips / (SELECT count(*) FROM clean) AS trip_share,
       DOLocationID AS top_dropoff_id, trips AS top_dropoff_trips, trips / zone_trips AS top_dropoff_share
FROM ranked WHERE place = 1"""


def zone_pair_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up id, its share of all clean trips and the drop-off id that
    most of its trips end in (ties to the smaller id) with that id's share:
    what to size the salting of a join on zone pairs by."""
    pairs = clean(spark, data_dir).groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.max(F.struct("n", (-F.col("DOLocationID")).alias("minus_id"))).alias("top")
    zones = pairs.groupBy("PULocationID").agg(F.sum("n").alias("trips"), busiest)
    total = pairs.select(F.sum("n")).scalar()
    return zones.select(
        "PULocationID",
        "trips",
        (F.col("trips") / total).alias("trip_share"),
        (-F.col("top.minus_id")).alias("top_dropoff_id"),
        F.col("top.n").alias("top_dropoff_trips"),
        (F.col("top.n") / F.col("trips")).alias("top_dropoff_share"),
    )
