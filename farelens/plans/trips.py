"""Jobs that select or annotate trip rows.

Reading, the two halves of the cleaning rule, zone joins, maxima with their
tied rows, and the drop-off time restated on the Athens clock.  Every job
takes a dataset folder and returns a lazy DataFrame of whole trip rows
(plus, for some, one added column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import in_month, local_clock
from farelens.functions.measures import tip_to_fare_pct
from farelens.operators.cleaning import filter_non_negative, filter_period
from farelens.operators.lookups import ZoneNames, cross_zone_trips as _cross_zone_trips
from farelens.operators.lookups import trips_to_zone as _trips_to_zone
from farelens.operators.lookups import with_pickup_zone
from farelens.operators.ranking import rows_at_group_max, rows_at_max, with_group_max
from farelens.plans.common import clean, months_in_period
from farelens.plans.questions import CLEAN_TRIPS_CTE, TRIP_COLUMNS_SQL, ZONE_NAMES_CTE
from farelens.schema import DROPOFF, LOCAL_ZONE, PERIOD_END, PERIOD_START, TRIP_COLUMNS
from farelens.sources.tables import TripTables

READ_TRIP_FILES_SQL = f"SELECT {TRIP_COLUMNS_SQL} FROM taxi_trips"

READ_ZONE_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

READ_ZONE_LOOKUP_TYPED_SQL = (
    "SELECT TRY_CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM taxi_zones"
)

TRIPS_IN_PERIOD_SQL = f"""SELECT {TRIP_COLUMNS_SQL} FROM taxi_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2022-01-01 00:00:00'
  AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01 00:00:00'"""

TRIPS_NON_NEGATIVE_SQL = f"""SELECT {TRIP_COLUMNS_SQL} FROM taxi_trips
WHERE tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
  AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0"""

CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT {TRIP_COLUMNS_SQL} FROM clean"

TRIPS_TO_ZONE_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE}
SELECT {TRIP_COLUMNS_SQL} FROM clean
WHERE DOLocationID IN (SELECT location_id FROM names WHERE zone_name = 'Battery Park')"""

TRIPS_WITH_PICKUP_ZONE_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {', '.join('c.' + c for c in TRIP_COLUMNS)}, z.Zone AS pickup_zone
FROM clean c JOIN taxi_zones z ON c.PULocationID = TRY_CAST(z.LocationID AS INTEGER)"""

CROSS_ZONE_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE}
SELECT {', '.join('c.' + c for c in TRIP_COLUMNS)} FROM clean c
JOIN names p ON c.PULocationID = p.location_id
JOIN names d ON c.DOLocationID = d.location_id
WHERE p.zone_name <> d.zone_name"""

MAX_TIP_OVERALL_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT max(tip_amount) AS max_tip FROM clean"

ROWS_AT_MAX_TIP_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {TRIP_COLUMNS_SQL} FROM clean WHERE tip_amount = (SELECT max(tip_amount) FROM clean)"""

MONTH_MAX_TOLL_PER_TRIP_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {TRIP_COLUMNS_SQL},
       max(tolls_amount) OVER (PARTITION BY year(tpep_dropoff_datetime), month(tpep_dropoff_datetime)) AS month_max_toll
FROM clean"""

MAX_TIP_PER_ZONE_MONTH_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
named AS (
  SELECT c.*, d.zone_name AS dropoff_zone,
         year(c.tpep_dropoff_datetime) AS y, month(c.tpep_dropoff_datetime) AS m
  FROM clean c JOIN names d ON c.DOLocationID = d.location_id
),
best AS (SELECT dropoff_zone, y, m, max(tip_amount) AS top FROM named GROUP BY 1, 2, 3)
SELECT {TRIP_COLUMNS_SQL}, dropoff_zone FROM named JOIN best USING (dropoff_zone, y, m)
WHERE tip_amount = top"""

DROPOFF_LOCAL_CLOCK_SQL = f"""SELECT {TRIP_COLUMNS_SQL},
  timezone('Europe/Athens', timezone('UTC', tpep_dropoff_datetime)) AS dropoff_local
FROM taxi_trips"""


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored trip rows under the declared 19-column schema, every
    file's footer checked against it."""
    return TripTables(spark, data_dir).trips()


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as text columns, values as stored."""
    return TripTables(spark, data_dir).zones()


def read_zone_lookup_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with an integer ``LocationID`` (NULL when not one)."""
    return TripTables(spark, data_dir).zones_typed()


def trips_in_period(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-01 00:00:00",
    end: str = "2022-07-01 00:00:00",
) -> DataFrame:
    """Stored trips with ``start <= drop-off < end`` on the stored clock."""
    return filter_period(TripTables(spark, data_dir).trips(), DROPOFF, start, end)


def trips_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips whose six cleaning measures are all ``>= 0``."""
    return filter_non_negative(TripTables(spark, data_dir).trips())


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips, all 19 columns unchanged."""
    return clean(spark, data_dir)


def trips_to_zone(spark: SparkSession, data_dir: str, zone: str = "Battery Park") -> DataFrame:
    """Clean trips ending in any zone named ``zone``, each once."""
    return _trips_to_zone(clean(spark, data_dir), TripTables(spark, data_dir).zones(), zone)


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their pick-up zone's name; unknown ids dropped."""
    return with_pickup_zone(clean(spark, data_dir), TripTables(spark, data_dir).zones())


def cross_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose two ends have names that differ."""
    return _cross_zone_trips(clean(spark, data_dir), TripTables(spark, data_dir).zones())


def max_tip_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest tip among clean trips (NULL when there are none)."""
    return clean(spark, data_dir).agg(F.max("tip_amount").alias("max_tip"))


def rows_at_max_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip whose tip equals the largest tip."""
    return rows_at_max(clean(spark, data_dir), "tip_amount")


def month_max_toll_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with its drop-off month's largest toll attached.

    The monthly maxima are aggregated and broadcast back (the months of the
    period bound their number) instead of a window that would send each
    month's trips to one task.
    """
    trips = clean(spark, data_dir).withColumns(
        {"__year": F.year(DROPOFF), "__month": F.month(DROPOFF)}
    )
    out = with_group_max(trips, ["__year", "__month"], "tolls_amount", "month_max_toll", months_in_period())
    return out.select(*TRIP_COLUMNS, "month_max_toll")


def max_tip_per_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every drop-off zone name and month, the clean trips carrying the
    group's largest tip, with the name as ``dropoff_zone``."""
    names = ZoneNames(TripTables(spark, data_dir).zones())
    side = names.side(F.col("location_id").alias("__do_id"), F.col("zone_name").alias("dropoff_zone"))
    trips = clean(spark, data_dir)
    named = trips.join(side, trips["DOLocationID"] == side["__do_id"], "inner").drop("__do_id")
    named = named.withColumns({"__year": F.year(DROPOFF), "__month": F.month(DROPOFF)})
    bound = max(names.rows, 1) * months_in_period()
    kept = rows_at_group_max(named, ["dropoff_zone", "__year", "__month"], "tip_amount", max_groups=bound)
    return kept.select(*TRIP_COLUMNS, "dropoff_zone")


def dropoff_local_clock(spark: SparkSession, data_dir: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Every stored trip with ``dropoff_local``: the drop-off time read as
    UTC and restated on ``tz``'s wall clock."""
    trips = TripTables(spark, data_dir).trips()
    return trips.withColumn("dropoff_local", local_clock(DROPOFF, tz))


TRIPS_IN_MONTH_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {TRIP_COLUMNS_SQL} FROM clean WHERE month(tpep_dropoff_datetime) = 3"""

TOLLED_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {TRIP_COLUMNS_SQL} FROM clean WHERE tolls_amount <> 0"""

TRIPS_WITH_CALENDAR_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {TRIP_COLUMNS_SQL},
       CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER) AS dropoff_weekday,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
       tip_amount / NULLIF(fare_amount, 0) * 100 AS tip_to_fare_pct
FROM clean"""


def trips_in_month(spark: SparkSession, data_dir: str, month: int = 3) -> DataFrame:
    """Clean trips whose drop-off month equals ``month`` (every year of the
    period), as a range the Parquet reader can skip row groups on."""
    return clean(spark, data_dir).filter(in_month(DROPOFF, month, PERIOD_START, PERIOD_END))


def tolled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips that paid a toll (``tolls_amount`` not zero)."""
    return clean(spark, data_dir).filter(F.col("tolls_amount") != 0)


def trips_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the calendar fields and the tip percentage the
    questions group and rank on: drop-off year, month, weekday (1 = Sunday),
    hour, and tip as a percentage of the fare (NULL for a zero fare)."""
    return clean(spark, data_dir).withColumns(
        {
            "dropoff_year": F.year(DROPOFF),
            "dropoff_month": F.month(DROPOFF),
            "dropoff_weekday": F.dayofweek(DROPOFF),
            "dropoff_hour": F.hour(DROPOFF),
            "tip_to_fare_pct": tip_to_fare_pct(),
        }
    )
