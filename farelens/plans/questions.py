"""The five trip questions, on the stored clock and on the Athens clock.

Each job reads a dataset folder (``taxi_trips`` and ``taxi_zones``), applies
the cleaning rule, answers its question with the operators of
``farelens.operators`` and saves the result rows to an output folder; the
returned DataFrame reads the saved rows.

Q1  trips with the largest tip among March drop-offs in 'Battery Park';
Q2  per month, the trips carrying the month's largest non-zero toll;
Q3  per 15-day window, mean distance and total of cross-zone trips;
Q4  per weekday, the three hours with the largest single-trip passenger count;
Q5  per month, the five weekdays (or days of the month) with the highest
    mean per-trip tip-to-fare percentage.

The ``*_SQL`` constants state the same answers in DuckDB SQL over views
named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import in_month
from farelens.functions.measures import tip_to_fare_pct
from farelens.operators.lookups import cross_zone_trips, trips_to_zone
from farelens.operators.ranking import rows_at_group_max, rows_at_max, top_k_per_group
from farelens.operators.windows import relabel_local, tumbling_window, utc_tumbling_window
from farelens.plans.common import clean, clock, months_in_period, save
from farelens.schema import DROPOFF, LOCAL_ZONE, PERIOD_END, PERIOD_START
from farelens.sources.tables import TripTables

# ---------------------------------------------------------------- SQL pieces

# Clean trips on the stored clock, as a DuckDB common table expression.
CLEAN_TRIPS_CTE = """clean AS (
  SELECT * FROM taxi_trips
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2022-01-01 00:00:00'
    AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01 00:00:00'
    AND tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
    AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0
)"""

# Clean trips judged on the Athens clock; ``local_ts`` is that clock.
LOCAL_CLEAN_TRIPS_CTE = """clean AS (
  SELECT * FROM (
    SELECT *, timezone('Europe/Athens', timezone('UTC', tpep_dropoff_datetime)) AS local_ts
    FROM taxi_trips
  )
  WHERE local_ts >= TIMESTAMP '2022-01-01 00:00:00'
    AND local_ts < TIMESTAMP '2022-07-01 00:00:00'
    AND tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
    AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0
)"""

# Ids with a zone name.
ZONE_NAMES_CTE = """names AS (
  SELECT CAST(TRY_CAST(LocationID AS INTEGER) AS BIGINT) AS location_id, Zone AS zone_name, Borough AS borough
  FROM taxi_zones
  WHERE TRY_CAST(LocationID AS INTEGER) IS NOT NULL AND Zone IS NOT NULL
)"""

TRIP_COLUMNS_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee"
)

# ---------------------------------------------------------------------- Q1

MAX_TIP_IN_ZONE_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
cand AS (
  SELECT * FROM clean
  WHERE month(tpep_dropoff_datetime) = 3
    AND DOLocationID IN (SELECT location_id FROM names WHERE zone_name = 'Battery Park')
)
SELECT {TRIP_COLUMNS_SQL} FROM cand WHERE tip_amount = (SELECT max(tip_amount) FROM cand)"""

LOCAL_MAX_TIP_IN_ZONE_SQL = f"""WITH {LOCAL_CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
cand AS (
  SELECT * FROM clean
  WHERE month(local_ts) = 3
    AND DOLocationID IN (SELECT location_id FROM names WHERE zone_name = 'Battery Park')
)
SELECT {TRIP_COLUMNS_SQL} FROM cand WHERE tip_amount = (SELECT max(tip_amount) FROM cand)"""


def trips_at_max_tip_in_zone(
    trips: DataFrame, zones: DataFrame, zone: str = "Battery Park", month: int = 3, tz: str | None = None
) -> DataFrame:
    """Q1 on DataFrames: of the clean ``trips`` in ``month`` (on ``tz``'s
    clock if given) that end in a zone named ``zone``, those with the
    largest tip."""
    in_the_month = trips.filter(in_month(DROPOFF, month, PERIOD_START, PERIOD_END, tz))
    return rows_at_max(trips_to_zone(in_the_month, zones, zone), "tip_amount")


def max_tip_in_zone(
    spark: SparkSession,
    data_dir: str,
    zone: str = "Battery Park",
    month: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Q1: clean trips of ``month`` ending in any zone named ``zone`` whose
    tip is the largest among them; ties and repeats all returned."""
    trips = clean(spark, data_dir)
    zones = TripTables(spark, data_dir).zones()
    return save(spark, trips_at_max_tip_in_zone(trips, zones, zone, month, None), "max_tip_in_zone", output)


def max_tip_in_zone_local(
    spark: SparkSession,
    data_dir: str,
    zone: str = "Battery Park",
    month: int = 3,
    tz: str = LOCAL_ZONE,
    output: str | None = None,
) -> DataFrame:
    """Q1 with the period and the month judged on ``tz``'s wall clock; the
    rows keep their stored times."""
    trips = clean(spark, data_dir, zone=tz)
    zones = TripTables(spark, data_dir).zones()
    return save(spark, trips_at_max_tip_in_zone(trips, zones, zone, month, tz), "max_tip_in_zone_local", output)


# ---------------------------------------------------------------------- Q2

MAX_TOLLS_PER_MONTH_SQL = f"""WITH {CLEAN_TRIPS_CTE},
cand AS (SELECT *, year(tpep_dropoff_datetime) AS y, month(tpep_dropoff_datetime) AS m FROM clean WHERE tolls_amount <> 0),
best AS (SELECT y, m, max(tolls_amount) AS top FROM cand GROUP BY y, m)
SELECT {TRIP_COLUMNS_SQL} FROM cand JOIN best USING (y, m) WHERE tolls_amount = top"""

LOCAL_MAX_TOLLS_PER_MONTH_SQL = f"""WITH {LOCAL_CLEAN_TRIPS_CTE},
cand AS (SELECT *, year(local_ts) AS y, month(local_ts) AS m FROM clean WHERE tolls_amount <> 0),
best AS (SELECT y, m, max(tolls_amount) AS top FROM cand GROUP BY y, m)
SELECT {TRIP_COLUMNS_SQL} FROM cand JOIN best USING (y, m) WHERE tolls_amount = top"""


def trips_at_month_max_toll(trips: DataFrame, tz: str | None = None) -> DataFrame:
    """Q2 on DataFrames: per (year, month) of the clean ``trips`` (on
    ``tz``'s clock if given), those with the month's largest non-zero toll."""
    cal = clock(tz)
    candidates = trips.filter(F.col("tolls_amount") != 0).withColumns(
        {"__year": F.year(cal), "__month": F.month(cal)}
    )
    kept = rows_at_group_max(candidates, ["__year", "__month"], "tolls_amount", max_groups=months_in_period())
    return kept.drop("__year", "__month")


def max_tolls_per_month(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Q2: per drop-off (year, month), the clean trips with that month's
    largest non-zero toll; ties and repeats all returned."""
    return save(spark, trips_at_month_max_toll(clean(spark, data_dir), None), "max_tolls_per_month", output)


def max_tolls_per_month_local(
    spark: SparkSession, data_dir: str, tz: str = LOCAL_ZONE, output: str | None = None
) -> DataFrame:
    """Q2 with months judged on ``tz``'s wall clock."""
    trips = clean(spark, data_dir, zone=tz)
    return save(spark, trips_at_month_max_toll(trips, tz), "max_tolls_per_month_local", output)


# ---------------------------------------------------------------------- Q3

WINDOW_AVERAGES_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
crossed AS (
  SELECT c.* FROM clean c
  JOIN names p ON c.PULocationID = p.location_id
  JOIN names d ON c.DOLocationID = d.location_id
  WHERE p.zone_name <> d.zone_name
),
w AS (SELECT time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2022-01-01 00:00:00') AS window_start, * FROM crossed)
SELECT window_start, window_start + INTERVAL 15 DAY AS window_end,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM w GROUP BY window_start ORDER BY window_start"""

# Windows of 360 hours from Athens midnight on 1 January 2022
# (2021-12-31 22:00 UTC), labelled on the Athens clock.
LOCAL_WINDOW_AVERAGES_SQL = f"""WITH {LOCAL_CLEAN_TRIPS_CTE}, {ZONE_NAMES_CTE},
crossed AS (
  SELECT c.* FROM clean c
  JOIN names p ON c.PULocationID = p.location_id
  JOIN names d ON c.DOLocationID = d.location_id
  WHERE p.zone_name <> d.zone_name
),
w AS (SELECT time_bucket(INTERVAL 360 HOUR, tpep_dropoff_datetime, TIMESTAMP '2021-12-31 22:00:00') AS utc_start, * FROM crossed)
SELECT timezone('Europe/Athens', timezone('UTC', utc_start)) AS window_start,
       timezone('Europe/Athens', timezone('UTC', utc_start + INTERVAL 360 HOUR)) AS window_end,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM w GROUP BY utc_start ORDER BY utc_start"""


def window_means(windowed: DataFrame) -> DataFrame:
    """Mean distance and mean total per window, sorted by window start."""
    return (
        windowed.groupBy("window_start", "window_end")
        .agg(
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
        )
        .orderBy("window_start")
    )


def window_averages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Q3: per 15-day window from 2022-01-01, mean distance and mean total of
    clean trips between differently named zones."""
    tables = TripTables(spark, data_dir)
    crossed = cross_zone_trips(clean(spark, data_dir), tables.zones())
    narrow = crossed.select(DROPOFF, "trip_distance", "total_amount")
    return save(spark, window_means(tumbling_window(narrow, DROPOFF)), "window_averages", output, order=["window_start"])


def window_averages_local(
    spark: SparkSession, data_dir: str, tz: str = LOCAL_ZONE, output: str | None = None
) -> DataFrame:
    """Q3 on ``tz``'s clock: 360-hour windows from local midnight on
    1 January 2022, bounds labelled in local time."""
    tables = TripTables(spark, data_dir)
    crossed = cross_zone_trips(clean(spark, data_dir, zone=tz), tables.zones())
    narrow = crossed.select(DROPOFF, "trip_distance", "total_amount")
    means = window_means(utc_tumbling_window(narrow, DROPOFF, tz))
    return save(spark, relabel_local(means, tz), "window_averages_local", output, order=["window_start"])


# ---------------------------------------------------------------------- Q4

WEEKDAY_HOUR_MAX_PASSENGERS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER) AS dropoff_day,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
       max(passenger_count) AS max_passenger_count
FROM clean GROUP BY 1, 2"""

PEAK_HOURS_SQL = f"""WITH grid AS ({WEEKDAY_HOUR_MAX_PASSENGERS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dropoff_day ORDER BY max_passenger_count DESC, dropoff_hour) AS pos FROM grid)
SELECT dropoff_day, dropoff_hour, max_passenger_count FROM ranked WHERE pos <= 3 ORDER BY dropoff_day, pos"""

LOCAL_PEAK_HOURS_SQL = f"""WITH {LOCAL_CLEAN_TRIPS_CTE},
grid AS (
  SELECT CAST(dayofweek(local_ts) + 1 AS INTEGER) AS dropoff_day,
         CAST(hour(local_ts) AS INTEGER) AS dropoff_hour,
         max(passenger_count) AS max_passenger_count
  FROM clean GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dropoff_day ORDER BY max_passenger_count DESC, dropoff_hour) AS pos FROM grid)
SELECT dropoff_day, dropoff_hour, max_passenger_count FROM ranked WHERE pos <= 3 ORDER BY dropoff_day, pos"""


def best_first(group: str, value: str, tie: str) -> list[Column | str]:
    """Row order of a saved ranking: by group, largest value first."""
    return [group, F.col(value).desc_nulls_last(), tie]


def weekday_hour_max(trips: DataFrame, tz: str | None = None) -> DataFrame:
    """Largest single-trip passenger count per (weekday, hour); NaN largest."""
    cal = clock(tz)
    return trips.groupBy(
        F.dayofweek(cal).alias("dropoff_day"), F.hour(cal).alias("dropoff_hour")
    ).agg(F.max("passenger_count").alias("max_passenger_count"))


def rank_peak_hours(grid: DataFrame, k: int = 3) -> DataFrame:
    """Per weekday the ``k`` hours with the highest score, earlier hour first
    on ties, sorted by weekday and rank."""
    order = [F.col("max_passenger_count").desc_nulls_last(), F.col("dropoff_hour").asc()]
    top = top_k_per_group(grid, ["dropoff_day"], order, k, position="__pos")
    return top.orderBy("dropoff_day", "__pos").drop("__pos")


def peak_hours(spark: SparkSession, data_dir: str, k: int = 3, output: str | None = None) -> DataFrame:
    """Q4: per drop-off weekday, the ``k`` hours whose largest single-trip
    passenger count is highest (a maximum, not a sum)."""
    result = rank_peak_hours(weekday_hour_max(clean(spark, data_dir)), k)
    return save(spark, result, "peak_hours", output, order=best_first("dropoff_day", "max_passenger_count", "dropoff_hour"))


def peak_hours_local(
    spark: SparkSession, data_dir: str, k: int = 3, tz: str = LOCAL_ZONE, output: str | None = None
) -> DataFrame:
    """Q4 with weekday and hour read on ``tz``'s clock."""
    result = rank_peak_hours(weekday_hour_max(clean(spark, data_dir, zone=tz), tz), k)
    return save(spark, result, "peak_hours_local", output, order=best_first("dropoff_day", "max_passenger_count", "dropoff_hour"))


# ---------------------------------------------------------------------- Q5

MONTH_WEEKDAY_TIP_PCT_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER) AS dropoff_day,
       count(*) AS trips,
       avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS avg_tip_to_fare_pct
FROM clean GROUP BY 1, 2"""


def _top_tip_sql(day_expr: str, cte: str, ts: str) -> str:
    return f"""WITH {cte},
grid AS (
  SELECT CAST(month({ts}) AS INTEGER) AS dropoff_month, CAST({day_expr} AS INTEGER) AS dropoff_day,
         avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS avg_tip_to_fare_pct
  FROM clean GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dropoff_month ORDER BY avg_tip_to_fare_pct DESC NULLS LAST, dropoff_day) AS pos FROM grid)
SELECT dropoff_month, dropoff_day, avg_tip_to_fare_pct FROM ranked WHERE pos <= 5 ORDER BY dropoff_month, pos"""


TOP_TIP_WEEKDAYS_SQL = _top_tip_sql("dayofweek(tpep_dropoff_datetime) + 1", CLEAN_TRIPS_CTE, "tpep_dropoff_datetime")
TOP_TIP_DAYS_SQL = _top_tip_sql("dayofmonth(tpep_dropoff_datetime)", CLEAN_TRIPS_CTE, "tpep_dropoff_datetime")
LOCAL_TOP_TIP_WEEKDAYS_SQL = _top_tip_sql("dayofweek(local_ts) + 1", LOCAL_CLEAN_TRIPS_CTE, "local_ts")


def month_day_tip_pct(trips: DataFrame, by: str = "weekday", tz: str | None = None, with_trips: bool = False) -> DataFrame:
    """Mean per-trip tip-to-fare percentage per (month, weekday or day of
    the month).  Zero fares give no ratio and are skipped by the mean."""
    cal = clock(tz)
    day = F.dayofweek(cal) if by == "weekday" else F.dayofmonth(cal)
    aggs = [F.avg(tip_to_fare_pct()).alias("avg_tip_to_fare_pct")]
    if with_trips:
        aggs.insert(0, F.count(F.lit(1)).alias("trips"))
    return trips.groupBy(F.month(cal).alias("dropoff_month"), day.alias("dropoff_day")).agg(*aggs)


def rank_tip_days(grid: DataFrame, k: int = 5) -> DataFrame:
    """Per month the ``k`` highest means, NULL last, lower day first on ties."""
    order = [F.col("avg_tip_to_fare_pct").desc_nulls_last(), F.col("dropoff_day").asc()]
    top = top_k_per_group(grid, ["dropoff_month"], order, k, position="__pos")
    return top.orderBy("dropoff_month", "__pos").drop("__pos")


def top_tip_weekdays(spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None) -> DataFrame:
    """Q5: per drop-off month, the ``k`` weekdays with the highest mean
    per-trip tip-to-fare percentage (a mean of ratios, not a ratio of sums)."""
    result = rank_tip_days(month_day_tip_pct(clean(spark, data_dir), "weekday"), k)
    return save(spark, result, "top_tip_weekdays", output, order=best_first("dropoff_month", "avg_tip_to_fare_pct", "dropoff_day"))


def top_tip_days(spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None) -> DataFrame:
    """Q5 by day of the month instead of weekday."""
    result = rank_tip_days(month_day_tip_pct(clean(spark, data_dir), "day"), k)
    return save(spark, result, "top_tip_days", output, order=best_first("dropoff_month", "avg_tip_to_fare_pct", "dropoff_day"))


def top_tip_weekdays_local(
    spark: SparkSession, data_dir: str, k: int = 5, tz: str = LOCAL_ZONE, output: str | None = None
) -> DataFrame:
    """Q5 with month and weekday read on ``tz``'s clock."""
    result = rank_tip_days(month_day_tip_pct(clean(spark, data_dir, zone=tz), "weekday", tz), k)
    return save(spark, result, "top_tip_weekdays_local", output, order=best_first("dropoff_month", "avg_tip_to_fare_pct", "dropoff_day"))
