"""Data-quality jobs over the raw trip table and the zone lookup.

They justify the cleaning rule: stray dates, the block of five columns that
are NULL together, negative money and repeated rows.  ``profile_trip_data``
gathers them all into one (check, item, value) table from a single pass over
the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.measures import missing_fields
from farelens.operators.cleaning import clean_condition
from farelens.operators.dedupe import dedupe_rows, repeated_rows
from farelens.operators.profiling import (
    co_missing_count,
    frequent_values,
    histogram,
    missing_counts,
    monthly_profile,
    negative_counts,
    row_count,
)
from farelens.plans.common import clean, save
from farelens.plans.questions import CLEAN_TRIPS_CTE, TRIP_COLUMNS_SQL
from farelens.schema import CLEAN_MEASURES, DROPOFF, SPARSE_COLUMNS, TRIP_SCHEMA
from farelens.sources.tables import TripTables
from farelens.sources.workspace import new_run_dir

_MISSING_SQL = ",\n  ".join(
    f"count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
    + f") AS {f.name}"
    for f in TRIP_SCHEMA.fields
    if f.dataType.typeName() != "timestamp_ntz"
)
_SPARSE_NULL_SQL = " AND ".join(f"{c} IS NULL" for c in SPARSE_COLUMNS)
_CLEAN_SQL = (
    "tpep_dropoff_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01 00:00:00' AND "
    + " AND ".join(f"{c} >= 0" for c in CLEAN_MEASURES)
)
_ANY_NEGATIVE_SQL = " OR ".join(f"{c} < 0" for c in CLEAN_MEASURES)

PROFILE_ROW_COUNT_SQL = """SELECT 'taxi_trips' AS table_name, count(*) AS rows FROM taxi_trips
UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones"""

PROFILE_MISSING_SQL = f"SELECT\n  {_MISSING_SQL}\nFROM taxi_trips"

PROFILE_CO_MISSING_SQL = f"SELECT count(*) FILTER (WHERE {_SPARSE_NULL_SQL}) AS rows FROM taxi_trips"

PROFILE_YEAR_HISTOGRAM_SQL = """SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year, count(*) AS trips
FROM taxi_trips GROUP BY 1"""

PROFILE_MONTH_HISTOGRAM_SQL = """SELECT CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month, count(*) AS trips
FROM taxi_trips GROUP BY 1"""

PROFILE_NEGATIVES_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} < 0) AS {c}" for c in CLEAN_MEASURES
) + " FROM taxi_trips"

PROFILE_CLEAN_COUNT_SQL = f"SELECT count(*) AS rows, count(*) FILTER (WHERE {_CLEAN_SQL}) AS clean_rows FROM taxi_trips"

PROFILE_ZERO_FARES_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT count(*) AS clean_rows, count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_rows FROM clean"""

QUALITY_BY_MONTH_SQL = f"""SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS rows,
       count(*) FILTER (WHERE {_SPARSE_NULL_SQL}) AS co_missing_rows,
       count(*) FILTER (WHERE {_ANY_NEGATIVE_SQL}) AS negative_rows,
       count(*) FILTER (WHERE {_CLEAN_SQL}) AS clean_rows
FROM taxi_trips GROUP BY 1, 2"""

PROFILE_REPEATED_TRIPS_SQL = f"""SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM taxi_trips)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM taxi_trips)) AS repeated_rows
FROM taxi_trips"""

DEDUPE_TRIPS_SQL = f"SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies FROM taxi_trips GROUP BY ALL"

PROFILE_TRIP_DATA_SQL = f"""WITH t AS (SELECT * FROM taxi_trips)
SELECT 'rows' AS "check", 'taxi_trips' AS item, count(*) AS value FROM t
UNION ALL SELECT 'rows', 'taxi_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'missing', name, value FROM (UNPIVOT ({PROFILE_MISSING_SQL}) ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL SELECT 'co_missing', 'taxi_trips', count(*) FILTER (WHERE {_SPARSE_NULL_SQL}) FROM t
UNION ALL SELECT 'year', CAST(year(tpep_dropoff_datetime) AS VARCHAR), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'month', CAST(month(tpep_dropoff_datetime) AS VARCHAR), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'negative', name, value FROM (UNPIVOT ({PROFILE_NEGATIVES_SQL}) ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL SELECT 'clean', 'taxi_trips', count(*) FILTER (WHERE {_CLEAN_SQL}) FROM t
UNION ALL SELECT 'zone_name', Zone, ids FROM (
  SELECT Zone, count(*) AS ids FROM taxi_zones GROUP BY Zone ORDER BY ids DESC, Zone ASC NULLS FIRST LIMIT 5)"""


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the trip table and of the zone lookup."""
    tables = TripTables(spark, data_dir)
    trips = row_count(tables.trips()).select(F.lit("taxi_trips").alias("table_name"), "rows")
    zones = row_count(tables.zones()).select(F.lit("taxi_zones").alias("table_name"), "rows")
    return trips.unionByName(zones)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-or-NaN count of each non-timestamp trip column, one pass."""
    return missing_counts(TripTables(spark, data_dir).trips())


def profile_co_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose five sparse columns are NULL together."""
    return co_missing_count(TripTables(spark, data_dir).trips(), SPARSE_COLUMNS)


def profile_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per drop-off year."""
    return histogram(TripTables(spark, data_dir).trips(), F.year(DROPOFF), "dropoff_year")


def profile_month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per drop-off month number, years merged."""
    return histogram(TripTables(spark, data_dir).trips(), F.month(DROPOFF), "dropoff_month")


def profile_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values of each cleaning measure, one pass."""
    return negative_counts(TripTables(spark, data_dir).trips(), CLEAN_MEASURES)


def profile_clean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and the rows that survive cleaning, one pass."""
    trips = TripTables(spark, data_dir).trips()
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(clean_condition(), F.lit(False))).alias("clean_rows"),
    )


def profile_zero_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and those with a zero fare (-0.0 included)."""
    return clean(spark, data_dir).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_rows"),
    )


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = TripTables(spark, data_dir).trips()
    return monthly_profile(trips, F.col(DROPOFF), clean_condition(), SPARSE_COLUMNS, CLEAN_MEASURES)


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off (year, month): raw, co-missing, negative and clean rows."""
    return _monthly(spark, data_dir).select(
        "dropoff_year", "dropoff_month", "rows", "co_missing_rows", "negative_rows", "clean_rows"
    )


def profile_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct rows and the rows that repeat another."""
    return repeated_rows(TripTables(spark, data_dir).trips())


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct stored trip row, with its number of copies."""
    return dedupe_rows(TripTables(spark, data_dir).trips())


def profile_trip_data(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole profile as (check, item, value) rows, saved to ``output``
    (a fresh workspace folder when not given) and read back.  The counts per
    month that it is summed from are kept beside it, in ``<output>_by_month``."""
    output = output or new_run_dir(spark, "profile_trip_data")
    return save(spark, trip_data_profile(spark, data_dir, f"{output.rstrip('/')}_by_month"), "profile_trip_data", output)


def trip_data_profile(spark: SparkSession, data_dir: str, by_month: str | None = None) -> DataFrame:
    """The (check, item, value) profile of ``profile_trip_data``, unsaved.

    The trips are read once: every count is computed per drop-off (year,
    month), that small table is saved to ``by_month``, and the totals and the
    year and month histograms are sums over it.  (Without the saved table, column pruning would give each branch its own narrower
    scan of the trips.)
    """
    tables = TripTables(spark, data_dir)
    trips = tables.trips()
    counts = monthly_profile(trips, F.col(DROPOFF), clean_condition(), SPARSE_COLUMNS, CLEAN_MEASURES)
    monthly = save(spark, counts, "profile_by_month", by_month)

    singles = [("rows", "taxi_trips", "rows"), ("co_missing", "taxi_trips", "co_missing_rows"), ("clean", "taxi_trips", "clean_rows")]
    singles += [("missing", f.name, f"missing__{f.name}") for f in missing_fields(trips)]
    singles += [("negative", c, f"negative__{c}") for c in CLEAN_MEASURES]
    totals = monthly.agg(*[F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(col) for _, _, col in singles])
    stack = F.explode(
        F.array(*[F.struct(F.lit(chk).alias("check"), F.lit(item).alias("item"), F.col(col).alias("value")) for chk, item, col in singles])
    )
    parts = [totals.select(stack.alias("r")).select("r.*")]
    parts.append(
        monthly.groupBy(F.col("dropoff_year").cast("string").alias("item"))
        .agg(F.sum("rows").cast("bigint").alias("value"))
        .select(F.lit("year").alias("check"), "item", "value")
    )
    parts.append(
        monthly.groupBy(F.col("dropoff_month").cast("string").alias("item"))
        .agg(F.sum("rows").cast("bigint").alias("value"))
        .select(F.lit("month").alias("check"), "item", "value")
    )
    parts.append(row_count(tables.zones(), "value").select(F.lit("rows").alias("check"), F.lit("taxi_zones").alias("item"), "value"))
    parts.append(
        frequent_values(tables.zones(), "Zone", 5, "value").select(
            F.lit("zone_name").alias("check"), F.col("Zone").alias("item"), "value"
        )
    )
    profile = parts[0]
    for p in parts[1:]:
        profile = profile.unionByName(p)
    return profile


# Money columns whose sum a trip's total_amount should equal.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# Largest difference between total_amount and the sum of its parts that is
# still rounding, in dollars.
TOTAL_TOLERANCE = 0.01

_MONEY_SUM_SQL = " + ".join(f"COALESCE({c}, 0)" for c in MONEY_COLUMNS)

TOTAL_MISMATCH_BY_MONTH_SQL = f"""SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS rows,
       count(*) FILTER (WHERE abs(total_amount - ({_MONEY_SUM_SQL})) > {TOTAL_TOLERANCE}) AS mismatched_rows
FROM taxi_trips GROUP BY 1, 2"""

TRIP_TIME_ANOMALIES_BY_MONTH_SQL = """SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime > tpep_dropoff_datetime) AS pickup_after_dropoff,
       count(*) FILTER (WHERE tpep_dropoff_datetime - tpep_pickup_datetime > INTERVAL 1 DAY) AS longer_than_a_day
FROM taxi_trips GROUP BY 1, 2"""


def total_mismatch_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off (year, month): raw rows, and rows whose total_amount
    differs from the sum of the money columns (NULL as 0) by more than a
    cent, the rows a fare audit would look at."""
    trips = TripTables(spark, data_dir).trips()
    parts = None
    for c in MONEY_COLUMNS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    off = F.abs(F.col("total_amount") - parts) > F.lit(TOTAL_TOLERANCE)
    return trips.groupBy(
        F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(off).alias("mismatched_rows"))


def trip_time_anomalies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off (year, month): raw rows, rows picked up after their
    drop-off, and rows whose trip lasted more than a day."""
    trips = TripTables(spark, data_dir).trips()
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col(DROPOFF)
    return trips.groupBy(F.year(dropoff).alias("dropoff_year"), F.month(dropoff).alias("dropoff_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup > dropoff).alias("pickup_after_dropoff"),
        F.count_if(dropoff - pickup > F.expr("INTERVAL 1 DAY")).alias("longer_than_a_day"),
    )
