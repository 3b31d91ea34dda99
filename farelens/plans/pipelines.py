"""Batch pipelines that curate and export the trip data.

- ``load_clean_trips``: ingest under the declared schema, write the clean
  trips as a table and every other row to a quarantine folder;
- ``write_trips_by_month``: the clean trips as a table partitioned by
  drop-off year and month;
- ``backfill_month``: recompute one month's partition from raw trips,
  leaving the others untouched;
- ``export_clean_trips_csv``: the clean trips as CSV with a header, in a
  layout that reads back to the same values;
- ``fare_per_mile_outliers``: clean trips with an unlikely fare for their
  distance as a table, counted per rate code and month;
- ``run_question_set``: the five questions (and the local Q3) in sequence,
  each result and its log saved to its own folder.

Every write replaces what a previous run of the same job wrote at the same
place, so reruns never append twice.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.cleaning import clean_trips, rejected_trips
from farelens.plans import questions
from farelens.plans.questions import CLEAN_TRIPS_CTE, TRIP_COLUMNS_SQL
from farelens.schema import CLEAN_MEASURES, DROPOFF, TRIP_SCHEMA
from farelens.sources.sinks import read_result, write_partitioned, write_result
from farelens.sources.tables import TripTables
from farelens.sources.workspace import new_run_dir

MONTH_TABLE_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField("dropoff_year", T.IntegerType()), T.StructField("dropoff_month", T.IntegerType())]
)

QUARANTINE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])

_REASON_SQL = "CASE WHEN NOT COALESCE(tpep_dropoff_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01 00:00:00', false) THEN 'period'\n" + "\n".join(
    f"  WHEN NOT COALESCE({c} >= 0, false) THEN '{c}'" for c in CLEAN_MEASURES
) + "\nEND"

LOAD_CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT {TRIP_COLUMNS_SQL} FROM clean"

EXPORT_CLEAN_TRIPS_CSV_SQL = LOAD_CLEAN_TRIPS_SQL

QUARANTINE_REJECTED_TRIPS_SQL = f"""SELECT * FROM (SELECT {TRIP_COLUMNS_SQL}, {_REASON_SQL} AS reject_reason FROM taxi_trips)
WHERE reject_reason IS NOT NULL"""

WRITE_TRIPS_BY_MONTH_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT {TRIP_COLUMNS_SQL}, CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month FROM clean"""

BACKFILL_MONTH_SQL = f"""SELECT * FROM ({WRITE_TRIPS_BY_MONTH_SQL}) WHERE dropoff_year = 2022 AND dropoff_month = 3"""


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"dropoff_year": F.year(DROPOFF), "dropoff_month": F.month(DROPOFF)})


def time_clustered(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows laid out for writing: rebalanced on ``keys`` and sorted by them
    and by drop-off time within each task.

    The ``rebalance`` hint lets adaptive execution size the write tasks from
    the real data: a month that holds a third of all trips is split over as
    many tasks as its size needs, small months are packed together, and each
    task writes few files.  Sorting by drop-off time gives every file tight
    time ranges, so later readers can skip row groups; leading with the
    partition columns keeps Spark's writer from sorting again.
    """
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys, DROPOFF)


def load_clean_trips(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Ingest the trip files: clean rows to ``table``, the rest (with the
    rule they break) to ``quarantine``; returns the written clean table.

    Files whose columns or types differ from the declared schema fail the
    job before anything is written.
    """
    base = new_run_dir(spark, "load_clean_trips") if table is None or quarantine is None else None
    table = table or f"{base}/clean"
    quarantine = quarantine or f"{base}/quarantine"
    raw = TripTables(spark, data_dir).trips()
    write_result(clean_trips(raw), table)
    write_result(rejected_trips(raw), quarantine)
    return read_result(spark, table, schema=TRIP_SCHEMA)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The stored rows that fail the cleaning rule, each with the first rule
    it breaks, written to a quarantine folder and read back."""
    quarantine = quarantine or new_run_dir(spark, "quarantine_rejected_trips")
    write_result(rejected_trips(TripTables(spark, data_dir).trips()), quarantine)
    return read_result(spark, quarantine, schema=QUARANTINE_SCHEMA)


def write_trips_by_month(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the clean trips partitioned by drop-off year and month; a rerun
    replaces the table.  Returns the written rows."""
    table = table or new_run_dir(spark, "trips_by_month")
    month_rows = _with_month(clean_trips(TripTables(spark, data_dir).trips()))
    write_partitioned(time_clustered(month_rows, ("dropoff_year", "dropoff_month")), table, ["dropoff_year", "dropoff_month"])
    return read_result(spark, table, schema=MONTH_TABLE_SCHEMA)


def partition_path(table: str, year: int, month: int) -> str:
    """Folder of one (year, month) partition of a month-partitioned table."""
    return f"{table.rstrip('/')}/dropoff_year={year}/dropoff_month={month}"


def backfill_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    month: int = 3,
    table: str | None = None,
) -> DataFrame:
    """Recompute the (``year``, ``month``) partition of a month-partitioned
    clean-trip table from raw trips and replace only that partition.

    Like ``INSERT OVERWRITE ... PARTITION``: the month's rows are written
    over that one partition folder, so a month that has lost all its rows
    ends up empty and every other partition stays exactly as it was.  A
    rerun writes the same partition again.  Without ``table`` the table is
    first built with ``write_trips_by_month`` in a fresh folder.
    """
    if table is None:
        table = new_run_dir(spark, "trips_by_month")
        write_trips_by_month(spark, data_dir, table)
    start = datetime(year, month, 1)
    end = datetime(year + (month == 12), month % 12 + 1, 1)
    raw = TripTables(spark, data_dir).trips()
    month_rows = clean_trips(raw).filter(
        (F.col(DROPOFF) >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col(DROPOFF) < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    write_result(time_clustered(month_rows), partition_path(table, year, month))
    table_rows = read_result(spark, table, schema=MONTH_TABLE_SCHEMA)
    return table_rows.filter((F.col("dropoff_year") == year) & (F.col("dropoff_month") == month))


def export_clean_trips_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean trips as CSV files with a header row and read them
    back under the declared schema: every value comes back equal, NULL stays
    NULL and an empty string stays empty."""
    output = output or new_run_dir(spark, "export_clean_trips_csv")
    write_result(clean_trips(TripTables(spark, data_dir).trips()), output, fmt="csv")
    return read_result(spark, output, fmt="csv", schema=TRIP_SCHEMA)


FARE_PER_MILE_OUTLIERS_SQL = f"""WITH {CLEAN_TRIPS_CTE},
rated AS (SELECT *, CASE WHEN trip_distance <> 0 AND NOT isnan(fare_amount / trip_distance) THEN fare_amount / trip_distance END AS fare_per_mile FROM clean)
SELECT RatecodeID, CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month, count(*) AS trips,
       count(*) FILTER (fare_per_mile < 2.5) AS low_trips, count(*) FILTER (fare_per_mile > 100) AS high_trips
FROM rated GROUP BY 1, 2, 3"""


def fare_per_mile_outliers(
    spark: SparkSession, data_dir: str, low: float = 2.5, high: float = 100.0, output: str | None = None
) -> DataFrame:
    """Write the clean trips that cost less than ``low`` or more than ``high``
    dollars a mile to ``output/trips``, with their ``fare_per_mile``, and how
    many there are per rate code and drop-off month, beside all clean trips, to
    ``output/counts``.  Returns the counts.

    A trip without distance, or whose ratio is NaN, has no fare per mile and is
    no outlier.
    """
    ratio = F.try_divide("fare_amount", "trip_distance")
    rated = clean_trips(TripTables(spark, data_dir).trips()).withColumn("fare_per_mile", F.when(~F.isnan(ratio), ratio))
    too_low, too_high = F.col("fare_per_mile") < low, F.col("fare_per_mile") > high
    output = output or new_run_dir(spark, "fare_per_mile_outliers")
    write_result(rated.where(too_low | too_high), f"{output}/trips")
    counts = rated.groupBy(
        "RatecodeID", F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(too_low).alias("low_trips"),
        F.count_if(too_high).alias("high_trips"),
    )
    write_result(counts, f"{output}/counts")
    return read_result(spark, f"{output}/counts", schema=counts.schema)


QUESTION_SET = {
    "q1_max_tip_in_zone": questions.max_tip_in_zone,
    "q2_max_tolls_per_month": questions.max_tolls_per_month,
    "q3_window_averages": questions.window_averages,
    "q3_window_averages_local": questions.window_averages_local,
    "q4_peak_hours": questions.peak_hours,
    "q5_top_tip_weekdays": questions.top_tip_weekdays,
}

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("question", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("log", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("started_at", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class QuestionSetError(RuntimeError):
    """Raised after a question-set run in which some questions failed."""


def run_question_set(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the question set in sequence; each result goes to
    ``output/<question>/result`` and its log (status, rows, seconds, start
    time, error) to ``output/<question>/log``.

    A failing question does not stop the others: every question is tried
    and logged, then the run raises ``QuestionSetError`` naming the
    failures.  Returns one row per question.
    """
    output = output or new_run_dir(spark, "question_set")
    records = []
    for name, job in QUESTION_SET.items():
        started = datetime.now().isoformat(timespec="seconds")
        t0 = time.perf_counter()
        result_path = f"{output}/{name}/result"
        try:
            rows, status, error = job(spark, data_dir, output=result_path).count(), "ok", None
        except Exception as failure:  # logged below, raised after the other questions ran
            rows, status, error = None, "failed", f"{type(failure).__name__}: {failure}"
        seconds = round(time.perf_counter() - t0, 3)
        log_path = f"{output}/{name}/log"
        entry = (name, result_path, log_path, status, rows, seconds, started, error)
        spark.createDataFrame([entry], RUN_LOG_SCHEMA).coalesce(1).write.mode("overwrite").json(log_path)
        records.append(entry)
    summary = f"{output}/summary"
    spark.createDataFrame(records, RUN_LOG_SCHEMA).coalesce(1).write.mode("overwrite").json(summary)
    failed = [r[0] for r in records if r[3] != "ok"]
    if failed:
        raise QuestionSetError(f"questions failed: {', '.join(failed)}; logs under {output}")
    return spark.read.schema(RUN_LOG_SCHEMA).json(summary)
