"""Streaming versions of the trip jobs.

Each ``start_*`` function starts a Structured Streaming query over a folder
of arriving trip files and returns it; ``run_until_caught_up`` drives a query
started with ``available_now=True`` through every file present and waits.
All progress lives in the checkpoint folder, so a stopped query resumes
where it left off without losing or repeating a file.

- ``start_clean_ingest``: clean rows appended to a table, rejects (with the
  rule they break) to a quarantine folder; both are Spark file sinks, which
  commit each micro-batch exactly once.
- ``start_window_averages``, ``start_peak_hours``: streaming aggregations
  whose whole result (a handful of rows) is rewritten as a new version of a
  ``VersionedTable`` after each micro-batch; late rows are never dropped.
- ``start_max_tolls_per_month``: the rows at each month's largest non-zero
  toll, maintained incrementally: each micro-batch merges its candidates
  with the previous version's winners, so the work per batch is the batch
  plus the current winners, never the whole history.
- ``start_daily_counts``: per-day counts finalised once the event-time
  watermark passes the day, rows behind it dropped (append mode).
- ``start_daily_arrivals``: clean trips per day so far, late ones included;
  ``late_trip_report`` holds them against the finalised days to tell how many
  trips ``start_daily_counts`` dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.calendar import instant_utc_date, wall_clock_instant
from farelens.operators.cleaning import clean_trips, rejected_trips
from farelens.operators.lookups import cross_zone_trips
from farelens.operators.ranking import rows_at_group_max
from farelens.operators.windows import tumbling_window
from farelens.plans.common import months_in_period
from farelens.plans.questions import rank_peak_hours, weekday_hour_max
from farelens.schema import DROPOFF, TRIP_SCHEMA
from farelens.streaming.state import VersionedTable

WINDOW_AVERAGES_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
        T.StructField("avg_total_amount", T.DoubleType()),
    ]
)

PEAK_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("dropoff_day", T.IntegerType()),
        T.StructField("dropoff_hour", T.IntegerType()),
        T.StructField("max_passenger_count", T.DoubleType()),
    ]
)

TOLL_WINNERS_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField("dropoff_year", T.IntegerType()), T.StructField("dropoff_month", T.IntegerType())]
)

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("dropoff_date", T.DateType()),
        T.StructField("trips", T.LongType()),
        T.StructField("avg_total_amount", T.DoubleType()),
    ]
)

DAILY_ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("dropoff_date", T.DateType()), T.StructField("trips", T.LongType())]
)


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``available_now=True`` to finish,
    re-raising any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def start_clean_ingest(
    stream: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Append clean trips to ``table`` and rejected rows to ``quarantine``.

    Two file-sink queries over the same source, each with its own
    checkpoint; a file sink records committed files in its metadata log, so
    readers of the table never see a batch twice or half written.
    """
    clean_q = _start(
        clean_trips(stream).writeStream.format("parquet").outputMode("append").option("path", table),
        f"{checkpoint}/clean",
        available_now,
        interval,
    )
    reject_q = _start(
        rejected_trips(stream).writeStream.format("parquet").outputMode("append").option("path", quarantine),
        f"{checkpoint}/quarantine",
        available_now,
        interval,
    )
    return [clean_q, reject_q]


def _version_sink(table: VersionedTable, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(shape(batch) if shape else batch, batch_id)

    return write


def start_window_averages(
    stream: DataFrame,
    zones: DataFrame,
    result: VersionedTable,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Q3 kept up to date: per 15-day window, mean distance and total of
    cross-zone clean trips (the zone lookup is a static broadcast side)."""
    crossed = cross_zone_trips(clean_trips(stream), zones)
    windowed = tumbling_window(crossed.select(DROPOFF, "trip_distance", "total_amount"), DROPOFF)
    agg = windowed.groupBy("window_start", "window_end").agg(
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(_version_sink(result))
    return _start(writer, checkpoint, available_now, interval)


def start_peak_hours(
    stream: DataFrame,
    result: VersionedTable,
    checkpoint: str,
    k: int = 3,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Q4 kept up to date: the (weekday, hour) maxima are streaming state
    (at most 168 groups); each batch re-ranks them into a new version."""
    grid = weekday_hour_max(clean_trips(stream))
    writer = grid.writeStream.outputMode("complete").foreachBatch(
        _version_sink(result, lambda g: rank_peak_hours(g, k))
    )
    return _start(writer, checkpoint, available_now, interval)


def start_max_tolls_per_month(
    stream: DataFrame,
    result: VersionedTable,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Q2 kept up to date: after each micro-batch, ``result`` holds every
    clean trip with a non-zero toll equal to its month's largest so far."""
    candidates = (
        clean_trips(stream)
        .filter(F.col("tolls_amount") != 0)
        .withColumns({"dropoff_year": F.year(DROPOFF), "dropoff_month": F.month(DROPOFF)})
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = result.read_before(batch_id)
        pool = previous.unionByName(batch.select(*TOLL_WINNERS_SCHEMA.names))
        winners = rows_at_group_max(pool, ["dropoff_year", "dropoff_month"], "tolls_amount", months_in_period())
        result.write(winners, batch_id)

    writer = candidates.writeStream.outputMode("append").foreachBatch(merge)
    return _start(writer, checkpoint, available_now, interval)


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("__event_time", wall_clock_instant(DROPOFF))


def start_daily_counts(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    delay: str = "1 day",
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean trips and mean total per drop-off day, each day written once,
    when the watermark (latest drop-off seen minus ``delay``) passes its
    end; rows for days already written are dropped."""
    timed = _event_time(clean_trips(stream).select(DROPOFF, "total_amount"))
    agg = (
        timed.withWatermark("__event_time", delay)
        .groupBy(F.window("__event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"))
        .select(instant_utc_date(F.col("window.start")).alias("dropoff_date"), "trips", "avg_total_amount")
    )
    writer = agg.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now, interval)


def start_daily_arrivals(
    stream: DataFrame,
    result: VersionedTable,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean trips that have arrived so far per drop-off day, however late."""
    agg = clean_trips(stream).groupBy(F.to_date(DROPOFF).alias("dropoff_date")).agg(F.count(F.lit(1)).alias("trips"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_version_sink(result))
    return _start(writer, checkpoint, available_now, interval)


def read_daily_counts(spark, output: str) -> DataFrame:
    """The days finalised so far by ``start_daily_counts``."""
    try:
        return spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], DAILY_COUNTS_SCHEMA)


def late_trip_report(spark, arrivals: VersionedTable, daily_output: str) -> DataFrame:
    """Per drop-off day, the clean trips that came after the day was final.

    ``daily_output``, written by ``start_daily_counts``, is the one record of
    which days are final: its newest day and all before it, since days end in
    order.  Trips that arrived for such a day but are not in its count were
    late, also those of a day that had no trip in time.  While the two queries
    have read the same files, counted and late trips add up to all clean trips.
    """
    final = read_daily_counts(spark, daily_output).select("dropoff_date", F.col("trips").alias("in_time"))
    newest = final.agg(F.max("dropoff_date")).first()[0]
    late = F.col("trips") - F.coalesce("in_time", F.lit(0))
    return (
        arrivals.read()
        .where(F.col("dropoff_date") <= F.lit(newest).cast("date"))
        .join(final, "dropoff_date", "left")
        .select("dropoff_date", late.alias("late_trips"))
        .where("late_trips > 0")
    )
