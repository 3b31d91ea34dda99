"""Rewrites many trip files as fewer, evenly filled ones in drop-off order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.timelines import total_before
from farelens.schema import DROPOFF, TRIP_SCHEMA
from farelens.sources.sinks import read_result
from farelens.sources.tables import TripTables
from farelens.sources.workspace import new_run_dir

ROWS_PER_FILE = 100_000

NUMBERED_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("file_number", T.IntegerType())])


def numbered_by_time(trips: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``trips``, read from files, with the number of the new file for each row.

    Rows are counted per drop-off time, and a time goes to the file in which its
    first row falls.  A time with more rows than half a file is dealt out evenly
    over pieces of that size, so files hold between a half and one and a half
    times ``rows_per_file``; only the last may hold less.  No row is sorted for
    this, and no time has to fit into one task.
    """
    half = max(1, rows_per_file // 2)
    times = trips.groupBy(F.col(DROPOFF).alias("__time")).agg(F.count(F.lit(1)).alias("__rows"))
    places = total_before(times, "__time", "__rows", "__before").withColumn("__pieces", F.ceil(F.col("__rows") / half))
    rows = trips.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("__deal"))
    joined = rows.join(places, rows[DROPOFF].eqNullSafe(places["__time"]))
    place = F.col("__before") + F.floor(F.pmod("__deal", "__pieces") * F.col("__rows") / F.col("__pieces"))
    return joined.select(*trips.columns, (F.floor(place / rows_per_file) + 1).cast("int").alias("file_number"))


def compact_trip_files(spark: SparkSession, data_dir: str, output: str | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write all stored trips to ``output`` as one file for each ``file_number``,
    in drop-off order, and return them with that number.

    Each file covers a short stretch of time, and a filter on ``file_number``
    leaves out all others.  The old files are not touched; use the new ones once
    the job has ended.
    """
    output = output or new_run_dir(spark, "compact_trip_files")
    numbered = numbered_by_time(TripTables(spark, data_dir).trips(), rows_per_file)
    (
        numbered.repartition("file_number").sortWithinPartitions("file_number", DROPOFF)
        .write.mode("overwrite").partitionBy("file_number").parquet(output)
    )
    return read_result(spark, output, schema=NUMBERED_SCHEMA)
