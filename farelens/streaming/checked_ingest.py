"""Ingest of arriving trip files that judges each file as a whole.

A file that lacks a column, or holds one with another type, would either stop a
stream or lose all its trips to the cleaning rule.  Here such files are set
aside and reported, and the others are taken in.

The stream consists of file names, not rows.  Each micro-batch checks its files,
then writes their clean trips, their other trips and a report into folders that
carry the batch's number.  A batch that runs again after a failure gets the same
files and replaces its folders, so nothing is lost or repeated.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.measures import is_true
from farelens.operators.cleaning import clean_condition, clean_trips, rejected_trips
from farelens.schema import TRIP_SCHEMA
from farelens.sources.file_checks import bad_columns
from farelens.sources.sinks import read_result, write_result

FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"

#: Most files of a micro-batch, whose names pass through Spark's driver.
FILES_PER_BATCH = 1000

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("bad_column", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
    ]
)


def _file_counts(rows: DataFrame, clean: Column) -> DataFrame:
    return rows.groupBy(F.col("_metadata.file_path").alias("stored")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(clean).alias("clean_rows")
    )


def ingest_files(batch: DataFrame, batch_id: int, table: str, quarantine: str, report: str) -> None:
    """Take in the files named by ``batch`` (path) as batch ``batch_id``."""
    spark = batch.sparkSession
    files = sorted(unquote(r["path"]) for r in batch.select("path").collect())  # FILES_PER_BATCH rows at most
    if not files:
        return
    bad = bad_columns(spark, files, TRIP_SCHEMA)
    good = [f for f in files if f not in bad]
    folder = f"batch={batch_id}"
    counts = []
    if good:
        trips = spark.read.schema(TRIP_SCHEMA).parquet(*good)
        write_result(clean_trips(trips).hint("rebalance"), f"{table}/{folder}")
        write_result(rejected_trips(trips).hint("rebalance"), f"{quarantine}/{folder}")
        counts.append(_file_counts(trips, is_true(clean_condition())))
    if bad:  # no column is read, so none can fail
        counts.append(_file_counts(spark.read.schema(TRIP_SCHEMA).parquet(*bad), F.lit(False)))
    found = counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
    judged = spark.createDataFrame([(f, f not in bad, bad.get(f)) for f in files], "file string, accepted boolean, bad_column string")
    rows, clean = F.coalesce("rows", F.lit(0).cast("long")), F.coalesce("clean_rows", F.lit(0).cast("long"))
    result = judged.join(found, F.url_decode("stored") == F.col("file"), "left").select(
        "file", "accepted", "bad_column", rows.alias("rows"), clean.alias("clean_rows"),
        F.when(F.col("accepted"), rows - clean).otherwise(0).alias("quarantined_rows"),
    )
    write_result(result.coalesce(1), f"{report}/{folder}")


def start_checked_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    report: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Watch ``source`` (a folder, or a pattern of folders) for trip files.

    Of files with all declared columns, clean trips are appended to ``table``
    and the other trips, with the rule they break, to ``quarantine``.  Other
    files stay where they are, untouched.  ``report`` gets a row for each file:
    see ``read_report``.
    """
    names = spark.readStream.format("binaryFile").schema(FILE_LISTING).option("maxFilesPerTrigger", str(files_per_batch)).load(source)
    writer = (
        names.select("path")  # contents are not read
        .writeStream.foreachBatch(partial(ingest_files, table=table, quarantine=quarantine, report=report))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """One row for each file taken in so far: file, accepted, bad_column (the
    first that is missing or has another type), rows, clean_rows and
    quarantined_rows (both 0 for a rejected file)."""
    try:
        return read_result(spark, report, schema=REPORT_SCHEMA).select(*REPORT_SCHEMA.names)
    except AnalysisException:  # no batch has ended yet
        return spark.createDataFrame([], REPORT_SCHEMA)
