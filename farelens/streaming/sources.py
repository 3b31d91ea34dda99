"""Trip files as a stream.

New files dropped into a folder are picked up in the order they arrive
(modification time) and read under the declared schema, all that wait in one
micro-batch unless ``max_files`` bounds it; the stream's checkpoint records which files were read, so
a restarted query neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.schema import TRIP_SCHEMA


def trip_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame of the trip rows in the files of ``folder``."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)
