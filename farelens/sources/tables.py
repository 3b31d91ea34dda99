"""Readers for the trip table and its lookups.

Every reader takes a path (any Hadoop URI: local, ``hdfs://``, object
stores) and returns a lazy DataFrame; nothing is collected.  The trip reader
declares its schema and first checks the files' own schemas against it, so a
month written with other columns or types fails loudly instead of being
silently widened or filled with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.schema import (
    PAYMENT_TYPE_SCHEMA,
    RATE_CODE_SCHEMA,
    TRIP_SCHEMA,
    ZONE_TEXT_SCHEMA,
)
from farelens.sources.file_checks import check_parquet_schema


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` inside a dataset folder.

    A table is either one Parquet file or a folder of them (one per month,
    say); Spark reads both the same way.
    """
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_trip_files(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """All trip files under ``path`` as one table under the declared schema.

    Nothing is filtered, cast to other values or de-duplicated.  Every file's
    schema is checked first; pass ``validate=False`` only for tables that this
    library wrote.
    """
    if validate:
        check_parquet_schema(spark, path, TRIP_SCHEMA)
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def _is_csv(path: str, fmt: str | None) -> bool:
    if fmt is not None:
        return fmt == "csv"
    return path.rstrip("/").lower().endswith(".csv")


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup as header-named text columns, values exactly as stored.

    CSV files are read with their header row and no type inference; other
    values keep every byte, and an empty field is NULL, as Spark's CSV reader
    has it.  Parquet copies of the lookup are read as they are, any non-text
    column turned into its text form so callers always see strings.
    """
    if _is_csv(path, fmt):
        return (
            spark.read.option("header", "true")
            .option("enforceSchema", "false")
            .schema(ZONE_TEXT_SCHEMA)
            .csv(path)
        )
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in ZONE_TEXT_SCHEMA.fields])


def read_zone_lookup_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a CSV file with column types inferred from the
    data (``LocationID`` becomes an integer when every id is one).

    Inference reads the file an extra time; prefer ``read_zone_lookup_typed``
    for jobs, and this for exploring a new lookup file.
    """
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def read_zone_lookup_typed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup with ``LocationID`` as an integer.

    Ids that are not integers (letters, empty, out of range) become NULL
    without an error and their rows are kept.
    """
    zones = read_zone_lookup(spark, path, fmt)
    return zones.select(
        F.col("LocationID").try_cast("int").alias("LocationID"),
        "Borough",
        "Zone",
        "service_zone",
    )


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    """Payment code lookup (code, description)."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("payment_type").cast(PAYMENT_TYPE_SCHEMA["payment_type"].dataType),
        F.col("description").cast("string"),
    )


def read_rate_codes(spark: SparkSession, path: str) -> DataFrame:
    """Rate code lookup (code, description)."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("RatecodeID").cast(RATE_CODE_SCHEMA["RatecodeID"].dataType),
        F.col("description").cast("string"),
    )


class TripTables:
    """The four tables of one dataset folder, read on demand."""

    def __init__(self, spark: SparkSession, data_dir: str, validate: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.validate = validate

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def trips(self) -> DataFrame:
        return read_trip_files(self.spark, self.path("taxi_trips"), self.validate)

    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.path("taxi_zones"))

    def zones_typed(self) -> DataFrame:
        return read_zone_lookup_typed(self.spark, self.path("taxi_zones"))

    def payment_types(self) -> DataFrame:
        return read_payment_types(self.spark, self.path("payment_types"))

    def rate_codes(self) -> DataFrame:
        return read_rate_codes(self.spark, self.path("rate_codes"))
