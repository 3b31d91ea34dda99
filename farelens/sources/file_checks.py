"""Checks that Parquet files hold the declared columns.

Reading files under a declared schema fills a column that a file lacks with
NULL, and a merged schema does not show the gap either.  So files are read under
a schema that names a stand-in value for each column: where all rows of a file hold
the stand-in, the column is missing.  A check takes a few Spark jobs, however many
files there are, and a large file is read by many tasks.
"""

from __future__ import annotations

import re
import time
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stand-ins by type, as SQL; no trip holds such values.
STAND_INS = {
    T.LongType: "-9223372036854775807L",
    T.DoubleType: "-1.7976931348623157E308D",
    T.StringType: "'(no such column)'",
    T.TimestampNTZType: "TIMESTAMP_NTZ '0001-01-01 00:00:00'",
}

#: Files checked in this process by table: their names, and when the check began.
_checked: dict[str, tuple[frozenset[str], float]] = {}
#: Clocks of the storage and of this machine may differ by so many seconds.
CLOCK_DIFFERENCE = 300


class SchemaMismatchError(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def _types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def _bad_column(stored: T.StructType, declared: T.StructType) -> str | None:
    """The first declared column that is missing or has another type."""
    found = _types(stored)
    return next((f.name for f in declared.fields if found.get(f.name) != f.dataType), None)


def missing_columns(spark: SparkSession, paths: list[str], declared: T.StructType) -> DataFrame:
    """file and column for every declared column that a file with rows lacks;
    columns that are there must have their declared types."""
    stand_ins = {f.name: STAND_INS[type(f.dataType)] for f in declared.fields}
    probe = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": stand_ins[f.name]}) for f in declared.fields])
    lacks = [F.every(F.col(c).eqNullSafe(F.expr(v))).alias(c) for c, v in stand_ins.items()]
    files = spark.read.schema(probe).parquet(*paths).groupBy(F.col("_metadata.file_path").alias("file")).agg(*lacks)
    lacking = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in stand_ins]))
    return files.select("file", F.explode(lacking).alias("column"))


def _problem(spark: SparkSession, paths: list[str], declared: T.StructType, folders: frozenset[str] = frozenset()) -> str | None:
    """What is wrong with some of the files, found in a few Spark jobs; columns
    named by ``folders`` are no part of the files."""
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except Exception as failure:
        if "CANNOT_MERGE_SCHEMAS" not in str(failure):
            raise
        return f"files disagree on their columns: {str(failure)[:1000]}"
    bad = _bad_column(merged, declared)
    if bad:
        return f"column {bad} is missing or has another type than declared"
    extra = set(_types(merged)) - set(_types(declared)) - folders
    if extra:
        return f"undeclared columns {', '.join(sorted(extra))}"
    first = missing_columns(spark, paths, declared).agg(F.min(F.struct("file", "column"))).first()[0]
    return f"{first['file']}: column {first['column']} is missing" if first else None


def check_parquet_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless every file under ``path`` has exactly the declared columns
    with their types; their order does not matter.

    Files that passed are remembered for as long as this process runs and are
    checked again only if they have changed since.
    """
    begun = time.time()
    reader = spark.read.schema(declared)
    files = frozenset(map(unquote, reader.parquet(path).inputFiles()))
    known, since = _checked.get(path, (frozenset(), 0.0))
    if known:
        changed_after = datetime.fromtimestamp(since - CLOCK_DIFFERENCE, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        changed = reader.option("modifiedAfter", changed_after).option("timeZone", "UTC").parquet(path).inputFiles()
        known = known - frozenset(map(unquote, changed))
    new = sorted(files - known)
    if new:
        folders = frozenset(re.findall(r"/([^/=]+)=", new[0]))
        problem = _problem(spark, new if known else [path], declared, folders)
        if problem:
            raise SchemaMismatchError(f"{path}: {problem}")
    _checked[path] = (files, begun)


def bad_columns(spark: SparkSession, files: list[str], declared: T.StructType) -> dict[str, str]:
    """The first missing or mistyped column of each of ``files`` that has one;
    further columns do no harm.

    Files are checked together, and only a group with a fault is halved, so
    sound files cost a few Spark jobs in all.
    """
    if not files:
        return {}
    if len(files) == 1:
        bad = _bad_column(spark.read.parquet(files[0]).schema, declared)
        return {files[0]: bad} if bad else {}
    if _problem(spark, files, declared) is None:
        return {}
    half = len(files) // 2
    return bad_columns(spark, files[:half], declared) | bad_columns(spark, files[half:], declared)
