"""Writers for results and curated trip tables.

All writes go through Spark's writers, so they are distributed (one file per
task) and atomic per job through the output committer.  Reruns replace
rather than append: whole outputs use ``overwrite``; partitioned tables can
replace only the partitions a job produces (``partitionOverwriteMode``
``dynamic``), which is what a one-month backfill needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV layout that reads back to the same values: a header row, timestamps to
# the microsecond, spaces kept at both ends, NULL written as \N and the empty
# string as "" (Spark's reader would otherwise turn both an empty field and
# "" into NULL).  Text holds \b for a backslash, \n and \r for line breaks,
# so that no value looks like NULL or spans lines.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": CSV_NULL,
    "escape": '"',
}


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save a result, replacing any earlier output at ``path``."""
    if fmt == "csv":
        df = _with_text(df, [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")])
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(path)
    return path


def read_result(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read back a result written by ``write_result``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    saved = reader.load(path)
    return _with_text(saved, [("\\n", "\n"), ("\\r", "\r"), ("\\b", "\\")]) if fmt == "csv" else saved


def _with_text(df: DataFrame, replacements: list[tuple[str, str]]) -> DataFrame:
    """``df`` with the replacements made, one after another, in text columns."""
    out = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            for old, new in replacements:
                column = F.replace(column, F.lit(old), F.lit(new))
        out.append(column.alias(field.name))
    return df.select(*out)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], only_present: bool = False) -> str:
    """Write a table partitioned by ``partition_cols``.

    With ``only_present`` the write replaces just the partitions that ``df``
    holds rows for and leaves every other partition as it was; otherwise the
    whole table is replaced.  Either way a rerun never appends twice.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_present else "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return path
