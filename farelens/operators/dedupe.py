"""Exact repeats of whole rows.

Rows are grouped on every column with Spark's grouping semantics: NULL
matches NULL, NaN matches NaN (and -0.0 matches 0.0, as SQL equality has
it); the values returned are the stored ones.  Partial aggregation collapses
repeats inside each task before the shuffle, so a row repeated a million
times costs one row per task.  It holds all distinct rows of a task in memory,
so that rows are first dealt into parts of even size (``in_even_parts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_negative_zero(col: str) -> Column:
    """The value is -0.0 (which compares equal to 0.0)."""
    return (F.col(col) == 0) & (F.col(col).cast("string") == F.lit("-0.0"))


def in_even_parts(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in partitions of the advisory size, however much of a
    table each task reads.  Equal rows stay together unless they are too many
    for one partition."""
    return df.withColumn("__part", F.xxhash64(*df.columns)).hint("rebalance", "__part").drop("__part")


def dedupe_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row, unchanged, with the number of stored copies.

    Grouping keys are normalised (-0.0 becomes 0.0), so each row also
    carries a small bit mask of the floating-point columns that hold -0.0;
    the mask is aggregated with ``max`` (one integer in the shuffle) and
    puts the sign back, so a group of -0.0 copies stays -0.0.
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    mask = F.lit(0)
    for bit, c in enumerate(floats):
        mask = mask.bitwiseOR(F.when(is_negative_zero(c), F.lit(1 << bit)).otherwise(F.lit(0)))
    grouped = in_even_parts(df).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias(copies), F.max(mask).alias("__negative_zeros")
    )
    restored = {
        c: F.when(
            (F.col("__negative_zeros").bitwiseAND(F.lit(1 << floats.index(c))) != 0) & (F.col(c) == 0),
            F.lit(-0.0).cast(df.schema[c].dataType),
        ).otherwise(F.col(c))
        for c in floats
    }
    return grouped.select(*[restored[c].alias(c) if c in restored else F.col(c) for c in df.columns], copies)


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and ``repeated_rows``, the
    number of stored rows that repeat an earlier one."""
    per_row = in_even_parts(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    totals = per_row.agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    totals = totals.select(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "distinct_rows")
    return totals.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
