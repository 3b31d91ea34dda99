"""Data-quality profiling as DataFrames.

Each profile is one aggregation over the table: the per-column counts are
``count_if`` terms of a single ``agg``, so a profile of many columns still
reads the data once.  ``monthly_profile`` goes further and computes every
count per drop-off (year, month) in one pass; the whole-table figures and the
year and month histograms are then sums over that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.measures import all_null, is_missing, is_true, missing_fields
from farelens.operators.ranking import top_n


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row: the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias(out))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row, one column per non-timestamp column: NULL (or NaN, for
    floating-point columns) count."""
    return df.agg(*[F.count_if(is_missing(f)).alias(f.name) for f in missing_fields(df)])


def co_missing_count(df: DataFrame, columns: list[str], out: str = "rows") -> DataFrame:
    """One row: rows where all ``columns`` are NULL together."""
    return df.agg(F.count_if(all_null(columns)).alias(out))


def negative_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row, one column per measure: values ``< 0`` (NULL and NaN are
    not negative)."""
    return df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])


def histogram(df: DataFrame, key: Column, name: str, out: str = "trips") -> DataFrame:
    """Rows per value of ``key``; values without rows are absent."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(out))


def frequent_values(df: DataFrame, column: str, n: int, out: str = "count") -> DataFrame:
    """The ``n`` most frequent values of ``column`` (NULL counts as a value),
    ties by value in code-point order with NULL first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    return top_n(counts, [F.col(out).desc(), F.col(column).asc_nulls_first()], n)


def monthly_profile(
    df: DataFrame,
    ts: Column,
    clean: Column,
    sparse: list[str],
    measures: list[str],
) -> DataFrame:
    """Every profile count per drop-off (year, month), in one pass.

    Columns: ``dropoff_year``, ``dropoff_month``, ``rows``,
    ``missing__<col>`` per non-timestamp column, ``co_missing_rows``,
    ``negative__<measure>`` per measure, ``negative_rows`` (any measure
    negative) and ``clean_rows``.
    """
    any_negative = F.lit(False)
    for m in measures:
        any_negative = any_negative | is_true(F.col(m) < 0)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(f)).alias(f"missing__{f.name}") for f in missing_fields(df)]
    aggs.append(F.count_if(all_null(sparse)).alias("co_missing_rows"))
    aggs += [F.count_if(F.col(m) < 0).alias(f"negative__{m}") for m in measures]
    aggs.append(F.count_if(any_negative).alias("negative_rows"))
    aggs.append(F.count_if(is_true(clean)).alias("clean_rows"))
    return df.groupBy(F.year(ts).alias("dropoff_year"), F.month(ts).alias("dropoff_month")).agg(*aggs)
