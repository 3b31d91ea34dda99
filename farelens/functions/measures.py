"""Column expressions over trip measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tip_to_fare_pct(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """Tip as a percentage of the fare; NULL when the fare is zero (or -0.0).

    ``try_divide`` keeps a zero fare from raising under ANSI mode.
    """
    return F.try_divide(F.col(tip), F.col(fare)) * F.lit(100.0)


def non_negative(columns: list[str]) -> Column:
    """All ``columns >= 0``.  NULL fails the test (the result is NULL, which a
    filter drops); NaN passes, as NaN sorts above every number in Spark.

    Plain comparisons joined by AND, so the Parquet reader can push them down.
    Negate with ``~is_true(...)`` rather than ``~`` alone.
    """
    cond = None
    for c in columns:
        term = F.col(c) >= 0
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def is_true(cond: Column) -> Column:
    """``cond`` is true; NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_missing(field: T.StructField) -> Column:
    """NULL, or NaN for floating-point columns.  Other types test NULL only,
    so the text 'NaN' in a string column is a value, not a gap."""
    col = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_null(columns: list[str]) -> Column:
    """Every one of ``columns`` is NULL (NaN is not NULL)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def missing_fields(df: DataFrame, exclude_types: tuple = (T.TimestampNTZType, T.TimestampType)) -> list[T.StructField]:
    """The fields of ``df`` a missing-value profile looks at."""
    return [f for f in df.schema.fields if not isinstance(f.dataType, exclude_types)]
