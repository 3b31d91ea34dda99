"""The cleaning rule every trip question starts from, and its rejects.

A trip is clean when its drop-off lies in the study period and the six
measures of ``CLEAN_MEASURES`` are all ``>= 0``.  NULL fails, NaN passes and
zero passes.  Everything is a plain filter, so Catalyst pushes the period and
the comparisons into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.calendar import in_local_period, in_period
from farelens.functions.measures import is_true, non_negative
from farelens.schema import CLEAN_MEASURES, DROPOFF, PERIOD_END, PERIOD_START


def period_condition(
    ts: str = DROPOFF,
    start: str | datetime = PERIOD_START,
    end: str | datetime = PERIOD_END,
    zone: str | None = None,
) -> Column:
    """Half-open period test on the stored clock, or on ``zone``'s clock."""
    if zone is None:
        return in_period(ts, start, end)
    return in_local_period(ts, start, end, zone)


def clean_condition(
    ts: str = DROPOFF,
    start: str | datetime = PERIOD_START,
    end: str | datetime = PERIOD_END,
    measures: list[str] = CLEAN_MEASURES,
    zone: str | None = None,
) -> Column:
    """The whole cleaning rule as one predicate (NULL where a measure is NULL)."""
    return period_condition(ts, start, end, zone) & non_negative(measures)


def filter_period(
    df: DataFrame,
    ts: str = DROPOFF,
    start: str | datetime = PERIOD_START,
    end: str | datetime = PERIOD_END,
    zone: str | None = None,
) -> DataFrame:
    """Rows whose ``ts`` lies in ``[start, end)``; no other test applies."""
    return df.filter(period_condition(ts, start, end, zone))


def filter_non_negative(df: DataFrame, measures: list[str] = CLEAN_MEASURES) -> DataFrame:
    """Rows whose ``measures`` are all ``>= 0``; no date test applies."""
    return df.filter(non_negative(measures))


def clean_trips(
    df: DataFrame,
    ts: str = DROPOFF,
    start: str | datetime = PERIOD_START,
    end: str | datetime = PERIOD_END,
    measures: list[str] = CLEAN_MEASURES,
    zone: str | None = None,
) -> DataFrame:
    """The clean trips: period and non-negative tests together.

    Idempotent: cleaning clean trips changes nothing.  With ``zone`` the
    period is judged on that zone's wall clock (the stored clock read as
    UTC); the rows themselves are returned unchanged.
    """
    return df.filter(clean_condition(ts, start, end, measures, zone))


def reject_reason(
    ts: str = DROPOFF,
    start: str | datetime = PERIOD_START,
    end: str | datetime = PERIOD_END,
    measures: list[str] = CLEAN_MEASURES,
    zone: str | None = None,
) -> Column:
    """Why a row is not clean: 'period', else the first measure that is NULL
    or negative, in the order of ``measures``; NULL for a clean row."""
    reason = F.when(~is_true(period_condition(ts, start, end, zone)), F.lit("period"))
    for m in measures:
        reason = reason.when(~is_true(F.col(m) >= 0), F.lit(m))
    return reason


def rejected_trips(
    df: DataFrame,
    ts: str = DROPOFF,
    start: str | datetime = PERIOD_START,
    end: str | datetime = PERIOD_END,
    measures: list[str] = CLEAN_MEASURES,
    zone: str | None = None,
    reason_col: str = "reject_reason",
) -> DataFrame:
    """Every row that is not clean, unchanged, plus the first rule it breaks.

    Clean rows and these rows together give back the input as a multiset.
    """
    return df.withColumn(reason_col, reject_reason(ts, start, end, measures, zone)).filter(
        F.col(reason_col).isNotNull()
    )
