"""Shared pieces of the ready-made jobs: the input tables, the clean trips,
the calendar column a job groups on, and saving a result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import local_clock, parse_wall_clock
from farelens.operators.cleaning import clean_trips
from farelens.schema import DROPOFF, PERIOD_END, PERIOD_START
from farelens.sources.sinks import read_result, write_result
from farelens.sources.tables import TripTables
from farelens.sources.workspace import new_run_dir


def clean(spark: SparkSession, data_dir: str, zone: str | None = None) -> DataFrame:
    """The clean trips of a dataset folder (judged on ``zone``'s clock if given)."""
    return clean_trips(TripTables(spark, data_dir).trips(), zone=zone)


def clock(zone: str | None = None, ts: str = DROPOFF) -> Column:
    """The drop-off time a job reads calendar fields from."""
    return local_clock(ts, zone) if zone else F.col(ts)


def months_in_period(start: str | datetime = PERIOD_START, end: str | datetime = PERIOD_END) -> int:
    """How many calendar months the half-open period touches (a bound on the
    number of (year, month) groups of clean trips)."""
    s, e = parse_wall_clock(start), parse_wall_clock(end)
    return (e.year - s.year) * 12 + (e.month - s.month) + 1


def save(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    output: str | None = None,
    fmt: str = "parquet",
    order: list[Column | str] | None = None,
) -> DataFrame:
    """Write a job's result to ``output`` (a fresh folder under the workspace
    when not given) and return the saved rows, read back lazily.

    The question results are small but come out of scan-sized stages; the
    ``rebalance`` hint lets adaptive execution pack them into a few files
    instead of one per task that found a row.  Files have no order among
    them, so a result with an ``order`` is sorted again as it is read.
    """
    path = output or new_run_dir(spark, job)
    write_result(df.hint("rebalance"), path, fmt)
    saved = read_result(spark, path, fmt, schema=df.schema)
    return saved.orderBy(*order) if order else saved
