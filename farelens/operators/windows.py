"""Fixed (tumbling) time windows aligned to an origin.

Spark aligns windows to the Unix epoch; an origin is turned into the
matching ``startTime`` offset, so ``F.window`` (rewritten by the analyser
into plain arithmetic) does the bucketing inside generated code.  Empty
windows give no row.  Output bounds are flat ``window_start`` /
``window_end`` columns of the input's timestamp type.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.calendar import local_clock, parse_wall_clock, tumbling_offset_seconds, wall_clock_to_utc

FIFTEEN_DAYS = timedelta(days=15)
WINDOW_ORIGIN = "2022-01-01 00:00:00"


def _window(ts: str, length: timedelta, origin: str | datetime):
    seconds = int(length.total_seconds())
    offset = tumbling_offset_seconds(origin, length)
    return F.window(ts, f"{seconds} seconds", f"{seconds} seconds", f"{offset} seconds")


def tumbling_window(
    df: DataFrame,
    ts: str,
    length: timedelta = FIFTEEN_DAYS,
    origin: str | datetime = WINDOW_ORIGIN,
    start_col: str = "window_start",
    end_col: str = "window_end",
) -> DataFrame:
    """``df`` with the half-open window ``[start, start + length)`` holding
    ``ts``, one window starting exactly at ``origin``."""
    w = _window(ts, length, origin)
    return df.withColumn("__w", w).select(
        *df.columns,
        F.col("__w.start").alias(start_col),
        F.col("__w.end").alias(end_col),
    )


def bounded_tumbling_window(
    df: DataFrame,
    ts: str,
    length: timedelta = FIFTEEN_DAYS,
    origin: str | datetime = WINDOW_ORIGIN,
    until: str | datetime | None = None,
    start_col: str = "window_start",
    end_col: str = "window_end",
) -> DataFrame:
    """As ``tumbling_window``, keeping only windows that start in
    ``[origin, until)``.

    The same bounds, as a range of ``ts``, reach the scan and let it skip
    what lies outside all of the windows.
    """
    rows = df.filter(F.col(ts) >= F.lit(origin).cast("timestamp_ntz"))
    if until is not None:
        rows = rows.filter(F.col(ts) < F.lit(parse_wall_clock(until) + length).cast("timestamp_ntz"))
    out = tumbling_window(rows, ts, length, origin, start_col, end_col)
    cond = F.col(start_col) >= F.lit(origin).cast("timestamp_ntz")
    if until is not None:
        cond = cond & (F.col(start_col) < F.lit(until).cast("timestamp_ntz"))
    return out.filter(cond)


def utc_tumbling_window(
    df: DataFrame,
    ts: str,
    zone: str,
    length: timedelta = FIFTEEN_DAYS,
    origin: str | datetime = WINDOW_ORIGIN,
    start_col: str = "window_start",
    end_col: str = "window_end",
) -> DataFrame:
    """Windows of exactly ``length`` that start at ``origin`` on ``zone``'s
    wall clock, cut on the stored clock read as UTC (from the origin's UTC
    instant), with the bounds still on that clock.

    Group on these, then ``relabel_local`` the few aggregated rows instead
    of converting every input row.  After a daylight-saving change the
    local labels shift by the hour, as real fixed-length windows do.
    """
    return tumbling_window(df, ts, length, wall_clock_to_utc(origin, zone), start_col, end_col)


def relabel_local(df: DataFrame, zone: str, cols: tuple[str, ...] = ("window_start", "window_end")) -> DataFrame:
    """Restate UTC window bounds on ``zone``'s wall clock."""
    return df.withColumns({c: local_clock(c, zone) for c in cols})
