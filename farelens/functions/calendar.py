"""Column expressions for time: literals, calendar fields, local clocks.

Trip times are ``timestamp_ntz`` wall-clock values.  Bounds are built as
``TIMESTAMP_NTZ`` literals (a Python ``datetime`` literal would be an instant
and bring the session time zone back in), so comparisons stay exact and the
Parquet reader can push them down.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def parse_wall_clock(value: str | datetime) -> datetime:
    """A naive ``datetime`` from 'YYYY-MM-DD[ HH:MM[:SS]]' or a datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(value)


def ntz(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a wall-clock value."""
    text = parse_wall_clock(value).isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def local_clock(ts: str | Column, zone: str) -> Column:
    """The stored clock read as UTC and restated on ``zone``'s wall clock.

    Daylight saving is applied; the result does not depend on the session
    time zone because both sides are ``timestamp_ntz``.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col)


def wall_clock_to_utc(value: str | datetime, zone: str) -> datetime:
    """The UTC wall clock of a local wall-clock value in ``zone`` (driver side)."""
    local = parse_wall_clock(value).replace(tzinfo=ZoneInfo(zone))
    return local.astimezone(timezone.utc).replace(tzinfo=None)


def in_period(ts: str | Column, start: str | datetime, end: str | datetime) -> Column:
    """``start <= ts < end`` on the stored clock; NULL times fail."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(start)) & (col < ntz(end))


def is_unambiguous(value: str | datetime, zone: str) -> bool:
    """Whether a local wall-clock value occurs exactly once in ``zone``
    (it lies in no daylight-saving gap or repeated hour)."""
    local = parse_wall_clock(value)
    first = local.replace(tzinfo=ZoneInfo(zone), fold=0)
    second = local.replace(tzinfo=ZoneInfo(zone), fold=1)
    if first.utcoffset() != second.utcoffset():
        return False
    back = first.astimezone(timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    return back == local


def in_local_period(ts: str, start: str | datetime, end: str | datetime, zone: str) -> Column:
    """``start <= local(ts) < end`` with ``local`` the clock of ``zone``.

    When both bounds occur exactly once on the local clock, the instants
    whose local time lies in the period are exactly those between the bounds'
    UTC instants (local time only jumps back over repeated hours, which then
    lie wholly inside or outside the period), so the test becomes a plain
    range on the stored column: pushed into the scan, no per-row
    conversion.  Otherwise a loose range (widened by a day, more than any
    offset) keeps row-group skipping and the exact test is on the converted
    clock.
    """
    if is_unambiguous(start, zone) and is_unambiguous(end, zone):
        return in_period(ts, wall_clock_to_utc(start, zone), wall_clock_to_utc(end, zone))
    day = timedelta(days=1)
    loose = in_period(ts, parse_wall_clock(start) - day, parse_wall_clock(end) + day)
    return loose & in_period(local_clock(ts, zone), start, end)


def tumbling_offset_seconds(origin: str | datetime, length: timedelta) -> int:
    """Offset from the Unix epoch that aligns fixed windows to ``origin``."""
    seconds = int((parse_wall_clock(origin) - _EPOCH).total_seconds())
    return seconds % int(length.total_seconds())


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_instant(ts: str | Column) -> Column:
    """The wall clock read as a UTC instant (``timestamp``), the same in
    every session time zone.  Event-time watermarks need this type."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.extract(F.lit("SECOND"), col)
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), seconds, F.lit("UTC")
    )


def instant_utc_date(instant: str | Column) -> Column:
    """Calendar date of an instant on the UTC clock, whatever the session
    time zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def in_month(
    ts: str,
    month: int,
    start: str | datetime,
    end: str | datetime,
    zone: str | None = None,
) -> Column:
    """``ts`` falls in calendar month ``month`` of any year, within
    ``[start, end)``, on the stored clock or on ``zone``'s clock.

    Written as one half-open range per year instead of ``month(ts) = m``,
    so the Parquet reader can skip every row group outside the month.
    """
    s, e = parse_wall_clock(start), parse_wall_clock(end)
    cond = None
    for year in range(s.year, e.year + 1):
        lo = max(datetime(year, month, 1), s)
        hi = min(datetime(year + (month == 12), month % 12 + 1, 1), e)
        if lo >= hi:
            continue
        term = in_period(ts, lo, hi) if zone is None else in_local_period(ts, lo, hi, zone)
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one wall-clock value to another, to the microsecond
    (decimal), with no time zone involved."""
    first = F.col(start) if isinstance(start, str) else start
    last = F.col(end) if isinstance(end, str) else end
    return (last - first).cast("interval second").cast("decimal(20,6)")


def hours_after(start: str | datetime, hours: Column) -> Column:
    """The wall-clock value some whole hours after ``start``."""
    zero = F.lit(0)
    return ntz(start) + F.make_dt_interval(zero, hours.cast("int"), zero, zero.cast("decimal(18,6)"))
