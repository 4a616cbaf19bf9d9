"""Date and time expressions.

All business times are local wall clock (GMT+8) held as ``timestamp_ntz``, so nothing here depends on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.constants import LOCAL_OFFSET_HOURS

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_lit(day: dt.date) -> Column:
    """A date literal."""
    return F.lit(day).cast("date")


def timestamp_lit(moment: dt.datetime) -> Column:
    """A local time literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def local_time(epoch_ms: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch milliseconds (UTC) to local wall-clock time, milliseconds kept."""
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.timestamp_add("MILLISECOND", ms + F.lit(offset_hours * 3_600_000), F.expr(_EPOCH_NTZ))


def epoch_ms(day: dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """Epoch milliseconds (UTC) at which a local day begins."""
    return (day - dt.date(1970, 1, 1)).days * 86_400_000 - offset_hours * 3_600_000


def local_date(epoch_ms: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of an epoch-millisecond time."""
    return F.to_date(local_time(epoch_ms, offset_hours))


def log_partition_values(days: Iterable[dt.date]) -> list[str]:
    """Both spellings (``yyyy-MM-dd`` and ``yyyyMMdd``) of each day, as the log's ``ds`` may hold."""
    values: list[str] = []
    for day in days:
        values.append(day.isoformat())
        values.append(day.strftime("%Y%m%d"))
    return values


def in_log_partitions(ds: Column | str, days: Iterable[dt.date]) -> Column:
    """Selects log partitions by day; an ``IN`` list so that it prunes partitions at the scan."""
    col = F.col(ds) if isinstance(ds, str) else ds
    return col.isin(log_partition_values(days))


def log_day(ds: Column | str) -> Column:
    """The log partition text, in either spelling, as a date."""
    col = F.col(ds) if isinstance(ds, str) else ds
    return F.to_date(F.regexp_replace(col, "-", ""), "yyyyMMdd")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both local times)."""
    return F.timestamp_diff("SECOND", start, end)
