"""Business constants shared by every layer."""

from __future__ import annotations

import datetime as dt

# Sentinel end date of current (type-2) and unfinished (accumulating) rows.
OPEN_DATE = dt.date(9999, 12, 31)

# Business date used when a job is run without one.
DEFAULT_DAY = dt.date(2024, 2, 25)

# Day on which the first load of the history runs.
FIRST_LOAD_DAY = dt.date(2024, 1, 1)

# Day on which the cart snapshot is taken.
CART_SNAPSHOT_DAY = dt.date(2024, 2, 29)

# Day from which demand is forecast: a week before the end of the tables, so that it can be compared.
FORECAST_DAY = dt.date(2024, 2, 22)

# The business time zone is GMT+8; epoch times become local wall clock by this offset.
LOCAL_OFFSET_HOURS = 8

# Trailing windows of the reports, in days.
REPORT_WINDOWS = (1, 7, 30)

# Order status meaning the customer confirmed receipt: the order is finished.
ORDER_FINISHED_STATUS = "1004"

# Cart flag for a line that has not been ordered.
CART_NOT_ORDERED = "0"

# Money type of the source tables and of stored line amounts.
MONEY = "decimal(16,2)"

# Money type of summed amounts.
MONEY_SUM = "decimal(38,2)"


def as_date(day: dt.date | str | None, default: dt.date = DEFAULT_DAY) -> dt.date:
    """Accept a date, an ISO ``yyyy-MM-dd`` string or ``yyyyMMdd`` text, or None for the default."""
    if day is None:
        return default
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    text = str(day).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end``, both included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
