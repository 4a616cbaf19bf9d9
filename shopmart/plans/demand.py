"""Forecast of the units that customers will order, for restocking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions.dates import date_lit

#: A forecast is the mean of at most so many weeks, and as many latest weeks as TRIED decide how many are best.
MOST_WEEKS = 6
TRIED = 2
#: Days of order lines that a forecast looks at.
DAYS_READ = 7 * (MOST_WEEKS + TRIED)


def sku_demand_forecast(skus: DataFrame, lines: DataFrame, day: dt.date) -> DataFrame:
    """Expected units of each SKU in the seven days after ``day``.

    ``lines`` are the distinct order lines known on ``day``. The forecast is a SKU's mean over the last weeks. How many weeks
    is decided for the whole shop: the number that would have forecast the latest weeks with the smallest sum of absolute
    errors. SKUs never sold get 0.
    """
    week = F.floor(F.date_diff(date_lit(day), F.to_date("create_time")) / 7)
    sold = lines.groupBy("sku_id").agg(
        F.array(*(F.sum(F.when(week == n, F.col("sku_num")).otherwise(0)) for n in range(MOST_WEEKS + TRIED))).alias("weeks")
    )
    best = sold.agg(F.array(*(F.sum(_error(n)) for n in range(1, MOST_WEEKS + 1))).alias("errors")).select(
        F.coalesce(F.array_position("errors", F.array_min("errors")), F.lit(1)).cast("int").alias("weeks")
    )
    means = F.array(*(_mean(0, n) for n in range(1, MOST_WEEKS + 1)))
    forecast = sold.select("sku_id", F.element_at(means, best.scalar()).alias("unit_forecast"))
    return skus.select(F.col("id").alias("sku_id")).join(forecast, "sku_id", "left").select(
        "sku_id", F.coalesce("unit_forecast", F.lit(0.0)).alias("unit_forecast")
    )


def _mean(first: int, count: int) -> Column:
    """Mean units of ``count`` weeks, week 0 being the latest."""
    total = F.lit(0)
    for n in range(first, first + count):
        total = total + F.col("weeks")[n]
    return total / F.lit(float(count))


def _error(count: int) -> Column:
    """How far means of ``count`` weeks were from the week that followed."""
    off = F.lit(0.0)
    for n in range(TRIED):
        off = off + F.abs(_mean(n + 1, count) - F.col("weeks")[n])
    return off
