"""Dimension tables: SKUs, coupons, provinces, campaigns, promotion slots and referrers, the
calendar, and the type-2 user history.

Snapshots are written as partition ``ds = D``; the user history keeps current versions in the
``OPEN_DATE`` partition and each closed version in the partition of the day it ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.constants import OPEN_DATE
from shopmart.functions.dates import date_lit
from shopmart.functions.text import (
    ACTIVITY_BENEFIT_TEMPLATES,
    COUPON_BENEFIT_TEMPLATES,
    benefit_rule,
    mask_personal_data,
)
from shopmart.operators.basic import latest_per_key
from shopmart.operators.merges import type2_merge
from shopmart.operators.relational import join_dictionary

CATEGORY_COLUMNS = (
    "category1_id",
    "category1_name",
    "category2_id",
    "category2_name",
    "category3_id",
    "category3_name",
)
SKU_ATTRIBUTE_COLUMNS = ("sku_name", *CATEGORY_COLUMNS, "tm_id", "tm_name")
USER_COLUMNS = (
    "id",
    "name",
    "phone_num",
    "email",
    "user_level",
    "birthday",
    "gender",
    "create_time",
    "operate_time",
)


def _attribute_set(values: Column) -> Column:
    """A duplicate-free, sorted attribute list; NULL (never empty) when there is none."""
    return F.when(F.size(values) > 0, F.sort_array(F.array_distinct(values)))


def dim_sku_full(sku_info: DataFrame, day: dt.date) -> DataFrame:
    """One row per SKU with product, category path, brand and its two attribute sets."""
    return sku_info.select(
        "id",
        "price",
        "sku_name",
        "sku_desc",
        "weight",
        "is_sale",
        "spu_id",
        "spu_name",
        *CATEGORY_COLUMNS,
        "tm_id",
        "tm_name",
        "create_time",
        _attribute_set(F.col("sku_attr_values")).alias("sku_attr_values"),
        _attribute_set(F.col("sku_sale_attr_values")).alias("sku_sale_attr_values"),
        date_lit(day).alias("ds"),
    )


def sku_attributes(sku_info: DataFrame) -> DataFrame:
    """SKU id with the name, category path and brand that summaries carry."""
    return sku_info.select(F.col("id").alias("sku_id"), *SKU_ATTRIBUTE_COLUMNS)


def dim_coupon_full(coupon_info: DataFrame, day: dt.date) -> DataFrame:
    """Coupons with their type code and benefit rendered as text."""
    rule = benefit_rule(
        F.col("coupon_type"),
        F.col("condition_amount"),
        F.col("condition_num"),
        F.col("benefit_amount"),
        F.col("benefit_discount"),
        COUPON_BENEFIT_TEMPLATES,
    )
    return coupon_info.select(
        "id",
        "coupon_name",
        F.col("coupon_type").alias("coupon_type_code"),
        "condition_amount",
        "condition_num",
        "activity_id",
        "benefit_amount",
        "benefit_discount",
        rule.alias("benefit_rule"),
        "create_time",
        F.col("range_type").alias("range_type_code"),
        "limit_num",
        "taken_count",
        "start_time",
        "end_time",
        "operate_time",
        "expire_time",
        date_lit(day).alias("ds"),
    )


def dim_province_full(province: DataFrame, region: DataFrame, day: dt.date) -> DataFrame:
    """Provinces with their region name and ISO codes.

    ``province``: ``id, name, region_id, area_code, iso_code, iso_3166_2``;
    ``region``: ``id, region_name``.
    """
    r = region.select(F.col("id").alias("region_id"), "region_name")
    return province.join(r, "region_id", "left").select(
        "id",
        F.col("name").alias("province_name"),
        "area_code",
        "iso_code",
        "iso_3166_2",
        "region_id",
        "region_name",
        date_lit(day).alias("ds"),
    )


def dim_activity_full(
    activity_rule: DataFrame, activity_info: DataFrame, dictionary: DataFrame, day: dt.date
) -> DataFrame:
    """One row per campaign rule with the campaign's details, decoded type and benefit text.

    ``activity_rule``: ``id, activity_id, activity_type, condition_amount, condition_num,
    benefit_amount, benefit_discount, benefit_level``; ``activity_info``: ``id, activity_name,
    activity_type, activity_desc, start_time, end_time, create_time``; ``dictionary``:
    ``dic_code, dic_name, parent_code``. The campaign id comes from the campaign side, so a rule
    whose campaign is missing has a NULL ``activity_id``.
    """
    info = activity_info.select(
        F.col("id").alias("__activity_id"),
        "activity_name",
        "activity_desc",
        "start_time",
        "end_time",
        "create_time",
    )
    rule = benefit_rule(
        F.col("activity_type"),
        F.col("condition_amount"),
        F.col("condition_num"),
        F.col("benefit_amount"),
        F.col("benefit_discount"),
        ACTIVITY_BENEFIT_TEMPLATES,
    )
    enriched = activity_rule.join(info, activity_rule["activity_id"] == info["__activity_id"], "left")
    return (
        join_dictionary(enriched, dictionary, "activity_type", "31", "activity_type_name")
        .select(
            F.col("id").alias("activity_rule_id"),
            F.col("__activity_id").alias("activity_id"),
            "activity_name",
            F.col("activity_type").alias("activity_type_code"),
            "activity_type_name",
            "activity_desc",
            "start_time",
            "end_time",
            "create_time",
            "condition_amount",
            "condition_num",
            "benefit_amount",
            "benefit_discount",
            rule.alias("benefit_rule"),
            "benefit_level",
            date_lit(day).alias("ds"),
        )
    )


def dim_promotion_pos_full(promotion_pos: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot of promotion slots."""
    return promotion_pos.select(
        "id", "pos_location", "pos_type", "promotion_type", "create_time", "operate_time",
        date_lit(day).alias("ds"),
    )


def dim_promotion_refer_full(promotion_refer: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot of referral channels."""
    return promotion_refer.select(
        "id", "refer_name", "create_time", "operate_time", date_lit(day).alias("ds")
    )


def calendar(days: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar rows for a column of days (``date_id``): ISO week, weekday (Monday = 1), day,
    month, quarter, year, workday flag and holiday.

    ``holidays`` (``date_id, holiday_id``) marks days off; weekends are days off too.
    """
    cal = days.select(
        "date_id",
        F.weekofyear("date_id").cast("string").alias("week_id"),
        (F.weekday("date_id") + 1).cast("string").alias("week_day"),
        F.dayofmonth("date_id").cast("string").alias("day"),
        F.month("date_id").cast("string").alias("month"),
        F.quarter("date_id").cast("string").alias("quarter"),
        F.year("date_id").cast("string").alias("year"),
    )
    if holidays is None:
        cal = cal.withColumn("holiday_id", F.lit(None).cast("string"))
    else:
        cal = cal.join(holidays.select("date_id", "holiday_id"), "date_id", "left")
    off = (F.col("week_day").cast("int") >= 6) | F.col("holiday_id").isNotNull()
    return cal.withColumn("is_workday", F.when(off, "0").otherwise("1")).select(
        "date_id", "week_id", "week_day", "day", "month", "quarter", "year", "is_workday", "holiday_id"
    )


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar from ``start`` to ``end``."""
    days = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date_id"))
    return calendar(days, holidays)


# User history ------------------------------------------------------------------------------


def latest_user_versions(user_rows: DataFrame, style: str = "strict") -> DataFrame:
    """Per user id its latest row (by ``operate_time``, NULL oldest, then ``ds``), masked."""
    latest = latest_per_key(
        user_rows.select(*USER_COLUMNS, "ds"), ["id"], [F.col("operate_time"), F.col("ds")]
    )
    return latest.select(
        "id",
        *mask_personal_data(F.col("name"), F.col("phone_num"), F.col("email"), style),
        "user_level",
        "birthday",
        "gender",
        "create_time",
        "operate_time",
    )


def dim_user_zip_init(user_rows: DataFrame, first_day: dt.date, style: str = "strict") -> DataFrame:
    """First load of the user history: every user's latest version, valid from ``first_day``.

    ``user_rows`` are the ``user_info`` rows loaded up to ``first_day``.
    """
    return latest_user_versions(user_rows, style).select(
        "*",
        date_lit(first_day).alias("start_date"),
        date_lit(OPEN_DATE).alias("end_date"),
        date_lit(OPEN_DATE).alias("ds"),
    )


def dim_user_zip_merge(
    open_versions: DataFrame, day_rows: DataFrame, day: dt.date, style: str = "strict"
) -> DataFrame:
    """Daily type-2 merge of the users changed on ``day`` into the open history.

    ``open_versions`` are the rows of partition ``OPEN_DATE``; ``day_rows`` the ``user_info`` rows
    loaded on ``day``. Returns unchanged users' open rows, the new versions (``OPEN_DATE``) and the
    closed previous versions (partition ``day - 1``).
    """
    changes = latest_user_versions(day_rows, style)
    merged = type2_merge(open_versions.select(*USER_COLUMNS, "start_date", "end_date", "ds"), changes, ["id"], day)
    return merged.select(*USER_COLUMNS, "start_date", "end_date", "ds")


def user_history(user_rows: DataFrame, first_day: dt.date, day: dt.date, style: str = "strict") -> DataFrame:
    """The whole type-2 user history through ``day`` in one pass, equal to a first load on
    ``first_day`` followed by one merge per day.

    Each day a user changed (rows loaded up to ``first_day`` count as changes on it) gives one
    version from that day's latest row; it stays valid until the day before the user's next
    change, the last one until ``OPEN_DATE``. A user's change days are few (one per day at most),
    so the window per user is small.
    """
    rows = user_rows.where(F.col("ds") <= date_lit(day)).withColumn(
        "__change", F.greatest(F.col("ds"), date_lit(first_day))
    )
    latest = latest_per_key(
        rows.select(*USER_COLUMNS, "ds", "__change"), ["id", "__change"], [F.col("operate_time"), F.col("ds")]
    )
    w = Window.partitionBy("id").orderBy("__change")
    end = F.coalesce(F.date_sub(F.lead("__change").over(w), 1), date_lit(OPEN_DATE))
    return latest.select(
        "id",
        *mask_personal_data(F.col("name"), F.col("phone_num"), F.col("email"), style),
        "user_level",
        "birthday",
        "gender",
        "create_time",
        "operate_time",
        F.col("__change").alias("start_date"),
        end.alias("end_date"),
        end.alias("ds"),
    )
