"""Dimensions and the bulk load on a few rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from shopmart.plans import dimensions as dims
from shopmart.sources import files

DAY = dt.date(2024, 2, 25)


def test_province_without_known_region(spark):
    provinces = spark.createDataFrame(
        [(1, "北京", "4101", "010", "110000", "CN-BJ"), (2, "天津", "4199", "022", "120000", None), (3, "河北", None, "0311", "130000", "CN-HE")],
        "id long, name string, region_id string, area_code string, iso_code string, iso_3166_2 string",
    )
    regions = spark.createDataFrame([("4101", "华北"), ("4102", "东北")], "id string, region_name string")
    rows = dims.dim_province_full(provinces, regions, DAY).orderBy("id").collect()
    assert [tuple(row) for row in rows] == [
        (1, "北京", "010", "110000", "CN-BJ", "4101", "华北", DAY),
        (2, "天津", "022", "120000", None, "4199", None, DAY),
        (3, "河北", "0311", "130000", "CN-HE", None, None, DAY),
    ]


def test_campaign_rules(spark):
    rules = spark.createDataFrame(
        [(1, 7, "3101", "100", None, "10", None), (2, 7, "3102", None, 3, None, "8.5"), (3, 9, "3103", None, None, None, "9"),
         (4, 7, "3199", "1", 1, "1", "1"), (5, 7, "3101", "100", None, None, None)],
        "id long, activity_id long, activity_type string, condition_amount string, condition_num long, benefit_amount string, benefit_discount string",
    ).selectExpr("*", "'1' AS benefit_level")
    campaigns = spark.sql(
        "SELECT 7L AS id, 'Spring' AS activity_name, '3101' AS activity_type, CAST(NULL AS string) AS activity_desc, "
        "TIMESTAMP_NTZ '2024-02-01 00:00:00' AS start_time, TIMESTAMP_NTZ '2024-03-01 00:00:00' AS end_time, "
        "TIMESTAMP_NTZ '2024-01-20 09:00:00' AS create_time"
    )
    # The last code exists, but under another parent.
    codes = spark.createDataFrame(
        [("3101", "spend and save", "31"), ("3102", "buy several", "31"), ("3103", "discount", "39")],
        "dic_code string, dic_name string, parent_code string",
    )
    rows = dims.dim_activity_full(rules, campaigns, codes, DAY).orderBy("activity_rule_id").collect()
    columns = ("activity_rule_id", "activity_id", "activity_name", "activity_type_name", "benefit_rule")
    assert [tuple(row[c] for c in columns) for row in rows] == [
        (1, 7, "Spring", "spend and save", "满100.00元减10.00元"),
        (2, 7, "Spring", "buy several", "满3件打8.50 折"),
        (3, None, None, None, "打9.00折"),
        (4, 7, "Spring", None, None),
        (5, 7, "Spring", "spend and save", None),
    ]


def test_promotion_slots_and_referrers(spark):
    times = "TIMESTAMP_NTZ '2024-01-01 08:00:00' AS create_time, CAST(NULL AS timestamp_ntz) AS operate_time"
    created = dt.datetime(2024, 1, 1, 8)
    slots = spark.sql(f"SELECT 'x' AS other, 4L AS id, 'top' AS pos_location, 'banner' AS pos_type, 'sku' AS promotion_type, {times}")
    assert [tuple(row) for row in dims.dim_promotion_pos_full(slots, DAY).collect()] == [(4, "top", "banner", "sku", created, None, DAY)]
    referrers = spark.sql(f"SELECT 'x' AS other, 5L AS id, 'search' AS refer_name, {times}")
    assert [tuple(row) for row in dims.dim_promotion_refer_full(referrers, DAY).collect()] == [(5, "search", created, None, DAY)]


def test_calendar_equals_the_standard_library(spark):
    first, last = dt.date(2020, 12, 25), dt.date(2022, 1, 5)  # the last days of 2020 are in week 53
    holidays = spark.createDataFrame([(dt.date(2021, 1, 1), "new year")], "date_id date, holiday_id string")
    expected = []
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        holiday = "new year" if day == dt.date(2021, 1, 1) else None
        off = day.isoweekday() > 5 or holiday
        numbers = (day.isocalendar().week, day.isoweekday(), day.day, day.month, (day.month + 2) // 3, day.year)
        expected.append((day, *map(str, numbers), "0" if off else "1", holiday))
    assert [tuple(row) for row in dims.dim_date(spark, first, last, holidays).orderBy("date_id").collect()] == expected


def test_bulk_load_replaces_the_table(spark, scratch):
    schema = "id long, day date, note string"
    odd = [(1, DAY, "tab\there"), (2, None, ""), (3, DAY, None), (4, DAY, "two\nlines \\n"), (4, DAY, "two\nlines \\n")]
    for number, rows in enumerate([[(9, DAY, "old")], odd]):
        table = spark.createDataFrame(rows, schema)
        files.write_tsv(table, f"{scratch}/text{number}")
        loaded = files.bulk_load_tsv(spark, f"{scratch}/text{number}", table.schema, f"{scratch}/table")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(odd, key=repr)
