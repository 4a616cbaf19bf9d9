"""Loads: write the warehouse layer by layer into partitioned tables.

* :func:`daily_load` runs the daily form of every table for one business day D, reading the
  previous layers from the warehouse and the state written for D-1 by an earlier run.
* :func:`history_backfill` runs the first-load form of every table over all history up to D: one
  Spark job per table computes every day at once (grouping by day, or spreading rows over the
  trailing windows they belong to) instead of looping over days.
* The replays rebuild a stateful table by a first load and one merge per day, resuming after the
  last completed day when restarted.

Tables live under one root folder as ``<root>/<table>/ds=<day>/``. Tables whose open partition each day replaces
also keep what was open at the end of each load day, and a load starts from that of the day before. So any day
can be loaded again, and after a correction the days from it on, one by one, give the tables of a fresh
backfill. Results are staged before they replace anything.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.constants import (
    FIRST_LOAD_DAY,
    OPEN_DATE,
    as_date,
    days_between,
)
from shopmart.functions.dates import date_lit
from shopmart.plans import dimensions as dims
from shopmart.plans import facts
from shopmart.plans import reports as rep
from shopmart.plans import summaries as sums
from shopmart.plans.shop import Shop
from shopmart.sources.files import (
    file_system,
    list_partition_values,
    many_open_partitions,
    overwrite_dynamic,
    overwrite_partition,
    partition_path,
    path_exists,
)

_ONE = dt.timedelta(days=1)

MANIFEST_SCHEMA = "table_name string, ds date, row_count bigint"

# Tables of one layer written at the same time.
WRITE_PARALLELISM = 8

# Stored tables take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"

# Reports of the cart snapshot: they exist for its day only.
CART_REPORTS = ("ads_sku_cart_num_top3_by_cate",)

# Tables that keep what was open at the end of each load day.
STATEFUL = ("dim_user_zip", "dwd_trade_trade_flow_acc", "user_logins")

# Daily summaries that the 7- and 30-day totals and reports are added up from.
TRAILING = (
    "dws_trade_user_sku_order_1d",
    "dws_trade_user_order_1d",
    "dws_trade_province_order_1d",
    "dws_traffic_session_page_view_1d",
)

# Names of the stored tables whose rows are reports, in the order a daily load writes them.
REPORTS = (
    "ads_traffic_stats_by_channel",
    "ads_page_path",
    "ads_user_change",
    "ads_user_retention",
    "ads_user_stats",
    "ads_user_action",
    "ads_order_continuously_user_count",
    "ads_repeat_purchase_by_tm",
    "ads_order_stats_by_tm",
    "ads_order_stats_by_cate",
    "ads_sku_cart_num_top3_by_cate",
    "ads_sku_favor_count_top3_by_tm",
    "ads_order_to_pay_interval_avg",
    "ads_order_by_province",
    "ads_coupon_stats",
)


class Warehouse:
    """Partitioned Parquet tables under one root folder, with a record of what a run wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # (name reported in the manifest, stored table, partition)
        self.written: list[tuple[str, str, dt.date]] = []

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str, ds: dt.date | None = None) -> bool:
        return path_exists(self.spark, self.path(table) if ds is None else partition_path(self.path(table), ds))

    def require(self, tables, day: dt.date) -> None:
        """Raises an error unless each table has its partition of ``day``: a merge that started from
        nothing would quietly lose all history."""
        missing = [table for table in tables if day not in self.partitions(table)]
        if missing:
            raise ValueError(f"no state of {day} in {', '.join(missing)}; load that day first")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.option("basePath", self.path(table)).parquet(self.path(table))

    def read_days(self, table: str, days) -> DataFrame:
        """The given partitions only: just their folders are listed and read, so a daily job
        does not list a table's whole history."""
        days = list(days)
        existing = set(self.partitions(table))
        wanted = [d for d in days if d in existing]
        if not wanted:
            return self.read(table).where(F.col("ds").isin(days))
        paths = [partition_path(self.path(table), d) for d in wanted]
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)

    def read_from(self, table: str, start: dt.date, end: dt.date | None = None) -> DataFrame:
        days = [d for d in self.partitions(table) if d >= start and (end is None or d <= end)]
        if not days:
            df = self.read(table).where(F.col("ds") >= date_lit(start))
            return df if end is None else df.where(F.col("ds") <= date_lit(end))
        return self.read_days(table, days)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` to a staging folder and reads it back, cutting its lineage so that the
        result no longer depends on the partitions it is about to replace."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def put(self, table: str, df: DataFrame, ds: dt.date, label: str | None = None) -> None:
        """Replaces partition ``ds`` of ``table`` with ``df`` (an empty result empties it)."""
        overwrite_partition(df, self.path(table), ds, compression=COMPRESSION)
        self.written.append((label or table, table, ds))

    def put_days(self, table: str, df: DataFrame, days, label: str | None = None) -> None:
        """Replaces the given partitions with the rows of ``df`` routed by ``ds``; a listed day
        without rows becomes empty."""
        days = list(days)
        if len(days) == 1:
            self.put(table, df.where(F.col("ds") == date_lit(days[0])), days[0], label)
            return
        staged = self.stage(df.where(F.col("ds").isin(days)), table)
        for day in days:
            self.put(table, staged.where(F.col("ds") == date_lit(day)), day, label)

    def put_all(self, table: str, df: DataFrame, label: str | None = None, days=(), gather: bool = True) -> None:
        """Replaces the whole table with ``df`` partitioned by ``ds``; records every partition
        (the list of partition values is small: one per day). Those of ``days`` without rows become
        empty partitions, as a load of that day alone would leave them.

        A day's rows are gathered into few files, however many tasks made them. Without ``gather`` each task writes
        its own: for rows in the order of days, those that tasks copy to many days, and the largest tables.
        """
        (
            (df.hint("rebalance", F.col("ds")) if gather else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("ds")
            .parquet(self.path(table), compression=COMPRESSION)
        )
        for day in sorted(set(days) - set(self.partitions(table))):
            overwrite_partition(self.spark.createDataFrame([], df.schema), self.path(table), day)
        for day in self.partitions(table):
            self.written.append((label or table, table, day))

    def partitions(self, table: str) -> list[dt.date]:
        """The ``ds`` partitions of a table, from the folder listing (no Spark job)."""
        return [dt.date.fromisoformat(v) for v in list_partition_values(self.spark, self.path(table), "ds")]

    # What a stateful table had open at the end of each load day, as a table of its own.

    @staticmethod
    def state_table(table: str) -> str:
        return f"_state/{table}"

    def state(self, table: str, day: dt.date) -> DataFrame:
        """The rows open at the end of ``day``."""
        return self.read_days(self.state_table(table), [day]).drop("ds")

    def keep_state(self, table: str, rows: DataFrame, day: dt.date) -> None:
        overwrite_partition(rows.drop("ds"), self.path(self.state_table(table)), day, compression=COMPRESSION)

    def is_latest(self, table: str, day: dt.date) -> bool:
        """Whether no later day has been loaded; only then does a load replace the open partition."""
        return not any(d > day for d in self.partitions(self.state_table(table)))

    def manifest(self) -> DataFrame:
        """One row per (table, ds) written by this run, with the rows now stored in it: one grouped
        count per table, which Parquet answers from its footers."""
        written = sorted(set(self.written))
        counts: dict[tuple[str, dt.date], int] = {}

        def count(table: str) -> None:
            days = {d for _, t, d in written if t == table}
            for row in self.read_days(table, sorted(days)).groupBy("ds").count().collect():
                counts[table, row["ds"]] = row["count"]

        _parallel(*(partial(count, table) for table in sorted({t for _, t, _ in written})))
        rows = [(label, d, counts.get((table, d), 0)) for label, table, d in written]
        return self.spark.createDataFrame(rows, MANIFEST_SCHEMA)


# Daily load ------------------------------------------------------------------------------------


def _parallel(*tasks) -> None:
    """Runs independent writes of one layer as concurrent Spark jobs.

    Small jobs then share the executors instead of queueing one after another, and a long tail
    in one job no longer idles the cluster. PySpark pins each Python thread to its own JVM
    thread, so job properties stay separate.
    """
    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def daily_load(
    spark: SparkSession, raw_dir: str, root: str, day=None, cart_day: dt.date | None = None
) -> DataFrame:
    """Loads business day ``day`` through every layer; returns the manifest of partitions written.

    Needs the state a previous run wrote for D-1 (open user versions and orders, lifetime totals) and the last 29
    days of daily summaries, as far back as the warehouse goes; a missing one is an error. Rerunning a day gives
    the same tables. Within a layer the tables are written concurrently. ``cart_day`` is the day at whose end the cart table was copied;
    only the load of that day writes the open carts and their report.
    """
    D = as_date(day)
    D1 = D - _ONE
    shop = Shop(spark, raw_dir)
    wh = Warehouse(spark, root)
    wh.require(["dws_trade_user_order_td", "dws_user_user_login_td", *map(wh.state_table, STATEFUL)], D1)
    first_loaded = wh.partitions("dws_trade_user_order_td")[0]
    for day in days_between(max(D - 29 * _ONE, first_loaded), D1):
        wh.require(TRAILING, day)
    raw = shop.raw
    sku = dims.dim_sku_full(shop.sku_info(), D)
    recent = [D1, D]

    def user_history() -> None:
        _merge_users(wh, shop, D, "dim_user_zip_merge")

    def login_state() -> None:
        new = sums.login_days(raw.increment("user_info", days=[D], distinct=False), shop.logins(days=[D]), wh.state("user_logins", D1))
        wh.keep_state("user_logins", new, D)

    # Dimensions and facts. Rows land at most a day after their event, so a day's load rewrites
    # the event days D-1 and D from the rows loaded on those two days.
    tasks = [
        lambda: wh.put("dim_sku_full", sku, D),
        lambda: wh.put("dim_coupon_full", shop.coupon_dim(D), D),
        lambda: wh.put("dim_province_full", shop.province_dim(D), D),
        lambda: wh.put("dim_activity_full", shop.activity_dim(D), D),
        user_history,
        login_state,
        lambda: wh.put_days(
            "dwd_trade_order_detail_inc",
            facts.dwd_trade_order_detail_inc(
                raw.increment("order_detail", days=recent, distinct=False), raw.increment("order_info", days=recent)
            ),
            recent,
        ),
        lambda: wh.put("dwd_trade_pay_detail_suc_daily", shop.paid_lines_daily(D), D),
        lambda: wh.put_days(
            "dwd_tool_coupon_used_inc", facts.dwd_tool_coupon_used_inc(raw.increment("coupon_use", days=recent)), recent
        ),
        lambda: wh.put_days(
            "dwd_interaction_favor_add_inc",
            facts.dwd_interaction_favor_add_inc(raw.increment("favor_info", days=recent)),
            recent,
        ),
        lambda: wh.put("dwd_trade_cart_add_inc", shop.cart_adds(D).where(F.col("ds") == date_lit(D)), D),
        lambda: wh.put("dwd_traffic_page_view_inc", shop.page_views([D]), D),
        lambda: wh.put("dwd_user_login_inc", shop.logins(days=[D]), D),
        lambda: wh.put("dwd_user_register_inc", shop.registrations(D), D),
        lambda: _merge_trade_flow(wh, shop, D),
        lambda: wh.put("dws_trade_user_payment_1d", shop.payment_1d(D, D), D),
    ]
    if D == cart_day:
        tasks.append(lambda: wh.put("dwd_trade_cart_full", shop.cart_full(D), D))
    _parallel(*tasks)

    # Daily summaries, from the facts just written.
    day_lines = wh.read_days("dwd_trade_order_detail_inc", [D])
    views = wh.read_days("dwd_traffic_page_view_inc", [D])
    _parallel(
        lambda: wh.put("dws_trade_user_sku_order_1d", sums.dws_trade_user_sku_order_1d(day_lines, dims.sku_attributes(sku)), D),
        lambda: wh.put("dws_trade_user_order_1d", sums.dws_trade_user_order_1d(day_lines), D),
        lambda: wh.put("dws_trade_province_order_1d", sums.dws_trade_province_order_1d(day_lines), D),
        lambda: wh.put(
            "dws_trade_user_cart_add_1d", sums.dws_trade_user_cart_add_1d(wh.read_days("dwd_trade_cart_add_inc", [D])), D
        ),
        lambda: wh.put(
            "dws_tool_user_coupon_coupon_used_1d",
            sums.dws_tool_user_coupon_coupon_used_1d(
                wh.read_days("dwd_tool_coupon_used_inc", [D]), wh.read_days("dim_coupon_full", [D])
            ),
            D,
        ),
        lambda: wh.put(
            "dws_interaction_sku_favor_add_1d",
            sums.dws_interaction_sku_favor_add_1d(
                wh.read_days("dwd_interaction_favor_add_inc", [D]), dims.sku_attributes(sku)
            ),
            D,
        ),
        lambda: wh.put("dws_traffic_session_page_view_1d", sums.dws_traffic_session_page_view_1d(views), D),
        lambda: wh.put("dws_traffic_page_visitor_page_view_1d", sums.dws_traffic_page_visitor_page_view_1d(views), D),
        lambda: wh.put(
            "dws_user_user_login_td",
            sums.dws_user_user_login_td_merge(
                wh.read_days("dws_user_user_login_td", [D1]).drop("ds"), wh.read_days("dwd_user_login_inc", [D]), D
            ),
            D,
            "dws_user_user_login_td_merge",
        ),
    )

    # Trailing windows and lifetime totals.
    window = D - 29 * _ONE
    _parallel(
        lambda: wh.put(
            "dws_trade_user_sku_order_nd",
            sums.dws_trade_user_sku_order_nd(
                wh.read_from("dws_trade_user_sku_order_1d", window, D), dims.sku_attributes(sku), D, D
            ),
            D,
        ),
        lambda: wh.put(
            "dws_trade_province_order_nd",
            sums.dws_trade_province_order_nd(wh.read_from("dws_trade_province_order_1d", window, D), D, D),
            D,
        ),
        lambda: wh.put(
            "dws_trade_user_order_td",
            sums.dws_trade_user_order_td_merge(
                wh.read_days("dws_trade_user_order_td", [D1]).drop("ds"), wh.read_days("dws_trade_user_order_1d", [D]), D
            ),
            D,
            "dws_trade_user_order_td_merge",
        ),
    )

    # Reports: each replaces its day in the history. The user reports are defined on the first-load login totals
    # (registration counts as the first login), which follow from what is known of each user's login days.
    login_states = sums.first_load_login_totals(wh.read_days(wh.state_table("user_logins"), [D1, D]))
    inputs = {
        "user_sku_1d": wh.read_days("dws_trade_user_sku_order_1d", [D]),
        "user_sku_nd": wh.read_days("dws_trade_user_sku_order_nd", [D]),
        "province_1d": wh.read_days("dws_trade_province_order_1d", [D]),
        "province_nd": wh.read_days("dws_trade_province_order_nd", [D]),
        "user_order_1d": wh.read_from("dws_trade_user_order_1d", D - 6 * _ONE, D),
        "sessions": wh.read_from("dws_traffic_session_page_view_1d", window, D),
        "views": views,
        "visitors": wh.read_days("dws_traffic_page_visitor_page_view_1d", [D]),
        "cart_add_1d": wh.read_days("dws_trade_user_cart_add_1d", [D]),
        "payment_1d": wh.read_days("dws_trade_user_payment_1d", [D]),
        "favor_1d": wh.read_days("dws_interaction_sku_favor_add_1d", [D]),
        "coupon_1d": wh.read_days("dws_tool_user_coupon_coupon_used_1d", [D]),
        "logins": login_states,
        "login_today": login_states.where(F.col("ds") == date_lit(D)),
        "flow": wh.read_from("dwd_trade_trade_flow_acc", D),
    }
    reports = _reports(inputs, shop, [D], D, D, cart_day)
    _parallel(*[
        (lambda name=name, df=df: wh.put(name, df.where(F.col("ds") == date_lit(D)), D))
        for name, df in reports.items()
    ])
    return wh.manifest()


def _merge_users(wh: Warehouse, shop: Shop, D: dt.date, label: str | None = None) -> None:
    """Daily merge of the user history: versions closed by D go to the partition of D-1."""
    table = "dim_user_zip"
    open_users = wh.state(table, D - _ONE).withColumn("ds", date_lit(OPEN_DATE))
    users = wh.stage(shop.user_zip_merge(open_users, D), table)
    now_open = users.where(F.col("ds") == date_lit(OPEN_DATE))
    wh.put(table, users.where(F.col("ds") == date_lit(D - _ONE)), D - _ONE, label)
    if wh.is_latest(table, D):
        wh.put(table, now_open, OPEN_DATE, label)
    wh.keep_state(table, now_open, D)


def _merge_trade_flow(wh: Warehouse, shop: Shop, D: dt.date) -> None:
    """Daily merge of the accumulating order snapshot: new orders and filled milestones; finished
    orders leave the open partition for their finish-date partitions."""
    table, finishes = "dwd_trade_trade_flow_acc", "finished_orders"
    merged = wh.stage(shop.trade_flow_merge(wh.state(table, D - _ONE).withColumn("ds", date_lit(OPEN_DATE)), D), table)
    now_open = merged.where(F.col("ds") == date_lit(OPEN_DATE))
    finished = merged.where(F.col("ds") != date_lit(OPEN_DATE))
    # What an earlier run of this day moved out is taken back first.
    before = finished.select("order_id", F.col("ds").alias("finish_date"))
    if D in wh.partitions(wh.state_table(finishes)):
        before = before.unionByName(wh.state(finishes, D))
    before = wh.stage(before.distinct(), finishes)
    days = [row["finish_date"] for row in before.select("finish_date").distinct().collect()]  # a few days
    if days:
        # Finish-date partitions may already hold other orders: keep them, replace these orders.
        old = wh.read_days(table, days).join(before.select("order_id").distinct(), "order_id", "left_anti")
        combined = wh.stage(old.unionByName(finished), table)
        for day in days:
            wh.put(table, combined.where(F.col("ds") == date_lit(day)), day, f"{table}_merge")
    wh.keep_state(finishes, finished.select("order_id", F.col("ds").alias("finish_date")), D)
    if wh.is_latest(table, D):
        wh.put(table, now_open, OPEN_DATE, f"{table}_merge")
    wh.keep_state(table, now_open, D)


def _reports(
    inputs: dict[str, DataFrame], shop, days: list[dt.date], start: dt.date, end: dt.date, cart_day: dt.date | None
) -> dict[str, DataFrame]:
    """Every report for the report days ``days`` (= ``[start, end]``) from its input summaries."""
    out = {
        "ads_traffic_stats_by_channel": rep.ads_traffic_stats_by_channel(inputs["sessions"], start, end),
        "ads_page_path": rep.ads_page_path(inputs["views"]),
        "ads_user_change": rep.ads_user_change(inputs["logins"], days),
        "ads_user_retention": rep.ads_user_retention(inputs["login_today"]),
        "ads_user_stats": rep.ads_user_stats(inputs["login_today"]),
        "ads_user_action": rep.ads_user_action(
            inputs["visitors"], inputs["cart_add_1d"], inputs["user_order_1d"].where(F.col("ds") >= date_lit(start)),
            inputs["payment_1d"], days,
        ),
        "ads_order_continuously_user_count": rep.ads_order_continuously_user_count(inputs["user_order_1d"], days),
        "ads_repeat_purchase_by_tm": rep.ads_repeat_purchase_by_tm(inputs.get("user_sku_nd"), inputs.get("brand_buyers")),
        "ads_order_stats_by_tm": rep.ads_order_stats_by_tm(
            inputs["user_sku_1d"], inputs.get("user_sku_nd"), inputs.get("brand_buyers")
        ),
        "ads_order_stats_by_cate": rep.ads_order_stats_by_cate(
            inputs["user_sku_1d"], inputs.get("user_sku_nd"), inputs.get("category_buyers")
        ),
        "ads_sku_favor_count_top3_by_tm": rep.ads_sku_favor_count_top3_by_tm(inputs["favor_1d"]),
        "ads_order_to_pay_interval_avg": rep.ads_order_to_pay_interval_avg(inputs["flow"], days),
        "ads_order_by_province": rep.ads_order_by_province(inputs["province_1d"], inputs["province_nd"]),
        "ads_coupon_stats": rep.ads_coupon_stats(inputs["coupon_1d"]),
    }
    if cart_day and start <= cart_day <= end:
        out["ads_sku_cart_num_top3_by_cate"] = rep.ads_sku_cart_num_top3_by_cate(
            shop.cart_full(cart_day), shop.sku_info()
        )
    return out


# History backfill ------------------------------------------------------------------------------


def history_backfill(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    day=None,
    first_day: dt.date = FIRST_LOAD_DAY,
    cart_day: dt.date | None = None,
) -> DataFrame:
    """First load of all history up to D: every table, every day, one job per table.

    Facts are backfilled through D; daily summaries and reports are built for every day from
    ``first_day`` to D, each day as its own daily load would have seen it. The open carts and their
    report are written for ``cart_day``, as by the daily load. Returns the manifest.
    """
    with many_open_partitions(spark):
        return _backfill(spark, raw_dir, root, as_date(day), first_day, cart_day)


def _backfill(
    spark: SparkSession, raw_dir: str, root: str, D: dt.date, first_day: dt.date, cart_day: dt.date | None
) -> DataFrame:
    shop = Shop(spark, raw_dir)
    raw = shop.raw
    wh = Warehouse(spark, root)
    days = days_between(first_day, D)
    earliest = first_day - 29 * _ONE

    sku = dims.dim_sku_full(shop.sku_info(), D)
    log = raw.app_log(end=D)

    # Three daily summaries add up the same order lines.
    order_lines = wh.stage(shop.order_lines_by_day(None, D), "order_lines")
    recent_lines = order_lines.where(F.col("date_id") >= date_lit(earliest))

    # Everything computed straight from the raw tables.
    tasks = [
        lambda: wh.put("dim_sku_full", sku, D),
        lambda: wh.put("dim_coupon_full", shop.coupon_dim(D), D),
        lambda: wh.put("dim_province_full", shop.province_dim(D), D),
        lambda: wh.put("dim_activity_full", shop.activity_dim(D), D),
        lambda: wh.put_all("dim_user_zip", dims.user_history(shop.user_rows(upto=D), first_day, D), "dim_user_zip_init", days[:-1]),
        lambda: wh.put_all("dwd_trade_order_detail_inc", shop.order_detail(D), days=days, gather=False),
        lambda: wh.put_all("dwd_trade_pay_detail_suc_inc", shop.paid_lines(D), days=days, gather=False),
        lambda: wh.put_all("dwd_trade_trade_flow_acc", shop.trade_flow(D), "dwd_trade_trade_flow_acc_init", gather=False),
        lambda: wh.put_all("dwd_tool_coupon_used_inc", shop.coupon_used(D), days=days),
        lambda: wh.put_all("dwd_interaction_favor_add_inc", shop.favourites(D), days=days),
        lambda: wh.put_all("dwd_trade_cart_add_inc", shop.cart_adds(D), days=days),
        lambda: wh.put_all("dwd_traffic_page_view_inc", facts.dwd_traffic_page_view_inc(log, in_order=True), days=days, gather=False),
        lambda: wh.put_all("dwd_user_login_inc", facts.dwd_user_login_inc(log), days=days, gather=False),
        lambda: wh.put_all(
            "dwd_user_register_inc", facts.registrations_by_day(shop.user_rows(upto=D), log, first_day, D), days=days
        ),
        lambda: wh.put_all(
            "dws_trade_user_sku_order_1d",
            sums.dws_trade_user_sku_order_1d(recent_lines, shop.sku_attributes()),
            days=days,
            gather=False,
        ),
        lambda: wh.put_all("dws_trade_user_order_1d", sums.dws_trade_user_order_1d(order_lines), days=days),
        lambda: wh.put_all("dws_trade_province_order_1d", sums.dws_trade_province_order_1d(recent_lines), days=days),
        lambda: wh.put_all("dws_trade_user_cart_add_1d", shop.cart_add_1d(first_day, D), days=days),
        lambda: wh.put_all("dws_trade_user_payment_1d", shop.payment_1d(first_day, D), days=days),
        lambda: wh.put_all(
            "dws_tool_user_coupon_coupon_used_1d",
            sums.dws_tool_user_coupon_coupon_used_1d(shop.coupon_used_by_day(first_day, D), shop.coupon_dim(D)),
            days=days,
        ),
        lambda: wh.put_all("dws_interaction_sku_favor_add_1d", shop.sku_favor_1d(first_day, D), days=days),
    ]
    if cart_day and first_day <= cart_day <= D:
        tasks.append(lambda: wh.put("dwd_trade_cart_full", shop.cart_full(cart_day), cart_day))
    _parallel(*tasks)

    # What the load of the next day starts from.
    for table in ("dim_user_zip", "dwd_trade_trade_flow_acc"):
        wh.keep_state(table, wh.read_days(table, [OPEN_DATE]), D)
    wh.keep_state("user_logins", sums.login_days(shop.user_rows(upto=D), wh.read("dwd_user_login_inc")), D)

    # Summaries of the stored facts and daily summaries.
    views = wh.read("dwd_traffic_page_view_inc")
    login_states: list[DataFrame] = []

    def login_totals() -> None:
        # The churn report of the first day also needs the state of the day before.
        states = wh.stage(
            sums.dws_user_user_login_td_daily(shop.user_rows(upto=D), wh.read("dwd_user_login_inc"), first_day - _ONE, D),
            "login_states",
        )
        wh.put_all("dws_user_user_login_td", states.where(F.col("ds") >= date_lit(first_day)), "dws_user_user_login_td_init", days, gather=False)
        login_states.append(states)

    _parallel(
        lambda: wh.put_all("dws_traffic_session_page_view_1d", sums.dws_traffic_session_page_view_1d(views), days=days, gather=False),
        lambda: wh.put_all("dws_traffic_page_visitor_page_view_1d", sums.dws_traffic_page_visitor_page_view_1d(views), days=days, gather=False),
        lambda: wh.put_all(
            "dws_trade_user_sku_order_nd",
            sums.dws_trade_user_sku_order_nd(wh.read("dws_trade_user_sku_order_1d"), dims.sku_attributes(sku), first_day, D),
            days=days,
            gather=False,
        ),
        lambda: wh.put_all(
            "dws_trade_province_order_nd",
            sums.dws_trade_province_order_nd(wh.read("dws_trade_province_order_1d"), first_day, D),
            days=days,
        ),
        lambda: wh.put_all(
            "dws_trade_user_order_td",
            sums.dws_trade_user_order_td_daily(wh.read("dws_trade_user_order_1d"), first_day, D),
            "dws_trade_user_order_td_init",
            days,
            gather=False,
        ),
        login_totals,
    )

    in_days = F.col("ds").between(date_lit(first_day), date_lit(D))
    states = login_states[0]
    inputs = {
        "user_sku_1d": wh.read("dws_trade_user_sku_order_1d").where(in_days),
        "brand_buyers": sums.buyer_totals(wh.read("dws_trade_user_sku_order_1d"), rep.BRAND, first_day, D),
        "category_buyers": sums.buyer_totals(wh.read("dws_trade_user_sku_order_1d"), dims.CATEGORY_COLUMNS, first_day, D),
        "province_1d": wh.read("dws_trade_province_order_1d").where(in_days),
        "province_nd": wh.read("dws_trade_province_order_nd"),
        "user_order_1d": wh.read("dws_trade_user_order_1d"),
        "sessions": wh.read("dws_traffic_session_page_view_1d"),
        "views": views.where(in_days),
        "visitors": wh.read("dws_traffic_page_visitor_page_view_1d").where(in_days),
        "cart_add_1d": wh.read("dws_trade_user_cart_add_1d").where(in_days),
        "payment_1d": wh.read("dws_trade_user_payment_1d").where(in_days),
        "favor_1d": wh.read("dws_interaction_sku_favor_add_1d").where(in_days),
        "coupon_1d": wh.read("dws_tool_user_coupon_coupon_used_1d").where(in_days),
        "logins": states,
        "login_today": states.where(in_days),
        "flow": facts.paid_orders_as_of_own_day(
            raw.increment("order_info", upto=D), raw.read("payment_info"), first_day, D
        ),
    }
    reports = _reports(inputs, shop, days, first_day, D, cart_day)
    _parallel(*[(lambda name=name, df=df: wh.put_all(name, df, days=[cart_day] if name in CART_REPORTS else days)) for name, df in reports.items()])
    return wh.manifest()


# Replays ---------------------------------------------------------------------------------------


def _read_progress(spark: SparkSession, root: str, name: str) -> dt.date | None:
    """The last day that a replay completed."""
    days = list_partition_values(spark, f"{root}/_progress/{name}", "day")
    return dt.date.fromisoformat(days[-1]) if days else None


def _write_progress(spark: SparkSession, root: str, name: str, day: dt.date) -> None:
    """Marks a day as completed by an empty folder, which every file system makes in one step."""
    fs, place = file_system(spark, f"{root}/_progress/{name}/day={day.isoformat()}")
    fs.mkdirs(place)


def user_history_replay(spark, raw_dir: str, root: str, day=None, first_day: dt.date = FIRST_LOAD_DAY) -> DataFrame:
    """The type-2 user history built by a first load and one merge per day up to D."""
    D = as_date(day)
    shop = Shop(spark, raw_dir)
    wh = Warehouse(spark, root)
    table = "dim_user_zip"
    done = _read_progress(spark, root, table)
    if done is None:
        wh.put(table, shop.user_zip_init(first_day), OPEN_DATE)
        wh.keep_state(table, wh.read_days(table, [OPEN_DATE]), first_day)
        done = first_day
        _write_progress(spark, root, table, done)
    for d in days_between(done + _ONE, D):
        _merge_users(wh, shop, d)
        _write_progress(spark, root, table, d)
    return wh.read(table)


def trade_flow_replay(spark, raw_dir: str, root: str, day=None, first_day: dt.date = FIRST_LOAD_DAY) -> DataFrame:
    """The accumulating order snapshot built by a first load and one merge per day up to D."""
    D = as_date(day)
    shop = Shop(spark, raw_dir)
    wh = Warehouse(spark, root)
    table = "dwd_trade_trade_flow_acc"
    done = _read_progress(spark, root, table)
    if done is None:
        overwrite_dynamic(shop.trade_flow(first_day), wh.path(table))
        wh.keep_state(table, wh.read_days(table, [OPEN_DATE]), first_day)
        done = first_day
        _write_progress(spark, root, table, done)
    for d in days_between(done + _ONE, D):
        _merge_trade_flow(wh, shop, d)
        _write_progress(spark, root, table, d)
    return wh.read(table)


def order_totals_replay(spark, raw_dir: str, root: str, day=None, first_day: dt.date = FIRST_LOAD_DAY) -> DataFrame:
    """Lifetime order totals for every day, by a first load and one merge per day up to D."""
    D = as_date(day)
    shop = Shop(spark, raw_dir)
    wh = Warehouse(spark, root)
    table = "dws_trade_user_order_td"
    done = _read_progress(spark, root, table)
    if done is None:
        wh.put(table, shop.user_order_td(first_day), first_day)
        done = first_day
        _write_progress(spark, root, table, done)
    daily = wh.stage(shop.user_order_1d(first_day + _ONE, D), "user_order_1d") if done < D else None
    for d in days_between(done + _ONE, D):
        state = wh.read_days(table, [d - _ONE]).drop("ds")
        wh.put(table, sums.dws_trade_user_order_td_merge(state, daily.where(F.col("ds") == date_lit(d)), d), d)
        _write_progress(spark, root, table, d)
    return wh.read(table)


def login_state_replay(spark, raw_dir: str, root: str, day=None, first_day: dt.date = FIRST_LOAD_DAY) -> DataFrame:
    """Per-user login totals on D, by a first load and one merge per day."""
    D = as_date(day)
    shop = Shop(spark, raw_dir)
    wh = Warehouse(spark, root)
    table = "dws_user_user_login_td"
    done = _read_progress(spark, root, table)
    if done is None:
        wh.put(table, shop.login_state(first_day), first_day)
        done = first_day
        _write_progress(spark, root, table, done)
    logins = wh.stage(shop.logins(upto=D).where(F.col("ds") > date_lit(done)), "logins") if done < D else None
    for d in days_between(done + _ONE, D):
        state = wh.read_days(table, [d - _ONE]).drop("ds")
        wh.put(table, sums.dws_user_user_login_td_merge(state, logins.where(F.col("ds") == date_lit(d)), d), d)
        _write_progress(spark, root, table, d)
    return wh.read_days(table, [D])
