"""The warehouse tables of one shop, built from its raw tables for any business day.

:class:`Shop` composes the layer functions into lazy plans: it reads only the raw partitions a
table needs and leaves writing to the loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.constants import days_between
from shopmart.functions.dates import date_lit
from shopmart.operators.basic import id_ranges
from shopmart.plans import dimensions as dims
from shopmart.plans import facts
from shopmart.plans import summaries as sums
from shopmart.sources.raw import RawTables

_ONE = dt.timedelta(days=1)


class Shop:
    """Builds the warehouse tables of one shop from its raw tables, for any business day."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self._paid_ranges: dict[dt.date, list[tuple[int, int]]] = {}

    # Dimensions ------------------------------------------------------------------------------

    def sku_info(self) -> DataFrame:
        return self.raw.read("sku_info")

    def sku_attributes(self) -> DataFrame:
        return dims.sku_attributes(self.sku_info())

    def coupon_dim(self, day: dt.date) -> DataFrame:
        return dims.dim_coupon_full(self.raw.read("coupon_info"), day)

    def user_rows(self, upto: dt.date | None = None, days=None) -> DataFrame:
        return self.raw.increment("user_info", upto=upto, days=days, distinct=False)

    def user_zip_init(self, first_day: dt.date) -> DataFrame:
        return dims.dim_user_zip_init(self.user_rows(upto=first_day), first_day)

    def user_zip_merge(self, open_versions: DataFrame, day: dt.date) -> DataFrame:
        return dims.dim_user_zip_merge(open_versions, self.user_rows(days=[day]), day)

    # Facts -----------------------------------------------------------------------------------

    def lines(self, upto: dt.date, since: dt.date | None = None) -> DataFrame:
        # Copies of a line are dropped by the facts after their join on the order id.
        return self.raw.increment("order_detail", upto=upto, since=since, distinct=False)

    def headers(self, upto: dt.date, since: dt.date | None = None) -> DataFrame:
        return self.raw.increment("order_info", upto=upto, since=since)

    def payments(self, upto: dt.date) -> DataFrame:
        return self.raw.increment("payment_info", upto=upto)

    def status_log(self, upto: dt.date) -> DataFrame:
        return self.raw.increment("order_status_log", upto=upto)

    def order_detail(self, day: dt.date, since: dt.date | None = None) -> DataFrame:
        """Order lines loaded up to ``day``. With ``since`` only partitions from then on are read, which hold all
        lines created from then on and their headers: no row is loaded before its own day."""
        return facts.dwd_trade_order_detail_inc(self.lines(day, since), self.headers(day, since))

    def order_lines_by_day(self, start: dt.date | None, end: dt.date) -> DataFrame:
        # Rows are never loaded before their own date, so days from ``start`` need only the
        # partitions from ``start`` on.
        lines = self.raw.increment("order_detail", upto=end, since=start, distinct=False)
        headers = self.raw.increment("order_info", upto=end, since=start)
        return facts.order_lines_as_of_own_day(lines, headers, start, end)

    def paid_lines(self, day: dt.date) -> DataFrame:
        return facts.dwd_trade_pay_detail_suc_inc(self.lines(day), self.headers(day), self.payments(day))

    def paid_lines_by_day(self, start: dt.date, end: dt.date) -> DataFrame:
        lines, headers, payments = self.lines(end), self.headers(end), self.raw.read("payment_info")
        if start == end:
            lines, payments = (rows.where(self._paid_on(end, "order_id")) for rows in (lines, payments))
            headers = self.raw.read("order_info").where((F.col("ds") <= date_lit(end)) & self._paid_on(end, "id")).dropDuplicates(["id"])
        return facts.paid_lines_as_of_own_day(lines, headers, payments, start, end)

    def paid_orders(self, day: dt.date) -> DataFrame:
        """Orders paid on ``day`` with the times of order and payment."""
        headers = self.raw.read("order_info").where((F.col("ds") <= date_lit(day)) & self._paid_on(day, "id"))
        payments = self.raw.read("payment_info").where(self._paid_on(day, "order_id"))
        return facts.paid_orders_as_of_own_day(headers.dropDuplicates(["id"]), payments, day, day)

    def _paid_on(self, day: dt.date, column: str) -> Column:
        """Whether an order id lies in one of the ranges that hold the orders paid on ``day``.

        Order ids grow with time, so the ranges are narrow, and Parquet skips the files and row groups outside
        them: a day's payments don't read the whole history of orders. They are found once, from the payments
        loaded on that day, which are all that were made on it as known at its end.
        """
        if day not in self._paid_ranges:
            paid = self.raw.increment("payment_info", days=[day], distinct=False).where(F.to_date("callback_time") == date_lit(day))
            self._paid_ranges[day] = id_ranges(paid, "order_id")
        within = F.lit(False)
        for first, last in self._paid_ranges[day]:
            within = within | F.col(column).between(first, last)
        return within

    def paid_lines_daily(self, day: dt.date) -> DataFrame:
        recent = [day - _ONE, day]
        return facts.dwd_trade_pay_detail_suc_daily(
            self.raw.increment("order_detail", days=recent, distinct=False),
            self.raw.increment("order_info", days=recent),
            self.raw.increment("payment_info", days=[day]),
            day,
        )

    def trade_flow(self, day: dt.date) -> DataFrame:
        return facts.dwd_trade_trade_flow_acc_init(self.headers(day), self.payments(day), self.status_log(day))

    def trade_flow_merge(self, open_rows: DataFrame, day: dt.date) -> DataFrame:
        recent = [day - _ONE, day]
        return facts.dwd_trade_trade_flow_acc_merge(
            open_rows,
            self.raw.increment("order_info", days=[day]),
            self.raw.increment("payment_info", days=recent),
            self.raw.increment("order_status_log", days=recent),
        )

    def coupon_used(self, day: dt.date) -> DataFrame:
        return facts.dwd_tool_coupon_used_inc(self.raw.increment("coupon_use", upto=day))

    def coupon_used_by_day(self, start: dt.date, end: dt.date) -> DataFrame:
        rows = facts.loaded_on_own_day(self.raw.read("coupon_use"), "used_time", start, end)
        return facts.dwd_tool_coupon_used_inc(rows.dropDuplicates(["id"]))

    def user_sku_1d_and_nd(self, day: dt.date) -> tuple[DataFrame, DataFrame]:
        """The per-user-and-SKU daily summary of ``day`` and the 7/30-day one ending on it, both
        from one 30-day daily summary."""
        daily = self.user_sku_1d(day - 29 * _ONE, day)
        return daily.where(F.col("ds") == date_lit(day)), self._user_sku_nd(daily, day, day)

    def province_1d_and_nd(self, day: dt.date) -> tuple[DataFrame, DataFrame]:
        daily = self.province_1d(day - 29 * _ONE, day)
        return daily.where(F.col("ds") == date_lit(day)), sums.dws_trade_province_order_nd(daily, day, day)

    def favourites(self, day: dt.date) -> DataFrame:
        return facts.dwd_interaction_favor_add_inc(self.raw.increment("favor_info", upto=day))

    def favourites_by_day(self, start: dt.date, end: dt.date) -> DataFrame:
        rows = facts.loaded_on_own_day(self.raw.read("favor_info"), "create_time", start, end)
        return facts.dwd_interaction_favor_add_inc(rows.dropDuplicates(["id"]))

    def cart_adds(self, day: dt.date) -> DataFrame:
        return facts.dwd_trade_cart_add_inc(self.raw.read("cart_info"), day)

    def province_dim(self, day: dt.date) -> DataFrame:
        regions = self.raw.read("base_dic").where("parent_code = '41'")
        regions = regions.select(F.col("dic_code").alias("id"), F.trim("dic_name").alias("region_name"))
        return dims.dim_province_full(self.raw.read("base_province"), regions, day)

    def activity_dim(self, day: dt.date) -> DataFrame:
        return dims.dim_activity_full(
            self.raw.read("activity_rule"), self.raw.read("activity_info"), self.raw.read("base_dic"), day
        )

    def cart_full(self, snapshot_day: dt.date) -> DataFrame:
        return facts.dwd_trade_cart_full(self.raw.read("cart_info"), snapshot_day)

    def page_views(self, days: list[dt.date]) -> DataFrame:
        return facts.dwd_traffic_page_view_inc(self.raw.app_log(days=days))

    def logins(self, days: list[dt.date] | None = None, upto: dt.date | None = None) -> DataFrame:
        return facts.dwd_user_login_inc(self.raw.app_log(days=days, end=upto))

    def registrations(self, day: dt.date) -> DataFrame:
        return facts.dwd_user_register_inc(self.user_rows(upto=day), self.raw.app_log(days=[day]), day)

    # Summaries -------------------------------------------------------------------------------

    def user_sku_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_trade_user_sku_order_1d(self.order_lines_by_day(start, end), self.sku_attributes())

    def user_order_1d(self, start: dt.date | None, end: dt.date) -> DataFrame:
        return sums.dws_trade_user_order_1d(self.order_lines_by_day(start, end))

    def province_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_trade_province_order_1d(self.order_lines_by_day(start, end))

    def cart_add_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        adds = self.cart_adds(end).where(F.col("date_id") >= date_lit(start))
        return sums.dws_trade_user_cart_add_1d(adds)

    def payment_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_trade_user_payment_1d(self.paid_lines_by_day(start, end))

    def coupon_used_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_tool_user_coupon_coupon_used_1d(self.coupon_used_by_day(start, end), self.coupon_dim(end))

    def sku_favor_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_interaction_sku_favor_add_1d(self.favourites_by_day(start, end), self.sku_attributes())

    def session_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_traffic_session_page_view_1d(self.page_views(days_between(start, end)))

    def page_visitor_1d(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_traffic_page_visitor_page_view_1d(self.page_views(days_between(start, end)))

    def user_sku_nd(self, start: dt.date, end: dt.date) -> DataFrame:
        return self._user_sku_nd(self.user_sku_1d(start - 29 * _ONE, end), start, end)

    def _user_sku_nd(self, daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_trade_user_sku_order_nd(daily, self.sku_attributes(), start, end)

    def province_nd(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_trade_province_order_nd(self.province_1d(start - 29 * _ONE, end), start, end)

    def user_order_td(self, day: dt.date) -> DataFrame:
        return sums.dws_trade_user_order_td_init(self.user_order_1d(None, day), day)

    def login_state(self, day: dt.date) -> DataFrame:
        return sums.dws_user_user_login_td_init(self.user_rows(upto=day), self.logins(upto=day), day)

    def login_states(self, start: dt.date, end: dt.date) -> DataFrame:
        return sums.dws_user_user_login_td_daily(self.user_rows(upto=end), self.logins(upto=end), start, end)
