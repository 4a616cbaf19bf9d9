"""Reference SQL (DuckDB dialect) for the warehouse tables, used by the tests to check the Spark jobs.

Each table is one named CTE written once, over the raw tables registered as views under their own
names; a table's query is the chain of CTEs it depends on. The SQL restates each table's meaning
directly (per-day loops become range joins), independently of the DataFrame code. Dialect notes:
casts to integer use ``trunc`` first (DuckDB rounds), string concatenation uses ``||``, sums are
cast back to the declared types, and ratios round half-up with exact integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from shopmart.constants import DEFAULT_DAY

OPEN = "DATE '9999-12-31'"


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _log_ds(day: dt.date) -> str:
    return f"('{day.isoformat()}', '{day.strftime('%Y%m%d')}')"


LOG_DAY = "CAST(strptime(replace(ds, '-', ''), '%Y%m%d') AS DATE)"
LOCAL = "epoch_ms(ts + 28800000)"
CAT = "category1_id, category1_name, category2_id, category2_name, category3_id, category3_name"
SKU_ATTRS = f"sku_name, {CAT}, tm_id, tm_name"
AMOUNT_SUMS_1D = """
    CAST(sum(split_original_amount) AS DECIMAL(38,2)) AS order_original_amount_1d,
    CAST(sum(split_activity_amount) AS DECIMAL(38,2)) AS activity_reduce_amount_1d,
    CAST(sum(split_coupon_amount) AS DECIMAL(38,2)) AS coupon_reduce_amount_1d,
    CAST(sum(split_total_amount) AS DECIMAL(38,2)) AS order_total_amount_1d"""


def _half_up(num: str, den: str, mult: int = 1) -> str:
    """``mult * num / den`` rounded half-up to two places with integer arithmetic."""
    return f"CAST(((200 * {mult} * CAST({num} AS HUGEINT) + {den}) // (2 * {den})) / 100.0 AS DECIMAL(16,2))"


def ctes(day: dt.date) -> dict[str, str]:
    """CTE bodies by name, for business day ``day``."""
    D = _d(day)
    D1 = _d(day - dt.timedelta(days=1))
    D29 = _d(day - dt.timedelta(days=29))
    D6 = _d(day - dt.timedelta(days=6))
    log_days30 = ", ".join(
        _log_ds(day - dt.timedelta(days=i))[1:-1] for i in range(30)
    )
    c: dict[str, str] = {}

    # Facts as of the end of each day --------------------------------------------------------
    c["lines_by_day"] = f"""
SELECT l.id, l.order_id, h.user_id, l.sku_id, h.province_id,
       CAST(l.create_time AS DATE) AS date_id, l.sku_num,
       CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
       CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
       CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
       l.split_total_amount
FROM (SELECT DISTINCT * FROM order_detail
      WHERE ds <= {D} AND ds <= CAST(create_time AS DATE)) l
LEFT JOIN (SELECT DISTINCT id, user_id, province_id, ds FROM order_info) h
  ON h.id = l.order_id AND h.ds <= CAST(l.create_time AS DATE)"""

    c["dwd_trade_order_detail_inc"] = f"""
SELECT l.id, l.order_id, h.user_id, l.sku_id, h.province_id, l.activity_id, l.activity_rule_id,
       l.coupon_id, CAST(l.create_time AS DATE) AS date_id, l.create_time, l.sku_num,
       CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
       CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
       CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
       l.split_total_amount, CAST(l.create_time AS DATE) AS ds
FROM (SELECT DISTINCT * FROM order_detail WHERE ds <= {D}) l
LEFT JOIN (SELECT DISTINCT id, user_id, province_id FROM order_info WHERE ds <= {D}) h
  ON h.id = l.order_id"""

    c["first_payment"] = f"""
SELECT order_id, user_id, payment_type, callback_time, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY callback_time, id) AS rn
  FROM (SELECT DISTINCT * FROM payment_info WHERE ds <= {D} AND callback_time IS NOT NULL))
WHERE rn = 1"""

    c["dwd_trade_pay_detail_suc_inc"] = f"""
SELECT l.id, l.order_id, p.user_id, l.sku_id, h.province_id, l.activity_id, l.activity_rule_id,
       l.coupon_id, p.payment_type AS payment_type_code, CAST(p.callback_time AS DATE) AS date_id,
       p.callback_time, l.sku_num,
       CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
       CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
       CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
       l.split_total_amount AS split_payment_amount, CAST(p.callback_time AS DATE) AS ds
FROM (SELECT DISTINCT * FROM order_detail WHERE ds <= {D}) l
JOIN first_payment p ON p.order_id = l.order_id
LEFT JOIN (SELECT DISTINCT id, province_id FROM order_info WHERE ds <= {D}) h ON h.id = l.order_id"""

    c["dwd_trade_pay_detail_suc_daily"] = f"""
SELECT l.id, l.order_id, p.user_id, l.sku_id, h.province_id, l.activity_id, l.activity_rule_id,
       l.coupon_id, p.payment_type AS payment_type_code, CAST(p.callback_time AS DATE) AS date_id,
       p.callback_time, l.sku_num,
       CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
       CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
       CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
       l.split_total_amount AS split_payment_amount, {D} AS ds
FROM (SELECT DISTINCT * FROM order_detail WHERE ds IN ({D1}, {D})) l
JOIN (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY callback_time, id) AS rn
        FROM (SELECT DISTINCT * FROM payment_info WHERE ds = {D} AND callback_time IS NOT NULL))
      WHERE rn = 1) p ON p.order_id = l.order_id
LEFT JOIN (SELECT DISTINCT id, province_id FROM order_info WHERE ds IN ({D1}, {D})) h
  ON h.id = l.order_id"""

    c["paid_lines_by_day"] = """
SELECT l.id, l.order_id, p.user_id, l.sku_num, l.split_total_amount AS split_payment_amount,
       CAST(p.callback_time AS DATE) AS date_id
FROM (SELECT DISTINCT * FROM payment_info p1 WHERE callback_time IS NOT NULL
        AND ds <= CAST(callback_time AS DATE)
        AND NOT EXISTS (SELECT 1 FROM payment_info p2
                        WHERE p2.order_id = p1.order_id AND p2.callback_time IS NOT NULL
                          AND (p2.callback_time < p1.callback_time
                               OR (p2.callback_time = p1.callback_time AND p2.id < p1.id))
                          AND p2.ds <= CAST(p1.callback_time AS DATE))) p
JOIN (SELECT DISTINCT * FROM order_detail) l
  ON l.order_id = p.order_id AND l.ds <= CAST(p.callback_time AS DATE)"""

    c["trade_flow"] = f"""
SELECT h.id AS order_id, h.user_id, h.province_id, CAST(h.create_time AS DATE) AS order_date_id,
       h.create_time AS order_time, CAST(p.callback_time AS DATE) AS payment_date_id,
       p.callback_time AS payment_time, CAST(f.finish_time AS DATE) AS finish_date_id, f.finish_time,
       h.original_total_amount AS order_original_amount,
       h.activity_reduce_amount AS order_activity_amount,
       h.coupon_reduce_amount AS order_coupon_amount, h.total_amount AS order_total_amount,
       CAST(coalesce(p.total_amount, 0) AS DECIMAL(16,2)) AS payment_amount,
       coalesce(CAST(f.finish_time AS DATE), {OPEN}) AS ds
FROM (SELECT DISTINCT * FROM order_info WHERE ds <= {D}) h
LEFT JOIN first_payment p ON p.order_id = h.id
LEFT JOIN (SELECT order_id, min(operate_time) AS finish_time FROM order_status_log
           WHERE ds <= {D} AND order_status = '1004' GROUP BY order_id) f ON f.order_id = h.id"""

    c["dwd_tool_coupon_used_inc"] = f"""
SELECT id, coupon_id, user_id, order_id, CAST(used_time AS DATE) AS date_id, used_time AS payment_time,
       CAST(used_time AS DATE) AS ds
FROM (SELECT DISTINCT * FROM coupon_use WHERE ds <= {D}) WHERE used_time IS NOT NULL"""

    c["dwd_interaction_favor_add_inc"] = f"""
SELECT id, user_id, sku_id, CAST(create_time AS DATE) AS date_id, create_time,
       CAST(create_time AS DATE) AS ds
FROM (SELECT DISTINCT * FROM favor_info WHERE ds <= {D})"""

    c["dwd_trade_cart_add_inc"] = f"""
SELECT id, user_id, sku_id, CAST(create_time AS DATE) AS date_id, create_time, sku_num,
       CAST(create_time AS DATE) AS ds
FROM cart_info WHERE CAST(create_time AS DATE) <= {D}"""

    c["dwd_trade_cart_full"] = """
SELECT id, user_id, sku_id, sku_name, sku_num, DATE '2024-02-29' AS ds
FROM cart_info WHERE is_ordered = '0'"""

    c["page_views_30d"] = f"""
SELECT common.ch AS channel, common.mid AS mid_id, common.ba AS brand, common.md AS model,
       common.os AS operate_system, common.vc AS version_code, common.sid AS session_id,
       page.page_id AS page_id, page.during_time AS during_time,
       {LOCAL} AS view_time, {LOG_DAY} AS ds
FROM (SELECT DISTINCT * FROM app_log WHERE ds IN ({log_days30})) WHERE page IS NOT NULL"""

    c["dwd_traffic_page_view_inc"] = f"""
SELECT common.ar AS province_id, common.ba AS brand, common.ch AS channel, common.is_new AS is_new,
       common.md AS model, common.mid AS mid_id, common.os AS operate_system, common.uid AS user_id,
       common.vc AS version_code, page.item AS page_item, page.item_type AS page_item_type,
       page.last_page_id AS last_page_id, page.page_id AS page_id, page.from_pos_id AS from_pos_id,
       page.from_pos_seq AS from_pos_seq, page.refer_id AS refer_id,
       CAST({LOCAL} AS DATE) AS date_id, {LOCAL} AS view_time, common.sid AS session_id,
       page.during_time AS during_time, {D} AS ds
FROM (SELECT DISTINCT * FROM app_log WHERE ds IN {_log_ds(day)}) WHERE page IS NOT NULL"""

    c["all_logins"] = f"""
SELECT session_id, user_id, ds FROM (
  SELECT common.sid AS session_id, common.uid AS user_id, {LOG_DAY} AS ds,
         row_number() OVER (PARTITION BY {LOG_DAY}, common.sid
                            ORDER BY ts, common.uid, common.mid) AS rn
  FROM app_log WHERE page IS NOT NULL AND common.uid IS NOT NULL AND {LOG_DAY} <= {D})
WHERE rn = 1"""

    c["dwd_user_login_inc"] = f"""
SELECT session_id, user_id, CAST(login_time AS DATE) AS date_id, login_time, channel, province_id,
       version_code, mid_id, brand, model, operate_system, {D} AS ds FROM (
  SELECT common.sid AS session_id, common.uid AS user_id, {LOCAL} AS login_time,
         common.ch AS channel, common.ar AS province_id, common.vc AS version_code,
         common.mid AS mid_id, common.ba AS brand, common.md AS model, common.os AS operate_system,
         row_number() OVER (PARTITION BY common.sid ORDER BY ts, common.uid, common.mid) AS rn
  FROM app_log WHERE ds IN {_log_ds(day)} AND page IS NOT NULL AND common.uid IS NOT NULL)
WHERE rn = 1"""

    c["dwd_user_register_inc"] = f"""
SELECT u.id AS user_id, {D} AS date_id, u.create_time, r.channel, r.province_id, r.version_code,
       r.mid_id, r.brand, r.model, r.operate_system, {D} AS ds
FROM (SELECT id, min(create_time) AS create_time FROM user_info WHERE ds <= {D}
      GROUP BY id HAVING CAST(min(create_time) AS DATE) = {D}) u
LEFT JOIN (
  SELECT * FROM (
    SELECT common.uid AS uid, common.ch AS channel, common.ar AS province_id,
           common.vc AS version_code, common.mid AS mid_id, common.ba AS brand, common.md AS model,
           common.os AS operate_system,
           row_number() OVER (PARTITION BY common.uid ORDER BY ts, common.mid) AS rn
    FROM app_log WHERE ds IN {_log_ds(day)} AND page.page_id = 'register' AND common.uid IS NOT NULL)
  WHERE rn = 1) r ON r.uid = CAST(u.id AS VARCHAR)"""

    # Summaries --------------------------------------------------------------------------------
    c["sku_attrs"] = f"SELECT id AS sku_id, {SKU_ATTRS} FROM sku_info"

    c["user_sku_1d_all"] = f"""
SELECT a.user_id, a.sku_id, {', '.join('s.' + x.strip() for x in SKU_ATTRS.split(','))},
       a.order_count_1d, a.order_num_1d, a.order_original_amount_1d, a.activity_reduce_amount_1d,
       a.coupon_reduce_amount_1d, a.order_total_amount_1d, a.date_id AS ds
FROM (SELECT date_id, user_id, sku_id, count(*) AS order_count_1d, sum(sku_num) AS order_num_1d,
             {AMOUNT_SUMS_1D}
      FROM lines_by_day WHERE date_id BETWEEN {D29} AND {D} GROUP BY ALL) a
LEFT JOIN sku_attrs s ON s.sku_id = a.sku_id"""

    c["dws_trade_user_sku_order_1d"] = f"SELECT * FROM user_sku_1d_all WHERE ds = {D}"

    c["user_order_1d_all"] = f"""
SELECT user_id, count(DISTINCT order_id) AS order_count_1d, sum(sku_num) AS order_num_1d,
       {AMOUNT_SUMS_1D}, date_id AS ds
FROM lines_by_day GROUP BY date_id, user_id"""

    c["dws_trade_user_order_1d"] = f"SELECT * FROM user_order_1d_all WHERE ds = {D}"

    c["province_1d_all"] = f"""
SELECT province_id, count(DISTINCT order_id) AS order_count_1d, {AMOUNT_SUMS_1D}, date_id AS ds
FROM lines_by_day WHERE date_id BETWEEN {D29} AND {D} GROUP BY date_id, province_id"""

    c["dws_trade_province_order_1d"] = f"SELECT * FROM province_1d_all WHERE ds = {D}"

    c["dws_trade_user_cart_add_1d"] = f"""
SELECT user_id, count(*) AS cart_add_count_1d, sum(sku_num) AS cart_add_num_1d, {D} AS ds
FROM dwd_trade_cart_add_inc WHERE date_id = {D} GROUP BY user_id"""

    c["dws_trade_user_payment_1d"] = f"""
SELECT user_id, count(DISTINCT order_id) AS payment_count_1d, sum(sku_num) AS payment_num_1d,
       CAST(sum(split_payment_amount) AS DECIMAL(38,2)) AS payment_amount_1d, {D} AS ds
FROM dwd_trade_pay_detail_suc_inc WHERE date_id = {D} GROUP BY user_id"""

    c["dim_coupon_full"] = f"""
SELECT id, coupon_name, coupon_type AS coupon_type_code, condition_amount, condition_num, activity_id,
       benefit_amount, benefit_discount,
       CASE coupon_type
         WHEN '3201' THEN '满' || CAST(condition_amount AS VARCHAR) || '元减' || CAST(benefit_amount AS VARCHAR) || '元'
         WHEN '3202' THEN '满' || CAST(condition_num AS VARCHAR) || '件打' || CAST(benefit_discount AS VARCHAR) || ' 折'
         WHEN '3203' THEN '减' || CAST(benefit_amount AS VARCHAR) || '元'
       END AS benefit_rule,
       create_time, range_type AS range_type_code, limit_num, taken_count, start_time, end_time,
       operate_time, expire_time, {D} AS ds
FROM coupon_info"""

    c["dws_tool_user_coupon_coupon_used_1d"] = f"""
SELECT u.user_id, u.coupon_id, c.coupon_name, c.coupon_type_code, c.benefit_rule,
       count(*) AS used_count_1d, {D} AS ds
FROM dwd_tool_coupon_used_inc u LEFT JOIN dim_coupon_full c ON c.id = u.coupon_id
WHERE u.date_id = {D} GROUP BY ALL"""

    c["dws_interaction_sku_favor_add_1d"] = f"""
SELECT f.sku_id, {', '.join('s.' + x.strip() for x in SKU_ATTRS.split(','))},
       f.favor_add_count_1d, {D} AS ds
FROM (SELECT sku_id, count(*) AS favor_add_count_1d FROM dwd_interaction_favor_add_inc
      WHERE date_id = {D} GROUP BY sku_id) f
LEFT JOIN sku_attrs s ON s.sku_id = f.sku_id"""

    c["session_1d_30"] = """
SELECT session_id, mid_id, brand, model, operate_system, version_code, channel,
       sum(during_time) AS during_time_1d, count(*) AS page_count_1d, ds
FROM page_views_30d GROUP BY ALL"""

    c["dws_traffic_session_page_view_1d"] = f"SELECT * FROM session_1d_30 WHERE ds = {D}"

    c["dws_traffic_page_visitor_page_view_1d"] = f"""
SELECT mid_id, brand, model, operate_system, page_id, sum(during_time) AS during_time_1d,
       count(*) AS view_count_1d, ds
FROM page_views_30d WHERE ds = {D} GROUP BY ALL"""

    def window_sums(cols: list[tuple[str, str, str]]) -> str:
        parts = []
        for w, span in (("7d", 7), ("30d", 30)):
            for out, src, typ in cols:
                cond = f"ds > {D} - INTERVAL {span} DAY"
                parts.append(f"CAST(coalesce(sum(CASE WHEN {cond} THEN {src} ELSE 0 END), 0) AS {typ}) AS {out}_{w}")
        return ",\n       ".join(parts)

    money = [(x, f"{x}_1d", "DECIMAL(38,2)") for x in (
        "order_original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_total_amount")]
    c["dws_trade_user_sku_order_nd"] = f"""
SELECT user_id, sku_id, {SKU_ATTRS},
       {window_sums([("order_count", "order_count_1d", "BIGINT"), ("order_num", "order_num_1d", "BIGINT")] + money)},
       {D} AS ds
FROM user_sku_1d_all GROUP BY user_id, sku_id, {SKU_ATTRS}"""

    c["dws_trade_province_order_nd"] = f"""
SELECT province_id, {window_sums([("order_count", "order_count_1d", "BIGINT")] + money)}, {D} AS ds
FROM province_1d_all GROUP BY province_id"""

    c["dws_trade_user_order_td_init"] = f"""
SELECT user_id, min(ds) AS order_date_first, max(ds) AS order_date_last,
       CAST(sum(order_count_1d) AS BIGINT) AS order_count_td, CAST(sum(order_num_1d) AS BIGINT) AS order_num_td,
       CAST(sum(order_original_amount_1d) AS DECIMAL(38,2)) AS original_amount_td,
       CAST(sum(activity_reduce_amount_1d) AS DECIMAL(38,2)) AS activity_reduce_amount_td,
       CAST(sum(coupon_reduce_amount_1d) AS DECIMAL(38,2)) AS coupon_reduce_amount_td,
       CAST(sum(order_total_amount_1d) AS DECIMAL(38,2)) AS total_amount_td, {D} AS ds
FROM user_order_1d_all WHERE ds <= {D} GROUP BY user_id"""

    c["login_state"] = f"""
SELECT u.user_id, coalesce(l.last_day, u.register_date) AS login_date_last,
       u.register_date AS login_date_first, CAST(coalesce(l.n, 1) AS BIGINT) AS login_count_td,
       {D} AS ds
FROM (SELECT id AS user_id, CAST(min(create_time) AS DATE) AS register_date FROM user_info
      WHERE ds <= {D} GROUP BY id) u
LEFT JOIN (SELECT TRY_CAST(user_id AS BIGINT) AS user_id, max(ds) AS last_day, count(*) AS n
           FROM all_logins WHERE TRY_CAST(user_id AS BIGINT) IS NOT NULL GROUP BY 1) l
  ON l.user_id = u.user_id"""

    c["login_state_prev"] = f"""
SELECT u.user_id, coalesce(l.last_day, u.register_date) AS login_date_last
FROM (SELECT id AS user_id, CAST(min(create_time) AS DATE) AS register_date FROM user_info
      WHERE ds <= {D1} GROUP BY id) u
LEFT JOIN (SELECT TRY_CAST(user_id AS BIGINT) AS user_id, max(ds) AS last_day
           FROM all_logins WHERE TRY_CAST(user_id AS BIGINT) IS NOT NULL AND ds <= {D1} GROUP BY 1) l
  ON l.user_id = u.user_id"""

    c["dws_user_user_login_td_init"] = "SELECT * FROM login_state"

    # Reports ---------------------------------------------------------------------------------
    def order_stats(group: str) -> str:
        return f"""
SELECT 1 AS recent_days, {group}, CAST(sum(order_count_1d) AS BIGINT) AS order_count,
       count(DISTINCT user_id) AS order_user_count
FROM dws_trade_user_sku_order_1d GROUP BY {group}
UNION ALL
SELECT 7, {group}, CAST(sum(order_count_7d) AS BIGINT),
       count(DISTINCT CASE WHEN order_count_7d > 0 THEN user_id END)
FROM dws_trade_user_sku_order_nd GROUP BY {group}
UNION ALL
SELECT 30, {group}, CAST(sum(order_count_30d) AS BIGINT),
       count(DISTINCT CASE WHEN order_count_30d > 0 THEN user_id END)
FROM dws_trade_user_sku_order_nd GROUP BY {group}"""

    c["ads_order_stats_by_tm"] = order_stats("tm_id, tm_name")
    c["ads_order_stats_by_cate"] = order_stats(CAT)

    c["ads_repeat_purchase_by_tm"] = f"""
SELECT 30 AS recent_days, tm_id, tm_name,
       {_half_up("count(*) FILTER (WHERE n >= 2)", "count(*) FILTER (WHERE n >= 1)")} AS order_repeat_rate
FROM (SELECT tm_id, tm_name, user_id, sum(order_count_30d) AS n
      FROM dws_trade_user_sku_order_nd GROUP BY ALL)
GROUP BY tm_id, tm_name HAVING count(*) FILTER (WHERE n >= 1) > 0"""

    c["ads_order_by_province"] = """
SELECT 1 AS recent_days, province_id, order_count_1d AS order_count,
       CAST(order_total_amount_1d AS DECIMAL(38,2)) AS order_total_amount
FROM dws_trade_province_order_1d
UNION ALL SELECT 7, province_id, order_count_7d, order_total_amount_7d FROM dws_trade_province_order_nd
UNION ALL SELECT 30, province_id, order_count_30d, order_total_amount_30d FROM dws_trade_province_order_nd"""

    c["ads_order_continuously_user_count"] = f"""
SELECT 7 AS recent_days, count(DISTINCT a.user_id) AS order_continuously_user_count
FROM user_order_1d_all a
JOIN user_order_1d_all b ON b.user_id = a.user_id AND b.ds = a.ds + INTERVAL 1 DAY
JOIN user_order_1d_all c ON c.user_id = a.user_id AND c.ds = a.ds + INTERVAL 2 DAY
WHERE a.ds >= {D6} AND c.ds <= {D}"""

    c["ads_sku_cart_num_top3_by_cate"] = f"""
SELECT {CAT}, sku_id, sku_name, cart_num, rk FROM (
  SELECT s.{CAT.replace(', ', ', s.')}, c.sku_id, s.sku_name, c.cart_num,
         CAST(rank() OVER (PARTITION BY s.{CAT.replace(', ', ', s.')} ORDER BY c.cart_num DESC) AS INTEGER) AS rk
  FROM (SELECT sku_id, CAST(sum(sku_num) AS BIGINT) AS cart_num FROM dwd_trade_cart_full GROUP BY sku_id) c
  LEFT JOIN sku_info s ON s.id = c.sku_id)
WHERE rk <= 3"""

    c["ads_sku_favor_count_top3_by_tm"] = """
SELECT tm_id, tm_name, sku_id, sku_name, favor_count, rk FROM (
  SELECT tm_id, tm_name, sku_id, sku_name, favor_add_count_1d AS favor_count,
         CAST(rank() OVER (PARTITION BY tm_id, tm_name ORDER BY favor_add_count_1d DESC) AS INTEGER) AS rk
  FROM dws_interaction_sku_favor_add_1d)
WHERE rk <= 3"""

    c["ads_coupon_stats"] = """
SELECT coupon_id, coupon_name, CAST(sum(used_count_1d) AS BIGINT) AS used_count,
       count(DISTINCT user_id) AS used_user_count
FROM dws_tool_user_coupon_coupon_used_1d GROUP BY coupon_id, coupon_name"""

    c["ads_order_to_pay_interval_avg"] = f"""
SELECT CAST(trunc(avg(epoch(payment_time) - epoch(order_time))) AS BIGINT) AS order_to_pay_interval_avg
FROM trade_flow WHERE payment_date_id = {D}"""

    c["ads_traffic_stats_by_channel"] = f"""
SELECT w.n AS recent_days, channel, count(DISTINCT mid_id) AS uv_count,
       CAST(trunc(avg(during_time_1d) / 1000) AS BIGINT) AS avg_duration_sec,
       CAST(trunc(avg(page_count_1d)) AS BIGINT) AS avg_page_count, count(*) AS sv_count,
       {_half_up("count(*) FILTER (WHERE page_count_1d = 1)", "count(*)")} AS bounce_rate
FROM session_1d_30 JOIN (VALUES (1), (7), (30)) w(n) ON ds > {D} - w.n * INTERVAL 1 DAY
GROUP BY w.n, channel"""

    c["ads_page_path"] = """
SELECT source, target, count(*) AS path_count FROM (
  SELECT 'step-' || n || ':' || page_id AS source,
         CASE WHEN nxt IS NULL THEN 'null' ELSE 'step-' || (n + 1) || ':' || nxt END AS target
  FROM (SELECT page_id,
               row_number() OVER (PARTITION BY session_id ORDER BY view_time, page_id) AS n,
               lead(page_id) OVER (PARTITION BY session_id ORDER BY view_time, page_id) AS nxt
        FROM dwd_traffic_page_view_inc))
GROUP BY source, target"""

    c["ads_user_change"] = f"""
SELECT (SELECT count(*) FROM login_state WHERE login_date_last = {D} - INTERVAL 7 DAY) AS user_churn_count,
       (SELECT count(*) FROM login_state t JOIN login_state_prev y ON y.user_id = t.user_id
        WHERE t.login_date_last = {D} AND y.login_date_last <= {D} - INTERVAL 8 DAY) AS user_back_count"""

    c["ads_user_retention"] = f"""
SELECT login_date_first AS create_date, CAST({D} - login_date_first AS INTEGER) AS retention_day,
       count(*) FILTER (WHERE login_date_last = {D}) AS retention_count, count(*) AS new_user_count,
       {_half_up("count(*) FILTER (WHERE login_date_last = " + D + ")", "count(*)", 100)} AS retention_rate
FROM login_state WHERE login_date_first BETWEEN {D} - INTERVAL 7 DAY AND {D} - INTERVAL 1 DAY
GROUP BY login_date_first"""

    c["ads_user_stats"] = f"""
SELECT w.n AS recent_days,
       count(*) FILTER (WHERE login_date_first > {D} - w.n * INTERVAL 1 DAY AND login_date_first <= {D}) AS new_user_count,
       count(*) AS active_user_count
FROM login_state JOIN (VALUES (1), (7), (30)) w(n)
  ON login_date_last > {D} - w.n * INTERVAL 1 DAY AND login_date_last <= {D}
GROUP BY w.n"""

    c["ads_user_action"] = f"""
SELECT CASE WHEN pv.any_page THEN pv.home END AS home_count,
       CASE WHEN pv.any_page THEN pv.detail END AS good_detail_count,
       (SELECT count(*) FROM dws_trade_user_cart_add_1d) AS cart_count,
       (SELECT count(*) FROM dws_trade_user_order_1d) AS order_count,
       (SELECT count(*) FROM dws_trade_user_payment_1d) AS payment_count
FROM (SELECT count(DISTINCT mid_id) FILTER (WHERE page_id = 'home') AS home,
             count(DISTINCT mid_id) FILTER (WHERE page_id = 'good_detail') AS detail,
             count(*) FILTER (WHERE page_id IN ('home', 'good_detail')) > 0 AS any_page
      FROM dws_traffic_page_visitor_page_view_1d) pv"""

    # Dimensions and merges ---------------------------------------------------------------------
    strict_phone = "(13[0-9]|14[014-9]|15[0-35-9]|16[25-7]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}"
    strict_email = "[A-Za-z0-9_-]+@[A-Za-z0-9_-]+([.][A-Za-z0-9_-]+)+"

    def strict_mask(src: str) -> str:
        # Rows tied on (operate_time, ds) may be any one; both sides take the largest remaining
        # columns in order, so the check is deterministic.
        return f"""
SELECT id, substr(name, 1, 1) || '*' AS name,
       CASE WHEN regexp_full_match(phone_num, '{strict_phone}') THEN substr(phone_num, 1, 3) || '*' END AS phone_num,
       CASE WHEN regexp_full_match(email, '{strict_email}') THEN '*@' || split_part(email, '@', 2) END AS email,
       user_level, birthday, gender, create_time, operate_time
FROM (SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC, name DESC NULLS LAST,
        phone_num DESC NULLS LAST, email DESC NULLS LAST, user_level DESC NULLS LAST,
        birthday DESC NULLS LAST, gender DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM user_info WHERE {src}))
WHERE rn = 1"""

    c["users_before"] = strict_mask(f"ds <= {D1}")
    c["users_changed"] = strict_mask(f"ds = {D}")
    c["dim_user_zip_init"] = f"""
SELECT *, {_d(dt.date(2024, 1, 1))} AS start_date, {OPEN} AS end_date, {OPEN} AS ds
FROM ({strict_mask(f"ds <= {_d(dt.date(2024, 1, 1))}")})"""
    c["dim_user_zip_merge"] = f"""
SELECT s.*, {D1} AS start_date, {OPEN} AS end_date, {OPEN} AS ds FROM users_before s
WHERE s.id NOT IN (SELECT id FROM users_changed)
UNION ALL
SELECT c.*, {D} AS start_date, {OPEN} AS end_date, {OPEN} AS ds FROM users_changed c
UNION ALL
SELECT s.*, {D1} AS start_date, {D1} AS end_date, {D1} AS ds FROM users_before s
WHERE s.id IN (SELECT id FROM users_changed)"""

    c["mask_personal_data_partial"] = """
SELECT id, operate_time, ds, substr(name, 1, 1) || '*' AS name,
       CASE WHEN regexp_full_match(phone_num, '1[3-9][0-9]{9}')
            THEN substr(phone_num, 1, 3) || '****' || substr(phone_num, 8, 4) END AS phone_num,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+')
            THEN '***@' || split_part(email, '@', 2) END AS email
FROM (SELECT DISTINCT id, operate_time, ds, name, phone_num, email FROM user_info)"""

    c["dim_sku_full"] = f"""
SELECT id, price, sku_name, sku_desc, weight, is_sale, spu_id, spu_name, {CAT}, tm_id, tm_name, create_time,
       CASE WHEN len(sku_attr_values) > 0 THEN list_sort(list_distinct(sku_attr_values)) END AS sku_attr_values,
       CASE WHEN len(sku_sale_attr_values) > 0 THEN list_sort(list_distinct(sku_sale_attr_values)) END
         AS sku_sale_attr_values,
       {D} AS ds
FROM sku_info"""

    c["dwd_trade_trade_flow_acc_init"] = "SELECT * FROM trade_flow"
    c["dwd_trade_trade_flow_acc_merge"] = f"""
SELECT * FROM trade_flow t
WHERE NOT EXISTS (SELECT 1 FROM order_info h WHERE h.id = t.order_id AND h.ds <= {D1})
   OR NOT EXISTS (SELECT 1 FROM order_status_log s
                  WHERE s.order_id = t.order_id AND s.order_status = '1004' AND s.ds <= {D1})"""

    c["dws_trade_user_order_td_merge"] = f"""
SELECT coalesce(s.user_id, d.user_id) AS user_id,
       coalesce(s.order_date_first, {D}) AS order_date_first,
       CASE WHEN d.ds IS NOT NULL THEN {D} ELSE s.order_date_last END AS order_date_last,
       CAST(coalesce(s.n1, 0) + coalesce(d.order_count_1d, 0) AS BIGINT) AS order_count_td,
       CAST(coalesce(s.n2, 0) + coalesce(d.order_num_1d, 0) AS BIGINT) AS order_num_td,
       CAST(coalesce(s.a1, 0) + coalesce(d.order_original_amount_1d, 0) AS DECIMAL(38,2)) AS original_amount_td,
       CAST(coalesce(s.a2, 0) + coalesce(d.activity_reduce_amount_1d, 0) AS DECIMAL(38,2)) AS activity_reduce_amount_td,
       CAST(coalesce(s.a3, 0) + coalesce(d.coupon_reduce_amount_1d, 0) AS DECIMAL(38,2)) AS coupon_reduce_amount_td,
       CAST(coalesce(s.a4, 0) + coalesce(d.order_total_amount_1d, 0) AS DECIMAL(38,2)) AS total_amount_td,
       {D} AS ds
FROM (SELECT user_id, min(ds) AS order_date_first, max(ds) AS order_date_last, sum(order_count_1d) AS n1,
             sum(order_num_1d) AS n2, sum(order_original_amount_1d) AS a1, sum(activity_reduce_amount_1d) AS a2,
             sum(coupon_reduce_amount_1d) AS a3, sum(order_total_amount_1d) AS a4
      FROM user_order_1d_all WHERE ds <= {D1} GROUP BY user_id) s
FULL JOIN (SELECT * FROM user_order_1d_all WHERE ds = {D}) d ON s.user_id IS NOT DISTINCT FROM d.user_id"""

    c["login_state_prev_full"] = f"""
SELECT u.user_id, coalesce(l.last_day, u.register_date) AS login_date_last,
       u.register_date AS login_date_first, CAST(coalesce(l.n, 1) AS BIGINT) AS login_count_td
FROM (SELECT id AS user_id, CAST(min(create_time) AS DATE) AS register_date FROM user_info
      WHERE ds <= {D1} GROUP BY id) u
LEFT JOIN (SELECT TRY_CAST(user_id AS BIGINT) AS user_id, max(ds) AS last_day, count(*) AS n
           FROM all_logins WHERE TRY_CAST(user_id AS BIGINT) IS NOT NULL AND ds <= {D1} GROUP BY 1) l
  ON l.user_id = u.user_id"""
    c["dws_user_user_login_td_merge"] = f"""
SELECT coalesce(s.user_id, d.user_id) AS user_id,
       CASE WHEN d.n IS NOT NULL THEN {D} ELSE s.login_date_last END AS login_date_last,
       coalesce(s.login_date_first, {D}) AS login_date_first,
       CAST(coalesce(s.login_count_td, 0) + coalesce(d.n, 0) AS BIGINT) AS login_count_td, {D} AS ds
FROM login_state_prev_full s
FULL JOIN (SELECT TRY_CAST(user_id AS BIGINT) AS user_id, count(*) AS n FROM all_logins
           WHERE ds = {D} AND TRY_CAST(user_id AS BIGINT) IS NOT NULL GROUP BY 1) d ON s.user_id = d.user_id"""

    c["cart_first_rows"] = "SELECT * FROM dwd_trade_cart_full ORDER BY id LIMIT 20"

    # Storage round trips return their input; partition writes are stated on the fact.
    c["io_parquet_roundtrip"] = "SELECT * FROM app_log"
    c["io_orc_roundtrip"] = "SELECT * FROM order_info"
    c["io_tsv_roundtrip"] = "SELECT * FROM user_info"
    c["io_external_table"] = "SELECT * FROM order_detail"
    c["io_overwrite_partition"] = f"SELECT * FROM dwd_trade_order_detail_inc WHERE ds <> {D}"
    c["io_overwrite_dynamic"] = f"""
SELECT * FROM dwd_trade_order_detail_inc
WHERE ds NOT IN ({D1}, {D})
   OR sku_id = 1
   OR ds NOT IN (SELECT ds FROM dwd_trade_order_detail_inc WHERE ds IN ({D1}, {D}) AND sku_id = 1)"""
    c["io_append_partition"] = """
SELECT * FROM dws_trade_user_order_1d UNION ALL SELECT * FROM dws_trade_user_order_1d"""

    # Log lines: one per (partition, offset); good lines are JSON objects whose common is an
    # object and whose ts is an integer, white space at both ends ignored.
    trimmed = "trim(value, ' ' || chr(9) || chr(13) || chr(10))"
    good = (
        f"coalesce(CASE WHEN json_valid({trimmed}) THEN json_type({trimmed}) = 'OBJECT' "
        f"AND json_type({trimmed}, '$.common') = 'OBJECT' "
        f"AND json_type({trimmed}, '$.ts') IN ('BIGINT', 'UBIGINT') ELSE false END, false)"
    )
    c["distinct_lines"] = "SELECT DISTINCT topic_partition, line_offset, value FROM log_lines"
    c["log_line_validation"] = f"SELECT topic_partition, line_offset, value FROM distinct_lines WHERE NOT {good}"
    c["stream_log_landing"] = "SELECT value FROM distinct_lines"

    return c


# Which CTEs each CTE reads, so a query can be assembled with exactly its dependencies.
DEPENDS = {
    "io_overwrite_partition": ["dwd_trade_order_detail_inc"],
    "io_overwrite_dynamic": ["dwd_trade_order_detail_inc"],
    "io_append_partition": ["dws_trade_user_order_1d"],
    "log_line_validation": ["distinct_lines"],
    "stream_log_landing": ["distinct_lines"],
    "dim_user_zip_merge": ["users_before", "users_changed"],
    "dwd_trade_trade_flow_acc_init": ["trade_flow"],
    "dwd_trade_trade_flow_acc_merge": ["trade_flow"],
    "dws_trade_user_order_td_merge": ["user_order_1d_all"],
    "login_state_prev_full": ["all_logins"],
    "dws_user_user_login_td_merge": ["login_state_prev_full", "all_logins"],
    "cart_first_rows": ["dwd_trade_cart_full"],
    "dwd_trade_pay_detail_suc_inc": ["first_payment"],
    "trade_flow": ["first_payment"],
    "user_sku_1d_all": ["lines_by_day", "sku_attrs"],
    "dws_trade_user_sku_order_1d": ["user_sku_1d_all"],
    "user_order_1d_all": ["lines_by_day"],
    "dws_trade_user_order_1d": ["user_order_1d_all"],
    "province_1d_all": ["lines_by_day"],
    "dws_trade_province_order_1d": ["province_1d_all"],
    "dws_trade_user_cart_add_1d": ["dwd_trade_cart_add_inc"],
    "dws_trade_user_payment_1d": ["dwd_trade_pay_detail_suc_inc"],
    "dws_tool_user_coupon_coupon_used_1d": ["dwd_tool_coupon_used_inc", "dim_coupon_full"],
    "dws_interaction_sku_favor_add_1d": ["dwd_interaction_favor_add_inc", "sku_attrs"],
    "session_1d_30": ["page_views_30d"],
    "dws_traffic_session_page_view_1d": ["session_1d_30"],
    "dws_traffic_page_visitor_page_view_1d": ["page_views_30d"],
    "dws_trade_user_sku_order_nd": ["user_sku_1d_all"],
    "dws_trade_province_order_nd": ["province_1d_all"],
    "dws_trade_user_order_td_init": ["user_order_1d_all"],
    "login_state": ["all_logins"],
    "login_state_prev": ["all_logins"],
    "dws_user_user_login_td_init": ["login_state"],
    "ads_order_stats_by_tm": ["dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_nd"],
    "ads_order_stats_by_cate": ["dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_nd"],
    "ads_repeat_purchase_by_tm": ["dws_trade_user_sku_order_nd"],
    "ads_order_by_province": ["dws_trade_province_order_1d", "dws_trade_province_order_nd"],
    "ads_order_continuously_user_count": ["user_order_1d_all"],
    "ads_sku_cart_num_top3_by_cate": ["dwd_trade_cart_full"],
    "ads_sku_favor_count_top3_by_tm": ["dws_interaction_sku_favor_add_1d"],
    "ads_coupon_stats": ["dws_tool_user_coupon_coupon_used_1d"],
    "ads_order_to_pay_interval_avg": ["trade_flow"],
    "ads_traffic_stats_by_channel": ["session_1d_30"],
    "ads_page_path": ["dwd_traffic_page_view_inc"],
    "ads_user_change": ["login_state", "login_state_prev"],
    "ads_user_retention": ["login_state"],
    "ads_user_stats": ["login_state"],
    "ads_user_action": [
        "dws_traffic_page_visitor_page_view_1d",
        "dws_trade_user_cart_add_1d",
        "dws_trade_user_order_1d",
        "dws_trade_user_payment_1d",
    ],
}

# Tables whose reference SQL is checked against the Spark jobs.
CHECKED = (
    "io_parquet_roundtrip",
    "io_orc_roundtrip",
    "io_tsv_roundtrip",
    "io_external_table",
    "io_overwrite_partition",
    "io_overwrite_dynamic",
    "io_append_partition",
    "log_line_validation",
    "stream_log_landing",
    "dim_sku_full",
    "dim_user_zip_init",
    "dim_user_zip_merge",
    "mask_personal_data_partial",
    "dwd_trade_trade_flow_acc_init",
    "dwd_trade_trade_flow_acc_merge",
    "dws_trade_user_order_td_merge",
    "dws_user_user_login_td_merge",
    "cart_first_rows",
    "dwd_trade_order_detail_inc",
    "dwd_trade_pay_detail_suc_inc",
    "dwd_trade_pay_detail_suc_daily",
    "dwd_tool_coupon_used_inc",
    "dwd_interaction_favor_add_inc",
    "dwd_trade_cart_add_inc",
    "dwd_trade_cart_full",
    "dwd_traffic_page_view_inc",
    "dwd_user_login_inc",
    "dwd_user_register_inc",
    "dim_coupon_full",
    "dws_trade_user_sku_order_1d",
    "dws_trade_user_order_1d",
    "dws_trade_province_order_1d",
    "dws_trade_user_cart_add_1d",
    "dws_trade_user_payment_1d",
    "dws_tool_user_coupon_coupon_used_1d",
    "dws_interaction_sku_favor_add_1d",
    "dws_traffic_session_page_view_1d",
    "dws_traffic_page_visitor_page_view_1d",
    "dws_trade_user_sku_order_nd",
    "dws_trade_province_order_nd",
    "dws_trade_user_order_td_init",
    "dws_user_user_login_td_init",
    "ads_order_stats_by_tm",
    "ads_order_stats_by_cate",
    "ads_repeat_purchase_by_tm",
    "ads_order_by_province",
    "ads_order_continuously_user_count",
    "ads_sku_cart_num_top3_by_cate",
    "ads_sku_favor_count_top3_by_tm",
    "ads_coupon_stats",
    "ads_order_to_pay_interval_avg",
    "ads_traffic_stats_by_channel",
    "ads_page_path",
    "ads_user_change",
    "ads_user_retention",
    "ads_user_stats",
    "ads_user_action",
)


def query(name: str, day: dt.date = DEFAULT_DAY) -> str:
    """The complete SQL of one table: its CTE and everything it reads, then ``SELECT *``."""
    bodies = ctes(day)
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in DEPENDS.get(n, []):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    with_clause = ",\n".join(f"{n} AS ({bodies[n]}\n)" for n in order)
    return f"WITH {with_clause}\nSELECT * FROM {name}"


def report_history_query(day: dt.date = DEFAULT_DAY) -> str:
    """The active/new users report stored for D-2, D-1 and D: one copy of each day's rows."""
    parts, withs = [], []
    for k, d in enumerate((day - dt.timedelta(days=2), day - dt.timedelta(days=1), day)):
        bodies = ctes(d)
        withs.append(f"all_logins_{k} AS ({bodies['all_logins']}\n)")
        withs.append(f"login_state_{k} AS ({bodies['login_state'].replace('FROM all_logins', f'FROM all_logins_{k}')}\n)")
        stats = bodies["ads_user_stats"].replace("FROM login_state", f"FROM login_state_{k}")
        withs.append(f"stats_{k} AS ({stats}\n)")
        parts.append(
            f"SELECT {_d(d)} AS ds, recent_days, new_user_count, active_user_count FROM stats_{k}"
        )
    return "WITH " + ",\n".join(withs) + "\n" + "\nUNION ALL\n".join(parts)


def all_queries(day: dt.date = DEFAULT_DAY) -> dict[str, str]:
    """Reference SQL of every checked table."""
    out = {name: query(name, day) for name in CHECKED}
    out["io_report_history"] = report_history_query(day)
    return out
